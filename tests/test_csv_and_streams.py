"""Header CSV round trips and restartable streams, on rows built here and on the raw test tables."""

from __future__ import annotations

import os
import tempfile
from decimal import Decimal as D

from pyspark.sql import functions as F

from parcelhouse.operators.gold import order_sla_status
from parcelhouse.operators.silver import silver_orders
from parcelhouse.plans.layers import Warehouse
from parcelhouse.sources.csv import load_accepted_records, multiset_difference, read_csv_table, write_csv_table
from parcelhouse.sources.raw import read_raw, read_raw_tables
from parcelhouse.sources.schemas import RAW_REVIEWS, RAW_SELLERS
from parcelhouse.streaming import orders_stream


def test_csv_keeps_quotes_line_breaks_padding_empty_and_null(spark, scratch):
    # Made-up review text exercising the quoting rules.
    rows = [
        ("r1", "o1", 5, None, 'He said "great", then left\r\nsecond line', "2018-01-01 00:00:00", ""),
        ("r2", "o2", 1, "", "  padded\ttext  ", "31/12/2017", None),
        ("r3", None, None, "ação 😀", "a,b,,c", "", "2018-01-02 10:00:00"),
        ("r3", None, None, "ação 😀", "a,b,,c", "", "2018-01-02 10:00:00"),
    ]
    df = spark.createDataFrame(rows, RAW_REVIEWS)
    path = os.path.join(tempfile.mkdtemp(prefix="csv-", dir=scratch), "raw_reviews")
    write_csv_table(df, path)
    loaded = read_csv_table(spark, path, "raw_reviews")
    assert sorted(loaded.collect(), key=str) == sorted(df.collect(), key=str)
    assert multiset_difference("raw_reviews", df, loaded).collect()[0].mismatched_rows == 0


def test_csv_keeps_leading_zeros_and_city_padding(spark, scratch):
    df = spark.createDataFrame([("s1", "01234", " São Paulo\t", " sp"), ("s2", None, "", "RJ")], RAW_SELLERS)
    path = os.path.join(tempfile.mkdtemp(prefix="csv-", dir=scratch), "raw_sellers")
    write_csv_table(df, path)
    assert sorted(read_csv_table(spark, path, "raw_sellers").collect(), key=str) == sorted(df.collect(), key=str)


def test_multiset_difference_counts_missing_and_extra_copies(spark):
    a = spark.createDataFrame([("x", D("1.00")), ("x", D("1.00")), (None, None)], "k string, v decimal(10,2)")
    b = spark.createDataFrame([("x", D("1.00")), ("", None), ("y", D("2.00"))], "k string, v decimal(10,2)")
    row = multiset_difference("t", a, b).collect()[0]
    assert (row.rows_in, row.rows_loaded, row.mismatched_rows) == (3, 3, 4)


def _landing_files(spark, sf001, folder, parts):
    """Split raw_orders into ``parts`` Parquet files, as header files arriving one after another."""
    orders = read_raw(spark, sf001, "raw_orders")
    staged = os.path.join(folder, "staged")
    orders.repartition(parts).write.parquet(staged)
    return orders, sorted(f for f in os.listdir(staged) if f.endswith(".parquet")), staged


def _arrive(staged, landing, names):
    os.makedirs(landing, exist_ok=True)
    for name in names:
        with open(os.path.join(staged, name), "rb") as src, open(os.path.join(landing, name), "wb") as dst:
            dst.write(src.read())


def test_bronze_stream_resumes_without_losing_or_doubling_rows(spark, scratch, sf001):
    folder = tempfile.mkdtemp(prefix="stream-", dir=scratch)
    orders, files, staged = _landing_files(spark, sf001, folder, 4)
    landing, table, checkpoint = (os.path.join(folder, x) for x in ("landing", "bronze", "checkpoint"))
    _arrive(staged, landing, files[:2])
    source = orders_stream.orders_source(spark, landing, max_files_per_trigger=1)
    orders_stream.bronze_orders_stream(source, table, checkpoint).awaitTermination()
    first = spark.read.parquet(table).count()
    _arrive(staged, landing, files[2:])
    # The same query restarted from its checkpoint, twice.
    for _ in range(2):
        source = orders_stream.orders_source(spark, landing, max_files_per_trigger=1)
        orders_stream.bronze_orders_stream(source, table, checkpoint).awaitTermination()
    stored = spark.read.parquet(table).select(*orders.columns)
    assert 0 < first < orders.count()
    assert multiset_difference("raw_orders", orders, stored).collect()[0].mismatched_rows == 0


def test_count_streams_match_batch_counts_after_restart(spark, scratch, sf001):
    folder = tempfile.mkdtemp(prefix="stream-", dir=scratch)
    orders, files, staged = _landing_files(spark, sf001, folder, 3)
    landing = os.path.join(folder, "landing")
    _arrive(staged, landing, files[:1])
    runs = {
        "sla": (orders_stream.order_sla_counts, os.path.join(folder, "sla")),
        "daily": (orders_stream.daily_orders, os.path.join(folder, "daily")),
    }
    for step in (files[:1], files[1:]):
        _arrive(staged, landing, step)
        for build, out in runs.values():
            source = orders_stream.orders_source(spark, landing, max_files_per_trigger=1)
            orders_stream.counts_stream(build(source), out + "/table", out + "/checkpoint").awaitTermination()
    clean = silver_orders(orders)
    expected_sla = dict(order_sla_status(clean).groupBy("delivery_status").count().collect())
    expected_daily = dict(
        clean.where(F.col("purchase_ts").isNotNull()).groupBy(F.to_date("purchase_ts")).count().collect()
    )
    assert dict(spark.read.parquet(runs["sla"][1] + "/table").collect()) == expected_sla
    assert dict(spark.read.parquet(runs["daily"][1] + "/table").collect()) == expected_daily


def test_streams_over_an_empty_input_return_empty_results(spark, scratch):
    from parcelhouse.sources.schemas import RAW_ORDERS

    folder = tempfile.mkdtemp(prefix="stream-", dir=scratch)
    spark.createDataFrame([], RAW_ORDERS).write.parquet(os.path.join(folder, "raw_orders.parquet"))
    root = os.path.join(folder, "run")
    assert orders_stream.run_bronze_orders(spark, folder, root).count() == 0
    assert orders_stream.run_order_sla_counts(spark, folder, root).collect() == []
    assert orders_stream.run_daily_orders(spark, folder, root).columns == ["order_date", "orders"]


def test_jobs_read_a_raw_folder_of_csv_files(spark, scratch, sf0001):
    from parcelhouse.plans import jobs
    from parcelhouse.sources.raw import raw_format, read_raw_tables
    from parcelhouse.sources.schemas import RAW_TABLES

    folder = tempfile.mkdtemp(prefix="csv-raw-", dir=scratch)
    for name, df in read_raw_tables(spark, sf0001).items():
        write_csv_table(df, os.path.join(folder, f"{name}.csv"))
    assert {raw_format(spark, folder, name) for name in RAW_TABLES} == {"csv"}
    built_csv = sorted(tuple(r) for r in jobs.build_warehouse(spark, folder).collect())
    built_parquet = sorted(tuple(r) for r in jobs.build_warehouse(spark, sf0001).collect())
    assert built_csv == built_parquet
    for name in ("seller_scorecard", "monthly_kpis", "raw_duplicate_key_audit"):
        diff = multiset_difference(name, getattr(jobs, name)(spark, sf0001), getattr(jobs, name)(spark, folder)).collect()[0]
        assert diff.mismatched_rows == 0, name


def test_stream_jobs_read_a_csv_raw_folder(spark, scratch, sf0001):
    from parcelhouse.plans import jobs

    folder = tempfile.mkdtemp(prefix="csv-raw-", dir=scratch)
    write_csv_table(read_raw(spark, sf0001, "raw_orders"), os.path.join(folder, "raw_orders.csv"))
    from_csv = jobs.stream_bronze_orders(spark, folder)
    diff = multiset_difference("raw_orders", read_raw(spark, sf0001, "raw_orders"), from_csv).collect()[0]
    assert diff.mismatched_rows == 0
    assert sorted(jobs.stream_daily_orders(spark, folder).collect()) == sorted(jobs.stream_daily_orders(spark, sf0001).collect())


def test_one_review_file_is_read_by_many_tasks(spark, scratch, sf001):
    # Made-up text: quotes, line breaks of both kinds and one message longer than several ranges of the file.
    odd = [
        ("a", "o", 5, None, 'say ""twice""\n\n"', "", "x\r\n"), ("b", None, None, "", "\r\nlong, \"line\"\n" * 3000, None, ""), ("c", "o", 1, "t", "\n", "", None), (None,) * 6 + ("end",),
    ]
    reviews = read_raw(spark, sf001, "raw_reviews").union(spark.createDataFrame(odd, RAW_REVIEWS))
    path = os.path.join(tempfile.mkdtemp(prefix="csv-", dir=scratch), "raw_reviews")
    write_csv_table(reviews.coalesce(1), path)
    settings = {"spark.sql.files.maxPartitionBytes": "7000", "spark.sql.files.openCostInBytes": "0", "spark.sql.files.minPartitionNum": "1"}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        loaded = read_csv_table(spark, path, "raw_reviews")
        assert multiset_difference("raw_reviews", reviews, loaded).collect()[0].mismatched_rows == 0
        assert loaded.groupBy(F.spark_partition_id()).count().count() > 10
    finally:
        for key in settings:
            spark.conf.unset(key)


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_parts_of_records_are_sought_only_in_ranges_that_cut_one(spark, scratch, sf0001):
    path = os.path.join(tempfile.mkdtemp(prefix="csv-", dir=scratch), "raw_reviews")
    write_csv_table(read_raw(spark, sf0001, "raw_reviews"), path)
    joins = [line for line in physical_plan(read_csv_table(spark, path, "raw_reviews")).splitlines() if "BroadcastHashJoin" in line]
    # Whole records come from all ranges. An inner join with no cut range spares the other reading.
    assert sorted("Inner" if "Inner" in line else "LeftOuter" for line in joins) == ["Inner", "LeftOuter"]


def test_files_are_read_again_only_for_broken_records(spark, scratch, sf0001, monkeypatch):
    folder = tempfile.mkdtemp(prefix="csv-", dir=scratch)
    for name, df in read_raw_tables(spark, sf0001).items():
        write_csv_table(df, os.path.join(folder, name))
    with open(os.path.join(folder, "raw_sellers", "more.csv"), "w") as f:
        f.write("seller_id,seller_zip_code_prefix,seller_city,seller_state\n,,,\ns1,01234,x,SP,\ns1,01234,x,SP,\n")  # made-up sellers
    stored, write_many = {}, Warehouse.write_many

    def keeping(self, layer, tables, modes=None):
        stored[layer] = tables
        return write_many(self, layer, tables, modes)

    monkeypatch.setattr(Warehouse, "write_many", keeping)
    warehouse = Warehouse(spark, os.path.join(folder, "run"), catalog=False)
    rejected = load_accepted_records(warehouse, folder)
    assert [tuple(r) for r in rejected.collect()] == [("raw_sellers", "s1", "too many fields")] * 2
    assert warehouse.read("bronze", "raw_sellers").where("seller_id is null and seller_city is null").count() == 1
    assert {name for name, df in stored["rejected"].items() if "Scan text" in physical_plan(df)} == {"raw_sellers"}
