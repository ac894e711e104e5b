"""Stored layers: save modes, resuming a stopped build, failing before silver on malformed times."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.errors import PySparkException

from parcelhouse.operators.bronze import bronze_table
from parcelhouse.operators.silver import build_silver
from parcelhouse.plans import warehouse as wh
from parcelhouse.plans.layers import Warehouse, materialize_layer
from parcelhouse.plans.releases import Releases
from parcelhouse.sources.raw import read_raw_tables
from parcelhouse.sources.schemas import RAW_TABLES


def fresh_root(scratch: str) -> str:
    return tempfile.mkdtemp(prefix="store-", dir=scratch)


def counts(df) -> dict[str, int]:
    return {r[0]: r[-1] for r in df.collect()}


@pytest.fixture(scope="module")
def raw(spark, sf0001):
    return {name: bronze_table(df, name) for name, df in read_raw_tables(spark, sf0001).items()}


@pytest.fixture(scope="module")
def raw_counts(raw):
    return {name: df.count() for name, df in raw.items()}


def test_overwrite_then_append_doubles(spark, scratch, raw, raw_counts):
    root = fresh_root(scratch)
    materialize_layer(spark, root, "bronze", raw, "overwrite")
    stored = materialize_layer(spark, root, "bronze", raw, "append")
    assert {n: df.count() for n, df in stored.items()} == {n: 2 * c for n, c in raw_counts.items()}
    assert spark.table("bronze.raw_orders").count() == 2 * raw_counts["raw_orders"]


def test_error_mode_leaves_existing_tables_intact(spark, scratch, raw, raw_counts):
    root = fresh_root(scratch)
    materialize_layer(spark, root, "bronze", raw, "overwrite")
    with pytest.raises(PySparkException):
        materialize_layer(spark, root, "bronze", raw, "error")
    warehouse = Warehouse(spark, root)
    assert {n: warehouse.read("bronze", n).count() for n in RAW_TABLES} == raw_counts


def test_repeated_load_appends_except_reviews(spark, scratch, raw, raw_counts):
    out = counts(wh.bronze_append_rerun(Warehouse(spark, fresh_root(scratch)), raw))
    expected = {n: (1 if n == "raw_reviews" else 2) * c for n, c in raw_counts.items()}
    assert out == expected


def test_rebuild_replaces_a_partial_table_and_finishes(spark, scratch, raw):
    clean = counts(wh.build_warehouse(Warehouse(spark, fresh_root(scratch)), raw).select("table_name", "rows"))

    warehouse = Warehouse(spark, fresh_root(scratch))
    for name in RAW_TABLES:
        warehouse.write("bronze", name, raw[name])
    silver = build_silver({name: warehouse.read("bronze", name) for name in RAW_TABLES})
    warehouse.write("silver", "orders", silver["orders"])
    # A write cut off part-way: some of the rows, and no commit marker.
    silver["order_items"].limit(10).write.parquet(warehouse.path("silver", "order_items"))
    os.remove(os.path.join(warehouse.path("silver", "order_items"), "_SUCCESS"))
    assert ("silver", "order_items") in wh.incomplete_tables(warehouse)

    rebuilt = counts(wh.rebuild_after_stop(warehouse, raw).select("table_name", "rows"))
    assert rebuilt == clean
    assert wh.incomplete_tables(warehouse) == []
    assert spark.sql("SELECT COUNT(*) FROM gold.vw_monthly_kpis").collect()[0][0] > 0


def test_build_is_repeatable(spark, scratch, raw):
    warehouse = Warehouse(spark, fresh_root(scratch))
    first = sorted(wh.build_warehouse(warehouse, raw).collect())
    second = sorted(wh.build_warehouse(warehouse, raw).collect())
    assert first == second and len(first) == 20


def test_malformed_order_time_stops_before_silver(spark, scratch, raw):
    from pyspark.sql import functions as F

    # A made-up malformed purchase time on one order.
    broken = dict(raw)
    first_id = raw["raw_orders"].where(F.col("order_id").isNotNull()).agg(F.min("order_id")).collect()[0][0]
    broken["raw_orders"] = raw["raw_orders"].withColumn(
        "order_purchase_timestamp",
        F.when(F.col("order_id") == first_id, F.lit("31/12/2017")).otherwise(F.col("order_purchase_timestamp")),
    )
    warehouse = Warehouse(spark, fresh_root(scratch))
    with pytest.raises(wh.MalformedTimestamps):
        wh.build_warehouse(warehouse, broken)
    assert not any(warehouse.exists(layer, name) for layer, name in wh.BUILD_ORDER if layer != "bronze")


def jobs_of(spark, group: str, action) -> int:
    """How many Spark jobs ``action`` starts."""
    spark.sparkContext.setJobGroup(group, group)
    try:
        action()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))


def test_order_times_are_checked_in_one_pass(spark, raw):
    # Made-up orders; a missing or empty time is not malformed.
    orders = lambda *times: raw | {"raw_orders": spark.createDataFrame([(None, None, None, time, "", None, None, None) for time in times], raw["raw_orders"].schema)}

    def failing():
        with pytest.raises(wh.MalformedTimestamps, match="='31/12/2017', raw_orders.order_purchase_timestamp='soon', raw_orders.order_purchase_timestamp='soon'$"):
            wh.check_order_timestamps(orders("soon", None, "31/12/2017", "soon", "2017-12-31"))

    assert jobs_of(spark, "clean", lambda: wh.check_order_timestamps(orders(None, "", "2017-12-31"))) == 1
    assert jobs_of(spark, "malformed", failing) == 1


def test_readers_know_the_schemas_of_a_build_published_here(spark, scratch, raw):
    base = fresh_root(scratch)
    here, elsewhere = Releases(spark, base), Releases(spark, base)
    here.build(raw)
    read = lambda: [here.current().read(*table) for table in wh.BUILD_ORDER]
    assert jobs_of(spark, "reading", read) == 0
    first = {table: elsewhere.current().read(*table) for table in wh.BUILD_ORDER}
    assert all(first[table].schema == df.schema for table, df in zip(wh.BUILD_ORDER, read(), strict=True))
    # A build that another process publishes is seen at once.
    elsewhere.build(raw | {"raw_orders": raw["raw_orders"].limit(3)})
    assert here.current().root == elsewhere.current().root
    assert here.current().read("bronze", "raw_orders").count() == 3 < first["bronze", "raw_orders"].count()


def test_views_follow_a_rebuilt_fact(spark, scratch, raw):
    warehouse = Warehouse(spark, fresh_root(scratch))
    wh.build_warehouse(warehouse, raw)
    before = spark.table("vw_seller_scorecard").count()
    schema = warehouse.read("gold", "fact_logistics").schema
    warehouse.write("gold", "fact_logistics", spark.createDataFrame([], schema))
    spark.catalog.refreshTable("gold.fact_logistics")
    assert before > 0 and spark.table("vw_seller_scorecard").count() == 0


def test_single_reports_over_a_stored_warehouse_match_reports_from_raw(spark, scratch, sf0001):
    from concurrent.futures import ThreadPoolExecutor

    from parcelhouse.plans import jobs
    from parcelhouse.sources.csv import multiset_difference

    warehouse = Warehouse(spark, fresh_root(scratch))
    wh.build_warehouse(warehouse, read_raw_tables(spark, sf0001))
    approximate = {"dataset_overview_approx", "delivery_days_percentiles_by_state"}
    names = [n for n in wh.ANALYSIS_NAMES if n not in approximate]
    stored_plans = wh.analysis_plans(warehouse)
    plans = {name: (getattr(jobs, name)(spark, sf0001), stored_plans[name]) for name in names}

    def compare(name):
        direct, stored = plans[name]
        diff = multiset_difference(name, direct, stored).collect()[0]
        return name, diff.rows_in == diff.rows_loaded and diff.mismatched_rows == 0

    # Independent comparisons, run as concurrent Spark jobs.
    with ThreadPoolExecutor(max_workers=8) as pool:
        results = dict(pool.map(compare, names))
    assert [name for name, same in results.items() if not same] == []


@pytest.mark.parametrize("mode, factor", [("overwrite", 1), ("append", 2), ("error", 1)])
def test_materialize_job_reports_counts_for_each_mode(spark, sf0001, raw_counts, mode, factor):
    from parcelhouse.plans import jobs

    out = counts(jobs.materialize_layer(spark, sf0001, mode))
    assert out == {n: factor * c for n, c in raw_counts.items()}


def test_restart_of_a_complete_build_rewrites_nothing(spark, scratch, raw):
    warehouse = Warehouse(spark, fresh_root(scratch))
    first = sorted(wh.build_warehouse(warehouse, raw).collect())
    marker = os.path.join(warehouse.path("gold", "fact_logistics"), "_SUCCESS")
    written_at = os.path.getmtime(marker)
    again = sorted(wh.rebuild_after_stop(warehouse, raw).collect())
    assert again == first
    assert os.path.getmtime(marker) == written_at
    assert spark.table("vw_seller_scorecard").count() > 0


def test_warehouse_base_prefers_the_explicit_setting_then_the_checkpoint_folder(spark, scratch):
    from parcelhouse.plans.layers import WAREHOUSE_DIR_KEY, new_run_root, warehouse_base

    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert warehouse_base(spark) == checkpoint_dir.rstrip("/") + "/parcelhouse"
    explicit = os.path.join(scratch, "explicit-base")
    spark.conf.set(WAREHOUSE_DIR_KEY, explicit)
    try:
        assert warehouse_base(spark) == explicit
        first, second = new_run_root(spark, "x"), new_run_root(spark, "x")
        assert first.startswith(explicit + "/x-") and first != second
    finally:
        spark.conf.unset(WAREHOUSE_DIR_KEY)
