"""Hot order ids: the salted fact join gives exactly the rows of the plain join and spreads the hot key."""

from __future__ import annotations

from pyspark.sql import functions as F

from parcelhouse.operators import gold, silver
from parcelhouse.operators.skew import HotKeyPolicy, hot_keys
from parcelhouse.sources.csv import multiset_difference
from parcelhouse.sources.raw import read_raw

SPREAD = HotKeyPolicy(min_input_bytes=0, sample_fraction=1.0, hot_rows=200, max_hot_keys=10, rows_per_bucket=400, max_buckets=8)


def skewed_inputs(spark, raw_dir):
    """The raw tables plus one order header copied 3000 times and one order with 3000 copies of its line 1."""
    orders = read_raw(spark, raw_dir, "raw_orders")
    items = read_raw(spark, raw_dir, "raw_order_items")
    first_order = orders.where(F.col("order_id").isNotNull() & F.col("customer_id").isNotNull()).orderBy("order_id").limit(1)
    copies = F.explode(F.sequence(F.lit(1), F.lit(3000)))
    hot_orders = orders.unionByName(first_order.withColumn("__copy", copies).drop("__copy"))
    line = items.where((F.col("order_item_id") == 1) & (F.col("price") > 0)).orderBy(F.col("order_id").desc()).limit(1)
    hot_items = items.unionByName(line.withColumn("__copy", copies).drop("__copy"))
    return (
        silver.silver_orders(hot_orders),
        silver.silver_order_items(hot_items),
        silver.silver_payments(read_raw(spark, raw_dir, "raw_payments")),
        silver.silver_reviews(read_raw(spark, raw_dir, "raw_reviews")),
    )


def test_hot_keys_finds_both_kinds_of_hot_order(spark, sf001):
    orders, items, _, _ = skewed_inputs(spark, sf001)
    line_one = items.where(F.col("order_item_id") == 1)
    hot = {r["order_id"]: (r["__left_is_light"], r["__buckets"]) for r in hot_keys(orders, line_one, "order_id", SPREAD).collect()}
    assert len(hot) == 2 and sorted(v[0] for v in hot.values()) == [False, True]
    # 3000 rows at 400 rows per bucket would need 8 buckets; the cap is 8.
    assert {v[1] for v in hot.values()} == {8}


def test_salted_fact_equals_plain_fact(spark, sf001):
    orders, items, payments, reviews = skewed_inputs(spark, sf001)
    plain = gold.fact_logistics(orders, items, payments, reviews, hot_key_policy=None)
    salted = gold.fact_logistics(orders, items, payments, reviews, hot_key_policy=SPREAD)
    diff = multiset_difference("fact", plain, salted).collect()[0]
    assert diff.rows_in == diff.rows_loaded > 6000
    assert diff.mismatched_rows == 0


def test_hot_order_is_spread_over_buckets(spark, sf001):
    orders, items, payments, reviews = skewed_inputs(spark, sf001)
    salted = gold.fact_logistics(orders, items, payments, reviews, hot_key_policy=SPREAD)
    hot_id = orders.groupBy("order_id").count().orderBy(F.col("count").desc()).first().order_id
    per_task = salted.where(F.col("order_id") == hot_id).groupBy(F.spark_partition_id()).count().collect()
    assert len(per_task) > 1


def test_small_inputs_take_the_plain_join(spark, sf001):
    from parcelhouse.operators.skew import DEFAULT_HOT_KEYS, inputs_reach

    orders = read_raw(spark, sf001, "raw_orders")
    assert not inputs_reach([orders], DEFAULT_HOT_KEYS.min_input_bytes)
    assert inputs_reach([orders], 1)


def test_bucket_count_follows_key_size(spark):
    left = spark.range(5000).selectExpr("case when id < 1000 then 'big' when id < 1300 then 'small' else cast(id as string) end as k")
    right = spark.createDataFrame([("big",), ("small",)], "k string")
    policy = HotKeyPolicy(min_input_bytes=0, sample_fraction=1.0, hot_rows=250, rows_per_bucket=100, max_buckets=50)
    out = {r["k"]: r["__buckets"] for r in hot_keys(left, right, "k", policy).collect()}
    assert out == {"big": 10, "small": 3}
