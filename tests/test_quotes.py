"""Quoted delivery dates: kept often enough, sooner than promised, and blind to what was not known."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from parcelhouse.operators.quotes import quote_delivery_dates
from parcelhouse.plans import jobs

SINCE = "2018-07-01"


def test_quotes_are_sooner_and_kept(spark):
    quotes = jobs.quote_delivery_dates(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")).toPandas()
    assert quotes.quoted_date.notna().all()
    came = quotes[quotes.delivered_date.notna()]
    assert 0.86 <= (came.delivered_date <= came.quoted_date).mean() <= 0.92
    both = came[came.promised_date.notna()]
    assert (both.promised_date - both.quoted_date).map(lambda gap: gap.days).mean() >= 4


def test_quotes_ignore_what_was_not_known(spark, odd, sf0001):
    for folder in (odd, sf0001):
        s = jobs.silver_from_raw(spark, folder, ("orders", "order_items", "customers", "sellers"))
        cut = F.lit(SINCE).cast("timestamp_ntz")
        blind = s["orders"].withColumn("delivered_ts", F.when(F.col("delivered_ts") < cut, F.col("delivered_ts"))).withColumn("order_status", F.lit("created"))
        quote = lambda orders: sorted(map(tuple, quote_delivery_dates(orders, s["order_items"], s["customers"], s["sellers"], SINCE).select("order_id", "quoted_date").collect()))
        assert quote(s["orders"]) == quote(blind)
        assert len(quote(blind)) == s["orders"].where(F.col("purchase_ts") >= cut).count() > 0


def test_slow_lanes_are_quoted_later(spark):
    """Made-up orders: 1,000 on a lane of 5 days and 1,000 on one of 20; the new ones have a lane each, both, and none."""
    past = spark.range(2000).selectExpr("concat('p', id) order_id", "if(id % 2 = 0, 'near', 'far') customer_id", "timestamp_ntz'2018-01-01 10:00:00' purchase_ts", "id % 2 slow")
    past = past.selectExpr("order_id", "customer_id", "purchase_ts", "purchase_ts + make_dt_interval(if(slow = 1, 20, 5)) delivered_ts", "purchase_ts estimated_delivery_ts")
    new = spark.createDataFrame([("a", "near"), ("b", "far"), ("c", "unknown")], "order_id string, customer_id string")
    new = new.selectExpr("*", "timestamp_ntz'2018-08-01 10:00:00' purchase_ts", "cast(null as timestamp_ntz) delivered_ts", "cast(null as timestamp_ntz) estimated_delivery_ts")
    orders = past.union(new)
    items = orders.selectExpr("order_id", "'s' seller_id")
    customers = spark.createDataFrame([("near", "AA"), ("far", "BB")], "customer_id string, customer_state string")
    sellers = spark.createDataFrame([("s", "AA")], "seller_id string, seller_state string")
    days = {r.order_id: r.quoted_date.toordinal() for r in quote_delivery_dates(orders, items, customers, sellers, SINCE).collect()}
    assert days["b"] - days["a"] == 10 and days["c"] == days["b"]
    # Without history, promise and lane: the days that stand for unknown.
    first = quote_delivery_dates(new, items, customers, sellers, SINCE).first()
    assert str(first.quoted_date) == "2018-08-31"
