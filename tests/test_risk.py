"""The risk of late delivery: held-out quality, and that neither later history nor an order's own outcome reaches its score."""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import functions as F

from parcelhouse.operators.risk import late_delivery_risk
from parcelhouse.plans import jobs

SINCE = "2018-07-01"


def test_ranks_and_estimates_later_orders(spark):
    found = jobs.late_delivery_risk(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")).toPandas()
    assert found.late_probability.between(0, 1).all()
    came = found[found.delivery_status != "Not Delivered"]
    late = came.delivery_status == "Late"
    ranks = came.late_probability.rank()
    pairs = (ranks[late].sum() - late.sum() * (late.sum() + 1) / 2) / (late.sum() * (~late).sum())
    assert pairs > 0.8
    assert abs(came.late_probability.mean() - late.mean()) < 0.03


def test_scores_ignore_what_was_not_known(spark, odd, sf0001):
    for folder in (odd, sf0001):
        s = jobs.silver_from_raw(spark, folder, ("orders", "order_items"))
        cut = F.lit(SINCE).cast("timestamp_ntz")
        hidden = {c: F.when(F.col(c) < cut, F.col(c)) for c in ("approved_ts", "carrier_pickup_ts", "delivered_ts")}
        unknown = s["orders"].withColumns(hidden).withColumn("order_status", F.lit("created"))
        score = lambda orders: late_delivery_risk(orders, s["order_items"], SINCE).toPandas().sort_values(["order_id", "late_probability"])
        seen, blind = score(s["orders"]), score(unknown)
        assert len(seen) == s["orders"].where(F.col("purchase_ts") >= cut).count() > 0
        pd.testing.assert_series_equal(seen.late_probability, blind.late_probability, check_index=False)


def test_without_history(spark, sf0001):
    s = jobs.silver_from_raw(spark, sf0001, ("orders", "order_items"))
    found = late_delivery_risk(s["orders"], s["order_items"], "2010-01-01")
    assert [r[0] for r in found.select("late_probability").distinct().collect()] == [0.5]
