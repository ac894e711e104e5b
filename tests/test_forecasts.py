"""Weekly forecasts: close to what came, blind to it, and complete."""

from __future__ import annotations

import datetime
import os

import pytest
from pyspark.sql import functions as F

from parcelhouse.operators.forecasts import forecast_weekly_orders
from parcelhouse.plans import jobs

SINCE = "2018-07-02"


def test_forecast_is_close(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    rows = jobs.forecast_weekly_orders(spark, folder).toPandas()
    assert rows.actual_orders.sum() >= 3000
    assert rows.forecast_orders.sum() == pytest.approx(rows.actual_orders.sum(), rel=0.15)
    before = jobs.forecast_weekly_orders(spark, folder, "2018-04-02").toPandas()
    means = before.groupby("seller_state", dropna=False).actual_orders.mean()
    plain = (rows.actual_orders - rows.seller_state.map(means).fillna(0)).abs().sum()
    assert (rows.actual_orders - rows.forecast_orders).abs().sum() <= 1.1 * plain


def test_forecast_ignores_later_orders(spark, odd):
    fact, sellers = jobs.fact_from_raw(spark, odd, ()), jobs.dimension_from_raw(spark, odd, "dim_sellers")
    forecast = lambda rows: {(r.week_start, r.seller_state): r.forecast_orders for r in forecast_weekly_orders(rows, sellers, SINCE).collect()}
    known = forecast(fact)
    assert known == forecast(fact.where(F.col("order_date") < SINCE)) and len(known) % 13 == 0 < len(known)
    assert min(known.values()) >= 0


def test_trend_and_shares(spark):
    """Made-up orders: each week one more than the week before; a third of them from a seller without a state."""
    monday = datetime.date(2018, 7, 2)
    rows = [("a" if k % 3 else "b", monday + datetime.timedelta(7 * week + k % 7)) for week in range(-20, 1) for k in range(3 * (week + 30))]
    rows += [("new", monday), ("gone", monday - datetime.timedelta(400)), (None, monday), ("a", None), ("unknown", monday)]
    sellers = spark.createDataFrame([("a", "AA"), ("b", None), ("new", "NN"), ("gone", "GG")], "seller_id string, seller_state string")
    fact = spark.createDataFrame(rows, "seller_id string, order_date date")
    found = {(r.seller_state, (r.week_start - monday).days // 7): (r.forecast_orders, r.actual_orders) for r in forecast_weekly_orders(fact, sellers, SINCE).collect()}
    assert len(found) == 3 * 13
    for week in range(13):
        assert found["AA", week] == (pytest.approx(2 * (week + 30)), 0 if week else 60)
        assert found[None, week] == (pytest.approx(week + 30), 0 if week else 30)
        assert found["GG", week] == (0, 0)
    assert forecast_weekly_orders(fact.limit(0), sellers, SINCE).count() == 0
