"""Totals taken before the dimension join: right for odd keys, and one row per key in the join."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from parcelhouse.operators.dimensions import totals_through_dimension


def totals():
    return {"orders": F.count(F.lit(1)), "paid": F.sum("price"), "prices": F.count("price")}


def test_repeated_unknown_and_null_keys(spark):
    rows = [("a", "1.10"), ("a", "2.20"), ("b", None), ("c", "5.00"), (None, "7.00"), ("gone", "9.00")]
    fact = spark.createDataFrame([(k, Decimal(p) if p else None) for k, p in rows], "seller_id string, price decimal(10,2)")
    sellers = spark.createDataFrame([("a", "X"), ("a", "X"), ("a", "Y"), ("b", "Z"), ("c", None), (None, "X")], "seller_id string, state string")
    found = {tuple(r) for r in totals_through_dimension(fact, sellers, "seller_id", "state", **totals()).collect()}
    assert found == {("X", 4, Decimal("6.60"), 4), ("Y", 2, Decimal("3.30"), 2), ("Z", 1, None, 0), (None, 1, Decimal("5.00"), 1)}


def test_one_row_per_key_reaches_the_join(spark):
    fact = spark.range(1000).selectExpr("cast(id % 3 as string) seller_id", "cast(1 as decimal(10,2)) price")
    sellers = spark.range(3).selectExpr("cast(id as string) seller_id", "concat('X', id) state")
    plan = totals_through_dimension(fact, sellers, "seller_id", "state", **totals())._jdf.queryExecution().optimizedPlan().toString()
    join = plan.index("Join Inner")
    assert "Aggregate [seller_id" in plan[join:] and "Aggregate [state" in plan[:join]
