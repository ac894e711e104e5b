"""The risk that a new order arrives late, told from its promise and from how its sellers kept earlier ones.

A tight promise is broken more often than a generous one, so the share of late orders per number of promised days is
the start. Each seller then has a factor: late orders seen over late orders expected of those promises. Both are counts
over past orders, pulled towards the average where there are few.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelhouse.functions.expressions import elapsed
from parcelhouse.operators.gold import LATE, SECONDS_PER_DAY, sla_status_column

#: Promises beyond so many days count as equal.
LONGEST_PROMISE = 90
#: Days after the promise by which nearly every late order has come; younger history would lack its late orders.
SETTLED_DAYS = 30
#: Orders of average risk added to each promise, and expected late orders added to each seller.
PROMISE_PRIOR, SELLER_PRIOR = 5.0, 20.0


def _promise():
    """Whole days between purchase and promise; -1 where there is no promise."""
    days = F.floor(elapsed("purchase_ts", "estimated_delivery_ts", SECONDS_PER_DAY)).cast("int")
    return F.coalesce(F.least(F.greatest(days, F.lit(0)), F.lit(LONGEST_PROMISE)), F.lit(-1)).alias("promise")


def _settled_orders(orders: DataFrame, since: str) -> DataFrame:
    """Orders whose delivery was known at `since`: `order_id`, `promise` and `late` (1 or 0)."""
    now = F.lit(since).cast("timestamp_ntz")
    due = F.coalesce("estimated_delivery_ts", "purchase_ts")
    known = orders.where((F.col("purchase_ts") < now) & (F.col("delivered_ts") < now) & (due < now - F.expr(f"INTERVAL {SETTLED_DAYS} DAYS")))
    return known.select("order_id", _promise(), (sla_status_column() == LATE).cast("int").alias("late"))


def _late_share_by_promise(settled: DataFrame) -> DataFrame:
    """`promise` and `share` for every possible promise: late orders among those promised within a day of it."""
    counts = settled.groupBy("promise").agg(F.sum("late").alias("late"), F.count("*").alias("orders"))
    every = settled.sparkSession.range(-1, LONGEST_PROMISE + 1).select(F.col("id").cast("int").alias("promise"))
    # At most 92 rows: the windows see counts, not orders.
    near = Window.partitionBy(F.col("promise") < 0).orderBy("promise").rangeBetween(-1, 1)
    total = lambda c, over: F.coalesce(F.sum(c).over(over), F.lit(0))
    everything = Window.partitionBy()
    average = (total("late", everything) + 1) / (total("orders", everything) + 2)
    share = (total("late", near) + PROMISE_PRIOR * average) / (total("orders", near) + PROMISE_PRIOR)
    return every.join(counts, "promise", "left").select("promise", share.alias("share"))


def late_delivery_risk(orders: DataFrame, order_items: DataFrame, since: str) -> DataFrame:
    """Each order row purchased from `since` on: `late_probability` at its purchase and the `delivery_status` it came to.

    Only deliveries known before `since` are learnt from. An order of several sellers has the mean of their factors;
    orders without lines or with unknown sellers have the factor 1. Without any history every score is 0.5.
    """
    settled = _settled_orders(orders, since)
    shares = F.broadcast(_late_share_by_promise(settled))
    sold = order_items.where("seller_id IS NOT NULL").select("order_id", "seller_id").distinct()

    past = settled.join(shares, "promise").join(sold, "order_id").groupBy("seller_id")
    factor = (F.sum("late") + SELLER_PRIOR) / (F.sum("share") + SELLER_PRIOR)
    sellers = past.agg(factor.alias("factor"))

    new = orders.where(F.col("purchase_ts") >= F.lit(since).cast("timestamp_ntz"))
    new = new.select("order_id", _promise(), sla_status_column())
    ids = new.select("order_id").distinct()
    factors = sold.join(ids, "order_id", "left_semi").join(sellers, "seller_id", "left")
    factors = factors.groupBy("order_id").agg(F.avg(F.coalesce("factor", F.lit(1.0))).alias("factor"))
    probability = F.least(F.lit(1.0), F.col("share") * F.coalesce("factor", F.lit(1.0)))
    scored = new.join(shares, "promise").join(factors, "order_id", "left")
    return scored.select("order_id", probability.alias("late_probability"), "delivery_status")
