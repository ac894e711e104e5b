"""Delivery dates to quote to customers: sooner than a cautious promise, yet kept about as often.

A lane leads from a seller's state to a customer's. The quote is the number of days within which the wanted share of
earlier orders on the lane arrived, pulled towards that of all orders where the lane has few.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Share of orders that should arrive by their quoted date.
KEPT = 0.89
#: Days after which nearly every order has arrived; younger history would lack its slow orders.
SETTLED_DAYS = 45
#: Orders of the overall pace that are added to each lane.
LANE_PRIOR = 500
#: Days quoted where neither history nor a promise tells any.
UNKNOWN_DAYS = 30


def _lanes(orders: DataFrame, order_items: DataFrame, customers: DataFrame, sellers: DataFrame) -> DataFrame:
    """Distinct `order_id`, `origin` and `destination`; an order of several sellers can have several."""
    homes = customers.groupBy("customer_id").agg(F.min(F.trim("customer_state")).alias("destination"))
    bases = sellers.groupBy("seller_id").agg(F.min(F.trim("seller_state")).alias("origin"))
    sold = order_items.select("order_id", "seller_id").distinct().join(bases, "seller_id")
    lanes = orders.select("order_id", "customer_id").distinct().join(homes, "customer_id").join(sold, "order_id")
    return lanes.select("order_id", "origin", "destination").distinct()


def _days_kept(days: DataFrame, share: float, *by: str) -> DataFrame:
    """Per group, the `pace` within which `share` of the orders arrived, and their number; `days` holds counts, not orders."""
    return days.groupBy(*by).agg(F.expr(f"percentile(days, {share}, orders)").alias("pace"), F.sum("orders").alias("orders"))


def quote_delivery_dates(
    orders: DataFrame, order_items: DataFrame, customers: DataFrame, sellers: DataFrame, since: str, share: float = KEPT
) -> DataFrame:
    """`order_id`, `quoted_date`, `promised_date` and `delivered_date` of each order row purchased from `since` on.

    Only purchases and deliveries known before `since` are learnt from, and a quote looks at nothing later than its
    order's purchase. An order on several lanes has the latest of their dates; one on none has the overall pace.
    """
    now = F.lit(since).cast("timestamp_ntz")
    lanes = _lanes(orders, order_items, customers, sellers)
    settled = orders.where((F.col("purchase_ts") < now - F.expr(f"INTERVAL {SETTLED_DAYS} DAYS")) & (F.col("delivered_ts") < now))
    past = settled.select("order_id", F.greatest(F.datediff("delivered_ts", "purchase_ts"), F.lit(0)).alias("days"))

    overall = _days_kept(past.groupBy("days").agg(F.count("*").alias("orders")), share).select("pace")
    by_lane = past.join(lanes, "order_id").groupBy("origin", "destination", "days").agg(F.count("*").alias("orders"))
    paces = _days_kept(by_lane, share, "origin", "destination").withColumn("overall", overall.scalar())
    pulled = (F.col("pace") * F.col("orders") + F.col("overall") * LANE_PRIOR) / (F.col("orders") + LANE_PRIOR)
    paces = paces.select("origin", "destination", pulled.alias("pace"))

    new = orders.where(F.col("purchase_ts") >= now)
    wanted = lanes.join(new.select("order_id").distinct(), "order_id", "left_semi").join(paces, ["origin", "destination"])
    quoted = new.join(wanted.groupBy("order_id").agg(F.max("pace").alias("pace")), "order_id", "left").withColumn("overall", overall.scalar())
    promised = F.datediff("estimated_delivery_ts", "purchase_ts").cast("double")
    days = F.greatest(F.coalesce("pace", "overall", promised, F.lit(float(UNKNOWN_DAYS))), F.lit(0.0))
    return quoted.select(
        "order_id",
        F.date_add(F.to_date("purchase_ts"), F.round(days).cast("int")).alias("quoted_date"),
        F.to_date("estimated_delivery_ts").alias("promised_date"),
        F.to_date("delivered_ts").alias("delivered_date"),
    )
