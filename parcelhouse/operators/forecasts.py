"""Weekly orders to expect from the sellers of each state, to book carrier capacity ahead.

Weeks of a single state are too few and too noisy to show a trend, so the trend comes from all orders together. Each
state then gets its recent share of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Weeks ahead that are forecast.
WEEKS = 13
#: Weeks of history behind the common trend, and behind each state's share of it.
TREND_WEEKS, SHARE_WEEKS = 52, 26


def forecast_weekly_orders(fact: DataFrame, dim_sellers: DataFrame, since: str, weeks: int = WEEKS) -> DataFrame:
    """`week_start`, `seller_state`, `forecast_orders` and `actual_orders` of `weeks` weeks from the Monday `since` on.

    There is a row for each week of every state with earlier orders, a null state included. Only orders before `since`
    are learnt from; those known from later on are counted beside the forecast. A state without recent orders is
    expected to have none.
    """
    first = F.trunc(F.lit(since).cast("date"), "week")
    ahead = F.floor(F.datediff(F.trunc("order_date", "week"), first) / 7).cast("int")
    sold = fact.where("order_date is not null").groupBy("seller_id", ahead.alias("ahead")).agg(F.count("*").alias("orders"))
    weekly = sold.join(dim_sellers.select("seller_id", "seller_state"), "seller_id").groupBy("seller_state", "ahead").agg(F.sum("orders").alias("orders"))

    total = weekly.where(F.col("ahead").between(-TREND_WEEKS, -1)).groupBy("ahead").agg(F.sum("orders").alias("orders"))
    slope = F.coalesce(F.regr_slope("orders", "ahead"), F.lit(0.0))
    recent = lambda column: F.sum(F.when(F.col("ahead").between(-SHARE_WEEKS, -1), F.col(column)))
    trend = total.agg(F.struct(slope.alias("slope"), F.avg("orders").alias("level"), F.avg("ahead").alias("middle"), recent("orders").alias("recent")).alias("trend"))

    later = F.when(F.col("ahead").between(0, weeks - 1), F.struct("ahead", "orders"))
    states = weekly.groupBy("seller_state").agg(F.min("ahead").alias("oldest"), recent("orders").alias("recent"), F.map_from_entries(F.collect_list(later)).alias("later"))
    rows = states.where("oldest < 0").withColumn("trend", trend.scalar()).withColumn("ahead", F.explode(F.sequence(F.lit(0), F.lit(weeks - 1))))
    expected = F.greatest(F.expr("trend.level + trend.slope * (ahead - trend.middle)"), F.lit(0.0))
    return rows.select(
        F.date_add(first, F.col("ahead") * 7).alias("week_start"),
        "seller_state",
        F.coalesce(expected * F.col("recent") / F.col("trend.recent"), F.lit(0.0)).alias("forecast_orders"),
        F.coalesce(F.expr("try_element_at(later, ahead)"), F.lit(0)).cast("long").alias("actual_orders"),
    )
