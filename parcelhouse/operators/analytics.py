"""Logistics analyses over the fact: revenue trends, SLA breaches, seller ranking, delays, freight, reviews, retention.

Every time series is aggregated first (one row per day or month) and only then
passed through an ordered window, so the single-partition windows here see a
few thousand rows at most, whatever the size of the fact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelhouse.functions.expressions import (
    as_count_decimal,
    cents,
    count_where,
    delivered,
    exact_ratio,
    hundred,
    month_text,
    percent,
    ratio,
    rounded_mean,
    share_of_total,
)
from parcelhouse.functions.reference_sql import exact_mean, exact_percent, exact_round_div
from parcelhouse.operators.dimensions import totals_through_dimension, with_dimension
from parcelhouse.operators.gold import LATE, ON_TIME

# Delay buckets in days past the promise: (label, lowest, highest); the last is open-ended.
DELAY_BUCKETS = (
    ("1-3 days late", 1, 3),
    ("4-7 days late", 4, 7),
    ("8-14 days late", 8, 14),
)
OPEN_DELAY_BUCKET = ("14+ days late", 14)

# Retention segments by number of orders per person.
ONE_TIME, TWO_ORDERS, LOYAL = "One-time buyer", "2 orders", "3+ orders (loyal)"


def monthly_revenue_growth(fact: DataFrame) -> DataFrame:
    """Orders and revenue per purchase month, with growth over the previous month that had orders."""
    monthly = fact.groupBy(month_text("order_date").alias("month")).agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("total_order_value").alias("revenue"),
    )
    by_month = Window.orderBy(F.col("month").asc_nulls_last())
    with_prev = monthly.withColumn("prev_month_revenue", F.lag("revenue").over(by_month))
    return with_prev.select(
        "month",
        "total_orders",
        F.col("revenue").cast("decimal(38,2)").alias("revenue"),
        F.col("prev_month_revenue").cast("decimal(38,2)").alias("prev_month_revenue"),
        exact_ratio(
            "(cast(revenue * 100 as decimal(38,0)) - cast(prev_month_revenue * 100 as decimal(38,0))) * 100",
            "cast(prev_month_revenue * 100 as decimal(38,0))",
            2,
        ).alias("revenue_growth_pct"),
    ).orderBy(F.col("month").asc_nulls_last())


def cumulative_revenue(fact: DataFrame) -> DataFrame:
    """Revenue per purchase date and its running total (a NULL date sorts last)."""
    daily = fact.groupBy("order_date").agg(F.sum("total_order_value").alias("daily_revenue"))
    running = Window.orderBy(F.col("order_date").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select(
        "order_date",
        F.col("daily_revenue").cast("decimal(38,2)").alias("daily_revenue"),
        F.sum("daily_revenue").over(running).cast("decimal(38,2)").alias("cumulative_revenue"),
    ).orderBy(F.col("order_date").asc_nulls_last())


def _delivered_with_sellers(fact: DataFrame, dim_sellers: DataFrame, *columns: str) -> DataFrame:
    rows = fact.where(delivered()).select("seller_id", "delivery_status", *columns)
    return with_dimension(rows, dim_sellers, "seller_id", ["seller_state"])


def sla_breach_by_seller_state(fact: DataFrame, dim_sellers: DataFrame) -> DataFrame:
    """Late orders as a share of delivered orders per seller state, worst first."""
    totals = {
        "total_orders": F.count(F.lit(1)),
        "late_orders": count_where(F.col("delivery_status") == LATE),
        "days": F.sum("total_delivery_days"),
        "timed_orders": F.count("total_delivery_days"),
    }
    by_state = totals_through_dimension(fact.where(delivered()), dim_sellers, "seller_id", "seller_state", **totals)
    return by_state.select(
        "seller_state",
        "total_orders",
        "late_orders",
        percent("late_orders", "total_orders").cast("decimal(38,2)").alias("sla_breach_rate_pct"),
        ratio("days", as_count_decimal("timed_orders"), 1).cast("decimal(38,1)").alias("avg_delivery_days"),
    ).orderBy(F.col("sla_breach_rate_pct").desc_nulls_first())


def seller_on_time_rates(fact: DataFrame, dim_sellers: DataFrame, min_orders_exclusive: int = 10) -> DataFrame:
    """On-time share of delivered orders per seller with more than ``min_orders_exclusive`` of them."""
    return (
        _delivered_with_sellers(fact, dim_sellers)
        .groupBy("seller_id", "seller_state")
        .agg(
            F.count(F.lit(1)).alias("total_orders"),
            count_where(F.col("delivery_status") == ON_TIME).alias("on_time_count"),
        )
        .where(F.col("total_orders") > min_orders_exclusive)
        .withColumn("on_time_rate", percent("on_time_count", "total_orders").cast("decimal(38,2)"))
    )


def top_sellers_per_state(
    fact: DataFrame, dim_sellers: DataFrame, min_orders_exclusive: int = 10, top_ranks: int = 5
) -> DataFrame:
    """Sellers with more than ``min_orders_exclusive`` delivered orders, dense-ranked by on-time rate in their state.

    Ties share a rank, so a state may return more than ``top_ranks`` sellers.
    The rank filter lets Spark cut each state to its top ranks before the
    shuffle on state (a window group limit), so a state with very many sellers
    does not gather them all into one task.
    """
    per_seller = seller_on_time_rates(fact, dim_sellers, min_orders_exclusive)
    in_state = Window.partitionBy("seller_state").orderBy(F.col("on_time_rate").desc_nulls_first())
    ranked = per_seller.withColumn("state_rank", F.dense_rank().over(in_state).cast("bigint"))
    return (
        ranked.where(F.col("state_rank") <= top_ranks)
        .select("seller_id", "seller_state", "total_orders", "on_time_count", "on_time_rate", "state_rank")
        .orderBy(F.col("seller_state").asc_nulls_last(), F.col("state_rank").asc_nulls_last())
    )


def delay_bucket_column(delay):
    bucket = None
    for label, low, high in DELAY_BUCKETS:
        cond = delay.between(low, high)
        bucket = F.when(cond, F.lit(label)) if bucket is None else bucket.when(cond, F.lit(label))
    label, above = OPEN_DELAY_BUCKET
    return bucket.when(delay > above, F.lit(label))


def delay_segmentation(fact: DataFrame) -> DataFrame:
    """Late orders with a duration, bucketed by days past the promise; delays in the gaps form a NULL bucket."""
    late = fact.where((F.col("delivery_status") == LATE) & F.col("total_delivery_days").isNotNull())
    delay = F.col("total_delivery_days") - F.col("promised_delivery_days")
    with_delay = late.select(delay.alias("delay"))
    return (
        with_delay.groupBy(delay_bucket_column(F.col("delay")).alias("delay_bucket"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            rounded_mean("delay", 1).cast("decimal(38,1)").alias("avg_delay_days"),
        )
        .orderBy(F.col("avg_delay_days").asc_nulls_last())
    )


def freight_share_by_category(fact: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Mean price, mean freight and freight as a percentage of price per category.

    The percentage is a ratio of the unrounded means,
    sum(freight) * count(price) * 100 / (count(freight) * sum(price)), rounded once.
    """
    totals = {
        "price": F.sum("product_price"),
        "price_n": F.count("product_price"),
        "freight": F.sum("freight_value"),
        "freight_n": F.count("freight_value"),
    }
    grouped = totals_through_dimension(fact, dim_products, "product_id", "category", **totals)
    return grouped.withColumns({"price_cents": cents("price"), "freight_cents": cents("freight")}).select(
        "category",
        ratio("price", as_count_decimal("price_n"), 2).cast("decimal(38,2)").alias("avg_product_price"),
        ratio("freight", as_count_decimal("freight_n"), 2).cast("decimal(38,2)").alias("avg_freight_cost"),
        exact_ratio("freight_cents * price_n * 100", "freight_n * price_cents", 2).alias("freight_as_pct_of_price"),
    )


def freight_to_price_by_category(fact: DataFrame, dim_products: DataFrame, top: int = 15) -> DataFrame:
    """The ``top`` categories by freight as a percentage of price."""
    shares = freight_share_by_category(fact, dim_products)
    return shares.orderBy(F.col("freight_as_pct_of_price").desc_nulls_first(), F.col("category").asc_nulls_last()).limit(top)


def review_by_delivery_status(fact: DataFrame) -> DataFrame:
    """Mean review score, orders and mean days for reviewed orders that were delivered on time or late."""
    reviewed = fact.where(F.col("avg_review_score").isNotNull() & (F.col("delivery_status") != "Not Delivered"))
    return reviewed.groupBy("delivery_status").agg(
        rounded_mean("avg_review_score", 2).cast("decimal(38,2)").alias("avg_review"),
        F.count(F.lit(1)).alias("orders"),
        rounded_mean("total_delivery_days", 1).cast("decimal(38,1)").alias("avg_days"),
    )


def customer_retention_segments(fact: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """People (customer_unique_id) grouped by how many orders they placed.

    Both grouping stages are algebraic counts, so even a person (or the NULL
    person) holding a large share of all orders is pre-aggregated before each shuffle.
    """
    joined = with_dimension(fact.select("customer_id"), dim_customers, "customer_id", ["customer_unique_id"])
    per_person = joined.groupBy("customer_unique_id").agg(F.count(F.lit(1)).alias("n"))
    n = F.col("n")
    segment = F.when(n == 1, F.lit(ONE_TIME)).when(n == 2, F.lit(TWO_ORDERS)).when(n >= 3, F.lit(LOYAL))
    segments = per_person.groupBy(segment.alias("customer_segment")).agg(F.count(F.lit(1)).alias("customers"))
    return segments.select("customer_segment", "customers", share_of_total("customers").cast("decimal(38,2)").alias("pct"))


def rolling_daily_orders(fact: DataFrame, window_rows: int = 7) -> DataFrame:
    """Orders per purchase date and their mean over this and the previous ``window_rows - 1`` dates with orders."""
    daily = fact.groupBy("order_date").agg(F.count(F.lit(1)).alias("orders"))
    frame = Window.orderBy(F.col("order_date").asc_nulls_last()).rowsBetween(-(window_rows - 1), Window.currentRow)
    return daily.select(
        "order_date",
        "orders",
        ratio(F.sum("orders").over(frame).cast("decimal(20,0)"), as_count_decimal(F.count("orders").over(frame)), 1)
        .cast("decimal(38,1)")
        .alias("rolling_7day_avg"),
    ).orderBy(F.col("order_date").asc_nulls_last())


def category_revenue_share(fact: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Revenue per category and its share of all matched category revenue, largest first."""
    revenue = F.sum("total_order_value")
    per_category = totals_through_dimension(fact, dim_products, "product_id", "category", category_revenue=revenue)
    with_total = per_category.withColumn("total_revenue", F.sum("category_revenue").over(Window.partitionBy()))
    return with_total.select(
        "category",
        F.col("category_revenue").cast("decimal(38,2)").alias("category_revenue"),
        exact_ratio(
            "cast(category_revenue * 100 as decimal(38,0)) * 100", "cast(total_revenue * 100 as decimal(38,0))", 2
        ).alias("pct_of_total_revenue"),
    ).orderBy(F.col("category_revenue").desc_nulls_first())


def monthly_sla_by_seller_state(fact: DataFrame, dim_sellers: DataFrame) -> DataFrame:
    """SLA breach rate per purchase month and seller state, over delivered orders."""
    joined = _delivered_with_sellers(fact, dim_sellers, "order_date")
    grouped = joined.groupBy(month_text("order_date").alias("month"), "seller_state").agg(
        F.count(F.lit(1)).alias("total_orders"),
        count_where(F.col("delivery_status") == LATE).alias("late_orders"),
    )
    return grouped.select(
        "month",
        "seller_state",
        "total_orders",
        "late_orders",
        percent("late_orders", "total_orders").cast("decimal(38,2)").alias("sla_breach_rate_pct"),
    ).orderBy(F.col("month").asc_nulls_last(), F.col("sla_breach_rate_pct").desc_nulls_first())


def delivery_days_by_customer_state(fact: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Mean total delivery days and orders per customer state, longest wait first."""
    timed = fact.where(F.col("total_delivery_days").isNotNull()).select("customer_id", "total_delivery_days")
    joined = with_dimension(timed, dim_customers, "customer_id", ["customer_state"])
    return (
        joined.groupBy("customer_state")
        .agg(
            rounded_mean("total_delivery_days", 1).cast("decimal(38,1)").alias("avg_delivery_days"),
            F.count(F.lit(1)).alias("orders"),
        )
        .orderBy(F.col("avg_delivery_days").desc_nulls_first())
    )


# KLL sketch size for the delivery-day percentiles: the normalized rank error is
# well under 0.5% at this size, against a 1% budget.
QUANTILE_SKETCH_K = 2000
# Slices for the two-level merge of per-state quantile sketches.
QUANTILE_SLICES = 256


def delivery_days_percentiles_by_state(
    fact: DataFrame, dim_sellers: DataFrame, k: int = QUANTILE_SKETCH_K, slices: int = QUANTILE_SLICES
) -> DataFrame:
    """Approximate median and 90th percentile of total delivery days per seller state, over delivered orders.

    Days are turned into exact integer hundredths and folded into KLL quantile
    sketches, whose quantiles are values that occur in the data. Sketches are
    merged in two levels, first per (state, slice of input partitions), then
    per state, so a state holding most of the orders never receives one sketch
    per input task in a single task. The order count is exact.
    """
    rows = fact.where(delivered() & F.col("total_delivery_days").isNotNull()).select("seller_id", "total_delivery_days")
    joined = with_dimension(rows, dim_sellers, "seller_id", ["seller_state"])
    hundredths = (F.col("total_delivery_days") * hundred()).cast("bigint")
    per_slice = joined.groupBy("seller_state", F.pmod(F.spark_partition_id(), F.lit(slices)).alias("__slice")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.kll_sketch_agg_bigint(hundredths, k).alias("sketch"),
    )
    per_state = per_slice.groupBy("seller_state").agg(
        F.sum("orders").alias("orders"),
        F.kll_merge_agg_bigint("sketch", k).alias("sketch"),
    )

    def quantile(q: float):
        value = F.kll_sketch_get_quantile_bigint(F.col("sketch"), F.lit(q))
        return (value.cast("decimal(20,0)") / hundred()).cast("decimal(12,2)")

    return per_state.select(
        "seller_state",
        F.col("orders").cast("bigint").alias("orders"),
        quantile(0.5).alias("median_days"),
        quantile(0.9).alias("p90_days"),
    )


# DuckDB reference SQL, over the layer CTEs.


def _cents_sql(c: str) -> str:
    return f"CAST(({c}) * 100 AS HUGEINT)"


MONTHLY_REVENUE_GROWTH_SQL = f"""
SELECT month, total_orders, revenue, prev_month_revenue,
       {exact_round_div(f"({_cents_sql('revenue')} - {_cents_sql('prev_month_revenue')}) * 100", _cents_sql("prev_month_revenue"), 2)}
         AS revenue_growth_pct
FROM (
  SELECT month, total_orders, revenue,
         LAG(revenue) OVER (ORDER BY month ASC NULLS LAST) AS prev_month_revenue
  FROM (SELECT strftime(order_date, '%Y-%m') AS month, COUNT(*) AS total_orders,
               CAST(SUM(total_order_value) AS DECIMAL(38,2)) AS revenue
        FROM fact_logistics GROUP BY 1)
)
ORDER BY month ASC NULLS LAST
"""

CUMULATIVE_REVENUE_SQL = """
SELECT order_date, daily_revenue,
       CAST(SUM(daily_revenue) OVER (ORDER BY order_date ASC NULLS LAST
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2))
         AS cumulative_revenue
FROM (SELECT order_date, CAST(SUM(total_order_value) AS DECIMAL(38,2)) AS daily_revenue
      FROM fact_logistics GROUP BY order_date)
ORDER BY order_date ASC NULLS LAST
"""

SLA_BREACH_BY_SELLER_STATE_SQL = f"""
SELECT s.seller_state, COUNT(*) AS total_orders,
       COUNT(*) FILTER (WHERE f.delivery_status = 'Late') AS late_orders,
       {exact_percent("COUNT(*) FILTER (WHERE f.delivery_status = 'Late')", "COUNT(*)")} AS sla_breach_rate_pct,
       CAST({exact_mean("f.total_delivery_days", 2, 1)} AS DECIMAL(38,1)) AS avg_delivery_days
FROM fact_logistics f JOIN dim_sellers s ON f.seller_id = s.seller_id
WHERE f.delivery_status IN ('On Time', 'Late')
GROUP BY s.seller_state
ORDER BY sla_breach_rate_pct DESC NULLS FIRST
"""

TOP_SELLERS_PER_STATE_SQL = f"""
SELECT seller_id, seller_state, total_orders, on_time_count, on_time_rate, state_rank
FROM (
  SELECT *, CAST(DENSE_RANK() OVER (PARTITION BY seller_state ORDER BY on_time_rate DESC NULLS FIRST) AS BIGINT)
              AS state_rank
  FROM (
    SELECT f.seller_id, s.seller_state, COUNT(*) AS total_orders,
           COUNT(*) FILTER (WHERE f.delivery_status = 'On Time') AS on_time_count,
           {exact_percent("COUNT(*) FILTER (WHERE f.delivery_status = 'On Time')", "COUNT(*)")} AS on_time_rate
    FROM fact_logistics f JOIN dim_sellers s ON f.seller_id = s.seller_id
    WHERE f.delivery_status IN ('On Time', 'Late')
    GROUP BY f.seller_id, s.seller_state
    HAVING COUNT(*) > 10
  )
)
WHERE state_rank <= 5
ORDER BY seller_state ASC NULLS LAST, state_rank
"""

DELAY_SEGMENTATION_SQL = f"""
SELECT delay_bucket, COUNT(*) AS orders, CAST({exact_mean("delay", 2, 1)} AS DECIMAL(38,1)) AS avg_delay_days
FROM (
  SELECT delay,
         CASE WHEN delay BETWEEN 1 AND 3 THEN '1-3 days late'
              WHEN delay BETWEEN 4 AND 7 THEN '4-7 days late'
              WHEN delay BETWEEN 8 AND 14 THEN '8-14 days late'
              WHEN delay > 14 THEN '14+ days late' END AS delay_bucket
  FROM (SELECT total_delivery_days - promised_delivery_days AS delay FROM fact_logistics
        WHERE delivery_status = 'Late' AND total_delivery_days IS NOT NULL)
)
GROUP BY delay_bucket
ORDER BY avg_delay_days ASC NULLS LAST
"""

FREIGHT_TO_PRICE_BY_CATEGORY_SQL = f"""
SELECT p.category,
       CAST({exact_mean("f.product_price", 2, 2)} AS DECIMAL(38,2)) AS avg_product_price,
       CAST({exact_mean("f.freight_value", 2, 2)} AS DECIMAL(38,2)) AS avg_freight_cost,
       {exact_round_div(f"{_cents_sql('SUM(f.freight_value)')} * COUNT(f.product_price) * 100",
                        f"COUNT(f.freight_value) * {_cents_sql('SUM(f.product_price)')}", 2)} AS freight_as_pct_of_price
FROM fact_logistics f JOIN dim_products p ON f.product_id = p.product_id
GROUP BY p.category
ORDER BY freight_as_pct_of_price DESC NULLS FIRST, p.category ASC NULLS LAST
LIMIT 15
"""

REVIEW_BY_DELIVERY_STATUS_SQL = f"""
SELECT delivery_status, CAST({exact_mean("avg_review_score", 1, 2)} AS DECIMAL(38,2)) AS avg_review,
       COUNT(*) AS orders, CAST({exact_mean("total_delivery_days", 2, 1)} AS DECIMAL(38,1)) AS avg_days
FROM fact_logistics
WHERE avg_review_score IS NOT NULL AND delivery_status <> 'Not Delivered'
GROUP BY delivery_status
"""

CUSTOMER_RETENTION_SEGMENTS_SQL = f"""
SELECT customer_segment, customers, {exact_percent("customers", "SUM(customers) OVER ()")} AS pct
FROM (
  SELECT CASE WHEN n = 1 THEN 'One-time buyer' WHEN n = 2 THEN '2 orders' WHEN n >= 3 THEN '3+ orders (loyal)' END
           AS customer_segment,
         COUNT(*) AS customers
  FROM (SELECT c.customer_unique_id, COUNT(*) AS n
        FROM fact_logistics f JOIN dim_customers c ON f.customer_id = c.customer_id
        GROUP BY c.customer_unique_id)
  GROUP BY 1
)
"""

ROLLING_DAILY_ORDERS_SQL = f"""
SELECT order_date, orders,
       CAST({exact_round_div("SUM(orders) OVER w", "COUNT(orders) OVER w", 1)} AS DECIMAL(38,1)) AS rolling_7day_avg
FROM (SELECT order_date, COUNT(*) AS orders FROM fact_logistics GROUP BY order_date)
WINDOW w AS (ORDER BY order_date ASC NULLS LAST ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
ORDER BY order_date ASC NULLS LAST
"""

CATEGORY_REVENUE_SHARE_SQL = f"""
SELECT category, category_revenue,
       {exact_round_div(f"{_cents_sql('category_revenue')} * 100", _cents_sql("SUM(category_revenue) OVER ()"), 2)}
         AS pct_of_total_revenue
FROM (SELECT p.category, CAST(SUM(f.total_order_value) AS DECIMAL(38,2)) AS category_revenue
      FROM fact_logistics f JOIN dim_products p ON f.product_id = p.product_id
      GROUP BY p.category)
ORDER BY category_revenue DESC NULLS FIRST
"""

MONTHLY_SLA_BY_SELLER_STATE_SQL = f"""
SELECT strftime(f.order_date, '%Y-%m') AS month, s.seller_state, COUNT(*) AS total_orders,
       COUNT(*) FILTER (WHERE f.delivery_status = 'Late') AS late_orders,
       {exact_percent("COUNT(*) FILTER (WHERE f.delivery_status = 'Late')", "COUNT(*)")} AS sla_breach_rate_pct
FROM fact_logistics f JOIN dim_sellers s ON f.seller_id = s.seller_id
WHERE f.delivery_status IN ('On Time', 'Late')
GROUP BY 1, 2
ORDER BY month ASC NULLS LAST, sla_breach_rate_pct DESC NULLS FIRST
"""

DELIVERY_DAYS_BY_CUSTOMER_STATE_SQL = f"""
SELECT c.customer_state, CAST({exact_mean("f.total_delivery_days", 2, 1)} AS DECIMAL(38,1)) AS avg_delivery_days,
       COUNT(*) AS orders
FROM fact_logistics f JOIN dim_customers c ON f.customer_id = c.customer_id
WHERE f.total_delivery_days IS NOT NULL
GROUP BY c.customer_state
ORDER BY avg_delivery_days DESC NULLS FIRST
"""


# Further analyses: where in the chain time is lost, and when.


def stage_durations_by_seller_state(fact: DataFrame, dim_sellers: DataFrame) -> DataFrame:
    """Mean time per stage (approval, seller dispatch, carrier transit, total) per seller state, delivered orders.

    Splits the delivery time into the part the seller controls (approval to
    carrier pickup) and the carrier's part (pickup to delivery); states whose
    sellers dispatch slowest come first.
    """
    joined = _delivered_with_sellers(fact, dim_sellers, "approval_hours", "dispatch_days", "transit_days", "total_delivery_days")
    return (
        joined.groupBy("seller_state")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            rounded_mean("approval_hours", 2).cast("decimal(38,2)").alias("avg_approval_hours"),
            rounded_mean("dispatch_days", 2).cast("decimal(38,2)").alias("avg_dispatch_days"),
            rounded_mean("transit_days", 2).cast("decimal(38,2)").alias("avg_transit_days"),
            rounded_mean("total_delivery_days", 2).cast("decimal(38,2)").alias("avg_total_delivery_days"),
        )
        .orderBy(F.col("avg_dispatch_days").desc_nulls_first())
    )


def handover_breach_by_seller_state(orders: DataFrame, order_items: DataFrame, dim_sellers: DataFrame) -> DataFrame:
    """Order lines handed to the carrier after the seller's shipping deadline, per seller state.

    Every cleaned line with a deadline meets its order's carrier pickup time;
    a pickup later than the deadline is a late handover. The margin is the mean
    of (deadline - pickup) in hours, positive when lines go out early.
    """
    lines = order_items.where(F.col("shipping_limit_ts").isNotNull()).select("order_id", "seller_id", "shipping_limit_ts")
    picked = orders.where(F.col("carrier_pickup_ts").isNotNull()).select("order_id", "carrier_pickup_ts")
    joined = with_dimension(lines.join(picked, "order_id"), dim_sellers, "seller_id", ["seller_state"])
    margin_seconds = (F.col("shipping_limit_ts") - F.col("carrier_pickup_ts")).cast("decimal(18,6)")
    grouped = joined.groupBy("seller_state").agg(
        F.count(F.lit(1)).alias("lines"),
        count_where(F.col("carrier_pickup_ts") > F.col("shipping_limit_ts")).alias("late_handovers"),
        F.sum(margin_seconds).alias("margin_seconds"),
    )
    return grouped.select(
        "seller_state",
        "lines",
        "late_handovers",
        percent("late_handovers", "lines").cast("decimal(38,2)").alias("handover_breach_pct"),
        ratio(F.col("margin_seconds"), as_count_decimal("lines") * F.lit(3600).cast("decimal(4,0)"), 2)
        .cast("decimal(38,2)")
        .alias("avg_handover_margin_hours"),
    ).orderBy(F.col("handover_breach_pct").desc_nulls_first())


def carrier_handover_by_seller(orders: DataFrame, order_items: DataFrame, dim_sellers: DataFrame) -> DataFrame:
    """Share of order lines handed to the carrier after the deadline, per seller with more than ten such lines."""
    lines = order_items.where(F.col("shipping_limit_ts").isNotNull()).select("order_id", "seller_id", "shipping_limit_ts")
    picked = orders.where(F.col("carrier_pickup_ts").isNotNull()).select("order_id", "carrier_pickup_ts")
    joined = with_dimension(lines.join(picked, "order_id"), dim_sellers, "seller_id", ["seller_state"])
    grouped = joined.groupBy("seller_id", "seller_state").agg(
        F.count(F.lit(1)).alias("total_lines"),
        count_where(F.col("carrier_pickup_ts") > F.col("shipping_limit_ts")).alias("late_lines"),
    )
    breach = percent("late_lines", "total_lines").cast("decimal(38,2)").alias("handover_breach_pct")
    return grouped.where("total_lines > 10").select("*", breach).orderBy(F.col("handover_breach_pct").desc())


def order_payment_reconciliation(order_items: DataFrame, payments: DataFrame) -> DataFrame:
    """Orders whose payments differ from the price and freight of all their lines, or that lack one of the two."""
    value = F.sum(F.col("price") + F.coalesce("freight_value", F.lit(0))).cast("decimal(38,2)")
    valued = order_items.groupBy("order_id").agg(value.alias("order_value"))
    both = valued.join(payments.select("order_id", "total_payment"), "order_id", "full")
    difference = (F.col("total_payment") - F.col("order_value")).cast("decimal(38,2)").alias("difference")
    return both.where(~F.col("order_value").eqNullSafe(F.col("total_payment"))).select("*", difference)


def orders_by_weekday(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Orders, delivered orders, on-time share and mean delivery days by purchase day of week (0 = Sunday).

    Reads the calendar dimension; it holds one row per date, so the join
    neither drops nor repeats a dated order.
    """
    joined = fact.select("order_date", "delivery_status", "total_delivery_days").join(
        dim_date.select("order_date", "day_of_week"), "order_date"
    )
    grouped = joined.groupBy("day_of_week").agg(
        F.count(F.lit(1)).alias("orders"),
        count_where(delivered()).alias("delivered_orders"),
        count_where(F.col("delivery_status") == ON_TIME).alias("on_time"),
        rounded_mean("total_delivery_days", 1).cast("decimal(38,1)").alias("avg_delivery_days"),
    )
    return grouped.select(
        "day_of_week",
        "orders",
        "delivered_orders",
        percent("on_time", "delivered_orders").cast("decimal(38,2)").alias("on_time_pct"),
        "avg_delivery_days",
    ).orderBy("day_of_week")


STAGE_DURATIONS_BY_SELLER_STATE_SQL = f"""
SELECT s.seller_state, COUNT(*) AS orders,
       {exact_mean("f.approval_hours", 2, 2)} AS avg_approval_hours,
       {exact_mean("f.dispatch_days", 2, 2)} AS avg_dispatch_days,
       {exact_mean("f.transit_days", 2, 2)} AS avg_transit_days,
       {exact_mean("f.total_delivery_days", 2, 2)} AS avg_total_delivery_days
FROM fact_logistics f JOIN dim_sellers s ON f.seller_id = s.seller_id
WHERE f.delivery_status IN ('On Time', 'Late')
GROUP BY s.seller_state
ORDER BY avg_dispatch_days DESC NULLS FIRST
"""

HANDOVER_BREACH_BY_SELLER_STATE_SQL = f"""
SELECT s.seller_state, COUNT(*) AS lines,
       COUNT(*) FILTER (WHERE o.carrier_pickup_ts > i.shipping_limit_ts) AS late_handovers,
       {exact_percent("COUNT(*) FILTER (WHERE o.carrier_pickup_ts > i.shipping_limit_ts)", "COUNT(*)")} AS handover_breach_pct,
       {exact_round_div("SUM(epoch_us(i.shipping_limit_ts) - epoch_us(o.carrier_pickup_ts))", "COUNT(*) * 3600000000", 2)}
         AS avg_handover_margin_hours
FROM silver_order_items i
JOIN silver_orders o ON i.order_id = o.order_id
JOIN dim_sellers s ON i.seller_id = s.seller_id
WHERE i.shipping_limit_ts IS NOT NULL AND o.carrier_pickup_ts IS NOT NULL
GROUP BY s.seller_state
ORDER BY handover_breach_pct DESC NULLS FIRST
"""

CARRIER_HANDOVER_BY_SELLER_SQL = f"""
SELECT i.seller_id, s.seller_state, COUNT(*) AS total_lines,
       COUNT(*) FILTER (WHERE o.carrier_pickup_ts > i.shipping_limit_ts) AS late_lines,
       {exact_percent("COUNT(*) FILTER (WHERE o.carrier_pickup_ts > i.shipping_limit_ts)", "COUNT(*)")} AS handover_breach_pct
FROM silver_order_items i
JOIN silver_orders o ON i.order_id = o.order_id
JOIN dim_sellers s ON i.seller_id = s.seller_id
WHERE i.shipping_limit_ts IS NOT NULL AND o.carrier_pickup_ts IS NOT NULL
GROUP BY i.seller_id, s.seller_state
HAVING COUNT(*) > 10
ORDER BY handover_breach_pct DESC
"""

ORDER_PAYMENT_RECONCILIATION_SQL = """
SELECT order_id, v.order_value, p.total_payment, CAST(p.total_payment - v.order_value AS DECIMAL(38,2)) AS difference
FROM (SELECT order_id, CAST(SUM(price + COALESCE(freight_value, 0)) AS DECIMAL(38,2)) AS order_value
      FROM silver_order_items GROUP BY order_id) v
FULL JOIN silver_payments p USING (order_id)
WHERE v.order_value IS DISTINCT FROM p.total_payment
"""

ORDERS_BY_WEEKDAY_SQL = f"""
SELECT d.day_of_week, COUNT(*) AS orders,
       COUNT(*) FILTER (WHERE f.delivery_status IN ('On Time', 'Late')) AS delivered_orders,
       {exact_percent("COUNT(*) FILTER (WHERE f.delivery_status = 'On Time')",
                      "COUNT(*) FILTER (WHERE f.delivery_status IN ('On Time', 'Late'))")} AS on_time_pct,
       CAST({exact_mean("f.total_delivery_days", 2, 1)} AS DECIMAL(38,1)) AS avg_delivery_days
FROM fact_logistics f JOIN dim_date d ON f.order_date = d.order_date
GROUP BY d.day_of_week
ORDER BY d.day_of_week
"""


# Product weight bands in grams: (label, lowest exclusive, highest inclusive), in order.
# A weight of 0 stands for an unknown weight (silver sets missing weights to 0).
WEIGHT_BANDS = (
    ("up to 500 g", 0, 500),
    ("500 g to 2 kg", 500, 2000),
    ("2 kg to 10 kg", 2000, 10000),
)
OPEN_WEIGHT_BAND = ("over 10 kg", 10000)
UNKNOWN_WEIGHT = "unknown weight"


def weight_band_columns(weight):
    """(label, position) of a weight's band; positions order the bands from light to heavy."""
    label = F.when(weight <= 0, F.lit(UNKNOWN_WEIGHT))
    position = F.when(weight <= 0, F.lit(0))
    for i, (name, low, high) in enumerate(WEIGHT_BANDS, start=1):
        cond = (weight > low) & (weight <= high)
        label, position = label.when(cond, F.lit(name)), position.when(cond, F.lit(i))
    name, above = OPEN_WEIGHT_BAND
    label = label.when(weight > above, F.lit(name))
    position = position.when(weight > above, F.lit(len(WEIGHT_BANDS) + 1))
    return label, position


def freight_by_weight_band(fact: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Mean price, mean freight and freight as a percentage of price per product weight band, light to heavy.

    Shows whether heavy, bulky items drive freight cost. The percentage is the
    ratio of the unrounded means, as in the per-category freight analysis.
    """
    joined = with_dimension(fact.select("product_id", "product_price", "freight_value"), dim_products, "product_id", ["weight_g"])
    label, position = weight_band_columns(F.col("weight_g"))
    grouped = joined.groupBy(label.alias("weight_band"), position.alias("band_position")).agg(
        F.count(F.lit(1)).alias("orders"),
        rounded_mean("product_price", 2).cast("decimal(38,2)").alias("avg_product_price"),
        rounded_mean("freight_value", 2).cast("decimal(38,2)").alias("avg_freight_cost"),
        F.sum(cents("freight_value")).alias("freight_cents"),
        F.count("freight_value").alias("freight_n"),
        F.sum(cents("product_price")).alias("price_cents"),
        F.count("product_price").alias("price_n"),
    )
    return grouped.orderBy(F.col("band_position").asc_nulls_last()).select(
        "weight_band",
        "orders",
        "avg_product_price",
        "avg_freight_cost",
        exact_ratio("freight_cents * price_n * 100", "freight_n * price_cents", 2).alias("freight_as_pct_of_price"),
    )


ON_TIME_BUCKET = "on time"


def review_score_by_delay_bucket(fact: DataFrame) -> DataFrame:
    """Mean review score of delivered, reviewed orders: on time, and late by delay bucket.

    Late orders use the delay buckets of the delay segmentation (delays in the
    gaps and unknown delays form a NULL bucket); the rows are ordered by their
    mean days past the promise, so the score can be read as lateness grows.
    """
    rows = fact.where(delivered() & F.col("avg_review_score").isNotNull())
    delay = F.col("total_delivery_days") - F.col("promised_delivery_days")
    bucket = F.when(F.col("delivery_status") == ON_TIME, F.lit(ON_TIME_BUCKET)).otherwise(delay_bucket_column(delay))
    return (
        rows.select(bucket.alias("delivery_bucket"), delay.alias("delay"), "avg_review_score")
        .groupBy("delivery_bucket")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            rounded_mean("avg_review_score", 2).cast("decimal(38,2)").alias("avg_review"),
            rounded_mean("delay", 1).cast("decimal(38,1)").alias("avg_delay_days"),
        )
        .orderBy(F.col("avg_delay_days").asc_nulls_last())
    )


FREIGHT_BY_WEIGHT_BAND_SQL = f"""
SELECT weight_band, orders, avg_product_price, avg_freight_cost, freight_as_pct_of_price FROM (
  SELECT CASE WHEN p.weight_g <= 0 THEN 'unknown weight'
              WHEN p.weight_g <= 500 THEN 'up to 500 g'
              WHEN p.weight_g <= 2000 THEN '500 g to 2 kg'
              WHEN p.weight_g <= 10000 THEN '2 kg to 10 kg'
              ELSE 'over 10 kg' END AS weight_band,
         MIN(CASE WHEN p.weight_g <= 0 THEN 0 WHEN p.weight_g <= 500 THEN 1 WHEN p.weight_g <= 2000 THEN 2
                  WHEN p.weight_g <= 10000 THEN 3 ELSE 4 END) AS band_position,
         COUNT(*) AS orders,
         CAST({exact_mean("f.product_price", 2, 2)} AS DECIMAL(38,2)) AS avg_product_price,
         CAST({exact_mean("f.freight_value", 2, 2)} AS DECIMAL(38,2)) AS avg_freight_cost,
         {exact_round_div(f"{_cents_sql('SUM(f.freight_value)')} * COUNT(f.product_price) * 100",
                          f"COUNT(f.freight_value) * {_cents_sql('SUM(f.product_price)')}", 2)} AS freight_as_pct_of_price
  FROM fact_logistics f JOIN dim_products p ON f.product_id = p.product_id
  GROUP BY 1
)
ORDER BY band_position
"""

REVIEW_SCORE_BY_DELAY_BUCKET_SQL = f"""
SELECT delivery_bucket, COUNT(*) AS orders,
       CAST({exact_mean("avg_review_score", 1, 2)} AS DECIMAL(38,2)) AS avg_review,
       CAST({exact_mean("delay", 2, 1)} AS DECIMAL(38,1)) AS avg_delay_days
FROM (
  SELECT avg_review_score, total_delivery_days - promised_delivery_days AS delay,
         CASE WHEN delivery_status = 'On Time' THEN 'on time'
              WHEN total_delivery_days - promised_delivery_days BETWEEN 1 AND 3 THEN '1-3 days late'
              WHEN total_delivery_days - promised_delivery_days BETWEEN 4 AND 7 THEN '4-7 days late'
              WHEN total_delivery_days - promised_delivery_days BETWEEN 8 AND 14 THEN '8-14 days late'
              WHEN total_delivery_days - promised_delivery_days > 14 THEN '14+ days late' END AS delivery_bucket
  FROM fact_logistics
  WHERE delivery_status IN ('On Time', 'Late') AND avg_review_score IS NOT NULL
)
GROUP BY delivery_bucket
ORDER BY avg_delay_days ASC NULLS LAST
"""


def delivery_lanes(fact: DataFrame, dim_sellers: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Delivered orders per lane (seller state to customer state): volume, transit and total days, lateness.

    Both dimension joins are inner joins on their ids; a lane holding most of
    the orders is pre-aggregated map-side like any other group. Slowest lanes first.
    """
    rows = fact.where(delivered()).select("seller_id", "customer_id", "delivery_status", "transit_days", "total_delivery_days")
    joined = with_dimension(with_dimension(rows, dim_sellers, "seller_id", ["seller_state"]), dim_customers, "customer_id", ["customer_state"])
    grouped = joined.groupBy("seller_state", "customer_state").agg(
        F.count(F.lit(1)).alias("orders"),
        rounded_mean("transit_days", 2).cast("decimal(38,2)").alias("avg_transit_days"),
        rounded_mean("total_delivery_days", 1).cast("decimal(38,1)").alias("avg_delivery_days"),
        count_where(F.col("delivery_status") == LATE).alias("late_orders"),
    )
    return grouped.select(
        "seller_state",
        "customer_state",
        "orders",
        "avg_transit_days",
        "avg_delivery_days",
        "late_orders",
        percent("late_orders", "orders").cast("decimal(38,2)").alias("late_pct"),
    ).orderBy(F.col("avg_delivery_days").desc_nulls_first())


DELIVERY_LANES_SQL = f"""
SELECT s.seller_state, c.customer_state, COUNT(*) AS orders,
       {exact_mean("f.transit_days", 2, 2)} AS avg_transit_days,
       CAST({exact_mean("f.total_delivery_days", 2, 1)} AS DECIMAL(38,1)) AS avg_delivery_days,
       COUNT(*) FILTER (WHERE f.delivery_status = 'Late') AS late_orders,
       {exact_percent("COUNT(*) FILTER (WHERE f.delivery_status = 'Late')", "COUNT(*)")} AS late_pct
FROM fact_logistics f
JOIN dim_sellers s ON f.seller_id = s.seller_id
JOIN dim_customers c ON f.customer_id = c.customer_id
WHERE f.delivery_status IN ('On Time', 'Late')
GROUP BY s.seller_state, c.customer_state
ORDER BY avg_delivery_days DESC NULLS FIRST
"""


def seller_scorecard_trend(fact: DataFrame, dim_sellers: DataFrame) -> DataFrame:
    """The seller scorecard per purchase month: volume, late count, breach rate and review per seller and month.

    Like the scorecard, all orders count in the denominator of the breach
    rate; grouping is by (seller, state, month), so a seller with most of the
    volume is pre-aggregated map-side. Ordered by seller, state and month.
    """
    rows = fact.select("seller_id", "order_date", "delivery_status", "total_delivery_days", "avg_review_score")
    joined = with_dimension(rows, dim_sellers, "seller_id", ["seller_state"])
    grouped = joined.groupBy("seller_id", "seller_state", month_text("order_date").alias("month")).agg(
        F.count(F.lit(1)).alias("total_orders"),
        count_where(F.col("delivery_status") == LATE).alias("late_count"),
        rounded_mean("total_delivery_days", 1).cast("decimal(38,1)").alias("avg_delivery_days"),
        rounded_mean("avg_review_score", 2).cast("decimal(38,2)").alias("avg_review"),
    )
    return grouped.select(
        "seller_id",
        "seller_state",
        "month",
        "total_orders",
        "late_count",
        percent("late_count", "total_orders").cast("decimal(38,2)").alias("breach_rate_pct"),
        "avg_delivery_days",
        "avg_review",
    ).orderBy(F.col("seller_id").asc_nulls_last(), F.col("seller_state").asc_nulls_last(), F.col("month").asc_nulls_last())


SELLER_SCORECARD_TREND_SQL = f"""
SELECT f.seller_id, s.seller_state, strftime(f.order_date, '%Y-%m') AS month, COUNT(*) AS total_orders,
       COUNT(*) FILTER (WHERE f.delivery_status = 'Late') AS late_count,
       {exact_percent("COUNT(*) FILTER (WHERE f.delivery_status = 'Late')", "COUNT(*)")} AS breach_rate_pct,
       CAST({exact_mean("f.total_delivery_days", 2, 1)} AS DECIMAL(38,1)) AS avg_delivery_days,
       CAST({exact_mean("f.avg_review_score", 1, 2)} AS DECIMAL(38,2)) AS avg_review
FROM fact_logistics f JOIN dim_sellers s ON f.seller_id = s.seller_id
GROUP BY f.seller_id, s.seller_state, 3
ORDER BY f.seller_id, s.seller_state NULLS LAST, month NULLS LAST
"""


def approval_delay_by_payment_type(fact: DataFrame, payments: DataFrame) -> DataFrame:
    """Mean approval hours and dispatch days, and the on-time share of delivered orders, per payment type.

    Payment types come from the per-order payment summary (the alphabetically
    greatest type of the order); orders without a payment row drop out. Shows
    whether slow-clearing payment methods hold orders back before dispatch.
    """
    typed = fact.select("order_id", "approval_hours", "dispatch_days", "delivery_status").join(
        payments.select("order_id", "payment_type"), "order_id"
    )
    grouped = typed.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("orders"),
        rounded_mean("approval_hours", 2).cast("decimal(38,2)").alias("avg_approval_hours"),
        rounded_mean("dispatch_days", 2).cast("decimal(38,2)").alias("avg_dispatch_days"),
        count_where(delivered()).alias("delivered_orders"),
        count_where(F.col("delivery_status") == ON_TIME).alias("on_time"),
    )
    return grouped.select(
        "payment_type",
        "orders",
        "avg_approval_hours",
        "avg_dispatch_days",
        percent("on_time", "delivered_orders").cast("decimal(38,2)").alias("on_time_pct"),
    ).orderBy(F.col("avg_approval_hours").desc_nulls_first())


def late_delivery_repeat_purchase(fact: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """How often people order again after an on-time versus a late first delivery.

    Per person (customer_unique_id; NULL is one group): the status of their
    first delivered order (earliest purchase date, orders without a date last,
    then smallest order id) and whether they have more than one order of any
    status; people with no delivered order are left out. The first order is
    found with ``min_by`` in an aggregate, so every person, however many orders
    they hold, is combined map-side before the shuffle.
    """
    joined = with_dimension(fact.select("customer_id", "order_id", "order_date", "delivery_status"), dim_customers, "customer_id", ["customer_unique_id"])
    first_key = F.struct(F.col("order_date").isNull(), F.col("order_date"), F.col("order_id"))
    per_person = joined.groupBy("customer_unique_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.min_by(F.when(delivered(), F.col("delivery_status")), F.when(delivered(), first_key)).alias("first_delivery_status"),
    )
    grouped = per_person.where(F.col("first_delivery_status").isNotNull()).groupBy("first_delivery_status").agg(
        F.count(F.lit(1)).alias("people"),
        count_where(F.col("orders") >= 2).alias("repeat_people"),
    )
    return grouped.select(
        "first_delivery_status",
        "people",
        "repeat_people",
        percent("repeat_people", "people").cast("decimal(38,2)").alias("repeat_pct"),
    ).orderBy("first_delivery_status")


APPROVAL_DELAY_BY_PAYMENT_TYPE_SQL = f"""
SELECT p.payment_type, COUNT(*) AS orders,
       {exact_mean("f.approval_hours", 2, 2)} AS avg_approval_hours,
       {exact_mean("f.dispatch_days", 2, 2)} AS avg_dispatch_days,
       {exact_percent("COUNT(*) FILTER (WHERE f.delivery_status = 'On Time')",
                      "COUNT(*) FILTER (WHERE f.delivery_status IN ('On Time', 'Late'))")} AS on_time_pct
FROM fact_logistics f JOIN silver_payments p ON f.order_id = p.order_id
GROUP BY p.payment_type
ORDER BY avg_approval_hours DESC NULLS FIRST
"""

LATE_DELIVERY_REPEAT_PURCHASE_SQL = f"""
SELECT first_delivery_status, COUNT(*) AS people, COUNT(*) FILTER (WHERE orders >= 2) AS repeat_people,
       {exact_percent("COUNT(*) FILTER (WHERE orders >= 2)", "COUNT(*)")} AS repeat_pct
FROM (
  SELECT c.customer_unique_id, COUNT(*) AS orders,
         FIRST(CASE WHEN f.delivery_status IN ('On Time', 'Late') THEN f.delivery_status END
               ORDER BY CASE WHEN f.delivery_status IN ('On Time', 'Late') THEN 0 ELSE 1 END,
                        f.order_date IS NULL, f.order_date, f.order_id) AS first_delivery_status
  FROM fact_logistics f JOIN dim_customers c ON f.customer_id = c.customer_id
  GROUP BY c.customer_unique_id
)
WHERE first_delivery_status IS NOT NULL
GROUP BY first_delivery_status
ORDER BY first_delivery_status
"""


def open_orders_by_day(orders: DataFrame) -> DataFrame:
    """Orders open at the end of each day: waiting for the seller, in transit, and past their promise.

    Canceled and unavailable orders are left out, as nothing tells when they
    were closed. Each order adds one to a count on the day it enters a state and takes
    it back on the day of delivery, so orders shrink to one row per day before the
    shuffle and the running sums are over days. Days without any event repeat
    the day before, up to the last purchase date.
    """
    times = {"bought": "purchase_ts", "pickup": "carrier_pickup_ts", "promised": "estimated_delivery_ts", "delivered": "delivered_ts"}
    rows = orders.where("purchase_ts IS NOT NULL AND coalesce(order_status, '') NOT IN ('canceled', 'unavailable')").select(
        *[F.col(column).cast("date").alias(name) for name, column in times.items()]
    )

    def event(day, state, step):
        return F.struct(day.alias("day"), F.lit(state).alias("state"), F.lit(step).alias("step"))

    events = [event(F.col("bought"), "bought", 1)]
    for state, since in (("open_orders", "bought"), ("in_transit", "pickup"), ("overdue", "promised")):
        start = F.when(F.col(since).isNotNull(), F.greatest("bought", since))
        lasts = F.col("delivered").isNull() | (start < F.col("delivered"))
        events += [event(F.when(lasts, start), state, 1), event(F.when(lasts & start.isNotNull(), F.col("delivered")), state, -1)]
    changes = rows.select(F.inline(F.array(*events))).where("day IS NOT NULL")

    states = ("open_orders", "in_transit", "overdue")
    daily = changes.groupBy("day").agg(
        F.max(F.when(F.col("state") == "bought", F.col("day"))).alias("bought"),
        *[F.sum(F.when(F.col("state") == s, F.col("step")).otherwise(0)).alias(s) for s in states],
    )
    by_day = Window.orderBy("day")
    running = daily.select(
        "day",
        F.lead("day").over(by_day).alias("next"),
        F.max("bought").over(Window.partitionBy()).alias("last"),
        *[F.sum(s).over(by_day).alias(s) for s in states],
    ).where("day <= last")
    days = F.explode(F.sequence("day", F.least(F.date_sub("next", 1), "last"))).alias("day")
    return running.select(
        days, "open_orders", (F.col("open_orders") - F.col("in_transit")).alias("awaiting_handover"), "in_transit", "overdue"
    ).orderBy("day")


OPEN_ORDERS_BY_DAY_SQL = """
WITH backlog AS (
  SELECT CAST(purchase_ts AS DATE) AS bought, CAST(carrier_pickup_ts AS DATE) AS pickup,
         CAST(estimated_delivery_ts AS DATE) AS promised, CAST(delivered_ts AS DATE) AS delivered
  FROM silver_orders
  WHERE purchase_ts IS NOT NULL AND COALESCE(order_status, '') NOT IN ('canceled', 'unavailable')
), days AS (
  SELECT CAST(UNNEST(generate_series(MIN(bought), MAX(bought), INTERVAL 1 DAY)) AS DATE) AS day FROM backlog
)
SELECT day, COUNT(bought) AS open_orders,
       COUNT(bought) FILTER (WHERE pickup IS NULL OR pickup > day) AS awaiting_handover,
       COUNT(bought) FILTER (WHERE pickup <= day) AS in_transit,
       COUNT(bought) FILTER (WHERE promised <= day) AS overdue
FROM days LEFT JOIN backlog ON bought <= day AND (delivered IS NULL OR delivered > day)
GROUP BY day
ORDER BY day
"""
