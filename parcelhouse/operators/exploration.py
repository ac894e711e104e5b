"""Exploratory profiles of the fact: overview, status mixes, top categories, delivery days by seller state."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelhouse.functions.expressions import as_count_decimal, delivered, ratio, rounded_mean, share_of_total
from parcelhouse.functions.reference_sql import exact_mean, exact_percent
from parcelhouse.operators.dimensions import totals_through_dimension

# log2 of the HyperLogLog register count for approximate distinct counts:
# 2^16 registers give a relative standard error of about 0.4%, so a 2% error
# budget holds with a margin of about five standard errors.
APPROX_DISTINCT_LG_K = 16


def _overview(fact: DataFrame, distinct_count) -> DataFrame:
    return fact.agg(
        F.count(F.lit(1)).alias("total_orders"),
        distinct_count("customer_id").cast("bigint").alias("unique_customers"),
        distinct_count("seller_id").cast("bigint").alias("unique_sellers"),
        rounded_mean("total_order_value", 2).cast("decimal(38,2)").alias("avg_order_value"),
        F.min("order_date").alias("earliest_order"),
        F.max("order_date").alias("latest_order"),
    )


def dataset_overview(fact: DataFrame) -> DataFrame:
    """One-row profile: orders, distinct customer records and sellers, mean order value, date range."""
    return _overview(fact, F.count_distinct)


# Slices for the two-level merge of the approximate overview's sketches.
SKETCH_SLICES = 256


def dataset_overview_approx(fact: DataFrame, lg_k: int = APPROX_DISTINCT_LG_K, slices: int = SKETCH_SLICES) -> DataFrame:
    """The overview with HyperLogLog sketches for the distinct counts.

    Each task folds its rows into a fixed-size sketch (64 KB at the default
    size), so only sketches are shuffled instead of every distinct key. The
    sketches are merged in two levels: first within ``slices`` groups (by input
    partition), then the slice sketches into one, so no single task receives a
    sketch from every input task. Counts, sums, minima and maxima are exact.
    """
    value = F.col("total_order_value")
    per_slice = fact.groupBy(F.pmod(F.spark_partition_id(), F.lit(slices)).alias("__slice")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.hll_sketch_agg("customer_id", lg_k).alias("customers"),
        F.hll_sketch_agg("seller_id", lg_k).alias("sellers"),
        F.sum(value).alias("value_sum"),
        F.count(value).alias("value_n"),
        F.min("order_date").alias("first_date"),
        F.max("order_date").alias("last_date"),
    )
    return per_slice.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("total_orders"),
        F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("customers")), F.lit(0)).cast("bigint").alias("unique_customers"),
        F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("sellers")), F.lit(0)).cast("bigint").alias("unique_sellers"),
        ratio(F.sum("value_sum"), F.sum("value_n").cast("decimal(18,0)"), 2).cast("decimal(38,2)").alias("avg_order_value"),
        F.min("first_date").alias("earliest_order"),
        F.max("last_date").alias("latest_order"),
    )


def order_status_distribution(fact: DataFrame) -> DataFrame:
    """Count and share of fact rows per order_status, most frequent first."""
    grouped = fact.groupBy("order_status").agg(F.count(F.lit(1)).alias("total"))
    return grouped.select(
        "order_status", "total", share_of_total("total").cast("decimal(38,2)").alias("pct")
    ).orderBy(F.col("total").desc_nulls_first())


def delivery_status_breakdown(fact: DataFrame) -> DataFrame:
    """Count and mean total delivery days of delivered orders, per delivery status."""
    return (
        fact.where(delivered())
        .groupBy("delivery_status")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            rounded_mean("total_delivery_days", 1).cast("decimal(38,1)").alias("avg_delivery_days"),
        )
    )


def top_categories_by_volume(fact: DataFrame, dim_products: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` categories with the most orders, with their revenue; ties by category."""
    totals = {"total_orders": F.count(F.lit(1)), "total_revenue": F.sum("total_order_value").cast("decimal(38,2)")}
    return (
        totals_through_dimension(fact, dim_products, "product_id", "category", **totals)
        .orderBy(F.col("total_orders").desc_nulls_first(), F.col("category").asc_nulls_last())
        .limit(top)
    )


def delivery_days_by_seller_state(fact: DataFrame, dim_sellers: DataFrame) -> DataFrame:
    """Mean total delivery days and orders per seller state, slowest first."""
    timed = fact.where(F.col("total_delivery_days").isNotNull())
    totals = {"days": F.sum("total_delivery_days"), "orders": F.count(F.lit(1))}
    by_state = totals_through_dimension(timed, dim_sellers, "seller_id", "seller_state", **totals)
    mean_days = ratio("days", as_count_decimal("orders"), 1).cast("decimal(38,1)").alias("avg_delivery_days")
    return by_state.select("seller_state", mean_days, "orders").orderBy(F.col("avg_delivery_days").desc_nulls_first())


# DuckDB reference SQL, over the layer CTEs.

DATASET_OVERVIEW_SQL = f"""
SELECT COUNT(*) AS total_orders, COUNT(DISTINCT customer_id) AS unique_customers,
       COUNT(DISTINCT seller_id) AS unique_sellers,
       {exact_mean("total_order_value", 2, 2)} AS avg_order_value,
       MIN(order_date) AS earliest_order, MAX(order_date) AS latest_order
FROM fact_logistics
"""

ORDER_STATUS_DISTRIBUTION_SQL = f"""
SELECT order_status, total, {exact_percent("total", "SUM(total) OVER ()")} AS pct
FROM (SELECT order_status, COUNT(*) AS total FROM fact_logistics GROUP BY order_status)
ORDER BY total DESC
"""

DELIVERY_STATUS_BREAKDOWN_SQL = f"""
SELECT delivery_status, COUNT(*) AS orders,
       CAST({exact_mean("total_delivery_days", 2, 1)} AS DECIMAL(38,1)) AS avg_delivery_days
FROM fact_logistics WHERE delivery_status IN ('On Time', 'Late')
GROUP BY delivery_status
"""

TOP_CATEGORIES_BY_VOLUME_SQL = """
SELECT p.category, COUNT(*) AS total_orders, CAST(SUM(f.total_order_value) AS DECIMAL(38,2)) AS total_revenue
FROM fact_logistics f JOIN dim_products p ON f.product_id = p.product_id
GROUP BY p.category
ORDER BY total_orders DESC, p.category ASC NULLS LAST
LIMIT 10
"""

DELIVERY_DAYS_BY_SELLER_STATE_SQL = f"""
SELECT s.seller_state, CAST({exact_mean("f.total_delivery_days", 2, 1)} AS DECIMAL(38,1)) AS avg_delivery_days,
       COUNT(*) AS orders
FROM fact_logistics f JOIN dim_sellers s ON f.seller_id = s.seller_id
WHERE f.total_delivery_days IS NOT NULL
GROUP BY s.seller_state
ORDER BY avg_delivery_days DESC NULLS FIRST
"""
