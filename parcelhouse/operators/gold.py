"""Gold layer: the star schema (four dimensions and one order-level fact) and its checks.

The fact joins each cleaned order to its line number 1, its payment total and
its review score. Payments and reviews are already one row per order_id, and
all three joins are on the same key, so Spark shuffles every input once and
runs the three sort-merge joins inside one stage without re-partitioning. Hot
order ids are salted over several tasks (see :mod:`parcelhouse.operators.skew`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelhouse.functions.expressions import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    elapsed,
    rounded_mean,
    share_of_total,
)
from parcelhouse.functions.reference_sql import exact_elapsed, exact_mean, exact_percent
from parcelhouse.operators.skew import (
    DEFAULT_HOT_KEYS,
    LIGHT_IS_LEFT,
    SALT,
    HotKeyPolicy,
    hot_keys,
    inputs_reach,
    salt_left,
    salt_lookup,
    salt_right,
)

ON_TIME, LATE, NOT_DELIVERED = "On Time", "Late", "Not Delivered"

# Columns of the fact, in order.
FACT_COLUMNS = (
    "order_id",
    "customer_id",
    "seller_id",
    "product_id",
    "order_date",
    "order_status",
    "product_price",
    "freight_value",
    "total_order_value",
    "total_payment",
    "avg_review_score",
    "approval_hours",
    "dispatch_days",
    "transit_days",
    "total_delivery_days",
    "promised_delivery_days",
    "delivery_status",
)


def dim_customers(customers: DataFrame) -> DataFrame:
    """Customer dimension: the silver customer rows as they are (no deduplication)."""
    return customers.select("customer_id", "customer_unique_id", "customer_city", "customer_state")


def dim_sellers(sellers: DataFrame) -> DataFrame:
    """Seller dimension: the silver seller rows as they are."""
    return sellers.select("seller_id", "seller_city", "seller_state")


def dim_products(products: DataFrame) -> DataFrame:
    """Product dimension: id, English category and weight (length is left out)."""
    return products.select("product_id", "category", "weight_g")


def dim_date(orders: DataFrame) -> DataFrame:
    """Calendar attributes of every purchase date that occurs; no gap filling.

    Month names are English, right-padded to 9 characters; Sunday is day 0.
    """
    dates = orders.select(F.to_date("purchase_ts").alias("order_date")).where(F.col("order_date").isNotNull()).distinct()
    d = F.col("order_date")
    return dates.select(
        d,
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.quarter(d).alias("quarter"),
        F.rpad(F.date_format(d, "MMMM"), 9, " ").alias("month_name"),
        (F.dayofweek(d) - 1).alias("day_of_week"),
    )


def stage_duration_columns():
    """The five stage durations as columns over a silver order row."""
    return [
        elapsed("purchase_ts", "approved_ts", SECONDS_PER_HOUR).alias("approval_hours"),
        elapsed("approved_ts", "carrier_pickup_ts", SECONDS_PER_DAY).alias("dispatch_days"),
        elapsed("carrier_pickup_ts", "delivered_ts", SECONDS_PER_DAY).alias("transit_days"),
        elapsed("purchase_ts", "delivered_ts", SECONDS_PER_DAY).alias("total_delivery_days"),
        elapsed("purchase_ts", "estimated_delivery_ts", SECONDS_PER_DAY).alias("promised_delivery_days"),
    ]


def sla_status_column():
    """'Not Delivered' without a delivery time, 'On Time' at or before the estimate, otherwise 'Late'.

    Full timestamps are compared, so one second past the estimate is late, and a
    delivered order without an estimate is late too. order_status plays no part.
    """
    delivered_ts, estimate = F.col("delivered_ts"), F.col("estimated_delivery_ts")
    return (
        F.when(delivered_ts.isNull(), F.lit(NOT_DELIVERED))
        .when(delivered_ts <= estimate, F.lit(ON_TIME))
        .otherwise(F.lit(LATE))
        .alias("delivery_status")
    )


def order_stage_durations(orders: DataFrame) -> DataFrame:
    """Per silver order row: approval in hours; dispatch, transit, total and promised delivery in days."""
    return orders.select("order_id", *stage_duration_columns())


def order_sla_status(orders: DataFrame) -> DataFrame:
    """Per silver order row: its delivery status against the promised date."""
    return orders.select("order_id", sla_status_column())


def fact_logistics(
    orders: DataFrame,
    order_items: DataFrame,
    payments: DataFrame | None,
    reviews: DataFrame | None,
    hot_key_policy: HotKeyPolicy | None = DEFAULT_HOT_KEYS,
) -> DataFrame:
    """The order-level fact.

    Each order row meets every line numbered 1 of its order (one output row per
    match, or one row with NULL line fields when there is none; a later line is
    never promoted), then its payment total and review score. All revenue
    therefore counts line 1 only.

    Payments and reviews hold one row per order, so joining them never changes
    the number of fact rows; pass ``None`` to leave a column NULL when a report
    does not read it, and the join is skipped. All joins are on order_id in
    one stage; for large inputs, hot order ids are spread over several tasks as
    described in :mod:`parcelhouse.operators.skew` (``hot_key_policy=None``
    turns that off).
    """
    line_one = order_items.where(F.col("order_item_id") == 1).select(
        "order_id",
        "seller_id",
        "product_id",
        F.col("price").alias("product_price"),
        "freight_value",
        F.lit(True).alias("__line"),
    )
    pay = payments.select("order_id", "total_payment") if payments is not None else None
    rev = reviews.select("order_id", "avg_review_score") if reviews is not None else None
    if hot_key_policy is None or not inputs_reach([orders, order_items], hot_key_policy.min_input_bytes):
        joined = orders.join(line_one, "order_id", "left")
        for side in (pay, rev):
            if side is not None:
                joined = joined.join(side, "order_id", "left")
    else:
        hot = hot_keys(orders, line_one, "order_id", hot_key_policy)
        keys = ["order_id", SALT]
        joined = salt_left(orders, hot, "order_id", hot_key_policy).join(
            salt_right(line_one, hot, "order_id", hot_key_policy), keys, "left"
        )
        for side in (pay, rev):
            if side is not None:
                joined = joined.join(salt_lookup(side, hot, "order_id", hot_key_policy), keys, "left")
        # Where orders were replicated over the buckets, a copy that met no line in its bucket is not a result row.
        joined = joined.where(~(F.coalesce(F.col(LIGHT_IS_LEFT), F.lit(False)) & F.col("__line").isNull()))
    total_payment = F.col("total_payment") if pay is not None else F.lit(None).cast("decimal(20,2)")
    review = F.col("avg_review_score") if rev is not None else F.lit(None).cast("decimal(2,1)")
    return joined.select(
        "order_id",
        "customer_id",
        "seller_id",
        "product_id",
        F.to_date("purchase_ts").alias("order_date"),
        "order_status",
        "product_price",
        "freight_value",
        (F.col("product_price") + F.col("freight_value")).cast("decimal(11,2)").alias("total_order_value"),
        total_payment.alias("total_payment"),
        review.alias("avg_review_score"),
        *stage_duration_columns(),
        sla_status_column(),
    )


def build_gold(silver: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The five gold tables from the silver tables."""
    return {
        "dim_customers": dim_customers(silver["customers"]),
        "dim_sellers": dim_sellers(silver["sellers"]),
        "dim_products": dim_products(silver["products"]),
        "dim_date": dim_date(silver["orders"]),
        "fact_logistics": fact_logistics(silver["orders"], silver["order_items"], silver["payments"], silver["reviews"]),
    }


GOLD_TABLES = ("dim_customers", "dim_sellers", "dim_products", "dim_date", "fact_logistics")


def fact_row_count(fact: DataFrame) -> DataFrame:
    """Size check of the fact: one row, duplicates included."""
    return fact.agg(F.count(F.lit(1)).alias("count"))


def fact_preview(fact: DataFrame, rows: int = 10) -> DataFrame:
    """The ``rows`` fact rows with the smallest order_id."""
    return (
        fact.select(
            "order_id",
            "order_date",
            "total_order_value",
            "total_delivery_days",
            "promised_delivery_days",
            "delivery_status",
            "avg_review_score",
        )
        .orderBy(F.col("order_id").asc_nulls_last())
        .limit(rows)
    )


def sla_summary(fact: DataFrame) -> DataFrame:
    """Orders, share of all orders and mean total delivery days per delivery status."""
    grouped = fact.groupBy("delivery_status").agg(
        F.count(F.lit(1)).alias("orders"),
        rounded_mean("total_delivery_days", 1).alias("avg_days"),
    )
    return grouped.select(
        "delivery_status",
        "orders",
        share_of_total("orders").cast("decimal(38,2)").alias("pct"),
        F.col("avg_days").cast("decimal(38,1)").alias("avg_days"),
    )


def delivery_status_counts(fact: DataFrame) -> DataFrame:
    """Post-build check: fact rows per delivery status."""
    return fact.groupBy("delivery_status").agg(F.count(F.lit(1)).alias("count"))


# DuckDB reference SQL for the gold tables and checks.

_STATUS_SQL = """CASE WHEN o.delivered_ts IS NULL THEN 'Not Delivered'
            WHEN o.delivered_ts <= o.estimated_delivery_ts THEN 'On Time'
            ELSE 'Late' END"""

_DURATIONS_SQL = f"""{exact_elapsed("o.purchase_ts", "o.approved_ts", 3600)} AS approval_hours,
       {exact_elapsed("o.approved_ts", "o.carrier_pickup_ts", 86400)} AS dispatch_days,
       {exact_elapsed("o.carrier_pickup_ts", "o.delivered_ts", 86400)} AS transit_days,
       {exact_elapsed("o.purchase_ts", "o.delivered_ts", 86400)} AS total_delivery_days,
       {exact_elapsed("o.purchase_ts", "o.estimated_delivery_ts", 86400)} AS promised_delivery_days"""

DIM_CUSTOMERS_SQL = "SELECT customer_id, customer_unique_id, customer_city, customer_state FROM silver_customers"
DIM_SELLERS_SQL = "SELECT seller_id, seller_city, seller_state FROM silver_sellers"
DIM_PRODUCTS_SQL = "SELECT product_id, category, weight_g FROM silver_products"

DIM_DATE_SQL = """
SELECT order_date, CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
       CAST(quarter(order_date) AS INTEGER) AS quarter, rpad(monthname(order_date), 9, ' ') AS month_name,
       CAST(dayofweek(order_date) AS INTEGER) AS day_of_week
FROM (SELECT DISTINCT CAST(purchase_ts AS DATE) AS order_date FROM silver_orders WHERE purchase_ts IS NOT NULL)
"""

ORDER_STAGE_DURATIONS_SQL = f"SELECT o.order_id, {_DURATIONS_SQL} FROM silver_orders o"

ORDER_SLA_STATUS_SQL = f"SELECT o.order_id, {_STATUS_SQL} AS delivery_status FROM silver_orders o"

FACT_LOGISTICS_SQL = f"""
SELECT o.order_id, o.customer_id, i.seller_id, i.product_id, CAST(o.purchase_ts AS DATE) AS order_date,
       o.order_status, i.price AS product_price, i.freight_value,
       CAST(i.price + i.freight_value AS DECIMAL(11,2)) AS total_order_value,
       p.total_payment, r.avg_review_score,
       {_DURATIONS_SQL},
       {_STATUS_SQL} AS delivery_status
FROM silver_orders o
LEFT JOIN silver_order_items i ON o.order_id = i.order_id AND i.order_item_id = 1
LEFT JOIN silver_payments p ON o.order_id = p.order_id
LEFT JOIN silver_reviews r ON o.order_id = r.order_id
"""

# The gold layer as (name, SQL) pairs for use as CTEs after the silver layer.
GOLD_LAYER_SQL = [
    ("dim_customers", DIM_CUSTOMERS_SQL),
    ("dim_sellers", DIM_SELLERS_SQL),
    ("dim_products", DIM_PRODUCTS_SQL),
    ("dim_date", DIM_DATE_SQL),
    ("fact_logistics", FACT_LOGISTICS_SQL),
]

FACT_ROW_COUNT_SQL = "SELECT COUNT(*) AS count FROM fact_logistics"

FACT_PREVIEW_SQL = """
SELECT order_id, order_date, total_order_value, total_delivery_days, promised_delivery_days,
       delivery_status, avg_review_score
FROM fact_logistics ORDER BY order_id NULLS LAST LIMIT 10
"""

SLA_SUMMARY_SQL = f"""
SELECT delivery_status, orders, {exact_percent("orders", "SUM(orders) OVER ()")} AS pct,
       CAST(avg_days AS DECIMAL(38,1)) AS avg_days
FROM (SELECT delivery_status, COUNT(*) AS orders, {exact_mean("total_delivery_days", 2, 1)} AS avg_days
      FROM fact_logistics GROUP BY delivery_status)
"""

DELIVERY_STATUS_COUNTS_SQL = "SELECT delivery_status, COUNT(*) AS count FROM fact_logistics GROUP BY delivery_status"
