"""Silver layer: typed, cleaned tables built from the bronze (raw) tables.

Row-level rules are narrow transformations (filters and projections fused into
one code-generated stage per table). Payments and reviews are collapsed to one
row per order with a partial aggregate before the shuffle on order_id, so a
heavily split order never moves more than one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelhouse.functions.expressions import parse_timestamp_text, ratio
from parcelhouse.functions.reference_sql import exact_round_div

# Source time column -> parsed silver column, for order headers.
ORDER_TIMES = {
    "order_purchase_timestamp": "purchase_ts",
    "order_approved_at": "approved_ts",
    "order_delivered_carrier_date": "carrier_pickup_ts",
    "order_delivered_customer_date": "delivered_ts",
    "order_estimated_delivery_date": "estimated_delivery_ts",
}

UNCATEGORIZED = "uncategorized"


def silver_orders(raw_orders: DataFrame) -> DataFrame:
    """Order headers with both ids present and the five milestone times parsed.

    NULL and '' times become NULL; any other text that is not
    'yyyy-MM-dd HH:mm:ss' or 'yyyy-MM-dd' fails the job instead of turning into NULL.
    """
    kept = raw_orders.where(F.col("order_id").isNotNull() & F.col("customer_id").isNotNull())
    return kept.select(
        "order_id",
        "customer_id",
        "order_status",
        *[parse_timestamp_text(src, f"raw_orders.{src}").alias(dst) for src, dst in ORDER_TIMES.items()],
    )


def silver_order_items(raw_order_items: DataFrame) -> DataFrame:
    """Order lines with an order id and a positive price (NULL prices go), deadline parsed."""
    kept = raw_order_items.where(F.col("order_id").isNotNull() & (F.col("price") > 0))
    return kept.select(
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        parse_timestamp_text("shipping_limit_date", "raw_order_items.shipping_limit_date").alias("shipping_limit_ts"),
        "price",
        "freight_value",
    )


def _clean_city(c: str):
    # lower() applies the full Unicode case mapping; trim() strips U+0020 only.
    return F.trim(F.lower(F.col(c)))


def silver_customers(raw_customers: DataFrame) -> DataFrame:
    """Customer records with an id; city lower-cased and trimmed, state upper-cased but not trimmed."""
    return raw_customers.where(F.col("customer_id").isNotNull()).select(
        "customer_id",
        "customer_unique_id",
        _clean_city("customer_city").alias("customer_city"),
        F.upper("customer_state").alias("customer_state"),
    )


def silver_sellers(raw_sellers: DataFrame) -> DataFrame:
    """Sellers with an id, cleaned like customers."""
    return raw_sellers.where(F.col("seller_id").isNotNull()).select(
        "seller_id",
        _clean_city("seller_city").alias("seller_city"),
        F.upper("seller_state").alias("seller_state"),
    )


# Largest category lookup that is inlined into the plan as a map expression.
INLINE_LOOKUP_ROWS = 10_000


def category_lookup_map(raw_category_translation: DataFrame, max_rows: int = INLINE_LOOKUP_ROWS):
    """The category lookup as a map expression, or None when it is too large or not one row per name.

    The lookup is a small fixed table; reading at most ``max_rows + 1`` of its
    rows proves the bound before anything is inlined.
    """
    rows = (
        raw_category_translation.where(F.col("product_category_name").isNotNull())
        .select("product_category_name", "product_category_name_english")
        .limit(max_rows + 1)
        .collect()
    )
    names = [r[0] for r in rows]
    if len(rows) > max_rows or len(set(names)) != len(names):
        return None
    if not rows:
        return F.create_map().cast("map<string,string>")
    pairs = [c for r in rows for c in (F.lit(r[0]), F.lit(r[1]).cast("string"))]
    return F.create_map(*pairs)


def silver_products(raw_products: DataFrame, raw_category_translation: DataFrame) -> DataFrame:
    """Products with an English category ('uncategorized' by default) and zero for missing weight and length.

    The lookup holds one row per source category. When it is small (it is a
    fixed list) it is inlined as a map expression, so the products keep their
    own size estimate and stay broadcastable for the reports that join them;
    otherwise a left join on the category name does the same lookup.
    """
    zero = F.lit(0).cast("decimal(10,2)")
    lookup = category_lookup_map(raw_category_translation)
    if lookup is not None:
        english = F.try_element_at(lookup, F.col("product_category_name"))
        source = raw_products
    else:
        english = F.col("product_category_name_english")
        table = raw_category_translation.select("product_category_name", "product_category_name_english")
        source = raw_products.join(table, "product_category_name", "left")
    return source.select(
        "product_id",
        F.coalesce(english, F.lit(UNCATEGORIZED)).alias("category"),
        F.coalesce(F.col("product_weight_g"), zero).alias("weight_g"),
        F.coalesce(F.col("product_length_cm"), zero).alias("length_cm"),
    )


def silver_payments(raw_payments: DataFrame) -> DataFrame:
    """One row per order: total paid, the greatest payment type in character order, the greatest installment count."""
    return (
        raw_payments.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.sum("payment_value").cast("decimal(20,2)").alias("total_payment"),
            F.max("payment_type").alias("payment_type"),
            F.max("payment_installments").alias("installments"),
        )
    )


def silver_reviews(raw_reviews: DataFrame) -> DataFrame:
    """Mean of the scores 1 to 5 per order, rounded to 1 place; NULL order ids form one group."""
    score = F.col("review_score")
    return (
        raw_reviews.where(score.between(1, 5))
        .groupBy("order_id")
        .agg(
            ratio(F.sum(score).cast("decimal(20,0)"), F.count(score).cast("decimal(18,0)"), 1)
            .cast("decimal(2,1)")
            .alias("avg_review_score")
        )
    )


def build_silver(bronze: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The seven silver tables, keyed by their silver names, from the eight bronze tables."""
    return {
        "orders": silver_orders(bronze["raw_orders"]),
        "order_items": silver_order_items(bronze["raw_order_items"]),
        "customers": silver_customers(bronze["raw_customers"]),
        "sellers": silver_sellers(bronze["raw_sellers"]),
        "products": silver_products(bronze["raw_products"], bronze["raw_category_translation"]),
        "payments": silver_payments(bronze["raw_payments"]),
        "reviews": silver_reviews(bronze["raw_reviews"]),
    }


SILVER_TABLES = ("orders", "order_items", "customers", "sellers", "products", "payments", "reviews")


def silver_row_counts(silver: dict[str, DataFrame]) -> DataFrame:
    """Cleaning audit: one (layer, count) row per silver table, labelled 'silver.<name>'."""
    parts = [
        silver[name].agg(F.count(F.lit(1)).alias("count")).select(F.lit(f"silver.{name}").alias("layer"), "count")
        for name in SILVER_TABLES
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def silver_orders_preview(orders: DataFrame, rows: int = 5) -> DataFrame:
    """The ``rows`` cleaned orders with the smallest order_id, to eyeball parsed times."""
    return (
        orders.select("order_id", "purchase_ts", "delivered_ts", "estimated_delivery_ts")
        .orderBy(F.col("order_id").asc_nulls_last())
        .limit(rows)
    )


# DuckDB reference SQL for the silver tables, over the raw tables as views.

SILVER_ORDERS_SQL = """
SELECT order_id, customer_id, order_status,
       CAST(NULLIF(order_purchase_timestamp, '') AS TIMESTAMP) AS purchase_ts,
       CAST(NULLIF(order_approved_at, '') AS TIMESTAMP) AS approved_ts,
       CAST(NULLIF(order_delivered_carrier_date, '') AS TIMESTAMP) AS carrier_pickup_ts,
       CAST(NULLIF(order_delivered_customer_date, '') AS TIMESTAMP) AS delivered_ts,
       CAST(NULLIF(order_estimated_delivery_date, '') AS TIMESTAMP) AS estimated_delivery_ts
FROM raw_orders
WHERE order_id IS NOT NULL AND customer_id IS NOT NULL
"""

SILVER_ORDER_ITEMS_SQL = """
SELECT order_id, order_item_id, product_id, seller_id,
       CAST(NULLIF(shipping_limit_date, '') AS TIMESTAMP) AS shipping_limit_ts,
       price, freight_value
FROM raw_order_items
WHERE order_id IS NOT NULL AND price > 0
"""

SILVER_CUSTOMERS_SQL = """
SELECT customer_id, customer_unique_id,
       trim(lower(customer_city), ' ') AS customer_city,
       upper(customer_state) AS customer_state
FROM raw_customers
WHERE customer_id IS NOT NULL
"""

SILVER_SELLERS_SQL = """
SELECT seller_id, trim(lower(seller_city), ' ') AS seller_city, upper(seller_state) AS seller_state
FROM raw_sellers
WHERE seller_id IS NOT NULL
"""

SILVER_PRODUCTS_SQL = """
SELECT p.product_id,
       COALESCE(t.product_category_name_english, 'uncategorized') AS category,
       CAST(COALESCE(p.product_weight_g, 0) AS DECIMAL(10,2)) AS weight_g,
       CAST(COALESCE(p.product_length_cm, 0) AS DECIMAL(10,2)) AS length_cm
FROM raw_products p
LEFT JOIN raw_category_translation t ON p.product_category_name = t.product_category_name
"""

SILVER_PAYMENTS_SQL = """
SELECT order_id, CAST(SUM(payment_value) AS DECIMAL(20,2)) AS total_payment,
       MAX(payment_type) AS payment_type, MAX(payment_installments) AS installments
FROM raw_payments
WHERE order_id IS NOT NULL
GROUP BY order_id
"""

SILVER_REVIEWS_SQL = f"""
SELECT order_id,
       CAST({exact_round_div("SUM(review_score)", "COUNT(review_score)", 1)} AS DECIMAL(2,1)) AS avg_review_score
FROM raw_reviews
WHERE review_score BETWEEN 1 AND 5
GROUP BY order_id
"""

# The silver layer as (name, SQL) pairs, in dependency order, for use as CTEs.
SILVER_LAYER_SQL = [
    ("silver_orders", SILVER_ORDERS_SQL),
    ("silver_order_items", SILVER_ORDER_ITEMS_SQL),
    ("silver_customers", SILVER_CUSTOMERS_SQL),
    ("silver_sellers", SILVER_SELLERS_SQL),
    ("silver_products", SILVER_PRODUCTS_SQL),
    ("silver_payments", SILVER_PAYMENTS_SQL),
    ("silver_reviews", SILVER_REVIEWS_SQL),
]

SILVER_ROW_COUNTS_SQL = """
SELECT 'silver.orders' AS layer, COUNT(*) AS count FROM silver_orders
UNION ALL SELECT 'silver.order_items', COUNT(*) FROM silver_order_items
UNION ALL SELECT 'silver.customers', COUNT(*) FROM silver_customers
UNION ALL SELECT 'silver.sellers', COUNT(*) FROM silver_sellers
UNION ALL SELECT 'silver.products', COUNT(*) FROM silver_products
UNION ALL SELECT 'silver.payments', COUNT(*) FROM silver_payments
UNION ALL SELECT 'silver.reviews', COUNT(*) FROM silver_reviews
"""

SILVER_ORDERS_PREVIEW_SQL = """
SELECT order_id, purchase_ts, delivered_ts, estimated_delivery_ts
FROM silver_orders ORDER BY order_id NULLS LAST LIMIT 5
"""
