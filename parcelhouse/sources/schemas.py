"""Declared schemas of the eight raw inputs.

Every column is nullable and nothing is inferred from the data: ids, codes,
zip prefixes and times are text (times are parsed only in the silver layer),
sequence numbers and scores are int, money and sizes are decimal(10,2).
"""

from __future__ import annotations

from pyspark.sql.types import DecimalType, IntegerType, StringType, StructField, StructType

MONEY = DecimalType(10, 2)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


RAW_ORDERS = _schema(
    ("order_id", StringType()),
    ("customer_id", StringType()),
    ("order_status", StringType()),
    ("order_purchase_timestamp", StringType()),
    ("order_approved_at", StringType()),
    ("order_delivered_carrier_date", StringType()),
    ("order_delivered_customer_date", StringType()),
    ("order_estimated_delivery_date", StringType()),
)

RAW_ORDER_ITEMS = _schema(
    ("order_id", StringType()),
    ("order_item_id", IntegerType()),
    ("product_id", StringType()),
    ("seller_id", StringType()),
    ("shipping_limit_date", StringType()),
    ("price", MONEY),
    ("freight_value", MONEY),
)

RAW_CUSTOMERS = _schema(
    ("customer_id", StringType()),
    ("customer_unique_id", StringType()),
    ("customer_zip_code_prefix", StringType()),
    ("customer_city", StringType()),
    ("customer_state", StringType()),
)

RAW_SELLERS = _schema(
    ("seller_id", StringType()),
    ("seller_zip_code_prefix", StringType()),
    ("seller_city", StringType()),
    ("seller_state", StringType()),
)

RAW_PRODUCTS = _schema(
    ("product_id", StringType()),
    ("product_category_name", StringType()),
    ("product_name_length", IntegerType()),
    ("product_description_length", IntegerType()),
    ("product_photos_qty", IntegerType()),
    ("product_weight_g", MONEY),
    ("product_length_cm", MONEY),
    ("product_height_cm", MONEY),
    ("product_width_cm", MONEY),
)

RAW_PAYMENTS = _schema(
    ("order_id", StringType()),
    ("payment_sequential", IntegerType()),
    ("payment_type", StringType()),
    ("payment_installments", IntegerType()),
    ("payment_value", MONEY),
)

RAW_REVIEWS = _schema(
    ("review_id", StringType()),
    ("order_id", StringType()),
    ("review_score", IntegerType()),
    ("review_comment_title", StringType()),
    ("review_comment_message", StringType()),
    ("review_creation_date", StringType()),
    ("review_answer_timestamp", StringType()),
)

RAW_CATEGORY_TRANSLATION = _schema(
    ("product_category_name", StringType()),
    ("product_category_name_english", StringType()),
)

# The eight raw inputs in load order, keyed by their bronze table names.
RAW_SCHEMAS: dict[str, StructType] = {
    "raw_orders": RAW_ORDERS,
    "raw_order_items": RAW_ORDER_ITEMS,
    "raw_customers": RAW_CUSTOMERS,
    "raw_sellers": RAW_SELLERS,
    "raw_products": RAW_PRODUCTS,
    "raw_payments": RAW_PAYMENTS,
    "raw_reviews": RAW_REVIEWS,
    "raw_category_translation": RAW_CATEGORY_TRANSLATION,
}

RAW_TABLES: tuple[str, ...] = tuple(RAW_SCHEMAS)
