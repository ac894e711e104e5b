"""Data-quality audits of the raw inputs and consistency checks of the built fact.

Each audit is a distributed aggregation that returns a handful of rows; none of
them collects data to the driver. Multi-measure audits are computed in one pass
per table and combined with unions and a final small group-by, never with a
cross join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelhouse.functions.expressions import timestamp_text_is_valid
from parcelhouse.operators.analytics import delay_segmentation
from parcelhouse.operators.gold import LATE, delivery_status_counts, fact_row_count

# Time columns checked before cleaning: table -> (row id column, time columns).
TIME_COLUMNS = {
    "raw_orders": (
        "order_id",
        (
            "order_purchase_timestamp",
            "order_approved_at",
            "order_delivered_carrier_date",
            "order_delivered_customer_date",
            "order_estimated_delivery_date",
        ),
    ),
    "raw_order_items": ("order_id", ("shipping_limit_date",)),
    "raw_reviews": ("review_id", ("review_creation_date", "review_answer_timestamp")),
}

# Natural key of each raw table, used to find missing and repeated keys.
RAW_KEYS = {
    "raw_orders": ("order_id",),
    "raw_order_items": ("order_id", "order_item_id"),
    "raw_customers": ("customer_id",),
    "raw_sellers": ("seller_id",),
    "raw_products": ("product_id",),
    "raw_payments": ("order_id", "payment_sequential"),
    "raw_reviews": ("review_id", "order_id"),
    "raw_category_translation": ("product_category_name",),
}

# References between raw tables: (child table, child column, parent table, parent column).
RAW_REFERENCES = (
    ("raw_orders", "customer_id", "raw_customers", "customer_id"),
    ("raw_order_items", "order_id", "raw_orders", "order_id"),
    ("raw_order_items", "product_id", "raw_products", "product_id"),
    ("raw_order_items", "seller_id", "raw_sellers", "seller_id"),
    ("raw_payments", "order_id", "raw_orders", "order_id"),
    ("raw_reviews", "order_id", "raw_orders", "order_id"),
    ("raw_products", "product_category_name", "raw_category_translation", "product_category_name"),
)


def _union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def invalid_timestamps(raw: DataFrame, table: str) -> DataFrame:
    """(table_name, column_name, row_id, bad_value) for every time value of ``table`` that cleaning cannot parse."""
    id_column, columns = TIME_COLUMNS[table]
    any_bad = None
    for c in columns:
        bad = ~timestamp_text_is_valid(c)
        any_bad = bad if any_bad is None else any_bad | bad
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("bad_value")) for c in columns])
    exploded = raw.where(any_bad).select(F.col(id_column).alias("row_id"), F.inline(cells))
    return exploded.where(~timestamp_text_is_valid("bad_value")).select(
        F.lit(table).alias("table_name"), "column_name", "row_id", "bad_value"
    )


def raw_timestamp_validation(raw: dict[str, DataFrame]) -> DataFrame:
    """Every invalid raw time value, one row per value per input row, so a load can stop before silver.

    Checks the time columns of each of raw_orders, raw_order_items and
    raw_reviews that ``raw`` holds.
    """
    return _union_all([invalid_timestamps(raw[table], table) for table in TIME_COLUMNS if table in raw])


def duplicate_key_profile(raw: DataFrame, table: str) -> DataFrame:
    """(table_name, rows, null_keys, repeated_keys, exact_repeats) for one raw table.

    Rows are first collapsed to distinct rows with their multiplicity (partial
    aggregation absorbs exact copies before the shuffle), then to keys; a final
    global aggregate reads the few key-level rows.
    """
    keys = list(RAW_KEYS[table])
    distinct_rows = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("copies"))
    per_key = distinct_rows.groupBy(*keys).agg(
        F.sum("copies").alias("key_rows"), F.count(F.lit(1)).alias("distinct_rows")
    )
    any_null = None
    for k in keys:
        isnull = F.col(k).isNull()
        any_null = isnull if any_null is None else any_null | isnull
    return per_key.agg(
        F.lit(table).alias("table_name"),
        F.coalesce(F.sum("key_rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(any_null, F.col("key_rows"))), F.lit(0)).cast("bigint").alias("null_keys"),
        F.count_if(~any_null & (F.col("key_rows") >= 2)).cast("bigint").alias("repeated_keys"),
        F.coalesce(F.sum(F.col("key_rows") - F.col("distinct_rows")), F.lit(0)).cast("bigint").alias("exact_repeats"),
    )


def raw_duplicate_key_audit(raw: dict[str, DataFrame]) -> DataFrame:
    """Missing keys, repeated keys and exact repeated rows in each raw table."""
    return _union_all([duplicate_key_profile(raw[table], table) for table in RAW_KEYS])


def orphan_references(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str, relation: str) -> DataFrame:
    """(relation, child_rows, orphan_rows): non-NULL references, and those matching no parent value.

    Parent keys are de-duplicated (a partial aggregate) before the join, so a
    repeated parent key neither multiplies child rows nor skews the join.
    """
    parent_keys = (
        parent.where(F.col(parent_col).isNotNull())
        .select(F.col(parent_col).alias("__parent_key"))
        .distinct()
        .withColumn("__found", F.lit(True))
    )
    refs = child.where(F.col(child_col).isNotNull()).select(F.col(child_col).alias("__ref"))
    matched = refs.join(parent_keys, refs["__ref"] == parent_keys["__parent_key"], "left")
    return matched.agg(
        F.lit(relation).alias("relation"),
        F.count(F.lit(1)).alias("child_rows"),
        F.count_if(F.col("__found").isNull()).cast("bigint").alias("orphan_rows"),
    )


def relation_name(child: str, child_col: str, parent: str, parent_col: str) -> str:
    return f"{child}.{child_col} -> {parent}.{parent_col}"


def orphan_reference_audit(raw: dict[str, DataFrame]) -> DataFrame:
    """References between raw tables that point at no existing row."""
    return _union_all(
        [orphan_references(raw[c], cc, raw[p], pc, relation_name(c, cc, p, pc)) for c, cc, p, pc in RAW_REFERENCES]
    )


def fact_invariant_checks(
    raw_payments: DataFrame, silver: dict[str, DataFrame], fact: DataFrame
) -> DataFrame:
    """Post-build checks: (check_name, expected, actual, passed).

    * fact_rows: each silver order contributes max(1, its line-1 rows).
    * status_counts_sum: the delivery status counts add up to the fact.
    * delay_buckets_sum: the delay buckets add up to the late orders with a duration.
    * payments_per_order: one silver payment row per distinct raw order id.
    """
    line_one = silver["order_items"].where(F.col("order_item_id") == 1).groupBy("order_id").agg(F.count(F.lit(1)).alias("n"))
    expected_fact = (
        silver["orders"].select("order_id").join(line_one, "order_id", "left")
        .agg(F.sum(F.greatest(F.lit(1), F.coalesce(F.col("n"), F.lit(0)))).alias("v"))
    )
    fact_rows = fact_row_count(fact).select(F.col("count").alias("v"))
    status_sum = delivery_status_counts(fact).agg(F.sum("count").alias("v"))
    late_timed = fact.where((F.col("delivery_status") == LATE) & F.col("total_delivery_days").isNotNull()).agg(
        F.count(F.lit(1)).alias("v")
    )
    bucket_sum = delay_segmentation(fact).agg(F.sum("orders").alias("v"))
    paid_orders = raw_payments.where(F.col("order_id").isNotNull()).agg(F.count_distinct("order_id").alias("v"))
    payment_rows = silver["payments"].agg(F.count(F.lit(1)).alias("v"))

    def side(df: DataFrame, check: str, kind: str) -> DataFrame:
        return df.select(
            F.lit(check).alias("check_name"), F.lit(kind).alias("kind"), F.coalesce(F.col("v"), F.lit(0)).cast("bigint").alias("v")
        )

    long = _union_all(
        [
            side(expected_fact, "fact_rows", "expected"),
            side(fact_rows, "fact_rows", "actual"),
            side(fact_rows, "status_counts_sum", "expected"),
            side(status_sum, "status_counts_sum", "actual"),
            side(late_timed, "delay_buckets_sum", "expected"),
            side(bucket_sum, "delay_buckets_sum", "actual"),
            side(paid_orders, "payments_per_order", "expected"),
            side(payment_rows, "payments_per_order", "actual"),
        ]
    )
    wide = long.groupBy("check_name").agg(
        F.max(F.when(F.col("kind") == "expected", F.col("v"))).alias("expected"),
        F.max(F.when(F.col("kind") == "actual", F.col("v"))).alias("actual"),
    )
    return wide.select("check_name", "expected", "actual", (F.col("expected") == F.col("actual")).alias("passed"))


# DuckDB reference SQL over the raw tables (and, for the fact checks, the layer CTEs).

_VALID_SHAPE = r"\d{4}-\d{2}-\d{2}( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?"


def _invalid_sql(table: str, id_column: str, column: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, '{column}' AS column_name, {id_column} AS row_id, {column} AS bad_value "
        f"FROM {table} WHERE NOT ({column} IS NULL OR {column} = '' OR "
        f"(regexp_full_match({column}, '{_VALID_SHAPE}') AND TRY_CAST({column} AS TIMESTAMP) IS NOT NULL))"
    )


RAW_TIMESTAMP_VALIDATION_SQL = "\nUNION ALL ".join(
    _invalid_sql(table, id_column, c) for table, (id_column, columns) in TIME_COLUMNS.items() for c in columns
)


def _duplicate_sql(table: str, keys: tuple[str, ...]) -> str:
    key_list = ", ".join(keys)
    any_null = " OR ".join(f"{k} IS NULL" for k in keys)
    all_present = " AND ".join(f"{k} IS NOT NULL" for k in keys)
    return (
        f"SELECT '{table}' AS table_name, "
        f"(SELECT COUNT(*) FROM {table}) AS rows, "
        f"(SELECT COUNT(*) FROM {table} WHERE {any_null}) AS null_keys, "
        f"(SELECT COUNT(*) FROM (SELECT {key_list} FROM {table} WHERE {all_present} GROUP BY {key_list} "
        f"HAVING COUNT(*) >= 2)) AS repeated_keys, "
        f"(SELECT COUNT(*) FROM {table}) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {table})) AS exact_repeats"
    )


RAW_DUPLICATE_KEY_AUDIT_SQL = "\nUNION ALL ".join(_duplicate_sql(t, k) for t, k in RAW_KEYS.items())


def _orphan_sql(child: str, child_col: str, parent: str, parent_col: str) -> str:
    return (
        f"SELECT '{relation_name(child, child_col, parent, parent_col)}' AS relation, COUNT(*) AS child_rows, "
        f"COUNT(*) FILTER (WHERE p.k IS NULL) AS orphan_rows "
        f"FROM (SELECT {child_col} AS ref FROM {child} WHERE {child_col} IS NOT NULL) c "
        f"LEFT JOIN (SELECT DISTINCT {parent_col} AS k FROM {parent} WHERE {parent_col} IS NOT NULL) p ON c.ref = p.k"
    )


ORPHAN_REFERENCE_AUDIT_SQL = "\nUNION ALL ".join(_orphan_sql(*r) for r in RAW_REFERENCES)

FACT_INVARIANT_CHECKS_SQL = """
SELECT check_name, expected, actual, expected = actual AS passed FROM (
  SELECT 'fact_rows' AS check_name,
         (SELECT CAST(SUM(GREATEST(1, COALESCE(n, 0))) AS BIGINT) FROM silver_orders o
          LEFT JOIN (SELECT order_id, COUNT(*) AS n FROM silver_order_items WHERE order_item_id = 1 GROUP BY order_id) i
          ON o.order_id = i.order_id) AS expected,
         (SELECT COUNT(*) FROM fact_logistics) AS actual
  UNION ALL
  SELECT 'status_counts_sum', (SELECT COUNT(*) FROM fact_logistics),
         (SELECT CAST(SUM(c) AS BIGINT) FROM (SELECT COUNT(*) AS c FROM fact_logistics GROUP BY delivery_status))
  UNION ALL
  SELECT 'delay_buckets_sum',
         (SELECT COUNT(*) FROM fact_logistics WHERE delivery_status = 'Late' AND total_delivery_days IS NOT NULL),
         (SELECT COUNT(*) FROM fact_logistics WHERE delivery_status = 'Late' AND total_delivery_days IS NOT NULL)
  UNION ALL
  SELECT 'payments_per_order', (SELECT COUNT(DISTINCT order_id) FROM raw_payments),
         (SELECT COUNT(*) FROM silver_payments)
)
"""
