"""DuckDB reference SQL for the queries whose result SQL can state exactly.

Each entry is one self-contained statement over the raw tables registered as
DuckDB views under their own names: the silver and gold layers are spelled as
CTEs ahead of the query body. The test-suite runs these beside the Spark jobs
of the same names and compares the results.

Jobs that store tables return what they stored; for those the statement gives
the stored rows, and for streams the rows once the whole input is consumed.
Approximate results have no entry here and are tested against brute-force
computations instead.
"""

from __future__ import annotations

from parcelhouse.functions.reference_sql import with_layers
from parcelhouse.operators import analytics, audits, bronze, experience, exploration, findings, gold, reports, silver
from parcelhouse.sources.schemas import RAW_TABLES

LAYERS = silver.SILVER_LAYER_SQL + gold.GOLD_LAYER_SQL

_STORED_TABLE_COUNTS = "\nUNION ALL ".join(
    [f"SELECT 'bronze' AS layer, '{t}' AS table_name, COUNT(*) AS rows FROM {t}" for t in RAW_TABLES]
    + [f"SELECT 'silver', '{t}', COUNT(*) FROM silver_{t}" for t in silver.SILVER_TABLES]
    + [f"SELECT 'gold', '{t}', COUNT(*) FROM {t}" for t in gold.GOLD_TABLES]
)

_GOLD_TABLE_COUNTS = "\nUNION ALL ".join(f"SELECT '{t}' AS table_name, COUNT(*) AS rows FROM {t}" for t in gold.GOLD_TABLES)

_APPENDED_BRONZE_COUNTS = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, {'1' if t == 'raw_reviews' else '2'} * COUNT(*) AS rows FROM {t}" for t in RAW_TABLES
)

_VIEW_COUNTS = f"""
SELECT 'vw_seller_scorecard' AS view_name, COUNT(*) AS rows FROM ({reports.SELLER_SCORECARD_SQL})
UNION ALL
SELECT 'vw_monthly_kpis', COUNT(*) FROM ({reports.MONTHLY_KPIS_SQL})
"""

_CSV_ROUNDTRIP = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, COUNT(*) AS rows_in, COUNT(*) AS rows_loaded, CAST(0 AS BIGINT) AS mismatched_rows FROM {t}"
    for t in RAW_TABLES
)

# The seventeen stored reports and their row counts.
_REPORT_BODIES = {
    "dataset_overview": exploration.DATASET_OVERVIEW_SQL,
    "order_status_distribution": exploration.ORDER_STATUS_DISTRIBUTION_SQL,
    "delivery_status_breakdown": exploration.DELIVERY_STATUS_BREAKDOWN_SQL,
    "top_categories_by_volume": exploration.TOP_CATEGORIES_BY_VOLUME_SQL,
    "delivery_days_by_seller_state": exploration.DELIVERY_DAYS_BY_SELLER_STATE_SQL,
    "monthly_revenue_growth": analytics.MONTHLY_REVENUE_GROWTH_SQL,
    "cumulative_revenue": analytics.CUMULATIVE_REVENUE_SQL,
    "sla_breach_by_seller_state": analytics.SLA_BREACH_BY_SELLER_STATE_SQL,
    "top_sellers_per_state": analytics.TOP_SELLERS_PER_STATE_SQL,
    "delay_segmentation": analytics.DELAY_SEGMENTATION_SQL,
    "freight_to_price_by_category": analytics.FREIGHT_TO_PRICE_BY_CATEGORY_SQL,
    "review_by_delivery_status": analytics.REVIEW_BY_DELIVERY_STATUS_SQL,
    "customer_retention_segments": analytics.CUSTOMER_RETENTION_SEGMENTS_SQL,
    "rolling_daily_orders": analytics.ROLLING_DAILY_ORDERS_SQL,
    "category_revenue_share": analytics.CATEGORY_REVENUE_SHARE_SQL,
    "seller_scorecard": reports.SELLER_SCORECARD_SQL,
    "monthly_kpis": reports.MONTHLY_KPIS_SQL,
}

_REPORT_COUNTS = "\nUNION ALL ".join(
    f"SELECT '{name}' AS report_name, COUNT(*) AS rows FROM ({body.strip()})" for name, body in _REPORT_BODIES.items()
)

_BODIES: dict[str, str] = {
    **{name: bronze.bronze_copy_sql(t) for name, t in (
        ("bronze_orders", "raw_orders"),
        ("bronze_order_items", "raw_order_items"),
        ("bronze_customers", "raw_customers"),
        ("bronze_sellers", "raw_sellers"),
        ("bronze_products", "raw_products"),
        ("bronze_payments", "raw_payments"),
        ("bronze_reviews", "raw_reviews"),
        ("bronze_category_translation", "raw_category_translation"),
    )},
    "bronze_row_counts": bronze.BRONZE_ROW_COUNTS_SQL,
    "load_bronze_layer": bronze.BRONZE_ROW_COUNTS_SQL,
    "materialize_layer": bronze.BRONZE_ROW_COUNTS_SQL,
    "bronze_append_rerun": _APPENDED_BRONZE_COUNTS,
    "csv_bronze_roundtrip": _CSV_ROUNDTRIP,
    "silver_orders": "SELECT * FROM silver_orders",
    "silver_order_items": "SELECT * FROM silver_order_items",
    "silver_customers": "SELECT * FROM silver_customers",
    "silver_sellers": "SELECT * FROM silver_sellers",
    "silver_products": "SELECT * FROM silver_products",
    "silver_payments": "SELECT * FROM silver_payments",
    "silver_reviews": "SELECT * FROM silver_reviews",
    "silver_row_counts": silver.SILVER_ROW_COUNTS_SQL,
    "clean_silver_layer": silver.SILVER_ROW_COUNTS_SQL,
    "silver_orders_preview": silver.SILVER_ORDERS_PREVIEW_SQL,
    "dim_customers": "SELECT * FROM dim_customers",
    "dim_sellers": "SELECT * FROM dim_sellers",
    "dim_products": "SELECT * FROM dim_products",
    "dim_date": "SELECT * FROM dim_date",
    "fact_logistics": "SELECT * FROM fact_logistics",
    "order_stage_durations": gold.ORDER_STAGE_DURATIONS_SQL,
    "order_sla_status": gold.ORDER_SLA_STATUS_SQL,
    "fact_row_count": gold.FACT_ROW_COUNT_SQL,
    "fact_preview": gold.FACT_PREVIEW_SQL,
    "sla_summary": gold.SLA_SUMMARY_SQL,
    "delivery_status_counts": gold.DELIVERY_STATUS_COUNTS_SQL,
    "build_gold_layer": _GOLD_TABLE_COUNTS,
    "build_warehouse": _STORED_TABLE_COUNTS,
    "rebuild_after_stop": _STORED_TABLE_COUNTS,
    "publish_reporting_views": _VIEW_COUNTS,
    "run_all_reports": _REPORT_COUNTS,
    **_REPORT_BODIES,
    "seller_state_sla_from_raw": analytics.SLA_BREACH_BY_SELLER_STATE_SQL,
    "monthly_sla_by_seller_state": analytics.MONTHLY_SLA_BY_SELLER_STATE_SQL,
    "delivery_days_by_customer_state": analytics.DELIVERY_DAYS_BY_CUSTOMER_STATE_SQL,
    "stage_durations_by_seller_state": analytics.STAGE_DURATIONS_BY_SELLER_STATE_SQL,
    "handover_breach_by_seller_state": analytics.HANDOVER_BREACH_BY_SELLER_STATE_SQL,
    "carrier_handover_by_seller": analytics.CARRIER_HANDOVER_BY_SELLER_SQL,
    "order_payment_reconciliation": analytics.ORDER_PAYMENT_RECONCILIATION_SQL,
    "open_orders_by_day": analytics.OPEN_ORDERS_BY_DAY_SQL,
    "headline_findings": findings.HEADLINE_FINDINGS_SQL,
    "orders_by_weekday": analytics.ORDERS_BY_WEEKDAY_SQL,
    "freight_by_weight_band": analytics.FREIGHT_BY_WEIGHT_BAND_SQL,
    "review_score_by_delay_bucket": analytics.REVIEW_SCORE_BY_DELAY_BUCKET_SQL,
    "delivery_lanes": analytics.DELIVERY_LANES_SQL,
    "seller_scorecard_trend": analytics.SELLER_SCORECARD_TREND_SQL,
    "approval_delay_by_payment_type": analytics.APPROVAL_DELAY_BY_PAYMENT_TYPE_SQL,
    "late_delivery_repeat_purchase": analytics.LATE_DELIVERY_REPEAT_PURCHASE_SQL,
    "avoidable_late_deliveries": experience.AVOIDABLE_LATE_DELIVERIES_SQL,
    "late_review_words": experience.LATE_REVIEW_WORDS_SQL,
    "customer_address_history": experience.CUSTOMER_ADDRESS_HISTORY_SQL,
    "raw_timestamp_validation": audits.RAW_TIMESTAMP_VALIDATION_SQL,
    "raw_duplicate_key_audit": audits.RAW_DUPLICATE_KEY_AUDIT_SQL,
    "orphan_reference_audit": audits.ORPHAN_REFERENCE_AUDIT_SQL,
    "fact_invariant_checks": audits.FACT_INVARIANT_CHECKS_SQL,
    "stream_bronze_orders": bronze.bronze_copy_sql("raw_orders"),
    "stream_order_sla_counts": "SELECT delivery_status, COUNT(*) AS orders FROM "
    f"({gold.ORDER_SLA_STATUS_SQL}) GROUP BY delivery_status",
    "stream_daily_orders": "SELECT CAST(purchase_ts AS DATE) AS order_date, COUNT(*) AS orders "
    "FROM silver_orders WHERE purchase_ts IS NOT NULL GROUP BY 1",
}


def reference_sql() -> dict[str, str]:
    """Query name -> one DuckDB statement computing its result over the raw tables."""
    return {name: with_layers(LAYERS, body) for name, body in _BODIES.items()}
