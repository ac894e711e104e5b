"""The warehouse build: raw inputs to stored bronze, silver and gold layers, reporting views and stored reports.

The build writes layer after layer; the tables of one layer are independent
and are written side by side. Every table is computed from the stored tables
of the layer below (read back from Parquet), so each write is its own short
lineage, and a stopped build can resume at the first table that was not
committed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelhouse.operators import analytics, exploration, reports
from parcelhouse.operators.audits import raw_timestamp_validation
from parcelhouse.operators.bronze import bronze_table
from parcelhouse.operators.gold import GOLD_TABLES, build_gold
from parcelhouse.operators.silver import SILVER_TABLES, build_silver
from parcelhouse.plans.layers import Warehouse
from parcelhouse.sources.schemas import RAW_TABLES

BRONZE, SILVER, GOLD, REPORTS = "bronze", "silver", "gold", "reports"

# Every stored table, in build order.
BUILD_ORDER: tuple[tuple[str, str], ...] = (
    tuple((BRONZE, t) for t in RAW_TABLES) + tuple((SILVER, t) for t in SILVER_TABLES) + tuple((GOLD, t) for t in GOLD_TABLES)
)

# Bronze tables replaced on every load even when the others are appended to.
REPLACED_ON_LOAD = ("raw_reviews",)


class MalformedTimestamps(ValueError):
    """Raised before cleaning when order or order-line time text cannot be parsed."""


def stored_layer(warehouse: Warehouse, layer: str, names) -> dict[str, DataFrame]:
    return {name: warehouse.read(layer, name) for name in names}


def check_order_timestamps(bronze: dict[str, DataFrame]) -> None:
    """Stop the build before silver when any order or order-line time is malformed."""
    checked = {name: bronze[name] for name in ("raw_orders", "raw_order_items")}
    bad = raw_timestamp_validation(checked)
    # A single pass, which brings at most five examples.
    sample = bad.orderBy("table_name", "column_name", "bad_value").limit(5).collect()
    if sample:
        shown = ", ".join(f"{r.table_name}.{r.column_name}={r.bad_value!r}" for r in sample)
        raise MalformedTimestamps(f"malformed time text before cleaning: {shown}")


def load_bronze_layer(warehouse: Warehouse, raw: dict[str, DataFrame], mode: str = "overwrite") -> DataFrame:
    """Store the eight raw inputs unchanged as bronze tables; return (table_name, rows) counted from storage.

    With ``mode='append'`` seven tables keep their earlier rows and receive the
    new ones while reviews are replaced, as a repeated load does.
    """
    modes = {name: "overwrite" if name in REPLACED_ON_LOAD else mode for name in RAW_TABLES}
    warehouse.write_many(BRONZE, {name: bronze_table(raw[name], name) for name in RAW_TABLES}, modes)
    return warehouse.counts(BRONZE, RAW_TABLES)


def _silver_plan(warehouse: Warehouse) -> dict[str, DataFrame]:
    return build_silver(stored_layer(warehouse, BRONZE, RAW_TABLES))


def _gold_plan(warehouse: Warehouse) -> dict[str, DataFrame]:
    return build_gold(stored_layer(warehouse, SILVER, SILVER_TABLES))


def clean_silver_layer(warehouse: Warehouse) -> DataFrame:
    """Clean the stored bronze tables into the seven silver tables; return (layer, count) per table."""
    check_order_timestamps(stored_layer(warehouse, BRONZE, RAW_TABLES))
    warehouse.write_many(SILVER, _silver_plan(warehouse))
    return warehouse.counts(SILVER, SILVER_TABLES, label_column="layer", count_column="count", prefix="silver.")


def build_gold_layer(warehouse: Warehouse) -> DataFrame:
    """Build the star schema from the stored silver tables; return (table_name, rows) per gold table."""
    warehouse.write_many(GOLD, _gold_plan(warehouse))
    return warehouse.counts(GOLD, GOLD_TABLES)


def publish_reporting_views(warehouse: Warehouse) -> DataFrame:
    """Define the reporting views over the stored gold tables and read each back by name.

    The views are catalog views (``gold.vw_*``) plus same-named session views, so
    both ``gold.vw_monthly_kpis`` and ``vw_monthly_kpis`` answer SQL. A view stores
    its query, not rows, so a rebuilt fact changes what it returns.
    """
    spark = warehouse.spark
    for name in ("fact_logistics", "dim_sellers"):
        warehouse.register(GOLD, name)
    counts = []
    for view, sql in reports.view_definitions(f"{GOLD}.fact_logistics", f"{GOLD}.dim_sellers").items():
        spark.sql(f"CREATE OR REPLACE VIEW {GOLD}.{view} AS {sql}")
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {view} AS SELECT * FROM {GOLD}.{view}")
        counts.append(spark.table(view).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(view).alias("view_name"), "rows"))
    return counts[0].unionByName(counts[1])


def _stored_counts(warehouse: Warehouse) -> DataFrame:
    parts = [
        warehouse.read(layer, name).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "rows"
        )
        for layer, name in BUILD_ORDER
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def incomplete_tables(warehouse: Warehouse) -> list[tuple[str, str]]:
    """Tables of the build that are missing or were cut off part-way (no committed write)."""
    return [(layer, name) for layer, name in BUILD_ORDER if not warehouse.is_complete(layer, name)]


def build_warehouse(warehouse: Warehouse, raw: dict[str, DataFrame], resume: bool = False) -> DataFrame:
    """Raw inputs to 8 bronze, 7 silver and 5 gold tables plus both views; (layer, table_name, rows) per table.

    Every table is overwritten, so a rerun stores the same tables as the first
    run. With ``resume`` the build keeps the committed tables that precede the
    first missing or partial one and rewrites everything from there on, so a
    partial table is replaced, never appended to. A malformed order or
    order-line time stops the build before any silver or gold table is stored.
    """
    start = 0
    if resume:
        incomplete = set(incomplete_tables(warehouse))
        while start < len(BUILD_ORDER) and BUILD_ORDER[start] not in incomplete:
            warehouse.register(*BUILD_ORDER[start])
            start += 1
    plans: dict[str, Callable[[], dict[str, DataFrame]]] = {
        BRONZE: lambda: {name: bronze_table(raw[name], name) for name in RAW_TABLES},
        SILVER: lambda: _silver_plan(warehouse),
        GOLD: lambda: _gold_plan(warehouse),
    }
    remaining = BUILD_ORDER[start:]
    for layer in (BRONZE, SILVER, GOLD):
        names = [name for step_layer, name in remaining if step_layer == layer]
        if not names:
            continue
        if layer == SILVER:
            check_order_timestamps(stored_layer(warehouse, BRONZE, RAW_TABLES))
        plan = plans[layer]()
        warehouse.write_many(layer, {name: plan[name] for name in names})
    publish_reporting_views(warehouse)
    return _stored_counts(warehouse)


def rebuild_after_stop(warehouse: Warehouse, raw: dict[str, DataFrame]) -> DataFrame:
    """Finish a build that stopped part-way, so the store ends as one clean run leaves it."""
    return build_warehouse(warehouse, raw, resume=True)


def bronze_append_rerun(warehouse: Warehouse, raw: dict[str, DataFrame]) -> DataFrame:
    """Load the raw inputs twice in append mode: seven tables double, reviews are replaced."""
    load_bronze_layer(warehouse, raw, mode="append")
    return load_bronze_layer(warehouse, raw, mode="append")


def report_plans(gold: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The seventeen reports over the gold tables, keyed by report name."""
    fact, sellers, products, customers = gold["fact_logistics"], gold["dim_sellers"], gold["dim_products"], gold["dim_customers"]
    return {
        "dataset_overview": exploration.dataset_overview(fact),
        "order_status_distribution": exploration.order_status_distribution(fact),
        "delivery_status_breakdown": exploration.delivery_status_breakdown(fact),
        "top_categories_by_volume": exploration.top_categories_by_volume(fact, products),
        "delivery_days_by_seller_state": exploration.delivery_days_by_seller_state(fact, sellers),
        "monthly_revenue_growth": analytics.monthly_revenue_growth(fact),
        "cumulative_revenue": analytics.cumulative_revenue(fact),
        "sla_breach_by_seller_state": analytics.sla_breach_by_seller_state(fact, sellers),
        "top_sellers_per_state": analytics.top_sellers_per_state(fact, sellers),
        "delay_segmentation": analytics.delay_segmentation(fact),
        "freight_to_price_by_category": analytics.freight_to_price_by_category(fact, products),
        "review_by_delivery_status": analytics.review_by_delivery_status(fact),
        "customer_retention_segments": analytics.customer_retention_segments(fact, customers),
        "rolling_daily_orders": analytics.rolling_daily_orders(fact),
        "category_revenue_share": analytics.category_revenue_share(fact, products),
        "seller_scorecard": reports.seller_scorecard(fact, sellers),
        "monthly_kpis": reports.monthly_kpis(fact),
    }


# Reports and analyses that run over a stored warehouse.
ANALYSIS_NAMES = (
    "dataset_overview",
    "order_status_distribution",
    "delivery_status_breakdown",
    "top_categories_by_volume",
    "delivery_days_by_seller_state",
    "monthly_revenue_growth",
    "cumulative_revenue",
    "sla_breach_by_seller_state",
    "top_sellers_per_state",
    "delay_segmentation",
    "freight_to_price_by_category",
    "review_by_delivery_status",
    "customer_retention_segments",
    "rolling_daily_orders",
    "category_revenue_share",
    "seller_scorecard",
    "monthly_kpis",
    "monthly_sla_by_seller_state",
    "delivery_days_by_customer_state",
    "delivery_days_percentiles_by_state",
    "dataset_overview_approx",
    "stage_durations_by_seller_state",
    "handover_breach_by_seller_state",
    "orders_by_weekday",
    "freight_by_weight_band",
    "review_score_by_delay_bucket",
    "delivery_lanes",
    "seller_scorecard_trend",
    "approval_delay_by_payment_type",
    "late_delivery_repeat_purchase",
)


def analysis_plans(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Every report and further analysis as lazy plans over a stored warehouse's gold (and silver) tables."""
    gold = stored_layer(warehouse, GOLD, GOLD_TABLES)
    fact, sellers, products, customers = gold["fact_logistics"], gold["dim_sellers"], gold["dim_products"], gold["dim_customers"]
    silver = stored_layer(warehouse, SILVER, ("orders", "order_items", "payments"))
    return {
        **report_plans(gold),
        "monthly_sla_by_seller_state": analytics.monthly_sla_by_seller_state(fact, sellers),
        "delivery_days_by_customer_state": analytics.delivery_days_by_customer_state(fact, customers),
        "delivery_days_percentiles_by_state": analytics.delivery_days_percentiles_by_state(fact, sellers),
        "dataset_overview_approx": exploration.dataset_overview_approx(fact),
        "stage_durations_by_seller_state": analytics.stage_durations_by_seller_state(fact, sellers),
        "handover_breach_by_seller_state": analytics.handover_breach_by_seller_state(silver["orders"], silver["order_items"], sellers),
        "orders_by_weekday": analytics.orders_by_weekday(fact, gold["dim_date"]),
        "freight_by_weight_band": analytics.freight_by_weight_band(fact, products),
        "review_score_by_delay_bucket": analytics.review_score_by_delay_bucket(fact),
        "delivery_lanes": analytics.delivery_lanes(fact, sellers, customers),
        "seller_scorecard_trend": analytics.seller_scorecard_trend(fact, sellers),
        "approval_delay_by_payment_type": analytics.approval_delay_by_payment_type(fact, silver["payments"]),
        "late_delivery_repeat_purchase": analytics.late_delivery_repeat_purchase(fact, customers),
    }


def stored_report(warehouse: Warehouse, name: str) -> DataFrame:
    """One report or analysis over a stored warehouse, reading its gold tables instead of the raw inputs.

    Builds the plans of every analysis to pick one; to run several, take
    :func:`analysis_plans` once instead.
    """
    return analysis_plans(warehouse)[name]


def run_all_reports(warehouse: Warehouse) -> DataFrame:
    """Run every report over the stored gold tables and store each result; (report_name, rows) per report.

    The reports run side by side. Each reads only the fact columns it needs
    straight from Parquet, which at scale beats caching the full-width fact.
    """
    plans = report_plans(stored_layer(warehouse, GOLD, GOLD_TABLES))
    warehouse.write_many(REPORTS, plans)
    return warehouse.counts(REPORTS, list(plans), label_column="report_name")
