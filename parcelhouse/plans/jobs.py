"""Runnable jobs: each takes a SparkSession and the folder holding the raw inputs.

A raw folder holds one Parquet file (or folder) per raw table, named
``raw_orders.parquet``, ``raw_order_items.parquet`` and so on. Report jobs
build the layers they need as one lazy plan straight from the raw tables:
they leave out the per-order joins whose columns they do not read, and
Catalyst prunes every other unused column down to the Parquet scans. Jobs that
store tables write them under a fresh folder below the warehouse base (see
:func:`parcelhouse.plans.layers.warehouse_base`) and return what was stored.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from parcelhouse.operators import analytics, audits, experience, exploration, findings, forecasts, gold, quotes, reports, risk, silver
from parcelhouse.operators.bronze import bronze_row_counts as _bronze_row_counts
from parcelhouse.operators.bronze import bronze_table
from parcelhouse.plans import erasure
from parcelhouse.plans import warehouse as wh
from parcelhouse.plans.layers import SAVE_MODES, Warehouse, new_run_root
from parcelhouse.plans.layers import materialize_layer as _materialize_layer
from parcelhouse.sources.csv import csv_bronze_roundtrip as _csv_bronze_roundtrip
from parcelhouse.sources.raw import read_raw, read_raw_tables
from parcelhouse.sources.schemas import RAW_TABLES
from parcelhouse.streaming import orders_stream

# Raw inputs behind each silver table.
SILVER_INPUTS = {
    "orders": ("raw_orders",),
    "order_items": ("raw_order_items",),
    "customers": ("raw_customers",),
    "sellers": ("raw_sellers",),
    "products": ("raw_products", "raw_category_translation"),
    "payments": ("raw_payments",),
    "reviews": ("raw_reviews",),
}

_SILVER_BUILDERS = {
    "orders": silver.silver_orders,
    "order_items": silver.silver_order_items,
    "customers": silver.silver_customers,
    "sellers": silver.silver_sellers,
    "products": silver.silver_products,
    "payments": silver.silver_payments,
    "reviews": silver.silver_reviews,
}


def silver_from_raw(spark: SparkSession, raw_dir: str, names=silver.SILVER_TABLES) -> dict[str, DataFrame]:
    """The named silver tables as lazy plans over the raw tables."""
    return {name: _SILVER_BUILDERS[name](*[read_raw(spark, raw_dir, t) for t in SILVER_INPUTS[name]]) for name in names}


def fact_from_raw(spark: SparkSession, raw_dir: str, extras=("payments", "reviews")) -> DataFrame:
    """The fact as a lazy plan over the raw tables.

    ``extras`` names the per-order inputs to join (``payments``, ``reviews``);
    reports that read neither total_payment nor avg_review_score leave them out,
    which changes no row and saves their scans and shuffles.
    """
    s = silver_from_raw(spark, raw_dir, ("orders", "order_items", *extras))
    return gold.fact_logistics(s["orders"], s["order_items"], s.get("payments"), s.get("reviews"))


def dimension_from_raw(spark: SparkSession, raw_dir: str, name: str) -> DataFrame:
    """A dimension (dim_sellers, dim_products or dim_customers) as a lazy plan over its raw table."""
    if name == "dim_sellers":
        return gold.dim_sellers(silver_from_raw(spark, raw_dir, ("sellers",))["sellers"])
    if name == "dim_products":
        return gold.dim_products(silver_from_raw(spark, raw_dir, ("products",))["products"])
    return gold.dim_customers(silver_from_raw(spark, raw_dir, ("customers",))["customers"])


def _new_warehouse(spark: SparkSession, label: str) -> Warehouse:
    return Warehouse(spark, new_run_root(spark, label))


# Whole-warehouse jobs.


def build_warehouse(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw inputs to bronze, silver, gold and both views; stored row counts per table."""
    return wh.build_warehouse(_new_warehouse(spark, "warehouse"), read_raw_tables(spark, raw_dir))


def load_bronze_layer(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Store the eight raw inputs as bronze tables; the load audit counted from storage."""
    return wh.load_bronze_layer(_new_warehouse(spark, "bronze"), read_raw_tables(spark, raw_dir))


def clean_silver_layer(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Load bronze, then clean it into the seven stored silver tables; the cleaning audit."""
    warehouse = _new_warehouse(spark, "silver")
    wh.load_bronze_layer(warehouse, read_raw_tables(spark, raw_dir))
    return wh.clean_silver_layer(warehouse)


def build_gold_layer(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Load bronze, clean silver, then store the star schema; stored row counts of the gold tables."""
    warehouse = _new_warehouse(spark, "gold")
    wh.load_bronze_layer(warehouse, read_raw_tables(spark, raw_dir))
    wh.clean_silver_layer(warehouse)
    return wh.build_gold_layer(warehouse)


def publish_reporting_views(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Build the warehouse, then publish and read back vw_seller_scorecard and vw_monthly_kpis."""
    warehouse = _new_warehouse(spark, "views")
    wh.build_warehouse(warehouse, read_raw_tables(spark, raw_dir))
    return wh.publish_reporting_views(warehouse)


def run_all_reports(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Build the warehouse, then run and store the seventeen reports over the stored gold tables."""
    warehouse = _new_warehouse(spark, "reports")
    wh.build_warehouse(warehouse, read_raw_tables(spark, raw_dir))
    return wh.run_all_reports(warehouse)


def bronze_append_rerun(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Two loads in append mode: stored counts double, except reviews which are replaced."""
    return wh.bronze_append_rerun(_new_warehouse(spark, "append"), read_raw_tables(spark, raw_dir))


def materialize_layer(spark: SparkSession, raw_dir: str, mode: str = "overwrite") -> DataFrame:
    """Store the raw tables under namespace 'bronze' with overwrite, then again with ``mode``; stored counts.

    Under ``error`` the second write is refused because the tables exist; the
    counts then show the first write's tables, intact.
    """
    warehouse = _new_warehouse(spark, "materialize")
    tables = {name: bronze_table(df, name) for name, df in read_raw_tables(spark, raw_dir).items()}
    _materialize_layer(spark, warehouse.root, wh.BRONZE, tables, "overwrite")
    try:
        _materialize_layer(spark, warehouse.root, wh.BRONZE, tables, mode)
    except AnalysisException:
        if SAVE_MODES[mode.lower()] != "error":
            raise
    return warehouse.counts(wh.BRONZE, RAW_TABLES)


def csv_bronze_roundtrip(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Land the raw tables as header CSV, load them into bronze with declared schemas, and count mismatches."""
    warehouse = _new_warehouse(spark, "csv")
    return _csv_bronze_roundtrip(warehouse, read_raw_tables(spark, raw_dir))


def seller_state_sla_from_raw(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw orders, lines, sellers, payments and reviews straight to the SLA breach rate per seller state."""
    return analytics.sla_breach_by_seller_state(fact_from_raw(spark, raw_dir, ()), dimension_from_raw(spark, raw_dir, "dim_sellers"))


# Bronze tables, each stored and read back.


def _bronze(spark: SparkSession, raw_dir: str, name: str) -> DataFrame:
    warehouse = _new_warehouse(spark, name)
    return warehouse.write(wh.BRONZE, name, bronze_table(read_raw(spark, raw_dir, name), name))


def bronze_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Order headers, stored unchanged with their times as text."""
    return _bronze(spark, raw_dir, "raw_orders")


def bronze_order_items(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Order lines with price and freight, stored unchanged."""
    return _bronze(spark, raw_dir, "raw_order_items")


def bronze_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per-order customer records, stored unchanged."""
    return _bronze(spark, raw_dir, "raw_customers")


def bronze_sellers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Sellers, stored unchanged."""
    return _bronze(spark, raw_dir, "raw_sellers")


def bronze_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The product catalogue, stored unchanged."""
    return _bronze(spark, raw_dir, "raw_products")


def bronze_payments(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Payments, stored unchanged."""
    return _bronze(spark, raw_dir, "raw_payments")


def bronze_reviews(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Customer reviews with their free text intact, stored unchanged."""
    return _bronze(spark, raw_dir, "raw_reviews")


def bronze_category_translation(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The category name lookup, stored unchanged."""
    return _bronze(spark, raw_dir, "raw_category_translation")


def bronze_row_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Load audit over the eight raw tables."""
    return _bronze_row_counts(read_raw_tables(spark, raw_dir))


# Silver tables, each stored and read back.


def _silver(spark: SparkSession, raw_dir: str, name: str) -> DataFrame:
    warehouse = _new_warehouse(spark, f"silver-{name}")
    return warehouse.write(wh.SILVER, name, silver_from_raw(spark, raw_dir, (name,))[name])


def silver_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Cleaned order headers with parsed times."""
    return _silver(spark, raw_dir, "orders")


def silver_order_items(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Cleaned order lines with a parsed deadline."""
    return _silver(spark, raw_dir, "order_items")


def silver_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Cleaned customer records."""
    return _silver(spark, raw_dir, "customers")


def silver_sellers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Cleaned sellers."""
    return _silver(spark, raw_dir, "sellers")


def silver_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Products with English categories and default weights and lengths."""
    return _silver(spark, raw_dir, "products")


def silver_payments(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Payments collapsed to one row per order."""
    return _silver(spark, raw_dir, "payments")


def silver_reviews(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Mean valid review score per order."""
    return _silver(spark, raw_dir, "reviews")


def silver_row_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Cleaning audit over the seven silver tables."""
    return silver.silver_row_counts(silver_from_raw(spark, raw_dir))


def silver_orders_preview(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Five cleaned orders with the smallest ids."""
    return silver.silver_orders_preview(silver_from_raw(spark, raw_dir, ("orders",))["orders"])


# Gold tables and checks.


def _gold(spark: SparkSession, raw_dir: str, name: str, df: DataFrame) -> DataFrame:
    return _new_warehouse(spark, name).write(wh.GOLD, name, df)


def dim_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The stored customer dimension."""
    return _gold(spark, raw_dir, "dim_customers", dimension_from_raw(spark, raw_dir, "dim_customers"))


def dim_sellers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The stored seller dimension."""
    return _gold(spark, raw_dir, "dim_sellers", dimension_from_raw(spark, raw_dir, "dim_sellers"))


def dim_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The stored product dimension."""
    return _gold(spark, raw_dir, "dim_products", dimension_from_raw(spark, raw_dir, "dim_products"))


def dim_date(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The stored calendar of purchase dates."""
    orders = silver_from_raw(spark, raw_dir, ("orders",))["orders"]
    return _gold(spark, raw_dir, "dim_date", gold.dim_date(orders))


def fact_logistics(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The stored order-level fact."""
    return _gold(spark, raw_dir, "fact_logistics", fact_from_raw(spark, raw_dir))


def order_stage_durations(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Stage durations per cleaned order."""
    return gold.order_stage_durations(silver_from_raw(spark, raw_dir, ("orders",))["orders"])


def order_sla_status(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Delivery status per cleaned order."""
    return gold.order_sla_status(silver_from_raw(spark, raw_dir, ("orders",))["orders"])


def fact_row_count(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Size of the fact."""
    return gold.fact_row_count(fact_from_raw(spark, raw_dir, ()))


def fact_preview(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Ten fact rows with the smallest order ids."""
    return gold.fact_preview(fact_from_raw(spark, raw_dir, ("reviews",)))


def sla_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Orders, share and mean days per delivery status."""
    return gold.sla_summary(fact_from_raw(spark, raw_dir, ()))


def delivery_status_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Fact rows per delivery status."""
    return gold.delivery_status_counts(fact_from_raw(spark, raw_dir, ()))


# Exploratory queries.


def dataset_overview(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One-row profile of the fact."""
    return exploration.dataset_overview(fact_from_raw(spark, raw_dir, ()))


def dataset_overview_approx(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One-row profile of the fact with approximate distinct counts."""
    return exploration.dataset_overview_approx(fact_from_raw(spark, raw_dir, ()))


def order_status_distribution(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Count and share per order status."""
    return exploration.order_status_distribution(fact_from_raw(spark, raw_dir, ()))


def delivery_status_breakdown(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Count and mean days of delivered orders per status."""
    return exploration.delivery_status_breakdown(fact_from_raw(spark, raw_dir, ()))


def top_categories_by_volume(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The ten categories with the most orders."""
    return exploration.top_categories_by_volume(fact_from_raw(spark, raw_dir, ()), dimension_from_raw(spark, raw_dir, "dim_products"))


def delivery_days_by_seller_state(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Mean delivery days per seller state."""
    return exploration.delivery_days_by_seller_state(fact_from_raw(spark, raw_dir, ()), dimension_from_raw(spark, raw_dir, "dim_sellers"))


# Analyses.


def monthly_revenue_growth(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Monthly orders and revenue with growth over the previous month."""
    return analytics.monthly_revenue_growth(fact_from_raw(spark, raw_dir, ()))


def cumulative_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Daily revenue and its running total."""
    return analytics.cumulative_revenue(fact_from_raw(spark, raw_dir, ()))


def sla_breach_by_seller_state(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Late share of delivered orders per seller state."""
    return analytics.sla_breach_by_seller_state(fact_from_raw(spark, raw_dir, ()), dimension_from_raw(spark, raw_dir, "dim_sellers"))


def top_sellers_per_state(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Top-ranked sellers by on-time rate in each state."""
    return analytics.top_sellers_per_state(fact_from_raw(spark, raw_dir, ()), dimension_from_raw(spark, raw_dir, "dim_sellers"))


def delay_segmentation(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Late orders bucketed by days past the promise."""
    return analytics.delay_segmentation(fact_from_raw(spark, raw_dir, ()))


def freight_to_price_by_category(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Freight as a share of price for the fifteen highest categories."""
    return analytics.freight_to_price_by_category(fact_from_raw(spark, raw_dir, ()), dimension_from_raw(spark, raw_dir, "dim_products"))


def review_by_delivery_status(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Review scores of on-time and late orders."""
    return analytics.review_by_delivery_status(fact_from_raw(spark, raw_dir, ("reviews",)))


def customer_retention_segments(spark: SparkSession, raw_dir: str) -> DataFrame:
    """People by number of orders placed."""
    return analytics.customer_retention_segments(fact_from_raw(spark, raw_dir, ()), dimension_from_raw(spark, raw_dir, "dim_customers"))


def rolling_daily_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Daily orders with a seven-row rolling mean."""
    return analytics.rolling_daily_orders(fact_from_raw(spark, raw_dir, ()))


def category_revenue_share(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Revenue share per category."""
    return analytics.category_revenue_share(fact_from_raw(spark, raw_dir, ()), dimension_from_raw(spark, raw_dir, "dim_products"))


def monthly_sla_by_seller_state(spark: SparkSession, raw_dir: str) -> DataFrame:
    """SLA breach rate per month and seller state."""
    return analytics.monthly_sla_by_seller_state(fact_from_raw(spark, raw_dir, ()), dimension_from_raw(spark, raw_dir, "dim_sellers"))


def delivery_days_by_customer_state(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Mean delivery days per customer state."""
    return analytics.delivery_days_by_customer_state(fact_from_raw(spark, raw_dir, ()), dimension_from_raw(spark, raw_dir, "dim_customers"))


def delivery_days_percentiles_by_state(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of delivery days per seller state."""
    return analytics.delivery_days_percentiles_by_state(fact_from_raw(spark, raw_dir, ()), dimension_from_raw(spark, raw_dir, "dim_sellers"))


def stage_durations_by_seller_state(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Mean approval, dispatch, transit and total time per seller state."""
    return analytics.stage_durations_by_seller_state(fact_from_raw(spark, raw_dir, ()), dimension_from_raw(spark, raw_dir, "dim_sellers"))


def handover_breach_by_seller_state(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Lines handed to the carrier after the seller's deadline, per seller state."""
    s = silver_from_raw(spark, raw_dir, ("orders", "order_items"))
    return analytics.handover_breach_by_seller_state(s["orders"], s["order_items"], dimension_from_raw(spark, raw_dir, "dim_sellers"))


def carrier_handover_by_seller(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Share of lines handed to the carrier too late, per seller with enough volume."""
    s = silver_from_raw(spark, raw_dir, ("orders", "order_items"))
    return analytics.carrier_handover_by_seller(s["orders"], s["order_items"], dimension_from_raw(spark, raw_dir, "dim_sellers"))


def order_payment_reconciliation(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Orders whose payments disagree with the price and freight of their lines."""
    s = silver_from_raw(spark, raw_dir, ("order_items", "payments"))
    return analytics.order_payment_reconciliation(s["order_items"], s["payments"])


def open_orders_by_day(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Orders open at the end of each day, by what they wait for."""
    return analytics.open_orders_by_day(silver_from_raw(spark, raw_dir, ("orders",))["orders"])


def headline_findings(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Seven headline figures; the fact is stored first, as each of them reads it."""
    fact = _new_warehouse(spark, "findings").write(wh.GOLD, "fact_logistics", fact_from_raw(spark, raw_dir, ("reviews",)))
    return findings.headline_findings(fact, *[dimension_from_raw(spark, raw_dir, f"dim_{x}") for x in ("sellers", "products", "customers")])


def orders_by_weekday(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Orders and on-time share by purchase day of week."""
    orders = silver_from_raw(spark, raw_dir, ("orders",))["orders"]
    return analytics.orders_by_weekday(fact_from_raw(spark, raw_dir, ()), gold.dim_date(orders))


def freight_by_weight_band(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Freight against price per product weight band."""
    return analytics.freight_by_weight_band(fact_from_raw(spark, raw_dir, ()), dimension_from_raw(spark, raw_dir, "dim_products"))


def review_score_by_delay_bucket(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Mean review score of on-time orders and of late orders by delay bucket."""
    return analytics.review_score_by_delay_bucket(fact_from_raw(spark, raw_dir, ("reviews",)))


def delivery_lanes(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Delivery volume, days and lateness per seller-state to customer-state lane."""
    return analytics.delivery_lanes(
        fact_from_raw(spark, raw_dir, ()),
        dimension_from_raw(spark, raw_dir, "dim_sellers"),
        dimension_from_raw(spark, raw_dir, "dim_customers"),
    )


def seller_scorecard_trend(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The seller scorecard per purchase month."""
    return analytics.seller_scorecard_trend(fact_from_raw(spark, raw_dir, ("reviews",)), dimension_from_raw(spark, raw_dir, "dim_sellers"))


def approval_delay_by_payment_type(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Approval and dispatch times and on-time share per payment type."""
    s = silver_from_raw(spark, raw_dir, ("payments",))
    return analytics.approval_delay_by_payment_type(fact_from_raw(spark, raw_dir, ()), s["payments"])


def late_delivery_repeat_purchase(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Repeat-purchase share after an on-time versus a late first delivery."""
    return analytics.late_delivery_repeat_purchase(fact_from_raw(spark, raw_dir, ()), dimension_from_raw(spark, raw_dir, "dim_customers"))


def late_delivery_risk(spark: SparkSession, raw_dir: str, since: str = "2018-07-01") -> DataFrame:
    """The risk of late delivery of every order purchased from ``since`` on, scored at its purchase."""
    s = silver_from_raw(spark, raw_dir, ("orders", "order_items"))
    return risk.late_delivery_risk(s["orders"], s["order_items"], since)


def quote_delivery_dates(spark: SparkSession, raw_dir: str, since: str = "2018-07-01") -> DataFrame:
    """A delivery date to quote for every order purchased from ``since`` on, beside the promised and the real one."""
    s = silver_from_raw(spark, raw_dir, ("orders", "order_items", "customers", "sellers"))
    return quotes.quote_delivery_dates(s["orders"], s["order_items"], s["customers"], s["sellers"], since)


def forecast_weekly_orders(spark: SparkSession, raw_dir: str, since: str = "2018-07-02") -> DataFrame:
    """Orders to expect per seller state in each of the 13 weeks from a Monday on, beside those that came."""
    return forecasts.forecast_weekly_orders(fact_from_raw(spark, raw_dir, ()), dimension_from_raw(spark, raw_dir, "dim_sellers"), since)


def erase_inactive_customers(spark: SparkSession, raw_dir: str, before: str = "2017-10-01") -> DataFrame:
    """Build the warehouse, then forget everyone whose latest purchase was before a date; rows erased per table."""
    warehouse = _new_warehouse(spark, "erasure")
    wh.build_warehouse(warehouse, read_raw_tables(spark, raw_dir))
    return erasure.erase_inactive_customers(warehouse, before)


def avoidable_late_deliveries(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Late deliveries that a punctual handover would have avoided, per seller state."""
    s = silver_from_raw(spark, raw_dir, ("orders", "order_items"))
    return experience.avoidable_late_deliveries(s["orders"], s["order_items"], dimension_from_raw(spark, raw_dir, "dim_sellers"))


def late_review_words(spark: SparkSession, raw_dir: str) -> DataFrame:
    """How often each word occurs in reviews of late and of on-time orders."""
    return experience.late_review_words(silver_from_raw(spark, raw_dir, ("orders",))["orders"], read_raw(spark, raw_dir, "raw_reviews"))


def customer_address_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The stored dimension of people with the places they lived in over time."""
    orders = silver_from_raw(spark, raw_dir, ("orders",))["orders"]
    return _gold(spark, raw_dir, "customer_address_history", experience.customer_address_history(orders, dimension_from_raw(spark, raw_dir, "dim_customers")))


# Reporting views as DataFrames.


def seller_scorecard(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per-seller logistics scorecard."""
    return reports.seller_scorecard(fact_from_raw(spark, raw_dir, ("reviews",)), dimension_from_raw(spark, raw_dir, "dim_sellers"))


def monthly_kpis(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Monthly logistics KPIs over delivered orders."""
    return reports.monthly_kpis(fact_from_raw(spark, raw_dir, ("reviews",)))


# Audits.


def raw_timestamp_validation(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw time values that cleaning cannot parse."""
    return audits.raw_timestamp_validation(read_raw_tables(spark, raw_dir, list(audits.TIME_COLUMNS)))


def raw_duplicate_key_audit(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Missing keys, repeated keys and exact copies per raw table."""
    return audits.raw_duplicate_key_audit(read_raw_tables(spark, raw_dir))


def orphan_reference_audit(spark: SparkSession, raw_dir: str) -> DataFrame:
    """References between raw tables that match no row."""
    return audits.orphan_reference_audit(read_raw_tables(spark, raw_dir))


def fact_invariant_checks(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Consistency checks between silver, the fact, status counts and delay buckets."""
    s = silver_from_raw(spark, raw_dir, ("orders", "order_items", "payments", "reviews"))
    fact = gold.fact_logistics(s["orders"], s["order_items"], s["payments"], s["reviews"])
    return audits.fact_invariant_checks(read_raw(spark, raw_dir, "raw_payments"), s, fact)


# Streams, each run until the input present now is consumed.


def stream_bronze_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Order headers streamed into bronze; the stored table once the input is consumed."""
    return orders_stream.run_bronze_orders(spark, raw_dir, new_run_root(spark, "stream-bronze"))


def stream_order_sla_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Running counts of orders per delivery status; the counts once the input is consumed."""
    return orders_stream.run_order_sla_counts(spark, raw_dir, new_run_root(spark, "stream-sla"))


def stream_daily_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Running counts of orders per purchase date; the counts once the input is consumed."""
    return orders_stream.run_daily_orders(spark, raw_dir, new_run_root(spark, "stream-daily"))
