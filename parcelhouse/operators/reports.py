"""Reporting views: the per-seller scorecard and monthly logistics KPIs.

Each report is written once, as a Spark SQL template over two placeholders.
The same text runs over DataFrames (``spark.sql`` with DataFrame arguments) and
defines the catalog views over the stored gold tables, so the view and the
DataFrame report cannot drift apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from parcelhouse.functions.reference_sql import exact_mean, exact_percent

# Spark SQL; {fact} and {sellers} name the fact and the seller dimension. Orders are totalled per seller before the join.
SELLER_SCORECARD_TEMPLATE = """
SELECT seller_id,
       seller_state,
       total_orders,
       cast(round(try_divide(days, cast(timed_orders AS decimal(18,0))), 1) AS decimal(38,1)) AS avg_delivery_days,
       cast(round(try_divide(freight, cast(freight_orders AS decimal(18,0))), 2) AS decimal(38,2)) AS avg_freight,
       late_count,
       cast(round(try_divide(cast(late_count AS decimal(18,0)) * cast(100 AS decimal(3,0)),
                             cast(total_orders AS decimal(18,0))), 2) AS decimal(38,2)) AS breach_rate_pct,
       cast(round(try_divide(score, cast(reviewed_orders AS decimal(18,0))), 2) AS decimal(38,2)) AS avg_review
FROM (SELECT f.seller_id, s.seller_state,
             sum(orders) AS total_orders,
             sum(late) AS late_count,
             cast(sum(days) AS decimal(22,2)) AS days, sum(timed) AS timed_orders,
             cast(sum(freight) AS decimal(20,2)) AS freight, sum(freighted) AS freight_orders,
             cast(sum(score) AS decimal(12,1)) AS score, sum(reviewed) AS reviewed_orders
      FROM (SELECT seller_id,
                   count(1) AS orders,
                   cast(count_if(delivery_status = 'Late') AS bigint) AS late,
                   sum(total_delivery_days) AS days, count(total_delivery_days) AS timed,
                   sum(freight_value) AS freight, count(freight_value) AS freighted,
                   sum(avg_review_score) AS score, count(avg_review_score) AS reviewed
            FROM {fact}
            GROUP BY seller_id) f
      JOIN {sellers} s ON f.seller_id = s.seller_id
      GROUP BY f.seller_id, s.seller_state)
"""

# Spark SQL; {fact} names the fact.
MONTHLY_KPIS_TEMPLATE = """
SELECT date_format(order_date, 'yyyy-MM') AS month,
       count(1) AS total_orders,
       cast(sum(total_order_value) AS decimal(38,2)) AS total_revenue,
       cast(round(try_divide(sum(total_delivery_days), cast(count(total_delivery_days) AS decimal(18,0))), 1)
            AS decimal(38,1)) AS avg_delivery_days,
       cast(round(try_divide(cast(count_if(delivery_status = 'On Time') AS decimal(18,0)) * cast(100 AS decimal(3,0)),
                             cast(count(1) AS decimal(18,0))), 2) AS decimal(38,2)) AS on_time_pct,
       cast(round(try_divide(sum(avg_review_score), cast(count(avg_review_score) AS decimal(18,0))), 2)
            AS decimal(38,2)) AS avg_review_score
FROM {fact}
WHERE delivery_status IN ('On Time', 'Late')
GROUP BY date_format(order_date, 'yyyy-MM')
ORDER BY month ASC NULLS LAST
"""

SELLER_SCORECARD_VIEW = "vw_seller_scorecard"
MONTHLY_KPIS_VIEW = "vw_monthly_kpis"


def seller_scorecard(fact: DataFrame, dim_sellers: DataFrame) -> DataFrame:
    """Per seller and state over all their orders: volume, days, freight, late count, breach rate, review."""
    return fact.sparkSession.sql(SELLER_SCORECARD_TEMPLATE, fact=fact, sellers=dim_sellers)


def monthly_kpis(fact: DataFrame) -> DataFrame:
    """Per purchase month over delivered orders: volume, revenue, days, on-time share, review."""
    return fact.sparkSession.sql(MONTHLY_KPIS_TEMPLATE, fact=fact)


def view_definitions(fact_table: str, sellers_table: str) -> dict[str, str]:
    """The SQL text behind each reporting view, over stored tables named in the catalog."""
    return {
        SELLER_SCORECARD_VIEW: SELLER_SCORECARD_TEMPLATE.format(fact=fact_table, sellers=sellers_table),
        MONTHLY_KPIS_VIEW: MONTHLY_KPIS_TEMPLATE.format(fact=fact_table),
    }


# DuckDB reference SQL, over the layer CTEs.

_LATE = "COUNT(*) FILTER (WHERE f.delivery_status = 'Late')"

SELLER_SCORECARD_SQL = f"""
SELECT f.seller_id, s.seller_state, COUNT(*) AS total_orders,
       CAST({exact_mean("f.total_delivery_days", 2, 1)} AS DECIMAL(38,1)) AS avg_delivery_days,
       CAST({exact_mean("f.freight_value", 2, 2)} AS DECIMAL(38,2)) AS avg_freight,
       {_LATE} AS late_count,
       {exact_percent(_LATE, "COUNT(*)")} AS breach_rate_pct,
       CAST({exact_mean("f.avg_review_score", 1, 2)} AS DECIMAL(38,2)) AS avg_review
FROM fact_logistics f JOIN dim_sellers s ON f.seller_id = s.seller_id
GROUP BY f.seller_id, s.seller_state
"""

MONTHLY_KPIS_SQL = f"""
SELECT strftime(order_date, '%Y-%m') AS month, COUNT(*) AS total_orders,
       CAST(SUM(total_order_value) AS DECIMAL(38,2)) AS total_revenue,
       CAST({exact_mean("total_delivery_days", 2, 1)} AS DECIMAL(38,1)) AS avg_delivery_days,
       {exact_percent("COUNT(*) FILTER (WHERE delivery_status = 'On Time')", "COUNT(*)")} AS on_time_pct,
       CAST({exact_mean("avg_review_score", 1, 2)} AS DECIMAL(38,2)) AS avg_review_score
FROM fact_logistics
WHERE delivery_status IN ('On Time', 'Late')
GROUP BY 1
ORDER BY month ASC NULLS LAST
"""
