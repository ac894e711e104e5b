"""The headline figures of the business, each one number taken from a report."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelhouse.functions.expressions import count_where, exact_ratio
from parcelhouse.functions.reference_sql import exact_round_div
from parcelhouse.operators import analytics, gold
from parcelhouse.operators.gold import LATE, ON_TIME


def headline_findings(fact: DataFrame, dim_sellers: DataFrame, dim_products: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Seven findings with their current value, computed from the rounded values of the reports.

    Each is the quotient of two figures, a plain figure being divided by 1. The value is
    NULL if a figure is missing or the divisor is 0; all seven rows are always there.
    """

    def only(column, value, of):
        return F.max(F.when(F.col(column) == value, F.col(of)))

    one = F.lit(1)
    breaches = analytics.sla_breach_by_seller_state(fact, dim_sellers).where("seller_state IS NOT NULL")
    sellers = dim_sellers.where("seller_state IS NOT NULL").groupBy("seller_state").agg(F.count(one).alias("n"))
    home = sellers.agg(F.min_by("seller_state", F.struct(-F.col("n"), "seller_state")).alias("home"))
    rates = analytics.seller_on_time_rates(fact, dim_sellers).where("seller_state IS NOT NULL")
    gaps = rates.groupBy("seller_state").agg((F.max("on_time_rate") - F.min("on_time_rate")).alias("gap"))
    on_time, late = only("delivery_status", ON_TIME, "avg_review"), only("delivery_status", LATE, "avg_review")
    figures = {
        "on_time_pct": (gold.sla_summary(fact), only("delivery_status", ON_TIME, "pct"), one),
        "state_breach_ratio": (
            breaches.crossJoin(F.broadcast(home)),
            F.max("sla_breach_rate_pct"),
            F.max(F.when(F.col("seller_state") == F.col("home"), F.col("sla_breach_rate_pct"))),
        ),
        "seller_gap_points": (gaps, F.max("gap"), one),
        "late_review_drop_pct": (analytics.review_by_delivery_status(fact), (on_time - late) * 100, on_time),
        "one_time_buyer_pct": (analytics.customer_retention_segments(fact, dim_customers), only("customer_segment", analytics.ONE_TIME, "pct"), one),
        "top_freight_pct": (analytics.freight_share_by_category(fact, dim_products), F.max("freight_as_pct_of_price"), one),
        "order_growth_ratio": (
            fact,
            count_where(F.col("order_date").between("2018-04-01", "2018-06-30")),
            count_where(F.col("order_date").between("2017-01-01", "2017-03-31")),
        ),
    }
    rows = [
        report.agg(over.cast("decimal(24,2)").alias("over"), under.cast("decimal(24,2)").alias("under")).select(F.lit(name).alias("finding"), "over", "under")
        for name, (report, over, under) in figures.items()
    ]
    return reduce(DataFrame.union, rows).select("finding", exact_ratio("over * 100", "under * 100", 2).alias("value"))


_RATES = analytics.TOP_SELLERS_PER_STATE_SQL.replace("WHERE state_rank <= 5", "")
_FREIGHT = analytics.FREIGHT_TO_PRICE_BY_CATEGORY_SQL.replace("LIMIT 15", "")

HEADLINE_FINDINGS_SQL = f"""
WITH breaches AS ({analytics.SLA_BREACH_BY_SELLER_STATE_SQL}), reviews AS ({analytics.REVIEW_BY_DELIVERY_STATUS_SQL}),
home AS (SELECT seller_state FROM dim_sellers WHERE seller_state IS NOT NULL
         GROUP BY seller_state ORDER BY COUNT(*) DESC, seller_state LIMIT 1),
figures AS (
  SELECT 'on_time_pct' AS finding, (SELECT pct FROM ({gold.SLA_SUMMARY_SQL}) WHERE delivery_status = 'On Time') AS a, 1 AS b
  UNION ALL SELECT 'state_breach_ratio', (SELECT MAX(sla_breach_rate_pct) FROM breaches WHERE seller_state IS NOT NULL),
                   (SELECT sla_breach_rate_pct FROM breaches JOIN home USING (seller_state))
  UNION ALL SELECT 'seller_gap_points', (SELECT MAX(gap) FROM (SELECT MAX(on_time_rate) - MIN(on_time_rate) AS gap
                   FROM ({_RATES}) WHERE seller_state IS NOT NULL GROUP BY seller_state)), 1
  UNION ALL SELECT 'late_review_drop_pct', 100 * ((SELECT avg_review FROM reviews WHERE delivery_status = 'On Time')
                   - (SELECT avg_review FROM reviews WHERE delivery_status = 'Late')),
                   (SELECT avg_review FROM reviews WHERE delivery_status = 'On Time')
  UNION ALL SELECT 'one_time_buyer_pct',
                   (SELECT pct FROM ({analytics.CUSTOMER_RETENTION_SEGMENTS_SQL}) WHERE customer_segment = 'One-time buyer'), 1
  UNION ALL SELECT 'top_freight_pct', (SELECT MAX(freight_as_pct_of_price) FROM ({_FREIGHT})), 1
  UNION ALL SELECT 'order_growth_ratio',
                   (SELECT COUNT(*) FROM fact_logistics WHERE order_date BETWEEN DATE '2018-04-01' AND DATE '2018-06-30'),
                   (SELECT COUNT(*) FROM fact_logistics WHERE order_date BETWEEN DATE '2017-01-01' AND DATE '2017-03-31')
)
SELECT finding, {exact_round_div("a * 100", "b * 100", 2)} AS value FROM figures
"""
