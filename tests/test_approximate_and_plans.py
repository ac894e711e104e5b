"""Approximate results against brute force, and the shape of the physical plans."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from parcelhouse.operators import analytics, exploration
from parcelhouse.plans import jobs


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_approximate_overview_is_within_two_percent(spark, request, folder):
    raw_dir = request.getfixturevalue(folder)
    fact = jobs.fact_from_raw(spark, raw_dir)
    exact = exploration.dataset_overview(fact).collect()[0]
    approx = exploration.dataset_overview_approx(fact).collect()[0]
    for column in ("total_orders", "avg_order_value", "earliest_order", "latest_order"):
        assert approx[column] == exact[column]
    for column in ("unique_customers", "unique_sellers"):
        assert abs(approx[column] - exact[column]) <= 0.02 * exact[column]


def test_approximate_distinct_count_holds_on_a_large_input(spark):
    ids = spark.range(0, 3_000_000).select(F.sha2(F.col("id").cast("string"), 256).alias("customer_id"))
    fact = ids.select("customer_id", F.lit("s").alias("seller_id"), F.lit(None).cast("decimal(11,2)").alias("total_order_value"), F.lit(None).cast("date").alias("order_date"))
    estimate = exploration.dataset_overview_approx(fact).collect()[0].unique_customers
    assert abs(estimate - 3_000_000) <= 0.02 * 3_000_000


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_delivery_day_percentiles_are_within_one_percent_of_rank(spark, request, folder):
    raw_dir = request.getfixturevalue(folder)
    out = jobs.delivery_days_percentiles_by_state(spark, raw_dir).collect()
    fact = jobs.fact_from_raw(spark, raw_dir)
    sellers = jobs.dimension_from_raw(spark, raw_dir, "dim_sellers")
    rows = (
        fact.where(F.col("delivery_status").isin("On Time", "Late") & F.col("total_delivery_days").isNotNull())
        .join(sellers, "seller_id")
        .select("seller_state", "total_delivery_days")
        .collect()
    )
    by_state: dict = {}
    for r in rows:
        by_state.setdefault(r.seller_state, []).append(r.total_delivery_days)
    assert {r.seller_state for r in out} == set(by_state)
    for r in out:
        values = sorted(by_state[r.seller_state])
        n = len(values)
        assert r.orders == n
        for q, got in ((0.5, r.median_days), (0.9, r.p90_days)):
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks, (r.seller_state, got)
            assert min(abs(k - q * n) for k in ranks) <= max(1, 0.01 * n)


def formatted_plan(df, capsys) -> str:
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_fact_plan_shuffles_each_input_once_on_order_id(spark, sf001, capsys):
    plan = formatted_plan(jobs.fact_from_raw(spark, sf001), capsys)
    exchanges = [line for line in plan.splitlines() if "Exchange" in line and "hashpartitioning" in line]
    assert len(exchanges) <= 5
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "Python" not in plan


def test_report_scans_read_only_needed_columns(spark, sf001, capsys):
    plan = formatted_plan(jobs.delay_segmentation(spark, sf001), capsys)
    schemas = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert schemas
    assert all("review_comment_message" not in line and "customer_city" not in line for line in schemas)
    assert any("PushedFilters" in line and "IsNotNull(order_id)" in line for line in plan.splitlines())


def test_top_sellers_limit_ranks_before_the_state_shuffle(spark, sf001, capsys):
    plan = formatted_plan(jobs.top_sellers_per_state(spark, sf001), capsys)
    assert "WindowGroupLimit" in plan


def test_seller_dimension_join_is_a_broadcast_when_small(spark, sf001, capsys):
    plan = formatted_plan(analytics.sla_breach_by_seller_state(jobs.fact_from_raw(spark, sf001), jobs.dimension_from_raw(spark, sf001, "dim_sellers")), capsys)
    assert "BroadcastHashJoin" in plan


REPORT_JOBS = [
    "seller_state_sla_from_raw",
    "dataset_overview",
    "order_status_distribution",
    "top_categories_by_volume",
    "monthly_revenue_growth",
    "cumulative_revenue",
    "top_sellers_per_state",
    "delay_segmentation",
    "freight_to_price_by_category",
    "customer_retention_segments",
    "rolling_daily_orders",
    "category_revenue_share",
    "seller_scorecard",
    "monthly_kpis",
    "raw_duplicate_key_audit",
    "orphan_reference_audit",
    "fact_invariant_checks",
    "handover_breach_by_seller_state",
]


@pytest.mark.parametrize("name", REPORT_JOBS)
def test_plans_stay_in_the_jvm_and_never_pair_all_rows(spark, sf001, capsys, name):
    plan = formatted_plan(getattr(jobs, name)(spark, sf001), capsys)
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert forbidden not in plan


@pytest.mark.parametrize("name", ["monthly_revenue_growth", "cumulative_revenue", "rolling_daily_orders", "category_revenue_share"])
def test_unpartitioned_windows_run_over_aggregated_rows(spark, sf001, capsys, name):
    plan = formatted_plan(getattr(jobs, name)(spark, sf001), capsys)
    tree = plan.split("\n\n")[0]
    lines = tree.splitlines()
    window_at = next(i for i, line in enumerate(lines) if "Window" in line)
    assert any("HashAggregate" in line for line in lines[window_at:])


def test_approximate_overview_of_an_empty_fact(spark):
    from pyspark.sql.types import DateType, DecimalType, StringType, StructField, StructType

    schema = StructType(
        [
            StructField("customer_id", StringType()),
            StructField("seller_id", StringType()),
            StructField("total_order_value", DecimalType(11, 2)),
            StructField("order_date", DateType()),
        ]
    )
    out = exploration.dataset_overview_approx(spark.createDataFrame([], schema)).collect()[0]
    exact = exploration.dataset_overview(spark.createDataFrame([], schema)).collect()[0]
    assert tuple(out) == tuple(exact) == (0, 0, 0, None, None, None)


def test_percentile_rank_error_on_a_large_state(spark):
    n = 500_000
    days = (F.pmod(F.col("id") * 7919, F.lit(100_003)) / 100).cast("decimal(12,2)")
    fact = spark.range(n).select(
        F.lit("s1").alias("seller_id"), F.lit("On Time").alias("delivery_status"), days.alias("total_delivery_days")
    )
    sellers = spark.createDataFrame([("s1", "x", "SP")], "seller_id string, seller_city string, seller_state string")
    out = analytics.delivery_days_percentiles_by_state(fact.repartition(16), sellers).collect()[0]
    assert out.orders == n
    for q, got in ((0.5, out.median_days), (0.9, out.p90_days)):
        below, at_or_below = fact.agg(
            F.count_if(F.col("total_delivery_days") < got), F.count_if(F.col("total_delivery_days") <= got)
        ).collect()[0]
        assert at_or_below > 0
        assert below - 0.01 * n <= q * n <= at_or_below + 0.01 * n
