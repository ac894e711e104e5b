"""Every job with a reference statement gives exactly the rows DuckDB computes from the same raw tables."""

from __future__ import annotations

import pytest

from parcelhouse.plans import jobs
from parcelhouse.plans.reference import reference_sql
from reference_check import assert_same, duckdb_over

REFERENCE = reference_sql()

# Jobs that store whole layers; they run on the smallest scale to keep the suite quick.
STORING_JOBS = {
    "build_warehouse",
    "load_bronze_layer",
    "clean_silver_layer",
    "build_gold_layer",
    "publish_reporting_views",
    "bronze_append_rerun",
    "materialize_layer",
    "run_all_reports",
    "csv_bronze_roundtrip",
}

REPORT_JOBS = sorted(name for name in REFERENCE if name not in STORING_JOBS and hasattr(jobs, name))


@pytest.fixture(scope="module")
def con_sf001(sf001):
    return duckdb_over(sf001)


@pytest.fixture(scope="module")
def con_odd(odd):
    return duckdb_over(odd)


@pytest.fixture(scope="module")
def con_sf0001(sf0001):
    return duckdb_over(sf0001)


@pytest.mark.parametrize("name", REPORT_JOBS)
def test_report_matches_reference(spark, sf001, con_sf001, name):
    assert_same(getattr(jobs, name)(spark, sf001), con_sf001, REFERENCE[name])


@pytest.mark.parametrize("name", REPORT_JOBS)
def test_report_matches_reference_on_odd_rows(spark, odd, con_odd, name):
    assert_same(getattr(jobs, name)(spark, odd), con_odd, REFERENCE[name])


@pytest.mark.parametrize("name", sorted(STORING_JOBS))
def test_storing_job_matches_reference(spark, sf0001, con_sf0001, name):
    assert_same(getattr(jobs, name)(spark, sf0001), con_sf0001, REFERENCE[name])


def test_every_reference_has_a_job():
    missing = [name for name in REFERENCE if not hasattr(jobs, name) and name != "rebuild_after_stop"]
    assert missing == []
