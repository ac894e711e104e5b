"""The command-line entry lists the jobs and runs one."""

from __future__ import annotations

from parcelhouse.__main__ import job_names, main


def test_lists_every_job(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert listed == job_names()
    assert {"build_warehouse", "monthly_kpis", "stream_daily_orders"} <= set(listed)
    assert "silver_from_raw" not in listed


def test_runs_a_job_and_shows_it(spark, sf001, capsys):
    assert main(["delay_segmentation", sf001, "--show", "3"]) == 0
    assert "delay_bucket" in capsys.readouterr().out


def test_runs_a_report_over_a_stored_build(spark, sf0001, capsys):
    from parcelhouse.plans import warehouse as wh
    from parcelhouse.plans.layers import Warehouse, new_run_root
    from parcelhouse.sources.raw import read_raw_tables

    store = Warehouse(spark, new_run_root(spark, "cli"))
    wh.build_warehouse(store, read_raw_tables(spark, sf0001))
    assert set(wh.ANALYSIS_NAMES) == set(wh.analysis_plans(store))
    assert main(["delivery_lanes", "--warehouse", store.root, "--show", "2"]) == 0
    assert "seller_state" in capsys.readouterr().out


def test_writes_a_job_result_as_parquet(spark, sf001, scratch):
    import os

    out = os.path.join(scratch, "cli-output-delay")
    assert main(["delay_segmentation", sf001, "--output", out]) == 0
    assert spark.read.parquet(out).columns == ["delay_bucket", "orders", "avg_delay_days"]
