"""Physical plans: no cartesian products or Python UDFs, map-side reduction before shuffles."""

from __future__ import annotations

import pytest

from pitlane.plans import jobs, silver
from tests.support import data_dir

# Jobs that write tables when called; their plans are exercised by the warehouse tests.
WRITING = {
    "load_seeds", "bronze_snapshot", "build_warehouse", "quality_report", "write_lap_fact_by_season",
    "ingest_api_pages", "merge_results_upsert", "incremental_season_refresh", "discover_raw_tables",
    "stream_results_upsert", "stream_lap_positions", "stream_pit_stop_counts", "stream_landed_results",
    "lineage_chain_roots", "warehouse_in_catalog",
}
READING = sorted(n[4:] for n in dir(jobs) if n.startswith("run_") and n[4:] not in WRITING)
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "PythonUDF")


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", READING)
def test_no_cartesian_or_python(spark, name):
    plan = physical(getattr(jobs, f"run_{name}")(spark, data_dir("sf0.001")))
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plans {op}"


def test_dedup_limits_rows_before_the_shuffle(spark):
    plan = physical(jobs.run_silver_results(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in plan and "Partial" in plan
    # Laps are dealt by race instead, so that no task sorts all rows of a large file.
    plan = physical(jobs.run_silver_lap_times(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in plan and plan.count("Sort [") == 1
    assert plan.index("Sort [") < plan.index("Exchange hashpartitioning(raceid#")


@pytest.mark.parametrize("name", ["race_lap_summary"])
def test_reports_per_race_and_driver_shuffle_laps_once(spark, name):
    plan = physical(getattr(jobs, f"run_{name}")(spark, data_dir("sf0.001")))
    assert plan.count("Exchange hashpartitioning(") == 1


def test_number_history_window_is_split_by_season(spark):
    plan = physical(jobs.run_silver_number_stints(spark, data_dir("sf0.001")))
    assert "hashpartitioning(driver_id#" in plan and "__slice" in plan


@pytest.mark.parametrize("name", READING)
def test_every_window_is_partitioned(spark, name):
    import re

    plan = physical(getattr(jobs, f"run_{name}")(spark, data_dir("sf0.001")))
    for line in plan.splitlines():
        if not re.search(r"\bWindow \[", line):
            continue
        m = re.search(r"\bWindow \[.*?\], \[(.*?)\](?:, \[|\s*$)", line)
        assert m, f"{name}: unrecognised window line {line.strip()[:120]}"
        if m:
            assert m.group(1).strip(), f"{name} has an unpartitioned window: {line.strip()[:120]}"


def test_laps_are_deduplicated_without_load_details(spark):
    plan = physical(jobs.run_silver_lap_times(spark, data_dir("sf0.001")))
    scan = next(line for line in plan.splitlines() if "FileScan" in line)
    assert "_loaded_at" in scan and "source_system" not in scan and "race_round" not in scan


@pytest.mark.parametrize("name", [
    "lap_gap_to_leader",
    "lap_position_changes",
    "lap_time_outliers",
    "approx_heavy_hitter_drivers",
    "approx_lap_time_percentiles",
])
def test_laps_are_dealt_by_race_before_any_sort(spark, name):
    plan = physical(getattr(jobs, f"run_{name}")(spark, data_dir("sf0.001"))).splitlines()
    scan = next(i for i, line in enumerate(plan) if "FileScan" in line and "lap#" in line)
    above = [line for line in plan[scan - 2 : scan] if "Filter" not in line]
    assert "Exchange hashpartitioning(raceid#" in above[-1]


@pytest.mark.parametrize("name", [
    "approx_heavy_hitter_drivers",
    "lap_gap_to_leader",
    "lap_position_changes",
    "lap_time_outliers",
    "approx_lap_time_percentiles",
])
def test_lap_reports_use_more_tasks_for_more_laps(spark, name, monkeypatch):
    laps = spark.read.parquet(f"{data_dir('sf0.001')}/lap_times.parquet").count()
    monkeypatch.setattr(silver, "LAPS_PER_TASK", laps // 50)
    plan = physical(getattr(jobs, f"run_{name}")(spark, data_dir("sf0.001")))
    assert f", {-(-laps // (laps // 50))}), REPARTITION_BY_NUM" in plan
    assert "Exchange hashpartitioning(race_id#" not in plan


def test_lap_fact_moves_laps_once(spark):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = physical(jobs.run_fct_lap_times(spark, data_dir("sf0.001")))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    # Laps and races once each; results by key, then by race.
    assert plan.count("Exchange hashpartitioning(") == 4
