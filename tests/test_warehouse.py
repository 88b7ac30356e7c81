"""Writing jobs: layer build, season-partitioned rewrite, landing reruns, incremental refresh."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from pitlane.plans import  warehouse
from pitlane.plans.layers import Layers
from pitlane.sources.tables import FEED_TABLES, SEED_TABLES
from tests.support import data_dir


def test_build_writes_31_tables_with_their_counts(spark):
    w = Layers(spark, data_dir("sf0.001"))
    writer = warehouse.LayerWriter(spark, tempfile.mkdtemp(prefix="run-"))
    tables = warehouse.build_layers(writer, {n: w.raw(n) for n in FEED_TABLES}, {n: w.seed(n) for n in SEED_TABLES})
    report = {r["table_name"]: r["row_count"] for r in writer.report().collect()}
    assert len(report) == 31
    assert report["silver_results"] == w.silver_results.count()
    assert report["driver_season_stats"] == w.driver_season_stats.count()
    assert tables["fct_lap_times"].count() == report["fct_lap_times"]


def test_season_partitions_rewritten_alone(spark):
    w = Layers(spark, data_dir("sf0.001"))
    path = tempfile.mkdtemp(prefix="run-") + "/laps"
    full = {r["year"]: r["rows"] for r in warehouse.write_lap_fact_by_season(w.fct_lap_times, w.dim_races, path).collect()}
    years = sorted(y for y in full if y is not None)
    pick = years[:2]
    subset = warehouse.write_lap_fact_by_season(w.fct_lap_times.where(F.lit(True)), w.dim_races, path, years=pick)
    assert {r["year"] for r in subset.collect()} == set(pick)
    after = {r["year"]: r["count"] for r in spark.read.parquet(path).groupBy("year").count().collect()}
    assert after == full


def test_seed_from_csv_blank_cells_are_null(spark, tmp_path):
    from pitlane.sources.tables import load_seed

    path = tmp_path / "lineage.csv"
    path.write_text(
        "constructor_ref,team_lineage_id,root_team_name,lineage_sequence,rebrand_year_start,rebrand_year_end,"
        "predecessor_lineage_id,succession_type,rebrand_notes\n"
        "apex,apex_lineage,Apex,1,1990,,,,\n"
    )
    row = load_seed(spark, str(path), "team_lineage", fmt="csv").first()
    assert row["lineage_sequence"] == 1 and row["rebrand_year_end"] is None and row["succession_type"] is None
