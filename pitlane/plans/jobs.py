"""Entry points taking ``(spark, root)``: one per warehouse table or report.

``root`` is a folder of raw Parquet tables named after the feed's datasets
(``results.parquet``, ``races.parquet``, ...) plus the two lookups
``finish_status.parquet`` and ``team_lineage.parquet``.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from pitlane.operators.quality import Rule
from pitlane.plans import analytics, backlog, checks, comparison, driver_details, driver_ranking, incremental, ingest, race_events, race_pace, silver, warehouse
from pitlane.plans.layers import Layers
from pitlane.plans.rules import all_rules
from pitlane.plans.warehouse import LayerWriter
from pitlane.session import input_bytes, shared_output_root
from pitlane.sources import flatten, pages
from pitlane.streaming import upserts
from pitlane.sources.catalog import discover_raw
from pitlane.sources.landing import write_raw
from pitlane.sources.tables import FEED_TABLES, OPTIONAL_TABLES, SEED_TABLES, is_directory, table_path


def run_silver_circuits(spark: SparkSession, root: str) -> DataFrame:
    return Layers(spark, root).silver_circuits


def run_silver_constructors(spark: SparkSession, root: str) -> DataFrame:
    return Layers(spark, root).silver_constructors


def run_silver_drivers(spark: SparkSession, root: str) -> DataFrame:
    return Layers(spark, root).silver_drivers


def run_silver_races(spark: SparkSession, root: str) -> DataFrame:
    return Layers(spark, root).silver_races


def run_silver_results(spark: SparkSession, root: str) -> DataFrame:
    return Layers(spark, root).silver_results


def run_silver_sprint_results(spark: SparkSession, root: str) -> DataFrame:
    return Layers(spark, root).silver_sprint_results


def run_silver_qualifying(spark: SparkSession, root: str) -> DataFrame:
    return Layers(spark, root).silver_qualifying


def run_silver_lap_times(spark: SparkSession, root: str) -> DataFrame:
    return Layers(spark, root).silver_lap_times


def run_silver_pit_stops(spark: SparkSession, root: str) -> DataFrame:
    return Layers(spark, root).silver_pit_stops


def run_silver_number_stints(spark: SparkSession, root: str) -> DataFrame:
    return Layers(spark, root).silver_number_stints


def run_dim_circuits(spark: SparkSession, root: str) -> DataFrame:
    return Layers(spark, root).dim_circuits


def run_dim_constructors(spark: SparkSession, root: str) -> DataFrame:
    return Layers(spark, root).dim_constructors


def run_dim_constructors_all_eras(spark: SparkSession, root: str) -> DataFrame:
    return Layers(spark, root).dim_constructors_all_eras


def run_dim_drivers(spark: SparkSession, root: str) -> DataFrame:
    return Layers(spark, root).dim_drivers


def run_dim_races(spark: SparkSession, root: str) -> DataFrame:
    return Layers(spark, root).dim_races


def run_fct_results(spark: SparkSession, root: str) -> DataFrame:
    return Layers(spark, root).fct_results


def run_fct_qualifying(spark: SparkSession, root: str) -> DataFrame:
    return Layers(spark, root).fct_qualifying


def run_fct_lap_times(spark: SparkSession, root: str) -> DataFrame:
    return Layers(spark, root).fct_lap_times


def run_fct_pit_stops(spark: SparkSession, root: str) -> DataFrame:
    return Layers(spark, root).fct_pit_stops


def run_driver_season_stats(spark: SparkSession, root: str) -> DataFrame:
    return Layers(spark, root).driver_season_stats


def run_constructor_season_stats(spark: SparkSession, root: str) -> DataFrame:
    return Layers(spark, root).constructor_season_stats


def run_constructor_race_stats(spark: SparkSession, root: str) -> DataFrame:
    return Layers(spark, root).constructor_race_stats


# Reports over the warehouse tables.


def run_driver_career_totals(spark: SparkSession, root: str) -> DataFrame:
    w = Layers(spark, root)
    return analytics.driver_career_totals(w.silver_results, w.silver_races)


def run_race_lap_summary(spark: SparkSession, root: str) -> DataFrame:
    return analytics.race_lap_summary(Layers(spark, root).silver_lap_times)


def run_pit_stop_summary(spark: SparkSession, root: str) -> DataFrame:
    w = Layers(spark, root)
    return analytics.pit_stop_summary(w.silver_pit_stops, w.silver_results)


def run_qualifying_vs_finish(spark: SparkSession, root: str) -> DataFrame:
    w = Layers(spark, root)
    return analytics.qualifying_vs_finish(w.fct_qualifying, w.fct_results, w.dim_races)


def run_teammate_head_to_head(spark: SparkSession, root: str) -> DataFrame:
    w = Layers(spark, root)
    return analytics.teammate_head_to_head(w.silver_results, w.silver_races)


def run_circuit_lap_records(spark: SparkSession, root: str) -> DataFrame:
    w = Layers(spark, root)
    return analytics.circuit_lap_records(w.silver_lap_times, w.silver_races)


def run_driver_standings_from_results(spark: SparkSession, root: str) -> DataFrame:
    w = Layers(spark, root)
    return analytics.driver_standings_from_results(w.silver_results, w.silver_races)


def run_constructor_standings_from_results(spark: SparkSession, root: str) -> DataFrame:
    w = Layers(spark, root)
    return analytics.constructor_standings_from_results(w.silver_results, w.silver_races)


def run_car_number_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return analytics.car_number_conflicts(Layers(spark, root).silver_results)


def run_lap_position_changes(spark: SparkSession, root: str) -> DataFrame:
    return analytics.lap_position_changes(Layers(spark, root).silver_lap_times)


def run_lap_gap_to_leader(spark: SparkSession, root: str) -> DataFrame:
    return analytics.lap_gap_to_leader(Layers(spark, root).silver_lap_times)


def run_lap_time_outliers(spark: SparkSession, root: str) -> DataFrame:
    return analytics.lap_time_outliers(Layers(spark, root).silver_lap_times)


def run_finish_status_by_season(spark: SparkSession, root: str) -> DataFrame:
    w = Layers(spark, root)
    return analytics.finish_status_by_season(w.fct_results, w.dim_races)


def run_unknown_finish_status(spark: SparkSession, root: str) -> DataFrame:
    w = Layers(spark, root)
    return analytics.unknown_finish_status(w.raw("results"), w.seed("finish_status"))


def run_late_result_corrections(spark: SparkSession, root: str) -> DataFrame:
    return analytics.late_result_corrections(Layers(spark, root).raw("results"))


def run_approx_distinct_drivers_per_year(spark: SparkSession, root: str) -> DataFrame:
    w = Layers(spark, root)
    return analytics.approx_distinct_drivers_per_year(w.silver_results, w.silver_races)


def run_approx_lap_time_percentiles(spark: SparkSession, root: str) -> DataFrame:
    w = Layers(spark, root)
    return analytics.approx_lap_time_percentiles(w.silver_lap_times, w.silver_races)


def run_approx_heavy_hitter_drivers(spark: SparkSession, root: str) -> DataFrame:
    return analytics.approx_heavy_hitter_drivers(Layers(spark, root).silver_lap_times)


def run_team_lineage_season_stats(spark: SparkSession, root: str) -> DataFrame:
    return analytics.team_lineage_season_stats(Layers(spark, root).constructor_season_stats)


def run_lineage_chain_roots(spark: SparkSession, root: str) -> DataFrame:
    return analytics.lineage_chain_roots(Layers(spark, root).seed("team_lineage"))


# Building the warehouse and checking it. Writing jobs place their tables in a
# new folder under the session's shared checkpoint folder.


def _writer(spark: SparkSession, job: str, rules: Sequence[Rule] = ()) -> LayerWriter:
    return LayerWriter(spark, shared_output_root(spark, job), rules=rules)


def _sources(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    w = Layers(spark, root)
    return warehouse.raw_sources(spark, root, w.raw)


def _seeds(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    w = Layers(spark, root)
    return {name: w.seed(name) for name in SEED_TABLES}


def run_load_seeds(spark: SparkSession, root: str) -> DataFrame:
    writer = _writer(spark, "seeds")
    warehouse.load_seeds(writer, _seeds(spark, root))
    return writer.report().select("table_name", "row_count")


def run_bronze_snapshot(spark: SparkSession, root: str) -> DataFrame:
    writer = _writer(spark, "bronze")
    w = Layers(spark, root)
    warehouse.bronze_snapshot(writer, {name: w.raw(name) for name in FEED_TABLES})
    return writer.report().select("table_name", "row_count")


def build_warehouse_tables(
    spark: SparkSession, root: str, championship: bool = False, rules: Sequence[Rule] = ()
) -> tuple[LayerWriter, dict[str, DataFrame]]:
    """Builds every layer from the raw tables under ``root`` into a new shared folder.

    ``championship`` adds the season list, team results and both championship tables where they exist. The writer counts
    violations of ``rules`` as it writes.
    """
    writer = _writer(spark, "warehouse", rules)
    sources = _sources(spark, root)
    if not championship:
        sources = {name: sources[name] for name in FEED_TABLES}
    tables = warehouse.build_layers(writer, sources, _seeds(spark, root))
    return writer, tables


def run_build_warehouse(spark: SparkSession, root: str) -> DataFrame:
    writer, _tables = build_warehouse_tables(spark, root)
    return writer.report()


def run_quality_report(spark: SparkSession, root: str) -> DataFrame:
    writer, tables = build_warehouse_tables(spark, root, championship=True, rules=all_rules())
    return checks.quality_report(spark, tables, writer.failures)


def run_warehouse_in_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The warehouse as catalog tables, over raw tables in a development database."""
    return warehouse.warehouse_in_catalog(
        spark, {name: table_path(root, name) for name in FEED_TABLES}, _seeds(spark, root), "racing_dev",
        shared_output_root(spark, "catalog_warehouse"),
    )


def run_raw_missing_ids(spark: SparkSession, root: str) -> DataFrame:
    w = Layers(spark, root)
    return checks.raw_missing_ids(spark, {name: w.raw(name) for name in FEED_TABLES})


def run_fact_orphan_keys(spark: SparkSession, root: str) -> DataFrame:
    w = Layers(spark, root, reuse=True)
    facts = {"fct_results": w.fct_results, "fct_qualifying": w.fct_qualifying,
             "fct_lap_times": w.fct_lap_times, "fct_pit_stops": w.fct_pit_stops}
    dims = {"dim_races": w.dim_races, "dim_drivers": w.dim_drivers,
            "dim_circuits": w.dim_circuits, "dim_constructors": w.dim_constructors}
    return checks.fact_orphan_keys(facts, dims)


def run_duplicate_key_report(spark: SparkSession, root: str) -> DataFrame:
    w = Layers(spark, root, reuse=True)
    return checks.duplicate_key_report({name: getattr(w, name) for name, _key in checks.GOLD_UNIQUE_KEYS})


def run_season_stats_range_violations(spark: SparkSession, root: str) -> DataFrame:
    w = Layers(spark, root, reuse=True)
    return checks.season_stats_range_violations(spark, w.driver_season_stats, w.constructor_season_stats)


def run_lineage_seed_violations(spark: SparkSession, root: str) -> DataFrame:
    return checks.lineage_seed_violations(Layers(spark, root).seed("team_lineage"))


def run_write_lap_fact_by_season(spark: SparkSession, root: str) -> DataFrame:
    w = Layers(spark, root)
    path = shared_output_root(spark, "lap_fact_by_season")
    return warehouse.write_lap_fact_by_season(w.fct_lap_times, w.dim_races, path)


# Landed JSON pages.


def _pages(spark: SparkSession, root: str) -> DataFrame:
    return Layers(spark, root).raw("api_pages")


def run_read_pages(spark: SparkSession, root: str) -> DataFrame:
    return pages.read_pages(_pages(spark, root))


def run_unwrap_envelope(spark: SparkSession, root: str) -> DataFrame:
    return pages.unwrap_envelope(_pages(spark, root))


def run_flatten_circuits(spark: SparkSession, root: str) -> DataFrame:
    return flatten.flatten_circuits(_pages(spark, root))


def run_flatten_constructors(spark: SparkSession, root: str) -> DataFrame:
    return flatten.flatten_constructors(_pages(spark, root))


def run_flatten_drivers(spark: SparkSession, root: str) -> DataFrame:
    return flatten.flatten_drivers(_pages(spark, root))


def run_flatten_races(spark: SparkSession, root: str) -> DataFrame:
    return flatten.flatten_races(_pages(spark, root))


def run_flatten_results(spark: SparkSession, root: str) -> DataFrame:
    return flatten.flatten_results(_pages(spark, root))


def run_flatten_sprint_results(spark: SparkSession, root: str) -> DataFrame:
    return flatten.flatten_sprint_results(_pages(spark, root))


def run_flatten_qualifying(spark: SparkSession, root: str) -> DataFrame:
    return flatten.flatten_qualifying(_pages(spark, root))


def run_flatten_pit_stops(spark: SparkSession, root: str) -> DataFrame:
    return flatten.flatten_pit_stops(_pages(spark, root))


def run_flatten_lap_times(spark: SparkSession, root: str) -> DataFrame:
    return flatten.flatten_lap_times(_pages(spark, root))


def run_assign_stable_ids(spark: SparkSession, root: str) -> DataFrame:
    return ingest.assign_stable_ids(ingest.flatten_all(_pages(spark, root)))


def run_ingest_api_pages(spark: SparkSession, root: str) -> DataFrame:
    landing = shared_output_root(spark, "landing")
    return ingest.ingest_api_pages(spark, _pages(spark, root), landing)


def run_silver_seasons(spark: SparkSession, root: str) -> DataFrame:
    seasons = flatten.seasons_of(_pages(spark, root)).withColumnRenamed("fetched_at", "_loaded_at")
    return silver.silver_seasons(seasons)


def run_silver_constructor_results(spark: SparkSession, root: str) -> DataFrame:
    return silver.silver_constructor_results(Layers(spark, root).raw("constructor_results"))


def run_silver_driver_standings(spark: SparkSession, root: str) -> DataFrame:
    return silver.silver_driver_standings(Layers(spark, root).raw("driver_standings"))


def run_silver_constructor_standings(spark: SparkSession, root: str) -> DataFrame:
    return silver.silver_constructor_standings(Layers(spark, root).raw("constructor_standings"))


# Incremental maintenance.


def run_merge_results_upsert(spark: SparkSession, root: str) -> DataFrame:
    store = shared_output_root(spark, "results_store")
    loads = incremental.split_loads(Layers(spark, root).raw("results"))
    return incremental.merge_results_upsert(spark, store, loads, input_bytes(spark, [table_path(root, "results")]))


def run_incremental_season_refresh(spark: SparkSession, root: str) -> DataFrame:
    w = Layers(spark, root)
    raw = {name: w.raw(name) for name in ("drivers", "races", "results", "qualifying", "lap_times", "pit_stops",
                                          "sprint_results")}
    seeds = {"finish_status": w.seed("finish_status")}
    cutoff = incremental.load_cutoffs(w.raw("results"), [0.8])[0]
    path = shared_output_root(spark, "driver_season_stats")
    return incremental.incremental_season_refresh(spark, path, raw, seeds, cutoff)


# Streaming: the raw table's folder is the landing folder; new files are picked up on each run.


def _stream_paths(spark: SparkSession, job: str) -> tuple[str, str]:
    base = shared_output_root(spark, job)
    return f"{base}/store", f"{base}/checkpoint"


def _table_stream(spark: SparkSession, root: str, name: str) -> DataFrame:
    """New files of a raw table: its folder of part files, or a single ``<name>.parquet`` file."""
    schema = Layers(spark, root).raw(name).schema
    path = table_path(root, name)
    if is_directory(spark, path):
        return upserts.file_stream(spark, path, schema)
    return upserts.file_stream(spark, root, schema, pattern=f"{name}.parquet")


def run_stream_results_upsert(spark: SparkSession, root: str) -> DataFrame:
    store, ckpt = _stream_paths(spark, "stream_results")
    return upserts.stream_results_upsert(spark, _table_stream(spark, root, "results"), store, ckpt,
                                         input_bytes(spark, [table_path(root, "results")]))


def run_stream_lap_positions(spark: SparkSession, root: str) -> DataFrame:
    store, ckpt = _stream_paths(spark, "stream_laps")
    return upserts.stream_lap_positions(spark, _table_stream(spark, root, "lap_times"), store, ckpt,
                                         input_bytes(spark, [table_path(root, "lap_times")]))


def run_stream_pit_stop_counts(spark: SparkSession, root: str) -> DataFrame:
    store, ckpt = _stream_paths(spark, "stream_stops")
    return upserts.stream_pit_stop_counts(spark, _table_stream(spark, root, "pit_stops"), store, ckpt,
                                         input_bytes(spark, [table_path(root, "pit_stops")]))


def run_stream_landed_results(spark: SparkSession, root: str) -> DataFrame:
    store, ckpt = _stream_paths(spark, "stream_pages")
    return upserts.stream_landed_results(spark, _table_stream(spark, root, "api_pages"), store, ckpt,
                                         input_bytes(spark, [table_path(root, "api_pages")]))


def run_discover_raw_tables(spark: SparkSession, root: str) -> DataFrame:
    w = Layers(spark, root)
    landing = shared_output_root(spark, "raw_landing")
    with ThreadPoolExecutor(max_workers=len(FEED_TABLES)) as pool:
        list(pool.map(lambda name: write_raw(w.raw(name), landing, name), FEED_TABLES))
    return discover_raw(spark, landing, list(FEED_TABLES))


def run_sprint_season_stats(spark: SparkSession, root: str) -> DataFrame:
    w = Layers(spark, root)
    return analytics.sprint_season_stats(w.silver_sprint_results, w.silver_races)


def run_lap_consistency(spark: SparkSession, root: str) -> DataFrame:
    return race_pace.lap_consistency(Layers(spark, root).silver_lap_times)


def run_race_stint_pace(spark: SparkSession, root: str) -> DataFrame:
    w = Layers(spark, root)
    return race_pace.race_stint_pace(w.silver_lap_times, w.silver_pit_stops)


def run_pit_stop_delta_by_team(spark: SparkSession, root: str) -> DataFrame:
    w = Layers(spark, root)
    return race_pace.pit_stop_delta_by_team(w.silver_pit_stops, w.silver_results, w.silver_races)


def run_team_points_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    w = Layers(spark, root)
    return checks.team_points_reconciliation(silver.silver_constructor_results(w.raw("constructor_results")), w.silver_results)


def run_driver_detail_history(spark: SparkSession, root: str) -> DataFrame:
    return driver_details.driver_detail_history(Layers(spark, root).raw("drivers"))


def run_driver_ranking_by_teammates(spark: SparkSession, root: str) -> DataFrame:
    return driver_ranking.driver_ranking_by_teammates(Layers(spark, root).silver_results)


def run_add_championship_tables(spark: SparkSession, root: str) -> DataFrame:
    w = Layers(spark, root)
    writer = LayerWriter(spark, shared_output_root(spark, "warehouse"))
    return warehouse.add_championship_tables(writer, {name: w.raw(name) for name in OPTIONAL_TABLES})


def run_season_stats_from_pages(spark: SparkSession, root: str) -> DataFrame:
    landing = shared_output_root(spark, "landing")
    return incremental.season_stats_from_pages(spark, _pages(spark, root), Layers(spark, root).seed("finish_status"), landing)


def run_on_track_passes(spark: SparkSession, root: str) -> DataFrame:
    w = Layers(spark, root)
    return race_events.on_track_passes(w.silver_lap_times, w.silver_pit_stops)


def run_caution_periods(spark: SparkSession, root: str) -> DataFrame:
    w = Layers(spark, root)
    return race_events.caution_periods(w.silver_lap_times, w.silver_pit_stops)


def run_fetch_backlog(spark: SparkSession, root: str) -> DataFrame:
    return backlog.fetch_backlog(_pages(spark, root))


#: Load instant at which the earlier of the two compared builds ends.
EARLIER_BUILD = "2024-07-01T00:00:00.000000"


def run_compare_warehouse_builds(spark: SparkSession, root: str) -> DataFrame:
    earlier = Layers(spark, root, reuse=True, loaded_before=EARLIER_BUILD)
    return comparison.compare_warehouse_builds(earlier, Layers(spark, root, reuse=True))


def run_number_stints_refresh(spark: SparkSession, root: str) -> DataFrame:
    w = Layers(spark, root)
    cutoff = incremental.load_cutoffs(w.raw("results"), [0.8])[0]
    path = shared_output_root(spark, "number_runs")
    return incremental.number_stints_refresh(spark, path, w.raw("results"), w.raw("races"), cutoff)
