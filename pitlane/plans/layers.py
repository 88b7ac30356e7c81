"""Lazily composed warehouse tables over one folder of raw tables.

``Layers(spark, root)`` reads ``<root>/<name>.parquet`` for raw tables and seeds
and exposes every silver and gold table as a DataFrame built on demand. Nothing
is computed until an action runs; a table used twice in one plan is scanned
twice unless the caller writes it (see ``plans.warehouse``).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.plans import gold, marts, silver
from pitlane.sources.tables import load_seed, read_table, table_path
from pitlane.session import ensure_checkpoint_dir


class Layers:
    """Warehouse tables over ``root``; with ``reuse`` the silver tables that feed several
    gold tables (results, races) are materialized once with ``checkpoint()``. With ``loaded_before``
    the tables are as they were before that load instant; the lookups do not change."""

    def __init__(self, spark: SparkSession, root: str, reuse: bool = False, loaded_before: str | None = None):
        self.spark = spark
        self.root = root
        self.reuse = reuse
        self.loaded_before = loaded_before
        ensure_checkpoint_dir(spark)

    def _shared(self, df: DataFrame) -> DataFrame:
        return df.checkpoint() if self.reuse else df

    def raw(self, name: str) -> DataFrame:
        rows = read_table(self.spark, self.root, name)
        return rows if self.loaded_before is None else rows.where(F.col("_loaded_at") < F.lit(self.loaded_before))

    def seed(self, name: str) -> DataFrame:
        return load_seed(self.spark, table_path(self.root, name), name)

    # silver
    @cached_property
    def silver_circuits(self) -> DataFrame:
        return silver.silver_circuits(self.raw("circuits"))

    @cached_property
    def silver_constructors(self) -> DataFrame:
        return silver.silver_constructors(self.raw("constructors"), self.seed("team_lineage"))

    @cached_property
    def silver_drivers(self) -> DataFrame:
        return silver.silver_drivers(self.raw("drivers"))

    @cached_property
    def silver_races(self) -> DataFrame:
        return self._shared(silver.silver_races(self.raw("races")))

    @cached_property
    def silver_results(self) -> DataFrame:
        return self._shared(silver.silver_results(self.raw("results")))

    @cached_property
    def silver_sprint_results(self) -> DataFrame:
        return silver.silver_sprint_results(self.raw("sprint_results"))

    @cached_property
    def silver_qualifying(self) -> DataFrame:
        return silver.silver_qualifying(self.raw("qualifying"))

    @cached_property
    def silver_lap_times(self) -> DataFrame:
        return silver.silver_lap_times(self.raw("lap_times"))

    @cached_property
    def silver_pit_stops(self) -> DataFrame:
        return silver.silver_pit_stops(self.raw("pit_stops"))

    @cached_property
    def silver_number_stints(self) -> DataFrame:
        return silver.silver_number_stints(self.silver_results, self.silver_races)

    # gold
    @cached_property
    def dim_circuits(self) -> DataFrame:
        return gold.dim_circuits(self.silver_circuits)

    @cached_property
    def dim_constructors(self) -> DataFrame:
        return gold.dim_constructors(self.silver_constructors)

    @cached_property
    def dim_constructors_all_eras(self) -> DataFrame:
        return gold.dim_constructors_all_eras(self.silver_constructors)

    @cached_property
    def dim_drivers(self) -> DataFrame:
        return self._shared(gold.dim_drivers(self.silver_drivers, self.silver_number_stints, self.raw("races")))

    @cached_property
    def dim_races(self) -> DataFrame:
        return gold.dim_races(self.silver_races)

    @cached_property
    def fct_results(self) -> DataFrame:
        return gold.fct_results(self.silver_results, self.silver_races, self.seed("finish_status"))

    @cached_property
    def fct_qualifying(self) -> DataFrame:
        return gold.fct_qualifying(self.silver_qualifying, self.silver_races, self.silver_results)

    @cached_property
    def fct_lap_times(self) -> DataFrame:
        return gold.fct_lap_times(self.silver_lap_times, self.silver_races, self.silver_results)

    @cached_property
    def fct_pit_stops(self) -> DataFrame:
        return gold.fct_pit_stops(self.silver_pit_stops, self.silver_races, self.silver_results)

    @cached_property
    def driver_season_stats(self) -> DataFrame:
        return marts.driver_season_stats(self.dim_drivers, self.fct_results, self.fct_qualifying, self.dim_races)

    @cached_property
    def constructor_season_stats(self) -> DataFrame:
        return marts.constructor_season_stats(self.dim_constructors, self.fct_results, self.dim_races)

    @cached_property
    def constructor_race_stats(self) -> DataFrame:
        return marts.constructor_race_stats(self.dim_constructors_all_eras, self.fct_results, self.dim_races)
