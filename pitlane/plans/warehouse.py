"""Building the warehouse: seeds, bronze, silver and gold, written layer by layer.

Every table is fully replaced in its layer folder, and each layer is read back
from Parquet before the next is computed. That cuts the plan lineage between
layers (a lost executor re-reads a written table instead of recomputing the
whole chain) and lets every later table scan only the columns it needs.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitlane.operators.quality import Rule, evaluate, observe_rules, observed_failures
from pitlane.plans import gold, marts, silver
from pitlane.plans.rules import bronze_rules
from pitlane.session import input_bytes
from pitlane.sources.catalog import Buckets, ensure_schema, publish, save_bucketed
from pitlane.sources.landing import spread
from pitlane.sources.tables import FEED_TABLES, OPTIONAL_TABLES, write_layer

LAYERS = ("seed", "bronze", "silver", "gold")

WRITTEN_SCHEMA = T.StructType(
    [
        T.StructField("layer", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("row_count", T.LongType()),
    ]
)

# Silver tables built from one bronze source each: name -> (function, source).
SILVER_FROM_SOURCE = {
    "silver_circuits": (silver.silver_circuits, "circuits"),
    "silver_drivers": (silver.silver_drivers, "drivers"),
    "silver_races": (silver.silver_races, "races"),
    "silver_results": (silver.silver_results, "results"),
    "silver_sprint_results": (silver.silver_sprint_results, "sprint_results"),
    "silver_qualifying": (silver.silver_qualifying, "qualifying"),
    "silver_lap_times": (silver.silver_lap_times, "lap_times"),
    "silver_pit_stops": (silver.silver_pit_stops, "pit_stops"),
    "silver_seasons": (silver.silver_seasons, "seasons"),
    "silver_constructor_results": (silver.silver_constructor_results, "constructor_results"),
    "silver_driver_standings": (silver.silver_driver_standings, "driver_standings"),
    "silver_constructor_standings": (silver.silver_constructor_standings, "constructor_standings"),
}


# Independent tables of one layer are written by concurrent Spark jobs; the scheduler
# interleaves their tasks, so many small tables do not wait on each other.
MAX_CONCURRENT_WRITES = 8


class LayerWriter:
    """Writes tables under one root and remembers what it wrote.

    Violations of ``rules`` that concern single rows are counted as the rows are written, into ``failures``.
    """

    def __init__(self, spark: SparkSession, root: str, concurrency: int = MAX_CONCURRENT_WRITES, rules: Sequence[Rule] = ()):
        self.spark = spark
        self.root = root
        self.concurrency = concurrency
        self.rules = rules
        self.written: list[tuple[str, str, str]] = []
        self.failures: dict[Rule, int] = {}

    def _write(self, layer: str, name: str, df: DataFrame) -> str:
        own = [r for r in self.rules if r.table == name]
        observed, observation = observe_rules(df, own)
        path = write_layer(observed, self.root, layer, name, **self._layout(layer, name))
        self.failures |= observed_failures(observation, own)
        return path

    def _layout(self, layer: str, name: str) -> dict:
        """How ``name`` is written, if not as plain files."""
        return {}

    def put(self, layer: str, name: str, df: DataFrame) -> DataFrame:
        return self.put_all(layer, {name: df})[name]

    def put_all(self, layer: str, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Writes several independent tables of one layer at once; returns them read back."""
        names = list(tables)
        workers = max(1, min(self.concurrency, len(names)))
        with ThreadPoolExecutor(max_workers=workers) as pool:
            paths = list(pool.map(lambda n: self._write(layer, n, tables[n]), names))
        self.written.extend((layer, n, p) for n, p in zip(names, paths))
        return {n: self.spark.read.parquet(p) for n, p in zip(names, paths)}

    def report(self) -> DataFrame:
        """(layer, table_name, row_count) of every table written; counts come from Parquet footers."""

        def count(item: tuple[str, str, str]) -> tuple[str, str, int]:
            layer, name, path = item
            return layer, name, self.spark.read.parquet(path).count()

        with ThreadPoolExecutor(max_workers=self.concurrency) as pool:
            rows = list(pool.map(count, self.written))
        return self.spark.createDataFrame(rows, WRITTEN_SCHEMA)


# Catalog schema of each layer.
LAYER_SCHEMAS = {"seed": "seeds", "bronze": "bronze", "silver": "silver", "gold": "gold"}


# Cleaned tables with rows per car and race; the facts join them on both.
PER_CAR = ("silver_results", "silver_qualifying", "silver_lap_times", "silver_pit_stops")
BYTES_PER_BUCKET = 128 * 1024 * 1024


class CatalogWriter(LayerWriter):
    """Writes tables under one root and shows each layer in a catalog schema of its own.

    A table appears in the catalog, or changes there, once all its rows are written. The tables of ``PER_CAR`` lie in
    ``buckets`` files by race and driver, so that joining laps, stops or qualifying to results moves none of them.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int, **options):
        super().__init__(spark, root, **options)
        self.buckets = Buckets(("race_id", "driver_id"), buckets)

    def _layout(self, layer: str, name: str) -> dict:
        if name not in PER_CAR:
            return {}
        return {"save": lambda df, folder: save_bucketed(df, folder, LAYER_SCHEMAS[layer], self.buckets)}

    def put_all(self, layer: str, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        schema, before = LAYER_SCHEMAS[layer], len(self.written)
        ensure_schema(self.spark, schema, f"{self.root}/{schema}")
        super().put_all(layer, tables)
        paths = {name: path for _layer, name, path in self.written[before:] if name in tables}
        return {name: publish(self.spark, f"{schema}.{name}", paths[name], self.buckets if name in PER_CAR else None) for name in tables}


def load_seeds(writer: LayerWriter, seeds: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    return writer.put_all("seed", seeds)


def bronze_snapshot(writer: LayerWriter, sources: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Copies each raw source unchanged (columns, types, repeats, sentinels) into bronze."""
    written = writer.put_all("bronze", {f"bronze_{name}": df for name, df in sources.items()})
    return {name: written[f"bronze_{name}"] for name in sources}


def build_layers(
    writer: LayerWriter,
    sources: Mapping[str, DataFrame],
    seeds: Mapping[str, DataFrame],
    layers: Sequence[str] = LAYERS,
) -> dict[str, DataFrame]:
    """Builds the chosen layers in dependency order; returns every table by name (read back).

    Every table is written after the tables it reads; independent tables are
    written concurrently (seeds with bronze; the number history and driver
    dimension alongside the other dimensions and the facts).
    """
    t: dict[str, DataFrame] = {}
    with ThreadPoolExecutor(max_workers=2) as pool:
        seeds_done = pool.submit(load_seeds, writer, seeds) if "seed" in layers else None
        bronze_done = pool.submit(bronze_snapshot, writer, sources) if "bronze" in layers else None
        t.update(seeds_done.result() if seeds_done else dict(seeds))
        bronze = bronze_done.result() if bronze_done else dict(sources)
    t.update({f"bronze_{k}": v for k, v in bronze.items()})
    if "silver" not in layers and "gold" not in layers:
        return t

    s: dict[str, DataFrame] = {}
    for name, (fn, source) in SILVER_FROM_SOURCE.items():
        if source in bronze:
            s[name] = fn(bronze[source])
    s["silver_constructors"] = silver.silver_constructors(bronze["constructors"], t["team_lineage"])
    if "silver" in layers:
        s = writer.put_all("silver", s)

    def drivers_branch() -> dict[str, DataFrame]:
        # Written in (driver, start date) order within each file: a history reads back in order.
        stints = silver.silver_number_stints(s["silver_results"], s["silver_races"]).sortWithinPartitions(
            "driver_id", "start_date"
        )
        if "silver" in layers:
            stints = writer.put("silver", "silver_number_stints", stints)
        out = {"silver_number_stints": stints}
        if "gold" in layers:
            out["dim_drivers"] = writer.put(
                "gold", "dim_drivers", gold.dim_drivers(s["silver_drivers"], stints, bronze["races"])
            )
        return out

    def other_gold() -> dict[str, DataFrame]:
        if "gold" not in layers:
            return {}
        return writer.put_all("gold", {
            "dim_circuits": gold.dim_circuits(s["silver_circuits"]),
            "dim_constructors": gold.dim_constructors(s["silver_constructors"]),
            "dim_races": gold.dim_races(s["silver_races"]),
            "fct_results": gold.fct_results(s["silver_results"], s["silver_races"], t["finish_status"]),
            "fct_qualifying": gold.fct_qualifying(s["silver_qualifying"], s["silver_races"], s["silver_results"]),
            "fct_lap_times": gold.fct_lap_times(
                s["silver_lap_times"], s["silver_races"], s["silver_results"], stored_by_car=isinstance(writer, CatalogWriter)),
            "fct_pit_stops": gold.fct_pit_stops(s["silver_pit_stops"], s["silver_races"], s["silver_results"]),
        })

    with ThreadPoolExecutor(max_workers=2) as pool:
        drivers_done, gold_done = pool.submit(drivers_branch), pool.submit(other_gold)
        d, g = drivers_done.result(), gold_done.result()
    s["silver_number_stints"] = d.pop("silver_number_stints")
    t.update(s)
    if "gold" not in layers:
        return t
    g.update(d)
    g.update(writer.put_all("gold", {
        "driver_season_stats": marts.driver_season_stats(
            g["dim_drivers"], g["fct_results"], g["fct_qualifying"], g["dim_races"]),
        "constructor_season_stats": marts.constructor_season_stats(
            g["dim_constructors"], g["fct_results"], g["dim_races"]),
    }))
    t.update(g)
    return t


def warehouse_in_catalog(
    spark: SparkSession, raw_paths: Mapping[str, str], seeds: Mapping[str, DataFrame], database: str, root: str
) -> DataFrame:
    """Registers the raw Parquet tables in ``database`` and builds every layer from them into its own catalog schema.

    The layers' files go under ``root``. Raw tables of other databases, and other tables in the layers' schemas, stay as
    they are; the layers always hold the latest build. Returns (schema_name, table_name, row_count) of all these tables,
    counted by their catalog names.
    """
    ensure_schema(spark, database, f"{root}/{database}")
    sources = {name: publish(spark, f"`{database}`.{name}", path) for name, path in raw_paths.items()}
    size = input_bytes(spark, [raw_paths["lap_times"]])  # the largest table
    writer = CatalogWriter(spark, root, max(spark.sparkContext.defaultParallelism, -(-size // BYTES_PER_BUCKET)))
    build_layers(writer, sources, seeds)
    tables = [(database, name) for name in raw_paths] + [(LAYER_SCHEMAS[layer], name) for layer, name, _path in writer.written]

    def count(item: tuple[str, str]) -> tuple[str, str, int]:
        return *item, spark.table(f"`{item[0]}`.{item[1]}").count()

    with ThreadPoolExecutor(max_workers=MAX_CONCURRENT_WRITES) as pool:
        return spark.createDataFrame(list(pool.map(count, tables)), "schema_name string, table_name string, row_count bigint")


def add_championship_tables(writer: LayerWriter, sources: Mapping[str, DataFrame]) -> DataFrame:
    """Adds the season list, team results and both championship tables to a warehouse and checks their raw copies.

    ``sources`` holds these raw tables by name. Only their bronze and silver tables are written. Returns one
    row per declared rule with its failures and status.
    """
    bronze = bronze_snapshot(writer, sources)
    built = {name: (fn, source) for name, (fn, source) in SILVER_FROM_SOURCE.items() if source in bronze}
    writer.put_all("silver", {name: fn(bronze[source]) for name, (fn, source) in built.items()})
    declared = [replace(rule, table=rule.table.removeprefix("bronze_")) for rule in bronze_rules()]
    report = evaluate(writer.spark, bronze, [rule for rule in declared if rule.table in bronze])
    return report.select("table_name", F.col("columns").alias("column_name"), F.col("kind").alias("rule"), "severity", "failures", "status")


def raw_sources(spark: SparkSession, root: str, reader) -> dict[str, DataFrame]:
    """The feed tables plus whichever optional sources exist under ``root``."""
    from pitlane.sources.tables import table_exists, table_path

    out = {name: reader(name) for name in FEED_TABLES}
    for name in OPTIONAL_TABLES:
        if table_exists(spark, table_path(root, name)):
            out[name] = reader(name)
    return out


def write_lap_fact_by_season(
    laps: DataFrame, races: DataFrame, path: str, years: Sequence[int | None] | None = None
) -> DataFrame:
    """Writes the lap fact partitioned by season, replacing only the seasons written.

    With ``years`` given only those seasons are (re)written; other season
    partitions already at ``path`` stay untouched (dynamic partition overwrite).
    Returns (year, rows) for each season written, counted from the written files.
    """
    spark = laps.sparkSession
    by_year = laps.join(races.select("race_id", "year"), "race_id", "left")
    if years is not None:
        wanted = [y for y in years if y is not None]
        cond = F.col("year").isin(*wanted) if wanted else F.lit(False)
        if any(y is None for y in years):
            cond = cond | F.col("year").isNull()
        by_year = by_year.where(cond)
    (
        spread(by_year, ("year",))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("year")
        .parquet(path)
    )
    written = spark.read.parquet(path)
    if years is not None:
        written = written.where(cond)
    return written.groupBy("year").agg(F.count(F.lit(1)).alias("rows")).select(
        F.col("year").cast("int").alias("year"), "rows"
    )
