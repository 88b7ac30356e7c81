"""Streaming jobs that keep stored tables current as feed rows and pages arrive.

Each job reads new files of a landing folder as a Structured Streaming source
and upserts every micro-batch into a keyed, bucketed store (see
``operators.upsert``) from ``foreachBatch``. Progress is tracked in the query's
checkpoint folder, so a restarted job resumes after the last committed batch;
a batch replayed after a failure is harmless because the upsert is idempotent.
The live views are plain aggregations over the store.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitlane.operators import deduplicate
from pitlane.operators.upsert import BUCKET, read_store, upsert
from pitlane.sources.snapshots import current_snapshot
from pitlane.plans import silver
from pitlane.sources import flatten as FL
from pitlane.sources.pages import latest_valid_pages

RESULT_COLUMNS = [
    "season", "round", "resultid", "driverid", "constructorid", "number", "grid", "position", "positiontext",
    "positionorder", "points", "laps", "time", "milliseconds", "fastestlap", "rank", "fastestlaptime",
    "fastestlapspeed", "statusid",
]
PAGE_KEY = ["endpoint", "page_offset"]


def file_stream(spark: SparkSession, folder: str, schema: T.StructType, pattern: str | None = None,
                files_per_trigger: int | None = None) -> DataFrame:
    """New Parquet files of ``folder`` (optionally only names matching ``pattern``) as a stream."""
    reader = spark.readStream.schema(schema)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def run_upsert_stream(
    spark: SparkSession,
    source: DataFrame,
    store: str,
    checkpoint: str,
    keys: Sequence[str],
    resolve: Callable[[DataFrame], DataFrame],
    prepare: Callable[[DataFrame], DataFrame] | None = None,
    bucket_keys: Sequence[str] | None = None,
    expected_bytes: int = 0,
) -> None:
    """Processes everything available now, then stops; rerunning resumes from ``checkpoint``.

    ``expected_bytes``, the size that the store will reach, sets its number of buckets when it is created.
    """

    def apply(batch: DataFrame, _epoch: int) -> None:
        rows = prepare(batch) if prepare else batch
        upsert(spark, store, rows, keys, resolve, bucket_keys=bucket_keys, expected_bytes=expected_bytes)

    query = (
        source.writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _empty(spark: SparkSession, source: DataFrame) -> DataFrame:
    """An empty frame with a stream's row schema."""
    return spark.createDataFrame([], source.schema)


def _newest(keys: Sequence[str]) -> Callable[[DataFrame], DataFrame]:
    return lambda rows: deduplicate(rows, keys)


def stream_results_upsert(spark: SparkSession, results: DataFrame, store: str, checkpoint: str, expected_bytes: int = 0) -> DataFrame:
    """Keeps the cleaned results table current: upsert by (race, driver), newest load wins."""
    run_upsert_stream(spark, results, store, checkpoint, silver.RESULT_KEYS, _newest(silver.RESULT_KEYS),
                      bucket_keys=["raceid"], expected_bytes=expected_bytes)
    return silver.clean_results(read_store(spark, store, _empty(spark, results)))


def stream_lap_positions(spark: SparkSession, laps: DataFrame, store: str, checkpoint: str, expected_bytes: int = 0) -> DataFrame:
    """Live running order: per (race, driver) the latest lap seen, its position and laps seen.

    The store keeps only what tells loads of a lap apart up to the position; lap times and load details are not moved.
    """
    laps = silver.deciding(laps, "position")
    run_upsert_stream(spark, laps, store, checkpoint, silver.LAP_KEYS, _newest(silver.LAP_KEYS),
                      bucket_keys=["raceid"], expected_bytes=expected_bytes)
    kept = read_store(spark, store, _empty(spark, laps))
    return kept.groupBy("raceid", "driverid").agg(
        F.max("lap").alias("last_lap"),
        F.max_by("position", "lap").alias("position"),
        F.count(F.lit(1)).alias("laps_seen"),
    ).select(F.col("raceid").alias("race_id"), F.col("driverid").alias("driver_id"), "last_lap", "position", "laps_seen")


def stream_pit_stop_counts(spark: SparkSession, stops: DataFrame, store: str, checkpoint: str, expected_bytes: int = 0) -> DataFrame:
    """Live stop counts per race: distinct (driver, stop) pairs, cars, and the greatest lap that any load gives for a stop."""

    def once_per_stop(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*silver.STOP_KEYS, BUCKET).agg(F.max("lap").alias("lap"))

    run_upsert_stream(spark, stops.select(*silver.STOP_KEYS, "lap"), store, checkpoint, silver.STOP_KEYS, once_per_stop,
                      bucket_keys=["raceid"], expected_bytes=expected_bytes)
    kept = read_store(spark, store, _empty(spark, stops))
    return kept.groupBy("raceid").agg(
        F.count(F.lit(1)).alias("stops"),
        F.count_distinct("driverid").alias("cars"),
        F.max("lap").alias("last_lap"),
    ).select(F.col("raceid").alias("race_id"), "stops", "cars", "last_lap")


def _page_rows(batch: DataFrame) -> DataFrame:
    """Result rows of a batch's latest valid pages, plus one marker row per page.

    The marker lets a re-fetched page with no results still replace its earlier rows.
    """
    pages = latest_valid_pages(batch)
    rows = FL.flatten_results(pages, keep_endpoint=True).withColumn("__marker", F.lit(False))
    marked = pages.select(
        *[F.lit(None).cast("string").alias(c) for c in RESULT_COLUMNS],
        *FL.PAGE_COLUMNS,
        F.lit(True).alias("__marker"),
    ).where(F.col("endpoint").rlike(FL.RACE_PAGE.format(kind="results")))
    return rows.unionByName(marked)


def _latest_fetch(rows: DataFrame) -> DataFrame:
    """Per page, only the rows of its latest fetch survive."""
    w = Window.partitionBy(*PAGE_KEY)
    newest = F.max(F.struct("fetched_at", "page_id")).over(w)
    return rows.withColumn("__newest", newest).where(F.struct("fetched_at", "page_id") == F.col("__newest")).drop(
        "__newest"
    )


def stream_landed_results(spark: SparkSession, pages: DataFrame, store: str, checkpoint: str, expected_bytes: int = 0) -> DataFrame:
    """Result rows flattened as pages land; a later fetch of a page replaces its rows."""
    run_upsert_stream(spark, pages, store, checkpoint, PAGE_KEY, _latest_fetch, prepare=_page_rows,
                      bucket_keys=["endpoint"], expected_bytes=expected_bytes)
    if current_snapshot(spark, store) is None:
        return FL.flatten_results(spark.createDataFrame([], pages.schema))
    return read_store(spark, store).where(~F.col("__marker")).select(*RESULT_COLUMNS)
