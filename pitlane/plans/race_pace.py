"""Pace reports: lap consistency, stints between pit stops, and stop times against the field."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitlane.operators import count_where
from pitlane.plans.analytics import with_lap_ms

#: Laps slower than this percentage of the driver's fastest lap are caution, pit or incident laps.
GREEN_LAP_PERCENT = 107


def lap_consistency(laps: DataFrame, percent: int = GREEN_LAP_PERCENT) -> DataFrame:
    """Per race and driver: mean and spread of the lap times within ``percent`` of the driver's fastest lap.

    Times are compared as whole milliseconds, so a lap exactly on the limit is kept. The spread is the
    sample standard deviation, NULL for a single lap.
    """
    timed = with_lap_ms(laps).select("race_id", "driver_id", F.round("lap_ms").cast("bigint").alias("ms")).where("ms IS NOT NULL")
    fastest = F.min("ms").over(Window.partitionBy("race_id", "driver_id"))
    green = 100 * F.col("ms") <= percent * F.col("fastest")
    kept = F.when(green, F.col("ms"))
    return timed.withColumn("fastest", fastest).groupBy("race_id", "driver_id").agg(
        F.count("ms").alias("timed_laps"),
        count_where(green).alias("kept_laps"),
        F.avg(kept).alias("mean_ms"),
        F.stddev_samp(kept).alias("stddev_ms"),
    )


def race_stint_pace(laps: DataFrame, stops: DataFrame) -> DataFrame:
    """Length, best and mean lap, and fade (slope of lap time over lap number) of each stint of a driver's race.

    A stop on a lap ends the stint with that lap, and the lap itself counts for the length but not for the
    pace. Laps and stops go through one window per race and driver, so no range join is needed.
    """
    driven = with_lap_ms(laps).select("race_id", "driver_id", "lap", "lap_ms", F.lit(0).alias("stopped"))
    stopped = stops.where("lap IS NOT NULL").select("race_id", "driver_id", "lap").distinct()
    both = driven.unionByName(stopped.withColumn("stopped", F.lit(1)), allowMissingColumns=True)
    by_lap = Window.partitionBy("race_id", "driver_id").orderBy("lap")
    rows = both.select(
        "*",
        (F.coalesce(F.sum("stopped").over(by_lap.rangeBetween(Window.unboundedPreceding, -1)), F.lit(0)) + 1).cast("int").alias("stint"),
        F.max("stopped").over(by_lap.rangeBetween(0, 0)).alias("in_lap"),
    ).where("stopped = 0")
    pace = F.when(F.col("in_lap") == 0, F.col("lap_ms"))
    return rows.groupBy("race_id", "driver_id", "stint").agg(
        F.min("lap").alias("first_lap"),
        F.max("lap").alias("last_lap"),
        F.count("*").alias("laps"),
        F.min(pace).alias("best_ms"),
        F.avg(pace).alias("mean_ms"),
        F.regr_slope(pace, F.col("lap").cast("double")).alias("fade_ms_per_lap"),
    )


def pit_stop_delta_by_team(stops: DataFrame, results: DataFrame, races: DataFrame) -> DataFrame:
    """Per team and season: mean and best pit-stop time against the median stop of the same race.

    The median is exact over all stops of the race. Stops without a result count for a NULL team, those of
    unknown races for a NULL season.
    """
    timed = stops.where("milliseconds IS NOT NULL").select("race_id", "driver_id", "milliseconds")
    field = timed.groupBy("race_id").agg(F.median("milliseconds").alias("median_ms"))
    teams = results.select("race_id", "driver_id", "constructor_id")
    delta = F.col("milliseconds") - F.col("median_ms")
    return (
        timed.join(field, "race_id")
        .join(teams, ["race_id", "driver_id"], "left")
        .join(races.select("race_id", "year"), "race_id", "left")
        .groupBy("constructor_id", "year")
        .agg(F.count("*").alias("stops"), F.avg(delta).alias("mean_delta_ms"), F.min(delta).alias("best_delta_ms"))
    )
