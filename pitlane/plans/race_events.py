"""What happened on the track, told from lap times, positions and pit stops."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitlane.plans.analytics import with_lap_ms

#: A lap on which the whole field needs more than this percentage of the race's normal lap time is a caution lap.
CAUTION_PERCENT = 107


def on_track_passes(laps: DataFrame, stops: DataFrame) -> DataFrame:
    """Who overtook whom on which lap: behind at the end of the lap before, ahead at the end of this one.

    Cars that stopped on either lap neither pass nor are passed. ``stops_recorded`` is false for races without
    any pit-stop row, where places lost in the pits count as passes. Stops are joined to laps by race alone, and the cars of
    one race and lap are gathered in a list, as long as the field: laps dealt by race stay where they are.
    """
    stop = F.struct("driver_id", "lap")
    of_race = stops.groupBy("race_id").agg(F.collect_set(F.when(F.col("driver_id").isNotNull() & F.col("lap").isNotNull(), stop)).alias("stops"))
    placed = laps.select("race_id", "driver_id", "lap", "position").join(of_race, "race_id", "left").select(
        "race_id", "driver_id", "lap", "position", F.col("stops").isNotNull().alias("stops_recorded"),
        F.coalesce(F.array_contains("stops", stop), F.lit(False)).alias("stopped"),
    )
    by_lap = Window.partitionBy("race_id", "driver_id").orderBy("lap")
    moves = placed.select("*", *[F.lag(c).over(by_lap).alias(f"{c}_before") for c in ("lap", "position", "stopped")]).where(
        "race_id IS NOT NULL AND lap_before = lap - 1 AND position IS NOT NULL AND position_before IS NOT NULL AND NOT stopped AND NOT stopped_before"
    )
    field = moves.groupBy("race_id", "lap", "stops_recorded").agg(F.collect_list(F.struct("driver_id", "position", "position_before")).alias("cars"))
    cars = field.select("*", F.explode("cars").alias("car"))
    passed = F.filter("cars", lambda other: (F.col("car.position_before") > other["position_before"]) & (F.col("car.position") < other["position"]))
    return cars.select("*", F.explode(passed).alias("passed")).select(
        "race_id", "lap", F.col("car.driver_id").alias("driver_id"), F.col("passed.driver_id").alias("passed_driver_id"),
        F.col("car.position").alias("position"), "stops_recorded",
    )


def _medians(rows: DataFrame, keys: list[str], value: str, name: str) -> DataFrame:
    """The exact median of ``value``, which is never NULL, per group: the mean of the one or two rows in its middle.

    Groups are sorted, not collected, so neither many nor large ones need memory of their own.
    """
    group = Window.partitionBy(*keys)
    placed = rows.select(*keys, value, F.row_number().over(group.orderBy(value)).alias("nth"), F.count("*").over(group).alias("of"))
    return placed.where("2 * nth BETWEEN of AND of + 2").groupBy(*keys).agg(F.avg(value).alias(name))


def caution_periods(laps: DataFrame, stops: DataFrame, percent: int = CAUTION_PERCENT) -> DataFrame:
    """Stretches of a race in which the whole field slowed down, as behind a safety car, and the pit stops made in them.

    A lap's field time is the median of all cars timed on it, the race's normal time the median of its field times.
    Laps slower than ``percent`` of the normal time form a period as long as their numbers follow each other. Medians are
    exact and times are whole milliseconds, so a lap exactly on the limit is not slow.
    """
    timed = with_lap_ms(laps).select("race_id", "lap", F.round("lap_ms").cast("bigint").alias("ms")).where("ms IS NOT NULL")
    field = _medians(timed, ["race_id", "lap"], "ms", "field_ms")
    normal = _medians(field, ["race_id"], "field_ms", "normal_ms")
    slow = field.join(normal, "race_id").where(100 * F.col("field_ms") > percent * F.col("normal_ms"))
    made = stops.groupBy("race_id", "lap").agg(F.count("*").alias("stops"))
    by_lap = Window.partitionBy("race_id").orderBy("lap")
    periods = (
        slow.join(made, ["race_id", "lap"], "left")
        .withColumn("stretch", F.col("lap") - F.row_number().over(by_lap))
        .groupBy("race_id", "stretch")
        .agg(
            F.min("lap").alias("first_lap"),
            F.max("lap").alias("last_lap"),
            (F.avg("field_ms") / F.first("normal_ms")).alias("slowdown"),
            F.coalesce(F.sum("stops"), F.lit(0)).alias("stops"),
        )
    )
    number = F.row_number().over(Window.partitionBy("race_id").orderBy("first_lap"))
    return periods.select("race_id", number.alias("period"), "first_lap", "last_lap", "slowdown", "stops")
