"""Gold layer: the star schema's dimensions and facts.

Facts keep exactly one row per silver row: every enrichment is a left join on a
key that is unique on the looked-up side (races by race id, results by
(race, driver), statuses by status id), so no join can multiply rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitlane.functions import millis_to_seconds
from pitlane.operators import bounded_broadcast, latest_per_key, lookup, total_order

def _constructor_dim() -> list:
    return [
        "constructor_id",
        "constructor_ref",
        "constructor_name",
        F.col("nationality").alias("constructor_nationality"),
        F.col("wikipedia_url").alias("constructor_url"),
        "root_team_name",
        "team_lineage_id",
        F.col("is_rebrand").alias("rebrand"),
        F.col("is_successor_team").alias("successor_team"),
        F.col("is_current_name").alias("current_name"),
    ]


def dim_circuits(circuits: DataFrame) -> DataFrame:
    return circuits.select(
        "circuit_id",
        "circuit_ref",
        F.col("name").alias("circuit_name"),
        F.col("location").alias("circuit_location"),
        "country",
        F.col("lat").alias("latitude"),
        F.col("lng").alias("longitude"),
        F.col("alt").alias("altitude"),
    )


def dim_constructors_all_eras(constructors: DataFrame) -> DataFrame:
    """Every cleaned team row, one per lineage era it matched."""
    return constructors.select(*_constructor_dim())


def dim_constructors(constructors: DataFrame) -> DataFrame:
    """One row per team id: its latest lineage era (greatest start year, NULL lowest)."""
    first = [F.col("rebrand_year_start").desc_nulls_last()]
    order = total_order(constructors, ["constructor_id", "rebrand_year_start"], newest=None, first=first)
    return latest_per_key(constructors, ["constructor_id"], order).select(*_constructor_dim())


def latest_stints(stints: DataFrame) -> DataFrame:
    """Each driver's most recent number stint by (end year, end round)."""
    order = [
        F.col("end_year").desc_nulls_last(),
        F.col("end_round").desc_nulls_last(),
        F.col("end_date").desc_nulls_last(),
        F.col("start_date").desc_nulls_last(),
        F.col("driver_number").asc_nulls_last(),
    ]
    return latest_per_key(stints, ["driver_id"], order)


def dim_drivers(drivers: DataFrame, stints: DataFrame, races: DataFrame) -> DataFrame:
    """Drivers with a number stint, their current number, last season and an active flag.

    ``active`` compares the last season with the greatest year of the whole race
    calendar (scheduled races included), evaluated once as a scalar subquery.
    """
    latest_year = races.agg(F.max("year")).scalar()
    current = latest_stints(stints).select(
        "driver_id",
        F.col("driver_number").alias("current_number"),
        F.col("end_year").alias("last_race_season"),
    )
    return drivers.join(current, "driver_id", "inner").select(
        "driver_id",
        "driver_ref",
        "forename",
        "surname",
        F.concat("forename", F.lit(" "), "surname").alias("full_name"),
        "nationality",
        "dob",
        "current_number",
        "last_race_season",
        F.coalesce(F.col("last_race_season") == latest_year, F.lit(False)).alias("active"),
    )


def dim_races(races: DataFrame) -> DataFrame:
    return races.select(
        "race_id",
        "circuit_id",
        "year",
        "round",
        F.col("name").alias("race_name"),
        "race_date",
        "race_time",
    )


def _race_circuits(races: DataFrame) -> DataFrame:
    return races.select("race_id", "circuit_id")


def _result_teams(results: DataFrame) -> DataFrame:
    return results.select("race_id", "driver_id", F.col("constructor_id").alias("__result_team"))


def fct_results(results: DataFrame, races: DataFrame, finish_status: DataFrame) -> DataFrame:
    """Race results with circuit, times in seconds and the finishing status name."""
    statuses = bounded_broadcast(
        finish_status.select(F.col("statusid").alias("finish_status_id"), F.col("status").alias("finish_status"))
    )
    joined = lookup(results, _race_circuits(races), ["race_id"]).join(
        statuses, F.col("status_id") == F.col("finish_status_id"), "left"
    )
    return joined.select(
        "result_id",
        "race_id",
        "driver_id",
        "constructor_id",
        "circuit_id",
        F.col("grid").alias("start_position"),
        "finish_position",
        F.col("result_code").alias("finish_text_code"),
        "finish_order",
        "points",
        F.col("laps").alias("laps_completed"),
        millis_to_seconds("time_ms").alias("completion_time_sec"),
        "fastest_lap",
        "fastest_lap_rank",
        millis_to_seconds("fastest_lap_ms").alias("fastest_lap_time_sec"),
        "fastest_lap_speed",
        "finish_status_id",
        "finish_status",
    )


def fct_qualifying(qualifying: DataFrame, races: DataFrame, results: DataFrame) -> DataFrame:
    """Qualifying with the team taken from the same driver's race result."""
    joined = lookup(lookup(qualifying, _race_circuits(races), ["race_id"]), _result_teams(results),
                    ["race_id", "driver_id"])
    return joined.select(
        "qualify_id",
        "race_id",
        "driver_id",
        F.col("__result_team").alias("constructor_id"),
        "circuit_id",
        F.col("position").alias("qualifying_position"),
        "q1_sec",
        "q2_sec",
        "q3_sec",
    )


def _lap_teams(laps: DataFrame, results: DataFrame) -> DataFrame:
    """``laps`` with the team of the driver's result, looked up in one short map per race, so that laps dealt by race stay where they are."""
    team = F.struct("driver_id", "constructor_id")
    of_race = results.where(F.col("driver_id").isNotNull()).groupBy("race_id").agg(F.map_from_entries(F.collect_list(team)).alias("__teams"))
    return lookup(laps, of_race, ["race_id"]).withColumn("__result_team", F.try_element_at("__teams", F.col("driver_id"))).drop("__teams")


def fct_lap_times(laps: DataFrame, races: DataFrame, results: DataFrame, stored_by_car: bool = False) -> DataFrame:
    """Laps with circuit and team. ``stored_by_car`` says that laps and results lie in equal buckets by race and driver, and join as they lie."""
    placed = lookup(laps, _race_circuits(races), ["race_id"])
    joined = lookup(placed, _result_teams(results), ["race_id", "driver_id"]) if stored_by_car else _lap_teams(placed, results)
    return joined.select(
        "race_id",
        "driver_id",
        "circuit_id",
        F.col("__result_team").alias("constructor_id"),
        "lap",
        "position",
        F.col("time_display").alias("lap_time"),
        F.col("milliseconds").alias("lap_ms"),
    )


def fct_pit_stops(stops: DataFrame, races: DataFrame, results: DataFrame) -> DataFrame:
    joined = lookup(lookup(stops, _race_circuits(races), ["race_id"]), _result_teams(results), ["race_id", "driver_id"])
    return joined.select(
        "race_id",
        "driver_id",
        "circuit_id",
        F.col("__result_team").alias("constructor_id"),
        "stop",
        "lap",
        F.col("time").alias("pit_stop_time"),
        F.col("milliseconds").alias("pit_stop_ms"),
    )
