"""Season marts: driver and team statistics per season.

Facts are aggregated to the (entity, season) grain first and only then joined to
the dimension, so each join sees one row per group rather than one per result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitlane.operators import count_where, rate_where

FINISHED = "Finished"


def _with_year(fact: DataFrame, races: DataFrame) -> DataFrame:
    return fact.join(races.select("race_id", "year"), "race_id", "left")


def driver_result_stats(results: DataFrame, races: DataFrame) -> DataFrame:
    return _with_year(results, races).groupBy("driver_id", "year").agg(
        F.count("race_id").alias("total_races"),
        F.sum("points").alias("total_points"),
        F.avg("start_position").alias("avg_start_position"),
        F.avg("finish_order").alias("avg_finish_order"),
        F.avg("points").alias("avg_points"),
        count_where(F.col("finish_order") == 1).alias("total_wins"),
        count_where(F.col("finish_order") <= 3).alias("total_podiums"),
        count_where(F.col("points") > 0).alias("total_points_finishes"),
        count_where(F.col("start_position") == 1).alias("total_p1_starts"),
        rate_where(F.col("finish_status") == FINISHED).alias("finish_rate"),
    )


def driver_qualifying_stats(qualifying: DataFrame, races: DataFrame) -> DataFrame:
    return _with_year(qualifying, races).groupBy("driver_id", "year").agg(
        F.avg("qualifying_position").alias("avg_qualifying_position"),
        count_where(F.col("q3_sec").isNotNull()).alias("total_q3_appearances"),
    )


def driver_stats(results: DataFrame, qualifying: DataFrame, races: DataFrame) -> DataFrame:
    """Result and qualifying measures per driver and season of results; races that are not listed share the NULL season."""
    qs = driver_qualifying_stats(qualifying, races).select(
        F.col("driver_id").alias("__q_driver"), F.col("year").alias("__q_year"),
        "avg_qualifying_position", "total_q3_appearances",
    )
    same = (F.col("driver_id") == F.col("__q_driver")) & F.col("year").eqNullSafe(F.col("__q_year"))
    return driver_result_stats(results, races).join(qs, same, "left").drop("__q_driver", "__q_year")


def driver_season_stats(
    drivers: DataFrame, results: DataFrame, qualifying: DataFrame, races: DataFrame
) -> DataFrame:
    """One row per driver and season of results; drivers without results get one NULL row."""
    base = drivers.select("driver_id", "driver_ref", "forename", "surname", "nationality", "current_number")
    return base.join(driver_stats(results, qualifying, races), "driver_id", "left").select(
        "driver_id", "driver_ref", "forename", "surname", "nationality", "current_number", "year",
        "total_races", "total_points", "avg_start_position", "avg_finish_order", "avg_points",
        "total_wins", "total_podiums", "total_points_finishes", "total_p1_starts", "finish_rate",
        "avg_qualifying_position", "total_q3_appearances",
    )


def _team_measures() -> list:
    return [
        F.count_distinct("race_id").alias("total_races"),
        F.sum("points").alias("total_points"),
        count_where(F.col("finish_order") == 1).alias("total_wins"),
        count_where(F.col("finish_order") <= 3).alias("total_podiums"),
        rate_where(F.col("finish_status") == FINISHED).alias("finish_rate"),
        F.min("finish_order").alias("best_finish"),
    ]


_TEAM_COLUMNS = ["total_races", "total_points", "total_wins", "total_podiums", "finish_rate", "best_finish"]


def constructor_season_stats(constructors: DataFrame, results: DataFrame, races: DataFrame) -> DataFrame:
    """Team totals per season; each car counts towards wins and podiums."""
    stats = (
        _with_year(results.where(F.col("constructor_id").isNotNull()), races)
        .groupBy("constructor_id", "year")
        .agg(*_team_measures())
    )
    base = constructors.select("constructor_id", "constructor_name", "team_lineage_id", "constructor_nationality")
    return base.join(stats, "constructor_id", "left").select(
        "constructor_id", "constructor_name", "team_lineage_id", "constructor_nationality", "year", *_TEAM_COLUMNS
    )


def constructor_race_stats(constructors_all_eras: DataFrame, results: DataFrame, races: DataFrame) -> DataFrame:
    """Team statistics per team and race, against every era row of the team dimension."""
    stats = (
        _with_year(results.where(F.col("constructor_id").isNotNull()), races)
        .groupBy("constructor_id", "race_id", "year")
        .agg(*_team_measures())
    )
    base = constructors_all_eras.select(
        "constructor_id", "constructor_name", "team_lineage_id", "constructor_nationality"
    )
    return base.join(stats, "constructor_id", "left").select(
        "constructor_id", "constructor_name", "team_lineage_id", "constructor_nationality", "race_id", "year",
        *_TEAM_COLUMNS,
    )
