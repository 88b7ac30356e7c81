"""Silver layer: cleaned, typed, de-duplicated feed tables.

Each function takes raw (bronze) DataFrames and returns the cleaned table.
De-duplication keeps the newest load of each key (see ``operators.dedup``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitlane.functions import (
    NULL_TOKEN,
    clean_text,
    colon_time_millis,
    colon_time_seconds,
    combine_timestamp,
    int_or_null,
    is_integer_literal,
    keep_matching,
    null_sentinels,
    short_code,
)
from pitlane.operators import bounded_broadcast, deduplicate
from pitlane.operators.history import slice_runs, stitch_runs

# Starts with a digit, or with '+' and a digit: race time or a gap to the winner.
RACE_TIME_PATTERN = "^[+]?[0-9]"
LAP_TIME_PATTERN = "^[0-9]"


def strict_int(c: str | Column, what: str) -> Column:
    """Integer text after missing-value markers become NULL; any other text is an error."""
    col = null_sentinels(c)
    return (
        F.when(col.isNull(), F.lit(None).cast("int"))
        .when(is_integer_literal(col), col.cast("int"))
        .otherwise(F.raise_error(F.concat(F.lit(f"unreadable {what}: "), col.cast("string"))).cast("int"))
    )


def deciding(rows: DataFrame, last: str) -> DataFrame:
    """``rows`` without the columns after ``last``, the last one that the cleaned table needs.

    Copies of a key are told apart by their load instant, then by their columns in order. Those that only differ after
    ``last`` clean to the same row, so there is no need to sort and shuffle what follows.
    """
    names = rows.columns
    return rows.select([c for c in names if c == "_loaded_at" or names.index(c) <= names.index(last)])


def silver_circuits(circuits: DataFrame) -> DataFrame:
    d = deduplicate(circuits, ["circuitid"])
    return d.select(
        F.col("circuitid").cast("bigint").alias("circuit_id"),
        F.col("circuitref").alias("circuit_ref"),
        "name",
        "location",
        "country",
        F.col("lat").cast("decimal(10,7)").alias("lat"),
        F.col("lng").cast("decimal(10,7)").alias("lng"),
        F.col("alt").cast("int").alias("alt"),
        "url",
    )


def silver_constructors(constructors: DataFrame, lineage: DataFrame) -> DataFrame:
    """Teams enriched with every lineage era of their ref (no de-duplication).

    Teams outside the lineage list get a generated lineage id, their own name as
    root and sequence 1. The lineage lookup is small and fixed, so it is broadcast
    once its size is checked.
    """
    teams = constructors.where(F.col("constructorid").isNotNull()).select(
        F.col("constructorid").cast("bigint").alias("constructor_id"),
        clean_text("constructorref", "unknown", lower=True).alias("constructor_ref"),
        clean_text("name", "unknown").alias("constructor_name"),
        clean_text("nationality", "unknown").alias("nationality"),
        clean_text("url").alias("wikipedia_url"),
    )
    eras = bounded_broadcast(
        lineage.select(
            F.col("constructor_ref").alias("__lineage_ref"),
            F.col("team_lineage_id").alias("__lineage_id"),
            F.col("root_team_name").alias("__root_name"),
            F.col("lineage_sequence").alias("__sequence"),
            "rebrand_year_start",
            "rebrand_year_end",
            "predecessor_lineage_id",
            "succession_type",
            "rebrand_notes",
        )
    )
    joined = teams.join(eras, teams["constructor_ref"] == eras["__lineage_ref"], "left")
    return joined.select(
        "constructor_id",
        "constructor_ref",
        "constructor_name",
        "nationality",
        "wikipedia_url",
        F.coalesce("__lineage_id", F.concat("constructor_ref", F.lit("_lineage"))).alias("team_lineage_id"),
        F.coalesce("__root_name", "constructor_name").alias("root_team_name"),
        F.coalesce("__sequence", F.lit(1)).alias("lineage_sequence"),
        "rebrand_year_start",
        "rebrand_year_end",
        "predecessor_lineage_id",
        "succession_type",
        "rebrand_notes",
        F.col("__lineage_ref").isNotNull().alias("is_part_of_lineage"),
        F.coalesce(F.col("__sequence") > 1, F.lit(False)).alias("is_rebrand"),
        F.col("predecessor_lineage_id").isNotNull().alias("is_successor_team"),
        F.col("rebrand_year_end").isNull().alias("is_current_name"),
    )


def silver_drivers(drivers: DataFrame) -> DataFrame:
    d = deduplicate(drivers, ["driverid"])
    return d.select(
        F.col("driverid").cast("bigint").alias("driver_id"),
        F.col("driverref").alias("driver_ref"),
        int_or_null("number").alias("driver_number"),
        F.when(F.col("code") != F.lit(NULL_TOKEN), short_code("code", 3)).alias("driver_code"),
        "forename",
        "surname",
        F.col("dob").cast("date").alias("dob"),
        "nationality",
        "url",
    )


def silver_races(races: DataFrame) -> DataFrame:
    d = deduplicate(races, ["raceid"])
    return d.select(
        F.col("raceid").cast("bigint").alias("race_id"),
        F.col("year").cast("int").alias("year"),
        F.col("round").cast("int").alias("round"),
        F.col("circuitid").cast("bigint").alias("circuit_id"),
        "name",
        F.col("date").cast("date").alias("race_date"),
        F.col("time").alias("race_time"),
        combine_timestamp(F.col("date").cast("date"), F.col("time")).alias("race_timestamp"),
        "url",
    )


def silver_seasons(seasons: DataFrame) -> DataFrame:
    """One row per season year with its reference url (newest load wins)."""
    d = deduplicate(seasons.where(F.col("year").isNotNull()), ["year"])
    return d.select(F.col("year").cast("int").alias("year"), "url")


def _result_core() -> list[Column]:
    return [
        F.col("resultid").cast("bigint").alias("result_id"),
        F.col("raceid").cast("bigint").alias("race_id"),
        F.col("driverid").cast("bigint").alias("driver_id"),
        F.col("constructorid").cast("bigint").alias("constructor_id"),
        F.col("number").cast("string").alias("number"),
        F.col("grid").cast("int").alias("grid"),
    ]


RESULT_KEYS = ["raceid", "driverid"]
LAP_KEYS = ["raceid", "driverid", "lap"]
#: Laps that one task sorts, about: some 200 MB in memory.
LAPS_PER_TASK = 1_000_000
STOP_KEYS = ["raceid", "driverid", "stop"]


def silver_results(results: DataFrame) -> DataFrame:
    """One row per (race, driver) with typed positions, parsed times and fastest-lap values."""
    return clean_results(deduplicate(results, RESULT_KEYS))


def clean_results(d: DataFrame) -> DataFrame:
    """The typed result columns of already de-duplicated raw result rows."""
    return d.select(
        *_result_core(),
        strict_int("position", "finish position").alias("finish_position"),
        null_sentinels("positiontext", (NULL_TOKEN,)).alias("result_code"),
        F.col("positionorder").cast("int").alias("finish_order"),
        F.col("points").cast("double").alias("points"),
        F.col("laps").cast("int").alias("laps"),
        keep_matching("time", RACE_TIME_PATTERN).alias("time_display"),
        int_or_null("milliseconds").alias("time_ms"),
        int_or_null("fastestlap").alias("fastest_lap"),
        int_or_null("rank").alias("fastest_lap_rank"),
        null_sentinels("fastestlaptime", (NULL_TOKEN,)).alias("fastest_lap_display"),
        colon_time_millis("fastestlaptime").alias("fastest_lap_ms"),
        F.col("fastestlapspeed").try_cast("double").alias("fastest_lap_speed"),
        F.col("statusid").cast("bigint").alias("status_id"),
    )


def silver_sprint_results(sprint_results: DataFrame) -> DataFrame:
    """As race results, but positions and points are read leniently; the team is kept."""
    d = deduplicate(sprint_results, ["raceid", "driverid"])
    return d.select(
        *_result_core(),
        int_or_null("position").alias("finish_position"),
        null_sentinels("positiontext", (NULL_TOKEN,)).alias("result_code"),
        F.col("positionorder").cast("int").alias("finish_order"),
        F.col("points").try_cast("double").alias("points"),
        F.col("laps").cast("int").alias("laps"),
        keep_matching("time", RACE_TIME_PATTERN).alias("time_display"),
        int_or_null("milliseconds").alias("time_ms"),
        int_or_null("fastestlap").alias("fastest_lap"),
        null_sentinels("fastestlaptime", (NULL_TOKEN,)).alias("fastest_lap_display"),
        colon_time_millis("fastestlaptime").alias("fastest_lap_ms"),
        F.col("statusid").cast("bigint").alias("status_id"),
    )


def silver_qualifying(qualifying: DataFrame) -> DataFrame:
    d = deduplicate(qualifying, ["raceid", "driverid"])
    return d.select(
        F.col("qualifyid").cast("bigint").alias("qualify_id"),
        F.col("raceid").cast("bigint").alias("race_id"),
        F.col("driverid").cast("bigint").alias("driver_id"),
        F.col("constructorid").cast("bigint").alias("constructor_id"),
        F.col("position").cast("int").alias("position"),
        colon_time_seconds("q1").alias("q1_sec"),
        colon_time_seconds("q2").alias("q2_sec"),
        colon_time_seconds("q3").alias("q3_sec"),
    )


def silver_lap_times(lap_times: DataFrame) -> DataFrame:
    """One row per (race, driver, lap), dealt by race.

    A race has few laps and they lie together in the feed, so whole races shuffle small and need one sort, by which copies
    of a lap meet. Reports per race, or per race and driver, go on from there without another shuffle.
    The number of tasks grows with the laps where the session's own number would make each task sort too many.
    """
    laps = deciding(lap_times, "milliseconds")
    tasks = -(-lap_times.count() // LAPS_PER_TASK)
    enough = tasks <= int(lap_times.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    by_race = laps.repartition("raceid") if enough else laps.repartition(tasks, "raceid")
    return clean_lap_times(deduplicate(by_race, LAP_KEYS))


def clean_lap_times(d: DataFrame) -> DataFrame:
    return d.select(
        F.col("raceid").cast("bigint").alias("race_id"),
        F.col("driverid").cast("bigint").alias("driver_id"),
        F.col("lap").cast("int").alias("lap"),
        F.col("position").cast("int").alias("position"),
        keep_matching("time", LAP_TIME_PATTERN).alias("time_display"),
        F.col("milliseconds").cast("int").alias("milliseconds"),
    )


def silver_pit_stops(pit_stops: DataFrame) -> DataFrame:
    return clean_pit_stops(deduplicate(pit_stops, STOP_KEYS))


def clean_pit_stops(d: DataFrame) -> DataFrame:
    return d.select(
        F.col("raceid").cast("bigint").alias("race_id"),
        F.col("driverid").cast("bigint").alias("driver_id"),
        F.col("stop").cast("int").alias("stop"),
        F.col("lap").cast("int").alias("lap"),
        F.col("time").cast("string").alias("time"),
        F.col("milliseconds").cast("int").alias("milliseconds"),
    )


def silver_constructor_results(constructor_results: DataFrame) -> DataFrame:
    """Per-race team points; ``status`` after the integer step, ``status_code`` as given."""
    d = deduplicate(constructor_results, ["constructorresultsid"])
    status = null_sentinels("status")
    return d.select(
        F.col("constructorresultsid").cast("bigint").alias("constructor_results_id"),
        F.col("raceid").cast("bigint").alias("race_id"),
        F.col("constructorid").cast("bigint").alias("constructor_id"),
        F.col("points").try_cast("double").alias("points"),
        short_code(int_or_null(status).cast("string"), 3).alias("status"),
        short_code(status, 3).alias("status_code"),
    )


def _standings(d: DataFrame, id_col: str, id_name: str, who: str, who_name: str, points_type: str) -> DataFrame:
    return d.select(
        F.col(id_col).cast("bigint").alias(id_name),
        F.col("raceid").cast("bigint").alias("race_id"),
        F.col(who).cast("bigint").alias(who_name),
        F.col("points").cast(points_type).alias("points"),
        F.col("position").cast("int").alias("position"),
        F.col("wins").cast("int").alias("wins"),
    )


def silver_driver_standings(driver_standings: DataFrame) -> DataFrame:
    """Per-race driver standings; points as decimal(4,1) (a larger value is an error)."""
    d = deduplicate(driver_standings, ["driverstandingsid"])
    return _standings(d, "driverstandingsid", "driver_standings_id", "driverid", "driver_id", "decimal(4,1)")


def silver_constructor_standings(constructor_standings: DataFrame) -> DataFrame:
    """Per-race team standings; points as decimal(5,1) (a larger value is an error)."""
    d = deduplicate(constructor_standings, ["constructorstandingsid"])
    return _standings(
        d, "constructorstandingsid", "constructor_standings_id", "constructorid", "constructor_id", "decimal(5,1)"
    )


# (year, round) packed into one bigint whose order is the pair's order, so the stint
# bounds are plain numeric min/max (hash-aggregated) rather than struct comparisons.
_ROUND_SPAN = 1 << 32


def _year_round(year: Column, rnd: Column) -> Column:
    return year.cast("bigint") * F.lit(_ROUND_SPAN) + (rnd.cast("bigint") + F.lit(1 << 31))


def _round_of(packed: Column) -> Column:
    return (F.pmod(packed, F.lit(_ROUND_SPAN)) - F.lit(1 << 31)).cast("int")


_STINT_MEASURES = {
    "start_date": ("min", "race_date"),
    "end_date": ("max", "race_date"),
    "start_year": ("min", "year"),
    "end_year": ("max", "year"),
    "first_race": ("min", "race_number"),
    "last_race": ("max", "race_number"),
    "race_count": ("count", None),
}


def number_runs_by_year(results: DataFrame, races: DataFrame) -> DataFrame:
    """Runs of one car number within a driver's calendar year ``race_year``, from cleaned results and races.

    Results are ordered by (race date, year, round, race id). No run looks beyond its year, so each year's runs can
    be computed and stored by themselves; ``stints_of_runs`` joins them across years.
    """
    numbered = (
        results.where(F.col("number").isNotNull() & ~F.col("number").isin(NULL_TOKEN, ""))
        .select("race_id", "driver_id", F.col("number").alias("driver_number"))
        .join(races.select("race_id", "race_date", "year", "round"), "race_id", "inner")
        .withColumns({"__slice": F.year("race_date"), "race_number": _year_round(F.col("year"), F.col("round"))})
    )
    runs = slice_runs(numbered, ["driver_id", "__slice"], ["race_date", "year", "round", "race_id"], "driver_number", _STINT_MEASURES)
    return runs.withColumnRenamed("__slice", "race_year")


def stints_of_runs(runs: DataFrame) -> DataFrame:
    """Each driver's car-number history from the runs of all years."""
    return stitch_runs(runs, ["driver_id"], "race_year", "driver_number", _STINT_MEASURES).select(
        "driver_id",
        "driver_number",
        "start_date",
        "end_date",
        "start_year",
        _round_of(F.col("first_race")).alias("start_round"),
        "end_year",
        _round_of(F.col("last_race")).alias("end_round"),
        F.col("race_count").cast("bigint").alias("race_count"),
    )


def silver_number_stints(results: DataFrame, races: DataFrame) -> DataFrame:
    """Each driver's car-number history: one row per uninterrupted run of one number.

    Inputs are the cleaned results and races. A number that returns starts a new stint. The runs are found
    per (driver, calendar year of the race date) and stitched across years, so a driver present in every race is
    spread over many tasks.
    """
    return stints_of_runs(number_runs_by_year(results, races))
