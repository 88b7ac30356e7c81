"""Flattening feed records into the raw tables' rows.

Every leaf stays the page's text. Nested members are read from the record's
JSON map; items of per-race lists (results, laps, stops) are exploded with the
enclosing race's season and round, so a season's rounds never collide.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitlane.functions import strip_zone_suffix
from pitlane.sources.pages import json_list, json_map, member, page_records

SEASON_PAGE = "^[^/]+/{kind}$"
RACE_PAGE = "^[^/]+/[^/]+/{kind}$"


def _records(pages: DataFrame, pattern: str) -> DataFrame:
    recs = page_records(pages.where(F.col("endpoint").rlike(pattern)))
    return recs.withColumn("rec", json_map(F.col("record")))


def _txt(m: Column, key: str, default: str | None = None) -> Column:
    v = member(m, key)
    return F.coalesce(v, F.lit(default)) if default is not None else v


def _path(m: Column, key: str, path: str, default: str | None = None) -> Column:
    v = F.get_json_object(member(m, key), path)
    return F.coalesce(v, F.lit(default)) if default is not None else v


# Identity of the page a record came from, kept on request.
PAGE_COLUMNS = ["page_id", "endpoint", "page_offset", "fetched_at"]


def _keep(cols: list, keep_endpoint: bool) -> list:
    return cols + (PAGE_COLUMNS if keep_endpoint else [])


def _endpoint_season() -> Column:
    return F.element_at(F.split(F.col("endpoint"), "/"), 1)


def flatten_circuits(pages: DataFrame, keep_endpoint: bool = False) -> DataFrame:
    r = _records(pages, "^circuits$")
    m = F.col("rec")

    def coord(path: str, type_name: str) -> Column:
        v = _path(m, "Location", path)
        return F.coalesce(F.when(v != F.lit(""), v), F.lit("0")).try_cast(type_name)

    return r.select(*_keep([
        _txt(m, "circuitId").alias("circuitid"),
        _txt(m, "circuitId").alias("circuitref"),
        _txt(m, "circuitName").alias("name"),
        _path(m, "Location", "$.locality", "").alias("location"),
        _path(m, "Location", "$.country", "").alias("country"),
        coord("$.lat", "double").alias("lat"),
        coord("$.long", "double").alias("lng"),
        coord("$.alt", "int").alias("alt"),
        _txt(m, "url", "").alias("url"),
    ], keep_endpoint))


def flatten_constructors(pages: DataFrame, keep_endpoint: bool = False) -> DataFrame:
    r = _records(pages, SEASON_PAGE.format(kind="constructors"))
    m = F.col("rec")
    return r.select(*_keep([
        _endpoint_season().alias("season"),
        _txt(m, "constructorId").alias("constructorid"),
        _txt(m, "constructorId").alias("constructorref"),
        _txt(m, "name").alias("name"),
        _txt(m, "nationality", "").alias("nationality"),
        _txt(m, "url", "").alias("url"),
    ], keep_endpoint))


def flatten_drivers(pages: DataFrame, keep_endpoint: bool = False) -> DataFrame:
    r = _records(pages, SEASON_PAGE.format(kind="drivers"))
    m = F.col("rec")
    return r.select(*_keep([
        _endpoint_season().alias("season"),
        _txt(m, "driverId", "").alias("driverid"),
        _txt(m, "driverId", "").alias("driverref"),
        _txt(m, "number", "").alias("number"),
        _txt(m, "code", "").alias("code"),
        _txt(m, "givenName", "").alias("forename"),
        _txt(m, "familyName", "").alias("surname"),
        _txt(m, "dateOfBirth", "").alias("dob"),
        _txt(m, "nationality", "").alias("nationality"),
        _txt(m, "url", "").alias("url"),
    ], keep_endpoint))


# Optional sessions of a race weekend and their column prefixes.
SESSIONS = (
    ("FirstPractice", "fp1"),
    ("SecondPractice", "fp2"),
    ("ThirdPractice", "fp3"),
    ("Qualifying", "quali"),
    ("Sprint", "sprint"),
)


def flatten_races(pages: DataFrame, keep_endpoint: bool = False) -> DataFrame:
    r = _records(pages, SEASON_PAGE.format(kind="races"))
    m = F.col("rec")
    cols = [
        _txt(m, "round", "").alias("raceid"),
        _txt(m, "season", "").alias("year"),
        _txt(m, "round", "").alias("round"),
        _path(m, "Circuit", "$.circuitId", "").alias("circuitid"),
        _txt(m, "raceName", "").alias("name"),
        _txt(m, "date", "").alias("date"),
        strip_zone_suffix(_txt(m, "time")).alias("time"),
        _txt(m, "url", "").alias("url"),
    ]
    for session, prefix in SESSIONS:
        cols.append(strip_zone_suffix(_path(m, session, "$.date")).alias(f"{prefix}_date"))
        cols.append(strip_zone_suffix(_path(m, session, "$.time")).alias(f"{prefix}_time"))
    return r.select(*_keep(cols, keep_endpoint))


def seasons_of(pages: DataFrame) -> DataFrame:
    """Season records (``{season}/seasons`` pages): year and reference url, as text."""
    r = _records(pages, SEASON_PAGE.format(kind="seasons"))
    m = F.col("rec")
    return r.select(_txt(m, "season").alias("year"), _txt(m, "url").alias("url"), "fetched_at")


def _race_items(pages: DataFrame, kind: str, items: Column) -> DataFrame:
    """One row per item of a per-race list, with the enclosing race's season and round."""
    r = _records(pages, RACE_PAGE.format(kind=kind))
    m = F.col("rec")
    return r.select(
        *PAGE_COLUMNS,
        _txt(m, "season").alias("season"),
        _txt(m, "round").alias("round"),
        F.explode(json_list(items)).alias("item"),
    ).withColumn("it", json_map(F.col("item")))


def _result_rows(rows: DataFrame, keep_endpoint: bool) -> DataFrame:
    it = F.col("it")
    time_text = F.coalesce(member(it, "time"), _path(it, "Time", "$.time"), F.lit(""))
    return rows.select(*_keep([
        "season",
        "round",
        _txt(it, "resultId").alias("resultid"),
        _path(it, "Driver", "$.driverId").alias("driverid"),
        _path(it, "Constructor", "$.constructorId").alias("constructorid"),
        _txt(it, "number", "").alias("number"),
        _txt(it, "grid").alias("grid"),
        _txt(it, "position", "").alias("position"),
        _txt(it, "positionText", "").alias("positiontext"),
        _txt(it, "position").alias("positionorder"),
        _txt(it, "points").alias("points"),
        _txt(it, "laps").alias("laps"),
        time_text.alias("time"),
        _path(it, "Time", "$.millis", "").alias("milliseconds"),
        _path(it, "FastestLap", "$.lap", "").alias("fastestlap"),
        _path(it, "FastestLap", "$.rank", "").alias("rank"),
        _path(it, "FastestLap", "$.Time.time", "").alias("fastestlaptime"),
        _path(it, "FastestLap", "$.AverageSpeed.speed", "").alias("fastestlapspeed"),
        _txt(it, "statusId").alias("statusid"),
    ], keep_endpoint))


def flatten_results(pages: DataFrame, keep_endpoint: bool = False) -> DataFrame:
    return _result_rows(_race_items(pages, "results", member(F.col("rec"), "Results")), keep_endpoint)


def flatten_sprint_results(pages: DataFrame, keep_endpoint: bool = False) -> DataFrame:
    """Items are ``SprintResults``, or ``Results`` only when ``SprintResults`` is absent."""
    m = F.col("rec")
    sprint = member(m, "SprintResults")
    has_sprint = F.array_contains(F.map_keys(m), F.lit("SprintResults"))
    items = F.when(has_sprint, sprint).otherwise(member(m, "Results"))
    return _result_rows(_race_items(pages, "sprint", items), keep_endpoint)


def flatten_qualifying(pages: DataFrame, keep_endpoint: bool = False) -> DataFrame:
    rows = _race_items(pages, "qualifying", member(F.col("rec"), "QualifyingResults"))
    it = F.col("it")
    return rows.select(*_keep([
        "season",
        "round",
        _txt(it, "qualifyingId").alias("qualifyid"),
        _path(it, "Driver", "$.driverId").alias("driverid"),
        _path(it, "Constructor", "$.constructorId").alias("constructorid"),
        _txt(it, "number").alias("number"),
        _txt(it, "position").alias("position"),
        _txt(it, "Q1", "").alias("q1"),
        _txt(it, "Q2", "").alias("q2"),
        _txt(it, "Q3", "").alias("q3"),
    ], keep_endpoint))


def flatten_pit_stops(pages: DataFrame, keep_endpoint: bool = False) -> DataFrame:
    rows = _race_items(pages, "pitstops", member(F.col("rec"), "PitStops"))
    it = F.col("it")
    return rows.select(*_keep([
        "season",
        "round",
        _txt(it, "driverId").alias("driverid"),
        _txt(it, "stop").alias("stop"),
        _txt(it, "lap").alias("lap"),
        _txt(it, "time", "").alias("time"),
        _txt(it, "duration", "").alias("duration"),
        _txt(it, "milliseconds").alias("milliseconds"),
    ], keep_endpoint))


def flatten_lap_times(pages: DataFrame, keep_endpoint: bool = False) -> DataFrame:
    """One row per timing; the lap number falls back to the enclosing lap's ``number``."""
    laps = _race_items(pages, "laps", member(F.col("rec"), "Laps"))
    timings = laps.select(
        *PAGE_COLUMNS,
        "season",
        "round",
        member(F.col("it"), "number").alias("lap_number"),
        F.explode(json_list(member(F.col("it"), "Timings"))).alias("timing"),
    ).withColumn("t", json_map(F.col("timing")))
    t = F.col("t")
    return timings.select(*_keep([
        "season",
        "round",
        _txt(t, "driverId").alias("driverid"),
        F.coalesce(member(t, "lap"), F.col("lap_number")).alias("lap"),
        _txt(t, "position").alias("position"),
        _txt(t, "time", "").alias("time"),
        F.lit(None).cast("int").alias("milliseconds"),
    ], keep_endpoint))


FLATTENERS = {
    "circuits": flatten_circuits,
    "constructors": flatten_constructors,
    "drivers": flatten_drivers,
    "races": flatten_races,
    "results": flatten_results,
    "sprint_results": flatten_sprint_results,
    "qualifying": flatten_qualifying,
    "pit_stops": flatten_pit_stops,
    "lap_times": flatten_lap_times,
}

# Kind of endpoint whose pages hold each dataset.
PAGE_KINDS = {name: name for name in FLATTENERS} | {"sprint_results": "sprint", "pit_stops": "pitstops", "lap_times": "laps"}
