"""Small raw-table rows built by the tests (all values are made up for the tests)."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

LOAD = "_loaded_at string, season string, race_round int, source_system string"

SCHEMAS = {
    "results": "resultid bigint, raceid bigint, driverid bigint, constructorid bigint, number string, grid int, "
    "position string, positiontext string, positionorder int, points double, laps int, time string, "
    "milliseconds string, fastestlap string, rank string, fastestlaptime string, fastestlapspeed string, "
    f"statusid bigint, {LOAD}",
    "races": "raceid bigint, year int, round int, circuitid bigint, name string, date date, time string, url string, "
    "fp1_date string, fp1_time string, fp2_date string, fp2_time string, fp3_date string, fp3_time string, "
    f"quali_date string, quali_time string, sprint_date string, sprint_time string, {LOAD}",
    "drivers": "driverid bigint, driverref string, number string, code string, forename string, surname string, "
    f"dob date, nationality string, url string, {LOAD}",
    "constructors": f"constructorid bigint, constructorref string, name string, nationality string, url string, {LOAD}",
    "qualifying": "qualifyid bigint, raceid bigint, driverid bigint, constructorid bigint, number int, position int, "
    f"q1 string, q2 string, q3 string, {LOAD}",
    "lap_times": f"raceid bigint, driverid bigint, lap int, position int, time string, milliseconds int, {LOAD}",
    "pit_stops": "raceid bigint, driverid bigint, stop int, lap int, time string, duration string, "
    f"milliseconds int, {LOAD}",
    "finish_status": "statusid bigint, status string",
    "team_lineage": "constructor_ref string, team_lineage_id string, root_team_name string, lineage_sequence int, "
    "rebrand_year_start int, rebrand_year_end int, predecessor_lineage_id string, succession_type string, "
    "rebrand_notes string",
    "api_pages": "page_id bigint, endpoint string, page_offset int, fetched_at timestamp_ntz, body string",
}


def _fields(name: str) -> list[str]:
    return [f.strip().split(" ")[0] for f in SCHEMAS[name].split(",")]


def frame(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """A raw table from dicts; missing columns are NULL, load columns get defaults."""
    cols = _fields(name)
    defaults = {"_loaded_at": "2024-01-01T00:00:00.000000", "season": "2024", "race_round": 0,
                "source_system": "racefeed"}
    data = [tuple(r.get(c, defaults.get(c)) for c in cols) for r in rows]
    return spark.createDataFrame(data, SCHEMAS[name])


def result(race: int, driver: int, **kw) -> dict:
    base = {"resultid": race * 1000 + driver, "raceid": race, "driverid": driver, "constructorid": 1,
            "number": "7", "grid": 1, "position": "1", "positiontext": "1", "positionorder": 1, "points": 0.0,
            "laps": 50, "time": "\\N", "milliseconds": "\\N", "fastestlap": "\\N", "rank": "\\N",
            "fastestlaptime": "\\N", "fastestlapspeed": "\\N", "statusid": 1}
    base.update(kw)
    return base


def race(race_id: int, year: int, rnd: int, day: datetime.date | None = None, **kw) -> dict:
    base = {"raceid": race_id, "year": year, "round": rnd, "circuitid": 1, "name": f"Race {race_id}",
            "date": day or datetime.date(year, 1, 1) + datetime.timedelta(days=7 * rnd), "time": "\\N"}
    base.update(kw)
    return base
