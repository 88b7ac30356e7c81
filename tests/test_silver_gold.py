"""Semantics of the silver and gold tables on small hand-built inputs."""

from __future__ import annotations

import datetime

import pytest
from pyspark.errors import PySparkException

from pitlane.plans import gold, marts, silver
from tests.builders import frame, race, result


def test_dedup_survivor_is_order_independent(spark):
    a = result(1, 10, points=5.0, _loaded_at="2024-01-01T00:00:00.000000")
    b = result(1, 10, points=7.0, _loaded_at="2024-01-01T00:00:00.000000")
    one = silver.silver_results(frame(spark, "results", [a, b])).collect()
    two = silver.silver_results(frame(spark, "results", [b, a]).repartition(3)).collect()
    assert one == two and one[0]["points"] == 5.0


def test_newest_load_wins(spark):
    old = result(1, 10, points=25.0, _loaded_at="2024-01-01T00:00:00.000000")
    new = result(1, 10, points=0.0, positiontext="D", _loaded_at="2024-02-01T00:00:00.000000")
    row = silver.silver_results(frame(spark, "results", [old, new])).first()
    assert row["points"] == 0.0 and row["result_code"] == "D"


def test_positions_strict_in_results_lenient_in_sprints(spark):
    rows = [result(1, d, position=p) for d, p in [(1, "3"), (2, "\\N"), (3, "")]]
    out = {r["driver_id"]: r["finish_position"] for r in silver.silver_results(frame(spark, "results", rows)).collect()}
    assert out == {1: 3, 2: None, 3: None}
    sprint = silver.silver_sprint_results(frame(spark, "results", rows + [result(1, 4, position="R")]))
    assert {r["driver_id"]: r["finish_position"] for r in sprint.collect()}[4] is None
    with pytest.raises(PySparkException):
        silver.silver_results(frame(spark, "results", [result(1, 4, position="R")])).collect()


def test_constructor_status_codes(spark):
    src = spark.createDataFrame(
        [(1, 1, 1, 1.0, "D"), (2, 1, 2, 1.0, "\\N"), (3, 1, 3, 1.0, "12345")],
        "constructorresultsid bigint, raceid bigint, constructorid bigint, points double, status string",
    )
    out = {r["constructor_results_id"]: (r["status"], r["status_code"])
           for r in silver.silver_constructor_results(src).collect()}
    assert out == {1: (None, "D"), 2: (None, None), 3: ("123", "123")}


def test_driver_standings_points_overflow_is_an_error(spark):
    src = spark.createDataFrame(
        [(1, 1, 1, 1000.0, 1, 0)],
        "driverstandingsid bigint, raceid bigint, driverid bigint, points double, position int, wins int",
    )
    with pytest.raises(Exception):
        silver.silver_driver_standings(src).collect()


def test_number_stints_returning_number_starts_new_stint(spark):
    races = frame(spark, "races", [race(1, 2020, 17), race(2, 2021, 1), race(3, 2021, 2), race(4, 2021, 3)])
    results = frame(spark, "results", [result(1, 5, number="7"), result(2, 5, number="7"),
                                       result(3, 5, number="1"), result(4, 5, number="7"),
                                       result(4, 6, number="\\N")])
    stints = silver.silver_number_stints(silver.silver_results(results), silver.silver_races(races))
    rows = sorted(stints.collect(), key=lambda r: r["start_date"])
    assert [(r["driver_number"], r["race_count"]) for r in rows] == [("7", 2), ("1", 1), ("7", 1)]
    assert (rows[0]["start_round"], rows[0]["end_round"], rows[0]["start_year"], rows[0]["end_year"]) == (17, 1, 2020, 2021)


def test_stints_split_by_year_match_single_window(spark):
    import random

    rnd = random.Random(7)
    race_rows, result_rows = [], []
    rid = 0
    for year in range(2000, 2006):
        for rnd_no in range(1, 9):
            rid += 1
            race_rows.append(race(rid, year, rnd_no))
            for driver in (1, 2, 3):
                result_rows.append(result(rid, driver, number=rnd.choice(["4", "4", "4", "9", "\\N"])))
    results = silver.silver_results(frame(spark, "results", result_rows))
    races = silver.silver_races(frame(spark, "races", race_rows))
    got = sorted(tuple(r) for r in silver.silver_number_stints(results, races).collect())
    # brute force: walk each driver's numbered races in date order
    by_driver: dict = {}
    for r in sorted(result_rows, key=lambda x: (x["driverid"], x["raceid"])):
        if r["number"] in ("\\N", ""):
            continue
        rr = race_rows[r["raceid"] - 1]
        by_driver.setdefault(r["driverid"], []).append((rr["date"], rr["year"], rr["round"], r["number"]))
    expected = []
    for driver, seq in by_driver.items():
        run = []
        for item in seq + [None]:
            if run and (item is None or item[3] != run[-1][3]):
                expected.append((driver, run[0][3], run[0][0], run[-1][0], run[0][1], run[0][2],
                                 run[-1][1], run[-1][2], len(run)))
                run = []
            if item is not None:
                run.append(item)
    assert got == sorted(expected)


def _lineage(spark):
    rows = [
        ("apex", "apex_lineage", "Apex", 1, 1990, 1999, None, None, None),
        ("apex", "apex_lineage", "Apex", 2, 2000, None, "old_lineage", "buyout", "renamed"),
    ]
    return frame(spark, "team_lineage", [dict(zip(
        ["constructor_ref", "team_lineage_id", "root_team_name", "lineage_sequence", "rebrand_year_start",
         "rebrand_year_end", "predecessor_lineage_id", "succession_type", "rebrand_notes"], r)) for r in rows])


def test_constructor_lineage_enrichment(spark):
    teams = frame(spark, "constructors", [
        {"constructorid": 1, "constructorref": " Apex ", "name": "Apex", "nationality": "", "url": ""},
        {"constructorid": 2, "constructorref": "solo", "name": "Solo", "nationality": "\\N", "url": "u"},
        {"constructorid": None, "constructorref": "ghost", "name": "Ghost"},
    ])
    s = silver.silver_constructors(teams, _lineage(spark))
    apex = s.where("constructor_id = 1").collect()
    assert len(apex) == 2 and {r["constructor_ref"] for r in apex} == {"apex"}
    solo = s.where("constructor_id = 2").first()
    assert solo["team_lineage_id"] == "solo_lineage" and solo["lineage_sequence"] == 1
    assert (solo["is_part_of_lineage"], solo["is_rebrand"], solo["is_successor_team"], solo["is_current_name"]) == (
        False, False, False, True)
    assert s.where("constructor_id IS NULL").count() == 0
    assert gold.dim_constructors(s).where("constructor_id = 1").count() == 1
    assert gold.dim_constructors(s).where("constructor_id = 1").first()["rebrand"] is True
    assert gold.dim_constructors_all_eras(s).where("constructor_id = 1").count() == 2


def test_driver_season_measures(spark):
    races = frame(spark, "races", [race(1, 2024, 1), race(2, 2024, 2), race(3, 2024, 3)])
    results = frame(spark, "results", [
        result(1, 9, grid=1, positionorder=1, points=25.0, statusid=1),
        result(2, 9, grid=4, positionorder=3, points=15.0, statusid=11),
        result(3, 9, grid=10, positionorder=17, points=0.0, statusid=5),
    ])
    drivers = frame(spark, "drivers", [{"driverid": 9, "driverref": "nine", "forename": "A", "surname": "B"},
                                       {"driverid": 8, "driverref": "eight", "forename": "C", "surname": None}])
    status = frame(spark, "finish_status", [{"statusid": 1, "status": "Finished"},
                                            {"statusid": 11, "status": "+1 Lap"}, {"statusid": 5, "status": "Engine"}])
    s_res, s_races = silver.silver_results(results), silver.silver_races(races)
    stints = silver.silver_number_stints(s_res, s_races)
    dims = gold.dim_drivers(silver.silver_drivers(drivers), stints, races)
    assert [r["driver_id"] for r in dims.collect()] == [9]
    q = silver.silver_qualifying(frame(spark, "qualifying", []))
    mart = marts.driver_season_stats(dims, gold.fct_results(s_res, s_races, status),
                                     gold.fct_qualifying(q, s_races, s_res), gold.dim_races(s_races))
    r = mart.first()
    assert (r["total_races"], r["total_points"], r["avg_start_position"], r["avg_finish_order"]) == (3, 40.0, 5.0, 7.0)
    assert (r["total_wins"], r["total_podiums"], r["total_points_finishes"], r["total_p1_starts"]) == (1, 2, 2, 1)
    assert r["finish_rate"] == pytest.approx(1 / 3)
    assert r["avg_qualifying_position"] is None and r["total_q3_appearances"] is None


def test_future_calendar_year_makes_everyone_inactive(spark):
    races = frame(spark, "races", [race(1, 2024, 1), race(2, 2030, 1)])
    results = frame(spark, "results", [result(1, 9)])
    drivers = frame(spark, "drivers", [{"driverid": 9, "driverref": "nine"}])
    s_res, s_races = silver.silver_results(results), silver.silver_races(races)
    dims = gold.dim_drivers(silver.silver_drivers(drivers), silver.silver_number_stints(s_res, s_races), races)
    assert dims.first()["active"] is False


def test_team_season_and_race_grain(spark):
    races = frame(spark, "races", [race(1, 2024, 1), race(2, 2024, 2)])
    results = frame(spark, "results", [
        result(1, 1, constructorid=3, positionorder=1), result(1, 2, constructorid=3, positionorder=2),
        result(2, 1, constructorid=3, positionorder=1), result(2, 2, constructorid=3, positionorder=2),
    ])
    teams = frame(spark, "constructors", [{"constructorid": 3, "constructorref": "t", "name": "T"},
                                          {"constructorid": 4, "constructorref": "idle", "name": "Idle"}])
    status = frame(spark, "finish_status", [{"statusid": 1, "status": "Finished"}])
    lineage = frame(spark, "team_lineage", [])
    s_teams = silver.silver_constructors(teams, lineage)
    s_res, s_races = silver.silver_results(results), silver.silver_races(races)
    fct = gold.fct_results(s_res, s_races, status)
    season = {r["constructor_id"]: r for r in marts.constructor_season_stats(
        gold.dim_constructors(s_teams), fct, gold.dim_races(s_races)).collect()}
    assert (season[3]["total_races"], season[3]["total_wins"], season[3]["total_podiums"]) == (2, 2, 4)
    assert season[4]["year"] is None and season[4]["total_races"] is None
    per_race = marts.constructor_race_stats(gold.dim_constructors_all_eras(s_teams), fct, gold.dim_races(s_races))
    assert per_race.where("constructor_id = 3").count() == 2


def test_unknown_status_leaves_both_status_columns_null(spark):
    races = frame(spark, "races", [race(1, 2024, 1)])
    results = frame(spark, "results", [result(1, 1, statusid=404), result(1, 2, statusid=None)])
    status = frame(spark, "finish_status", [{"statusid": 1, "status": "Finished"}])
    fct = gold.fct_results(silver.silver_results(results), silver.silver_races(races), status)
    assert {(r["finish_status_id"], r["finish_status"]) for r in fct.collect()} == {(None, None)}


def test_qualifier_without_result_has_no_team(spark):
    races = frame(spark, "races", [race(1, 2024, 1)])
    q = frame(spark, "qualifying", [{"qualifyid": 1, "raceid": 1, "driverid": 5, "constructorid": 2, "position": 1,
                                     "q1": "1:20.000", "q2": "\\N", "q3": ""}])
    out = gold.fct_qualifying(silver.silver_qualifying(q), silver.silver_races(races),
                              silver.silver_results(frame(spark, "results", []))).first()
    assert out["constructor_id"] is None and out["q1_sec"] == pytest.approx(80.0) and out["q3_sec"] is None


def test_race_timestamp(spark):
    races = frame(spark, "races", [race(1, 2024, 1, datetime.date(2024, 3, 2), time="15:00:00"),
                                   race(2, 2024, 2, time="25:00:00"), race(3, 2024, 3, time="")])
    out = {r["race_id"]: r["race_timestamp"] for r in silver.silver_races(races).collect()}
    assert out == {1: datetime.datetime(2024, 3, 2, 15, 0), 2: None, 3: None}


def test_stint_lengths_sum_to_numbered_results(spark):
    from pyspark.sql import functions as F

    from pitlane.plans.layers import Layers
    from tests.support import data_dir

    w = Layers(spark, data_dir("odd"))
    numbered = w.silver_results.where(F.col("number").isNotNull() & ~F.col("number").isin("\\N", "")).join(
        w.silver_races.select("race_id"), "race_id")
    expected = {r["driver_id"]: r["count"] for r in numbered.groupBy("driver_id").count().collect()}
    got = {r["driver_id"]: r["n"] for r in w.silver_number_stints.groupBy("driver_id").agg(
        F.sum("race_count").alias("n")).collect()}
    assert got == expected


def test_mart_points_equal_fact_points(spark):
    from pyspark.sql import functions as F

    from pitlane.plans.layers import Layers
    from tests.support import data_dir

    w = Layers(spark, data_dir("odd"))
    in_dim = w.fct_results.join(w.dim_drivers.select("driver_id"), "driver_id", "left_semi")
    fact = in_dim.agg(F.sum("points")).first()[0]
    mart = w.driver_season_stats.agg(F.sum("total_points")).first()[0]
    assert mart == pytest.approx(fact)
