"""Pace reports and driver versions on small inputs worked out by hand (rows made up for the tests)."""

from __future__ import annotations

from pitlane.plans import silver
from pitlane.plans.driver_details import driver_detail_history
from pitlane.plans.race_pace import lap_consistency, pit_stop_delta_by_team, race_stint_pace
from tests.builders import frame, race, result


def laps_of(spark, *times):
    rows = [{"raceid": 1, "driverid": 1, "lap": i + 1, "position": 1, "milliseconds": t} for i, t in enumerate(times)]
    return silver.silver_lap_times(frame(spark, "lap_times", rows + rows[:2]))


def test_a_lap_on_the_limit_is_kept_and_slower_ones_are_not(spark):
    got = lap_consistency(laps_of(spark, 100_000, 107_000, 107_001, None)).first()
    assert tuple(got)[2:5] == (3, 2, 103_500.0)
    assert abs(got["stddev_ms"] - 7000 / 2**0.5) < 1e-6
    slower = lap_consistency(laps_of(spark, 100_000, 107_000, 900_000, None)).first()
    assert slower == got
    assert lap_consistency(laps_of(spark, 100_000)).first()["stddev_ms"] is None


def test_stints_end_with_the_lap_of_the_stop(spark):
    stops = [{"raceid": 1, "driverid": 1, "stop": i, "lap": lap, "milliseconds": 20_000} for i, lap in enumerate([3, 3, None, 9])]
    got = race_stint_pace(laps_of(spark, 100, 110, 500, 200, 190, 180), silver.silver_pit_stops(frame(spark, "pit_stops", stops)))
    assert sorted(tuple(r)[2:] for r in got.collect()) == [(1, 1, 3, 3, 100.0, 105.0, 10.0), (2, 4, 6, 3, 180.0, 190.0, -10.0)]


def test_stop_times_are_compared_with_the_median_of_the_race(spark):
    stops = [{"raceid": r, "driverid": d, "stop": 1, "lap": 1, "milliseconds": t} for r, d, t in [(1, 1, 20), (1, 2, 30), (1, 3, 50), (1, 4, 60), (2, 1, 70), (1, 5, None)]]
    results = [result(1, 1, constructorid=7), result(1, 2, constructorid=7), result(1, 3, constructorid=8)]
    got = pit_stop_delta_by_team(
        silver.silver_pit_stops(frame(spark, "pit_stops", stops)), silver.silver_results(frame(spark, "results", results)), silver.silver_races(frame(spark, "races", [race(1, 2020, 1)]))
    )
    assert set(map(tuple, got.collect())) == {(7, 2020, 2, -15.0, -20.0), (8, 2020, 1, 10.0, 10.0), (None, 2020, 1, 20.0, 20.0), (None, None, 1, 0.0, 0.0)}


def test_details_that_return_start_a_new_version(spark):
    days = [("2024-01-01T00:00:00", "7"), ("2024-01-02T00:00:00", "7"), ("2024-01-02T09:00:00", None), ("2024-01-03T00:00:00", None), ("2024-01-04T00:00:00", "7")]
    rows = [{"driverid": 1, "driverref": "a", "number": n, "_loaded_at": at} for at, n in days]
    rows.append({"driverid": 1, "driverref": "b", "number": "9", "_loaded_at": days[0][0]})
    got = driver_detail_history(frame(spark, "drivers", rows + rows)).orderBy("version").collect()
    assert [(r["version"], r["valid_from"], r["valid_to"], r["is_current"], r["number"]) for r in got] == [
        (1, days[0][0], days[2][0], False, "7"), (2, days[2][0], days[4][0], False, None), (3, days[4][0], None, True, "7"),
    ]
