"""Race events on small inputs worked out by hand (rows made up for the tests)."""

from __future__ import annotations

from pitlane.plans import silver
from pitlane.plans.race_events import caution_periods, on_track_passes
from tests.builders import frame


def stops_of(spark, *stops):
    return silver.silver_pit_stops(frame(spark, "pit_stops", [{"raceid": r, "driverid": d, "stop": i, "lap": lap} for i, (r, d, lap) in enumerate(stops)]))


def test_only_cars_that_stayed_on_the_track_pass_each_other(spark):
    places = {1: [1, 2, 2, 1], 2: [2, 1, 1, 3], 3: [3, 3, None, 2], 4: [4, 4, 4]}
    rows = [{"raceid": r, "driverid": d, "lap": i + 1, "position": p} for r in (1, 2) for d, ps in places.items() for i, p in enumerate(ps)]
    laps = silver.silver_lap_times(frame(spark, "lap_times", rows + rows[:5]))
    got = on_track_passes(laps, stops_of(spark, (1, 2, 4), (1, 1, None)))
    assert set(map(tuple, got.collect())) == {(1, 2, 2, 1, 1, True), (2, 2, 2, 1, 1, False), (2, 4, 1, 2, 1, False)}


def test_laps_dealt_by_race_are_not_moved_again_to_find_passes(spark):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        laps = silver.silver_lap_times(frame(spark, "lap_times", [{"raceid": 1, "driverid": d, "lap": lap, "position": d} for d in (1, 2) for lap in (1, 2)]))
        plan = on_track_passes(laps, stops_of(spark, (1, 2, 4)))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    # Laps by race; stops by key, then by race.
    assert plan.count("Exchange hashpartitioning(") == 3


def test_slow_laps_of_the_whole_field_form_periods(spark):
    times = [100, 100, 107, 108, 200, 100, 150, 100, 100]
    rows = [{"raceid": 1, "driverid": d, "lap": i + 1, "position": d, "milliseconds": t} for d in (1, 2) for i, t in enumerate(times)]
    rows += [{"raceid": 1, "driverid": 3, "lap": 1, "position": 3, "milliseconds": 900}, {"raceid": 1, "driverid": 3, "lap": 2, "position": 3}]
    laps = silver.silver_lap_times(frame(spark, "lap_times", rows))
    got = caution_periods(laps, stops_of(spark, (1, 1, 4), (1, 2, 5), (1, 2, 6), (1, 2, None), (2, 1, 4)))
    assert sorted(map(tuple, got.collect())) == [(1, 1, 4, 5, 1.54, 2), (1, 2, 7, 7, 1.5, 0)]
    assert caution_periods(laps.limit(0), stops_of(spark, (1, 1, 4))).count() == 0


def test_field_times_are_not_collected_per_lap(spark):
    """Medians come from sorted rows; a percentile aggregate would keep every lap's times in a map of its own."""
    laps = spark.createDataFrame([(1, d, lap, d, None, 1000 * (2 if lap == 3 else 1) + d) for d in range(1, 5) for lap in range(1, 6)],
                                 "race_id long, driver_id long, lap int, position int, time_display string, milliseconds int")
    stops = spark.createDataFrame([], "race_id long, driver_id long, stop int, lap int, time string, milliseconds int")
    found = caution_periods(laps, stops)
    assert [(r.first_lap, r.last_lap, round(r.slowdown, 6)) for r in found.collect()] == [(3, 3, round(2002.5 / 1002.5, 6))]
    assert "ObjectHashAggregate" not in found._jdf.queryExecution().executedPlan().toString()
