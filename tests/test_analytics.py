"""Reports over small inputs with answers worked out by hand."""

from __future__ import annotations

import re
import tempfile

from pitlane.operators.upsert import bucket_of, read_store, upsert
from pitlane.plans import analytics, silver
from pitlane.sources.pages import latest_valid_pages, read_pages
from tests.builders import frame, race, result


def test_standings_count_up_over_the_season(spark):
    races = silver.silver_races(frame(spark, "races", [race(11, 2020, 1), race(12, 2020, 2), race(13, 2020, 3), race(21, 2021, 1)]))
    results = silver.silver_results(frame(spark, "results", [
        result(11, 1, constructorid=7, points=10.0, positionorder=1), result(11, 2, constructorid=8, points=6.0, positionorder=2),
        result(12, 2, constructorid=8, points=10.0, positionorder=1), result(12, 3, constructorid=7, points=4.0, positionorder=2),
    ]))
    columns = ("race_id", "points", "wins", "position")
    drivers = analytics.driver_standings_from_results(results, races).select("driver_id", *columns)
    assert sorted(map(tuple, drivers.collect())) == [
        (1, 11, 10.0, 1, 1), (1, 12, 10.0, 1, 2), (2, 11, 6.0, 0, 2), (2, 12, 16.0, 1, 1), (3, 12, 4.0, 0, 3),
    ]
    # Race 13 is only scheduled: the teams' table stands after it as before.
    teams = analytics.constructor_standings_from_results(results, races).select("constructor_id", *columns)
    assert sorted(map(tuple, teams.collect())) == [
        (7, 11, 10.0, 1, 1), (7, 12, 14.0, 1, 2), (7, 13, 14.0, 1, 2), (8, 11, 6.0, 0, 2), (8, 12, 16.0, 1, 1), (8, 13, 16.0, 1, 1),
    ]


def test_roots_of_a_long_chain_a_cycle_and_a_missing_predecessor(spark):
    links = [(f"L{i:04}", f"L{i - 1:04}" if i else None) for i in range(1000)]
    links += [("A", "B"), ("B", "C"), ("C", "A"), ("into", "A"), ("lost", "nowhere"), ("later", "lost")]
    rows = spark.createDataFrame(links, "team_lineage_id string, predecessor_lineage_id string")
    got = {r["team_lineage_id"]: tuple(r)[1:] for r in analytics.lineage_chain_roots(rows).collect()}
    assert got.pop("lost") == ("nowhere", 1, True)
    assert got.pop("later") == ("nowhere", 2, True)
    assert {got.pop(x) for x in ("A", "B", "C", "into")} == {(None, None, False)}
    assert got == {f"L{i:04}": ("L0000", i, False) for i in range(1000)}


def test_text_after_the_json_makes_a_page_invalid(spark):
    body = '{"MRData": {"total": "0", "RaceTable": {"Races": []}}}'
    pages = frame(spark, "api_pages", [
        {"page_id": i, "endpoint": f"{2000 + i}/races", "page_offset": 0, "body": b}
        for i, b in enumerate([body, body + " trailing", body + "," + body, f" {body}\n"])
    ])
    assert {r["page_id"]: r["valid"] for r in read_pages(pages).collect()} == {0: True, 1: False, 2: False, 3: True}
    assert latest_valid_pages(pages).count() == 2


def test_upsert_reads_only_the_buckets_it_touches(spark):
    store, read = tempfile.mkdtemp(prefix="run-") + "/store", []

    def newest(rows):
        read.append(rows)
        return rows.groupBy("id", "_bucket").agg({"v": "max"}).withColumnRenamed("max(v)", "v")

    upsert(spark, store, spark.range(100).selectExpr("id", "1 v"), ["id"], newest, buckets=64)
    upsert(spark, store, spark.range(1).selectExpr("id", "2 v"), ["id"], newest)
    plan = spark._jvm.PythonSQLUtils.explainString(read[1]._jdf.queryExecution(), "formatted")
    assert re.search(r"PartitionFilters: \[.*_bucket", plan)
    bucket = spark.range(1).select(bucket_of(["id"], 64)).first()[0]
    assert read[1].where(f"_bucket <> {bucket}").count() == 0
    assert sorted(map(tuple, read_store(spark, store).select("id", "v").collect())) == [(0, 2), *((i, 1) for i in range(1, 100))]


def test_standings_of_a_long_season_are_ranked_in_stretches(spark, monkeypatch):
    """Ten rounds in five stretches: totals stand until the entrant's next result, in whichever stretch that is."""
    races = spark.createDataFrame([(i, 2020, i) for i in range(1, 11)], "race_id long, year int, round int")
    rows = [(r, d, d, float(d), 1 if d == 3 else 2) for r in range(1, 11) for d in (1, 2, 3) if d == 3 or r % 4 == d]
    results = spark.createDataFrame(rows, "race_id long, driver_id long, constructor_id long, points double, finish_order int")
    monkeypatch.setattr(analytics, "ROUNDS_PER_STRETCH", 2)
    table = analytics.driver_standings_from_results(results, races)
    expected = []
    for race in range(1, 11):
        totals = {d: (sum(x[3] for x in rows if x[1] == d and x[0] <= race), sum(x[4] == 1 for x in rows if x[1] == d and x[0] <= race)) for d in {x[1] for x in rows if x[0] <= race}}
        ranked = sorted(totals, key=lambda d: (-totals[d][0], -totals[d][1], d))
        expected += [(race, 2020, race, d, *totals[d], i) for i, d in enumerate(ranked, 1)]
    assert sorted(map(tuple, table.collect())) == sorted(expected)
    plan = table._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(race_id" not in plan.split("Window [row_number()")[1].split("Join")[0], "the long table is shuffled"


def test_teams_keep_their_totals_over_stretches_without_results(spark, monkeypatch):
    races = spark.createDataFrame([(i, 2020, i) for i in range(1, 8)], "race_id long, year int, round int")
    results = spark.createDataFrame([(2, 1, 7, 5.0, 1), (2, 2, 8, 3.0, 2), (6, 2, 8, 4.0, 1)], "race_id long, driver_id long, constructor_id long, points double, finish_order int")
    monkeypatch.setattr(analytics, "ROUNDS_PER_STRETCH", 2)
    got = analytics.constructor_standings_from_results(results, races).select("race_id", "constructor_id", "points", "position")
    before = [(r, *row) for r in range(2, 6) for row in ((7, 5.0, 1), (8, 3.0, 2))]
    assert sorted(map(tuple, got.collect())) == before + [(r, *row) for r in (6, 7) for row in ((7, 5.0, 2), (8, 7.0, 1))]


def test_standings_of_many_stretches_share_few_tasks(spark, monkeypatch):
    races = spark.createDataFrame([(i, 2020, i) for i in range(1, 41)], "race_id long, year int, round int")
    results = spark.createDataFrame([(i, 1, 7, 1.0, 1) for i in range(1, 41)], "race_id long, driver_id long, constructor_id long, points double, finish_order int")
    monkeypatch.setattr(analytics, "ROUNDS_PER_STRETCH", 2)
    monkeypatch.setattr(analytics, "RANKING_TASKS", 3)
    table = analytics.constructor_standings_from_results(results, races)
    assert table.rdd.getNumPartitions() <= 3
    assert sorted(map(tuple, table.select("race_id", "points", "position").collect())) == [(i, float(i), 1) for i in range(1, 41)]
