"""Approximate reports stay within their stated error of the exact answers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pitlane.plans import analytics
from pitlane.plans.layers import Layers
from tests.support import data_dir


@pytest.fixture(scope="module")
def layers(spark):
    return Layers(spark, data_dir("sf0.01"))


def test_distinct_drivers_within_five_percent(layers):
    approx = analytics.approx_distinct_drivers_per_year(layers.silver_results, layers.silver_races)
    exact = layers.silver_results.join(layers.silver_races.select("race_id", "year"), "race_id", "left").groupBy(
        "year").agg(F.count_distinct("driver_id").alias("n"))
    rows = approx.join(exact, approx["year"].eqNullSafe(exact["year"])).collect()
    assert len(rows) == exact.count()
    for r in rows:
        assert abs(r["approx_drivers"] - r["n"]) <= 0.05 * r["n"]


def test_lap_percentiles_within_rank_tolerance(layers):
    approx = {r["circuit_id"]: r for r in analytics.approx_lap_time_percentiles(
        layers.silver_lap_times, layers.silver_races).collect()}
    timed = analytics.with_lap_ms(layers.silver_lap_times).where("lap_ms IS NOT NULL").join(
        layers.silver_races.where("circuit_id IS NOT NULL").select("race_id", "circuit_id"), "race_id")
    by_circuit: dict = {}
    for r in timed.select("circuit_id", "lap_ms").collect():
        by_circuit.setdefault(r["circuit_id"], []).append(r["lap_ms"])
    assert set(by_circuit) == set(approx)
    for cid, values in by_circuit.items():
        values.sort()
        n = len(values)
        assert approx[cid]["laps"] == n
        for q, col in ((0.5, "p50_ms"), (0.9, "p90_ms"), (0.99, "p99_ms")):
            v = approx[cid][col]
            lo = sum(x < v for x in values)
            hi = sum(x <= v for x in values)
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_heavy_hitters(layers):
    laps = layers.silver_lap_times
    n = laps.count()
    exact = {r["driver_id"]: r["count"] for r in laps.groupBy("driver_id").count().collect()}
    got = {r["driver_id"]: r for r in analytics.approx_heavy_hitter_drivers(laps).collect()}
    for d, c in exact.items():
        if c >= 0.01 * n:
            assert d in got
        if c < 0.005 * n:
            assert d not in got
    for d, r in got.items():
        assert abs(r["approx_laps"] - exact[d]) <= 0.001 * n
        assert r["share"] == pytest.approx(r["approx_laps"] / n)
