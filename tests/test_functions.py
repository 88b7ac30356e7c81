"""Cleaning expressions on the feed's dirty text: durations, timestamps, sentinels, ids."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from pitlane.functions import (
    clean_text,
    colon_time_millis,
    colon_time_seconds,
    combine_timestamp,
    int_or_null,
    keep_matching,
    lap_millis,
    null_sentinels,
    strip_zone_suffix,
)


def values(spark, expr, items, type_name="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(items)], f"i int, v {type_name}")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_qualifying_seconds(spark):
    out = values(spark, colon_time_seconds, ["1:26.572", "\\N", "", "59.123", "1:xx", None])
    assert out[0] == pytest.approx(86.572)
    assert out[1:] == [None] * 5


def test_colon_millis(spark):
    assert values(spark, colon_time_millis, ["1:27.452", "87.452", None]) == [pytest.approx(87452.0), None, None]


def test_lap_millis_prefers_feed_value(spark):
    df = spark.createDataFrame([(81000, "1:22.000"), (None, "1:22.500"), (None, "\\N")], "ms int, t string")
    out = [r[0] for r in df.select(lap_millis("ms", "t")).collect()]
    assert out == [81000.0, 82500.0, None]


def test_combine_timestamp(spark):
    df = spark.createDataFrame(
        [(datetime.date(2024, 3, 2), t) for t in ["15:00:00", "\\N", "25:00:00", "", "9:05:00", "15:00:00Z", "10:00:60"]],
        "d date, t string",
    )
    out = [r[0] for r in df.select(combine_timestamp("d", "t")).collect()]
    assert out[0] == datetime.datetime(2024, 3, 2, 15, 0, 0)
    assert out[4] == datetime.datetime(2024, 3, 2, 9, 5, 0)
    assert out[1] is None and out[2] is None and out[3] is None and out[5] is None and out[6] is None


def test_clean_text(spark):
    out = values(spark, lambda c: clean_text(c, "unknown", lower=True), [" Apex ", "", None, "  "])
    assert out == ["apex", "unknown", "unknown", "unknown"]


def test_keep_race_time(spark):
    out = values(spark, lambda c: keep_matching(c, "^[+]?[0-9]"), ["+5.478", "1:34:50.616", "\\N", "+x"])
    assert out == ["+5.478", "1:34:50.616", None, None]


def test_sentinels_and_lenient_ints(spark):
    assert values(spark, null_sentinels, ["\\N", "", "3", None]) == [None, None, "3", None]
    assert values(spark, int_or_null, ["12", "1.5", "\\N", "99999999999", "-3"]) == [12, None, None, None, -3]


def test_zone_suffix(spark):
    assert values(spark, strip_zone_suffix, ["15:00:00Z", None]) == ["15:00:00", ""]
