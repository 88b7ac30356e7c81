"""Operators: bounded broadcast, keyed upserts, and de-duplication properties."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from pitlane.operators import bounded_broadcast, deduplicate
from pitlane.operators.upsert import read_store, upsert


def _plan(df) -> str:
    return df._jdf.queryExecution().analyzed().toString()


def test_broadcast_only_below_bound(spark):
    small = spark.range(10)
    assert "broadcast" in _plan(bounded_broadcast(small, 100)).lower()
    assert "broadcast" not in _plan(bounded_broadcast(small, 5)).lower()


def _rows(spark, items):
    return spark.createDataFrame(items, "k int, v int, _loaded_at string")


def _newest(df):
    return deduplicate(df, ["k"])


def test_upsert_is_order_and_replay_independent(spark):
    batches = [
        [(1, 10, "a"), (2, 20, "a")],
        [(1, 11, "b"), (3, 30, "b"), (3, 31, "b")],
        [(2, 21, "c"), (1, 9, "a")],
    ]
    expected = sorted(tuple(r) for r in _newest(_rows(spark, sum(batches, []))).collect())
    for order in ([0, 1, 2], [2, 1, 0], [1, 0, 2, 1]):
        store = tempfile.mkdtemp(prefix="run-") + "/store"
        for i in order:
            upsert(spark, store, _rows(spark, batches[i]), ["k"], _newest, buckets=4)
        assert sorted(tuple(r) for r in read_store(spark, store).select("k", "v", "_loaded_at").collect()) == expected


def test_dedup_idempotent_and_partition_independent(spark):
    df = spark.range(2000).select((F.col("id") % 97).alias("k"), (F.col("id") % 13).alias("v"),
                                  F.lit("x").alias("_loaded_at"))
    once = sorted(tuple(r) for r in deduplicate(df, ["k"]).collect())
    twice = sorted(tuple(r) for r in deduplicate(deduplicate(df.repartition(7), ["k"]), ["k"]).collect())
    assert once == twice and len(once) == 97


def test_expand_join_salted_equals_broadcast(spark):
    from pitlane.operators.joins import expand_join

    many = spark.range(300).select((F.col("id") % 3).alias("year"), F.col("id").alias("d"))
    few = spark.range(40).select((F.col("id") % 3).alias("year"), F.col("id").alias("r"))
    wide = sorted(tuple(r) for r in expand_join(many, few, ["year"], max_rows=1000).collect())
    salted = sorted(tuple(r) for r in expand_join(many, few, ["year"], max_rows=5, salt_buckets=4).collect())
    assert wide == salted and len(wide) == 100 * 14 + 100 * 13 + 100 * 13


def test_change_flags_and_run_ids(spark):
    from pitlane.operators import detect_changes, number_runs

    df = spark.createDataFrame([(1, t, v) for t, v in enumerate("aabaa")] + [(2, 0, "x")], "k int, t int, v string")
    order = [F.col("t")]
    flags = [r["changed"] for r in detect_changes(df, ["k"], order, "v").where("k = 1").orderBy("t").collect()]
    runs = [r["run_id"] for r in number_runs(df, ["k"], order, "v").where("k = 1").orderBy("t").collect()]
    assert flags == [False, False, True, True, False] and runs == [0, 0, 1, 2, 2]


def test_copies_of_the_small_side_are_not_broadcast(spark):
    from pitlane.operators.joins import expand_join

    many = spark.range(20).selectExpr("id", "id % 3 AS year")
    few = spark.range(30).selectExpr("id AS race", "id % 3 AS year")
    plan = expand_join(many, few, ["year"], max_rows=5)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
