"""Stored tables: a failed write, a torn pointer or a second writer never changes what readers see."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from pitlane.operators.upsert import buckets_for, read_store, upsert
from pitlane.sources import snapshots
from pitlane.sources.snapshots import current_snapshot, read_snapshot, replace_partitions, replace_table, superseded_folders
from pitlane.sources.tables import read_layer, write_layer


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def failing(spark, n):
    """Rows of which the last raises an error, in a task after others have written theirs."""
    value = F.when(F.col("id") < n - 1, F.col("id")).otherwise(F.raise_error(F.lit("stopped half way")).cast("long"))
    return spark.range(0, n, 1, 4).select("id", value.alias("v"))


def test_failed_write_keeps_the_old_layer_table(spark, tmp_path):
    root = str(tmp_path)
    write_layer(spark.range(5).selectExpr("id", "id * 2 v"), root, "gold", "t")
    old = read_layer(spark, root, "gold", "t")
    with pytest.raises(PySparkException):
        write_layer(failing(spark, 1000), root, "gold", "t")
    assert rows(read_layer(spark, root, "gold", "t")) == rows(old) == [(i, 2 * i) for i in range(5)]
    assert len(superseded_folders(spark, f"{root}/gold/t")) == 1
    path = write_layer(old.where("id > 2"), root, "gold", "t")  # a table may be replaced by its own rows
    assert rows(read_layer(spark, root, "gold", "t")) == rows(spark.read.parquet(path)) == [(3, 6), (4, 8)]


def test_pointer_torn_at_any_byte_keeps_the_old_rows(spark, tmp_path):
    table = str(tmp_path / "t")
    replace_table(spark.range(1), table)
    replace_table(spark.range(2), table)
    newest = max(Path(table, "_current").glob("*.json"))
    whole = newest.read_bytes()
    for folder in (newest.parent / f".{newest.name}.crc",):
        folder.unlink(missing_ok=True)
    for end in (0, 1, len(whole) // 2, len(whole) - 1):
        newest.write_bytes(whole[:end])
        assert rows(read_snapshot(spark, table)) == [(0,)]
    replace_table(spark.range(3), table)
    assert rows(read_snapshot(spark, table)) == [(0,), (1,), (2,)]


def test_second_writer_gets_an_error(spark, tmp_path, monkeypatch):
    table = str(tmp_path / "t")
    replace_table(spark.range(1), table)
    earlier = current_snapshot(spark, table)
    replace_table(spark.range(2), table)
    monkeypatch.setattr(snapshots, "_before", lambda *_: earlier)
    with pytest.raises(RuntimeError, match="another writer"):
        replace_table(spark.range(3), table)
    assert rows(read_snapshot(spark, table)) == [(0,), (1,)]


def test_partitions_are_replaced_emptied_and_kept(spark, tmp_path):
    table = str(tmp_path / "t")
    schema = "v string, year int"
    replace_partitions(spark.createDataFrame([("a", 1), ("b", 2), ("c", None), ("d", 3)], schema), table, "year")
    replace_partitions(spark.createDataFrame([("e", 2), ("f", 2)], schema), table, "year", [2, None, 7])
    found = read_snapshot(spark, table)
    assert found.columns == ["v", "year"]
    assert rows(found) == [("a", 1), ("d", 3), ("e", 2), ("f", 2)]
    assert len(superseded_folders(spark, table)) == 2
    replace_partitions(spark.createDataFrame([], schema), table, "year", [1, 2, 3])
    assert rows(read_snapshot(spark, table)) == [] and read_snapshot(spark, table).schema == found.schema


def test_failed_batch_keeps_the_store_and_can_run_again(spark, tmp_path):
    store = str(tmp_path / "store")
    newest = lambda df: df.groupBy("id", "_bucket").agg(F.max("v").alias("v"))
    upsert(spark, store, spark.range(100).selectExpr("id", "id v"), ["id"], newest)
    before = rows(read_store(spark, store).select("id", "v"))
    with pytest.raises(PySparkException):
        upsert(spark, store, failing(spark, 100).withColumn("v", F.col("v") + 1000), ["id"], newest)
    assert rows(read_store(spark, store).select("id", "v")) == before
    upsert(spark, store, spark.range(100).selectExpr("id", "id + 1000 v"), ["id"], newest)
    assert rows(read_store(spark, store).select("id", "v")) == [(i, i + 1000) for i in range(100)]


def test_bucket_count_is_chosen_once_from_the_expected_size(spark, tmp_path):
    assert buckets_for(0) == buckets_for(10**6) < buckets_for(10**11) < buckets_for(10**14)
    store = str(tmp_path / "store")
    same = lambda df: df.dropDuplicates(["id"])
    upsert(spark, store, spark.range(500), ["id"], same, expected_bytes=20 * 10**9)
    upsert(spark, store, spark.range(900), ["id"], same)
    assert current_snapshot(spark, store).properties == {"buckets": buckets_for(20 * 10**9)}
    assert read_store(spark, store).count() == 900
