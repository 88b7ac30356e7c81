"""Stored Parquet tables that a write either replaces completely or leaves as they were.

Rows go to a new folder first. Only when all of them are there does a small pointer file, one line of JSON, say which
folders make up the table from now on. Readers follow the newest complete pointer, so a write that fails at any point,
the pointer's own included, changes nothing, and a table may be replaced by rows that are read from itself.
A pointer never overwrites another: of two writers at the same time, one gets an error instead of undoing the other's work.

    <table>/_version=<id>/...                    rows of one write
    <table>/_current/0000000007.json             the seventh state of the table

Folders of earlier states stay, for readers that still use them; ``superseded_folders`` lists those that may go.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

VERSION = "_version"
POINTERS = "_current"
NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Snapshot:
    """One state of a table: its columns, and the folder of each partition (a single one named '' if there are none)."""

    number: int = 0
    schema: T.StructType = field(default_factory=T.StructType)
    folders: dict[str, str] = field(default_factory=dict)
    properties: dict[str, int] = field(default_factory=dict)


def _file_system(spark: SparkSession, path: str):
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def _names(spark: SparkSession, folder: str) -> list[str]:
    fs, path = _file_system(spark, folder)
    return sorted(status.getPath().getName() for status in fs.listStatus(path)) if fs.exists(path) else []


def _read_line(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _file_system(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def current_snapshot(spark: SparkSession, table: str) -> Snapshot | None:
    """The present state of ``table``, or None if nothing was ever written completely."""
    for name in reversed(_names(spark, f"{table}/{POINTERS}")):
        line = _read_line(spark, f"{table}/{POINTERS}/{name}")
        if line.endswith("\n"):  # a pointer without its line end was never finished
            found = json.loads(line)
            return Snapshot(int(name.split(".")[0]), T.StructType.fromJson(found["schema"]), found["folders"], found["properties"])
    return None


def _switch(spark: SparkSession, table: str, snapshot: Snapshot) -> None:
    """Makes ``snapshot`` the present state. Fails if the table has changed since the state it builds on, ``snapshot.number``."""
    taken = [int(name.split(".")[0]) for name in _names(spark, f"{table}/{POINTERS}") if name[0].isdigit()]
    if (current_snapshot(spark, table) or Snapshot()).number != snapshot.number:
        raise RuntimeError(f"{table} was changed by another writer")
    line = json.dumps({"schema": snapshot.schema.jsonValue(), "folders": snapshot.folders, "properties": snapshot.properties}) + "\n"
    fs, path = _file_system(spark, f"{table}/{POINTERS}/{max(taken, default=0) + 1:010d}.json")
    stream = fs.create(path, False)
    try:
        stream.write(bytearray(line.encode()))
    finally:
        stream.close()


def _before(spark: SparkSession, table: str) -> Snapshot:
    return current_snapshot(spark, table) or Snapshot()


def _save(df: DataFrame, folder: str) -> None:
    df.write.parquet(folder)


def replace_table(df: DataFrame, table: str, save: Callable[[DataFrame, str], None] = _save) -> str:
    """Replaces all rows of ``table``; returns the folder that holds the new ones. ``save`` writes rows to a new folder."""
    spark = df.sparkSession
    before = _before(spark, table)
    folder = f"{VERSION}=v{uuid.uuid4().hex}"
    save(df, f"{table}/{folder}")
    _switch(spark, table, Snapshot(before.number, df.schema, {"": folder}, before.properties))
    return f"{table}/{folder}"


def replace_partitions(
    df: DataFrame, table: str, column: str, values: Iterable[int | None] = (), properties: dict[str, int] | None = None
) -> None:
    """Replaces the partitions of ``table`` for which ``df`` has rows, and empties those of ``values`` for which it has none.

    The table is stored by the whole number in ``column``; all other partitions stay as they are. A large partition is
    written by several tasks, small ones share a task.
    """
    spark = df.sparkSession
    before = _before(spark, table)
    version = f"{VERSION}=v{uuid.uuid4().hex}"
    df.hint("rebalance", column).write.partitionBy(column).parquet(f"{table}/{version}")
    written = {name: f"{version}/{name}" for name in _names(spark, f"{table}/{version}") if name.startswith(f"{column}=")}
    emptied = {f"{column}={NULL_FOLDER if value is None else value}" for value in values}
    kept = {name: folder for name, folder in before.folders.items() if name not in emptied}
    _switch(spark, table, Snapshot(before.number, df.schema, kept | written, before.properties if properties is None else properties))


def read_snapshot(spark: SparkSession, table: str) -> DataFrame:
    """The present rows of ``table``. A filter on its partition column leaves the other partitions unread."""
    found = current_snapshot(spark, table)
    if found is None:
        raise FileNotFoundError(f"no complete table at {table}")
    if not found.folders:
        return spark.createDataFrame([], found.schema)
    rows = spark.read.schema(T.StructType([*found.schema, T.StructField(VERSION, T.StringType())])).option("basePath", table)
    return rows.parquet(*[f"{table}/{folder}" for folder in found.folders.values()]).select(*[F.col(f"`{c}`") for c in found.schema.names])


def superseded_folders(spark: SparkSession, table: str) -> list[str]:
    """Folders under ``table`` that its present state does not use: earlier states, and what failed writes left behind."""
    used = set(_before(spark, table).folders.values())
    out = []
    for version in (name for name in _names(spark, table) if name.startswith(f"{VERSION}=")):
        parts = [f"{version}/{name}" for name in _names(spark, f"{table}/{version}") if "=" in name]
        if version not in used:
            out += [part for part in parts if part not in used] if used.intersection(parts) else [version]
    return [f"{table}/{folder}" for folder in out]
