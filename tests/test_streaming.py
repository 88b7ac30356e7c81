"""Streaming upserts: any batch sizes, restarts between batches, and re-fetched pages."""

from __future__ import annotations

import datetime
import json
import shutil
import tempfile

from pyspark.sql import functions as F

from pitlane.plans import silver
from pitlane.sources import flatten
from pitlane.streaming import upserts
from tests.support import assert_same_rows, data_dir


def _stage(df, folder, cuts):
    """Writes ``df`` as one file per ``_loaded_at`` range, as arriving loads would land."""
    bounds = [None, *cuts, None]
    for i, (lo, hi) in enumerate(zip(bounds[:-1], bounds[1:])):
        part = df
        if lo is not None:
            part = part.where(F.col("_loaded_at") > lo)
        if hi is not None:
            part = part.where(F.col("_loaded_at") <= hi)
        part.coalesce(1).write.mode("overwrite").parquet(f"{folder}/batch={i:03d}")


def test_results_stream_survives_restart(spark):
    results = spark.read.parquet(f"{data_dir('odd')}/results.parquet")
    base = tempfile.mkdtemp(prefix="run-")
    landing, store, ckpt = f"{base}/landing", f"{base}/store", f"{base}/ckpt"
    ordered = sorted(r[0] for r in results.select("_loaded_at").distinct().collect())
    cuts = [ordered[len(ordered) // 3], ordered[2 * len(ordered) // 3]]
    _stage(results, landing + "_all", cuts)
    # first two loads arrive, the job runs and stops; the last load arrives, the job restarts
    shutil.copytree(f"{landing}_all/batch=000", f"{landing}/batch=000")
    shutil.copytree(f"{landing}_all/batch=001", f"{landing}/batch=001")
    source = upserts.file_stream(spark, landing, results.schema, files_per_trigger=1)
    upserts.stream_results_upsert(spark, source, store, ckpt)
    shutil.copytree(f"{landing}_all/batch=002", f"{landing}/batch=002")
    source = upserts.file_stream(spark, landing, results.schema, files_per_trigger=1)
    out = upserts.stream_results_upsert(spark, source, store, ckpt)
    assert_same_rows(out.toPandas(), silver.silver_results(results).toPandas())


def test_lap_stream_stores_only_what_tells_positions_apart(spark, tmp_path):
    """Loads made up for the test: lap 2 comes twice, and then again with a later load instant."""
    rows = [(1, 7, 1, 3, "1:30", 90000, "a", "x"), (1, 7, 2, 5, "1:29", 89000, "a", "x"), (1, 7, 2, 4, "1:31", 91000, "a", "x"), (1, 7, 2, 6, "1:28", 88000, "b", "x")]
    laps = spark.createDataFrame(rows, "raceid long, driverid long, lap int, position int, time string, milliseconds int, _loaded_at string, source_system string")
    for name, found in (("early", [(1, 7, 2, 4, 2)]), ("late", [(1, 7, 2, 6, 2)])):
        folder, store = str(tmp_path / name), str(tmp_path / f"{name}_store")
        (laps if name == "late" else laps.where("_loaded_at = 'a'")).write.parquet(folder)
        out = upserts.stream_lap_positions(spark, upserts.file_stream(spark, folder, laps.schema), store, str(tmp_path / f"{name}_checkpoint"))
        assert list(map(tuple, out.collect())) == found
        assert set(upserts.read_store(spark, store).columns) == {"raceid", "driverid", "lap", "position", "_loaded_at"}


def test_refetched_page_replaces_rows(spark):
    t0 = datetime.datetime(2025, 1, 1)

    def body(drivers):
        race = {"season": "2020", "round": "1", "Results": [{"Driver": {"driverId": d}} for d in drivers]}
        return json.dumps({"MRData": {"RaceTable": {"Races": [race]}}})

    schema = "page_id bigint, endpoint string, page_offset int, fetched_at timestamp_ntz, body string"
    base = tempfile.mkdtemp(prefix="run-")
    first = spark.createDataFrame([(1, "2020/1/results", 0, t0, body("abc"))], schema)
    later = spark.createDataFrame([(2, "2020/1/results", 0, t0 + datetime.timedelta(hours=1), body("ab")),
                                   (3, "2020/1/results", 0, t0 + datetime.timedelta(hours=2), '{"MRData": [')],
                                  schema)
    first.coalesce(1).write.parquet(f"{base}/pages/batch=a")
    source = upserts.file_stream(spark, f"{base}/pages", first.schema, files_per_trigger=1)
    upserts.stream_landed_results(spark, source, f"{base}/store", f"{base}/ckpt")
    later.coalesce(1).write.parquet(f"{base}/pages/batch=b")
    source = upserts.file_stream(spark, f"{base}/pages", first.schema, files_per_trigger=1)
    out = upserts.stream_landed_results(spark, source, f"{base}/store", f"{base}/ckpt")
    assert sorted(r["driverid"] for r in out.collect()) == ["a", "b"]
    whole = flatten.flatten_results(first.unionByName(later))
    assert sorted(r["driverid"] for r in whole.collect()) == ["a", "b"]
