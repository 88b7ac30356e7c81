"""Upserting batches into a stored table, keyed and bucketed.

The store is partitioned by ``_bucket = pmod(xxhash64(bucket_keys), buckets)``,
where ``bucket_keys`` is a part of the key that new loads share (a race): a
batch from a live race then rewrites one bucket, not the whole store. The number
of buckets follows from the size the store is expected to reach, and is kept with it.
A batch touches only the buckets of its own keys: the stored rows of those
buckets (found by partition pruning) are combined with the batch, resolved (e.g.
newest load wins per key) and written to a new folder, which then takes the
place of the old buckets in one step (see ``sources.snapshots``). A batch that fails
leaves the store as it was, and re-applying one gives the same store, so a
restarted job that replays a batch neither loses nor doubles a row.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.sources.snapshots import current_snapshot, read_snapshot, replace_partitions

BUCKET = "_bucket"
BUCKET_BYTES = 512 * 1024 * 1024
LEAST_BUCKETS = 16


def buckets_for(expected_bytes: int) -> int:
    """How many buckets keep each near ``BUCKET_BYTES`` in a store of the expected size."""
    return max(LEAST_BUCKETS, -(-expected_bytes // BUCKET_BYTES))


def bucket_of(keys: Sequence[str], buckets: int) -> F.Column:
    return F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")


def upsert(
    spark: SparkSession,
    store: str,
    batch: DataFrame,
    keys: Sequence[str],
    resolve: Callable[[DataFrame], DataFrame],
    buckets: int | None = None,
    bucket_keys: Sequence[str] | None = None,
    expected_bytes: int = 0,
) -> None:
    """Merges ``batch`` into the store at ``store``; ``resolve`` picks the surviving rows.

    ``bucket_keys`` (default: all of ``keys``) must be a subset of ``keys`` so every
    version of a key lands in the same bucket. ``buckets``, or else ``expected_bytes``, the
    size that the store will reach, counts only when the first batch creates it.
    """
    stored = current_snapshot(spark, store)
    buckets = stored.properties["buckets"] if stored else buckets or buckets_for(expected_bytes)
    combined = batch.withColumn(BUCKET, bucket_of(bucket_keys or keys, buckets))
    if stored:
        # At most ``buckets`` numbers by construction. As literals they prune the scan, in streaming batches too.
        touched = [r[BUCKET] for r in combined.select(BUCKET).distinct().collect()]
        rows = read_snapshot(spark, store).where(F.col(BUCKET).isin(touched))
        combined = rows.unionByName(combined.select(*rows.columns))
    replace_partitions(resolve(combined), store, BUCKET, properties={"buckets": buckets})


def read_store(spark: SparkSession, store: str, empty: DataFrame | None = None) -> DataFrame:
    """The stored rows; before the first batch, ``empty`` (a frame with the row schema) or an error."""
    if empty is not None and current_snapshot(spark, store) is None:
        return empty.limit(0)
    return read_snapshot(spark, store).drop(BUCKET)
