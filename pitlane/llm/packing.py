"""Best-fit packing of documents into training sequences, with conflicts.

Bins are kept in the order of the room they have left. A piece of text goes to the tightest bin
that has room for it and holds neither a copy of it nor too much from its source; both are bitmaps
that each bin carries. The search starts at the first bin with enough room and goes on to the next
until one is compatible; if none is, a new bin is opened.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitlane.llm.exact_duplicates import normalised
from pitlane.session import ensure_checkpoint_dir

#: Words in a training sequence.
CAPACITY = 4096
#: Pieces packed together by one task.
SHARD_PIECES = 8000
#: Repeats of one row that are written out at a time.
REPEATS = 100_000


def best_fit(sizes: np.ndarray, sources: np.ndarray, copies: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each piece.

    Pieces with the same number in ``copies`` (-1: no copy) never share a bin. A source may hold twice
    the places of a bin that it has of all pieces, and one at least.
    """
    per_bin = max(1.0, capacity / max(1.0, sizes.mean()))
    counts = np.bincount(sources)
    places = np.maximum(1, np.ceil(2 * per_bin * counts / len(sizes))).astype(int).tolist()
    shift = np.concatenate([[0], np.cumsum(places)]).tolist()
    room: list[tuple[int, int]] = []
    taken_by_source, taken_by_copies = [], []
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    for i in np.lexsort((np.arange(len(sizes)), -sizes)).tolist():
        size, source = int(sizes[i]), int(sources[i])
        full = ((1 << places[source]) - 1) << shift[source]
        copy = 1 << int(copies[i]) if copies[i] >= 0 else 0
        at = bisect_left(room, (size, -1))
        while at < len(room) and (taken_by_copies[room[at][1]] & copy or taken_by_source[room[at][1]] & full == full):
            at += 1
        if at < len(room):
            left, chosen = room.pop(at)
        else:
            left, chosen = capacity, len(taken_by_source)
            taken_by_source.append(0)
            taken_by_copies.append(0)
        bins[i], offsets[i] = chosen, capacity - left
        free = full & ~taken_by_source[chosen]
        taken_by_source[chosen] |= free & -free
        taken_by_copies[chosen] |= copy
        if left > size:
            insort(room, (left - size, chosen))
    return bins, offsets


def _packed(capacity: int):
    def run(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values(["row", "piece"]).reset_index(drop=True)
        sources = np.unique(shard["source"].fillna("\0"), return_inverse=True)[1]
        _, copies, counts = np.unique(shard["text_name"], return_inverse=True, return_counts=True)
        repeated = np.cumsum(counts > 1) - 1
        copies = np.where(counts[copies] > 1, repeated[copies], -1)
        bins, offsets = best_fit(shard["n_words"].to_numpy(), sources, copies, capacity)
        shard["bin_id"] = (shard["shard"].to_numpy().astype(np.int64) << 32) + bins
        shard["bin_offset"] = offsets
        return shard[["doc_id", "piece", "first_word", "n_words", "bin_id", "bin_offset"]]

    return run


def packed_sequences(docs: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Deals all words of ``docs(doc_id, text, source, ...)`` out to bins of ``capacity`` words.

    Returns ``doc_id, piece, first_word, n_words, bin_id, bin_offset``: words ``first_word`` and following
    of the document stand at ``bin_offset`` in the bin. A text longer than a bin is cut into full pieces and
    a rest. Equal texts, repeats of a row among them, never share a bin. A null or blank text has one row
    without a bin. Null is a source of its own. Rows are packed in groups of bounded size, dealt by a hash of what they
    hold, so the same documents always get the same bins, however Spark has split them.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    n_words = F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
        F.xxhash64(normalised(F.col("text"))).alias("text_name"), n_words.alias("words"),
    )
    repeats = rows.groupBy("doc_id", "source", "text_name", "words").agg(F.count("*").alias("n"))
    repeats = repeats.withColumn("first", F.explode(F.sequence(F.lit(1).cast("long"), F.col("n"), F.lit(REPEATS).cast("long"))))
    repeats = repeats.withColumn("repeat", F.explode(F.sequence("first", F.least(F.col("first") + REPEATS - 1, F.col("n")))))
    rows = repeats.select("doc_id", "source", "text_name", "words", F.xxhash64("doc_id", "source", "text_name", "repeat").alias("row")).checkpoint()
    last = F.greatest(F.ceil(F.col("words") / capacity).cast("int"), F.lit(1)) - 1
    pieces = rows.withColumn("piece", F.explode(F.sequence(F.lit(0), last))).withColumn("first_word", F.col("piece").cast("long") * capacity)
    pieces = pieces.withColumn("n_words", F.least(F.lit(capacity).cast("long"), F.col("words") - F.col("first_word"))).drop("words")
    shards = max(1, -(-pieces.count() // SHARD_PIECES))
    dealt = pieces.where("n_words > 0").withColumn("shard", F.pmod(F.xxhash64("row", "piece"), F.lit(shards)).cast("int"))
    schema = "doc_id long, piece int, first_word long, n_words long, bin_id long, bin_offset long"
    packed = dealt.groupBy("shard").applyInPandas(_packed(capacity), schema)
    blank = pieces.where("n_words = 0").select("doc_id", "piece", "first_word", "n_words")
    return packed.unionByName(blank, allowMissingColumns=True)
