"""Near-duplicate documents by MinHash signatures in several sorted orders (an LSH forest).

Every document's set of word shingles is sketched by one signature. The signatures are sorted
in several orders, each starting at another position, and neighbours in an order, which share
the longest common prefix, become candidates. No fixed prefix length is chosen: where many
similar documents crowd together, neighbours share long prefixes, elsewhere short ones.
Candidates only decide which documents meet: inside each candidate cluster links are
confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitlane.llm.columns import unused_names
from pitlane.llm.graph import connected_components, with_cells
from pitlane.llm.words import distinct_per_row, hashed_words, mix, shingles
from pitlane.session import ensure_checkpoint_dir

SIGNATURE = 128
ORDERS = 16
NEIGHBOURS = 3
#: Estimated similarity from which neighbours share a cluster; far under any threshold in use.
CLUSTER_SIMILARITY = 0.5
#: Shingles that one task compares at a time.
CELL_SHINGLES = 8_000_000
_factors = mix(np.arange(1, SIGNATURE + 1, dtype=np.uint64)) | np.uint64(1)


def _signatures(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One byte for each of the ``SIGNATURE`` smallest hashes of each row's set; rows must not be empty."""
    out = np.empty((len(bounds) - 1, SIGNATURE), np.uint8)
    for i, factor in enumerate(_factors):
        low = np.minimum.reduceat(values * factor, bounds[:-1])
        out[:, i] = mix(low) >> np.uint64(56)
    return out


def _sketch(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, words, bounds in hashed_words(batch.column("text")):
                sets, rows = distinct_per_row(*shingles(words, bounds, width))
                sizes = np.diff(rows)
                some = np.flatnonzero(sizes)
                sums = np.zeros((2, last - first), np.int64)
                signatures = np.zeros((last - first, SIGNATURE), np.uint8)
                if len(some):
                    starts = rows[np.concatenate([some, [last - first]])]
                    sums[0, some] = np.add.reduceat(mix(sets), starts[:-1]).view(np.int64)
                    sums[1, some] = np.add.reduceat(mix(sets ^ np.uint64(0x5BD1E995)), starts[:-1]).view(np.int64)
                    signatures[some] = _signatures(sets, starts)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(first, last - first),
                        pa.array(sizes.astype(np.int64)),
                        pa.array(sums[0]),
                        pa.array(sums[1]),
                        pa.array([row.tobytes() for row in signatures], pa.binary()),
                    ],
                    ["doc_id", "n_shingles", "set_a", "set_b", "signature"],
                )

    return run


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links rows of a sorted order with the rows just before them where their signatures agree enough."""
    ids, orders, signatures = np.zeros(0, np.int64), np.zeros(0, np.int32), np.zeros((0, SIGNATURE), np.uint8)
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint8).reshape(-1, SIGNATURE)
        ids = np.concatenate([ids[-NEIGHBOURS:], batch.column("doc_id").to_numpy()])
        orders = np.concatenate([orders[-NEIGHBOURS:], batch.column("tree").to_numpy()])
        signatures = np.concatenate([signatures[-NEIGHBOURS:], rows])
        a, b = [], []
        for step in range(1, NEIGHBOURS + 1):
            near = (signatures[step:] == signatures[:-step]).mean(axis=1) >= CLUSTER_SIMILARITY
            near &= orders[step:] == orders[:-step]
            a.append(ids[step:][near])
            b.append(ids[:-step][near])
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])


def _rotated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each signature once for every order, turned so that the order's first position comes first."""
    for batch in batches:
        for part in (batch.slice(i, 1000) for i in range(0, batch.num_rows, 1000)):
            rows = np.frombuffer(b"".join(part.column("signature").to_pylist()), np.uint8).reshape(-1, SIGNATURE)
            for tree in range(ORDERS):
                turned = np.roll(rows, -tree * (SIGNATURE // ORDERS), axis=1)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(np.full(len(rows), tree, np.int32)), pa.array([r.tobytes() for r in turned], pa.binary())],
                    ["doc_id", "tree", "signature"],
                )


def _sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, words, bounds in hashed_words(batch.column("text")):
                sets, rows = distinct_per_row(*shingles(words, bounds, width))
                columns = [batch.column(c).slice(first, last - first) for c in ("doc_id", "component_id", "cell", "signature")]
                shown = pa.array([sets[i:j].tobytes() for i, j in zip(rows[:-1], rows[1:], strict=True)], pa.binary())
                yield pa.RecordBatch.from_arrays([*columns, shown], ["doc_id", "component_id", "cell", "signature", "shingles"])

    return run


def links_among(ids: np.ndarray, signatures: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that join all documents of ``ids`` which the similarity threshold connects.

    Starting anywhere, each document reached looks for further ones among those not yet reached,
    so a tight group costs one look through it and never all of its pairs.
    """
    sizes = np.array([len(s) for s in sets])
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    codes = codes.ravel()
    starts = np.concatenate([[0], np.cumsum(sizes)])
    marked = np.zeros(codes.max() + 1, bool)
    floor = percent / 100 - 5 * np.sqrt(0.25 * 0.6 / SIGNATURE)
    waiting = np.arange(len(ids))
    found = []
    while len(waiting):
        reached, waiting = [waiting[0]], waiting[1:]
        while reached and len(waiting):
            at = reached.pop()
            able = (100 * np.minimum(sizes[waiting], sizes[at]) >= percent * np.maximum(sizes[waiting], sizes[at])).nonzero()[0]
            able = able[(signatures[waiting[able]] == signatures[at]).mean(axis=1) >= floor]
            if not len(able):
                continue
            others = waiting[able]
            marked[codes[starts[at] : starts[at + 1]]] = True
            bounds = np.concatenate([[0], np.cumsum(sizes[others])])
            places = np.repeat(starts[others] - bounds[:-1], sizes[others]) + np.arange(bounds[-1])
            shared = np.add.reduceat(marked[codes[places]].astype(np.int64), bounds[:-1])
            marked[codes[starts[at] : starts[at + 1]]] = False
            linked = 100 * shared >= percent * (sizes[others] + sizes[at] - shared)
            found += [(int(ids[at]), int(ids[other])) for other in others[linked]]
            reached += others[linked].tolist()
            waiting = np.delete(waiting, able[linked])
    return found


def _confirm(percent: int):
    def run(cell: pd.DataFrame) -> pd.DataFrame:
        sets = [np.frombuffer(s, np.uint64) for s in cell["shingles"]]
        signatures = np.frombuffer(b"".join(cell["signature"]), np.uint8).reshape(-1, SIGNATURE)
        links = links_among(cell["doc_id"].to_numpy(), signatures, sets, percent)
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return run


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Groups documents whose sets of ``width``-word shingles overlap by ``percent`` of their union or more.

    Returns ``doc_id, n_shingles, component_id, kept`` for each row of ``docs(doc_id, text, ...)``:
    the group is named by its smallest doc_id, whose row is the one to keep. A text with fewer
    words than ``width`` has its whole word sequence as its one shingle. Null, empty and blank
    texts have no shingle and stay alone. Rows that repeat a doc_id share its group; a row
    without doc_id stays alone with a null group and is kept. Other columns are not read.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketches = texts.mapInArrow(
        _sketch(width), "doc_id long, n_shingles long, set_a long, set_b long, signature binary"
    ).checkpoint()
    # Equal sets are one class from here on, whatever the number of copies.
    alike = ["n_shingles", "set_a", "set_b"]
    named = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
    named = named.join(named.groupBy(*alike).agg(F.min("doc_id").alias("class_id")), alike)
    classes = named.where("doc_id = class_id").dropDuplicates(["doc_id", *alike]).select("doc_id", "n_shingles", "signature").checkpoint()
    copies = named.where("doc_id <> class_id").select(F.col("doc_id").alias("a"), F.col("class_id").alias("b"))

    turned = classes.mapInArrow(_rotated, "doc_id long, tree int, signature binary")
    ordered = turned.repartitionByRange("tree", "signature").sortWithinPartitions("tree", "signature", "doc_id")
    clusters = connected_components(ordered.mapInArrow(_neighbours, "a long, b long"))
    members = clusters.select(F.col("node").alias("doc_id"), "component_id")
    members = members.unionByName(clusters.select(F.col("component_id").alias("doc_id"), "component_id").distinct())
    cells = with_cells(members.join(classes, "doc_id"), "component_id", "doc_id", "n_shingles", CELL_SHINGLES)
    one_text = texts.where("doc_id IS NOT NULL")
    met = cells.select("doc_id", "component_id", "cell", "signature").join(one_text, "doc_id")
    sets = met.mapInArrow(_sets(width), "doc_id long, component_id long, cell int, signature binary, shingles binary")
    links = sets.groupBy("component_id", "cell").applyInPandas(_confirm(percent), "a long, b long")

    groups = connected_components(links.unionByName(copies)).withColumnRenamed("node", "doc_id")
    result = sketches.select("doc_id", "n_shingles").join(groups, "doc_id", "left")
    result = result.withColumn("component_id", F.coalesce("component_id", "doc_id"))
    return result.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def without_near_copies(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, that with the smallest doc_id."""
    (same_id,) = unused_names(docs, "same_id")
    kept = near_duplicates(docs, width, percent).where("kept").select(F.col("doc_id").alias(same_id)).distinct()
    return docs.join(kept, F.col("doc_id").eqNullSafe(F.col(same_id)), "left_semi")
