"""Near-duplicate embeddings by NN-descent.

A first neighbour graph comes from several sorted orders of random-projection codes. Then each
vector introduces its neighbours to one another (the neighbours-of-neighbours join), and the best
ones stay in bounded lists, until no more close pairs turn up. A list that fills up with close
neighbours is enlarged to everything its group holds: groups of connected lists are compared in
full, block by block. At last the links of a sample of vectors are recounted against all
vectors. If any is missing, the search runs again with longer lists and more sorted orders, from
new projections, since a pair without common neighbours can only be met there. The result tells which share
of the recounted links the last search had found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitlane.llm.graph import connected_components, with_cells
from pitlane.session import ensure_checkpoint_dir

ORDERS = 32
WINDOW = 8
LIST = 12
ROUNDS = 6
#: Pairs this far under the threshold still lead on to others.
MARGIN = 0.25
#: Vectors that one task compares at a time.
CELL_VECTORS = 4096
#: Vectors whose links are recounted against all others: at least so many, and more until as many have links, up to the most.
AUDITED = 256
MOST_AUDITED = 16384
#: Searches, each adding to what the ones before have met, until one passes the recount.
SEARCHES = 6
#: Share of the recounted links that the last search must have found.
LEAST_RECALL = 0.9

#: The search works on vectors of one byte a component and may be off by this much; links are confirmed in double precision.
COARSE = 0.02

_CODES = "vec_id long, dims int, tree int, code long, coarse binary"


def _units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors of length 1 in double precision; what has no direction is left out."""
    for batch in batches:
        ids, vectors = [], []
        for vec_id, values in zip(batch.column("vec_id").to_pylist(), batch.column("embedding").to_pylist(), strict=True):
            if vec_id is None or not values or None in values:
                continue
            vector = np.array(values, np.float64)
            if not np.isfinite(vector).all() or not vector.any():
                continue
            vector = vector / np.abs(vector).max()
            ids.append(vec_id)
            vectors.append(vector / np.sqrt(vector @ vector))
        shown = pa.array([v.tobytes() for v in vectors], pa.binary())
        dims = pa.array([len(v) for v in vectors], pa.int32())
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), dims, shown], ["vec_id", "dims", "unit"])


def _coarse(units: np.ndarray) -> np.ndarray:
    return np.round(units * (127 / np.abs(units).max(axis=1, keepdims=True))).astype(np.int8)


def _unit_rows(coarse: list[bytes]) -> np.ndarray:
    rows = np.frombuffer(b"".join(coarse), np.int8).reshape(len(coarse), -1).astype(np.float32)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def _codes(search: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each order, the sides of random planes that a vector lies on, as one number."""
        for batch in batches:
            dims = batch.column("dims").to_numpy()
            for size in np.unique(dims):
                part = batch.filter(pa.array(dims == size))
                units = np.frombuffer(b"".join(part.column("unit").to_pylist()), np.float64).reshape(-1, size)
                coarse = pa.array([v.tobytes() for v in _coarse(units)], pa.binary())
                rng = np.random.default_rng([int(size), search])
                for tree in range(ORDERS):
                    sides = units @ rng.normal(size=(size, 48)) > 0
                    code = sides @ (1 << np.arange(47, -1, -1, dtype=np.int64))
                    yield pa.RecordBatch.from_arrays(
                        [part.column("vec_id"), part.column("dims"), pa.array(np.full(len(code), tree, np.int32)), pa.array(code), coarse],
                        ["vec_id", "dims", "tree", "code", "coarse"],
                    )

    return run


def _both_ways(a: np.ndarray, b: np.ndarray, likeness: np.ndarray) -> dict[str, np.ndarray]:
    return {"a": np.concatenate([a, b]), "b": np.concatenate([b, a]), "likeness": np.concatenate([likeness, likeness])}


def _first_lists(floor: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last: pa.Table | None = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            if last is not None:
                rows = pa.concat_tables([last, rows])
            last = rows.slice(max(0, rows.num_rows - WINDOW))
            ids, place = rows.column("vec_id").to_numpy(), rows.column("tree").to_numpy() * (1 << 24) + rows.column("dims").to_numpy()
            coarse = rows.column("coarse").to_pylist()
            for key in np.unique(place):
                at = np.flatnonzero(place == key)
                near = _unit_rows([coarse[i] for i in at])
                for step in range(1, min(WINDOW + 1, len(at))):
                    likeness = np.einsum("ij,ij->i", near[step:], near[:-step]).astype(np.float64)
                    fine = likeness >= floor
                    yield pa.RecordBatch.from_pydict(_both_ways(ids[at][step:][fine], ids[at][:-step][fine], likeness[fine]))

    return run


def _introduced(floor: float):
    def run(group: pd.DataFrame) -> pd.DataFrame:
        """The closest pairs among one vector's neighbours."""
        ids = group["b"].to_numpy()
        units = np.frombuffer(b"".join(group["unit"]), np.float64).reshape(len(ids), -1)
        likeness = units @ units.T
        np.fill_diagonal(likeness, -2)
        best = np.argsort(-likeness, axis=1)[:, : LIST // 2]
        a, b = np.repeat(np.arange(len(ids)), best.shape[1]), best.ravel()
        fine = likeness[a, b] >= floor
        return pd.DataFrame({"a": ids[a[fine]], "b": ids[b[fine]], "likeness": likeness[a[fine], b[fine]]})

    return run


def _closest(pairs: DataFrame, by: str, most: int) -> DataFrame:
    place = F.row_number().over(Window.partitionBy(by).orderBy(F.desc("likeness"), "a", "b"))
    return pairs.withColumn("_place", place).where(F.col("_place") <= most).drop("_place")


def neighbour_links(units: DataFrame, threshold: float, most: int = LIST, search: int = 0, before: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Pairs ``a, b`` of about ``threshold`` or more that the search has met, enough of them to tie each group together.

    Also returns the first graph. Each number of ``search`` has projections of its own; the graph ``before`` is added to theirs.
    """
    floor, threshold = threshold - MARGIN, threshold - COARSE
    ordered = units.mapInArrow(_codes(search), _CODES).repartitionByRange("tree", "dims", "code", "vec_id").sortWithinPartitions("tree", "dims", "code", "vec_id")
    met = ordered.mapInArrow(_first_lists(floor), "a long, b long, likeness double")
    met = (met if before is None else met.unionByName(before)).groupBy("a", "b").agg(F.max("likeness").alias("likeness")).checkpoint()
    links = met.where(F.col("likeness") >= threshold).select("a", "b")
    lists, found = _closest(met, "a", most).checkpoint(), 0
    for _ in range(ROUNDS):
        now = lists.where(F.col("likeness") >= threshold).count()
        if now <= found or not now:
            break
        found = now
        known = lists.unionByName(_closest(lists, "b", most).select(F.col("b").alias("a"), F.col("a").alias("b"), "likeness")).distinct()
        shown = known.join(units.select(F.col("vec_id").alias("b"), "unit"), "b")
        new = shown.groupBy("a").applyInPandas(_introduced(floor), "a long, b long, likeness double")
        merged = lists.unionByName(new).groupBy("a", "b").agg(F.max("likeness").alias("likeness"))
        lists = _closest(merged, "a", most).checkpoint()
        links = links.unionByName(lists.where(F.col("likeness") >= threshold).select("a", "b"))
    return links, met


def _compared(threshold: float):
    def run(cell: pd.DataFrame) -> pd.DataFrame:
        """Number of links of each vector in the cell, and links enough to connect what is connected."""
        cell = cell.sort_values("vec_id")
        ids, copies, block = cell["vec_id"].to_numpy(), cell["copies"].to_numpy(), cell["block"].to_numpy()
        blocks = int(cell["n_blocks"].iloc[0])
        units = np.frombuffer(b"".join(cell["unit"]), np.float64).reshape(len(ids), -1)
        # Two members of one block meet in several cells but count in one, that with the next block.
        low, high = int(cell["cell"].iloc[0]) // blocks, int(cell["cell"].iloc[0]) % blocks
        counted = [i for i in (low, high) if {i, (i + 1) % blocks} == {low, high}]
        n = np.zeros(len(ids), np.int64)
        a, b = [], []
        label = np.arange(len(ids))
        for start in range(0, len(ids), 256):
            rows = slice(start, start + 256)
            near = units[rows] @ units.T >= threshold
            near[np.arange(near.shape[0]), np.arange(start, start + near.shape[0])] = False
            same = block[rows][:, None] == block[None]
            n[rows] = (near & (~same | np.isin(block[rows], counted)[:, None])) @ copies
            # One link into every group that the vector touches is enough to connect them.
            for i in np.flatnonzero(near.any(axis=1)):
                others = np.unique(label[near[i]])
                others = others[others != label[start + i]]
                if len(others):
                    a += [ids[start + i]] * len(others)
                    b += ids[[int(np.flatnonzero(near[i] & (label == o))[0]) for o in others]].tolist()
                    label[np.isin(label, others)] = label[start + i]
        shown = {"a": [*ids, *a], "b": [*ids, *b], "n": [*n, *[0] * len(a)]}
        return pd.DataFrame(shown, dtype=np.int64)

    return run


def _recounted(asked: pd.DataFrame, threshold: float):
    sets = {size: (rows["vec_id"].to_numpy(), np.frombuffer(b"".join(rows["unit"]), np.float64).reshape(-1, size)) for size, rows in asked.groupby("dims")}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = batch.column("dims").to_numpy()
            for size, (ids, wanted) in sets.items():
                part = batch.filter(pa.array(dims == size))
                if not part.num_rows:
                    continue
                units = np.frombuffer(b"".join(part.column("unit").to_pylist()), np.float64).reshape(-1, size)
                others, copies = part.column("vec_id").to_numpy(), part.column("copies").to_numpy()
                for start in range(0, len(ids), 256):
                    rows = slice(start, start + 256)
                    near = (wanted[rows] @ units.T >= threshold) & (ids[rows][:, None] != others[None])
                    n = near @ copies
                    yield pa.RecordBatch.from_arrays([pa.array(ids[rows][n > 0]), pa.array(n[n > 0])], ["vec_id", "n"])

    return run


def _audit(units: DataFrame, threshold: float) -> dict[int, int]:
    """True number of links of each vector in a sample that has any; the sample grows until enough of them do."""
    size = AUDITED
    while True:
        asked = units.orderBy(F.xxhash64("vec_id"), "vec_id").limit(size).toPandas()
        if not len(asked):
            return {}
        truth = dict(units.mapInArrow(_recounted(asked, threshold), "vec_id long, n long").groupBy("vec_id").agg(F.sum("n")).collect())
        if len(truth) >= AUDITED or len(asked) < size or size >= MOST_AUDITED:
            return truth
        size *= 4


def link_recall(truth: dict[int, int], found: dict[int, int]) -> float:
    """Share of each vector's true number of links that was found; 1.0 if there are none."""
    return sum(min(n, found.get(i, 0)) for i, n in truth.items()) / sum(truth.values()) if truth else 1.0


def similar_vectors(vectors: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Links the rows of ``vectors(vec_id, embedding, ...)`` whose cosine is ``threshold`` or more.

    Returns ``vec_id, n_links, component_id, kept, link_recall`` for each row: the number of other vectors linked
    directly, the smallest vec_id in reach over links, whose row is the one to keep, and the share of the links
    of a recounted sample that were found, the same in every row and 1.0 if none is missing. A null, empty or
    zero vector, or one with null or non-finite components, links with nothing; nor do vectors of different
    lengths. Equal vectors are compared once and counted as often as they occur. Rows that repeat a vec_id
    share its links; a row without vec_id stays alone with a null component. Raises ``RuntimeError`` if
    less than ``LEAST_RECALL`` of the recounted links is found by the last search.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    every = rows.mapInArrow(_units, "vec_id long, dims int, unit binary").dropDuplicates(["vec_id", "unit"]).checkpoint()
    classes = every.groupBy("dims", "unit").agg(F.min("vec_id").alias("class_id"), F.count("*").alias("copies")).checkpoint()
    units = classes.select(F.col("class_id").alias("vec_id"), "dims", "unit", "copies")
    truth, graph = _audit(units, threshold), None
    for search in range(SEARCHES):
        links, graph = neighbour_links(units, threshold, LIST << search, search, graph)
        groups = connected_components(links)
        members = groups.select(F.col("node").alias("vec_id"), "component_id")
        members = members.unionByName(groups.select(F.col("component_id").alias("vec_id"), "component_id").distinct())
        cells = with_cells(members.join(units, "vec_id").withColumn("one", F.lit(1)), "component_id", "vec_id", "one", CELL_VECTORS)
        met = cells.groupBy("component_id", "cell", "dims").applyInPandas(_compared(threshold), "a long, b long, n long").checkpoint()
        counts = met.groupBy(F.col("a").alias("class_id")).agg(F.sum("n").alias("n"))
        found = dict(counts.where(F.col("class_id").isin(list(truth))).collect()) if truth else {}
        recall = link_recall(truth, found)
        if recall == 1:
            break
    if recall < LEAST_RECALL:
        raise RuntimeError(f"only {recall:.1%} of the recounted links were found in {SEARCHES} searches")

    named = every.join(classes, ["dims", "unit"]).join(counts, "class_id", "left")
    linked = named.groupBy("vec_id").agg(F.sum(F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"))
    copies = named.where("vec_id <> class_id").select(F.col("vec_id").alias("a"), F.col("class_id").alias("b"))
    components = connected_components(met.where("a <> b").select("a", "b").unionByName(copies)).withColumnRenamed("node", "vec_id")
    result = rows.select("vec_id").join(linked, "vec_id", "left").join(components, "vec_id", "left")
    result = result.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
    kept = F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))
    return result.withColumns({"kept": kept, "link_recall": F.lit(recall)})
