"""Connected components of a link table, and bounded work units for large groups."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitlane.session import ensure_checkpoint_dir


def least_reachable(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each node of the links ``a[i] - b[i]`` with the smallest node it reaches."""
    nodes, place = np.unique(np.concatenate([a, b]), return_inverse=True)
    place = place.ravel()
    u, v = place[: len(a)], place[len(a) :]
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[u], label[v])
        new = label.copy()
        np.minimum.at(new, label[u], low)
        np.minimum.at(new, label[v], low)
        new = new[new]
        if np.array_equal(new, label):
            return nodes, nodes[label]
        label = new


def _contract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for links in batches:
        node, low = least_reachable(links["a"].to_numpy(), links["b"].to_numpy())
        apart = node != low
        yield pd.DataFrame({"a": node[apart], "b": low[apart]})


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component_id`` for every node of ``links(a, b)`` that has a smaller node in reach.

    Batches of links are first reduced to stars, then every node is tied to its smallest neighbour
    in turn (large-star and small-star steps) until nothing changes, which takes about as many steps
    as the logarithm of the longest chain. A node with many links is aggregated before it moves,
    and its joins are split by Spark like any skewed join. The result is checkpointed.
    """
    ensure_checkpoint_dir(links.sparkSession)
    edges = links.select(F.col("a").cast("long"), F.col("b").cast("long")).where("a <> b")
    edges = edges.mapInPandas(_contract, "a long, b long").distinct().checkpoint()
    before = None
    while True:
        mark = edges.agg(F.count("*").alias("n"), F.expr("bit_xor(xxhash64(a, b))").alias("x")).first()
        if mark == before or mark["n"] == 0:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component_id"))
        before = mark
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(
            F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e")
        )
        edges = small.select("e.*").where("a <> b").distinct().checkpoint()


def with_cells(members: DataFrame, group: str, member: str, weight: str, limit: int) -> DataFrame:
    """Deals the members of each group out to cells ``(group, cell)`` that any task can hold.

    A group whose weights sum to no more than ``limit`` is one cell. A larger one is cut into
    blocks of about half of ``limit`` and gets a cell for every pair of blocks, so that any two
    members still meet in a cell. Adds ``block`` (the member's block) and ``n_blocks``.
    """
    sizes = members.groupBy(group).agg(F.sum(weight).alias("_w"), F.count("*").alias("_n")).where("_n > 1")
    sizes = sizes.select(group, F.when(F.col("_w") <= limit, 1).otherwise(F.ceil(2 * F.col("_w") / limit)).cast("int").alias("n_blocks"))
    dealt = members.join(sizes, group).withColumn("block", F.expr(f"int(pmod(xxhash64(`{member}`), n_blocks))"))
    cells = F.expr(
        "CASE WHEN n_blocks = 1 THEN array(0) ELSE transform(filter(sequence(0, n_blocks - 1), i -> i <> block),"
        " i -> least(i, block) * n_blocks + greatest(i, block)) END"
    )
    return dealt.withColumn("cell", F.explode(cells))
