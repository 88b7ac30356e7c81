"""Which beginnings conversations share, as a tree of turns with totals for every branch.

Each distinct sequence of first turns is a node. It is named by two integers drawn from its turns, so that equal beginnings
get one name without meeting each other, also in two corpora. Totals of a branch are added up in bands of depth: each node adds
to its ancestors within its band only, then the tops of the bands, as a smaller tree of their own, pass their totals on to
the band above. So a node is copied at most twice ``BAND`` times on each level, and the number of levels grows with the logarithm of the depth.
Long conversations are numbered and named in blocks, which lie in different tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitlane.session import ensure_checkpoint_dir

BAND = 8
TURN_BLOCK_BITS = 6
ID_BLOCK_BITS = 12
NODE = ["node_high", "node_low"]


def _earlier(block: str) -> Window:
    """A conversation's blocks before the present one."""
    return Window.partitionBy("conv_id").orderBy(block).rowsBetween(Window.unboundedPreceding, -1)


def numbered_turns(turns: DataFrame) -> DataFrame:
    """``conv_id, depth, role, text``: the turns of each conversation counted from 1 in order of ``turn``, null first.

    Turns with the same number stand in order of role and text. A null role or text is an empty one.
    Rows without conv_id belong to no conversation and are left out.
    """
    empty = F.lit("")
    rows = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"),
    )
    rows = rows.withColumn("block", F.coalesce(F.shiftright("turn", TURN_BLOCK_BITS), F.lit(-(1 << 62))))
    sizes = rows.groupBy("conv_id", "block").agg(F.count("*").alias("size"))
    starts = sizes.select("conv_id", "block", F.coalesce(F.sum("size").over(_earlier("block")), F.lit(0)).alias("before"))
    order = Window.partitionBy("conv_id", "block").orderBy(F.asc_nulls_first("turn"), "role", "text")
    return rows.join(starts, ["conv_id", "block"]).select("conv_id", (F.col("before") + F.row_number().over(order)).alias("depth"), "role", "text")


def _turn_hash(part: int) -> Column:
    """One of two integers for a turn at its place in the conversation."""
    turn = F.sha2(F.concat_ws(":", "depth", F.length("role"), "role", "text"), 256)
    return F.conv(F.substring(turn, 16 * part + 1, 16), 16, -10).cast("long")


def _paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The node that each conversation is at after each of its turns, and before the first."""
    steps = numbered_turns(turns).select("conv_id", "depth", _turn_hash(0).alias("high"), _turn_hash(1).alias("low"), F.octet_length("text").cast("long").alias("n_bytes"))
    zero = F.lit(0).cast("long")
    starts = conversations.select("conv_id", *[zero.alias(c) for c in ("depth", "high", "low", "n_bytes")])
    steps = steps.unionByName(starts).withColumn("band", F.floor(F.col("depth") / BAND))
    bands = steps.groupBy("conv_id", "band").agg(F.bit_xor("high").alias("high"), F.bit_xor("low").alias("low"))
    before = bands.select("conv_id", "band", *[F.coalesce(F.bit_xor(c).over(_earlier("band")), zero).alias(f"before_{c}") for c in ("high", "low")])
    so_far = Window.partitionBy("conv_id", "band").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    named = steps.join(before, ["conv_id", "band"]).select(
        "conv_id", "depth", "n_bytes", "high", "low", *[F.col(f"before_{c}").bitwiseXOR(F.bit_xor(c).over(so_far)).alias(f"node_{c}") for c in ("high", "low")]
    )
    return named.select(
        "conv_id", "depth", "n_bytes", *NODE, *[F.col(f"node_{c}").bitwiseXOR(F.col(c)).alias(f"parent_{c}") for c in ("high", "low")]
    ).checkpoint()


def _branch_totals(nodes: DataFrame, paths: DataFrame, deepest: int, values: list[str]) -> DataFrame:
    """Sums of ``values`` over the branch below each node, itself included.

    ``conv_id`` of a node is any conversation that passes it; the path of that one leads to its ancestors.
    """
    sums = [F.sum(v).alias(v) for v in values]
    band = F.floor(F.col("depth") / BAND)
    above = paths.select("conv_id", band.alias("band"), F.col("depth").alias("top"), *NODE)
    within = nodes.select("conv_id", band.alias("band"), "depth", *values).join(above, ["conv_id", "band"]).where("top <= depth").groupBy(*NODE).agg(*sums)
    if deepest < BAND:
        return within
    within = within.checkpoint()
    tops, top_paths = (df.where(F.col("depth") % BAND == 0).withColumn("depth", band) for df in (nodes.select("conv_id", "depth", *NODE), paths))
    complete = _branch_totals(tops.join(within, NODE), top_paths, deepest // BAND, values)
    lower = tops.where("depth > 0").join(complete, NODE).select("conv_id", (F.col("depth") - 1).alias("band"), *values)
    return within.unionByName(lower.join(above, ["conv_id", "band"]).select(*NODE, *values)).groupBy(*NODE).agg(*sums)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The tree of all beginnings in ``turns(conv_id, turn, role, text, ...)``, and the node where each conversation ends.

    The first table has a row for each node: ``node_high, node_low`` (its name), ``conv_id`` (smallest of the conversations that
    begin so), ``depth`` (turns), ``parent_conv_id`` (null for the root), ``n_convs``, ``n_children``, ``n_leaves`` (nodes
    without children in its branch) and ``saved_tokens``: bytes of text that need not be processed again if each node's last turn
    is processed once, over the whole branch. The second has ``conv_id, node_high, node_low``.

    ``conversations(conv_id, ...)`` may name conversations without turns; they end at the root. Order and nulls are those of
    ``numbered_turns``. Without any conversation both tables are empty. Other columns are not read.
    """
    ensure_checkpoint_dir(turns.sparkSession)
    ids = turns.select(F.col("conv_id").cast("long").alias("conv_id"))
    if conversations is not None:
        ids = ids.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")))
    paths = _paths(turns, ids.where("conv_id IS NOT NULL").distinct())
    parent = ["parent_high", "parent_low"]
    nodes = paths.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.count("*").alias("n_convs"), *[F.min(c).alias(c) for c in parent], F.min("n_bytes").alias("n_bytes")
    )
    children = nodes.where("depth > 0").groupBy(*[F.col(p).alias(n) for p, n in zip(parent, NODE, strict=True)]).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, NODE, "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))).checkpoint()
    own = nodes.select(
        "conv_id", "depth", *NODE, F.when(F.col("n_children") == 0, 1).otherwise(0).cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("n_bytes")).alias("saved_tokens")
    )
    deepest = nodes.agg(F.max("depth")).first()[0] or 0
    totals = _branch_totals(own, paths, deepest, ["n_leaves", "saved_tokens"])
    # A node with very many children is one key here; Spark's skew handling splits their side of the join.
    parents = nodes.select(*[F.col(n).alias(p) for p, n in zip(parent, NODE, strict=True)], F.col("conv_id").alias("parent_conv_id"), F.lit(True).alias("inner"))
    linked = nodes.withColumn("inner", F.col("depth") > 0).join(parents, [*parent, "inner"], "left")
    tree = linked.join(totals, NODE).select(*NODE, "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")
    last = paths.groupBy("conv_id").agg(F.max("depth").alias("depth"))
    return tree, paths.join(last, ["conv_id", "depth"]).select("conv_id", *NODE)


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of each node's joined ids; a node's pieces follow each other, in any number of batches."""
    node, digest = None, None
    for batch in batches:
        done = []
        for *name, ids in batch[[*NODE, "ids"]].itertuples(index=False, name=None):
            if name == node:
                digest.update(b",")
            else:
                if node is not None:
                    done.append((*node, digest.hexdigest()))
                node, digest = name, hashlib.sha256()
            digest.update(ids.encode())
        yield pd.DataFrame(done, columns=[*NODE, "ends_sha256"])
    if node is not None:
        yield pd.DataFrame([(*node, digest.hexdigest())], columns=[*NODE, "ends_sha256"])


def with_end_digests(nodes: DataFrame, ends: DataFrame) -> DataFrame:
    """Adds ``ends_sha256``: SHA-256 of the ids of all conversations that end at a node, ascending and joined by commas.

    Ids are first joined in blocks of neighbouring ones, so that a node where very many end sends few rows to the task that hashes them.
    """
    joined = F.array_join(F.array_sort(F.collect_set("conv_id")).cast("array<string>"), ",")
    blocks = ends.groupBy(*NODE, F.shiftright("conv_id", ID_BLOCK_BITS).alias("block")).agg(joined.alias("ids"))
    hashed = blocks.repartition(*NODE).sortWithinPartitions(*NODE, "block").mapInPandas(_digests, "node_high long, node_low long, ends_sha256 string")
    return nodes.join(hashed, NODE, "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)))
