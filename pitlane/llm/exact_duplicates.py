"""Exact duplicates by naming fixed-size blocks of text, then pairs of names, with integers.

A block's name is an integer pair drawn from its content. The distinct blocks are then brought
into one order and compared: should two different blocks ever share a name, all names are drawn
again. So a name stands for one content, copies get the same name without meeting each other,
and a task that runs again gives the same names. Names of adjacent blocks are paired and named
in turn until one name is left for each document. All work is DataFrame operations.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitlane.llm.columns import unused_names
from pitlane.session import ensure_checkpoint_dir

BLOCK_CHARS = 4096


def normalised(text: Column) -> Column:
    """The text with each run of white space (space, tab to carriage return) as one space; null is empty."""
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), r"[\x20\x09-\x0D]+", " ")


def integer_name(value: Column, draw: int) -> Column:
    """Two 64-bit integers for ``value``; another ``draw`` gives others."""
    return F.struct(F.xxhash64(F.lit(2 * draw), value).alias("a"), F.xxhash64(F.lit(2 * draw + 1), value).alias("b"))


def _clash(named: DataFrame) -> bool:
    """Whether two different values of ``named(name, value)`` share a name; copies are merged before they move."""
    return bool(named.distinct().groupBy("name").count().where("count > 1").take(1))


def _paired(names: Column) -> Column:
    """Adjacent names two by two; a last one without partner is paired with null."""
    return F.transform(
        F.sequence(F.lit(0), F.greatest(F.ceil(F.size(names) / 2).cast("int"), F.lit(1)) - 1),
        lambda i: F.struct(F.get(names, 2 * i).alias("left"), F.get(names, 2 * i + 1).alias("right")),
    )


def document_names(docs: DataFrame) -> DataFrame:
    """``doc_id, text_sha256, n_blocks, name`` for each row; equal texts, and only those, agree in the last two."""
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), normalised(F.col("text")).alias("text"))
    cut = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{BLOCK_CHARS}}}"), F.lit(0))
    blocks = F.when(F.col("text") == "", F.array(F.lit(""))).otherwise(cut)
    for draw in count():
        single = texts.select(F.explode(blocks).alias("value")).select(integer_name(F.col("value"), draw).alias("name"), "value")
        if _clash(single):
            continue
        named = texts.select(
            "doc_id", F.sha2("text", 256).alias("text_sha256"), F.transform(blocks, lambda b: integer_name(b, draw)).alias("names")
        ).withColumn("n_blocks", F.size("names")).checkpoint()
        longest = named.agg(F.max("n_blocks")).first()[0] or 1
        pairs = []
        for level in range((longest - 1).bit_length()):
            named = named.withColumn("pairs", _paired(F.col("names")))
            named = named.withColumn("names", F.transform("pairs", lambda p: integer_name(p, draw))).checkpoint()
            shown = named.where(f"n_blocks > {2**level}").select(F.explode(F.arrays_zip("names", "pairs")).alias("p"))
            pairs.append(shown.select(F.col("p.names").alias("name"), F.col("p.pairs").alias("value")))
        if not any(_clash(p) for p in pairs):
            return named.select("doc_id", "text_sha256", "n_blocks", F.get("names", F.lit(0)).alias("name"))


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Groups rows of ``docs(doc_id, text, ...)`` whose texts are equal but for the kind and length of white space.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256`` for each row; ``keep_id`` is the smallest
    doc_id of the group. Null counts as an empty text, and all empty texts are equal. Rows that repeat
    both doc_id and text are all marked as kept; a row without doc_id stays only if its whole group has none.
    Other columns are not read.
    """
    named = document_names(docs)
    groups = named.groupBy("n_blocks", "name").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    return named.join(groups, ["n_blocks", "name"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def without_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, that with the smallest doc_id."""
    text, same_id, same_text, copies = unused_names(docs, "text_name", "same_id", "same_text", "copies")
    keys = [F.col("doc_id").alias(same_id), F.col("text_sha256").alias(same_text)]
    kept = exact_duplicates(docs).where("kept").groupBy(*keys).agg(F.count("*").alias(copies)).checkpoint()
    rows = docs.withColumn(text, F.sha2(normalised(F.col("text")), 256))
    rows = rows.join(kept, F.col("doc_id").eqNullSafe(F.col(same_id)) & (F.col(text) == F.col(same_text)))
    if kept.where(F.col(copies) > 1).take(1):
        rows = rows.dropDuplicates([same_id, same_text])
    return rows.select(*[F.col(f"`{c}`") for c in docs.columns])
