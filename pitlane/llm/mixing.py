"""Mixing of sources to target weights by repeating or thinning out documents.

Sizes are added up per source, each source gets a repetition rate, and a document is taken as
often as the whole part of its source's rate says, plus once more with the probability of the
fraction, drawn from a hash of its id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitlane.operators.joins import bounded_broadcast
from pitlane.session import ensure_checkpoint_dir

WEIGHTS = (1, 2, 3)
MOST_REPEATS = 3
#: Draws tried for each source; the one that comes nearest to the target is used.
DRAWS = 32


def source_targets(sizes: DataFrame, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """``source, source_size, target`` from ``sizes(source, size)``: all sizes, shared out by weight.

    Sources in the order of their names (null last) weigh 1, 2, 3, 1, ... A target above
    ``most_repeats`` times its source's size is cut to that, and the excess goes to the others by
    weight until none is above. There is one row per source, so their order needs no more than that.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weights = F.array(*[F.lit(float(w)) for w in WEIGHTS])
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = sources.withColumn("weight", F.get(weights, F.pmod(place, F.lit(len(WEIGHTS))))).checkpoint()
    # A source is cut when the shared level (words per unit of weight) passes its cap. The level only
    # rises as sources are cut, so each turn settles at least one source or ends.
    cap = F.lit(float(most_repeats)) * F.col("source_size")
    level = -1.0
    while True:
        is_cut = F.lit(level) * F.col("weight") >= cap
        sums = sources.agg(
            F.sum("source_size").alias("total"), F.sum(F.when(is_cut, cap)).alias("cut"), F.sum(F.when(~is_cut, F.col("weight"))).alias("open")
        ).first()
        if not sums["open"]:
            break
        raised = (float(sums["total"]) - (sums["cut"] or 0.0)) / sums["open"]
        if raised <= level:
            break
        level = raised
    return sources.select("source", "source_size", F.least(F.lit(level) * F.col("weight"), cap).alias("target"))


def _drawn(draw: F.Column) -> F.Column:
    """A number from 0 to 1 for each document and draw, the same in every run."""
    return F.pmod(F.xxhash64("doc_id", draw), F.lit(1 << 53)) / F.lit(float(1 << 53))


def source_rates(sizes: DataFrame) -> DataFrame:
    """``source, source_size, target, rate, draw`` from ``sizes(doc_id, source, size)``."""
    targets = source_targets(sizes)
    rates = targets.withColumn("rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(1.0))
    rates = rates.checkpoint()
    more = [
        F.sum(F.when(_drawn(F.lit(d)) < F.col("rate") - F.floor("rate"), F.col("size")).otherwise(0)).alias(f"d{d}") for d in range(DRAWS)
    ]
    taken = sizes.join(bounded_broadcast(rates.withColumnRenamed("source", "of")), F.col("source").eqNullSafe(F.col("of"))).groupBy("source").agg(*more)
    missing = F.col("target") - F.floor("rate") * F.col("source_size")
    off = F.least(*[F.struct(F.abs(F.col(f"d{d}") - missing).alias("off"), F.lit(d).alias("draw")) for d in range(DRAWS)])
    chosen = taken.withColumnRenamed("source", "of").join(rates, F.col("source").eqNullSafe(F.col("of")))
    return chosen.select("source", "source_size", "target", "rate", off["draw"].alias("draw")).checkpoint()


def repetitions(docs: DataFrame) -> DataFrame:
    """All rows and columns of ``docs`` with ``_size, _source_size, _target`` and ``_copies``, the times the mix takes a row.

    A document's size is its number of words. Null and blank texts have size 0 and, being free, are
    taken by the rate of their source too; a source without any word is taken once. Null is a source
    of its own. Rows that repeat a doc_id are drawn alike.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    size = F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    sizes = docs.select("doc_id", F.col("source").cast("string").alias("source"), size.alias("size")).checkpoint()
    rates = source_rates(sizes).select(
        F.col("source").alias("_source"), F.col("source_size").alias("_source_size"), F.col("target").alias("_target"), "rate", "draw"
    )
    rates = rates.select("_source", "_source_size", "_target", F.col("rate").alias("_rate"), F.col("draw").alias("_draw"))
    # One row a source: as a broadcast, it spares the texts a move that would put a large source into one task.
    joined = docs.withColumn("_size", size).join(bounded_broadcast(rates), F.col("source").cast("string").eqNullSafe(F.col("_source")))
    once_more = (_drawn(F.col("_draw")) < F.col("_rate") - F.floor("_rate")).cast("int")
    return joined.withColumn("_copies", (F.floor("_rate") + once_more).cast("int")).drop("_source", "_rate", "_draw")


def mix_plan(docs: DataFrame) -> DataFrame:
    """``doc_id, size, source_size, target, taken``: how many words of each document the mix takes, repeats counted."""
    return repetitions(docs.select("doc_id", "text", "source")).select(
        "doc_id", F.col("_size").alias("size"), F.col("_source_size").alias("source_size"), F.col("_target").alias("target"),
        (F.col("_size") * F.col("_copies")).alias("taken"),
    )


def mixed(docs: DataFrame) -> DataFrame:
    """The mix itself: every row of ``docs`` as often as it is taken, with the columns of ``docs``."""
    rows = docs.select("doc_id", "text", "source", F.struct("*").alias("row"))  # its columns may have any names
    taken = repetitions(rows).where("_copies > 0").select("row", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
    return taken.select("row.*")
