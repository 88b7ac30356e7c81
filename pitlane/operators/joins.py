"""Joins with an explicit, checked broadcast decision.

A side is broadcast only when a cheap bounded probe proves it small: at most
``max_rows + 1`` rows are counted, never the whole side. Beyond the bound the
join is left to Spark (sort-merge, or a runtime broadcast chosen by AQE from
the actual shuffle size).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup broadcast without further thought: a few MB of narrow rows.
DEFAULT_BROADCAST_ROWS = 100_000


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when it holds at most ``max_rows`` rows, else ``df`` unchanged."""
    probe = df.limit(max_rows + 1).count()
    return F.broadcast(df) if probe <= max_rows else df


def lookup(
    fact: DataFrame,
    dim: DataFrame,
    on: Sequence[str],
    small: bool = False,
    max_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Left join keeping every fact row; a ``small`` lookup is broadcast after a size check.

    ``dim`` must be unique on ``on`` for the fact's row count to be kept.
    """
    right = bounded_broadcast(dim, max_rows) if small else dim
    return fact.join(right, list(on), "left")


def expand_join(
    many: DataFrame,
    few: DataFrame,
    on: Sequence[str],
    max_rows: int = DEFAULT_BROADCAST_ROWS,
    salt_buckets: int = 64,
) -> DataFrame:
    """Inner join on a coarse key (say, a season) whose output is the product of both sides.

    Hashing on a coarse key would give at most one task per key value. When
    ``few`` is provably small it is broadcast, so the work follows ``many``'s
    partitioning. Otherwise every ``few`` row is copied into ``salt_buckets``
    salts and each ``many`` row takes one salt (a hash of its columns), so the
    join spreads over ``salt_buckets`` times more tasks.
    """
    probe = few.limit(max_rows + 1).count()
    if probe <= max_rows:
        return many.join(F.broadcast(few), list(on), "inner")
    salted_many = many.withColumn("__salt", F.pmod(F.xxhash64(*many.columns), F.lit(salt_buckets)))
    salts = F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1)))
    # The copies are many times larger than the estimate for ``few``, by which Spark might broadcast them.
    salted_few = few.select("*", salts.alias("__salt")).hint("merge")
    return salted_many.join(salted_few, [*on, "__salt"], "inner").drop("__salt")
