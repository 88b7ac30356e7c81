"""One row per key under a total order.

Reloaded feed records repeat a key with a later ``_loaded_at``. The survivor is
the newest load; remaining ties are broken by every other column ascending with
NULLs last, so the result never depends on partitioning or arrival order.

Spark plans ``row_number() == 1`` as a partial ``WindowGroupLimit`` before the
shuffle and a final one after it: each map task forwards at most one row per key,
so a key repeated millions of times costs no more shuffle than a key seen once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RN = "__pitlane_rn"


def total_order(
    df: DataFrame,
    keys: Sequence[str],
    newest: str | None = "_loaded_at",
    first: Sequence[Column] = (),
) -> list[Column]:
    """``first`` columns, then newest load first, then the other columns ascending, NULLs last."""
    order = list(first)
    if newest and newest in df.columns:
        order.append(F.col(newest).desc_nulls_last())
    skip = set(keys) | ({newest} if newest else set())
    order += [F.col(c).asc_nulls_last() for c in df.columns if c not in skip]
    return order


def deduplicate(
    df: DataFrame,
    keys: Sequence[str],
    newest: str | None = "_loaded_at",
    order: Sequence[Column] | None = None,
) -> DataFrame:
    """Keep the first row of each key (NULL keys form one group) by ``order``.

    ``order`` defaults to :func:`total_order`.
    """
    order = list(order) if order is not None else total_order(df, keys, newest)
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(_RN, F.row_number().over(w)).where(F.col(_RN) == 1).drop(_RN)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Top row per key by an explicit order (e.g. several descending columns)."""
    return deduplicate(df, keys, newest=None, order=order)
