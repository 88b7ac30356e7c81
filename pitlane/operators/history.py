"""Change detection and gaps-and-islands over ordered rows.

``collapse_runs`` turns an ordered history (e.g. the car number a driver raced
with, race by race) into one row per maximal run of equal values. A value that
returns later starts a new run.

Skew: one entity may own a large share of all rows (a driver present in every race).
With ``split`` set, runs are first found inside (entity, split) slices -- e.g. one
calendar year -- whose rows never interleave with another slice's in the order,
then the per-slice run summaries (far fewer rows) are stitched per entity. The
hot entity's rows are spread over as many tasks as it has slices.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def detect_changes(df: DataFrame, keys: Sequence[str], order: Sequence[Column], value: str,
                   prev_name: str = "prev_value", flag_name: str = "changed") -> DataFrame:
    """Adds the previous value and a change flag; the first row of a key is not a change."""
    w = Window.partitionBy(*keys).orderBy(*order)
    prev = F.lag(value).over(w)
    first = F.row_number().over(w) == 1
    return df.withColumn(prev_name, prev).withColumn(
        flag_name, F.when(first, F.lit(False)).otherwise(~F.col(prev_name).eqNullSafe(F.col(value)))
    )


def number_runs(df: DataFrame, keys: Sequence[str], order: Sequence[Column], value: str,
                run_name: str = "run_id") -> DataFrame:
    """Adds a 0-based run id: the running count of value changes in key order."""
    w = Window.partitionBy(*keys).orderBy(*order)
    changed = (~F.lag(value).over(w).eqNullSafe(F.col(value))) & (F.row_number().over(w) > 1)
    frame = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn("__chg", changed.cast("int")).withColumn(
        run_name, F.sum("__chg").over(frame)
    ).drop("__chg")


def slice_runs(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, measures: dict[str, tuple[str, str | Column | None]]
) -> DataFrame:
    """Runs of equal ``value`` per key, numbered by ``run`` in ``order``; see ``collapse_runs`` for ``measures``."""

    def agg(kind: str, expr: str | Column | None, name: str) -> Column:
        if kind == "count":
            return F.count(F.lit(1)).alias(name)
        return getattr(F, kind)(expr).alias(name)

    runs = number_runs(df, keys, [F.col(c) for c in order], value, "run")
    return runs.groupBy(*keys, "run", value).agg(*[agg(k, e, n) for n, (k, e) in measures.items()])


def stitch_runs(pieces: DataFrame, keys: Sequence[str], slice_name: str, value: str, measures: dict[str, tuple[str, str | Column | None]]) -> DataFrame:
    """Joins the runs of neighbouring slices, as ``slice_runs`` found them per key and slice, where the value goes on unchanged.

    Slices follow each other in the order and runs are numbered in order within a slice, so (slice, run) orders
    the pieces. The window sees run summaries, not rows.
    """
    w = Window.partitionBy(*keys).orderBy(slice_name, "run")
    chg = (~F.lag(value).over(w).eqNullSafe(F.col(value))) & (F.row_number().over(w) > 1)
    stitched = pieces.withColumn("__chg", chg.cast("int")).withColumn(
        "__grun", F.sum("__chg").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    combine = {"count": "sum", "min": "min", "max": "max"}
    return stitched.groupBy(*keys, "__grun", value).agg(
        *[getattr(F, combine[k])(n).alias(n) for n, (k, _e) in measures.items()]
    ).select(*keys, value, *measures)


def collapse_runs(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    measures: dict[str, tuple[str, str | Column | None]],
    split: Column | None = None,
) -> DataFrame:
    """One row per maximal run of equal ``value`` per key, in ``order``.

    ``measures`` maps an output name to ``(kind, expr)`` with kind ``min``,
    ``max`` or ``count``; ``expr`` may be a struct, so "the round of the run's
    first race by (year, round)" is ``("min", struct(year, round))``.
    ``split``, when given, must be monotone in ``order`` within a key (for
    instance the calendar year of a date that leads the order).
    """
    if split is None:
        return slice_runs(df, keys, order, value, measures).select(*keys, value, *measures)
    pieces = slice_runs(df.withColumn("__slice", split), [*keys, "__slice"], order, value, measures)
    return stitch_runs(pieces, keys, "__slice", value, measures)
