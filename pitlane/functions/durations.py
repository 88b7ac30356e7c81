"""Lap, stint and race durations held as text in the feed.

Times arrive as ``m:ss.fff`` (or ``h:mm:ss.fff``); the warehouse reads only the
first two ``:``-separated fields, as the feed's consumers always have.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pitlane.functions.text import as_column


def _field(col: Column, n: int) -> Column:
    return F.split_part(col, F.lit(":"), F.lit(n)).try_cast("double")


def colon_time_seconds(c: str | Column) -> Column:
    """``m:ss.fff`` starting with a digit -> minutes*60 + seconds (double), else NULL.

    '1:26.572' gives 86.572; '59.123' (no colon) and '1:xx' give NULL.
    """
    col = as_column(c)
    ok = col.rlike("^[0-9]") & col.contains(":")
    return F.when(ok, _field(col, 1) * F.lit(60.0) + _field(col, 2))


def colon_time_millis(c: str | Column) -> Column:
    """Text containing ``:`` -> first field*60000 + second field*1000 (unrounded double)."""
    col = as_column(c)
    return F.when(col.contains(":"), _field(col, 1) * F.lit(60000.0) + _field(col, 2) * F.lit(1000.0))


def lap_millis(millis: str | Column, display: str | Column) -> Column:
    """Lap time in ms: the feed's milliseconds when present, else parsed from ``m:ss.fff``."""
    return F.coalesce(as_column(millis).cast("double"), colon_time_millis(display))


def millis_to_seconds(c: str | Column) -> Column:
    return as_column(c) / F.lit(1000.0)


def combine_timestamp(date: str | Column, time: str | Column) -> Column:
    """Race date plus ``H:mm:ss`` time text as a zone-less timestamp; unreadable -> NULL.

    Built from the parts, so the session time zone never shifts the wall-clock value;
    out-of-range parts such as ``25:00:00`` give NULL.
    """
    d, t = as_column(date), as_column(time)
    ok = t.rlike("^[0-9]{1,2}:[0-9]{2}:[0-9]{2}$")

    def part(n: int) -> Column:
        return F.split_part(t, F.lit(":"), F.lit(n)).try_cast("int")

    # make_timestamp rolls a 60th second into the next minute; H:mm:ss text never has one.
    ok = ok & (part(3) < 60)
    stamp = F.try_make_timestamp_ntz(
        F.year(d), F.month(d), F.dayofmonth(d), part(1), part(2), part(3).cast("decimal(16,6)")
    )
    return F.when(ok, stamp)
