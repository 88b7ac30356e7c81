"""Conditional counts and rates as plain aggregate expressions (partial-aggregation friendly)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def count_where(condition: Column) -> Column:
    """Rows meeting ``condition``; a NULL condition counts 0 and an empty group gives 0."""
    return F.count(F.when(condition, F.lit(1)))


def rate_where(condition: Column) -> Column:
    """Share of the group's rows meeting ``condition`` (double)."""
    return count_where(condition) / F.count(F.lit(1)).cast("double")
