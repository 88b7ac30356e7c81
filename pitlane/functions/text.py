"""Text cleaning expressions for the feed's dirty string columns.

The feed spells a missing value three ways: SQL NULL, the two characters ``\\N``
and the empty string. These helpers turn the spellings into NULL, trim and
default text, and read integers leniently -- all as JVM-side expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The feed's two-character missing-value marker (backslash, capital N).
NULL_TOKEN = "\\N"

INTEGER_LITERAL = r"^[+-]?[0-9]+$"


def as_column(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_sentinels(c: str | Column, tokens: tuple[str, ...] = (NULL_TOKEN, "")) -> Column:
    """NULL when the value is one of ``tokens`` (or already NULL), else the value."""
    col = as_column(c)
    return F.when(~col.isin(*tokens), col)


def clean_text(c: str | Column, default: str | None = None, lower: bool = False) -> Column:
    """Trimmed text; blank or NULL becomes ``default``; optionally lower-cased."""
    col = F.trim(as_column(c))
    if lower:
        col = F.lower(col)
    col = F.when(col != F.lit(""), col)
    return F.coalesce(col, F.lit(default)) if default is not None else col


def is_integer_literal(c: str | Column) -> Column:
    return as_column(c).rlike(INTEGER_LITERAL)


def int_or_null(c: str | Column, type_name: str = "int") -> Column:
    """Text read as an integer when it is an integer literal that fits, else NULL."""
    col = as_column(c)
    return F.when(is_integer_literal(col), col.try_cast(type_name))


def keep_matching(c: str | Column, pattern: str) -> Column:
    """The value when it matches the regular expression, else NULL."""
    col = as_column(c)
    return F.when(col.rlike(pattern), col)


def short_code(c: str | Column, n: int = 3) -> Column:
    """The first ``n`` characters."""
    return F.substring(as_column(c), 1, n)


def strip_zone_suffix(c: str | Column) -> Column:
    """Removes every ``Z`` (the UTC marker) from time text; missing gives ``''``."""
    return F.coalesce(F.replace(as_column(c), F.lit("Z"), F.lit("")), F.lit(""))
