"""Column expressions shared by the cleaning steps (all built-in Spark functions)."""

from pitlane.functions.text import (
    NULL_TOKEN,
    as_column,
    clean_text,
    int_or_null,
    is_integer_literal,
    keep_matching,
    null_sentinels,
    short_code,
    strip_zone_suffix,
)
from pitlane.functions.durations import (
    colon_time_millis,
    colon_time_seconds,
    combine_timestamp,
    lap_millis,
    millis_to_seconds,
)

__all__ = [
    "NULL_TOKEN",
    "as_column",
    "clean_text",
    "int_or_null",
    "is_integer_literal",
    "keep_matching",
    "null_sentinels",
    "short_code",
    "strip_zone_suffix",
    "colon_time_millis",
    "colon_time_seconds",
    "combine_timestamp",
    "lap_millis",
    "millis_to_seconds",
]
