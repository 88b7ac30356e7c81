"""Domain-neutral DataFrame operators: de-duplication, run history, lookups, aggregates, checks."""

from pitlane.operators.dedup import deduplicate, latest_per_key, total_order
from pitlane.operators.history import collapse_runs, detect_changes, number_runs
from pitlane.operators.joins import bounded_broadcast, lookup
from pitlane.operators.aggregate import count_where, rate_where

__all__ = [
    "deduplicate",
    "latest_per_key",
    "total_order",
    "collapse_runs",
    "detect_changes",
    "number_runs",
    "bounded_broadcast",
    "lookup",
    "count_where",
    "rate_where",
]
