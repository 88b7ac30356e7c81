"""Names for helper columns beside those of a table whose columns are not known."""

from __future__ import annotations

from pyspark.sql import DataFrame


def unused_names(df: DataFrame, *names: str) -> list[str]:
    """``names``, each with underscores added until ``df`` has no column of that name in any case."""
    taken = {c.lower() for c in df.columns}
    out = []
    for name in names:
        while name.lower() in taken:
            name += "_"
        taken.add(name.lower())
        out.append(name)
    return out
