"""Reference SQL (DuckDB dialect) stating what each table or report returns.

Each ``<name>.sql`` file, kept beside the code of the job it describes
(``pitlane/plans``, ``pitlane/sources``, ``pitlane/streaming``), computes one table from the raw
tables, referenced by their names (``results``, ``races``, ...). A file may
build on other reference tables, listed in a ``-- uses:`` line; ``reference_sql``
inlines them as common table expressions so the text runs on the raw tables
alone. Tests compare the Spark jobs with these statements.
"""

from __future__ import annotations

import re
from importlib import resources

_USES = re.compile(r"^--\s*uses:\s*(.+)$", re.MULTILINE)
SQL_PACKAGES = ("pitlane.plans", "pitlane.sources", "pitlane.streaming")


def _files() -> dict:
    found = {}
    for pkg in SQL_PACKAGES:
        for p in resources.files(pkg).iterdir():
            if p.name.endswith(".sql"):
                found[p.name[:-4]] = p
    return found


def _text(name: str) -> str:
    return _files()[name].read_text(encoding="utf-8").strip().rstrip(";")


def available() -> list[str]:
    return sorted(_files())


def _uses(name: str) -> list[str]:
    found = _USES.search(_text(name))
    return [u.strip() for u in found.group(1).split(",") if u.strip()] if found else []


def reference_sql(name: str) -> str:
    """The self-contained statement for ``name`` over the raw tables."""
    order: list[str] = []

    def visit(n: str) -> None:
        for dep in _uses(n):
            if dep not in order:
                visit(dep)
        if n not in order:
            order.append(n)

    for dep in _uses(name):
        visit(dep)
    body = _text(name)
    if not order:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_text(d)}\n)" for d in order)
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n)"
