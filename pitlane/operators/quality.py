"""Declarative data-quality checks.

Each check returns the violating rows or keys as a DataFrame. ``evaluate``
runs a whole rule set: row rules on one table (not-null, accepted values,
ranges) are fused into a single aggregate scan of that table, unless they were
counted while it was written (``observe_rules``); key rules
(unique, unique combination) are one grouped count each, and relationship
rules are one anti-join each. The result is one row per rule with its failure
count and a status from its severity.

NULL handling follows the usual test semantics: a NULL value passes accepted-
value, range and relationship rules; single-column uniqueness ignores NULLs,
while combinations group NULLs together.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitlane.operators.aggregate import count_where

ERROR = "error"
WARN = "warn"


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    return df.where(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values seen more than once, with their counts."""
    return df.where(F.col(column).isNotNull()).groupBy(column).count().where(F.col("count") > 1)


def check_unique_combination(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Repeated key combinations (NULLs group together), with their counts."""
    return df.groupBy(*columns).count().where(F.col("count") > 1)


def check_relationship(child: DataFrame, column: str, parent: DataFrame, field_name: str) -> DataFrame:
    """Child rows whose non-NULL key has no parent row."""
    keys = parent.select(F.col(field_name).alias("__parent_key")).where(F.col("__parent_key").isNotNull()).distinct()
    return child.where(F.col(column).isNotNull()).join(
        keys, F.col(column) == F.col("__parent_key"), "left_anti"
    )


def check_accepted_values(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Distinct values outside ``values`` with their counts; NULL passes."""
    return df.where(~F.col(column).isin(*values)).groupBy(column).count()


def _bound(b) -> Column:
    return F.col(b) if isinstance(b, str) else F.lit(b)


def range_condition(column: str, low=None, high=None) -> Column:
    """True when the value lies in [low, high]; a bound may be a literal or another column."""
    cond = F.lit(True)
    if low is not None:
        cond = cond & (F.col(column) >= _bound(low))
    if high is not None:
        cond = cond & (F.col(column) <= _bound(high))
    return cond


def check_range(df: DataFrame, column: str, low=None, high=None) -> DataFrame:
    """Rows out of bounds (inclusive); NULL values and NULL bounds pass."""
    return df.where(~range_condition(column, low, high))


@dataclass(frozen=True)
class Rule:
    """One declared test: ``kind`` is not_null, unique, unique_combination, relationship,
    accepted_values or range."""

    table: str
    kind: str
    columns: tuple[str, ...]
    severity: str = ERROR
    layer: str = ""
    values: tuple = ()
    low: object = None
    high: object = None
    parent: str | None = None
    parent_field: str | None = None
    where: str | None = None
    name: str = field(default="")

    @property
    def rule_name(self) -> str:
        if self.name:
            return self.name
        return f"{self.kind}_{self.table}_{'_'.join(self.columns)}"


REPORT_SCHEMA = T.StructType(
    [
        T.StructField("rule", T.StringType()),
        T.StructField("layer", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("columns", T.StringType()),
        T.StructField("severity", T.StringType()),
        T.StructField("failures", T.LongType()),
        T.StructField("status", T.StringType()),
    ]
)


def status_of(failures: Column, severity: Column) -> Column:
    return (
        F.when(failures.isNull(), F.lit("skipped"))
        .when(failures == 0, F.lit("pass"))
        .when(severity == F.lit(WARN), F.lit("warn"))
        .otherwise(F.lit("fail"))
    )


def _row_condition(rule: Rule) -> Column:
    """The per-row violation condition of a row rule (NULL counts as no violation)."""
    c = rule.columns[0]
    if rule.kind == "not_null":
        return F.col(c).isNull()
    if rule.kind == "accepted_values":
        return ~F.col(c).isin(*rule.values)
    if rule.kind == "range":
        return ~range_condition(c, rule.low, rule.high)
    raise ValueError(rule.kind)


ROW_KINDS = ("not_null", "accepted_values", "range")


def _failures(rule: Rule) -> Column:
    """Aggregate that counts the rows violating a row rule."""
    cond = _row_condition(rule)
    return count_where(cond & F.expr(rule.where) if rule.where else cond)


def observe_rules(df: DataFrame, rules: Sequence[Rule]) -> tuple[DataFrame, Observation | None]:
    """``df``, with the violations of its row rules counted by whatever action runs on it first; other rules are ignored.

    ``observed_failures`` waits for that action. Each task's count is taken once, with the result that the task delivers, also
    if tasks are repeated.
    """
    own = [r for r in rules if r.kind in ROW_KINDS]
    if not own:
        return df, None
    observation = Observation()
    return df.observe(observation, *[_failures(r).alias(f"r{i}") for i, r in enumerate(own)]), observation


def observed_failures(observation: Observation | None, rules: Sequence[Rule]) -> dict[Rule, int]:
    """Violations of each row rule in ``rules``, the list that ``observe_rules`` was given."""
    own = [r for r in rules if r.kind in ROW_KINDS]
    return {r: observation.get[f"r{i}"] for i, r in enumerate(own)}


def _filtered(df: DataFrame, rule: Rule) -> DataFrame:
    return df.where(F.expr(rule.where)) if rule.where else df


def evaluate(
    spark: SparkSession, tables: Mapping[str, DataFrame], rules: Sequence[Rule], fuse: bool = True,
    counted: Mapping[Rule, int] | None = None,
) -> DataFrame:
    """Runs ``rules`` over ``tables`` and returns one report row per rule.

    Rules on a table missing from ``tables`` are reported as skipped. Those in ``counted`` have their number of violations
    already and read nothing.
    """
    counted = counted or {}
    parts: list[DataFrame] = []

    def meta(rule: Rule) -> list[Column]:
        return [
            F.lit(rule.rule_name).alias("rule"),
            F.lit(rule.layer).alias("layer"),
            F.lit(rule.table).alias("table_name"),
            F.lit(rule.kind).alias("kind"),
            F.lit(",".join(rule.columns)).alias("columns"),
            F.lit(rule.severity).alias("severity"),
        ]

    skipped = [r for r in rules if r.table not in tables or (r.parent and r.parent not in tables)]
    live = [r for r in rules if r not in skipped and r not in counted]
    known = [
        F.struct(*meta(r), F.lit(counted[r]).cast("bigint").alias("failures")) for r in rules if r not in skipped and r in counted
    ]
    if known:
        parts.append(spark.range(1).select(F.explode(F.array(*known)).alias("x")).select("x.*"))

    by_table: dict[str, list[Rule]] = {}
    for r in live:
        if r.kind in ROW_KINDS:
            by_table.setdefault(r.table, []).append(r)
    for table, trs in by_table.items():
        df = tables[table]
        counts = df.agg(*[_failures(r).alias(f"r{i}") for i, r in enumerate(trs)])
        stacked = [
            F.struct(*meta(r), F.col(f"r{i}").cast("bigint").alias("failures")) for i, r in enumerate(trs)
        ]
        parts.append(counts.select(F.explode(F.array(*stacked)).alias("x")).select("x.*"))

    # Relationship rules without a row filter are fused per child table: one scan,
    # its rows counted per combination of keys, and only these counts joined to each parent.
    fused = [r for r in live if r.kind == "relationship" and not r.where] if fuse else []
    by_child: dict[str, list[Rule]] = {}
    for r in fused:
        by_child.setdefault(r.table, []).append(r)
    for table, rrs in by_child.items():
        columns = list(dict.fromkeys(r.columns[0] for r in rrs))
        df = tables[table].groupBy(*columns).agg(F.count("*").alias("__rows"))
        aggs = []
        for i, r in enumerate(rrs):
            keys = tables[r.parent].select(F.col(r.parent_field or r.columns[0]).alias(f"__k{i}")).where(
                F.col(f"__k{i}").isNotNull()
            ).distinct().withColumn(f"__hit{i}", F.lit(True))
            df = df.join(keys, F.col(r.columns[0]) == F.col(f"__k{i}"), "left")
            orphan = F.col(r.columns[0]).isNotNull() & F.col(f"__hit{i}").isNull()
            aggs.append(F.coalesce(F.sum(F.when(orphan, F.col("__rows"))), F.lit(0)).alias(f"r{i}"))
        counts = df.agg(*aggs)
        stacked = [F.struct(*meta(r), F.col(f"r{i}").cast("bigint").alias("failures")) for i, r in enumerate(rrs)]
        parts.append(counts.select(F.explode(F.array(*stacked)).alias("x")).select("x.*"))

    for r in live:
        if r.kind in ROW_KINDS or r in fused:
            continue
        df = _filtered(tables[r.table], r)
        if r.kind == "unique":
            bad = check_unique(df, r.columns[0])
        elif r.kind == "unique_combination":
            bad = check_unique_combination(df, list(r.columns))
        elif r.kind == "relationship":
            bad = check_relationship(df, r.columns[0], tables[r.parent], r.parent_field or r.columns[0])
        else:
            raise ValueError(r.kind)
        parts.append(bad.agg(F.count(F.lit(1)).cast("bigint").alias("failures")).select(*meta(r), "failures"))

    for r in skipped:
        parts.append(spark.range(1).select(*meta(r), F.lit(None).cast("bigint").alias("failures")))

    if not parts:
        return spark.createDataFrame([], REPORT_SCHEMA)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("status", status_of(F.col("failures"), F.col("severity")))
