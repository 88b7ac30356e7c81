"""Quality reports: missing ids, orphans, duplicate keys, range violations, the full rule run."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.operators import count_where
from pitlane.operators.quality import ERROR, WARN, Rule, evaluate
from pitlane.plans import rules as R
from pitlane.sources.tables import FEED_TABLES


def raw_missing_id_rules() -> list[Rule]:
    own = [Rule(t, "not_null", (c,), ERROR, layer="raw") for t, c in R.BRONZE_OWN_IDS.items() if t in FEED_TABLES]
    foreign = [
        Rule(t, "not_null", (c,), WARN, layer="raw")
        for t, cols in R.BRONZE_FOREIGN_IDS.items()
        if t in FEED_TABLES
        for c in cols
    ]
    return own + foreign


def raw_missing_ids(spark: SparkSession, raw: Mapping[str, DataFrame]) -> DataFrame:
    """SQL NULL identifiers in the raw tables (``\\N`` text is not NULL), one row per rule."""
    report = evaluate(spark, raw, raw_missing_id_rules())
    return report.select(
        "table_name", F.col("columns").alias("column_name"), "severity",
        F.col("failures").alias("null_count"), "status",
    )


#: Points further apart than this differ.
POINTS_TOLERANCE = 0.001


def team_points_reconciliation(published: DataFrame, results: DataFrame) -> DataFrame:
    """Races where a team's published points differ from those its cars earned, or where one side is missing.

    ``published`` are the cleaned team points per race. NULL points add 0; rows without a team are left out.
    """

    def total(rows: DataFrame, name: str) -> DataFrame:
        points = F.sum(F.coalesce("points", F.lit(0.0))).alias(name)
        return rows.where("constructor_id IS NOT NULL").groupBy("race_id", "constructor_id").agg(points)

    both = total(published, "published_points").join(total(results, "earned_points"), ["race_id", "constructor_id"], "full")
    difference = F.col("published_points") - F.col("earned_points")
    issue = (
        F.when(F.col("published_points").isNull(), "not_published")
        .when(F.col("earned_points").isNull(), "no_result")
        .when(F.abs(difference) > POINTS_TOLERANCE, "different")
    )
    return both.select(
        "race_id", "constructor_id", issue.alias("issue"), "published_points", "earned_points", difference.alias("difference")
    ).where("issue IS NOT NULL")


def fact_orphan_keys(facts: Mapping[str, DataFrame], dims: Mapping[str, DataFrame]) -> DataFrame:
    """Per fact and key column: rows and distinct values with no row in the key's dimension.

    Each fact is scanned once and its rows are counted per combination of keys. Only these counts are
    left-joined to the distinct keys of each dimension (marked), then one aggregate counts all four columns.
    """
    parts = []
    for fact_name, fact in facts.items():
        df = fact.groupBy(*R.FACT_KEYS).agg(F.count("*").alias("__rows"))
        for col, (dim_name, field_name) in R.FACT_KEYS.items():
            keys = dims[dim_name].select(F.col(field_name).alias(f"__{col}_key")).where(
                F.col(f"__{col}_key").isNotNull()
            ).distinct().withColumn(f"__{col}_hit", F.lit(True))
            df = df.join(keys, F.col(col) == F.col(f"__{col}_key"), "left")
        aggs = []
        for col in R.FACT_KEYS:
            orphan = F.col(col).isNotNull() & F.col(f"__{col}_hit").isNull()
            aggs += [
                F.coalesce(F.sum(F.when(orphan, F.col("__rows"))), F.lit(0)).alias(f"{col}__rows"),
                F.count_distinct(F.when(orphan, F.col(col))).alias(f"{col}__keys"),
            ]
        counts = df.agg(*aggs)
        rows = [
            F.struct(
                F.lit(fact_name).alias("fact_name"), F.lit(col).alias("column_name"),
                F.col(f"{col}__rows").alias("orphan_rows"), F.col(f"{col}__keys").alias("orphan_keys"),
            )
            for col in R.FACT_KEYS
        ]
        parts.append(counts.select(F.explode(F.array(*rows)).alias("x")).select("x.*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Declared unique keys of the gold tables: (table, key columns).
GOLD_UNIQUE_KEYS = (
    ("dim_circuits", ("circuit_id",)),
    ("dim_constructors", ("constructor_id",)),
    ("dim_drivers", ("driver_id",)),
    ("dim_races", ("race_id",)),
    ("fct_results", ("result_id",)),
    ("fct_qualifying", ("qualify_id",)),
    ("fct_lap_times", ("race_id", "driver_id", "lap")),
    ("fct_pit_stops", ("race_id", "driver_id", "stop")),
    ("driver_season_stats", ("driver_id", "year")),
    ("constructor_season_stats", ("constructor_id", "year")),
)


def duplicate_key_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Keys seen more than once and the rows beyond the first, per declared gold key.

    Single-column keys ignore NULLs; combinations group NULLs together.
    """
    parts = []
    for table, key in GOLD_UNIQUE_KEYS:
        df = tables[table]
        if len(key) == 1:
            df = df.where(F.col(key[0]).isNotNull())
        dup = df.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
        parts.append(
            dup.agg(
                F.count(F.lit(1)).alias("duplicate_keys"),
                F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("excess_rows"),
            ).select(F.lit(table).alias("table_name"), F.lit(",".join(key)).alias("key_columns"), "*")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def season_stats_range_violations(spark: SparkSession, driver_stats: DataFrame, team_stats: DataFrame) -> DataFrame:
    """Rows failing each declared range rule of the two season marts (NULL passes)."""
    rules = R.driver_range_rules() + R.constructor_range_rules()
    report = evaluate(
        spark, {"driver_season_stats": driver_stats, "constructor_season_stats": team_stats}, rules
    )
    return report.select(
        "table_name", F.col("columns").alias("column_name"), "severity",
        F.col("failures").alias("failing_rows"), "status",
    )


def lineage_seed_violations(lineage: DataFrame) -> DataFrame:
    """Seed rows breaking the lineage lookup's declared rules, one row per row and rule."""
    ident = ["constructor_ref", "team_lineage_id", "lineage_sequence"]

    def rows(rule: str, severity: str, cond, value) -> DataFrame:
        return lineage.where(cond).select(
            F.lit(rule).alias("rule"), F.lit(severity).alias("severity"), *ident,
            value.cast("string").alias("value"),
        )

    parts = [
        rows(f"not_null_{c}", ERROR, F.col(c).isNull(), F.lit(None))
        for c in ("team_lineage_id", "root_team_name", "lineage_sequence", "rebrand_year_start")
    ]
    parts.append(
        rows("accepted_succession_type", ERROR,
             F.col("succession_type").isNotNull() & ~F.col("succession_type").isin(*R.SUCCESSION_TYPES),
             F.col("succession_type"))
    )
    known = lineage.select(F.col("team_lineage_id").alias("__known")).where(F.col("__known").isNotNull()).distinct()
    dangling = lineage.where(F.col("predecessor_lineage_id").isNotNull()).join(
        known, F.col("predecessor_lineage_id") == F.col("__known"), "left_anti"
    )
    parts.append(
        dangling.select(
            F.lit("predecessor_exists").alias("rule"), F.lit(WARN).alias("severity"), *ident,
            F.col("predecessor_lineage_id").alias("value"),
        )
    )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quality_report(spark: SparkSession, tables: Mapping[str, DataFrame], counted: Mapping[Rule, int] | None = None) -> DataFrame:
    """All declared rules over a built warehouse (seeds, bronze, silver, gold).

    ``counted`` holds violations that were counted while the tables were written.
    """
    return evaluate(spark, tables, R.all_rules(), counted=counted)
