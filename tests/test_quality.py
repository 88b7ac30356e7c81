"""Data-quality checks: NULL semantics of each check and the declared rule set."""

from __future__ import annotations

from pitlane.operators.quality import (
    ERROR,
    ROW_KINDS,
    WARN,
    Rule,
    check_accepted_values,
    check_range,
    check_relationship,
    check_unique,
    check_unique_combination,
    evaluate,
)
from pitlane.plans import checks, rules, warehouse
from pitlane.plans.layers import Layers
from pitlane.sources.tables import SEED_TABLES
from tests.support import data_dir


def test_only_combination_check_reports_all_null_rows(spark):
    df = spark.createDataFrame([(None, None), (None, None)], "a int, b int")
    parent = spark.createDataFrame([(1,)], "a int")
    assert check_unique(df, "a").count() == 0
    assert check_unique_combination(df, ["a", "b"]).count() == 1
    assert check_relationship(df, "a", parent, "a").count() == 0
    assert check_accepted_values(df, "a", [1]).count() == 0
    assert check_range(df, "a", 0, "b").count() == 0


def test_evaluate_counts_and_statuses(spark):
    t = spark.createDataFrame([(1, 5, 3), (2, None, 3), (2, 9, 3)], "k int, v int, n int")
    parent = spark.createDataFrame([(1,)], "k int")
    report = evaluate(spark, {"t": t, "p": parent}, [
        Rule("t", "not_null", ("v",)),
        Rule("t", "unique", ("k",), WARN),
        Rule("t", "range", ("v",), ERROR, low=0, high="n"),
        Rule("t", "relationship", ("k",), parent="p", parent_field="k"),
        Rule("missing", "not_null", ("x",)),
    ])
    got = {(r["kind"], r["table_name"]): (r["failures"], r["status"]) for r in report.collect()}
    assert got[("not_null", "t")] == (1, "fail")
    assert got[("unique", "t")] == (1, "warn")
    assert got[("range", "t")] == (2, "fail")
    assert got[("relationship", "t")] == (2, "fail")
    assert got[("not_null", "missing")] == (None, "skipped")


def test_declared_rule_set_shape():
    all_rules = rules.all_rules()
    assert len(all_rules) == 128
    assert sum(r.severity == WARN for r in all_rules) == 30
    kinds = {}
    for r in all_rules:
        kinds[r.kind] = kinds.get(r.kind, 0) + 1
    assert kinds == {"not_null": 72, "unique": 8, "unique_combination": 4, "relationship": 22,
                     "accepted_values": 6, "range": 16}
    assert len(checks.raw_missing_id_rules()) == 21


def test_lineage_seed_violations(spark):
    cols = ("constructor_ref string, team_lineage_id string, root_team_name string, lineage_sequence int, "
            "rebrand_year_start int, rebrand_year_end int, predecessor_lineage_id string, succession_type string, "
            "rebrand_notes string")
    seed = spark.createDataFrame([
        ("a", "a_l", "A", 1, 1990, None, None, "buyout", None),
        ("b", "b_l", None, 1, 1990, None, "gone_l", "merger", None),
        ("c", "c_l", "C", 2, None, None, "a_l", "Buyout", None),
    ], cols)
    got = {(r["rule"], r["constructor_ref"], r["value"]) for r in checks.lineage_seed_violations(seed).collect()}
    assert got == {
        ("not_null_root_team_name", "b", None),
        ("accepted_succession_type", "b", "merger"),
        ("predecessor_exists", "b", "gone_l"),
        ("not_null_rebrand_year_start", "c", None),
        ("accepted_succession_type", "c", "Buyout"),
    }


def test_violations_counted_while_writing_equal_those_of_a_scan(spark, tmp_path):
    w = Layers(spark, data_dir("odd"))
    writer = warehouse.LayerWriter(spark, str(tmp_path), rules=rules.all_rules())
    tables = warehouse.build_layers(writer, warehouse.raw_sources(spark, w.root, w.raw), {n: w.seed(n) for n in SEED_TABLES})
    counted = checks.quality_report(spark, tables, writer.failures)
    scanned = checks.quality_report(spark, tables)
    assert sorted(map(str, counted.collect())) == sorted(map(str, scanned.collect()))
    assert set(writer.failures) == {r for r in rules.all_rules() if r.kind in ROW_KINDS and r.table in tables}
    assert sum(writer.failures.values()) > 0
    # Row rules read nothing any more: only key and relationship rules still scan tables.
    row_rules = evaluate(spark, tables, list(writer.failures), counted=writer.failures)
    assert not row_rules.inputFiles()
