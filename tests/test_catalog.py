"""Tables in the catalog: raw slices, and warehouse layers in schemas of their own."""

from __future__ import annotations

import pytest

from pitlane.plans import warehouse
from pitlane.plans.layers import Layers
from pitlane.sources.tables import FEED_TABLES, SEED_TABLES, table_path
from tests.support import data_dir


def slices(spark, rounds, columns=("1 AS id",)):
    return spark.createDataFrame([("2020", r) for r in rounds], "season string, race_round int").selectExpr(*columns, "season", "race_round")


def created(spark, table):
    return next(r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect() if r.col_name == "Created Time")


def test_layers_live_in_their_schemas_and_raw_databases_stay_apart(spark, tmp_path):
    def build(scale, database, folder):
        w = Layers(spark, data_dir(scale))
        paths = {name: table_path(w.root, name) for name in FEED_TABLES}
        rows = warehouse.warehouse_in_catalog(spark, paths, {n: w.seed(n) for n in SEED_TABLES}, database, str(tmp_path / folder)).collect()
        return {(r.schema_name, r.table_name): r.row_count for r in rows}

    first = build("sf0.001", "racing_one", "one")
    assert len(first) == 40 and {s for s, _ in first} == {"racing_one", "seeds", "bronze", "silver", "gold"}
    spark.range(7).write.option("path", str(tmp_path / "mine")).saveAsTable("gold.mine")
    second = build("odd", "racing_two", "two")
    assert {t for s, t in second if s == "gold"} == {t for s, t in first if s == "gold"}
    assert spark.table("racing_one.results").count() == first["racing_one", "results"]
    assert spark.table("gold.fct_results").count() == second["gold", "fct_results"]
    assert spark.table("gold.mine").count() == 7
    assert not [t.name for t in spark.catalog.listTables("silver") if t.name.startswith("writing_")]


def test_laps_join_results_without_moving_rows(spark, tmp_path):
    w = Layers(spark, data_dir("sf0.01"))
    writer = warehouse.CatalogWriter(spark, str(tmp_path), buckets=5)
    stored = writer.put_all("silver", {"silver_lap_times": w.silver_lap_times, "silver_results": w.silver_results})
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        teams = stored["silver_results"].select("race_id", "driver_id", "constructor_id")
        joined = stored["silver_lap_times"].join(teams, ["race_id", "driver_id"], "left")
        plan = spark._jvm.PythonSQLUtils.explainString(joined._jdf.queryExecution(), "simple")
        assert "SortMergeJoin" in plan and "Exchange" not in plan
        assert joined.count() == w.silver_lap_times.count()
        known = w.silver_lap_times.join(w.silver_results, ["race_id", "driver_id"]).count()
        assert joined.where("constructor_id IS NOT NULL").count() <= known
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
