"""The warehouse's declared data-quality rules (128 of them), layer by layer.

Seeds and bronze guard the inputs; silver checks the lineage enrichment and the
number history; gold checks keys, uniqueness and referential integrity of the
star schema and the value ranges of the season marts. Severity is error unless
marked warn.
"""

from __future__ import annotations

from pitlane.operators.quality import ERROR, WARN, Rule

# Allowed succession types of a team lineage era.
SUCCESSION_TYPES = ("buyout", "team_purchase", "license_transfer")

# Own id of each raw source; seasons are keyed by year.
BRONZE_OWN_IDS = {
    "circuits": "circuitid",
    "constructors": "constructorid",
    "drivers": "driverid",
    "races": "raceid",
    "results": "resultid",
    "sprint_results": "resultid",
    "qualifying": "qualifyid",
    "constructor_results": "constructorresultsid",
    "constructor_standings": "constructorstandingsid",
    "driver_standings": "driverstandingsid",
}

# Foreign ids that raw sources should carry (checked as warnings).
BRONZE_FOREIGN_IDS = {
    "races": ("circuitid",),
    "constructor_results": ("raceid", "constructorid"),
    "constructor_standings": ("raceid", "constructorid"),
    "driver_standings": ("raceid", "driverid"),
    "lap_times": ("raceid", "driverid"),
    "pit_stops": ("raceid", "driverid"),
    "qualifying": ("raceid", "driverid", "constructorid"),
    "results": ("raceid", "driverid", "constructorid"),
    "sprint_results": ("raceid", "driverid", "constructorid"),
}

FACT_KEYS = {
    "race_id": ("dim_races", "race_id"),
    "driver_id": ("dim_drivers", "driver_id"),
    "circuit_id": ("dim_circuits", "circuit_id"),
    "constructor_id": ("dim_constructors", "constructor_id"),
}
FACTS = ("fct_results", "fct_qualifying", "fct_lap_times", "fct_pit_stops")


def seed_rules() -> list[Rule]:
    rules = [
        Rule("team_lineage", "not_null", (c,), layer="seed")
        for c in ("team_lineage_id", "root_team_name", "lineage_sequence", "rebrand_year_start")
    ]
    rules.append(Rule("team_lineage", "accepted_values", ("succession_type",), layer="seed", values=SUCCESSION_TYPES))
    rules += [
        Rule("finish_status", "not_null", ("statusid",), layer="seed"),
        Rule("finish_status", "unique", ("statusid",), layer="seed"),
        Rule("finish_status", "not_null", ("status",), layer="seed"),
    ]
    return rules


def bronze_rules() -> list[Rule]:
    rules = [Rule(f"bronze_{t}", "not_null", (c,), layer="bronze") for t, c in BRONZE_OWN_IDS.items()]
    rules += [
        Rule("bronze_seasons", "not_null", ("year",), layer="bronze"),
        Rule("bronze_seasons", "unique", ("year",), layer="bronze"),
    ]
    for t, cols in BRONZE_FOREIGN_IDS.items():
        rules += [Rule(f"bronze_{t}", "not_null", (c,), WARN, layer="bronze") for c in cols]
    return rules


def silver_rules() -> list[Rule]:
    rules = [
        Rule("silver_constructors", "relationship", ("predecessor_lineage_id",), WARN, layer="silver",
             parent="team_lineage", parent_field="team_lineage_id"),
        Rule("silver_constructors", "accepted_values", ("succession_type",), layer="silver", values=SUCCESSION_TYPES),
    ]
    for flag in ("is_part_of_lineage", "is_rebrand", "is_successor_team", "is_current_name"):
        rules += [
            Rule("silver_constructors", "not_null", (flag,), layer="silver"),
            Rule("silver_constructors", "accepted_values", (flag,), layer="silver", values=(True, False)),
        ]
    rules += [Rule("silver_number_stints", "not_null", (c,), layer="silver")
              for c in ("driver_id", "driver_number", "start_date")]
    return rules


def gold_rules() -> list[Rule]:
    rules: list[Rule] = []
    for dim, key, parent in (
        ("dim_circuits", "circuit_id", "silver_circuits"),
        ("dim_constructors", "constructor_id", "silver_constructors"),
        ("dim_drivers", "driver_id", "silver_drivers"),
        ("dim_races", "race_id", "silver_races"),
    ):
        rules += [
            Rule(dim, "not_null", (key,), layer="gold"),
            Rule(dim, "unique", (key,), layer="gold"),
            Rule(dim, "relationship", (key,), layer="gold", parent=parent, parent_field=key),
        ]
    rules.append(Rule("dim_constructors", "not_null", ("team_lineage_id",), layer="gold"))
    rules.append(Rule("dim_races", "relationship", ("circuit_id",), layer="gold", parent="silver_circuits",
                      parent_field="circuit_id"))
    for fact in FACTS:
        for col, (dim, field_name) in FACT_KEYS.items():
            rules += [
                Rule(fact, "not_null", (col,), layer="gold"),
                Rule(fact, "relationship", (col,), layer="gold", parent=dim, parent_field=field_name),
            ]
    rules += [
        Rule("fct_results", "not_null", ("result_id",), layer="gold"),
        Rule("fct_results", "unique", ("result_id",), layer="gold"),
        Rule("fct_qualifying", "not_null", ("qualify_id",), layer="gold"),
        Rule("fct_qualifying", "unique", ("qualify_id",), layer="gold"),
        Rule("fct_lap_times", "unique_combination", ("race_id", "driver_id", "lap"), layer="gold"),
        Rule("fct_pit_stops", "unique_combination", ("race_id", "driver_id", "stop"), layer="gold"),
        Rule("fct_results", "not_null", ("finish_status",), layer="gold"),
    ]
    rules += constructor_mart_rules() + driver_mart_rules()
    return rules


def constructor_mart_rules() -> list[Rule]:
    t = "constructor_season_stats"
    return [
        Rule(t, "unique_combination", ("constructor_id", "year"), layer="gold"),
        Rule(t, "not_null", ("constructor_id",), layer="gold"),
        Rule(t, "not_null", ("year",), WARN, layer="gold"),
    ] + constructor_range_rules()


def constructor_range_rules() -> list[Rule]:
    t = "constructor_season_stats"
    return [
        Rule(t, "range", ("total_races",), WARN, layer="gold", low=1),
        Rule(t, "range", ("total_points",), WARN, layer="gold", low=0),
        Rule(t, "range", ("total_wins",), WARN, layer="gold", low=0, high="total_races"),
        Rule(t, "range", ("total_podiums",), WARN, layer="gold", low=0, high="total_races"),
        Rule(t, "range", ("finish_rate",), WARN, layer="gold", low=0, high=1),
        Rule(t, "range", ("best_finish",), WARN, layer="gold", low=1),
    ]


def driver_mart_rules() -> list[Rule]:
    t = "driver_season_stats"
    return (
        [Rule(t, "unique_combination", ("driver_id", "year"), layer="gold")]
        + driver_range_rules()
        + [
            Rule(t, "not_null", ("driver_id",), WARN, layer="gold"),
            Rule(t, "not_null", ("year",), WARN, layer="gold"),
        ]
    )


def driver_range_rules() -> list[Rule]:
    t = "driver_season_stats"
    return [
        Rule(t, "range", ("total_races",), ERROR, layer="gold", low=1),
        Rule(t, "range", ("avg_start_position",), ERROR, layer="gold", low=1),
        Rule(t, "range", ("avg_finish_order",), ERROR, layer="gold", low=1),
        Rule(t, "range", ("avg_qualifying_position",), ERROR, layer="gold", low=1),
        Rule(t, "range", ("total_points",), ERROR, layer="gold", low=0),
        Rule(t, "range", ("avg_points",), ERROR, layer="gold", low=0),
        Rule(t, "range", ("total_podiums",), ERROR, layer="gold", low=0, high="total_races"),
        Rule(t, "range", ("total_p1_starts",), ERROR, layer="gold", low=0, high="total_races"),
        Rule(t, "range", ("total_q3_appearances",), ERROR, layer="gold", low=0, high="total_races"),
        Rule(t, "range", ("finish_rate",), ERROR, layer="gold", low=0, high=1),
    ]


def all_rules() -> list[Rule]:
    return seed_rules() + bronze_rules() + silver_rules() + gold_rules()
