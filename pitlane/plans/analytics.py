"""Racing reports built on the silver and gold tables.

All of them are aggregations, windows over fine-grained keys (race and driver),
or joins on keys unique on one side. Aggregates run partially before each
shuffle, so a driver who owns a large share of all laps adds work to many map
tasks rather than to one reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitlane.functions import NULL_TOKEN, lap_millis
from pitlane.operators import count_where, total_order
from pitlane.session import ensure_checkpoint_dir

OUTLIER_FACTOR = 1.5
HEAVY_HITTER_SHARE = 0.01
#: Rounds of a season whose championship tables are ranked together, by one task.
ROUNDS_PER_STRETCH = 64
#: Tasks that rank all stretches, at most: Spark's driver keeps the state of every task.
RANKING_TASKS = 1000


def with_lap_ms(laps: DataFrame) -> DataFrame:
    """Cleaned laps with ``lap_ms``: the feed's milliseconds, else parsed from the lap time."""
    return laps.withColumn("lap_ms", lap_millis("milliseconds", "time_display"))


def _results_with_season(results: DataFrame, races: DataFrame) -> DataFrame:
    return results.join(races.select("race_id", "year", "round"), "race_id", "left")


def driver_career_totals(results: DataFrame, races: DataFrame) -> DataFrame:
    """Career totals per driver over all seasons (race results only)."""
    r = _results_with_season(results, races)
    return r.groupBy("driver_id").agg(
        F.count_distinct("year").alias("seasons"),
        F.count(F.lit(1)).alias("races"),
        count_where(F.col("finish_order") == 1).alias("wins"),
        count_where(F.col("finish_order") <= 3).alias("podiums"),
        F.sum("points").alias("points"),
        F.min("finish_order").alias("best_finish"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    )


def race_lap_summary(laps: DataFrame) -> DataFrame:
    """Per race and driver: laps, timed laps, best and mean lap, lap of the best, final position."""
    timed = with_lap_ms(laps)
    best = F.min(F.when(F.col("lap_ms").isNotNull(), F.struct("lap_ms", "lap")))
    return timed.groupBy("race_id", "driver_id").agg(
        F.count(F.lit(1)).alias("laps"),
        F.count("lap_ms").alias("timed_laps"),
        F.min("lap_ms").alias("best_lap_ms"),
        F.avg("lap_ms").alias("mean_lap_ms"),
        best.getField("lap").alias("best_lap"),
        F.max_by("position", "lap").alias("final_position"),
    )


def _result_team(results: DataFrame) -> DataFrame:
    return results.select("race_id", "driver_id", "constructor_id")


def pit_stop_summary(stops: DataFrame, results: DataFrame) -> DataFrame:
    """Per race and team (from the race result; NULL teams group together): stop statistics."""
    s = stops.join(_result_team(results), ["race_id", "driver_id"], "left")
    return s.groupBy("race_id", "constructor_id").agg(
        F.count(F.lit(1)).alias("stops"),
        F.count_distinct("driver_id").alias("cars"),
        F.sum("milliseconds").cast("bigint").alias("total_ms"),
        F.avg("milliseconds").alias("mean_ms"),
        F.min("milliseconds").alias("fastest_ms"),
    )


def qualifying_vs_finish(qualifying: DataFrame, results: DataFrame, races: DataFrame) -> DataFrame:
    """Places gained from qualifying position to finishing order, per driver and season."""
    q = qualifying.where(F.col("qualifying_position").isNotNull()).select(
        "race_id", "driver_id", "qualifying_position"
    )
    r = results.where(F.col("finish_order").isNotNull()).select("race_id", "driver_id", "finish_order")
    pairs = q.join(r, ["race_id", "driver_id"], "inner").join(races.select("race_id", "year"), "race_id", "left")
    gain = F.col("qualifying_position") - F.col("finish_order")
    return pairs.withColumn("gain", gain).groupBy("driver_id", "year").agg(
        F.count(F.lit(1)).alias("races"),
        F.avg("gain").alias("avg_gain"),
        F.max("gain").alias("best_gain"),
        F.min("gain").alias("worst_gain"),
    )


def teammate_head_to_head(results: DataFrame, races: DataFrame) -> DataFrame:
    """Finishing record between drivers of one team in the same races, per season.

    Teammates pair up within (race, team); a team fields a handful of cars per
    race, so the self-join emits a few rows per (race, team) group.
    """
    cars = results.where(F.col("constructor_id").isNotNull()).select(
        "race_id", "constructor_id", "driver_id", "finish_order"
    )
    a = cars.select("race_id", "constructor_id", F.col("driver_id").alias("driver_a"),
                    F.col("finish_order").alias("order_a"))
    b = cars.select("race_id", "constructor_id", F.col("driver_id").alias("driver_b"),
                    F.col("finish_order").alias("order_b"))
    pairs = a.join(b, ["race_id", "constructor_id"], "inner").where(F.col("driver_a") < F.col("driver_b"))
    pairs = pairs.join(races.select("race_id", "year"), "race_id", "left")
    return pairs.groupBy("year", "constructor_id", "driver_a", "driver_b").agg(
        F.count(F.lit(1)).alias("shared_races"),
        count_where(F.col("order_a") < F.col("order_b")).alias("a_ahead"),
        count_where(F.col("order_b") < F.col("order_a")).alias("b_ahead"),
    )


def circuit_lap_records(laps: DataFrame, races: DataFrame) -> DataFrame:
    """Fastest timed lap per circuit; ties go to the earliest year, round, driver id, lap."""
    timed = with_lap_ms(laps).where(F.col("lap_ms").isNotNull())
    located = timed.join(
        races.where(F.col("circuit_id").isNotNull()).select("race_id", "circuit_id", "year", "round"),
        "race_id",
        "inner",
    )
    best = F.min(F.struct("lap_ms", "year", "round", "driver_id", "lap", "race_id")).alias("best")
    return located.groupBy("circuit_id").agg(best).select(
        "circuit_id",
        F.col("best.lap_ms").alias("best_lap_ms"),
        F.col("best.driver_id").alias("driver_id"),
        F.col("best.race_id").alias("race_id"),
        F.col("best.year").alias("year"),
        F.col("best.lap").alias("lap"),
    )


def _standings(results: DataFrame, races: DataFrame, who: str, scheduled: bool) -> DataFrame:
    """Cumulative season points, wins and position of each ``who`` after every race.

    ``scheduled`` keeps races without results, after which the table stands as before.

    One running window per (season, ``who``) gives the totals after each of the entrant's rounds, which stand until its next
    one. The table after a race holds every entrant of the season so far, so the result has far more rows than the inputs.
    Only the totals are shuffled, to the stretch of the season in which they stand; there they meet its races and are ranked.
    """
    after = races.where(F.col("year").isNotNull() & F.col("round").isNotNull()).select("race_id", "year", "round")
    named = results.where(F.col(who).isNotNull())
    # One shuffle by (season, entrant) serves the per-round totals and the running-total
    # window below; a group holds one entrant's results of one season.
    rr = named.join(after, "race_id", "inner").repartition("year", who)
    per_round = rr.groupBy("year", "round", who).agg(
        F.sum("points").alias("pts"), count_where(F.col("finish_order") == 1).alias("w")
    )
    by_round = Window.partitionBy("year", who).orderBy("round")
    running = by_round.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = per_round.select(
        "year", who, F.col("round").alias("since"), F.lead("round").over(by_round).alias("until"),
        F.sum("pts").over(running).alias("points"), F.sum("w").over(running).alias("wins"),
    )
    listed = after if scheduled else after.join(named.select("race_id").distinct(), "race_id", "left_semi")
    nth_round = F.dense_rank().over(Window.partitionBy("year").orderBy("round"))
    listed = listed.withColumn("stretch", F.floor((nth_round - 1) / ROUNDS_PER_STRETCH))
    stretches = listed.groupBy("year", "stretch").agg(F.min("round").alias("first"), F.max("round").alias("last"))
    # The tasks follow from the stretches, whatever the size of the totals: each total becomes a row per race.
    tasks = min(max(1, stretches.count()), RANKING_TASKS)
    stands = (F.col("since") <= F.col("last")) & (F.col("until").isNull() | (F.col("until") > F.col("first")))
    standing = totals.join(F.broadcast(stretches), "year").where(stands).drop("first", "last").repartition(tasks, "year", "stretch")
    table = standing.join(listed.repartition(tasks, "year", "stretch"), ["year", "stretch"]).where(
        (F.col("since") <= F.col("round")) & (F.col("until").isNull() | (F.col("round") < F.col("until")))
    )
    rank = Window.partitionBy("year", "stretch", "race_id").orderBy(
        F.col("points").desc_nulls_last(), F.col("wins").desc(), F.col(who).asc()
    )
    return table.withColumn("position", F.row_number().over(rank)).select(
        "race_id", "year", "round", who, "points", "wins", "position"
    )


def driver_standings_from_results(results: DataFrame, races: DataFrame) -> DataFrame:
    """The drivers' table after every race that has results."""
    return _standings(results, races, "driver_id", scheduled=False)


def constructor_standings_from_results(results: DataFrame, races: DataFrame) -> DataFrame:
    """The teams' table after every race of the calendar, scheduled ones included."""
    return _standings(results, races, "constructor_id", scheduled=True)


def car_number_conflicts(results: DataFrame) -> DataFrame:
    """Races where two or more drivers carried the same car number (exact text)."""
    numbered = results.where(F.col("number").isNotNull() & ~F.col("number").isin(NULL_TOKEN, ""))
    return (
        numbered.groupBy("race_id", "number")
        .agg(
            F.count_distinct("driver_id").alias("driver_count"),
            F.min("driver_id").alias("min_driver_id"),
            F.max("driver_id").alias("max_driver_id"),
        )
        .where(F.col("driver_count") >= 2)
    )


def lap_position_changes(laps: DataFrame) -> DataFrame:
    """Places gained and lost lap to lap, and the net change, per race and driver."""
    w = Window.partitionBy("race_id", "driver_id").orderBy("lap")
    prev = F.lag("position").over(w)
    steps = laps.select("race_id", "driver_id", "lap", "position").withColumn("prev", prev)
    g = steps.groupBy("race_id", "driver_id").agg(
        count_where(F.col("position") < F.col("prev")).alias("places_gained"),
        count_where(F.col("position") > F.col("prev")).alias("places_lost"),
        F.min_by("position", "lap").alias("first_position"),
        F.max_by("position", "lap").alias("last_position"),
    )
    return g.withColumn("net_gain", F.col("first_position") - F.col("last_position"))


def lap_gap_to_leader(laps: DataFrame) -> DataFrame:
    """Running race time after every lap and the gap to the car with the least running time.

    Both windows are keyed by race first, so laps dealt by race, as ``silver_lap_times`` gives them, need no
    further shuffle; a race's rows are bounded by its cars times its laps.
    """
    running = Window.partitionBy("race_id", "driver_id").orderBy("lap").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    missing = F.sum(F.col("milliseconds").isNull().cast("int")).over(running)
    cum = F.when(missing == 0, F.sum(F.col("milliseconds").cast("bigint")).over(running))
    per_lap = laps.select("race_id", "driver_id", "lap", "milliseconds").withColumn("cumulative_ms", cum)
    leader = F.min("cumulative_ms").over(Window.partitionBy("race_id", "lap"))
    return per_lap.select(
        "race_id", "driver_id", "lap", "cumulative_ms", (F.col("cumulative_ms") - leader).alias("gap_ms")
    )


def lap_time_outliers(laps: DataFrame, factor: float = OUTLIER_FACTOR) -> DataFrame:
    """Laps slower than ``factor`` times the driver's best lap of that race."""
    timed = with_lap_ms(laps)
    best = F.min("lap_ms").over(Window.partitionBy("race_id", "driver_id"))
    flagged = timed.withColumn("best", best).where(F.col("lap_ms") > F.lit(factor) * F.col("best"))
    return flagged.select("race_id", "driver_id", "lap", "lap_ms", (F.col("lap_ms") / F.col("best")).alias("ratio"))


def finish_status_by_season(results: DataFrame, races: DataFrame) -> DataFrame:
    """Count and share of each finishing status per season (unknown statuses grouped as NULL)."""
    g = results.join(races.select("race_id", "year"), "race_id", "left").groupBy("year", "finish_status").agg(
        F.count(F.lit(1)).alias("results")
    )
    season_total = F.sum("results").over(Window.partitionBy("year"))
    return g.withColumn("share", F.col("results") / season_total.cast("double"))


def unknown_finish_status(results: DataFrame, finish_status: DataFrame) -> DataFrame:
    """Status ids used by raw results that the status lookup lacks."""
    from pitlane.operators import bounded_broadcast

    known = bounded_broadcast(finish_status.select("statusid").distinct())
    used = results.where(F.col("statusid").isNotNull()).select("statusid", "raceid")
    return used.join(known, "statusid", "left_anti").groupBy("statusid").agg(
        F.count(F.lit(1)).alias("row_count"), F.count_distinct("raceid").alias("race_count")
    )


def late_result_corrections(results: DataFrame) -> DataFrame:
    """Results changed by a later load: first and latest loaded values per race and driver."""
    keys = ["raceid", "driverid"]
    load_cols = {"_loaded_at", "season", "race_round", "source_system"}
    content = [c for c in results.columns if c not in load_cols]
    # Exact copies change no answer here; collapsing them first (a partially aggregated
    # distinct) keeps a heavily repeated key from landing whole in one window task.
    results = results.distinct()
    earliest = Window.partitionBy(*keys).orderBy(
        *total_order(results, keys, newest=None, first=[F.col("_loaded_at").asc_nulls_last()])
    )
    kept = Window.partitionBy(*keys).orderBy(*total_order(results, keys))
    ranked = results.withColumn("__first", F.row_number().over(earliest) == 1).withColumn(
        "__last", F.row_number().over(kept) == 1
    )

    def at(flag: str, c: str) -> Column:
        return F.max(F.when(F.col(flag), F.col(c)))

    g = ranked.groupBy(*keys).agg(
        F.count_distinct(F.struct(*content)).alias("__versions"),
        F.count_distinct("_loaded_at").alias("loads"),
        F.min("_loaded_at").alias("first_loaded_at"),
        F.max("_loaded_at").alias("last_loaded_at"),
        at("__first", "points").alias("first_points"),
        at("__last", "points").alias("last_points"),
        at("__first", "statusid").alias("first_statusid"),
        at("__last", "statusid").alias("last_statusid"),
    )
    return g.where(F.col("__versions") >= 2).select(
        F.col("raceid").alias("race_id"), F.col("driverid").alias("driver_id"), "loads", "first_loaded_at",
        "last_loaded_at", "first_points", "last_points", "first_statusid", "last_statusid",
    )


def approx_distinct_drivers_per_year(results: DataFrame, races: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct drivers with a result, per season."""
    r = results.join(races.select("race_id", "year"), "race_id", "left")
    return r.groupBy("year").agg(F.approx_count_distinct("driver_id", rsd).cast("double").alias("approx_drivers"))


def approx_lap_time_percentiles(laps: DataFrame, races: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile lap time per circuit (rank error 1/accuracy)."""
    timed = with_lap_ms(laps).where(F.col("lap_ms").isNotNull())
    located = timed.join(
        races.where(F.col("circuit_id").isNotNull()).select("race_id", "circuit_id"), "race_id", "inner"
    )
    q = F.percentile_approx("lap_ms", [0.5, 0.9, 0.99], accuracy)
    return located.groupBy("circuit_id").agg(F.count(F.lit(1)).alias("laps"), q.alias("q")).select(
        "circuit_id", "laps",
        F.col("q")[0].alias("p50_ms"), F.col("q")[1].alias("p90_ms"), F.col("q")[2].alias("p99_ms"),
    )


def approx_heavy_hitter_drivers(laps: DataFrame, min_share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Drivers holding at least ``min_share`` of all lap rows, with their counts and shares.

    Counting per driver is a partially aggregated group-by (one small row per
    driver per map task), which is exact and cheaper than a sketch here.
    """
    counts = laps.groupBy("driver_id").agg(F.count(F.lit(1)).cast("double").alias("approx_laps"))
    # The total comes from the per-driver counts (one row per driver), so the laps are
    # de-duplicated and counted once: the subquery reuses the same aggregation exchange.
    total = counts.agg(F.sum("approx_laps")).scalar()
    return counts.withColumn("share", F.col("approx_laps") / total).where(F.col("share") >= F.lit(min_share))


def team_lineage_season_stats(constructor_season: DataFrame) -> DataFrame:
    """Season results rolled up by team lineage, so rebranded teams count as one."""
    return constructor_season.where(F.col("year").isNotNull()).groupBy("team_lineage_id", "year").agg(
        F.count_distinct("constructor_id").alias("constructors"),
        F.sum("total_points").alias("total_points"),
        F.sum("total_wins").alias("total_wins"),
        F.sum("total_podiums").alias("total_podiums"),
        F.min("best_finish").alias("best_finish"),
    )


def lineage_chain_roots(lineage: DataFrame) -> DataFrame:
    """Follows predecessor links from every lineage to its original root.

    Every step joins each lineage's farthest known ancestor with that one's own, which doubles the
    distance covered, so the longest chain takes about log2 of its length in steps. What has not ended once
    the distance exceeds the number of lineages is on a cycle, or leads into one, and gets a NULL root and depth.
    A predecessor that names no lineage is the root, marked as dangling.
    """
    ensure_checkpoint_dir(lineage.sparkSession)
    links = lineage.groupBy(F.col("team_lineage_id").alias("id")).agg(F.min("predecessor_lineage_id").alias("pred"))
    links = links.where(F.col("id").isNotNull()).checkpoint()
    missing = links.select(F.col("pred").alias("id")).where(F.col("id").isNotNull()).distinct().join(links, "id", "left_anti")
    far = links.select(
        "id",
        F.coalesce("pred", "id").alias("ancestor"),
        F.col("pred").isNotNull().cast("bigint").alias("depth"),
        F.col("pred").isNull().alias("done"),
        F.lit(False).alias("dangling"),
    ).unionByName(
        missing.select("id", F.col("id").alias("ancestor"), F.lit(0).cast("bigint").alias("depth"), F.lit(True).alias("done"), F.lit(True).alias("dangling"))
    ).checkpoint()
    for _ in range(links.count().bit_length() + 1):
        if far.where(~F.col("done")).isEmpty():
            break
        onward = far.select(
            F.col("id").alias("ancestor"), F.col("ancestor").alias("next"), F.col("depth").alias("more"), F.col("done").alias("ends"), F.col("dangling").alias("lost")
        )
        far = far.join(onward, "ancestor").select(
            "id", F.col("next").alias("ancestor"), (F.col("depth") + F.col("more")).alias("depth"), F.col("ends").alias("done"), F.col("lost").alias("dangling")
        ).checkpoint()
    return far.join(links, "id", "left_semi").select(
        F.col("id").alias("team_lineage_id"),
        F.when(F.col("done"), F.col("ancestor")).alias("root_lineage_id"),
        F.when(F.col("done"), F.col("depth")).cast("int").alias("depth"),
        (F.col("done") & F.col("dangling")).alias("dangling"),
    )


def sprint_season_stats(sprints: DataFrame, races: DataFrame) -> DataFrame:
    """Per driver and season: sprint starts, points, wins, podiums and best sprint finish.

    Sprint results are kept apart from race results everywhere else, so this is
    their only season roll-up. Sprints of unknown races get a NULL season.
    """
    s = sprints.join(races.select("race_id", "year"), "race_id", "left")
    return s.groupBy("driver_id", "year").agg(
        F.count(F.lit(1)).alias("sprints"),
        F.sum("points").alias("sprint_points"),
        count_where(F.col("finish_order") == 1).alias("sprint_wins"),
        count_where(F.col("finish_order") <= 3).alias("sprint_podiums"),
        F.min("finish_order").alias("best_sprint_finish"),
    )
