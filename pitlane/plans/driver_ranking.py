"""One scale for drivers of all eras, from who beat whom in the same car.

Every time a driver finishes behind a teammate, the driver behind gives the one ahead a vote. A driver's
score is high when votes come from drivers with high scores, as links between pages are weighed in a web
search: teammates who change teams tie the teams and eras together, and the car cancels out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitlane.session import ensure_checkpoint_dir

#: Part of each score that is passed on along votes; the rest is shared by all drivers alike.
DAMPING = 0.85
#: Bound of the relative error of a score.
TOLERANCE = 2e-4
STEPS_PER_CHECKPOINT = 8


def teammate_votes(results: DataFrame) -> DataFrame:
    """``behind, ahead, votes``: how often one driver finished behind another in the same team and race.

    Pairs arise within one team of one race, which enters a few cars.
    """
    cars = results.where("constructor_id IS NOT NULL AND finish_order IS NOT NULL")
    behind = cars.select("race_id", "constructor_id", F.col("driver_id").alias("behind"), F.col("finish_order").alias("later"))
    ahead = cars.select("race_id", "constructor_id", F.col("driver_id").alias("ahead"), F.col("finish_order").alias("sooner"))
    duels = behind.join(ahead, ["race_id", "constructor_id"]).where("sooner < later AND ahead <> behind")
    return duels.groupBy("behind", "ahead").agg(F.count("*").alias("votes"))


def driver_ranking_by_teammates(results: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE) -> DataFrame:
    """Duels won and lost, and the score, of each driver who ever finished ahead of or behind a teammate.

    Scores sum to 1. Those of drivers who gave no vote are shared by all. That share and the equal part of
    every driver are the same for all, so scores are first computed with 1 in their place and then divided
    by their sum. The steps stop once the last change bounds what is left to ``tolerance``.
    """
    ensure_checkpoint_dir(results.sparkSession)
    votes = teammate_votes(results).checkpoint()
    lost = votes.groupBy(F.col("behind").alias("driver_id")).agg(F.sum("votes").alias("lost"))
    won = votes.groupBy(F.col("ahead").alias("driver_id")).agg(F.sum("votes").alias("won"))
    duels = won.join(lost, "driver_id", "full").select(
        "driver_id", F.coalesce("won", F.lit(0)).alias("duels_won"), F.coalesce("lost", F.lit(0)).alias("duels_lost")
    ).checkpoint()
    passed = votes.join(lost, F.col("behind") == F.col("driver_id")).select("behind", "ahead", (damping * F.col("votes") / F.col("lost")).alias("part"))
    # A link of no weight from each driver to itself keeps drivers without votes in every step.
    links = passed.unionByName(duels.select(F.col("driver_id").alias("behind"), F.col("driver_id").alias("ahead"), F.lit(0.0).alias("part"))).checkpoint()
    scores = duels.select("driver_id", F.lit(1 / (1 - damping)).alias("score"))
    while True:
        for _ in range(STEPS_PER_CHECKPOINT):
            given = links.join(scores.select(F.col("driver_id").alias("behind"), "score"), "behind")
            scores = given.groupBy(F.col("ahead").alias("driver_id")).agg(
                (1 + F.sum(F.col("part") * F.col("score"))).alias("score"),
                F.max(F.when(F.col("behind") == F.col("ahead"), F.col("score"))).alias("before"),
            )
        scores = scores.checkpoint()
        last = scores.agg(F.max(F.abs(F.col("score") - F.col("before")) / F.col("score")).alias("change"), F.max("score").alias("top"), F.sum("score").alias("all")).first()
        if last["change"] is None or last["change"] * last["top"] <= tolerance:
            break
    return duels.join(scores, "driver_id").select("driver_id", "duels_won", "duels_lost", (F.col("score") / F.lit(last["all"])).alias("score"))
