"""Which requests to the feed are still open, judged by the pages fetched so far."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitlane.plans.ingest import flatten_all
from pitlane.session import shared_output_root
from pitlane.sources.pages import latest_valid_pages, read_pages, store_parsed_pages, unwrap_envelope

SEASON_KINDS = ("drivers", "constructors", "races")
#: Datasets fetched race by race, and the last part of their endpoint.
RACE_KINDS = {"results": "results", "sprint_results": "sprint", "qualifying": "qualifying", "pit_stops": "pitstops", "lap_times": "laps"}
RACE_ENDPOINT = f"^[^/]+/[^/]+/({'|'.join(RACE_KINDS.values())})$"


def needed_endpoints(pages: DataFrame, races: DataFrame) -> DataFrame:
    """Endpoints without which the seasons in ``pages`` are not complete: ``races`` is their calendar, as flattened from the feed.

    Races after the day of the latest fetch are left out, as they had not been run.
    """
    latest = pages.agg(F.max("fetched_at").cast("date").alias("day")).first()["day"]
    asked = pages.select("endpoint").distinct()
    seasons = asked.select(F.regexp_extract("endpoint", "^([0-9]+)/", 1).alias("season")).where("season <> ''").distinct()
    run = races.where("round <> '' AND year <> ''").where(~F.coalesce(F.col("date").try_cast("date") > F.lit(latest), F.lit(False)))

    def each(rows: DataFrame, kinds: tuple[str, ...], *path: str) -> DataFrame:
        return rows.select(F.explode(F.array(*[F.lit(k) for k in kinds])).alias("kind"), *path).select(F.concat_ws("/", *path, "kind").alias("endpoint"))

    circuits = pages.sparkSession.createDataFrame([("circuits",)], "endpoint string")
    found = asked.unionByName(circuits).unionByName(each(seasons, SEASON_KINDS, "season"))
    return found.unionByName(each(run, tuple(RACE_KINDS.values()), "year", "round")).distinct()


def fetch_backlog(pages: DataFrame) -> DataFrame:
    """Requests to make, or to make again, before the seasons fetched so far are complete, each with its reason.

    ``missing``: never fetched. ``broken``: some offset has only pages that cannot be read. ``incomplete``: fewer records
    than the feed says there are. Pages are parsed once and stored by kind; the records of per-race
    endpoints are counted as the rows that land in the raw tables.
    """
    pages = store_parsed_pages(pages, shared_output_root(pages.sparkSession, "parsed_pages"))
    datasets = flatten_all(pages, keep_endpoint=True)
    offsets = pages.groupBy("endpoint", "page_offset").agg(F.bool_or("valid").alias("readable"))
    fetched = offsets.groupBy("endpoint").agg(F.bool_and("readable").alias("readable"))

    counted = latest_valid_pages(pages)
    listed = unwrap_envelope(counted).groupBy("endpoint").agg(F.sum("record_count").alias("listed"))
    totals = read_pages(counted).groupBy("endpoint").agg(F.max("total").alias("total"))
    landed = None
    for name in RACE_KINDS:
        rows = datasets[name].groupBy("endpoint").agg(F.count("*").alias("landed"))
        landed = rows if landed is None else landed.unionByName(rows)

    every = needed_endpoints(pages, datasets["races"])
    for part in (fetched, listed, totals, landed):
        every = every.join(part, "endpoint", "left")
    received = F.coalesce(F.when(F.col("endpoint").rlike(RACE_ENDPOINT), F.col("landed")).otherwise(F.col("listed")), F.lit(0))
    reason = (
        F.when(F.col("readable").isNull(), "missing").when(~F.col("readable"), "broken").when(received < F.col("total"), "incomplete")
    )
    return every.select("endpoint", reason.alias("reason"), received.cast("bigint").alias("received"), "total").where("reason IS NOT NULL")
