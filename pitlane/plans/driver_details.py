"""Every version of a driver's details, with the period in which it was the loaded one."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitlane.operators import collapse_runs, deduplicate

DETAILS = ("driverref", "number", "code", "forename", "surname", "dob", "nationality", "url")


def driver_detail_history(drivers: DataFrame) -> DataFrame:
    """One row per version of each driver in the raw ``drivers``: loads in a row with the same details are one version.

    Details that return later start a new version. Of one load's rows for a driver the first by the other
    columns counts. Runs are found per load day and then joined up, so that a driver loaded very often is
    spread over many tasks.
    """
    loads = deduplicate(drivers.where("driverid IS NOT NULL"), ["driverid", "_loaded_at"], newest=None)
    versions = collapse_runs(
        loads.select("driverid", "_loaded_at", F.struct(*DETAILS).alias("details")),
        keys=["driverid"],
        order=["_loaded_at"],
        value="details",
        measures={"valid_from": ("min", F.col("_loaded_at"))},
        split=F.substring("_loaded_at", 1, 10),
    )
    by_time = Window.partitionBy("driverid").orderBy("valid_from")
    valid_to = F.lead("valid_from").over(by_time)
    return versions.select(
        F.col("driverid").cast("bigint").alias("driver_id"),
        F.row_number().over(by_time).alias("version"),
        "valid_from",
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
        F.col("details.driverref").alias("driver_ref"),
        *[F.col(f"details.{c}").alias(c) for c in DETAILS[1:]],
    )
