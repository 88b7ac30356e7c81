"""Bounded, repeatable samples of labelled rows for models that are fitted on one machine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitlane.operators.joins import bounded_broadcast


def id_remainder(divisor: int) -> Column:
    """crc32 of the doc_id's digits modulo ``divisor``: a fixed way to hold rows out; 0 for a null id."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(divisor)), F.lit(0))


def labelled_sample(rows: DataFrame, per_label: int) -> DataFrame:
    """Up to ``per_label`` rows for each value of ``label`` from ``rows(doc_id, label)``, chosen by a hash of the id.

    Adds ``weight``, the number of rows that each chosen one stands for. The labels are counted first, and
    only rows whose hash is low enough for about four times the bound move at all, so what a label's
    task reads does not grow with the rows.
    """
    rows = rows.where("doc_id IS NOT NULL AND label IS NOT NULL").select("doc_id", "label")
    totals = rows.groupBy("label").agg(F.count("*").alias("_all"))
    order = F.xxhash64("doc_id")
    low = order / F.lit(2.0**64) + 0.5 <= F.lit(4.0 * per_label) / F.col("_all")
    place = F.row_number().over(Window.partitionBy("label").orderBy(order, "doc_id"))
    chosen = rows.join(bounded_broadcast(totals), "label").where(low).withColumn("_place", place).where(F.col("_place") <= per_label)
    return chosen.select("doc_id", "label", (F.col("_all") / F.least("_all", F.lit(per_label))).alias("weight"))


def with_texts(sample: DataFrame, docs: DataFrame) -> DataFrame:
    """The sample's rows with their texts. The sample is bounded, so it goes to the texts and not they to it."""
    return docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
