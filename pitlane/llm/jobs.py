"""Corpus jobs over a folder of Parquet tables, each returning one result table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.llm import exact_duplicates, fill_in_middle, language, mixing, near_duplicates, packing, personal_data, quality, repeated_passages, similar_vectors, toxicity


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group of each document by overlap of 3-word shingles of 85 % or more."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"), width=3, percent=85)


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document, learnt from four fifths of them."""
    return language.held_out_languages(_table(spark, folder, "documents"))


def plan_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources takes from each document."""
    return mixing.mix_plan(_table(spark, folder, "documents"))


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of each document, learnt from labels of four fifths of the ids."""
    return quality.held_out_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Addresses, numbers and secrets in each document."""
    return personal_data.personal_data(_table(spark, folder, "documents"))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document, learnt from labels of two thirds of the ids."""
    return toxicity.held_out_toxicity(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def find_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that documents share with earlier ones."""
    return repeated_passages.repeated_passages(_table(spark, folder, "documents"))


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of each document's words in training sequences."""
    return packing.packed_sequences(_table(spark, folder, "documents"))


def group_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group of each document by equal text."""
    return exact_duplicates.exact_duplicates(_table(spark, folder, "documents"))


def group_similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and group of each embedding by cosine of 0.9 or more."""
    return similar_vectors.similar_vectors(_table(spark, folder, "embeddings"), threshold=0.9)


def cut_for_infilling(spark: SparkSession, folder: str) -> DataFrame:
    """How each document is cut for training to fill in its middle, with hashes of the example and of the text rebuilt from it."""
    examples = fill_in_middle.fill_in_middle(_table(spark, folder, "documents"))
    restored = fill_in_middle.original_text(F.col("output"), F.col("form"))
    return examples.withColumns({"output_sha256": F.sha2("output", 256), "restored_sha256": F.sha2(restored, 256)}).drop("output")
