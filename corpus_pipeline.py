"""From raw documents to packed training sequences.

Poor texts go first, then exact and near copies, of which one document each stays. The sources are mixed
to their target weights, and the mix is packed. Every stage's result is written as Parquet to the
shared folder and read again by the next, so that a stage never runs twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitlane.llm import exact_duplicates, mixing, near_duplicates, packing, quality
from pitlane.session import shared_output_root


def drop_poor_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model accepts; it learns from all labels."""
    model = quality.train_quality_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return quality.good_texts(docs, model)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_duplicates.without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose 5-word shingles overlap by 80 % or more."""
    return near_duplicates.without_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as its source's weight asks for."""
    return mixing.mixed(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place of each document's words in training sequences."""
    return packing.packed_sequences(docs)


STAGES = [
    ("quality", drop_poor_texts),
    ("exact_duplicates", drop_copies),
    ("near_duplicates", drop_near_copies),
    ("mix", mix_sources),
    ("pack", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of ``sf_dir`` and returns the last one's result."""
    root = shared_output_root(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
    return docs
