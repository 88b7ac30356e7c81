from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from pitlane.llm import exact_duplicates, mixing, near_duplicates, quality

CLASHES = ["_id", "_sha", "_text", "count", "_size", "_copies", "same_id", "text_name", "row"]


def corpus(spark):
    """Made-up prose, some of it copied, and lines of signs that the labels call poor."""
    rng = np.random.default_rng(2)
    rows, labels = [], []
    for i in range(240):
        words = ["".join(rng.choice(list("abcdefgh"), rng.integers(2, 9))) for _ in range(60)]
        good = i % 4 > 0
        text = " ".join(words).capitalize() + "." if good else " ".join("#$%|"[w % 4] * 5 for w in range(60))
        rows.append((i, text, "en", f"s{i % 3}"))
        labels.append((i, int(good), 0))
    rows += [(1000 + i, rows[i][1], "en", "s1") for i in range(60)]
    rows += [(2000, None, None, None), (2001, "", "en", "s0")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    return docs.withColumns({c: F.lit(c) for c in CLASHES}), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def test_stages_keep_columns_of_any_name(spark, tmp_path):
    docs, labels = corpus(spark)
    steps = [exact_duplicates.without_copies, near_duplicates.without_near_copies, mixing.mixed]
    steps.append(lambda d: quality.good_texts(d, quality.train_quality_model(d, labels)))
    for step in steps:
        kept = step(docs)
        assert kept.columns == docs.columns
        assert all(r[c] == c for r in kept.select(*CLASHES).distinct().collect() for c in CLASHES)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path))
    ids = {r.doc_id for r in packed.where("n_words > 0").collect()}
    good = {i for i in range(240) if i % 4}
    assert ids <= good and len(ids) > 0.8 * len(good)
