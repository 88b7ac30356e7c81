from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from pitlane.llm.fill_in_middle import WaveletMatrix, cut_places, fill_in_middle, original_text

UNIT = re.compile(r"(?s)[A-Za-z]+|[^A-Za-z]")
TEXTS = [
    "", None, "word", "two words", "  ", "é", "naïve Äpfel 12,5 €", "a<P>b", "x" * 100_000 + " end", "日本語 text\n\n1.", "🙂🙂 ok", "half <", "<S", "> <M",
    "Ab" * 50 + "." * 200,
]


def example(doc_id, text):
    """The example made step by step from its definition."""
    text = text or ""
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_examples_follow_their_definition_and_give_back_the_text(spark):
    rows = [(i, TEXTS[i % len(TEXTS)], "clash") for i in range(20 * len(TEXTS))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string")
    got = fill_in_middle(docs).withColumn("restored", original_text(F.col("output"), F.col("form"))).collect()
    assert {r.form for r in got} == {"plain", "psm", "spm"}
    texts = {i: t for i, t, _ in rows}
    assert len(got) == len(rows)
    for r in got:
        assert tuple(r)[1:6] == example(r.doc_id, texts[r.doc_id]), r.doc_id
        assert r.restored == (texts[r.doc_id] or "")


def test_rows_without_id_or_texts(spark):
    schema = "doc_id long, text string"
    assert fill_in_middle(spark.createDataFrame([], schema)).count() == 0
    same = fill_in_middle(spark.createDataFrame([(None, "some words here")] * 3, schema)).distinct().collect()
    assert len(same) == 1
    assert original_text_of(spark, same[0]) == "some words here"


def original_text_of(spark, row):
    one = spark.createDataFrame([(row.output, row.form)], "output string, form string")
    return one.select(original_text(F.col("output"), F.col("form"))).first()[0]


def test_matrix_counts_like_a_scan():
    rng = np.random.default_rng(3)
    for size in (0, 1, 63, 64, 65, 1000):
        values = rng.integers(0, 4, size).astype(np.uint8)
        matrix = WaveletMatrix(values)
        start, end = np.sort(rng.integers(0, size + 1, (2, 200)), axis=0)
        for value in range(4):
            assert matrix.count(value, start, end).tolist() == [int((values[a:b] == value).sum()) for a, b in zip(start, end, strict=True)]


def test_cuts_do_not_depend_on_the_texts_around():
    rng = np.random.default_rng(4)
    texts = ["".join(rng.choice(list("aB. é\n🙂"), rng.integers(0, 60))) for _ in range(500)]
    draws = rng.integers(0, 2**32, (2, 500))
    together = np.transpose(cut_places(pa.array(texts), *draws))
    alone = [np.ravel(cut_places(pa.array([t]), draws[:1, i], draws[1:, i])) for i, t in enumerate(texts)]
    assert np.array_equal(together, alone)
