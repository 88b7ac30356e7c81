"""Text quality from a linear hinge-loss model over n-gram indicators scaled by class log-count ratios.

The n-grams are over the text's outline, where a run of small letters, capitals, digits or one
sign is one symbol, and over the echo of a word repeated at once. So the model learns layout
and noise, which carry over to words it has never seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitlane.llm.labelled import id_remainder, labelled_sample, with_texts
from pitlane.llm.words import prefix_hashes, slices, span_codes, span_hashes, text_buffers, word_spans

BUCKETS = 1024
GRAMS = (1, 2, 4)
#: An n-gram has one indicator for each share of the outline that it reaches.
LEVELS = (0.0, 0.01, 0.05, 0.2)
FEATURES = BUCKETS * len(LEVELS)
#: Labelled rows of each class that the model is fitted on.
SAMPLE_PER_CLASS = 3000
THRESHOLD = 0.3

_kinds = np.arange(256, dtype=np.uint8)
_kinds[[*range(97, 123), *range(128, 256)]] = ord("a")
_kinds[65:91] = ord("Z")
_kinds[48:58] = ord("0")
_kinds[[0x20, *range(0x09, 0x0E)]] = ord(" ")
_outline_codes = _kinds.copy()
_outline_codes[ord("Z")] = 1  # word hashing reads capitals as small letters; the outline must not


def indicators(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """0 or 1 for each text and feature."""
    rows = len(offsets) - 1
    row_of = np.repeat(np.arange(rows), np.diff(offsets))
    kinds = _outline_codes[_kinds[data]]
    new = np.ones(len(data), bool)
    new[1:] = (kinds[1:] != kinds[:-1]) | (row_of[1:] != row_of[:-1])
    outline, row_of = kinds[new], row_of[new]
    counts = np.zeros(rows * BUCKETS, np.float32)
    length = np.maximum(np.bincount(row_of, minlength=rows), 1)
    prefix = prefix_hashes(outline)
    for n in GRAMS:
        if len(outline) < n:
            continue
        starts = np.arange(len(outline) - n + 1)
        starts = starts[row_of[starts] == row_of[starts + n - 1]]
        counts += np.bincount(row_of[starts] * BUCKETS + span_codes(prefix, starts, n, BUCKETS - 1), minlength=len(counts))
    starts, ends, bounds = word_spans(data, offsets)
    words = span_hashes(prefix_hashes(data), starts, ends)
    word_row = np.repeat(np.arange(rows), np.diff(bounds))
    echo = np.flatnonzero((words[1:] == words[:-1]) & (word_row[1:] == word_row[:-1]))
    shares = counts.reshape(rows, BUCKETS) / length[:, None]
    shares[:, -1] = np.bincount(word_row[echo], minlength=rows) / np.maximum(np.diff(bounds), 1)
    return np.concatenate([shares > level for level in LEVELS], axis=1)


@dataclass
class QualityModel:
    """Weights of the indicators, and the logistic curve that makes probabilities of margins."""

    weights: np.ndarray
    bias: float
    slope: float = 1.0
    shift: float = 0.0

    def scores(self, shown: np.ndarray) -> np.ndarray:
        margin = shown.astype(np.float32) @ self.weights + self.bias
        return 1 / (1 + np.exp(-np.clip(self.slope * margin + self.shift, -30, 30)))


def log_count_ratios(shown: np.ndarray, good: np.ndarray) -> np.ndarray:
    """Logarithm of how much more often each indicator is set in good texts than in bad ones."""
    p, q = shown[good].sum(axis=0) + 1.0, shown[~good].sum(axis=0) + 1.0
    return np.log((p / (good.sum() + 2.0)) / (q / ((~good).sum() + 2.0))).astype(np.float32)


def hinge_descent(x: np.ndarray, y: np.ndarray, cost: np.ndarray, epochs: int = 12, seed: int = 5) -> np.ndarray:
    """Weights of a linear hinge-loss model by dual coordinate descent; ``y`` is 1 or -1, ``cost`` bounds each row's part."""
    rng = np.random.default_rng(seed)
    part, weights, norms = np.zeros(len(y)), np.zeros(x.shape[1], np.float32), (x * x).sum(axis=1) + 1e-9
    for _ in range(epochs):
        for i in rng.permutation(len(y)):
            new = min(max(part[i] - (y[i] * float(x[i] @ weights) - 1) / norms[i], 0.0), cost[i])
            if new != part[i]:
                weights += np.float32((new - part[i]) * y[i]) * x[i]
                part[i] = new
    return weights


def logistic_curve(measures: np.ndarray, label: np.ndarray, weight: np.ndarray, steps: int = 50) -> np.ndarray:
    """Factor of each measure, and the shift, of the logistic curve that fits ``label`` (0 or 1), by Newton steps."""
    x = np.column_stack([measures, np.ones(len(measures))]).astype(np.float64)
    at = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        slope = x.T @ (weight * (label - p)) - 1e-3 * at
        curve = (x * (weight * p * (1 - p) + 1e-6)[:, None]).T @ x + 1e-3 * np.eye(x.shape[1])
        at = at + np.clip(np.linalg.solve(curve, slope), -2, 2)
    return at


def fit_quality_model(shown: np.ndarray, good: np.ndarray, weight: np.ndarray) -> QualityModel:
    """Fits on four fifths of the rows and calibrates on the rest; ``weight`` restores the classes' true shares."""
    if good.all() or not good.any():
        return QualityModel(np.zeros(FEATURES, np.float32), 0.0, 0.0, 5.0 if good.any() or not len(good) else -5.0)
    aside = np.arange(len(good)) % 5 == 0
    ratios = log_count_ratios(shown[~aside], good[~aside])
    x = np.concatenate([shown * ratios, np.ones((len(good), 1), np.float32)], axis=1)
    weights = hinge_descent(x[~aside], np.where(good[~aside], 1.0, -1.0), np.full((~aside).sum(), 0.01))
    model = QualityModel(weights[:-1] * ratios, float(weights[-1]))
    margin = x[aside] @ weights
    model.slope, model.shift = map(float, logistic_curve(margin, good[aside].astype(float), weight[aside]))
    return model


def _indicator_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = text_buffers(batch.column("text"))
        for first, last in slices(offsets):
            shown = indicators(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
            bits = pa.array([row.tobytes() for row in np.packbits(shown, axis=1)], pa.binary())
            columns = [batch.column(c).slice(first, last - first) for c in ("doc_id", "label", "weight")]
            yield pa.RecordBatch.from_arrays([*columns, bits], ["doc_id", "label", "weight", "bits"])


def train_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """A model of ``labels(doc_id, quality)`` over the texts of ``docs``, from a bounded sample of each class."""
    sample = labelled_sample(labels.select("doc_id", F.col("quality").cast("int").alias("label")).where("label IN (0, 1)"), SAMPLE_PER_CLASS)
    rows = with_texts(sample, docs).mapInArrow(_indicator_rows, "doc_id long, label int, weight double, bits binary").toPandas()
    rows = rows.sort_values(["doc_id", "bits"])
    shown = np.unpackbits(np.frombuffer(b"".join(rows["bits"]), np.uint8).reshape(-1, FEATURES // 8), axis=1)
    return fit_quality_model(shown, rows["label"].to_numpy() == 1, rows["weight"].to_numpy())


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id, score`` for each whole text of ``docs``; a higher score is likelier good. Null counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffers(batch.column("text"))
            for first, last in slices(offsets):
                shown = indicators(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
                scores = pa.array(model.scores(shown).astype(np.float64))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(first, last - first), scores], ["doc_id", "score"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, score double")


def good_texts(docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD) -> DataFrame:
    """The rows and columns of ``docs`` whose text scores ``threshold`` or more."""
    column = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffers(batch.column(column))
            for first, last in slices(offsets):
                shown = indicators(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
                yield batch.slice(first, last - first).filter(pa.array(model.scores(shown) >= threshold))

    return docs.mapInArrow(run, docs.schema)


def held_out_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Learns from the labels of four fifths of the ids and scores every text; ``held_out`` marks the last fifth."""
    model = train_quality_model(docs, labels.where(id_remainder(5) != 0))
    scored = score_quality(docs, model)
    return scored.select("doc_id", (id_remainder(5) == 0).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
