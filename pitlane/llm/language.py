"""Language identification from averaged hashed subword embeddings with a linear softmax.

A text's subwords are its byte 3-grams and 5-grams, hashed to buckets. Each bucket has a small
embedding; the mean over the whole text goes through a linear layer. Both are trained together
by stochastic gradient descent. As everything is linear before the softmax, buckets are
multiplied out to one score per language before texts are scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitlane.llm.labelled import id_remainder, labelled_sample, with_texts
from pitlane.llm.words import prefix_hashes, slices, span_codes, text_buffers

BUCKETS = 4096
GRAMS = (3, 5)
DIMENSIONS = 16
#: Labelled rows per language that the model is fitted on.
SAMPLE_PER_LANGUAGE = 600
#: Share of wrong answers allowed among texts that are not rejected.
ACCEPTED_ERROR = 0.01
UNDETERMINED = "und"


def subword_shares(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each text the share of its subwords that falls into each bucket."""
    rows = len(offsets) - 1
    prefix = prefix_hashes(data)
    row_of = np.repeat(np.arange(rows), np.diff(offsets))
    out = np.zeros((rows, BUCKETS), np.float32)
    for n in GRAMS:
        if len(data) < n:
            continue
        starts = np.arange(len(data) - n + 1)
        starts = starts[row_of[starts] == row_of[starts + n - 1]]
        codes = span_codes(prefix, starts, n, BUCKETS)
        out += np.bincount(row_of[starts] * BUCKETS + codes, minlength=rows * BUCKETS).reshape(rows, BUCKETS).astype(np.float32)
    return out / np.maximum(out.sum(axis=1, keepdims=True), 1)


class SparseShares:
    """Rows of ``subword_shares`` that keep only the buckets that occur; indexing gives dense rows."""

    def __init__(self, buckets: list[bytes], shares: list[bytes]):
        self.buckets = np.frombuffer(b"".join(buckets), np.uint16)
        self.shares = np.frombuffer(b"".join(shares), np.float32)
        self.bounds = np.concatenate([[0], np.cumsum([len(s) // 4 for s in shares])]).astype(np.int64)

    def __getitem__(self, rows: np.ndarray) -> np.ndarray:
        out = np.zeros((len(rows), BUCKETS), np.float32)
        for i, row in enumerate(rows):
            span = slice(self.bounds[row], self.bounds[row + 1])
            out[i, self.buckets[span]] = self.shares[span]
        return out


def softmax(scores: np.ndarray) -> np.ndarray:
    top = np.exp(scores - scores.max(axis=1, keepdims=True))
    return top / top.sum(axis=1, keepdims=True)


@dataclass
class LanguageModel:
    """Score of each bucket for each language, and what makes probabilities of their means."""

    languages: list[str]
    bucket_scores: np.ndarray
    bias: np.ndarray
    sharpness: float = 1.0
    least_score: float = 0.0

    def scores(self, shares: np.ndarray) -> np.ndarray:
        return shares @ self.bucket_scores + self.bias

    def probabilities(self, shares: np.ndarray) -> np.ndarray:
        return softmax(self.sharpness * self.scores(shares))


def fit_language_model(shares: SparseShares, labels: list[str], epochs: int = 60, seed: int = 7) -> LanguageModel:
    """Trains on ``shares``; a fifth of the rows is set aside to calibrate the probabilities and the rejection."""
    languages, wanted = np.unique(labels, return_inverse=True)
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(wanted))
    aside, order = order[: len(order) // 5], order[len(order) // 5 :]
    embeddings = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    layer = rng.normal(0, 0.1, (DIMENSIONS, len(languages))).astype(np.float32)
    bias = np.zeros(len(languages), np.float32)
    scale = np.sqrt(np.float32(BUCKETS))
    for epoch in range(epochs):
        rate = 0.1 * (1 - epoch / epochs)
        for batch in np.array_split(rng.permutation(order), max(1, len(order) // 32)):
            x = shares[batch] * scale
            mean = x @ embeddings
            off = softmax(mean @ layer + bias)
            off[np.arange(len(batch)), wanted[batch]] -= 1
            off /= len(batch)
            step = off @ layer.T
            layer -= rate * (mean.T @ off)
            bias -= rate * off.sum(axis=0)
            embeddings -= rate * (x.T @ step)
    model = LanguageModel([str(x) for x in languages], scale * (embeddings @ layer), bias)
    if len(aside):
        right = wanted[aside]
        scores = np.concatenate([model.scores(shares[part]) for part in np.array_split(aside, len(aside) // 256 + 1)])
        loss = {}
        for sharpness in 2.0 ** np.arange(-3, 4):
            loss[sharpness] = -np.log(softmax(sharpness * scores)[np.arange(len(aside)), right] + 1e-9).mean()
        model.sharpness = float(min(loss, key=loss.get))
        p = softmax(model.sharpness * scores)
        best = np.argsort(-p.max(axis=1))
        wrong = np.cumsum(p.argmax(axis=1)[best] != right[best]) / np.arange(1, len(best) + 1)
        fine = np.flatnonzero(wrong <= ACCEPTED_ERROR)
        model.least_score = float(p.max(axis=1)[best[fine[-1]]]) if len(fine) else 1.0
    return model


def _training_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Subword shares of each whole text and of short pieces of it, so that short texts are learnt as well."""
    for batch in batches:
        data, offsets = text_buffers(batch.column("text"))
        for i in range(batch.num_rows):
            text = data[offsets[i] : offsets[i + 1]]
            middle = len(text) // 2
            pieces = (text, text[middle : middle + 60], text[middle : middle + 12], text[:8])
            shares = [subword_shares(x, np.array([0, len(x)]))[0] for x in pieces]
            found = [np.flatnonzero(x) for x in shares]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([batch.column("label")[i].as_py()] * len(pieces)),
                    pa.array([f.astype(np.uint16).tobytes() for f in found], pa.binary()),
                    pa.array([x[f].tobytes() for x, f in zip(shares, found, strict=True)], pa.binary()),
                ],
                ["label", "buckets", "shares"],
            )


def train_language_model(docs: DataFrame) -> LanguageModel:
    """A model of the languages in ``docs(doc_id, text, lang)``, from a bounded sample of rows for each."""
    sample = labelled_sample(docs.select("doc_id", F.col("lang").alias("label")), SAMPLE_PER_LANGUAGE)
    rows = with_texts(sample, docs.where("text IS NOT NULL")).mapInArrow(_training_rows, "label string, buckets binary, shares binary").toPandas()
    if rows.empty:
        return LanguageModel([UNDETERMINED], np.zeros((BUCKETS, 1), np.float32), np.zeros(1, np.float32))
    rows = rows.sort_values(["label", "buckets", "shares"])
    return fit_language_model(SparseShares(rows["buckets"].tolist(), rows["shares"].tolist()), rows["label"].tolist())


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score, accepted`` for each whole text of ``docs(doc_id, text, ...)``.

    ``score`` is the calibrated probability of the language named. ``accepted`` is false where it is too
    low to trust. A null text, or one without any letter, is ``und`` with score 0. Only text is read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array(model.languages, dtype=object)
        for batch in batches:
            data, offsets = text_buffers(batch.column("text"))
            lettered = batch.column("lettered").to_numpy(zero_copy_only=False).astype(bool)
            for first, last in slices(offsets):
                shares = subword_shares(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
                p = model.probabilities(shares)
                known = lettered[first:last]
                score = np.where(known, p.max(axis=1), 0.0)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(first, last - first),
                        pa.array(np.where(known, names[p.argmax(axis=1)], UNDETERMINED), pa.string()),
                        pa.array(score.astype(np.float64)),
                        pa.array(known & (score >= model.least_score)),
                    ],
                    ["doc_id", "lang_pred", "score", "accepted"],
                )

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("lettered")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), lettered)
    return rows.mapInArrow(run, "doc_id long, lang_pred string, score double, accepted boolean")


def held_out_languages(docs: DataFrame) -> DataFrame:
    """Learns from four fifths of ``docs`` and names the language of every text; ``held_out`` marks the last fifth."""
    docs = docs.select("doc_id", "text", "lang")
    model = train_language_model(docs.where(id_remainder(5) != 0))
    found = identify_languages(docs, model)
    return found.select("doc_id", (id_remainder(5) == 0).alias("held_out"), "lang_pred", "score", "accepted")
