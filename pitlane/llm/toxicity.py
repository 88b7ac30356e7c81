"""Toxicity from two word models with Kneser-Ney smoothing, one of toxic and one of ordinary texts.

Both models count word pairs over every labelled text. A pair that a class has not seen falls
back on how many different words the class has seen before the second word, and that on the same
figure over both classes, so a rare expression says little either way. A text is scored by the difference of its
log-likelihoods under the two models, per word: over the whole text and over its most toxic
passage. Words are told apart by their full hashes. Every word and every pair that some class has in more than
``RARE`` different texts is held one by one, so the model grows with the vocabulary; rarer words speak for neither class.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitlane.llm.labelled import id_remainder, labelled_sample, with_texts
from pitlane.llm.quality import logistic_curve
from pitlane.llm.words import SIGNS, distinct_per_row, hashed_words
from pitlane.operators.joins import bounded_broadcast
from pitlane.session import ensure_checkpoint_dir

DISCOUNT = 0.9
#: A word that neither class has in more different texts than this says nothing, and such a pair is left to its words' own counts.
RARE = 4
#: Texts that a first word must occur in before its pairs weigh as much as what they fall back on.
PRIOR = 100
#: Words of a passage whose likelihood is looked at by itself.
PASSAGE = 2
#: Labelled rows of each class that the final curve is fitted on; the word models count all rows.
SAMPLE_PER_CLASS = 2000
THRESHOLD = 0.7
#: Labels of two numbers each that are sent to all tasks, at most: some 50 MB.
LABELS_SENT = 2_000_000
MEASURES = ("overall", "passage", "strong", "length")
#: Evidence from which a word counts as strong.
STRONG = 2.5


def word_pairs(vocabulary: np.ndarray, words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in the sorted ``vocabulary``, from 1 on, of each word and of the word before it; other words have place 0.

    A text's first word follows a mark of its own, the last place.
    """
    if not len(vocabulary):
        place = np.zeros(len(words), np.int64)
    else:
        at = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
        place = np.where(vocabulary[at] == words, at + 1, 0)
    before = np.concatenate([[0], place[:-1]])[: len(place)]
    before[bounds[:-1][np.diff(bounds) > 0]] = len(vocabulary) + 1
    return before, place


def places(vocabulary: np.ndarray) -> int:
    return len(vocabulary) + 2


@dataclass
class ToxicityModel:
    """What each word and each frequent pair says, as log-likelihood in a toxic text less that in an ordinary one, and the curve that makes probabilities.

    ``vocabulary`` holds the words' hashes and ``pairs`` the pairs (first place times all places, plus second place), both ascending.
    """

    vocabulary: np.ndarray
    word_evidence: np.ndarray
    context_evidence: np.ndarray
    pairs: np.ndarray
    pair_evidence: np.ndarray
    curve: np.ndarray | tuple[float, ...] = (0.0,) * (len(MEASURES) + 1)

    @classmethod
    def from_counts(cls, vocabulary: np.ndarray, contexts: np.ndarray, starters: np.ndarray, pairs: np.ndarray, pair_counts: np.ndarray) -> ToxicityModel:
        """From counts by class (0 ordinary, 1 toxic).

        ``contexts``: texts with each pair of a first word, added up. ``starters``: different words seen before a second word.
        """
        size = places(vocabulary)
        types = starters.sum(axis=1, keepdims=True)
        shared = (starters.sum(axis=0) + 0.5) / (types.sum() + 0.5 * size)
        kept = np.maximum(starters - DISCOUNT, 0) / np.maximum(types, 1)
        # The class with fewer texts has more to give away; both give as much, so that an unseen word speaks for neither.
        given = 1 - kept.sum(axis=1).min()
        lower = kept / np.maximum(kept.sum(axis=1, keepdims=True), 1e-9) * (1 - given) + given * shared
        first, second = pairs // size, pairs % size
        held = np.maximum(pair_counts - DISCOUNT, 0) / (contexts[:, first] + PRIOR)
        left = np.stack([1 - np.bincount(first, weights=h, minlength=size) for h in held])
        both = held + left[:, first] * lower[:, second]
        said = [(np.log(x[1]) - np.log(x[0])).astype(np.float32) for x in (lower, left, both)]
        return cls(vocabulary, said[0], said[1], pairs, said[2])

    def evidence(self, before: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Log-likelihood of each word as part of a toxic text less that as part of an ordinary one."""
        out = self.word_evidence[place] + self.context_evidence[before]
        able = np.flatnonzero((before > 0) & (place > 0))
        if len(able) and len(self.pairs):
            keys = before[able] * places(self.vocabulary) + place[able]
            at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
            known = self.pairs[at] == keys
            out[able[known]] = self.pair_evidence[at[known]]
        return out

    def measures(self, words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """For each text the evidence per word, overall and in its most toxic passage, and the logarithms of its strong words and of its length.

        A long text has more passages for chance to pick the most toxic one from, which the length makes up for.
        """
        counts = np.diff(bounds)
        out = np.zeros((len(counts), len(MEASURES)))
        out[:, 3] = np.log1p(counts)
        some = np.flatnonzero(counts)
        if not len(some):
            return out
        evidence = self.evidence(*word_pairs(self.vocabulary, words, bounds))
        sums = np.concatenate([[0.0], np.cumsum(evidence, dtype=np.float64)])
        strong = np.concatenate([[0], np.cumsum(evidence > STRONG)])
        out[:, 2] = np.log1p(strong[bounds[1:]] - strong[bounds[:-1]])
        out[:, 0] = (sums[bounds[1:]] - sums[bounds[:-1]]) / np.maximum(counts, 1)
        row_end = np.repeat(bounds[1:], counts)
        start = np.arange(len(words))
        passage = (sums[np.minimum(start + PASSAGE, row_end)] - sums[start]) / PASSAGE
        out[some, 1] = np.maximum.reduceat(passage, bounds[:-1][some])
        return out

    def scores(self, measures: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(measures @ np.array(self.curve[:-1]) + self.curve[-1], -30, 30)))


def _pair_keys(vocabulary: np.ndarray, words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's different word pairs as first place times all places plus second place, and the texts' bounds in that list.

    Rare first words keep half of their hashes, beyond all places, so that each still counts as one more start of a second word.
    Rare second words are told apart within a text and then all have place 0; two rare words are no pair.
    """
    size, (before, place) = places(vocabulary), word_pairs(vocabulary, words, bounds)
    short = (words >> np.uint64(32)).astype(np.int64)
    first = np.where(before > 0, before, size + np.concatenate([[0], short[:-1]])[: len(short)])
    keys = np.where(place > 0, first * size + place, -1 - (before << 32) - short)
    able = (before > 0) | (place > 0)
    keys, rows = distinct_per_row(keys[able], np.concatenate([[0], np.cumsum(able)])[bounds])
    return np.where(keys < 0, (-1 - keys >> 32) * size, keys).astype(np.uint64), rows


def _text_counts(vocabulary: np.ndarray | None = None):
    """The ordinary and toxic texts that have each word or, given a vocabulary, each pair with one of its words, merged before they leave the task.

    A text that repeats itself counts once, or a single one could make its words look typical.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column("label").to_numpy(zero_copy_only=False).astype(np.int64)
            for first, last, keys, bounds in hashed_words(batch.column("text"), SIGNS):
                keys, rows = distinct_per_row(keys, bounds) if vocabulary is None else _pair_keys(vocabulary, keys, bounds)
                keys, where = np.unique(keys, return_inverse=True)
                in_toxic = np.bincount(where, weights=np.repeat(toxic[first:last], np.diff(rows)), minlength=len(keys)).astype(np.int64)
                ordinary = np.bincount(where, minlength=len(keys)) - in_toxic
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(ordinary), pa.array(in_toxic)], ["key", "n0", "n1"])

    return run


def count_words(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Counts every different text of ``docs`` that ``labels(doc_id, label)`` names.

    The words are counted first: a pair can only be frequent if both its words are.

    Of equal texts with one label only the first counts, or copies would make their word pairs look typical.
    The labels go to the texts as long as they are few enough to send; only the lengths and hashes of texts move otherwise.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    known = docs.select("doc_id", F.length("text").alias("chars"), F.xxhash64("text").alias("name"), F.xxhash64(F.lit(1), "text").alias("second_name"))
    known = known.join(bounded_broadcast(labels, LABELS_SENT), "doc_id").groupBy("name", "second_name", "chars", "label").agg(F.min("doc_id").alias("doc_id")).checkpoint()
    labels = bounded_broadcast(known.select("doc_id", "label").distinct(), LABELS_SENT)
    labelled = docs.select("doc_id", "text").join(labels, "doc_id").select("text", "label")
    both, counts = [F.sum("n0").alias("n0"), F.sum("n1").alias("n1")], "key long, n0 long, n1 long"
    frequent = F.greatest("n0", "n1") > RARE
    words = labelled.mapInArrow(_text_counts(), counts).groupBy("key").agg(*both).where(frequent).select("key").toArrow()
    vocabulary = np.sort(words.column("key").to_numpy().view(np.uint64))
    size = places(vocabulary)
    pairs = labelled.mapInArrow(_text_counts(vocabulary), counts).groupBy("key").agg(*both)
    # Sums by first word, then by second word, then the frequent pairs themselves, told apart by their place.
    first, second = f"key div {size}", f"key % {size}"
    rows = pairs.selectExpr(
        f"stack(3, if({first} < {size}, {first}, null), n0, n1, if({second} > 0, {size} + {second}, null), bigint(n0 > 0), bigint(n1 > 0), "
        f"if({first} < {size} AND {second} > 0 AND greatest(n0, n1) > {RARE}, {2 * size} + key, null), n0, n1) AS (place, n0, n1)"
    )
    sums = rows.where("place IS NOT NULL").groupBy("place").agg(*both).selectExpr("place", "float(n0) n0", "float(n1) n1").toArrow().sort_by("place")
    place, found = sums.column("place").to_numpy(), np.stack([sums.column(c).to_numpy() for c in ("n0", "n1")]).astype(np.float64)
    single = place < 2 * size
    tables = np.zeros((2, 2 * size))
    tables[:, place[single]] = found[:, single]
    return ToxicityModel.from_counts(vocabulary, tables[:, :size], tables[:, size:], place[~single] - 2 * size, found[:, ~single])


def _measured(model: ToxicityModel, kept: list[str], scored: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, words, bounds in hashed_words(batch.column("text"), SIGNS):
                found = model.measures(words, bounds)
                shown = {"score": model.scores(found)} if scored else dict(zip(MEASURES, found.T, strict=True))
                columns = [batch.column(c).slice(first, last - first) for c in kept]
                yield pa.RecordBatch.from_arrays([*columns, *map(pa.array, shown.values())], [*kept, *shown])

    return run


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """A model of ``labels(doc_id, toxic)`` over the texts of ``docs``.

    Nine tenths of the labelled texts are counted; the curve is fitted on a bounded sample of the others,
    whose words the counts have not seen.
    """
    labels = labels.select("doc_id", F.col("toxic").cast("int").alias("label")).where("label IN (0, 1) AND doc_id IS NOT NULL")
    counted = F.pmod(F.xxhash64("doc_id"), F.lit(10)) != 0
    model = count_words(docs, labels.where(counted))
    sample = with_texts(labelled_sample(labels.where(~counted), SAMPLE_PER_CLASS), docs)
    rows = sample.mapInArrow(_measured(model, ["label", "weight"], False), "label int, weight double, " + ", ".join(f"{m} double" for m in MEASURES)).toPandas()
    if rows["label"].nunique() == 2:
        rows = rows.sort_values(list(MEASURES))
        model.curve = logistic_curve(rows[list(MEASURES)].to_numpy(), rows["label"].to_numpy(), rows["weight"].to_numpy())
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score`` for each whole text of ``docs``; a higher score is likelier toxic. Null counts as empty."""
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(_measured(model, ["doc_id"], True), "doc_id long, score double")


def held_out_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Learns from the labels of two thirds of the ids and scores every text; ``held_out`` marks the last third."""
    model = train_toxicity_model(docs, labels.where(id_remainder(3) != 1))
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", (id_remainder(3) == 1).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
