"""Packing against a plain search through all bins, and on the same documents split in other ways (texts made up for the tests)."""

from __future__ import annotations

import numpy as np
import pytest

from pitlane.llm import packing, similar_vectors


def packed_plainly(sizes, sources, copies, capacity):
    """Largest piece first, each into the fullest bin that takes it, by looking at every bin."""
    per_bin = max(1.0, capacity / max(1.0, np.mean(sizes)))
    places = {s: max(1, int(np.ceil(2 * per_bin * np.sum(sources == s) / len(sizes)))) for s in set(sources.tolist())}
    bins: list[list[int]] = []
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        fits = []
        for b, held in enumerate(bins):
            left = capacity - sum(sizes[j] for j in held)
            crowded = sum(sources[j] == sources[i] for j in held) >= places[int(sources[i])]
            copied = copies[i] >= 0 and any(copies[j] == copies[i] for j in held)
            if left >= sizes[i] and not crowded and not copied:
                fits.append((left, b))
        if fits:
            bins[min(fits)[1]].append(i)
        else:
            bins.append([i])
    return bins


@pytest.mark.parametrize("seed", range(20))
def test_bins_are_those_of_a_plain_search(seed):
    rng = np.random.default_rng(seed)
    n, capacity = int(rng.integers(1, 60)), 30
    sizes, sources, copies = rng.integers(1, capacity + 1, n), rng.integers(0, 3, n), rng.integers(-3, 3, n)
    sources = np.unique(sources, return_inverse=True)[1]
    bins, offsets = packing.best_fit(sizes, sources, copies, capacity)
    expected = packed_plainly(sizes, sources, copies, capacity)
    assert [np.flatnonzero(bins == b).tolist() for b in range(bins.max() + 1)] == [sorted(b) for b in expected]
    for b in expected:
        assert [int(offsets[i]) for i in b] == np.cumsum([0, *[int(sizes[i]) for i in b[:-1]]]).tolist()


def test_the_split_of_the_input_changes_no_bin(spark, monkeypatch):
    monkeypatch.setattr(packing, "SHARD_PIECES", 50)
    monkeypatch.setattr(packing, "REPEATS", 2)
    rows = [(i, f"w{i % 90} " * (i % 37), None if i % 5 else "web") for i in range(200)] + [(7, "again and again", "web")] * 5 + [(None, "no number", "web")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    one, other = (packing.packed_sequences(d, capacity=60).collect() for d in (docs.coalesce(1), docs.orderBy("text").repartition(7)))
    assert sorted(map(str, one)) == sorted(map(str, other))
    assert sum(r["n_words"] for r in one) == sum(len(t.split()) for _, t, _ in rows)
    assert len({r["bin_id"] for r in one if r["doc_id"] == 7 and r["n_words"] == 3}) == 5


def test_recall_counts_missing_links_and_no_surplus():
    assert similar_vectors.link_recall({}, {}) == 1.0
    assert similar_vectors.link_recall({1: 4, 2: 6}, {1: 4, 2: 6, 3: 9}) == 1.0
    assert similar_vectors.link_recall({1: 4, 2: 6}, {1: 9}) == 0.4
