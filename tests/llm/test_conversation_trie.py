from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np
import pytest

from pitlane.llm import conversation_trie
from pitlane.llm.conversation_trie import prefix_trie, with_end_digests

TURNS = "conv_id long, turn long, role string, text string, depth string"


def plain_trie(rows, ids=()):
    """All nodes, found by walking every conversation turn by turn."""
    talks = defaultdict(list, {i: [] for i in ids})
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            talks[conv].append((turn is not None, turn or 0, role or "", text or ""))
    talks = {conv: tuple(t[2:] for t in sorted(turns)) for conv, turns in talks.items()}
    members, children = defaultdict(list), defaultdict(set)
    for conv in sorted(talks):
        for d in range(len(talks[conv]) + 1):
            members[talks[conv][:d]].append(conv)
            if d:
                children[talks[conv][: d - 1]].add(talks[conv][:d])
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = own + sum(saved[c] for c in children[node])
    return sorted(
        (
            members[n][0], len(n), members[n[:-1]][0] if n else None, len(members[n]), len(children[n]), leaves[n], saved[n],
            hashlib.sha256(",".join(str(c) for c in members[n] if len(talks[c]) == len(n)).encode()).hexdigest(),
        )
        for n in members
    )


def trie(spark, rows, ids=None):
    others = None if ids is None else spark.createDataFrame([(i,) for i in ids], "conv_id long")
    found = with_end_digests(*prefix_trie(spark.createDataFrame(rows, TURNS), others))
    return sorted(tuple(r) for r in found.drop("node_high", "node_low").collect())


@pytest.mark.parametrize("longest", [3, 20, 90])
def test_tree_equals_a_plain_walk(spark, longest):
    """The longest conversations reach over three levels of bands."""
    rng = np.random.default_rng(longest)
    rows = []
    for conv in rng.permutation(40).tolist():
        turns = rng.integers(0, longest + 1)
        change = rng.integers(0, longest + 1)
        rows += [(conv * 3000, t, "user" if t % 2 else None, "é" * (t % 5) if t < change else f"own {conv % 7}", "clash") for t in range(turns)]
    assert trie(spark, rows, [-5, 6000]) == plain_trie(rows, [-5, 6000])


def test_odd_turns(spark):
    rows = [
        (1, None, "user", "a", ""), (1, 0, None, None, ""), (2, 5, "user", "a", ""), (2, 5, "user", "a", ""), (2, 900, "", "", ""),
        (3, -7, "user", "a", ""), (None, 1, "user", "lost", ""), (4, 1, "us", "er:a", ""), (5, 1, "use", "r:a", ""), (6, 0, "user", "x" * 200_000, ""),
    ]
    assert trie(spark, rows) == plain_trie(rows)
    assert trie(spark, []) == []
    assert trie(spark, [], [7, 8]) == plain_trie([], [7, 8])


def test_ids_of_a_crowded_end_are_hashed_in_order(spark, monkeypatch):
    monkeypatch.setattr(conversation_trie, "ID_BLOCK_BITS", 2)
    rows = [(conv, 0, "user", "hello", "") for conv in range(-30, 130)]
    assert trie(spark, rows) == plain_trie(rows)
