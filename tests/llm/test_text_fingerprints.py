from __future__ import annotations

import hashlib
import re

import numpy as np
from pyspark.sql import functions as F

from pitlane.llm.text_fingerprints import as_text, changed_paragraphs, fingerprints, likeness

TEXTS = [
    "", None, " ", "\n", "\n\n\n", "word", "One. Two! Three? Four", "a b c d e f g h i j k l", "x" * 300_000, "Title\n\nFirst line.\nSecond line.\n \n\tLast part.\r\n\r\nEnd",
    "é 日本語 " * 40 + "\n\n" + "🙂 " * 50, "no end\n", "same\nsame\nsame\n\nsame", "A. b" * 2000,
]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tree(text):
    """Names of sections and paragraphs, and the pieces' texts, split step by step."""
    white = " \t\n\x0b\x0c\r"
    sections, rest = [], text
    while rest:
        blank = re.search(r"\n[ \t\r]*\n[ \t\n\x0b\x0c\r]*", rest[1:])
        end = blank.end() + 1 if blank else len(rest)
        sections.append(rest[:end])
        rest = rest[end:]
    out = []
    for s in sections:
        paragraphs = re.findall(rf"[^\n]*\n[{white}]*|[^\n]+", s)
        out.append([(sha(p), re.findall(rf"[{white}]*(?:[^{white}]{{0,63}}[^{white}.!?][{white}]+){{0,7}}[^{white}]{{1,64}}[{white}]*|[{white}]+", p)) for p in paragraphs])
    names = [sha("".join(name for name, _ in s)) for s in out]
    return sha("".join(names)), names, out


def test_trees_follow_their_definition_and_cover_the_whole_text(spark):
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(TEXTS)], "doc_id long, text string, tree string")
    for r in fingerprints(docs).collect():
        text = TEXTS[r.doc_id] or ""
        root, names, sections = tree(text)
        assert r.tree.root == root and [s.name for s in r.tree.sections] == names
        assert [[p.name for p in s.paragraphs] for s in r.tree.sections] == [[name for name, _ in s] for s in sections]
        assert "".join(piece for s in sections for _, pieces in s for piece in pieces) == text
        lengths = [[[piece & 4095 for piece in p.pieces] for p in s.paragraphs] for s in r.tree.sections]
        assert lengths == [[[min(len(piece), 4095) for piece in pieces] for _, pieces in s] for s in sections]


def test_equal_texts_and_only_those_share_a_root_and_line(spark):
    rng = np.random.default_rng(1)
    texts = ["".join(rng.choice(["a ", "b. ", "\n", "\n\n", " "], rng.integers(0, 7))) for _ in range(400)] + TEXTS
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = fingerprints(docs).select("doc_id", "tree.root", as_text(F.col("tree")).alias("line")).collect()
    groups = {texts[r.doc_id] or "": {(x.root, x.line) for x in rows if (texts[x.doc_id] or "") == (texts[r.doc_id] or "")} for r in rows}
    assert all(len(found) == 1 for found in groups.values())
    assert len({x for found in groups.values() for x in found}) == len({x[0] for found in groups.values() for x in found}) == len(groups)


def test_likeness_is_the_share_of_common_pieces(spark):
    pairs = [(a, b) for a in TEXTS for b in TEXTS]
    sides = [fingerprints(spark.createDataFrame([(i, p[k]) for i, p in enumerate(pairs)], "doc_id long, text string")).withColumnRenamed("tree", f"t{k}") for k in (0, 1)]
    for r in sides[0].join(sides[1], "doc_id").select("doc_id", likeness(F.col("t0"), F.col("t1")).alias("near")).collect():
        a, b = (p or "" for p in pairs[r.doc_id])
        parts = [{piece for s in tree(t)[2] for _, pieces in s for piece in pieces} for t in (a, b)]
        sizes = [sum(min(len(x), 4095) for x in found) for found in (*parts, parts[0] & parts[1])]
        assert abs(r.near - (1.0 if a == b else 2 * sizes[2] / (sizes[0] + sizes[1]))) < 1e-12


def test_changed_paragraphs_are_located(spark):
    before = {1: "A.\nB.\n\nC.\nD.", 2: "same", 3: "moved\nlines\n", 5: None}
    after = {1: "A.\nB.\n\nC.\nnew\nD.", 2: "same", 3: "lines\nmoved\n", 4: "x\n\ny", 5: "", None: "without id"}
    schema = "doc_id long, text string"
    trees = [fingerprints(spark.createDataFrame(list(rows.items()), schema)) for rows in (before, after)]
    assert {tuple(r) for r in changed_paragraphs(*trees).collect()} == {(1, 1, 1), (4, 0, 0), (4, 1, 0)}
    empty = fingerprints(spark.createDataFrame([], schema))
    assert changed_paragraphs(empty, empty).count() == 0
