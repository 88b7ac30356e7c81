from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pytest

from pitlane.llm import language, mixing, quality, toxicity
from pitlane.llm.labelled import labelled_sample
from pitlane.llm.packing import best_fit, packed_sequences
from pitlane.llm.words import hashed_words, shingles

DOCS = "doc_id long, text string, lang string, source string, score string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_equal_words_have_equal_hashes_wherever_they_stand():
    texts = ["The cat\tthe CAT", None, "", "cat", "x" * 70000 + " cat", "é É"]
    found = {}
    for first, last, hashes, bounds in hashed_words(pa.array(texts)):
        for i in range(first, last):
            mine = hashes[bounds[i - first] : bounds[i - first + 1]]
            plain = [re.sub("[A-Z]", lambda m: m.group().lower(), w) for w in WORD.findall(texts[i] or "")]
            assert len(mine) == len(plain)
            for h, w in zip(mine.tolist(), plain, strict=True):
                assert found.setdefault(w, h) == h
    assert len(set(found.values())) == len(found) == 5
    _, bounds = shingles(np.arange(9, dtype=np.uint64), np.array([0, 5, 5, 7, 9]), 3)
    assert np.diff(bounds).tolist() == [3, 0, 1, 1]


def test_targets_share_all_words_and_stop_at_the_cap(spark):
    sizes = {"a": 10, "b": 1000, "c": 1000, "d": 5, None: 700}
    got = {r.source: r.target for r in mixing.source_targets(spark.createDataFrame(list(sizes.items()), "source string, size long")).collect()}
    weight, left, cut = dict(zip(sizes, [1, 2, 3, 1, 2], strict=True)), float(sum(sizes.values())), {}
    while True:
        level = (left - sum(cut.values())) / sum(w for s, w in weight.items() if s not in cut)
        over = [s for s in sizes if s not in cut and level * weight[s] > 3 * sizes[s]]
        if not over:
            break
        cut |= {s: 3 * sizes[s] for s in over}
    assert got == pytest.approx({s: cut.get(s, level * weight[s]) for s in sizes})
    assert sum(got.values()) == pytest.approx(left)


def test_mix_meets_its_targets_and_repeats_itself(spark):
    rng = np.random.default_rng(5)
    rows = [(i, "w " * int(rng.integers(0, 60)), None, [None, "a", "b", "c"][i % 4], "x") for i in range(800)] + [(900, None, None, "a", "x")]
    docs = spark.createDataFrame(rows, DOCS)
    plan = mixing.mix_plan(docs).toPandas()
    assert plan.sort_values("doc_id").reset_index(drop=True).equals(mixing.mix_plan(docs.repartition(5)).toPandas().sort_values("doc_id").reset_index(drop=True))
    assert (plan["taken"] <= 3 * plan["size"]).all()
    sums = plan.groupby(["source_size", "target"])["taken"].sum()
    assert np.allclose(sums, sums.index.get_level_values("target"), rtol=0.02)
    mix = mixing.mixed(docs).toPandas()
    assert list(mix.columns) == docs.columns
    assert mix["text"].fillna("").str.count("w").sum() == plan["taken"].sum()
    assert mixing.mix_plan(spark.createDataFrame([], DOCS)).count() == 0


def test_packing_places_every_word_once_and_keeps_copies_apart(spark):
    rng = np.random.default_rng(6)
    texts = [" ".join(["w"] * int(n)) + f" {i % 150}" for i, n in enumerate(rng.integers(1, 250, 400))] + [None, "", "same", "same", "same"]
    docs = spark.createDataFrame([(i, t, None, f"s{i % 3}" if i % 5 else None, "x") for i, t in enumerate(texts)], DOCS)
    got = packed_sequences(docs, capacity=100).toPandas()
    assert got.groupby("doc_id")["n_words"].sum().to_dict() == {i: len(WORD.findall(t or "")) for i, t in enumerate(texts)}
    placed = got.dropna(subset=["bin_id"]).sort_values(["bin_id", "bin_offset"])
    for _, rows in placed.groupby("bin_id"):
        assert (rows["bin_offset"] == rows["n_words"].cumsum() - rows["n_words"]).all()
        assert rows["n_words"].sum() <= 100
    assert placed[placed["doc_id"] >= 402]["bin_id"].is_unique
    assert packed_sequences(spark.createDataFrame([], DOCS)).count() == 0


def test_best_fit_takes_the_tightest_compatible_bin():
    bins, offsets = best_fit(np.array([70, 60, 30, 30]), np.zeros(4, int), np.array([0, -1, 0, -1]), 100)
    assert bins.tolist() == [0, 1, 1, 0]
    assert offsets.tolist() == [0, 0, 60, 70]


def naive_spans(text: str) -> dict[str, list[tuple[int, int]]]:
    """The four patterns as they are defined, without any short cut."""
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def valid(kind: str, found: str) -> bool:
        digits = [int(d) for d in re.findall("[0-9]", found)]
        if kind == "ip":
            return all(int(p) <= 255 for p in found.split("."))
        if kind == "card":
            doubled = [d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))]
            return 13 <= len(digits) <= 19 and sum(doubled) % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    return {k: [m.span() for m in re.finditer(p, text) if valid(k, m.group())] for k, p in patterns.items()}


def made_up(rng, stems: list[str], n: int) -> str:
    return " ".join("".join(rng.choice(stems, int(rng.integers(1, 4)))) for _ in range(n))


def test_languages_of_held_out_texts(spark):
    rng = np.random.default_rng(8)
    stems = {"xa": ["tho", "ing", "ere", "wh"], "xb": ["sch", "ung", "keit", "be"], "xc": ["eau", "oi", "ment", "qu"]}
    rows = [(i, made_up(rng, stems[lang], int(rng.integers(2, 60))), lang, None, "x") for i in range(600) for lang in [list(stems)[i % 3]]]
    rows += [(700, None, "xa", None, "x"), (701, "12 %", "xa", None, "x"), (702, "tho ing there", None, None, "x")]
    got = language.held_out_languages(spark.createDataFrame(rows, DOCS)).toPandas().set_index("doc_id")
    aside = got[got["held_out"] & (got.index < 600)]
    assert np.mean([rows[i][2] == p for i, p in aside["lang_pred"].items()]) > 0.97
    assert got.loc[[700, 701], "lang_pred"].tolist() == ["und", "und"]
    assert got["score"].between(0, 1).all()
    assert language.held_out_languages(spark.createDataFrame([], DOCS)).count() == 0


@pytest.fixture(scope="module")
def judged(spark):
    """Invented texts: a fifth noisy and labelled poor, a fifth with insults from an invented list and labelled toxic."""
    rng, docs, labels = np.random.default_rng(9), [], []
    for i in range(900):
        text = made_up(rng, ["tho", "ing", "ere", "wh", "an", "to"], int(rng.integers(20, 80))).split()
        poor, toxic = i % 5 == 0, i % 5 == 1
        if toxic:
            for at in rng.integers(0, len(text), 3):
                text[at] = ["grobb", "zlunk", "vrisk"][at % 3]
        docs.append((i, " ".join(w + "$$$" * poor for w in text), None, None, "x"))
        labels.append((i, int(not poor), int(toxic)))
    docs += [(1000, None, None, None, "x"), (1001, "", None, None, "x")]
    labels += [(1000, None, 1), (1001, 1, None), (None, 1, 1), (2000, 0, 1)]
    return spark.createDataFrame(docs, DOCS), spark.createDataFrame(labels, "doc_id long, quality int, toxic int"), labels


@pytest.mark.parametrize("judge, column", [(quality.held_out_quality, 1), (toxicity.held_out_toxicity, 2)])
def test_labels_of_held_out_texts(spark, judged, judge, column):
    docs, labels, rows = judged
    got = judge(docs, labels).toPandas().set_index("doc_id")
    aside = got[got["held_out"] & (got.index < 900)]
    assert np.mean([rows[i][column] == p for i, p in aside["predicted"].items()]) > 0.95
    assert len(got) == 902
    assert got["score"].between(0, 1).all()
    empty = judge(spark.createDataFrame([], DOCS), spark.createDataFrame([], labels.schema))
    assert empty.count() == 0


def test_toxic_expressions_of_ordinary_words(spark):
    """Invented texts: all have the same words, and only toxic ones have two of them side by side. Copies of one text must not mark its pairs."""
    rng, docs, labels = np.random.default_rng(10), [], []
    for i in range(1500):
        text = [f"w{n}" for n in rng.integers(0, 300, 40)]
        text[10:12], text[30:32] = (["brown", "lamp"], ["w1", "w2"]) if i % 3 == 0 else (["brown", "w1"], ["lamp", "w2"])
        docs.append((i, " ".join(text), None, None, "x"))
        labels.append((i, 1, int(i % 3 == 0)))
    copied = [(2000 + i, "seen only here", None, None, "x") for i in range(50)]
    docs, labels = spark.createDataFrame(docs + copied, DOCS), spark.createDataFrame(labels + [(d[0], 1, 1) for d in copied], "doc_id long, quality int, toxic int")
    got = toxicity.held_out_toxicity(docs, labels).toPandas()
    aside = got[got["held_out"] & (got["doc_id"] < 1500)]
    assert ((aside["doc_id"] % 3 == 0) == aside["predicted"]).mean() > 0.95
    model = toxicity.count_words(docs, labels.selectExpr("doc_id", "toxic label"))
    _, _, words, bounds = next(hashed_words(pa.array(["seen only here", "brown lamp"]), toxicity.SIGNS))
    before, place = toxicity.word_pairs(model.vocabulary, words, bounds)
    assert np.isin((before * toxicity.places(model.vocabulary) + place)[[1, 2, 4]], model.pairs).tolist() == [False, False, True]


def test_toxicity_counts_keep_every_frequent_word_and_pair(spark):
    """Invented texts: much filler must not push out a pair that six toxic texts have, nor may two words with similar hashes be taken for one."""
    names = [f"w{i}" for i in range(3000)]
    _, _, hashes, _ = next(hashed_words(pa.array([" ".join(names)]), toxicity.SIGNS))
    order = np.argsort(hashes)
    near = int(np.argmin(np.diff(hashes[order])))
    bad, good = names[order[near]], names[order[near + 1]]
    filler = "this goes on and on " * 5000
    docs = [(i, f"{filler} {'brown lamp' if i < 6 else 'lamp brown'} {i} {bad if i < 30 else good}") for i in range(60)]
    labels = spark.createDataFrame([(i, int(i < 30)) for i in range(60)], "doc_id long, label int")
    model = toxicity.count_words(spark.createDataFrame(docs, "doc_id long, text string"), labels)
    _, _, words, bounds = next(hashed_words(pa.array(["brown lamp", "lamp brown", bad, good]), toxicity.SIGNS))
    said = model.measures(words, bounds)[:, 0]
    assert said[0] > said[1] + 0.01
    assert said[2] > 0.1 > -0.1 > said[3]


def test_samples_are_bounded_and_weighted(spark):
    rows = spark.range(1000).selectExpr("id doc_id", "int(id % 10 = 0) label")
    got = labelled_sample(rows, 50).toPandas()
    assert got.groupby("label").size().tolist() == [50, 50]
    assert got.groupby("label")["weight"].sum().tolist() == pytest.approx([900, 100])
