"""Fingerprints of texts that tell whether two texts are equal, how alike they are, and where they differ.

A fingerprint is a Merkle tree. Sections end at blank lines and consist of paragraphs (lines), and these of pieces of
up to eight words that end with their sentence. Each paragraph is named by the hash of its text, each section
by that of its paragraphs' names, and the root by that of the sections' names. So equal roots mean equal texts, and a
branch with an equal name need not be looked into. All work is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Each pattern splits a text completely: no character is left out.
BLANK_LINE = r"\n[ \t\r]*\n"
SECTION = rf"(?s).+?{BLANK_LINE}\s*|.+"
PARAGRAPH = r"[^\n]*\n\s*|[^\n]+"
PIECE = r"\s*(?:\S{0,63}[^\s.!?]\s+){0,7}\S{1,64}\s*|\s+"

# A piece is one number: the low bits hold its length, those above its hash, and a 1 in front gives all the same width.
LENGTH_BITS, HASH_BITS = 12, 36
LONGEST = (1 << LENGTH_BITS) - 1
FRONT = 1 << (LENGTH_BITS + HASH_BITS)


def _parts(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(0))


def _piece(text: Column) -> Column:
    short_hash = F.shiftrightunsigned(F.xxhash64(text), 64 - HASH_BITS)
    return F.shiftleft(short_hash, LENGTH_BITS) + F.least(F.length(text), F.lit(LONGEST)) + F.lit(FRONT)


def _paragraph(text: Column) -> Column:
    return F.struct(F.sha2(text, 256).alias("name"), F.transform(_parts(text, PIECE), _piece).alias("pieces"))


def _named(children: Column) -> Column:
    """A branch over ``children``, named by their names."""
    return F.sha2(F.array_join(F.transform(children, lambda c: c["name"]), ""), 256)


def fingerprint(text: Column) -> Column:
    """The tree of a text: ``root`` and ``sections(name, paragraphs(name, pieces))``. Null counts as an empty text, which has no sections."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    sections = F.when(text.rlike(BLANK_LINE), _parts(text, SECTION)).when(text != "", F.array(text)).otherwise(F.array().cast("array<string>"))
    paragraphs = F.transform(sections, lambda s: F.transform(_parts(s, PARAGRAPH), _paragraph))
    sections = F.transform(paragraphs, lambda p: F.struct(_named(p).alias("name"), p.alias("paragraphs")))
    return F.transform(F.array(sections), lambda s: F.struct(_named(s).alias("root"), s.alias("sections")))[0]


def _pieces(tree: Column) -> Column:
    return F.flatten(F.transform(tree["sections"], lambda s: F.flatten(s["paragraphs"]["pieces"])))


def _chars(pieces: Column) -> Column:
    return F.aggregate(pieces, F.lit(0).cast("long"), lambda total, piece: total + piece.bitwiseAND(F.lit(LONGEST).cast("long")))


def likeness(a: Column, b: Column) -> Column:
    """Share of the characters of two texts, 0 to 1, that lie in pieces which both have; repeats of a piece count once.

    It is 1 if the texts are equal; texts that differ only in the order or number of their pieces come to 1 as well.
    """
    both = F.array_intersect(_pieces(a), _pieces(b))
    total = _chars(F.array_distinct(_pieces(a))) + _chars(F.array_distinct(_pieces(b)))
    return F.when(a["root"] == b["root"], F.lit(1.0)).otherwise(2.0 * _chars(both) / total)


def as_text(tree: Column) -> Column:
    """The fingerprint in one line: the root, then the pieces in hexadecimal, with ``.`` between paragraphs and ``/`` before each section."""
    paragraph = lambda p: F.array_join(F.transform(p["pieces"], F.hex), "")
    section = lambda s: F.concat(F.lit("/"), F.array_join(F.transform(s["paragraphs"], paragraph), "."))
    return F.lower(F.concat(tree["root"], F.array_join(F.transform(tree["sections"], section), "")))


def fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id, tree`` for each row of ``docs(doc_id, text, ...)``; see ``fingerprint``. Other columns are not read."""
    return docs.select("doc_id", fingerprint(F.col("text")).alias("tree"))


def changed_paragraphs(before: DataFrame, after: DataFrame) -> DataFrame:
    """Where the texts of ``after`` have paragraphs that those of ``before`` lack; both are tables of ``fingerprints``.

    Returns ``doc_id, section, paragraph``, counted from 0 in the newer text. Only documents with another root are
    opened, and only their sections with another name. A paragraph that merely moved within its document, or only occurs
    more often, is not reported; a document without predecessor is new as a whole. Rows without doc_id are left
    out, as nothing ties them to an older text; of rows that repeat a doc_id, any older one may hold the paragraph.
    """
    old = before.where("doc_id IS NOT NULL").select("doc_id", F.col("tree.root").alias("root"), F.col("tree.sections").alias("sections"))
    new = after.where("doc_id IS NOT NULL").select("doc_id", F.col("tree.root").alias("root"), F.col("tree.sections").alias("sections"))
    changed = new.join(old.select("doc_id", "root"), ["doc_id", "root"], "left_anti")
    old_sections = old.join(changed.select("doc_id"), "doc_id", "left_semi").select("doc_id", F.explode("sections").alias("s"))
    opened = changed.select("doc_id", F.posexplode("sections").alias("section", "s")).select("doc_id", "section", "s", F.col("s.name").alias("name"))
    opened = opened.join(old_sections.select("doc_id", F.col("s.name").alias("name")), ["doc_id", "name"], "left_anti")
    old_paragraphs = old_sections.select("doc_id", F.explode("s.paragraphs.name").alias("name"))
    paragraphs = opened.select("doc_id", "section", F.posexplode("s.paragraphs.name").alias("paragraph", "name"))
    return paragraphs.join(old_paragraphs, ["doc_id", "name"], "left_anti").select("doc_id", "section", "paragraph")
