"""Fill-in-the-middle training examples: texts cut in three, with the middle moved to the end.

A text is a sequence of units: each run of the letters A-Z and a-z is one, and so is every other character.
Both cuts fall between units, so that no word is torn apart. To find them, the bytes of many texts are sorted
into four classes and kept in one wavelet matrix. Its rank queries count units and characters up to any byte, and
bisection on these counts finds where a given number of units ends, for all texts at once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitlane.llm.words import slices, text_buffers

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

# Classes of bytes. The first two start a unit.
OTHER, FIRST_LETTER, LATER_LETTER, CONTINUATION = range(4)
_letter = np.zeros(256, dtype=bool)
_letter[[*range(65, 91), *range(97, 123)]] = True


class WaveletMatrix:
    """Counts of each class in any prefix of a sequence of values below 4, two bits a value and two rank queries a count."""

    def __init__(self, classes: np.ndarray):
        self.levels = []
        for bit in (1, 0):
            ones = (classes >> bit & 1).astype(bool)
            packed = np.packbits(ones, bitorder="little")
            words = np.zeros(len(ones) // 64 + 1, np.uint64)
            words.view(np.uint8)[: len(packed)] = packed
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])
            self.levels.append((words, before, len(ones) - int(before[-1])))
            classes = np.concatenate([classes[~ones], classes[ones]])

    def count(self, value: int, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often ``value`` occurs in each span ``[start, end)``."""
        for (words, before, zeros), bit in zip(self.levels, (value >> 1, value & 1), strict=True):
            start, end = (self._place(words, before, zeros, bit, at) for at in (start, end))
        return end - start

    @staticmethod
    def _place(words: np.ndarray, before: np.ndarray, zeros: int, bit: int, at: np.ndarray) -> np.ndarray:
        word, rest = at >> 6, (at & 63).astype(np.uint64)
        ones = before[word] + np.bitwise_count(words[word] & ((np.uint64(1) << rest) - np.uint64(1)))
        return zeros + ones if bit else at - ones


def byte_classes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Class of each UTF-8 byte of ``data``; texts begin at ``starts``, and no run of letters goes on from one to the next."""
    letter = _letter[data]
    after_letter = np.concatenate([[False], letter[:-1]])[: len(data)]
    after_letter[starts[starts < len(data)]] = False
    classes = np.where(letter, np.where(after_letter, LATER_LETTER, FIRST_LETTER), OTHER).astype(np.uint8)
    classes[(data & 0xC0) == 0x80] = CONTINUATION
    return classes


def cut_places(texts: pa.Array, first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Units of each text, and the characters before its earlier and its later cut.

    ``first`` and ``second`` are any numbers; modulo the units and one more they say after how many units to cut.
    """
    data, offsets = text_buffers(texts)
    units, *cuts = (np.zeros(len(texts), np.int64) for _ in range(3))
    for a, b in slices(offsets):
        start, end = offsets[a:b] - offsets[a], offsets[a + 1 : b + 1] - offsets[a]
        matrix = WaveletMatrix(byte_classes(data[offsets[a] : offsets[b]], start))

        def begun(at: np.ndarray) -> np.ndarray:
            return matrix.count(OTHER, start, at) + matrix.count(FIRST_LETTER, start, at)

        units[a:b] = begun(end)
        draws = [part[a:b] % (units[a:b] + 1) for part in (first, second)]
        for cut, wanted in zip(cuts, (np.minimum(*draws), np.maximum(*draws)), strict=True):
            # The last byte up to which no more than the wanted units have begun is where the next one begins.
            low, high = start.copy(), end.copy()
            while (low < high).any():
                middle = (low + high + 1) >> 1
                fits = begun(middle) <= wanted
                low, high = np.where(fits, middle, low), np.where(fits, high, middle - 1)
            cut[a:b] = low - start - matrix.count(CONTINUATION, start, low)
    return units, *cuts


@F.arrow_udf(T.StructType([T.StructField(name, T.LongType()) for name in ("n", "first", "second")]))
def _cuts(text: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
    found = cut_places(text, first.to_numpy(zero_copy_only=False), second.to_numpy(zero_copy_only=False))
    return pa.StructArray.from_arrays([pa.array(x) for x in found], ["n", "first", "second"])


def fill_in_middle(docs: DataFrame, seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20) -> DataFrame:
    """Turns each row of ``docs(doc_id, text, ...)`` into a training example.

    Returns ``doc_id, n, form, prefix_chars, middle_chars, output``: the units of the text, then how ``output`` is built.
    ``psm`` is prefix, suffix, middle; ``spm`` is suffix, prefix, middle, for ``suffix_first_percent`` of the texts that are
    cut; each part follows its marker. ``plain`` is the text itself, with null lengths: ``plain_percent`` of all texts, and those
    that are empty or hold a marker. All choices follow from ``seed`` and doc_id alone, so rows that repeat a doc_id are
    cut alike, and so are all rows without one. A null text is an empty one. Other columns are not read.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long").alias(f"draw{i}") for i in range(4)]
    rows = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), *draws)
    rows = rows.withColumn("cut", _cuts("text", "draw0", "draw1"))
    marked = F.lit(False)
    for marker in (PREFIX, SUFFIX, MIDDLE):
        marked = marked | F.contains("text", F.lit(marker))
    plain = (F.col("text") == "") | marked | (F.col("draw2") % 100 >= 100 - plain_percent)
    form = F.when(plain, "plain").when(F.col("draw3") % 100 < suffix_first_percent, "spm").otherwise("psm")
    first, second = F.col("cut.first").cast("int"), F.col("cut.second").cast("int")
    prefix, middle = F.substring("text", F.lit(1), first), F.substring("text", first + 1, second - first)
    suffix = F.substring("text", second + 1, F.length("text"))
    output = (
        F.when(F.col("form") == "plain", F.col("text"))
        .when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
        .otherwise(F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
    )
    cut = F.col("form") != "plain"
    return rows.withColumn("form", form).select(
        "doc_id", F.col("cut.n").alias("n"), "form", F.when(cut, F.col("cut.first")).alias("prefix_chars"),
        F.when(cut, F.col("cut.second") - F.col("cut.first")).alias("middle_chars"), output.alias("output"),
    )


def original_text(output: Column, form: Column) -> Column:
    """The text that an example was made from."""
    part = F.split(output, "|".join((PREFIX, SUFFIX, MIDDLE)))
    return (
        F.when(form == "psm", F.concat(F.get(part, F.lit(1)), F.get(part, F.lit(3)), F.get(part, F.lit(2))))
        .when(form == "spm", F.concat(F.get(part, F.lit(2)), F.get(part, F.lit(3)), F.get(part, F.lit(1))))
        .otherwise(output)
    )
