"""Vectorised word hashing over batches of texts.

A word is a maximal run of bytes other than space and the control characters tab to
carriage return; ``A-Z`` are read as ``a-z``. All words of a batch are hashed at once with
numpy, so a task spends nanoseconds on a character and no Python loop runs over words.
Work goes slice by slice through a batch, so that memory is bounded by the longest text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
SLICE_ROWS = 1000
_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1

_is_space = np.zeros(256, dtype=bool)
_is_space[[0x20, *range(0x09, 0x0E)]] = True
#: Every ASCII character but letters and digits, for words without the signs around them.
SIGNS = np.arange(256) < 128
SIGNS[[*range(48, 58), *range(65, 91), *range(97, 123)]] = False


def mix(x: np.ndarray) -> np.ndarray:
    """Finalises 64-bit hashes so that every output bit depends on every input bit."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _byte_codes() -> np.ndarray:
    codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    codes[65:91] = codes[97:123]
    return codes


_codes = _byte_codes()
_powers: dict[str, np.ndarray] = {}


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2^64, at least ``n`` of each."""
    if len(_powers.get("up", ())) < n:
        size = max(SLICE_BYTES + (1 << 16), 1 << int(n - 1).bit_length())
        inverse = pow(_BASE, -1, 1 << 64)
        for name, base in (("up", _BASE), ("down", inverse)):
            steps = np.full(size, base & _MASK, dtype=np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Running polynomial hash of ``data``; differences give the hash of any span (see ``span_hashes``)."""
    up, _ = _powers_to(len(data) + 1)
    out = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_codes[data] * up[: len(data)], out=out[1:])
    return out


def span_hashes(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the byte spans ``[start, end)``; equal text gives equal hashes wherever it stands."""
    _, down = _powers_to(len(prefix))
    return mix((prefix[ends] - prefix[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def span_codes(prefix: np.ndarray, starts: np.ndarray, length: int, buckets: int) -> np.ndarray:
    """Bucket of each span of ``length`` bytes; quicker than ``span_hashes`` and good enough to spread n-grams."""
    _, down = _powers_to(len(prefix))
    spread = (prefix[starts + length] - prefix[starts]) * down[starts] * np.uint64(0xD6E8FEB86659FD93)
    return ((spread >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


def text_buffers(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all ``texts`` end to end, and the offset of each; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[bounds[0] : bounds[-1]], bounds - bounds[0]


def slices(offsets: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of up to ``limit`` bytes and ``SLICE_ROWS`` rows; a longer text gets a range of its own."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1)
        last = min(last, first + SLICE_ROWS, n)
        yield first, last
        first = last


def word_spans(data: np.ndarray, offsets: np.ndarray, breaks: np.ndarray = _is_space) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word in ``data``, and where each text's words begin in that list.

    A word never runs over from one text to the next, even without white space between them.
    ``breaks`` tells for each byte whether it ends a word.
    """
    inner = ~breaks[data]
    starts_at = inner.copy()
    starts_at[1:] &= ~inner[:-1]
    ends_at = inner.copy()
    ends_at[:-1] &= ~inner[1:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    starts_at[cuts] = inner[cuts]
    ends_at[cuts - 1] = inner[cuts - 1]
    starts = np.flatnonzero(starts_at)
    return starts, np.flatnonzero(ends_at) + 1, np.searchsorted(starts, offsets)


def hashed_words(texts: pa.Array | pa.ChunkedArray, breaks: np.ndarray = _is_space) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Per slice of rows: first row, last row (exclusive), the hash of every word, and each row's bounds in that list."""
    data, offsets = text_buffers(texts)
    for first, last in slices(offsets):
        part = data[offsets[first] : offsets[last]]
        bounds = offsets[first : last + 1] - offsets[first]
        starts, ends, rows = word_spans(part, bounds, breaks)
        yield first, last, span_hashes(prefix_hashes(part), starts, ends), rows


def shingles(words: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each row's runs of ``width`` words, and each row's bounds in that list.

    A row with fewer words has its whole word sequence as its one shingle; a row without words has none.
    """
    counts = np.diff(bounds)
    sizes = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    out_bounds = np.concatenate([[0], np.cumsum(sizes)])
    first = np.repeat(bounds[:-1] - out_bounds[:-1], sizes) + np.arange(out_bounds[-1])
    room = np.repeat(np.minimum(counts, width), sizes)
    padded = np.concatenate([words, np.zeros(width, np.uint64)])
    out = np.zeros(len(first), np.uint64)
    for i in range(width):
        out = np.where(i < room, mix(out * np.uint64(_BASE) + padded[first + i] + np.uint64(1)), out)
    return out, out_bounds


def run_hashes(words: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each row's runs of ``width`` words, and each row's bounds in that list; a row with fewer words has none. The cost does not grow with ``width``."""
    prefix = word_prefix(words)
    sizes = np.maximum(np.diff(bounds) - width + 1, 0)
    out_bounds = np.concatenate([[0], np.cumsum(sizes)])
    starts = np.repeat(bounds[:-1] - out_bounds[:-1], sizes) + np.arange(out_bounds[-1])
    return span_hashes(prefix, starts, starts + width), out_bounds


def word_prefix(words: np.ndarray) -> np.ndarray:
    """Running polynomial hash of word hashes, for ``span_hashes`` over words."""
    up, _ = _powers_to(len(words) + 1)
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * up[: len(words)], dtype=np.uint64)])


def distinct_per_row(values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's distinct values in ascending order, and the rows' new bounds."""
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    order = np.lexsort((values, row))
    values, row = values[order], row[order]
    keep = np.ones(len(values), dtype=bool)
    keep[1:] = (values[1:] != values[:-1]) | (row[1:] != row[:-1])
    values, row = values[keep], row[keep]
    return values, np.searchsorted(row, np.arange(len(bounds)))
