"""Words and word shingles of whole Arrow batches, hashed with numpy.

A word is a run of characters other than ASCII white space. All functions work
on the UTF-8 bytes of a batch at once, so their cost is a few vector passes
over the text and no Python object is made for a word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Text bytes hashed in one vector pass, which bounds scratch memory to some 20 times this.
PIECE_BYTES = 1 << 19
#: Text bytes of the rows that are worked on together, unless a single text is longer.
SLICE_BYTES = 1 << 19

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_VALUE = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array, end to end, and where each row starts (one more entry than rows).

    Null rows count as empty.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    n = len(texts)
    if n == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, n + 1, texts.offset * 8)
    first, last = int(bounds[0]), int(bounds[-1])
    raw = np.frombuffer(data, np.uint8, last - first, first) if last > first else np.zeros(0, np.uint8)
    return raw, bounds - first


def text_slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Cut the rows of a string array into runs of at most ``most`` text bytes, or one longer text."""
    starts = text_bytes(texts)[1]
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(starts, starts[at] + most, side="right")) - 1)
        yield at, to
        at = to


def small_batches(batches: Iterator[pa.RecordBatch], column: int = 0) -> Iterator[pa.RecordBatch]:
    """The same rows in batches that hold little text in ``column``.

    Spark cuts batches by rows, so one of them may hold very much text.
    """
    for batch in batches:
        for at, to in text_slices(batch.column(column)):
            yield batch.slice(at, to - at)


def _word_begins(raw: np.ndarray, rows: np.ndarray, gaps: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Which bytes are blank, and which begin a word; a row's first byte may begin one too."""
    blank = gaps[raw]
    begins = ~blank
    begins[1:] &= blank[:-1]
    first = rows[:-1][rows[:-1] < rows[1:]]
    begins[first] = ~blank[first]
    return blank, begins


def batch_word_counts(texts: pa.Array) -> np.ndarray:
    """Words of each text of a batch."""
    raw, rows = text_bytes(texts)
    return np.diff(np.searchsorted(np.flatnonzero(_word_begins(raw, rows)[1]), rows))


def word_count(text: Column | str) -> Column:
    """Words of a text column; a null text has none."""

    @F.arrow_udf("bigint")
    def count(texts: pa.Array) -> pa.Array:
        counts = [batch_word_counts(texts.slice(at, to - at)) for at, to in text_slices(texts)]
        return pa.array(np.concatenate([np.zeros(0, np.int64), *counts]), pa.int64())

    return count(text)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all 64 bits."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(n: int) -> np.ndarray:
    out = np.full(n, _BASE, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def word_hashes(texts: pa.Array, lower: bool = False, gaps: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash for each word of a batch, and the number of words before each row.

    ``lower`` folds A-Z to a-z first; ``gaps`` tells for each byte whether it stands between words. The second array has one more entry than
    rows, so row ``i`` owns words ``bounds[i]:bounds[i + 1]``.
    """
    raw, rows = text_bytes(texts)
    if not len(raw):
        return np.zeros(0, np.uint64), np.zeros(len(rows), np.int64)
    blank, begins = _word_begins(raw, rows, gaps)
    ends = ~blank
    ends[:-1] &= blank[1:]
    last = rows[1:][rows[:-1] < rows[1:]] - 1
    ends[last] = ~blank[last]
    starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    bounds = np.searchsorted(starts, rows)
    out = np.empty(len(starts), np.uint64)
    powers = _powers(int((stops - starts).max(initial=1)))
    at = 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(stops, starts[at] + PIECE_BYTES)))
        first, last = int(starts[at]), int(stops[to - 1])
        piece = raw[first:last]
        sizes = stops[at:to] - starts[at:to]
        inside = ~blank[first:last]
        value = _BYTE_VALUE[_LOWER[piece[inside]] if lower else piece[inside]]
        heads = np.cumsum(sizes) - sizes
        value *= powers[np.arange(len(value)) - np.repeat(heads, sizes)]
        out[at:to] = np.add.reduceat(value, heads)
        at = to
    return mix(out), bounds


def shingles(words: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``width`` words inside each row, with new row bounds.

    A row with fewer words gives one hash, of its whole word sequence; a row
    without words gives none.
    """
    counts = np.diff(bounds)
    sizes = np.where(counts >= width, counts - width + 1, (counts > 0).astype(np.int64))
    out_bounds = np.concatenate([[0], np.cumsum(sizes)])
    factors = mix(np.arange(1, width + 1, dtype=np.uint64)) | np.uint64(1)
    padded = np.concatenate([words, np.zeros(width, np.uint64)])
    starts = np.repeat(bounds[:-1] - out_bounds[:-1], sizes) + np.arange(out_bounds[-1])
    short = np.repeat(np.where(counts < width, counts, width), sizes)
    out = np.zeros(len(starts), np.uint64)
    for k in range(width):
        part = padded[starts + k] * factors[k]
        part[short <= k] = 0
        out += part
    return mix(out), out_bounds
