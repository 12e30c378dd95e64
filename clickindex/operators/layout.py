"""Byte layout of text: lines, token positions and per-file counts.

Offsets in a file are a running sum over its lines. Spark has no scan over an
array, and a window over ``(path, line position)`` would shuffle the whole
corpus by path, so these operators run inside each task with ``mapInArrow``:
the UTF-8 buffer of an Arrow batch is scanned with numpy, without a Python
object per line or token. A file's lines never leave the task that read it.

Rules shared by every output:

* a line ends at LF, CRLF or a lone CR, none of which belongs to it; text after
  the last terminator is a last line; a text that is empty or holds nothing but a
  dropped byte-order mark has no lines;
* a leading U+FEFF (bytes EF BB BF) is left out of the first line's text and
  out of tokens, but its bytes count in offsets;
* a token is a maximal run of bytes other than space, tab, LF, CR and form
  feed. These are ASCII, so a byte-level scan never splits a UTF-8 character.
"""

from __future__ import annotations

import sys

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Functions of this module run inside Spark tasks; ship them by value so an
# executor does not need this package installed to run them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# For each byte whether it belongs to a token: all but space, tab, LF, CR and form feed.
IN_TOKEN = np.ones(256, dtype=bool)
IN_TOKEN[[0x20, 0x09, 0x0A, 0x0D, 0x0C]] = False
# Text bytes scanned at once, unless a single line is longer: the scratch arrays take several times as much.
CHUNK_BYTES = 1 << 20

LINE_SCHEMA = "byte_offset bigint, line_no bigint, line string"
TOKEN_SCHEMA = "token_no bigint, byte_offset bigint, line_offset bigint, token string"
PROFILE_SCHEMA = (
    "bytes bigint, lines bigint, blank_lines bigint, tokens bigint, crlf bigint, "
    "lone_cr bigint, lone_lf bigint, has_bom boolean, non_ascii boolean"
)


class _Layout:
    """Terminators, lines and tokens of a run of consecutive Arrow string rows.

    Only places of line ends and tokens are kept, no figures for every byte.
    """

    def __init__(self, buf: np.ndarray, rs: np.ndarray, re_: np.ndarray, strip_bom: np.ndarray):
        self.buf, self.rs, self.re = buf, rs, re_
        lengths = re_ - rs
        self.filled = lengths > 0
        lf, cr = np.flatnonzero(buf == 0x0A), np.flatnonzero(buf == 0x0D)
        after_cr = lf > rs[self._row(lf)]
        after_cr[after_cr] = buf[lf[after_cr] - 1] == 0x0D
        before_lf = cr + 1 < re_[self._row(cr)]
        before_lf[before_lf] = buf[cr[before_lf] + 1] == 0x0A
        self.crlf_cr, self.lone_cr, self.lone_lf = cr[before_lf], cr[~before_lf], lf[~after_cr]

        # A BOM at the start of a row, honoured only where asked.
        has_bom = lengths >= 3
        idx = rs[has_bom]
        has_bom[has_bom] = (buf[idx] == 0xEF) & (buf[idx + 1] == 0xBB) & (buf[idx + 2] == 0xBF)
        self.has_bom = has_bom
        self.bom_skip = has_bom & strip_bom

        # Lines.
        term_end = np.sort(np.concatenate([lf, self.lone_cr]))
        term_start = np.sort(np.concatenate([self.crlf_cr, self.lone_lf, self.lone_cr]))
        follows = term_end[term_end + 1 < re_[self._row(term_end)]] + 1
        line_start = np.sort(np.concatenate([rs[self.filled], follows]))
        line_row = self._row(line_start)
        nxt = np.append(term_start, len(buf))[np.searchsorted(term_start, line_start)]
        text_end = np.minimum(nxt, re_[line_row])
        text_start = line_start.copy()
        first_line = line_start == rs[line_row]
        text_start[first_line & self.bom_skip[line_row]] += 3
        text_start = np.minimum(text_start, text_end)
        # A row that holds nothing but the mark has no lines.
        held = ~(self.bom_skip & (lengths == 3))[line_row]
        line_start, line_row, text_start, text_end = line_start[held], line_row[held], text_start[held], text_end[held]
        self.line_start, self.line_row, self.text_start, self.text_end = line_start, line_row, text_start, text_end

    def _row(self, places: np.ndarray) -> np.ndarray:
        """The rows that hold these bytes."""
        return np.searchsorted(self.re, places, side="right")

    def _token_bounds(self) -> tuple[np.ndarray, np.ndarray]:
        word = IN_TOKEN[self.buf]
        for k in range(3):
            word[self.rs[self.bom_skip] + k] = False
        firsts, lasts = self.rs[self.filled], self.re[self.filled] - 1
        edge = word.copy()
        edge[1:] &= ~word[:-1]
        edge[firsts] = word[firsts]
        starts = np.flatnonzero(edge)
        edge = word.copy()
        edge[:-1] &= ~word[1:]
        edge[lasts] = word[lasts]
        return starts, np.flatnonzero(edge) + 1

    def _strings(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Arrow strings for byte ranges that are ordered and do not overlap."""
        # The ranges and the gaps between them are one string array over the text, of which every other string is taken.
        bounds = np.column_stack([starts, ends]).astype(np.int64).ravel()
        if not len(bounds):
            return pa.array([], pa.string())
        both = pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(self.buf))
        return both.take(pa.array(np.arange(0, len(bounds), 2))).cast(pa.string())

    @staticmethod
    def _rank_in_row(rows: np.ndarray, n: int) -> np.ndarray:
        first = np.searchsorted(rows, np.arange(n))
        return np.arange(len(rows), dtype=np.int64) - first[rows] + 1

    def lines(self):
        n = len(self.rs)
        return (
            self.line_row,
            self.line_start - self.rs[self.line_row],
            self._rank_in_row(self.line_row, n),
            self._strings(self.text_start, self.text_end),
        )

    def tokens(self):
        n = len(self.rs)
        starts, ends = self._token_bounds()
        rows = self._row(starts)
        line_idx = np.searchsorted(self.line_start, starts, side="right") - 1
        row_base = self.rs[rows]
        return (
            rows,
            self._rank_in_row(rows, n),
            starts - row_base,
            self.line_start[line_idx] - row_base if len(line_idx) else np.empty(0, dtype=np.int64),
            self._strings(starts, ends),
        )

    def token_counts(self):
        starts, ends = self._token_bounds()
        words = self._strings(starts, ends).dictionary_encode()
        size = max(len(words.dictionary), 1)
        pairs, counts = np.unique(self._row(starts) * size + words.indices.to_numpy(), return_counts=True)
        return pairs // size, words.dictionary.take(pa.array(pairs % size)), counts

    def profile(self) -> dict[str, np.ndarray]:
        n = len(self.rs)

        def per_row(rows: np.ndarray) -> np.ndarray:
            return np.bincount(rows, minlength=n).astype(np.int64)

        blank = self.text_start == self.text_end
        non_ascii = np.zeros(n, dtype=bool)
        if self.filled.any():
            non_ascii[self.filled] = np.maximum.reduceat(self.buf, self.rs[self.filled]) >= 0x80
        return {
            "bytes": (self.re - self.rs).astype(np.int64),
            "lines": per_row(self.line_row),
            "blank_lines": per_row(self.line_row[blank]),
            "tokens": per_row(self._row(self._token_bounds()[0])),
            "crlf": per_row(self._row(self.crlf_cr)),
            "lone_cr": per_row(self._row(self.lone_cr)),
            "lone_lf": per_row(self._row(self.lone_lf)),
            "has_bom": self.has_bom,
            "non_ascii": non_ascii,
        }


def _cuts(text: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut a long text after line ends into pieces of about CHUNK_BYTES, or one longer line."""
    lo = 0
    while lo < len(text):
        hi = lo
        while hi < len(text):
            window = text[hi : hi + CHUNK_BYTES]
            ends = np.flatnonzero((window == 0x0A) | (window == 0x0D))
            if len(ends):
                hi += int(ends[-1]) + 1
                if text[hi - 1] == 0x0D and hi < len(text) and text[hi] == 0x0A:
                    hi += 1
                break
            hi += len(window)
        yield lo, hi
        lo = hi


def _layouts(batch: pa.RecordBatch, text_col: str, bom_col: str | None = None) -> Iterator[tuple[pa.RecordBatch, _Layout, int]]:
    """Layouts of about CHUNK_BYTES of text each, with their rows of the batch and where they start in their row.

    A layout holds whole rows and starts at 0, unless a row is longer: its pieces follow each other.
    """
    text = pc.fill_null(batch.column(text_col), "").cast(pa.large_string())
    offsets = np.frombuffer(text.buffers()[1], dtype=np.int64)[text.offset : text.offset + len(text) + 1]
    data_buf = text.buffers()[2]
    data = np.frombuffer(data_buf, dtype=np.uint8) if data_buf is not None else np.zeros(0, dtype=np.uint8)
    n = len(text)
    lo = 0
    while lo < n:
        hi = int(np.searchsorted(offsets, offsets[lo] + CHUNK_BYTES, side="right")) - 1
        hi = min(max(hi, lo + 1), n)
        part, base = batch.slice(lo, hi - lo), offsets[lo]
        buf = data[base : offsets[hi]]
        if len(buf) > CHUNK_BYTES:
            for start, end in _cuts(buf):
                marked = _bom_flags(part, bom_col) if start == 0 else np.zeros(1, dtype=bool)
                yield part, _Layout(buf[start:end], np.array([0]), np.array([end - start]), marked), start
        else:
            yield part, _Layout(buf, offsets[lo:hi] - base, offsets[lo + 1 : hi + 1] - base, _bom_flags(part, bom_col)), 0
        lo = hi


def _bom_flags(part: pa.RecordBatch, flag_col: str | None) -> np.ndarray:
    if flag_col is None:
        return np.ones(part.num_rows, dtype=bool)
    return np.asarray(pc.fill_null(part.column(flag_col), False).to_numpy(zero_copy_only=False), dtype=bool)


def split_lines(batches: Iterator[pa.RecordBatch], keys: list[str], text_col: str, bom_col: str | None) -> Iterator[pa.RecordBatch]:
    """One output row per line: the key columns, byte_offset, line_no, line."""
    for batch in batches:
        earlier = 0
        for part, lay, start in _layouts(batch, text_col, bom_col):
            rows, offs, numbers, text = lay.lines()
            earlier = earlier if start else 0
            take = pa.array(rows, type=pa.int64())
            cols = [part.column(k).take(take) for k in keys]
            yield pa.RecordBatch.from_arrays(
                cols + [pa.array(offs + start, pa.int64()), pa.array(numbers + earlier, pa.int64()), text],
                names=keys + ["byte_offset", "line_no", "line"],
            )
            earlier += len(rows)


def running_offsets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Where each row of ``path, split, text`` starts in its split, every text being followed by one byte.

    The rows of a split follow each other in one task.
    """
    now, before = None, 0
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = np.asarray(pc.binary_length(batch.column(2)).to_numpy(zero_copy_only=False), np.int64) + 1
        path = batch.column(0).dictionary_encode().indices.to_numpy(zero_copy_only=False)
        split = batch.column(1).to_numpy(zero_copy_only=False)
        heads = np.flatnonzero(np.concatenate([[True], (path[1:] != path[:-1]) | (split[1:] != split[:-1])]))
        total = np.concatenate([[0], np.cumsum(sizes)])
        offsets = total[:-1] - np.repeat(total[heads], np.diff(np.append(heads, len(sizes))))
        first = (batch.column(0)[0].as_py(), int(split[0]))
        if first == now:
            offsets[: heads[1] if len(heads) > 1 else len(sizes)] += before
        now, before = (batch.column(0)[len(sizes) - 1].as_py(), int(split[-1])), int(offsets[-1] + sizes[-1])
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(offsets)], names=["path", "split", "text", "offset"])


def token_positions(batches: Iterator[pa.RecordBatch], keys: list[str], text_col: str) -> Iterator[pa.RecordBatch]:
    """One output row per token: keys, token_no, byte_offset, line_offset, token."""
    for batch in batches:
        earlier = 0
        for part, lay, start in _layouts(batch, text_col):
            rows, numbers, offs, line_offs, text = lay.tokens()
            earlier = earlier if start else 0
            take = pa.array(rows, type=pa.int64())
            cols = [part.column(k).take(take) for k in keys]
            places = [pa.array(c, pa.int64()) for c in (numbers + earlier, offs + start, line_offs + start)]
            yield pa.RecordBatch.from_arrays(cols + places + [text], names=keys + ["token_no", "byte_offset", "line_offset", "token"])
            earlier += len(rows)


def token_counts(batches: Iterator[pa.RecordBatch], keys: list[str], text_col: str) -> Iterator[pa.RecordBatch]:
    """One output row per distinct token of a text: keys, token, occurrences. A long text gives such rows for each of its pieces."""
    for batch in batches:
        for part, lay, _ in _layouts(batch, text_col):
            rows, text, counts = lay.token_counts()
            cols = [part.column(k).take(pa.array(rows, pa.int64())) for k in keys]
            yield pa.RecordBatch.from_arrays(cols + [text, pa.array(counts, pa.int64())], names=keys + ["token", "occurrences"])


def text_profile(batches: Iterator[pa.RecordBatch], keys: list[str], text_col: str) -> Iterator[pa.RecordBatch]:
    """One output row per input row: keys and the counts of PROFILE_SCHEMA."""
    for batch in batches:
        held = None
        for part, lay, start in _layouts(batch, text_col):
            prof = lay.profile()
            if start:  # a further piece of the row before: counts add up, and only its start can be a mark
                prof = {k: held[1][k] if k == "has_bom" else held[1][k] + v for k, v in prof.items()}
            elif held:
                yield _profile_rows(*held, keys)
            held = part, prof
        if held:
            yield _profile_rows(*held, keys)


def _profile_rows(part: pa.RecordBatch, prof: dict[str, np.ndarray], keys: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([part.column(k) for k in keys] + [pa.array(v) for v in prof.values()], names=keys + list(prof))
