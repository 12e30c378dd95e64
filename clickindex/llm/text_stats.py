"""Statistics of whole texts, computed for an Arrow batch at a time."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from clickindex.llm.words import mix, shingles, text_bytes, text_slices, word_hashes

#: Symbols that prose hardly uses.
SYMBOLS = "#*$%&|<>"
_BLANKS = " \t\n\r\x0b\x0c"

STATS = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_lines", "n_distinct_words", "n_letters", "n_capitals", "n_digits", "n_marks",
)
STATS_TYPE = f"struct<{','.join(f'{name}:bigint' for name in STATS)}>"


def _table(chars: str) -> np.ndarray:
    out = np.zeros(256, bool)
    out[np.frombuffer(chars.encode("ascii"), np.uint8)] = True
    return out


_IS_SYMBOL = _table(SYMBOLS)
_IS_MARK = _table("!?")
_IS_CAPITAL = _table("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_IS_DIGIT = _table("0123456789")
#: ASCII letters, and the first byte of any other character from U+00C0 on.
_IS_LETTER = _IS_CAPITAL | _table("abcdefghijklmnopqrstuvwxyz") | (np.arange(256) >= 0xC3)
#: The first byte of a character that is not ASCII white space.
_IS_INK = ((np.arange(256) & 0xC0) != 0x80) & ~_table(_BLANKS)


def _per_row(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(flags), bounds))


def _again(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Which values occur more than once in their row, as ``(in all, but the first)``."""
    rows = np.repeat(np.arange(len(bounds) - 1, dtype=np.uint64), np.diff(bounds))
    keys = mix(values + mix(rows + np.uint64(1)))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    shared, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:][same]] = True
    shared[order[:-1][same]] = True
    return shared | later, later


def _repeated_words(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Words of each row inside a 3-word window that the row holds at least twice."""
    windows, window_bounds = shingles(words, bounds, 3)
    shared, _ = _again(windows, window_bounds)
    rows = np.repeat(np.arange(len(bounds) - 1), np.diff(window_bounds))
    starts = bounds[rows] + np.arange(len(windows)) - window_bounds[rows]
    covered = np.zeros(len(words) + 3, bool)
    for k in range(3):
        covered[starts[shared] + k] = True
    return _per_row(covered[: len(words)], bounds)


def _lines(text: str | None) -> tuple[int, int]:
    """Lines with a word, and how many of them equal an earlier one."""
    lines = [line for line in (text or "").split("\n") if line.strip(_BLANKS)]
    return len(lines), len(lines) - len(set(lines))


def batch_stats(texts: pa.Array) -> pa.StructArray:
    """``STATS`` of each text; a null text counts as empty."""
    raw, rows = text_bytes(texts)
    words, bounds = word_hashes(texts)
    _, later = _again(words, bounds)
    lines = np.array([_lines(t) for t in texts.to_pylist()], np.int64).reshape(-1, 2)
    counts = np.diff(bounds)
    columns = [
        counts,
        _per_row(_IS_INK[raw], rows),
        _per_row(_IS_SYMBOL[raw], rows),
        lines[:, 1],
        _repeated_words(words, bounds),
        lines[:, 0],
        counts - _per_row(later, bounds),
        _per_row(_IS_LETTER[raw], rows),
        _per_row(_IS_CAPITAL[raw], rows),
        _per_row(_IS_DIGIT[raw], rows),
        _per_row(_IS_MARK[raw], rows),
    ]
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], names=list(STATS))


def text_stats(text: Column | str) -> Column:
    """``STATS`` of a text column as one struct."""

    @F.arrow_udf(STATS_TYPE)
    def stats(texts: pa.Array) -> pa.Array:
        parts = [batch_stats(texts.slice(at, to - at)) for at, to in text_slices(texts)]
        return pa.concat_arrays(parts) if parts else batch_stats(texts)

    return stats(text)
