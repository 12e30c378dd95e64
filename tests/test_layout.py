"""The byte-layout kernel against a plain-Python reading of the same text."""

from __future__ import annotations

import re
import tracemalloc
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickindex.operators import layout

TOKEN = re.compile(rb"[^ \t\n\r\f]+")
BOM = "\ufeff".encode()


def reference_lines(text: str):
    data = text.encode()
    if data == BOM:
        return []
    out, start, i, n = [], 0, 0, 0
    while i < len(data):
        if data[i] in (10, 13):
            end = i
            i += 2 if data[i : i + 2] == b"\r\n" else 1
            out.append((start, data[start:end]))
            start = i
        else:
            i += 1
    if start < len(data):
        out.append((start, data[start:]))
    lines = []
    for k, (off, raw) in enumerate(out):
        if k == 0 and raw.startswith(BOM):
            raw = raw[3:]
        lines.append((off, k + 1, raw.decode()))
    return lines


def reference_tokens(text: str):
    data = text.encode()
    skip = 3 if data.startswith(BOM) else 0
    starts = [off for off, _, _ in reference_lines(text)]
    out = []
    for k, m in enumerate(TOKEN.finditer(data, skip)):
        line = max(s for s in starts if s <= m.start())
        out.append((k + 1, m.start(), line, m.group().decode()))
    return out


def run_kernel(texts, fn, **kw):
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), pa.array(texts, pa.string())], names=["k", "t"])
    rows = []
    for out in fn(iter([batch]), keys=["k"], text_col="t", **kw):
        rows.extend(out.to_pylist())
    return rows


PIECES = ["a", "b", " ", "\u00e9", "\t", "\n", "\r", "\r\n", "\f", "\x0b", "\xa0", "\u65e5", "\ufeff"]
TEXT = st.lists(st.sampled_from(PIECES), max_size=40).map("".join)


@settings(max_examples=300, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=6))
def test_lines_match_reference(texts):
    got = run_kernel(texts, layout.split_lines, bom_col=None)
    expected = [
        {"k": k, "byte_offset": off, "line_no": no, "line": line}
        for k, t in enumerate(texts)
        for off, no, line in reference_lines(t)
    ]
    assert got == expected


@settings(max_examples=300, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=6))
def test_tokens_match_reference(texts):
    got = run_kernel(texts, layout.token_positions)
    expected = [
        {"k": k, "token_no": no, "byte_offset": off, "line_offset": line, "token": tok}
        for k, t in enumerate(texts)
        for no, off, line, tok in reference_tokens(t)
    ]
    assert got == expected


@settings(max_examples=200, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=6))
def test_profile_matches_reference(texts):
    got = run_kernel(texts, layout.text_profile)
    for row, t in zip(got, texts):
        data = t.encode()
        lines = reference_lines(t)
        assert row["bytes"] == len(data)
        assert row["lines"] == len(lines)
        assert row["blank_lines"] == sum(1 for _, _, line in lines if line == "")
        assert row["tokens"] == len(reference_tokens(t))
        assert row["crlf"] == data.count(b"\r\n")
        assert row["lone_cr"] == data.count(b"\r") - data.count(b"\r\n")
        assert row["lone_lf"] == data.count(b"\n") - data.count(b"\r\n")
        assert row["has_bom"] == data.startswith(BOM)
        assert row["non_ascii"] == any(ch > 0x7F for ch in data)


@settings(max_examples=200, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=6), st.integers(1, 40))
def test_token_counts_match_reference(texts, size):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(layout, "CHUNK_BYTES", size)
        got = Counter()
        for row in run_kernel(texts, layout.token_counts):
            got[row["k"], row["token"]] += row["occurrences"]
    assert got == Counter((k, token) for k, t in enumerate(texts) for _, _, _, token in reference_tokens(t))


def test_cr_lf_across_rows_is_not_one_terminator():
    rows = run_kernel(["a\r", "\nb"], layout.split_lines, bom_col=None)
    assert [(r["k"], r["byte_offset"], r["line"]) for r in rows] == [(0, 0, "a"), (1, 0, ""), (1, 1, "b")]


def test_large_batches_are_chunked(monkeypatch):
    monkeypatch.setattr(layout, "CHUNK_BYTES", 8)
    texts = ["one two\nthree", "", "four\r\nfive six seven", "x"]
    rows = run_kernel(texts, layout.split_lines, bom_col=None)
    expected = [{"k": k, "byte_offset": o, "line_no": n, "line": s} for k, t in enumerate(texts) for o, n, s in reference_lines(t)]
    assert rows == expected


def test_scratch_memory_does_not_grow_with_the_batch():
    batch = pa.RecordBatch.from_arrays([pa.array([str(i) for i in range(200)]), pa.array(["some words\n" * 6_000] * 200)], names=["path", "content"])
    for kernel, more in ((layout.split_lines, (None,)), (layout.token_positions, ()), (layout.text_profile, ())):
        tracemalloc.start()
        for part in kernel(iter([batch]), ["path"], "content", *more):
            del part
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert peak < 200e6, kernel.__name__


def test_scratch_memory_does_not_grow_with_a_text():
    text = "some words\n" * 1_000_000
    batch = pa.RecordBatch.from_arrays([pa.array(["p"]), pa.array([text])], names=["path", "content"])
    for kernel, more, counted in ((layout.split_lines, (None,), "line_no"), (layout.token_positions, (), "token_no"), (layout.text_profile, (), "tokens")):
        tracemalloc.start()
        for part in kernel(iter([batch]), ["path"], "content", *more):
            last = part.column(counted)[-1].as_py()
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert peak < 60e6 and last == (1_000_000 if counted == "line_no" else 2_000_000), kernel.__name__


@settings(max_examples=200, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=6), st.integers(1, 9))
def test_long_texts_are_cut_without_a_trace(texts, size):
    kernels = ((layout.split_lines, {"bom_col": None}), (layout.token_positions, {}), (layout.text_profile, {}))
    whole = [run_kernel(texts, kernel, **more) for kernel, more in kernels]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(layout, "CHUNK_BYTES", size)
        assert [run_kernel(texts, kernel, **more) for kernel, more in kernels] == whole
