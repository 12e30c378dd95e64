"""Suffix arrays and the removal of passages that several documents share, against brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest

from clickindex.llm import repeated_passages
from clickindex.llm.repeated_passages import remove_repeated_passages
from clickindex.llm.suffix_array import shared_prefixes, suffix_array


def test_suffix_arrays_equal_sorting():
    rng = random.Random(1)
    for n_letters in (1, 2, 3, 8) * 150:
        text = bytes(rng.randrange(n_letters) for _ in range(rng.randint(0, 50)))
        found = suffix_array(np.frombuffer(text, np.uint8))
        assert found.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
        shared = shared_prefixes(np.frombuffer(text, np.uint8), found, 10)
        for before, at in zip(found, found[1:]):
            common = next((k for k in range(10) if text[before + k : before + k + 1] != text[at + k : at + k + 1] or at + k >= len(text)), 10)
            assert shared[at] == common


def removed(rows: list[tuple], length: int) -> list[tuple]:
    """Id, spans and remaining bytes of each row, by comparing every passage."""
    texts = [(2**63 - 1 if i is None else i, (text or "").encode()) for i, text in rows]
    first: dict[bytes, int] = {}
    for i, text in texts:
        for at in range(len(text) - length + 1):
            passage = text[at : at + length]
            first[passage] = min(first.get(passage, i), i)
    out = []
    for (doc_id, _), (i, text) in zip(rows, texts):
        gone = np.zeros(len(text) + 2, np.int8)
        for at in range(len(text) - length + 1):
            if first[text[at : at + length]] < i:
                gone[at + 1 : at + 1 + length] = 1
        edges = np.flatnonzero(np.diff(gone)).reshape(-1, 2).tolist()
        out.append((doc_id, edges, bytes(b for b, g in zip(text, gone[1:]) if not g)))
    return sorted(out, key=repr)


@pytest.mark.parametrize("most_stretches", [1 << 14, 3])
def test_removal_equals_brute_force(spark, monkeypatch, most_stretches):
    monkeypatch.setattr(repeated_passages, "MOST_STRETCHES", most_stretches)
    monkeypatch.setattr(repeated_passages, "BLOCK_BYTES", 4000)
    rng = random.Random(4)
    passages = ["".join(rng.choices("abcdé \n", k=rng.randint(30, 160))) for _ in range(12)]  # made-up text
    rows = [(i, "".join(rng.choice([*passages, str(rng.random())]) for _ in range(rng.randint(0, 6)))) for i in range(150)]
    rows += [(500, None), (501, ""), (7, passages[0]), (None, passages[1] + passages[2]), (None, passages[1]), (600, "ab" * 400), (601, "ab" * 300)]
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in rows], "doc_id long, text string, block int, key string").repartition(3)
    found = remove_repeated_passages(docs).collect()
    assert sorted([(r.doc_id, [[s.start, s.end] for s in r.spans], bytes(r.kept)) for r in found], key=repr) == removed(rows, 50)


def test_a_long_text_is_cut_alike_in_any_company(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "PIECE", 1000)
    rng = random.Random(5)
    text = "".join(rng.choices("abcdefgh ", k=5000))
    rows = [(1, "short"), (2, text), (3, text[777:] + "end"), (4, "more")]
    found = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: bytes(r.kept) for r in found} == {1: b"short", 2: text.encode(), 3: b"end", 4: b"more"}


def test_empty_tables_and_short_passages(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeated_passages(empty).count() == 0
    with pytest.raises(ValueError):
        remove_repeated_passages(empty, length=20)
