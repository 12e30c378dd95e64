"""Ranked search by matched-term masks against scoring every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from clickindex.llm import mask_search
from clickindex.llm.mask_search import best_documents

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    return [t.translate({c: c + 32 for c in range(65, 91)}) for t in TERM.findall(text or "")]


def best_by_scoring_all(docs: list[tuple], items: list[tuple], best: int) -> list[tuple]:
    counted = [(i, Counter(terms(text))) for i, text in docs]
    n_docs, length = sum(bool(c) for _, c in counted), sum(c.total() for _, c in counted)
    held = Counter(t for _, c in counted for t in c)
    out = []
    for item, text in items:
        found = []
        for i, c in counted:
            m = 10 + 90 * c.total() * n_docs // max(1, length)
            weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) for t in set(terms(text)) & set(c)}
            found.append((-sum(w * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t, w in weight.items()), i is None, i))
        out += [(item, rank + 1, i, -score) for rank, (score, _, i) in enumerate(sorted(found, key=lambda f: (f[0], f[1], f[2] or 0))[:best]) if score]
    return sorted(out, key=repr)


@pytest.mark.parametrize("block_terms", [1 << 20, 40])
def test_best_documents_equal_scoring_all(spark, monkeypatch, block_terms):
    monkeypatch.setattr(mask_search, "BLOCK_TERMS", block_terms)
    monkeypatch.setattr(mask_search, "FIRST_STEP", 4)
    rng = random.Random(9)
    words = ["".join(rng.choices("abcdeÉ1", k=rng.randint(1, 3))) for _ in range(120)]  # made-up words

    def text(n: int) -> str:
        return "".join(word + rng.choice([" ", ", ", "-", "\n"]) for word in rng.choices(words, range(1, 121), k=n)).title()

    docs = [(i, text(rng.randint(0, 80))) for i in range(300)]
    docs += [(400, None), (401, ""), (None, docs[5][1]), (3, docs[5][1]), (402, docs[5][1]), (403, "a " * 5000)]
    items = [(i, text(rng.randint(1, 90))) for i in range(15)] + [(20, None), (21, "!?"), (22, "absentword"), (None, "abc a b")]
    table = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, score int").repartition(4)
    found = best_documents(table, spark.createDataFrame(items, "item_id long, text string"), best=7)
    assert sorted(map(tuple, found.collect()), key=repr) == best_by_scoring_all(docs, items, 7)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "words")], "item_id long, text string")
    assert best_documents(docs.limit(0), items).count() == 0 and best_documents(docs, items.limit(0)).count() == 0
