"""Suggestions against a comparison of all pairs."""

from __future__ import annotations

import random

from clickindex.operators.spelling import spelling_suggestions
from clickindex.plans import corpus_reports


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return len(a) > 1 and sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_suggestions_equal_all_pairs(spark):
    rng = random.Random(2)
    words = {"".join(rng.choices("abé😀", k=rng.randint(1, 5))) for _ in range(250)}
    words |= {"x" * 40, "x" * 41, "x" * 20 + "y" + "x" * 19, "ab,", "The", "the"}
    counts = {w: rng.randint(1, 6) for w in words}
    expected = set()
    for word, n in counts.items():
        commoner = [(-m, other.encode(), other) for other, m in counts.items() if m > n and one_edit(word, other)]
        if commoner:
            order, _, best = min(commoner)
            expected.add((word, n, best, -order))
    got = spelling_suggestions(spark.createDataFrame(list(counts.items()), "token string, occurrences bigint")).collect()
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected


def test_suggestions_for_the_words_of_a_corpus(spark, odd_dir):
    rows = corpus_reports.spelling_suggestions(spark, odd_dir).collect()
    assert rows and all(one_edit(r.token, r.suggestion) and r.suggestion_occurrences > r.occurrences for r in rows)
