"""Corpus queries checked against brute-force computations in plain Python."""

from __future__ import annotations

import itertools
import math
import os
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from clickindex.operators import corpus as C
from clickindex.operators import search as S
from clickindex.plans import corpus_reports as R

SEPARATORS = re.compile(rb"[^ \t\n\r\f]+")
BOM = "\ufeff".encode()


def readable_files(tables_dir: str) -> dict[str, str]:
    rows = pq.read_table(os.path.join(tables_dir, "corpus_files.parquet"), columns=["path", "content"]).to_pylist()
    return {r["path"]: r["content"] for r in rows if not re.search(r"(^|/)[_.]", r["path"])}


def tokens_of(content: str) -> list[str]:
    data = content.encode()
    if data.startswith(BOM):
        data = data[3:]
    return [m.group().decode() for m in SEPARATORS.finditer(data)]


def positions_of(content: str) -> list[tuple[str, int, int]]:
    data = content.encode()
    skip = 3 if data.startswith(BOM) else 0
    line_starts = [0]
    i = 0
    while i < len(data):
        if data[i : i + 2] == b"\r\n":
            i += 2
        elif data[i] in (10, 13):
            i += 1
        else:
            i += 1
            continue
        if i < len(data):
            line_starts.append(i)
    out = []
    for m in SEPARATORS.finditer(data, skip):
        start = m.start()
        line = max(s for s in line_starts if s <= start)
        out.append((m.group().decode(), start, line))
    return out


@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
def test_positional_index_matches_byte_scan(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    expected = sorted(
        (tok, path, off, line) for path, content in readable_files(tables_dir).items() for tok, off, line in positions_of(content)
    )
    got = sorted(tuple(r) for r in R.positional_index(spark, tables_dir).collect())
    assert got == expected


def jaccard(a: set, b: set) -> float:
    return len(a & b) / len(a | b)


def test_near_duplicates_cover_every_close_pair(spark, odd_dir):
    sets = {p: set(tokens_of(c)) for p, c in readable_files(odd_dir).items()}
    sets = {p: s for p, s in sets.items() if s}
    pairs = {(a, b): jaccard(sets[a], sets[b]) for a, b in itertools.combinations(sorted(sets, key=lambda x: x.encode()), 2)}
    got = {(r.path_a, r.path_b): r.jaccard for r in R.near_duplicate_files(spark, odd_dir).collect()}
    must = {k for k, j in pairs.items() if j >= 0.9}
    assert must, "the odd tables hold near-duplicate files"
    assert must <= set(got)
    for k, j in got.items():
        assert pairs[k] >= 0.7
        assert math.isclose(j, pairs[k], rel_tol=1e-12)


def test_approx_top_tokens_bounds(spark, odd_dir):
    counts = Counter(t for c in readable_files(odd_dir).values() for t in tokens_of(c))
    n = sum(counts.values())
    got = {r.token: r.approx_occurrences for r in R.approx_top_tokens(spark, odd_dir).collect()}
    for tok, c in counts.items():
        if c >= 0.001 * n:
            assert tok in got
        if c < 0.0005 * n:
            assert tok not in got
    for tok, est in got.items():
        assert abs(est - counts[tok]) <= 0.0005 * n


def test_approx_distinct_tokens_close(spark, odd_dir):
    counts = Counter(t for c in readable_files(odd_dir).values() for t in tokens_of(c))
    row = R.approx_distinct_tokens(spark, odd_dir).first()
    assert row.occurrences == sum(counts.values())
    assert abs(row.approx_tokens - len(counts)) <= 0.03 * len(counts)


def brute_queries(files: dict[str, str], queries: list[tuple[int, str]]):
    toks = {p: tokens_of(c) for p, c in files.items()}
    base = {}
    for p, ts in toks.items():
        base.setdefault(p.rsplit("/", 1)[-1], set()).update(ts)
    n_files = sum(1 for ts in toks.values() if ts)
    df = Counter(t for ts in toks.values() for t in set(ts))
    boolean, ranked, phrase = set(), [], set()
    for qid, text in queries:
        terms = [m.decode() for m in SEPARATORS.findall(text.encode())]
        distinct = set(terms)
        if distinct:
            for name, vocab in base.items():
                if distinct <= vocab:
                    boolean.add((qid, name))
        scores = []
        for p, ts in toks.items():
            tf = Counter(ts)
            s = sum(tf[t] * math.log(n_files / df[t]) for t in distinct if tf[t])
            if s > 0:
                scores.append((-s, p.encode(), p, s))
        for rank, (_, _, p, s) in enumerate(sorted(scores)[:10], 1):
            ranked.append((qid, rank, p, s))
        if terms:
            for p, ts in toks.items():
                m = sum(1 for i in range(len(ts) - len(terms) + 1) if ts[i : i + len(terms)] == terms)
                if m:
                    phrase.add((qid, p, m))
    return boolean, ranked, phrase


def test_searches_match_brute_force(spark, odd_dir):
    files = readable_files(odd_dir)
    common = Counter(t for c in files.values() for t in tokens_of(c)).most_common(3)
    first = tokens_of(next(c for c in files.values() if len(tokens_of(c)) > 3))
    queries = [
        (1, f"{common[0][0]} {common[1][0]}"),
        (2, " ".join(first[:3])),
        (3, f"{first[0]}  {first[0]}"),
        (4, "\t "),
        (5, f"{common[0][0]} no-such-token-anywhere"),
        (6, f"{common[2][0]} {common[2][0]}"),
    ]
    qdf = spark.createDataFrame(queries, "query_id bigint, text string")
    boolean, ranked, phrase = brute_queries(files, queries)
    assert {tuple(r) for r in R.boolean_search(spark, odd_dir, qdf).collect()} == boolean
    got_ranked = sorted(tuple(r) for r in R.ranked_search(spark, odd_dir, qdf).collect())
    assert [(q, k, p) for q, k, p, _ in got_ranked] == [(q, k, p) for q, k, p, _ in sorted(ranked)]
    for (_, _, _, a), (_, _, _, b) in zip(got_ranked, sorted(ranked)):
        assert math.isclose(a, b, rel_tol=1e-9)
    assert {tuple(r) for r in R.phrase_search(spark, odd_dir, qdf).collect()} == phrase


def test_index_fixture_files(spark, scratch):
    # Two small files: repeated, cased and punctuated tokens, form feed, blank lines.
    files = spark.createDataFrame(
        [("a.txt", "the cat  the\nCat,\tsat\n"), ("b.txt", "\n the\fdog \n")], "path string, content string"
    )
    rows = sorted((r.token, r.postings_text) for r in C.inverted_index(files).collect())
    assert rows == [
        ("Cat,", "a.txt "),
        ("cat", "a.txt "),
        ("dog", "b.txt "),
        ("sat", "a.txt "),
        ("the", "a.txt a.txt b.txt "),
    ]


def test_vertical_tab_and_no_break_space_stay_inside_tokens(spark):
    files = spark.createDataFrame([("x/a.txt", "A\x0bB c\xa0d"), ("y/a.txt", "A\x0bB")], "path string, content string")
    rows = {r.token: r.postings for r in C.inverted_index(files).collect()}
    assert rows == {"A\x0bB": ["a.txt", "a.txt"], "c\xa0d": ["a.txt"]}


def test_ranked_search_with_rare_and_common_terms(spark, odd_dir):
    files = readable_files(odd_dir)
    counts = Counter(t for c in files.values() for t in tokens_of(c))
    common = [t for t, _ in counts.most_common(5)]
    queries, qid = [], 100
    for path in sorted(files)[:25]:
        toks = tokens_of(files[path])
        if not toks:
            continue
        rare = min(set(toks), key=lambda t: (counts[t], t))
        for text in (f"{rare} {common[0]}", f"{common[1]} {common[2]} {rare}", rare, f"{common[3]} {common[4]}"):
            queries.append((qid, text))
            qid += 1
    qdf = spark.createDataFrame(queries, "query_id bigint, text string")
    _, ranked, _ = brute_queries(files, queries)
    tokens_df = C.file_tokens(C.readable_files(spark.read.parquet(os.path.join(odd_dir, "corpus_files.parquet"))))
    weights = C.tfidf(tokens_df)
    for prune in (False, True):
        got = sorted(tuple(r) for r in S.ranked_search(qdf, weights, prune=prune).collect())
        assert [(q, k, p) for q, k, p, _ in got] == [(q, k, p) for q, k, p, _ in sorted(ranked)]
        for (_, _, _, a), (_, _, _, b) in zip(got, sorted(ranked)):
            assert math.isclose(a, b, rel_tol=1e-9)


def test_phrase_search_reads_a_long_text_once_for_many_queries(spark):
    # 400 queries begin with the commonest word; only the places of each pair may be looked at.
    text = " ".join(f"the w{i % 400}" for i in range(20_000))
    files = spark.createDataFrame([("a.txt", text), ("b.txt", "the the the w1 end")], "path string, content string")
    asked = [(i, f"the w{i}") for i in range(400)] + [(400, "the the"), (401, "the  the w1 end"), (402, "end"), (403, "w1 the w2 the w3")]
    found = S.phrase_search(spark.createDataFrame(asked, "query_id bigint, text string"), files)
    expected = {(i, "a.txt", 50) for i in range(400)} | {(1, "b.txt", 1), (400, "b.txt", 2), (401, "b.txt", 1), (402, "b.txt", 1), (403, "a.txt", 50)}
    assert {tuple(r) for r in found.collect()} == expected


def test_ranked_search_scores_only_files_that_can_be_among_the_best(spark):
    weights = [(f"f{i:03d}", t, float(i if t == "a" else 200 - i)) for i in range(200) for t in ("a", "b")]
    table = spark.createDataFrame(weights, "path string, token string, tfidf double")
    terms = spark.createDataFrame([(1, "a"), (2, "a"), (2, "b")], "query_id bigint, term string")
    scored = S._best(terms, table, 10)
    assert scored.where("query_id = 1").count() == 10
    asked = spark.createDataFrame([(1, "a"), (2, "b a")], "query_id bigint, text string")
    found = sorted((r.query_id, r["rank"], r.path, r.score) for r in S.ranked_search(asked, table).collect())
    assert found == [(1, i + 1, f"f{199 - i:03d}", 199.0 - i) for i in range(10)] + [(2, i + 1, f"f{i:03d}", 200.0) for i in range(10)]
