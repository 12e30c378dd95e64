"""Line and document duplicates, components and near vectors against brute force."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from clickindex.llm.components import components, union_find
from clickindex.llm.fuzzy_lines import remove_repeated_lines, repeated_lines
from clickindex.llm.neighbours import nearest
from clickindex.llm.shingle_join import keep_one_of_each, similar_documents


def made_up_text(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices("abcdefghij", k=4)) for _ in range(n)]


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 150)] + [(7, 7)]
    got = {r.node: r.root for r in components(spark.createDataFrame(edges, "a long, b long").repartition(7)).collect()}
    assert got == {n: r for n, r in union_find(edges).items() if n != r}


def test_similar_documents_equal_brute_force(spark):
    rng = random.Random(5)
    rows = [(900, None), (901, ""), (902, " \t"), (903, "Short Text"), (904, "short  text"), (None, "no id here at all")]
    for group in range(12):  # made-up texts with copies that differ by a few words
        words = made_up_text(rng, rng.randint(5, 120))
        for copy in range(8):
            changed = list(words)
            for _ in range(rng.randint(0, 4)):
                changed[rng.randrange(len(changed))] = "new" + str(rng.random())
            rows.append((group * 10 + copy, " ".join(changed)))

    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = {i: shingles(text) for i, text in rows if i is not None}
    linked = [(a, b) for a, b in combinations(sets, 2) if sets[a] and 4 * len(sets[a] & sets[b]) >= 3 * len(sets[a] | sets[b])]
    roots = union_find(linked)
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, key string, node int")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(docs).collect()}
    assert got.pop(None) == (1, None)
    assert got == {i: (len(s), roots.get(i, i)) for i, s in sets.items()}
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {None} | {i for i in sets if roots.get(i, i) == i}


def test_one_row_of_each_component_stays_whatever_the_ids(spark):
    # Made-up texts: copies without an id, copies that share one, and another text with the id of a copy.
    one, two, three = ("red green blue white black", "north south east west centre", "spring summer autumn winter again")
    rows = [(None, one), (None, one), (4, two), (4, two), (3, three), (5, three), (5, "quite another text here"), (None, three), (6, ""), (6, "")]
    kept = keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == [(0, one), (3, three), (4, two), (5, "quite another text here"), (6, ""), (6, "")]


def test_empty_tables_have_no_duplicates(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert similar_documents(empty).count() == 0 and remove_repeated_lines(empty).count() == 0


def test_repeated_lines_keep_the_first_of_each_group(spark):
    # Made-up lines: one repeated exactly, one with a changed letter, and short and blank ones.
    line = "the quick brown fox jumps over the lazy dog near the river bank at dawn while the old miller watches the slow water"
    rows = [(1, f"alpha\n{line}\n\n"), (2, f"{line}\nbeta\n\nalpha"), (3, line.replace("dawn", "down")), (4, None), (5, ""), (5, "")]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, lines int")
    assert {r.doc_id: r.lines for r in repeated_lines(docs).collect()} == {2: [0, 3], 3: [0]}
    left = remove_repeated_lines(docs)
    assert left.columns == docs.columns
    assert sorted((r.doc_id, r.text or "") for r in left.collect()) == [(1, rows[0][1]), (2, "beta\n"), (4, ""), (5, ""), (5, "")]


def test_lines_of_rows_that_share_an_id_or_have_none_are_kept_apart(spark):
    # Made-up lines; "common text" stands in four rows, at different places.
    rows = [(None, "first own\ncommon text"), (None, "common text\nsecond own"), (7, "common text\nthird own"), (7, "fourth own\ncommon text")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    left = sorted((r.doc_id or 0, r.text) for r in remove_repeated_lines(docs).collect())
    assert left == [(0, "first own\ncommon text"), (0, "second own"), (7, "fourth own"), (7, "third own")]


@pytest.mark.parametrize("copies", [1, 60])
def test_nearest_vectors_reach_brute_force(spark, copies):
    rng = np.random.default_rng(2)
    vectors = np.concatenate([np.repeat(rng.standard_normal((1, 16)), copies, 0), rng.standard_normal((600, 16))])
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    odd = [(9000, None), (9020, [0.0] * 16), (9040, [float("nan")] * 16), (9060, [None] + [1.0] * 15)]
    rows = [(i, v.tolist(), "k") for i, v in enumerate(vectors)] + [(i, v, "k") for i, v in odd]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, key string")
    got = nearest(table, lambda i: i % 20 == 0).toPandas()
    scores, hits = vectors @ vectors.T, []
    for query, near in got.sort_values("rank").groupby("query_id"):
        best = sorted((i for i in range(len(vectors)) if i != query), key=lambda i: (-round(scores[query, i], 9), i))[:20]
        assert list(near["rank"]) == list(range(1, 21)) and query not in set(near["vec_id"])
        assert np.allclose(near["score"], scores[query, near["vec_id"]], atol=1e-12)
        hits.append(len(set(best) & set(near["vec_id"])) / 20)
    assert len(hits) == -(-len(vectors) // 20) and np.mean(hits) >= 0.9


def test_few_vectors_are_all_neighbours(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [-1.0, 0.0])], "vec_id long, embedding array<double>")
    got = [(r["rank"], r.vec_id, r.score) for r in nearest(table, lambda i: i == 0).orderBy("rank").collect()]
    assert got == [(1, 1, 0.0), (2, 2, -1.0)]
    assert nearest(table.limit(0), lambda i: i == 0).count() == 0


def test_vectors_of_each_length_are_searched(spark):
    rows = [(0, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [1.0, 1.0, 1.0]), (3, [1.0] * 4), (4, [2.0] * 4)]
    got = nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), lambda i: i % 3 == 0).collect()
    assert sorted((r.query_id, r.vec_id, r.score) for r in got) == [(0, 1, 0.0), (3, 4, 8.0)]
