"""Source mixing, length packing and learned quality rules."""

from __future__ import annotations

import tracemalloc
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from clickindex.llm.decision_list import covers, learn_rules
from clickindex.llm.mixing import deal_to_shards, mix_sources, plan_mixture, share_targets
from clickindex.llm.packing import best_boundaries, pack_by_length
from clickindex.llm.quality import keep_good_documents
from clickindex.llm.text_stats import batch_stats
from clickindex.llm.words import text_slices


def test_measuring_many_texts_takes_little_memory():
    texts = pa.array([" ".join(str(i * k) for i in range(2000)) for k in range(1, 600)])
    tracemalloc.start()
    counts = [batch_stats(texts.slice(at, to - at)).field("n_words") for at, to in text_slices(texts)]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 30e6 and pa.concat_arrays(counts).to_pylist() == [2000] * 599


def test_targets_are_shared_again_when_a_source_is_full():
    assert share_targets([100, 100, 1000], [3, 1, 2], 1800) == [200, pytest.approx(200), pytest.approx(1400)]
    assert share_targets([], [], 0) == []


def test_shards_get_exact_quotas():
    quotas = np.array([7, 0, 93, 28])
    dealt = deal_to_shards(quotas, 7, np.random.default_rng(1))
    assert (dealt.sum(axis=0) == quotas).all() and dealt.sum(axis=1).max() - dealt.sum(axis=1).min() <= 2


def test_mixture_meets_targets_with_whole_documents(spark):
    docs = spark.range(3000).selectExpr(
        "id doc_id", "case when id % 3 = 0 then null when id % 3 = 1 then 'a' else 'b' end source", "1 + id % 17 size", "'x' block", "0 shards"
    )
    planned = plan_mixture(docs, F.col("size"))
    taken = planned.groupBy("target").agg(F.sum(F.col("size") * F.size("shards")).alias("taken"), F.max(F.size("shards")).alias("most"))
    for row in taken.collect():
        assert abs(row.taken - row.target) <= 17 and row.most <= 2
    mixed = mix_sources(docs, F.col("size"), shards=4)
    assert mixed.columns == docs.columns
    assert mixed.count() == planned.agg(F.sum(F.size("shards"))).first()[0]
    assert mixed.collect() == mix_sources(docs, F.col("size"), shards=4).collect()
    assert mix_sources(docs.limit(0), F.col("size")).count() == 0


def test_boundaries_need_the_least_padding():
    rng = np.random.default_rng(3)
    lengths, counts = np.unique(rng.integers(1, 60, 11)), None
    counts = rng.integers(1, 9, len(lengths))

    def padded(ends):
        return sum(c * min(e for e in ends if e >= n) for n, c in zip(lengths, counts))

    best = min(padded([*inner, lengths[-1]]) for inner in combinations(lengths[:-1], 3))
    assert padded(best_boundaries(lengths, counts, 4)) == best
    assert best_boundaries(np.array([]), np.array([])) == []


def test_batches_hold_their_budget(spark):
    docs = spark.range(5000).selectExpr("id doc_id", "if(id % 50 = 0, null, id % 700) n", "1 length")
    packed = pack_by_length(docs, F.col("n"), buckets=6, token_budget=2000, group_docs=1000)
    rows = packed.select("row.doc_id", "row.n", "padded_length", "batch_id", "place").toPandas()
    assert len(rows) == 5000 and rows[~(rows["n"] > 0)]["batch_id"].isna().all()
    used = rows[rows["n"] > 0]
    assert (used["padded_length"] >= used["n"]).all()
    assert (used.groupby("batch_id")["padded_length"].sum() <= 2000).all()
    assert not used.duplicated(["batch_id", "place"]).any()
    assert pack_by_length(docs.limit(0), F.col("n")).count() == 0


def test_rules_reject_what_they_learned_on_held_out_rows():
    rng = np.random.default_rng(4)
    x = rng.random((4000, 3))
    bad = (x[:, 0] > 0.8) | ((x[:, 1] < 0.2) & (x[:, 2] > 0.5))
    rules = learn_rules(x[:2000], bad[:2000])
    rejected = np.any([covers(rule, x[2000:]) for rule in rules], axis=0)
    assert (rejected == bad[2000:]).mean() > 0.95
    assert learn_rules(x[:0], bad[:0]) == [] and learn_rules(x, np.zeros(4000, bool)) == []


def test_good_documents_stay(spark):
    # Made-up prose, and made-up junk full of symbols; every second document has a label.
    words = "concat_ws(' ', transform(sequence(1, 80), i -> concat(char(97 + (i * 7 + id) % 26), 'ord', i * (id + 1))))"
    docs = spark.range(400).selectExpr("id doc_id", f"if(id % 4 < 2, {words}, replace({words}, 'ord', '#*')) text", "'s' stats")
    labels = docs.where("doc_id % 2 = 0").selectExpr("doc_id", "if(doc_id % 4 < 2, 1, 0) quality")
    kept = keep_good_documents(docs.union(spark.createDataFrame([(1000, None, "s")], "doc_id long, text string, stats string")), labels)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {i for i in range(400) if i % 4 < 2}
