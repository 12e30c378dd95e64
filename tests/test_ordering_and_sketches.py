"""Row numbering across partitions, top-k ties, and the frequent-token summary under pressure."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from clickindex.operators.ordering import number_rows, top_rows
from clickindex.operators.sketches import frequent_tokens


def test_number_rows_is_consecutive_across_partitions(spark):
    df = spark.range(0, 20000, numPartitions=13).select(
        (F.pmod(F.col("id") * 7919, F.lit(20000))).alias("k"), F.col("id").cast("string").alias("v")
    ).repartition(11)
    out = number_rows(df, [F.col("k")]).collect()
    assert [r.row_no for r in out] == list(range(1, 20001))
    assert [r.k for r in out] == sorted(r.k for r in out)


def test_number_rows_orders_text_as_bytes(spark):
    rows = [("[a b, c]",), ("[a, z]",), ("[ä, a]",), ("[Z, a]",)]
    out = number_rows(spark.createDataFrame(rows, "label string").repartition(3), [F.col("label")]).collect()
    assert [r.label for r in out] == sorted((r[0] for r in rows), key=str.encode)


def test_top_rows_breaks_ties_by_the_given_order(spark):
    df = spark.createDataFrame([(i % 3, f"t{i:02d}") for i in range(30)], "n int, token string").repartition(5)
    top = top_rows(df, [F.col("n").desc(), F.col("token")], 4).collect()
    assert [(r.rank, r.n, r.token) for r in top] == [(1, 2, "t02"), (2, 2, "t05"), (3, 2, "t08"), (4, 2, "t11")]


def test_frequent_tokens_bounds_hold_with_few_counters(spark):
    # Made-up skewed token stream: a few heavy tokens and a long tail.
    tokens = [f"w{i}" for i in range(40) for _ in range(2000 - 45 * i)] + [f"tail{i}" for i in range(6000)]
    df = spark.createDataFrame([(t,) for t in tokens], "token string").repartition(7)
    k = 100
    counts = Counter(tokens)
    n = len(tokens)
    got = {r.token: r.approx_occurrences for r in frequent_tokens(df, min_share=0.03, max_miss_share=0.01, k=k).collect()}
    must = {tok for tok, c in counts.items() if c >= 0.03 * n}
    assert len(must) >= 5 and must <= set(got)
    for tok, c in counts.items():
        if c >= 0.03 * n:
            assert tok in got
        if c < 0.01 * n:
            assert tok not in got
    for tok, est in got.items():
        assert counts[tok] - n / (k + 1) <= est <= counts[tok]


def test_number_rows_numbers_wide_rows_once(spark):
    df = spark.range(2_000_000).selectExpr("xxhash64(id) k", "repeat(cast(id as string), 8) text").repartition(16)
    out = number_rows(df, [F.col("k")])
    low, high, n = out.agg(F.min("row_no"), F.max("row_no"), F.countDistinct("row_no")).first()
    assert (low, high, n) == (1, 2_000_000, 2_000_000)
