"""Models: the beta-binomial fit against an independent optimiser, held-out accuracy, clusters."""

from __future__ import annotations

import math

from pyspark.sql import Observation
from pyspark.sql import functions as F

from clickindex.operators.models import cluster_documents, digamma, fit_beta_binomial, lgamma, trigamma
from clickindex.plans import model_reports as M


def loglik(hist, a, b):
    return sum(
        c * (math.lgamma(k + a) - math.lgamma(a) + math.lgamma(n - k + b) - math.lgamma(b) - math.lgamma(n + a + b) + math.lgamma(a + b))
        for k, n, c in hist
    )


def independent_fit(hist):
    """Maximise the log-likelihood by coordinate-free Nelder-Mead in log space."""
    def f(p):
        return -loglik(hist, math.exp(p[0]), math.exp(p[1]))

    simplex = [[0.0, 0.0], [0.5, 0.0], [0.0, 0.5]]
    for _ in range(4000):
        simplex.sort(key=f)
        best, mid, worst = simplex
        cx = [(best[i] + mid[i]) / 2 for i in range(2)]
        refl = [cx[i] + (cx[i] - worst[i]) for i in range(2)]
        if f(refl) < f(best):
            exp_ = [cx[i] + 2 * (cx[i] - worst[i]) for i in range(2)]
            simplex[2] = exp_ if f(exp_) < f(refl) else refl
        elif f(refl) < f(mid):
            simplex[2] = refl
        else:
            con = [cx[i] + 0.5 * (worst[i] - cx[i]) for i in range(2)]
            if f(con) < f(worst):
                simplex[2] = con
            else:
                simplex = [best] + [[best[i] + 0.5 * (p[i] - best[i]) for i in range(2)] for p in (mid, worst)]
    best = min(simplex, key=f)
    return math.exp(best[0]), math.exp(best[1])


def test_special_functions(spark):
    xs = [0.01, 0.37, 1.0, 2.5, 9.0, 123.4, 1e6]
    df = spark.createDataFrame([(x,) for x in xs], "x double").select(
        "x", lgamma(F.col("x")).alias("lg"), digamma(F.col("x")).alias("dg"), trigamma(F.col("x")).alias("tg")
    )
    h = 1e-5
    for r in df.collect():
        assert math.isclose(r.lg, math.lgamma(r.x), rel_tol=1e-10, abs_tol=1e-10)
        numeric = (math.lgamma(r.x * (1 + h)) - math.lgamma(r.x * (1 - h))) / (2 * r.x * h)
        assert math.isclose(r.dg, numeric, rel_tol=1e-4, abs_tol=1e-4)


def test_smoothed_ctr_matches_independent_fit(spark, odd_dir):
    out = M.smoothed_ctr(spark, odd_dir)
    rows = out.collect()
    hist = {}
    for r in rows:
        hist[(r.clicks, r.trials)] = hist.get((r.clicks, r.trials), 0) + 1
    a_ref, b_ref = independent_fit([(k, n, c) for (k, n), c in hist.items()])
    a, b = rows[0].alpha, rows[0].beta
    assert math.isclose(a, a_ref, rel_tol=1e-4) and math.isclose(b, b_ref, rel_tol=1e-4)
    for r in rows:
        assert math.isclose(r.smoothed_rate, (r.clicks + a) / (r.trials + a + b), rel_tol=1e-12)
    assert all(not (r.referrer == "" and r.ad_id == "") for r in rows)


def test_no_finite_maximum_for_binomial_like_data(spark):
    # Every placement has the same rate: no spread beyond a binomial's.
    hist = spark.createDataFrame([(5, 10, 40), (50, 100, 10)], "k bigint, n bigint, c bigint")
    assert fit_beta_binomial(hist) is None


def test_click_model_works_after_a_query_was_observed(spark, tiny_dir):
    session = spark.newSession()
    session.range(3).observe(Observation(), F.count(F.lit(1)).alias("n")).collect()
    assert M.click_model(session, tiny_dir).where("probability between 0 and 1").count() > 0


def test_click_model_beats_the_base_rate_on_held_out_ids(spark):
    # Made-up impressions: one referrer is clicked far more often than the other.
    rows = []
    for i in range(4000):
        good = i % 2 == 0
        clicked = (i % 10) < (8 if good else 1)
        rows.append((f"id{i}", "good.example" if good else "poor.example", f"ad{i % 3}", i % 24, clicked))
    df = spark.createDataFrame(rows, "impression_id string, referrer string, ad_id string, hour int, clicked boolean")
    feats = df.select(
        "*",
        F.concat(F.lit("value:"), "referrer").alias("referrer_f"),
        F.concat(F.lit("value:"), "ad_id").alias("ad_f"),
        F.col("hour").cast("string").alias("hour_f"),
        F.col("clicked").cast("double").alias("label"),
        (F.pmod(F.xxhash64("impression_id"), F.lit(10)) >= 8).alias("held_out"),
    )
    from clickindex.operators.models import click_model_pipeline
    from pyspark.ml.functions import vector_to_array

    model = click_model_pipeline().fit(feats.where(~F.col("held_out")))
    test = model.transform(feats.where("held_out")).select("clicked", F.element_at(vector_to_array("probability"), 2).alias("p"))
    right = sum(1 for r in test.collect() if (r.p >= 0.5) == r.clicked)
    n = test.count()
    assert n > 0 and right / n >= 0.8


def test_click_model_scores_every_attributed_impression(spark, tiny_dir):
    out = M.click_model(spark, tiny_dir)
    assert out.where(F.col("probability").isNull()).count() == 0
    assert out.where("held_out").count() > 0 and out.where("not held_out").count() > 0


def test_clusters_separate_disjoint_vocabularies(spark):
    # Made-up documents in two disjoint vocabularies.
    a_words, b_words = [f"alpha{i}" for i in range(30)], [f"beta{i}" for i in range(30)]
    docs = [(f"a{i}.txt", [a_words[(i + j) % 30] for j in range(12)]) for i in range(10)]
    docs += [(f"b{i}.txt", [b_words[(i + j) % 30] for j in range(12)]) for i in range(10)]
    df = spark.createDataFrame(docs, "path string, tokens array<string>")
    assigned, _ = cluster_documents(df, 2)
    groups = {}
    for r in assigned.collect():
        groups.setdefault(r.cluster, set()).add(r.path[0])
    assert sorted(len(v) for v in groups.values()) == [1, 1]


def test_document_clusters_cover_readable_files(spark, tiny_dir):
    out = M.document_clusters(spark, tiny_dir).collect()
    assert out and len({r.path for r in out}) == len(out)
    assert all(r.cluster_size >= 1 for r in out)


def test_placement_rate_intervals_hold_their_rate(spark, odd_dir):
    rows = M.placement_rate_intervals(spark, odd_dir).collect()
    smoothed = {(r.referrer, r.ad_id): r for r in M.smoothed_ctr(spark, odd_dir).collect()}
    assert len(rows) == len(smoothed)
    for r in rows:
        s = smoothed[(r.referrer, r.ad_id)]
        a, b = s.alpha + r.clicks, s.beta + r.trials - r.clicks
        mean = a / (a + b)
        sd = math.sqrt(a * b / ((a + b) ** 2 * (a + b + 1)))
        assert 0.0 <= r.lower <= r.posterior_rate <= r.upper <= 1.0
        assert math.isclose(r.posterior_rate, s.smoothed_rate, rel_tol=1e-12)
        assert math.isclose(r.lower, max(0.0, mean - 1.96 * sd), rel_tol=1e-9, abs_tol=1e-12)
        assert math.isclose(r.upper, min(1.0, mean + 1.96 * sd), rel_tol=1e-9, abs_tol=1e-12)


def test_fit_finds_a_maximum_far_from_a_common_rate(spark):
    # Few placements with all rates apart, and one large group near a third rate.
    rows = [(0, 6, 21), (3, 3, 25), (74, 200, 4)]
    a, b = fit_beta_binomial(spark.createDataFrame(rows, "k bigint, n bigint, c bigint"))
    a_ref, b_ref = independent_fit(rows)
    assert math.isclose(a, a_ref, rel_tol=1e-3) and math.isclose(b, b_ref, rel_tol=1e-3)


def test_smoothed_ctr_keeps_placements_with_null_fields(spark, odd_dir):
    from clickindex.plans.ad_reports import click_through_rate

    keys = {(r.referrer, r.ad_id) for r in M.smoothed_ctr(spark, odd_dir).collect()}
    assert keys == {(r.referrer, r.ad_id) for r in click_through_rate(spark, odd_dir).collect()} - {("", "")}


def test_clusters_use_rare_tokens_of_a_large_vocabulary(spark):
    # 300,000 filler tokens besides the two that tell the small files apart.
    filler = spark.range(3).selectExpr("concat('f', id) path", "transform(sequence(0, 99999), i -> concat('w', id * 100000 + i)) tokens")
    told = spark.range(40).selectExpr("concat(if(id % 2 = 0, 'x', 'y'), id) path", "array_repeat(if(id % 2 = 0, 'zleft', 'zright'), 5) tokens")
    assigned, terms = cluster_documents(told.union(filler), 5)
    found = {r.cluster: r.top_terms for r in terms.collect()}
    where = {r.path: r.cluster for r in assigned.collect()}
    assert where["x0"] != where["y1"]
    assert found[where["x0"]][0] == "zleft" and found[where["y1"]][0] == "zright"


def test_clusters_use_rare_tokens_beside_many_common_ones(spark):
    # 100,000 tokens stand in every file; one more tells two topics apart.
    common = "transform(sequence(0, 99999), i -> concat('w', i + 0 * id))"
    docs = spark.range(8).selectExpr("concat(if(id % 2 = 0, 'x', 'y'), id) path", f"concat({common}, array(if(id % 2 = 0, 'left', 'right'))) tokens")
    where = {r.path: r.cluster for r in cluster_documents(docs, 2)[0].collect()}
    assert len({where[f"x{i}"] for i in (0, 2, 4, 6)}) == len({where[f"y{i}"] for i in (1, 3, 5, 7)}) == 1
    assert where["x0"] != where["y1"]
