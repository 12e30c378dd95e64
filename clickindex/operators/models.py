"""Statistical models over the click data and the corpus.

* ``fit_beta_binomial``: the maximum-likelihood Beta prior of placement click
  rates. Placements are first reduced to a histogram of (clicks, trials);
  each Newton step is then one Spark aggregate of the log-likelihood, its
  gradient and its Hessian over that histogram. The special functions are
  written as Spark column expressions, so the work stays in the JVM.
* ``click_model_pipeline``: logistic regression of "clicked" on referrer, ad
  and hour, with Spark ML.
* ``cluster_documents``: k-means over TF-IDF vectors with cosine distance.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.linalg import SparseVector, Vectors, VectorUDT
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickindex.session import fresh_work_dir

#: Dimensions of each term's random direction that are not zero.
DIRECTIONS = 4
#: Bytes that all cluster centres may take; beyond it their dimensions no longer grow with the vocabulary.
#: k-means holds several copies of them in each task.
CENTRE_BYTES = 1 << 22
#: Fewest dimensions, whatever the number of clusters.
LEAST_DIMENSIONS = 1 << 10

# Shift applied before the asymptotic series; accurate to about 1e-13 beyond 8.
_SHIFT = 8
_HALF_LOG_2PI = 0.5 * math.log(2 * math.pi)


def _shifted(x: Column) -> tuple[Column, list[Column]]:
    return x + F.lit(float(_SHIFT)), [x + F.lit(float(i)) for i in range(_SHIFT)]


def lgamma(x: Column) -> Column:
    """ln Gamma(x) for x > 0 (Stirling series after shifting by 8)."""
    z, parts = _shifted(x)
    series = (
        (z - 0.5) * F.log(z) - z + F.lit(_HALF_LOG_2PI)
        + 1 / (12 * z) - 1 / (360 * z**3) + 1 / (1260 * z**5) - 1 / (1680 * z**7)
    )
    for p in parts:
        series = series - F.log(p)
    return series


def digamma(x: Column) -> Column:
    """psi(x) for x > 0."""
    z, parts = _shifted(x)
    series = F.log(z) - 1 / (2 * z) - 1 / (12 * z**2) + 1 / (120 * z**4) - 1 / (252 * z**6) + 1 / (240 * z**8)
    for p in parts:
        series = series - 1 / p
    return series


def trigamma(x: Column) -> Column:
    """psi'(x) for x > 0."""
    z, parts = _shifted(x)
    series = 1 / z + 1 / (2 * z**2) + 1 / (6 * z**3) - 1 / (30 * z**5) + 1 / (42 * z**7) - 1 / (30 * z**9)
    for p in parts:
        series = series + 1 / (p * p)
    return series


def _objective_columns() -> list[Column]:
    """Sums of the log-likelihood, gradient and Hessian over rows with ``k, n, c, a, b``."""
    a, b = F.col("a"), F.col("b")
    k, n, c = F.col("k").cast("double"), F.col("n").cast("double"), F.col("c").cast("double")
    ab = a + b
    ll = c * (lgamma(k + a) - lgamma(a) + lgamma(n - k + b) - lgamma(b) - lgamma(n + ab) + lgamma(ab))
    common = digamma(ab) - digamma(n + ab)
    ga = c * (digamma(k + a) - digamma(a) + common)
    gb = c * (digamma(n - k + b) - digamma(b) + common)
    hc = trigamma(ab) - trigamma(n + ab)
    haa = c * (trigamma(k + a) - trigamma(a) + hc)
    hbb = c * (trigamma(n - k + b) - trigamma(b) + hc)
    hab = c * hc
    return [F.sum(x) for x in (ll, ga, gb, haa, hbb, hab)]


def _objective(hist: DataFrame, alpha: float, beta: float, sums: list[Column]) -> tuple[float, ...]:
    """Log-likelihood, gradient and Hessian in (alpha, beta), as one aggregate.

    The parameters arrive as a one-row table joined on a key column rather
    than as literals, so the same column expressions serve every step.
    """
    params = hist.sparkSession.createDataFrame([(0, float(alpha), float(beta))], "_g int, a double, b double")
    keyed = hist if "_g" in hist.columns else hist.withColumn("_g", F.lit(0))
    row = keyed.join(F.broadcast(params), "_g").agg(*sums).first()
    return tuple(float(v) for v in row)


def _best_start(hist: DataFrame, rates: list[float]) -> tuple[float, float, float]:
    """(log-likelihood, alpha, beta) of the best of many priors, compared in one aggregate."""
    priors = [(0, rate * 2.0**j, (1 - rate) * 2.0**j) for rate in rates for j in range(-8, 25)]
    table = hist.sparkSession.createDataFrame(priors, "_g int, a double, b double")
    keyed = hist if "_g" in hist.columns else hist.withColumn("_g", F.lit(0))
    scored = keyed.join(F.broadcast(table), "_g").groupBy("a", "b").agg(_objective_columns()[0].alias("ll"))
    return max(tuple(r) for r in scored.select("ll", "a", "b").collect())


def fit_beta_binomial(hist: DataFrame, max_steps: int = 200) -> tuple[float, float] | None:
    """(alpha, beta) maximising the beta-binomial likelihood, or None if no finite maximum.

    ``hist`` is ``k, n, c``: c placements with k successes in n trials. The
    search starts from the best of many prior strengths and takes Newton steps
    in (ln alpha, ln beta) with backtracking, until a step changes both by less
    than a relative 1e-10. There is no finite maximiser when no prior fits
    better than one common rate for all placements (an infinitely strong prior),
    or when every placement has only successes or only failures (an infinitely
    weak one). A search that does not settle raises an error.
    """
    k, n, c = F.col("k").cast("double"), F.col("n").cast("double"), F.col("c").cast("double")
    totals = hist.where("n > 0").agg(
        F.sum(c * k), F.sum(c * n), F.sum(c),
        F.sum(c * k * (k - 1)), F.sum(c * (n - k) * (n - k - 1)), F.sum(c * n * (n - 1)),
        F.sum(c * k / n), F.count_if((k > 0) & (k < n)),
    ).first()
    if not totals[2] or not totals[0] or totals[0] == totals[1] or not totals[7]:
        return None
    p = totals[0] / totals[1]
    common_rate = totals[0] * math.log(p) + (totals[1] - totals[0]) * math.log1p(-p)
    start = _best_start(hist, [p, totals[6] / totals[2]])
    if start[0] <= common_rate and _overdispersion_from_sums(p, totals[3], totals[4], totals[5]) <= 0:
        return None
    sums = _objective_columns()
    u, v = math.log(start[1]), math.log(start[2])
    ll, ga, gb, haa, hbb, hab = _objective(hist, math.exp(u), math.exp(v), sums)
    for _ in range(max_steps):
        a, b = math.exp(u), math.exp(v)
        gu, gv = a * ga, b * gb
        huu = a * a * haa + gu
        hvv = b * b * hbb + gv
        huv = a * b * hab
        det = huu * hvv - huv * huv
        if huu < 0 and det > 0:
            du = -(hvv * gu - huv * gv) / det
            dv = -(-huv * gu + huu * gv) / det
        else:
            du, dv = gu * 1e-3, gv * 1e-3
        step = 1.0
        while True:
            nu, nv = u + step * du, v + step * dv
            cand = _objective(hist, math.exp(nu), math.exp(nv), sums)
            if cand[0] >= ll - 1e-12 * abs(ll) or step < 1e-6:
                break
            step /= 2
        u, v = nu, nv
        ll, ga, gb, haa, hbb, hab = cand
        if abs(step * du) < 1e-10 and abs(step * dv) < 1e-10:
            return math.exp(u), math.exp(v)
    raise ArithmeticError(f"the prior did not settle in {max_steps} steps")


def _overdispersion_from_sums(p: float, kk: float, mm: float, nn: float) -> float:
    """Slope of the likelihood toward a finite prior, at infinite strength and rate p.

    With theta = 1 / (alpha + beta), the log-likelihood's derivative in theta
    at theta = 0 is proportional to the sum over placements of
    c * (k(k-1)/p + (n-k)(n-k-1)/(1-p) - n(n-1)); ``kk``, ``mm`` and ``nn``
    are the three sums. When it is not positive the data is no more spread
    than a binomial and the likelihood has no finite maximiser.
    """
    return kk / p + mm / (1 - p) - nn


def click_model_pipeline(reg: float = 0.01) -> Pipeline:
    """Referrer, ad and hour of day -> probability of a click (logistic regression)."""
    return Pipeline(
        stages=[
            StringIndexer(inputCols=["referrer_f", "ad_f", "hour_f"], outputCols=["r_i", "a_i", "h_i"], handleInvalid="keep"),
            OneHotEncoder(inputCols=["r_i", "a_i", "h_i"], outputCols=["r_v", "a_v", "h_v"], handleInvalid="keep"),
            VectorAssembler(inputCols=["r_v", "a_v", "h_v"], outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, maxIter=50),
        ]
    )


def projected_dimensions(terms: int, k: int) -> int:
    """At least two dimensions for each term, as a power of two, as far as ``k`` centres stay within ``CENTRE_BYTES``."""
    most = CENTRE_BYTES // (8 * k)
    return max(LEAST_DIMENSIONS, min(1 << (2 * terms).bit_length(), 1 << max(0, most.bit_length() - 1)))


def cluster_documents(doc_tokens: DataFrame, k: int, seed: int = 7, top_terms: int = 5) -> tuple[DataFrame, DataFrame]:
    """k-means with cosine distance over TF-IDF vectors of ``path, tokens``.

    Returns the cluster of each document, and ``cluster, top_terms`` with the
    terms of the greatest total weight. Every term is weighted by its own
    document frequency. The vectors are then projected at random, which nearly
    keeps their angles, so no vocabulary is gathered in one place.
    """
    spark = doc_tokens.sparkSession
    folder = fresh_work_dir(spark, "clusters")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    counts = stored(doc_tokens.select("path", F.explode("tokens").alias("term")).groupBy("path", "term").agg(F.count("*").alias("n")), "counts")
    documents = stored(counts.groupBy("term").agg(F.count("*").alias("df")), "documents")
    n_documents = F.lit(doc_tokens.count())
    size = projected_dimensions(documents.count(), k)

    @F.udf(VectorUDT())
    def vector(parts: list | None) -> SparseVector:
        # A small constant dimension gives files without any distinguishing term
        # a direction of their own, since cosine distance needs non-zero vectors.
        return Vectors.sparse(size + 1, [*((p["at"], p["value"]) for p in parts or ()), (size, 1e-3)])

    idf = F.log((n_documents + 1) / (F.col("df") + 1))
    weighted = counts.join(documents, "term").select("path", "term", (F.col("n") * idf).alias("weight")).where("weight > 0")
    # Brought together by file before each term becomes several numbers.
    weighted = weighted.repartition("path")
    spread = weighted.select("path", "weight", F.explode(F.array(*[F.xxhash64("term", F.lit(i)) for i in range(DIRECTIONS)])).alias("hash"))
    signed = F.when(F.col("hash") < 0, -F.col("weight")).otherwise(F.col("weight")) / math.sqrt(DIRECTIONS)
    parts = spread.groupBy("path", F.pmod("hash", F.lit(size)).cast("int").alias("at")).agg(F.sum(signed).alias("value"))
    parts = parts.groupBy("path").agg(F.collect_list(F.struct("at", "value")).alias("parts"))
    raw = doc_tokens.select("path").join(parts, "path", "left").select("path", vector("parts").alias("_v"))
    vec = stored(Normalizer(inputCol="_v", outputCol="features").transform(raw).select("path", "features"), "vectors")
    model = KMeans(k=k, seed=seed, distanceMeasure="cosine", featuresCol="features", predictionCol="cluster").fit(vec)
    assigned = model.transform(vec).select("path", "cluster")

    weight = F.sum("n") * F.log((n_documents + 1) / (F.first("df") + 1))
    strengths = counts.join(assigned, "path").join(documents, "term").groupBy("cluster", "term").agg(weight.alias("weight"))
    order = Window.partitionBy("cluster").orderBy(F.desc("weight"), "term")
    best = strengths.where("weight > 0").withColumn("place", F.row_number().over(order)).where(F.col("place") <= top_terms)
    listed = best.groupBy("cluster").agg(F.sort_array(F.collect_list(F.struct("place", "term"))).alias("found"))
    return assigned, listed.select("cluster", F.col("found.term").alias("top_terms"))
