"""Model-based reports: smoothed click rates, a click model, document clusters."""

from __future__ import annotations

import math

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from clickindex.functions.adlog import STATUS_OK
from clickindex.functions.text import tokens
from clickindex.operators import adevents as ae
from clickindex.operators import corpus as C
from clickindex.operators.effects import COMMON, RIGHT, fit_crossed_effects
from clickindex.operators.models import click_model_pipeline, cluster_documents, fit_beta_binomial
from clickindex.session import checkpoint_root, fresh_work_dir
from clickindex.sources.tables import read_ad_logs, read_corpus_files

_EVENT_KEYS = ["log", "seq", "impression_id", "referrer", "ad_id", "is_impression", "parse_status"]


def smoothed_ctr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Placement click rates shrunk toward a Beta prior fitted to all placements.

    Per placement k = clicks and n = clicks + unclicked; the prior maximises
    the beta-binomial likelihood of all (k, n), and the smoothed rate is
    (k + alpha) / (n + alpha + beta). Without a finite maximiser the pooled
    rate is used and alpha and beta are null. Placement ('', '') of orphan
    clicks and malformed lines is left out.
    """
    checkpoint_root(spark)
    events = ae.events_by_line(read_ad_logs(spark, tables_dir), _EVENT_KEYS)
    report = ae.placement_counts(ae.attribute_clicks(events)).where(
        ~(F.col("referrer").eqNullSafe("") & F.col("ad_id").eqNullSafe(""))
    ).select("referrer", "ad_id", F.col("clicks").alias("k"), (F.col("clicks") + F.col("unclicked")).alias("n"))
    # The report is read by every Newton step; cut its lineage once.
    report = report.checkpoint(eager=True)
    hist = report.groupBy("k", "n").agg(F.count(F.lit(1)).alias("c"), F.lit(0).alias("_g")).checkpoint(eager=True)
    fit = fit_beta_binomial(hist)
    if fit is None:
        pooled = report.agg(F.sum("k"), F.sum("n")).first()
        rate = F.lit(pooled[0] / pooled[1] if pooled[1] else None).cast("double")
        alpha = beta = F.lit(None).cast("double")
    else:
        a, b = fit
        alpha, beta = F.lit(a), F.lit(b)
        rate = (F.col("k") + alpha) / (F.col("n") + alpha + beta)
    return report.select(
        "referrer", "ad_id", F.col("k").alias("clicks"), F.col("n").alias("trials"),
        alpha.alias("alpha"), beta.alias("beta"), rate.alias("smoothed_rate"),
    )


def _category(c: str) -> F.Column:
    """A non-empty category name for a value, with null apart from every text."""
    return F.when(F.col(c).isNull(), F.lit("null:")).otherwise(F.concat(F.lit("value:"), F.col(c)))


def click_model(spark: SparkSession, tables_dir: str, train_share: int = 8) -> DataFrame:
    """Probability that an impression is clicked, from its referrer, ad and hour.

    Training rows are the attributed impressions (orphans excluded); the
    label is whether the id drew any click, the hour is the UTC hour of its
    first impression line. Ids are split deterministically by hash into a
    training part (``train_share`` in 10) and a held-out part; every id is
    scored and returned with ``held_out`` so the fit can be judged on ids it
    never saw.
    """
    events = ae.events_by_line(read_ad_logs(spark, tables_dir), _EVENT_KEYS + ["event_ts"], with_event_time=True)
    first_ts = F.min(F.when(F.col("is_impression") & (F.col("parse_status") == STATUS_OK), F.col("event_ts")))
    attribution = ae.attribute_clicks(events, extra_aggs=[first_ts.alias("first_ts")])
    rows = attribution.where(~F.col("is_orphan")).select(
        "impression_id",
        "referrer",
        "ad_id",
        F.when(F.col("first_ts").isNotNull(), F.pmod(F.floor(F.unix_seconds("first_ts") / 3600), F.lit(24))).cast("int").alias("hour"),
        (F.col("clicks") > 0).alias("clicked"),
        (F.pmod(F.xxhash64("impression_id"), F.lit(10)) >= train_share).alias("held_out"),
    )
    features = rows.select(
        "*",
        _category("referrer").alias("referrer_f"),
        _category("ad_id").alias("ad_f"),
        F.coalesce(F.col("hour").cast("string"), F.lit("none")).alias("hour_f"),
        F.col("clicked").cast("double").alias("label"),
    )
    checkpoint_root(spark)
    features = features.checkpoint(eager=True)
    # A freshly fitted model holds on to its session, which can't always be sent to tasks; a stored one doesn't.
    folder = fresh_work_dir(spark, "click-model")
    click_model_pipeline().fit(features.where(~F.col("held_out"))).save(folder)
    scored = PipelineModel.load(folder).transform(features)
    return scored.select(
        "impression_id", "referrer", "ad_id", "hour", "clicked", "held_out",
        F.element_at(vector_to_array(F.col("probability")), 2).alias("probability"),
    )


def document_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readable files grouped into topical clusters by k-means over TF-IDF.

    k grows with the square root of the number of files (sqrt(N / 2), at least
    2). Each file gets its cluster, the cluster's size and the
    cluster's strongest terms.
    """
    files = C.readable_files(read_corpus_files(spark, tables_dir))
    docs = files.select("path", tokens("content").alias("tokens")).where(F.size("tokens") > 0)
    n = docs.count()
    k = max(2, round(math.sqrt(n / 2)))
    assigned, terms = cluster_documents(docs, k)
    sizes = assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("cluster_size"))
    return assigned.join(sizes, "cluster").join(terms, "cluster", "left").select(
        "path", "cluster", "cluster_size", "top_terms"
    )


# Half-width of the interval in posterior standard deviations (about 95%).
INTERVAL_Z = 1.96


def placement_rate_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per placement, an interval for its click rate from the Beta posterior.

    The prior is the one ``smoothed_ctr`` fits to all placements, or the
    Jeffreys prior Beta(1/2, 1/2) when no finite fit exists. The posterior of
    a placement with k clicks in n trials is Beta(k + alpha, n - k + beta);
    the interval is its mean plus or minus 1.96 standard deviations, clipped
    to [0, 1]. A wide interval marks a placement whose rate is uncertain.
    """
    smoothed = smoothed_ctr(spark, tables_dir)
    a = F.coalesce(F.col("alpha"), F.lit(0.5)) + F.col("clicks")
    b = F.coalesce(F.col("beta"), F.lit(0.5)) + F.col("trials") - F.col("clicks")
    mean = a / (a + b)
    sd = F.sqrt(a * b / ((a + b) * (a + b) * (a + b + 1)))
    return smoothed.select(
        "referrer",
        "ad_id",
        "clicks",
        "trials",
        mean.alias("posterior_rate"),
        F.greatest(F.lit(0.0), mean - INTERVAL_Z * sd).alias("lower"),
        F.least(F.lit(1.0), mean + INTERVAL_Z * sd).alias("upper"),
    )


def ad_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ad's click rate as it would be on an average referrer.

    An ad shown on good sites draws many clicks whatever its own power. The chance
    that an impression id is clicked is therefore split into a common part, an
    effect of its referrer and one of its ad (see ``operators.effects``), and
    ``adjusted_rate`` leaves the referrer's out. It is null on every row if no id
    was clicked or all were. Ids without a referrer, an ad or an id text are left out.
    """
    attribution = ae.attribute_clicks(ae.events_by_line(read_ad_logs(spark, tables_dir), _EVENT_KEYS))
    ids = attribution.where("not is_orphan and impression_id <> '' and referrer is not null and ad_id is not null")
    cells = ids.groupBy(F.col("referrer").alias("left"), F.col("ad_id").alias("right")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("clicks") > 0).alias("k")
    )
    checkpoint_root(spark)
    return adjusted_rates(cells.checkpoint())


def adjusted_rates(cells: DataFrame) -> DataFrame:
    """``ad_id, impressions, clicked, raw_rate, adjusted_rate`` from ``left, right, n, k`` (referrer, ad, ids, clicked ids)."""
    ads = cells.groupBy(F.col("right").alias("ad_id")).agg(F.sum("n").alias("impressions"), F.sum("k").alias("clicked"))
    ads = ads.withColumn("raw_rate", F.col("clicked") / F.col("impressions"))
    effects = fit_crossed_effects(cells)
    if effects is None:
        return ads.withColumn("adjusted_rate", F.lit(None).cast("double"))
    common = effects.where(F.col("side") == COMMON).first()["x"]
    rates = effects.where(F.col("side") == RIGHT).select(
        F.col("id").alias("ad_id"), (1 / (1 + F.exp(-(F.col("x") + common)))).alias("adjusted_rate")
    )
    return ads.join(rates, "ad_id")
