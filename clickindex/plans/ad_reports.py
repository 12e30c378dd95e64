"""Click-rate reports over the raw impression and click logs.

Each public function takes a session and the folder holding
``impression_log.parquet`` and ``click_log.parquet`` and returns a lazy
DataFrame. They share the operators of ``clickindex.operators.adevents``:
lines are parsed once, redelivered copies are dropped on ``(log, seq)``, and
clicks are attributed to impressions with one aggregate by impression id.

The rate everywhere is the attribution job's rule,
``clicks / (clicks + impressions that got no click)``, 0.0 when both are 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickindex.functions.adlog import (
    STATUS_MALFORMED,
    STATUS_MISSING_ID,
    STATUS_OK,
    click_rate,
    seconds_between,
    utc_day,
)
from clickindex.operators import adevents as ae
from clickindex.operators.sites import same_sites
from clickindex.operators.ordering import number_rows, top_rows
from clickindex.session import fresh_work_dir
from clickindex.sources.tables import read_ad_logs

_EVENT_KEYS = ["log", "seq", "impression_id", "referrer", "ad_id", "is_impression", "parse_status"]


def _events(spark: SparkSession, tables_dir: str, extra: list[str] | None = None, with_event_time: bool = False) -> DataFrame:
    cols = _EVENT_KEYS + (extra or [])
    return ae.events_by_line(read_ad_logs(spark, tables_dir), cols, with_event_time=with_event_time)


def _attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ae.attribute_clicks(_events(spark, tables_dir))


def _report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ae.placement_counts(_attribution(spark, tables_dir))


# ---------------------------------------------------------------- line level


def log_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line of both logs with its log prefix removed (``log, seq, payload``)."""
    lines = read_ad_logs(spark, tables_dir)
    return ae.one_row_per_line(ae.log_payloads(lines).select("log", "seq", "payload"))


def ad_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line of both logs parsed and classified, bad lines kept with a status."""
    return ae.events_by_line(read_ad_logs(spark, tables_dir), ae.EVENT_COLUMNS)


def parse_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation report: lines per (log, parse_status, is_impression)."""
    return (
        _events(spark, tables_dir)
        .groupBy("log", "parse_status", "is_impression")
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def quarantined_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that cannot be attributed (malformed or without an id), with the raw text."""
    events = _events(spark, tables_dir, extra=["log_file", "line"])
    return events.where(F.col("parse_status").isin(STATUS_MALFORMED, STATUS_MISSING_ID)).select(
        "log", "seq", "log_file", "line", "parse_status"
    )


# ------------------------------------------------------------- attribution


def impressions_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One impression per id, the greatest (referrer, ad_id) winning."""
    return ae.impressions_dedup(_events(spark, tables_dir))


def clicks_per_impression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Click lines per impression id, repeated clicks included."""
    return ae.clicks_per_impression(_events(spark, tables_dir))


def click_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per impression id with its placement and click count, orphans included."""
    return _attribution(spark, tables_dir)


def orphan_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids with click lines but no impression line, and their clicks."""
    return _attribution(spark, tables_dir).where("is_orphan").select("impression_id", "clicks")


# ----------------------------------------------------------------- reports


def click_through_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks, unclicked impressions and click rate per placement (referrer, ad_id)."""
    return ae.with_report_text(_report(spark, tables_dir))


def click_rate_report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report as text lines ``label<TAB>rate_text``, numbered in file order.

    Lines are ordered by label as UTF-8 bytes; placements sharing a label stay
    separate and are ordered by referrer, then ad id, nulls first. The lines are
    also written as one text file, in that order, to the work folder.
    """
    report = ae.with_report_text(_report(spark, tables_dir))
    text = report.select(
        "label", "referrer", "ad_id", F.concat_ws("\t", "label", "rate_text").alias("text")
    )
    numbered = number_rows(text, [F.col("label"), F.col("referrer").asc_nulls_first(), F.col("ad_id").asc_nulls_first()])
    lines = numbered.select(F.col("row_no").alias("line_no"), "text")
    in_order = lines.repartition(1).sortWithinPartitions("line_no").select("text")
    in_order.write.text(fresh_work_dir(spark, "click-rate-report"))
    return lines


def ctr_by_referrer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Click rate per referrer over all of its ads."""
    return ae.placement_counts(_attribution(spark, tables_dir), ["referrer"])


def referrer_variants_unicode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Referrers that are one site in other letter case, outer blanks or Unicode form, with the site's traffic together."""
    return same_sites(ctr_by_referrer(spark, tables_dir))


def click_rate_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each day's new log rows changed in the click-rate report.

    The changes are stored by day, so a consumer can read one day's folder alone.
    """
    events = _events(spark, tables_dir, extra=["ingested_at"]).withColumn("day", utc_day("ingested_at"))
    folder = fresh_work_dir(spark, "click-rate-changes")
    ae.click_rate_changes(events).repartition("day").write.partitionBy("day").parquet(folder)
    rows = spark.read.schema(
        "referrer string, ad_id string, clicks bigint, unclicked bigint, rate double, prev_clicks bigint, prev_unclicked bigint, prev_rate double, day date"
    ).parquet(folder)
    return rows.select("day", *[c for c in rows.columns if c != "day"])


def ctr_by_ad(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Click rate per ad (the impression's ad) over all referrers."""
    return ae.placement_counts(_attribution(spark, tables_dir), ["ad_id"])


def ctr_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and rates per placement, per referrer and in total, in one result.

    ``GROUP BY ROLLUP`` produces the three levels from one pass over the
    attribution; ``grouping_id`` tells a rolled-up null from a null value.
    """
    attribution = _attribution(spark, tables_dir)
    rolled = attribution.rollup("referrer", "ad_id").agg(
        F.sum("clicks").alias("clicks"),
        F.count_if(F.col("clicks") == 0).alias("unclicked"),
        F.grouping_id().alias("_gid"),
    )
    level = F.when(F.col("_gid") == 0, "placement").when(F.col("_gid") == 1, "referrer").otherwise("total")
    return rolled.select(
        level.alias("level"),
        "referrer",
        "ad_id",
        F.coalesce(F.col("clicks"), F.lit(0)).cast("bigint").alias("clicks"),
        "unclicked",
        click_rate(F.coalesce(F.col("clicks"), F.lit(0)), "unclicked").alias("rate"),
    )


def top_placements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten placements with the most clicks."""
    order = [F.col("clicks").desc(), F.col("referrer").asc_nulls_first(), F.col("ad_id").asc_nulls_first()]
    top = top_rows(_report(spark, tables_dir), order, 10)
    return top.select("rank", "referrer", "ad_id", "clicks", "unclicked", "rate")


def ad_rank_within_referrer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ads of each referrer ranked by click rate; equal rates share a rank."""
    w = Window.partitionBy("referrer").orderBy(F.col("rate").desc())
    return _report(spark, tables_dir).withColumn("rank", F.rank().over(w).cast("int"))


def placement_click_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each placement's share of its referrer's clicks (null when the referrer has none)."""
    report = _report(spark, tables_dir)
    referrer_clicks = F.sum("clicks").over(Window.partitionBy("referrer"))
    return report.select(
        "referrer", "ad_id", "clicks", referrer_clicks.alias("referrer_clicks")
    ).withColumn("share", F.try_divide(F.col("clicks").cast("double"), F.col("referrer_clicks").cast("double")))


def clicks_per_impression_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of impression ids with 0, 1, 2, ... clicks."""
    return (
        _attribution(spark, tables_dir)
        .where(~F.col("is_orphan"))
        .groupBy("clicks")
        .agg(F.count(F.lit(1)).alias("ids"))
    )


def repeat_click_impressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impressions clicked more than once."""
    return (
        _attribution(spark, tables_dir)
        .where(~F.col("is_orphan") & (F.col("clicks") > 1))
        .select("impression_id", "referrer", "ad_id", "clicks")
    )


def top_clicked_impressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 impression ids with the most clicks, orphans included."""
    order = [F.col("clicks").desc(), F.col("impression_id").asc()]
    top = top_rows(_attribution(spark, tables_dir), order, 100)
    return top.select("rank", "impression_id", "clicks", "is_orphan")


def conflicting_impressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impression ids logged with two or more distinct placements, and the chosen winner."""
    imps = _events(spark, tables_dir).where(
        F.col("is_impression") & (F.col("parse_status") != STATUS_MISSING_ID)
    )
    ok = F.col("parse_status") == STATUS_OK
    agg = imps.groupBy("impression_id").agg(
        F.count_distinct(F.when(ok, F.struct("referrer", "ad_id"))).alias("placements"),
        F.count_if(ok).alias("lines"),
        F.max(F.struct("referrer", "ad_id")).alias("_w"),
    )
    return agg.where(F.col("placements") >= 2).select(
        "impression_id",
        "placements",
        "lines",
        F.col("_w.referrer").alias("winner_referrer"),
        F.col("_w.ad_id").alias("winner_ad_id"),
    )


def click_ad_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks whose own ad id differs from the ad of the impression they are credited to.

    Clicks are counted per (impression id, click ad) before the join, so an
    impression with a flood of clicks joins as a handful of rows.
    """
    events = _events(spark, tables_dir)
    clicks = (
        events.where(~F.col("is_impression") & (F.col("parse_status") == STATUS_OK) & F.col("ad_id").isNotNull())
        .groupBy("impression_id", F.col("ad_id").alias("click_ad_id"))
        .agg(F.count(F.lit(1)).alias("clicks"))
    )
    imps = ae.impressions_dedup(events).select("impression_id", "referrer", "ad_id")
    joined = clicks.join(imps, "impression_id")
    return (
        joined.where(~F.col("ad_id").eqNullSafe(F.col("click_ad_id")))
        .groupBy("referrer", "ad_id", "click_ad_id")
        .agg(F.sum("clicks").alias("clicks"))
    )


def ctr_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row checking that the report accounts for every click line and every id.

    The three inputs come from one plan, so Spark reuses the shared shuffle;
    the single row is assembled with a global aggregate rather than a join.
    """
    events = _events(spark, tables_dir)
    attribution = ae.attribute_clicks(events)
    report = ae.placement_counts(attribution)
    names = [
        "click_lines", "missing_id_lines", "attributed_ids", "orphan_ids", "clicked_ids",
        "report_clicks", "report_unclicked", "report_rows",
    ]

    def part(df: DataFrame, **values: Column) -> DataFrame:
        return df.agg(*[values.get(n, F.lit(None).cast("bigint")).alias(n) for n in names])

    parts = (
        part(
            events,
            click_lines=F.count_if(~F.col("is_impression") & (F.col("parse_status") != STATUS_MISSING_ID)),
            missing_id_lines=F.count_if(F.col("parse_status") == STATUS_MISSING_ID),
        )
        .unionByName(
            part(
                attribution,
                attributed_ids=F.count(F.lit(1)),
                orphan_ids=F.count_if("is_orphan"),
                clicked_ids=F.count_if(F.col("clicks") > 0),
            )
        )
        .unionByName(
            part(
                report,
                report_clicks=F.coalesce(F.sum("clicks"), F.lit(0)).cast("bigint"),
                report_unclicked=F.coalesce(F.sum("unclicked"), F.lit(0)).cast("bigint"),
                report_rows=F.count(F.lit(1)),
            )
        )
    )
    row = parts.agg(*[F.max(n).alias(n) for n in names])
    return row.withColumn(
        "balanced",
        (F.col("report_clicks") == F.col("click_lines"))
        & (F.col("report_unclicked") + F.col("clicked_ids") == F.col("attributed_ids")),
    )


# ------------------------------------------------------------- time based


def _loaded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed lines with status ok, their arrival and event time, one row per line."""
    events = _events(spark, tables_dir, extra=["log_file", "ingested_at", "event_ts"], with_event_time=True)
    return events.where(F.col("parse_status") == STATUS_OK)


def late_lines_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per log and event day: lines, lines more than an hour late, and the worst lateness."""
    loaded = _loaded(spark, tables_dir).where(F.col("event_ts").isNotNull())
    lateness = seconds_between("ingested_at", "event_ts")
    return (
        loaded.select("log", utc_day("event_ts").alias("day"), lateness.alias("lateness"))
        .groupBy("log", "day")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(F.col("lateness") > 3600).alias("late_lines"),
            F.max("lateness").alias("max_lateness"),
        )
    )


def _dated_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    events = _events(spark, tables_dir, extra=["ingested_at"])
    attribution = ae.attribute_clicks(
        events,
        extra_aggs=[
            F.min(F.when(F.col("is_impression"), F.col("ingested_at"))).alias("first_impression_at"),
            F.min(F.when(~F.col("is_impression"), F.col("ingested_at"))).alias("first_click_at"),
        ],
    )
    return attribution.withColumn("day", utc_day(F.coalesce("first_impression_at", "first_click_at")))


def ctr_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Click rate per placement and day; an id's clicks count on the day it was first seen."""
    return ae.placement_counts(_dated_attribution(spark, tables_dir), ["day", "referrer", "ad_id"])


def ctr_day_over_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each placement's daily rate against its rate on the calendar day before."""
    daily = ctr_daily(spark, tables_dir)
    w = Window.partitionBy("referrer", "ad_id").orderBy("day")
    prev_day = F.lag("day").over(w)
    prev_rate = F.lag("rate").over(w)
    out = daily.select(
        "day", "referrer", "ad_id", "rate",
        F.when(F.date_add(prev_day, 1) == F.col("day"), prev_rate).alias("prev_rate"),
    )
    return out.withColumn("change", F.col("rate") - F.col("prev_rate"))


def ctr_cumulative_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running click totals and rate per placement, day by day."""
    daily = ctr_daily(spark, tables_dir)
    w = Window.partitionBy("referrer", "ad_id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = daily.select(
        "day", "referrer", "ad_id",
        F.sum("clicks").over(w).cast("bigint").alias("cum_clicks"),
        F.sum("unclicked").over(w).cast("bigint").alias("cum_unclicked"),
    )
    return out.withColumn("cum_rate", click_rate("cum_clicks", "cum_unclicked"))


def click_delay_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, p90 and p99 of seconds from impression to first click."""
    events = _events(spark, tables_dir, extra=["event_ts"], with_event_time=True)
    ok = F.col("parse_status") == STATUS_OK
    attribution = ae.attribute_clicks(
        events,
        extra_aggs=[
            F.min(F.when(F.col("is_impression") & ok, F.col("event_ts"))).alias("first_impression_ts"),
            F.min(F.when(~F.col("is_impression") & ok, F.col("event_ts"))).alias("first_click_ts"),
        ],
    )
    delays = attribution.where(
        ~F.col("is_orphan")
        & (F.col("clicks") > 0)
        & F.col("first_impression_ts").isNotNull()
        & F.col("first_click_ts").isNotNull()
    ).select(seconds_between("first_click_ts", "first_impression_ts").alias("delay"))
    q = F.percentile_approx("delay", [0.5, 0.9, 0.99], 10000)
    return delays.agg(F.count(F.lit(1)).alias("ids"), q.alias("_q")).select(
        "ids",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


# ------------------------------------------------------------------ reach


def _ok_impressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _events(spark, tables_dir).where(F.col("is_impression") & (F.col("parse_status") == STATUS_OK))


def referrer_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per referrer: impression lines, distinct impression ids and distinct ads."""
    return _ok_impressions(spark, tables_dir).groupBy("referrer").agg(
        F.count(F.lit(1)).alias("impression_lines"),
        F.count_distinct("impression_id").alias("impression_ids"),
        F.count_distinct("ad_id").alias("ads"),
    )


def ctr_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Click rate by UTC hour of day of each impression's first logged event time.

    Ids with an impression are grouped by the hour (0-23) of the earliest
    event time among their well-formed impression lines; ids without one
    form the null hour. Orphan clicks have no impression and are left out.
    """
    events = _events(spark, tables_dir, extra=["event_ts"], with_event_time=True)
    first_ts = F.min(F.when(F.col("is_impression") & (F.col("parse_status") == STATUS_OK), F.col("event_ts")))
    attribution = ae.attribute_clicks(events, extra_aggs=[first_ts.alias("first_ts")])
    dated = attribution.where(~F.col("is_orphan")).withColumn(
        "hour", F.pmod(F.floor(F.unix_seconds("first_ts") / 3600), F.lit(24)).cast("int")
    )
    report = ae.placement_counts(dated, ["hour"], [F.count(F.lit(1)).alias("ids")])
    return report.select("hour", "ids", "clicks", "unclicked", "rate")


def referrer_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Referrers that differ only in letter case or surrounding blanks.

    Reports are grouped on the exact referrer text, so such variants split
    one site's traffic over several placements. Per key (lower case, blanks
    trimmed) with two or more spellings among well-formed impression lines:
    the number of spellings, their impression lines, and the spellings.
    """
    imps = _ok_impressions(spark, tables_dir).where(F.col("referrer").isNotNull())
    per_spelling = imps.groupBy("referrer").agg(F.count(F.lit(1)).alias("n"))
    keyed = per_spelling.withColumn("referrer_key", F.lower(F.trim("referrer")))
    return (
        keyed.groupBy("referrer_key")
        .agg(
            F.count(F.lit(1)).alias("variants"),
            F.sum("n").cast("bigint").alias("impression_lines"),
            F.sort_array(F.collect_list("referrer")).alias("referrers"),
        )
        .where(F.col("variants") >= 2)
    )


# HLL sketch size (log2 of buckets): relative standard error about 0.8%.
DISTINCT_IDS_LG_K = 14


def approx_distinct_impressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct impression ids per placement, from mergeable HLL sketches.

    Hashes of the ids are counted, since a sketch leaves out empty text.
    """
    return _ok_impressions(spark, tables_dir).groupBy("referrer", "ad_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64("impression_id"), DISTINCT_IDS_LG_K)).alias("approx_ids")
    )


__all__ = [
    "ad_events",
    "ad_rank_within_referrer",
    "approx_distinct_impressions",
    "click_ad_mismatch",
    "click_attribution",
    "click_delay_quantiles",
    "click_rate_report_lines",
    "click_through_rate",
    "clicks_per_impression",
    "clicks_per_impression_histogram",
    "conflicting_impressions",
    "ctr_by_ad",
    "ctr_by_hour",
    "ctr_by_referrer",
    "ctr_cumulative_daily",
    "ctr_daily",
    "ctr_day_over_day",
    "ctr_reconciliation",
    "ctr_rollup",
    "impressions_dedup",
    "late_lines_report",
    "log_payloads",
    "orphan_clicks",
    "parse_status_counts",
    "placement_click_share",
    "quarantined_lines",
    "referrer_reach",
    "referrer_variants",
    "repeat_click_impressions",
    "top_clicked_impressions",
    "top_placements",
]
