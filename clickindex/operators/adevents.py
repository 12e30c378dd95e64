"""Ad-log operators: parse, classify, attribute and roll up click events.

The shape of the click-rate job:

    raw lines --parse_ad_events--> events --one_row_per_line--> distinct lines
        --attribute_clicks (one aggregate by impression id)--> attribution
        --placement_counts (one aggregate by placement)--> rate report

Three shuffles carry the work. The first removes redelivered copies on
``(log, seq)``; it runs after parsing, so it moves narrow parsed rows rather
than raw text. The second groups by impression id and is fed by map-side
partial aggregates, so an id that draws a third of all clicks still sends one
row per map task. The third rolls up by placement, over one row per id and
again after a map-side partial aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickindex.functions.adlog import (
    STATUS_MALFORMED,
    STATUS_MISSING_ID,
    STATUS_OK,
    click_rate,
    event_time,
    is_impression,
    number_as_written,
    parse_event_fields,
    placement_label,
    rate_text,
    strip_log_prefix,
)

EVENT_COLUMNS = [
    "log",
    "seq",
    "payload",
    "impression_id",
    "referrer",
    "ad_id",
    "is_impression",
    "parse_status",
]


def union_logs(*logs: DataFrame) -> DataFrame:
    """All raw lines of several inputs as one (``UNION ALL``); either may hold either kind."""
    out = logs[0]
    for df in logs[1:]:
        out = out.unionByName(df)
    return out


def classify_ad_events(parsed: DataFrame) -> DataFrame:
    """Mark each parsed line as impression or click and drop its payload.

    A payload containing the text ``referrer`` anywhere is an impression;
    everything else, malformed lines included, is a click.
    """
    return parsed.withColumn("is_impression", is_impression("payload")).drop("payload")


def log_payloads(lines: DataFrame) -> DataFrame:
    """Raw lines with ``payload``: the part of the line a JSON reader gets."""
    return lines.withColumn("payload", strip_log_prefix("line"))


def parse_ad_events(lines: DataFrame, with_event_time: bool = False) -> DataFrame:
    """Parse and classify every raw line; bad lines are kept with a status.

    Adds ``payload, impression_id, referrer, ad_id, is_impression,
    parse_status`` (and ``event_ts`` when asked) to the input's columns.
    A payload is well-formed when it starts with a complete JSON object; text
    after the object is ignored and a repeated key keeps its last value.
    Malformed lines get ``''`` for the three fields, valid JSON without an
    ``impressionId`` gets status ``missing_id``.
    """
    parsed = log_payloads(lines).withColumn("_fields", parse_event_fields("payload"))
    fields = F.col("_fields")
    well_formed = (
        F.col("payload").startswith("{") & fields.isNotNull() & fields["_corrupt_record"].isNull()
    )
    out = parsed.withColumn("_well_formed", well_formed).select(
        *[c for c in lines.columns],
        "payload",
        _field_or_blank("impressionId").alias("impression_id"),
        _field_or_blank("referrer").alias("referrer"),
        _field_or_blank("adId").alias("ad_id"),
        is_impression("payload").alias("is_impression"),
        F.when(~F.col("_well_formed"), F.lit(STATUS_MALFORMED))
        .when(fields["impressionId"].isNull(), F.lit(STATUS_MISSING_ID))
        .otherwise(F.lit(STATUS_OK))
        .alias("parse_status"),
        *([F.when(F.col("_well_formed"), event_time("payload")).alias("event_ts")] if with_event_time else []),
    )
    return out


def parsed_once(df: DataFrame) -> DataFrame:
    """Keep later filters above the parse step.

    Catalyst pushes a filter on ``parse_status`` below the projection that
    computes it and inlines the JSON parse into the filter, parsing each line
    several times. A one-element ``inline`` is a ``Generate`` node, which
    filters on its output cannot cross, so every line is parsed exactly once.
    Columns are not pruned through it, so select what is needed first.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def _field_or_blank(name: str) -> Column:
    return F.when(F.col("_well_formed"), number_as_written("payload", name, F.col("_fields")[name])).otherwise(F.lit(""))


def one_row_per_line(df: DataFrame) -> DataFrame:
    """Drop redelivered copies: rows of one log that share ``seq`` are one line.

    Copies are whole-row repeats, so a plain ``DISTINCT`` over the selected
    columns keeps each line once; it plans as a hash aggregate with a map-side
    partial step and shuffles on all columns, which spreads evenly.
    """
    return df.distinct()


def events_by_line(lines: DataFrame, columns: list[str] | None = None, with_event_time: bool = False) -> DataFrame:
    """Parsed events, one row per ``(log, seq)``, restricted to ``columns``.

    Selecting before de-duplicating keeps the shuffle as narrow as the caller
    needs.
    """
    events = parse_ad_events(lines, with_event_time=with_event_time)
    if columns is not None:
        events = events.select(*columns)
    return one_row_per_line(parsed_once(events))


def impressions_dedup(events: DataFrame) -> DataFrame:
    """One impression per id: the greatest ``(referrer, ad_id)`` wins, nulls lowest.

    Takes impression events with status ``ok`` or ``malformed``; ``lines``
    counts the impression lines of the id.
    """
    imps = events.where(F.col("is_impression") & (F.col("parse_status") != STATUS_MISSING_ID))
    return (
        imps.groupBy("impression_id")
        .agg(F.max(F.struct("referrer", "ad_id")).alias("_w"), F.count(F.lit(1)).alias("lines"))
        .select("impression_id", F.col("_w.referrer").alias("referrer"), F.col("_w.ad_id").alias("ad_id"), "lines")
    )


def clicks_per_impression(events: DataFrame) -> DataFrame:
    """Click lines per impression id; malformed click lines count under id ``''``."""
    clicks = events.where(~F.col("is_impression") & (F.col("parse_status") != STATUS_MISSING_ID))
    return clicks.groupBy("impression_id").agg(F.count(F.lit(1)).alias("clicks"))


def attribute_clicks(events: DataFrame, extra_aggs: list[Column] | None = None) -> DataFrame:
    """Full outer join of impressions and clicks on the impression id, in one aggregate.

    One row per id with an impression or a click: the winning impression's
    ``referrer`` and ``ad_id`` (nulls kept), the number of click lines, and
    ``is_orphan`` for ids with clicks but no impression, whose placement is
    ``('', '')``. A click's own ad id never matters.

    Writing the join as ``GROUP BY impression_id`` over the union of both
    kinds costs one shuffle and lets map-side partial aggregation absorb ids
    with very many clicks.
    """
    usable = events.where(F.col("parse_status") != STATUS_MISSING_ID)
    agg = usable.groupBy("impression_id").agg(
        F.max(F.when(F.col("is_impression"), F.struct("referrer", "ad_id"))).alias("_imp"),
        F.count_if(~F.col("is_impression")).alias("clicks"),
        *(extra_aggs or []),
    )
    orphan = F.col("_imp").isNull()
    extra_names = [c for c in agg.columns if c not in ("impression_id", "_imp", "clicks")]
    return agg.select(
        "impression_id",
        F.when(orphan, F.lit("")).otherwise(F.col("_imp.referrer")).alias("referrer"),
        F.when(orphan, F.lit("")).otherwise(F.col("_imp.ad_id")).alias("ad_id"),
        "clicks",
        orphan.alias("is_orphan"),
        *extra_names,
    )


def placement_counts(attribution: DataFrame, keys: list[str] | tuple[str, ...] = ("referrer", "ad_id"), extra_aggs: tuple[Column, ...] | list[Column] = ()) -> DataFrame:
    """Per group: total clicks, ids with no click, and the click rate.

    The rate is clicks / (clicks + unclicked ids), 0.0 when both are zero. A
    null key is a group of its own.
    """
    return (
        attribution.groupBy(*keys)
        .agg(F.sum("clicks").alias("clicks"), F.count_if(F.col("clicks") == 0).alias("unclicked"), *extra_aggs)
        .withColumn("rate", click_rate("clicks", "unclicked"))
    )


def with_report_text(report: DataFrame) -> DataFrame:
    """Adds ``label`` (``[referrer, ad_id]``) and ``rate_text`` to a placement report."""
    return report.select(
        "referrer",
        "ad_id",
        placement_label("referrer", "ad_id").alias("label"),
        "clicks",
        "unclicked",
        "rate",
        rate_text("rate").alias("rate_text"),
    )


def click_through_rate(lines: DataFrame) -> DataFrame:
    """The click-rate report from raw log lines (``log, seq, line``)."""
    events = events_by_line(lines, ["log", "seq", "impression_id", "referrer", "ad_id", "is_impression", "parse_status"])
    return with_report_text(placement_counts(attribute_clicks(events)))


def click_rate_changes(events: DataFrame) -> DataFrame:
    """What the log rows of each day changed in the click-rate report, per placement.

    ``events`` are distinct parsed lines with the ``day`` on which they arrived. Each
    impression id has one row per day with news, which adds its new share of the
    report and takes back the one before; so a late impression moves its clicks from
    ``('', '')`` to its placement. A placement's changes add up to its figures.
    """
    usable = events.where(F.col("parse_status") != STATUS_MISSING_ID)
    daily = usable.groupBy("impression_id", "day").agg(
        F.max(F.when(F.col("is_impression"), F.struct("referrer", "ad_id"))).alias("shown"),
        F.count_if(~F.col("is_impression")).alias("clicks"),
    )
    so_far = Window.partitionBy("impression_id").orderBy("day")
    shares = daily.select(
        "impression_id", "day", F.max("shown").over(so_far).alias("shown"), F.sum("clicks").over(so_far).alias("clicks")
    )
    nobody = F.struct(F.lit("").alias("referrer"), F.lit("").alias("ad_id"))
    share = F.struct(F.coalesce("shown", nobody).alias("placement"), F.col("clicks"), (F.col("clicks") == 0).cast("int").alias("unclicked"))
    shares = shares.select("impression_id", "day", share.alias("now")).withColumn("before", F.lag("now").over(so_far))
    moves = shares.select("day", F.explode(F.array(F.struct(F.lit(1).alias("sign"), F.col("now").alias("s")), F.struct(F.lit(-1).alias("sign"), F.col("before").alias("s")))).alias("m"))
    moves = moves.where("m.s is not null").select("day", "m.s.placement.*", "m.sign", "m.s.clicks", "m.s.unclicked")
    changed = moves.groupBy("day", "referrer", "ad_id").agg(
        F.sum(F.col("sign") * F.col("clicks")).alias("more_clicks"), F.sum(F.col("sign") * F.col("unclicked")).alias("more_unclicked")
    )
    changed = changed.where("more_clicks <> 0 or more_unclicked <> 0")
    report = Window.partitionBy("referrer", "ad_id").orderBy("day")
    totals = changed.withColumn("clicks", F.sum("more_clicks").over(report)).withColumn("unclicked", F.sum("more_unclicked").over(report))
    totals = totals.withColumn("prev_clicks", F.col("clicks") - F.col("more_clicks"))
    totals = totals.withColumn("prev_unclicked", F.col("unclicked") - F.col("more_unclicked"))
    return totals.select(
        "day", "referrer", "ad_id", "clicks", "unclicked", click_rate("clicks", "unclicked").alias("rate"),
        "prev_clicks", "prev_unclicked", click_rate("prev_clicks", "prev_unclicked").alias("prev_rate"),
    )
