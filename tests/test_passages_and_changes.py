"""Posting segments, passages, collocations and change reports against plain Python. All texts are made up."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter

import pytest

from clickindex.operators.adevents import click_rate_changes, parse_ad_events, placement_counts, attribute_clicks
from clickindex.operators import segments
from clickindex.operators.segments import posting_segments
from clickindex.operators.sites import caseless, same_sites
from clickindex.plans import ad_reports, corpus_reports


@pytest.mark.parametrize("size", [1, 7, 1000])
def test_segments_make_up_the_index(spark, tiny_dir, size):
    whole = {r.token: r.postings for r in corpus_reports.inverted_index(spark, tiny_dir).collect()}
    found: dict[str, list] = {}
    for row in corpus_reports.index_segments(spark, tiny_dir, size).orderBy("token", "segment_no").collect():
        parts = found.setdefault(row.token, [])
        assert row.segment_no == len(parts) + 1 and 0 < len(row.postings) <= size
        assert all(len(part) == size for part in parts)
        parts.append(row.postings)
    assert {token: sum(parts, []) for token, parts in found.items()} == whole


def test_segments_of_a_token_that_spans_partitions(spark):
    counts = spark.createDataFrame([("a", f"{i:04}", 1 + i % 3) for i in range(3000)], "token string, file_name string, occurrences long")
    rows = posting_segments(counts, 50).orderBy("segment_no").collect()
    assert sum([r.postings for r in rows], []) == [f"{i:04}" for i in range(3000) for _ in range(1 + i % 3)]
    with pytest.raises(ValueError):
        posting_segments(counts, 0)


def test_more_counts_give_more_tasks_not_larger_ones(spark, monkeypatch):
    monkeypatch.setattr(segments, "ROWS_PER_TASK", 50)
    counts = spark.range(3000).selectExpr("cast(id % 700 as string) AS token", "cast(id as string) AS file_name", "1L AS occurrences")
    found = posting_segments(counts, 2)
    assert found.rdd.getNumPartitions() == 60
    assert found.selectExpr("sum(size(postings))").first()[0] == 3000


def test_daily_changes_equal_comparing_reports(spark):
    rng, lines = random.Random(3), []
    for seq in range(600):
        key = rng.choice(["a", "b", "c", "d", "e", "f", "g", "h"]) + str(rng.randint(0, 9))
        shown = f', "referrer": "{rng.choice("rst")}", "adId": {rng.choice(["1", "null"])}' if rng.random() < 0.4 else ""
        lines.append((seq, dt.date(2026, 3, 1 + rng.randint(0, 4)), f'{{"impressionId": "{key}"{shown}}}' if rng.random() < 0.95 else "broken"))
    events = parse_ad_events(spark.createDataFrame(lines, "seq long, day date, line string")).cache()
    expected, before = [], {}
    for day in range(1, 6):
        report = placement_counts(attribute_clicks(events.where(events.day <= dt.date(2026, 3, day)))).collect()
        now = {(r.referrer, r.ad_id): (r.clicks, r.unclicked, r.rate) for r in report}
        for place in now.keys() | before.keys():
            new, old = now.get(place, (0, 0, 0.0)), before.get(place, (0, 0, 0.0))
            if new != old:
                expected.append((dt.date(2026, 3, day), *place, *new, *old))
        before = now
    assert sorted(map(tuple, click_rate_changes(events).collect()), key=repr) == sorted(expected, key=repr)


def test_stored_changes_add_up_to_the_report(spark, tiny_dir):
    sums: Counter = Counter()
    for r in ad_reports.click_rate_changes(spark, tiny_dir).collect():
        sums[r.referrer, r.ad_id, "clicks"] += r.clicks - r.prev_clicks
        sums[r.referrer, r.ad_id, "unclicked"] += r.unclicked - r.prev_unclicked
    report = ad_reports.click_through_rate(spark, tiny_dir).collect()
    expected = Counter({(r.referrer, r.ad_id, name): r[name] for r in report for name in ("clicks", "unclicked")})
    assert +sums == +expected


def test_spellings_of_one_site(spark):
    assert caseless("　Straße ") == caseless("STRASSE") and caseless("é") == caseless("É") != caseless("e")
    rows = [("Straße", 1, 2), ("STRASSE ", 3, 0), ("other", 1, 1), (" ", 5, 5), ("", 1, 1), (None, 1, 1)]
    report = spark.createDataFrame(rows, "referrer string, clicks long, unclicked long").selectExpr("*", "0.0D rate")
    found = {r.referrer: (r.main_referrer, r.spellings, r.site_clicks, r.site_unclicked, r.site_rate) for r in same_sites(report).collect()}
    assert found == dict.fromkeys(["Straße", "STRASSE "], ("STRASSE ", 2, 4, 2, 4 / 6))


def test_numbers_keep_their_own_text(spark):
    lines = {
        '{"adId":1.5,"x":{"adId":1.50}}': "1.5", '{"adId":1e400}': "1e400", '{"x":[{"adId":{"q":"}\\"{"}}],"adId":2.50,"u":"a {x"} {"adId":2.5}': "2.50",
    }
    parsed = parse_ad_events(spark.createDataFrame([(line,) for line in lines], "line string"))
    assert {r.line: r.ad_id for r in parsed.collect()} == lines
