"""Click-rate semantics on hand-made lines, estimates against exact values, plan shape."""

from __future__ import annotations

import math
import os
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import functions as F

from clickindex.functions.adlog import rate_text
from clickindex.operators import adevents as ae
from clickindex.plans import ad_reports as R
from clickindex.plans import ad_reports_sql as S
from clickindex.plans.jobs import run_click_rate
from compare import duck_rows


def write_lines(folder: str, name: str, lines: list[str]) -> str:
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")
    return path


def read_report(folder: str) -> list[str]:
    parts = sorted(p for p in os.listdir(folder) if p.startswith("part-"))
    text = "".join(open(os.path.join(folder, p), encoding="utf-8").read() for p in parts)
    return text.splitlines()


# Made-up impression and click lines covering repeats, orphans and log prefixes.
IMPRESSIONS = [
    '{"impressionId":"i1","referrer":"news.example","adId":"A"}',
    '{"impressionId":"i2","referrer":"news.example","adId":"A"}',
    '2015-04-01 12:00:00 {"impressionId":"i3","referrer":"news.example","adId":"A"}',
    '{"impressionId":"i4","referrer":"news.example","adId":"B"}',
    '{"impressionId":"i5","referrer":"blog.example","adId":"A"}',
    '{"impressionId":"i5","referrer":"blog.example","adId":"A"}',
    '{"impressionId":"i6","referrer":"blog.example","adId":"A"}',
    '{"impressionId":"i7","referrer":"blog.example","adId":"B"}',
]
CLICKS = [
    '{"impressionId":"i1","adId":"A"}',
    '{"impressionId":"i1","adId":"A"}',
    '{"impressionId":"i1","adId":"A"}',
    '{"impressionId":"i5","adId":"Z"}',
    '{"impressionId":"i7"}',
    '{"impressionId":"i9","adId":"A"}',
]
EXPECTED_REPORT = [
    "[, ]\t1.0",
    "[blog.example, A]\t0.5",
    "[blog.example, B]\t1.0",
    "[news.example, A]\t0.6",
    "[news.example, B]\t0.0",
]


@pytest.mark.parametrize("swap", [False, True])
def test_click_rate_job_on_log_files(spark, scratch, swap):
    imp = write_lines(f"{scratch}/in1", "impressions.log", IMPRESSIONS)
    clk = write_lines(f"{scratch}/in2", "clicks.log", CLICKS)
    first, second = (clk, imp) if swap else (imp, clk)
    run_click_rate(spark, first, second, f"{scratch}/out")
    assert read_report(f"{scratch}/out") == EXPECTED_REPORT
    with pytest.raises(Exception):
        run_click_rate(spark, first, second, f"{scratch}/out")


def report_of(spark, impression_lines: list[str], click_lines: list[str] = ()) -> dict:
    rows = [("impression_log", i, ln) for i, ln in enumerate(impression_lines)] + [
        ("click_log", i, ln) for i, ln in enumerate(click_lines)
    ]
    lines = spark.createDataFrame(rows, "log string, seq bigint, line string")
    return {(r.referrer, r.ad_id): (r.clicks, r.unclicked, r.rate_text) for r in ae.click_through_rate(lines).collect()}


def imp(i, r, a):
    return '{"impressionId":"%s","referrer":"%s","adId":"%s"}' % (i, r, a)


# Each case is a complete input and the report it must give.
EDGE_CASES = [
    (["garbage"], {("", ""): (1, 0, "1.0")}),
    ([""], {("", ""): (1, 0, "1.0")}),
    (['{"impressionId":"i1","referrer":"ne'], {("", ""): (0, 1, "0.0")}),
    (['{"impressionId":"i1","referrer":"ne', "garbage"], {("", ""): (1, 0, "1.0")}),
    (['{"impressionId":"i1","adId":"A","note":"no referrer"}'], {(None, "A"): (0, 1, "0.0")}),
    (['referrer {"impressionId":"i1"}'], {("", ""): (1, 0, "1.0")}),
    (['{"impressionId":"i1","referrer":"r"}'], {("r", None): (0, 1, "0.0")}),
    ([imp("i1", "a", "Z"), imp("i1", "b", "A")], {("b", "A"): (0, 1, "0.0")}),
    (['{"adId":"A"}'], {}),
    (['{"impressionId":"i1","referrer":"r","adId":7}'], {("r", "7"): (0, 1, "0.0")}),
    (["123"], {("", ""): (1, 0, "1.0")}),
    ([imp("i1", "x}y", "A")], {("x}y", "A"): (0, 1, "0.0")}),
    ([imp("i1", "x/~u", "A")], {("x/~u", "A"): (0, 1, "0.0")}),
    ([imp("i1", "~5^", "A")], {("~5^", "A"): (0, 1, "0.0")}),
    ([imp("i1", "a, b", "c"), imp("i2", "a", "b, c")], {("a, b", "c"): (0, 1, "0.0"), ("a", "b, c"): (0, 1, "0.0")}),
    (['{"impressionId":"i1","referrer":"r","adId":"A"} junk'], {("r", "A"): (0, 1, "0.0")}),
    (["{'impressionId': 'i1', 'referrer': 'r'}"], {("", ""): (0, 1, "0.0")}),
    (['{"impressionId":"i1","impressionId":"i2","referrer":"r","adId":"A"}'], {("r", "A"): (0, 1, "0.0")}),
]


@pytest.mark.parametrize("lines,expected", EDGE_CASES)
def test_edge_cases(spark, lines, expected):
    assert report_of(spark, lines) == expected


def test_null_placement_stays_apart_from_empty_and_text_null(spark):
    got = report_of(spark, [imp("i1", "null", "A"), '{"impressionId":"i2","referrer":null,"adId":"A"}', "garbage"])
    assert got == {("null", "A"): (0, 1, "0.0"), (None, "A"): (0, 1, "0.0"), ("", ""): (1, 0, "1.0")}


def test_report_lines_order_by_label_bytes(spark, scratch):
    lines = spark.createDataFrame(
        [("impression_log", 1, imp("i1", "a", "z")), ("impression_log", 2, imp("i2", "a b", "c"))],
        "log string, seq bigint, line string",
    )
    report = ae.with_report_text(ae.placement_counts(ae.attribute_clicks(ae.events_by_line(lines, None))))
    labels = [r.label for r in report.orderBy("label").collect()]
    assert labels == ["[a b, c]", "[a, z]"]


def java_double_text(x: float) -> str:
    """Double.toString's rule: plain decimal in [1e-3, 1e7), else d.dddE-n; shortest digits."""
    if x == 0:
        return "0.0"
    if 1e-3 <= abs(x) < 1e7:
        return repr(x)
    t = Decimal(repr(x)).as_tuple()
    digits = "".join(map(str, t.digits))
    exponent = len(digits) - 1 + t.exponent
    return f"{digits[0]}.{digits[1:] or '0'}E{exponent}"


def test_rate_text_matches_double_to_string(spark):
    fractions = [(k, n) for n in range(1, 400) for k in range(0, n + 1, max(1, n // 37))] + [(1, 2000), (3, 7001), (1, 10**9)]
    df = spark.createDataFrame(fractions, "k bigint, n bigint").select(
        "k", "n", rate_text(F.col("k") / F.col("n")).alias("t")
    )
    for r in df.collect():
        assert r.t == java_double_text(r.k / r.n), (r.k, r.n, r.t)
    assert df.where("k = 1 and n = 2000").first().t == "5.0E-4"


def test_counts_do_not_overflow_32_bits(spark):
    attribution = spark.createDataFrame(
        [("i1", "r", "a", 2_000_000_000, False), ("i2", "r", "a", 2_000_000_000, False)],
        "impression_id string, referrer string, ad_id string, clicks bigint, is_orphan boolean",
    )
    row = ae.placement_counts(attribution).first()
    assert row.clicks == 4_000_000_000 and row.rate == 1.0


def test_click_rate_plan_is_jvm_only_with_two_id_and_placement_shuffles(spark, tiny_dir):
    plan = R.click_through_rate(spark, tiny_dir)._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert "hashpartitioning(impression_id" in plan
    assert "hashpartitioning(referrer" in plan


def test_approx_distinct_impressions_close_and_exact_when_small(spark, odd_dir):
    exact_sql = (
        "WITH " + S.AD_EVENTS_CTE + "SELECT referrer, ad_id, count(DISTINCT impression_id) AS n FROM events "
        "WHERE is_impression AND parse_status = 'ok' GROUP BY referrer, ad_id"
    )
    _, rows = duck_rows(exact_sql, odd_dir)
    exact = {(r, a): n for r, a, n in rows}
    got = {(r.referrer, r.ad_id): r.approx_ids for r in R.approx_distinct_impressions(spark, odd_dir).collect()}
    assert set(got) == set(exact)
    for key, n in exact.items():
        if n <= 100:
            assert got[key] == n
        assert abs(got[key] - n) <= 0.15 * n


def test_approx_distinct_counts_small_sets_exactly(spark):
    df = spark.range(0, 5000).select((F.col("id") % 50).alias("g"), F.sha2(F.col("id").cast("string"), 256).alias("v"))
    sizes = df.where(F.col("id") < F.col("g") * 3).groupBy("g").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("v", R.DISTINCT_IDS_LG_K)).alias("est"), F.count_distinct("v").alias("n")
    )
    for r in sizes.collect():
        assert r.est == r.n


def test_click_delay_quantiles_ranks(spark, odd_dir):
    sql = (
        "WITH " + S.AD_EVENTS_CTE + ", t AS (SELECT impression_id, "
        "min(CASE WHEN is_impression AND parse_status = 'ok' THEN epoch_us(event_ts) END) AS fi, "
        "min(CASE WHEN NOT is_impression AND parse_status = 'ok' THEN epoch_us(event_ts) END) AS fc FROM usable GROUP BY 1) "
        "SELECT (fc - fi) / 1e6 FROM t JOIN attribution a USING (impression_id) "
        "WHERE NOT a.is_orphan AND a.clicks > 0 AND fi IS NOT NULL AND fc IS NOT NULL"
    )
    _, rows = duck_rows(sql, odd_dir)
    delays = sorted(r[0] for r in rows)
    got = R.click_delay_quantiles(spark, odd_dir).first()
    assert got.ids == len(delays)
    for q, v in [(0.5, got.p50), (0.9, got.p90), (0.99, got.p99)]:
        lo = sum(1 for d in delays if d < v)
        hi = sum(1 for d in delays if d <= v)
        target = q * len(delays)
        assert lo - 0.01 * len(delays) <= target <= hi + 0.01 * len(delays)


def test_duckdb_available():
    assert duckdb.__version__
    assert math.isfinite(1.0)


def test_hot_impression_id_is_pre_aggregated_before_its_shuffle(spark):
    # Made-up logs: one impression id draws a third of all click lines.
    n_ids = 3000
    rows = [("impression_log", i, imp(f"i{i}", f"r{i % 7}", f"a{i % 5}")) for i in range(n_ids)]
    rows += [("click_log", j, '{"impressionId":"i0"}') for j in range(n_ids)]
    rows += [("click_log", n_ids + j, '{"impressionId":"i%d"}' % (1 + j % (n_ids - 1))) for j in range(2 * n_ids)]
    lines = spark.createDataFrame(rows, "log string, seq bigint, line string").repartition(8)
    events = ae.events_by_line(lines, ["log", "seq", "impression_id", "referrer", "ad_id", "is_impression", "parse_status"])
    attribution = ae.attribute_clicks(events)
    got = {r.impression_id: r.clicks for r in attribution.collect()}
    assert got["i0"] == n_ids and sum(got.values()) == 3 * n_ids and len(got) == n_ids
    plan = attribution._jdf.queryExecution().executedPlan().toString()
    exchange = plan.index("hashpartitioning(impression_id")
    assert "partial_max" in plan[exchange:] and "partial_count" in plan[exchange:]


def test_click_rate_job_reads_gzip_logs(spark, scratch):
    import gzip

    os.makedirs(f"{scratch}/gz", exist_ok=True)
    with gzip.open(f"{scratch}/gz/impressions.log.gz", "wt", encoding="utf-8") as f:
        f.write("\n".join(IMPRESSIONS) + "\n")
    clk = write_lines(f"{scratch}/plain", "clicks.log", CLICKS)
    run_click_rate(spark, f"{scratch}/gz/impressions.log.gz", clk, f"{scratch}/out")
    assert read_report(f"{scratch}/out") == EXPECTED_REPORT


def test_numbers_keep_the_text_of_the_payload(spark):
    # Made-up lines whose fields are JSON numbers or text that looks like one.
    written = ["1.50", "1e5", "-0", "12", '"1.50"', "0", "1.5", "2E-3"]
    lines = [(f'{{"impressionId": {x}, "adId":{x}, "referrer":"r"}}',) for x in written]
    out = ae.parse_ad_events(spark.createDataFrame(lines, "line string")).select("impression_id", "ad_id").collect()
    assert [(r.impression_id, r.ad_id) for r in out] == [(x.strip('"'), x.strip('"')) for x in written]


def test_event_times_out_of_range_are_null(spark):
    # A made-up line with nanoseconds where milliseconds are due.
    lines = [('{"impressionId":"a","ts":1772409619815000000}',), ('{"impressionId":"a","ts":1772409619815}',)]
    out = ae.parse_ad_events(spark.createDataFrame(lines, "line string"), with_event_time=True).collect()
    assert out[0].event_ts is None and out[0].parse_status == "ok" and out[1].event_ts is not None


def test_approximate_ids_count_an_empty_id(spark, scratch):
    rows = [("impression_log", i, "f", None, '{"impressionId":"%s","referrer":"r","adId":"a"}' % x) for i, x in enumerate(["", "x", "y"])]
    logs = spark.createDataFrame(rows, "log string, seq bigint, log_file string, ingested_at timestamp, line string").drop("log")
    logs.write.parquet(f"{scratch}/impression_log.parquet")
    logs.limit(0).write.parquet(f"{scratch}/click_log.parquet")
    assert [r.approx_ids for r in R.approx_distinct_impressions(spark, scratch).collect()] == [3]
