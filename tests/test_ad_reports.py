"""Click-rate reports compared with their reference SQL on two table sets."""

from __future__ import annotations

import pytest

from clickindex.plans import ad_reports as R
from clickindex.plans import ad_reports_sql as S
from compare import assert_same_rows

CASES = [
    (R.log_payloads, S.LOG_PAYLOADS_SQL),
    (R.ad_events, S.AD_EVENTS_SQL),
    (R.parse_status_counts, S.PARSE_STATUS_COUNTS_SQL),
    (R.quarantined_lines, S.MALFORMED_LINES_SQL),
    (R.impressions_dedup, S.IMPRESSIONS_DEDUP_SQL),
    (R.clicks_per_impression, S.CLICKS_PER_IMPRESSION_SQL),
    (R.click_attribution, S.CLICK_ATTRIBUTION_SQL),
    (R.orphan_clicks, S.ORPHAN_CLICKS_SQL),
    (R.click_through_rate, S.CLICK_THROUGH_RATE_SQL),
    (R.click_rate_report_lines, S.CLICK_RATE_REPORT_LINES_SQL),
    (R.ctr_by_referrer, S.CTR_BY_REFERRER_SQL),
    (R.ctr_by_ad, S.CTR_BY_AD_SQL),
    (R.ctr_rollup, S.CTR_ROLLUP_SQL),
    (R.top_placements, S.TOP_PLACEMENTS_SQL),
    (R.ad_rank_within_referrer, S.AD_RANK_WITHIN_REFERRER_SQL),
    (R.placement_click_share, S.PLACEMENT_CLICK_SHARE_SQL),
    (R.clicks_per_impression_histogram, S.CLICKS_PER_IMPRESSION_HISTOGRAM_SQL),
    (R.repeat_click_impressions, S.REPEAT_CLICK_IMPRESSIONS_SQL),
    (R.top_clicked_impressions, S.TOP_CLICKED_IMPRESSIONS_SQL),
    (R.conflicting_impressions, S.CONFLICTING_IMPRESSIONS_SQL),
    (R.click_ad_mismatch, S.CLICK_AD_MISMATCH_SQL),
    (R.ctr_reconciliation, S.CTR_RECONCILIATION_SQL),
    (R.late_lines_report, S.LATE_LINES_REPORT_SQL),
    (R.ctr_daily, S.CTR_DAILY_SQL),
    (R.ctr_day_over_day, S.CTR_DAY_OVER_DAY_SQL),
    (R.ctr_cumulative_daily, S.CTR_CUMULATIVE_DAILY_SQL),
    (R.referrer_reach, S.REFERRER_REACH_SQL),
    (R.ctr_by_hour, S.CTR_BY_HOUR_SQL),
    (R.referrer_variants, S.REFERRER_VARIANTS_SQL),
]


@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, request, which, query, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same_rows(query(spark, tables_dir), sql, tables_dir)
