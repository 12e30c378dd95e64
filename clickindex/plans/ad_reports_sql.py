"""Reference SQL (DuckDB dialect) for the click-rate reports.

Each constant states, in plain SQL over the raw ``impression_log`` and
``click_log`` tables, what the matching function of ``ad_reports`` returns.
The tests run both and compare; they are an independent statement of the
rules, not an execution path.

DuckDB's JSON reader differs from the strict reader the jobs use: it rejects
text after an object and returns the first of two equal keys. The shared
``AD_EVENTS_CTE`` therefore cuts each payload at the first ``}`` that closes a
valid object and picks the last occurrence of each key by position.
"""

# Both raw logs as one input.
RAW_LINES_CTE = r"""
raw_lines AS (
    SELECT 'impression_log' AS log, seq, log_file, ingested_at, line FROM impression_log
    UNION ALL
    SELECT 'click_log' AS log, seq, log_file, ingested_at, line FROM click_log
),
"""

# Parsed lines, one row per (log, seq), from a ``raw_lines`` relation, then
# the attribution and the placement report.
EVENTS_FROM_RAW_CTE = r"""
distinct_lines AS (
    SELECT DISTINCT log, seq, log_file, ingested_at, line FROM raw_lines
),
payloads AS (
    SELECT *,
           CASE WHEN instr(line, '{') > 0 THEN substr(line, instr(line, '{')) ELSE line END AS payload
    FROM distinct_lines
),
objects AS (
    SELECT *,
           CASE WHEN starts_with(payload, '{') THEN
               list_filter(
                   list_transform(range(1, len(string_split(payload, '}'))),
                                  lambda k: array_to_string(string_split(payload, '}')[1:k], '}') || '}'),
                   lambda x: CASE WHEN json_valid(x) THEN json_type(x) = 'OBJECT' ELSE false END
               )[1]
           END AS obj
    FROM payloads
),
members AS (
    SELECT *, json_keys(obj) AS ks, json_extract(obj, '$.*') AS vs FROM objects
),
raw_values AS (
    SELECT *,
           vs[len(ks) - list_position(list_reverse(ks), 'impressionId') + 1] AS v_id,
           vs[len(ks) - list_position(list_reverse(ks), 'referrer') + 1] AS v_ref,
           vs[len(ks) - list_position(list_reverse(ks), 'adId') + 1] AS v_ad,
           vs[len(ks) - list_position(list_reverse(ks), 'ts') + 1] AS v_ts
    FROM members
),
field_text AS (
    SELECT *,
           CASE json_type(v_id) WHEN 'VARCHAR' THEN json_extract_string(v_id, '$') WHEN 'NULL' THEN NULL ELSE v_id::VARCHAR END AS t_id,
           CASE json_type(v_ref) WHEN 'VARCHAR' THEN json_extract_string(v_ref, '$') WHEN 'NULL' THEN NULL ELSE v_ref::VARCHAR END AS t_ref,
           CASE json_type(v_ad) WHEN 'VARCHAR' THEN json_extract_string(v_ad, '$') WHEN 'NULL' THEN NULL ELSE v_ad::VARCHAR END AS t_ad,
           CASE WHEN json_type(v_ts) IN ('BIGINT', 'UBIGINT') THEN v_ts::VARCHAR::BIGINT END AS t_ts
    FROM raw_values
),
events AS (
    SELECT log, seq, log_file, ingested_at, line, payload,
           CASE WHEN obj IS NULL THEN '' ELSE t_id END AS impression_id,
           CASE WHEN obj IS NULL THEN '' ELSE t_ref END AS referrer,
           CASE WHEN obj IS NULL THEN '' ELSE t_ad END AS ad_id,
           contains(payload, 'referrer') AS is_impression,
           CASE WHEN obj IS NULL THEN 'malformed' WHEN t_id IS NULL THEN 'missing_id' ELSE 'ok' END AS parse_status,
           CASE WHEN obj IS NOT NULL THEN make_timestamp(t_ts * 1000) END AS event_ts
    FROM field_text
),
usable AS (
    SELECT * FROM events WHERE parse_status <> 'missing_id'
),
impression_winners AS (
    SELECT impression_id, referrer, ad_id, lines FROM (
        SELECT impression_id, referrer, ad_id,
               count(*) OVER (PARTITION BY impression_id) AS lines,
               row_number() OVER (PARTITION BY impression_id
                                  ORDER BY referrer DESC NULLS LAST, ad_id DESC NULLS LAST) AS rn
        FROM usable WHERE is_impression
    ) WHERE rn = 1
),
click_counts AS (
    SELECT impression_id, count(*)::BIGINT AS clicks FROM usable WHERE NOT is_impression GROUP BY impression_id
),
attribution AS (
    SELECT coalesce(i.impression_id, c.impression_id) AS impression_id,
           CASE WHEN i.impression_id IS NULL THEN '' ELSE i.referrer END AS referrer,
           CASE WHEN i.impression_id IS NULL THEN '' ELSE i.ad_id END AS ad_id,
           coalesce(c.clicks, 0)::BIGINT AS clicks,
           i.impression_id IS NULL AS is_orphan
    FROM impression_winners i FULL OUTER JOIN click_counts c ON i.impression_id = c.impression_id
),
report AS (
    SELECT referrer, ad_id, sum(clicks)::BIGINT AS clicks, count_if(clicks = 0)::BIGINT AS unclicked,
           CASE WHEN sum(clicks) + count_if(clicks = 0) = 0 THEN 0.0
                ELSE sum(clicks)::DOUBLE / (sum(clicks) + count_if(clicks = 0))::DOUBLE END AS rate
    FROM attribution GROUP BY referrer, ad_id
)
"""

# Parsed lines, one row per (log, seq): the common start of every query below.
AD_EVENTS_CTE = RAW_LINES_CTE + EVENTS_FROM_RAW_CTE

_WITH = "WITH " + AD_EVENTS_CTE

LOG_PAYLOADS_SQL = _WITH + "SELECT log, seq, payload FROM events"

AD_EVENTS_SQL = (
    _WITH + "SELECT log, seq, payload, impression_id, referrer, ad_id, is_impression, parse_status FROM events"
)

PARSE_STATUS_COUNTS_SQL = (
    _WITH + "SELECT log, parse_status, is_impression, count(*)::BIGINT AS lines FROM events "
    "GROUP BY log, parse_status, is_impression"
)

MALFORMED_LINES_SQL = (
    _WITH + "SELECT log, seq, log_file, line, parse_status FROM events "
    "WHERE parse_status IN ('malformed', 'missing_id')"
)

IMPRESSIONS_DEDUP_SQL = _WITH + "SELECT impression_id, referrer, ad_id, lines::BIGINT AS lines FROM impression_winners"

CLICKS_PER_IMPRESSION_SQL = _WITH + "SELECT impression_id, clicks FROM click_counts"

CLICK_ATTRIBUTION_SQL = _WITH + "SELECT impression_id, referrer, ad_id, clicks, is_orphan FROM attribution"

ORPHAN_CLICKS_SQL = _WITH + "SELECT impression_id, clicks FROM attribution WHERE is_orphan"

CLICK_THROUGH_RATE_SQL = (
    _WITH + "SELECT referrer, ad_id, "
    "'[' || coalesce(referrer, 'null') || ', ' || coalesce(ad_id, 'null') || ']' AS label, "
    "clicks, unclicked, rate, "
    "CASE WHEN rate = 0 THEN '0.0' WHEN rate = 1 THEN '1.0' WHEN rate >= 0.001 THEN rate::VARCHAR END AS rate_text "
    "FROM report"
)

_RATE = (
    "CASE WHEN sum(clicks) + count_if(clicks = 0) = 0 THEN 0.0 "
    "ELSE sum(clicks)::DOUBLE / (sum(clicks) + count_if(clicks = 0))::DOUBLE END AS rate"
)

CTR_BY_REFERRER_SQL = (
    _WITH + "SELECT referrer, sum(clicks)::BIGINT AS clicks, count_if(clicks = 0)::BIGINT AS unclicked, "
    + _RATE + " FROM attribution GROUP BY referrer"
)

CTR_BY_AD_SQL = (
    _WITH + "SELECT ad_id, sum(clicks)::BIGINT AS clicks, count_if(clicks = 0)::BIGINT AS unclicked, "
    + _RATE + " FROM attribution GROUP BY ad_id"
)

CTR_ROLLUP_SQL = (
    _WITH + "SELECT 'placement' AS level, referrer, ad_id, clicks, unclicked, rate FROM report "
    "UNION ALL SELECT 'referrer', referrer, NULL, sum(clicks)::BIGINT, count_if(clicks = 0)::BIGINT, "
    + _RATE + " FROM attribution GROUP BY referrer "
    "UNION ALL SELECT 'total', NULL, NULL, coalesce(sum(clicks), 0)::BIGINT, count_if(clicks = 0)::BIGINT, "
    + _RATE + " FROM attribution"
)

TOP_PLACEMENTS_SQL = (
    _WITH + "SELECT (row_number() OVER (ORDER BY clicks DESC, referrer ASC NULLS FIRST, ad_id ASC NULLS FIRST))::INTEGER AS rank, "
    "referrer, ad_id, clicks, unclicked, rate FROM report "
    "ORDER BY clicks DESC, referrer ASC NULLS FIRST, ad_id ASC NULLS FIRST LIMIT 10"
)

AD_RANK_WITHIN_REFERRER_SQL = (
    _WITH + "SELECT referrer, ad_id, clicks, unclicked, rate, "
    "(rank() OVER (PARTITION BY referrer ORDER BY rate DESC))::INTEGER AS rank FROM report"
)

PLACEMENT_CLICK_SHARE_SQL = (
    _WITH + "SELECT referrer, ad_id, clicks, (sum(clicks) OVER (PARTITION BY referrer))::BIGINT AS referrer_clicks, "
    "CASE WHEN sum(clicks) OVER (PARTITION BY referrer) = 0 THEN NULL "
    "ELSE clicks::DOUBLE / (sum(clicks) OVER (PARTITION BY referrer))::DOUBLE END AS share FROM report"
)

CLICKS_PER_IMPRESSION_HISTOGRAM_SQL = (
    _WITH + "SELECT clicks, count(*)::BIGINT AS ids FROM attribution WHERE NOT is_orphan GROUP BY clicks"
)

REPEAT_CLICK_IMPRESSIONS_SQL = (
    _WITH + "SELECT impression_id, referrer, ad_id, clicks FROM attribution WHERE NOT is_orphan AND clicks > 1"
)

TOP_CLICKED_IMPRESSIONS_SQL = (
    _WITH + "SELECT (row_number() OVER (ORDER BY clicks DESC, impression_id))::INTEGER AS rank, "
    "impression_id, clicks, is_orphan FROM attribution ORDER BY clicks DESC, impression_id LIMIT 100"
)

CONFLICTING_IMPRESSIONS_SQL = (
    _WITH + "SELECT o.impression_id, o.placements, o.lines, w.referrer AS winner_referrer, w.ad_id AS winner_ad_id "
    "FROM (SELECT impression_id, count(DISTINCT (coalesce(referrer, chr(0) || 'null'), coalesce(ad_id, chr(0) || 'null')))::BIGINT AS placements, "
    "count(*)::BIGINT AS lines FROM events WHERE is_impression AND parse_status = 'ok' GROUP BY impression_id) o "
    "JOIN impression_winners w ON o.impression_id = w.impression_id WHERE o.placements >= 2"
)

CLICK_AD_MISMATCH_SQL = (
    _WITH + "SELECT w.referrer, w.ad_id, e.ad_id AS click_ad_id, count(*)::BIGINT AS clicks "
    "FROM events e JOIN impression_winners w ON e.impression_id = w.impression_id "
    "WHERE NOT e.is_impression AND e.parse_status = 'ok' AND e.ad_id IS NOT NULL "
    "AND e.ad_id IS DISTINCT FROM w.ad_id GROUP BY w.referrer, w.ad_id, e.ad_id"
)

CTR_RECONCILIATION_SQL = (
    _WITH + "SELECT c.click_lines, c.missing_id_lines, a.attributed_ids, a.orphan_ids, a.clicked_ids, "
    "r.report_clicks, r.report_unclicked, r.report_rows, "
    "(r.report_clicks = c.click_lines AND r.report_unclicked + a.clicked_ids = a.attributed_ids) AS balanced "
    "FROM (SELECT count_if(NOT is_impression AND parse_status <> 'missing_id')::BIGINT AS click_lines, "
    "count_if(parse_status = 'missing_id')::BIGINT AS missing_id_lines FROM events) c, "
    "(SELECT count(*)::BIGINT AS attributed_ids, count_if(is_orphan)::BIGINT AS orphan_ids, "
    "count_if(clicks > 0)::BIGINT AS clicked_ids FROM attribution) a, "
    "(SELECT coalesce(sum(clicks), 0)::BIGINT AS report_clicks, coalesce(sum(unclicked), 0)::BIGINT AS report_unclicked, "
    "count(*)::BIGINT AS report_rows FROM report) r"
)

LATE_LINES_REPORT_SQL = (
    _WITH + "SELECT log, CAST(event_ts AS DATE) AS day, count(*)::BIGINT AS lines, "
    "count_if((epoch_us(ingested_at) - epoch_us(event_ts)) / 1e6 > 3600)::BIGINT AS late_lines, "
    "max((epoch_us(ingested_at) - epoch_us(event_ts)) / 1e6)::DOUBLE AS max_lateness "
    "FROM events WHERE parse_status = 'ok' AND event_ts IS NOT NULL GROUP BY log, CAST(event_ts AS DATE)"
)

_DATED = (
    ", first_seen AS (SELECT impression_id, "
    "min(CASE WHEN is_impression THEN epoch_us(ingested_at) END) AS fi, "
    "min(CASE WHEN NOT is_impression THEN epoch_us(ingested_at) END) AS fc FROM usable GROUP BY impression_id), "
    "dated AS (SELECT a.*, CAST(make_timestamp(coalesce(f.fi, f.fc)) AS DATE) AS day "
    "FROM attribution a JOIN first_seen f ON a.impression_id = f.impression_id), "
    "daily AS (SELECT day, referrer, ad_id, sum(clicks)::BIGINT AS clicks, count_if(clicks = 0)::BIGINT AS unclicked, "
    + _RATE + " FROM dated GROUP BY day, referrer, ad_id) "
)

CTR_DAILY_SQL = _WITH + _DATED + "SELECT day, referrer, ad_id, clicks, unclicked, rate FROM daily"

CTR_DAY_OVER_DAY_SQL = (
    _WITH + _DATED + "SELECT d.day, d.referrer, d.ad_id, d.rate, p.rate AS prev_rate, d.rate - p.rate AS change "
    "FROM daily d LEFT JOIN daily p ON p.day = d.day - INTERVAL 1 DAY "
    "AND p.referrer IS NOT DISTINCT FROM d.referrer AND p.ad_id IS NOT DISTINCT FROM d.ad_id"
)

CTR_CUMULATIVE_DAILY_SQL = (
    _WITH + _DATED + ", cum AS (SELECT day, referrer, ad_id, "
    "(sum(clicks) OVER (PARTITION BY referrer, ad_id ORDER BY day))::BIGINT AS cum_clicks, "
    "(sum(unclicked) OVER (PARTITION BY referrer, ad_id ORDER BY day))::BIGINT AS cum_unclicked FROM daily) "
    "SELECT day, referrer, ad_id, cum_clicks, cum_unclicked, "
    "CASE WHEN cum_clicks + cum_unclicked = 0 THEN 0.0 ELSE cum_clicks::DOUBLE / (cum_clicks + cum_unclicked)::DOUBLE END AS cum_rate "
    "FROM cum"
)

REFERRER_REACH_SQL = (
    _WITH + "SELECT referrer, count(*)::BIGINT AS impression_lines, count(DISTINCT impression_id)::BIGINT AS impression_ids, "
    "count(DISTINCT ad_id)::BIGINT AS ads FROM events WHERE is_impression AND parse_status = 'ok' GROUP BY referrer"
)

CLICK_RATE_REPORT_LINES_SQL = (
    _WITH + "SELECT (row_number() OVER (ORDER BY label, referrer ASC NULLS FIRST, ad_id ASC NULLS FIRST))::BIGINT AS line_no, "
    "label || chr(9) || rate_text AS text FROM ("
    "SELECT referrer, ad_id, '[' || coalesce(referrer, 'null') || ', ' || coalesce(ad_id, 'null') || ']' AS label, "
    "CASE WHEN rate = 0 THEN '0.0' WHEN rate = 1 THEN '1.0' WHEN rate >= 0.001 THEN rate::VARCHAR END AS rate_text FROM report)"
)

LOG_LINE_DEDUP_SQL = _WITH + "SELECT log, seq, log_file, ingested_at, line FROM distinct_lines"

AD_LOG_LOAD_SQL = (
    _WITH + "SELECT log, seq, log_file, ingested_at, event_ts, impression_id, referrer, ad_id, is_impression "
    "FROM events WHERE parse_status = 'ok'"
)

ATTRIBUTION_EXPORT_SQL = CLICK_ATTRIBUTION_SQL

LOG_LINE_OFFSETS_SQL = (
    "WITH " + RAW_LINES_CTE
    + "distinct_lines AS (SELECT DISTINCT log, seq, log_file, line FROM raw_lines), "
    "based AS (SELECT log_file, seq, line, coalesce(sum(strlen(line) + 1) OVER (PARTITION BY log_file ORDER BY seq "
    "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS base FROM distinct_lines), "
    "pieces AS (SELECT log_file, seq, base, p.piece, p.k FROM based, LATERAL ("
    "SELECT unnest(regexp_extract_all(line || chr(10), '[^\\r\\n]*(?:\\r\\n|\\r|\\n)|[^\\r\\n]+')) AS piece, "
    "generate_subscripts(regexp_extract_all(line || chr(10), '[^\\r\\n]*(?:\\r\\n|\\r|\\n)|[^\\r\\n]+'), 1) AS k) p) "
    "SELECT log_file, (base + coalesce(sum(strlen(piece)) OVER (PARTITION BY log_file, seq ORDER BY k "
    "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0))::BIGINT AS byte_offset, "
    "regexp_replace(piece, '(\\r\\n|\\r|\\n)$', '') AS line FROM pieces ORDER BY log_file, byte_offset"
)

CTR_BY_HOUR_SQL = (
    _WITH + ", first_ts AS (SELECT impression_id, "
    "min(CASE WHEN is_impression AND parse_status = 'ok' THEN epoch_us(event_ts) END) AS fi FROM usable GROUP BY 1), "
    "dated AS (SELECT a.*, CAST(floor(f.fi / 3600000000) % 24 AS INTEGER) AS hour FROM attribution a "
    "JOIN first_ts f USING (impression_id) WHERE NOT a.is_orphan) "
    "SELECT hour, count(*)::BIGINT AS ids, sum(clicks)::BIGINT AS clicks, count_if(clicks = 0)::BIGINT AS unclicked, "
    + _RATE + " FROM dated GROUP BY hour"
)

REFERRER_VARIANTS_SQL = (
    _WITH + ", spellings AS (SELECT referrer, count(*) AS n FROM events "
    "WHERE is_impression AND parse_status = 'ok' AND referrer IS NOT NULL GROUP BY referrer) "
    "SELECT lower(trim(referrer)) AS referrer_key, count(*)::BIGINT AS variants, sum(n)::BIGINT AS impression_lines, "
    "list(referrer ORDER BY referrer) AS referrers FROM spellings GROUP BY 1 HAVING count(*) >= 2"
)
