"""Reference SQL (DuckDB dialect) for the corpus reports.

Each constant states over the ``corpus_files`` (and ``corpus_changes``) table
what the matching function of ``corpus_reports`` returns. Tokens are runs of
characters other than space, tab, LF, CR and form feed; lines end at LF, CRLF
or a lone CR; a leading U+FEFF is not text but counts in byte offsets.
"""

# Readable files with their text split into tokens and into lines.
CORPUS_CTE = r"""
readable AS (
    SELECT path, content FROM corpus_files WHERE NOT regexp_matches(path, '(^|/)[_.]')
),
unbommed AS (
    SELECT path, content,
           CASE WHEN starts_with(content, chr(65279)) THEN substr(content, 2) ELSE content END AS body,
           CASE WHEN starts_with(content, chr(65279)) THEN 3 ELSE 0 END AS bom_bytes
    FROM readable
),
token_rows AS (
    SELECT path, regexp_extract(path, '[^/]*$') AS file_name, t.token, t.token_no
    FROM unbommed,
         LATERAL (SELECT unnest(regexp_extract_all(body, '[^' || chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || ']+')) AS token,
                         generate_subscripts(regexp_extract_all(body, '[^' || chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || ']+'), 1) AS token_no) t
),
pieces AS (
    SELECT path, bom_bytes, p.piece, p.line_no
    FROM unbommed,
         LATERAL (SELECT unnest(regexp_extract_all(content, '[^\r\n]*(?:\r\n|\r|\n)|[^\r\n]+')) AS piece,
                         generate_subscripts(regexp_extract_all(content, '[^\r\n]*(?:\r\n|\r|\n)|[^\r\n]+'), 1) AS line_no) p
    WHERE content <> chr(65279)
),
line_rows AS (
    SELECT path, regexp_extract(path, '[^/]*$') AS file_name, line_no,
           coalesce(sum(strlen(piece)) OVER (PARTITION BY path ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS byte_offset,
           CASE WHEN line_no = 1 AND bom_bytes = 3 THEN substr(regexp_replace(piece, '(\r\n|\r|\n)$', ''), 2)
                ELSE regexp_replace(piece, '(\r\n|\r|\n)$', '') END AS line
    FROM pieces
)
"""

_WITH = "WITH " + CORPUS_CTE

TOKEN_OCCURRENCES_SQL = _WITH + "SELECT path, file_name, token_no::BIGINT AS token_no, token FROM token_rows"

TOKEN_COUNTS_SQL = _WITH + "SELECT token, count(*)::BIGINT AS occurrences FROM token_rows GROUP BY token"

POSTING_COUNTS_SQL = (
    _WITH + "SELECT token, file_name, count(*)::BIGINT AS occurrences FROM token_rows GROUP BY token, file_name"
)

INVERTED_INDEX_SQL = (
    _WITH + "SELECT token, list(file_name ORDER BY file_name) AS postings, "
    "string_agg(file_name, ' ' ORDER BY file_name) || ' ' AS postings_text FROM token_rows GROUP BY token"
)

DOCUMENT_FREQUENCY_SQL = (
    _WITH + "SELECT token, count(DISTINCT path)::BIGINT AS files, count(*)::BIGINT AS occurrences "
    "FROM token_rows GROUP BY token"
)

TOP_TOKENS_SQL = (
    _WITH + "SELECT (row_number() OVER (ORDER BY occurrences DESC, token))::INTEGER AS rank, token, occurrences "
    "FROM (SELECT token, count(*)::BIGINT AS occurrences FROM token_rows GROUP BY token) "
    "ORDER BY occurrences DESC, token LIMIT 100"
)

CORPUS_LINES_SQL = _WITH + "SELECT path, file_name, line_no::BIGINT AS line_no, line FROM line_rows"

LINES_WITH_OFFSETS_SQL = _WITH + "SELECT path, byte_offset::BIGINT AS byte_offset, line FROM line_rows"

OFFSET_KEYED_LINES_SQL = (
    _WITH + "SELECT byte_offset::BIGINT AS byte_offset, line FROM line_rows ORDER BY byte_offset, line"
)

DUPLICATE_LINES_SQL = (
    _WITH + "SELECT line, count(*)::BIGINT AS occurrences, count(DISTINCT path)::BIGINT AS files FROM line_rows "
    "WHERE regexp_matches(line, '[^' || chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || ']') "
    "GROUP BY line HAVING count(*) >= 2"
)

DUPLICATE_FILES_SQL = (
    _WITH + "SELECT path, min(path) OVER (PARTITION BY content) AS group_path, strlen(content)::BIGINT AS bytes, "
    "(count(*) OVER (PARTITION BY content))::BIGINT AS copies FROM readable WHERE length(content) > 0 "
    "QUALIFY count(*) OVER (PARTITION BY content) >= 2"
)

BASE_NAME_COLLISIONS_SQL = (
    _WITH + "SELECT regexp_extract(path, '[^/]*$') AS file_name, count(*)::BIGINT AS files, list(path ORDER BY path) AS paths "
    "FROM readable GROUP BY 1 HAVING count(*) >= 2"
)

TFIDF_TERMS_SQL = (
    _WITH + ", tf AS (SELECT path, token, count(*)::BIGINT AS tf FROM token_rows GROUP BY path, token), "
    "df AS (SELECT token, count(*)::BIGINT AS df FROM tf GROUP BY token), "
    "n AS (SELECT count(DISTINCT path) AS n FROM tf), "
    "w AS (SELECT tf.path, tf.token, tf.tf, df.df, tf.tf * ln(n.n::DOUBLE / df.df) AS tfidf FROM tf JOIN df USING (token), n) "
    "SELECT path, rank::INTEGER AS rank, token, tf, df, tfidf FROM ("
    "SELECT *, row_number() OVER (PARTITION BY path ORDER BY tfidf DESC, token) AS rank FROM w) WHERE rank <= 10"
)

CORPUS_FILE_PROFILE_SQL = (
    "WITH f AS (SELECT path, content, "
    "CASE WHEN starts_with(content, chr(65279)) THEN substr(content, 2) ELSE content END AS body FROM corpus_files), "
    "p AS (SELECT path, content, body, "
    "regexp_extract_all(CASE WHEN content = chr(65279) THEN '' ELSE content END, '[^\\r\\n]*(?:\\r\\n|\\r|\\n)|[^\\r\\n]+') AS pieces FROM f) "
    "SELECT path, regexp_matches(path, '(^|/)[_.]') AS skipped, strlen(content)::BIGINT AS bytes, "
    "len(pieces)::BIGINT AS lines, "
    "len(list_filter(list_transform(pieces, lambda x, i: CASE WHEN i = 1 AND starts_with(content, chr(65279)) THEN substr(x, 2) ELSE x END), "
    "lambda y: regexp_matches(y, '^(\\r\\n|\\r|\\n)?$')))::BIGINT AS blank_lines, "
    "len(regexp_extract_all(body, '[^' || chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || ']+'))::BIGINT AS tokens, "
    "len(regexp_extract_all(content, '\\r\\n'))::BIGINT AS crlf, "
    "(len(regexp_extract_all(content, '\\r')) - len(regexp_extract_all(content, '\\r\\n')))::BIGINT AS lone_cr, "
    "(len(regexp_extract_all(content, '\\n')) - len(regexp_extract_all(content, '\\r\\n')))::BIGINT AS lone_lf, "
    "starts_with(content, chr(65279)) AS has_bom, regexp_matches(content, '[^\\x00-\\x7F]') AS non_ascii FROM p"
)

CORPUS_APPLY_CHANGES_SQL = (
    "WITH versions AS ("
    "SELECT path, modified_at AS v_at, 0 AS kind, 0::BIGINT AS change_id, 'put' AS op, content FROM corpus_files "
    "UNION ALL SELECT path, changed_at, 1, change_id, op, content FROM corpus_changes), "
    "ranked AS (SELECT *, row_number() OVER (PARTITION BY path ORDER BY v_at DESC, kind DESC, change_id DESC) AS rn FROM versions) "
    "SELECT path, v_at AS modified_at, content FROM ranked WHERE rn = 1 AND op <> 'delete'"
)
