"""Corpus reports compared with their reference SQL on two table sets."""

from __future__ import annotations

import pytest

from clickindex.plans import corpus_reports as R
from clickindex.plans import corpus_reports_sql as S
from compare import assert_same_rows

CASES = [
    (R.token_occurrences, S.TOKEN_OCCURRENCES_SQL),
    (R.token_counts, S.TOKEN_COUNTS_SQL),
    (R.posting_counts, S.POSTING_COUNTS_SQL),
    (R.inverted_index, S.INVERTED_INDEX_SQL),
    (R.document_frequency, S.DOCUMENT_FREQUENCY_SQL),
    (R.top_tokens, S.TOP_TOKENS_SQL),
    (R.corpus_lines, S.CORPUS_LINES_SQL),
    (R.lines_with_offsets, S.LINES_WITH_OFFSETS_SQL),
    (R.offset_keyed_lines, S.OFFSET_KEYED_LINES_SQL),
    (R.duplicate_lines, S.DUPLICATE_LINES_SQL),
    (R.duplicate_files, S.DUPLICATE_FILES_SQL),
    (R.base_name_collisions, S.BASE_NAME_COLLISIONS_SQL),
    (R.tfidf_terms, S.TFIDF_TERMS_SQL),
    (R.corpus_file_profile, S.CORPUS_FILE_PROFILE_SQL),
    (R.corpus_apply_changes, S.CORPUS_APPLY_CHANGES_SQL),
]


@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, request, which, query, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same_rows(query(spark, tables_dir), sql, tables_dir)
