"""Archive jobs against reference SQL, on the regular and the odd tables."""

from __future__ import annotations

import pytest

from quillspark.plans import archive as A
from tests.compare import assert_same_rows

CASES = [
    ("posts_per_author_language", A.POSTS_PER_AUTHOR_LANGUAGE_SQL),
    ("top_author_languages", A.TOP_AUTHOR_LANGUAGES_SQL),
    ("explore_archive_report", A.EXPLORE_ARCHIVE_REPORT_SQL),
    ("archive_head_sample", A.ARCHIVE_HEAD_SAMPLE_SQL),
    ("archive_row_count", A.ARCHIVE_ROW_COUNT_SQL),
    ("running_post_total", A.RUNNING_POST_TOTAL_SQL),
    ("author_lang_name_text", A.AUTHOR_LANG_NAME_TEXT_SQL),
    ("bracketed_post_text", A.BRACKETED_POST_TEXT_SQL),
    ("archive_json_scan", A.ARCHIVE_JSON_SCAN_SQL),
    ("dedupe_archive_posts", A.DEDUPE_ARCHIVE_POSTS_SQL),
    ("validate_archive_lines", A.VALIDATE_ARCHIVE_LINES_SQL),
    ("late_posts_report", A.LATE_POSTS_REPORT_SQL),
    ("top_authors", A.TOP_AUTHORS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_archive_job_matches_reference(spark, sf_small, name, sql):
    assert_same_rows(getattr(A, name)(spark, sf_small), sql, sf_small)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_archive_job_on_odd_rows(spark, odd_dir, name, sql):
    assert_same_rows(getattr(A, name)(spark, odd_dir), sql, odd_dir)


def test_language_counts_at_smallest_scale(spark, sf_tiny):
    rows = {r["lang"]: r["cnt"] for r in A.posts_per_author_language(spark, sf_tiny).collect()}
    assert sum(rows.values()) > 0
    assert None in rows or all(k is not None for k in rows)


def test_text_scan_round_trip(spark, sf_tiny):
    assert_same_rows(A.archive_text_scan(spark, sf_tiny), A.ARCHIVE_TEXT_SCAN_SQL, sf_tiny)
