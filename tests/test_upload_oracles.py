"""CSV upload queries match their plain SQL."""

from __future__ import annotations

import pytest

from curvematch.plans import table_jobs as jobs
from curvematch.sources import uploads_sql
from tests.conftest import assert_same_rows, duck

CASES = [
    (jobs.csv_scan, uploads_sql.CSV_SCAN_SQL),
    (jobs.validate_columns, uploads_sql.VALIDATE_COLUMNS_SQL),
    (jobs.submission_quarantine, uploads_sql.SUBMISSION_QUARANTINE_SQL),
    (jobs.submission_shapes, uploads_sql.SUBMISSION_SHAPES_SQL),
    (jobs.submission_model, uploads_sql.SUBMISSION_MODEL_SQL),
    (jobs.csv_submission_run, uploads_sql.CSV_SUBMISSION_RUN_SQL),
    (jobs.submission_match_summary, uploads_sql.SUBMISSION_MATCH_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_plain_sql(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), duck(odd, sql))
