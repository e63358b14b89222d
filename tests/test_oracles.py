"""Every query with a plain SQL statement matches it on the sample tables."""

from __future__ import annotations

import pytest

from curvematch.operators import assign_sql, fit_sql, points_sql, validation_sql
from curvematch.plans import table_jobs as jobs
from tests.conftest import assert_same_rows, duck

CASES = [
    (jobs.catalogue_validation, validation_sql.CATALOGUE_VALIDATION_SQL),
    (jobs.training_validation, validation_sql.TRAINING_VALIDATION_SQL),
    (jobs.empty_candidates, validation_sql.EMPTY_CANDIDATES_SQL),
    (jobs.duplicate_candidates, validation_sql.DUPLICATE_CANDIDATES_SQL),
    (jobs.series_coverage, validation_sql.SERIES_COVERAGE_SQL),
    (jobs.grid_alignment_report, validation_sql.GRID_ALIGNMENT_REPORT_SQL),
    (jobs.curves_to_long, validation_sql.CURVES_TO_LONG_SQL),
    (jobs.training_to_long, validation_sql.TRAINING_TO_LONG_SQL),
    (jobs.dataset_shapes, validation_sql.DATASET_SHAPES_SQL),
    (jobs.sse_scores, fit_sql.SSE_SCORES_SQL),
    (jobs.aligned_residuals, fit_sql.ALIGNED_RESIDUALS_SQL),
    (jobs.select_best_fit, fit_sql.SELECT_BEST_FIT_SQL),
    (jobs.max_deviation, fit_sql.MAX_DEVIATION_SQL),
    (jobs.fit_margin, fit_sql.FIT_MARGIN_SQL),
    (jobs.candidate_top3, fit_sql.CANDIDATE_TOP3_SQL),
    (jobs.catalogue_usage, fit_sql.CATALOGUE_USAGE_SQL),
    (jobs.chosen_curves, fit_sql.CHOSEN_CURVES_SQL),
    (jobs.residual_histogram, fit_sql.RESIDUAL_HISTOGRAM_SQL),
    (jobs.fit_overlay, fit_sql.FIT_OVERLAY_SQL),
    (jobs.tolerance_bands, assign_sql.TOLERANCE_BANDS_SQL),
    (jobs.point_deviations, assign_sql.POINT_DEVIATIONS_SQL),
    (jobs.tolerance_filter, assign_sql.TOLERANCE_FILTER_SQL),
    (jobs.assign_points, assign_sql.ASSIGN_POINTS_SQL),
    (jobs.points_by_curve, assign_sql.POINTS_BY_CURVE_SQL),
    (jobs.unmatched_points, assign_sql.UNMATCHED_POINTS_SQL),
    (jobs.ambiguous_points, assign_sql.AMBIGUOUS_POINTS_SQL),
    (jobs.match_summary, assign_sql.MATCH_SUMMARY_SQL),
    (jobs.study_match_summary, assign_sql.STUDY_MATCH_SUMMARY_SQL),
    (jobs.curve_assignment_stats, assign_sql.CURVE_ASSIGNMENT_STATS_SQL),
    (jobs.daily_match_trend, assign_sql.DAILY_MATCH_TREND_SQL),
    (jobs.tolerance_factor_sweep, assign_sql.TOLERANCE_FACTOR_SWEEP_SQL),
    (jobs.relabelled_points, assign_sql.RELABELLED_POINTS_SQL),
    (jobs.nearest_curve, assign_sql.NEAREST_CURVE_SQL),
    (jobs.results_upsert, assign_sql.RESULTS_UPSERT_SQL),
    (jobs.table_replace, assign_sql.TEST_RESULTS_SQL),
    (jobs.fit_and_assign_run, assign_sql.TEST_RESULTS_SQL),
    (jobs.results_folder_write, assign_sql.TEST_RESULTS_SQL),
    (jobs.dedupe_points, points_sql.DEDUPE_POINTS_SQL),
    (jobs.off_grid_points, points_sql.OFF_GRID_POINTS_SQL),
    (jobs.point_quarantine, points_sql.POINT_QUARANTINE_SQL),
    (jobs.late_points_report, points_sql.LATE_POINTS_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_plain_sql(spark, odd, job, sql):
    """On the tables with nulls, NaNs, repeated rows and repeated keys."""
    assert_same_rows(job(spark, odd), duck(odd, sql))


def test_outlier_share_by_study(spark, odd):
    assert_same_rows(jobs.outlier_share_by_study(spark, odd), duck(odd, assign_sql.OUTLIER_SHARE_BY_STUDY_SQL))


def test_band_coverage_by_x(spark, odd):
    assert_same_rows(jobs.band_coverage_by_x(spark, odd), duck(odd, assign_sql.BAND_COVERAGE_BY_X_SQL))


def test_team_and_source_summaries(spark, odd):
    assert_same_rows(jobs.team_match_summary(spark, odd), duck(odd, assign_sql.TEAM_MATCH_SUMMARY_SQL))
    assert_same_rows(jobs.source_match_summary(spark, odd), duck(odd, assign_sql.SOURCE_MATCH_SUMMARY_SQL))
