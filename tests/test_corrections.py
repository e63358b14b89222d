"""Corrected training rows, refits, labels between grid values, catalogue suggestions and files of any width."""

from __future__ import annotations

import datetime as dt

from curvematch.operators import changes
from curvematch.operators.fit import fit_studies
from curvematch.operators.interpolation import label_between
from curvematch.operators.joins import materialize
from curvematch.operators.suggest import catalogue_errors, suggest_catalogues
from curvematch.plans import batch, refresh
from curvematch.plans.pipeline import StudyRun
from curvematch.sources.tables import load_tables
from tests import builders as b
from tests.conftest import assert_same_rows, duck

CHANGES = "change_id long, study_id long, x double, y1 double, y2 double, y3 double, y4 double, received_at timestamp"


def change(number, study, x, y1, hours=0):
    return number, study, x, y1, None, None, None, b.T0 + dt.timedelta(hours=hours)


def test_latest_correction_replaces_every_row_at_its_x(spark):
    training = b.training(spark, 1, [0.0, 0.0, 1.0, None], {1: [5.0, 6.0, 7.0, 8.0]})
    rows = spark.createDataFrame([
        change(1, 1, -0.0, 1.0, hours=2), change(2, 1, 0.0, 2.0, hours=1),  # the later arrival wins
        change(3, 1, 2.0, 3.0), change(4, 1, 2.0, None),  # same arrival: the greater number wins
        change(5, 1, None, 9.0), change(6, 1, float("nan"), 9.0),
    ], CHANGES)
    got = changes.corrected_training(training, changes.latest_changes(rows)).select("x", "y1").collect()
    assert sorted(map(tuple, got), key=repr) == sorted([(0.0, 1.0), (1.0, 7.0), (2.0, None), (None, 8.0)], key=repr)


def test_stale_fits_match_plain_sql(spark, odd):
    assert_same_rows(refresh.stale_fit_report(spark, odd), duck(odd, changes.STALE_FITS_SQL))


def test_refresh_equals_a_whole_run_over_corrected_rows(spark, sf0001, tmp_path):
    out = str(tmp_path / "stored")
    batch.fit_and_assign_run(spark, sf0001, out)
    once = refresh.refresh_training(spark, sf0001, out).toPandas()
    t = load_tables(spark, sf0001)

    class Corrected:
        studies, ideal_curves, test_points = t.studies, t.ideal_curves, t.test_points
        training_series = changes.corrected_training(t.training_series, changes.latest_changes(t.training_changes))

    assert_same_rows(batch.numbered_results(t.test_points, StudyRun(Corrected).labelled), once)
    assert_same_rows(refresh.refresh_training(spark, sf0001, out), once)


def test_refit_comparison_counts_points_that_change_hands(spark):
    xs = [0.0, 1.0, 2.0]
    curves = b.catalogue(spark, 7, xs, {1: [0.0, 0.0, 0.0], 2: [10.0, 10.0, 10.0]})
    training = b.training(spark, 1, xs, {1: [1.0, 0.0, 0.0]})
    moved = spark.createDataFrame([change(i, 1, x, 10.0 + (i == 0)) for i, x in enumerate(xs)], CHANGES)
    points = b.points(spark, 1, [(0.0, 0.5), (1.0, 10.5), (1.0, 10.5), (2.0, 5.0)])
    got = refresh.compare_refit(b.studies(spark, {1: 7}), training, moved, curves, points).where("series = 'y1'").collect()
    assert [tuple(r) for r in got] == [(1, "y1", "y1", "y2", 1.0, 1.0, 2, 1)]


def test_labels_between_grid_values(spark):
    xs = [0.0, 1.0, 2.0, 3.0]
    # the curve has no value at 2, so the line from 1 to 3 counts there
    curves = b.catalogue(spark, 7, xs, {1: [0.0, 10.0, None, 40.0]})
    fit = fit_studies(b.studies(spark, {1: 7}), b.training(spark, 1, xs, {1: [1.0, 10.0, 20.0, 40.0]}), curves)
    points = b.points(spark, 1, [(0.5, 6.0), (0.5, 7.0), (2.5, 32.0), (2.5, 32.0), (-1.0, 0.0), (3.5, 40.0)])
    got = label_between(points, fit).orderBy("point_id").select("delta_y", "ideal_func_no").collect()
    assert [tuple(r) for r in got] == [(1.0, "y1"), (None, None), (0.5, "y1"), (0.5, "y1"), (None, None), (None, None)]


def test_suggestion_needs_every_x_and_prefers_the_least_error(spark):
    xs = [0.0, 1.0, 2.0]
    curves = b.catalogue(spark, 10, xs, {1: [0.0, 0.0, 3.0]}).union(b.catalogue(spark, 11, xs, {4: [0.0, 0.0, 1.0]})) \
        .union(b.catalogue(spark, 12, xs[:2], {1: [0.0, 0.0]}))
    training = b.training(spark, 1, xs, {1: [0.0, 0.0, 0.0]}).union(b.training(spark, 2, [0.0, 5.0], {1: [0.0, 0.0]})) \
        .union(b.training(spark, 3, xs, {1: [0.0, 0.0, 0.0]}))
    got = suggest_catalogues(b.studies(spark, {1: 99, 2: None, 3: 10}), training, curves).orderBy("study_id").collect()
    assert [tuple(r) for r in got] == [(1, 99, 11, 1, 1.0), (2, None, None, None, None)]

def test_suggestion_is_the_same_in_blocks_of_any_size(spark):
    xs, inf = [0.0, 1.0, 2.0], float("inf")
    curves = b.catalogue(spark, 20, xs, {2: [1.0, 1.0, 1.0]})
    for i in range(21, 27):  # equal catalogues on one grid; the lowest id wins
        curves = curves.union(b.catalogue(spark, i, xs, {1: [None, 0.0, 0.0], 2: [inf, 9.0, 9.0]}))
    training = b.training(spark, 1, xs, {1: [0.0, 0.0, 0.0], 3: [0.0, None, 2.0]})
    for i in range(2, 8):
        training = training.union(b.training(spark, i, [-0.0, 1.0], {2: [1.0, 1.0]}))
    usable = materialize(training), materialize(curves)
    whole = {tuple(r) for r in catalogue_errors(*usable).collect()}
    blocks = catalogue_errors(*usable, block_values=150)
    assert {tuple(r) for r in blocks.collect()} == whole and len(whole) == 49
    assert blocks.rdd.getNumPartitions() == 7  # pairs on one grid don't meet in one task
    got = suggest_catalogues(b.studies(spark, dict.fromkeys(range(1, 8))), training, curves).orderBy("study_id").collect()
    assert [tuple(r)[2:] for r in got] == [(21, 2, 4.0)] + [(20, 1, 0.0)] * 6
