"""Jobs around corrected training rows: what is stale, what a refit would change, and the refit itself.

Only studies that a correction touches are read, fitted and labelled again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curvematch.functions.columns import SQRT2, is_finite
from curvematch.operators import changes, points
from curvematch.operators.assign import label_points
from curvematch.operators.fit import Fit, fit_studies
from curvematch.operators.interpolation import label_between
from curvematch.operators.joins import Materialized, lookup_join, materialize
from curvematch.operators.reports import match_summary
from curvematch.operators.suggest import suggest_catalogues
from curvematch.operators.validation import rejected_rows
from curvematch.plans import batch
from curvematch.plans.pipeline import ASSIGNMENT_COLUMNS, StudyRun
from curvematch.session import fresh_dir
from curvematch.sources.storage import TableStore
from curvematch.sources.tables import SERIES, load_tables


def _of(rows: DataFrame, touched: Materialized, how: str = "left_semi") -> DataFrame:
    return lookup_join(rows, touched.df, "study_id", how, lookup_rows=touched.rows)


def _labels(rows: DataFrame, fit: Fit, factor: float) -> DataFrame:
    return label_points(rows, fit.model(factor), Materialized(fit.inputs.catalogue, fit.inputs.catalogue_rows))


def _corrections(training_changes: DataFrame) -> tuple[DataFrame, Materialized]:
    """The final corrections and the studies they touch."""
    latest = materialize(changes.latest_changes(training_changes)).df
    return latest, materialize(latest.select("study_id").distinct())


def refresh_training(spark: SparkSession, input_folder: str, output_root: str, factor: float = SQRT2) -> DataFrame:
    """Apply ``training_changes`` to the tables that the batch job stored under ``output_root``.

    Touched studies are corrected, validated, fitted and labelled anew; their rows of
    training_data, training_validation, rejected_training_rows, model and test_results are
    replaced and all others stay.  Running it again, also after a stop halfway, gives the same tables.
    """
    tables, store = load_tables(spark, input_folder), TableStore(spark, output_root)
    latest, touched = _corrections(tables.training_changes)
    stored = store.read("training_data")
    training = materialize(changes.corrected_training(_of(stored, touched), latest)).df
    studies = _of(tables.studies, touched)
    curves = store.read("ideal_functions").join(studies.select("catalogue_id"), "catalogue_id", "left_semi")
    fit = fit_studies(studies, training, curves)
    checks = fit.inputs.study_checks

    store.replace("training_data", _of(stored, touched, "left_anti").unionByName(batch.training_data_rows(training)))
    for name, rows in {
        "training_validation": checks,
        "rejected_training_rows": rejected_rows(training, checks, "study_id"),
        "model": fit.best_fit(),
    }.items():
        store.write_plain(name, _of(store.read_plain(name), touched, "left_anti").unionByName(rows))
    store.replace_partitions("test_results", batch.numbered_results(
        _of(tables.test_points, touched), lambda points: _labels(points, fit, factor)))
    results = store.read("test_results")
    store.write_plain("match_summary", match_summary(results))
    return results


def compare_refit(studies: DataFrame, training: DataFrame, training_changes: DataFrame, curves: DataFrame,
                  test_points: DataFrame, factor: float = SQRT2) -> DataFrame:
    """Per touched study and series: chosen candidate and largest deviation before and after, points gained and lost."""
    latest, touched = _corrections(training_changes)
    studies, training = _of(studies, touched), _of(training, touched)
    curves = curves.join(studies.select("catalogue_id"), "catalogue_id", "left_semi")
    old = fit_studies(studies, training, curves)
    new = fit_studies(studies, changes.corrected_training(training, latest), curves)
    won = _labels(_of(test_points, touched).select("study_id", "x", "y"), old, factor)
    won = _labels(won.select("study_id", "x", "y", F.col("series").alias("_before")), new, factor)
    moved = won.where(~F.col("series").eqNullSafe(F.col("_before"))).groupBy("study_id", "_before", "series").count()
    sides = F.array(F.struct(F.col("series").alias("series"), F.col("count").alias("gained"), F.lit(0).alias("lost")),
                    F.struct(F.col("_before").alias("series"), F.lit(0).alias("gained"), F.col("count").alias("lost")))
    moved = moved.select("study_id", F.inline(sides)).groupBy("study_id", "series").agg(
        F.sum("gained").alias("gained"), F.sum("lost").alias("lost"))
    out = touched.df.select("study_id", F.explode(F.array(*map(F.lit, SERIES))).alias("series"))
    for side, fit in (("old", old), ("new", new)):
        out = out.hint("merge").join(fit.best_fit().select("study_id", "series", F.col("candidate").alias(f"{side}_candidate"),
                                             F.col("max_dev").alias(f"{side}_max_dev")), ["study_id", "series"], "left")
    count = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    return out.hint("merge").join(moved, ["study_id", "series"], "left").select(
        "study_id", "series", "old_candidate", "new_candidate", "old_max_dev", "new_max_dev", count("gained"), count("lost"))


def training_refresh_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the batch job, then apply the pending corrections to what it stored; the results afterwards."""
    out = fresh_dir(spark, "training-refresh")
    batch.fit_and_assign_run(spark, folder, out)
    return refresh_training(spark, folder, out)


def refit_impact(spark: SparkSession, folder: str) -> DataFrame:
    """What the pending corrections would change, series by series, before anything is replaced."""
    t = load_tables(spark, folder)
    return compare_refit(t.studies, t.training_series, t.training_changes, t.ideal_curves, t.test_points)


def stale_fit_report(spark: SparkSession, folder: str) -> DataFrame:
    """Studies to fit again, as their training rows changed after their latest stored fit."""
    t = load_tables(spark, folder)
    return changes.stale_fits(t.fit_runs, t.training_changes).select("study_id", "fitted_at", "last_change_at", "n_changes")


def catalogue_suggestion(spark: SparkSession, folder: str) -> DataFrame:
    """For studies without a usable catalogue, the one that explains their series best."""
    t = load_tables(spark, folder)
    return suggest_catalogues(t.studies, t.training_series, t.ideal_curves)


def off_grid_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Labels of the readings between grid values, which the exact rule leaves out."""
    run = StudyRun(load_tables(spark, folder))
    t = run.tables
    between = points.off_grid_rows(t.studies, t.ideal_curves, t.test_points.where(is_finite("x") & is_finite("y")))
    return label_between(between, run.fit).select(*ASSIGNMENT_COLUMNS)


# Per study, matched readings and those of them at an x where training measured nothing.
UNSUPPORTED_LABELS_SQL = """
SELECT r.study_id, COUNT(*) AS n_matched, COUNT(*) - COUNT(t.x) AS n_unsupported
FROM test_results r
LEFT JOIN (SELECT DISTINCT study_id, x FROM training_data) t ON t.study_id = r.study_id AND t.x = r.x
WHERE r.ideal_func_no IS NOT NULL
GROUP BY r.study_id
"""


def stored_results_sql(spark: SparkSession, folder: str, sql: str = UNSUPPORTED_LABELS_SQL) -> DataFrame:
    """Store the batch job's tables, then answer SQL from them alone (:meth:`TableStore.sql`)."""
    out = fresh_dir(spark, "stored-results")
    batch.fit_and_assign_run(spark, folder, out)
    return TableStore(spark, out).sql(sql)
