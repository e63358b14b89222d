"""Whole batch jobs: validate, store, fit, label, store results, report.

Each job takes its input and output locations as arguments.  Outputs go to a
:class:`~curvematch.sources.storage.TableStore`, so a rerun replaces tables
instead of appending to them.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curvematch.functions.columns import SQRT2
from curvematch.operators.assign import label_points
from curvematch.operators.fit import Fit, FitInputs, fit_inputs, prepare_inputs
from curvematch.operators.joins import Materialized, materialize
from curvematch.operators.numbering import number_within
from curvematch.operators.reports import match_summary
from curvematch.operators.validation import rejected_rows
from curvematch.plans.pipeline import StudyRun
from curvematch.sources.storage import TableStore
from curvematch.sources.tables import CANDIDATES, SERIES, load_tables
from curvematch.sources.uploads import ParsedUploads, parse_uploads, submission_quarantine

RESULT_ORDER = ["received_at", "point_id"]


def numbered_results(points: DataFrame, label: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """test_results rows: labelled points with per-study ids from 1 by received_at, then point_id.

    Points are numbered before they are labelled: numbering may read its input
    more than once, and so each point is still labelled once for each write.
    """
    rows = number_within(points.select("study_id", "point_id", "received_at", "x", "y"), "study_id", RESULT_ORDER)
    return label(rows).select("study_id", "id", "point_id", "received_at", "x", "y", "delta_y", "ideal_func_no")


def training_data_rows(training_series: DataFrame) -> DataFrame:
    """training_data rows: per-study ids by x, then y1..y4 (NULL first, NaN last)."""
    return number_within(training_series.select("study_id", "x", *SERIES), "study_id", ["x", *SERIES])


def ideal_function_rows(ideal_curves: DataFrame) -> DataFrame:
    """ideal_functions rows: per-catalogue ids by x, then y1..y50."""
    return number_within(ideal_curves.select("catalogue_id", "x", *CANDIDATES),
                         "catalogue_id", ["x", *CANDIDATES])


@dataclass
class RunResult:
    store: TableStore
    summary: DataFrame
    results: DataFrame  # the stored test_results


def fit_and_assign_run(spark: SparkSession, input_folder: str, output_root: str,
                       factor: float = SQRT2) -> RunResult:
    """The batch job over the study tables.

    1. validate catalogues and studies; rows of rejected ones go to
       ``rejected_catalogue_rows`` and ``rejected_training_rows``;
    2. store ``training_data`` and ``ideal_functions`` with per-owner ids;
    3. fit every accepted study (stored as ``model``, one row per series);
    4. label every test point and store ``test_results`` with per-study ids;
    5. store and return the match summary.
    """
    tables = load_tables(spark, input_folder)
    store = TableStore(spark, output_root)
    run = StudyRun(tables, factor)
    cat_checks, study_checks = run.inputs.catalogue_checks, run.inputs.study_checks
    store.write_plain("catalogue_validation", cat_checks)
    store.write_plain("training_validation", study_checks)
    store.write_plain("rejected_catalogue_rows",
                      rejected_rows(tables.ideal_curves, cat_checks, "catalogue_id"))
    store.write_plain("rejected_training_rows",
                      rejected_rows(tables.training_series, study_checks, "study_id"))
    store.replace("training_data", training_data_rows(tables.training_series))
    store.replace("ideal_functions", ideal_function_rows(tables.ideal_curves))
    store.write_plain("model", run.fit.best_fit())
    store.replace("test_results", numbered_results(tables.test_points, run.labelled))
    results = store.read("test_results")
    summary = match_summary(results)
    store.write_plain("match_summary", summary)
    return RunResult(store, store.read_plain("match_summary"), results)


def study_partition_replace(spark: SparkSession, input_folder: str, output_root: str,
                            study_id: int, factor: float = SQRT2) -> DataFrame:
    """Refit one study and replace only its partition of the stored test_results.

    The study's inputs are filtered at the scan (predicate pushdown), refitted
    and relabelled; the write overwrites the partition ``study_id=<S>`` alone.
    Returns the stored rows of that study.
    """
    tables = load_tables(spark, input_folder)
    store = TableStore(spark, output_root)
    one = F.col("study_id") == F.lit(study_id)
    studies = tables.studies.where(one)
    training = tables.training_series.where(one)
    links = studies.select("catalogue_id")
    ideal = tables.ideal_curves.join(links, "catalogue_id", "left_semi")
    inputs = prepare_inputs(studies, training, ideal)
    fit = fit_inputs(inputs)
    model = fit.model(factor)
    catalogue = Materialized(inputs.catalogue, inputs.catalogue_rows)
    rows = numbered_results(tables.test_points.where(one), lambda points: label_points(points, model, catalogue))
    store.replace_partition("test_results", study_id, rows)
    return store.read_partition("test_results", study_id)


def _usable_x(df: DataFrame) -> DataFrame:
    return df.where(F.col("x").isNotNull() & ~F.isnan("x"))


def submission_fit_inputs(parsed: ParsedUploads, ok: DataFrame) -> FitInputs:
    """Fit inputs of accepted submissions: each submission is its own study and catalogue."""
    train = parsed.wide_rows("train").join(ok, "submission_id", "left_semi")
    ideal = parsed.wide_rows("ideal").join(ok, "submission_id", "left_semi")
    training = _usable_x(train).select(F.col("submission_id").alias("study_id"), "x", *SERIES)
    catalogue = _usable_x(ideal).select(F.col("submission_id").alias("catalogue_id"), "x", *CANDIDATES)
    links = ok.select(F.col("submission_id").alias("study_id"),
                      F.col("submission_id").alias("catalogue_id"))
    saved = materialize(catalogue)
    return FitInputs(training, links, saved.df, links, saved.rows)


@dataclass
class SubmissionRun:
    parsed: ParsedUploads
    quarantine: DataFrame
    ok: DataFrame
    inputs: FitInputs

    @cached_property
    def fit(self) -> Fit:
        return fit_inputs(self.inputs)

    def model(self) -> DataFrame:
        """Per accepted submission and series: candidate, sse, max_dev, n_overlap."""
        best = self.fit.best_fit()
        return best.select(
            F.col("study_id").alias("submission_id"), "series", "candidate", "sse",
            "max_dev", "n_overlap",
        )

    def results(self, factor: float = SQRT2) -> DataFrame:
        """Labelled test lines: submission_id, line_no, x, y, delta_y, ideal_func_no."""
        tests = self.parsed.wide_rows("test").join(self.ok, "submission_id", "left_semi")
        points = tests.select(F.col("submission_id").alias("study_id"), "line_no", "x", "y")
        catalogue = Materialized(self.inputs.catalogue, self.inputs.catalogue_rows)
        labelled = label_points(points, self.fit.model(factor), catalogue)
        return labelled.select(
            F.col("study_id").alias("submission_id"), "line_no", "x", "y", "delta_y", "ideal_func_no"
        )


def prepare_submissions(uploads: DataFrame, upload_lines: DataFrame) -> SubmissionRun:
    parsed = parse_uploads(uploads, upload_lines).settle(with_lines=True)
    quarantine = materialize(submission_quarantine(parsed)).df
    ok = quarantine.where(F.col("status") == "ok").select("submission_id")
    return SubmissionRun(parsed, quarantine, ok, submission_fit_inputs(parsed, ok))


def submission_summary(results: DataFrame) -> DataFrame:
    return results.groupBy("submission_id").agg(
        F.count(F.lit(1)).alias("total"),
        F.count("ideal_func_no").alias("matched"),
    ).withColumn("unmatched", F.col("total") - F.col("matched"))


def csv_submission_run(spark: SparkSession, input_folder: str, output_root: str,
                       factor: float = SQRT2) -> DataFrame:
    """The job over raw CSV submissions (tables ``uploads`` and ``upload_lines``).

    Writes: ``upload_rejections`` and ``submission_quarantine`` for what cannot
    be fitted; ``submission_training``, ``submission_catalogue`` and
    ``submission_results`` for the accepted submissions; and
    ``submission_summary`` with matched and unmatched counts per submission.
    Returns the stored results.
    """
    tables = load_tables(spark, input_folder)
    store = TableStore(spark, output_root)
    run = prepare_submissions(tables.uploads, tables.upload_lines)
    store.write_plain("upload_rejections", run.parsed.rejections())
    store.write_plain("submission_quarantine", run.quarantine.where(F.col("status") != "ok"))
    store.write_plain("submission_training",
                      run.inputs.training.withColumnRenamed("study_id", "submission_id"), "submission_id")
    store.write_plain("submission_catalogue",
                      run.inputs.catalogue.withColumnRenamed("catalogue_id", "submission_id"), "submission_id")
    store.write_plain("submission_model", run.model(), "submission_id")
    labelled = run.results(factor)
    store.write_plain("submission_results", labelled, "submission_id")
    results = store.read_plain("submission_results", ", ".join(
        f"{f.name} {f.dataType.simpleString()}" for f in labelled.schema.fields)).select(*labelled.columns)
    store.write_plain("submission_summary", submission_summary(results))
    return results
