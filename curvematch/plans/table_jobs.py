"""Ready-made jobs over a folder of study tables, one per question a user asks.

Every function takes a session and the folder holding the Parquet tables
(``studies``, ``ideal_curves``, ``training_series``, ``test_points``,
``uploads``, ``upload_lines``) and returns a DataFrame.  Jobs that store
tables write to a fresh folder beside the session's checkpoint folder and
return what they stored, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curvematch.functions.columns import SQRT2
from curvematch.operators import assign, points, reports, validation
from curvematch.operators.fit import aligned_residuals as _aligned_residuals
from curvematch.operators.fit import chosen_residuals
from curvematch.operators.joins import Materialized, materialize
from curvematch.plans import batch
from curvematch.plans.pipeline import ASSIGNMENT_COLUMNS, StudyRun
from curvematch.plans.upsert import PointResults
from curvematch.session import fresh_dir
from curvematch.sources.storage import TableStore
from curvematch.sources.tables import CANDIDATES, SERIES, load_tables
from curvematch.sources.uploads import parse_uploads
from curvematch.sources.uploads import submission_quarantine as _submission_quarantine

SWEEP_FACTORS = [1.0, SQRT2, 2.0, 3.0]


# Opt-in reuse of one fitted run per (session, folder): reports over the same
# unchanged tables then share the checkpointed model instead of refitting.
# Off by default, since tables may change between calls.
REUSE_FITS_CONF = "curvematch.reuseFits"
_RUNS: dict[tuple[int, str], StudyRun] = {}


def _run(spark: SparkSession, folder: str) -> StudyRun:
    if spark.conf.get(REUSE_FITS_CONF, "false") != "true":
        return StudyRun(load_tables(spark, folder))
    key = (id(spark), folder)
    if key not in _RUNS:
        _RUNS[key] = StudyRun(load_tables(spark, folder))
    return _RUNS[key]


# --- reshaping -----------------------------------------------------------------

def curves_to_long(spark: SparkSession, folder: str) -> DataFrame:
    """One row per catalogue row and candidate column, NaN read as NULL; nothing filtered."""
    ideal = load_tables(spark, folder).ideal_curves
    cells = F.array(*[
        F.struct(F.lit(c).alias("candidate"), F.lit(k).alias("cand_no"),
                 F.nanvl(F.col(c), F.lit(None).cast("double")).alias("y"))
        for k, c in enumerate(CANDIDATES, 1)
    ])
    return ideal.select("catalogue_id", "x", F.inline(cells)) \
        .select("catalogue_id", "candidate", "cand_no", "x", "y")


def training_to_long(spark: SparkSession, folder: str) -> DataFrame:
    """One row per training row and series column, NaN read as NULL; nothing filtered."""
    train = load_tables(spark, folder).training_series
    cells = F.array(*[
        F.struct(F.lit(s).alias("series"), F.lit(j).alias("series_no"),
                 F.nanvl(F.col(s), F.lit(None).cast("double")).alias("y"))
        for j, s in enumerate(SERIES, 1)
    ])
    return train.select("study_id", "x", F.inline(cells)) \
        .select("study_id", "series", "series_no", "x", "y")


# --- validation ------------------------------------------------------------------

def _quarantine_store(spark: SparkSession) -> TableStore:
    return TableStore(spark, fresh_dir(spark, "quarantine"))


def catalogue_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Per-catalogue checks; rows of rejected catalogues go to ``rejected_catalogue_rows``."""
    ideal = load_tables(spark, folder).ideal_curves
    checks = materialize(validation.catalogue_validation(ideal)).df
    _quarantine_store(spark).write_plain(
        "rejected_catalogue_rows", validation.rejected_rows(ideal, checks, "catalogue_id"))
    return checks


def training_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Per-study checks; rows of rejected studies go to ``rejected_training_rows``."""
    t = load_tables(spark, folder)
    checks = materialize(validation.training_validation(t.studies, t.training_series, t.ideal_curves)).df
    _quarantine_store(spark).write_plain(
        "rejected_training_rows", validation.rejected_rows(t.training_series, checks, "study_id"))
    return checks


def duplicate_candidates(spark: SparkSession, folder: str) -> DataFrame:
    return validation.duplicate_candidates(load_tables(spark, folder).ideal_curves)


def empty_candidates(spark: SparkSession, folder: str) -> DataFrame:
    return validation.empty_candidates(load_tables(spark, folder).ideal_curves)


def series_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return validation.series_coverage(load_tables(spark, folder).training_series)


def grid_alignment_report(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return validation.grid_alignment_report(t.studies, t.training_series, t.ideal_curves)


# --- fit -------------------------------------------------------------------------

def aligned_residuals(spark: SparkSession, folder: str) -> DataFrame:
    run = _run(spark, folder)
    return _aligned_residuals(run.fit.inputs)


def sse_scores(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder).fit.sse_scores()


def select_best_fit(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder).fit.best_fit()


def max_deviation(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder).fit.max_deviation()


def fit_margin(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder).fit.margin()


def candidate_top3(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder).fit.ranked(3)


def catalogue_usage(spark: SparkSession, folder: str) -> DataFrame:
    return reports.catalogue_usage(_run(spark, folder).fit.best_fit())


def residual_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return reports.residual_histogram(chosen_residuals(_run(spark, folder).fit))


def chosen_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue rows of every candidate chosen by some series, once per catalogue."""
    run = _run(spark, folder)
    chosen = run.fit.chosen_pairs().select("catalogue_id", "cand_no").distinct()
    cat = run.catalogue.df.select(
        "catalogue_id", "x", F.array(*[F.col(c) for c in CANDIDATES]).alias("_vals")
    )
    joined = cat.join(chosen, "catalogue_id")
    return joined.select(
        "catalogue_id", F.concat(F.lit("y"), F.col("cand_no").cast("string")).alias("candidate"),
        "x", F.element_at("_vals", F.col("cand_no")).alias("y"),
    )


def fit_overlay(spark: SparkSession, folder: str) -> DataFrame:
    """Each fitted series beside its chosen curve over the union of both x ranges."""
    run = _run(spark, folder)
    chosen = run.fit.chosen_pairs()
    train = run.fit.inputs.training
    series_vals = train.select(
        "study_id", "x",
        F.inline(F.array(*[
            F.struct(F.lit(s).alias("series"), F.col(s).alias("y")) for s in SERIES
        ])),
    ).where(F.col("y").isNotNull())
    series_side = series_vals.join(chosen.select("study_id", "series"), ["study_id", "series"], "left_semi")
    bands = assign.tolerance_bands(run.fit, 1.0).select("study_id", "series", "x", "y_hat")
    joined = series_side.join(bands, ["study_id", "series", "x"], "full")
    names = chosen.select(
        "study_id", "series", F.concat(F.lit("y"), F.col("cand_no").cast("string")).alias("candidate")
    )
    return joined.join(names, ["study_id", "series"]).select(
        "study_id", "series", "candidate", "x", "y", "y_hat"
    )


# --- labelling -------------------------------------------------------------------

def tolerance_bands(spark: SparkSession, folder: str) -> DataFrame:
    return assign.tolerance_bands(_run(spark, folder).fit)


def point_deviations(spark: SparkSession, folder: str) -> DataFrame:
    run = _run(spark, folder)
    keep = ["point_id", "received_at", "study_id", "x", "y"]
    devs = assign.deviations(run.tables.test_points, run.model, run.catalogue, keep)
    return devs.select(*keep, "series", "candidate", "delta")


def tolerance_filter(spark: SparkSession, folder: str) -> DataFrame:
    run = _run(spark, folder)
    keep = ["point_id", "received_at", "study_id", "x", "y"]
    devs = assign.deviations(run.tables.test_points, run.model, run.catalogue, keep)
    return assign.within_tolerance(devs).select(*keep, "series", "candidate", "delta", "tolerance")


def assign_points(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder).assignments()


def nearest_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Labels against a supplied stand-in model: series yj takes candidate yj, max_dev 1."""
    run = _run(spark, folder)
    t = run.tables
    accepted = validation.accepted_catalogues(t.ideal_curves)
    model = assign.stand_in_model(t.studies, accepted)
    cat = validation.catalogue_table(t.ideal_curves).usable_rows(accepted)
    catalogue = materialize(cat)
    return assign.label_points(t.test_points, model, catalogue).select(*ASSIGNMENT_COLUMNS)


def ambiguous_points(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries inside two or more chosen bands, with the winning label."""
    run = _run(spark, folder)
    banded = run.banded()
    n_q = sum(
        F.when(assign._qualifies(j), F.lit(1)).otherwise(F.lit(0)) for j in range(1, len(SERIES) + 1)
    )
    keep = ["point_id", "received_at", "study_id"]
    counted = banded.withColumn("n_qualifying", n_q.cast("int"))
    labelled = assign.label(counted, [*keep, "n_qualifying"])
    return labelled.where(F.col("n_qualifying") >= 2) \
        .select(*keep, "n_qualifying", "ideal_func_no").distinct()


def points_by_curve(spark: SparkSession, folder: str) -> DataFrame:
    lab = _run(spark, folder).labelled()
    return lab.where(F.col("ideal_func_no").isNotNull()).select(
        "point_id", "received_at", "study_id", "series", "ideal_func_no", "x", "y", "delta_y"
    )


def unmatched_points(spark: SparkSession, folder: str) -> DataFrame:
    lab = _run(spark, folder).labelled()
    return lab.where(F.col("ideal_func_no").isNull()).select(
        "point_id", "received_at", "study_id", "x", "y"
    )


def off_grid_points(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return points.off_grid_points(t.studies, t.ideal_curves, t.test_points)


def dedupe_points(spark: SparkSession, folder: str) -> DataFrame:
    return points.dedupe_points(load_tables(spark, folder).test_points).select(*points.POINT_COLUMNS)


def point_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Points that can never be labelled, with a reason; written to ``point_quarantine`` and read back."""
    run = _run(spark, folder)
    t = run.tables
    status = points.study_status(t.studies, validation.catalogue_validation(t.ideal_curves),
                                 run.fitted_studies())
    store = _quarantine_store(spark)
    store.write_plain("point_quarantine", points.point_quarantine(t.test_points, status))
    return store.read_plain("point_quarantine")


def relabelled_points(spark: SparkSession, folder: str) -> DataFrame:
    return reports.relabelled_points(_run(spark, folder).labelled())


# --- reports ---------------------------------------------------------------------

def match_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.match_summary(_run(spark, folder).labelled())


def dataset_shapes(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return reports.dataset_shapes({
        "training_series": t.training_series,
        "ideal_curves": t.ideal_curves,
        "test_points": t.test_points,
    })


def study_match_summary(spark: SparkSession, folder: str) -> DataFrame:
    run = _run(spark, folder)
    return reports.study_match_summary(run.tables.studies, run.labelled(), run.fit.best_fit())


def curve_assignment_stats(spark: SparkSession, folder: str) -> DataFrame:
    run = _run(spark, folder)
    return reports.curve_assignment_stats(run.fit.chosen_pairs(), run.labelled(), run.factor)


def tolerance_factor_sweep(spark: SparkSession, folder: str) -> DataFrame:
    run = _run(spark, folder)
    return reports.tolerance_factor_sweep(run.banded(1.0), run.studies_with_points(), SWEEP_FACTORS)


def late_points_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.late_points_report(load_tables(spark, folder).test_points)


def daily_match_trend(spark: SparkSession, folder: str) -> DataFrame:
    return reports.daily_match_trend(_run(spark, folder).labelled())


def approx_delta_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_delta_quantiles(_run(spark, folder).labelled())


def approx_distinct_points(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_distinct_points(load_tables(spark, folder).test_points)


def team_match_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Match counts per team, with team spellings normalised (case, blanks)."""
    run = _run(spark, folder)
    return reports.team_match_summary(run.tables.studies, run.labelled())


def source_match_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Match counts per instrument source, with source spellings normalised (case, blanks)."""
    return reports.source_match_summary(_run(spark, folder).labelled())


def outlier_share_by_study(spark: SparkSession, folder: str) -> DataFrame:
    """Per study, the share of on-grid points that fall outside every chosen band."""
    return reports.outlier_share_by_study(_run(spark, folder).banded())


def band_coverage_by_x(spark: SparkSession, folder: str) -> DataFrame:
    """Per study and grid x, the on-grid points there and how many a chosen band holds."""
    return reports.band_coverage_by_x(_run(spark, folder).banded())


# --- CSV uploads -----------------------------------------------------------------

def _parsed(spark: SparkSession, folder: str):
    t = load_tables(spark, folder)
    return parse_uploads(t.uploads, t.upload_lines)


def csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Typed cells of accepted uploads; rejected uploads are written to ``upload_rejections`` with a reason."""
    parsed = _parsed(spark, folder).settle()
    _quarantine_store(spark).write_plain("upload_rejections", parsed.rejections())
    return parsed.cells()


def validate_columns(spark: SparkSession, folder: str) -> DataFrame:
    return _parsed(spark, folder).column_check()


def submission_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Status per submission; the ones that cannot be fitted go to ``submission_quarantine``."""
    status = materialize(_submission_quarantine(_parsed(spark, folder).settle())).df
    _quarantine_store(spark).write_plain("submission_quarantine", status.where(F.col("status") != "ok"))
    return status


def submission_shapes(spark: SparkSession, folder: str) -> DataFrame:
    return _parsed(spark, folder).shapes()


def submission_model(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return batch.prepare_submissions(t.uploads, t.upload_lines).model()


def submission_match_summary(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    results = batch.prepare_submissions(t.uploads, t.upload_lines).results()
    return batch.submission_summary(results).select("submission_id", "total", "matched", "unmatched")


def csv_submission_run(spark: SparkSession, folder: str) -> DataFrame:
    return batch.csv_submission_run(spark, folder, fresh_dir(spark, "csv-submission-run"))


# --- stored tables -----------------------------------------------------------------

def table_replace(spark: SparkSession, folder: str) -> DataFrame:
    """Store labelled points as test_results twice (second write with reordered columns); read back."""
    run = _run(spark, folder)
    store = TableStore(spark, fresh_dir(spark, "table-replace"))
    rows = batch.numbered_results(run.tables.test_points, run.labelled)
    store.replace("test_results", rows)
    reordered = rows.select(*reversed(rows.columns))
    store.replace("test_results", reordered)
    return store.read("test_results")


def row_ids(spark: SparkSession, folder: str) -> DataFrame:
    store = TableStore(spark, fresh_dir(spark, "row-ids"))
    store.replace("training_data", batch.training_data_rows(load_tables(spark, folder).training_series))
    return store.read("training_data")


def store_ideal_functions(spark: SparkSession, folder: str) -> DataFrame:
    store = TableStore(spark, fresh_dir(spark, "ideal-functions"))
    store.replace("ideal_functions", batch.ideal_function_rows(load_tables(spark, folder).ideal_curves))
    return store.read("ideal_functions")


def fit_and_assign_run(spark: SparkSession, folder: str) -> DataFrame:
    return batch.fit_and_assign_run(spark, folder, fresh_dir(spark, "fit-and-assign")).results


def sql_query(spark: SparkSession, folder: str, sql: str | None = None) -> DataFrame:
    """Run the batch job, then SQL over its stored training_data, ideal_functions and test_results.

    Tables that are stored already are queried with :meth:`TableStore.sql`.

    Without ``sql``, reports per study the stored training rows, the matched
    points and the share of catalogue rows its fit used.
    """
    result = batch.fit_and_assign_run(spark, folder, fresh_dir(spark, "sql-query"))
    return result.store.sql(sql or STUDY_OVERVIEW_SQL, {"test_results": result.results})


# Example query over the stored tables: per study, training rows and match counts.
STUDY_OVERVIEW_SQL = """
SELECT r.study_id,
       COUNT(*) AS n_points,
       COUNT(r.ideal_func_no) AS matched,
       COALESCE(MAX(t.n_training), 0) AS n_training_rows
FROM test_results r
LEFT JOIN (SELECT study_id, COUNT(*) AS n_training FROM training_data GROUP BY study_id) t
  ON t.study_id = r.study_id
GROUP BY r.study_id
"""


def results_folder_write(spark: SparkSession, folder: str) -> DataFrame:
    """Write test_results partitioned by study twice into one folder; read the current version back."""
    run = _run(spark, folder)
    store = TableStore(spark, fresh_dir(spark, "results-folder"))
    rows = batch.numbered_results(run.tables.test_points, run.labelled)
    store.replace("test_results", rows)
    store.replace("test_results", rows)
    return store.read("test_results")


def study_partition_replace(spark: SparkSession, folder: str, study_id: int | None = None) -> DataFrame:
    """Run the whole job, then refit and replace the partition of one study (default: most points)."""
    out = fresh_dir(spark, "partition-replace")
    batch.fit_and_assign_run(spark, folder, out)
    if study_id is None:
        t = load_tables(spark, folder)
        top = t.test_points.groupBy("study_id").count() \
            .orderBy(F.col("count").desc(), F.col("study_id")).limit(1).collect()
        study_id = top[0]["study_id"]
    batch.study_partition_replace(spark, folder, out, study_id)
    return batch.study_partition_replace(spark, folder, out, study_id)


def results_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge every delivery into point_results by point_id, then merge it all again (no change)."""
    run = _run(spark, folder)
    table = PointResults(spark, fresh_dir(spark, "results-upsert"))
    labelled = run.assignments()
    table.merge(labelled)
    table.merge(labelled)
    return table.read()


def fitted_bands(spark: SparkSession, folder: str) -> tuple[Materialized, Materialized]:
    """The checkpointed model and catalogue that streaming jobs label against."""
    run = _run(spark, folder)
    return run.model, run.catalogue
