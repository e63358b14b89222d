"""Operators on the test points themselves: de-duplication, quarantine, grid checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curvematch.functions.columns import is_finite, is_missing
from curvematch.operators.joins import Materialized, lookup_join, materialize

POINT_COLUMNS = ["point_id", "study_id", "x", "y", "observed_at", "received_at", "source", "note"]


def dedupe_points(test_points: DataFrame) -> DataFrame:
    """Latest delivery of every point_id (greatest received_at), all columns unchanged.

    Rows equal in (point_id, received_at) are copies, so the choice is unique.
    A point has only a handful of deliveries, so the per-point window is
    small; Spark also applies the top-1 limit before the shuffle.
    """
    w = Window.partitionBy("point_id").orderBy(F.col("received_at").desc())
    ranked = test_points.withColumn("_rank", F.row_number().over(w))
    return ranked.where(F.col("_rank") == 1).drop("_rank")


def study_status(studies: DataFrame, catalogue_checks: DataFrame, fitted_studies: DataFrame) -> Materialized:
    """One row per study: catalogue_ok (linked, present and accepted) and fitted (a series has a candidate)."""
    accepted = catalogue_checks.where("accepted").select("catalogue_id", F.lit(True).alias("_cat_ok"))
    linked = studies.select("study_id", "catalogue_id").join(accepted, "catalogue_id", "left")
    fitted = fitted_studies.select("study_id", F.lit(True).alias("_fitted"))
    status = linked.join(fitted, "study_id", "left").select(
        "study_id",
        F.coalesce("_cat_ok", F.lit(False)).alias("catalogue_ok"),
        F.coalesce("_fitted", F.lit(False)).alias("fitted"),
    )
    return materialize(status)


def point_quarantine(test_points: DataFrame, status: Materialized) -> DataFrame:
    """Points that can never be labelled, with the first reason that applies.

    Reasons in order: 'bad_x' (x NULL, NaN or infinite), 'bad_y', 'no_catalogue'
    (study's catalogue missing or rejected, or study unknown), 'no_fit'.
    """
    joined = lookup_join(test_points, status.df, "study_id", "left", lookup_rows=status.rows)
    reason = (
        F.when(~is_finite("x"), F.lit("bad_x"))
        .when(~is_finite("y"), F.lit("bad_y"))
        .when(~F.coalesce("catalogue_ok", F.lit(False)), F.lit("no_catalogue"))
        .when(~F.coalesce("fitted", F.lit(False)), F.lit("no_fit"))
    )
    return joined.select("point_id", "received_at", "study_id", reason.alias("reason")) \
        .where(F.col("reason").isNotNull())


def catalogue_grid(ideal_curves: DataFrame) -> Materialized:
    """Distinct (catalogue_id, x) of the catalogues, x usable: the grids points must hit."""
    return materialize(
        ideal_curves.where(~is_missing("x")).select("catalogue_id", "x").distinct()
    )


def off_grid_rows(studies: DataFrame, ideal_curves: DataFrame, test_points: DataFrame) -> DataFrame:
    """Points whose x is on no row of their study's catalogue; studies without a catalogue have none."""
    grid = catalogue_grid(ideal_curves)
    present = ideal_curves.select("catalogue_id").distinct()
    links = studies.select("study_id", "catalogue_id").join(present, "catalogue_id", "left_semi")
    pts = test_points.where(~is_missing("x")).join(links, "study_id")
    off = lookup_join(pts, grid.df, ["catalogue_id", "x"], "left_anti", lookup_rows=grid.rows)
    return off.select(*test_points.columns)


def off_grid_points(studies: DataFrame, ideal_curves: DataFrame, test_points: DataFrame) -> DataFrame:
    """Per (study_id, x): points whose x is on no row of their study's catalogue."""
    off = off_grid_rows(studies, ideal_curves, test_points.select("study_id", "x"))
    return off.groupBy("study_id", "x").agg(F.count(F.lit(1)).alias("n_points"))
