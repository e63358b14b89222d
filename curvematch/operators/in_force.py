"""Labels by the fit that was in force when a reading was taken.

Every stored fit of a study saw its training rows as they stood then: corrected by the
deliveries up to that time and no later ones.  Fits with the same rows behind them share a
model, so each distinct state of a study is fitted once, under the id of its first fit.

A fit is in force until the next one is stored.  These intervals are cut at fixed periods, and
a reading looks its fit up by study and period, an ordinary join on equal keys: readings of a
busy study may be spread over any number of tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curvematch.functions.columns import SQRT2
from curvematch.operators.assign import label_points
from curvematch.operators.changes import corrected_training, latest_changes
from curvematch.operators.fit import fit_studies
from curvematch.operators.joins import Materialized, lookup_join, materialize
from curvematch.sources.tables import SERIES

PERIOD_DAYS = 30


def training_states(fit_runs: DataFrame, changes: DataFrame) -> DataFrame:
    """Per stored fit: study_id, fit_id, stored_at, known_at (its latest delivery, if any) and state_id.

    Fits of a study with the same ``known_at`` share a ``state_id``, the least of their fit_ids.
    """
    fits = fit_runs.where("stored_at is not null").select(
        "study_id", F.col("stored_at").alias("at"), F.lit(1).alias("is_fit"), "fit_id")
    deliveries = changes.select("study_id", F.col("received_at").alias("at")).distinct().select(
        "study_id", "at", F.lit(0).alias("is_fit"), F.lit(None).cast("long").alias("fit_id"))
    # a delivery that arrives at the very time of a fit is part of it
    so_far = Window.partitionBy("study_id").orderBy("at", "is_fit").rowsBetween(Window.unboundedPreceding, 0)
    known = F.max(F.when(F.col("is_fit") == 0, F.col("at"))).over(so_far)
    dated = fits.unionByName(deliveries).withColumn("known_at", known).where("is_fit = 1")
    same = Window.partitionBy("study_id", "known_at")
    return dated.select("study_id", "fit_id", F.col("at").alias("stored_at"), "known_at", F.min("fit_id").over(same).alias("state_id"))


def _period(time: Column) -> Column:
    return F.floor(F.unix_micros(time) / (PERIOD_DAYS * 86_400_000_000))


def in_force(points: DataFrame, states: DataFrame) -> DataFrame:
    """``points`` with fit_id and state_id of the fit in force at observed_at; null where there was none yet."""
    following = Window.partitionBy("study_id").orderBy("stored_at", "fit_id")
    spans = states.withColumn("_until", F.lead("stored_at").over(following))
    newest = points.agg(F.max("observed_at")).first()[0]
    last = F.least(F.coalesce("_until", F.lit(newest)), F.lit(newest))
    spans = materialize(spans.where((F.col("_until").isNull() | (F.col("_until") > F.col("stored_at"))) & (F.col("stored_at") <= last)).select(
        F.col("study_id").alias("_study"), F.col("stored_at").alias("_from"), "_until", "fit_id", "state_id",
        F.explode(F.sequence(_period(F.col("stored_at")), _period(last))).alias("_period")))
    at = F.col("observed_at")
    held = (F.col("_study") == F.col("study_id")) & (F.col("_period") == _period(at)) & (F.col("_from") <= at) & (
        F.col("_until").isNull() | (at < F.col("_until")))
    return lookup_join(points, spans.df, held, "left", lookup_rows=spans.rows).drop("_study", "_from", "_until", "_period")


def labels_in_force(studies: DataFrame, training_series: DataFrame, changes: DataFrame, fit_runs: DataFrame,
                    ideal_curves: DataFrame, points: DataFrame, factor: float = SQRT2) -> DataFrame:
    """Every point with fit_id, delta_y and ideal_func_no as the system would have given them at observed_at.

    Only observed_at decides, however late a reading arrived.  All three are null when no fit was in force.
    """
    states = materialize(training_states(fit_runs, changes))
    fitted = materialize(states.df.select("state_id", "study_id", "known_at").distinct(), states.rows)
    of = lambda rows: lookup_join(rows, fitted.df, "study_id", lookup_rows=fitted.rows)
    as_state = lambda rows, *columns: rows.select(F.col("state_id").alias("study_id"), *columns)
    known = as_state(of(changes).where("received_at <= known_at"), "x", *SERIES, "received_at", "change_id")
    training = corrected_training(as_state(of(training_series), "x", *SERIES), latest_changes(known))
    fit = fit_studies(as_state(of(studies.select("study_id", "catalogue_id")), "catalogue_id"), training, ideal_curves)

    dated = in_force(points.select("point_id", "received_at", "observed_at", "study_id", "x", "y"), states.df)
    rows = dated.withColumnsRenamed({"study_id": "_of", "state_id": "study_id"})
    labelled = label_points(rows, fit.model(factor), Materialized(fit.inputs.catalogue, fit.inputs.catalogue_rows))
    return labelled.drop("study_id").withColumnRenamed("_of", "study_id").select(
        "point_id", "received_at", "study_id", "x", "y", "fit_id", "delta_y", "ideal_func_no")
