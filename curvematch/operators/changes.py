"""Corrections to training rows: applying them, and finding fits that they made stale.

``training_changes`` delivers new values for single (study, x) measurements.  The
latest delivery of each measurement counts: it takes the place of every
training row of that study at exactly that x, or adds a row where there is none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curvematch.functions.columns import is_missing
from curvematch.operators.joins import lookup_join
from curvematch.sources.tables import SERIES


def latest_changes(changes: DataFrame) -> DataFrame:
    """One row per corrected (study_id, x) with its final y1..y4, which may be missing.

    Later arrival wins, then the greater change_id.  Changes without a usable x change nothing.
    """
    newest = F.max_by(F.struct(*SERIES), F.struct("received_at", "change_id"))
    latest = changes.where(~is_missing("x")).groupBy("study_id", "x").agg(newest.alias("_new"))
    return latest.select("study_id", "x", *[F.col("_new")[s].alias(s) for s in SERIES])


def corrected_training(training: DataFrame, latest: DataFrame) -> DataFrame:
    """Training rows after the corrections of :func:`latest_changes`."""
    kept = training.select("study_id", "x", *SERIES).join(latest, ["study_id", "x"], "left_anti")
    return kept.unionByName(latest)


def stale_fits(fit_runs: DataFrame, changes: DataFrame) -> DataFrame:
    """Studies with changes later than their latest stored fit: fitted_at, last_change_at, n_changes.

    Changes are counted per delivery first, so a study with very many of them stays small in the join.
    """
    fitted = fit_runs.where("stored_at is not null").groupBy("study_id").agg(F.max("stored_at").alias("fitted_at"))
    deliveries = changes.groupBy("study_id", "received_at").agg(F.count(F.lit(1)).alias("_n"))
    later = lookup_join(deliveries, fitted, "study_id").where(F.col("received_at") > F.col("fitted_at"))
    return later.groupBy("study_id", "fitted_at").agg(
        F.max("received_at").alias("last_change_at"), F.sum("_n").alias("n_changes"))


STALE_FITS_SQL = """
WITH fitted AS (
  SELECT study_id, max(stored_at) AS fitted_at FROM fit_runs WHERE stored_at IS NOT NULL GROUP BY study_id
)
SELECT c.study_id, f.fitted_at, max(c.received_at) AS last_change_at, count(*) AS n_changes
FROM training_changes c JOIN fitted f ON f.study_id = c.study_id AND c.received_at > f.fitted_at
GROUP BY c.study_id, f.fitted_at
"""
