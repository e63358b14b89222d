"""The fit-and-label pipeline over the study tables, with its shared intermediates.

:class:`StudyRun` builds each intermediate once per run: the validated and
fitted model is checkpointed (small: one row per series), and everything
downstream -- labels, deviations, reports -- is a lazy DataFrame over the
points, so each report triggers exactly one scan of them.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from curvematch.functions.columns import SQRT2
from curvematch.operators.assign import label_points, with_bands
from curvematch.operators.fit import Fit, FitInputs, fit_inputs, prepare_inputs
from curvematch.operators.joins import Materialized
from curvematch.sources.tables import StudyTables

ASSIGNMENT_COLUMNS = ["point_id", "received_at", "study_id", "x", "y", "delta_y", "ideal_func_no"]


class StudyRun:
    """Fit and labels of one set of study tables."""

    def __init__(self, tables: StudyTables, factor: float = SQRT2):
        self.tables = tables
        self.factor = factor

    @cached_property
    def inputs(self) -> FitInputs:
        t = self.tables
        return prepare_inputs(t.studies, t.training_series, t.ideal_curves)

    @cached_property
    def fit(self) -> Fit:
        return fit_inputs(self.inputs)

    @cached_property
    def model(self) -> Materialized:
        return self.fit.model(self.factor)

    @cached_property
    def catalogue(self) -> Materialized:
        inputs = self.fit.inputs
        return Materialized(inputs.catalogue, inputs.catalogue_rows)

    def labelled(self, points: DataFrame | None = None) -> DataFrame:
        """Points with series, delta_y and ideal_func_no (all point columns kept)."""
        pts = self.tables.test_points if points is None else points
        return label_points(pts, self.model, self.catalogue)

    def assignments(self, points: DataFrame | None = None) -> DataFrame:
        return self.labelled(points).select(*ASSIGNMENT_COLUMNS)

    def banded(self, factor: float | None = None, points: DataFrame | None = None) -> DataFrame:
        """Points with per-series deltas and tolerances at ``factor`` (default: the run's)."""
        model = self.model if factor is None else self.fit.model(factor)
        return with_bands(self.tables.test_points if points is None else points, model, self.catalogue)

    def fitted_studies(self) -> DataFrame:
        return self.fit.chosen_pairs().select("study_id").distinct()

    def studies_with_points(self) -> DataFrame:
        return self.tables.test_points.select("study_id").distinct()

