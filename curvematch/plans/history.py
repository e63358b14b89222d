"""Jobs that look at how studies came to their results: past fits, sensors that changed curve, and grids that slipped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curvematch.operators import changes, in_force, shifts, switches
from curvematch.operators.fit import prepare_inputs
from curvematch.operators.shapes import similar_series
from curvematch.session import fresh_dir
from curvematch.sources.storage import TableStore
from curvematch.sources.tables import load_tables


def labels_in_force(spark: SparkSession, folder: str) -> DataFrame:
    """Every reading with the label that the system would have given when it was observed."""
    t = load_tables(spark, folder)
    return in_force.labels_in_force(t.studies, t.training_series, t.training_changes, t.fit_runs, t.ideal_curves, t.test_points)


def curve_switches(spark: SparkSession, folder: str) -> DataFrame:
    """Stretches of the series that follow more than one candidate, after all corrections."""
    t = load_tables(spark, folder)
    training = changes.corrected_training(t.training_series, changes.latest_changes(t.training_changes))
    return switches.curve_switches(prepare_inputs(t.studies, training, t.ideal_curves))


def repair_grids(spark: SparkSession, folder: str, output_root: str) -> DataFrame:
    """Store the training rows that a shift puts on the grid as ``repaired_training`` and the shifts as ``grid_shifts``."""
    t = load_tables(spark, folder)
    found = shifts.find_shifts(prepare_inputs(t.studies, t.training_series, t.ideal_curves), t.studies, t.training_series, t.ideal_curves)
    store = TableStore(spark, output_root)
    store.write_plain("repaired_training", found.training)
    store.write_plain("grid_shifts", found.report)
    return store.read_plain("grid_shifts")


def shifted_grids(spark: SparkSession, folder: str) -> DataFrame:
    """Studies off their catalogue's grid, and the shift that repairs them."""
    return repair_grids(spark, folder, fresh_dir(spark, "shifted-grids"))


def similar_studies(spark: SparkSession, folder: str) -> DataFrame:
    """For every training series, the most similar series of another study."""
    return similar_series(load_tables(spark, folder).training_series)
