"""Studies whose x were retyped or shifted off their catalogue's grid, and the shift that repairs them.

All x are compared as whole ten-thousandths.  Each training x meets the catalogue x near it,
found by a join on cells as wide as the catalogue's widest gap, and votes for the shifts that
would put it on them.  The shift with most votes wins; where several have as many, the
candidates' errors decide, and only then are the series scored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curvematch.operators.fit import FitInputs, score_series
from curvematch.operators.joins import materialize
from curvematch.operators.validation import grid_alignment_report
from curvematch.sources.tables import SERIES

STEPS = 10_000


@dataclass
class Shifts:
    """``report``: study_id, shift, n_x, n_on_grid, n_repaired; ``training``: the reported studies' rows on the grid."""

    report: DataFrame
    training: DataFrame


def _steps(x: Column | str) -> Column:
    """x in whole steps, halves to the even one."""
    return F.rint(F.col(x) * STEPS).cast("long")


def _distinguishable(rows: DataFrame, owner: str) -> DataFrame:
    """``rows`` without owners of two different x that round alike."""
    clear = rows.groupBy(owner, "_at").agg(F.count(F.lit(1)).alias("_n")).groupBy(owner).agg(F.max("_n").alias("_n")).where("_n = 1")
    return rows.join(clear.select(owner), owner, "left_semi")


def votes(training: DataFrame, grid: DataFrame) -> DataFrame:
    """One row per study and possible shift, in steps, with the number of x it puts on the grid.

    ``training``: study_id, catalogue_id, _at; ``grid``: catalogue_id, _at.  A shift is smaller than the widest gap
    between neighbours of the catalogue, or nothing at all.
    """
    gaps = F.col("_at") - F.lag("_at").over(Window.partitionBy("catalogue_id").orderBy("_at"))
    widest = grid.withColumn("_gap", gaps).groupBy("catalogue_id").agg(F.greatest(F.max("_gap"), F.lit(1)).alias("_gap"))
    cell = F.floor(F.col("_at") / F.col("_gap"))
    slots = grid.join(widest, "catalogue_id").select("catalogue_id", cell.alias("_cell"), F.col("_at").alias("_grid_at"))
    asks = training.join(widest, "catalogue_id").withColumn("_cell", F.explode(F.sequence(cell - 1, cell + 1)))
    met = asks.join(slots, ["catalogue_id", "_cell"]).withColumn("_shift", F.col("_grid_at") - F.col("_at"))
    return met.where(F.abs("_shift") < F.col("_gap")).groupBy("study_id", "_shift").agg(F.count(F.lit(1)).alias("n_repaired"))


def find_shifts(inputs: FitInputs, studies: DataFrame, training_series: DataFrame, ideal_curves: DataFrame) -> Shifts:
    """The best shift of every accepted study that it puts more distinct x on the grid than are there already.

    Ties go to the shift with least total error of the series' best candidates, then to the smaller one, then to
    the negative one.  Studies with two x that round alike are left out, on either side.
    """
    grid = _distinguishable(inputs.catalogue.withColumn("_at", _steps("x")), "catalogue_id")
    grid = materialize(grid).df
    rows = _distinguishable(inputs.training.withColumn("_at", _steps("x")), "study_id")
    rows = materialize(rows.join(inputs.links, "study_id").join(grid.select("catalogue_id").distinct(), "catalogue_id", "left_semi")).df
    counted = votes(rows.select("study_id", "catalogue_id", "_at"), grid.select("catalogue_id", "_at"))
    report = grid_alignment_report(studies, training_series, ideal_curves).select("study_id", "n_x", "n_on_grid")
    most = F.max("n_repaired").over(Window.partitionBy("study_id"))
    # only studies that a shift improves go on, with the few shifts that repair most of their x
    best = counted.withColumn("_most", most).where("n_repaired = _most").drop("_most").join(report, "study_id").where("n_repaired > n_on_grid")
    best = materialize(best.withColumn("_choice", F.struct("study_id", "_shift"))).df

    moved = rows.join(best.select("study_id", "_shift", "_choice"), "study_id").withColumn("_at", F.col("_at") + F.col("_shift")).drop("x")
    moved = materialize(moved.join(grid.select("catalogue_id", "_at", "x"), ["catalogue_id", "_at"])).df
    tied = best.withColumn("_ways", F.count(F.lit(1)).over(Window.partitionBy("study_id"))).where("_ways > 1").select("_choice")
    rivals = moved.join(tied, "_choice", "left_semi").select(F.col("_choice").alias("study_id"), "x", *SERIES)
    links = best.join(inputs.links, "study_id").select(F.col("_choice").alias("study_id"), "catalogue_id")
    scored = score_series(FitInputs(rivals, links, inputs.catalogue, links, inputs.catalogue_rows))
    errors = scored.where(F.size("scored") > 0).groupBy(F.col("study_id").alias("_choice")).agg(
        F.sum(F.array_min("scored")["sse"]).alias("_error"))
    order = [F.col("_error").asc_nulls_last(), F.abs("_shift"), F.col("_shift")]
    chosen = best.join(errors, "_choice", "left").withColumn("_rank", F.row_number().over(Window.partitionBy("study_id").orderBy(*order)))
    chosen = materialize(chosen.where("_rank = 1")).df
    return Shifts(
        chosen.select("study_id", (F.col("_shift") / STEPS).alias("shift"), "n_x", "n_on_grid", "n_repaired"),
        moved.join(chosen.select("_choice"), "_choice", "left_semi").select("study_id", "x", *SERIES))
