"""Labels for points between grid values, from the chosen curves interpolated there.

Each chosen curve is cut into spans between neighbouring finite values.  Spans are
filed under even cells of the catalogue's x range, about as many as it has grid
values, so a point finds its span by an equality join on its cell and one
comparison with the few spans there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curvematch.functions.columns import SQRT2, is_finite, pick_value
from curvematch.operators.assign import label
from curvematch.operators.fit import Fit
from curvematch.operators.joins import lookup_join, materialize
from curvematch.sources.tables import CANDIDATES, SERIES


def _cell(x: str) -> F.Column:
    return F.floor((F.col(x) - F.col("_low")) / F.col("_width"))


def _extents(catalogue: DataFrame) -> DataFrame:
    """Per catalogue: where its finite grid begins and the width of a cell; grids of one value have no spans."""
    low, high = F.min("x"), F.max("x")
    found = catalogue.where(is_finite("x")).groupBy("catalogue_id").agg(
        low.alias("_low"), ((high - low) / F.count(F.lit(1))).alias("_width"))
    return found.where(F.col("_width") > 0)


def curve_spans(fit: Fit, extents: DataFrame) -> DataFrame:
    """One row per chosen curve and cell: catalogue_id, cand_no, cell and the spans that touch the cell."""
    chosen = fit.chosen_pairs().select("catalogue_id", "cand_no").distinct()
    values = fit.inputs.catalogue.select("catalogue_id", "x", F.array(*CANDIDATES).alias("_vals"))
    curves = values.join(chosen, "catalogue_id").select(
        "catalogue_id", "cand_no", "x", pick_value(F.col("_vals"), F.col("cand_no")).alias("y"))
    along = Window.partitionBy("catalogue_id", "cand_no").orderBy("x")
    curves = curves.where(is_finite("x") & is_finite("y")).select(
        "*", F.lead("x").over(along).alias("x2"), F.lead("y").over(along).alias("y2"))
    cells = F.sequence(_cell("x"), _cell("x2"))
    spans = lookup_join(curves.where("x2 is not null"), extents, "catalogue_id")
    return spans.withColumn("cell", F.explode(cells)).groupBy("catalogue_id", "cand_no", "cell").agg(
        F.collect_list(F.struct("x", "y", "x2", "y2")).alias("spans"))


def label_between(points: DataFrame, fit: Fit, factor: float = SQRT2) -> DataFrame:
    """Add series, delta_y and ideal_func_no to points with finite x and y that are on no grid value.

    A series takes part where its chosen curve has a finite value on both sides of x.  Bands,
    ties and rounding are those of the exact labels.  Every point keeps its row.
    """
    extents = materialize(_extents(fit.inputs.catalogue))
    spans = materialize(curve_spans(fit, extents.df))
    model = fit.model(factor)
    names = {"catalogue_id": "_catalogue_id"}
    for j in range(1, len(SERIES) + 1):
        names |= {f"cand_{j}": f"_cand_{j}", f"tol_{j}": f"_tol_{j}"}
    columns = points.columns
    rows = lookup_join(points, model.df.withColumnsRenamed(names), "study_id", "left", lookup_rows=model.rows)
    rows = lookup_join(rows, extents.df.withColumnRenamed("catalogue_id", "_catalogue_id"), "_catalogue_id", "left",
                       lookup_rows=extents.rows).withColumn("_cell", _cell("x"))
    for j in range(1, len(SERIES) + 1):
        side = spans.df.withColumnsRenamed({"catalogue_id": "_catalogue_id", "cand_no": f"_cand_{j}", "cell": "_cell"})
        rows = lookup_join(rows, side, ["_catalogue_id", f"_cand_{j}", "_cell"], "left", lookup_rows=spans.rows)
        s = F.get(F.filter("spans", lambda s: (s["x"] < F.col("x")) & (F.col("x") < s["x2"])), F.lit(0))
        y_hat = s["y"] + (s["y2"] - s["y"]) * (F.col("x") - s["x"]) / (s["x2"] - s["x"])
        rows = rows.withColumn(f"_delta_{j}", F.abs(F.col("y") - y_hat)).drop("spans")
    return label(rows, columns)
