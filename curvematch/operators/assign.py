"""Labelling test points with the nearest chosen curve whose band holds them.

For a point (x, y) of study s, every series j of s with a chosen candidate
that is tabulated at exactly x (no rounding; -0.0 equals 0.0) gives
``delta_j = |y - y_hat_j|``.  The series qualifies when ``delta_j <= tol_j``
(inclusive, applied before the minimum), where ``tol_j = max_dev_j * factor``.
The winner has the least delta, ties to the lower series number; its delta is
rounded half to even at 6 decimals.  Points with NULL, NaN or infinite x or y,
off the grid, or outside every band stay unmatched.  Every input row gives
exactly one output row, repeats included.

Plan: two lookup joins from the points -- the study's model (one row per
study: catalogue, candidate number and tolerance of each series) and the
catalogue row at (catalogue_id, x) -- then a projection.  Both lookup sides are
broadcast when their checked size allows, so the points are never shuffled;
otherwise the joins shuffle and adaptive execution splits a hot study or hot
catalogue on the points side.  The candidate value is picked with a CASE over
the catalogue columns and the winner with ``array_min`` over structs ordered
(delta, series number): all JVM expressions, no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curvematch.functions.columns import SQRT2, curve_name, is_finite, pick_value, round6
from curvematch.operators.fit import Fit
from curvematch.operators.joins import Materialized, lookup_join, materialize
from curvematch.sources.tables import CANDIDATES, SERIES

_N = len(SERIES)
# Series of one catalogue that meet the catalogue's rows in one task.
SERIES_PER_PART = 10_000


def _catalogue_lookup(catalogue: DataFrame) -> DataFrame:
    """Catalogue rows with all candidate values in one array ``_vals`` (index = number)."""
    return catalogue.select(
        "catalogue_id", "x", F.array(*[F.col(c) for c in CANDIDATES]).alias("_vals"),
    )


def _pick(vals: Column, cand_no: Column) -> Column:
    return pick_value(vals, cand_no)


def with_bands(points: DataFrame, model: Materialized, catalogue: Materialized) -> DataFrame:
    """Points joined to their study's model and catalogue row.

    ``model`` has one row per study (catalogue_id, cand_j, tol_j); ``catalogue``
    one row per (catalogue_id, x).  Adds, per series j: ``_cand_j`` (chosen
    candidate number), ``_tol_j``, ``_yhat_j`` (candidate value at the point's
    x, NULL when off the grid or missing) and ``_delta_j``.  Row count equals
    the input's.
    """
    model_rows = model.rows
    model = model.df.select(
        "study_id", F.col("catalogue_id").alias("_catalogue_id"),
        *[F.col(f"cand_{j}").alias(f"_cand_{j}") for j in range(1, _N + 1)],
        *[F.col(f"tol_{j}").alias(f"_tol_{j}") for j in range(1, _N + 1)],
    )
    with_model = lookup_join(points, model, "study_id", "left", lookup_rows=model_rows)
    cat = _catalogue_lookup(catalogue.df).withColumnRenamed("catalogue_id", "_catalogue_id") \
        .withColumnRenamed("x", "_x")
    joined = lookup_join(
        with_model.withColumn("_x", F.col("x")), cat, ["_catalogue_id", "_x"], "left",
        lookup_rows=catalogue.rows,
    )
    finite = is_finite("x") & is_finite("y")
    cols = []
    for j in range(1, _N + 1):
        y_hat = F.when(finite, _pick(F.col("_vals"), F.col(f"_cand_{j}")))
        cols.append(y_hat.alias(f"_yhat_{j}"))
    joined = joined.select("*", *cols)
    deltas = [F.abs(F.col("y") - F.col(f"_yhat_{j}")).alias(f"_delta_{j}") for j in range(1, _N + 1)]
    drop = ["_x", "_catalogue_id", "_vals"]
    return joined.select("*", *deltas).drop(*drop)


def _qualifies(j: int) -> Column:
    d, t = F.col(f"_delta_{j}"), F.col(f"_tol_{j}")
    return d.isNotNull() & t.isNotNull() & ~F.isnan(t) & (d < F.lit(float("inf"))) & (d <= t)


def label(banded: DataFrame, keep: list[str]) -> DataFrame:
    """Pick the winner per row of :func:`with_bands` output.

    Returns ``keep`` columns plus ``series`` (winning series), ``delta_y`` and
    ``ideal_func_no`` (winning candidate name).
    """
    options = F.array(*[
        F.when(_qualifies(j), F.struct(
            F.col(f"_delta_{j}").alias("delta"),
            F.lit(j).alias("series_no"),
            F.col(f"_cand_{j}").alias("cand_no"),
        ))
        for j in range(1, _N + 1)
    ])
    won = banded.select(*keep, F.array_min(options).alias("_win"))
    win = F.col("_win")
    return won.select(
        *keep,
        curve_name(win["series_no"]).alias("series"),
        round6(win["delta"]).alias("delta_y"),
        curve_name(win["cand_no"]).alias("ideal_func_no"),
    )


def label_points(points: DataFrame, model: Materialized, catalogue: Materialized) -> DataFrame:
    """Every column of ``points`` plus series, delta_y and ideal_func_no."""
    return label(with_bands(points, model, catalogue), points.columns)


def deviations(points: DataFrame, model: Materialized, catalogue: Materialized,
               keep: list[str]) -> DataFrame:
    """One row per (point, series) whose chosen curve is tabulated at the point's x.

    Columns: ``keep`` plus series, candidate, delta, tolerance.  Points with
    non-finite x or y give no rows.
    """
    banded = with_bands(points, model, catalogue)
    cells = F.array(*[
        F.struct(
            F.lit(s).alias("series"),
            curve_name(F.col(f"_cand_{j}")).alias("candidate"),
            F.col(f"_delta_{j}").alias("delta"),
            F.col(f"_tol_{j}").alias("tolerance"),
            F.col(f"_yhat_{j}").alias("_yhat"),
        )
        for j, s in enumerate(SERIES, 1)
    ])
    out = banded.select(*keep, F.inline(cells))
    return out.where(F.col("_yhat").isNotNull()).drop("_yhat")


def within_tolerance(devs: DataFrame) -> DataFrame:
    """Pairs whose delta lies inside the series' band (inclusive)."""
    t = F.col("tolerance")
    return devs.where(
        t.isNotNull() & ~F.isnan(t) & (F.col("delta") < F.lit(float("inf"))) & (F.col("delta") <= t)
    )


def tolerance_bands(fit: Fit, factor: float = SQRT2, series_per_part: int = SERIES_PER_PART) -> DataFrame:
    """Per series with a chosen candidate and per catalogue x where it is usable: y_hat, tolerance.

    The series of a popular catalogue are dealt into parts, each joined to its
    own copy of the catalogue's rows, so they do not all meet in one task.
    """
    chosen = fit.chosen_pairs().select(
        "study_id", "series", "catalogue_id", "cand_no",
        (F.col("max_dev") * F.lit(factor)).alias("tolerance"),
    )
    parts = chosen.groupBy("catalogue_id").agg(
        F.ceil(F.count(F.lit(1)) / series_per_part).cast("int").alias("_parts"))
    chosen = lookup_join(chosen, parts, "catalogue_id").withColumn(
        "_part", F.pmod(F.xxhash64("study_id"), F.col("_parts")).cast("int")).drop("_parts")
    cat = lookup_join(_catalogue_lookup(fit.inputs.catalogue), parts, "catalogue_id").withColumn(
        "_part", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1))).drop("_parts")
    joined = lookup_join(cat, chosen, ["catalogue_id", "_part"])
    y_hat = _pick(F.col("_vals"), F.col("cand_no"))
    return joined.select(
        "study_id", "series", curve_name(F.col("cand_no")).alias("candidate"),
        "x", y_hat.alias("y_hat"), "tolerance",
    ).where(F.col("y_hat").isNotNull())


def stand_in_model(studies: DataFrame, accepted_catalogues: DataFrame,
                   max_dev: float = 1.0, factor: float = SQRT2) -> Materialized:
    """A supplied model: series yj takes candidate yj with a fixed max_dev, per linked study."""
    linked = lookup_join(studies.select("study_id", "catalogue_id"), accepted_catalogues,
                         "catalogue_id", "left_semi")
    cols = []
    for j in range(1, _N + 1):
        cols += [F.lit(j).alias(f"cand_{j}"), F.lit(max_dev * factor).alias(f"tol_{j}")]
    return materialize(linked.select("study_id", "catalogue_id", *cols))
