"""Least-squares selection of a catalogue candidate for every training series.

For study ``s`` with catalogue ``c``, every series ``yj`` is compared with
every candidate ``yk`` on the x values where both are usable::

    sse(j, k)      = sum over shared x of (s_j(x) - c_k(x))^2
    max_dev(j, k)  = max over shared x of |s_j(x) - c_k(x)|
    n_overlap(j,k) = number of shared x

The best candidate of a series has the least SSE, ties going to the lower
candidate number (y2 before y10).  Pairs with no shared x are never scored.

Plan: the validated training rows join the validated catalogue rows on
``(catalogue_id, x)`` -- one row per (study, x) holding all series and all
candidates side by side -- are stacked to one row per series, and a single
``groupBy(study, series)`` computes all 50 candidates' three aggregates at
once, with map-side partial aggregation.  No row is multiplied by the number
of candidates, and the residuals are never expanded as
``sum(a^2) - 2 sum(ab) + sum(b^2)``, which would cancel catastrophically.
Each series then carries one small array of scored candidates, from which the
best, the top three and the runner-up are read with array functions.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curvematch.functions.columns import SQRT2, curve_name, pick_value
from curvematch.operators.joins import Materialized, lookup_join, materialize
from curvematch.operators.validation import (
    catalogue_table,
    check_catalogues,
    check_studies,
    training_table,
)
from curvematch.sources.tables import CANDIDATES, SERIES

@dataclass
class FitInputs:
    """Validated, de-duplicated inputs of a fit.

    training:  study_id, x, y1..y4      (accepted studies, usable x, NaN -> NULL)
    links:     study_id, catalogue_id   (accepted studies only)
    catalogue: catalogue_id, x, y1..y50 (accepted catalogues, usable x, NaN -> NULL)
    study_ids: study_id, catalogue_id   (every study the report must cover)
    catalogue_checks, study_checks: the validation results these were chosen by
    """

    training: DataFrame
    links: DataFrame
    catalogue: DataFrame
    study_ids: DataFrame
    catalogue_rows: int | None = None
    links_rows: int | None = None
    catalogue_checks: DataFrame | None = None
    study_checks: DataFrame | None = None


def prepare_inputs(studies: DataFrame, training_series: DataFrame,
                   ideal_curves: DataFrame) -> FitInputs:
    """Validate the study tables and keep what a fit may use.

    Both curve tables are read and de-duplicated once; the per-catalogue and
    per-study checks (one row per owner) and the fit's own rows follow from that.
    """
    curves, series = catalogue_table(ideal_curves).saved(), training_table(training_series).saved()
    cat_checks = materialize(check_catalogues(curves))
    study_checks = materialize(check_studies(studies, series, cat_checks.df))
    accepted = study_checks.df.where("accepted").select("study_id")
    training = series.usable_rows(accepted, study_checks.rows)
    cats_ok = cat_checks.df.where("accepted").select("catalogue_id")
    catalogue = curves.usable_rows(cats_ok, cat_checks.rows)
    links = lookup_join(studies.select("study_id", "catalogue_id"), accepted, "study_id",
                        "left_semi", lookup_rows=study_checks.rows)
    study_ids = study_checks.df.select("study_id")
    study_ids = lookup_join(study_ids, studies.select("study_id", "catalogue_id"), "study_id", "left")
    saved = materialize(catalogue)
    return FitInputs(training, links, saved.df, study_ids, saved.rows, study_checks.rows,
                     cat_checks.df, study_checks.df)


def aligned_rows(inputs: FitInputs) -> DataFrame:
    """One row per (study, x) present in both the training rows and the catalogue."""
    training = inputs.training.select(
        "study_id", "x", *[F.col(s).alias(f"_s{j}") for j, s in enumerate(SERIES, 1)]
    )
    catalogue = inputs.catalogue.select(
        "catalogue_id", "x", *[F.col(c).alias(f"_c{k}") for k, c in enumerate(CANDIDATES, 1)]
    )
    linked = lookup_join(training, inputs.links, "study_id", lookup_rows=inputs.links_rows)
    return lookup_join(linked, catalogue, ["catalogue_id", "x"], lookup_rows=inputs.catalogue_rows)


def _scored() -> Column:
    """Array of the scored candidates of one series (only pairs with overlap).

    Written as one SQL expression: it is parsed once instead of being
    assembled from hundreds of column objects.
    """
    cells = ", ".join(
        f"named_struct('sse', sse_{k}, 'cand_no', {k}, 'max_dev', dev_{k}, 'n_overlap', n_{k})"
        for k in range(1, len(CANDIDATES) + 1)
    )
    return F.expr(f"filter(array({cells}), s -> s.n_overlap > 0)")


def _pair_aggregates() -> list[Column]:
    """SSE, largest absolute residual and overlap of the series value ``_y`` against every candidate."""
    aggs = []
    for k in range(1, len(CANDIDATES) + 1):
        r = f"(_y - _c{k})"
        aggs.append(F.expr(f"sum({r} * {r}) AS sse_{k}"))
        aggs.append(F.expr(f"max(abs({r})) AS dev_{k}"))
        aggs.append(F.expr(f"count({r}) AS n_{k}"))
    return aggs


def score_series(inputs: FitInputs) -> DataFrame:
    """One row per fitted (study, series): catalogue_id, series_no and ``scored``.

    The aligned rows are stacked into one row per series (4 rows per x, each
    still carrying all 50 candidate values), then one aggregate per
    (study, series) computes the 50 pairs' SSE, largest deviation and
    overlap.
    """
    aligned = aligned_rows(inputs)
    stacked = aligned.select(
        "study_id", "catalogue_id",
        F.inline(F.array(*[
            F.struct(F.lit(j).alias("series_no"), F.col(f"_s{j}").alias("_y"))
            for j in range(1, len(SERIES) + 1)
        ])),
        *[f"_c{k}" for k in range(1, len(CANDIDATES) + 1)],
    ).where(F.col("_y").isNotNull())
    sums = stacked.groupBy("study_id", "catalogue_id", "series_no").agg(*_pair_aggregates())
    return sums.select(
        "study_id", "catalogue_id", curve_name(F.col("series_no")).alias("series"),
        "series_no", _scored().alias("scored"),
    )


@dataclass
class Fit:
    """The fitted model of every study, materialized once and shared."""

    inputs: FitInputs
    series_scores: DataFrame  # study_id, catalogue_id, series, series_no, scored
    _models: dict = field(default_factory=dict)

    def sse_scores(self) -> DataFrame:
        """One row per (study, series, candidate) pair with at least one shared x."""
        pairs = self.series_scores.select(
            "study_id", "series", "catalogue_id", F.explode("scored").alias("p")
        )
        return pairs.select(
            "study_id", "series", "catalogue_id",
            curve_name(F.col("p.cand_no")).alias("candidate"),
            F.col("p.n_overlap").alias("n_overlap"),
            F.col("p.sse").alias("sse"),
            F.col("p.max_dev").alias("max_dev"),
        )

    def best_fit(self) -> DataFrame:
        """select_best_fit: every study of the training table, four series each.

        A series without any scored candidate keeps its row with NULL fit columns.
        """
        best = self.series_scores.select(
            "study_id", "series", "series_no", F.array_min("scored").alias("b")
        )
        grid = self.inputs.study_ids.select(
            "study_id", "catalogue_id",
            F.inline(F.array(*[
                F.struct(F.lit(s).alias("series"), F.lit(j).alias("series_no"))
                for j, s in enumerate(SERIES, 1)
            ])),
        )
        # both sides have a row for each series, so neither is sent through the driver
        out = grid.hint("merge").join(best.drop("series_no"), ["study_id", "series"], "left")
        return out.select(
            "study_id", "series", "catalogue_id",
            curve_name(F.col("b.cand_no")).alias("candidate"),
            F.col("b.sse").alias("sse"),
            F.col("b.max_dev").alias("max_dev"),
            F.col("b.n_overlap").alias("n_overlap"),
        )

    def max_deviation(self) -> DataFrame:
        return self.best_fit().where(F.col("candidate").isNotNull()) \
            .select("study_id", "series", "candidate", "max_dev")

    def ranked(self, depth: int) -> DataFrame:
        """The ``depth`` best candidates per series: rank, candidate, sse, n_overlap."""
        top = self.series_scores.select(
            "study_id", "series",
            F.posexplode(F.slice(F.array_sort("scored"), 1, depth)).alias("pos", "p"),
        )
        return top.select(
            "study_id", "series", (F.col("pos") + 1).cast("int").alias("rank"),
            curve_name(F.col("p.cand_no")).alias("candidate"),
            F.col("p.sse").alias("sse"),
            F.col("p.n_overlap").alias("n_overlap"),
        )

    def margin(self) -> DataFrame:
        """Best and runner-up per series and the ratio of their SSE."""
        s = self.series_scores.where(F.size("scored") > 0).select(
            "study_id", "series", F.array_sort("scored").alias("sorted")
        )
        best = F.element_at("sorted", 1)
        second = F.when(F.size("sorted") >= 2, F.element_at("sorted", 2))
        ratio = F.when(
            (best["sse"] != 0) & second.isNotNull(), second["sse"] / best["sse"]
        )
        return s.select(
            "study_id", "series",
            curve_name(best["cand_no"]).alias("best"),
            best["sse"].alias("best_sse"),
            curve_name(second["cand_no"]).alias("runner_up"),
            second["sse"].alias("runner_up_sse"),
            ratio.alias("ratio"),
        )

    def model_wide(self, factor: float = SQRT2) -> DataFrame:
        """One row per fitted study: catalogue_id, cand_j and tol_j for every series j."""
        return self.model(factor).df

    def model(self, factor: float = SQRT2) -> Materialized:
        """:meth:`model_wide`, checkpointed once per factor with its row count."""
        if factor not in self._models:
            bound = self.inputs.links_rows
            self._models[factor] = materialize(self._model_wide(factor), rows_bound=bound)
        return self._models[factor]

    def _model_wide(self, factor: float) -> DataFrame:
        chosen = self.chosen_pairs()
        cols = []
        for j in range(1, len(SERIES) + 1):
            this = F.col("series_no") == j
            cols += [
                F.max(F.when(this, F.col("cand_no"))).alias(f"cand_{j}"),
                F.max(F.when(this, F.col("max_dev") * F.lit(factor))).alias(f"tol_{j}"),
            ]
        return chosen.groupBy("study_id", "catalogue_id").agg(*cols)

    def chosen_pairs(self) -> DataFrame:
        """Per series with a candidate: study_id, catalogue_id, series, series_no, cand_no, max_dev."""
        b = F.array_min("scored")
        return self.series_scores.select(
            "study_id", "catalogue_id", "series", "series_no",
            b["cand_no"].alias("cand_no"), b["max_dev"].alias("max_dev"),
        ).where(F.col("cand_no").isNotNull())


def fit_inputs(inputs: FitInputs) -> Fit:
    """Fit every accepted study; the per-series scores are checkpointed once."""
    return Fit(inputs, materialize(score_series(inputs)).df)


def fit_studies(studies: DataFrame, training_series: DataFrame, ideal_curves: DataFrame) -> Fit:
    return fit_inputs(prepare_inputs(studies, training_series, ideal_curves))


def aligned_residuals(inputs: FitInputs) -> DataFrame:
    """One row per paired (study, series, candidate, x) with series minus candidate.

    Series are stacked first and candidates second: all pairs in one expression would be too long for the JVM to compile.
    """
    series = F.array(*[F.struct(F.lit(s).alias("series"), F.col(f"_s{j}").alias("_y")) for j, s in enumerate(SERIES, 1)])
    cells = F.array(*[F.struct(F.lit(c).alias("candidate"), F.col(f"_c{k}").alias("_v")) for k, c in enumerate(CANDIDATES, 1)])
    stacked = aligned_rows(inputs).select("study_id", "catalogue_id", "x", cells.alias("_cells"), F.inline(series)).where("_y is not null")
    pairs = stacked.select("study_id", "series", "catalogue_id", "x", "_y", F.inline("_cells")).where("_v is not null")
    return pairs.select("study_id", "series", "catalogue_id", "candidate", "x", (F.col("_y") - F.col("_v")).alias("residual"))


def chosen_residuals(fit: Fit) -> DataFrame:
    """Residuals of every series against its chosen candidate only, with max_dev."""
    aligned = aligned_rows(fit.inputs)
    chosen = fit.model(1.0)
    joined = lookup_join(aligned, chosen.df.drop("catalogue_id"), "study_id", lookup_rows=chosen.rows)
    values = F.array(*[F.col(f"_c{k}") for k in range(1, len(CANDIDATES) + 1)])
    cells = []
    for j, s in enumerate(SERIES, 1):
        pick = pick_value(values, F.col(f"cand_{j}"))
        cells.append(F.struct(
            F.lit(s).alias("series"),
            (F.col(f"_s{j}") - pick).alias("residual"),
            F.col(f"tol_{j}").alias("max_dev"),
        ))
    out = joined.select("study_id", F.inline(F.array(*cells)))
    return out.where(F.col("residual").isNotNull())
