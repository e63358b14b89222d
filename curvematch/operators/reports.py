"""Summary and comparison tables over fits and labelled points.

Every report is a ``groupBy`` with map-side partial aggregation (including
the approximate sketches), so a study holding a large share of the points is
reduced on each executor before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curvematch.functions.columns import curve_name, utc_day
from curvematch.operators.joins import lookup_join


def match_summary(labelled: DataFrame) -> DataFrame:
    """total, matched and unmatched over all labelled rows."""
    return labelled.agg(
        F.count(F.lit(1)).alias("total"),
        F.count("ideal_func_no").alias("matched"),
        F.count_if(F.col("ideal_func_no").isNull()).alias("unmatched"),
    )


def dataset_shapes(inputs: dict[str, DataFrame]) -> DataFrame:
    """Row and column counts of named inputs, one row per input."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("input_name"), "n_rows", F.lit(len(df.columns)).alias("n_columns")
        )
        for name, df in inputs.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def points_by_study(labelled: DataFrame) -> DataFrame:
    return labelled.groupBy("study_id").agg(
        F.count(F.lit(1)).alias("n_points"),
        F.count("ideal_func_no").alias("matched"),
    )


def study_match_summary(studies: DataFrame, labelled: DataFrame, best_fit: DataFrame) -> DataFrame:
    """Per studies row: fitted series, points, matched, unmatched and match rate."""
    fitted = best_fit.groupBy("study_id").agg(F.count("candidate").cast("int").alias("n_fitted"))
    per_study = points_by_study(labelled)
    out = studies.select("study_id").join(fitted, "study_id", "left").join(per_study, "study_id", "left")
    n = F.coalesce("n_points", F.lit(0).cast("bigint"))
    m = F.coalesce("matched", F.lit(0).cast("bigint"))
    return out.select(
        "study_id",
        F.coalesce("n_fitted", F.lit(0)).alias("n_fitted"),
        n.alias("n_points"), m.alias("matched"), (n - m).alias("unmatched"),
        F.when(n > 0, m / n).alias("match_rate"),
    )


def curve_assignment_stats(chosen: DataFrame, labelled: DataFrame, factor: float) -> DataFrame:
    """Per fitted series: chosen curve, tolerance and the points it won."""
    won = labelled.where(F.col("ideal_func_no").isNotNull()).groupBy("study_id", "series").agg(
        F.count(F.lit(1)).alias("n_assigned"),
        F.avg("delta_y").alias("mean_delta"),
        F.max("delta_y").alias("max_delta"),
    )
    base = chosen.select(
        "study_id", "series", curve_name(F.col("cand_no")).alias("candidate"),
        (F.col("max_dev") * F.lit(factor)).alias("tolerance"),
    )
    out = base.join(won, ["study_id", "series"], "left")
    return out.select(
        "study_id", "series", "candidate", "tolerance",
        F.coalesce("n_assigned", F.lit(0).cast("bigint")).alias("n_assigned"),
        "mean_delta", "max_delta",
    )


def catalogue_usage(best_fit: DataFrame) -> DataFrame:
    """Per (catalogue, candidate) chosen at least once: series and distinct studies choosing it."""
    chosen = best_fit.where(F.col("candidate").isNotNull())
    return chosen.groupBy("catalogue_id", "candidate").agg(
        F.count(F.lit(1)).alias("n_series"),
        F.count_distinct("study_id").alias("n_studies"),
    )


def residual_histogram(chosen_residuals: DataFrame) -> DataFrame:
    """Residual counts per series in tenths of the series' largest deviation."""
    r, m = F.abs(F.col("residual")), F.col("max_dev")
    bin_ = F.when(m == 0, F.lit(0)).otherwise(
        F.least(F.lit(9), F.floor(F.lit(10.0) * r / m).cast("int"))
    )
    return chosen_residuals.groupBy("study_id", "series", bin_.cast("int").alias("bin")).agg(
        F.count(F.lit(1)).alias("n")
    )


def late_points_report(test_points: DataFrame, limit_seconds: int = 3600) -> DataFrame:
    """Per (study, UTC day of observation): rows, rows later than the limit, largest lag."""
    lag = F.unix_micros("received_at") - F.unix_micros("observed_at")
    grouped = test_points.groupBy("study_id", utc_day("observed_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(lag > F.lit(limit_seconds * 1_000_000)).alias("n_late"),
        F.max(lag).alias("_max_lag"),
    )
    return grouped.select(
        "study_id", "day", "n_rows", "n_late",
        F.floor(F.col("_max_lag") / F.lit(1_000_000)).cast("bigint").alias("max_lag_seconds"),
    )


def daily_match_trend(labelled: DataFrame) -> DataFrame:
    """Per (study, UTC day of observation): points, matched and match rate."""
    grouped = labelled.groupBy("study_id", utc_day("observed_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_points"),
        F.count("ideal_func_no").alias("matched"),
    )
    return grouped.withColumn("match_rate", F.col("matched") / F.col("n_points"))


def approx_delta_quantiles(labelled: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of delta_y per winning series (mergeable sketches)."""
    won = labelled.where(F.col("ideal_func_no").isNotNull())
    q = F.percentile_approx("delta_y", [0.5, 0.9, 0.99], accuracy)
    grouped = won.groupBy("study_id", "series").agg(
        F.count(F.lit(1)).alias("n_assigned"), q.alias("_q")
    )
    return grouped.select(
        "study_id", "series", "n_assigned",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
    )


def approx_distinct_points(test_points: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per study: exact row count and a HyperLogLog++ estimate of distinct point_id."""
    return test_points.groupBy("study_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("point_id", rsd).cast("bigint").alias("approx_points"),
    )


def relabelled_points(labelled: DataFrame) -> DataFrame:
    """Points whose label or delta differ between their first and latest delivery.

    Per point_id one hash aggregate keeps the earliest and latest values with
    ``min_by``/``max_by`` on primitive columns (copies are identical, so ties
    do not matter).
    """
    cand = F.regexp_extract("ideal_func_no", r"^y(\d+)$", 1)
    prepared = labelled.select(
        "point_id", "study_id", "received_at", "delta_y",
        F.when(F.col("ideal_func_no").isNotNull(), cand.cast("int")).alias("_cand"),
    )
    per_point = prepared.groupBy("point_id").agg(
        F.min("received_at").alias("_first_at"),
        F.max("received_at").alias("_last_at"),
        F.max_by("study_id", "received_at").alias("study_id"),
        F.min_by("_cand", "received_at").alias("_first_cand"),
        F.max_by("_cand", "received_at").alias("_last_cand"),
        F.min_by("delta_y", "received_at").alias("first_delta"),
        F.max_by("delta_y", "received_at").alias("latest_delta"),
    )
    changed = ~F.col("_first_cand").eqNullSafe(F.col("_last_cand")) | \
        ~F.col("first_delta").eqNullSafe(F.col("latest_delta"))
    return per_point.where((F.col("_first_at") < F.col("_last_at")) & changed).select(
        "point_id", "study_id",
        curve_name(F.col("_first_cand")).alias("first_label"),
        curve_name(F.col("_last_cand")).alias("latest_label"),
        "first_delta", "latest_delta",
    )


def tolerance_factor_sweep(banded: DataFrame, studies_with_points: DataFrame,
                           factors: list[float]) -> DataFrame:
    """Matched rows per study for several tolerance factors, in one pass over the points.

    ``banded`` carries per series j the delta ``_delta_j`` and the largest
    deviation as ``_tol_j`` (factor 1).  A row is labelled at factor f exactly
    when some series has ``delta_j <= max_dev_j * f``.
    """
    from curvematch.sources.tables import SERIES

    aggs = []
    for i, f in enumerate(factors):
        hit = F.lit(False)
        for j in range(1, len(SERIES) + 1):
            d, m = F.col(f"_delta_{j}"), F.col(f"_tol_{j}")
            ok = d.isNotNull() & m.isNotNull() & ~F.isnan(m) & (d < F.lit(float("inf"))) & \
                (d <= m * F.lit(f))
            hit = hit | F.coalesce(ok, F.lit(False))
        aggs.append(F.count_if(hit).alias(f"_m{i}"))
    per_study = banded.groupBy("study_id").agg(*aggs)
    per_study = lookup_join(studies_with_points, per_study, "study_id", "left")
    rows = F.array(*[
        F.struct(F.lit(float(f)).alias("factor"), F.coalesce(F.col(f"_m{i}"), F.lit(0).cast("bigint")).alias("matched"))
        for i, f in enumerate(factors)
    ])
    return per_study.select("study_id", F.inline(rows))


def normalised_label(c):
    """Case- and blank-insensitive form of a free-text label ('  Optics ' -> 'optics'); NULL stays NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return F.lower(F.trim(F.regexp_replace(col, r"\s+", " ")))


def team_match_summary(studies: DataFrame, labelled: DataFrame) -> DataFrame:
    """Per team (spelling normalised): studies, points, matched points and match rate.

    Points are reduced to one row per study first (partial aggregate), so the
    join to the studies table moves one row per study, not the points.
    """
    per_study = points_by_study(labelled)
    teams = studies.select("study_id", normalised_label("team").alias("team"))
    joined = teams.join(per_study, "study_id", "left")
    out = joined.groupBy("team").agg(
        F.count(F.lit(1)).alias("n_studies"),
        F.coalesce(F.sum("n_points"), F.lit(0)).cast("bigint").alias("n_points"),
        F.coalesce(F.sum("matched"), F.lit(0)).cast("bigint").alias("matched"),
    )
    return out.withColumn(
        "match_rate", F.when(F.col("n_points") > 0, F.col("matched") / F.col("n_points"))
    )


def source_match_summary(labelled: DataFrame) -> DataFrame:
    """Per instrument source (spelling normalised, NULL kept as its own group):
    readings, readings with unusable values, matched readings and match rate."""
    from curvematch.functions.columns import is_finite

    usable = is_finite("x") & is_finite("y")
    out = labelled.groupBy(normalised_label("source").alias("source")).agg(
        F.count(F.lit(1)).alias("n_points"),
        F.count_if(~usable).alias("n_unusable"),
        F.count("ideal_func_no").alias("matched"),
    )
    return out.withColumn("match_rate", F.col("matched") / F.col("n_points"))


def outlier_share_by_study(banded: DataFrame) -> DataFrame:
    """Per study with points: rows, rows on the grid of a chosen curve, and the share of those outside every band.

    A row is on the grid when its x and y are finite and at least one chosen
    curve of its study is tabulated at exactly its x; it is an outlier when no
    such curve's band holds it.  Off-grid readings and unusable values are
    therefore kept apart from gross outliers.
    """
    from curvematch.operators.assign import _qualifies
    from curvematch.sources.tables import SERIES

    n = len(SERIES)
    on_grid = F.lit(False)
    hit = F.lit(False)
    for j in range(1, n + 1):
        on_grid = on_grid | F.col(f"_yhat_{j}").isNotNull()
        hit = hit | F.coalesce(_qualifies(j), F.lit(False))
    grouped = banded.groupBy("study_id").agg(
        F.count(F.lit(1)).alias("n_points"),
        F.count_if(on_grid).alias("n_on_grid"),
        F.count_if(on_grid & ~hit).alias("n_outside"),
    )
    return grouped.withColumn(
        "outlier_share", F.when(F.col("n_on_grid") > 0, F.col("n_outside") / F.col("n_on_grid"))
    )


def band_coverage_by_x(banded: DataFrame) -> DataFrame:
    """Per study and grid x: on-grid points there, how many a band holds, and the share.

    Only rows on the grid of a chosen curve count (finite x and y, at least
    one chosen curve tabulated at exactly x).  Grouping by (study, x) spreads
    a hot study over its grid values, and the aggregate is partial.
    """
    from curvematch.operators.assign import _qualifies
    from curvematch.sources.tables import SERIES

    on_grid = F.lit(False)
    hit = F.lit(False)
    for j in range(1, len(SERIES) + 1):
        on_grid = on_grid | F.col(f"_yhat_{j}").isNotNull()
        hit = hit | F.coalesce(_qualifies(j), F.lit(False))
    grouped = banded.where(on_grid).groupBy("study_id", "x").agg(
        F.count(F.lit(1)).alias("n_points"),
        F.count_if(hit).alias("matched"),
    )
    return grouped.withColumn("match_rate", F.col("matched") / F.col("n_points"))
