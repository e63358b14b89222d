"""The constant error of each instrument, apart from that of the studies it measured for.

Every error is taken as its instrument's bias plus its study's offset, fitted by least squares.
The readings are added up once, per instrument and study.  The equations for the biases alone,
with the offsets eliminated, are then solved by conjugate gradients: each step is two
aggregations over those sums, and the few numbers per instrument are checkpointed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curvematch.operators.joins import lookup_join, materialize

#: The squared residual, as a share of the first one, at which the biases count as solved.
PRECISION = 1e-28
MOST_STEPS = 500


def _linked_groups(cells: DataFrame) -> DataFrame:
    """instrument and linked, the least instrument it is connected with through shared studies."""
    groups = materialize(cells.select("instrument", F.col("instrument").alias("linked")).distinct())
    while True:
        least = lookup_join(cells, groups.df, "instrument", lookup_rows=groups.rows).groupBy("study_id").agg(F.min("linked").alias("_least"))
        wider = cells.join(least, "study_id").groupBy("instrument").agg(F.min("_least").alias("_least"))
        # following the group of one's group halves the way that is left
        stepped = wider.join(groups.df.withColumnsRenamed({"instrument": "_least", "linked": "_further"}), "_least")
        following = materialize(stepped.select("instrument", F.least("_least", "_further").alias("linked")), groups.rows)
        if not following.df.join(groups.df, ["instrument", "linked"], "left_anti").head(1):
            return following.df
        groups = following


def instrument_bias(errors: DataFrame) -> DataFrame:
    """Per instrument: n_points, n_studies and bias, from rows of instrument, study_id and error.

    Only differences within a group of linked instruments are determined, so each group's biases, weighted by
    n_points, add up to 0.  An instrument that shares no study with another has a null bias.
    """
    cells = materialize(errors.groupBy("instrument", "study_id").agg(F.count(F.lit(1)).alias("n"), F.avg("error").alias("error"))).df
    weighed = lambda value: F.sum(F.col("n") * F.col(value)) / F.sum("n")

    def apart(rows: DataFrame, value: str) -> DataFrame:
        """Per instrument: the sum of what its readings' values differ from their study's mean."""
        means = rows.groupBy("study_id").agg(weighed(value).alias("_mean"))
        return rows.join(means, "study_id").groupBy("instrument").agg(F.sum(F.col("n") * (F.col(value) - F.col("_mean"))).alias("_sum"))

    totals = cells.groupBy("instrument").agg(F.sum("n").alias("n_points"), F.count(F.lit(1)).alias("n_studies"))
    state = totals.join(apart(cells, "error"), "instrument").select(
        "instrument", "n_points", "n_studies", F.lit(0.0).alias("bias"), F.col("_sum").alias("left"), (F.col("_sum") / F.col("n_points")).alias("way"))
    state = materialize(state)
    size = lambda rows: rows.agg(F.sum(F.col("left") * F.col("left") / F.col("n_points"))).first()[0] or 0.0
    first = now = size(state.df)
    for _ in range(MOST_STEPS):
        if now <= PRECISION * first:
            break
        ways = lookup_join(cells, state.df.select("instrument", "way"), "instrument", lookup_rows=state.rows)
        stepped = materialize(state.df.join(apart(ways, "way"), "instrument"), state.rows).df
        length = now / stepped.agg(F.sum(F.col("way") * F.col("_sum"))).first()[0]
        stepped = stepped.withColumns({"bias": F.col("bias") + length * F.col("way"), "left": F.col("left") - length * F.col("_sum")})
        before, now = now, size(stepped)
        state = materialize(stepped.withColumn("way", F.col("left") / F.col("n_points") + now / before * F.col("way")).drop("_sum"), state.rows)

    grouped = state.df.join(_linked_groups(cells), "instrument")
    centres = grouped.groupBy("linked").agg((F.sum(F.col("n_points") * F.col("bias")) / F.sum("n_points")).alias("_centre"), F.count(F.lit(1)).alias("_members"))
    return grouped.join(centres, "linked").select(
        "instrument", "n_points", "n_studies", F.when(F.col("_members") > 1, F.col("bias") - F.col("_centre")).alias("bias"))
