"""Stored summaries that dashboards read instead of the readings: a cube of match counts, and daily deviation sketches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curvematch.functions.columns import label_key, utc_day
from curvematch.operators.joins import lookup_join

#: Items a sketch keeps at its top level; ranks are then right within about 0.3 %, also after merging.
SKETCH_SIZE = 1000


def match_cube(studies: DataFrame, labelled: DataFrame) -> DataFrame:
    """n_points, matched and match_rate by team, instrument and day, with all subtotals.

    A dimension that is summed over is null and its flag (all_teams, all_instruments, all_days) true, so a missing
    team or instrument differs from a subtotal.  The readings are added up once, before the cube multiplies rows.
    """
    counted = labelled.groupBy("study_id", label_key("source").alias("instrument"), utc_day("observed_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.count("ideal_func_no").alias("m"))
    teams = studies.select("study_id", label_key("team").alias("team"))
    by = ["team", "instrument", "day"]
    cells = lookup_join(counted, teams, "study_id", "left").groupBy(*by).agg(F.sum("n").alias("n"), F.sum("m").alias("m"))
    flags = [(F.grouping(c) == 1).alias(f"all_{c}s") for c in by]
    return cells.cube(*by).agg(*flags, F.sum("n").alias("n_points"), F.sum("m").alias("matched")).withColumn(
        "match_rate", F.col("matched") / F.col("n_points"))


def daily_deviations(labelled: DataFrame) -> DataFrame:
    """Per study and UTC day of observation: n_assigned and a mergeable sketch of its matched readings' delta_y."""
    matched = labelled.where("delta_y is not null")
    return matched.groupBy("study_id", utc_day("observed_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_assigned"), F.kll_sketch_agg_double("delta_y", SKETCH_SIZE).alias("sketch"))


def store_days(summaries: DataFrame, folder: str) -> None:
    """Put ``summaries`` in place of those days that they hold; all other days in ``folder`` stay."""
    summaries.repartition("day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(folder)


def stored_quantiles(spark: SparkSession, folder: str, period: Column) -> DataFrame:
    """Per study and ``period``, an expression over ``day``: n_assigned, p50, p90 and p99, from the stored summaries alone."""
    merged = spark.read.parquet(folder).groupBy("study_id", period).agg(
        F.sum("n_assigned").alias("n_assigned"), F.kll_merge_agg_double("sketch").alias("_sketch"))
    at = [F.kll_sketch_get_quantile_double("_sketch", F.lit(q)).alias(f"p{round(100 * q)}") for q in (0.5, 0.9, 0.99)]
    return merged.select(*[c for c in merged.columns if c != "_sketch"], *at)
