"""Jobs that watch the instruments and feed dashboards, from the labelled readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curvematch.functions.columns import label_key
from curvematch.operators import bias, summaries
from curvematch.operators.assign import label
from curvematch.operators.points import dedupe_points
from curvematch.operators.sessions import minute_sums, sessions
from curvematch.plans.pipeline import StudyRun
from curvematch.session import fresh_dir
from curvematch.sources.tables import SERIES, load_tables


def reading_errors(run: StudyRun) -> DataFrame:
    """instrument, study_id and error (y minus the matched curve's value) of the latest delivery of each matched reading."""
    points = dedupe_points(run.tables.test_points.select("point_id", "received_at", "study_id", "x", "y", "source"))
    values = [f"_yhat_{j}" for j in range(1, len(SERIES) + 1)]
    won = label(run.banded(points=points), ["study_id", "source", "y", *values]).where("series is not null")
    value = F.element_at(F.array(*values), F.substring("series", 2, 9).cast("int"))
    return won.select(label_key("source").alias("instrument"), "study_id", (F.col("y") - value).alias("error")).where("instrument is not null")


def instrument_bias(spark: SparkSession, folder: str) -> DataFrame:
    """Constant error of every instrument, apart from the offsets of the studies it measured for."""
    return bias.instrument_bias(reading_errors(StudyRun(load_tables(spark, folder))))


def batch_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions of every instrument, in one pass over all readings."""
    return sessions(minute_sums(StudyRun(load_tables(spark, folder)).labelled()))


def match_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Match counts by team, instrument and day, with all subtotals."""
    t = load_tables(spark, folder)
    return summaries.match_cube(t.studies, StudyRun(t).labelled())


def period_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Quantiles of the matched readings' deviation by calendar month, from daily summaries that are stored first."""
    stored = fresh_dir(spark, "daily-deviations")
    summaries.store_days(summaries.daily_deviations(StudyRun(load_tables(spark, folder)).labelled()), stored)
    return summaries.stored_quantiles(spark, stored, F.trunc("day", "month").alias("month"))
