"""Sessions of an instrument: its readings of one study between idle gaps.

Readings are added up by the minute first.  These sums are small, can be added in any order and
hold all that sessions need, so a stream keeps nothing else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curvematch.functions.columns import label_key

IDLE_SECONDS = 3600
_OWNER = ["study_id", "instrument"]


def minute_sums(labelled: DataFrame) -> DataFrame:
    """Per study, instrument and minute with readings: first_at, last_at, n_points and matched."""
    minute = F.floor(F.unix_micros("observed_at") / 60_000_000)
    return labelled.groupBy("study_id", label_key("source").alias("instrument"), minute.alias("minute")).agg(
        F.min("observed_at").alias("first_at"), F.max("observed_at").alias("last_at"), F.count(F.lit(1)).alias("n_points"),
        F.count("ideal_func_no").alias("matched"))


def sessions(sums: DataFrame, idle_seconds: int = IDLE_SECONDS) -> DataFrame:
    """One row per session from :func:`minute_sums`, of any number of batches; ``idle_seconds`` are a minute or more."""
    added = sums.groupBy(*_OWNER, "minute").agg(
        F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"), F.sum("n_points").alias("n_points"), F.sum("matched").alias("matched"))
    order = Window.partitionBy(*_OWNER).orderBy("minute")
    idle = F.unix_micros("first_at") - F.unix_micros(F.lag("last_at").over(order))
    numbered = added.withColumn("_new", F.coalesce(idle >= idle_seconds * 1_000_000, F.lit(True)).cast("int")).withColumn("_session", F.sum("_new").over(order))
    found = numbered.groupBy(*_OWNER, "_session").agg(
        F.min("first_at").alias("session_start"), F.max("last_at").alias("session_end"), F.sum("n_points").alias("n_points"), F.sum("matched").alias("matched"))
    return found.drop("_session").withColumn("match_rate", F.col("matched") / F.col("n_points"))
