"""Keeping one current labelled row per point: merge by point_id, latest delivery wins.

``point_results`` is a :class:`~curvematch.sources.merged.MergedTable` keyed by
point_id and ordered by received_at: a delivery with a later received_at replaces
the stored row, an equal or earlier one changes nothing, exact repeats collapse,
and merging the same input again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import types as T

from curvematch.sources.merged import MergedTable

SCHEMA = T.StructType([
    T.StructField("point_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("study_id", T.LongType()),
    T.StructField("x", T.DoubleType()),
    T.StructField("y", T.DoubleType()),
    T.StructField("delta_y", T.DoubleType()),
    T.StructField("ideal_func_no", T.StringType()),
])


class PointResults(MergedTable):
    """The merged per-point results table ``root/point_results``."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, f"{root.rstrip('/')}/point_results", SCHEMA, ["point_id"], order_col="received_at")
