"""Small hand-built study tables for rule-level tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from curvematch.sources.tables import CANDIDATES, SERIES

_D = T.DoubleType()
_L = T.LongType()

STUDIES = T.StructType([
    T.StructField("study_id", _L), T.StructField("catalogue_id", _L),
    T.StructField("title", T.StringType()), T.StructField("team", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])
IDEAL = T.StructType([T.StructField("catalogue_id", _L), T.StructField("x", _D)]
                     + [T.StructField(c, _D) for c in CANDIDATES])
TRAINING = T.StructType([T.StructField("study_id", _L), T.StructField("x", _D)]
                        + [T.StructField(s, _D) for s in SERIES])
POINTS = T.StructType([
    T.StructField("point_id", _L), T.StructField("study_id", _L),
    T.StructField("x", _D), T.StructField("y", _D),
    T.StructField("observed_at", T.TimestampType()), T.StructField("received_at", T.TimestampType()),
    T.StructField("source", T.StringType()), T.StructField("note", T.StringType()),
])
T0 = dt.datetime(2026, 3, 1, 12, 0, 0)


def studies(spark: SparkSession, links: dict[int, int | None]) -> DataFrame:
    rows = [(s, c, "study", "team", T0) for s, c in links.items()]
    return spark.createDataFrame(rows, STUDIES)


def catalogue(spark: SparkSession, catalogue_id: int, xs: list[float],
              curves: dict[int, list[float | None]], fill=None) -> DataFrame:
    """Catalogue rows; candidate k takes curves[k], or ``fill(k, x)`` when given, else NULL."""
    rows = []
    for i, x in enumerate(xs):
        vals = []
        for k in range(1, len(CANDIDATES) + 1):
            if k in curves:
                vals.append(curves[k][i])
            elif fill is not None:
                vals.append(fill(k, x))
            else:
                vals.append(None)
        rows.append((catalogue_id, x, *vals))
    return spark.createDataFrame(rows, IDEAL)


def training(spark: SparkSession, study_id: int, xs: list[float],
             series: dict[int, list[float | None]]) -> DataFrame:
    rows = []
    for i, x in enumerate(xs):
        rows.append((study_id, x, *[series.get(j, [None] * len(xs))[i] for j in range(1, len(SERIES) + 1)]))
    return spark.createDataFrame(rows, TRAINING)


def points(spark: SparkSession, study_id: int, xy: list[tuple[float | None, float | None]],
           first_id: int = 1) -> DataFrame:
    rows = [
        (first_id + i, study_id, x, y, T0, T0 + dt.timedelta(seconds=i), "rig", None)
        for i, (x, y) in enumerate(xy)
    ]
    return spark.createDataFrame(rows, POINTS)
