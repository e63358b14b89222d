"""Connected components of an edge table, by alternating star contractions on Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curvematch.session import checkpoint_root


def _star(edges: DataFrame) -> DataFrame:
    """Point every node's larger neighbours, then its smaller ones, at the least node around it."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
    large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    large = large.where("a != b").distinct()
    least = large.groupBy("a").agg(F.min("b").alias("m"))
    small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return small.unionByName(least.withColumnRenamed("m", "b")).where("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``edges`` (a, b long) to one row (node, component) for each node on an edge between two nodes.

    ``component`` is the smallest node that can be reached.  Each pass reads and
    writes a few rows for each edge, and the number of passes grows with the
    logarithm of the longest path.  Passes are checkpointed in the shared folder.
    """
    checkpoint_root(edges.sparkSession)
    now = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    now, before = now.checkpoint(), None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        now = _star(now).checkpoint()
    roots = now.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
