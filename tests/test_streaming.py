"""Streaming jobs: labels and merges survive a stop and restart without loss or repeats."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from curvematch.operators.assign import label_points
from curvematch.operators.joins import materialize
from curvematch.plans.upsert import PointResults
from curvematch.streaming import points as streams
from tests import builders as b
from tests.test_rules import CAT, STUDY, supplied_model


def _deliveries(spark, first_id, xy, shift_hours=0):
    pts = b.points(spark, STUDY, xy, first_id=first_id)
    if shift_hours:
        pts = pts.withColumn("received_at", F.col("received_at") + F.expr(f"INTERVAL {shift_hours} HOURS"))
    return pts


def test_stream_labels_equal_batch_labels_across_a_restart(spark):
    cat = materialize(b.catalogue(spark, CAT, [0.0, 1.0], {1: [0.0, 1.0], 2: [0.5, 1.5]}))
    model = supplied_model(spark, {1: (1, 0.3), 2: (2, 0.3)})
    landing, out = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="stream-")
    first = _deliveries(spark, 1, [(0.0, 0.1), (1.0, 1.4), (2.0, 0.0)])
    second = _deliveries(spark, 10, [(0.0, 0.45), (1.0, 9.0), (0.0, float("nan"))])
    schema = first.schema

    def run():
        q = streams.start_assign_points(streams.point_stream(spark, landing, schema), model, cat,
                                        f"{out}/sink", f"{out}/checkpoint")
        q.awaitTermination()

    first.write.mode("append").parquet(landing)
    run()
    second.write.mode("append").parquet(landing)
    run()
    run()
    got = sorted(repr(tuple(r)) for r in spark.read.parquet(f"{out}/sink").collect())
    expected = label_points(first.unionByName(second), model, cat).select(*spark.read.parquet(f"{out}/sink").columns)
    assert got == sorted(repr(tuple(r)) for r in expected.collect())


def test_stream_merge_keeps_latest_delivery_and_ignores_replays(spark):
    cat = materialize(b.catalogue(spark, CAT, [0.0], {1: [0.0]}))
    model = supplied_model(spark, {1: (1, 1.0)})
    landing, out = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="merge-")
    early = _deliveries(spark, 1, [(0.0, 0.5), (0.0, 5.0)])
    late = _deliveries(spark, 1, [(0.0, 0.25)], shift_hours=3)
    results = PointResults(spark, out)

    def run():
        stream = streams.point_stream(spark, landing, early.schema)
        streams.start_results_upsert(stream, model, cat, results, f"{out}/checkpoint").awaitTermination()

    late.write.mode("append").parquet(landing)
    run()
    early.write.mode("append").parquet(landing)
    run()
    rows = {r["point_id"]: (r["ideal_func_no"], r["delta_y"]) for r in results.read().collect()}
    assert rows == {1: ("y1", 0.25), 2: (None, None)}
    assert results.read().count() == 2


def test_watermark_drops_late_rows_and_closes_each_window_once(spark):
    cat = materialize(b.catalogue(spark, CAT, [0.0], {1: [0.0]}))
    model = supplied_model(spark, {1: (1, 1.0)})
    landing, out = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="windows-")

    def arrive(first_id, minutes_and_y):
        pts = _deliveries(spark, first_id, [(float(m), y) for m, y in minutes_and_y])
        # the minute travels in x, as every point lies at x = 0
        pts = pts.withColumn("observed_at", F.timestamp_seconds(F.col("x") * 60)).withColumn("x", F.lit(0.0))
        pts.coalesce(1).write.mode("append").parquet(landing)
        stream = streams.point_stream(spark, landing, pts.schema)
        streams.start_match_counts_watermark(stream, model, cat, f"{out}/sink", f"{out}/checkpoint").awaitTermination()

    arrive(1, [(10, 0.5), (20, 7.0), (300, 0.1)])
    arrive(10, [(30, 0.5), (310, 0.1)])  # minute 30 is more than two hours behind minute 300
    arrive(20, [(900, 0.1)])
    arrive(30, [(910, 0.1)])
    rows = spark.read.parquet(f"{out}/sink").select(
        F.unix_timestamp("window_start").alias("start"), "n_points", "matched").collect()
    assert sorted(map(tuple, rows)) == [(0, 2, 1), (5 * 3600, 2, 2)]
