"""Structured Streaming jobs over arriving test points.

Points land as Parquet files in a folder; each job reads that folder as a
stream and labels every micro-batch against the model fitted from the static
tables (a stream-static join; the checkpointed model and catalogue are
broadcast after a size check, so the stream is never shuffled for labelling).
Progress lives in the checkpoint location, so a stopped job restarts where it
left off: the Parquet file sink commits each batch exactly once, and the
``foreachBatch`` sinks are idempotent per batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from curvematch.functions.columns import utc_hour
from curvematch.operators.assign import label_points
from curvematch.operators.joins import Materialized
from curvematch.operators.sessions import minute_sums, sessions
from curvematch.plans.pipeline import ASSIGNMENT_COLUMNS
from curvematch.plans.upsert import PointResults
from curvematch.sources.merged import MergedTable


def point_stream(spark: SparkSession, landing: str, schema, files_per_batch: int = 1) -> DataFrame:
    """Test points arriving as Parquet files in ``landing``, oldest files first."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch) \
        .parquet(landing)


def labelled_stream(points: DataFrame, model: Materialized, catalogue: Materialized) -> DataFrame:
    return label_points(points, model, catalogue)


def start_assign_points(points: DataFrame, model: Materialized, catalogue: Materialized,
                        sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append labelled rows to the Parquet folder ``sink`` (exactly once per batch)."""
    out = labelled_stream(points, model, catalogue).select(*ASSIGNMENT_COLUMNS)
    writer = out.writeStream.format("parquet").option("path", sink) \
        .option("checkpointLocation", checkpoint).outputMode("append")
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def hourly_counts(labelled: DataFrame) -> DataFrame:
    """Running per (study, UTC hour of observation) counts: rows and matched rows."""
    return labelled.groupBy("study_id", utc_hour("observed_at").alias("window_start")).agg(
        F.count(F.lit(1)).alias("n_points"),
        F.count("ideal_func_no").alias("matched"),
    )


COUNT_KEYS = ["study_id", "window_start"]


def start_match_counts(points: DataFrame, model: Materialized, catalogue: Materialized,
                       table: MergedTable, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep hourly counts per study in state; every batch upserts the changed windows.

    No watermark: late rows are counted whenever they arrive.  The state
    store holds one row per (study, hour) and is restored from the
    checkpoint, so a restart neither loses nor double counts rows.
    """
    counts = hourly_counts(labelled_stream(points, model, catalogue))
    writer = counts.writeStream.outputMode("update") \
        .option("checkpointLocation", checkpoint) \
        .foreachBatch(table.merge)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_match_counts_watermark(points: DataFrame, model: Materialized, catalogue: Materialized,
                                 sink: str, checkpoint: str, lateness: str = "2 hours",
                                 available_now: bool = True) -> StreamingQuery:
    """Hourly counts that close a window once the watermark passes it.

    Rows whose observation time is older than the watermark (the largest
    observed_at seen minus ``lateness``) are dropped; each closed window is
    appended once to the Parquet folder ``sink``.
    """
    labelled = labelled_stream(points.withWatermark("observed_at", lateness), model, catalogue)
    counts = labelled.groupBy("study_id", F.window("observed_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("n_points"),
        F.count("ideal_func_no").alias("matched"),
    ).select("study_id", F.col("w.start").alias("window_start"), "n_points", "matched")
    writer = counts.writeStream.format("parquet").option("path", sink) \
        .option("checkpointLocation", checkpoint).outputMode("append")
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_results_upsert(points: DataFrame, model: Materialized, catalogue: Materialized,
                         results: PointResults, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Merge every labelled micro-batch into ``point_results`` (latest delivery wins).

    The merge is idempotent, so a batch replayed after a restart changes nothing.
    """
    labelled = labelled_stream(points, model, catalogue).select(*ASSIGNMENT_COLUMNS)
    writer = labelled.writeStream.option("checkpointLocation", checkpoint) \
        .foreachBatch(results.merge)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_session_sums(points: DataFrame, model: Materialized, catalogue: Materialized,
                       folder: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Store every micro-batch's readings, added up by the minute, in a folder of its own.

    A batch that is replayed after a restart overwrites its folder, and no reading is too late:
    :func:`read_sessions` adds the batches up, whatever their order.
    """
    writer = labelled_stream(points, model, catalogue).writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, batch_id: minute_sums(batch).write.mode("overwrite").parquet(f"{folder}/batch={batch_id}"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """The sessions of all readings that :func:`start_session_sums` has stored so far."""
    return sessions(spark.read.parquet(folder))
