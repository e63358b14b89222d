"""Streaming ingestion of CSV uploads.

Upload records (``uploads`` rows) arrive as Parquet files in a landing
folder.  Every micro-batch joins its uploads to their lines in the static
``upload_lines`` table and parses them exactly as the batch parser does.
Each batch writes its cells and rejections to folders named after the batch
id, overwriting that batch's folder, so a batch replayed after a restart
replaces its own output instead of duplicating it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from curvematch.sources.uploads import parse_uploads


def upload_stream(spark: SparkSession, landing: str, schema, files_per_batch: int = 1) -> DataFrame:
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch) \
        .parquet(landing)


def start_upload_ingest(uploads: DataFrame, upload_lines: DataFrame, output: str,
                        checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Parse each arriving batch of uploads into ``output/cells`` and ``output/rejections``."""
    out = output.rstrip("/")

    def ingest(batch: DataFrame, batch_id: int) -> None:
        lines = upload_lines.join(batch.select("upload_id"), "upload_id", "left_semi")
        parsed = parse_uploads(batch, lines)
        parsed.cells().write.mode("overwrite").parquet(f"{out}/cells/batch={batch_id}")
        parsed.rejections().write.mode("overwrite").parquet(f"{out}/rejections/batch={batch_id}")

    writer = uploads.writeStream.option("checkpointLocation", checkpoint).foreachBatch(ingest)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_ingested(spark: SparkSession, output: str, part: str = "cells") -> DataFrame:
    """All batches' rows of ``cells`` or ``rejections`` (without the batch column)."""
    return spark.read.parquet(f"{output.rstrip('/')}/{part}").drop("batch")
