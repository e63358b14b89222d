"""Tables that hold one row per key, fed by batches in any order.

Every batch is written to a folder of its own, named by its number, so merging writes only new
rows and a batch that is replayed overwrites itself.  Readers take one row per key: with an
``order_col`` the one with the greatest value, equal values being copies; without it the one of
the latest batch.  :meth:`MergedTable.compact` stores that result now and then, after which readers
start from it and add the batches since.
"""

from __future__ import annotations

import time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curvematch.sources.storage import TableStore


class MergedTable:
    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, keys: list[str], order_col: str | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.keys = keys
        self.order_col = order_col
        self.compacted = TableStore(spark, self.path)

    def merge(self, rows: DataFrame, batch: int | None = None) -> None:
        """Add a batch (columns by name).  A stream passes its batch number, so that a replay changes nothing."""
        number = time.time_ns() if batch is None else batch
        rows.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(f"{self.path}/batches/batch={number}")

    def _rows(self) -> DataFrame:
        """Stored rows with their batch numbers: the compacted ones and those of later batches."""
        schema = T.StructType([*self.schema.fields, T.StructField("batch", T.LongType())])
        try:
            batches = self.spark.read.schema(schema).parquet(f"{self.path}/batches")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)
        if self.compacted.location("compacted") is None:
            return batches
        done = self.compacted.read_plain("compacted", schema)
        last = done.agg(F.max("batch")).first()[0]
        return done if last is None else done.unionByName(batches.where(F.col("batch") > last))

    def _newest(self) -> DataFrame:
        others = [c for c in [*self.schema.fieldNames(), "batch"] if c not in self.keys]
        rank = F.struct(self.order_col, -F.col("batch")) if self.order_col else F.col("batch")
        return self._rows().groupBy(*self.keys).agg(F.max_by(F.struct(*others), rank).alias("_row")).select(*self.keys, "_row.*")

    def read(self) -> DataFrame:
        """One row per key."""
        return self._newest().select(*self.schema.fieldNames())

    def compact(self) -> None:
        """Store the current rows, so that readers need not go through all earlier batches again."""
        self.compacted.write_plain("compacted", self._newest())
