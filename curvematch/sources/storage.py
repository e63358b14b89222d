"""Stored result tables: Parquet folders with fixed schemas and replace semantics.

A :class:`TableStore` keeps each named table under ``root/<name>/`` as a
sequence of versions.  A full replace writes a new version folder; Spark's
commit protocol marks it complete with ``_SUCCESS`` only at job end, and
readers take the newest complete version, so an interrupted write is never
visible and a rewrite leaves only the new rows.  Columns bind by name:
unknown columns fail, omitted ones are NULL, order does not matter.

Partitioned tables (``test_results`` by study) also support replacing the
partitions of some keys in place through dynamic partition overwrite, which
leaves every other partition untouched.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curvematch.sources.tables import CANDIDATES, SERIES

_D = T.DoubleType()
_L = T.LongType()

# Fixed schemas of the stored tables.
SCHEMAS: dict[str, T.StructType] = {
    "training_data": T.StructType(
        [T.StructField("study_id", _L), T.StructField("id", _L), T.StructField("x", _D)]
        + [T.StructField(s, _D) for s in SERIES]
    ),
    "ideal_functions": T.StructType(
        [T.StructField("catalogue_id", _L), T.StructField("id", _L), T.StructField("x", _D)]
        + [T.StructField(c, _D) for c in CANDIDATES]
    ),
    "test_results": T.StructType([
        T.StructField("study_id", _L), T.StructField("id", _L),
        T.StructField("point_id", _L), T.StructField("received_at", T.TimestampType()),
        T.StructField("x", _D), T.StructField("y", _D),
        T.StructField("delta_y", _D), T.StructField("ideal_func_no", T.StringType()),
    ]),
}

PARTITION_COLUMNS = {"test_results": "study_id"}


class SchemaMismatch(ValueError):
    """Raised when a write carries columns the table does not have."""


def bind_by_name(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Columns of ``df`` in ``schema`` order and types, by name; missing ones NULL."""
    unknown = [c for c in df.columns if c not in schema.fieldNames()]
    if unknown:
        raise SchemaMismatch(f"columns not in the table: {', '.join(unknown)}")
    cols = [
        (F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in schema.fields
    ]
    return df.select(*cols)


def _by_folder(df: DataFrame, column: str) -> DataFrame:
    """Rows of one partition folder together, so that not every task writes a file into every folder; large ones are split."""
    return df.hint("rebalance", column)


@contextmanager
def _few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """List partition folders in a few tasks for each core; by default Spark starts a task for every folder."""
    key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(key)
    spark.conf.set(key, str(min(int(before), 4 * spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(key, before)


class TableStore:
    """Named, versioned Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._written: dict[str, str] = {}  # the version that this store wrote last, by table

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(conf), p

    def _versions(self, name: str) -> list[str]:
        fs, base = self._fs(f"{self.root}/{name}")
        if not fs.exists(base):
            return []
        done = []
        for status in fs.listStatus(base):
            p = status.getPath()
            if status.isDirectory() and p.getName().startswith("v-"):
                if fs.exists(self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS")):
                    done.append(p.getName())
        return sorted(done)

    def location(self, name: str) -> str | None:
        """Folder of the newest complete version of ``name``, or None."""
        versions = self._versions(name)
        return f"{self.root}/{name}/{versions[-1]}" if versions else None

    def replace(self, name: str, df: DataFrame) -> str:
        """Replace all rows of ``name`` with ``df`` (columns bound by name).

        Once the new version is complete, an earlier one that this very store wrote is removed;
        versions of other runs stay for those who may still read them.
        """
        schema = SCHEMAS[name]
        bound = bind_by_name(df, schema)
        version = f"v-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        path = f"{self.root}/{name}/{version}"
        part = PARTITION_COLUMNS.get(name)
        writer = (_by_folder(bound, part) if part else bound).write.mode("errorifexists")
        if part:
            writer = writer.partitionBy(part)
        writer.parquet(path)
        if name in self._written:
            fs, earlier = self._fs(self._written[name])
            fs.delete(earlier, True)
        self._written[name] = path
        return path

    def replace_partition(self, name: str, value: int, df: DataFrame) -> None:
        """Put the rows of ``df`` in place of one partition of the current version; no rows leave it empty."""
        part = PARTITION_COLUMNS[name]
        current = self.location(name)
        if current is None:
            self.replace(name, df)
            return
        bound = bind_by_name(df, SCHEMAS[name])
        bound.where(F.col(part) == value).drop(part).write.mode("overwrite").parquet(f"{current}/{part}={value}")

    def replace_partitions(self, name: str, df: DataFrame) -> None:
        """Put the rows of ``df`` in place of the partitions they belong to; all other partitions stay."""
        part = PARTITION_COLUMNS[name]
        rows = _by_folder(bind_by_name(df, SCHEMAS[name]), part)
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(part).parquet(self.location(name))

    def read(self, name: str) -> DataFrame:
        """The current rows of ``name`` in the table's schema."""
        current = self.location(name)
        if current is None:
            raise FileNotFoundError(f"table {name} has no complete version under {self.root}")
        schema = SCHEMAS[name]
        with _few_listing_tasks(self.spark):
            df = self.spark.read.schema(schema).parquet(current)
        return df.select(*schema.fieldNames())

    def read_partition(self, name: str, value: int) -> DataFrame:
        """The current rows of one partition; the folders of all others aren't even listed."""
        part, current = PARTITION_COLUMNS[name], self.location(name)
        folder = f"{current}/{part}={value}"
        fs, path = self._fs(folder)
        if current is None or not fs.exists(path):
            return self.read(name).where(F.col(part) == value)
        schema = SCHEMAS[name]
        return self.spark.read.schema(schema).option("basePath", current).parquet(folder).select(*schema.fieldNames())

    def register_views(self, names: list[str] | None = None, known: dict[str, DataFrame] | None = None) -> None:
        """Expose the stored tables to SQL under their own names; ``known`` holds tables that were read already."""
        known = known or {}
        for name in names or list(SCHEMAS):
            if name in known or self.location(name) is not None:
                (known[name] if name in known else self.read(name)).createOrReplaceTempView(name)

    def sql(self, query: str, known: dict[str, DataFrame] | None = None) -> DataFrame:
        """Run Spark SQL over the tables stored here earlier; nothing is computed anew."""
        self.register_views(known=known)
        return self.spark.sql(query)

    def write_plain(self, name: str, df: DataFrame, partition_by: str | None = None) -> str:
        """Write a table without a fixed schema (quarantine, summaries) as a new version."""
        version = f"v-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        path = f"{self.root}/{name}/{version}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(partition_by)
        writer.parquet(path)
        return path

    def read_plain(self, name: str, schema: str | None = None) -> DataFrame:
        """Rows of a table without a fixed schema; ``schema`` is needed where it may hold no rows at all."""
        current = self.location(name)
        if current is None:
            raise FileNotFoundError(f"table {name} has no complete version under {self.root}")
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(current)
