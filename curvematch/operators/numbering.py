"""Consecutive row ids within groups, without funnelling a hot group into one task.

Where no group is larger than ``max_group_rows``, one window numbers the rows.
Otherwise hot groups are cut into chunks by approximate percentiles of the
first order column (a mergeable sketch), each chunk is numbered by itself, and
a small table with one row per chunk shifts its numbers by the rows before it.
A value that is so frequent that it is a cut point gets a chunk of its own; if
that is still too large it is cut again by the next order column.

Chunks depend only on the data, so re-evaluating any branch (after a lost
executor, or because the plan reads the input twice) gives the same answer.
Rows tied on every order column are interchangeable copies and take
consecutive ids in either order.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest group numbered by a single window task.
MAX_GROUP_ROWS = 2_000_000


def _sort_key(df: DataFrame, col: str) -> Column:
    """Numeric key with the same order as ``col`` (timestamps as microseconds)."""
    dtype = df.schema[col].dataType
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.unix_micros(F.col(col)).cast("double")
    if isinstance(dtype, T.DateType):
        return F.unix_date(F.col(col)).cast("double")
    return F.col(col).cast("double")


def _cut(df: DataFrame, groups: list[str], key: Column, counts: DataFrame, largest: int, limit: int) -> DataFrame:
    """Add ``_chunk``, rising with ``key``: even between cut points, odd on one; NULL keys come first."""
    pieces = math.ceil(largest / limit)
    hot = counts.where(F.col("_rows") > limit)
    rows = df.withColumn("_key", key).join(hot, groups, "left")
    cuts = rows.where("_rows is not null").groupBy(*groups).agg(
        F.percentile_approx("_key", [i / pieces for i in range(1, pieces)], 10_000).alias("_cuts"), F.first("_rows").alias("_size"))
    # a smaller hot group keeps only as many cut points as its own rows ask for
    step = F.greatest(F.lit(1), F.floor(F.lit(largest) / F.col("_size"))).cast("int")
    cuts = cuts.select(*groups, F.filter("_cuts", lambda _, i: i % step == 0).alias("_cuts"))
    chunk = 2 * F.size(F.filter("_cuts", lambda c: c < F.col("_key"))) + F.array_contains("_cuts", F.col("_key")).cast("int")
    return rows.drop("_rows").join(cuts, groups, "left").withColumn(
        "_chunk", F.when(F.col("_cuts").isNull(), 0).when(F.col("_key").isNull(), -1).otherwise(chunk)).drop("_key", "_cuts")


def _number(df: DataFrame, groups: list[str], order: list[str], by: list[str], id_col: str, limit: int) -> DataFrame:
    counts = df.groupBy(*groups).agg(F.count(F.lit(1)).alias("_rows"))
    largest = counts.agg(F.max("_rows")).first()[0] if by else None
    if largest is None or largest <= limit:
        window = Window.partitionBy(*groups).orderBy(*[F.col(c).asc_nulls_first() for c in order])
        return df.withColumn(id_col, F.row_number().over(window).cast("bigint"))
    level = f"_chunk{len(by)}"
    # only a chunk with one value of the column before may be cut by the next one
    key = _sort_key(df, by[0])
    if groups[-1].startswith("_chunk"):
        key = F.when(F.col(groups[-1]) % 2 != 0, key)
    chunked = _cut(df, groups, key, counts, largest, limit).withColumnRenamed("_chunk", level)
    local = _number(chunked, [*groups, level], order, by[1:], id_col, limit)
    before = Window.partitionBy(*groups).orderBy(level).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = chunked.groupBy(*groups, level).agg(F.count(F.lit(1)).alias("_n")).withColumn(
        "_offset", F.sum("_n").over(before) - F.col("_n")).drop("_n")
    return local.join(offsets, [*groups, level]).withColumn(
        id_col, (F.col(id_col) + F.col("_offset")).cast("bigint")).drop("_offset", level)


def number_within(df: DataFrame, group: str, order: list[str], id_col: str = "id",
                  max_group_rows: int = MAX_GROUP_ROWS) -> DataFrame:
    """Add ``id_col``: 1, 2, ... within each ``group`` in ``order`` (ascending, NULL first, NaN last)."""
    columns = [c for c in df.columns if c != id_col]
    # a NULL group is a group too, so joins go by a key that is never NULL
    keyed = df.withColumn("_group", F.struct(F.col(group)))
    return _number(keyed, ["_group"], order, order, id_col, max_group_rows).select(*columns, id_col)
