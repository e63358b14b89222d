"""Work on one owner's curve rows at a time, inside tasks that hold many owners."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema


def each_owner(batches: Iterator[pa.RecordBatch], owner: str) -> Iterator[pa.Table]:
    """Sorted batches regrouped into one table for each owner."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        ids = batch[owner].to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(ids)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            if a < b and held and held[-1][owner][-1].as_py() != ids[a]:
                yield pa.Table.from_batches(held)
                held = []
            if a < b:
                held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held)


def map_owners(rows: DataFrame, owner: str, order: list[str], work: Callable[[pa.Table], list[tuple]], schema: str) -> DataFrame:
    """``work`` on each owner's rows in ``order``; it returns rows of ``schema``."""
    arrow = to_arrow_schema(rows.sparkSession.createDataFrame([], schema).schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple] = []
        for table in each_owner(batches, owner):
            found += work(table)
            if len(found) >= 1000:
                yield _batch(found, arrow)
                found = []
        if found:
            yield _batch(found, arrow)

    # Spark drops a repartition by the very key of a join before it, and may then read that join's shuffle in other pieces
    return rows.repartition(F.xxhash64(owner)).sortWithinPartitions(owner, *order).mapInArrow(run, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """A column of equally long arrays as a matrix."""
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
