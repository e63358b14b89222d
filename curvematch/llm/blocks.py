"""Compare the rows of each group with one another in bounded tasks.

A group of more than a block's rows is cut into chunks by a hash of the row id.
``in_blocks`` lets every two chunks meet in a task of their own.
``linked_groups`` needs the connected rows only, and spares rows that are known
to be connected from meeting again.  No task holds more than two blocks, and no
pair table is written.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curvematch.llm.components import connected_components

#: Tables of up to this many narrow rows (some 50 bytes each) are sent to every executor.
MOST_SENT_ROWS = 500_000
#: Groups up to this size are compared many at a time.
SMALL = 24
#: One row for so many of a block is dealt to all chunks of a large group, where it ties the chunks' copies together.
ROWS_A_PIVOT = 64


def sent_if_small(table: DataFrame) -> DataFrame:
    """Broadcast a checkpointed or otherwise cheap table if its counted rows are within the bound; else shuffle."""
    return F.broadcast(table) if table.count() <= MOST_SENT_ROWS else table


def free_name(table: DataFrame, name: str) -> str:
    """``name``, followed by as many underscores as it takes to differ from every column of ``table``."""
    taken = {c.lower() for c in table.columns}
    while name.lower() in taken:
        name += "_"
    return name


def in_blocks(rows: DataFrame, keys: list[str], count: str, row_id: str, block_rows: int) -> DataFrame:
    """Deal rows out so that rows equal in ``keys``, ``left`` and ``right`` are adjacent within a partition.

    ``count`` holds the size of the row's group.  ``chunk`` is the row's own chunk,
    ``left`` and ``right`` the two chunks that meet.
    """
    rows = rows.withColumn("_chunks", F.ceil(F.col(count) / block_rows).cast("int"))
    rows = rows.withColumn("chunk", F.pmod(F.xxhash64(F.lit("chunk"), F.col(row_id)), F.col("_chunks")).cast("int"))
    rows = rows.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_chunks") - 1)))
    rows = rows.withColumn("left", F.least("chunk", "_other")).withColumn("right", F.greatest("chunk", "_other"))
    by = [*keys, "left", "right"]
    return rows.drop("_chunks", "_other", count).repartition(*by).sortWithinPartitions(*by)


def linked_groups(rows: DataFrame, key: str, links: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                  block_rows: int, prepare: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> DataFrame:
    """Connected components (node, component) of the links among rows that are equal in ``key``.

    ``rows`` also has ``doc_id``, ``weight`` (the room a row takes, 1 for a narrow one) and ``total``, the weight of
    the row's group.  ``links`` turns sorted batches into edges (a, b), by way of ``forest``.  ``prepare`` adds what
    ``links`` needs and is costly to make, for the rows that are compared only.

    A group beyond a block is compared twice.  At first each chunk is compared in itself, along with a few rows that
    all chunks get; this connects the bulk of a group of copies, at a cost that grows with its rows.  Then the rows
    outside the group's largest component meet all others.  So every pair is either compared or connected already.
    """
    def dealt(table: DataFrame) -> DataFrame:
        by = [key, "left", "right"]
        return table.drop("total", "weight").repartition(*by).sortWithinPartitions(*by).mapInArrow(links, "a long, b long")

    def chunk(chunks: Column) -> Column:
        return F.pmod(F.xxhash64(F.lit("chunk"), "doc_id"), F.greatest(chunks, F.lit(1))).cast("int")

    chunks = F.ceil(F.col("total") / block_rows).cast("int")
    pivot = (chunks > 1) & (F.pmod(F.xxhash64(F.lit("pivot"), "doc_id"), F.col("total")) < block_rows // ROWS_A_PIVOT)
    first = prepare(rows).withColumn("chunk", F.explode(F.when(pivot, F.sequence(F.lit(0), chunks - 1)).otherwise(F.array(chunk(chunks)))))
    found = connected_components(dealt(first.withColumns({"left": F.col("chunk"), "right": F.col("chunk"), "part": F.col("doc_id")})))

    large = rows.where(F.col("total") > block_rows)
    if large.isEmpty():
        return found
    large = prepare(large).join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    large = large.withColumn("part", F.coalesce("component", "doc_id")).drop("component")
    parts = large.groupBy(key, "part").agg(F.sum("weight").alias("held"))
    mains = parts.groupBy(key).agg(F.max_by("part", F.struct("held", "part")).alias("main"), F.max("held").alias("held"),
                                   (F.sum("held") - F.max("held")).alias("others")).where("others > 0")
    inside, outside = (F.ceil(F.col(c) / block_rows).cast("int") for c in ("held", "others"))
    is_main = F.col("part") == F.col("main")
    rest = large.join(mains, key).withColumns({
        "chunk": F.when(is_main, outside + chunk(inside)).otherwise(chunk(outside)),
        "other": F.explode(F.sequence(F.lit(0), F.when(is_main, outside).otherwise(outside + inside) - 1))})
    rest = rest.withColumns({"left": F.least("chunk", "other"), "right": F.greatest("chunk", "other")})
    more = dealt(rest.drop("main", "held", "others", "other"))
    return connected_components(more.unionByName(found.select(F.col("node").alias("a"), F.col("component").alias("b"))))


def _starts(table: pa.Table, keys: list[str]) -> np.ndarray:
    """Offsets at which a new group begins, and the number of rows."""
    n = table.num_rows
    new = np.zeros(n, bool)
    new[:1] = True
    for key in keys:
        values = table[key].to_numpy()
        new[1:] |= values[1:] != values[:-1]
    return np.concatenate((np.flatnonzero(new), [n]))


def row_groups(table: pa.Table, keys: list[str]) -> list[tuple[int, int]]:
    """First and end row of each group of more than one row."""
    starts = _starts(table, keys)
    return [(int(a), int(b)) for a, b in zip(starts[:-1], starts[1:], strict=True) if b - a > 1]


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str], rows: int = 4000) -> Iterator[pa.Table]:
    """Regroup sorted batches into tables of about ``rows`` rows that never cut a group."""
    rest: list[pa.RecordBatch] = []
    held = 0
    for batch in batches:
        rest.append(batch)
        held += batch.num_rows
        if held < rows:
            continue
        table = pa.Table.from_batches(rest)
        starts, done = _starts(table, keys), 0
        while starts[-2] > done:
            ahead = int(starts[:-1][starts[:-1] > done][0])
            end = max(ahead, int(starts[np.searchsorted(starts[:-1], done + rows, "right") - 1]))
            yield table.slice(done, end - done).combine_chunks()
            done = end
        rest = table.slice(done).to_batches()
        held = table.num_rows - done
    if held:
        yield pa.Table.from_batches(rest).combine_chunks()


def forest(group: pa.Table, keys: list[str],
           linked: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Row pairs that connect all rows that ``linked`` connects inside their group.

    ``linked(a, b)`` gets arrays of row numbers, with equal ``a`` together, and
    returns the positions of the linked pairs.  Pairs that are connected already, as rows
    equal in ``part`` are, are not looked at again, so a dense group costs little more than its rows.
    """
    starts = _starts(group, keys)
    chunk, parts = group["chunk"].to_numpy(), group["part"].to_numpy()
    crossing = group["left"].to_numpy() != group["right"].to_numpy()
    size = np.diff(starts)
    a_out, b_out = [], []
    small = np.flatnonzero((size > 1) & (size <= SMALL))
    for m in np.unique(size[small]):
        i, j = np.triu_indices(m, 1)
        base = starts[small[size[small] == m]][:, None]
        a, b = (base + i).reshape(-1), (base + j).reshape(-1)
        met = ~crossing[a] | (chunk[a] != chunk[b])
        a, b = a[met], b[met]
        got = linked(a, b)
        a_out.append(a[got])
        b_out.append(b[got])
    for g in np.flatnonzero(size > SMALL):
        begin, end = starts[g], starts[g + 1]
        part = parts[begin:end].copy()
        for a in range(begin, end - 1):
            b = np.flatnonzero(part[a - begin + 1:] != part[a - begin]) + a + 1
            if crossing[a]:
                b = b[chunk[b] != chunk[a]]
            if not len(b):
                continue
            b = b[linked(np.full(len(b), a), b)]
            if len(b):
                _, one = np.unique(part[b - begin], return_index=True)
                a_out.append(np.full(len(one), a))
                b_out.append(b[one])
                part[np.isin(part, part[b - begin])] = part[a - begin]
    empty = np.zeros(0, np.int64)
    return np.concatenate([empty, *a_out]), np.concatenate([empty, *b_out])
