"""The most similar series of another study, by the shape of the curve.

A shape is a series read at evenly spaced positions, without its mean and scale, so the distance
of two shapes follows from their product.  A noisy series is about as far from one series as from
any other, so no bound saves comparisons and every pair is compared.  Shapes are packed into blocks of
bounded size, and pairs of blocks meet in a cross join, which reads the stored blocks and shuffles
none of them.  Each pair of blocks is one matrix product that serves both sides.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curvematch.functions.columns import is_finite
from curvematch.operators.by_owner import map_owners, matrix
from curvematch.operators.joins import materialize
from curvematch.operators.validation import training_table
from curvematch.sources.tables import SERIES

POSITIONS = 400
#: Shapes that are compared in one matrix product, and the most parts that blocks are dealt to.
BLOCK_ROWS = 2000
MOST_PARTS = 50

BLOCK = "first_id long, ids binary, shapes binary"
NEAREST = "series_id long, distance double, nearest_id long"


def shape(x: np.ndarray, y: np.ndarray) -> np.ndarray | None:
    """Standardised values at even positions between the least and greatest x; None for fewer than two x or a flat series."""
    if len(x) < 2 or (y == y[0]).all():
        return None
    read = np.interp(np.linspace(x[0], x[-1], POSITIONS), x, y)
    apart = read - read.mean()
    spread = apart.std()
    return apart / spread if spread else None


def series_shapes(training_series: DataFrame) -> DataFrame:
    """study_id, series_id (study_id * 4 + series number - 1) and shape of every series that has one.

    Studies with one x for two different rows are left out; repeated rows count once.
    """
    table = training_table(training_series).saved()
    clear = table.checks.where("n_conflicts = 0").select("study_id")
    values = F.array(*[F.when(is_finite(s), F.col(s)).otherwise(F.lit(float("nan"))) for s in SERIES]).alias("y")
    rows = table.distinct_rows.where(is_finite("x")).join(clear, "study_id", "left_semi").select("study_id", "x", values)

    def read(group: pa.Table) -> list[tuple]:
        study, x, y = group["study_id"][0].as_py(), group["x"].to_numpy(), matrix(group["y"])
        found = [(j, shape(x[ok], y[ok, j])) for j in range(len(SERIES)) for ok in [~np.isnan(y[:, j])]]
        return [(study, study * len(SERIES) + j, s) for j, s in found if s is not None]

    return map_owners(rows, "study_id", ["x"], read, "study_id long, series_id long, shape array<double>")


def _nearest(product: np.ndarray, ids: np.ndarray, a: np.ndarray, others: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    """For each row of ``product`` the column at the least rounded distance; ties go to the first column."""
    top = product.max(1)
    found = np.flatnonzero(np.isfinite(top))
    distance = np.rint(np.sqrt(np.maximum(2 - 2 * top / POSITIONS, 0)) * 1e6) / 1e6
    alike = np.minimum(top, POSITIONS * (1 - np.square(distance + 5e-7) / 2))  # rounds to the same distance
    at = (product >= alike[:, None]).argmax(1)[found]
    exact = np.sqrt(np.square(a[found] - b[at]).mean(1))  # without the product's cancellation
    return pa.RecordBatch.from_arrays(
        [pa.array(ids[found]), pa.array(np.rint(exact * 1e6) / 1e6), pa.array(others[at])], ["series_id", "distance", "nearest_id"])


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nearest series of another study for both blocks of each pair, as far as the other block holds one."""
    for batch in batches:
        for cells in zip(*batch.columns, strict=True):
            ids, others = (np.frombuffer(c.as_buffer(), np.int64) for c in cells[::2])
            a, b = (np.frombuffer(c.as_buffer()).reshape(-1, POSITIONS) for c in cells[1::2])
            product = a @ b.T
            for j in range(len(SERIES)):  # series of one study aren't compared
                same = ids // len(SERIES) * len(SERIES) + j
                at = np.minimum(np.searchsorted(others, same), len(others) - 1)
                hit = np.flatnonzero(others[at] == same)
                product[hit, at[hit]] = -np.inf
            yield _nearest(product, ids, a, others, b)
            if ids[0] != others[0]:
                yield _nearest(product.T, others, b, ids, a)


def _blocks(shapes: DataFrame, parts: int, block_rows: int) -> DataFrame:
    """The shapes packed into rows of up to ``block_rows`` series in order of their ids, dealt to ``parts`` partitions."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = pa.table({"series_id": pa.array([], pa.int64()), "shape": pa.array([], pa.list_(pa.float64()))})
        for batch in chain(batches, [None]):
            if batch is not None:
                held = pa.concat_tables([held, pa.Table.from_batches([batch]).cast(held.schema)])
            while held.num_rows >= block_rows or (batch is None and held.num_rows):
                block, held = held.slice(0, block_rows).sort_by("series_id"), held.slice(block_rows)
                ids = block["series_id"].to_numpy()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[:1]), pa.array([ids.tobytes()]), pa.array([matrix(block["shape"]).tobytes()])], ["first_id", "ids", "shapes"])

    return shapes.select("series_id", "shape").repartition(parts, "series_id").mapInArrow(pack, BLOCK)


def similar_series(training_series: DataFrame, most_parts: int = MOST_PARTS, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Per series: the series of another study at the least distance, ties to the lower study and series.

    Columns: study_id, series, nearest_study_id, nearest_series, distance (rounded at 6 decimals).  Series without a
    shape, and all if there is only one study, give no row.
    """
    series = training_series.select("study_id").distinct().count() * len(SERIES)
    parts = int(np.clip(np.ceil(series / block_rows), 1, most_parts))
    blocks = materialize(_blocks(series_shapes(training_series), parts, block_rows)).df
    others = blocks.select(*[F.col(c).alias(f"other_{c}") for c in blocks.columns]).hint("shuffle_replicate_nl")
    pairs = blocks.join(others, F.col("first_id") <= F.col("other_first_id"))
    found = pairs.select("ids", "shapes", "other_ids", "other_shapes").mapInArrow(_compared, NEAREST)
    best = found.groupBy("series_id").agg(F.min(F.struct("distance", "nearest_id")).alias("_b"))
    study = lambda c: F.floor(F.col(c) / len(SERIES)).cast("long")
    name = lambda c: F.concat(F.lit("y"), (F.pmod(F.col(c), F.lit(len(SERIES))) + 1).cast("string"))
    return best.select("series_id", "_b.*").select(
        study("series_id").alias("study_id"), name("series_id").alias("series"), study("nearest_id").alias("nearest_study_id"),
        name("nearest_id").alias("nearest_series"), "distance")
