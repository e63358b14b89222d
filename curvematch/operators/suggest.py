"""Suggest a catalogue for studies whose own link is missing, broken or rejected.

A catalogue can only explain a study if it tabulates every x the study measured.
Any catalogue may be the best one, so every such study meets every catalogue.  Whole studies
and whole catalogues are packed into blocks, and pairs of blocks are dealt out evenly, so
neither a grid that many catalogues share nor a large study decides how long a task takes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curvematch.operators.by_owner import each_owner, matrix
from curvematch.operators.joins import Materialized, materialize
from curvematch.operators.validation import catalogue_table, check_catalogues, check_studies, training_table
from curvematch.sources.tables import CANDIDATES, SERIES

#: Values in one block (a larger study or catalogue has a block of its own), and the most parts that blocks are dealt to.
BLOCK_VALUES = 250_000
MOST_PARTS = 30

TOTALS = "study_id long, catalogue_id long, n_series int, total_sse double"


def _blocks(curves: Materialized, owner: str, values: list[str], block_values: int) -> DataFrame:
    """Whole owners packed into rows of about ``block_values`` values: ids, x and y of their rows, ordered by owner and x."""
    names = [f"{owner}s", f"{owner}_x", f"{owner}_y"]

    def packed(held: list[pa.Table]) -> pa.RecordBatch:
        rows = pa.concat_tables(held)
        cells = rows[owner].to_numpy(), rows["x"].to_numpy(), matrix(rows["y"])
        return pa.RecordBatch.from_arrays([pa.array([c.tobytes()], pa.binary()) for c in cells], names)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for table in each_owner(batches, owner):
            if held and size + table.num_rows * len(values) > block_values:
                yield packed(held)
                held, size = [], 0
            held.append(table)
            size += table.num_rows * len(values)
        if held:
            yield packed(held)

    parts = int(np.clip(np.ceil(curves.rows * len(values) / block_values), 1, MOST_PARTS))
    missing = F.lit(float("nan"))
    rows = curves.df.select(owner, "x", F.array(*[F.coalesce(c, missing) for c in values]).alias("y"))
    rows = rows.repartition(parts, F.xxhash64(owner)).sortWithinPartitions(owner, "x")
    return rows.mapInArrow(pack, ", ".join(f"{n} binary" for n in names))


def _owners(ids: pa.Scalar, x: pa.Scalar, y: pa.Scalar) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """Id, x and values (a row for each x) of every owner in a block."""
    ids, x, y = (np.frombuffer(c.as_buffer(), kind) for c, kind in ((ids, np.int64), (x, np.float64), (y, np.float64)))
    cuts = np.flatnonzero(np.diff(ids)) + 1
    return [(int(i[0]), *rest) for i, *rest in zip(*(np.split(c, cuts) for c in (ids, x, y.reshape(len(ids), -1))), strict=True)]


def least_errors(series: np.ndarray, candidates: np.ndarray) -> list[float]:
    """For each series (column) that shares an x with a candidate: the least sum of squared residuals; NaN cells are missing."""
    found, gaps = [], np.isnan(candidates)
    some_gaps = gaps.any()
    for y in series.T:
        has = ~np.isnan(y)
        if not has.any():
            continue
        whole = has.all()
        residuals = (y if whole else y[has])[:, None] - (candidates if whole else candidates[has])
        if some_gaps:
            missing = gaps if whole else gaps[has]
            residuals[missing] = 0.0
            residuals = residuals[:, ~missing.all(0)]
        if residuals.shape[1]:
            # an infinite value less another one is NaN, which sorts last
            found.append(float(np.sort(np.einsum("xc,xc->c", residuals, residuals))[0]))
    return found


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Scored series and their total error, for the studies and catalogues of each pair of blocks that can be paired."""
    for batch in batches:
        for cells in zip(*batch.columns, strict=True):
            studies, found = _owners(*cells[:3]), []
            for catalogue, grid, candidates in _owners(*cells[3:]):
                for study, x, series in studies:
                    at = np.searchsorted(grid, x)
                    if at[-1] < len(grid) and (grid[at] == x).all():
                        with np.errstate(invalid="ignore", over="ignore"):
                            errors = least_errors(series, candidates[at])
                        if errors:
                            found.append((study, catalogue, len(errors), sum(errors)))
            if found:
                kinds = pa.int64(), pa.int64(), pa.int32(), pa.float64()
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found, strict=True), kinds, strict=True)],
                                                 ["study_id", "catalogue_id", "n_series", "total_sse"])


def catalogue_errors(training: Materialized, catalogue: Materialized, block_values: int = BLOCK_VALUES) -> DataFrame:
    """Per study and catalogue that has every x of the study and scores a series: n_series and total_sse."""
    studies = materialize(_blocks(training, "study_id", SERIES, block_values)).df
    catalogues = materialize(_blocks(catalogue, "catalogue_id", CANDIDATES, block_values)).df
    return studies.join(catalogues.hint("shuffle_replicate_nl")).mapInArrow(_compared, TOTALS)


def suggest_catalogues(studies: DataFrame, training_series: DataFrame, ideal_curves: DataFrame) -> DataFrame:
    """Per study with consistent rows but no usable catalogue: suggested_id, n_series, total_sse.

    The best catalogue scores most series, then has the least sum of their best squared
    errors, then the lower id.  All three are NULL where no catalogue scores a series.
    """
    curves, series = catalogue_table(ideal_curves).saved(), training_table(training_series).saved()
    catalogue_checks = materialize(check_catalogues(curves))
    checks = check_studies(studies, series, catalogue_checks.df)
    orphans = materialize(checks.where("n_conflicts = 0 and not catalogue_ok").select("study_id"))
    training = materialize(series.usable_rows(orphans.df, orphans.rows))
    accepted = catalogue_checks.df.where("accepted").select("catalogue_id")
    catalogue = materialize(curves.usable_rows(accepted, catalogue_checks.rows))
    totals = catalogue_errors(training, catalogue)
    best = totals.groupBy("study_id").agg(F.min(F.struct(
        (-F.col("n_series")).alias("_less"), "total_sse", F.col("catalogue_id").alias("suggested_id"), "n_series")).alias("_b"))
    out = orphans.df.join(studies.select("study_id", "catalogue_id"), "study_id", "left").join(best, "study_id", "left")
    return out.select("study_id", "catalogue_id", "_b.suggested_id", "_b.n_series", "_b.total_sse")
