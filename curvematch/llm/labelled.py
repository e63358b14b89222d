"""Bounded, repeatable samples of labelled rows for fitting classifiers."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Model = TypeVar("Model")


def remainder(column: str, parts: int) -> F.Column:
    """crc32 of a key written as text, modulo ``parts``: splits rows the same way in every run."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % parts


def by_label(rows: DataFrame, key: str, label: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of each label value, chosen by a hash of ``key``.

    Labels are few (classes); one count per class decides the share to keep, so
    the expected sample size never grows with the input.  Rows without a label
    are left out.
    """
    rows = rows.where(F.col(label).isNotNull())
    counts = {r[label]: r["n"] for r in rows.groupBy(label).agg(F.count("*").alias("n")).collect()}
    draw = F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(1 << 30)) / float(1 << 30)
    keep = F.lit(False)
    for value, n in counts.items():
        keep = keep | ((F.col(label) == F.lit(value)) & (draw < min(1.0, per_label / n)))
    return rows.where(keep)


def fit_on_sample(documents: DataFrame, labels: DataFrame, label: str, per_label: int,
                  fit: Callable[[pa.Table], Model]) -> Model:
    """Run ``fit`` in one task on a bounded sample of labelled texts (doc_id, text, label, by doc_id).

    The chosen ids are few by construction, so they are sent to the documents and only the
    sampled texts move.  The driver receives the finished model and no text.
    """
    chosen = by_label(labels.select("doc_id", label), "doc_id", label, per_label)
    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    empty = pa.table({"doc_id": pa.array([], pa.int64()), "text": pa.array([], pa.string()), label: pa.array([])})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = list(batches)
        if rows:
            model = fit(pa.Table.from_batches(rows).sort_by("doc_id"))
            yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(model)], pa.binary())], ["model"])

    found = texts.repartition(1).mapInArrow(run, "model binary").first()
    return pickle.loads(found["model"]) if found else fit(empty)
