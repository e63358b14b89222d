"""The study tables and their column layout.

A folder holds one Parquet dataset per table: ``studies``, ``ideal_curves``,
``training_series``, ``training_changes``, ``fit_runs``, ``test_points``, ``uploads``
and ``upload_lines``.
Reads are lazy, so Catalyst prunes columns and pushes filters into the scan
of whichever query uses them.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

# Series columns of the training table and candidate columns of the catalogue.
N_SERIES = 4
N_CANDIDATES = 50
SERIES = [f"y{j}" for j in range(1, N_SERIES + 1)]
CANDIDATES = [f"y{k}" for k in range(1, N_CANDIDATES + 1)]

TABLE_NAMES = (
    "studies",
    "ideal_curves",
    "training_series",
    "training_changes",
    "fit_runs",
    "test_points",
    "uploads",
    "upload_lines",
)


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` in ``folder`` (``name.parquet``, file or directory)."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


@dataclass(frozen=True)
class StudyTables:
    """Lazily read inputs of a fit; each attribute is a DataFrame."""

    spark: SparkSession
    folder: str

    @property
    def studies(self) -> DataFrame:
        return read_table(self.spark, self.folder, "studies")

    @property
    def ideal_curves(self) -> DataFrame:
        return read_table(self.spark, self.folder, "ideal_curves")

    @property
    def training_series(self) -> DataFrame:
        return read_table(self.spark, self.folder, "training_series")

    @property
    def training_changes(self) -> DataFrame:
        return read_table(self.spark, self.folder, "training_changes")

    @property
    def fit_runs(self) -> DataFrame:
        return read_table(self.spark, self.folder, "fit_runs")

    @property
    def test_points(self) -> DataFrame:
        return read_table(self.spark, self.folder, "test_points")

    @property
    def uploads(self) -> DataFrame:
        return read_table(self.spark, self.folder, "uploads")

    @property
    def upload_lines(self) -> DataFrame:
        return read_table(self.spark, self.folder, "upload_lines")


def load_tables(spark: SparkSession, folder: str) -> StudyTables:
    return StudyTables(spark, folder)
