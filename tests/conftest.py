"""Shared fixtures: one local Spark session, test-table folders, DuckDB comparison."""

from __future__ import annotations

import datetime
import os
import tempfile

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import SparkSession

from curvematch.session import build_session

TABLES = ["studies", "ideal_curves", "training_series", "training_changes", "fit_runs", "test_points", "uploads",
          "upload_lines"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    scratch = tempfile.mkdtemp(prefix="curvematch-tests-")
    session = build_session(
        "local[8]", app_name="curvematch-tests", shuffle_partitions=4,
        extra={
            "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
            "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            "curvematch.reuseFits": "true",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-row tables")
    return path


def duck(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con.execute(sql).df()


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    """Comparable columns: missing as NaN/None, timestamps naive UTC, dates as timestamps."""
    out = pd.DataFrame(index=range(len(df)))
    for c in df.columns:
        col = df[c].reset_index(drop=True)
        if pd.api.types.is_datetime64_any_dtype(col):
            col = pd.to_datetime(col, utc=True).dt.tz_localize(None)
        elif col.dtype == object and col.map(lambda v: isinstance(v, datetime.date)).any():
            col = pd.to_datetime(col, utc=True).dt.tz_localize(None)
        elif pd.api.types.is_bool_dtype(col) or str(col.dtype) == "boolean":
            col = col.astype(object).where(col.notna(), None)
        elif pd.api.types.is_numeric_dtype(col):
            col = col.astype("float64")
        else:
            col = col.astype(object).where(col.notna(), None)
        out[c] = col
    return out


def _sorted(df: pd.DataFrame) -> pd.DataFrame:
    keys = []
    for c in df.columns:
        col = df[c]
        if col.dtype == "float64":
            keys.append(col.round(6).fillna(float("inf")))
        else:
            keys.append(col.astype(str))
    order = pd.DataFrame({i: k for i, k in enumerate(keys)}).sort_values(list(range(len(keys)))).index
    return df.loc[order].reset_index(drop=True)


def assert_same_rows(actual, expected: pd.DataFrame, rel: float = 1e-9, abs_tol: float = 1e-9) -> None:
    """Multiset equality of a Spark DataFrame and a pandas frame, floats within tolerance."""
    columns = list(expected.columns)
    got = actual.toPandas() if hasattr(actual, "toPandas") else actual
    assert list(got.columns) == columns, (list(got.columns), columns)
    assert len(got) == len(expected), f"row count {len(got)} != {len(expected)}"
    a, b = _sorted(_normalise(got)), _sorted(_normalise(expected))
    bad = np.zeros(len(a), dtype=bool)
    for c in columns:
        x, y = a[c], b[c]
        if x.dtype == "float64" or y.dtype == "float64":
            xv, yv = x.astype("float64").to_numpy(), y.astype("float64").to_numpy()
            both_missing = np.isnan(xv) & np.isnan(yv)
            close = np.isclose(xv, yv, rtol=rel, atol=abs_tol) | both_missing | (xv == yv)
            bad |= ~close
        else:
            bad |= ~((x == y) | (x.isna() & y.isna())).to_numpy()
    assert not bad.any(), f"{int(bad.sum())} differing rows, first: {a[bad].head(3).to_dict('records')} vs {b[bad].head(3).to_dict('records')}"
