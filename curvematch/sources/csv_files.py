"""Loading the three inputs of a fit from plain CSV files.

``load_csv(spark, path, role)`` reads a CSV file (or folder of CSV files)
with Spark's CSV reader: the header names the columns and binds them by name
(case-sensitive, any order, extra columns ignored), every cell is read as
text, the usual missing-value spellings become NULL and the rest is cast to
double.  Problems are raised at load time as :class:`DataLoadError`, never
later at the first action that happens to touch a bad cell:

* a missing path, an empty file, a header without data rows;
* required columns absent from the header (their names are listed);
* rows with more or fewer fields than the header (Spark's FAILFAST mode, with
  column pruning off, since a pruned read does not count the fields);
* a cell of a required column that is neither a number nor a missing token.

The checks run as one aggregate over all required columns.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curvematch.sources.uploads import REQUIRED_COLUMNS, field_value, is_missing_token, is_number


class DataLoadError(Exception):
    """An input file cannot be used for a fit."""


def load_csv(spark: SparkSession, path: str, role: str) -> DataFrame:
    """Typed columns of one input: 'train' (x, y1..y4), 'ideal' (x, y1..y50) or 'test' (x, y)."""
    required = REQUIRED_COLUMNS[role]
    try:
        raw = spark.read.option("header", True).option("mode", "FAILFAST") \
            .option("enforceSchema", False).option("inferSchema", False) \
            .option("columnPruning", False).csv(path)
    except AnalysisException as exc:
        raise DataLoadError(f"cannot read {path}: {exc}") from exc
    header = [c.strip("\r") for c in raw.columns]
    if not header:
        raise DataLoadError(f"{path} is empty")
    raw = raw.toDF(*header)
    missing = [c for c in required if c not in header]
    if missing:
        raise DataLoadError(f"{path} lacks required columns: {', '.join(missing)}")
    cells = {c: F.regexp_replace(F.col(f"`{c}`"), "\r$", "") for c in required}
    bad = F.lit(False)
    for field in cells.values():
        bad = bad | (field.isNotNull() & ~is_missing_token(field) & ~is_number(field))
    try:
        stats = raw.agg(F.count(F.lit(1)).alias("rows"), F.count_if(bad).alias("bad")).first()
    except Exception as exc:
        raise DataLoadError(f"{path} has malformed rows: {str(exc).splitlines()[0]}") from exc
    if stats["rows"] == 0:
        raise DataLoadError(f"{path} has a header but no data rows")
    if stats["bad"]:
        raise DataLoadError(f"{path} has {stats['bad']} rows with non-numeric values")
    return raw.select(*[field_value(cells[c]).alias(c) for c in required])
