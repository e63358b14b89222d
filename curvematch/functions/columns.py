"""Scalar column expressions.

All of these are compositions of ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none of them calls back into Python.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Factor between a fit's largest residual and its acceptance tolerance.
SQRT2 = math.sqrt(2.0)

_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL so that sums, maxima and counts skip it.

    Spark's ``sum`` and ``max`` propagate NaN, while a missing value must
    simply not take part in a fit.
    """
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def is_finite(c: Column | str) -> Column:
    """True for a number that is neither NULL, NaN nor infinite."""
    c = _col(c)
    return (
        c.isNotNull()
        & ~F.isnan(c)
        & (c != F.lit(float("inf")))
        & (c != F.lit(float("-inf")))
    )


def is_missing(c: Column | str) -> Column:
    """True for NULL or NaN."""
    c = _col(c)
    return c.isNull() | F.isnan(c)


def round6(c: Column | str) -> Column:
    """Round to 6 decimals, half to even, on the binary value (rint(d*1e6)/1e6)."""
    return F.rint(_col(c) * F.lit(1e6)) / F.lit(1e6)


def curve_name(number: Column | str) -> Column:
    """Curve column name from its number: 17 -> 'y17'."""
    return F.concat(F.lit("y"), _col(number).cast("string"))


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int")
    )


def utc_hour(ts: Column | str) -> Column:
    """Timestamp truncated to the UTC hour, independent of the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(_MICROS_PER_HOUR)))



def pick_value(values: Column, number: Column) -> Column:
    """Element ``number`` (1-based) of an array column; NULL when ``number`` is NULL."""
    return F.when(number.isNotNull(), F.element_at(values, number))


def label_key(c: Column | str) -> Column:
    """A free-text name in lower case without surrounding spaces; NULL where nothing is left."""
    return F.nullif(F.lower(F.trim(_col(c))), F.lit(""))
