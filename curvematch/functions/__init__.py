"""Column expressions shared by the operators (all JVM-side built-ins)."""

from curvematch.functions.columns import (
    SQRT2,
    curve_name,
    is_finite,
    is_missing,
    nan_to_null,
    pick_value,
    round6,
    utc_day,
    utc_hour,
)

__all__ = [
    "SQRT2",
    "curve_name",
    "is_finite",
    "is_missing",
    "nan_to_null",
    "pick_value",
    "round6",
    "utc_day",
    "utc_hour",
]
