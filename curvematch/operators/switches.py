"""Series that follow different candidates on different stretches of x.

A split of a series into stretches costs the squared residuals of each stretch against its
candidate, plus a price for every cut.  The cheapest split is found by dynamic programming
from the last x to the first, for all four series of a study and all candidates at once; each
study is worked on in one piece, and it has as many rows as its grid.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curvematch.functions.columns import is_finite
from curvematch.operators.by_owner import map_owners, matrix
from curvematch.operators.fit import FitInputs, aligned_rows
from curvematch.operators.joins import lookup_join
from curvematch.sources.tables import CANDIDATES, SERIES

CUT_PRICE = 25.0

STRETCHES = "study_id long, series string, stretch_no int, candidate string, x_from double, x_to double, n_x long, sse double"


def cheapest_split(errors: np.ndarray, price: float = CUT_PRICE) -> np.ndarray:
    """The candidate at each x in the cheapest split of each series.

    ``errors`` holds squared residuals by x, series and candidate, infinite for candidates that must not be
    used.  Ties go to fewer cuts, then to the lower candidate at the first x where two splits differ.
    """
    n, series, _ = errors.shape
    every = np.arange(series)
    # squared error and cuts from each x to the end; kept apart, so that equal splits stay equal to the last bit
    total, cuts = errors[-1].copy(), np.zeros(errors[-1].shape, np.int64)
    stay_at, change_to = np.zeros(errors.shape, bool), np.zeros((n, series), np.int64)
    for i in range(n - 2, -1, -1):
        cost = total + price * cuts
        order = np.lexsort((cuts, cost), axis=1)  # the least cost, then fewest cuts, then the lower number
        best = order[:, 0]
        change_to[i] = best
        other, fewer = total[every, best][:, None], cuts[every, best][:, None] + 1
        changed = other + price * fewer
        stays = (cost < changed) | (cost == changed) & (cuts <= fewer)
        # where staying and changing are worth the same, the lower number comes first
        equal = (cost == changed) & (cuts == fewer)
        stay_at[i] = stays & ~(equal & (best[:, None] < np.arange(errors.shape[2])))
        total = errors[i] + np.where(stay_at[i], total, other)
        cuts = np.where(stay_at[i], cuts, fewer)
    out = np.zeros((n, series), np.int64)
    out[0] = np.lexsort((cuts, total + price * cuts), axis=1)[:, 0]
    for i in range(1, n):
        out[i] = np.where(stay_at[i - 1][every, out[i - 1]], out[i - 1], change_to[i - 1])
    return out


def _stretches(study_id: int, x: np.ndarray, y: np.ndarray, values: np.ndarray, usable: np.ndarray, price: float) -> list[tuple]:
    """Rows of the series of one study that need more than one stretch."""
    with np.errstate(invalid="ignore"):
        errors = np.square(y[:, :, None] - values[:, None, :])
    errors = np.where(np.isnan(errors), 0.0, errors)
    chosen = cheapest_split(np.where(usable, errors, np.inf), price)
    out = []
    for j, series in enumerate(SERIES):
        at = np.flatnonzero(~np.isnan(y[:, j]))
        path = chosen[at, j]
        starts = np.flatnonzero(np.diff(path, prepend=-1))
        if len(starts) > 1:
            for number, (a, b) in enumerate(zip(starts, [*starts[1:], len(at)], strict=True), 1):
                part, k = at[a:b], int(path[a])
                out.append((study_id, series, number, CANDIDATES[k], float(x[part[0]]), float(x[part[-1]]), b - a, float(errors[part, j, k].sum())))
    return out


def curve_switches(inputs: FitInputs, price: float = CUT_PRICE) -> DataFrame:
    """One row per stretch of every series whose cheapest split has two or more.

    Only finite series values at an x of the catalogue count.  Missing candidate values add nothing, and candidates
    without any value in the catalogue are left out.
    """
    usable = inputs.catalogue.groupBy("catalogue_id").agg(F.array(*[F.count(c) > 0 for c in CANDIDATES]).alias("usable"))
    aligned = lookup_join(aligned_rows(inputs), usable, "catalogue_id")
    missing = F.lit(float("nan"))
    rows = aligned.select(
        "study_id", "x", F.array(*[F.when(is_finite(f"_s{j}"), F.col(f"_s{j}")).otherwise(missing) for j in range(1, len(SERIES) + 1)]).alias("y"),
        F.array(*[F.coalesce(f"_c{k}", missing) for k in range(1, len(CANDIDATES) + 1)]).alias("values"), "usable")

    def split(table: pa.Table) -> list[tuple]:
        return _stretches(table["study_id"][0].as_py(), table["x"].to_numpy(), matrix(table["y"]), matrix(table["values"]),
                          matrix(table["usable"])[0], price)

    return map_owners(rows, "study_id", ["x"], split, STRETCHES)
