"""Labelling and fitting checked against plain-Python brute force on random small inputs."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from curvematch.functions.columns import SQRT2
from curvematch.operators.assign import label_points
from curvematch.operators.fit import fit_studies
from curvematch.operators.joins import materialize
from tests import builders as b

STUDY, CAT = 7, 70
GRID = [-1.0, -0.0, 0.5, 1.0]
VALUES = st.one_of(st.none(), st.just(float("nan")), st.sampled_from([0.0, 0.25, 0.5, 1.0, -1.0, 2.0]))
N_CANDS = 5


def _finite(v):
    return v is not None and not math.isnan(v) and not math.isinf(v)


def brute_label(cat: dict[float, list], model: dict[int, tuple[int, float]], x, y):
    """Nearest qualifying series by (delta, series number); None when nothing qualifies."""
    if not (_finite(x) and _finite(y)):
        return None, None
    row = cat.get(0.0 if x == 0 else x)
    if row is None:
        return None, None
    best = None
    for j in sorted(model):
        k, max_dev = model[j]
        v = row[k - 1]
        if v is None or math.isnan(v):
            continue
        delta = abs(y - v)
        if delta <= max_dev * SQRT2 and (best is None or delta < best[0]):
            best = (delta, k)
    if best is None:
        return None, None
    return f"y{best[1]}", round(best[0] * 1e6) / 1e6


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    cells=st.lists(st.lists(VALUES, min_size=N_CANDS, max_size=N_CANDS), min_size=len(GRID), max_size=len(GRID)),
    model=st.dictionaries(st.integers(1, 4), st.tuples(st.integers(1, N_CANDS), st.sampled_from([0.0, 0.1, 0.5, 1.0])),
                          max_size=4),
    pts=st.lists(st.tuples(st.sampled_from([-1.0, 0.0, -0.0, 0.5, 1.0, 3.0, None, float("nan")]),
                           st.one_of(VALUES, st.just(float("inf")))), min_size=1, max_size=12),
)
def test_labels_match_brute_force(spark, cells, model, pts):
    curves = {k: [cells[i][k - 1] for i in range(len(GRID))] for k in range(1, N_CANDS + 1)}
    cat_df = b.catalogue(spark, CAT, GRID, curves)
    row = [STUDY, CAT] + [model[j][0] if j in model else None for j in range(1, 5)] + \
        [model[j][1] * SQRT2 if j in model else None for j in range(1, 5)]
    schema = "study_id bigint, catalogue_id bigint, " + ", ".join(
        [f"cand_{j} int" for j in range(1, 5)] + [f"tol_{j} double" for j in range(1, 5)])
    model_df = materialize(spark.createDataFrame([tuple(row)], schema))
    points = b.points(spark, STUDY, pts)
    got = {r["point_id"]: (r["ideal_func_no"], r["delta_y"])
           for r in label_points(points, model_df, materialize(cat_df)).collect()}
    cat = {(0.0 if x == 0 else x): cells[i] for i, x in enumerate(GRID)}
    for i, (x, y) in enumerate(pts, 1):
        assert got[i] == brute_label(cat, model, x, y), (x, y)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    cells=st.lists(st.lists(st.one_of(st.none(), st.sampled_from([0.0, 1.0, 2.0, 3.5])), min_size=N_CANDS,
                            max_size=N_CANDS), min_size=len(GRID), max_size=len(GRID)),
    series=st.lists(st.one_of(st.none(), st.sampled_from([0.0, 0.5, 1.0, 3.0])), min_size=len(GRID),
                    max_size=len(GRID)),
)
def test_best_fit_matches_brute_force(spark, cells, series):
    curves = {k: [cells[i][k - 1] for i in range(len(GRID))] for k in range(1, N_CANDS + 1)}
    cat_df = b.catalogue(spark, CAT, GRID, curves)
    train = b.training(spark, STUDY, GRID, {1: series})
    row = {r["series"]: r for r in fit_studies(b.studies(spark, {STUDY: CAT}), train, cat_df)
           .best_fit().collect()}["y1"]
    scored = []
    for k in range(1, N_CANDS + 1):
        res = [series[i] - cells[i][k - 1] for i in range(len(GRID))
               if series[i] is not None and cells[i][k - 1] is not None]
        if res:
            scored.append((sum(r * r for r in res), k, max(abs(r) for r in res), len(res)))
    if not scored:
        assert row["candidate"] is None
    else:
        sse, k, dev, n = min(scored)
        assert (row["candidate"], row["n_overlap"]) == (f"y{k}", n)
        assert math.isclose(row["sse"], sse, abs_tol=1e-12) and math.isclose(row["max_dev"], dev, abs_tol=1e-12)
