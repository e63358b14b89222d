"""The most similar series against a comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from curvematch.operators.shapes import series_shapes, similar_series
from tests import builders as b


def studies(spark, count: int):
    """Noisy waves of a few kinds on grids of different lengths, some of them copies at another scale."""
    draw = np.random.default_rng(4)
    rows = []
    for study in range(1, count + 1):
        x = np.sort(draw.choice(np.linspace(-9, 9, 181), draw.integers(20, 120), replace=False))
        waves = [np.sin(x * draw.integers(1, 6)) + draw.normal(0, 0.05, len(x)) for _ in range(4)]
        rows += [(study, float(a), *map(float, v)) for a, *v in zip(x, *waves, strict=True)]
    first = [r for r in rows if r[0] == 1]
    rows += [(count + 1, x, *[3 * v - 7 for v in values]) for _, x, *values in first] + [(count + 2, *r[1:]) for r in first]
    rows += first[:4] + [(900, 0.0, 1.0, 2.0, None, None), (900, 1.0, 1.0, float("nan"), 2.0, None), (901, 0.0, 1.0, 2.0, 3.0, 4.0),
                         (901, 0.0, 2.0, 2.0, 3.0, 4.0), (901, 1.0, 5.0, 6.0, 7.0, 8.0), (902, None, 1.0, 2.0, 3.0, 4.0)]
    return spark.createDataFrame(rows, b.TRAINING)


@pytest.mark.parametrize(("pivots", "ring_rows"), [(1000, 500), (5, 7)])
def test_nearest_equals_all_pairs(spark, pivots, ring_rows):
    table = studies(spark, 40)
    shapes = {r.series_id: np.array(r.shape) for r in series_shapes(table).collect()}
    assert len(shapes) == 42 * 4
    right = {}
    for one, a in shapes.items():
        found = min((round(float(np.sqrt(np.square(a - c).mean())), 6), other) for other, c in shapes.items() if other // 4 != one // 4)
        right[one // 4, f"y{one % 4 + 1}"] = (found[1] // 4, f"y{found[1] % 4 + 1}", pytest.approx(found[0], abs=2e-6))
    got = {(r.study_id, r.series): tuple(r)[2:] for r in similar_series(table, pivots, ring_rows).collect()}
    assert got == right
    assert got[41, "y2"] == (1, "y2", 0) and got[1, "y2"] == (41, "y2", 0)


def test_one_study_has_no_neighbour(spark):
    assert similar_series(studies(spark, 3).where("study_id = 2")).count() == 0
    assert similar_series(studies(spark, 1).limit(0)).count() == 0


def test_comparing_pairs_shuffles_no_shapes(spark):
    plan = similar_series(studies(spark, 3))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan[plan.index("CartesianProduct"):]
