"""Labels of past fits, series that change curve and shifted grids, against direct computations on small tables."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random

import numpy as np
import pytest

from curvematch.operators import in_force, shifts, switches
from curvematch.operators.fit import prepare_inputs
from curvematch.plans import history
from tests import builders as b
from tests.conftest import assert_same_rows, duck

CHANGES = "change_id long, study_id long, x double, y1 double, y2 double, y3 double, y4 double, received_at timestamp"
HOUR = dt.timedelta(hours=1)


def direct_labels(curves, training, changes, fits, points):
    """Expected (fit_id, delta_y, ideal_func_no) of each point of study 1, whose catalogue is ``curves``: {x: [values]}."""
    out = []
    for x, y, observed in points:
        stored = [(at, fit) for fit, at in fits if at is not None and at <= observed]
        if not stored:
            out.append((None, None, None))
            continue
        at, fit = max(stored)
        rows = dict(training)
        for _, cx, value, _ in sorted((c for c in changes if c[3] <= at), key=lambda c: (c[3], c[0])):
            rows[cx] = value
        shared = [cx for cx, value in rows.items() if cx in curves and value is not None]
        sse = [sum((rows[cx] - curves[cx][k]) ** 2 for cx in shared) for k in range(3)]
        best = sse.index(min(sse))
        band = max(abs(rows[cx] - curves[cx][best]) for cx in shared) * math.sqrt(2)
        away = abs(y - curves[x][best]) if x in curves else math.inf
        out.append((fit, round(away, 6), f"y{best + 1}") if away <= band else (fit, None, None))
    return out


def test_each_reading_gets_the_label_of_its_time(spark):
    draw = random.Random(3)
    xs = [k / 2 for k in range(12)]
    curves = {x: [x, 10 - x, math.sin(x)] for x in xs}
    training = {x: curves[x][0] + draw.uniform(-1, 1) for x in xs}
    fits = [(10, b.T0 + 5 * HOUR), (11, b.T0 + 900 * HOUR), (12, b.T0 + 900 * HOUR), (9, b.T0 + 2500 * HOUR), (13, None), (14, b.T0 + 2501 * HOUR)]
    changes = [(k, x, curves[x][1] + draw.uniform(-1, 1), b.T0 + 900 * HOUR) for k, x in enumerate(xs)]
    changes += [(50 + k, x, curves[x][2] + draw.uniform(-1, 1) if k % 2 else None, b.T0 + 2000 * HOUR) for k, x in enumerate(xs)]
    points = [(draw.choice([*xs, 0.25]), draw.uniform(-2, 11), b.T0 + draw.choice([0, 5, 6, 899, 900, 901, 2499, 2500, 2501, 4000]) * HOUR)
              for _ in range(300)]
    rows = [(i, 1, x, y, at, b.T0 + i * HOUR, None, None) for i, (x, y, at) in enumerate(points)] + [(999, 2, 0.0, 0.0, b.T0 + 9 * HOUR, b.T0, None, None)]
    found = in_force.labels_in_force(
        b.studies(spark, {1: 7, 2: 7}), b.training(spark, 1, xs, {1: [training[x] for x in xs]}),
        spark.createDataFrame([(k, 1, x, y, None, None, None, at) for k, x, y, at in changes], CHANGES),
        spark.createDataFrame([(f, 1, at) for f, at in fits], "fit_id long, study_id long, stored_at timestamp"),
        b.catalogue(spark, 7, xs, {k: [curves[x][k - 1] for x in xs] for k in (1, 2, 3)}), spark.createDataFrame(rows, b.POINTS))
    got = {r.point_id: (r.fit_id, r.delta_y, r.ideal_func_no) for r in found.collect()}
    assert got.pop(999) == (None, None, None)
    for i, right in enumerate(direct_labels(curves, training, changes, fits, points)):
        assert got[i] == (right[0], pytest.approx(right[1]), right[2]), i
    assert len({g[0] for g in got.values()}) == 5 and len({g[2] for g in got.values()}) == 4


# The stored fit in force at each reading, stated directly.
FIT_IN_FORCE_SQL = """
SELECT p.point_id, p.received_at, r.fit_id
FROM test_points p LEFT JOIN (
  SELECT study_id, stored_at, max(fit_id) AS fit_id,
         lead(stored_at) OVER (PARTITION BY study_id ORDER BY stored_at) AS next_at
  FROM fit_runs WHERE stored_at IS NOT NULL GROUP BY study_id, stored_at
) r ON r.study_id = p.study_id AND r.stored_at <= p.observed_at AND (r.next_at IS NULL OR p.observed_at < r.next_at)
"""


def test_fit_in_force_of_every_reading(spark, odd):
    assert_same_rows(history.labels_in_force(spark, odd).select("point_id", "received_at", "fit_id"), duck(odd, FIT_IN_FORCE_SQL))


def tried_splits(errors, price):
    """The best split of one series by trying all of them; small whole numbers, so that ties are exact."""
    n, candidates = errors.shape
    cost = lambda path: (sum(errors[i, k] for i, k in enumerate(path)) + price * (c := sum(a != b for a, b in itertools.pairwise(path))), c, path)
    return min(cost(path) for path in itertools.product(range(candidates), repeat=n))[2]


def test_cheapest_split_equals_search():
    draw = np.random.default_rng(1)
    for _ in range(150):
        errors = draw.choice([0.0, 0.0, 1.0, 2.0, 6.0], size=(draw.integers(1, 7), 2, 3))
        if draw.random() < 0.3:
            errors[:, :, draw.integers(3)] = np.inf
        found = switches.cheapest_split(errors, 3.0)
        for j in range(2):
            assert tuple(found[:, j]) == tried_splits(errors[:, j], 3.0)


def test_planted_switch(spark):
    xs = [k / 4 for k in range(80)]
    curves = {1: [0.0] * 80, 2: [5.0] * 80, 4: [5.0] * 79 + [None]}
    moved = [0.0] * 30 + [None] + [5.0] * 20 + [float("inf")] + [0.0] * 28
    training = b.training(spark, 1, xs, {1: moved, 2: [5.5] * 80}).unionByName(b.training(spark, 2, [1.0], {1: [0.0]}))
    studies = b.studies(spark, {1: 7, 2: 7, 3: None})
    found = switches.curve_switches(prepare_inputs(studies, training, b.catalogue(spark, 7, xs, curves))).orderBy("stretch_no").collect()
    assert [tuple(r) for r in found] == [
        (1, "y1", 1, "y1", 0.0, xs[29], 30, 0.0), (1, "y1", 2, "y2", xs[31], xs[50], 20, 0.0), (1, "y1", 3, "y1", xs[52], xs[79], 28, 0.0)]


def direct_shift(xs, grid, rows, curves):
    """Best (shift, repaired) of one study by trying every shift, in ten-thousandths."""
    at, on = [int(np.rint(x * 10_000)) for x in xs], {int(np.rint(g * 10_000)): g for g in grid}
    widest = max(np.diff(sorted(on)))
    found = []
    for shift in range(-widest + 1, widest):
        met = [(on[a + shift], y) for a, y in zip(at, rows, strict=True) if a + shift in on]
        error = min(sum((y - curves[g][k]) ** 2 for g, y in met) for k in range(3)) if met else math.inf
        found.append((-len(met), error, abs(shift), shift))
    best = min(found)
    return best[3] / 10_000, -best[0]


def test_best_shift_equals_search(spark):
    draw = random.Random(8)
    grid = [0.1 * k for k in range(40)] + [4.3]
    curves = {g: [math.sin(3 * g), g, 2 - g] for g in grid}
    ways = {1: 0.05, 2: -0.05, 3: 0.0123, 4: 0.0, 5: 0.2, 6: 0.00004}
    studies, rows, right = {}, None, {}
    for study, off in ways.items():
        part = sorted(draw.sample(grid[5:35], 20))
        xs, ys = [g + off for g in part], [curves[g][0] + draw.uniform(-0.01, 0.01) for g in part]
        studies[study] = 7
        one = b.training(spark, study, xs, {1: ys})
        rows = one if rows is None else rows.unionByName(one)
        exact = sum(x in curves for x in xs)
        shift, repaired = direct_shift(xs, grid, ys, curves)
        if repaired > exact:
            right[study] = (pytest.approx(shift), 20, exact, repaired)
    catalogue = b.catalogue(spark, 7, grid, {k + 1: [curves[g][k] for g in grid] for k in range(3)})
    table = b.studies(spark, studies)
    found = shifts.find_shifts(prepare_inputs(table, rows, catalogue), table, rows, catalogue)
    assert {r.study_id: tuple(r)[1:] for r in found.report.collect()} == right
    assert {1, 2, 3, 6} <= set(right) and 4 not in right
    fixed = found.training.collect()
    assert len(fixed) == sum(r[3] for r in right.values()) and all(r.x in curves for r in fixed)
