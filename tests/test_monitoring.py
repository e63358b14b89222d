"""Instrument errors, sessions, the match cube and stored quantiles, against direct computations."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from curvematch.operators import assign_sql, summaries
from curvematch.operators.bias import instrument_bias
from curvematch.operators.sessions import minute_sums, sessions
from curvematch.plans import monitoring
from tests import builders as b
from tests.conftest import assert_same_rows, duck


def test_bias_equals_least_squares(spark):
    draw = random.Random(5)
    names, alone = [f"rig-{k}" for k in range(9)], ("solo", 99)
    # two groups of instruments that share no study, and one instrument by itself
    pairs = [(i, s) for i in range(9) for s in range(12) if draw.random() < 0.3 and (i < 5) == (s < 7)] + [(i, 0) for i in range(5)] + [(i, 11) for i in range(5, 9)]
    rows = [(names[i], s, draw.gauss(i / 3 - s, 0.2)) for i, s in pairs for _ in range(draw.randint(1, 40))]
    table = spark.createDataFrame([*rows, (*alone, 5.0)], "instrument string, study_id long, error double")
    found = {r.instrument: r for r in instrument_bias(table).collect()}
    matrix = np.zeros((len(rows), 21))
    for k, (name, s, _) in enumerate(rows):
        matrix[k, names.index(name)] = matrix[k, 9 + s] = 1
    direct = np.linalg.lstsq(matrix, np.array([r[2] for r in rows]), rcond=None)[0][:9]
    n = np.array([sum(r[0] == name for r in rows) for name in names])
    for group in (slice(0, 5), slice(5, 9)):
        direct[group] -= (n[group] * direct[group]).sum() / n[group].sum()
    assert [found[name].bias for name in names] == pytest.approx(list(direct), abs=1e-10)
    assert [found[name].n_points for name in names] == list(n) and found["solo"].bias is None
    assert instrument_bias(table.limit(0)).count() == 0


def test_errors_are_signed_and_of_the_latest_delivery(spark):
    class Tables:
        studies = b.studies(spark, {1: 7})
        ideal_curves = b.catalogue(spark, 7, [0.0, 1.0], {1: [2.0, 3.0]})
        training_series = b.training(spark, 1, [0.0, 1.0], {2: [2.5, 3.0]})
        test_points = b.points(spark, 1, [(0.0, 1.75), (1.0, 3.5), (1.0, 9.0), (0.5, 3.0)]).withColumn("source", F.lit(" Rig "))
        test_points = test_points.unionByName(test_points.where("point_id = 1").withColumns({"received_at": F.expr("received_at + interval 1 day"), "y": F.lit(2.25)}))

    found = sorted(map(tuple, monitoring.reading_errors(monitoring.StudyRun(Tables)).collect()))
    assert found == [("rig", 1, 0.25), ("rig", 1, 0.5)]


def test_sessions_split_at_an_hour_and_merge_when_a_reading_comes_late(spark):
    at = lambda minutes: b.T0 + dt.timedelta(minutes=minutes)
    rows = [(1, at(0), "A ", "y1"), (1, at(59.99), "a", None), (1, at(119.99), "a", "y1"), (1, at(5), None, None), (1, at(7), " ", None), (2, at(0), "a", None)]
    schema = "study_id long, observed_at timestamp, source string, ideal_func_no string"
    early = minute_sums(spark.createDataFrame(rows, schema))
    spans = lambda found: sorted((r.study_id, r.instrument or "", r.session_start, r.session_end, r.n_points, r.matched) for r in found.collect())
    assert spans(sessions(early)) == [(1, "", at(5), at(7), 2, 0), (1, "a", at(0), at(59.99), 2, 1), (1, "a", at(119.99), at(119.99), 1, 1), (2, "a", at(0), at(0), 1, 0)]
    late = minute_sums(spark.createDataFrame([(1, at(80), "a", "y1")], schema))
    assert spans(sessions(early.unionByName(late)))[1] == (1, "a", at(0), at(119.99), 4, 3)


def test_batch_sessions_match_plain_sql(spark, odd):
    assert_same_rows(monitoring.batch_sessions(spark, odd), duck(odd, assign_sql.INSTRUMENT_SESSIONS_SQL))


def test_match_cube_matches_plain_sql(spark, odd):
    assert_same_rows(monitoring.match_cube(spark, odd), duck(odd, assign_sql.MATCH_CUBE_SQL))


def test_stored_quantiles(spark, tmp_path):
    draw = random.Random(2)
    days = [dt.datetime(2026, 3, 30, 12) + dt.timedelta(days=k) for k in range(6)]
    rows = [(s, draw.choice(days), draw.choice([0.0, 0.5, draw.random()])) for s in (1, 2, 2, 2) for _ in range(4000)] + [(3, days[0], 0.25), (3, days[0], None)]
    schema = "study_id long, observed_at timestamp, delta_y double"
    folder, month = str(tmp_path / "days"), F.trunc("day", "month").alias("month")

    def check(rows):
        found = {(r.study_id, r.month): r for r in summaries.stored_quantiles(spark, folder, month).collect()}
        groups = {}
        for study, at, delta in rows:
            if delta is not None:
                groups.setdefault((study, at.date().replace(day=1)), []).append(delta)
        assert set(found) == set(groups)
        for key, values in groups.items():
            values, slack = sorted(values), max(1, 0.01 * len(values))
            assert found[key].n_assigned == len(values)
            for q, got in ((0.5, found[key].p50), (0.9, found[key].p90), (0.99, found[key].p99)):
                rank = math.ceil(q * len(values))
                held = [i for i, v in enumerate(values, 1) if v == got]
                assert held and held[0] - slack <= rank <= held[-1] + slack

    summaries.store_days(summaries.daily_deviations(spark.createDataFrame(rows, schema)), folder)
    check(rows)
    # late readings change one day; only that day is summed up and stored again
    rows += [(1, days[3], 0.9 + draw.random() / 10) for _ in range(3000)]
    summaries.store_days(summaries.daily_deviations(spark.createDataFrame([r for r in rows if r[1] == days[3]], schema)), folder)
    check(rows)
