"""Physical plans: no Python in the hot path, no cross products, points not shuffled for labelling."""

from __future__ import annotations

from pyspark.sql import functions as F

from curvematch.operators.assign import label_points, tolerance_bands
from curvematch.operators.fit import fit_studies
from curvematch.operators.joins import MAX_BROADCAST_BYTES, Materialized, lookup_join, row_bytes
from curvematch.plans.batch import numbered_results
from curvematch.plans.pipeline import StudyRun
from curvematch.plans import refresh
from curvematch.plans import table_jobs as jobs
from curvematch.sources.tables import load_tables
from tests import builders as b


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_labelling_broadcasts_lookups_and_never_shuffles_points(spark, sf0001):
    run = StudyRun(load_tables(spark, sf0001))
    plan = _plan(run.assignments())
    assert "BroadcastHashJoin" in plan
    assert "Exchange" not in plan.replace("BroadcastExchange", "")
    for marker in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert marker not in plan


def test_numbered_results_label_each_point_once(spark, sf0001):
    run = StudyRun(load_tables(spark, sf0001))
    calls = []
    plan = _plan(numbered_results(run.tables.test_points, lambda rows: calls.append(rows) or run.labelled(rows)))
    assert len(calls) == 1 and plan.count("test_points.parquet") == 1 and plan.count("BroadcastHashJoin") == 2


def test_reports_have_no_python_or_cross_products(spark, sf0001):
    for job in (jobs.sse_scores, jobs.study_match_summary, jobs.tolerance_factor_sweep,
                jobs.point_quarantine, jobs.csv_scan, jobs.submission_quarantine):
        plan = _plan(job(spark, sf0001))
        for marker in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct"):
            assert marker not in plan, (job.__name__, marker)


def test_residuals_stack_series_before_candidates(spark, sf0001):
    plan = jobs.aligned_residuals(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("inline(") == 2


def test_scan_prunes_columns(spark, sf0001):
    plan = _plan(jobs.late_points_report(spark, sf0001))
    assert "ReadSchema: struct<study_id:bigint,observed_at:timestamp,received_at:timestamp>" in plan


def test_one_output_row_per_point_and_factor_monotone(spark, sf0001):
    t = load_tables(spark, sf0001)
    n = t.test_points.count()
    assert jobs.assign_points(spark, sf0001).count() == n
    sweep = {(r["study_id"], r["factor"]): r["matched"] for r in jobs.tolerance_factor_sweep(spark, sf0001).collect()}
    for study in {s for s, _ in sweep}:
        counts = [sweep[(study, f)] for f in sorted(f for s, f in sweep if s == study)]
        assert counts == sorted(counts)


def test_labels_do_not_depend_on_partitioning(spark, sf0001):
    run = StudyRun(load_tables(spark, sf0001))
    base = run.assignments()
    shuffled = run.assignments(run.tables.test_points.repartition(7, "x"))
    assert base.exceptAll(shuffled).count() == 0 and shuffled.exceptAll(base).count() == 0


def test_shuffle_path_above_the_broadcast_bound_gives_the_same_labels(spark, sf0001):
    run = StudyRun(load_tables(spark, sf0001))
    broadcast = run.assignments()
    expected = broadcast.collect()
    keys = ["curvematch.maxBroadcastBytes", "spark.sql.autoBroadcastJoinThreshold",
            "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    old = {k: spark.conf.get(k, None) for k in keys}
    try:
        for k in keys:
            spark.conf.set(k, "0" if k.startswith("curvematch") else "-1")
        shuffled = run.assignments()
        plan = _plan(shuffled)
        assert "BroadcastHashJoin" not in plan and "SortMergeJoin" in plan
        got = shuffled.collect()
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert sorted(repr(tuple(r)) for r in got) == sorted(repr(tuple(r)) for r in expected)


def test_series_of_one_catalogue_spread_over_tasks(spark):
    xs, ids = [0.0, 1.0, 2.0], range(1, 41)
    series = b.training(spark, 1, xs, {1: xs}).drop("study_id")
    training = series.crossJoin(spark.createDataFrame([(i,) for i in ids], "study_id long"))
    fit = fit_studies(b.studies(spark, dict.fromkeys(ids, 7)), training, b.catalogue(spark, 7, xs, {1: xs, 2: [5.0, 5.0, 5.0]}))
    changed = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    old = {k: spark.conf.get(k) for k in changed}
    try:
        for k, v in changed.items():
            spark.conf.set(k, v)
        rows = tolerance_bands(fit, series_per_part=2).withColumn("task", F.spark_partition_id()).collect()
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
    assert sorted((r.study_id, r.x, r.y_hat) for r in rows) == [(i, x, x) for i in ids for x in xs]
    assert len({r.task for r in rows}) > 1


def test_broadcasts_are_decided_by_bytes(spark):
    big = spark.range(10).withColumnRenamed("id", "catalogue_id")
    wide = b.catalogue(spark, 7, [0.0], {})
    limit = MAX_BROADCAST_BYTES // row_bytes(wide)
    assert limit < 500_000
    hinted = lambda rows: "rightHint" in lookup_join(
        big, wide, "catalogue_id", lookup_rows=rows)._jdf.queryExecution().optimizedPlan().toString()
    assert hinted(limit) and not hinted(limit + 1)


def test_catalogues_sent_by_one_job_stay_small(spark, sf0001):
    catalogue = load_tables(spark, sf0001).ideal_curves
    # 150,000 catalogue rows, four times
    assert 150_000 * row_bytes(catalogue) > MAX_BROADCAST_BYTES and 4 * MAX_BROADCAST_BYTES < 200_000_000


def test_a_lookup_above_the_bound_is_never_broadcast(spark):
    rows = spark.range(10)  # looks small to the planner
    joined = lookup_join(rows, spark.range(5), "id", lookup_rows=1_000_000_000)
    assert joined.count() == 5 and "Broadcast" not in _plan(joined)


def test_fits_are_compared_without_broadcasting_rows_of_series(spark, sf0001):
    impact = refresh.refit_impact(spark, sf0001)
    impact.collect()  # joins are settled while they run
    plan = _plan(impact)
    keys = [line.split("BroadcastHashJoin")[1].split("]")[0] for line in plan.splitlines() if "BroadcastHashJoin" in line]
    assert keys and not any("series#" in k for k in keys)


def test_stored_results_keep_a_large_catalogue_out_of_the_driver(spark, sf0001):
    run = StudyRun(load_tables(spark, sf0001))
    # small to the planner, but counted as too large to broadcast
    catalogue = Materialized(run.catalogue.df, 1_000_000_000)
    rows = numbered_results(run.tables.test_points, lambda points: label_points(points, run.model, catalogue))
    stored = rows.collect()  # joins are settled while they run
    joins = [line for line in _plan(rows).splitlines() if "BroadcastHashJoin" in line]
    assert joins and not any("_catalogue_id#" in line.split("]")[0] for line in joins)
    usual = numbered_results(run.tables.test_points, run.labelled).collect()
    assert sorted(map(str, stored)) == sorted(map(str, usual))  # as text, since NaN differs from itself
