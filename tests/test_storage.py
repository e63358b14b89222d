"""Stored tables: replace semantics, binding by name, per-group ids, merges."""

from __future__ import annotations

import datetime as dt
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from curvematch.operators.numbering import number_within
from curvematch.plans.upsert import PointResults
from curvematch.sources.merged import MergedTable
from curvematch.sources.storage import SchemaMismatch, TableStore

T0 = dt.datetime(2026, 3, 1)


def _results(spark, rows):
    return spark.createDataFrame(rows, "study_id bigint, id bigint, point_id bigint, received_at timestamp, "
                                       "x double, y double, delta_y double, ideal_func_no string")


def test_replace_twice_keeps_second_write_bound_by_name(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-"))
    store.replace("test_results", _results(spark, [(1, 1, 10, T0, 0.0, 0.0, 0.0, "y1")]))
    second = _results(spark, [(2, 1, 20, T0, 1.0, 1.0, None, None), (2, 2, 21, T0, 2.0, 2.0, 0.5, "y3")])
    store.replace("test_results", second.select(*reversed(second.columns)))
    got = sorted((r["study_id"], r["id"], r["point_id"]) for r in store.read("test_results").collect())
    assert got == [(2, 1, 20), (2, 2, 21)]


def test_unknown_columns_fail_and_omitted_ones_are_null(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-"))
    with pytest.raises(SchemaMismatch):
        store.replace("test_results", _results(spark, []).withColumn("bogus", F.lit(1)))
    partial = spark.createDataFrame([(1, 1, 5)], "study_id bigint, id bigint, point_id bigint")
    store.replace("test_results", partial)
    row = store.read("test_results").first()
    assert row["point_id"] == 5 and row["ideal_func_no"] is None


def test_partition_replace_leaves_other_studies(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-"))
    store.replace("test_results", _results(spark, [
        (1, 1, 10, T0, 0.0, 0.0, 0.0, "y1"), (2, 1, 20, T0, 0.0, 0.0, 0.0, "y2")]))
    store.replace_partition("test_results", 1, _results(spark, [(1, 1, 11, T0, 5.0, 5.0, None, None)]))
    got = sorted((r["study_id"], r["point_id"]) for r in store.read("test_results").collect())
    assert got == [(1, 11), (2, 20)]
    store.replace_partition("test_results", 1, _results(spark, []))
    assert [r["point_id"] for r in store.read("test_results").collect()] == [20]


def test_ids_match_a_single_window_even_when_groups_are_split(spark):
    rows = [(g, float(v % 7) if v % 11 else None, float(v % 5)) for g in (1, 2, 3) for v in range(200 * g)]
    rows += [(2, float("nan"), 1.0), (2, float("nan"), 1.0), (None, 1.0, 1.0)]
    df = spark.createDataFrame(rows, "g bigint, a double, b double")
    brute = df.withColumn("id", F.row_number().over(
        Window.partitionBy("g").orderBy(F.col("a").asc_nulls_first(), F.col("b").asc_nulls_first())))
    for limit in (50, 10_000):
        got = number_within(df, "g", ["a", "b"], max_group_rows=limit)
        assert got.select("g", "a", "b", "id").exceptAll(brute.select("g", "a", "b", "id")).count() == 0
        assert got.count() == df.count()


def test_a_frequent_first_key_is_still_split(spark):
    df = spark.createDataFrame([(1, 5.0 if v % 10 else 1.0, float(v)) for v in range(600)], "g bigint, a double, b double")
    got = number_within(df, "g", ["a", "b"], max_group_rows=50)
    ranked = [(r["a"], r["b"]) for r in sorted(got.collect(), key=lambda r: r["id"])]
    assert ranked == sorted(ranked) and sorted(r["id"] for r in got.collect()) == list(range(1, 601))
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("_chunk1") and plan.count("_chunk2")


def test_ids_take_one_shuffle_without_a_large_group(spark):
    df = spark.range(100).selectExpr("id % 3 as g", "cast(id as double) as a")
    plan = number_within(df, "g", ["a"])._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan and plan.count("Window") == 1


def _deliveries(spark, rows):
    return spark.createDataFrame(rows, "point_id bigint, received_at timestamp, study_id bigint, x double, "
                                       "y double, delta_y double, ideal_func_no string")


def test_merge_keeps_latest_delivery_in_any_batch_order(spark):
    d1 = [(1, T0, 1, 0.0, 1.0, 0.1, "y1"), (2, T0, 1, 0.0, 2.0, None, None)]
    d2 = [(1, T0 + dt.timedelta(hours=1), 1, 0.0, 1.5, 0.2, "y2"), (1, T0, 1, 0.0, 1.0, 0.1, "y1")]
    finals = []
    for order in ([d1, d2], [d2, d1], [d1 + d2]):
        table = PointResults(spark, tempfile.mkdtemp(prefix="merge-"))
        for batch in order:
            table.merge(_deliveries(spark, batch))
        table.merge(_deliveries(spark, d1))
        finals.append(sorted(tuple(r) for r in table.read().collect()))
    assert finals[0] == finals[1] == finals[2]
    assert {r[0]: r[6] for r in finals[0]} == {1: "y2", 2: None}


def test_keyed_table_batch_rows_replace_stored_ones(spark):
    schema = "study_id bigint, window_start timestamp, n_points bigint, matched bigint"
    table = MergedTable(spark, tempfile.mkdtemp(prefix="keyed-") + "/counts", spark.createDataFrame([], schema).schema,
                        ["study_id", "window_start"])
    assert table.read().count() == 0
    first = spark.createDataFrame([(1, T0, 2, 1), (2, T0, 5, 5)], schema)
    table.merge(first, 0)
    table.merge(spark.createDataFrame([(1, T0, 4, 2)], schema), 1)
    table.merge(first, 0)  # a replay does not bring old totals back
    rows = sorted((r["study_id"], r["n_points"], r["matched"]) for r in table.read().collect())
    assert rows == [(1, 4, 2), (2, 5, 5)]


def test_compacted_table_goes_on_with_later_batches(spark):
    table = PointResults(spark, tempfile.mkdtemp(prefix="merge-"))
    rows = lambda n, y, hours: _deliveries(spark, [(i, T0 + dt.timedelta(hours=hours), 1, 0.0, y, None, None) for i in range(n)])
    table.merge(rows(20, 1.0, 1), 0)
    table.merge(rows(10, 2.0, 2), 1)
    before = sorted(map(tuple, table.read().select("point_id", "y").collect()))
    table.compact()
    assert sorted(map(tuple, table.read().select("point_id", "y").collect())) == before
    table.merge(rows(20, 1.0, 1), 0)
    table.merge(rows(5, 3.0, 3), 2)
    table.merge(rows(25, 0.0, 0), 3)  # late deliveries only fill gaps
    assert sorted(r["y"] for r in table.read().collect()) == [0.0] * 5 + [1.0] * 10 + [2.0] * 5 + [3.0] * 5
    table.compact()
    assert table.read().count() == 25


def test_sql_reads_what_was_stored_earlier(spark):
    root = tempfile.mkdtemp(prefix="store-")
    TableStore(spark, root).replace("test_results", _results(
        spark, [(1, 1, 10, T0, 0.0, 0.0, 0.0, "y1"), (1, 2, 11, T0, 0.0, 9.0, None, None), (2, 1, 12, T0, 0.0, 0.0, 0.5, "y3")]))
    got = TableStore(spark, root).sql("SELECT study_id, COUNT(ideal_func_no) FROM test_results GROUP BY study_id")
    assert sorted(map(tuple, got.collect())) == [(1, 1), (2, 1)]


def test_second_write_leaves_one_version_that_any_reader_can_read(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-"))
    store.replace("test_results", _results(spark, [(1, 1, 10, T0, 0.0, 0.0, 0.0, "y1"), (2, 1, 11, T0, 0.0, 9.0, None, None)]))
    store.replace("test_results", _results(spark, [(3, 1, 12, T0, 0.0, 0.0, 0.5, "y3")]))
    folder = store.location("test_results").rsplit("/", 1)[0]
    assert [r["study_id"] for r in spark.read.parquet(folder).collect()] == [3]


def test_rows_of_a_study_spread_over_tasks_share_a_file(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    rows = spark.range(0, 400, 1, 8).selectExpr("id % 5 AS study_id", "id AS point_id")
    files = list(Path(store.replace("test_results", rows)).glob("study_id=*/*.parquet"))
    assert len(files) == 5 and store.read("test_results").count() == 400


def _folders(spark, count: int) -> TableStore:
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-"))
    rows = spark.range(count).select(F.col("id").alias("study_id"), F.lit(1).alias("id"), (F.col("id") * 10).alias("point_id"))
    store.replace("test_results", rows)
    return store


def test_many_partition_folders_are_listed_in_few_tasks(spark):
    count = 5 * spark.sparkContext.defaultParallelism
    store = _folders(spark, count)
    spark.sparkContext.setJobGroup("listing", "list folders")
    try:
        stored = store.read("test_results")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    stages = [s for j in tracker.getJobIdsForGroup("listing") for s in tracker.getJobInfo(j).stageIds]
    assert 0 < sum(tracker.getStageInfo(s).numTasks for s in stages) < count
    assert stored.count() == count


def test_one_partition_is_read_without_the_others(spark):
    store = _folders(spark, 3)
    one = store.read_partition("test_results", 2)
    assert [(r.study_id, r.point_id) for r in one.collect()] == [(2, 20)] and len(one.inputFiles()) == 1
    assert store.read_partition("test_results", 9).count() == 0


def test_sql_takes_tables_that_were_read_already(spark):
    store = _folders(spark, 3)
    known = {"test_results": store.read("test_results").where("study_id > 0")}
    assert store.sql("SELECT COUNT(*) AS n FROM test_results", known).first().n == 2
