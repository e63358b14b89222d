"""Loading plain CSV inputs and running the whole job on them (files are made up for the test)."""

from __future__ import annotations

import math
import os
import tempfile

import pytest

from curvematch.plans.files_job import run_files
from curvematch.sources.csv_files import DataLoadError, load_csv


def _write(folder, name, lines):
    path = os.path.join(folder, name)
    with open(path, "w") as fh:
        fh.write("\n".join(lines) + ("\n" if lines else ""))
    return path


def test_columns_bind_by_name_and_tokens_are_null(spark):
    d = tempfile.mkdtemp(prefix="csv-")
    path = _write(d, "test.csv", ["y,x,comment", "2.5,1,ok", "NA,2,", "inf,3,x"])
    rows = sorted(load_csv(spark, path, "test").collect(), key=lambda r: r["x"])
    assert [(r["x"], r["y"]) for r in rows] == [(1.0, 2.5), (2.0, None), (3.0, math.inf)]


@pytest.mark.parametrize("lines,message", [
    ([], "empty"),
    (["x,y"], "no data rows"),
    (["x,y1"], "lacks required columns: y2, y3, y4"),
    (["x,y", "1,abc"], "non-numeric"),
    (["x,y", "1,2,3"], "malformed"),
    (["x,y", "1"], "malformed"),
])
def test_unusable_files_raise_at_load(spark, lines, message):
    d = tempfile.mkdtemp(prefix="csv-")
    role = "train" if lines == ["x,y1"] else "test"
    with pytest.raises(DataLoadError, match=message):
        load_csv(spark, _write(d, "f.csv", lines), role)


def test_missing_path_raises(spark):
    with pytest.raises(DataLoadError):
        load_csv(spark, "/nonexistent/nowhere.csv", "test")


def test_whole_job_on_files(spark):
    d = tempfile.mkdtemp(prefix="csv-")
    xs = [0.0, 1.0, 2.0, 3.0]
    train = ["x,y1,y2,y3,y4"] + [f"{x},{x + 0.1},{x * x},{2 * x},{-x}" for x in xs]
    ideal = ["x," + ",".join(f"y{k}" for k in range(1, 51))] + [
        f"{x}," + ",".join(str(k * x) for k in range(1, 51)) for x in xs]
    test = ["x,y", "1,1.05", "2,40", "9,1"]
    result = run_files(spark, _write(d, "train.csv", train), _write(d, "ideal.csv", ideal),
                       _write(d, "test.csv", test), os.path.join(d, "out"))
    chosen = {r["series"]: r["candidate"] for r in result.fit.best_fit().collect()}
    assert chosen["y1"] == "y1" and chosen["y3"] == "y2"
    summary = result.summary.first()
    assert (summary["total"], summary["matched"], summary["unmatched"]) == (3, 1, 2)
    stored = result.store.read("test_results").collect()
    assert sorted(r["id"] for r in stored) == [1, 2, 3]


@pytest.mark.parametrize("row", ["5", "5,6,note,7"])
def test_row_of_wrong_length_is_refused_beside_extra_columns(spark, row):
    path = _write(tempfile.mkdtemp(prefix="csv-"), "test.csv", ["x,y,comment", "1,2,a", row])
    with pytest.raises(DataLoadError):
        load_csv(spark, path, "test").collect()


def test_quoted_commas_stay_in_their_field(spark):
    path = _write(tempfile.mkdtemp(prefix="csv-"), "test.csv", ['note,"x",y', '"a,3,4,b",1,2', 'plain,"3",4'])
    assert sorted(tuple(r) for r in load_csv(spark, path, "test").collect()) == [(1.0, 2.0), (3.0, 4.0)]
