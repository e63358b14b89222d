"""Rule-level behaviour of fitting and labelling on small hand-built tables."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from curvematch.functions.columns import SQRT2
from curvematch.operators.assign import label_points
from curvematch.operators.fit import fit_studies
from curvematch.operators.joins import materialize
from curvematch.operators.reports import normalised_label
from curvematch.operators.validation import duplicate_candidates
from tests import builders as b

STUDY, CAT = 1, 100


def supplied_model(spark, series: dict[int, tuple[int, float]], study=STUDY, cat=CAT):
    """A model row: series j -> (candidate number, max_dev); tolerance = max_dev * sqrt(2)."""
    row = [study, cat]
    for j in range(1, 5):
        row.append(series[j][0] if j in series else None)
    for j in range(1, 5):
        row.append(series[j][1] * SQRT2 if j in series else None)
    schema = "study_id bigint, catalogue_id bigint, " + ", ".join(
        [f"cand_{j} int" for j in range(1, 5)] + [f"tol_{j} double" for j in range(1, 5)])
    return materialize(spark.createDataFrame([tuple(row)], schema))


def labels(spark, cat_df, model, pts):
    cat = cat_df.drop_duplicates()
    labelled = label_points(pts, model, materialize(cat))
    return {r["point_id"]: (r["ideal_func_no"], r["delta_y"]) for r in labelled.collect()}


def best(fit):
    return {r["series"]: r for r in fit.best_fit().collect()}


# --- selection -------------------------------------------------------------------

def test_selection_by_hand(spark):
    xs = [-2.0, -1.0, 1.0, 4.0]
    line, bowl = [2 * x + 1 for x in xs], [x * x - 3 for x in xs]
    cat = b.catalogue(spark, CAT, xs, {1: line, 2: bowl}, fill=lambda k, x: k * x)
    add = lambda values, noise: [v + n for v, n in zip(values, noise, strict=True)]
    train = b.training(spark, STUDY, xs, {
        1: line, 2: bowl, 3: add(line, [1, -1, 2, 0]), 4: add(bowl, [0.5, 0, -0.5, 1.5]),
    })
    got = best(fit_studies(b.studies(spark, {STUDY: CAT}), train, cat))
    found = {s: (r["candidate"], r["sse"], r["max_dev"]) for s, r in got.items()}
    assert found == {"y1": ("y1", 0, 0), "y2": ("y2", 0, 0), "y3": ("y1", 6, 2), "y4": ("y2", 2.75, 1.5)}


def test_sse_tie_goes_to_lower_candidate_number(spark):
    xs = [0.0, 1.0, 2.0]
    same = [5.0, 6.0, 7.0]
    cat = b.catalogue(spark, CAT, xs, {2: same, 10: same}, fill=lambda k, x: 100.0 + k)
    train = b.training(spark, STUDY, xs, {1: [5.1, 6.1, 7.1]})
    assert best(fit_studies(b.studies(spark, {STUDY: CAT}), train, cat))["y1"]["candidate"] == "y2"


def test_missing_values_are_skipped_not_normalised(spark):
    xs = [0.0, 1.0, 2.0]
    cat = b.catalogue(spark, CAT, xs, {1: [0.0, 0.0, 0.0]})
    train = b.training(spark, STUDY, xs, {1: [1.0, float("nan"), 3.0]})
    row = best(fit_studies(b.studies(spark, {STUDY: CAT}), train, cat))["y1"]
    assert (row["candidate"], row["sse"], row["max_dev"], row["n_overlap"]) == ("y1", 10.0, 3.0, 2)


def test_all_missing_candidate_never_wins(spark):
    xs = [0.0, 1.0, 2.0]
    cat = b.catalogue(spark, CAT, xs, {1: [None, float("nan"), None], 2: [0.5, 1.5, 2.5]})
    train = b.training(spark, STUDY, xs, {1: [0.0, 1.0, 2.0]})
    assert best(fit_studies(b.studies(spark, {STUDY: CAT}), train, cat))["y1"]["candidate"] == "y2"


def test_series_without_overlap_keeps_a_null_row(spark):
    cat = b.catalogue(spark, CAT, [0.0, 1.0], {1: [0.0, 1.0]})
    train = b.training(spark, STUDY, [5.0, 6.0], {1: [0.0, 1.0], 2: [1.0, 2.0]})
    got = best(fit_studies(b.studies(spark, {STUDY: CAT}), train, cat))
    assert set(got) == {"y1", "y2", "y3", "y4"}
    assert all(r["candidate"] is None and r["sse"] is None for r in got.values())


def test_conflicting_x_rejects_the_catalogue(spark):
    cat = b.catalogue(spark, CAT, [0.0, 1.0, 1.0], {1: [0.0, 1.0, 1.5]})
    train = b.training(spark, STUDY, [0.0, 1.0], {1: [0.0, 1.0]})
    got = best(fit_studies(b.studies(spark, {STUDY: CAT}), train, cat))
    assert got["y1"]["candidate"] is None


def test_exact_repeated_rows_count_once(spark):
    cat = b.catalogue(spark, CAT, [0.0, 1.0, 1.0], {1: [0.0, 1.0, 1.0]})
    train = b.training(spark, STUDY, [0.0, 1.0, 1.0], {1: [0.5, 1.0, 1.0]})
    row = best(fit_studies(b.studies(spark, {STUDY: CAT}), train, cat))["y1"]
    assert (row["candidate"], row["n_overlap"], row["sse"]) == ("y1", 2, 0.25)


# --- assignment -----------------------------------------------------------------

@pytest.mark.parametrize("xy,expected", [
    ((-1.5, 10.0), ("y3", 1.0)),
    ((-1.5, 9.8), (None, None)),
    ((4.0, 3.75), ("y8", 0.25)),
    ((0.25, 4.5), (None, None)),
    ((1.0, 6.0), (None, None)),
    ((4.0, -0.8 * math.sqrt(2)), ("y3", 1.131371)),
])
def test_assignment_by_hand(spark, xy, expected):
    """A falling line with a wide band crosses a level one with a narrow band."""
    catalogue = b.catalogue(spark, CAT, [-1.5, 0.25, 4.0], {3: [11.0, 7.5, 0.0], 8: [4.0, 4.0, 4.0]})
    model = supplied_model(spark, {1: (3, 0.8), 2: (8, 0.3)})
    assert labels(spark, catalogue, model, b.points(spark, STUDY, [xy]))[1] == expected


def test_candidate_chosen_twice_keeps_each_series_tolerance(spark):
    cat = b.catalogue(spark, CAT, [0.0], {7: [0.0]})
    model = supplied_model(spark, {1: (7, 0.1), 2: (7, 1.0)})
    labelled = label_points(b.points(spark, STUDY, [(0.0, 1.2)]), model, materialize(cat)).collect()
    assert len(labelled) == 1
    assert (labelled[0]["ideal_func_no"], labelled[0]["series"]) == ("y7", "y2")


def test_threshold_applies_before_the_minimum(spark):
    cat = b.catalogue(spark, CAT, [0.0], {1: [0.0], 2: [1.0]})
    model = supplied_model(spark, {1: (1, 0.1), 2: (2, 1.0)})
    got = labels(spark, cat, model, b.points(spark, STUDY, [(0.0, 0.25)]))
    assert got[1] == ("y2", 0.75)


def test_delta_tie_goes_to_lower_series(spark):
    cat = b.catalogue(spark, CAT, [0.0], {9: [0.0], 1: [1.0]})
    model = supplied_model(spark, {1: (9, 1.0), 2: (1, 1.0)})
    got = labels(spark, cat, model, b.points(spark, STUDY, [(0.0, 0.5)]))
    assert got[1] == ("y9", 0.5)


def test_x_matches_exactly_without_snapping(spark):
    cat = b.catalogue(spark, CAT, [2.842171e-13, 1.0], {1: [0.0, 1.0]})
    model = supplied_model(spark, {1: (1, 1.0)})
    got = labels(spark, cat, model, b.points(spark, STUDY, [(0.0, 0.0), (-0.0, 0.0), (1.0, 1.0)]))
    assert got[1] == (None, None) and got[2] == (None, None) and got[3] == ("y1", 0.0)


def test_negative_zero_matches_zero(spark):
    cat = b.catalogue(spark, CAT, [0.0], {1: [0.0]})
    model = supplied_model(spark, {1: (1, 1.0)})
    got = labels(spark, cat, model, b.points(spark, STUDY, [(-0.0, 0.25)]))
    assert got[1] == ("y1", 0.25)


def test_rounding_is_half_even_on_the_binary_value(spark):
    cat = b.catalogue(spark, CAT, [0.0, 1.0], {1: [0.0, 0.0]})
    model = supplied_model(spark, {1: (1, 1.0)})
    got = labels(spark, cat, model, b.points(spark, STUDY, [(0.0, 0.0078125), (1.0, 0.0000025)]))
    assert got[1] == ("y1", 0.007812) and got[2] == ("y1", 0.000002)


def test_non_finite_values_never_match(spark):
    cat = b.catalogue(spark, CAT, [0.0], {1: [0.0], 2: [0.0]})
    pts = b.points(spark, STUDY, [(0.0, float("nan")), (0.0, float("inf")), (None, 0.0),
                                  (float("nan"), 0.0), (0.0, None)])
    model = supplied_model(spark, {1: (1, 1.0)})
    assert set(labels(spark, cat, model, pts).values()) == {(None, None)}
    nan_model = supplied_model(spark, {1: (2, float("nan"))})
    assert labels(spark, cat, nan_model, b.points(spark, STUDY, [(0.0, 0.0)]))[1] == (None, None)


def test_zero_tolerance_accepts_only_exact_hits(spark):
    cat = b.catalogue(spark, CAT, [0.0, 1.0], {1: [0.0, 0.0]})
    model = supplied_model(spark, {1: (1, 0.0)})
    got = labels(spark, cat, model, b.points(spark, STUDY, [(0.0, 0.0), (1.0, 1e-9)]))
    assert got[1] == ("y1", 0.0) and got[2] == (None, None)


def test_every_point_row_gives_one_row_with_extra_columns_kept(spark):
    cat = b.catalogue(spark, CAT, [0.0], {1: [0.0]})
    model = supplied_model(spark, {1: (1, 1.0)})
    pts = b.points(spark, STUDY, [(0.0, 0.5)]).withColumn("extra", F.lit("kept"))
    twice = pts.unionByName(pts)
    out = label_points(twice, model, materialize(cat)).collect()
    assert len(out) == 2 and all(r["extra"] == "kept" and r["ideal_func_no"] == "y1" for r in out)


def test_points_of_unknown_studies_stay_unmatched(spark):
    cat = b.catalogue(spark, CAT, [0.0], {1: [0.0]})
    model = supplied_model(spark, {1: (1, 1.0)})
    got = labels(spark, cat, model, b.points(spark, 999, [(0.0, 0.0)]))
    assert got[1] == (None, None)


def test_sql_division_is_fractional(spark):
    assert spark.sql("SELECT 1/2 AS v").first()["v"] == 0.5


def test_duplicate_and_empty_candidates(spark):
    from curvematch.operators.validation import duplicate_candidates, empty_candidates

    nan = float("nan")
    xs = [0.0, 1.0, 2.0]
    cat = b.catalogue(spark, CAT, xs, {
        2: [1.0, None, 3.0], 10: [1.0, nan, 3.0],      # equal: NULL and NaN both missing
        3: [5.0, 6.0, 7.0], 5: [5.0, 6.0, 7.0], 7: [5.0, 6.0, 7.0],
        4: [5.0, 6.0, 7.5],                             # differs in one cell
        6: [None, nan, None], 8: [None, None, None],    # no usable value: never reported as copies
    }, fill=lambda k, x: 1000.0 * k + x)
    got = {r["candidate"]: r["same_as"] for r in duplicate_candidates(cat).collect()}
    assert got == {"y10": "y2", "y5": "y3", "y7": "y3"}
    empty = {r["candidate"]: r["n_rows"] for r in empty_candidates(cat).collect()}
    assert empty == {"y6": 3, "y8": 3}


def test_duplicate_candidate_with_negative_zero(spark):
    cat = b.catalogue(spark, CAT, [0.0, 1.0], {1: [0.0, 3.0], 2: [-0.0, 3.0]}, fill=lambda k, x: k + x)
    assert len(duplicate_candidates(cat).collect()) == 1


def test_labels_ignore_blanks_of_any_kind(spark):
    df = spark.createDataFrame([("\tOptics ",), (" optics",), ("OPTICS\n",)], "team string")
    assert {r[0] for r in df.select(normalised_label("team")).collect()} == {"optics"}
