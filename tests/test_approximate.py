"""Approximate reports stay within their stated error bounds."""

from __future__ import annotations

import bisect
import math

from curvematch.plans import table_jobs as jobs


def test_delta_quantiles_are_values_within_one_percent_of_rank(spark, odd):
    labelled = jobs.points_by_curve(spark, odd).toPandas()
    approx = jobs.approx_delta_quantiles(spark, odd).toPandas()
    assert len(approx) == labelled.groupby(["study_id", "series"]).ngroups
    for _, row in approx.iterrows():
        values = sorted(labelled[(labelled.study_id == row.study_id) & (labelled.series == row.series)].delta_y)
        n = len(values)
        assert row.n_assigned == n
        slack = max(1, math.floor(0.01 * n))
        for q, got in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            exact_rank = max(1, math.ceil(q * n))
            lo = bisect.bisect_left(values, got) + 1
            hi = bisect.bisect_right(values, got)
            assert lo <= hi, "returned value is not one of the deltas"
            assert lo - slack <= exact_rank <= hi + slack
        assert row.p50 <= row.p90 <= row.p99


def test_distinct_points_within_five_percent(spark, odd):
    approx = jobs.approx_distinct_points(spark, odd).toPandas()
    exact = jobs.dedupe_points(spark, odd).groupBy("study_id").count().toPandas()
    merged = approx.merge(exact, on="study_id")
    assert len(merged) == len(approx)
    for _, row in merged.iterrows():
        assert abs(row.approx_points - row["count"]) <= 0.05 * row["count"]
