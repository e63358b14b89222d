"""Each owner's rows reach the work together."""

from __future__ import annotations

from curvematch.operators.by_owner import map_owners


def test_owner_stays_whole_after_a_join_by_owner(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "10m",
                "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        rows = spark.range(0, 3000, 1, 6).selectExpr("id % 50 AS study_id", "double(id) AS x")
        kept = rows.join(spark.range(40).withColumnRenamed("id", "study_id"), "study_id", "left_semi")
        found = map_owners(kept, "study_id", ["x"], lambda t: [(t["study_id"][0].as_py(), len(t))], "study_id long, n long").collect()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    assert sorted(map(tuple, found)) == [(study, 60) for study in range(40)]
