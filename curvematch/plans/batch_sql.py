"""Plain SQL (DuckDB dialect) for the stored tables the batch jobs write."""

from curvematch.operators.assign_sql import BAND_CTES

# training_data: every training row with ids per study by x, then y1..y4.
TRAINING_DATA_SQL = """
SELECT study_id,
       CAST(row_number() OVER (PARTITION BY study_id ORDER BY x NULLS FIRST, y1 NULLS FIRST,
            y2 NULLS FIRST, y3 NULLS FIRST, y4 NULLS FIRST) AS BIGINT) AS id,
       x, y1, y2, y3, y4
FROM training_series
"""

# ideal_functions: every catalogue row with ids per catalogue by x, then y1..y50.
IDEAL_FUNCTIONS_SQL = """
SELECT catalogue_id,
       CAST(row_number() OVER (PARTITION BY catalogue_id ORDER BY x NULLS FIRST, """ + ", ".join(
    f"y{k} NULLS FIRST" for k in range(1, 51)) + """) AS BIGINT) AS id,
       x, COLUMNS('^y[0-9]+$')
FROM ideal_curves
"""

# The stored test_results rows of the study with the most points (ties: lowest id),
# which is the study the partition-replace job refits by default.
STUDY_PARTITION_REPLACE_SQL = "WITH " + BAND_CTES + """,
target AS (SELECT study_id FROM test_points GROUP BY study_id ORDER BY count(*) DESC, study_id LIMIT 1)
SELECT study_id,
       CAST(row_number() OVER (PARTITION BY study_id ORDER BY received_at, point_id) AS BIGINT) AS id,
       point_id, received_at, x, y, delta_y, ideal_func_no
FROM labels WHERE study_id IN (SELECT study_id FROM target)
"""
