"""Plain SQL (DuckDB dialect) for the point-level queries and plain reports."""

from curvematch.operators.fit_sql import FIT_INPUTS_CTES

DEDUPE_POINTS_SQL = """
SELECT DISTINCT point_id, study_id, x, y, observed_at, received_at, source, note FROM test_points
QUALIFY received_at = max(received_at) OVER (PARTITION BY point_id)
"""

OFF_GRID_POINTS_SQL = """
WITH g AS (SELECT DISTINCT catalogue_id, x FROM ideal_curves WHERE x IS NOT NULL AND NOT isnan(x)),
p AS (
  SELECT t.study_id, t.x, s.catalogue_id FROM test_points t
  JOIN studies s ON s.study_id = t.study_id
  WHERE t.x IS NOT NULL AND NOT isnan(t.x)
    AND s.catalogue_id IN (SELECT catalogue_id FROM ideal_curves))
SELECT study_id, x, CAST(count(*) AS BIGINT) AS n_points FROM p
WHERE NOT EXISTS (SELECT 1 FROM g WHERE g.catalogue_id = p.catalogue_id AND g.x = p.x)
GROUP BY study_id, x
"""

POINT_QUARANTINE_SQL = "WITH " + FIT_INPUTS_CTES + """,
fitted AS (SELECT DISTINCT study_id FROM best)
SELECT p.point_id, p.received_at, p.study_id,
  CASE WHEN NOT coalesce(isfinite(p.x), false) THEN 'bad_x'
       WHEN NOT coalesce(isfinite(p.y), false) THEN 'bad_y'
       WHEN s.catalogue_id IS NULL OR s.catalogue_id NOT IN (SELECT catalogue_id FROM cat_ok) THEN 'no_catalogue'
       WHEN p.study_id NOT IN (SELECT study_id FROM fitted) THEN 'no_fit' END AS reason
FROM test_points p LEFT JOIN studies s ON s.study_id = p.study_id
WHERE reason IS NOT NULL
"""

LATE_POINTS_REPORT_SQL = """
SELECT study_id, CAST(observed_at AT TIME ZONE 'UTC' AS DATE) AS day, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(observed_at) > 3600000000) AS BIGINT) AS n_late,
       CAST(floor(max(epoch_us(received_at) - epoch_us(observed_at)) / 1000000) AS BIGINT) AS max_lag_seconds
FROM test_points GROUP BY ALL
"""

APPROX_DISTINCT_POINTS_SQL = """
SELECT study_id, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT point_id) AS BIGINT) AS approx_points
FROM test_points GROUP BY study_id
"""
