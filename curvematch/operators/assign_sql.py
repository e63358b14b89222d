"""Plain SQL (DuckDB dialect) for the labelling queries, used to check the Spark plans.

Built on the fit's plain-SQL CTEs: the chosen candidate of every series is
joined to its catalogue cells and to the points at exactly equal x, then the
qualifying series are ranked per delivery by (delta, series).
"""

from curvematch.operators.fit_sql import FIT_INPUTS_CTES

# Per-series bands and per-(delivery, series) deviations of finite points.
BAND_CTES = FIT_INPUTS_CTES + """,
model AS (
  SELECT study_id, series, catalogue_id, candidate, max_dev * 1.4142135623730951 AS tol FROM best),
dev AS (
  SELECT p.point_id, p.received_at, p.study_id, p.x, p.y, m.series, m.candidate,
         abs(p.y - c.cy) AS delta, m.tol AS tolerance
  FROM (SELECT DISTINCT point_id, received_at, study_id, x, y FROM test_points
        WHERE isfinite(x) AND isfinite(y)) p
  JOIN model m ON m.study_id = p.study_id
  JOIN cl c ON c.catalogue_id = m.catalogue_id AND c.candidate = m.candidate AND c.x = p.x),
qual AS (SELECT * FROM dev WHERE delta <= tolerance AND isfinite(delta)),
win AS (
  SELECT point_id, received_at, series, candidate, delta,
         count(*) OVER (PARTITION BY point_id, received_at) AS n_q,
         row_number() OVER (PARTITION BY point_id, received_at ORDER BY delta, series) AS rk
  FROM qual),
labels AS (
  SELECT p.point_id, p.received_at, p.study_id, p.x, p.y, p.observed_at,
         w.series, round_even(w.delta * 1e6, 0) / 1e6 AS delta_y, w.candidate AS ideal_func_no
  FROM test_points p LEFT JOIN (SELECT * FROM win WHERE rk = 1) w
    ON w.point_id = p.point_id AND w.received_at = p.received_at)
"""

TOLERANCE_BANDS_SQL = "WITH " + FIT_INPUTS_CTES + """
SELECT b.study_id, b.series, b.candidate, c.x, c.cy AS y_hat, b.max_dev * 1.4142135623730951 AS tolerance
FROM best b JOIN cl c ON c.catalogue_id = b.catalogue_id AND c.candidate = b.candidate
"""

# Deviations keep repeated deliveries: join the distinct deviations back to every copy.
POINT_DEVIATIONS_SQL = "WITH " + BAND_CTES + """
SELECT p.point_id, p.received_at, p.study_id, p.x, p.y, d.series, d.candidate, d.delta
FROM test_points p JOIN dev d ON d.point_id = p.point_id AND d.received_at = p.received_at
"""

TOLERANCE_FILTER_SQL = "WITH " + BAND_CTES + """
SELECT p.point_id, p.received_at, p.study_id, p.x, p.y, d.series, d.candidate, d.delta, d.tolerance
FROM test_points p JOIN qual d ON d.point_id = p.point_id AND d.received_at = p.received_at
"""

ASSIGN_POINTS_SQL = "WITH " + BAND_CTES + """
SELECT point_id, received_at, study_id, x, y, delta_y, ideal_func_no FROM labels
"""

POINTS_BY_CURVE_SQL = "WITH " + BAND_CTES + """
SELECT point_id, received_at, study_id, series, ideal_func_no, x, y, delta_y
FROM labels WHERE ideal_func_no IS NOT NULL
"""

UNMATCHED_POINTS_SQL = "WITH " + BAND_CTES + """
SELECT point_id, received_at, study_id, x, y FROM labels WHERE ideal_func_no IS NULL
"""

AMBIGUOUS_POINTS_SQL = "WITH " + BAND_CTES + """
SELECT DISTINCT w.point_id, w.received_at, p.study_id, CAST(w.n_q AS INTEGER) AS n_qualifying,
       w.candidate AS ideal_func_no
FROM win w JOIN test_points p ON p.point_id = w.point_id AND p.received_at = w.received_at
WHERE w.rk = 1 AND w.n_q >= 2
"""

MATCH_SUMMARY_SQL = "WITH " + BAND_CTES + """
SELECT CAST(count(*) AS BIGINT) AS total, CAST(count(ideal_func_no) AS BIGINT) AS matched,
       CAST(count(*) - count(ideal_func_no) AS BIGINT) AS unmatched
FROM labels
"""

STUDY_MATCH_SUMMARY_SQL = "WITH " + BAND_CTES + """,
fitted AS (SELECT study_id, CAST(count(*) AS INTEGER) AS n_fitted FROM best GROUP BY study_id),
per AS (SELECT study_id, count(*) AS n, count(ideal_func_no) AS m FROM labels GROUP BY study_id)
SELECT s.study_id, coalesce(f.n_fitted, 0) AS n_fitted,
       CAST(coalesce(p.n, 0) AS BIGINT) AS n_points, CAST(coalesce(p.m, 0) AS BIGINT) AS matched,
       CAST(coalesce(p.n, 0) - coalesce(p.m, 0) AS BIGINT) AS unmatched,
       CASE WHEN coalesce(p.n, 0) > 0 THEN p.m / p.n END AS match_rate
FROM studies s LEFT JOIN fitted f USING (study_id) LEFT JOIN per p USING (study_id)
"""

CURVE_ASSIGNMENT_STATS_SQL = "WITH " + BAND_CTES + """,
won AS (
  SELECT study_id, series, count(*) AS n, avg(delta_y) AS mean_delta, max(delta_y) AS max_delta
  FROM labels WHERE ideal_func_no IS NOT NULL GROUP BY study_id, series)
SELECT b.study_id, b.series, b.candidate, b.max_dev * 1.4142135623730951 AS tolerance,
       CAST(coalesce(w.n, 0) AS BIGINT) AS n_assigned, w.mean_delta, w.max_delta
FROM best b LEFT JOIN won w ON w.study_id = b.study_id AND w.series = b.series
"""

DAILY_MATCH_TREND_SQL = "WITH " + BAND_CTES + """
SELECT study_id, CAST(observed_at AT TIME ZONE 'UTC' AS DATE) AS day,
       CAST(count(*) AS BIGINT) AS n_points, CAST(count(ideal_func_no) AS BIGINT) AS matched,
       count(ideal_func_no) / count(*) AS match_rate
FROM labels GROUP BY ALL
"""

TOLERANCE_FACTOR_SWEEP_SQL = "WITH " + FIT_INPUTS_CTES + """,
raw AS (
  SELECT p.point_id, p.received_at, p.study_id, abs(p.y - c.cy) AS delta, b.max_dev
  FROM (SELECT DISTINCT point_id, received_at, study_id, x, y FROM test_points
        WHERE isfinite(x) AND isfinite(y)) p
  JOIN best b ON b.study_id = p.study_id
  JOIN cl c ON c.catalogue_id = b.catalogue_id AND c.candidate = b.candidate AND c.x = p.x),
f AS (SELECT * FROM (VALUES (1.0), (1.4142135623730951), (2.0), (3.0)) t(factor)),
hit AS (
  SELECT DISTINCT r.point_id, r.received_at, f.factor FROM raw r, f
  WHERE r.delta <= r.max_dev * f.factor AND isfinite(r.delta)),
per AS (
  SELECT p.study_id, h.factor, count(*) AS matched
  FROM test_points p JOIN hit h ON h.point_id = p.point_id AND h.received_at = p.received_at
  GROUP BY ALL)
SELECT s.study_id, CAST(f.factor AS DOUBLE) AS factor, CAST(coalesce(per.matched, 0) AS BIGINT) AS matched
FROM (SELECT DISTINCT study_id FROM test_points) s CROSS JOIN f
LEFT JOIN per ON per.study_id = s.study_id AND per.factor = f.factor
"""

RELABELLED_POINTS_SQL = "WITH " + BAND_CTES + """,
d AS (SELECT DISTINCT point_id, received_at, study_id, ideal_func_no, delta_y FROM labels),
ends AS (SELECT point_id, min(received_at) AS f, max(received_at) AS l FROM d GROUP BY point_id
         HAVING min(received_at) < max(received_at))
SELECT e.point_id, b.study_id, a.ideal_func_no AS first_label, b.ideal_func_no AS latest_label,
       a.delta_y AS first_delta, b.delta_y AS latest_delta
FROM ends e
JOIN d a ON a.point_id = e.point_id AND a.received_at = e.f
JOIN d b ON b.point_id = e.point_id AND b.received_at = e.l
WHERE a.ideal_func_no IS DISTINCT FROM b.ideal_func_no OR a.delta_y IS DISTINCT FROM b.delta_y
"""

RESULTS_UPSERT_SQL = "WITH " + BAND_CTES + """
SELECT DISTINCT point_id, received_at, study_id, x, y, delta_y, ideal_func_no FROM labels
QUALIFY received_at = max(received_at) OVER (PARTITION BY point_id)
"""

# Stored test_results: assign_points with per-study ids by received_at, then point_id.
TEST_RESULTS_SQL = "WITH " + BAND_CTES + """
SELECT study_id,
       CAST(row_number() OVER (PARTITION BY study_id ORDER BY received_at, point_id) AS BIGINT) AS id,
       point_id, received_at, x, y, delta_y, ideal_func_no
FROM labels
"""

# Stand-in model: series yj takes candidate yj with max_dev 1 for every study linked
# to a catalogue present in ideal_curves and not rejected.
NEAREST_CURVE_SQL = "WITH " + FIT_INPUTS_CTES + """,
model AS (
  SELECT s.study_id, s.catalogue_id, j.series, 1.4142135623730951 AS tol
  FROM studies s JOIN cat_ok USING (catalogue_id)
  CROSS JOIN (VALUES ('y1'), ('y2'), ('y3'), ('y4')) j(series)),
dev AS (
  SELECT p.point_id, p.received_at, m.series, abs(p.y - c.cy) AS delta, m.tol
  FROM (SELECT DISTINCT point_id, received_at, study_id, x, y FROM test_points
        WHERE isfinite(x) AND isfinite(y)) p
  JOIN model m ON m.study_id = p.study_id
  JOIN cl c ON c.catalogue_id = m.catalogue_id AND c.candidate = m.series AND c.x = p.x),
win AS (
  SELECT * FROM dev WHERE delta <= tol AND isfinite(delta)
  QUALIFY row_number() OVER (PARTITION BY point_id, received_at ORDER BY delta, series) = 1)
SELECT p.point_id, p.received_at, p.study_id, p.x, p.y,
       round_even(w.delta * 1e6, 0) / 1e6 AS delta_y, w.series AS ideal_func_no
FROM test_points p LEFT JOIN win w ON w.point_id = p.point_id AND w.received_at = p.received_at
"""

TEAM_MATCH_SUMMARY_SQL = "WITH " + BAND_CTES + """,
per AS (SELECT study_id, count(*) AS n, count(ideal_func_no) AS m FROM labels GROUP BY study_id)
SELECT lower(regexp_replace(trim(s.team), '\\s+', ' ', 'g')) AS team, CAST(count(*) AS BIGINT) AS n_studies,
       CAST(coalesce(sum(p.n), 0) AS BIGINT) AS n_points, CAST(coalesce(sum(p.m), 0) AS BIGINT) AS matched,
       CASE WHEN coalesce(sum(p.n), 0) > 0 THEN sum(p.m) / sum(p.n) END AS match_rate
FROM studies s LEFT JOIN per p ON p.study_id = s.study_id
GROUP BY 1
"""

SOURCE_MATCH_SUMMARY_SQL = "WITH " + BAND_CTES + """
SELECT lower(regexp_replace(trim(t.source), '\\s+', ' ', 'g')) AS source, CAST(count(*) AS BIGINT) AS n_points,
       CAST(count(*) FILTER (WHERE NOT coalesce(isfinite(t.x) AND isfinite(t.y), false)) AS BIGINT) AS n_unusable,
       CAST(count(l.ideal_func_no) AS BIGINT) AS matched,
       count(l.ideal_func_no) / count(*) AS match_rate
FROM test_points t
JOIN (SELECT DISTINCT point_id, received_at, ideal_func_no FROM labels) l
  ON l.point_id = t.point_id AND l.received_at = t.received_at
GROUP BY 1
"""

OUTLIER_SHARE_BY_STUDY_SQL = "WITH " + BAND_CTES + """,
per_delivery AS (
  SELECT point_id, received_at, true AS on_grid, bool_or(delta <= tolerance AND isfinite(delta)) AS hit
  FROM dev GROUP BY point_id, received_at)
SELECT p.study_id, CAST(count(*) AS BIGINT) AS n_points,
       CAST(count(*) FILTER (WHERE d.on_grid) AS BIGINT) AS n_on_grid,
       CAST(count(*) FILTER (WHERE d.on_grid AND NOT d.hit) AS BIGINT) AS n_outside,
       CASE WHEN count(*) FILTER (WHERE d.on_grid) > 0
            THEN count(*) FILTER (WHERE d.on_grid AND NOT d.hit) / count(*) FILTER (WHERE d.on_grid) END
         AS outlier_share
FROM test_points p LEFT JOIN per_delivery d ON d.point_id = p.point_id AND d.received_at = p.received_at
GROUP BY p.study_id
"""

BAND_COVERAGE_BY_X_SQL = "WITH " + BAND_CTES + """,
per_delivery AS (
  SELECT point_id, received_at, bool_or(delta <= tolerance AND isfinite(delta)) AS hit
  FROM dev GROUP BY point_id, received_at)
SELECT p.study_id, p.x, CAST(count(*) AS BIGINT) AS n_points,
       CAST(count(*) FILTER (WHERE d.hit) AS BIGINT) AS matched,
       count(*) FILTER (WHERE d.hit) / count(*) AS match_rate
FROM test_points p JOIN per_delivery d ON d.point_id = p.point_id AND d.received_at = p.received_at
GROUP BY p.study_id, p.x
"""

# Every delivery with its label, instrument, team and day.
LABELLED_READINGS = "WITH " + BAND_CTES + """,
readings AS (
  SELECT t.study_id, t.observed_at, l.ideal_func_no, nullif(lower(trim(t.source, ' ')), '') AS instrument,
         nullif(lower(trim(s.team, ' ')), '') AS team, CAST(t.observed_at AS DATE) AS day
  FROM test_points t
  JOIN (SELECT DISTINCT point_id, received_at, ideal_func_no FROM labels) l
    ON l.point_id = t.point_id AND l.received_at = t.received_at
  LEFT JOIN studies s ON s.study_id = t.study_id
)"""

INSTRUMENT_SESSIONS_SQL = LABELLED_READINGS + """,
marked AS (
  SELECT *, coalesce(observed_at - lag(observed_at) OVER (PARTITION BY study_id, instrument ORDER BY observed_at) >= INTERVAL 1 HOUR, true) AS begins
  FROM readings
), numbered AS (
  SELECT *, sum(CAST(begins AS INTEGER)) OVER (PARTITION BY study_id, instrument ORDER BY observed_at) AS session FROM marked
)
SELECT study_id, instrument, min(observed_at) AS session_start, max(observed_at) AS session_end, count(*) AS n_points,
       count(ideal_func_no) AS matched, count(ideal_func_no) / count(*) AS match_rate
FROM numbered GROUP BY study_id, instrument, session
"""

MATCH_CUBE_SQL = LABELLED_READINGS + """
SELECT team, instrument, day, grouping(team) = 1 AS all_teams, grouping(instrument) = 1 AS all_instruments, grouping(day) = 1 AS all_days,
       count(*) AS n_points, count(ideal_func_no) AS matched, count(ideal_func_no) / count(*) AS match_rate
FROM readings GROUP BY CUBE (team, instrument, day)
"""
