"""Plain SQL (DuckDB dialect) for the validation and reshaping queries."""

CATALOGUE_VALIDATION_SQL = """
WITH d AS (SELECT catalogue_id, x, COLUMNS('^y[0-9]+$'), count(*) AS n FROM ideal_curves GROUP BY ALL),
px AS (SELECT catalogue_id, x, count(*) AS nv, sum(n) AS n FROM d GROUP BY catalogue_id, x)
SELECT catalogue_id, CAST(sum(n) AS BIGINT) AS n_rows, CAST(sum(n) - sum(nv) AS BIGINT) AS n_repeats,
       CAST(sum(CASE WHEN x IS NULL OR isnan(x) THEN n ELSE 0 END) AS BIGINT) AS n_null_x,
       CAST(count(*) FILTER (WHERE x IS NOT NULL AND NOT isnan(x) AND nv > 1) AS BIGINT) AS n_conflicts,
       count(*) FILTER (WHERE x IS NOT NULL AND NOT isnan(x) AND nv > 1) = 0 AS accepted
FROM px GROUP BY catalogue_id
"""

TRAINING_VALIDATION_SQL = """
WITH d AS (SELECT study_id, x, y1, y2, y3, y4, count(*) AS n FROM training_series GROUP BY ALL),
px AS (SELECT study_id, x, count(*) AS nv, sum(n) AS n FROM d GROUP BY study_id, x),
cd AS (SELECT catalogue_id, x, COLUMNS('^y[0-9]+$'), count(*) AS n FROM ideal_curves GROUP BY ALL),
cbad AS (SELECT DISTINCT catalogue_id FROM cd WHERE x IS NOT NULL AND NOT isnan(x)
         GROUP BY catalogue_id, x HAVING count(*) > 1),
cok AS (SELECT DISTINCT catalogue_id FROM ideal_curves
        WHERE catalogue_id NOT IN (SELECT catalogue_id FROM cbad)),
chk AS (
  SELECT study_id, CAST(sum(n) AS BIGINT) AS n_rows, CAST(sum(n) - sum(nv) AS BIGINT) AS n_repeats,
         CAST(sum(CASE WHEN x IS NULL OR isnan(x) THEN n ELSE 0 END) AS BIGINT) AS n_null_x,
         CAST(count(*) FILTER (WHERE x IS NOT NULL AND NOT isnan(x) AND nv > 1) AS BIGINT) AS n_conflicts
  FROM px GROUP BY study_id)
SELECT c.study_id, c.n_rows, c.n_repeats, c.n_null_x, c.n_conflicts,
       coalesce(s.catalogue_id IN (SELECT catalogue_id FROM cok), false) AS catalogue_ok,
       c.n_conflicts = 0 AND coalesce(s.catalogue_id IN (SELECT catalogue_id FROM cok), false) AS accepted
FROM chk c LEFT JOIN studies s ON s.study_id = c.study_id
"""

EMPTY_CANDIDATES_SQL = """
WITH cells AS (
  FROM (SELECT *, count(*) OVER (PARTITION BY catalogue_id) AS n_rows FROM ideal_curves)
  UNPIVOT INCLUDE NULLS (cy FOR candidate IN (COLUMNS('^y[0-9]+$'))))
SELECT catalogue_id, candidate, CAST(max(n_rows) AS BIGINT) AS n_rows
FROM cells GROUP BY catalogue_id, candidate
HAVING count(*) FILTER (WHERE cy IS NOT NULL AND NOT isnan(cy)) = 0
"""

# Two candidates are equal when no row of the catalogue tells them apart.
DUPLICATE_CANDIDATES_SQL = """
WITH r AS (SELECT row_number() OVER () AS rid, * FROM ideal_curves),
cells AS (
  SELECT rid, catalogue_id, CAST(substr(candidate, 2) AS INTEGER) AS k,
         CASE WHEN isnan(cy) THEN NULL ELSE cy END AS v
  FROM r UNPIVOT INCLUDE NULLS (cy FOR candidate IN (COLUMNS('^y[0-9]+$')))),
usable AS (SELECT catalogue_id, k FROM cells GROUP BY ALL HAVING count(v) > 0),
pairs AS (
  SELECT a.catalogue_id, a.k AS i, b.k AS k,
         bool_and(a.v IS NOT DISTINCT FROM b.v) AS same
  FROM cells a JOIN cells b ON a.rid = b.rid AND a.k < b.k
  GROUP BY ALL)
SELECT p.catalogue_id, 'y' || p.k AS candidate, 'y' || min(p.i) AS same_as
FROM pairs p
JOIN usable ui ON ui.catalogue_id = p.catalogue_id AND ui.k = p.i
JOIN usable uk ON uk.catalogue_id = p.catalogue_id AND uk.k = p.k
WHERE p.same GROUP BY p.catalogue_id, p.k
"""

SERIES_COVERAGE_SQL = """
WITH d AS (SELECT DISTINCT * FROM training_series),
cells AS (FROM d UNPIVOT INCLUDE NULLS (v FOR series IN (y1, y2, y3, y4))),
n AS (SELECT study_id, count(*) AS n_rows FROM d GROUP BY study_id)
SELECT c.study_id, c.series, CAST(max(n.n_rows) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE v IS NOT NULL AND NOT isnan(v) AND x IS NOT NULL AND NOT isnan(x)) AS BIGINT) AS n_usable,
       CAST(count(*) FILTER (WHERE v IS NULL) AS BIGINT) AS n_null,
       CAST(count(*) FILTER (WHERE isnan(v)) AS BIGINT) AS n_nan
FROM cells c JOIN n USING (study_id) GROUP BY c.study_id, c.series
"""

GRID_ALIGNMENT_REPORT_SQL = """
WITH tx AS (SELECT DISTINCT study_id, x FROM training_series WHERE x IS NOT NULL AND NOT isnan(x)),
g AS (SELECT DISTINCT catalogue_id, x FROM ideal_curves WHERE x IS NOT NULL AND NOT isnan(x)),
per AS (
  SELECT tx.study_id, count(*) AS n_x, count(g.x) AS n_on
  FROM tx LEFT JOIN studies s ON s.study_id = tx.study_id
  LEFT JOIN g ON g.catalogue_id = s.catalogue_id AND g.x = tx.x
  GROUP BY tx.study_id)
SELECT t.study_id, s.catalogue_id, CAST(coalesce(per.n_x, 0) AS BIGINT) AS n_x,
       CAST(coalesce(per.n_on, 0) AS BIGINT) AS n_on_grid,
       CAST(coalesce(per.n_x, 0) - coalesce(per.n_on, 0) AS BIGINT) AS n_off_grid
FROM (SELECT DISTINCT study_id FROM training_series) t
LEFT JOIN studies s ON s.study_id = t.study_id LEFT JOIN per ON per.study_id = t.study_id
"""

CURVES_TO_LONG_SQL = """
SELECT catalogue_id, candidate, CAST(substr(candidate, 2) AS INTEGER) AS cand_no, x,
       CASE WHEN isnan(cy) THEN NULL ELSE cy END AS y
FROM ideal_curves UNPIVOT INCLUDE NULLS (cy FOR candidate IN (COLUMNS('^y[0-9]+$')))
"""

TRAINING_TO_LONG_SQL = """
SELECT study_id, series, CAST(substr(series, 2) AS INTEGER) AS series_no, x,
       CASE WHEN isnan(v) THEN NULL ELSE v END AS y
FROM training_series UNPIVOT INCLUDE NULLS (v FOR series IN (y1, y2, y3, y4))
"""

DATASET_SHAPES_SQL = """
SELECT 'training_series' AS input_name, CAST(count(*) AS BIGINT) AS n_rows, 6 AS n_columns FROM training_series
UNION ALL SELECT 'ideal_curves', CAST(count(*) AS BIGINT), 52 FROM ideal_curves
UNION ALL SELECT 'test_points', CAST(count(*) AS BIGINT), 8 FROM test_points
"""
