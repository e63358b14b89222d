"""Plain SQL (DuckDB dialect) for the fit queries, used to check the Spark plans.

Each constant is a complete query over views named after the tables
(``studies``, ``ideal_curves``, ``training_series``, ``test_points``).  The
queries spell the rules out row by row -- unpivoted curves, explicit joins on
x, window ranking -- which is the slow, obvious way the Spark plans avoid.
"""

# Validated inputs (table names are template fields): distinct rows; catalogues and studies with one x carried by
# two different rows are rejected; usable x only; values unpivoted to rows with
# NULL and NaN cells dropped.
FIT_INPUTS_TEMPLATE = """
cat_d AS (SELECT DISTINCT * FROM {ideal}),
cat_bad AS (
  SELECT DISTINCT catalogue_id FROM cat_d
  WHERE x IS NOT NULL AND NOT isnan(x)
  GROUP BY catalogue_id, x HAVING count(*) > 1),
cat_ok AS (
  SELECT DISTINCT catalogue_id FROM {ideal}
  WHERE catalogue_id NOT IN (SELECT catalogue_id FROM cat_bad)),
tr_d AS (SELECT DISTINCT * FROM {training}),
tr_bad AS (
  SELECT DISTINCT study_id FROM tr_d
  WHERE x IS NOT NULL AND NOT isnan(x)
  GROUP BY study_id, x HAVING count(*) > 1),
st_ok AS (
  SELECT s.study_id, s.catalogue_id FROM {studies} s
  WHERE s.catalogue_id IN (SELECT catalogue_id FROM cat_ok)
    AND s.study_id NOT IN (SELECT study_id FROM tr_bad)
    AND s.study_id IN (SELECT study_id FROM {training})),
cl_all AS (
  UNPIVOT (SELECT * FROM cat_d WHERE x IS NOT NULL AND NOT isnan(x)
           AND catalogue_id IN (SELECT catalogue_id FROM cat_ok))
  ON COLUMNS('^y[0-9]+$') INTO NAME candidate VALUE cy),
cl AS (
  SELECT catalogue_id, x, candidate, CAST(substr(candidate, 2) AS INTEGER) AS cand_no, cy
  FROM cl_all WHERE NOT isnan(cy)),
tl_all AS (
  UNPIVOT (SELECT * FROM tr_d WHERE x IS NOT NULL AND NOT isnan(x)
           AND study_id IN (SELECT study_id FROM st_ok))
  ON y1, y2, y3, y4 INTO NAME series VALUE sy),
tl AS (SELECT study_id, x, series, sy FROM tl_all WHERE NOT isnan(sy)),
residuals AS (
  SELECT t.study_id, t.series, s.catalogue_id, c.candidate, c.cand_no, t.x, t.sy - c.cy AS r
  FROM tl t JOIN st_ok s ON s.study_id = t.study_id
  JOIN cl c ON c.catalogue_id = s.catalogue_id AND c.x = t.x),
scores AS (
  SELECT study_id, series, catalogue_id, candidate, cand_no,
         CAST(count(*) AS BIGINT) AS n_overlap, sum(r * r) AS sse, max(abs(r)) AS max_dev
  FROM residuals GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY study_id, series ORDER BY sse, cand_no) AS rnk
  FROM scores),
best AS (SELECT * FROM ranked WHERE rnk = 1)
"""

FIT_INPUTS_CTES = FIT_INPUTS_TEMPLATE.format(
    studies="studies", ideal="ideal_curves", training="training_series")

SSE_SCORES_SQL = "WITH " + FIT_INPUTS_CTES + """
SELECT study_id, series, catalogue_id, candidate, n_overlap, sse, max_dev FROM scores
"""

ALIGNED_RESIDUALS_SQL = "WITH " + FIT_INPUTS_CTES + """
SELECT study_id, series, catalogue_id, candidate, x, r AS residual FROM residuals
"""

SELECT_BEST_FIT_SQL = "WITH " + FIT_INPUTS_CTES + """,
grid AS (
  SELECT t.study_id, s.series, st.catalogue_id
  FROM (SELECT DISTINCT study_id FROM training_series) t
  CROSS JOIN (VALUES ('y1'), ('y2'), ('y3'), ('y4')) s(series)
  LEFT JOIN studies st ON st.study_id = t.study_id)
SELECT g.study_id, g.series, g.catalogue_id, b.candidate, b.sse, b.max_dev, b.n_overlap
FROM grid g LEFT JOIN best b ON b.study_id = g.study_id AND b.series = g.series
"""

MAX_DEVIATION_SQL = "WITH " + FIT_INPUTS_CTES + """
SELECT study_id, series, candidate, max_dev FROM best
"""

FIT_MARGIN_SQL = "WITH " + FIT_INPUTS_CTES + """
SELECT a.study_id, a.series, a.candidate AS best, a.sse AS best_sse,
       b.candidate AS runner_up, b.sse AS runner_up_sse,
       CASE WHEN a.sse <> 0 AND b.sse IS NOT NULL THEN b.sse / a.sse END AS ratio
FROM ranked a LEFT JOIN ranked b
  ON b.study_id = a.study_id AND b.series = a.series AND b.rnk = 2
WHERE a.rnk = 1
"""

CANDIDATE_TOP3_SQL = "WITH " + FIT_INPUTS_CTES + """
SELECT study_id, series, CAST(rnk AS INTEGER) AS rank, candidate, sse, n_overlap
FROM ranked WHERE rnk <= 3
"""

CATALOGUE_USAGE_SQL = "WITH " + FIT_INPUTS_CTES + """
SELECT catalogue_id, candidate, CAST(count(*) AS BIGINT) AS n_series,
       CAST(count(DISTINCT study_id) AS BIGINT) AS n_studies
FROM best GROUP BY catalogue_id, candidate
"""

CHOSEN_CURVES_SQL = "WITH " + FIT_INPUTS_CTES + """,
chosen AS (SELECT DISTINCT catalogue_id, candidate FROM best),
cells AS (
  FROM (SELECT * FROM cat_d WHERE x IS NOT NULL AND NOT isnan(x)
        AND catalogue_id IN (SELECT catalogue_id FROM cat_ok))
  UNPIVOT INCLUDE NULLS (cy FOR candidate IN (COLUMNS('^y[0-9]+$'))))
SELECT c.catalogue_id, c.candidate, c.x, CASE WHEN isnan(c.cy) THEN NULL ELSE c.cy END AS y
FROM cells c JOIN chosen USING (catalogue_id, candidate)
"""

RESIDUAL_HISTOGRAM_SQL = "WITH " + FIT_INPUTS_CTES + """
SELECT r.study_id, r.series,
       CAST(CASE WHEN b.max_dev = 0 THEN 0
                 ELSE least(9, floor(10 * abs(r.r) / b.max_dev)) END AS INTEGER) AS bin,
       CAST(count(*) AS BIGINT) AS n
FROM residuals r JOIN best b
  ON b.study_id = r.study_id AND b.series = r.series AND b.candidate = r.candidate
GROUP BY ALL
"""

FIT_OVERLAY_SQL = "WITH " + FIT_INPUTS_CTES + """,
band AS (
  SELECT b.study_id, b.series, b.candidate, c.x, c.cy AS y_hat
  FROM best b JOIN cl c ON c.catalogue_id = b.catalogue_id AND c.candidate = b.candidate),
obs AS (
  SELECT t.study_id, t.series, b.candidate, t.x, t.sy AS y
  FROM tl t JOIN best b ON b.study_id = t.study_id AND b.series = t.series)
SELECT coalesce(o.study_id, d.study_id) AS study_id, coalesce(o.series, d.series) AS series,
       coalesce(o.candidate, d.candidate) AS candidate, coalesce(o.x, d.x) AS x, o.y, d.y_hat
FROM obs o FULL OUTER JOIN band d
  ON d.study_id = o.study_id AND d.series = o.series AND d.x = o.x
"""
