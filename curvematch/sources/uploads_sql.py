"""Plain SQL (DuckDB dialect) for the CSV upload queries, used to check the Spark plans.

Views ``uploads`` and ``upload_lines`` hold the raw files.  The parse is
spelled out with list functions: split, strip quotes, bind by header name.
"""

from curvematch.operators.fit_sql import FIT_INPUTS_TEMPLATE

PARSE_CTES = """
lines AS (
  SELECT upload_id, line_no, regexp_replace(text, '\\r$', '') AS text FROM upload_lines),
ne AS (SELECT * FROM lines WHERE text <> ''),
head AS (
  SELECT upload_id, line_no AS header_no,
         list_transform(string_split(text, ','), lambda f: regexp_replace(f, '^"(.*)"$', '\\1')) AS header
  FROM ne QUALIFY row_number() OVER (PARTITION BY upload_id ORDER BY line_no) = 1),
req AS (
  SELECT upload_id, submission_id, role,
         CASE role WHEN 'train' THEN ['x', 'y1', 'y2', 'y3', 'y4']
                   WHEN 'test' THEN ['x', 'y']
                   WHEN 'ideal' THEN list_concat(['x'], list_transform(range(1, 51), lambda i: 'y' || i))
         END AS required
  FROM uploads),
data AS (
  SELECT n.upload_id, n.line_no, h.header,
         list_transform(string_split(n.text, ','), lambda f: regexp_replace(f, '^"(.*)"$', '\\1')) AS fields
  FROM ne n JOIN head h ON h.upload_id = n.upload_id WHERE n.line_no > h.header_no),
cells AS (
  SELECT d.upload_id, d.line_no, len(d.fields) <> len(d.header) AS ragged, name AS column_name,
         d.fields[list_position(d.header, name)] AS field
  FROM data d JOIN req r ON r.upload_id = d.upload_id, unnest(r.required) AS u(name)
  WHERE coalesce(list_position(d.header, name), 0) > 0),
flags AS (
  SELECT upload_id, line_no, bool_or(ragged) AS ragged,
         bool_or(field IS NOT NULL
                 AND field NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan',
                                   'None', '<NA>', '#N/A', '#NA')
                 AND NOT regexp_full_match(field, '[+-]?(([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:inf|infinity))')) AS bad
  FROM cells GROUP BY ALL),
per_line AS (
  SELECT d.upload_id, d.line_no, len(d.fields) <> len(d.header) AS ragged, coalesce(f.bad, false) AS bad
  FROM data d LEFT JOIN flags f ON f.upload_id = d.upload_id AND f.line_no = d.line_no),
status AS (
  SELECT r.upload_id, r.submission_id, r.role, h.header,
         CAST((SELECT count(*) FROM per_line p WHERE p.upload_id = r.upload_id) AS BIGINT) AS n_rows,
         CASE WHEN h.header IS NULL THEN 'empty'
              WHEN NOT EXISTS (SELECT 1 FROM per_line p WHERE p.upload_id = r.upload_id) THEN 'header_only'
              WHEN EXISTS (SELECT 1 FROM per_line p WHERE p.upload_id = r.upload_id AND p.ragged) THEN 'ragged'
              WHEN EXISTS (SELECT 1 FROM per_line p WHERE p.upload_id = r.upload_id AND p.bad) THEN 'non_numeric'
         END AS reason,
         r.required
  FROM req r LEFT JOIN head h ON h.upload_id = r.upload_id),
ok_cells AS (
  SELECT c.upload_id, c.line_no, c.column_name,
         CASE WHEN c.field IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan',
                               'None', '<NA>', '#N/A', '#NA') THEN NULL
              ELSE TRY_CAST(c.field AS DOUBLE) END AS value
  FROM cells c JOIN status s ON s.upload_id = c.upload_id WHERE s.reason IS NULL),
colcheck AS (
  SELECT upload_id, submission_id, role,
         list_filter(required, lambda n: coalesce(list_position(header, n), 0) = 0) AS missing
  FROM status WHERE reason IS NULL),
repeated AS (
  SELECT DISTINCT c.upload_id FROM ok_cells c JOIN status s ON s.upload_id = c.upload_id
  WHERE s.role IN ('train', 'ideal') AND c.column_name = 'x' AND c.value IS NOT NULL
  GROUP BY c.upload_id, c.value HAVING count(*) > 1),
per_role AS (
  SELECT u.submission_id, r.role,
         count(s.upload_id) AS n_files,
         count(*) FILTER (WHERE s.reason IS NOT NULL) AS n_bad,
         count(*) FILTER (WHERE s.reason IS NULL AND len(cc.missing) > 0) AS n_cols,
         count(*) FILTER (WHERE s.upload_id IN (SELECT upload_id FROM repeated)) AS n_rep,
         r.ord
  FROM (SELECT DISTINCT submission_id FROM uploads) u
  CROSS JOIN (VALUES ('train', 1), ('ideal', 2), ('test', 3)) r(role, ord)
  LEFT JOIN status s ON s.submission_id = u.submission_id AND s.role = r.role
  LEFT JOIN colcheck cc ON cc.upload_id = s.upload_id
  GROUP BY u.submission_id, r.role, r.ord),
quarantine AS (
  SELECT submission_id,
    CASE WHEN bool_or(n_files <> 1) THEN 'missing_file'
         WHEN bool_or(n_bad > 0) THEN 'unparsable'
         WHEN bool_or(n_cols > 0) THEN 'missing_columns'
         WHEN bool_or(n_rep > 0) THEN 'repeated_x' ELSE 'ok' END AS status,
    CASE WHEN bool_or(n_files <> 1) THEN arg_min(role, ord) FILTER (WHERE n_files <> 1)
         WHEN bool_or(n_bad > 0) THEN arg_min(role, ord) FILTER (WHERE n_bad > 0)
         WHEN bool_or(n_cols > 0) THEN arg_min(role, ord) FILTER (WHERE n_cols > 0)
         WHEN bool_or(n_rep > 0) THEN arg_min(role, ord) FILTER (WHERE n_rep > 0) END AS bad_role
  FROM per_role GROUP BY submission_id)
"""

CSV_SCAN_SQL = "WITH " + PARSE_CTES + """
SELECT upload_id, line_no, column_name, value FROM ok_cells
"""

VALIDATE_COLUMNS_SQL = "WITH " + PARSE_CTES + """
SELECT upload_id, submission_id, role, CAST(len(missing) AS INTEGER) AS n_missing,
       CASE WHEN len(missing) > 0 THEN array_to_string(missing, ',') END AS missing,
       len(missing) = 0 AS valid
FROM colcheck
"""

SUBMISSION_QUARANTINE_SQL = "WITH " + PARSE_CTES + """
SELECT submission_id, status, bad_role FROM quarantine
"""

SUBMISSION_SHAPES_SQL = "WITH " + PARSE_CTES + """
SELECT upload_id, submission_id, role, n_rows, CAST(len(header) AS INTEGER) AS n_columns
FROM status WHERE reason IS NULL
"""

# Accepted submissions as study tables: each submission is its own study and catalogue.
SUBMISSION_TABLE_CTES = PARSE_CTES + """,
ok AS (SELECT submission_id FROM quarantine WHERE status = 'ok'),
wide AS (
  SELECT s.submission_id, s.role, c.line_no, c.column_name, c.value
  FROM ok_cells c JOIN status s ON s.upload_id = c.upload_id
  WHERE s.submission_id IN (SELECT submission_id FROM ok)),
sub_train AS (
  SELECT * FROM (SELECT submission_id AS study_id, line_no, column_name, value FROM wide WHERE role = 'train')
  PIVOT (first(value) FOR column_name IN ('x', 'y1', 'y2', 'y3', 'y4'))),
sub_train_t AS (SELECT study_id, x, y1, y2, y3, y4 FROM sub_train),
sub_ideal_l AS (SELECT submission_id AS catalogue_id, line_no, column_name, value FROM wide WHERE role = 'ideal'),
sub_ideal AS (
  SELECT catalogue_id, line_no,
         max(value) FILTER (WHERE column_name = 'x') AS x,
""" + ",\n".join(
    f"         max(value) FILTER (WHERE column_name = 'y{k}') AS y{k}" for k in range(1, 51)
) + """
  FROM sub_ideal_l GROUP BY catalogue_id, line_no),
sub_ideal_t AS (SELECT catalogue_id, x, COLUMNS('^y[0-9]+$') FROM sub_ideal),
sub_studies AS (SELECT submission_id AS study_id, submission_id AS catalogue_id FROM ok),
sub_test AS (
  SELECT * FROM (SELECT submission_id AS study_id, line_no, column_name, value FROM wide WHERE role = 'test')
  PIVOT (first(value) FOR column_name IN ('x', 'y'))),
""" + FIT_INPUTS_TEMPLATE.format(studies="sub_studies", ideal="sub_ideal_t", training="sub_train_t")

SUBMISSION_MODEL_SQL = "WITH " + SUBMISSION_TABLE_CTES + """
SELECT o.submission_id, s.series, b.candidate, b.sse, b.max_dev, b.n_overlap
FROM ok o CROSS JOIN (VALUES ('y1'), ('y2'), ('y3'), ('y4')) s(series)
LEFT JOIN best b ON b.study_id = o.submission_id AND b.series = s.series
"""

CSV_SUBMISSION_RUN_SQL = "WITH " + SUBMISSION_TABLE_CTES + """,
dev AS (
  SELECT t.study_id, t.line_no, b.series, b.candidate, abs(t.y - c.cy) AS delta,
         b.max_dev * 1.4142135623730951 AS tol
  FROM sub_test t JOIN best b ON b.study_id = t.study_id
  JOIN cl c ON c.catalogue_id = b.catalogue_id AND c.candidate = b.candidate AND c.x = t.x
  WHERE isfinite(t.x) AND isfinite(t.y)),
win AS (
  SELECT * FROM dev WHERE delta <= tol AND isfinite(delta)
  QUALIFY row_number() OVER (PARTITION BY study_id, line_no ORDER BY delta, series) = 1)
SELECT t.study_id AS submission_id, t.line_no, t.x, t.y,
       round_even(w.delta * 1e6, 0) / 1e6 AS delta_y, w.candidate AS ideal_func_no
FROM sub_test t LEFT JOIN win w ON w.study_id = t.study_id AND w.line_no = t.line_no
"""

SUBMISSION_MATCH_SUMMARY_SQL = "WITH " + SUBMISSION_TABLE_CTES + """,
dev AS (
  SELECT t.study_id, t.line_no, abs(t.y - c.cy) AS delta, b.max_dev * 1.4142135623730951 AS tol
  FROM sub_test t JOIN best b ON b.study_id = t.study_id
  JOIN cl c ON c.catalogue_id = b.catalogue_id AND c.candidate = b.candidate AND c.x = t.x
  WHERE isfinite(t.x) AND isfinite(t.y)),
hit AS (SELECT DISTINCT study_id, line_no FROM dev WHERE delta <= tol AND isfinite(delta))
SELECT t.study_id AS submission_id, CAST(count(*) AS BIGINT) AS total,
       CAST(count(h.line_no) AS BIGINT) AS matched, CAST(count(*) - count(h.line_no) AS BIGINT) AS unmatched
FROM sub_test t LEFT JOIN hit h ON h.study_id = t.study_id AND h.line_no = t.line_no
GROUP BY t.study_id
"""
