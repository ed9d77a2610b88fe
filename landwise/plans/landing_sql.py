"""Plain SQL statements of the landed-file reports (DuckDB dialect)."""

NAME_FILE_TEXT_SCAN_SQL = "SELECT file_name, line_no, value FROM name_file_lines WHERE line_no > 1"

# Ingest rule: >= 3 fields, non-empty name and gender, strict 64-bit count.
_NAME_FIELDS = """(SELECT file_name, line_no, value, string_split(value, ',') AS f,
       trim(string_split(value, ',')[3], ' ') AS c FROM name_file_lines WHERE line_no > 1)"""
_ACCEPTED = """len(f) >= 3 AND f[1] <> '' AND f[2] <> '' AND regexp_matches(c, '^[+-]?[0-9]+$')
  AND try_cast(c AS BIGINT) IS NOT NULL"""

ACCEPTED_NAME_ROWS_SQL = f"""
SELECT file_name, line_no, f[1] AS name, f[2] AS gender, CAST(c AS BIGINT) AS count
FROM {_NAME_FIELDS} n WHERE {_ACCEPTED}
"""

REJECTED_NAME_ROWS_KEYS_SQL = f"""
SELECT file_name, line_no, value AS raw FROM {_NAME_FIELDS} n WHERE NOT coalesce({_ACCEPTED}, false)
"""

_ALL_LINES = """(SELECT 'names' AS kind, * FROM name_file_lines
                 UNION ALL SELECT 'food_orders' AS kind, * FROM food_order_lines)"""

LANDING_FILE_INVENTORY_SQL = f"""
SELECT f.file_name, f.kind, f.arrived_at, CAST(coalesce(l.n, 0) AS BIGINT) AS lines,
       CAST(greatest(coalesce(l.n, 0) - 1, 0) AS BIGINT) AS data_lines,
       CAST(coalesce(l.b, 0) AS BIGINT) AS bytes
FROM landing_files f LEFT JOIN (
  SELECT kind, file_name, count(*) AS n, sum(strlen(value) + 1) AS b FROM {_ALL_LINES} a GROUP BY 1, 2
) l ON l.file_name = f.file_name AND l.kind = f.kind
"""

# Brute force: whole-file contents compared as ordered lists.
REDELIVERED_FILES_SQL = f"""
WITH content AS (
  SELECT kind, file_name, list(value ORDER BY line_no) AS body, count(*) AS n
  FROM {_ALL_LINES} a GROUP BY 1, 2 HAVING count(*) > 1
), ranked AS (
  SELECT c.*, l.arrived_at,
         first_value(c.file_name) OVER (PARTITION BY c.kind, c.body ORDER BY l.arrived_at, c.file_name) AS original
  FROM content c JOIN landing_files l USING (file_name)
)
SELECT file_name, original FROM ranked WHERE file_name <> original
"""

FILE_BIRTH_TOTALS_BY_YEAR_SQL = f"""
WITH copies AS ({REDELIVERED_FILES_SQL})
SELECT CAST(regexp_extract(file_name, 'yob([0-9]{{4}})', 1) AS INT) AS year, f[2] AS gender,
       CAST(sum(CAST(c AS BIGINT)) AS BIGINT) AS births, CAST(count(*) AS BIGINT) AS lines
FROM {_NAME_FIELDS} n WHERE {_ACCEPTED} AND file_name NOT IN (SELECT file_name FROM copies)
GROUP BY 1, 2
"""

NAME_REJECT_REASONS_SQL = f"""
SELECT file_name,
       CASE WHEN len(f) < 3 THEN 'fewer than 3 fields' WHEN f[1] = '' THEN 'empty name'
            WHEN f[2] = '' THEN 'empty gender' ELSE 'count is not a 64-bit integer' END AS reason,
       CAST(count(*) AS BIGINT) AS lines
FROM {_NAME_FIELDS} n WHERE NOT coalesce({_ACCEPTED}, false) GROUP BY 1, 2
"""
