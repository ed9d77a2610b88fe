"""Plain SQL statements of what the ETL jobs return (DuckDB dialect)."""

from landwise.plans.landing_sql import _ACCEPTED, _NAME_FIELDS

# Ingest audit: accepted and rejected data lines per listed name file.
INGEST_AUDIT_SQL = f"""
SELECT f.file_name AS filename, CAST(coalesce(a.ins, 0) AS BIGINT) AS inserts,
       CAST(coalesce(a.rej, 0) AS BIGINT) AS rejects,
       CAST(coalesce(a.ins, 0) + coalesce(a.rej, 0) AS BIGINT) AS total
FROM landing_files f LEFT JOIN (
  SELECT file_name, count(*) FILTER (WHERE coalesce({_ACCEPTED}, false)) AS ins,
         count(*) FILTER (WHERE NOT coalesce({_ACCEPTED}, false)) AS rej
  FROM {_NAME_FIELDS} n GROUP BY file_name
) a USING (file_name)
WHERE f.kind = 'names'
"""

# Whole-file load: blank lines skipped; exactly 3 fields, non-empty name,
# empty or strict-integer count; a file loads only if all lines are valid.
LOAD_NAME_FILES_SQL = """
WITH d AS (
  SELECT file_name, line_no, value, string_split(value, ',') AS f FROM name_file_lines WHERE line_no > 1
), v AS (
  SELECT file_name, line_no, value = '' AS blank,
         value = '' OR (len(f) = 3 AND f[1] <> '' AND (f[3] = '' OR (
           regexp_matches(trim(f[3], ' '), '^[+-]?[0-9]+$') AND try_cast(trim(f[3], ' ') AS BIGINT) IS NOT NULL)))
           AS valid
  FROM d
), per AS (
  SELECT file_name, min(line_no) FILTER (WHERE NOT valid) AS bad, count(*) FILTER (WHERE NOT blank) AS n
  FROM v GROUP BY file_name
)
SELECT l.file_name, CASE WHEN per.bad IS NULL THEN 'loaded' ELSE 'refused' END AS status,
       CAST(CASE WHEN per.bad IS NULL THEN coalesce(per.n, 0) ELSE 0 END AS BIGINT) AS rows,
       CAST(per.bad AS BIGINT) AS first_bad_line
FROM landing_files l LEFT JOIN per USING (file_name) WHERE l.kind = 'names'
"""

# Upsert: newest file wins per key; other target keys keep one row; null
# genders stay.  Counts per key are compared, as any one duplicate may stay.
UPSERT_NAME_COUNTS_KEYS_SQL = f"""
WITH inc AS (
  SELECT f[1] AS name, f[2] AS gender, CAST(c AS BIGINT) AS count,
         CAST(regexp_extract(n.file_name, 'yob([0-9]{{4}})', 1) AS INT) AS year,
         l.arrived_at, n.file_name, n.line_no
  FROM {_NAME_FIELDS} n JOIN landing_files l USING (file_name) WHERE {_ACCEPTED}
), newest AS (
  SELECT name, gender, year, arg_max(count, struct_pack(a := arrived_at, f := file_name, l := line_no)) AS count
  FROM inc GROUP BY 1, 2, 3
)
SELECT name, gender, year, count FROM newest
UNION ALL
SELECT DISTINCT ON (name, gender, year) t.name, t.gender, t.year, NULL AS count
FROM name_counts t WHERE t.gender IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM newest n WHERE n.name = t.name AND n.gender = t.gender AND n.year = t.year)
UNION ALL
SELECT name, gender, year, count FROM name_counts WHERE gender IS NULL
"""
