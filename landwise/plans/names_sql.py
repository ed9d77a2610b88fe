"""Plain SQL statements of the name-table reports (DuckDB dialect), for
checking them on another engine over the same tables registered as views."""

_BIRTHS = """(SELECT name, gender, year, CAST(sum(count) AS BIGINT) AS births FROM name_counts
  WHERE gender IS NOT NULL AND count IS NOT NULL GROUP BY name, gender, year)"""

YEARLY_BIRTH_TOTALS_SQL = """
SELECT year, gender, CAST(sum(count) AS BIGINT) AS births, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT name) AS BIGINT) AS names
FROM name_counts GROUP BY year, gender
"""

NAME_RANK_BY_YEAR_SQL = f"""
SELECT year, gender, name, births,
       CAST(rank() OVER (PARTITION BY year, gender ORDER BY births DESC) AS INT) AS rank
FROM {_BIRTHS} b
"""

TOP_NAMES_PER_YEAR_SQL = f"SELECT * FROM ({NAME_RANK_BY_YEAR_SQL}) WHERE rank <= 10"

NAME_YEAR_OVER_YEAR_SQL = f"""
SELECT b.name, b.gender, b.year, b.births, p.births AS prev_births, b.births - p.births AS change
FROM {_BIRTHS} b LEFT JOIN {_BIRTHS} p
  ON p.name = b.name AND p.gender = b.gender AND p.year = b.year - 1
"""

GENDER_NEUTRAL_NAMES_SQL = """
SELECT year, name, f_births, m_births, f_births / (f_births + m_births) AS female_share FROM (
  SELECT year, name,
         CAST(sum(CASE WHEN gender = 'F' THEN count END) AS BIGINT) AS f_births,
         CAST(sum(CASE WHEN gender = 'M' THEN count END) AS BIGINT) AS m_births
  FROM name_counts GROUP BY year, name
) WHERE f_births > 0 AND m_births > 0
"""

NAME_LIFESPAN_SQL = f"""
SELECT name, gender, min(year) AS first_year, max(year) AS last_year,
       arg_max(year, struct_pack(b := births, y := -year)) AS peak_year, max(births) AS peak_births,
       CAST(sum(births) AS BIGINT) AS total_births
FROM {_BIRTHS} b GROUP BY name, gender
"""

NAME_SHARE_OF_YEAR_SQL = f"""
SELECT year, gender, name, births,
       CASE WHEN sum(births) OVER (PARTITION BY year, gender) <> 0
            THEN births / sum(births) OVER (PARTITION BY year, gender) END AS share
FROM {_BIRTHS} b
"""

CUMULATIVE_NAME_COUNTS_SQL = f"""
SELECT name, gender, year, births,
       CAST(sum(births) OVER (PARTITION BY name, gender ORDER BY year) AS BIGINT) AS cumulative_births
FROM {_BIRTHS} b
"""

DEDUPE_NAME_COUNTS_SQL = "SELECT DISTINCT name, gender, count, year FROM name_counts"

NAME_COUNT_QUANTILES_EXACT_SQL = """
SELECT year, quantile_disc(count, 0.5) AS p50, quantile_disc(count, 0.9) AS p90
FROM name_counts WHERE count IS NOT NULL GROUP BY year
"""

PREVIEW_SOURCE_SQL = "SELECT name, gender, count, year FROM name_counts"

COPY_AND_TOTAL_NAMES_SQL = """
SELECT gender, CAST(sum(count) AS BIGINT) AS total_count FROM name_counts GROUP BY gender
"""

# Two spellings are variants if they agree without the letter at one place, or if one is the other without a letter.
NAME_SPELLING_VARIANTS_SQL = """
WITH s AS (
  SELECT lower(trim(name, ' ')) AS spelling, CAST(coalesce(sum(count), 0) AS BIGINT) AS births
  FROM name_counts GROUP BY 1 HAVING lower(trim(name, ' ')) <> ''
), cut AS (
  SELECT spelling, births, i, substring(spelling, 1, i - 1) || substring(spelling, i + 1) AS rest
  FROM (SELECT *, unnest(range(1, length(spelling) + 1)) AS i FROM s)
), pairs AS (
  SELECT a.spelling AS x, a.births AS bx, b.spelling AS y, b.births AS bz FROM cut a JOIN cut b USING (i, rest) WHERE a.spelling < b.spelling
  UNION
  SELECT least(a.spelling, b.spelling), CASE WHEN a.spelling < b.spelling THEN a.births ELSE b.births END,
         greatest(a.spelling, b.spelling), CASE WHEN a.spelling < b.spelling THEN b.births ELSE a.births END
  FROM cut a JOIN s b ON a.rest = b.spelling
)
SELECT CASE WHEN bz > bx THEN y ELSE x END AS name, CASE WHEN bz > bx THEN x ELSE y END AS variant,
       greatest(bx, bz) AS births, least(bx, bz) AS variant_births
FROM pairs
"""

BIRTH_SUBTOTALS_SQL = """
WITH n AS (SELECT CAST(floor(year / 10) * 10 AS INT) AS decade, gender, upper(substring(trim(name, ' '), 1, 1)) AS initial, count FROM name_counts)
SELECT 'initial' AS level, decade, gender, initial, CAST(sum(count) AS BIGINT) AS births, count(*) AS rows FROM n GROUP BY 2, 3, 4
UNION ALL SELECT 'gender', decade, gender, NULL, CAST(sum(count) AS BIGINT), count(*) FROM n GROUP BY 2, 3
UNION ALL SELECT 'decade', decade, NULL, NULL, CAST(sum(count) AS BIGINT), count(*) FROM n GROUP BY 2
UNION ALL SELECT 'all', NULL, NULL, NULL, CAST(sum(count) AS BIGINT), count(*) FROM n
"""
