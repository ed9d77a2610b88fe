"""Plain SQL statements of the order reports, for checking them on another
engine (DuckDB dialect) over the same tables registered as views."""

# Cleaned records: data lines with at least eleven fields, cleaned and named.
CLEAN_ORDER_RECORDS_SQL = """
WITH d AS (
  SELECT file_name, line_no, string_split(value, ',') AS raw,
         string_split(translate(lower(value), '?%&', ''), ',') AS f
  FROM food_order_lines WHERE line_no > 1
)
SELECT file_name, line_no,
       f[1] AS customer_id, f[2] AS date, f[3] AS timestamp, f[4] AS order_id,
       CASE WHEN ends_with(raw[5], ':') THEN substr(f[5], 1, length(f[5]) - 1) ELSE f[5] END AS items,
       f[6] AS amount, f[7] AS mode, f[8] AS restaurant, f[9] AS status, f[10] AS ratings,
       f[11] AS feedback, CASE WHEN len(raw) >= 12 THEN f[12] ELSE '1' END AS new_col
FROM d WHERE len(raw) >= 11
"""

_CLEAN = "(" + CLEAN_ORDER_RECORDS_SQL + ")"

# Day-first order date: dd-mm-yyyy, yyyy-mm-dd or d/m/yyyy, else null.
_ORDER_DATE = """try_cast(CASE
  WHEN regexp_matches({c}, '^[0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{4}}$') THEN
    split_part({c}, '-', 3) || '-' || lpad(split_part({c}, '-', 2), 2, '0') || '-' || lpad(split_part({c}, '-', 1), 2, '0')
  WHEN regexp_matches({c}, '^[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}$') THEN
    split_part({c}, '-', 1) || '-' || lpad(split_part({c}, '-', 2), 2, '0') || '-' || lpad(split_part({c}, '-', 3), 2, '0')
  WHEN regexp_matches({c}, '^[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}$') THEN
    split_part({c}, '/', 3) || '-' || lpad(split_part({c}, '/', 2), 2, '0') || '-' || lpad(split_part({c}, '/', 1), 2, '0')
END AS DATE)"""

_AMOUNT = "CASE WHEN regexp_matches(amount, '^[0-9]+$') THEN try_cast(amount AS BIGINT) END"

DELIVERED_ORDERS_SQL = f"SELECT * FROM {_CLEAN} c WHERE status = 'delivered'"

OTHER_ORDERS_SQL = f"SELECT * FROM {_CLEAN} c WHERE status IS DISTINCT FROM 'delivered'"

ORDER_STATUS_COUNTS_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS total_count,
       CAST(count(*) FILTER (WHERE status = 'delivered') AS BIGINT) AS delivered_count,
       CAST(count(*) FILTER (WHERE status IS DISTINCT FROM 'delivered') AS BIGINT) AS other_count,
       'Total Count:' || count(*) AS total_label,
       'Delivered count:' || count(*) FILTER (WHERE status = 'delivered') AS delivered_label,
       'Others count:' || count(*) FILTER (WHERE status IS DISTINCT FROM 'delivered') AS other_label
FROM {_CLEAN} c
"""

ORDERS_BY_RESTAURANT_SQL = f"""
SELECT restaurant, CAST(count(*) AS BIGINT) AS orders,
       CAST(count(*) FILTER (WHERE status = 'delivered') AS BIGINT) AS delivered,
       CAST(sum({_AMOUNT}) AS BIGINT) AS amount_total,
       CAST(count(*) FILTER (WHERE regexp_matches(ratings, '^[1-5]$')) AS BIGINT) AS rated,
       avg(CASE WHEN regexp_matches(ratings, '^[1-5]$') THEN CAST(ratings AS INT) END) AS avg_rating
FROM {_CLEAN} c GROUP BY restaurant
"""

ORDERS_BY_PAYMENT_MODE_SQL = f"""
SELECT mode, CAST(count(*) AS BIGINT) AS orders,
       CAST(count(*) FILTER (WHERE status = 'delivered') AS BIGINT) AS delivered,
       CAST(sum({_AMOUNT}) AS BIGINT) AS amount_total
FROM {_CLEAN} c GROUP BY mode
"""

DAILY_ORDER_COUNTS_SQL = f"""
SELECT {_ORDER_DATE.format(c='date')} AS order_date, CAST(count(*) AS BIGINT) AS orders,
       CAST(count(*) FILTER (WHERE status = 'delivered') AS BIGINT) AS delivered
FROM {_CLEAN} c GROUP BY 1
"""

DEDUPE_ORDERS_SQL = f"""
SELECT order_id, file_name, line_no, customer_id, date, timestamp, items, amount, mode,
       restaurant, status, ratings, feedback, new_col
FROM (
  SELECT c.*, row_number() OVER (PARTITION BY order_id ORDER BY l.arrived_at, c.file_name, c.line_no) AS rn
  FROM {_CLEAN} c LEFT JOIN landing_files l USING (file_name)
) WHERE rn = 1
"""

CUSTOMER_ORDER_SUMMARY_SQL = f"""
SELECT customer_id, CAST(count(*) AS BIGINT) AS orders,
       CAST(count(*) FILTER (WHERE status = 'delivered') AS BIGINT) AS delivered,
       CAST(sum({_AMOUNT}) AS BIGINT) AS amount_total,
       min({_ORDER_DATE.format(c='date')}) AS first_date,
       max({_ORDER_DATE.format(c='date')}) AS last_date
FROM ({DEDUPE_ORDERS_SQL}) u GROUP BY customer_id
"""

TOP_RESTAURANTS_SQL = f"""
SELECT restaurant, delivered_orders, rank FROM (
  SELECT restaurant, CAST(count(DISTINCT order_id) AS BIGINT) AS delivered_orders,
         CAST(rank() OVER (ORDER BY count(DISTINCT order_id) DESC) AS INT) AS rank
  FROM {_CLEAN} c WHERE status = 'delivered' GROUP BY restaurant
) WHERE rank <= 10
"""

HOURLY_ORDER_PROFILE_SQL = f"""
SELECT h AS hour, CAST(count(*) AS BIGINT) AS orders,
       CAST(count(*) FILTER (WHERE status = 'delivered') AS BIGINT) AS delivered,
       count(*) FILTER (WHERE status = 'delivered') / count(*) AS delivered_share
FROM (SELECT *, CASE WHEN regexp_matches(split_part(timestamp, ':', 1), '^[0-9]{{1,2}}$')
                      AND CAST(split_part(timestamp, ':', 1) AS INT) <= 23
                     THEN CAST(split_part(timestamp, ':', 1) AS INT) END AS h
      FROM {_CLEAN} c) GROUP BY h
"""

ITEM_FREQUENCY_SQL = f"""
SELECT item, CAST(count(DISTINCT rid) AS BIGINT) AS orders, CAST(count(*) AS BIGINT) AS mentions
FROM (SELECT file_name || ':' || line_no AS rid,
             unnest(list_filter(string_split(items, ':'), lambda x: x <> '')) AS item
      FROM {_CLEAN} c)
GROUP BY item
"""

FEEDBACK_TERM_FREQUENCY_SQL = f"""
SELECT term, CAST(count(DISTINCT rid) AS BIGINT) AS records, CAST(count(*) AS BIGINT) AS occurrences
FROM (SELECT file_name || ':' || line_no AS rid,
             unnest(regexp_extract_all(feedback, '[\\p{{L}}\\p{{Nd}}]+')) AS term
      FROM {_CLEAN} c)
GROUP BY term
"""

LATE_ORDER_PROFILE_SQL = f"""
SELECT CAST(date_diff('day', od, fd) AS INT) AS days_late, CAST(count(*) AS BIGINT) AS records
FROM (SELECT {_ORDER_DATE.format(c='date')} AS od,
             CAST(regexp_extract(file_name, '/([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})/', 1) AS DATE) AS fd
      FROM {_CLEAN} c)
WHERE od IS NOT NULL GROUP BY 1
"""

RESTAURANT_DAILY_REVENUE_SQL = f"""
SELECT restaurant, od AS order_date, CAST(count(*) AS BIGINT) AS orders,
       CAST(count(*) FILTER (WHERE status = 'delivered') AS BIGINT) AS delivered,
       CAST(coalesce(sum(CASE WHEN status = 'delivered' THEN {_AMOUNT} END), 0) AS BIGINT) AS revenue
FROM (SELECT *, {_ORDER_DATE.format(c='date')} AS od FROM ({DEDUPE_ORDERS_SQL}) u)
WHERE od IS NOT NULL GROUP BY restaurant, od
"""

ORDER_TEXT_SCAN_SQL = "SELECT file_name, line_no, value FROM food_order_lines WHERE line_no > 1"

ORDER_FIELD_COUNT_PROFILE_SQL = """
SELECT file_name, CAST(len(string_split(value, ',')) AS INT) AS fields, CAST(count(*) AS BIGINT) AS lines
FROM food_order_lines WHERE line_no > 1 GROUP BY 1, 2
"""

ROUTE_ORDERS_WITH_QUARANTINE_SQL = """
WITH d AS (
  SELECT file_name, line_no, value, string_split(value, ',') AS raw,
         string_split(translate(lower(value), '?%&', ''), ',') AS f
  FROM food_order_lines WHERE line_no > 1
), c AS (
  SELECT file_name, line_no, value AS raw, len(raw) < 11 AS short,
         f[1] AS customer_id, f[2] AS date, f[3] AS timestamp, f[4] AS order_id,
         CASE WHEN ends_with(raw[5], ':') THEN substr(f[5], 1, length(f[5]) - 1) ELSE f[5] END AS items,
         f[6] AS amount, f[7] AS mode, f[8] AS restaurant, f[9] AS status, f[10] AS ratings,
         f[11] AS feedback, CASE WHEN len(raw) >= 12 THEN f[12] ELSE '1' END AS new_col
  FROM d
)
SELECT file_name, line_no, raw,
       CASE WHEN NOT short THEN customer_id END AS customer_id, CASE WHEN NOT short THEN date END AS date,
       CASE WHEN NOT short THEN timestamp END AS timestamp, CASE WHEN NOT short THEN order_id END AS order_id,
       CASE WHEN NOT short THEN items END AS items, CASE WHEN NOT short THEN amount END AS amount,
       CASE WHEN NOT short THEN mode END AS mode, CASE WHEN NOT short THEN restaurant END AS restaurant,
       CASE WHEN NOT short THEN status END AS status, CASE WHEN NOT short THEN ratings END AS ratings,
       CASE WHEN NOT short THEN feedback END AS feedback, CASE WHEN NOT short THEN new_col END AS new_col,
       CASE WHEN short THEN 'quarantine' WHEN status = 'delivered' THEN 'delivered' ELSE 'other' END AS route
FROM c
"""

CUSTOMER_RETENTION_SQL = f"""
WITH o AS (
  SELECT DISTINCT customer_id, date_trunc('month', {_ORDER_DATE.format(c='date')}) AS month
  FROM ({DEDUPE_ORDERS_SQL}) u WHERE {_ORDER_DATE.format(c='date')} IS NOT NULL
), c AS (SELECT customer_id, min(month) AS cohort FROM o GROUP BY customer_id),
s AS (SELECT cohort, count(*) AS cohort_size FROM c GROUP BY cohort)
SELECT CAST(cohort AS DATE) AS cohort, CAST(date_diff('month', cohort, month) AS INT) AS months_later,
       cohort_size, count(*) AS customers, count(*) / cohort_size AS retention
FROM o JOIN c USING (customer_id) JOIN s USING (cohort) GROUP BY cohort, month, cohort_size
"""

DISHES_ORDERED_TOGETHER_SQL = f"""
WITH d AS (
  SELECT DISTINCT order_id, unnest(list_filter(string_split(items, ':'), lambda x: x <> '')) AS item
  FROM ({DEDUPE_ORDERS_SQL}) u
), n AS (SELECT item, count(*) AS orders FROM d GROUP BY item),
p AS (SELECT a.item, b.item AS other_item, count(*) AS together
      FROM d a JOIN d b ON a.order_id = b.order_id AND a.item <> b.item GROUP BY 1, 2)
SELECT p.item, other_item, n.orders AS item_orders, together, together / n.orders AS confidence,
       together / n.orders / (m.orders / (SELECT count(DISTINCT order_id) FROM d)) AS lift
FROM p JOIN n ON p.item = n.item JOIN n m ON p.other_item = m.item
"""

# Greatest difference between the shares of a file's values and of all earlier files' values
# up to any number; the job's distances are within 0.01 of these.
ORDER_FILE_DISTANCES_SQL = f"""
WITH v AS (
  SELECT file_name, arrived_at, unnest([
    {{'measure': 'amount', 'v': CASE WHEN regexp_full_match(amount, '[0-9]{{1,15}}') THEN CAST(amount AS BIGINT) END}},
    {{'measure': 'ratings', 'v': CASE WHEN regexp_full_match(ratings, '[1-5]') THEN CAST(ratings AS BIGINT) END}},
    {{'measure': 'hour', 'v': CASE WHEN regexp_full_match(split_part(timestamp, ':', 1), '[0-9]|[01][0-9]|2[0-3]')
                            THEN CAST(split_part(timestamp, ':', 1) AS BIGINT) END}}], recursive := true)
  FROM {_CLEAN} c JOIN landing_files USING (file_name)
), n AS (SELECT file_name, arrived_at, measure, v, count(*) AS n FROM v WHERE v IS NOT NULL GROUP BY ALL),
files AS (SELECT DISTINCT file_name, arrived_at, measure FROM n),
steps AS (
  SELECT f.file_name, f.measure, n.v, sum(n.n) FILTER (WHERE n.file_name = f.file_name) AS own,
         sum(n.n) FILTER (WHERE n.file_name <> f.file_name) AS earlier
  FROM files f JOIN n ON n.measure = f.measure AND (n.arrived_at, n.file_name) <= (f.arrived_at, f.file_name)
  GROUP BY ALL
), shares AS (
  SELECT file_name, measure, sum(own) OVER f AS measured, sum(earlier) OVER f AS before,
         coalesce(sum(own) OVER u, 0) / sum(own) OVER f - coalesce(sum(earlier) OVER u, 0) / sum(earlier) OVER f AS d
  FROM steps WINDOW f AS (PARTITION BY file_name, measure), u AS (PARTITION BY file_name, measure ORDER BY v)
)
SELECT file_name, measure, CAST(any_value(measured) AS BIGINT) AS measured, max(abs(d)) AS distance,
       1.63 * sqrt(1 / any_value(measured) + 1 / any_value(before)) AS max_usual
FROM shares WHERE before > 0 GROUP BY ALL
"""
