"""Plain SQL statements of the service-request reports (DuckDB dialect), for
checking them on another engine over the same tables registered as views.
Timestamps are compared as UTC instants."""

from landwise.schemas import REQUEST_COLUMNS, REQUESTS

CURRENT_REQUESTS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY unique_key ORDER BY last_updat_date DESC) AS rn
  FROM service_requests
) WHERE rn = 1
"""

_CUR = "(" + CURRENT_REQUESTS_SQL + ")"
_HOURS = "(epoch_us(close_date) - epoch_us(created_date)) / 3600000000.0"
_UTC_MONTH = "CAST(date_trunc('month', timezone('UTC', created_date)) AS DATE)"

REQUESTS_BY_COMPLAINT_SQL = f"""
SELECT complaint, status, CAST(count(*) AS BIGINT) AS requests FROM {_CUR} c GROUP BY 1, 2
"""

MONTHLY_REQUEST_VOLUME_SQL = """
SELECT CAST(date_trunc('month', timezone('UTC', created)) AS DATE) AS month, complaint,
       CAST(count(*) AS BIGINT) AS requests
FROM (SELECT unique_key, min(created_date) AS created, arg_max(complaint, last_updat_date) AS complaint
      FROM service_requests GROUP BY unique_key)
WHERE created IS NOT NULL GROUP BY 1, 2
"""

TIME_TO_CLOSE_STATS_SQL = f"""
SELECT complaint, CAST(count(*) AS BIGINT) AS closed, avg(h) AS avg_hours,
       quantile_disc(h, 0.5) AS median_hours
FROM (SELECT complaint, {_HOURS} AS h FROM {_CUR} c
      WHERE created_date IS NOT NULL AND close_date IS NOT NULL)
GROUP BY complaint
"""

OPEN_BACKLOG_BY_DISTRICT_SQL = f"""
SELECT council_district, CAST(count(*) AS BIGINT) AS open_requests, min(created_date) AS oldest_created
FROM {_CUR} c WHERE close_date IS NULL AND status NOT IN ('Closed', 'Duplicate (closed)')
GROUP BY council_district
"""

REQUEST_GRID_COUNTS_SQL = f"""
SELECT CAST(floor(lat * 100) AS BIGINT) AS lat_cell, CAST(floor(long * 100) AS BIGINT) AS long_cell,
       complaint, CAST(count(*) AS BIGINT) AS requests
FROM {_CUR} c WHERE lat IS NOT NULL AND long IS NOT NULL AND NOT (lat = 0 AND long = 0)
GROUP BY 1, 2, 3
"""

TOP_ZIPS_PER_COMPLAINT_SQL = f"""
SELECT * FROM (
  SELECT complaint, zip, CAST(count(*) AS BIGINT) AS requests,
         CAST(rank() OVER (PARTITION BY complaint ORDER BY count(*) DESC) AS INT) AS rank
  FROM {_CUR} c WHERE zip IS NOT NULL AND zip <> '0' GROUP BY complaint, zip
) WHERE rank <= 3
"""

REQUEST_STATUS_TRANSITIONS_SQL = """
SELECT from_status, to_status, CAST(count(*) AS BIGINT) AS transitions FROM (
  SELECT lag(status) OVER (PARTITION BY unique_key ORDER BY last_updat_date) AS from_status,
         status AS to_status,
         row_number() OVER (PARTITION BY unique_key ORDER BY last_updat_date) AS pos
  FROM (SELECT DISTINCT ON (unique_key, last_updat_date) unique_key, last_updat_date, status
        FROM service_requests)
) WHERE pos > 1 GROUP BY 1, 2
"""

QUARANTINE_INVALID_REQUESTS_SQL = """
SELECT unique_key, last_updat_date, reason FROM (
  SELECT unique_key, last_updat_date,
    CASE WHEN created_date IS NULL THEN 'no_created_date'
         WHEN close_date < created_date THEN 'closed_before_created'
         WHEN lat < -90 OR lat > 90 OR long < -180 OR long > 180 OR (lat = 0 AND long = 0)
           THEN 'bad_coordinates' END AS reason
  FROM service_requests
) WHERE reason IS NOT NULL
"""

REQUESTS_BY_CITY_SQL = f"""
SELECT upper(regexp_replace(regexp_replace(city, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g')) AS city_key,
       CAST(count(*) AS BIGINT) AS requests, CAST(count(DISTINCT city) AS BIGINT) AS spellings
FROM {_CUR} c GROUP BY 1
"""

CLOSE_WITHIN_SLA_SQL = f"""
SELECT complaint, {_UTC_MONTH} AS month, CAST(count(*) AS BIGINT) AS requests,
       CAST(count(*) FILTER (WHERE close_date IS NOT NULL AND {_HOURS} <= 48) AS BIGINT) AS on_time,
       count(*) FILTER (WHERE close_date IS NOT NULL AND {_HOURS} <= 48) / count(*) AS on_time_share
FROM {_CUR} c WHERE created_date IS NOT NULL GROUP BY 1, 2
"""

DAILY_OPEN_BACKLOG_SQL = f"""
WITH c AS (SELECT * FROM {_CUR} c WHERE created_date IS NOT NULL),
days AS (
  SELECT unnest(generate_series(min(CAST(timezone('UTC', created_date) AS DATE)),
                                max(CAST(timezone('UTC', created_date) AS DATE)), INTERVAL 1 DAY)) AS d
  FROM c
)
SELECT CAST(d AS DATE) AS day,
  (SELECT CAST(count(*) AS BIGINT) FROM c WHERE CAST(timezone('UTC', created_date) AS DATE) <= CAST(d AS DATE)
     AND (close_date IS NULL OR CAST(timezone('UTC', close_date) AS DATE) > CAST(d AS DATE))) AS open_at_end,
  (SELECT CAST(count(*) AS BIGINT) FROM c WHERE CAST(timezone('UTC', created_date) AS DATE) = CAST(d AS DATE)) AS created,
  (SELECT CAST(count(*) AS BIGINT) FROM c WHERE CAST(timezone('UTC', close_date) AS DATE) = CAST(d AS DATE)) AS closed
FROM days
"""

EXPORT_SOURCE_SQL = "SELECT * FROM service_requests"

EXPORT_REQUESTS_SINCE_SQL = """
SELECT * FROM service_requests WHERE created_date >= TIMESTAMPTZ '2021-01-01 01:01:01+00'
"""

HOURLY_REQUESTS_SQL = """
SELECT date_trunc('hour', last_updat_date) AS window_start, CAST(count(*) AS BIGINT) AS feed_rows,
       CAST(count(DISTINCT unique_key) AS BIGINT) AS requests
FROM (SELECT DISTINCT unique_key, last_updat_date FROM service_requests) GROUP BY 1
"""

# Brute force for small inputs: every linked pair, then components by
# recursive closure over the links.
DUPLICATE_REQUEST_INCIDENTS_SQL = f"""
WITH RECURSIVE p AS (
  SELECT unique_key AS k, complaint AS g, epoch_us(created_date) AS t, lat, long AS lon FROM {_CUR} c
  WHERE created_date IS NOT NULL AND lat IS NOT NULL AND long IS NOT NULL AND NOT (lat = 0 AND long = 0)
), e AS (
  SELECT a.k AS a, b.k AS b FROM p a JOIN p b ON a.g = b.g AND a.k <> b.k
   AND abs(a.t - b.t) <= 3600000000
   AND 2 * 6371008.8 * asin(least(1, sqrt(pow(sin(radians(b.lat - a.lat) / 2), 2)
        + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) <= 100
), r(k, m) AS (
  SELECT a, a FROM e
  UNION
  SELECT r.k, e.b FROM r JOIN e ON r.m = e.a
), comp AS (SELECT k, min(m) AS incident_key FROM r GROUP BY k)
SELECT k AS unique_key, incident_key, CAST(count(*) OVER (PARTITION BY incident_key) AS BIGINT) AS incident_size
FROM comp
"""

REQUESTS_BY_CHANNEL_SQL = f"""
SELECT source, status, CAST(count(*) AS BIGINT) AS requests,
       count(*) / sum(count(*)) OVER (PARTITION BY source) AS share
FROM {_CUR} c GROUP BY source, status
"""

REQUEST_STATUS_HISTORY_SQL = """
WITH r AS (SELECT DISTINCT ON (unique_key, last_updat_date) unique_key, last_updat_date, status FROM service_requests),
f AS (SELECT *, CASE WHEN lag(status) OVER w IS DISTINCT FROM status THEN 1 ELSE 0 END AS new
      FROM r WINDOW w AS (PARTITION BY unique_key ORDER BY last_updat_date)),
p AS (SELECT *, sum(new) OVER (PARTITION BY unique_key ORDER BY last_updat_date) AS period FROM f),
g AS (SELECT unique_key, any_value(status) AS status, min(last_updat_date) AS valid_from, count(*) AS updates
      FROM p GROUP BY unique_key, period)
SELECT unique_key, status, valid_from, lead(valid_from) OVER w AS valid_to, updates, lead(valid_from) OVER w IS NULL AS is_current
FROM g WINDOW w AS (PARTITION BY unique_key ORDER BY valid_from)
"""

_SINCE = "TIMESTAMPTZ '2021-01-01 01:01:01+00'"
_CHANGED = ", ".join(f"CASE WHEN n.{c} IS DISTINCT FROM o.{c} THEN '{c}' END" for c in REQUEST_COLUMNS)

CHANGED_REQUESTS_SQL = f"""
WITH o AS ({CURRENT_REQUESTS_SQL.replace("FROM service_requests", f"FROM service_requests WHERE last_updat_date < {_SINCE}")})
SELECT CASE WHEN o.unique_key IS NULL THEN 'insert' ELSE 'update' END AS op,
       CASE WHEN o.unique_key IS NULL THEN [] ELSE list_filter([{_CHANGED}], lambda x: x IS NOT NULL) END AS changed, n.*
FROM {_CUR} n LEFT JOIN o ON n.unique_key = o.unique_key WHERE n.last_updat_date >= {_SINCE}
"""

_SQL_TYPES = {"timestamp": "TIMESTAMPTZ", "double": "DOUBLE", "bigint": "BIGINT"}
_TYPED = [(f.name, _SQL_TYPES.get(f.dataType.simpleString())) for f in REQUESTS.fields]
_FIELD = """nullif(CASE WHEN starts_with(f[{i}], '"') THEN replace(substr(f[{i}], 2, length(f[{i}]) - 2), '""', '"') ELSE f[{i}] END, '')"""

LOAD_REQUEST_FILES_SQL = f"""
WITH l AS (SELECT file_name, line_no, regexp_extract_all(value || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS f
           FROM request_file_lines WHERE line_no > 1 AND value <> ''),
t AS (SELECT file_name, line_no, len(f) AS n, {", ".join(f"{_FIELD.format(i=i + 1)} AS {c}" for i, c in enumerate(REQUEST_COLUMNS))} FROM l),
v AS (SELECT file_name, line_no, {", ".join(f"try_cast({c} AS {t}) AS {c}" if t else c for c, t in _TYPED)},
             n = 22 AND unique_key IS NOT NULL AND complaint IS NOT NULL AND status IS NOT NULL AND last_updat_date IS NOT NULL
             AND {" AND ".join(f"({c} IS NULL OR try_cast({c} AS {t}) IS NOT NULL)" for c, t in _TYPED if t)} AS valid
      FROM t)
SELECT * EXCLUDE (valid) FROM v WHERE file_name NOT IN (SELECT file_name FROM v WHERE NOT valid)
"""

# Requests whose warning, 12 hours before the 48-hour limit, is due by the feed's latest update.
DEADLINE_ALERTS_SQL = f"""
SELECT unique_key, complaint, created_date + INTERVAL 36 HOUR AS warn_at, created_date + INTERVAL 48 HOUR AS due_at
FROM ({CURRENT_REQUESTS_SQL}) r
WHERE created_date + INTERVAL 36 HOUR <= (SELECT max(last_updat_date) FROM service_requests)
  AND (close_date IS NULL OR close_date > created_date + INTERVAL 36 HOUR)
"""

# Every request without a district against every place with one.
NEAREST_DISTRICTS_SQL = f"""
WITH located AS (
  SELECT * FROM {_CUR} c WHERE lat BETWEEN -90 AND 90 AND long BETWEEN -180 AND 180 AND NOT (lat = 0 AND long = 0)
), places AS (
  SELECT lat, long, min(unique_key) AS nearest_key, arg_min(council_district, unique_key) AS council_district
  FROM located WHERE council_district IS NOT NULL GROUP BY 1, 2
), pairs AS (
  SELECT r.unique_key, p.nearest_key, p.council_district,
         2 * 6371008.8 * asin(least(1, sqrt(pow(sin(radians(p.lat - r.lat) / 2), 2)
           + cos(radians(r.lat)) * cos(radians(p.lat)) * pow(sin(radians(p.long - r.long) / 2), 2)))) AS distance_m
  FROM located r, places p WHERE r.council_district IS NULL
)
SELECT unique_key, arg_min(nearest_key, distance_m) AS nearest_key, arg_min(council_district, distance_m) AS council_district,
       min(distance_m) AS distance_m
FROM pairs GROUP BY 1
"""
