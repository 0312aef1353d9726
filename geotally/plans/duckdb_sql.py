"""DuckDB statements that state what several jobs return.

They are independent formulations (brute force over all city pairs, plain
window functions) used by the tests to check the Spark jobs.  Each runs over
the raw tables registered as views under their own names.
"""

DECIMAL_RE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Current state of the interaction store: latest written_at, then write_id.
CURRENT_INTERACTIONS_SQL = """
SELECT user_id, time_stamp, duration, latitude, longitude
FROM interaction_writes
QUALIFY row_number() OVER (PARTITION BY user_id, time_stamp
                           ORDER BY written_at DESC, write_id DESC) = 1
"""

# City lines before the name key: long enough, not a district, numeric coordinates.
CITY_LINES_SQL = f"""
SELECT line_no, name, CAST(lat_t AS DOUBLE) AS latitude, CAST(lon_t AS DOUBLE) AS longitude,
       country
FROM (
  SELECT line_no, replace(f[2], ',', '') AS name, replace(f[5], ',', '') AS lat_t,
         replace(f[6], ',', '') AS lon_t, replace(f[9], ',', '') AS country
  FROM (SELECT line_no, string_split(line, chr(9)) AS f FROM gazetteer_lines)
  WHERE len(f) >= 11 AND NOT (f[11] = '22' AND f[9] = 'CN' AND f[2] <> 'Beijing')
)
WHERE regexp_matches(lat_t, '{DECIMAL_RE}') AND regexp_matches(lon_t, '{DECIMAL_RE}')
"""

# The city table: the last line of each name wins.
CITIES_SQL = f"""
SELECT name, latitude, longitude, country FROM ({CITY_LINES_SQL})
QUALIFY row_number() OVER (PARTITION BY name ORDER BY line_no DESC) = 1
"""

# Brute-force nearest city of every current interaction.
NEAREST_CITY_SQL = f"""
WITH cur AS ({CURRENT_INTERACTIONS_SQL}), cities AS ({CITIES_SQL}),
best AS (
  SELECT i.user_id, i.time_stamp, c.name AS city_name, c.country AS city_country,
         c.latitude AS city_latitude, c.longitude AS city_longitude,
         (i.latitude - c.latitude) * (i.latitude - c.latitude)
       + (i.longitude - c.longitude) * (i.longitude - c.longitude) AS distance_sq
  FROM cur i, cities c
  WHERE isfinite(i.latitude) AND isfinite(i.longitude)
  QUALIFY row_number() OVER (PARTITION BY i.user_id, i.time_stamp
      ORDER BY distance_sq, c.name, c.country, c.latitude, c.longitude) = 1
)
SELECT cur.*, best.city_name, best.city_country, best.city_latitude, best.city_longitude,
       best.distance_sq
FROM cur LEFT JOIN best ON cur.user_id = best.user_id AND cur.time_stamp = best.time_stamp
"""


def top_cities_sql(country: str | None) -> str:
    """Ranked city report for one country (None for the world)."""
    where = "" if country is None else f"AND lower(city_country) = lower('{country}')"
    return f"""
WITH e AS ({NEAREST_CITY_SQL}),
n AS (
  SELECT city_name AS name, city_country AS country, city_latitude AS latitude,
         city_longitude AS longitude, count(*) AS num_interactions
  FROM e WHERE city_name IS NOT NULL {where}
  GROUP BY ALL
)
SELECT *, CAST(row_number() OVER (ORDER BY num_interactions DESC, name, country) AS INTEGER)
  AS position
FROM n
"""


TOP_CITIES_WORLD_SQL = top_cities_sql(None)
TOP_CITIES_CN_SQL = top_cities_sql("CN")
TOP_CITIES_US_SQL = top_cities_sql("US")

TRACE_DATE_RE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"
TRACE_TIME_RE = r"^[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}$"

# Every considered trace data line with its parsed fields and first failing check.
TRACE_PARSED_SQL = f"""
SELECT user_id, file_name, line_no, line, lat_t, lon_t, date, time,
       CAST(epoch(try_strptime(date || ' ' || time, '%Y-%m-%d %H:%M:%S')) AS BIGINT) AS epoch_s,
       CASE WHEN n < 7 THEN 'fields'
            WHEN NOT (coalesce(regexp_matches(lat_t, '{DECIMAL_RE}'), false)
                      AND coalesce(regexp_matches(lon_t, '{DECIMAL_RE}'), false))
              THEN 'coordinates'
            WHEN NOT (coalesce(regexp_matches(date, '{TRACE_DATE_RE}'), false)
                      AND coalesce(regexp_matches(time, '{TRACE_TIME_RE}'), false))
                 OR try_strptime(date || ' ' || time, '%Y-%m-%d %H:%M:%S') IS NULL
              THEN 'time'
       END AS reason
FROM (
  SELECT user_dir AS user_id, file_name, line_no, line, len(f) AS n, f[1] AS lat_t,
         f[2] AS lon_t, f[6] AS date, regexp_replace(f[7], '\\s+$', '') AS time
  FROM (SELECT *, string_split(line, ',') AS f FROM trace_lines)
  WHERE NOT starts_with(user_dir, '.') AND NOT starts_with(file_name, '.') AND line_no > 6
)
"""

EXTRACT_POINTS_SQL = f"""
SELECT user_id, file_name, line_no, CAST(lat_t AS DOUBLE) AS latitude,
       CAST(lon_t AS DOUBLE) AS longitude, date, time, epoch_s
FROM ({TRACE_PARSED_SQL}) WHERE reason IS NULL
"""

TRACE_LINE_REJECTS_SQL = f"""
SELECT user_id, file_name, line_no, line, reason FROM ({TRACE_PARSED_SQL})
WHERE reason IS NOT NULL
"""

SCAN_TRAJECTORIES_SQL = """
SELECT user_dir AS user_id, file_name, line_no, line FROM trace_lines
WHERE NOT starts_with(user_dir, '.') AND NOT starts_with(file_name, '.') AND line_no > 6
  AND line <> ''
"""

TRACE_TIME_REVERSALS_SQL = f"""
SELECT user_id, file_name, line_no, epoch_s, prev_epoch_s, epoch_s - prev_epoch_s AS step_s
FROM (SELECT *, lag(epoch_s) OVER (PARTITION BY user_id, file_name ORDER BY line_no)
        AS prev_epoch_s FROM ({EXTRACT_POINTS_SQL}))
WHERE epoch_s < prev_epoch_s
"""


def sessions_sql(drop_boundary: bool = True, file_order: bool = False) -> str:
    """Anchored sessions by a recursive walk over each user's ordered points."""
    order = "file_name, line_no" if file_order else "epoch_s, file_name, line_no"
    beyond = "NULL" if drop_boundary else "p.epoch_s"
    beyond_rn = "NULL" if drop_boundary else "p.rn"
    return f"""
WITH RECURSIVE
p AS (SELECT user_id, epoch_s, latitude, longitude,
             row_number() OVER (PARTITION BY user_id ORDER BY {order}) AS rn
      FROM ({EXTRACT_POINTS_SQL})),
w AS (SELECT user_id, rn, epoch_s, epoch_s AS anchor, rn AS anchor_rn FROM p WHERE rn = 1
      UNION ALL
      SELECT p.user_id, p.rn, p.epoch_s,
             CASE WHEN w.anchor IS NULL THEN p.epoch_s
                  WHEN p.epoch_s - w.anchor > 300 THEN {beyond}
                  ELSE w.anchor END,
             CASE WHEN w.anchor IS NULL THEN p.rn
                  WHEN p.epoch_s - w.anchor > 300 THEN {beyond_rn}
                  ELSE w.anchor_rn END
      FROM w JOIN p ON p.user_id = w.user_id AND p.rn = w.rn + 1),
s AS (SELECT user_id, anchor_rn, min(anchor) AS anchor, arg_max(epoch_s, rn) AS last_t,
             count(*) AS num_points
      FROM w WHERE anchor IS NOT NULL GROUP BY user_id, anchor_rn)
SELECT s.user_id, {'s.anchor_rn AS seq_start, ' if file_order else ''}
       CAST(s.anchor AS DOUBLE) AS time_stamp,
       CAST((s.last_t - s.anchor) * 1000 AS DOUBLE) AS duration,
       p.latitude, p.longitude, s.num_points
FROM s JOIN p ON p.user_id = s.user_id AND p.rn = s.anchor_rn
"""


SESSIONIZE_POINTS_SQL = sessions_sql(True)
SESSIONIZE_KEEP_BOUNDARY_SQL = sessions_sql(False)
SESSIONIZE_FILE_ORDER_SQL = sessions_sql(True, file_order=True)

SCAN_GAZETTEER_SQL = """
SELECT line_no, CAST(len(f) AS INTEGER) AS num_fields, f[2] AS name, f[5] AS latitude_text,
       f[6] AS longitude_text, f[9] AS country, f[11] AS admin1
FROM (SELECT line_no, string_split(line, chr(9)) AS f FROM gazetteer_lines)
"""

PREPARE_CITIES_SQL = CITIES_SQL

GAZETTEER_REJECTS_SQL = f"""
SELECT line_no, line, CASE WHEN len(f) < 11 THEN 'fields' ELSE 'coordinates' END AS reason
FROM (SELECT line_no, line, string_split(line, chr(9)) AS f FROM gazetteer_lines)
WHERE len(f) < 11
   OR (NOT (f[11] = '22' AND f[9] = 'CN' AND f[2] <> 'Beijing')
       AND NOT (regexp_matches(replace(f[5], ',', ''), '{DECIMAL_RE}')
                AND regexp_matches(replace(f[6], ',', ''), '{DECIMAL_RE}')))
"""

COLLAPSED_CITY_NAMES_SQL = f"""
SELECT name, count(*) AS num_lines, count(DISTINCT country) AS num_countries,
       max(line_no) AS kept_line_no
FROM ({CITY_LINES_SQL}) GROUP BY name HAVING count(*) > 1
"""

CITIES_CSV_ROUNDTRIP_SQL = CITIES_SQL
INTERACTIONS_CSV_ROUNDTRIP_SQL = CURRENT_INTERACTIONS_SQL

REWRITTEN_KEYS_SQL = """
WITH w AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, time_stamp
                               ORDER BY written_at DESC, write_id DESC) AS rn
  FROM interaction_writes)
SELECT a.user_id, a.time_stamp, count(*) AS num_writes,
       max(CASE WHEN a.rn = 1 THEN a.write_id END) AS winning_write_id,
       bool_or(a.duration IS DISTINCT FROM b.duration OR a.latitude IS DISTINCT FROM b.latitude
               OR a.longitude IS DISTINCT FROM b.longitude) AS changed
FROM w a JOIN w b ON a.user_id = b.user_id AND a.time_stamp = b.time_stamp AND b.rn = 1
GROUP BY a.user_id, a.time_stamp HAVING count(*) > 1
"""

STORE_UUID_CHECK_SQL = f"""
SELECT user_id, time_stamp,
       regexp_full_match(user_id, '[0-9a-fA-F]{{8}}-[0-9a-fA-F]{{4}}-[0-9a-fA-F]{{4}}-[0-9a-fA-F]{{4}}-[0-9a-fA-F]{{12}}') AS is_uuid,
       CASE WHEN regexp_full_match(user_id, '[0-9a-fA-F]{{8}}-[0-9a-fA-F]{{4}}-[0-9a-fA-F]{{4}}-[0-9a-fA-F]{{4}}-[0-9a-fA-F]{{12}}')
            THEN lower(user_id) END AS uuid_text
FROM ({CURRENT_INTERACTIONS_SQL})
"""

INTERACTION_CITIES_SQL = f"""
SELECT user_id, time_stamp, duration, city_name, city_latitude, city_longitude, city_country
FROM ({NEAREST_CITY_SQL})
"""

USER_DURATION_REPORT_SQL = f"""
SELECT user_id, avg(duration) AS avg_duration FROM ({CURRENT_INTERACTIONS_SQL}) GROUP BY user_id
"""

CITY_DURATION_REPORT_SQL = f"""
SELECT *, CAST(row_number() OVER (ORDER BY country, name) AS INTEGER) AS position FROM (
  SELECT city_name AS name, city_country AS country, avg(duration) AS avg_duration,
         count(*) AS num_interactions
  FROM ({NEAREST_CITY_SQL}) WHERE city_name IS NOT NULL
  GROUP BY city_name, city_country, city_latitude, city_longitude HAVING count(*) > 2)
"""

CITY_COUNTS_SQL = f"""
SELECT city_name AS name, city_country AS country, city_latitude AS latitude,
       city_longitude AS longitude, count(*) AS num_interactions
FROM ({NEAREST_CITY_SQL}) WHERE city_name IS NOT NULL GROUP BY ALL
"""

TOP_K_PER_COUNTRY_SQL = f"""
SELECT upper(country) AS country_key, CAST(rank AS INTEGER) AS rank, name, country, latitude,
       longitude, num_interactions
FROM (SELECT *, row_number() OVER (PARTITION BY upper(country)
                                   ORDER BY num_interactions DESC, name, country) AS rank
      FROM ({CITY_COUNTS_SQL}))
WHERE rank <= 10
"""

CITY_REPORTS_ALL_VIEWS_SQL = f"""
WITH c AS ({CITY_COUNTS_SQL}),
v AS (SELECT 'world' AS view, * FROM c
      UNION ALL SELECT 'CN', * FROM c WHERE lower(country) = 'cn'
      UNION ALL SELECT 'US', * FROM c WHERE lower(country) = 'us')
SELECT view, CAST(row_number() OVER (PARTITION BY view
                  ORDER BY num_interactions DESC, name, country) AS INTEGER) AS position,
       name, country, latitude, longitude, num_interactions
FROM v
"""


def map_markers_sql(country: str | None, scale: float, lon0: float, lat0: float) -> str:
    """Marker table of one map view from its city ranking."""
    m0 = f"ln(tan(pi() / 4 + radians({lat0}) / 2))"
    return f"""
SELECT position, name, num_interactions, latitude, longitude,
       400 + {scale} * (radians(longitude) - radians({lon0})) AS x,
       CASE WHEN latitude >= 90 THEN '-inf'::DOUBLE WHEN latitude <= -90 THEN 'inf'::DOUBLE
            ELSE 350 - {scale} * (ln(tan(pi() / 4 + radians(latitude) / 2)) - {m0}) END AS y,
       regexp_replace(name, '[\\s\\p{{Z}}\\x{{85}}.]', '', 'g') AS marker_id,
       regexp_replace(name, '[\\s\\p{{Z}}\\x{{85}}.]', '', 'g') || 'count-label' AS label_id,
       name || ' ' || CAST(num_interactions AS VARCHAR) AS label
FROM ({top_cities_sql(country)}) WHERE position <= 10
"""


MAP_MARKERS_WORLD_SQL = map_markers_sql(None, 110, 0, 0)
MAP_MARKERS_US_SQL = map_markers_sql("US", 350, -117, 47)
MAP_MARKERS_CHINA_SQL = map_markers_sql("CN", 700, 105, 37.5)

POINTS_CSV_ROUNDTRIP_SQL = f"""
SELECT user_id, latitude, longitude, date, time FROM ({EXTRACT_POINTS_SQL})
"""

# Sessions in time order with their anchors, shared by the session-based reports.
SESSION_ROWS_SQL = sessions_sql(True)

TRACE_USER_DURATIONS_SQL = f"""
SELECT user_id, avg(duration) AS avg_duration, count(*) AS num_sessions
FROM ({SESSION_ROWS_SQL}) GROUP BY user_id
"""

NEAREST_CITY_TRACE_POINTS_SQL = f"""
WITH p AS ({EXTRACT_POINTS_SQL}), cities AS ({CITIES_SQL})
SELECT p.user_id, p.file_name, p.line_no, c.name AS city_name, c.country AS city_country,
       (p.latitude - c.latitude) * (p.latitude - c.latitude)
     + (p.longitude - c.longitude) * (p.longitude - c.longitude) AS distance_sq
FROM p, cities c
QUALIFY row_number() OVER (PARTITION BY p.user_id, p.file_name, p.line_no
    ORDER BY distance_sq, c.name, c.country, c.latitude, c.longitude) = 1
"""

TRACE_CITY_DURATIONS_SQL = f"""
WITH s AS (SELECT row_number() OVER () AS sid, * FROM ({SESSION_ROWS_SQL})),
cities AS ({CITIES_SQL}),
a AS (
  SELECT s.sid, s.duration, c.name, c.country, c.latitude, c.longitude
  FROM s, cities c
  WHERE isfinite(s.latitude) AND isfinite(s.longitude)
  QUALIFY row_number() OVER (PARTITION BY s.sid ORDER BY
      (s.latitude - c.latitude) * (s.latitude - c.latitude)
    + (s.longitude - c.longitude) * (s.longitude - c.longitude),
      c.name, c.country, c.latitude, c.longitude) = 1)
SELECT *, CAST(row_number() OVER (ORDER BY country, name) AS INTEGER) AS position FROM (
  SELECT name, country, avg(duration) AS avg_duration, count(*) AS num_interactions
  FROM a GROUP BY name, country, latitude, longitude HAVING count(*) > 2)
"""

SESSION_DURATIONS_BY_DAY_SQL = f"""
SELECT user_id, DATE '1970-01-01' + CAST(floor(time_stamp / 86400) AS INTEGER) AS day,
       count(*) AS num_sessions, CAST(sum(num_points) AS BIGINT) AS num_points,
       sum(duration) AS total_duration
FROM ({SESSION_ROWS_SQL}) GROUP BY ALL
"""
