"""DuckDB SQL stating what the jobs in :mod:`cdrscope.plans.jobs` return.

Each constant is one SELECT over the raw tables registered as views under
their own names (``call_records``, ``ad_requests``, ``seed_rows``). They are
an independent statement of each job's rules, used by the tests to check
the Spark plans; jobs whose rules SQL cannot state (k-means, model fits,
approximate sketches) have none.
"""

from __future__ import annotations


def _ok(c: str) -> str:
    """A coordinate text is an optional sign, digits, '.' or ',', digits."""
    return f"coalesce(regexp_full_match({c}, '[+-]?[0-9]+[.,][0-9]+'), false)"


def _num(c: str) -> str:
    return f"(CASE WHEN {_ok(c)} THEN CAST(replace({c}, ',', '.') AS DOUBLE) END)"


# ddMMMyy:HH:mm:ss, English month in any case, whole text only.
_ET = (
    "(CASE WHEN regexp_full_match(event_start_date, "
    "'[0-9]{2}[A-Za-z]{3}[0-9]{2}:[0-9]{2}:[0-9]{2}:[0-9]{2}') "
    "THEN try_strptime(event_start_date, '%d%b%y:%H:%M:%S') END)"
)

_DELIVERED = (
    "hash_number_A, hash_tariff, event, event_sub, network_service_direction, "
    "event_start_date, LAT, LON, cost, hash_number_B, number_B_category, "
    "call_duration_minutes, data_volume_mb, hash_accum_code, device_type, "
    "phone_price_category, interest_1, interest_2, interest_3, interest_4, interest_5"
)
_RECORD = _DELIVERED + ", file_name, received_at"

DECIMAL_TEXT_CHECK_SQL = f"""
SELECT LAT, LON, {_ok('LAT')} AS lat_ok, {_ok('LON')} AS lon_ok FROM call_records
"""

PARSE_COORDINATES_SQL = f"""
SELECT LAT, LON, {_num('LAT')} AS lat, {_num('LON')} AS lon FROM call_records
"""

PARSE_EVENT_TIME_SQL = f"""
SELECT event_start_date, {_ET} AS event_time FROM call_records
"""

ISO_WEEKDAY_SQL = f"""
SELECT event_start_date, CAST(isodow({_ET}) AS INTEGER) AS weekday FROM call_records
"""

WEEK_NUMBER_SQL = f"""
SELECT event_start_date, CAST(week({_ET}) AS INTEGER) AS year_week FROM call_records
"""

EPOCH_SECONDS_SQL = f"""
SELECT event_start_date, CAST(epoch({_ET}) AS BIGINT) AS epoch_seconds FROM call_records
"""

PLANAR_DISTANCE_SQL = f"""
SELECT LAT, LON,
  CASE WHEN {_ok('LAT')} AND {_ok('LON')}
       THEN sqrt({_num('LAT')} * {_num('LAT')} + {_num('LON')} * {_num('LON')})
       ELSE 0.0 END AS distance
FROM call_records
"""

VALID_COORDINATES_SQL = f"""
SELECT {_RECORD} FROM call_records WHERE {_ok('LAT')} AND {_ok('LON')}
"""

WORKDAYS_ONLY_SQL = f"""
SELECT {_RECORD} FROM call_records WHERE isodow({_ET}) <= 5
"""

EXCLUDE_PRICE_CATEGORY_SQL = f"""
SELECT {_RECORD} FROM call_records WHERE phone_price_category <> '4'
"""

SUBSCRIBER_POSITIONS_SQL = f"""
SELECT hash_number_A, coalesce({_num('LAT')}, 0.0) AS lat, coalesce({_num('LON')}, 0.0) AS lon
FROM call_records
"""

DISTINCT_SUBSCRIBERS_SQL = """
SELECT DISTINCT hash_number_A FROM call_records WHERE hash_number_A IS NOT NULL
"""

SUBSCRIBER_SLICE_SQL = f"""
WITH busiest AS (
  SELECT hash_number_A FROM call_records WHERE hash_number_A IS NOT NULL
  GROUP BY hash_number_A ORDER BY count(*) DESC, hash_number_A DESC LIMIT 1
)
SELECT {_RECORD} FROM call_records WHERE hash_number_A IN (SELECT hash_number_A FROM busiest)
"""

TIME_PARSE_QUARANTINE_SQL = f"""
SELECT {_RECORD} FROM call_records WHERE {_ET} IS NULL
"""

_PLAIN = "'[+-]?[0-9]+(\\.[0-9]+)?'"
_TYPED = f"""
  hash_number_A AS numberA, hash_tariff AS tariff, event, event_sub AS subEvent,
  network_service_direction AS direction, event_start_date AS eventTimestamp,
  {_num('LAT')} AS lat, {_num('LON')} AS lon,
  CASE WHEN regexp_full_match(cost, {_PLAIN}) THEN CAST(cost AS DOUBLE) END AS cost,
  hash_number_B AS numberB, number_B_category AS numberBCategory,
  CASE WHEN regexp_full_match(call_duration_minutes, {_PLAIN})
       THEN CAST(call_duration_minutes AS DOUBLE) END AS duration,
  CASE WHEN regexp_full_match(data_volume_mb, {_PLAIN})
       THEN CAST(data_volume_mb AS DOUBLE) END AS dataVolume,
  hash_accum_code AS accumCode, device_type AS deviceType,
  CASE WHEN regexp_full_match(phone_price_category, '[0-9]+(\\.0+)?')
       THEN TRY_CAST(regexp_extract(phone_price_category, '^([0-9]+)', 1) AS INTEGER) END
       AS devicePriceCategory,
  interest_1 AS interest1, interest_2 AS interest2, interest_3 AS interest3,
  interest_4 AS interest4, interest_5 AS interest5,
  {_ET} AS event_time, file_name, received_at
"""

TYPED_RECORDS_SQL = f"SELECT {_TYPED} FROM call_records"

CDR_TYPED_LOAD_SQL = f"""
SELECT {_TYPED} FROM call_records WHERE hash_number_A IS NOT NULL AND {_ET} IS NOT NULL
"""

CDR_DEDUP_SQL = f"""
SELECT {_DELIVERED}, f.file_name AS file_name, f.received_at AS received_at
FROM (
  SELECT {_DELIVERED}, min({{'received_at': received_at, 'file_name': file_name}}) AS f
  FROM call_records GROUP BY ALL
)
"""

_KEPT_WEEK_ROWS = f"""
SELECT hash_number_A, {_ET} AS t, network_service_direction AS d
FROM call_records
WHERE {_ok('LAT')} AND {_ok('LON')} AND isodow({_ET}) <= 5
"""


def _profile_sql(week_cols: str, group_cols: str) -> str:
    cells = []
    for label, value in (("in", "incoming"), ("out", "outgoing")):
        for d in range(1, 6):
            cells.append(
                f'CAST(sum(CASE WHEN isodow(t) = {d} AND lower(d) = \'{value}\' THEN 1 ELSE 0 END) AS INTEGER) AS "{d}_{label}"'
            )
    totals = ", ".join(f'"{d}_in" + "{d}_out" AS "{d}_total"' for d in range(1, 6))
    ins = " + ".join(f'"{d}_in"' for d in range(1, 6))
    outs = " + ".join(f'"{d}_out"' for d in range(1, 6))
    ins_list = ", ".join(f'"{d}_in"' for d in range(1, 6))
    outs_list = ", ".join(f'"{d}_out"' for d in range(1, 6))
    return f"""
WITH kept AS ({_KEPT_WEEK_ROWS}),
counted AS (
  SELECT hash_number_A, {week_cols}, {", ".join(cells)}
  FROM kept GROUP BY hash_number_A, {group_cols}
)
SELECT hash_number_A, {group_cols}, {ins_list}, {outs_list}, {totals},
  {ins} AS in_total, {outs} AS out_total, {ins} + {outs} AS total
FROM counted
"""


WEEKLY_PROFILE_SQL = _profile_sql("CAST(week(t) AS INTEGER) AS year_week", "year_week")

WEEKLY_PROFILE_BY_YEAR_SQL = _profile_sql(
    "CAST(isoyear(t) AS INTEGER) AS week_year, CAST(week(t) AS INTEGER) AS year_week",
    "week_year, year_week",
)

# US weeks: the week runs Sunday..Saturday and belongs to its Saturday's year.
_US_ANCHOR = "(CAST(t AS DATE) + CAST(6 - (isodow(t) % 7) AS INTEGER))"
WEEKLY_PROFILE_US_WEEKS_SQL = _profile_sql(
    f"CAST(year({_US_ANCHOR}) AS INTEGER) AS week_year, "
    f"CAST((dayofyear({_US_ANCHOR}) - 1) // 7 + 1 AS INTEGER) AS year_week",
    "week_year, year_week",
)

ASSEMBLE_FEATURES_SQL = f"""
WITH p AS ({WEEKLY_PROFILE_SQL})
SELECT hash_number_A, year_week, [
  {", ".join(f'CAST("{c}" AS DOUBLE)' for c in [f"{d}_in" for d in range(1, 6)] + [f"{d}_out" for d in range(1, 6)] + [f"{d}_total" for d in range(1, 6)] + ["in_total", "out_total", "total"])}
] AS features
FROM p
"""


def _movement_sql(where_extra: str = "", extra_cols: str = "") -> str:
    return f"""
WITH r AS (
  SELECT {extra_cols} hash_number_A, {_ET} AS datetime, {_num('LAT')} AS lat, {_num('LON')} AS lon
  FROM call_records
  WHERE hash_number_A IS NOT NULL AND {_ok('LAT')} AND {_ok('LON')} AND {_ET} IS NOT NULL {where_extra}
), l AS (
  SELECT *, lag(lat) OVER w AS lat_previous, lag(lon) OVER w AS lon_previous,
         lag(datetime) OVER w AS prev_t
  FROM r WINDOW w AS (PARTITION BY hash_number_A ORDER BY datetime, lat, lon)
), d AS (
  SELECT *, CAST(epoch(datetime) - coalesce(epoch(prev_t), 0) AS BIGINT) AS time_delta,
    coalesce(sqrt((lat - lat_previous) * (lat - lat_previous)
                  + (lon - lon_previous) * (lon - lon_previous)), 0.0) AS dist_delta
  FROM l
)
SELECT *, dist_delta <= time_delta * 343.0 AS is_valid_coord FROM d
"""


MOVEMENT_VALIDATION_SQL = f"""
SELECT hash_number_A, datetime, lat, lon, lat_previous, lon_previous, time_delta,
       dist_delta, is_valid_coord
FROM ({_movement_sql()})
"""

PREVIOUS_POSITION_SQL = f"""
SELECT hash_number_A, datetime, lat, lon, lat_previous, lon_previous FROM ({_movement_sql()})
"""

TIME_DELTA_SQL = f"""
SELECT hash_number_A, datetime, lat, lon, time_delta FROM ({_movement_sql()})
"""

STEP_DISTANCE_SQL = f"""
SELECT hash_number_A, datetime, lat, lon, dist_delta FROM ({_movement_sql()})
"""

SPEED_CHECK_SQL = f"""
SELECT hash_number_A, datetime, lat, lon, is_valid_coord FROM ({_movement_sql()})
"""

INVALID_MOVEMENT_SUMMARY_SQL = f"""
SELECT hash_number_A, count(*) AS steps, count_if(NOT is_valid_coord) AS invalid_steps,
       count_if(NOT is_valid_coord) / count(*) AS invalid_share
FROM ({_movement_sql()}) GROUP BY hash_number_A
"""

MOVEMENT_VALIDATION_HAVERSINE_SQL = f"""
WITH m AS ({_movement_sql()}), h AS (
  SELECT *, sin(radians(lat - lat_previous) / 2) * sin(radians(lat - lat_previous) / 2)
     + cos(radians(lat_previous)) * cos(radians(lat))
       * sin(radians(lon - lon_previous) / 2) * sin(radians(lon - lon_previous) / 2) AS a
  FROM m
), g AS (
  SELECT *, coalesce(2 * 6371000.0 * asin(sqrt(least(greatest(a, 0.0), 1.0))), 0.0) AS metres FROM h
)
SELECT hash_number_A, datetime, lat, lon, time_delta, metres AS dist_delta,
       metres <= time_delta * 343.0 AS is_valid_coord
FROM g
"""

# Spark sorts NULL first in ascending order.
_EXPORT_ORDER = ", ".join(
    f"{c} ASC NULLS FIRST" for c in [
        "datetime",
        "LAT",
        "LON",
        "received_at",
        "hash_tariff",
        "event",
        "event_sub",
        "network_service_direction",
        "cost",
        "hash_number_B",
        "number_B_category",
        "call_duration_minutes",
        "data_volume_mb",
        "hash_accum_code",
        "device_type",
        "phone_price_category",
        "interest_1",
        "interest_2",
        "interest_3",
        "interest_4",
        "interest_5",
        "file_name",
    ]
)

WORKDAY_EXPORT_SQL = f"""
WITH r AS (
  SELECT {_DELIVERED.replace('LAT, LON', f"{_num('LAT')} AS LAT, {_num('LON')} AS LON")},
         file_name, received_at, {_ET} AS datetime, CAST(isodow({_ET}) AS INTEGER) AS weekday
  FROM call_records
  WHERE hash_number_A IS NOT NULL AND {_ok('LAT')} AND {_ok('LON')} AND isodow({_ET}) <= 5
), l AS (
  SELECT *, lag(LAT) OVER w AS lat_previous, lag(LON) OVER w AS lon_previous,
         lag(datetime) OVER w AS prev_t
  FROM r WINDOW w AS (PARTITION BY hash_number_A ORDER BY {_EXPORT_ORDER})
), d AS (
  SELECT *, CAST(epoch(datetime) - coalesce(epoch(prev_t), 0) AS BIGINT) AS time_delta,
    coalesce(sqrt((LAT - lat_previous) * (LAT - lat_previous)
                  + (LON - lon_previous) * (LON - lon_previous)), 0.0) AS dist_delta
  FROM l
)
SELECT {_RECORD}, datetime, weekday, lat_previous, lon_previous, time_delta, dist_delta,
       dist_delta <= time_delta * 343.0 AS is_valid_coord
FROM d
"""

CALL_SESSIONS_SQL = f"""
WITH r AS (
  SELECT hash_number_A, {_ET} AS t FROM call_records
  WHERE hash_number_A IS NOT NULL AND {_ET} IS NOT NULL
), l AS (
  SELECT *, lag(t) OVER (PARTITION BY hash_number_A ORDER BY t) AS p FROM r
), s AS (
  SELECT *, sum(CASE WHEN p IS NULL OR epoch(t) - epoch(p) > 300 THEN 1 ELSE 0 END)
         OVER (PARTITION BY hash_number_A ORDER BY t ROWS UNBOUNDED PRECEDING) AS sid
  FROM l
)
SELECT hash_number_A, min(t) AS session_start, max(t) AS session_end, count(*) AS events
FROM s GROUP BY hash_number_A, sid
"""

COORDINATE_QUALITY_REPORT_SQL = f"""
SELECT file_name, count(*) AS rows,
  count_if({_ok('LAT')}) AS lat_ok_rows, count_if({_ok('LON')}) AS lon_ok_rows,
  count_if({_ok('LAT')} AND {_ok('LON')}) AS both_ok_rows,
  count_if({_ok('LAT')} AND {_ok('LON')} AND (contains(LAT, ',') OR contains(LON, ','))) AS comma_rows,
  count_if({_ET} IS NULL) AS no_time_rows
FROM call_records GROUP BY file_name
"""

LATE_ARRIVAL_REPORT_SQL = f"""
SELECT file_name, count(*) AS rows, count_if({_ET} IS NOT NULL) AS timed_rows,
  CAST(sum(CASE WHEN epoch(received_at) - epoch({_ET}) > 86400 THEN 1 ELSE 0 END) AS BIGINT) AS late_rows,
  CAST(max(epoch(received_at) - epoch({_ET})) AS BIGINT) AS max_delay_seconds
FROM call_records GROUP BY file_name
"""

POSITION_WEIGHTS_SQL = f"""
SELECT hash_number_A, coalesce({_num('LAT')}, 0.0) AS lat, coalesce({_num('LON')}, 0.0) AS lon,
       count(*) AS weight
FROM call_records
WHERE phone_price_category <> '4' AND hash_number_A IS NOT NULL
GROUP BY ALL
"""

POSITION_OUTLIERS_SQL = f"""
WITH r AS (
  SELECT hash_number_A, {_num('LAT')} AS lat, {_num('LON')} AS lon FROM call_records
  WHERE hash_number_A IS NOT NULL AND {_ok('LAT')} AND {_ok('LON')}
), m AS (
  SELECT hash_number_A, avg(lat) AS mlat, stddev_pop(lat) AS slat,
         avg(lon) AS mlon, stddev_pop(lon) AS slon, count(*) AS n
  FROM r GROUP BY hash_number_A
), s AS (
  SELECT r.hash_number_A, lat, lon, n,
    CASE WHEN slat > 0 THEN ((lat - mlat) / slat) * ((lat - mlat) / slat) ELSE 0.0 END
    + CASE WHEN slon > 0 THEN ((lon - mlon) / slon) * ((lon - mlon) / slon) ELSE 0.0 END AS score
  FROM r JOIN m USING (hash_number_A)
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY hash_number_A ORDER BY score) AS rn FROM s
), cut AS (
  SELECT hash_number_A, max(score) AS threshold FROM ranked
  WHERE rn = (9 * n + 9) // 10 GROUP BY hash_number_A
)
SELECT hash_number_A, lat, lon, score, score > threshold AS is_outlier
FROM s JOIN cut USING (hash_number_A)
"""

POSITION_OUTLIERS_MULTIVARIATE_SQL = f"""
WITH r AS (
  SELECT hash_number_A, {_num('LAT')} AS lat, {_num('LON')} AS lon FROM call_records
  WHERE hash_number_A IS NOT NULL AND {_ok('LAT')} AND {_ok('LON')}
), m AS (
  SELECT hash_number_A, avg(lat) AS mlat, stddev_pop(lat) AS slat, min(lat) < max(lat) AS wide,
         avg(lon) AS mlon, stddev_pop(lon) AS slon, min(lon) < max(lon) AS long,
         covar_pop(lat, lon) AS cov, count(*) AS n
  FROM r GROUP BY hash_number_A
), z AS (
  SELECT r.hash_number_A, lat, lon, n, wide, long,
    CASE WHEN wide THEN (lat - mlat) / slat ELSE 0.0 END AS zlat,
    CASE WHEN long THEN (lon - mlon) / slon ELSE 0.0 END AS zlon,
    CASE WHEN wide AND long THEN cov / slat / slon ELSE 0.0 END AS r
  FROM r JOIN m USING (hash_number_A)
), s AS (
  SELECT *, CASE WHEN wide AND long AND 1 - r * r < 1e-9 THEN zlat * zlat
                 ELSE (zlat * zlat - 2 * r * zlat * zlon + zlon * zlon) / (1 - r * r) END AS score
  FROM z
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY hash_number_A ORDER BY score) AS rn FROM s
), cut AS (
  SELECT hash_number_A, max(score) AS threshold FROM ranked
  WHERE rn = (9 * n + 9) // 10 GROUP BY hash_number_A
)
SELECT hash_number_A, lat, lon, score, score > 1.000001 * threshold AS is_outlier
FROM s JOIN cut USING (hash_number_A)
"""

AD_REQUESTS_LOAD_SQL = """
SELECT DISTINCT request_id, request_ts, device_ifa, hash_number_A, app_bundle, app_category,
       os, user_agent, lat, lon, bid_floor
FROM ad_requests
"""

APP_USAGE_COUNTS_SQL = """
SELECT hash_number_A, lower(app_bundle) AS app_bundle, count(DISTINCT request_id) AS requests
FROM ad_requests WHERE hash_number_A IS NOT NULL GROUP BY ALL
"""

APP_USAGE_TFIDF_SQL = f"""
WITH c AS ({APP_USAGE_COUNTS_SQL}),
n AS (SELECT count(DISTINCT hash_number_A) AS n FROM c),
d AS (SELECT app_bundle, count(DISTINCT hash_number_A) AS df FROM c GROUP BY app_bundle)
SELECT hash_number_A, app_bundle, requests AS tf, ln((n + 1) / (df + 1)) AS idf,
       requests * ln((n + 1) / (df + 1)) AS tfidf
FROM c JOIN d USING (app_bundle), n
"""

AD_ACTIVE_DEVICES_SQL = """
SELECT device_ifa, count(DISTINCT request_id) AS requests
FROM ad_requests GROUP BY device_ifa HAVING count(DISTINCT request_id) >= 50
"""

SEED_LABELS_LOAD_SQL = """
WITH f AS (
  SELECT string_split(value, '|') AS parts FROM seed_rows
), p AS (
  SELECT regexp_replace(parts[1], '^\\s+|\\s+$', '', 'g') AS h,
         regexp_replace(parts[2], '^\\s+|\\s+$', '', 'g') AS l, len(parts) AS n
  FROM f
), good AS (
  SELECT lower(h) AS hash_number_A, CAST(l AS INTEGER) AS label FROM p
  WHERE n = 2 AND regexp_full_match(h, '[0-9A-Fa-f]{32}') AND l IN ('0', '1')
)
SELECT hash_number_A, CAST(min(label) AS INTEGER) AS label FROM good
GROUP BY hash_number_A HAVING min(label) = max(label)
"""

STAFF_CONTACT_FEATURES_SQL = f"""
WITH labels AS ({SEED_LABELS_LOAD_SQL})
SELECT c.hash_number_A, count(DISTINCT b) AS contacts,
       count(DISTINCT b) FILTER (label IS NOT NULL) AS labelled_contacts,
       count(DISTINCT b) FILTER (label = 1) AS staff_contacts,
       count(b) AS contact_events, count(b) FILTER (label = 1) AS staff_events
FROM (SELECT hash_number_A, CASE WHEN hash_number_B <> hash_number_A THEN hash_number_B END AS b
      FROM call_records WHERE hash_number_A IS NOT NULL) c
LEFT JOIN labels ON labels.hash_number_A = b
GROUP BY c.hash_number_A
"""

DEVICE_PROFILES_SQL = f"""
WITH r AS ({AD_REQUESTS_LOAD_SQL}), o AS (
  SELECT device_ifa, hash_number_A, row_number() OVER (
    PARTITION BY device_ifa ORDER BY count(*) DESC, hash_number_A) AS place
  FROM r WHERE hash_number_A IS NOT NULL GROUP BY device_ifa, hash_number_A
), g AS (
  SELECT *, request_ts - lag(request_ts) OVER (PARTITION BY device_ifa ORDER BY request_ts) AS gap FROM r
), t AS (
  SELECT device_ifa, count(*) AS requests, count(DISTINCT lower(app_bundle)) AS apps,
         count(DISTINCT CAST(request_ts AS DATE)) AS active_days,
         count(*) FILTER (gap IS NULL OR gap > INTERVAL 300 SECONDS) AS sessions,
         min(request_ts) AS first_request, max(request_ts) AS last_request
  FROM g GROUP BY device_ifa
)
SELECT t.device_ifa, o.hash_number_A, requests, apps, active_days, sessions, first_request, last_request
FROM t LEFT JOIN o ON o.device_ifa = t.device_ifa AND place = 1
"""

CHI_SQUARE_TOP_APPS_SQL = f"""
WITH labels AS ({SEED_LABELS_LOAD_SQL}),
c AS ({APP_USAGE_COUNTS_SQL}),
t AS (SELECT count(*)::DOUBLE AS n, sum(label)::DOUBLE AS n1 FROM labels),
a AS (
  SELECT app_bundle, count_if(label = 1)::DOUBLE AS a, count_if(label = 0)::DOUBLE AS b
  FROM c JOIN labels USING (hash_number_A) GROUP BY app_bundle
), cells AS (
  SELECT app_bundle, a, b, n, n1, n - n1 AS n0, a + b AS u FROM a, t
), chi AS (
  SELECT app_bundle,
    CASE WHEN u * n1 / n > 0 THEN (a - u * n1 / n) * (a - u * n1 / n) / (u * n1 / n) ELSE 0 END
  + CASE WHEN u * n0 / n > 0 THEN (b - u * n0 / n) * (b - u * n0 / n) / (u * n0 / n) ELSE 0 END
  + CASE WHEN (n - u) * n1 / n > 0
         THEN (n1 - a - (n - u) * n1 / n) * (n1 - a - (n - u) * n1 / n) / ((n - u) * n1 / n) ELSE 0 END
  + CASE WHEN (n - u) * n0 / n > 0
         THEN (n0 - b - (n - u) * n0 / n) * (n0 - b - (n - u) * n0 / n) / ((n - u) * n0 / n) ELSE 0 END
    AS chi_square
  FROM cells
)
SELECT app_bundle, chi_square, rank FROM (
  SELECT app_bundle, chi_square,
         CAST(row_number() OVER (ORDER BY chi_square DESC, app_bundle ASC) AS INTEGER) AS rank
  FROM chi
) WHERE rank <= 50
"""

SUBSCRIBER_ACTIVITY_SUMMARY_SQL = f"""
SELECT hash_number_A, count(*) AS events,
  {", ".join(f"CAST(sum(CASE WHEN lower(event) = '{k}' THEN 1 ELSE 0 END) AS BIGINT) AS {k}_events" for k in ["call", "sms", "data", "mms"])},
  count(DISTINCT hash_number_B) AS distinct_parties,
  coalesce(sum(CASE WHEN regexp_full_match(call_duration_minutes, {_PLAIN})
                    THEN CAST(call_duration_minutes AS DOUBLE) END), 0.0) AS call_minutes,
  coalesce(sum(CASE WHEN regexp_full_match(data_volume_mb, {_PLAIN})
                    THEN CAST(data_volume_mb AS DOUBLE) END), 0.0) AS data_mb,
  coalesce(sum(CASE WHEN regexp_full_match(cost, {_PLAIN}) THEN CAST(cost AS DOUBLE) END), 0.0) AS total_cost
FROM call_records WHERE hash_number_A IS NOT NULL GROUP BY hash_number_A
"""

SESSION_FEATURES_SQL = f"""
WITH s AS ({CALL_SESSIONS_SQL})
SELECT hash_number_A, count(*) AS sessions,
  avg(epoch(session_end) - epoch(session_start)) AS avg_session_seconds,
  CAST(max(epoch(session_end) - epoch(session_start)) AS BIGINT) AS max_session_seconds,
  avg(events) AS avg_events_per_session
FROM s GROUP BY hash_number_A
"""

AD_REQUEST_POSITIONS_SQL = f"""
WITH q AS (
  SELECT DISTINCT request_id, hash_number_A, request_ts FROM ad_requests
), p AS (
  SELECT DISTINCT hash_number_A, {_ET} AS position_time, {_num('LAT')} AS lat, {_num('LON')} AS lon
  FROM call_records WHERE {_ok('LAT')} AND {_ok('LON')} AND {_ET} IS NOT NULL
)
SELECT q.*, position_time, lat, lon,
  CAST(floor((epoch_us(request_ts) - epoch_us(position_time)) / 1000000) AS BIGINT) AS age_seconds
FROM q LEFT JOIN p ON p.hash_number_A = q.hash_number_A AND position_time < request_ts
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY position_time DESC NULLS LAST, lat DESC, lon DESC) = 1
"""

SESSION_OVERLAPS_SQL = f"""
WITH r AS (
  SELECT DISTINCT hash_number_A, date_trunc('second', request_ts) AS t FROM ad_requests WHERE hash_number_A IS NOT NULL
), l AS (
  SELECT *, lag(t) OVER (PARTITION BY hash_number_A ORDER BY t) AS p FROM r
), s AS (
  SELECT *, sum(CASE WHEN p IS NULL OR epoch(t) - epoch(p) > 300 THEN 1 ELSE 0 END)
         OVER (PARTITION BY hash_number_A ORDER BY t ROWS UNBOUNDED PRECEDING) AS sid
  FROM l
), a AS (
  SELECT hash_number_A, epoch(min(t)) AS b, epoch(max(t)) + 300 AS e FROM s GROUP BY hash_number_A, sid
), c AS (
  SELECT hash_number_A, epoch(session_start) AS b, epoch(session_end) + 300 AS e FROM ({CALL_SESSIONS_SQL})
), o AS (
  SELECT a.hash_number_A, sum(least(a.e, c.e) - greatest(a.b, c.b)) AS shared
  FROM a JOIN c ON a.hash_number_A = c.hash_number_A AND a.b < c.e AND c.b < a.e GROUP BY ALL
)
SELECT hash_number_A, x.n AS ad_sessions, y.n AS call_sessions, CAST(x.t AS BIGINT) AS ad_seconds,
  CAST(y.t AS BIGINT) AS call_seconds, CAST(coalesce(shared, 0) AS BIGINT) AS shared_seconds
FROM (SELECT hash_number_A, count(*) AS n, sum(e - b) AS t FROM a GROUP BY ALL) x
JOIN (SELECT hash_number_A, count(*) AS n, sum(e - b) AS t FROM c GROUP BY ALL) y USING (hash_number_A)
LEFT JOIN o USING (hash_number_A)
"""

SUBSCRIBER_RETENTION_SQL = f"""
WITH r AS (
  SELECT lower(trim(hash_number_A, ' ')) AS who, {_ET} AS t, hash_tariff FROM call_records
  WHERE hash_number_A IS NOT NULL AND {_ET} IS NOT NULL
), w AS (
  SELECT who, CAST(min(t) AS DATE) AS a, CAST(max(t) AS DATE) AS b,
    (SELECT CAST(max(t) AS DATE) FROM r) AS today FROM r GROUP BY who
), f AS (
  SELECT who, hash_tariff FROM r QUALIFY row_number() OVER (PARTITION BY who ORDER BY t, hash_tariff) = 1
), l AS (
  SELECT hash_tariff, today - b > 30 AS gone, CASE WHEN today - b > 30 THEN b - a ELSE today - a END AS days
  FROM w JOIN f USING (who)
), d AS (
  SELECT hash_tariff, days FROM l WHERE gone UNION SELECT hash_tariff, 0 FROM l
), c AS (
  SELECT d.hash_tariff, d.days, count(*) FILTER (l.days >= d.days) AS at_risk,
    count(*) FILTER (gone AND l.days = d.days) AS lost
  FROM d JOIN l USING (hash_tariff) GROUP BY ALL
)
SELECT hash_tariff, CAST(days AS INTEGER) AS days, at_risk, lost,
  product(1 - lost / at_risk) OVER (PARTITION BY hash_tariff ORDER BY days) AS survival
FROM c
"""

TRAFFIC_ANOMALIES_SQL = f"""
WITH d AS (
  SELECT DISTINCT {_DELIVERED} FROM call_records
), r AS (
  SELECT lower(event) AS event, date_trunc('hour', {_ET}) AS hour FROM d WHERE {_ET} IS NOT NULL
), g AS (
  SELECT event, unnest(generate_series((SELECT min(hour) FROM r), (SELECT max(hour) FROM r), INTERVAL 1 HOUR)) AS hour
  FROM (SELECT DISTINCT event FROM r)
), c AS (
  SELECT g.event, g.hour, count(r.hour) AS events
  FROM g LEFT JOIN r ON r.event = g.event AND r.hour = g.hour GROUP BY ALL
), b AS (
  SELECT *, median(events) OVER (PARTITION BY event, isodow(hour), hour(hour)) AS baseline FROM c
), m AS (
  SELECT *, median(abs(events - baseline)) OVER (PARTITION BY event, isodow(hour), hour(hour)) AS deviation FROM b
)
SELECT *, abs(events - baseline) > 6 * greatest(deviation, sqrt(baseline), 1) AS is_anomaly FROM m
"""

CONTACT_TRIANGLES_SQL = """
WITH l AS (
  SELECT hash_number_A AS u, hash_number_B AS v FROM call_records WHERE hash_number_A <> hash_number_B
  UNION SELECT hash_number_B, hash_number_A FROM call_records WHERE hash_number_A <> hash_number_B
), t AS (
  SELECT x.u, count(*) AS n FROM l x JOIN l y ON x.v = y.u JOIN l z ON y.v = z.u AND z.v = x.u WHERE x.v < y.v GROUP BY x.u
), d AS (
  SELECT u, count(*) AS links FROM l GROUP BY u
)
SELECT u AS hash_number, links, coalesce(n, 0) AS triangles,
  CASE WHEN links > 1 THEN coalesce(n, 0) / (links * (links - 1) / 2) END AS clustering
FROM d LEFT JOIN t USING (u)
"""

# Job name -> SQL, for every job SQL can state.
EXPECTED_SQL = {
    "decimal_text_check": DECIMAL_TEXT_CHECK_SQL,
    "parse_coordinates": PARSE_COORDINATES_SQL,
    "parse_event_time": PARSE_EVENT_TIME_SQL,
    "iso_weekday": ISO_WEEKDAY_SQL,
    "week_number": WEEK_NUMBER_SQL,
    "epoch_seconds": EPOCH_SECONDS_SQL,
    "planar_distance": PLANAR_DISTANCE_SQL,
    "typed_records": TYPED_RECORDS_SQL,
    "valid_coordinates": VALID_COORDINATES_SQL,
    "workdays_only": WORKDAYS_ONLY_SQL,
    "exclude_price_category": EXCLUDE_PRICE_CATEGORY_SQL,
    "subscriber_positions": SUBSCRIBER_POSITIONS_SQL,
    "subscriber_slice": SUBSCRIBER_SLICE_SQL,
    "distinct_subscribers": DISTINCT_SUBSCRIBERS_SQL,
    "time_parse_quarantine": TIME_PARSE_QUARANTINE_SQL,
    "cdr_typed_load": CDR_TYPED_LOAD_SQL,
    "cdr_dedup": CDR_DEDUP_SQL,
    "weekly_profile": WEEKLY_PROFILE_SQL,
    "weekly_profile_by_year": WEEKLY_PROFILE_BY_YEAR_SQL,
    "weekly_profile_us_weeks": WEEKLY_PROFILE_US_WEEKS_SQL,
    "assemble_features": ASSEMBLE_FEATURES_SQL,
    "movement_validation": MOVEMENT_VALIDATION_SQL,
    "movement_validation_haversine": MOVEMENT_VALIDATION_HAVERSINE_SQL,
    "previous_position": PREVIOUS_POSITION_SQL,
    "time_delta": TIME_DELTA_SQL,
    "step_distance": STEP_DISTANCE_SQL,
    "speed_check": SPEED_CHECK_SQL,
    "invalid_movement_summary": INVALID_MOVEMENT_SUMMARY_SQL,
    "workday_export": WORKDAY_EXPORT_SQL,
    "call_sessions": CALL_SESSIONS_SQL,
    "coordinate_quality_report": COORDINATE_QUALITY_REPORT_SQL,
    "late_arrival_report": LATE_ARRIVAL_REPORT_SQL,
    "position_weights": POSITION_WEIGHTS_SQL,
    "position_outliers": POSITION_OUTLIERS_SQL,
    "position_outliers_multivariate": POSITION_OUTLIERS_MULTIVARIATE_SQL,
    "staff_contact_features": STAFF_CONTACT_FEATURES_SQL,
    "device_profiles": DEVICE_PROFILES_SQL,
    "ad_requests_load": AD_REQUESTS_LOAD_SQL,
    "app_usage_counts": APP_USAGE_COUNTS_SQL,
    "app_usage_tfidf": APP_USAGE_TFIDF_SQL,
    "ad_active_devices": AD_ACTIVE_DEVICES_SQL,
    "seed_labels_load": SEED_LABELS_LOAD_SQL,
    "chi_square_top_apps": CHI_SQUARE_TOP_APPS_SQL,
    "subscriber_activity_summary": SUBSCRIBER_ACTIVITY_SUMMARY_SQL,
    "session_features": SESSION_FEATURES_SQL,
    "ad_request_positions": AD_REQUEST_POSITIONS_SQL,
    "session_overlaps": SESSION_OVERLAPS_SQL,
    "subscriber_retention": SUBSCRIBER_RETENTION_SQL,
    "traffic_anomalies": TRAFFIC_ANOMALIES_SQL,
    "contact_triangles": CONTACT_TRIANGLES_SQL,
}
