"""DuckDB SQL stating what the audits and reconciliations return.

Used by the tests as an independent statement of each rule.
"""

from __future__ import annotations

from pedalflow.operators.analytics_sql import KPIS_SQL
from pedalflow.operators.trips_sql import (
    _WS,
    DAILY_SUMMARY_SQL,
    SERVING_SQL,
    TRIPS_UNIFIED_SQL,
    _parse_time,
)

_FILE_MONTH = "nullif(regexp_extract(regexp_replace(source_file, '^.*/', ''), '(\\d{6})', 1), '')"

STAGE_ROW_COUNTS_SQL = f"""
WITH c AS (SELECT (SELECT count(*) FROM raw_trips) AS raw,
                  (SELECT count(*) FROM ({TRIPS_UNIFIED_SQL}) t) AS cleaned,
                  (SELECT count(*) FROM ({DAILY_SUMMARY_SQL}) d) AS daily)
SELECT 'raw' AS stage, CAST(raw AS BIGINT) AS num_rows, CAST(NULL AS BIGINT) AS lost_rows FROM c
UNION ALL SELECT 'cleaned', CAST(cleaned AS BIGINT), CAST(raw - cleaned AS BIGINT) FROM c
UNION ALL SELECT 'daily', CAST(daily AS BIGINT), CAST(NULL AS BIGINT) FROM c
"""

PARSE_LOSS_BY_MONTH_SQL = f"""
SELECT file_month, CAST(count(*) AS BIGINT) AS raw_rows,
       CAST(count(*) FILTER (WHERE s_ts IS NOT NULL AND e_ts IS NOT NULL) AS BIGINT) AS cleaned_rows,
       CAST(count(*) - count(*) FILTER (WHERE s_ts IS NOT NULL AND e_ts IS NOT NULL) AS BIGINT) AS lost_rows
FROM (SELECT {_FILE_MONTH} AS file_month, {_parse_time('started_at')} AS s_ts,
             {_parse_time('ended_at')} AS e_ts FROM raw_trips) p
GROUP BY file_month
"""

_T = f"trim(started_at, {_WS})"

TIMESTAMP_FORMAT_AUDIT_SQL = f"""
SELECT CAST(left({_FILE_MONTH}, 4) AS INTEGER) AS file_year,
       CASE WHEN {_parse_time('started_at')} IS NULL THEN 'unparsed'
            WHEN regexp_full_match({_T}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}\\.\\d+')
              THEN 'iso_fraction'
            WHEN regexp_full_match({_T}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') THEN 'iso'
            WHEN regexp_full_match({_T}, '\\d{{1,2}}/\\d{{1,2}}/\\d{{4}} \\d{{1,2}}:\\d{{2}}:\\d{{2}}')
              THEN 'us_seconds'
            ELSE 'us_minutes' END AS start_format,
       CAST(count(*) AS BIGINT) AS num_rows
FROM raw_trips GROUP BY ALL
"""

LATE_FILE_ROWS_SQL = f"""
SELECT file_month, trip_month, CAST(count(*) AS BIGINT) AS num_trips
FROM (SELECT {_FILE_MONTH} AS file_month, strftime(trip_date, '%Y%m') AS trip_month
      FROM ({TRIPS_UNIFIED_SQL}) t) x
WHERE file_month IS NOT NULL AND file_month <> trip_month
GROUP BY ALL
"""

REPEATED_TRIP_ROWS_SQL = """
SELECT source_file, CAST(sum(copies) AS BIGINT) AS num_rows, CAST(sum(copies) - count(*) AS BIGINT) AS extra_rows
FROM (SELECT *, count(*) AS copies FROM raw_trips GROUP BY ALL) g
GROUP BY source_file HAVING sum(copies) - count(*) > 0
"""

JOIN_AUDIT_SQL = f"""
SELECT CAST(d AS BIGINT) AS daily_rows, CAST(j AS BIGINT) AS joined_rows,
       CASE WHEN d = j THEN 'MATCH' ELSE 'MISMATCH' END AS status,
       CAST(t AS BIGINT) AS rows_with_temp, CAST(t AS DOUBLE) / nullif(j, 0) * 100 AS pct_with_temp
FROM (SELECT (SELECT count(*) FROM ({DAILY_SUMMARY_SQL}) x) AS d,
             (SELECT count(*) FROM ({SERVING_SQL}) y) AS j,
             (SELECT count(tavg_f) FROM ({SERVING_SQL}) z) AS t) c
"""

WEATHER_GAPS_SQL = f"""
SELECT trip_date, CAST(sum(num_trips) AS BIGINT) AS num_trips
FROM ({DAILY_SUMMARY_SQL}) d
WHERE trip_date NOT IN (SELECT date FROM weather_daily)
GROUP BY trip_date
"""

_OURS_DAILY = f"SELECT trip_date, CAST(sum(num_trips) AS BIGINT) AS n FROM ({DAILY_SUMMARY_SQL}) d GROUP BY 1"
_THEIRS_DAILY = "SELECT trip_date, CAST(sum(num_trips) AS BIGINT) AS n FROM peer_trip_counts GROUP BY 1"

RECONCILE_DAILY_SQL = f"""
SELECT COALESCE(o.trip_date, t.trip_date) AS trip_date, o.n AS ours_trips, t.n AS theirs_trips,
       CAST(COALESCE(o.n, 0) - COALESCE(t.n, 0) AS BIGINT) AS diff,
       CASE WHEN t.n IS NULL THEN 'ours_only' WHEN o.n IS NULL THEN 'theirs_only'
            WHEN abs(o.n - t.n) <= 5 THEN 'match' ELSE 'mismatch' END AS status
FROM ({_OURS_DAILY}) o FULL OUTER JOIN ({_THEIRS_DAILY}) t ON o.trip_date = t.trip_date
"""

RECONCILE_SOURCE_FILES_SQL = """
WITH o AS (SELECT regexp_replace(regexp_replace(source_file, '^.*(/|::)', ''), '\\.[cC][sS][vV]$', '') AS file,
                  CAST(count(*) AS BIGINT) AS n
           FROM raw_trips GROUP BY 1),
     t AS (SELECT source_file AS file, CAST(sum(num_trips) AS BIGINT) AS n FROM peer_trip_counts GROUP BY 1)
SELECT COALESCE(o.file, t.file) AS file,
       nullif(regexp_extract(COALESCE(o.file, t.file), '(\\d{6})', 1), '') AS file_month,
       CAST(nullif(regexp_extract(COALESCE(o.file, t.file), '_(\\d+)$', 1), '') AS INTEGER) AS chunk,
       o.n AS our_rows, t.n AS their_rows,
       CAST(o.n - t.n AS DOUBLE) / nullif(t.n, 0) * 100 AS pct_gap,
       CASE WHEN t.n IS NULL THEN 'ours_only' WHEN o.n IS NULL THEN 'theirs_only'
            WHEN o.n = t.n THEN 'match' WHEN o.n < t.n THEN 'short' ELSE 'over' END AS status
FROM o FULL OUTER JOIN t ON o.file = t.file
"""

RECONCILE_TOTALS_SQL = f"""
SELECT dashboard_total, daily_total, CAST(daily_total - dashboard_total AS BIGINT) AS difference,
       CASE WHEN daily_total = dashboard_total THEN 'MATCH' ELSE 'MISMATCH' END AS status
FROM (SELECT (SELECT total_trips FROM ({KPIS_SQL}) k) AS dashboard_total,
             (SELECT CAST(COALESCE(sum(num_trips), 0) AS BIGINT) FROM ({DAILY_SUMMARY_SQL}) d) AS daily_total) x
"""

RECONCILE_SPOT_DAYS_SQL = f"""
SELECT d.trip_date, CAST(COALESCE(o.n, 0) AS BIGINT) AS ours_trips, CAST(COALESCE(t.n, 0) AS BIGINT) AS theirs_trips,
       CAST(COALESCE(o.n, 0) - COALESCE(t.n, 0) AS BIGINT) AS diff,
       CASE WHEN abs(COALESCE(o.n, 0) - COALESCE(t.n, 0)) <= 5 THEN 'match' ELSE 'mismatch' END AS status
FROM (SELECT CAST(x AS DATE) AS trip_date
      FROM (VALUES ('2019-07-15'), ('2022-06-15'), ('2023-12-25'), ('2024-01-01')) v(x)) d
LEFT JOIN ({_OURS_DAILY}) o ON o.trip_date = d.trip_date
LEFT JOIN ({_THEIRS_DAILY}) t ON t.trip_date = d.trip_date
"""
