"""DuckDB SQL stating what the dashboard analytics return over the default
slice of the serving table (every row with a known system and rider type).

Used by the tests as an independent statement of each rule.
"""

from __future__ import annotations

from pedalflow.operators.trips_sql import DEFAULT_SLICE_SQL, SERVING_SQL

_S = f"({DEFAULT_SLICE_SQL}) slice"

SLICE_DAILY_SQL = DEFAULT_SLICE_SQL


def _kpi_select(source: str, group: str = "") -> str:
    keys = f"{group}, " if group else ""
    tail = f" GROUP BY {group}" if group else ""
    return f"""
SELECT {keys}CAST(COALESCE(sum(num_trips), 0) AS BIGINT) AS total_trips,
       CAST(count(DISTINCT trip_date) AS BIGINT) AS num_days,
       COALESCE(CAST(sum(num_trips) AS DOUBLE) / nullif(count(DISTINCT trip_date), 0), 0.0) AS avg_daily_trips,
       COALESCE(COALESCE(sum(avg_trip_duration_minutes * num_trips), 0) / nullif(sum(num_trips), 0), 0.0)
         AS avg_duration_min,
       COALESCE(COALESCE(sum(avg_distance_km_straight_line * num_trips), 0) / nullif(sum(num_trips), 0), 0.0)
         AS avg_distance_km
FROM {source}{tail}
"""


KPIS_SQL = _kpi_select(_S)
KPIS_BY_SYSTEM_SQL = f"""
SELECT s.system, COALESCE(k.total_trips, 0) AS total_trips, COALESCE(k.num_days, 0) AS num_days,
       COALESCE(k.avg_daily_trips, 0.0) AS avg_daily_trips, COALESCE(k.avg_duration_min, 0.0) AS avg_duration_min,
       COALESCE(k.avg_distance_km, 0.0) AS avg_distance_km
FROM (SELECT DISTINCT system FROM ({SERVING_SQL}) a WHERE system IS NOT NULL) s
LEFT JOIN ({_kpi_select(_S, "system")}) k ON s.system = k.system
"""

DAILY_TOTALS_SQL = f"SELECT trip_date, CAST(sum(num_trips) AS BIGINT) AS num_trips FROM {_S} GROUP BY trip_date"

ROLLING_TREND_SQL = f"""
SELECT trip_date, num_trips,
       CASE WHEN count(*) OVER w >= 7 THEN avg(num_trips) OVER w END AS rolling_28d
FROM ({DAILY_TOTALS_SQL}) d
WINDOW w AS (ORDER BY trip_date ROWS BETWEEN 27 PRECEDING AND CURRENT ROW)
"""

TEMPERATURE_POINTS_SQL = f"""
SELECT trip_date, system, member_casual, tavg_f, num_trips FROM {_S} WHERE tavg_f IS NOT NULL
"""

TEMPERATURE_CORRELATION_SQL = f"""
SELECT member_casual,
       CASE WHEN count(*) >= 2 AND stddev_samp(tavg_f) > 0 AND stddev_samp(num_trips) > 0
            THEN covar_samp(tavg_f, num_trips) / (stddev_samp(tavg_f) * stddev_samp(num_trips)) END AS r,
       CAST(count(*) AS BIGINT) AS num_points
FROM ({TEMPERATURE_POINTS_SQL}) p GROUP BY member_casual
"""

TEMPERATURE_BAND_SQL = f"""
SELECT * FROM (
  SELECT trip_date, system, member_casual, tavg_f, num_trips,
         CASE WHEN tavg_f > -100 AND tavg_f <= 32 THEN '<32F (freezing)'
              WHEN tavg_f > 32 AND tavg_f <= 50 THEN '32-50F'
              WHEN tavg_f > 50 AND tavg_f <= 65 THEN '50-65F'
              WHEN tavg_f > 65 AND tavg_f <= 80 THEN '65-80F'
              WHEN tavg_f > 80 AND tavg_f <= 200 THEN '80F+' END AS temp_band,
         CAST(CASE WHEN tavg_f > -100 AND tavg_f <= 32 THEN 1 WHEN tavg_f > 32 AND tavg_f <= 50 THEN 2
              WHEN tavg_f > 50 AND tavg_f <= 65 THEN 3 WHEN tavg_f > 65 AND tavg_f <= 80 THEN 4
              WHEN tavg_f > 80 AND tavg_f <= 200 THEN 5 END AS INTEGER) AS band_order
  FROM ({TEMPERATURE_POINTS_SQL}) p) b
WHERE temp_band IS NOT NULL
"""

SHARE_BY_BAND_SQL = f"""
SELECT temp_band, band_order, member_casual, num_trips,
       CAST(num_trips AS DOUBLE) / nullif(sum(num_trips) OVER (PARTITION BY temp_band), 0) * 100 AS pct
FROM (SELECT temp_band, band_order, member_casual, CAST(sum(num_trips) AS BIGINT) AS num_trips
      FROM ({TEMPERATURE_BAND_SQL}) b WHERE member_casual IS NOT NULL GROUP BY ALL) g
"""

DAY_TYPE_SQL = f"""
SELECT trip_date, system, member_casual, num_trips,
       CASE WHEN is_snowy THEN 'Snowy' WHEN is_rainy THEN 'Rainy' ELSE 'Dry' END AS day_type
FROM {_S} WHERE is_rainy IS NOT NULL AND is_snowy IS NOT NULL
"""

DAY_TYPE_CALENDAR_SQL = f"""
SELECT day_type, member_casual, CAST(count(DISTINCT trip_date) AS BIGINT) AS num_days,
       CAST(sum(num_trips) AS BIGINT) AS num_trips
FROM ({DAY_TYPE_SQL}) d WHERE member_casual IS NOT NULL GROUP BY day_type, member_casual
"""

AVG_BY_DAY_TYPE_SQL = f"""
SELECT day_type, member_casual, CAST(num_trips AS DOUBLE) / num_days AS avg_trips
FROM ({DAY_TYPE_CALENDAR_SQL}) c
"""

SNOW_DROP_SQL = f"""
SELECT member_casual, dry_avg, snowy_avg, (1 - snowy_avg / dry_avg) * 100 AS snow_drop_pct
FROM (SELECT member_casual,
             max(avg_trips) FILTER (WHERE day_type = 'Dry') AS dry_avg,
             max(avg_trips) FILTER (WHERE day_type = 'Snowy') AS snowy_avg
      FROM ({AVG_BY_DAY_TYPE_SQL}) a GROUP BY member_casual) w
WHERE dry_avg IS NOT NULL AND snowy_avg IS NOT NULL AND dry_avg > 0
"""

HOT_COLD_SHARE_RATIO_SQL = f"""
SELECT cold_pct, hot_pct, hot_pct / greatest(cold_pct, 0.1) AS ratio
FROM (SELECT max(pct) FILTER (WHERE band_order = 1) AS cold_pct, max(pct) FILTER (WHERE band_order = 5) AS hot_pct
      FROM ({SHARE_BY_BAND_SQL}) s WHERE member_casual = 'casual') c
WHERE cold_pct IS NOT NULL AND hot_pct IS NOT NULL
"""

MONTHLY_TOTALS_SQL = f"""
SELECT CAST(date_trunc('month', trip_date) AS DATE) AS month_start,
       CAST(month(trip_date) AS INTEGER) AS month_num, CAST(sum(num_trips) AS BIGINT) AS num_trips
FROM {_S} GROUP BY 1, 2
"""

SEASONAL_BASELINE_SQL = f"""
SELECT month, trip_date, month_num, num_trips, expected,
       (num_trips - expected) / nullif(expected, 0) * 100 AS pct_diff
FROM (SELECT strftime(month_start, '%Y-%m') AS month, month_start AS trip_date, month_num, num_trips,
             avg(num_trips) OVER (PARTITION BY month_num) AS expected
      FROM ({MONTHLY_TOTALS_SQL}) m) b
"""

PEAK_AND_TROUGH_SQL = f"""
SELECT arg_min(trip_date, (-num_trips, trip_date)) AS peak_date, max(num_trips) AS peak_trips,
       arg_min(trip_date, (num_trips, trip_date)) AS trough_date, min(num_trips) AS trough_trips,
       CAST(max(num_trips) AS DOUBLE) / greatest(min(num_trips), 1) AS ratio
FROM ({DAILY_TOTALS_SQL}) d HAVING count(*) > 0
"""

EXTREME_MONTHS_SQL = f"""
WITH b AS (SELECT * FROM ({SEASONAL_BASELINE_SQL}) x WHERE pct_diff IS NOT NULL)
SELECT 'worst' AS which, month, strftime(trip_date, '%B %Y') AS label, num_trips, expected, pct_diff
FROM (SELECT * FROM b ORDER BY pct_diff, month LIMIT 1) w
UNION ALL
SELECT 'best', month, strftime(trip_date, '%B %Y'), num_trips, expected, pct_diff
FROM (SELECT * FROM b ORDER BY pct_diff DESC, month LIMIT 1) t
"""

FILTER_DOMAINS_SQL = f"""
SELECT min(trip_date) AS min_date, max(trip_date) AS max_date,
       list_sort(list_distinct(list(system) FILTER (WHERE system IS NOT NULL))) AS systems,
       list_sort(list_distinct(list(member_casual) FILTER (WHERE member_casual IS NOT NULL))) AS rider_types
FROM ({SERVING_SQL}) s
"""

DASHBOARD_FINDINGS_SQL = f"""
SELECT (SELECT total_trips FROM ({KPIS_SQL}) k) AS total_trips,
       (SELECT peak_date FROM ({PEAK_AND_TROUGH_SQL}) p) AS peak_date,
       (SELECT trough_date FROM ({PEAK_AND_TROUGH_SQL}) p) AS trough_date,
       (SELECT ratio FROM ({PEAK_AND_TROUGH_SQL}) p) AS peak_trough_ratio,
       (SELECT ratio FROM ({HOT_COLD_SHARE_RATIO_SQL}) h) AS casual_hot_cold_ratio,
       (SELECT snow_drop_pct FROM ({SNOW_DROP_SQL}) s WHERE member_casual = 'member') AS member_snow_drop_pct,
       (SELECT snow_drop_pct FROM ({SNOW_DROP_SQL}) s WHERE member_casual = 'casual') AS casual_snow_drop_pct,
       (SELECT label FROM ({EXTREME_MONTHS_SQL}) e WHERE which = 'worst') AS worst_month,
       (SELECT label FROM ({EXTREME_MONTHS_SQL}) e WHERE which = 'best') AS best_month
"""
