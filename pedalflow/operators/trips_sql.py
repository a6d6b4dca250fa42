"""DuckDB SQL stating what the trip, daily and weather queries return.

Each constant is a standalone statement over the tables ``raw_trips``,
``weather_daily`` and ``peer_trip_counts`` registered as views.  They are an
independent statement of the rules, used by the tests to check the Spark jobs;
they are not how the jobs run.
"""

from __future__ import annotations

from pedalflow.functions.timestamps import WHITE_SPACE

# The white-space set as a DuckDB string literal.
_WS = "'" + WHITE_SPACE.replace("'", "''") + "'"


def _parse_time(col: str) -> str:
    """DuckDB expression: wall-clock text -> TIMESTAMP, NULL if no shape fits."""
    t = f"trim({col}, {_WS})"
    iso = r"(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})(\.(\d+))?"
    uss = r"(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2}):(\d{2})"
    usm = r"(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})"

    def g(p: str, i: int) -> str:
        return f"regexp_extract({t}, '^{p}$', {i})"

    def iso_text(y, mo, d, h, mi, s, frac) -> str:
        return (f"{y} || '-' || lpad({mo}, 2, '0') || '-' || lpad({d}, 2, '0') || ' ' || lpad({h}, 2, '0')"
                f" || ':' || {mi} || ':' || {s} || '.' || rpad(left({frac}, 6), 6, '0')")

    def ok(h, s) -> str:
        return f"(CAST({h} AS INTEGER) < 24 AND CAST({s} AS INTEGER) < 60)"

    def year_ok(y) -> str:
        return f"CAST({y} AS INTEGER) >= 1"

    return f"""COALESCE(
      CASE WHEN regexp_full_match({t}, '{iso}') AND {ok(g(iso, 4), g(iso, 6))} AND {year_ok(g(iso, 1))}
           THEN try_cast({iso_text(g(iso, 1), g(iso, 2), g(iso, 3), g(iso, 4), g(iso, 5), g(iso, 6), g(iso, 8))}
                AS TIMESTAMP) END,
      CASE WHEN regexp_full_match({t}, '{uss}') AND {ok(g(uss, 4), g(uss, 6))} AND {year_ok(g(uss, 3))}
           THEN try_cast({iso_text(g(uss, 3), g(uss, 1), g(uss, 2), g(uss, 4), g(uss, 5), g(uss, 6), "''")}
                AS TIMESTAMP) END,
      CASE WHEN regexp_full_match({t}, '{usm}') AND {ok(g(usm, 4), "'0'")} AND {year_ok(g(usm, 3))}
           THEN try_cast({iso_text(g(usm, 3), g(usm, 1), g(usm, 2), g(usm, 4), g(usm, 5), "'00'", "''")}
                AS TIMESTAMP) END)"""


def _valid(lat: str, lng: str) -> str:
    return (f"({lat} IS NOT NULL AND {lng} IS NOT NULL AND NOT isnan({lat}) AND NOT isnan({lng}) "
            f"AND {lat} BETWEEN -90 AND 90 AND {lng} BETWEEN -180 AND 180)")


_DISTANCE = f"""CASE WHEN {_valid('start_lat', 'start_lng')} AND {_valid('end_lat', 'end_lng')}
      AND NOT (start_lat = 0 AND start_lng = 0) AND NOT (end_lat = 0 AND end_lng = 0)
    THEN 2 * 6371.0088 * asin(least(sqrt(
        pow(sin(radians(end_lat - start_lat) / 2), 2)
        + cos(radians(start_lat)) * cos(radians(end_lat)) * pow(sin(radians(end_lng - start_lng) / 2), 2)), 1.0))
    END"""

_ROUND = "try_cast(CASE WHEN isnan({c}) THEN NULL ELSE round({c}) END AS BIGINT)"

TRIPS_UNIFIED_SQL = f"""
WITH parsed AS (
  SELECT nullif(system, '') AS system, nullif(source_file, '') AS source_file, nullif(ride_id, '') AS ride_id,
         nullif(rideable_type, '') AS rideable_type, nullif(bikeid, '') AS bikeid,
         nullif(start_station_id, '') AS start_station_id, nullif(start_station_name, '') AS start_station_name,
         nullif(end_station_id, '') AS end_station_id, nullif(end_station_name, '') AS end_station_name,
         nullif(member_casual, '') AS member_casual,
         start_lat, start_lng, end_lat, end_lng, birth_year, gender, tripduration,
         {_parse_time('started_at')} AS s_ts,
         {_parse_time('ended_at')} AS e_ts
  FROM raw_trips)
SELECT system,
       CASE WHEN ride_id IS NOT NULL THEN 'schema_b' ELSE 'schema_a' END AS source_era,
       source_file, ride_id, rideable_type, bikeid,
       s_ts AS started_at, e_ts AS ended_at, CAST(s_ts AS DATE) AS trip_date,
       CAST(COALESCE({_ROUND.format(c='tripduration')}, date_diff('second', s_ts, e_ts)) AS BIGINT)
         AS duration_seconds,
       start_station_id, start_station_name, start_lat, start_lng,
       end_station_id, end_station_name, end_lat, end_lng, member_casual,
       {_ROUND.format(c='birth_year')} AS birth_year,
       {_ROUND.format(c='gender')} AS gender,
       {_DISTANCE} AS distance_km_straight_line
FROM parsed
WHERE s_ts IS NOT NULL AND e_ts IS NOT NULL
"""


def _daily(median: str) -> str:
    return f"""
SELECT trip_date, system, member_casual,
       CAST(count(*) AS BIGINT) AS num_trips,
       CAST(count(*) FILTER (WHERE rideable_type = 'classic_bike') AS BIGINT) AS num_classic_trips,
       CAST(count(*) FILTER (WHERE rideable_type = 'electric_bike') AS BIGINT) AS num_electric_trips,
       avg(duration_seconds) / 60.0 AS avg_trip_duration_minutes,
       {median} / 60.0 AS median_trip_duration_minutes,
       avg(distance_km_straight_line) AS avg_distance_km_straight_line
FROM ({TRIPS_UNIFIED_SQL}) trips
GROUP BY trip_date, system, member_casual
"""


DAILY_SUMMARY_SQL = _daily("CAST(quantile_disc(duration_seconds, 0.5) AS DOUBLE)")


def _nan_null(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


WEATHER_FLAGS_SQL = f"""
SELECT date AS w_date,
       {_nan_null('tavg')} AS tavg_f, {_nan_null('tmax')} AS tmax_f, {_nan_null('tmin')} AS tmin_f,
       {_nan_null('prcp')} AS prcp_in, {_nan_null('snow')} AS snow_in,
       {_nan_null('prcp')} >= 0.01 AS is_rainy,
       COALESCE({_nan_null('snow')}, 0) >= 0.1 AS is_snowy
FROM weather_daily
"""

SERVING_SQL = f"""
SELECT d.trip_date, d.system, d.member_casual, d.num_trips, d.num_classic_trips, d.num_electric_trips,
       d.avg_trip_duration_minutes, d.median_trip_duration_minutes, d.avg_distance_km_straight_line,
       w.tavg_f, w.tmax_f, w.tmin_f, w.prcp_in, w.snow_in, w.is_rainy, w.is_snowy
FROM ({DAILY_SUMMARY_SQL}) d
LEFT JOIN ({WEATHER_FLAGS_SQL}) w ON d.trip_date = w.w_date
"""

DAILY_WEATHER_BUILD_SQL = SERVING_SQL

DEFAULT_SLICE_SQL = f"""
SELECT * FROM ({SERVING_SQL}) s WHERE system IS NOT NULL AND member_casual IS NOT NULL
"""

STORE_CLEANED_TRIPS_SQL = f"""
SELECT CAST(year(trip_date) AS INTEGER) AS trip_year, CAST(month(trip_date) AS INTEGER) AS trip_month,
       CAST(count(*) AS BIGINT) AS num_rows
FROM ({TRIPS_UNIFIED_SQL}) t GROUP BY 1, 2
"""

DUPLICATE_WEATHER_DATES_SQL = """
SELECT date, CAST(sum(copies) AS BIGINT) AS num_rows, CAST(count(*) AS BIGINT) AS distinct_rows
FROM (SELECT date, tavg, tmax, tmin, prcp, snow, count(*) AS copies
      FROM weather_daily GROUP BY ALL) g
GROUP BY date HAVING sum(copies) > 1
"""

INSPECT_WEATHER_SQL = """
SELECT CAST(ordinal_position AS INTEGER) AS ordinal_position, column_name, data_type
FROM information_schema.columns WHERE table_name = 'weather_daily'
"""
