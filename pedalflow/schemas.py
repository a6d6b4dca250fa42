"""Fixed schemas of every stored layer, and the two trip CSV layouts.

Types are never inferred: each layer has an explicit ``StructType`` so that a
file with a stray value fails its load instead of silently changing a column's
type.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 19 uniform trip columns, in output order.  Every archive member, whatever
# its layout, is conformed to these names before it is written.
UNIFORM_COLUMNS = [
    "ride_id", "rideable_type", "started_at", "ended_at",
    "start_station_name", "start_station_id",
    "end_station_name", "end_station_id",
    "start_lat", "start_lng", "end_lat", "end_lng",
    "member_casual", "bikeid", "birth_year", "gender", "tripduration",
    "system", "source_file",
]

# Columns of the typed raw trip table that hold doubles; all others are text.
RAW_DOUBLE_COLUMNS = {
    "start_lat", "start_lng", "end_lat", "end_lng",
    "birth_year", "gender", "tripduration",
}

RAW_TRIPS_SCHEMA = T.StructType([
    T.StructField(name, T.DoubleType() if name in RAW_DOUBLE_COLUMNS else T.StringType(), True)
    for name in UNIFORM_COLUMNS
])

UNIFORM_TEXT_SCHEMA = T.StructType([T.StructField(n, T.StringType(), True) for n in UNIFORM_COLUMNS])

# Legacy layout (up to January 2021): header name in the source CSV -> uniform column.
# ``usertype`` is recoded into ``member_casual``; ``ride_id`` is absent and
# ``rideable_type`` is always classic in this layout.
LEGACY_FIELD_MAP = {
    "starttime": "started_at",
    "stoptime": "ended_at",
    "start station name": "start_station_name",
    "start station id": "start_station_id",
    "end station name": "end_station_name",
    "end station id": "end_station_id",
    "start station latitude": "start_lat",
    "start station longitude": "start_lng",
    "end station latitude": "end_lat",
    "end station longitude": "end_lng",
    "usertype": "member_casual",
    "bikeid": "bikeid",
    "birth year": "birth_year",
    "gender": "gender",
    "tripduration": "tripduration",
}

# Current layout (from February 2021): header names equal the uniform names.
CURRENT_FIELDS = [
    "ride_id", "rideable_type", "started_at", "ended_at",
    "start_station_name", "start_station_id",
    "end_station_name", "end_station_id",
    "start_lat", "start_lng", "end_lat", "end_lng", "member_casual",
]

# Uniform columns a current-layout record leaves empty.
LEGACY_ONLY_COLUMNS = ["bikeid", "birth_year", "gender", "tripduration"]

# Every source field name the CSV splitter extracts: both layouts (which share
# no name) plus the uniform layout's extra names, so the same splitter reads
# archive members and earlier uniform outputs alike.
SOURCE_FIELDS = list(LEGACY_FIELD_MAP) + CURRENT_FIELDS + [
    "birth_year", "system", "source_file",
]

TRIPS_UNIFIED_SCHEMA = T.StructType([
    T.StructField("system", T.StringType()),
    T.StructField("source_era", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("ride_id", T.StringType()),
    T.StructField("rideable_type", T.StringType()),
    T.StructField("bikeid", T.StringType()),
    T.StructField("started_at", T.TimestampNTZType()),
    T.StructField("ended_at", T.TimestampNTZType()),
    T.StructField("trip_date", T.DateType()),
    T.StructField("duration_seconds", T.LongType()),
    T.StructField("start_station_id", T.StringType()),
    T.StructField("start_station_name", T.StringType()),
    T.StructField("start_lat", T.DoubleType()),
    T.StructField("start_lng", T.DoubleType()),
    T.StructField("end_station_id", T.StringType()),
    T.StructField("end_station_name", T.StringType()),
    T.StructField("end_lat", T.DoubleType()),
    T.StructField("end_lng", T.DoubleType()),
    T.StructField("member_casual", T.StringType()),
    T.StructField("birth_year", T.LongType()),
    T.StructField("gender", T.LongType()),
    T.StructField("distance_km_straight_line", T.DoubleType()),
])

DAILY_COLUMNS = [
    "trip_date", "system", "member_casual",
    "num_trips", "num_classic_trips", "num_electric_trips",
    "avg_trip_duration_minutes", "median_trip_duration_minutes",
    "avg_distance_km_straight_line",
]

WEATHER_COLUMNS = ["tavg_f", "tmax_f", "tmin_f", "prcp_in", "snow_in", "is_rainy", "is_snowy"]

SERVING_COLUMNS = DAILY_COLUMNS + WEATHER_COLUMNS

WEATHER_SOURCE_SCHEMA = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("tavg", T.DoubleType()),
    T.StructField("tmax", T.DoubleType()),
    T.StructField("tmin", T.DoubleType()),
    T.StructField("prcp", T.DoubleType()),
    T.StructField("snow", T.DoubleType()),
])
