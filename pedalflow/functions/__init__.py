"""Column builders: every rule that applies to one row is a native Spark
expression, so it runs inside whole-stage code generation."""

from pedalflow.functions.numeric import EARTH_RADIUS_KM, haversine_km, nan_to_null, round_to_long
from pedalflow.functions.text import (
    NULL_MARKERS,
    archive_key,
    base_name,
    blank_null_markers,
    empty_to_null,
    file_month,
    first_six_digits,
    system_of_archive,
)
from pedalflow.functions.timestamps import (
    parse_wall_clock,
    seconds_between,
    strip_edges,
    timestamp_format,
    wall_clock_micros,
    wall_clock_seconds,
)

__all__ = [
    "EARTH_RADIUS_KM", "NULL_MARKERS", "archive_key", "base_name", "blank_null_markers",
    "empty_to_null", "file_month", "first_six_digits", "haversine_km", "nan_to_null",
    "parse_wall_clock", "round_to_long", "seconds_between", "strip_edges", "system_of_archive",
    "timestamp_format", "wall_clock_micros", "wall_clock_seconds",
]
