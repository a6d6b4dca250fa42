"""Trip cleaning and the daily roll-up.

``trips_unified`` turns typed raw rows into cleaned trips (parsed wall-clock
times, trip date, duration, distance and era) and keeps only trips whose start
and end both parse.  ``daily_summary`` rolls them up to one row per day, system
and rider type; it is the only wide aggregation of the pipeline, and it is
partially aggregated on the map side before its shuffle.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalflow.functions import (
    empty_to_null,
    haversine_km,
    round_to_long,
    seconds_between,
    strip_edges,
)
from pedalflow.functions.timestamps import parse_stripped
from pedalflow.schemas import DAILY_COLUMNS, TRIPS_UNIFIED_SCHEMA

_TEXT_COLUMNS = [
    "ride_id", "rideable_type", "bikeid", "start_station_id", "start_station_name",
    "end_station_id", "end_station_name", "member_casual", "system", "source_file",
]

DAILY_KEYS = ["trip_date", "system", "member_casual"]


def same_group(left: DataFrame, right: DataFrame) -> Column:
    """Whether rows of two tables belong to one daily row; no rider type is a group too."""
    return reduce(and_, [left[k].eqNullSafe(right[k]) for k in DAILY_KEYS])


def parse_trip_times(raw: DataFrame) -> DataFrame:
    """Add ``start_ts`` and ``end_ts``: the parsed wall-clock times (NULL if
    unparseable).  Shared by the cleaning view and the parse-loss audits.

    The stripped texts are computed in their own projection, which Catalyst
    keeps apart because each is used several times by the parse."""
    stripped = raw.withColumns({
        "_start_txt": strip_edges(F.col("started_at")),
        "_end_txt": strip_edges(F.col("ended_at")),
    })
    return stripped.withColumns({
        "start_ts": parse_stripped(F.col("_start_txt")),
        "end_ts": parse_stripped(F.col("_end_txt")),
    }).drop("_start_txt", "_end_txt")


def keep_parsed(parsed: DataFrame) -> DataFrame:
    """Rows of ``parse_trip_times`` output whose start and end both parse.

    The rows are kept by a generator (``inline`` of a zero- or one-element
    array) rather than a filter: a filter on the parsed columns would be
    pushed below the parsing projection and evaluate the whole parse a second
    time per row; a generator's output cannot be pushed through."""
    both = F.col("start_ts").isNotNull() & F.col("end_ts").isNotNull()
    times = F.struct(F.col("start_ts"), F.col("end_ts"))
    none = F.array().cast("array<struct<start_ts:timestamp_ntz,end_ts:timestamp_ntz>>")
    rest = [c for c in parsed.columns if c not in ("start_ts", "end_ts")]
    return parsed.select(*rest, F.inline(F.when(both, F.array(times)).otherwise(none)))


def trips_unified(raw: DataFrame) -> DataFrame:
    """Cleaned trips, one per raw row whose two times parse; repeated rows stay.

    Empty strings become NULL.  ``source_era`` is ``schema_b`` when a ride id is
    present, else ``schema_a``.  ``duration_seconds`` is the reported duration
    rounded half away from zero, else the wall-clock difference in whole
    seconds (negatives kept).  Distance is the great-circle km between the ends.
    """
    text = {c: empty_to_null(F.col(c)) for c in _TEXT_COLUMNS}
    parsed = keep_parsed(parse_trip_times(raw.withColumns(text)))
    out: dict[str, Column] = {
        "system": F.col("system"),
        "source_era": F.when(F.col("ride_id").isNotNull(), F.lit("schema_b")).otherwise(F.lit("schema_a")),
        "source_file": F.col("source_file"),
        "ride_id": F.col("ride_id"),
        "rideable_type": F.col("rideable_type"),
        "bikeid": F.col("bikeid"),
        "started_at": F.col("start_ts"),
        "ended_at": F.col("end_ts"),
        "trip_date": F.col("start_ts").cast("date"),
        "duration_seconds": F.coalesce(
            round_to_long(F.col("tripduration")), seconds_between(F.col("start_ts"), F.col("end_ts"))
        ),
        "start_station_id": F.col("start_station_id"),
        "start_station_name": F.col("start_station_name"),
        "start_lat": F.col("start_lat"),
        "start_lng": F.col("start_lng"),
        "end_station_id": F.col("end_station_id"),
        "end_station_name": F.col("end_station_name"),
        "end_lat": F.col("end_lat"),
        "end_lng": F.col("end_lng"),
        "member_casual": F.col("member_casual"),
        "birth_year": round_to_long(F.col("birth_year")),
        "gender": round_to_long(F.col("gender")),
        "distance_km_straight_line": haversine_km(
            F.col("start_lat"), F.col("start_lng"), F.col("end_lat"), F.col("end_lng")
        ),
    }
    return parsed.select(*[expr.cast(TRIPS_UNIFIED_SCHEMA[name].dataType).alias(name)
                           for name, expr in out.items()])


def lower_median(col: str) -> Column:
    """Exact lower median: the value at position ceil(n/2) of the ascending
    values.  ``percentile_disc`` keeps a value-to-count map per group, which is
    merged across partial aggregates, so it never gathers a group's rows; its
    size is bounded by the group's distinct durations."""
    return F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {col})")


def approx_median(col: str, accuracy: int = 10000) -> Column:
    """Approximate median from a mergeable quantile sketch; the result is an
    observed value whose rank is within n / accuracy of the middle."""
    return F.percentile_approx(F.col(col), 0.5, accuracy)


def daily_summary(trips: DataFrame, exact_median: bool = True) -> DataFrame:
    """One row per (trip_date, system, member_casual); a NULL rider type is its
    own group.  Classic and electric counts need not add up to the total; means
    skip NULLs; the median is the group's lower median duration (position
    ceil(n/2) of the ascending values), in minutes, or with ``exact_median``
    off an approximate one from a quantile sketch."""
    median = lower_median("duration_seconds") if exact_median else approx_median("duration_seconds")
    agg = trips.groupBy(*DAILY_KEYS).agg(
        F.count(F.lit(1)).alias("num_trips"),
        F.count_if(F.col("rideable_type") == "classic_bike").alias("num_classic_trips"),
        F.count_if(F.col("rideable_type") == "electric_bike").alias("num_electric_trips"),
        (F.avg("duration_seconds") / 60.0).alias("avg_trip_duration_minutes"),
        (median.cast("double") / 60.0).alias("median_trip_duration_minutes"),
        F.avg("distance_km_straight_line").alias("avg_distance_km_straight_line"),
    )
    return agg.select(*DAILY_COLUMNS)
