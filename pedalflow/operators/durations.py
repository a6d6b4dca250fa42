"""Ride times for any choice of dates, systems and rider types, from mergeable sketches.

Medians of single days can't be combined.  A sketch of each day's ride times can: it keeps
some of the values, with the ranks that they stand for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalflow.operators.trips import DAILY_KEYS

#: Size of a sketch: ranks are off by about 0.3 per cent of the trips, well within one.
SKETCH_SIZE = 1024
SHARES = {"p10_minutes": 0.1, "median_minutes": 0.5, "p90_minutes": 0.9}


def duration_sketches(trips: DataFrame) -> DataFrame:
    """One row per day, system and rider type: ``num_trips`` and a sketch of ride seconds."""
    return trips.groupBy(*DAILY_KEYS).agg(
        F.count(F.lit(1)).alias("num_trips"), F.kll_sketch_agg_bigint("duration_seconds", SKETCH_SIZE).alias("durations"))


def ride_lengths(sketches: DataFrame, by: tuple[str, ...] = ("trip_year", "system", "member_casual")) -> DataFrame:
    """Trips and typical ride times of the chosen days, per group of ``by``; each ride time
    is one that a trip of the group had."""
    merged = sketches.withColumn("trip_year", F.year("trip_date")).groupBy(*by).agg(
        F.sum("num_trips").alias("num_trips"), F.kll_merge_agg_bigint("durations", SKETCH_SIZE).alias("durations"))
    return merged.select(*by, "num_trips", *[
        (F.kll_sketch_get_quantile_bigint("durations", F.lit(share)) / 60.0).alias(name) for name, share in SHARES.items()])
