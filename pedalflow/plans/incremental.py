"""Incremental upkeep of the daily table.

The store keeps three tables:

* ``partials``: each batch's trips counted by day, system, rider type and
  duration.  Counts, means and medians of several batches merge from these, so a
  trip is read once, however often its day changes;
* ``touched``: the days each batch has had trips on;
* ``daily``: the daily roll-up.

Applying a batch computes the days it touches anew and keeps all other rows of
``daily`` as stored.  A batch applied again replaces its own rows, also on days
that it no longer holds.  ``daily`` has one row per day, system and rider type, so
it grows with the calendar and not with the trips, and is written whole.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pedalflow.operators.trips import DAILY_KEYS, trips_unified
from pedalflow.plans.storage import read_or_none, replace_table
from pedalflow.schemas import DAILY_COLUMNS

PARTIALS = ("trip_date date, system string, member_casual string, duration_seconds long, num_trips long, "
            "num_classic_trips long, num_electric_trips long, km double, num_km long, "
            "batch_id string, trip_year int, trip_month int")


@dataclass(frozen=True)
class DailyStore:
    root: str

    @property
    def partials(self) -> str:
        return f"{self.root}/partials"

    @property
    def touched(self) -> str:
        return f"{self.root}/touched"

    @property
    def daily(self) -> str:
        return f"{self.root}/daily"


def partial_counts(trips: DataFrame) -> DataFrame:
    """Cleaned trips counted by day, system, rider type and duration."""
    return trips.groupBy(*DAILY_KEYS, F.col("duration_seconds").cast("long").alias("duration_seconds")).agg(
        F.count(F.lit(1)).alias("num_trips"),
        F.count_if(F.col("rideable_type") == "classic_bike").alias("num_classic_trips"),
        F.count_if(F.col("rideable_type") == "electric_bike").alias("num_electric_trips"),
        F.sum("distance_km_straight_line").alias("km"),
        F.count("distance_km_straight_line").alias("num_km"))


def merge_partials(partials: DataFrame) -> DataFrame:
    """The daily roll-up of partial counts, equal to that of the trips behind them."""
    group = Window.partitionBy(*DAILY_KEYS)
    by_duration = group.orderBy("duration_seconds").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    in_upper_half = 2 * F.sum("num_trips").over(by_duration) >= F.sum("num_trips").over(group)
    return partials.withColumn("_upper", F.when(in_upper_half, F.col("duration_seconds"))).groupBy(*DAILY_KEYS).agg(
        F.sum("num_trips").alias("num_trips"),
        F.sum("num_classic_trips").alias("num_classic_trips"),
        F.sum("num_electric_trips").alias("num_electric_trips"),
        (F.sum(F.col("duration_seconds").cast("double") * F.col("num_trips")) / F.sum("num_trips") / 60.0).alias("avg_trip_duration_minutes"),
        (F.min("_upper") / 60.0).alias("median_trip_duration_minutes"),
        F.try_divide(F.sum("km"), F.sum("num_km")).alias("avg_distance_km_straight_line"),
    ).select(*DAILY_COLUMNS)


def apply_batch(spark: SparkSession, store: DailyStore, raw_batch: DataFrame, batch_id: str) -> None:
    """Merge one batch of raw trip rows into the stored daily table."""
    counted = partial_counts(trips_unified(raw_batch)).withColumns(
        {"trip_year": F.year("trip_date"), "trip_month": F.month("trip_date")})
    (counted.hint("rebalance", "trip_year", "trip_month").write.mode("overwrite")
     .partitionBy("trip_year", "trip_month").parquet(f"{store.partials}/batch_id={batch_id}"))
    partials = spark.read.schema(PARTIALS).parquet(store.partials)
    (partials.filter(F.col("batch_id") == batch_id).select("trip_date").distinct()
     .withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(store.touched))
    days = spark.read.parquet(store.touched).filter(F.col("batch_id") == batch_id).select("trip_date").distinct()

    # The months, at most twelve a year, let the scan skip all other folders.
    months = [r.month for r in days.select(F.trunc("trip_date", "month").alias("month")).distinct().collect()]
    in_months = F.make_date("trip_year", "trip_month", F.lit(1)).isin(months) if months else F.lit(False)
    daily = merge_partials(partials.filter(in_months).join(days, "trip_date", "left_semi"))
    stored = read_or_none(lambda: spark.read.parquet(store.daily))
    if stored is not None:
        daily = daily.unionByName(stored.join(days, "trip_date", "left_anti"))
    replace_table(daily, store.daily)


def read_daily(spark: SparkSession, store: DailyStore) -> DataFrame:
    """The stored daily table (9 columns)."""
    return spark.read.parquet(store.daily).select(*DAILY_COLUMNS)
