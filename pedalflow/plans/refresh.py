"""The whole chain: archives in the object store to the stored serving table.

Ingest is incremental (finished archives are recorded in the store's manifest
and never read again); every later step replaces its table whole.  So a
refresh stopped at any stage and started again gives the same rows, and only
the unfinished archives are read a second time.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalflow.operators.quality import join_audit, stage_row_counts
from pedalflow.operators.trips import DAILY_KEYS, daily_summary, same_group, trips_unified
from pedalflow.operators.weather import join_weather, weather_flags
from pedalflow.plans.ingest import IngestStore, load_raw_trips, repair_outputs, rows_of_outputs, run_ingest, valid_outputs
from pedalflow.plans.storage import materialize, read_or_none, replace_table


@dataclass
class Refreshed:
    """Stored results of one refresh."""

    report: DataFrame
    raw: DataFrame
    daily: DataFrame
    serving: DataFrame
    stage_counts: DataFrame
    join_audit: DataFrame


def refresh(spark: SparkSession, objects: DataFrame, weather_source: DataFrame, store: IngestStore,
            max_archives: int | None = None, weather_unit: str = "F") -> Refreshed:
    """Ingest new archives, reload raw trips, rebuild and store the daily and
    serving tables, and store the stage counts and the join audit."""
    report = replace_table(run_ingest(spark, objects, store, max_archives=max_archives),
                           f"{store.root}/reports/latest")
    raw = load_raw_trips(spark, objects, store, f"{store.root}/raw_trips")
    cleaned = trips_unified(raw)
    daily = replace_table(daily_summary(cleaned), f"{store.root}/daily_summary")
    serving = replace_table(join_weather(daily, weather_flags(weather_source, unit=weather_unit)),
                            f"{store.root}/serving")
    counts = replace_table(stage_row_counts(raw, cleaned, daily), f"{store.root}/stage_row_counts")
    audit = replace_table(join_audit(daily, serving), f"{store.root}/join_audit")
    replace_table(valid_outputs(spark, objects, store), _carried(store))
    return Refreshed(report, raw, daily, serving, counts, audit)


def _carried(store: IngestStore) -> str:
    """The outputs whose trips the stored daily table holds; written after that table, so an
    update that was stopped is done again."""
    return f"{store.root}/carried_outputs"


def is_refreshed(spark: SparkSession, store: IngestStore) -> bool:
    """Whether a refresh of this store has run to its end."""
    return read_or_none(lambda: spark.read.parquet(_carried(store))) is not None


def carry_late_archives(spark: SparkSession, objects: DataFrame, weather_source: DataFrame, store: IngestStore,
                        weather_unit: str = "F") -> DataFrame:
    """Bring a refreshed store up to date with ``objects``, of which some are new: ingest
    what has no output, repair faulty outputs, and correct the daily and serving tables.

    Only daily rows with trips in a new, replaced or replacing output are computed anew.
    Returns those whose ``num_trips`` changed, with the counts before and after (0 where the
    row is absent) and the mean and median minutes afterwards."""
    run_ingest(spark, objects, store)
    repair_outputs(spark, objects, store)
    carried, outputs = spark.read.parquet(_carried(store)), materialize(valid_outputs(spark, objects, store), "outputs", store.root)
    one = ["archive_key", "run_id"]
    differing = materialize(outputs.join(carried, one, "left_anti").unionByName(carried.join(outputs, one, "left_anti")), "differing", store.root)
    daily_path = f"{store.root}/daily_summary"
    before = materialize(spark.read.parquet(daily_path), "daily-before", store.root)
    touched = materialize(trips_unified(rows_of_outputs(spark, objects, store, differing)).select(*DAILY_KEYS).distinct(), "touched", store.root)
    if not differing.isEmpty():
        trips = trips_unified(load_raw_trips(spark, objects, store, f"{store.root}/raw_trips"))
        anew = daily_summary(trips.join(touched, same_group(trips, touched), "left_semi"))
        daily = replace_table(before.join(touched, same_group(before, touched), "left_anti").unionByName(anew), daily_path)
        replace_table(join_weather(daily, weather_flags(weather_source, unit=weather_unit)), f"{store.root}/serving")
        replace_table(outputs, _carried(store))

    after = spark.read.parquet(daily_path)
    old = touched.join(before, same_group(touched, before), "left").select(*[touched[k] for k in DAILY_KEYS], "num_trips")
    count = lambda c: F.coalesce(c, F.lit(0)).cast("long")
    return old.join(after, same_group(old, after), "left").select(
        *[old[k] for k in DAILY_KEYS], count(old.num_trips).alias("trips_before"), count(after.num_trips).alias("trips_after"),
        after.avg_trip_duration_minutes.alias("avg_minutes_after"),
        after.median_trip_duration_minutes.alias("median_minutes_after")).filter("trips_before != trips_after")
