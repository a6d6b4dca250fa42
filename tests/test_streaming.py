"""The streaming daily table over several micro-batches, across a restart,
equals the batch roll-up; replaying a batch never double counts."""

from __future__ import annotations

from pyspark.sql import functions as F

from pedalflow.operators import trips_sql as TS
from pedalflow.operators.trips import daily_summary, trips_unified
from pedalflow.plans.incremental import DailyStore, apply_batch, read_daily
from pedalflow.plans.storage import new_folder
from pedalflow.sources.tables import read_raw_trips
from pedalflow.streaming.daily import raw_trip_stream, start_daily_stream
from tests.conftest import assert_same_rows, rows_of_duck, rows_of_spark

WAVES = 2
FILES_PER_WAVE = 3


def _write_files(raw, folder, parts):
    """Write each part as its own Parquet file under ``folder``, in order."""
    for i, part in enumerate(parts):
        part.coalesce(1).write.mode("overwrite").parquet(f"{folder}/part={i:03d}")


def test_stream_over_restart_equals_batch(spark, duck, sf001):
    raw = read_raw_trips(spark, sf001)
    # Files arrive by source-file hash bucket, so each carries trips of many
    # earlier days: every batch after the first updates days already written.
    bucket = F.abs(F.hash("source_file")) % (WAVES * FILES_PER_WAVE)
    parts = [raw.filter(bucket == i) for i in range(WAVES * FILES_PER_WAVE)]
    base = new_folder(spark, "test-stream")
    landing, store, checkpoint = f"{base}/landing", DailyStore(f"{base}/store"), f"{base}/checkpoint"

    _write_files(raw, landing, parts[:FILES_PER_WAVE])
    q = start_daily_stream(raw_trip_stream(spark, landing, files_per_batch=1), store, checkpoint)
    q.awaitTermination()
    first = read_daily(spark, store).agg(F.sum("num_trips")).first()[0]
    assert 0 < first < raw.count()

    # Restart on the same checkpoint after more files land.
    for i, part in enumerate(parts[FILES_PER_WAVE:], start=FILES_PER_WAVE):
        part.coalesce(1).write.mode("overwrite").parquet(f"{landing}/part={i:03d}")
    q = start_daily_stream(raw_trip_stream(spark, landing, files_per_batch=1), store, checkpoint)
    q.awaitTermination()
    assert_same_rows(rows_of_spark(read_daily(spark, store)), rows_of_duck(duck, TS.DAILY_SUMMARY_SQL))


def test_replayed_batch_is_not_counted_twice(spark, duck, sf001):
    raw = read_raw_trips(spark, sf001)
    store = DailyStore(new_folder(spark, "test-replay"))
    apply_batch(spark, store, raw, batch_id="only")
    apply_batch(spark, store, raw, batch_id="only")
    assert_same_rows(rows_of_spark(read_daily(spark, store)), rows_of_duck(duck, TS.DAILY_SUMMARY_SQL))


def test_corrected_batch_replaces_all_its_rows(spark, sf001):
    raw = read_raw_trips(spark, sf001)
    store = DailyStore(new_folder(spark, "test-corrected"))
    apply_batch(spark, store, raw.limit(0), batch_id="empty")
    assert read_daily(spark, store).count() == 0
    early, late = raw.filter("source_file like '%/2014%'"), raw.filter("source_file like '%/2019%'")
    apply_batch(spark, store, early, batch_id="one")
    apply_batch(spark, store, late, batch_id="two")
    apply_batch(spark, store, early.filter("system = 'none'"), batch_id="one")
    assert_same_rows(rows_of_spark(read_daily(spark, store)), rows_of_spark(daily_summary(trips_unified(late))))
