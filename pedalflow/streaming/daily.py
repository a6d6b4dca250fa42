"""Keep the daily table current while raw trip rows arrive as a stream.

Each micro-batch is merged with ``plans.incremental.apply_batch``: its counts
are written under its own batch id (a replayed micro-batch replaces them,
so nothing is counted twice), and the days it touched are recomputed from
the counts of every batch so far.  No row is dropped for arriving late, and no watermark is
needed: state lives in the stored tables, not in executor memory, and a
restart resumes from the stream's checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pedalflow.plans.incremental import DailyStore, apply_batch, read_daily
from pedalflow.schemas import RAW_TRIPS_SCHEMA


def raw_trip_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Raw trip rows from Parquet files landing under ``path``, in file order."""
    reader = spark.readStream.schema(RAW_TRIPS_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def start_daily_stream(stream: DataFrame, store: DailyStore, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Start the streaming merge of ``stream`` into the daily store."""
    spark = stream.sparkSession

    def merge(batch: DataFrame, epoch_id: int) -> None:
        apply_batch(spark, store, batch, batch_id=f"epoch-{epoch_id:012d}")

    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_daily_stream(spark: SparkSession, path: str, store: DailyStore, checkpoint: str,
                     files_per_batch: int | None = None) -> DataFrame:
    """Consume everything available under ``path`` and return the stored daily table."""
    query = start_daily_stream(raw_trip_stream(spark, path, files_per_batch), store, checkpoint)
    query.awaitTermination()
    return read_daily(spark, store)
