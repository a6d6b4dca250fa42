"""Ingest archives as they land in the object store, as a stream.

The store listing is read as a stream of newly listed objects.  Each
micro-batch runs one incremental ingest over its objects (see
``plans.ingest.run_ingest``), told which objects earlier micro-batches saw so
that a key claimed by an earlier object stays claimed, even if that archive
failed.  Finished archives are recorded in the store's manifest, the stream's
checkpoint records consumed input, and each micro-batch writes its report and
its listing under its own epoch, so a replayed micro-batch rewrites the same
folders and a restart re-reads no finished archive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pedalflow.plans.ingest import IngestStore, run_ingest
from pedalflow.plans.storage import read_or_none

OBJECTS_SCHEMA = T.StructType([
    T.StructField("object_name", T.StringType()),
    T.StructField("content", T.BinaryType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("updated_at", T.TimestampNTZType()),
    T.StructField("generation", T.LongType()),
])


def _listed(store: IngestStore) -> str:
    return f"{store.root}/listed"


def _reports(store: IngestStore) -> str:
    return f"{store.root}/stream_reports"


def object_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Newly listed objects from Parquet listing files landing under ``path``."""
    reader = spark.readStream.schema(OBJECTS_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def _earlier_objects(spark: SparkSession, store: IngestStore, epoch: str) -> DataFrame | None:
    seen = read_or_none(lambda: spark.read.parquet(_listed(store)))
    return None if seen is None else seen.filter(F.col("epoch") != epoch).select("object_name")


def run_ingest_stream(spark: SparkSession, path: str, store: IngestStore, checkpoint: str,
                      files_per_batch: int | None = None) -> DataFrame:
    """Consume every listing file available under ``path`` (trigger
    ``availableNow``) and return the per-archive report of all micro-batches."""
    def ingest_batch(batch: DataFrame, epoch_id: int) -> None:
        epoch = f"{epoch_id:012d}"
        batch = batch.persist()
        earlier = _earlier_objects(spark, store, epoch)
        report = run_ingest(spark, batch, store, earlier=earlier, run_id=f"epoch-{epoch}")
        report.withColumn("epoch", F.lit(epoch)).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic").partitionBy("epoch").parquet(_reports(store))
        batch.select("object_name", F.lit(epoch).alias("epoch")).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic").partitionBy("epoch").parquet(_listed(store))
        batch.unpersist()

    query = (object_stream(spark, path, files_per_batch).writeStream.foreachBatch(ingest_batch)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.parquet(_reports(store)).select("object_name", "archive_key", "status", "num_rows")
