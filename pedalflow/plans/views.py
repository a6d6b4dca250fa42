"""SQL access to the layers, and the cached serving table for dashboards.

``register_views`` publishes each layer under its name as a replaceable
temporary view, so analysts can query the cleaned and daily layers with
``spark.sql`` while the rules stay in one place; views are lazy, so a query
on ``daily_summary`` plans only the scans it needs.  ``serving_scan`` reads a
stored serving table once and caches it, the pattern for a dashboard that
answers many questions from the same small table.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalflow.plans.layers import Layers

VIEW_NAMES = ["raw_trips", "trips_unified", "daily_summary", "weather", "daily_summary_with_weather"]


def register_views(spark: SparkSession, folder: str, prefix: str = "") -> list[str]:
    """Create or replace one temporary view per layer; returns their names."""
    layers = Layers(spark, folder)
    frames = {
        "raw_trips": layers.raw,
        "trips_unified": layers.cleaned,
        "daily_summary": layers.daily,
        "weather": layers.weather,
        "daily_summary_with_weather": layers.serving,
    }
    names = []
    for name in VIEW_NAMES:
        frames[name].createOrReplaceTempView(prefix + name)
        names.append(prefix + name)
    return names


def serving_scan(spark: SparkSession, path: str) -> DataFrame:
    """The stored serving table, read once and kept in memory (spilling to
    disk if it must); call ``unpersist()`` on it after the table is rebuilt."""
    table = spark.read.parquet(path).withColumn("trip_date", F.col("trip_date").cast("date"))
    return table.persist(StorageLevel.MEMORY_AND_DISK)
