"""Readers for the stored input tables.

Each table is one Parquet dataset under a folder; readers select the needed
columns by name so Catalyst prunes the scan and pushes filters into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pedalflow.schemas import UNIFORM_COLUMNS


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def stream_path(folder: str, name: str) -> str:
    """A table's path for a file stream.  A stream's source must be a folder or a
    pattern; this pattern matches just the table, whether it is one file or a
    folder of part files."""
    path = table_path(folder, name)
    return f"{path[:-1]}[{path[-1]}]"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def read_raw_trips(spark: SparkSession, folder: str) -> DataFrame:
    """The typed raw trip table, columns in uniform order."""
    return read_table(spark, folder, "raw_trips").select(*UNIFORM_COLUMNS)


def read_weather(spark: SparkSession, folder: str) -> DataFrame:
    """The daily weather source: ``date, tavg, tmax, tmin, prcp, snow``."""
    return read_table(spark, folder, "weather_daily").select("date", "tavg", "tmax", "tmin", "prcp", "snow")


def read_peer_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The independent source's trip counts per source file and day."""
    return read_table(spark, folder, "peer_trip_counts").select("source_file", "trip_date", "num_trips")


def read_objects(spark: SparkSession, folder: str) -> DataFrame:
    """The object store listing, with each object's bytes in ``content``.

    ``spark.read.format("binaryFile")`` over a real bucket gives the same shape
    once ``path`` is renamed to ``object_name`` and ``length`` to ``size_bytes``.
    """
    return read_table(spark, folder, "bucket_objects")
