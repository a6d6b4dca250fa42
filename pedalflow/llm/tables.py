"""Reading input tables and storing intermediate results."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from pedalflow.plans.storage import new_folder


_written: ContextVar[list[str] | None] = ContextVar("written", default=None)


@contextmanager
def only_last_table_kept(spark: SparkSession) -> Iterator[None]:
    """Remove the tables that ``store`` writes within this block, all but the last, which
    must not depend on them any more."""
    written: list[str] = []
    before = _written.set(written)
    try:
        yield
    finally:
        _written.reset(before)
    for path in map(spark._jvm.org.apache.hadoop.fs.Path, written[:-1]):
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def store(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet into a new folder that all
    executors share, and read it back: it is computed once, and a lost
    executor repeats only the work since then."""
    path = new_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    if (written := _written.get()) is not None:
        written.append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
