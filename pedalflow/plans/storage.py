"""Where jobs store their tables, and how they replace them.

Stored layers live under a shared folder every executor can reach.  By default
that is the folder the session names in ``spark.checkpoint.dir``, else the
session's warehouse folder; a caller can pass any other shared location
instead.  Nothing here falls back to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession, root: str | None = None) -> str:
    """The shared folder for stored tables: ``root`` if given, else the
    session's checkpoint folder, else its warehouse folder."""
    if root:
        return root.rstrip("/")
    configured = (spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
                  or spark.conf.get("spark.sql.warehouse.dir", None))
    if not configured:
        raise ValueError("no storage folder: pass one, or set spark.checkpoint.dir to a shared folder")
    return configured.rstrip("/")


def new_folder(spark: SparkSession, purpose: str, root: str | None = None) -> str:
    """A fresh, uniquely named folder under the shared root for one run."""
    return f"{shared_root(spark, root)}/pedalflow/{purpose}-{uuid.uuid4().hex[:12]}"


def read_or_none(read: Callable[[], DataFrame]) -> DataFrame | None:
    """``read()``, or None when its path does not exist yet."""
    try:
        return read()
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return None
        raise


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as the Parquet table ``path`` and return it read back, so later
    steps start from the stored files and the lineage ends here.

    The new version is written whole beside ``path`` before the two change places, so a
    job that fails leaves the old table as it was.  The old version stays beside the
    new one, as ``path`` with ``.before-`` and a number, for its owner to remove."""
    spark, version = df.sparkSession, uuid.uuid4().hex[:12]
    path = path.rstrip("/")
    written = f"{path}.new-{version}"
    writer = df.write.partitionBy(*partition_by) if partition_by else df.write
    writer.parquet(written)
    _move(spark, path, f"{path}.before-{version}")
    # Renaming onto a folder that is still there, or there again, would nest one table in the other.
    if _exists(spark, path) or not _move(spark, written, path):
        raise OSError(f"{written} is complete but could not take the place of {path}")
    spark.catalog.refreshByPath(path)
    return spark.read.parquet(path)


def _exists(spark: SparkSession, path: str) -> bool:
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def _move(spark: SparkSession, source: str, target: str) -> bool:
    """Rename a folder of any file system Spark reaches; False if that isn't possible."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    old, new = hadoop.Path(source), hadoop.Path(target)
    files = old.getFileSystem(spark._jsc.hadoopConfiguration())
    return files.exists(old) and files.rename(old, new)


def materialize(df: DataFrame, purpose: str, root: str | None = None) -> DataFrame:
    """Compute ``df`` once and return it read back from a Parquet table in a
    fresh folder under the shared root, so a result used several times is not
    recomputed and its lineage ends here.  (``Dataset.checkpoint`` would
    compute the plan twice, once to count it and once to save it.)"""
    spark = df.sparkSession
    path = new_folder(spark, purpose, root)
    df.write.parquet(path)
    return spark.read.parquet(path)
