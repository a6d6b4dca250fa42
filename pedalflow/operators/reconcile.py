"""Reconciliation against an independent source of trip counts.

Each side is aggregated to its key before the comparison, so the full outer
join only ever sees one row per day or per file on each side.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalflow.operators.analytics import kpis, slice_daily

from pedalflow.functions import first_six_digits

DEFAULT_TOLERANCE = 5
# Days the published comparison checked by hand.
SPOT_DAYS = ["2019-07-15", "2022-06-15", "2023-12-25", "2024-01-01"]


def _side_status(ours: Column, theirs: Column, same: Column, other: Column) -> Column:
    return (
        F.when(theirs.isNull(), F.lit("ours_only"))
        .when(ours.isNull(), F.lit("theirs_only"))
        .when(same, F.lit("match"))
        .otherwise(other)
    )


def reconcile_daily(daily: DataFrame, peer: DataFrame, tolerance: int = DEFAULT_TOLERANCE) -> DataFrame:
    """Trips per day, ours against theirs; ``match`` within ``tolerance`` trips."""
    ours = daily.groupBy("trip_date").agg(F.sum("num_trips").cast("long").alias("ours_trips"))
    theirs = peer.groupBy("trip_date").agg(F.sum("num_trips").cast("long").alias("theirs_trips"))
    j = ours.join(theirs, "trip_date", "full_outer")
    diff = F.coalesce(F.col("ours_trips"), F.lit(0)) - F.coalesce(F.col("theirs_trips"), F.lit(0))
    return j.select(
        "trip_date", "ours_trips", "theirs_trips", diff.alias("diff"),
        _side_status(F.col("ours_trips"), F.col("theirs_trips"), F.abs(diff) <= tolerance, F.lit("mismatch"))
        .alias("status"),
    )


def our_file_name(source_file: Column) -> Column:
    """A loaded row's file in the other source's naming: the part after the
    last ``/`` or ``::``, without a final ``.csv``."""
    tail = F.regexp_replace(source_file, r"^.*(/|::)", "")
    return F.regexp_replace(tail, r"(?i)\.csv$", "")


def reconcile_source_files(raw: DataFrame, peer: DataFrame) -> DataFrame:
    """Rows per file and split chunk, ours (every raw row) against theirs."""
    ours = raw.groupBy(our_file_name(F.col("source_file")).alias("file")).agg(
        F.count(F.lit(1)).alias("our_rows"))
    theirs = peer.groupBy(F.col("source_file").alias("file")).agg(
        F.sum("num_trips").cast("long").alias("their_rows"))
    j = ours.join(theirs, "file", "full_outer")
    o, t = F.col("our_rows"), F.col("their_rows")
    chunk = F.nullif(F.regexp_extract(F.col("file"), r"_(\d+)$", 1), F.lit("")).try_cast("int")
    return j.select(
        "file",
        first_six_digits(F.col("file")).alias("file_month"),
        chunk.alias("chunk"),
        "our_rows", "their_rows",
        (F.try_divide((o - t).cast("double"), F.when(t != 0, t).cast("double")) * 100.0).alias("pct_gap"),
        _side_status(o, t, o == t, F.when(o < t, F.lit("short")).otherwise(F.lit("over"))).alias("status"),
    )


def reconcile_totals(daily: DataFrame, serving: DataFrame) -> DataFrame:
    """The dashboard's full-range total, as its headline figures give it, against
    the daily table's total."""
    shown = kpis(slice_daily(serving)).select(F.col("total_trips").alias("dashboard_total"), F.lit(0).cast("long").alias("daily_total"))
    whole = daily.agg(F.lit(0).cast("long").alias("dashboard_total"), F.coalesce(F.sum("num_trips"), F.lit(0)).cast("long").alias("daily_total"))
    both = shown.union(whole).agg(*[F.sum(c).alias(c) for c in shown.columns])
    diff = F.col("daily_total") - F.col("dashboard_total")
    return both.select(
        "dashboard_total", "daily_total", diff.alias("difference"),
        F.when(diff == 0, F.lit("MATCH")).otherwise(F.lit("MISMATCH")).alias("status"),
    )


def reconcile_spot_days(daily: DataFrame, peer: DataFrame,
                        days: Sequence[dt.date | str] = tuple(SPOT_DAYS),
                        tolerance: int = DEFAULT_TOLERANCE) -> DataFrame:
    """Trips on a few chosen days, ours against theirs (0 where a side has none).
    The day filter is applied before each side's aggregation."""
    spark = daily.sparkSession
    wanted = [dt.date.fromisoformat(d) if isinstance(d, str) else d for d in days]
    listed = spark.createDataFrame([(d,) for d in wanted], "trip_date date")
    ours = daily.filter(F.col("trip_date").isin(wanted)).groupBy("trip_date").agg(
        F.sum("num_trips").cast("long").alias("ours"))
    theirs = peer.filter(F.col("trip_date").isin(wanted)).groupBy("trip_date").agg(
        F.sum("num_trips").cast("long").alias("theirs"))
    j = listed.join(ours, "trip_date", "left").join(theirs, "trip_date", "left")
    o = F.coalesce(F.col("ours"), F.lit(0)).cast("long")
    t = F.coalesce(F.col("theirs"), F.lit(0)).cast("long")
    return j.select(
        "trip_date", o.alias("ours_trips"), t.alias("theirs_trips"), (o - t).alias("diff"),
        F.when(F.abs(o - t) <= tolerance, F.lit("match")).otherwise(F.lit("mismatch")).alias("status"),
    )


def files_adding_up_to(size: int, files: list[tuple[str, int]]) -> tuple[list[str], int]:
    """The files (name, rows) whose rows come nearest to ``size``, and what stays unexplained.

    For every sum up to a little over ``size``, the fewest files that have it are found file
    by file, so the work grows with the number of files times the gap, not with that of sets."""
    files = sorted(f for f in files if f[1] > 0)
    left = size
    for _, rows in sorted(files, key=lambda f: -f[1]):
        left -= rows if rows <= left else 0
    # The files just tried miss ``size`` by ``left``, so larger sums can't be the nearest.
    fewest = np.full(size + left + 1, len(files) + 1, dtype=np.int32)
    fewest[0], taken = 0, []
    for _, rows in reversed(files):
        more = fewest[: max(len(fewest) - rows, 0)] + 1
        # Among as few files, those with the first name come first.
        taken.append(np.packbits(more <= fewest[rows:]))
        fewest[rows:] = np.minimum(more, fewest[rows:])

    def names(total: int) -> list[str]:
        found = []
        for (name, rows), bits in zip(files, reversed(taken)):
            place = total - rows
            if place >= 0 and bits[place // 8] >> (7 - place % 8) & 1:
                found.append(name)
                total = place
        return found

    sums = np.flatnonzero(fewest <= len(files))
    apart = np.abs(sums - size)
    _, best, total = min((int(fewest[total]), names(total), total) for total in sums[apart == apart.min()].tolist())
    return best, size - total


def month_gap_files(files: DataFrame) -> DataFrame:
    """For each month whose rows differ in ``files`` (the rows of ``reconcile_source_files``):
    the gap, the side with more rows, and the files of that side that explain it."""
    ours, theirs = F.coalesce("our_rows", F.lit(0)), F.coalesce("their_rows", F.lit(0))
    months = files.filter("file_month is not null").groupBy("file_month").agg(
        (F.sum(ours) - F.sum(theirs)).alias("gap"), F.collect_list(F.struct("file", ours.alias("ours"), theirs.alias("theirs"))).alias("files"))
    explain = F.udf(lambda size, files: files_adding_up_to(size, files), "files array<string>, unexplained_rows long")
    side = F.when(F.col("gap") > 0, "ours").otherwise("theirs")
    rows = F.transform("files", lambda f: F.struct(f["file"], F.when(F.col("gap") > 0, f["ours"]).otherwise(f["theirs"])))
    return months.filter("gap != 0").select("file_month", "gap", side.alias("larger_side"), explain(F.abs("gap"), rows).alias("found")).select(
        "file_month", "gap", "larger_side", "found.*")
