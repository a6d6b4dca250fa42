"""Audits that reconcile row counts between layers and locate data problems.

All of them are aggregations over the trip tables; none collects rows to the
driver.  File-level audits key on the source file month, the first six-digit
run of the member's base name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalflow.functions import file_month, strip_edges
from pedalflow.functions.timestamps import format_of_stripped
from pedalflow.operators.analytics import one_row
from pedalflow.operators.trips import parse_trip_times
from pedalflow.plans.storage import materialize
from pedalflow.schemas import UNIFORM_COLUMNS

#: Hashes of repeated rows sent to every executor, at about 50 bytes each.
MOST_BROADCAST = 2_000_000


def stage_row_counts(raw: DataFrame, cleaned: DataFrame, daily: DataFrame) -> DataFrame:
    """Rows of the raw, cleaned and daily layers; ``lost_rows`` of the cleaned
    layer is raw minus cleaned (rows whose times do not parse)."""
    counts = one_row(
        raw.agg(F.count(F.lit(1)).alias("raw")),
        cleaned.agg(F.count(F.lit(1)).alias("cleaned")),
        daily.agg(F.count(F.lit(1)).alias("daily")),
    )
    return _stages(counts)


def stage_row_counts_of_raw(raw: DataFrame) -> DataFrame:
    """``stage_row_counts`` in one pass over the raw table: cleaned rows are
    those whose two times parse, and daily rows are their distinct (day,
    system, rider type) keys."""
    parsed = parse_trip_times(raw.select("started_at", "ended_at", "system", "member_casual"))
    ok = F.col("start_ts").isNotNull() & F.col("end_ts").isNotNull()
    key = F.struct(F.col("start_ts").cast("date"), F.nullif(F.col("system"), F.lit("")),
                   F.nullif(F.col("member_casual"), F.lit("")))
    counts = parsed.agg(
        F.count(F.lit(1)).alias("raw"),
        F.count_if(ok).alias("cleaned"),
        F.count_distinct(F.when(ok, key)).alias("daily"),
    )
    return _stages(counts)


def _stages(counts: DataFrame) -> DataFrame:
    return counts.select(F.inline(F.array(
        F.struct(F.lit("raw").alias("stage"), F.col("raw").alias("num_rows"),
                 F.lit(None).cast("long").alias("lost_rows")),
        F.struct(F.lit("cleaned").alias("stage"), F.col("cleaned").alias("num_rows"),
                 (F.col("raw") - F.col("cleaned")).alias("lost_rows")),
        F.struct(F.lit("daily").alias("stage"), F.col("daily").alias("num_rows"),
                 F.lit(None).cast("long").alias("lost_rows")),
    )))


def parse_loss_by_month(raw: DataFrame) -> DataFrame:
    """Raw rows, cleaned rows and rows lost to unparseable times per source-file
    month, in one pass over the raw table."""
    parsed = parse_trip_times(raw.select("source_file", "started_at", "ended_at"))
    ok = F.col("start_ts").isNotNull() & F.col("end_ts").isNotNull()
    return (
        parsed.groupBy(file_month(F.col("source_file")).alias("file_month"))
        .agg(F.count(F.lit(1)).alias("raw_rows"), F.count_if(ok).alias("cleaned_rows"))
        .withColumn("lost_rows", F.col("raw_rows") - F.col("cleaned_rows"))
    )


def timestamp_format_audit(raw: DataFrame) -> DataFrame:
    """Raw start times counted by text shape and by the year of their file."""
    year = F.substring(file_month(F.col("source_file")), 1, 4).cast("int")
    stripped = raw.select(year.alias("file_year"), strip_edges(F.col("started_at")).alias("_t"))
    return stripped.groupBy(
        "file_year", format_of_stripped(F.col("_t")).alias("start_format")
    ).agg(F.count(F.lit(1)).alias("num_rows"))


def late_file_rows(cleaned: DataFrame) -> DataFrame:
    """Cleaned trips whose file month differs from the month they started in."""
    fm = file_month(F.col("source_file"))
    tm = F.date_format("trip_date", "yyyyMM")
    return (
        cleaned.select(fm.alias("file_month"), tm.alias("trip_month"))
        .filter(F.col("file_month").isNotNull() & (F.col("file_month") != F.col("trip_month")))
        .groupBy("file_month", "trip_month").agg(F.count(F.lit(1)).alias("num_trips"))
    )


def split_repeats(raw: DataFrame, root: str | None = None, most_broadcast: int = MOST_BROADCAST) -> tuple[DataFrame, DataFrame]:
    """The rows of ``raw`` that equal no other (all 19 columns, NULLs and NaNs equal), and
    each different one of the rest once, with its number of ``copies``.

    Only hashes of all rows are shuffled.  Rows whose hash repeats are then compared as a
    whole.  If too many do to send their hashes to every executor, all rows are."""
    hashed = raw.withColumn("_hash", F.xxhash64(*UNIFORM_COLUMNS))
    found = materialize(hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("_hash"), "repeats", root)
    copies = F.count(F.lit(1)).alias("copies")
    if found.count() > most_broadcast:
        return raw.filter(F.lit(False)), raw.groupBy(*UNIFORM_COLUMNS).agg(copies)
    single = hashed.join(F.broadcast(found), "_hash", "left_anti").drop("_hash")
    return single, hashed.join(F.broadcast(found), "_hash", "left_semi").groupBy(*UNIFORM_COLUMNS).agg(copies)


def repeated_trip_rows(raw: DataFrame) -> DataFrame:
    """Per source file with repeats: its rows and how many of them repeat an
    earlier identical row (all 19 columns equal, NULLs and NaNs equal).

    Rows are told apart by 128 bits of hashes, so that no whole row is shuffled however many
    repeat.  Hashes pass over NULLs, so which columns are NULL is hashed too."""
    columns = [*UNIFORM_COLUMNS, *[F.isnull(c) for c in UNIFORM_COLUMNS]]
    hashed = raw.select("source_file", *[F.xxhash64(F.lit(start), *columns).alias(f"_hash_{start}") for start in (0, 1)])
    rows = F.count(F.lit(1))
    return (
        hashed.groupBy("source_file")
        .agg(rows.alias("num_rows"), (rows - F.count_distinct("_hash_0", "_hash_1")).alias("extra_rows"))
        .filter(F.col("extra_rows") > 0)
    )


def join_audit(daily: DataFrame, serving: DataFrame) -> DataFrame:
    """Whether the weather join kept the daily row count, and how many joined
    rows carry a temperature (not the number of matched keys).

    Each table is counted for itself, so rows that the join lost or repeated show."""
    nothing = F.lit(0).cast("long")
    before = daily.agg(F.count(F.lit(1)).alias("daily_rows"), nothing.alias("joined_rows"), nothing.alias("rows_with_temp"))
    after = serving.agg(nothing.alias("daily_rows"), F.count(F.lit(1)).alias("joined_rows"),
                        F.count("tavg_f").alias("rows_with_temp"))
    counts = before.union(after).agg(*[F.sum(c).alias(c) for c in before.columns])
    return counts.select(
        "daily_rows", "joined_rows",
        F.when(F.col("daily_rows") == F.col("joined_rows"), F.lit("MATCH")).otherwise(F.lit("MISMATCH"))
        .alias("status"),
        "rows_with_temp",
        (F.try_divide(F.col("rows_with_temp").cast("double"), F.col("joined_rows").cast("double")) * 100.0)
        .alias("pct_with_temp"),
    )


def weather_gaps(daily: DataFrame, weather: DataFrame, date_col: str = "date") -> DataFrame:
    """Trip days with no weather row at all, with all their trips."""
    dates = weather.select(F.col(date_col).alias("w_date"))
    return (
        daily.join(dates, F.col("trip_date") == F.col("w_date"), "left_anti")
        .groupBy("trip_date").agg(F.sum("num_trips").cast("long").alias("num_trips"))
    )


def refresh_counts(stages: DataFrame, audit: DataFrame) -> DataFrame:
    """``stage_row_counts`` and ``join_audit`` of one run as (stage, num_rows) rows."""
    joined = audit.select(F.inline(F.array(
        F.struct(F.lit("joined").alias("stage"), F.col("joined_rows").alias("num_rows")),
        F.struct(F.lit("with_temp").alias("stage"), F.col("rows_with_temp").alias("num_rows")))))
    return stages.select("stage", "num_rows").unionByName(joined)


def counts_by_run(log: DataFrame) -> DataFrame:
    """One row per refresh run of a log (run_id, stage, num_rows, reported_at): the latest
    known count of each stage, the change since the nearest earlier run that has the
    count, and whether any table shrank.  The window runs over one row per run."""

    def latest(stage: str) -> Column:
        known = F.when((F.col("stage") == stage) & F.col("num_rows").isNotNull(), F.col("reported_at"))
        return F.max_by("num_rows", known)

    columns = {"raw_rows": "raw", "cleaned_rows": "cleaned", "daily_rows": "daily", "joined_rows": "joined",
               "rows_with_temp": "with_temp"}
    runs = log.groupBy("run_id").agg(*[latest(stage).alias(c) for c, stage in columns.items()])
    earlier = Window.orderBy("run_id").rowsBetween(Window.unboundedPreceding, -1)
    kept = F.col("joined_rows") == F.col("daily_rows")
    changes = ["raw_change", "cleaned_change", "daily_change"]
    return runs.select(
        "run_id", *columns, F.when(kept, "MATCH").when(~kept, "MISMATCH").alias("join_status"),
        *[(F.col(rows) - F.last(rows, ignorenulls=True).over(earlier)).alias(change)
          for rows, change in zip(columns, changes)],
    ).withColumn("shrank", F.coalesce(F.least(*changes) < 0, F.lit(False)))
