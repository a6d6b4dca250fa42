"""Ready-to-run jobs over a folder of input tables.

Each job takes ``(spark, folder)``, where ``folder`` holds the Parquet tables
``raw_trips``, ``weather_daily``, ``peer_trip_counts`` and ``bucket_objects``,
and returns a DataFrame.  Jobs whose work includes storing a table write it
under the session's shared storage folder (see ``plans.storage``) and return
the stored rows.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalflow.operators import analytics as A
from pedalflow.operators import durations, fleet, places
from pedalflow.operators import quality as Q
from pedalflow.operators import reconcile as R
from pedalflow.operators import ridership
from pedalflow.operators.trips import DAILY_KEYS, same_group
from pedalflow.operators.trips import daily_summary as summarize_days
from pedalflow.operators.trips import trips_unified as clean_trips
from pedalflow.operators.weather import duplicate_dates, earliest_rows, inspect_columns, join_weather
from pedalflow.operators.conform import conform_records
from pedalflow.plans import ingest as I
from pedalflow.functions import archive_key, file_month
from pedalflow.plans.incremental import DailyStore, apply_batch, read_daily
from pedalflow.plans.layers import Layers
from pedalflow.plans.refresh import carry_late_archives, is_refreshed, refresh
from pedalflow.plans.storage import materialize, new_folder, read_or_none, replace_table
from pedalflow.schemas import DAILY_COLUMNS, SERVING_COLUMNS, UNIFORM_COLUMNS
from pedalflow.sources.tables import read_objects, read_table, read_weather, stream_path
from pedalflow.streaming.daily import run_daily_stream
from pedalflow.streaming.ingest import run_ingest_stream

log = logging.getLogger(__name__)

# --- table build -------------------------------------------------------------


def trips_unified(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned trips: parsed times, date, duration, distance and era."""
    return Layers(spark, folder).cleaned


def daily_summary(spark: SparkSession, folder: str, root: str | None = None,
                  path: str | None = None) -> DataFrame:
    """The daily roll-up with an exact lower median, stored at ``path``
    (replacing any earlier copy; a fresh folder when omitted) and read back."""
    daily = Layers(spark, folder).daily
    target = path or f"{new_folder(spark, 'daily', root)}/daily_summary"
    return replace_table(daily, target).select(*DAILY_COLUMNS)


def approx_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The daily roll-up with an approximate (sketch) median duration."""
    return Layers(spark, folder, exact_median=False).daily


def store_cleaned_trips(spark: SparkSession, folder: str, root: str | None = None,
                        path: str | None = None) -> DataFrame:
    """Store cleaned trips partitioned by trip year and month, replacing any
    earlier copy; returns rows stored per partition.

    Rows are rebalanced on their partition values before the write: adaptive
    execution splits a month holding an outsized share of trips over several
    tasks and merges small months, so each task writes few files and no task
    writes a hot month alone.  The counts are read from the stored table, whose
    partition columns let a date-sliced reader skip every other month."""
    cleaned = Layers(spark, folder).cleaned.withColumns({
        "trip_year": F.year("trip_date"),
        "trip_month": F.month("trip_date"),
    })
    path = path or f"{new_folder(spark, 'cleaned', root)}/trips_unified"
    stored = replace_table(cleaned.hint("rebalance", "trip_year", "trip_month"), path,
                           partition_by=["trip_year", "trip_month"])
    return stored.groupBy("trip_year", "trip_month").agg(F.count(F.lit(1)).alias("num_rows")).select(
        F.col("trip_year").cast("int"), F.col("trip_month").cast("int"), "num_rows")


def daily_weather_build(spark: SparkSession, folder: str, root: str | None = None,
                        path: str | None = None) -> DataFrame:
    """Join the daily table to weather and store the serving table under
    ``path`` (replacing earlier copies; a fresh folder when omitted), with the
    ``join_audit`` of both tables beside them."""
    layers = Layers(spark, folder)
    base = path or new_folder(spark, "serving", root)
    daily = replace_table(layers.daily, f"{base}/daily_summary")
    serving = join_weather(daily, layers.weather)
    stored = replace_table(serving, f"{base}/serving")
    replace_table(Q.join_audit(daily, stored), f"{base}/join_audit")
    return stored.select(*SERVING_COLUMNS)


def weather_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Weather conformed to unit-named columns with rain and snow flags."""
    return Layers(spark, folder).weather


def inspect_weather(spark: SparkSession, folder: str) -> DataFrame:
    """The weather source's columns and SQL types, in order."""
    return inspect_columns(read_table(spark, folder, "weather_daily"))


def inspect_weather_sample(spark: SparkSession, folder: str) -> DataFrame:
    """The five earliest weather rows by date."""
    return earliest_rows(Layers(spark, folder).weather_source)


def duplicate_weather_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Weather dates reported more than once."""
    return duplicate_dates(Layers(spark, folder).weather_source)


# --- dashboard analytics over the default slice ------------------------------


def _slice(spark: SparkSession, folder: str, serving_path: str | None, **filters) -> DataFrame:
    serving = spark.read.parquet(serving_path) if serving_path else Layers(spark, folder).serving
    return A.slice_daily(serving, **filters)


def slice_daily(spark: SparkSession, folder: str, serving_path: str | None = None, **filters) -> DataFrame:
    """Serving rows chosen by ``start_date``, ``end_date``, ``systems`` and ``rider_types``
    (all when omitted), from the stored serving table where its path is given."""
    return _slice(spark, folder, serving_path, **filters)


def _on_slice(fn):
    def job(spark: SparkSession, folder: str, serving_path: str | None = None, **filters) -> DataFrame:
        return fn(_slice(spark, folder, serving_path, **filters))
    job.__name__ = fn.__name__
    job.__doc__ = (f"{fn.__name__} over a slice of the serving table; parameters as in ``slice_daily``."
                   f"\n\n{fn.__doc__ or ''}")
    return job


kpis = _on_slice(A.kpis)
daily_totals = _on_slice(A.daily_totals)
rolling_trend = _on_slice(A.rolling_trend)
temperature_points = _on_slice(A.temperature_points)
temperature_correlation = _on_slice(A.temperature_correlation)
temperature_band = _on_slice(A.temperature_band)
share_by_band = _on_slice(A.share_by_band)
day_type = _on_slice(A.day_type)
avg_by_day_type = _on_slice(A.avg_by_day_type)
day_type_calendar = _on_slice(A.day_type_calendar)
snow_drop = _on_slice(A.snow_drop)
hot_cold_share_ratio = _on_slice(A.hot_cold_share_ratio)
monthly_totals = _on_slice(A.monthly_totals)
seasonal_baseline = _on_slice(A.seasonal_baseline)
peak_and_trough = _on_slice(A.peak_and_trough)
extreme_months = _on_slice(A.extreme_months)


def dashboard_findings(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The dashboard's headline findings over the default slice, as one row.

    The findings read the slice five ways; the slice (one row per day, system
    and rider type) is stored once so the trips are scanned once, not five
    times."""
    return A.dashboard_findings(materialize(Layers(spark, folder).default_slice, "findings-slice", root))


def dashboard_page(spark: SparkSession, folder: str, serving_path: str | None = None,
                   start_date: str = "2019-01-01", end_date: str = "2023-12-31", systems: tuple[str, ...] = ("NYC",),
                   rider_types: tuple[str, ...] = ("casual", "member"), root: str | None = None) -> DataFrame:
    """Everything the dashboard plots for one choice of dates, systems and rider types.

    Answered from the serving table stored at ``serving_path``; without one, the table
    is built and stored first, so trips are read once however many charts there are."""
    path = serving_path or f"{new_folder(spark, 'dashboard', root)}/serving"
    if serving_path is None:
        replace_table(Layers(spark, folder).serving, path)
    return A.dashboard_page(_slice(spark, folder, path, start_date=start_date, end_date=end_date, systems=systems,
                                   rider_types=rider_types))


def kpis_by_system(spark: SparkSession, folder: str) -> DataFrame:
    """Headline figures of each system's default slice."""
    return A.kpis_by_system(Layers(spark, folder).serving)


def filter_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Filter choices offered by the dashboard, over all serving rows."""
    return A.filter_domains(Layers(spark, folder).serving)


# --- audits and reconciliation ----------------------------------------------


def stage_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    return Q.stage_row_counts_of_raw(Layers(spark, folder).raw)


def join_audit(spark: SparkSession, folder: str) -> DataFrame:
    layers = Layers(spark, folder)
    return Q.join_audit(layers.daily, layers.serving)


def weather_gaps(spark: SparkSession, folder: str) -> DataFrame:
    layers = Layers(spark, folder)
    return Q.weather_gaps(layers.daily, layers.weather_source)


def parse_loss_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return Q.parse_loss_by_month(Layers(spark, folder).raw)


def timestamp_format_audit(spark: SparkSession, folder: str) -> DataFrame:
    return Q.timestamp_format_audit(Layers(spark, folder).raw)


def late_file_rows(spark: SparkSession, folder: str) -> DataFrame:
    return Q.late_file_rows(Layers(spark, folder).cleaned)


def repeated_trip_rows(spark: SparkSession, folder: str) -> DataFrame:
    return Q.repeated_trip_rows(Layers(spark, folder).raw)


def reconcile_daily(spark: SparkSession, folder: str, tolerance: int = R.DEFAULT_TOLERANCE) -> DataFrame:
    layers = Layers(spark, folder)
    return R.reconcile_daily(layers.daily, layers.peer, tolerance)


def reconcile_source_files(spark: SparkSession, folder: str) -> DataFrame:
    layers = Layers(spark, folder)
    return R.reconcile_source_files(layers.raw, layers.peer)


def reconcile_totals(spark: SparkSession, folder: str) -> DataFrame:
    layers = Layers(spark, folder)
    return R.reconcile_totals(layers.daily, layers.serving)


def reconcile_spot_days(spark: SparkSession, folder: str, days: Sequence[str] = tuple(R.SPOT_DAYS),
                        tolerance: int = R.DEFAULT_TOLERANCE) -> DataFrame:
    layers = Layers(spark, folder)
    return R.reconcile_spot_days(layers.daily, layers.peer, days, tolerance)


def month_gap_files(spark: SparkSession, folder: str) -> DataFrame:
    """The whole files that account for each month's gap to the independent source."""
    return R.month_gap_files(reconcile_source_files(spark, folder))


def stage_counts_history(spark: SparkSession, folder: str, path: str | None = None,
                         root: str | None = None) -> DataFrame:
    """Add the present counts to the history of refresh runs, and compare all runs.

    The history stored at ``path`` begins as a copy of ``refresh_log``; each call appends
    one run to it and leaves the earlier ones as they are."""
    path = path or f"{new_folder(spark, 'history', root)}/refresh_log"
    read_table(spark, folder, "refresh_log").write.mode("ignore").parquet(path)
    log = spark.read.parquet(path)
    run_id = (log.agg(F.max("run_id")).first()[0] or 0) + 1
    layers = Layers(spark, folder)
    daily = materialize(layers.daily, "history-daily", root)
    counts = Q.refresh_counts(Q.stage_row_counts_of_raw(layers.raw),
                              Q.join_audit(daily, join_weather(daily, layers.weather)))
    present = counts.withColumns({"run_id": F.lit(run_id), "reported_at": F.localtimestamp()})
    present.select(*[F.col(f.name).cast(f.dataType) for f in log.schema if f.name in present.columns]).write.mode(
        "append").parquet(path)
    return Q.counts_by_run(spark.read.schema(log.schema).parquet(path))


def undo_repeated_loads(spark: SparkSession, folder: str, path: str | None = None, root: str | None = None) -> DataFrame:
    """Keep one of each set of identical trip rows; the daily rows that this corrects.

    Stores under ``path``: ``trips``, each different row once with its number of copies;
    ``set_aside``, the rows that had more, with how many were taken out; and
    ``daily_summary``, in which only the days, systems and rider types that lost trips
    are computed anew."""
    base = path or new_folder(spark, "repeated-loads", root)
    layers = Layers(spark, folder)
    single, repeated = Q.split_repeats(layers.raw, root)
    trips = replace_table(single.withColumn("copies", F.lit(1).cast("long")).unionByName(repeated), f"{base}/trips")
    extra = replace_table(trips.filter(F.col("copies") > 1).withColumn("copies", F.col("copies") - 1), f"{base}/set_aside")

    touched = clean_trips(extra).select(*DAILY_KEYS).distinct()
    before = materialize(layers.daily, "daily-before", root)
    kept = clean_trips(trips)
    after = materialize(summarize_days(kept.join(touched, same_group(kept, touched), "left_semi")), "daily-after", root)
    replace_table(before.join(after, same_group(before, after), "left_anti").unionByName(after), f"{base}/daily_summary")
    return before.join(after, same_group(before, after)).select(
        *[before[k] for k in DAILY_KEYS], before.num_trips.alias("trips_before"), after.num_trips.alias("trips_after"),
        after.avg_trip_duration_minutes.alias("avg_minutes_after"),
        after.median_trip_duration_minutes.alias("median_minutes_after"))


# --- stations and bikes --------------------------------------------------------


def station_directory(spark: SparkSession, folder: str, path: str | None = None, root: str | None = None) -> DataFrame:
    """One registry of all stations, whatever ids they had; stored at ``path``, replacing
    the previous one."""
    mentions = materialize(fleet.daily_mentions(Layers(spark, folder).cleaned), "station-mentions", root)
    return replace_table(fleet.station_directory(mentions),
                         path or f"{new_folder(spark, 'stations', root)}/station_directory")


def station_bike_need(spark: SparkSession, folder: str) -> DataFrame:
    """Bikes each station must hold at midnight so that it never runs empty that day."""
    return fleet.station_bike_need(Layers(spark, folder).cleaned)


def bikes_in_use(spark: SparkSession, folder: str) -> DataFrame:
    """The most bikes out at once on each day in each system, and the hours ridden."""
    return fleet.bikes_in_use(Layers(spark, folder).cleaned)


def off_station_places(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Where riders start and end without a station, and the nearest station there."""
    cleaned = Layers(spark, folder).cleaned
    ends = materialize(places.off_station_ends(cleaned), "off-station", root)
    return places.nearest_stations(ends, fleet.station_directory(materialize(fleet.daily_mentions(cleaned), "station-mentions", root)))


def rebalancing_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Bikes that staff carried to and from each station.  A trip loaded twice counts once,
    since it would look like a move."""
    single, repeated = Q.split_repeats(Layers(spark, folder).raw.filter("bikeid is not null"))
    return places.rebalancing_moves(clean_trips(single.unionByName(repeated.drop("copies"))))


def casual_ride_places(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Casual rides a day from each station, by temperature."""
    layers = Layers(spark, folder)
    mentions = materialize(fleet.daily_mentions(layers.cleaned), "station-mentions", root)
    spans = mentions.groupBy("system", "station_key").agg(F.min("trip_date").alias("first_date"), F.max("trip_date").alias("last_date"))
    return places.casual_ride_places(layers.cleaned, spans, layers.weather)


def ride_lengths(spark: SparkSession, folder: str, path: str | None = None, root: str | None = None, **filters) -> DataFrame:
    """Typical and long ride times per year, system and rider type, for the days chosen by
    ``filters`` as in ``slice_daily``.

    Sketches per day are stored at ``path``, or taken from there if they were stored
    before, so that any other choice is answered without reading trips."""
    path = path or f"{new_folder(spark, 'ride-lengths', root)}/sketches"
    stored = read_or_none(lambda: spark.read.parquet(path))
    if stored is None:
        stored = replace_table(durations.duration_sketches(Layers(spark, folder).cleaned), path)
    return durations.ride_lengths(A.slice_daily(stored, **filters))


# --- archive ingest ------------------------------------------------------------


def _objects(spark: SparkSession, folder: str) -> DataFrame:
    return read_objects(spark, folder)


def _readable_records(spark: SparkSession, folder: str, pending_only: bool = False) -> DataFrame:
    """Records of every archive in the store that opens as a ZIP (or only of
    the archives an ingest run would take)."""
    objects = _objects(spark, folder)
    scan = I.archive_scan(objects)
    records = materialize(I.member_records(objects, I.pending_archives(scan) if pending_only else scan),
                          "archive-records")
    unreadable = records.filter((F.col("kind") == "error") & F.col("member_path").isNull()).select("object_name")
    # A damaged member gives no record, wherever in it the damage lies.
    damaged = records.filter((F.col("kind") == "error") & F.col("layout").isNull()).select("object_name", "member_path")
    return records.join(unreadable.distinct(), "object_name", "left_anti").join(
        damaged.distinct(), ["object_name", "member_path"], "left_anti").select(*records.columns)


def archive_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Trip archives with output key, first-for-key and existing-output flags."""
    return I.archive_scan(_objects(spark, folder)).drop("size_bytes")


def pending_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Archives an incremental ingest still has to process."""
    return I.pending_archives(I.archive_scan(_objects(spark, folder)))


def archive_members(spark: SparkSession, folder: str) -> DataFrame:
    """CSV members ingest reads, through nested ZIPs."""
    objects = _objects(spark, folder)
    return I.archive_members(objects, I.archive_scan(objects))


def member_layouts(spark: SparkSession, folder: str) -> DataFrame:
    """Layout of each member, from its header."""
    objects = _objects(spark, folder)
    return I.member_layouts(objects, I.archive_scan(objects))


def member_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Records per readable member."""
    return I.member_row_counts(_readable_records(spark, folder))


def conform_legacy(spark: SparkSession, folder: str) -> DataFrame:
    """Records of legacy-layout members as uniform text columns."""
    return conform_records(_readable_records(spark, folder), layouts=("A",)).select(*UNIFORM_COLUMNS)


def conform_current(spark: SparkSession, folder: str) -> DataFrame:
    """Records of current-layout members as uniform text columns."""
    return conform_records(_readable_records(spark, folder), layouts=("B",)).select(*UNIFORM_COLUMNS)


def archive_uniform_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Uniform rows of every archive that ingest reads OK."""
    return I.ok_uniform_rows(_readable_records(spark, folder, pending_only=True)).select(*UNIFORM_COLUMNS)


def archive_ingest(spark: SparkSession, folder: str, root: str | None = None,
                   store_path: str | None = None) -> DataFrame:
    """One ingest run; the per-archive report.  With ``store_path`` the run
    continues that store (finished archives are skipped, failed ones retried);
    otherwise it starts a fresh one."""
    store = I.IngestStore(store_path or new_folder(spark, "ingest", root))
    return I.run_ingest(spark, _objects(spark, folder), store)


def archive_ingest_errors(spark: SparkSession, folder: str, root: str | None = None,
                          store_path: str | None = None) -> DataFrame:
    """Ingest all archives, late ones included; the member at fault and the reason for
    each that fails, as stored with the run."""
    store = I.IngestStore(store_path or new_folder(spark, "ingest", root))
    run_id = uuid.uuid4().hex[:12]
    I.run_ingest(spark, _all_objects(spark, folder), store, run_id=run_id)
    return I.run_errors(spark, store).filter(F.col("run_id") == run_id).select(
        "object_name", archive_key(F.col("object_name")).alias("archive_key"), "member_path", "reason")


def _all_objects(spark: SparkSession, folder: str) -> DataFrame:
    """The object store with the objects that arrived late."""
    return _objects(spark, folder).unionByName(read_table(spark, folder, "late_objects"))


def repair_outputs(spark: SparkSession, folder: str, root: str | None = None, store_path: str | None = None) -> DataFrame:
    """Outputs that miss records or are older than their archive, which is ingested again;
    with ``store_path``, what that store published counts as output too."""
    store = I.IngestStore(store_path or new_folder(spark, "repair", root))
    return I.repair_outputs(spark, _all_objects(spark, folder), store)


def raw_trips_load(spark: SparkSession, folder: str, root: str | None = None,
                   store_path: str | None = None) -> DataFrame:
    """Ingest the archives, then replace the raw trip table from every uniform
    file; rows loaded per source file."""
    store = I.IngestStore(store_path or new_folder(spark, "ingest", root))
    objects = _objects(spark, folder)
    I.run_ingest(spark, objects, store)
    raw = I.load_raw_trips(spark, objects, store, f"{store.root}/raw_trips")
    return raw.groupBy("source_file").agg(F.count(F.lit(1)).alias("num_rows"))


def full_refresh(spark: SparkSession, folder: str, root: str | None = None,
                 store_path: str | None = None) -> DataFrame:
    """Archives in the store to the stored serving table; the serving rows.
    With ``store_path`` a stopped refresh resumes where it left off."""
    store = I.IngestStore(store_path or new_folder(spark, "refresh", root))
    return refresh(spark, _objects(spark, folder), read_weather(spark, folder), store).serving


def late_archive_update(spark: SparkSession, folder: str, root: str | None = None,
                        store_path: str | None = None) -> DataFrame:
    """Carry archives that arrived late, and repaired outputs, through to the stored daily
    and serving tables; the daily rows whose number of trips this changed.

    Starts from the refresh stored at ``store_path``; without one, the objects that came in
    time are refreshed first."""
    store = I.IngestStore(store_path or new_folder(spark, "late", root))
    weather = read_weather(spark, folder)
    if not is_refreshed(spark, store):
        refresh(spark, _objects(spark, folder), weather, store)
    return carry_late_archives(spark, _all_objects(spark, folder), weather, store)


# --- ridership ahead, and in view of the weather ----------------------------------


def ridership_forecast(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Trips forecast for the next seven days, and for each past week of a year from what
    was known before it; logs the mean error over the past weeks."""
    by_date = materialize(ridership.trips_by_date(Layers(spark, folder).daily), "trips-by-date", root)
    weeks = materialize(ridership.forecast_weeks(by_date), "forecast", root)
    log.info("mean error over past weeks: %s trips a day", ridership.mean_error(weeks, "actual_trips", "forecast_trips"))
    return weeks


def weather_adjusted_ridership(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Each month's trips against what its weather, season and growth lead one to expect;
    logs the model's error and that of the same month's mean in other years."""
    layers = Layers(spark, folder)
    dates = materialize(ridership.dates_with_weather(ridership.trips_by_date(layers.daily), layers.weather), "weather-dates", root)
    months = materialize(ridership.months_against_expected(ridership.expected_trips(dates)), "weather-adjusted", root)
    plain = ridership.months_against_expected(ridership.other_years_mean(dates))
    log.info("mean error a month: %s trips; by other years' mean: %s", *(
        ridership.mean_error(m, "num_trips", "expected_trips") for m in (months, plain)))
    return months


def ridership_levels(spark: SparkSession, folder: str, penalty: float = ridership.LEVEL_PENALTY) -> DataFrame:
    """Stretches of steady ridership, seasons aside."""
    return ridership.ridership_levels(seasonal_baseline(spark, folder), penalty)


# --- incremental and streaming upkeep -------------------------------------------

# Files of months before this one form the first batch of the incremental build.
INCREMENTAL_SPLIT_MONTH = "202001"


def daily_summary_incremental(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Build the stored daily table from trips filed before 2020, then merge the
    later files into it day by day; the final stored rows."""
    raw = Layers(spark, folder).raw
    fm = file_month(F.col("source_file"))
    early = F.coalesce(fm < INCREMENTAL_SPLIT_MONTH, F.lit(False))
    store = DailyStore(new_folder(spark, "incremental", root))
    apply_batch(spark, store, raw.filter(early), batch_id="batch-1")
    apply_batch(spark, store, raw.filter(~early), batch_id="batch-2")
    return read_daily(spark, store)


def streaming_daily_summary(spark: SparkSession, folder: str, root: str | None = None,
                            files_per_batch: int | None = None) -> DataFrame:
    """Raw trips consumed as a stream into the stored daily table, so many files at
    a time (all that are there when omitted)."""
    base = new_folder(spark, "daily-stream", root)
    return run_daily_stream(spark, stream_path(folder, "raw_trips"), DailyStore(f"{base}/store"),
                            f"{base}/checkpoint", files_per_batch)


def streaming_archive_ingest(spark: SparkSession, folder: str, root: str | None = None,
                             files_per_batch: int | None = None) -> DataFrame:
    """The store listing consumed as a stream of new objects, so many listing files
    at a time (all that are there when omitted), each batch ingested."""
    base = new_folder(spark, "ingest-stream", root)
    return run_ingest_stream(spark, stream_path(folder, "bucket_objects"), I.IngestStore(f"{base}/store"),
                             f"{base}/checkpoint", files_per_batch)
