"""The dashboard page, the history of refresh runs, and repeated loads set aside."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from pedalflow.operators.quality import counts_by_run, repeated_trip_rows, split_repeats
from pedalflow.plans import jobs
from pedalflow.schemas import RAW_TRIPS_SCHEMA
from tests.conftest import assert_same_rows, rows_of_spark


def test_counts_by_run_takes_latest_known_counts(spark):
    at = [dt.datetime(2024, 5, 1, hour) for hour in range(6)]
    log = [(1, "raw", 100, at[0]), (1, "raw", None, at[1]), (1, "cleaned", 90, at[0]), (1, "daily", 7, at[0]),
           (1, "joined", 7, at[0]), (1, "other", 1, at[0]),
           (2, "cleaned", 95, at[2]), (2, "cleaned", 95, at[2]), (2, "daily", 8, at[2]), (2, "joined", 9, at[2]),
           (4, "raw", 120, at[3]), (4, "raw", 99, at[4]), (4, "cleaned", 95, at[3]), (4, "with_temp", 5, at[3])]
    rows = counts_by_run(spark.createDataFrame(log, "run_id long, stage string, num_rows long, reported_at timestamp_ntz"))
    assert sorted(map(tuple, rows.collect())) == [
        (1, 100, 90, 7, 7, None, "MATCH", None, None, None, False),
        (2, None, 95, 8, 9, None, "MISMATCH", None, 5, 1, False),
        (4, 99, 95, None, None, 5, None, -1, 0, None, True)]


def test_history_appends_one_run_a_call(spark, sf001, tmp_path):
    first = {r.run_id: r for r in jobs.stage_counts_history(spark, sf001, path=f"{tmp_path}/log").collect()}
    second = {r.run_id: r for r in jobs.stage_counts_history(spark, sf001, path=f"{tmp_path}/log").collect()}
    newest = max(second)
    assert newest == max(first) + 1 and {k: second[k] for k in first} == first
    assert second[newest].raw_change == 0 and not second[newest].shrank
    assert second[newest].raw_rows == jobs.Layers(spark, sf001).raw.count()


def test_dashboard_page_reads_the_stored_table(spark, sf001, tmp_path):
    path = f"{tmp_path}/serving"
    jobs.Layers(spark, sf001).serving.write.parquet(path)
    chosen = {"start_date": "2020-02-01", "end_date": "2020-12-31", "systems": ["JC"], "rider_types": ["member"]}
    page = jobs.dashboard_page(spark, "no such folder", serving_path=path, **chosen)
    figures = {r.series: r.value for r in page.filter("chart = 'kpis'").collect()}
    kpis = jobs.kpis(spark, "no such folder", serving_path=path, **chosen).first().asDict()
    assert figures == {k: float(v) for k, v in kpis.items()} and figures["num_days"] > 0
    assert {r.chart for r in page.select("chart").distinct().collect()} == {
        "kpis", "trend", "temperature", "share", "day_type", "baseline"}
    assert jobs.dashboard_page(spark, "", serving_path=path, systems=()).isEmpty()


def test_repeated_loads_are_set_aside_once(spark, sf001, tmp_path):
    raw = jobs.Layers(spark, sf001).raw
    once = raw.distinct()
    corrected = jobs.undo_repeated_loads(spark, sf001, path=f"{tmp_path}/first")
    daily = spark.read.parquet(f"{tmp_path}/first/daily_summary")
    expected = jobs.summarize_days(jobs.clean_trips(once))
    assert_same_rows(rows_of_spark(daily), rows_of_spark(expected))
    aside = spark.read.parquet(f"{tmp_path}/first/set_aside").selectExpr("coalesce(sum(copies), 0)").first()[0]
    assert aside == raw.count() - once.count() > 0
    assert corrected.filter("trips_before <= trips_after").isEmpty() and not corrected.isEmpty()
    once.write.parquet(f"{tmp_path}/once/raw_trips.parquet")
    assert jobs.undo_repeated_loads(spark, f"{tmp_path}/once", path=f"{tmp_path}/second").isEmpty()


def trip_rows(spark):
    """Made-up rows: four alike with NULL, NaN and either zero, two alike, and others that differ in one column."""
    row = {f.name: None for f in RAW_TRIPS_SCHEMA} | {"bikeid": "7", "start_lat": float("nan"), "start_lng": 0.0, "system": "NYC", "source_file": "a"}
    rows = [row, row, row, row | {"start_lng": -0.0}, row | {"source_file": "b"}, row | {"source_file": "b"}, row | {"bikeid": "8"}, row | {"bikeid": None, "ride_id": "7"}]
    return spark.createDataFrame([tuple(r.values()) for r in rows], RAW_TRIPS_SCHEMA)


def test_repeats_are_told_apart_without_shuffling_whole_rows(spark):
    raw = trip_rows(spark)
    for most in (10, 0):
        single, repeated = split_repeats(raw, most_broadcast=most)
        ones = single.withColumn("copies", F.lit(1)).unionByName(repeated)
        assert sorted((r.source_file, r.bikeid or "", r.copies) for r in ones.collect()) == [("a", "", 1), ("a", "7", 4), ("a", "8", 1), ("b", "7", 2)]
    assert "hashpartitioning" not in split_repeats(raw)[0]._jdf.queryExecution().executedPlan().toString()
    assert {tuple(r) for r in repeated_trip_rows(raw).collect()} == {("a", 6, 3), ("b", 2, 1)}


def test_repeats_are_counted_without_shuffling_whole_rows(spark):
    raw = trip_rows(spark)
    counted = repeated_trip_rows(raw.union(raw))
    assert {tuple(r) for r in counted.collect()} == {("a", 12, 9), ("b", 4, 3)}
    plan = counted._jdf.queryExecution().executedPlan().toString()
    whole = [line for line in plan.splitlines() if ("Exchange" in line or "Aggregate" in line) and "start_station_name" in line]
    assert "Exchange" in plan and not whole


def test_moves_are_found_without_shuffling_whole_rows(spark, sf001):
    plan = jobs.rebalancing_moves(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    whole = [line for line in plan.splitlines() if "Aggregate [" in line and "tripduration" in line]
    # Only rows whose hash repeats are compared as a whole.
    assert len(whole) == 1 and "LeftSemi" in plan and "LeftAnti" in plan
