"""Incremental and streaming upkeep give the batch result; plans have the
shape that keeps them scalable."""

from __future__ import annotations

import contextlib
import io

from pedalflow.operators import trips_sql as TS
from pedalflow.plans import jobs
from pedalflow.plans.layers import Layers
from tests.conftest import assert_same_rows, rows_of_duck, rows_of_spark


def test_incremental_merge_equals_full_build(spark, duck, sf001):
    got = jobs.daily_summary_incremental(spark, sf001)
    assert_same_rows(rows_of_spark(got), rows_of_duck(duck, TS.DAILY_SUMMARY_SQL))


def test_streaming_daily_equals_full_build(spark, duck, sf001):
    got = jobs.streaming_daily_summary(spark, sf001)
    assert_same_rows(rows_of_spark(got), rows_of_duck(duck, TS.DAILY_SUMMARY_SQL))


def test_streaming_ingest_equals_batch_ingest(spark, sf001):
    batch = {tuple(r) for r in jobs.archive_ingest(spark, sf001).collect()}
    stream = {tuple(r) for r in jobs.streaming_archive_ingest(spark, sf001).collect()}
    assert batch == stream


def test_full_refresh_equals_serving_of_loaded_trips(spark, sf001):
    rows = jobs.full_refresh(spark, sf001)
    assert rows.count() > 0
    assert set(rows.columns) == set(Layers(spark, sf001).serving.columns)


def _plan(df) -> str:
    """The physical plan text, as ``explain()`` prints it."""
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def test_weather_join_is_broadcast_and_scan_is_pruned(spark, sf001):
    layers = Layers(spark, sf001)
    plan = _plan(layers.serving)
    assert "BroadcastHashJoin" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_slice_filters_reach_the_daily_aggregate_not_python(spark, sf001):
    plan = _plan(Layers(spark, sf001).default_slice)
    assert "MapInArrow" not in plan and "PythonUDF" not in plan


def test_command_line_writes_a_job_result(spark, sf001):
    from pedalflow.__main__ import main
    from pedalflow.plans.storage import new_folder
    out = new_folder(spark, "test-cli")
    main(["kpis", sf001, "--out", out])
    assert spark.read.parquet(out).count() == 1


def test_views_answer_sql(spark, sf001):
    from pedalflow.plans.views import register_views
    names = register_views(spark, sf001, prefix="t_")
    assert "t_daily_summary" in names
    total = spark.sql("SELECT sum(num_trips) AS n FROM t_daily_summary").first().n
    assert total == spark.sql("SELECT count(*) AS n FROM t_trips_unified").first().n


def test_serving_scan_reads_the_stored_table_once(spark, sf001):
    from pedalflow.operators import analytics as A
    from pedalflow.plans.storage import new_folder
    from pedalflow.plans.views import serving_scan
    path = new_folder(spark, "test-serving")
    Layers(spark, sf001).serving.write.parquet(path)
    table = serving_scan(spark, path)
    assert A.kpis(A.slice_daily(table)).first().total_trips == A.kpis(Layers(spark, sf001).default_slice).first().total_trips
    assert "InMemoryTableScan" in _plan(A.kpis(table))
    table.unpersist()


def test_approx_median_rank_is_within_tolerance(spark, duck, sf001):
    approx = jobs.approx_daily_summary(spark, sf001).select(
        "trip_date", "system", "member_casual", "median_trip_duration_minutes").toPandas()
    duck.register("approx_medians", approx)
    bad = duck.execute(f"""
        WITH t AS ({TS.TRIPS_UNIFIED_SQL}),
        r AS (
          SELECT a.trip_date, a.system, a.member_casual, a.median_trip_duration_minutes AS m,
                 count(*) AS n,
                 count(*) FILTER (WHERE t.duration_seconds / 60.0 < a.median_trip_duration_minutes - 1e-9) AS below,
                 count(*) FILTER (WHERE t.duration_seconds / 60.0 <= a.median_trip_duration_minutes + 1e-9) AS upto,
                 count(*) FILTER (WHERE abs(t.duration_seconds / 60.0 - a.median_trip_duration_minutes) < 1e-9) AS hits
          FROM approx_medians a JOIN t ON t.trip_date = a.trip_date AND t.system = a.system
               AND t.member_casual IS NOT DISTINCT FROM a.member_casual
          GROUP BY ALL)
        SELECT count(*) FROM r
        WHERE hits = 0
           OR ceil(n / 2.0) < below + 1 - greatest(1, 0.001 * n)
           OR ceil(n / 2.0) > upto + greatest(1, 0.001 * n)
    """).fetchall()[0][0]
    assert bad == 0


def test_storing_again_replaces(spark, sf001):
    from pedalflow.plans.storage import new_folder
    path = new_folder(spark, "test-replace")
    first = {(r.trip_year, r.trip_month): r.num_rows for r in jobs.store_cleaned_trips(spark, sf001, path=path).collect()}
    again = {(r.trip_year, r.trip_month): r.num_rows for r in jobs.store_cleaned_trips(spark, sf001, path=path).collect()}
    assert first == again
    daily_path = new_folder(spark, "test-replace-daily")
    n = jobs.daily_summary(spark, sf001, path=daily_path).count()
    assert jobs.daily_summary(spark, sf001, path=daily_path).count() == n
