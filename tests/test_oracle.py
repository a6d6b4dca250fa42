"""Every table-derived job against an independent DuckDB statement of its rules,
over the same sf0.01 tables."""

from __future__ import annotations

import pytest

from pedalflow.operators import analytics_sql as AS
from pedalflow.operators import quality_sql as QS
from pedalflow.operators import trips_sql as TS
from pedalflow.plans import jobs
from tests.conftest import assert_same_rows, rows_of_duck, rows_of_spark

CASES = [
    (jobs.trips_unified, TS.TRIPS_UNIFIED_SQL),
    (jobs.daily_summary, TS.DAILY_SUMMARY_SQL),
    (jobs.daily_weather_build, TS.DAILY_WEATHER_BUILD_SQL),
    (jobs.weather_flags, TS.WEATHER_FLAGS_SQL),
    (jobs.store_cleaned_trips, TS.STORE_CLEANED_TRIPS_SQL),
    (jobs.duplicate_weather_dates, TS.DUPLICATE_WEATHER_DATES_SQL),
    (jobs.inspect_weather, TS.INSPECT_WEATHER_SQL),
    (jobs.slice_daily, AS.SLICE_DAILY_SQL),
    (jobs.kpis, AS.KPIS_SQL),
    (jobs.kpis_by_system, AS.KPIS_BY_SYSTEM_SQL),
    (jobs.daily_totals, AS.DAILY_TOTALS_SQL),
    (jobs.rolling_trend, AS.ROLLING_TREND_SQL),
    (jobs.temperature_points, AS.TEMPERATURE_POINTS_SQL),
    (jobs.temperature_correlation, AS.TEMPERATURE_CORRELATION_SQL),
    (jobs.temperature_band, AS.TEMPERATURE_BAND_SQL),
    (jobs.share_by_band, AS.SHARE_BY_BAND_SQL),
    (jobs.day_type, AS.DAY_TYPE_SQL),
    (jobs.day_type_calendar, AS.DAY_TYPE_CALENDAR_SQL),
    (jobs.avg_by_day_type, AS.AVG_BY_DAY_TYPE_SQL),
    (jobs.snow_drop, AS.SNOW_DROP_SQL),
    (jobs.hot_cold_share_ratio, AS.HOT_COLD_SHARE_RATIO_SQL),
    (jobs.monthly_totals, AS.MONTHLY_TOTALS_SQL),
    (jobs.seasonal_baseline, AS.SEASONAL_BASELINE_SQL),
    (jobs.peak_and_trough, AS.PEAK_AND_TROUGH_SQL),
    (jobs.extreme_months, AS.EXTREME_MONTHS_SQL),
    (jobs.filter_domains, AS.FILTER_DOMAINS_SQL),
    (jobs.dashboard_findings, AS.DASHBOARD_FINDINGS_SQL),
    (jobs.stage_row_counts, QS.STAGE_ROW_COUNTS_SQL),
    (jobs.parse_loss_by_month, QS.PARSE_LOSS_BY_MONTH_SQL),
    (jobs.timestamp_format_audit, QS.TIMESTAMP_FORMAT_AUDIT_SQL),
    (jobs.late_file_rows, QS.LATE_FILE_ROWS_SQL),
    (jobs.repeated_trip_rows, QS.REPEATED_TRIP_ROWS_SQL),
    (jobs.join_audit, QS.JOIN_AUDIT_SQL),
    (jobs.weather_gaps, QS.WEATHER_GAPS_SQL),
    (jobs.reconcile_daily, QS.RECONCILE_DAILY_SQL),
    (jobs.reconcile_source_files, QS.RECONCILE_SOURCE_FILES_SQL),
    (jobs.reconcile_totals, QS.RECONCILE_TOTALS_SQL),
    (jobs.reconcile_spot_days, QS.RECONCILE_SPOT_DAYS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, duck, sf001, job, sql):
    df = job(spark, sf001)
    expected = duck.execute(sql)
    assert [d[0] for d in expected.description] == df.columns
    assert_same_rows(rows_of_spark(df), rows_of_duck(duck, sql))
