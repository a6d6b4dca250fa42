"""Dashboard analytics on small hand-built serving tables with known answers."""

from __future__ import annotations

import datetime as dt
import statistics

import pytest

from pedalflow.operators import analytics as A
from pedalflow.operators.quality import join_audit
from pedalflow.operators.reconcile import reconcile_totals
from pedalflow.schemas import DAILY_COLUMNS, SERVING_COLUMNS

D = dt.date


def serving(spark, rows):
    """Serving rows from (date, system, rider, trips, duration, distance, tavg, rainy, snowy)."""
    full = [(d, s, m, n, 0, 0, dur, dur, dist, t, None, None, None, None, r, sn)
            for d, s, m, n, dur, dist, t, r, sn in rows]
    schema = ("trip_date date, system string, member_casual string, num_trips long, num_classic_trips long, "
              "num_electric_trips long, avg_trip_duration_minutes double, median_trip_duration_minutes double, "
              "avg_distance_km_straight_line double, tavg_f double, tmax_f double, tmin_f double, "
              "prcp_in double, snow_in double, is_rainy boolean, is_snowy boolean")
    df = spark.createDataFrame(full, schema)
    assert df.columns == SERVING_COLUMNS
    return df


@pytest.fixture
def week(spark):
    # Two systems; a date with two weather rows, so its trips count twice; and a
    # day without weather.
    return serving(spark, [
        (D(2019, 3, 4), "NYC", "member", 50, 10.0, 1.0, 28.0, False, True),
        (D(2019, 3, 4), "NYC", "casual", 10, 30.0, 3.0, 28.0, False, True),
        (D(2019, 3, 4), "JC", "member", 4, 10.0, 2.0, 28.0, False, True),
        (D(2019, 3, 5), "NYC", "member", 80, 10.0, 1.0, 55.0, False, False),
        (D(2019, 3, 5), "NYC", "casual", 20, 20.0, 2.0, 55.0, False, False),
        (D(2019, 9, 8), "NYC", "member", 60, 10.0, 1.0, 82.0, True, False),
        (D(2019, 9, 8), "NYC", "member", 60, 10.0, 1.0, 84.0, False, False),
        (D(2019, 9, 8), "NYC", "casual", 40, 20.0, 2.0, 82.0, True, False),
        (D(2019, 9, 8), "NYC", "casual", 40, 20.0, 2.0, 84.0, False, False),
        (D(2020, 3, 9), "NYC", "member", 100, 10.0, 1.0, None, None, None),
        (D(2020, 3, 9), "NYC", "casual", 30, 20.0, 2.0, None, None, None),
    ])


def test_headline_figures(week):
    k = A.kpis(week).first()
    assert (k.total_trips, k.num_days, k.avg_daily_trips) == (494, 4, 123.5)
    assert k.avg_duration_min == pytest.approx(6440 / 494)
    assert k.avg_distance_km == pytest.approx(648 / 494)


def test_days_with_too_few_before_them_have_no_trend(week):
    got = A.rolling_trend(week).orderBy("trip_date").collect()
    assert [(r.num_trips, r.rolling_28d) for r in got] == [(64, None), (100, None), (200, None), (130, None)]


def test_correlation_leaves_out_days_without_temperature(week):
    r = {x.member_casual: x.r for x in A.temperature_correlation(week).collect()}
    assert r["member"] == pytest.approx(statistics.correlation([28, 28, 55, 82, 84], [50, 4, 80, 60, 60]))
    assert r["casual"] == pytest.approx(statistics.correlation([28, 55, 82, 84], [10, 20, 40, 40]))


def test_casual_share_grows_with_temperature(week):
    pct = {x.temp_band: x.pct for x in A.share_by_band(week).collect() if x.member_casual == "casual"}
    assert pct == {"<32F (freezing)": pytest.approx(15.625), "50-65F": pytest.approx(20), "80F+": pytest.approx(40)}
    assert A.hot_cold_share_ratio(week).first().ratio == pytest.approx(2.56)


def test_averages_by_day_type(week):
    avg = {(x.day_type, x.member_casual): x.avg_trips for x in A.avg_by_day_type(week).collect()}
    assert avg == {("Snowy", "member"): 54, ("Snowy", "casual"): 10, ("Dry", "member"): 70, ("Dry", "casual"): 30,
                   ("Rainy", "member"): 60, ("Rainy", "casual"): 40}
    drop = {x.member_casual: x.snow_drop_pct for x in A.snow_drop(week).collect()}
    assert drop == {"member": pytest.approx(1600 / 70), "casual": pytest.approx(200 / 3)}


def test_months_against_their_baseline(week):
    b = {x.month: (x.expected, round(x.pct_diff, 6)) for x in A.seasonal_baseline(week).collect()}
    assert b == {"2019-03": (147, 11.564626), "2020-03": (147, -11.564626), "2019-09": (200, 0)}
    assert {x.which: x.label for x in A.extreme_months(week).collect()} == {"worst": "March 2020", "best": "March 2019"}


def test_peak_and_findings(week):
    p = A.peak_and_trough(week).first()
    assert (p.peak_date, p.peak_trips, p.trough_date, p.trough_trips, p.ratio) == (D(2019, 9, 8), 200, D(2019, 3, 4), 64, 3.125)
    f = A.dashboard_findings(week).first()
    assert (f.total_trips, f.worst_month, f.best_month) == (494, "March 2020", "March 2019")
    assert f.casual_hot_cold_ratio == pytest.approx(2.56)


def test_audits_notice_lost_rows(spark, week):
    daily = week.select(*DAILY_COLUMNS).distinct()
    assert daily.count() == 9
    whole = join_audit(daily, week.dropDuplicates(["trip_date", "system", "member_casual"])).first()
    assert (whole.daily_rows, whole.joined_rows, whole.status, whole.rows_with_temp) == (9, 9, "MATCH", 7)
    lost = week.filter("system != 'JC' and trip_date != '2019-09-08'")
    assert (join_audit(daily, lost).first()[:3]) == (9, 6, "MISMATCH")
    assert tuple(reconcile_totals(daily, lost).first()) == (290, 394, 104, "MISMATCH")


def test_empty_slice(spark, week):
    empty = A.slice_daily(week, systems=[])
    k = A.kpis(empty).first()
    assert tuple(k) == (0, 0, 0.0, 0.0, 0.0)
    assert A.peak_and_trough(empty).count() == 0
    assert A.extreme_months(empty).count() == 0
    d = A.filter_domains(empty).first()
    assert d.min_date is None and d.systems == [] and d.rider_types == []


def test_null_rider_type_and_null_means(spark):
    # Made-up rows: one trip group with an unknown rider type and one with no distance.
    df = serving(spark, [
        (D(2020, 5, 1), "NYC", "member", 10, 10.0, 2.0, 60.0, False, False),
        (D(2020, 5, 1), "NYC", "casual", 10, 10.0, None, 60.0, False, False),
        (D(2020, 5, 1), "NYC", None, 5, 10.0, 1.0, 60.0, False, False),
    ])
    sliced = A.slice_daily(df)
    assert sliced.count() == 2
    assert A.kpis(sliced).first().avg_distance_km == pytest.approx(1.0)


def test_band_edges(spark):
    temps = [-100.0, 32.0, 50.0, 65.0, 80.0, 200.0, 201.0]
    df = serving(spark, [(D(2020, 1, i + 1), "NYC", "member", 1, 1.0, 1.0, t, False, False)
                         for i, t in enumerate(temps)])
    got = {r.tavg_f: r.temp_band for r in A.temperature_band(df).collect()}
    assert got == {32.0: "<32F (freezing)", 50.0: "32-50F", 65.0: "50-65F", 80.0: "65-80F", 200.0: "80F+"}


def test_constant_temperature_gives_null_r(spark):
    df = serving(spark, [(D(2020, 1, 1), "NYC", "member", 5, 1.0, 1.0, 50.0, False, False),
                         (D(2020, 1, 2), "NYC", "member", 9, 1.0, 1.0, 50.0, False, False)])
    r = A.temperature_correlation(df).first()
    assert r.r is None and r.num_points == 2


def test_uneven_days_divide_by_pair_dates(spark):
    df = serving(spark, [(D(2020, 1, 1), "NYC", "casual", 30, 1.0, 1.0, 50.0, False, False),
                         (D(2020, 1, 2), "NYC", "member", 9, 1.0, 1.0, 50.0, False, False)])
    avg = {(x.day_type, x.member_casual): x.avg_trips for x in A.avg_by_day_type(df).collect()}
    assert avg[("Dry", "casual")] == 30


def test_rolling_rows_not_days(spark):
    days = [D(2020, 1, 1) + dt.timedelta(days=2 * i) for i in range(30)]
    df = serving(spark, [(d, "NYC", "member", i + 1, 1.0, 1.0, 50.0, False, False) for i, d in enumerate(days)])
    got = [r.rolling_28d for r in A.rolling_trend(df).orderBy("trip_date").collect()]
    assert got[:6] == [None] * 6
    assert got[6] == pytest.approx(4.0) and got[27] == pytest.approx(14.5) and got[29] == pytest.approx(16.5)


def test_missing_month_baseline(spark):
    df = serving(spark, [(D(2020, 1, 5), "NYC", "member", 100, 1.0, 1.0, 50.0, False, False),
                         (D(2022, 1, 5), "NYC", "member", 200, 1.0, 1.0, 50.0, False, False)])
    assert {r.expected for r in A.seasonal_baseline(df).collect()} == {150.0}


def test_peak_ties_go_to_earliest(spark):
    df = serving(spark, [(D(2020, 1, 3), "NYC", "member", 9, 1.0, 1.0, 50.0, False, False),
                         (D(2020, 1, 1), "NYC", "member", 9, 1.0, 1.0, 50.0, False, False),
                         (D(2020, 1, 2), "NYC", "member", 2, 1.0, 1.0, 50.0, False, False)])
    assert A.peak_and_trough(df).first().peak_date == D(2020, 1, 1)


def test_kpis_by_system_keeps_systems_without_known_riders(spark):
    # Made-up rows: JC appears only with an unknown rider type.
    df = serving(spark, [(D(2020, 1, 1), "NYC", "member", 5, 10.0, 1.0, 50.0, False, False),
                         (D(2020, 1, 1), "JC", None, 3, 10.0, 1.0, 50.0, False, False)])
    got = {r.system: tuple(r)[1:] for r in A.kpis_by_system(df).collect()}
    assert got["JC"] == (0, 0, 0.0, 0.0, 0.0)
    assert got["NYC"][:2] == (5, 1)
