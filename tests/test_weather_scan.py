"""Weather flags on their edge values, and the archive listing rules."""

from __future__ import annotations

import datetime as dt

import pytest

from pedalflow.operators.weather import join_weather, weather_flags
from pedalflow.plans.ingest import archive_scan, pending_archives

D = dt.date


def test_weather_flag_edges(spark):
    # Made-up weather rows on the flag thresholds.
    rows = [(D(2020, 1, 1), 30.0, 0.009, 0.09), (D(2020, 1, 2), 30.0, 0.01, None),
            (D(2020, 1, 3), 30.0, 0.5, 0.1), (D(2020, 1, 4), 30.0, None, 2.0),
            (D(2020, 1, 5), float("nan"), float("nan"), 0.0)]
    w = spark.createDataFrame([(d, t, t, t, p, s) for d, t, p, s in rows],
                              "date date, tavg double, tmax double, tmin double, prcp double, snow double")
    got = {r.w_date: (r.is_rainy, r.is_snowy, r.tavg_f) for r in weather_flags(w).collect()}
    assert got[D(2020, 1, 1)][:2] == (False, False)
    assert got[D(2020, 1, 2)][:2] == (True, False)
    assert got[D(2020, 1, 3)][:2] == (True, True)
    assert got[D(2020, 1, 4)][:2] == (None, True)
    assert got[D(2020, 1, 5)] == (None, False, None)  # NaN read as NULL
    celsius = {r.w_date: r.tavg_f for r in weather_flags(w, unit="C").collect()}
    assert celsius[D(2020, 1, 1)] == pytest.approx(86.0)


def test_unmatched_day_keeps_trips_with_null_weather(spark):
    daily = spark.createDataFrame(
        [(D(2020, 2, 1), "NYC", "member", 5, 5, 0, 10.0, 10.0, 1.0)],
        "trip_date date, system string, member_casual string, num_trips long, num_classic_trips long, "
        "num_electric_trips long, avg_trip_duration_minutes double, median_trip_duration_minutes double, "
        "avg_distance_km_straight_line double")
    w = spark.createDataFrame([(D(2020, 1, 1), 1.0, 1.0, 1.0, 0.0, 0.0)],
                              "date date, tavg double, tmax double, tmin double, prcp double, snow double")
    row = join_weather(daily, weather_flags(w)).first()
    assert row.num_trips == 5 and row.is_rainy is None and row.is_snowy is None and row.tavg_f is None


def test_archive_scan_rules(spark):
    # A made-up store listing.
    names = ["b/2019-trips.zip", "b/JC-1.csv.zip", "b/JC-1.zip", "b/JC-2.CSV.ZIP", "b/x.zip.md5",
             "uniform/b/2019-trips.csv.gz", "uniform/b/stray.zip", "index.html", "b/README.txt", "b/JC-2.zip"]
    objects = spark.createDataFrame([(n, bytearray(b""), 0) for n in names],
                                    "object_name string, content binary, size_bytes long")
    scan = {r.object_name: (r.archive_key, r.first_for_key, r.has_output) for r in archive_scan(objects).collect()}
    assert set(scan) == {"b/2019-trips.zip", "b/JC-1.csv.zip", "b/JC-1.zip", "b/JC-2.CSV.ZIP", "b/JC-2.zip"}
    assert scan["b/2019-trips.zip"] == ("b/2019-trips", True, True)
    assert scan["b/JC-1.csv.zip"] == ("b/JC-1", True, False) and scan["b/JC-1.zip"][1] is False
    assert scan["b/JC-2.CSV.ZIP"] == ("b/JC-2", True, False) and scan["b/JC-2.zip"][1] is False
    pending = {r.object_name for r in pending_archives(archive_scan(objects)).collect()}
    assert pending == {"b/JC-1.csv.zip", "b/JC-2.CSV.ZIP"}
