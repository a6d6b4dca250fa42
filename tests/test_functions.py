"""Row-level rules: wall-clock parsing, durations, distance, rounding, nulls."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pedalflow.functions import (
    blank_null_markers,
    haversine_km,
    parse_wall_clock,
    round_to_long,
    seconds_between,
    timestamp_format,
)

TIMES = [
    ("2019-07-15 08:00:00.1230", dt.datetime(2019, 7, 15, 8, 0, 0, 123000), "iso_fraction"),
    ("2019-07-15 08:00:00.1234567", dt.datetime(2019, 7, 15, 8, 0, 0, 123456), "iso_fraction"),
    ("2013-06-01 00:00:05", dt.datetime(2013, 6, 1, 0, 0, 5), "iso"),
    ("  2013-06-01 00:00:05\t", dt.datetime(2013, 6, 1, 0, 0, 5), "iso"),
    ("9/1/2014 00:00:25", dt.datetime(2014, 9, 1, 0, 0, 25), "us_seconds"),
    ("9/1/2014 8:05:09", dt.datetime(2014, 9, 1, 8, 5, 9), "us_seconds"),
    ("1/1/2015 0:01", dt.datetime(2015, 1, 1, 0, 1), "us_minutes"),
    ("3/8/2015 2:30", dt.datetime(2015, 3, 8, 2, 30), "us_minutes"),
    ("2019-07-15", None, "unparsed"),
    ("2019-07-15T08:00:00", None, "unparsed"),
    ("2/30/2015 1:00", None, "unparsed"),
    ("2015-02-30 01:00:00", None, "unparsed"),
    ("2015-03-08 24:00:00", None, "unparsed"),
    ("9/1/2014 8:05:60", None, "unparsed"),
    ("junk", None, "unparsed"),
    ("NaT", None, "unparsed"),
    ("0000-00-00 00:00:00", None, "unparsed"),
    ("", None, "unparsed"),
    (None, None, "unparsed"),
]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_wall_clock_parsing_ignores_session_zone(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(t,) for t, _, _ in TIMES], "t string")
        got = df.select(parse_wall_clock(F.col("t")).alias("ts"), timestamp_format(F.col("t")).alias("f")).collect()
        assert [r.ts for r in got] == [e for _, e, _ in TIMES]
        assert [r.f for r in got] == [f for _, _, f in TIMES]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_seconds_between_counts_boundaries_and_gap_hours(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        rows = [
            ("2020-01-01 00:00:00.9", "2020-01-01 00:00:02.1", 2),
            ("2015-03-08 01:30:00", "2015-03-08 02:30:00", 3600),  # into the daylight-saving gap
            ("2020-01-01 23:58:00", "2020-01-02 00:05:00", 420),
            ("2020-01-01 08:01:00", "2020-01-01 08:00:00", -60),
        ]
        df = spark.createDataFrame(rows, "s string, e string, want long")
        got = df.select(seconds_between(parse_wall_clock(F.col("s")), parse_wall_clock(F.col("e"))).alias("d"),
                        "want").collect()
        assert [r.d for r in got] == [r.want for r in got]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_round_to_long(spark):
    df = spark.createDataFrame([(1966.0,), (2.5,), (-2.5,), (float("nan"),), (None,), (1e30,)], "x double")
    assert [r.v for r in df.select(round_to_long(F.col("x")).alias("v")).collect()] == [
        1966, 3, -3, None, None, None]


def test_distance_edges(spark):
    rows = [
        (40.75, -73.99, 40.76, -73.98),
        (40.75, -73.99, 40.75, -73.99),
        (40.75, -73.99, 0.0, 0.0),
        (40.75, -73.99, None, -73.98),
        (40.75, -73.99, float("nan"), -73.98),
        (40.75, 0.0, 40.76, -73.98),
        (95.0, -73.99, 40.76, -73.98),
    ]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    got = [r.km for r in df.select(haversine_km(*[F.col(c) for c in "abcd"]).alias("km")).collect()]
    assert got[0] == pytest.approx(1.394964, abs=1e-6)
    assert got[1] == 0.0
    assert got[2] is None and got[3] is None and got[4] is None and got[6] is None
    assert got[5] is not None


def test_null_markers(spark):
    values = ["\\N", " null ", "N/A", "\tna", "NA", "", " Nassau St ", "n", None]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r.o for r in df.select(blank_null_markers(F.col("v")).alias("o")).collect()]
    assert got == [None, None, None, None, None, None, " Nassau St ", "n", None]
