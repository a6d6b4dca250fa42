"""Wall-clock parsing against a plain-Python reading of the same rules, over
thousands of generated times, valid and impossible, in every shape."""

from __future__ import annotations

import datetime as dt
import random
import re

import pytest
from pyspark.sql import functions as F

from pedalflow.functions import parse_wall_clock, seconds_between, timestamp_format

ISO = re.compile(r"(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})(?:\.(\d+))?")
US_S = re.compile(r"(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2}):(\d{2})")
US_M = re.compile(r"(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})")


def expected(text: str | None) -> tuple[dt.datetime | None, str]:
    """The rules, read plainly: strip, match a whole shape, build the time."""
    if text is None:
        return None, "unparsed"
    t = text.strip()
    for pattern, name in ((ISO, "iso"), (US_S, "us_seconds"), (US_M, "us_minutes")):
        m = pattern.fullmatch(t)
        if not m:
            continue
        g = m.groups()
        try:
            if name == "iso":
                y, mo, d, h, mi, s = map(int, g[:6])
                micros = int((g[6] or "0")[:6].ljust(6, "0"))
                shape = "iso_fraction" if g[6] else "iso"
            else:
                mo, d, y, h, mi = map(int, g[:5])
                s = int(g[5]) if name == "us_seconds" else 0
                micros, shape = 0, name
            return dt.datetime(y, mo, d, h, mi, s, micros), shape
        except ValueError:
            return None, "unparsed"
    return None, "unparsed"


def _case(rng: random.Random) -> str | None:
    y = rng.choice([2013, 2015, 2016, 2020, 2024, 2100, 1900, 0])
    mo, d = rng.randint(0, 13), rng.randint(0, 32)
    h, mi, s = rng.randint(0, 25), rng.randint(0, 61), rng.randint(0, 61)
    shape = rng.randrange(7)
    if shape == 0:
        frac = rng.choice(["", ".1", ".1230", ".123456", ".1234567891", "."])
        text = f"{y:04d}-{mo:02d}-{d:02d} {h:02d}:{mi:02d}:{s:02d}{frac}"
    elif shape == 1:
        text = f"{mo}/{d}/{y:04d} {h}:{mi:02d}:{s:02d}"
    elif shape == 2:
        text = f"{mo:02d}/{d:02d}/{y:04d} {h:02d}:{mi:02d}"
    elif shape == 3:
        text = f"{y:04d}-{mo:02d}-{d:02d}T{h:02d}:{mi:02d}:{s:02d}"
    elif shape == 4:
        text = rng.choice(["junk", "", "NaT", "2019-07-15", "0000-00-00 00:00:00", "1/2/2015 1:2", "7/4/15 10:00"])
    elif shape == 5:
        text = f"{mo}/{d}/{y:04d} {h}:{mi:02d}"
    else:
        return None
    pad = rng.choice(["", " ", "\t", "  ", "\n"])
    return pad + text + rng.choice(["", " ", "\r"])


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_parser_matches_plain_reading(spark, zone):
    rng = random.Random(20270110)
    texts = [_case(rng) for _ in range(3000)]
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
        got = df.select("i", parse_wall_clock(F.col("t")).alias("ts"),
                        timestamp_format(F.col("t")).alias("shape")).orderBy("i").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    for r, text in zip(got, texts):
        assert (r.ts, r.shape) == expected(text), repr(text)
    assert sum(r.ts is not None for r in got) > 500


def test_durations_match_plain_reading(spark):
    rng = random.Random(7)
    pairs = []
    for _ in range(1000):
        start = dt.datetime(2015, 3, 8) + dt.timedelta(seconds=rng.randint(0, 86400 * 3),
                                                        microseconds=rng.randint(0, 999999))
        end = start + dt.timedelta(seconds=rng.randint(-3600, 86400), microseconds=rng.randint(0, 999999))
        pairs.append((start.strftime("%Y-%m-%d %H:%M:%S.%f"), end.strftime("%Y-%m-%d %H:%M:%S.%f"),
                      int((end.replace(microsecond=0) - start.replace(microsecond=0)).total_seconds())))
    df = spark.createDataFrame(pairs, "s string, e string, want long")
    got = df.select(seconds_between(parse_wall_clock(F.col("s")), parse_wall_clock(F.col("e"))).alias("d"),
                    "want").collect()
    assert all(r.d == r.want for r in got)
