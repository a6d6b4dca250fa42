"""Stations and bikes against plain Python over every moment of small, made-up trips."""

from __future__ import annotations

import datetime as dt
import random
import re
from collections import Counter, defaultdict

from pedalflow.operators import fleet

DAY = dt.timedelta(days=1)
COLUMNS = ("system string, trip_date date, started_at timestamp_ntz, ended_at timestamp_ntz, start_station_name string, "
           "start_station_id string, start_lat double, start_lng double, end_station_name string, end_station_id string, "
           "end_lat double, end_lng double")


def made_up_trips(n: int = 300) -> list[tuple]:
    draw = random.Random(4)
    first = dt.datetime(2021, 3, 12)
    names = ["Elm St", " elm  st ", "ELM ST", "Oak Ave", "oak ave", None]
    trips = []
    for _ in range(n):
        start = first + dt.timedelta(hours=draw.randrange(0, 120), microseconds=draw.choice([0, 0, 250_000]))
        end = start + dt.timedelta(minutes=draw.choice([-30, 0, 20, 60, 60, 1440, 60 * 70]))
        trips.append((draw.choice(["NYC", "JC"]), start.date(), start, end, draw.choice(names), draw.choice(["7", "8", None]),
                      40.5, -74.0, draw.choice(names), draw.choice(["7", "9"]), draw.choice([0.0, 40.7, float("nan")]), 0.0))
    late = dt.datetime(2021, 4, 1, 23, 0)
    trips.append(("JC", late.date(), late, late + dt.timedelta(hours=1), None, None, None, None, None, None, None, None))
    return trips + trips[:5]


def key(name: str) -> str:
    return " ".join(name.lower().split())


def test_bikes_in_use(spark):
    trips = made_up_trips()
    expected = {}
    for system in ("NYC", "JC"):
        rides = [(t[2], t[3]) for t in trips if t[0] == system and t[3] > t[2]]
        day = min(s for s, _ in rides).replace(hour=0, minute=0, second=0, microsecond=0)
        while day <= max(e for _, e in rides):
            today = [(max(s, day), min(e, day + DAY)) for s, e in rides if s < day + DAY and e > day]
            if today:
                in_use = {m: sum(s <= m < e for s, e in today) for m in {day} | {s for s, _ in today}}
                peak = max(in_use.values())
                hours = sum((e - s).total_seconds() for s, e in today) / 3600
                expected[day.date(), system] = (peak, min(m for m, n in in_use.items() if n == peak), round(hours, 6))
            day += DAY
    rows = fleet.bikes_in_use(spark.createDataFrame(trips, COLUMNS)).collect()
    assert {(r.day, r.system): (r.peak_bikes, r.peak_at, round(r.bike_hours, 6)) for r in rows} == expected
    assert len(rows) == len(expected)


def test_bikes_in_use_holds_no_table_of_moments(spark):
    plan = fleet.bikes_in_use(spark.createDataFrame(made_up_trips(), COLUMNS))._jdf.queryExecution().executedPlan().toString()
    keys = re.findall(r"HashAggregate\(keys=\[(.*?)\]", plan)
    assert keys and not any(re.search(r"\bat#", k) for k in keys)


def test_station_bike_need(spark):
    trips = made_up_trips()
    moves = defaultdict(list)
    for t in trips:
        if t[3] >= t[2]:
            for name, at, bikes in ((t[4], t[2], 1), (t[8], t[3], -1)):
                if name is not None:
                    moves[at.date(), t[0], key(name)].append((at, bikes))
    expected = {}
    for station, changes in moves.items():
        missing = most = 0
        for _, bikes in sorted(changes):
            missing += bikes
            most = max(most, missing)
        taken = Counter(b for _, b in changes)
        expected[station] = (taken[1], taken[-1], most)
    rows = fleet.station_bike_need(spark.createDataFrame(trips, COLUMNS)).collect()
    assert {(r.day, r.system, r.station_key): (r.departures, r.arrivals, r.bikes_needed) for r in rows} == expected


def test_station_directory(spark):
    trips = made_up_trips()
    mentions = defaultdict(list)
    for t in trips:
        for i, is_start in ((4, True), (8, False)):
            if t[i] is not None:
                mentions[t[0], key(t[i])].append((t[1], is_start, *t[i:i + 4]))
    rows = fleet.station_directory(fleet.daily_mentions(spark.createDataFrame(trips, COLUMNS))).collect()
    assert {(r.system, r.station_key) for r in rows} == set(mentions)
    for r in rows:
        seen = mentions[r.system, r.station_key]
        names = Counter(m[2] for m in seen)
        last = max(m[0] for m in seen if m[3] is not None)
        ids = Counter(m[3] for m in seen if m[0] == last and m[3] is not None)
        places = [m[4] for m in seen if m[4] == m[4] and m[4] != 0.0]
        assert r.name == min(names, key=lambda n: (-names[n], n))
        assert r.current_id == min(ids, key=lambda i: (-ids[i], i))
        assert r.ids == sorted({m[3] for m in seen if m[3] is not None})
        assert (r.num_starts, r.num_ends) == (sum(m[1] for m in seen), sum(not m[1] for m in seen))
        assert (r.first_date, r.last_date) == (min(m[0] for m in seen), max(m[0] for m in seen))
        assert abs(r.lat - sum(places) / len(places)) < 1e-9
