"""Places, moves, ride times, gaps and levels against plain Python on small, made-up rows."""

from __future__ import annotations

import datetime as dt
import math
import random
import time
from collections import defaultdict
from itertools import combinations

from pedalflow.operators import durations, places
from pedalflow.operators.analytics import slice_daily
from pedalflow.operators.reconcile import files_adding_up_to, month_gap_files
from pedalflow.operators.ridership import ridership_levels, steady_stretches


def km(a, b):
    (p, l), (q, m) = (tuple(map(math.radians, x)) for x in (a, b))
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin((m - l) / 2) ** 2
    return 2 * 6371.0088 * math.asin(min(1.0, math.sqrt(h)))


def test_nearest_stations_across_cells_and_the_date_line(spark):
    draw = random.Random(8)
    near = lambda lat, lng, spread: (lat + draw.uniform(-spread, spread), lng + draw.uniform(-spread, spread))
    stations = [("NYC", f"s{k:03d}", *near(40.7, -74.0, 0.2)) for k in range(60)] + [("NYC", "east", 10.0, 179.9), ("NYC", "a twin", 10.0, 179.9),
                ("NYC", "pole", 89.9, 0.0), ("JC", "only", 40.7, -74.1), ("JC", "unknown", None, None)]
    spots = [("NYC", *near(40.7, -74.0, spread)) for spread in (0.2, 0.2, 1, 30) for _ in range(25)]
    spots += [("NYC", 10.1, -179.95), ("NYC", 89.0, 170.0), ("NYC", -89.0, 5.0), ("JC", -40.0, 100.0), ("SF", 1.0, 1.0)]
    got = places.nearest_stations(spark.createDataFrame(spots, "system string, lat double, lng double"),
                                  spark.createDataFrame(stations, "system string, station_key string, lat double, lng double"))
    for r in got.collect():
        best = min(((km((r.lat, r.lng), s[2:]), s[1]) for s in stations if s[0] == r.system and s[2] is not None), default=(None, None))
        assert r.nearest_station == best[1]
        assert r.distance_m is None if best[0] is None else abs(r.distance_m - best[0] * 1000) < 0.51
    assert got.count() == len(spots)


def test_off_station_ends(spark):
    rows = [("NYC", None, 40.1, -74.0, "x", 40.0, -74.0), ("NYC", None, 40.1, -74.0, None, 40.1, -74.0), ("NYC", None, 0.0, 0.0, None, float("nan"), 1.0),
            ("JC", "x", 1.0, 1.0, None, None, 1.0), ("JC", None, 91.0, 1.0, None, 0.0, 1.0)]
    trips = spark.createDataFrame(rows, "system string, start_station_name string, start_lat double, start_lng double, "
                                        "end_station_name string, end_lat double, end_lng double")
    assert {tuple(r) for r in places.off_station_ends(trips).collect()} == {("NYC", 40.1, -74.0, 2, 1), ("JC", 0.0, 1.0, 0, 1)}


def test_rebalancing_moves(spark):
    draw, at = random.Random(3), dt.datetime(2015, 1, 30)
    rows = [(draw.choice(["NYC", "JC"]), draw.choice(["1", "2", None]), at + dt.timedelta(hours=draw.randrange(60)), at + dt.timedelta(hours=draw.randrange(60)),
             draw.choice(["Elm St", " elm  st", "Oak", "Pine", None]), draw.choice(["ELM ST", "Oak", "Pine", None])) for _ in range(300)]
    trips = spark.createDataFrame(rows, "system string, bikeid string, started_at timestamp_ntz, ended_at timestamp_ntz, start_station_name string, end_station_name string")
    name = lambda x: " ".join(x.lower().split()) if x else ""
    bikes, want = defaultdict(list), defaultdict(lambda: [0, 0])
    for system, bike, start, end, a, b in rows:
        if bike:
            bikes[system, bike].append((start, end, name(a), name(b)))
    for (system, _), rides in bikes.items():
        rides.sort()
        for before, after in zip(rides, rides[1:]):
            if before[3] and after[2] and before[3] != after[2]:
                want[f"{after[0]:%Y-%m}", system, before[3]][0] += 1
                want[f"{after[0]:%Y-%m}", system, after[2]][1] += 1
    assert {tuple(r) for r in places.rebalancing_moves(trips).collect()} == {(*k, *v) for k, v in want.items()}


def test_casual_ride_places(spark):
    day = lambda k: dt.date(2021, 1, k)
    temperatures = {1: [20.0], 2: [20.0], 3: [20.0, 40.0], 4: [40.0], 5: [None], 6: [20.0]}
    weather = spark.createDataFrame([(day(k), t) for k, ts in temperatures.items() for t in ts], "w_date date, tavg_f double")
    stations = spark.createDataFrame([("NYC", "elm", day(2), day(6)), ("NYC", "oak", day(4), day(4)), ("NYC", "new", day(5), day(5))],
                                     "system string, station_key string, first_date date, last_date date")
    trips = spark.createDataFrame([("NYC", "Elm", "casual", day(2)), ("NYC", "elm ", "member", day(2)), ("NYC", "elm", "casual", day(3)), ("NYC", "elm", None, day(2)),
                                   ("NYC", None, "casual", day(2)), ("NYC", "elm", "Casual", day(6))],
                                  "system string, start_station_name string, member_casual string, trip_date date")
    assert {tuple(r) for r in places.casual_ride_places(trips, stations, weather).collect()} == {
        ("NYC", "elm", "<32F (freezing)", 2, 3, 1, 0.5, 1 / 3 * 100), ("NYC", "elm", "32-50F", 1, 0, 0, 0.0, None), ("NYC", "oak", "32-50F", 1, 0, 0, 0.0, None)}


def test_ride_times_of_any_choice_are_within_their_ranks(spark):
    draw = random.Random(9)
    rows = [(dt.date(2020 + k % 2, 1, 1 + k % 28), ["NYC", "JC", None][k % 7 % 3], ["member", "casual"][k % 5 % 2], int(draw.lognormvariate(6.5, 1)) - 300)
            for k in range(60_000)]
    sketches = durations.duration_sketches(spark.createDataFrame(rows, "trip_date date, system string, member_casual string, duration_seconds long")).cache()
    choices = [({}, ("trip_year", "system", "member_casual")), ({"start_date": "2020-01-05", "systems": ["NYC"]}, ("member_casual",)), ({}, ("system",))]
    for filters, by in choices:
        groups = defaultdict(list)
        for date, system, rider, seconds in rows:
            if system and (not filters or (system == "NYC" and date >= dt.date(2020, 1, 5))):
                groups[tuple({"trip_year": date.year, "system": system, "member_casual": rider}[c] for c in by)].append(seconds / 60)
        found = durations.ride_lengths(slice_daily(sketches, **filters), by).collect()
        assert {tuple(r[c] for c in by) for r in found} == {*groups}
        for r in found:
            times = groups[tuple(r[c] for c in by)]
            assert r.num_trips == len(times)
            for name, share in durations.SHARES.items():
                assert r[name] in times
                assert sum(t < r[name] for t in times) <= (share + 0.01) * len(times) and sum(t <= r[name] for t in times) >= (share - 0.01) * len(times)


def test_files_that_explain_a_gap(spark):
    draw = random.Random(6)
    for _ in range(300):
        files = [(f"f{k}", draw.choice([0, 1, 2, 5, draw.randrange(40)])) for k in draw.sample(range(20), draw.randrange(9))]
        size = draw.randrange(1, 90)
        usable = sorted(f for f in files if f[1])
        sets = [c for n in range(len(usable) + 1) for c in combinations(usable, n)]
        best = min(sets, key=lambda c: (abs(size - sum(x for _, x in c)), len(c), [name for name, _ in c]))
        assert files_adding_up_to(size, files) == ([name for name, _ in best], size - sum(x for _, x in best))
    rows = [("a", "202101", 5, None), ("b", "202101", 7, 7), ("c", "202102", 1, 1), ("d", None, 9, 1), ("e", "202103", None, 4), ("f", "202103", 1, 2)]
    table = spark.createDataFrame(rows, "file string, file_month string, our_rows long, their_rows long")
    assert {(r[0], r[1], r[2], *r[3], r[4]) for r in month_gap_files(table).collect()} == {("202101", 5, "ours", "a", 0), ("202103", -5, "theirs", "e", 1)}


def test_files_of_a_month_with_very_many():
    draw = random.Random(2)
    files = [(f"f{k:03d}", draw.randrange(20_000, 90_000)) for k in range(120)]
    size = sum(rows for _, rows in files[10:14])
    began = time.process_time()
    found, unexplained = files_adding_up_to(size, files)
    assert unexplained == 0 and len(found) <= 4 and sum(dict(files)[name] for name in found) == size
    assert time.process_time() - began < 10


def test_levels_are_dated_to_the_month(spark):
    months = [f"{2015 + k // 12}-{k % 12 + 1:02d}" for k in range(60)]
    ratio = [1.0] * 20 + [1.6] * 25 + [0.9] * 15
    table = spark.createDataFrame([(m, 100.0 * r, 100.0) for m, r in zip(months, ratio)] + [("2030-01", 1.0, 0.0)], "month string, num_trips double, expected double")
    assert [(r[0], r[1], r[2], round(r[3], 9)) for r in ridership_levels(table).orderBy("from_month").collect()] == [
        (months[0], months[19], 20, 1.0), (months[20], months[44], 25, 1.6), (months[45], months[59], 15, 0.9)]
    assert steady_stretches([1.0] * 70) == [(0, 70)] and steady_stretches([1.0] * 11 + [9.0] * 12) == [(0, 23)]
    assert ridership_levels(table.limit(0)).count() == 0

    draw = random.Random(1)
    series = [draw.choice([0.5, 1.0, 1.5]) for _ in range(13)]

    def cost(cuts):
        parts = [series[i:j] for i, j in zip((0, *cuts), (*cuts, 13))]
        return round(sum(sum((x - sum(p) / len(p)) ** 2 for x in p) + 0.25 for p in parts), 9), len(cuts), cuts
    cuts = [c for n in range(6) for c in combinations(range(1, 13), n) if all(b - a >= 2 for a, b in zip((0, *c), (*c, 13)))]
    assert tuple(i for i, _ in steady_stretches(series, least=2)[1:]) == min(map(cost, cuts))[2]
