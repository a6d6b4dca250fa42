"""Faulty outputs are repaired, and late archives carried to the stored tables."""

from __future__ import annotations

import datetime as dt
import gzip
import io
import zipfile

from pedalflow.operators.trips import daily_summary, trips_unified
from pedalflow.operators.weather import join_weather, weather_flags
from pedalflow.plans import ingest as I
from pedalflow.plans.refresh import carry_late_archives, refresh
from pedalflow.plans.storage import new_folder
from pedalflow.schemas import UNIFORM_COLUMNS
from pedalflow.streaming.ingest import OBJECTS_SCHEMA
from tests.conftest import assert_same_rows, rows_of_spark


# Made-up trips: a day's number and how many rides that day has.
def archive(*days):
    rows = "".join(f"R{day}{k},classic_bike,2021-03-0{day} 10:00:00,2021-03-0{day} 10:0{k}:00,member\n" for day, n in days for k in range(n))
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as z:
        z.writestr("a.csv", "ride_id,rideable_type,started_at,ended_at,member_casual\n" + rows)
    return buffer.getvalue()


def output(*days):
    lines = [",".join(UNIFORM_COLUMNS)]
    for day, n in days:
        row = {"ride_id": "x", "started_at": f"2021-03-0{day} 10:00:00", "ended_at": f"2021-03-0{day} 10:05:00", "system": "NYC", "member_casual": "member"}
        lines += [",".join(row.get(c, "") for c in UNIFORM_COLUMNS)] * n
    return gzip.compress(("\n".join(lines) + "\n").encode())


def listing(spark, objects):
    rows = [(name, bytearray(data), len(data), dt.datetime(2022, 1, day), 1) for name, (data, day) in objects.items()]
    return spark.createDataFrame(rows, OBJECTS_SCHEMA)


OBJECTS = {
    "b/good.zip": (archive((1, 2)), 1), "uniform/b/good.csv.gz": (output((1, 2)), 2),
    "b/short.zip": (archive((2, 3)), 1), "uniform/b/short.csv.gz": (output((2, 1), (4, 1)), 2),
    "b/older.zip": (archive((3, 1)), 3), "uniform/b/older.csv.gz": (output((3, 1)), 2),
    "b/broken.zip": (b"PK", 1), "uniform/b/broken.csv.gz": (output((5, 1)), 2),
    "b/none.zip": (archive(), 1), "b/new.zip": (archive((1, 1)), 1),
}
FOUND = {("b/good.zip", 2, 2, "good", 2), ("b/short.zip", 2, 3, "mismatch", 3), ("b/older.zip", 1, 1, "outdated", 1),
         ("b/broken.zip", 1, None, "failed", 1)}


def findings(report):
    return {(r.object_name, r.output_rows, r.archive_rows, r.finding, r.published_rows) for r in report.collect()}


def test_faulty_outputs_are_replaced_whole(spark):
    objects, store = listing(spark, OBJECTS), I.IngestStore(new_folder(spark, "test-repair"))
    assert findings(I.repair_outputs(spark, objects, store)) == FOUND
    assert {r.archive_key for r in I.finished_archives(spark, store).collect()} == {"b/short", "b/older"}
    again = {("b/short.zip", 3, 3, "good", 3), ("b/older.zip", 1, 1, "good", 1)}
    assert findings(I.repair_outputs(spark, objects, store)) == {x for x in FOUND if x[3] in ("good", "failed")} | again
    # An archive that is uploaded anew, with fewer trips, makes this store's own output outdated.
    updated = listing(spark, OBJECTS | {"b/short.zip": (archive((2, 2)), 9)})
    assert ("b/short.zip", 3, 2, "mismatch", 2) in findings(I.repair_outputs(spark, updated, store))
    assert {r.archive_key: r.num_rows for r in I.published_counts(spark, store).collect()} == {"b/short": 2, "b/older": 1}


def test_a_stopped_repair_leaves_the_old_outputs(spark, monkeypatch):
    objects, store = listing(spark, OBJECTS), I.IngestStore(new_folder(spark, "test-stopped"))
    with monkeypatch.context() as m:
        m.setattr(I, "_append_to_manifest", lambda *args: None)
        I.repair_outputs(spark, objects, store)
    assert sorted(r.archive_key for r in I.valid_outputs(spark, objects, store).collect()) == ["b/broken", "b/good", "b/older", "b/short"]
    assert I.load_raw_trips(spark, objects, store, f"{store.root}/raw").count() == 6
    assert findings(I.repair_outputs(spark, objects, store)) == FOUND


def test_an_archive_without_records_has_an_output_with_a_header(spark):
    objects, store = listing(spark, OBJECTS), I.IngestStore(new_folder(spark, "test-header"))
    assert {r.object_name: r.num_rows for r in I.run_ingest(spark, objects, store).filter("status = 'OK'").collect()} == {"b/none.zip": 0, "b/new.zip": 1}
    lines = spark.read.option("recursiveFileLookup", "true").text(f"{store.uniform}/*/archive_key=b%2Fnone")
    assert [r.value for r in lines.collect()] == [",".join(UNIFORM_COLUMNS)]
    assert {r.archive_key: r.num_rows for r in I.published_counts(spark, store).collect()} == {"b/none": 0, "b/new": 1}


def test_late_archives_reach_the_daily_and_serving_tables(spark):
    store = I.IngestStore(new_folder(spark, "test-late-update"))
    weather = spark.createDataFrame([(dt.date(2021, 3, 1), 40.0, 50.0, 30.0, 0.0, 0.0)], "date date, tavg double, tmax double, tmin double, prcp double, snow double")
    timely = {name: OBJECTS[name] for name in ("b/good.zip", "uniform/b/good.csv.gz", "b/new.zip", "uniform/b/short.csv.gz")}
    refresh(spark, listing(spark, timely), weather, store)
    objects = listing(spark, OBJECTS)
    changes = {(r.trip_date.day, r.trips_before, r.trips_after) for r in carry_late_archives(spark, objects, weather, store).collect()}
    # The short output had one trip on the second and one, which its archive lacks, on the fourth.
    assert changes == {(2, 1, 3), (3, 0, 1), (4, 1, 0), (5, 0, 1)}
    raw = I.load_raw_trips(spark, objects, store, f"{store.root}/raw-again")
    daily = daily_summary(trips_unified(raw))
    assert_same_rows(rows_of_spark(spark.read.parquet(f"{store.root}/daily_summary")), rows_of_spark(daily))
    assert_same_rows(rows_of_spark(spark.read.parquet(f"{store.root}/serving")), rows_of_spark(join_weather(daily, weather_flags(weather))))
    assert carry_late_archives(spark, objects, weather, store).count() == 0
