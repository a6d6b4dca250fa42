"""Archive ingest on small hand-built archives with every odd case, and across chunk sizes."""

from __future__ import annotations

import io
import zipfile

import pytest
from pyspark.sql import functions as F

from pedalflow.plans import ingest as I
from pedalflow.plans import jobs
from pedalflow.plans.storage import new_folder
from pedalflow.schemas import UNIFORM_COLUMNS
from tests.conftest import data_dir


def test_small_chunks_give_the_same_rows(spark):
    """Members cut into many tiny chunks parse to exactly the same rows."""
    objects = jobs.read_objects(spark, data_dir("sf0.001"))
    pending = I.pending_archives(I.archive_scan(objects))
    rows = lambda records: sorted((tuple(r) for r in I.ok_uniform_rows(records).select(*UNIFORM_COLUMNS).collect()), key=repr)
    cut = I.member_records(objects, pending, chunk_bytes=64)
    assert rows(cut) == rows(I.member_records(objects, pending))
    summaries = cut.filter("kind = 'member'")
    assert summaries.count() > summaries.select("object_name", "member_path").distinct().count()


def test_member_counts_and_layouts(spark):
    folder = data_dir("sf0.001")
    counts = {r.source_file: r.num_rows for r in jobs.member_row_counts(spark, folder).collect()}
    rows = jobs.archive_uniform_rows(spark, folder).groupBy("source_file").count().collect()
    for r in rows:
        assert counts[r.source_file] == r["count"]
    layouts = {r.layout for r in jobs.member_layouts(spark, folder).collect()}
    assert {"A", "B"} <= layouts


def _zip(entries):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for name, data in entries:
            zf.writestr(name, data)
    return buf.getvalue()


LEGACY_HEAD = ("tripduration,starttime,stoptime,start station id,start station name,start station latitude,"
               "start station longitude,end station id,end station name,end station latitude,"
               "end station longitude,bikeid,usertype,birth year,gender\n")


@pytest.mark.parametrize("chunk_bytes", [I.CHUNK_BYTES, 64])
def test_hand_built_archives(spark, chunk_bytes):
    # Made-up archives covering the odd cases of the trip feed.
    a = LEGACY_HEAD + "600,2013-06-01 00:00:05,2013-06-01 00:10:05,72,Terminal Plaza,40.1,-74.0,73,B,40.2,-74.1,1,Subscriber,1966.0,1\n"
    folder_dup = LEGACY_HEAD + "1,x,y,1,a,1,1,1,b,1,1,1, CUSTOMER ,\\N,2\n"
    july = LEGACY_HEAD + "5,2013-07-01 00:00:05,2013-07-01 00:00:10,1,\"Quoted, name\",1,1,1,b,1,1,1,Dependent,NA,0\n"
    current = ("﻿MEMBER_CASUAL, Ride_ID ,rideable_type,started_at,ended_at,start_station_name\r\n"
               "member,AB12,electric_bike,2021-03-01 10:00:00,2021-03-01 10:05:00,\"Line\nbreak \"\"q\"\"\"\r\n"
               "\r\n"
               "casual,CD34\r\n")
    nested = _zip([("202102-trips_1.csv", current), ("__MACOSX/._202102-trips_1.csv", "x")])
    objects = [
        ("b/2013-trips.zip", _zip([("2013/201306-trips.csv", a), ("2013/6_June/201306-trips_1.csv", folder_dup),
                                   ("2013/7_July/201307-trips_1.csv", july), ("2013/.DS_Store", "x"),
                                   ("2013/notes.txt", "n"), ("2013/", "")])),
        ("b/2021-trips.zip", _zip([("202102-trips.zip", nested), ("._202101.zip", "not a zip"),
                                   ("2_Feb/202102-trips_9.csv", current)])),
        ("b/JC-202103-trips.csv.zip", _zip([("JC-202103-trips.csv", current), ("empty.csv", "")])),
        ("b/JC-202103-trips.ZIP", _zip([("x.csv", current)])),
        ("b/bad.zip", _zip([("ok.csv", current), ("odd.csv", "Trip Duration,Start Time\n1,2\n")])),
        ("b/corrupt.zip", b"PK\x03\x04 truncated"),
        ("b/README.txt", b"hello"),
    ]
    df = spark.createDataFrame([(n, bytearray(c), len(c)) for n, c in objects],
                               "object_name string, content binary, size_bytes long")
    store = I.IngestStore(new_folder(spark, "test-ingest"))
    report = {r.object_name: (r.status, r.num_rows)
              for r in I.run_ingest(spark, df, store, chunk_bytes=chunk_bytes).collect()}
    # Names compare as exact text: "...ZIP" sorts before "...csv.zip", so it wins the key.
    assert report == {
        "b/2013-trips.zip": ("OK", 2), "b/2021-trips.zip": ("OK", 4), "b/JC-202103-trips.ZIP": ("OK", 2),
        "b/JC-202103-trips.csv.zip": ("SKIP", None), "b/bad.zip": ("ERROR", None), "b/corrupt.zip": ("ERROR", None)}
    published = I.read_uniform_files(spark, store.uniform)
    got = {tuple(r) for r in published.select(
        "source_file", "system", "ride_id", "start_station_name", "member_casual", "birth_year").collect()}
    want = {("b/2013-trips.zip::2013/201306-trips.csv", "NYC", None, "Terminal Plaza", "member", 1966.0),
            ("b/2013-trips.zip::2013/7_July/201307-trips_1.csv", "NYC", None, "Quoted, name", None, None)}
    for source, system in (("b/2021-trips.zip::202102-trips.zip/202102-trips_1.csv", "NYC"),
                           ("b/2021-trips.zip::2_Feb/202102-trips_9.csv", "NYC"), ("b/JC-202103-trips.ZIP::x.csv", "JC")):
        want |= {(source, system, "AB12", 'Line\nbreak "q"', "member", None), (source, system, "CD34", None, "casual", None)}
    assert got == want
    rerun = {r.object_name: r.status for r in I.run_ingest(spark, df, store).collect()}
    assert rerun["b/2013-trips.zip"] == "SKIP" and rerun["b/bad.zip"] == "ERROR"
    assert I.published_counts(spark, store).filter(F.col("num_rows") > 0).count() == 3


def test_strict_load_fails_on_bad_number(spark):
    # A made-up earlier uniform output with a value that is not a number.
    import gzip
    text = ",".join(UNIFORM_COLUMNS) + "\n" + ",".join(["oops" if c == "start_lat" else "" for c in UNIFORM_COLUMNS])
    blob = gzip.compress(text.encode())
    df = spark.createDataFrame([("uniform/b/x.csv.gz", bytearray(blob), len(blob))],
                               "object_name string, content binary, size_bytes long")
    store = I.IngestStore(new_folder(spark, "test-strict"))
    with pytest.raises(Exception):
        I.load_raw_trips(spark, df, store, f"{store.root}/raw")


def test_load_ignores_unfinished_partial_output(spark):
    # A made-up store: one finished archive, and a partial file left under the
    # key of an archive that never finished.
    objects = spark.createDataFrame(
        [("b/JC-202103-trips.csv.zip", bytearray(_zip([("JC-202103-trips.csv", "ride_id,started_at\nA1,x\n")])), 1)],
        "object_name string, content binary, size_bytes long")
    store = I.IngestStore(new_folder(spark, "test-partial"))
    I.run_ingest(spark, objects, store).collect()
    partial = spark.createDataFrame([("b/never-finished",)], "archive_key string").select(
        *[F.lit("partial").alias(c) for c in UNIFORM_COLUMNS], F.lit("stopped").alias("run_id"), "archive_key")
    (partial.write.mode("append").partitionBy("run_id", "archive_key").options(**I.UNIFORM_CSV_OPTIONS)
     .option("compression", "gzip").csv(store.uniform))
    raw = I.load_raw_trips(spark, objects.limit(0), store, f"{store.root}/raw")
    assert [r.ride_id for r in raw.collect()] == ["A1"]


def test_failed_archives_record_their_reason(spark):
    # Made-up archives with one or more faults each, and a sound one.
    good, odd, broken = "ride_id,started_at\nA1,x\n", "Trip Duration,Start Time\n1,2\n", b"PK\x03\x04 truncated"
    damaged = bytearray(_zip([("a.csv", good), ("b.csv", good * 50)]))
    at = damaged.index(b"b.csv") + len("b.csv")
    damaged[at: at + 8] = b"\xff" * 8
    archives = {
        "b/good.zip": _zip([("a.csv", good), ("empty.csv", ""), ("__MACOSX/odd.csv", odd)]),
        "b/corrupt.zip": broken,
        "b/damaged.zip": damaged,
        "b/header.zip": _zip([("in.zip", broken), ("a.csv", good), ("odd.csv", odd)]),
        "b/nested.zip": _zip([("in.zip", _zip([("x/a.csv", good), ("x/b.csv", b"ride_id\n\xff\n")])), ("a.csv", good)]),
        "b/text.zip": _zip([("a.csv", odd.encode() + b"\xff\n")]),
        "b/inner.zip": _zip([("a.csv", good), ("in.zip", broken)]),
    }
    objects = spark.createDataFrame([(name, bytearray(data), len(data)) for name, data in archives.items()],
                                    "object_name string, content binary, size_bytes long")
    store = I.IngestStore(new_folder(spark, "test-errors"))
    report = {r.object_name: r.status for r in I.run_ingest(spark, objects, store).collect()}
    faults = {r.object_name: (r.member_path, r.reason) for r in I.run_errors(spark, store).collect()}
    assert faults == {
        "b/corrupt.zip": (None, "unreadable_zip"), "b/damaged.zip": ("b.csv", "unreadable_zip"),
        "b/header.zip": ("odd.csv", "unknown_header"), "b/nested.zip": ("in.zip/x/b.csv", "bad_utf8"),
        "b/text.zip": ("a.csv", "bad_utf8"), "b/inner.zip": ("in.zip", "unreadable_zip")}
    assert report == {name: "ERROR" if name in faults else "OK" for name in archives}


def test_late_archives_that_fail_are_named_with_their_fault(spark, sf001):
    store_path = new_folder(spark, "test-late")
    faults = {r.object_name for r in jobs.archive_ingest_errors(spark, sf001, store_path=store_path).collect()}
    objects = jobs.read_objects(spark, sf001).unionByName(jobs.read_table(spark, sf001, "late_objects"))
    again = I.run_ingest(spark, objects, I.IngestStore(store_path))
    assert faults and faults == {r.object_name for r in again.filter("status = 'ERROR'").collect()}


def test_repeated_run_reports_its_own_archives_as_done(spark):
    # A made-up archive, ingested by a run that is then repeated under its name.
    data = _zip([("a.csv", "ride_id,started_at\nA1,x\n")])
    objects = spark.createDataFrame([("b/a.zip", bytearray(data), 1)], "object_name string, content binary, size_bytes long")
    store = I.IngestStore(new_folder(spark, "test-repeat"))
    runs = [I.run_ingest(spark, objects, store, run_id=run).collect() for run in ("one", "one", "two")]
    assert [(r.status, r.num_rows) for r, in runs] == [("OK", 1), ("OK", 1), ("SKIP", None)]


def test_header_may_end_with_a_carriage_return_alone(spark):
    # A made-up member whose header and records end in different ways.
    data = _zip([("a.csv", "ride_id,started_at\rA1,x\nA2,y\r\nA3,z\n")])
    objects = spark.createDataFrame([("b/a.zip", bytearray(data), 1)], "object_name string, content binary, size_bytes long")
    for size in (1, 7, 1 << 20):
        records = I.member_records(objects, objects, chunk_bytes=size).filter("kind = 'record'")
        assert records.count() == 3


def test_second_run_on_a_store_skips_finished_and_retries_failed(spark):
    folder = data_dir("sf0.001")
    store_path = new_folder(spark, "test-rerun")
    first = {r.object_name: r.status for r in jobs.archive_ingest(spark, folder, store_path=store_path).collect()}
    second = {r.object_name: r.status for r in jobs.archive_ingest(spark, folder, store_path=store_path).collect()}
    assert {n for n, s in first.items() if s == "OK"} <= {n for n, s in second.items() if s == "SKIP"}
    assert {n for n, s in first.items() if s == "ERROR"} == {n for n, s in second.items() if s == "ERROR"}
    assert "OK" not in second.values()


def test_damaged_duplicate_is_never_opened(spark):
    # A made-up archive whose month-folder copy has broken bytes.
    good = "ride_id,started_at\nA1,x\n"
    data = bytearray(_zip([("202102-a.csv", good), ("2_Feb/202102-b.csv", good * 50)]))
    at = data.index(b"2_Feb/202102-b.csv") + len("2_Feb/202102-b.csv")
    data[at: at + 8] = b"\xff" * 8
    objects = spark.createDataFrame([("b/x.zip", data, len(data))], "object_name string, content binary, size_bytes long")
    report = I.run_ingest(spark, objects, I.IngestStore(new_folder(spark, "test-duplicate"))).collect()
    assert [(r.status, r.num_rows) for r in report] == [("OK", 1)]


def test_damaged_member_gives_no_record(spark, tmp_path):
    # A made-up archive: one sound member, and a long one that ends in bytes that aren't text.
    data = _zip([("a.csv", "ride_id\nA1\n"), ("b.csv", b"ride_id\n" + b"B1\n" * 20_000 + b"\xff\n")])
    spark.createDataFrame([("b/a.zip", bytearray(data), len(data))], "object_name string, content binary, size_bytes long") \
        .write.parquet(f"{tmp_path}/bucket_objects.parquet")
    assert [r.ride_id for r in jobs.conform_current(spark, str(tmp_path)).collect()] == ["A1"]
    assert [r.num_rows for r in jobs.member_row_counts(spark, str(tmp_path)).collect()] == [1]


def test_fields_of_any_length_and_headers_above_damaged_text(spark, tmp_path):
    # Made-up members: a field longer than the csv module takes by itself, and text that isn't UTF-8 below good headers.
    long = "x" * 200_000
    archives = {"b/long.zip": _zip([("a.csv", f"ride_id,started_at\nA1,{long}\n")]),
                "b/text.zip": _zip([("a.csv", b"\xef\xbb\xbfstarttime\r\n" + b"ok\r\n" * 30_000 + b"\xff\r\n"), ("b.csv", ""), ("c.csv", '"Ride_ID ",\n"odd\n\xff'.encode("latin-1")),
                                    ("d.csv", f'"{long}\nx",ride_id'), ("e.csv", "\n")])}
    objects = spark.createDataFrame([(name, bytearray(data), len(data)) for name, data in archives.items()], "object_name string, content binary, size_bytes long")
    objects.write.parquet(f"{tmp_path}/bucket_objects.parquet")
    report = I.run_ingest(spark, objects, I.IngestStore(new_folder(spark, "test-long"))).collect()
    assert {(r.object_name, r.status, r.num_rows) for r in report} == {("b/long.zip", "OK", 1), ("b/text.zip", "ERROR", None)}
    layouts = {r.source_file.split("/")[-1]: (r.layout, r.num_fields) for r in jobs.member_layouts(spark, str(tmp_path)).collect()}
    assert layouts == {"long.zip::a.csv": ("B", 2), "text.zip::a.csv": ("A", 1), "text.zip::b.csv": ("empty", None), "text.zip::c.csv": ("B", 2),
                       "text.zip::d.csv": ("B", 2), "text.zip::e.csv": ("unknown", 0)}
