"""Loading earlier uniform outputs: strict about types, and safe for the table it replaces."""

from __future__ import annotations

import gzip

import pytest

from pedalflow.plans.ingest import IngestStore, load_raw_trips
from pedalflow.schemas import UNIFORM_COLUMNS
from pedalflow.streaming.ingest import OBJECTS_SCHEMA


def listing(spark, **fields):
    row = {"started_at": "2020-01-01 08:00:00", "system": "NYC", "source_file": "a.zip::a.csv", **fields}
    lines = [UNIFORM_COLUMNS, [row.get(c, "") for c in UNIFORM_COLUMNS]]
    content = gzip.compress("".join(",".join(line) + "\n" for line in lines).encode())
    return spark.createDataFrame([("uniform/a.csv.gz", content, len(content), None, 1)], OBJECTS_SCHEMA)


def test_failed_load_keeps_the_old_table(spark, tmp_path):
    store, table = IngestStore(f"{tmp_path}/store"), f"{tmp_path}/raw_trips"
    first = load_raw_trips(spark, listing(spark, start_lat="40.5", start_station_name="NA"), store, table).first()
    assert (first.start_lat, first.end_lat, first.start_station_name, first.ride_id) == (40.5, None, "NA", None)
    with pytest.raises(Exception, match="does not fit start_lat"):
        load_raw_trips(spark, listing(spark, start_lat="NA"), store, table)
    assert spark.read.parquet(table).collect() == [first]
    assert load_raw_trips(spark, listing(spark, start_lat="41"), store, table).first().start_lat == 41.0
