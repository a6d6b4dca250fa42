"""Results that must not depend on how the input is split or on the session
zone, and counts that must reconcile between layers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pedalflow.operators import analytics as A
from pedalflow.operators.quality import stage_row_counts
from pedalflow.operators.trips import daily_summary, trips_unified
from pedalflow.plans.layers import Layers
from pedalflow.sources.tables import read_raw_trips
from tests.conftest import assert_same_rows, rows_of_spark


@pytest.fixture(scope="module")
def baseline(spark, sf001):
    return rows_of_spark(daily_summary(trips_unified(read_raw_trips(spark, sf001))))


@pytest.mark.parametrize("parts", [1, 7])
def test_daily_independent_of_partitioning(spark, sf001, baseline, parts):
    raw = read_raw_trips(spark, sf001).repartition(parts)
    assert_same_rows(rows_of_spark(daily_summary(trips_unified(raw))), baseline)


@pytest.mark.parametrize("zone", ["America/New_York", "Asia/Kolkata"])
def test_daily_independent_of_session_zone(spark, sf001, baseline, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        got = rows_of_spark(daily_summary(trips_unified(read_raw_trips(spark, sf001))))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert_same_rows(got, baseline)


def test_layer_counts_reconcile(spark, sf001):
    layers = Layers(spark, sf001)
    raw, cleaned = layers.raw.count(), layers.cleaned.count()
    daily_trips = layers.daily.agg(F.sum("num_trips")).first()[0]
    assert daily_trips == cleaned <= raw
    stages = {r.stage: r for r in stage_row_counts(layers.raw, layers.cleaned, layers.daily).collect()}
    assert stages["raw"].num_rows == raw and stages["cleaned"].num_rows == cleaned
    assert stages["cleaned"].lost_rows == raw - cleaned


def test_shares_sum_to_100(spark, sf001):
    share = A.share_by_band(Layers(spark, sf001).default_slice)
    for r in share.groupBy("temp_band").agg(F.sum("pct").alias("s")).collect():
        assert r.s == pytest.approx(100.0)


def test_weather_join_keeps_every_daily_row(spark, sf001):
    layers = Layers(spark, sf001)
    left = layers.daily.select("trip_date", "system", "member_casual").distinct().count()
    joined = layers.serving.select("trip_date", "system", "member_casual").distinct().count()
    assert left == joined
