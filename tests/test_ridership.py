"""Forecasts and weather-adjusted months: their rules on small rows, their errors on the tables."""

from __future__ import annotations

import datetime as dt

import pytest

from pedalflow.operators import ridership as R
from pedalflow.plans import jobs
from pedalflow.plans.layers import Layers

DAY = dt.timedelta(days=1)


def test_dates_without_trips_count_as_zero(spark):
    daily = spark.createDataFrame([(dt.date(2024, 1, 1), 5), (dt.date(2024, 1, 1), 2), (dt.date(2024, 1, 3), 4)],
                                  "trip_date date, num_trips long")
    assert [tuple(r) for r in R.trips_by_date(daily).orderBy("trip_date").collect()] == [
        (dt.date(2024, 1, 1), 7), (dt.date(2024, 1, 2), 0), (dt.date(2024, 1, 3), 4)]
    assert R.forecast_weeks(R.trips_by_date(daily.limit(0))).count() == 0


def test_forecast_uses_only_earlier_trips(spark):
    last = dt.date(2024, 6, 30)
    rows = [(last - i * DAY, 100 if i < 7 else 10) for i in range(60)]
    weeks = {r.trip_date: r for r in R.forecast_weeks(spark.createDataFrame(rows, "trip_date date, num_trips long")).collect()}
    assert len(weeks) == 53 * 7
    assert weeks[last].forecast_trips == pytest.approx(10) and weeks[last].trained_until == last - 7 * DAY
    assert weeks[last + DAY].actual_trips is None and weeks[last + DAY].forecast_trips > 10
    assert weeks[last - 363 * DAY].forecast_trips == 0


def test_forecast_beats_repeating_last_week(spark, sf001):
    weeks = jobs.ridership_forecast(spark, sf001).filter("actual_trips is not null")
    by_date = {r.trip_date: r.num_trips for r in R.trips_by_date(Layers(spark, sf001).daily).collect()}
    past = weeks.collect()
    assert len(past) == 364
    plain = sum(abs(r.actual_trips - by_date[r.trip_date - 7 * DAY]) for r in past) / len(past)
    assert R.mean_error(weeks, "actual_trips", "forecast_trips") <= 0.9 * plain


def test_weather_model_beats_other_years_mean(spark, sf001):
    months = jobs.weather_adjusted_ridership(spark, sf001)
    layers = Layers(spark, sf001)
    dates = R.dates_with_weather(R.trips_by_date(layers.daily), layers.weather)
    plain = R.months_against_expected(R.other_years_mean(dates))
    assert months.count() == plain.count()
    errors = [R.mean_error(m, "num_trips", "expected_trips") for m in (months, plain)]
    assert errors[0] <= 0.8 * errors[1], errors
