"""The table build as lazy layers over a folder of input tables.

``Layers`` exposes each stage of the build (raw, cleaned, daily, weather,
serving) as a DataFrame defined on the stored inputs, so a job that needs only
the daily table never plans the weather join, and Catalyst prunes each scan to
the columns the job uses.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from pedalflow.operators.analytics import slice_daily
from pedalflow.operators.trips import daily_summary, trips_unified
from pedalflow.operators.weather import join_weather, weather_flags
from pedalflow.sources.tables import read_peer_counts, read_raw_trips, read_weather


@dataclass
class Layers:
    spark: SparkSession
    folder: str
    exact_median: bool = True
    weather_unit: str = "F"

    @cached_property
    def raw(self) -> DataFrame:
        return read_raw_trips(self.spark, self.folder)

    @cached_property
    def cleaned(self) -> DataFrame:
        return trips_unified(self.raw)

    @cached_property
    def daily(self) -> DataFrame:
        return daily_summary(self.cleaned, exact_median=self.exact_median)

    @cached_property
    def weather_source(self) -> DataFrame:
        return read_weather(self.spark, self.folder)

    @cached_property
    def weather(self) -> DataFrame:
        return weather_flags(self.weather_source, unit=self.weather_unit)

    @cached_property
    def serving(self) -> DataFrame:
        return join_weather(self.daily, self.weather)

    @cached_property
    def default_slice(self) -> DataFrame:
        return slice_daily(self.serving)

    @cached_property
    def peer(self) -> DataFrame:
        return read_peer_counts(self.spark, self.folder)
