"""Weather conforming, rain and snow flags, and the join onto the daily table.

The weather source has one row per day of history (thousands of rows, growing
with the calendar, not with trips), so the join is planned as a broadcast hash
join by Spark's own size estimate; the daily table is never shuffled for it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalflow.functions import nan_to_null
from pedalflow.schemas import DAILY_COLUMNS, SERVING_COLUMNS

# Measurable precipitation, inches; a trace (0.005) is below it.
RAIN_THRESHOLD_IN = 0.01
# Snowfall that counts as a snowy day, inches.
SNOW_THRESHOLD_IN = 0.1

# Source column -> unit-named column.  Temperatures are Fahrenheit unless the
# source is declared Celsius; precipitation and snowfall are inches.
WEATHER_COLUMN_MAP = {
    "tavg": "tavg_f",
    "tmax": "tmax_f",
    "tmin": "tmin_f",
    "prcp": "prcp_in",
    "snow": "snow_in",
}
_TEMPERATURES = ("tavg", "tmax", "tmin")


def _temperature(c: Column, unit: str) -> Column:
    v = nan_to_null(c)
    if unit.upper() == "C":
        return v * 9.0 / 5.0 + 32.0
    if unit.upper() != "F":
        raise ValueError(f"temperature unit must be 'F' or 'C', not {unit!r}")
    return v


def weather_flags(weather: DataFrame, unit: str = "F", date_col: str = "date",
                  column_map: dict[str, str] | None = None) -> DataFrame:
    """One row per weather row (repeated dates kept), conformed to unit-named
    columns with ``is_rainy`` and ``is_snowy``.

    NaN is read as NULL.  ``is_rainy`` is NULL when precipitation is unknown;
    unknown snowfall counts as none, so ``is_snowy`` is never NULL here.
    """
    names = WEATHER_COLUMN_MAP if column_map is None else column_map
    cols = {names[src]: (_temperature(F.col(src), unit) if src in _TEMPERATURES else nan_to_null(F.col(src)))
            for src in names}
    conformed = weather.select(F.col(date_col).alias("w_date"), *[v.alias(k) for k, v in cols.items()])
    return conformed.withColumns({
        "is_rainy": F.col("prcp_in") >= RAIN_THRESHOLD_IN,
        "is_snowy": F.coalesce(F.col("snow_in"), F.lit(0.0)) >= SNOW_THRESHOLD_IN,
    })


def join_weather(daily: DataFrame, flagged_weather: DataFrame) -> DataFrame:
    """Left join of the daily table to conformed weather on date.

    Every daily row survives; a date with no weather keeps its trips and gets
    NULL in all seven weather columns (so both flags are NULL there).  A date
    reported twice by the weather source multiplies its daily rows.
    """
    joined = daily.select(*DAILY_COLUMNS).join(
        flagged_weather, F.col("trip_date") == F.col("w_date"), "left"
    )
    return joined.select(*SERVING_COLUMNS)


def inspect_columns(weather: DataFrame) -> DataFrame:
    """The table's columns in order with their SQL type names, as rows."""
    spark = weather.sparkSession
    rows = [(i + 1, f.name, f.dataType.simpleString().upper()) for i, f in enumerate(weather.schema.fields)]
    return spark.createDataFrame(rows, "ordinal_position int, column_name string, data_type string")


def earliest_rows(weather: DataFrame, n: int = 5, date_col: str = "date") -> DataFrame:
    """The ``n`` earliest rows by date, for a first look at values and units."""
    return weather.orderBy(F.col(date_col).asc_nulls_last()).limit(n)


def duplicate_dates(weather: DataFrame, date_col: str = "date") -> DataFrame:
    """Dates reported more than once, with their row count and the number of
    distinct rows among them (NULLs equal, NaN equal to NaN, as grouping
    compares them)."""
    cols = weather.columns
    per_row = weather.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    return (
        per_row.groupBy(F.col(date_col).alias("date"))
        .agg(F.sum("copies").alias("num_rows"), F.count(F.lit(1)).alias("distinct_rows"))
        .filter(F.col("num_rows") > 1)
    )
