"""Ridership forecasts, and months compared with what their weather would suggest.

Both start from trips per date, one row per calendar day.
"""

from __future__ import annotations

from functools import reduce
from itertools import accumulate

import pandas as pd
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAST_WEEKS = 52
# How many earlier weeks a forecast looks at, and how much less each further one counts.
LOOK_BACK_WEEKS = 8
WEEK_DECAY = 0.75
FOLDS = 10
# What one more stretch of steady ridership must save in squared differences, and its fewest months.
LEVEL_PENALTY = 0.25
LEAST_MONTHS = 12


def trips_by_date(daily: DataFrame) -> DataFrame:
    """Trips of every date from the first to the last in ``daily``, 0 where there are none."""
    found = daily.groupBy("trip_date").agg(F.sum("num_trips").alias("num_trips"))
    dates = found.agg(F.min("trip_date").alias("first"), F.max("trip_date").alias("last")).filter(
        "first is not null").select(F.explode(F.sequence("first", "last")).alias("trip_date"))
    return dates.join(found, "trip_date", "left").fillna(0, ["num_trips"])


def forecast_weeks(by_date: DataFrame) -> DataFrame:
    """A forecast for the week after the last date and for each of the 52 weeks before,
    made from trips before that week only.

    A date's forecast is the mean of the same weekday in the eight weeks before, recent
    weeks counting more; dates before the first are left out, and without any the
    forecast is 0."""
    weeks = by_date.agg(F.max("trip_date").alias("last")).filter("last is not null").select(
        F.explode(F.transform(F.sequence(F.lit(0), F.lit(PAST_WEEKS)),
                              lambda week: F.date_sub("last", 7 * week))).alias("trained_until"))
    dates = weeks.select("trained_until", F.explode(F.sequence(
        F.date_add("trained_until", 1), F.date_add("trained_until", 7))).alias("trip_date"))
    looked_at = dates.withColumn("back", F.explode(F.sequence(F.lit(1), F.lit(LOOK_BACK_WEEKS)))).withColumn(
        "earlier", F.date_sub("trip_date", 7 * F.col("back")))
    earlier = by_date.select(F.col("trip_date").alias("earlier"), F.col("num_trips").alias("trips"))
    weight = F.pow(F.lit(WEEK_DECAY), F.col("back"))
    forecast = looked_at.join(earlier, "earlier").groupBy("trip_date").agg(
        (F.sum(weight * F.col("trips")) / F.sum(weight)).alias("forecast_trips"))
    return dates.join(forecast, "trip_date", "left").join(by_date, "trip_date", "left").select(
        "trip_date", "trained_until", F.col("num_trips").alias("actual_trips"),
        F.coalesce("forecast_trips", F.lit(0.0)).alias("forecast_trips"))


def dates_with_weather(by_date: DataFrame, weather: DataFrame) -> DataFrame:
    """Dates whose weather was reported once, with temperature, rain and snow known."""
    once = weather.groupBy(F.col("w_date").alias("trip_date")).agg(
        F.count(F.lit(1)).alias("n"), *[F.first(c).alias(c) for c in ("tavg_f", "is_rainy", "is_snowy")])
    return by_date.join(once.filter("n = 1").drop("n").dropna(), "trip_date")


def expected_trips(dates: DataFrame) -> DataFrame:
    """Trips each date's weather, season, weekday and long-run growth lead one to expect.

    A linear model is fitted ten times, each time without a tenth of the months, and
    predicts just those, so that no month's own trips shape what is expected of it."""
    years = F.datediff("trip_date", F.lit("2013-01-01").cast("date")) / 365.25
    warmth, angle = F.col("tavg_f") / 50.0, 2 * F.pi() * F.dayofyear("trip_date") / 365.25
    effects = [F.lit(1.0), warmth, warmth * warmth, warmth * warmth * warmth, F.col("is_rainy").cast("double"),
               F.col("is_snowy").cast("double"), F.sin(angle), F.cos(angle),
               (F.dayofweek("trip_date") == 1).cast("double"), (F.dayofweek("trip_date") == 7).cast("double")]
    growth = [F.lit(1.0), years, years * years, years * years * years]
    # Every effect may grow with ridership; the curve of growth itself bends.
    columns = growth[1:] + effects[1:] + [effect * years for effect in effects[1:]]
    named = {f"x{i}": column for i, column in enumerate(columns)}
    month_number = F.year("trip_date") * 12 + F.month("trip_date")
    table = VectorAssembler(inputCols=list(named), outputCol="features").transform(
        dates.withColumns(named).withColumn("fold", month_number * 7 % FOLDS)).select(*dates.columns, "fold", "features")
    model = LinearRegression(labelCol="num_trips", predictionCol="expected", regParam=0.001, solver="normal")
    folds = []
    for fold in range(FOLDS):
        rest = table.filter(F.col("fold") != fold)
        if rest.isEmpty():  # one month alone has nothing to learn from
            return dates.withColumn("expected", F.lit(0.0))
        folds.append(model.fit(rest).transform(table.filter(F.col("fold") == fold)))
    return reduce(DataFrame.unionByName, folds).select(*dates.columns, F.greatest("expected", F.lit(0.0)).alias("expected"))


def months_against_expected(expected: DataFrame) -> DataFrame:
    """Each month's trips beside those expected, over the dates in ``expected``."""
    months = expected.groupBy(F.date_format("trip_date", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("num_days"), F.sum("num_trips").alias("num_trips"), F.sum("expected").alias("expected_trips"))
    return months.withColumn("pct_diff", F.try_divide(F.col("num_trips") - F.col("expected_trips"), F.col("expected_trips")) * 100)


def other_years_mean(dates: DataFrame) -> DataFrame:
    """``dates`` with the plainest expectation: the mean trips of the same calendar
    month in all other years."""
    month = dates.groupBy(F.year("trip_date").alias("y"), F.month("trip_date").alias("m")).agg(
        F.sum("num_trips").alias("trips"), F.count(F.lit(1)).alias("days"))
    every = month.groupBy("m").agg(F.sum("trips").alias("all_trips"), F.sum("days").alias("all_days"))
    mean = month.join(every, "m").select("y", "m", F.coalesce(F.try_divide(
        F.col("all_trips") - F.col("trips"), F.col("all_days") - F.col("days")), F.lit(0.0)).alias("expected"))
    return dates.withColumns({"y": F.year("trip_date"), "m": F.month("trip_date")}).join(mean, ["y", "m"]).drop("y", "m")


def mean_error(rows: DataFrame, actual: str, expected: str) -> float | None:
    """Mean absolute difference of two columns, over rows where both are known."""
    return rows.agg(F.avg(F.abs(F.col(actual) - F.col(expected)))).first()[0]


def steady_stretches(ratios: list[float], penalty: float = LEVEL_PENALTY, least: int = LEAST_MONTHS) -> list[tuple[int, int]]:
    """Divide a series into stretches of at least ``least`` values, (from, to) each, so that
    the squared differences from the stretches' means, plus ``penalty`` for each stretch,
    are smallest.  Among equal ones, fewer stretches win, then earlier shifts."""
    count = len(ratios)
    if count < 2 * least:
        return [(0, count)] if count else []
    sums, squares = ([0.0, *accumulate(x)] for x in (ratios, [r * r for r in ratios]))

    def cost(i: int, j: int) -> float:
        return squares[j] - squares[i] - (sums[j] - sums[i]) ** 2 / (j - i)

    # The best division of the first values, for each number of them; costs as good as equal count as equal.
    best: dict[int, tuple[float, int, tuple[int, ...]]] = {0: (0.0, 0, ())}
    for j in range(least, count + 1):
        best[j] = min((round(best[i][0] + cost(i, j) + penalty, 12), best[i][1] + 1, (*best[i][2], i)) for i in best if i <= j - least)
    starts = best[count][2]
    return [*zip(starts, (*starts[1:], count))]


def ridership_levels(months: DataFrame, penalty: float = LEVEL_PENALTY) -> DataFrame:
    """Stretches of steady ridership over ``months`` (month, num_trips, expected), seasons
    aside: each month counts as its share of what is expected for its season.  All months
    are one group, a row for each month of the calendar."""

    def divide(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("month")
        found = steady_stretches(rows.ratio.tolist(), penalty)
        return pd.DataFrame([(rows.month.iloc[i], rows.month.iloc[j - 1], j - i, rows.ratio.iloc[i:j].mean()) for i, j in found],
                            columns=["from_month", "to_month", "num_months", "level"])

    known = months.filter("expected != 0").select("month", (F.col("num_trips") / F.col("expected")).alias("ratio"))
    return known.groupBy().applyInPandas(divide, "from_month string, to_month string, num_months long, level double")
