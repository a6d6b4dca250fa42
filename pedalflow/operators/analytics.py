"""Analytics over the serving table (daily trips joined to weather).

Every function takes a DataFrame with the serving columns (usually the output of
``slice_daily``) and returns a lazy DataFrame; nothing is collected.  Rules
that differ from Spark's defaults are explicit here:

* grouping by rider type leaves out NULL rider types,
* temperature bands are right-closed,
* divisions by zero give NULL (or the documented fallback), never an error.

The serving table is one row per day, system and rider type, so all of these
work on thousands of rows whatever the number of trips behind them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Temperature bands, right-closed (lower edge excluded, upper edge included),
# in °F: (label, lower edge, upper edge).  32 is freezing and 80 is 65-80F.
TEMPERATURE_BANDS = [
    ("<32F (freezing)", -100.0, 32.0),
    ("32-50F", 32.0, 50.0),
    ("50-65F", 50.0, 65.0),
    ("65-80F", 65.0, 80.0),
    ("80F+", 80.0, 200.0),
]
DAY_TYPES = ["Dry", "Rainy", "Snowy"]
ROLLING_ROWS = 28
ROLLING_MIN_ROWS = 7
# Floor of the coldest band's casual share when dividing by it, in percent.
COLD_SHARE_FLOOR_PCT = 0.1


def slice_daily(serving: DataFrame, start_date: dt.date | str | None = None,
                end_date: dt.date | str | None = None, systems: Sequence[str] | None = None,
                rider_types: Sequence[str] | None = None) -> DataFrame:
    """Rows with ``start_date <= trip_date <= end_date``, ``system`` in
    ``systems`` and ``member_casual`` in ``rider_types``.

    Omitted parameters mean everything present: the full date range and every
    non-NULL system and rider type.  A row with a NULL system or rider type is
    never selected, and an empty list selects nothing.  Matching is exact.
    """
    cond = F.lit(True)
    if start_date is not None:
        cond = cond & (F.col("trip_date") >= F.lit(start_date).cast("date"))
    if end_date is not None:
        cond = cond & (F.col("trip_date") <= F.lit(end_date).cast("date"))
    for col, chosen in (("system", systems), ("member_casual", rider_types)):
        if chosen is None:
            cond = cond & F.col(col).isNotNull()
        elif len(chosen) == 0:
            cond = cond & F.lit(False)
        else:
            cond = cond & F.col(col).isin(list(chosen))
    return serving.filter(cond)


def _kpi_columns(known: Column | None = None) -> list[Column]:
    """Headline aggregates; with ``known`` only rows where it holds count."""
    def only(c: Column) -> Column:
        return c if known is None else F.when(known, c)

    total = F.coalesce(F.sum(only(F.col("num_trips"))), F.lit(0)).cast("long")
    days = F.count_distinct(only(F.col("trip_date")))

    def weighted(col: str) -> Column:
        num = F.coalesce(F.sum(only(F.col(col) * F.col("num_trips"))), F.lit(0.0))
        return F.coalesce(F.try_divide(num, total.cast("double")), F.lit(0.0))

    return [
        total.alias("total_trips"),
        days.alias("num_days"),
        F.coalesce(F.try_divide(total.cast("double"), days.cast("double")), F.lit(0.0)).alias("avg_daily_trips"),
        weighted("avg_trip_duration_minutes").alias("avg_duration_min"),
        weighted("avg_distance_km_straight_line").alias("avg_distance_km"),
    ]


def kpis(sliced: DataFrame) -> DataFrame:
    """One row of headline figures.  Means are weighted by trips and divided by
    all trips, so a group with an unknown mean pulls the figure down.  Empty
    input gives one row of zeros."""
    return sliced.agg(*_kpi_columns())


def kpis_by_system(serving: DataFrame) -> DataFrame:
    """The headline figures of each system's default slice (all dates, every
    known rider type), in one aggregation: rows of unknown rider type only
    make their system present, so such a system gets the empty slice's zeros."""
    return serving.filter(F.col("system").isNotNull()).groupBy("system").agg(
        *_kpi_columns(known=F.col("member_casual").isNotNull()))


def daily_totals(sliced: DataFrame) -> DataFrame:
    """Trips per day over every system and rider type of the slice."""
    return sliced.groupBy("trip_date").agg(F.sum("num_trips").cast("long").alias("num_trips"))


def rolling_trend(sliced: DataFrame, rows: int = ROLLING_ROWS, min_rows: int = ROLLING_MIN_ROWS) -> DataFrame:
    """Daily totals with a trailing mean over the current and up to ``rows - 1``
    previous rows (rows, not calendar days), NULL until ``min_rows`` are in the
    window.  The window has no partition key and runs in one task; its input is
    one row per calendar day, which the calendar bounds, not the trip volume."""
    w = Window.orderBy("trip_date").rowsBetween(-(rows - 1), Window.currentRow)
    return daily_totals(sliced).select(
        "trip_date", "num_trips",
        F.when(F.count("num_trips").over(w) >= min_rows, F.avg("num_trips").over(w)).alias("rolling_28d"),
    )


def temperature_points(sliced: DataFrame) -> DataFrame:
    """Rows with a known temperature as (temperature, trips, rider type) points."""
    return sliced.filter(F.col("tavg_f").isNotNull()).select(
        "trip_date", "system", "member_casual", "tavg_f", "num_trips"
    )


def temperature_correlation(sliced: DataFrame) -> DataFrame:
    """Pearson r of temperature and trips per rider type, one point per row.

    NULL with fewer than two points or a constant variable (Spark's ``corr``
    would raise on the zero divisor under ANSI mode)."""
    pts = temperature_points(sliced).filter(F.col("member_casual").isNotNull())
    x, y = F.col("tavg_f"), F.col("num_trips").cast("double")
    denom = F.stddev_samp(x) * F.stddev_samp(y)
    r = F.when((F.count(F.lit(1)) >= 2) & (denom > 0), F.covar_samp(x, y) / denom)
    return pts.groupBy("member_casual").agg(
        r.alias("r"), F.count(F.lit(1)).alias("num_points")
    )


def band_of(t: Column) -> tuple[Column, Column]:
    """(label, order) of a temperature under the right-closed bands; NULL when
    the temperature is NULL or outside them."""
    label, order = None, None
    for i, (name, lo, hi) in enumerate(TEMPERATURE_BANDS, start=1):
        hit = (t > lo) & (t <= hi)
        label = F.when(hit, F.lit(name)) if label is None else label.when(hit, F.lit(name))
        order = F.when(hit, F.lit(i)) if order is None else order.when(hit, F.lit(i))
    return label, order


def temperature_band(sliced: DataFrame) -> DataFrame:
    """Slice rows with a temperature inside the bands, with band label and order."""
    label, order = band_of(F.col("tavg_f"))
    return (
        temperature_points(sliced)
        .withColumns({"temp_band": label, "band_order": order.cast("int")})
        .filter(F.col("temp_band").isNotNull())
    )


def share_by_band(sliced: DataFrame) -> DataFrame:
    """Trips per observed (band, rider type) and the rider type's percentage of
    the band's trips (NULL when the band has none)."""
    per_pair = (
        temperature_band(sliced).filter(F.col("member_casual").isNotNull())
        .groupBy("temp_band", "band_order", "member_casual")
        .agg(F.sum("num_trips").cast("long").alias("num_trips"))
    )
    band_total = F.sum("num_trips").over(Window.partitionBy("temp_band"))
    return per_pair.withColumn(
        "pct", F.try_divide(F.col("num_trips").cast("double"), band_total.cast("double")) * 100.0
    ).select("temp_band", "band_order", "member_casual", "num_trips", "pct")


def day_type(sliced: DataFrame) -> DataFrame:
    """Label rows Snowy, else Rainy, else Dry; rows with an unknown flag are
    dropped (so a snowy day with unknown precipitation is left out)."""
    return sliced.filter(F.col("is_rainy").isNotNull() & F.col("is_snowy").isNotNull()).select(
        "trip_date", "system", "member_casual", "num_trips",
        F.when(F.col("is_snowy"), F.lit("Snowy")).when(F.col("is_rainy"), F.lit("Rainy"))
        .otherwise(F.lit("Dry")).alias("day_type"),
    )


def _day_type_pairs(sliced: DataFrame) -> DataFrame:
    return (
        day_type(sliced).filter(F.col("member_casual").isNotNull())
        .groupBy("day_type", "member_casual")
        .agg(F.count_distinct("trip_date").alias("num_days"),
             F.sum("num_trips").cast("long").alias("num_trips"))
    )


def day_type_calendar(sliced: DataFrame) -> DataFrame:
    """Distinct days and trips of each observed (day type, rider type)."""
    return _day_type_pairs(sliced).select("day_type", "member_casual", "num_days", "num_trips")


def avg_by_day_type(sliced: DataFrame) -> DataFrame:
    """Trips per day of each (day type, rider type): the pair's trips divided by
    the pair's own distinct dates."""
    return _day_type_pairs(sliced).select(
        "day_type", "member_casual",
        (F.col("num_trips").cast("double") / F.col("num_days").cast("double")).alias("avg_trips"),
    )


def snow_drop(sliced: DataFrame) -> DataFrame:
    """Per rider type with both a Dry and a Snowy average and a positive Dry
    average: the percentage drop on snowy days (negative if busier)."""
    avg = avg_by_day_type(sliced)
    wide = avg.groupBy("member_casual").agg(
        F.max(F.when(F.col("day_type") == "Dry", F.col("avg_trips"))).alias("dry_avg"),
        F.max(F.when(F.col("day_type") == "Snowy", F.col("avg_trips"))).alias("snowy_avg"),
    )
    return wide.filter(
        F.col("dry_avg").isNotNull() & F.col("snowy_avg").isNotNull() & (F.col("dry_avg") > 0)
    ).select(
        "member_casual", "dry_avg", "snowy_avg",
        ((F.lit(1.0) - F.col("snowy_avg") / F.col("dry_avg")) * 100.0).alias("snow_drop_pct"),
    )


def hot_cold_share_ratio(sliced: DataFrame, rider: str = "casual") -> DataFrame:
    """How many times larger the rider type's share is in the hottest band than
    in the coldest; one row only when both shares exist."""
    share = share_by_band(sliced).filter(F.col("member_casual") == rider)
    n_bands = len(TEMPERATURE_BANDS)
    one = share.agg(
        F.max(F.when(F.col("band_order") == 1, F.col("pct"))).alias("cold_pct"),
        F.max(F.when(F.col("band_order") == n_bands, F.col("pct"))).alias("hot_pct"),
    ).filter(F.col("cold_pct").isNotNull() & F.col("hot_pct").isNotNull())
    return one.withColumn(
        "ratio", F.col("hot_pct") / F.greatest(F.col("cold_pct"), F.lit(COLD_SHARE_FLOOR_PCT))
    )


def monthly_totals(sliced: DataFrame) -> DataFrame:
    """Trips per calendar month present in the slice."""
    return (
        sliced.groupBy(F.trunc("trip_date", "month").alias("month_start"))
        .agg(F.sum("num_trips").cast("long").alias("num_trips"))
        .select("month_start", F.month("month_start").alias("month_num"), "num_trips")
    )


def seasonal_baseline(sliced: DataFrame) -> DataFrame:
    """Each month against the mean of all months of the same calendar month in
    the slice (itself included; absent years are not zero-filled)."""
    expected = F.avg("num_trips").over(Window.partitionBy("month_num"))
    return monthly_totals(sliced).select(
        F.date_format("month_start", "yyyy-MM").alias("month"),
        F.col("month_start").alias("trip_date"),
        "month_num", "num_trips",
        expected.alias("expected"),
    ).withColumn(
        "pct_diff",
        F.try_divide(F.col("num_trips") - F.col("expected"), F.col("expected")) * 100.0,
    )


def peak_and_trough(sliced: DataFrame) -> DataFrame:
    """Busiest and quietest day (earliest on ties) and their ratio, with the
    trough floored at one trip; no row for an empty slice."""
    daily = daily_totals(sliced)
    n, d = F.col("num_trips"), F.col("trip_date")
    return daily.agg(
        F.min_by(d, F.struct(-n, d)).alias("peak_date"),
        F.max(n).alias("peak_trips"),
        F.min_by(d, F.struct(n, d)).alias("trough_date"),
        F.min(n).alias("trough_trips"),
    ).filter(F.col("peak_date").isNotNull()).withColumn(
        "ratio", F.col("peak_trips").cast("double") / F.greatest(F.col("trough_trips"), F.lit(1)).cast("double")
    )


def extreme_months(sliced: DataFrame) -> DataFrame:
    """The months furthest below (``worst``) and above (``best``) their seasonal
    baseline, earliest on ties, labelled like ``July 2020``."""
    base = seasonal_baseline(sliced).filter(F.col("pct_diff").isNotNull())
    row = F.struct(
        F.col("month"), F.date_format("trip_date", "MMMM yyyy").alias("label"),
        F.col("num_trips"), F.col("expected"), F.col("pct_diff"),
    )
    two = base.agg(
        F.min_by(row, F.struct(F.col("pct_diff"), F.col("month"))).alias("worst"),
        F.min_by(row, F.struct(-F.col("pct_diff"), F.col("month"))).alias("best"),
    )
    return two.select(F.inline(F.array(
        F.struct(F.lit("worst").alias("which"), F.col("worst.*")),
        F.struct(F.lit("best").alias("which"), F.col("best.*")),
    ))).filter(F.col("month").isNotNull())


def dashboard_page(sliced: DataFrame) -> DataFrame:
    """Everything the dashboard plots for a slice, one row per value: the chart, the
    series, where the value stands on the x axis (a label or a number), and the value.
    Unknown values are left out, and an empty slice gives no rows."""

    def chart(name: str, points: DataFrame) -> DataFrame:
        present = {c: F.col(c) if c in points.columns else F.lit(None) for c in ("x_label", "x_number")}
        return points.select(F.lit(name).alias("chart"), "series", present["x_label"].cast("string").alias("x_label"),
                             present["x_number"].cast("double").alias("x_number"), F.col("value").cast("double").alias("value"))

    def lines(points: DataFrame, x_label: Column | None, names: list[str]) -> DataFrame:
        labels = [] if x_label is None else [x_label.alias("x_label")]
        return points.select(*labels, F.inline(F.array(*[
            F.struct(F.lit(n).alias("series"), F.col(n).cast("double").alias("value")) for n in names])))

    rider = F.col("member_casual").alias("series")
    figures = kpis(sliced)
    charts = [
        chart("kpis", lines(figures.filter(F.col("num_days") > 0), None, figures.columns)),
        chart("trend", lines(rolling_trend(sliced), F.date_format("trip_date", "yyyy-MM-dd"), ["num_trips", "rolling_28d"])),
        chart("temperature", temperature_points(sliced).select(
            rider, F.col("tavg_f").alias("x_number"), F.col("num_trips").alias("value"))),
        chart("share", share_by_band(sliced).select(
            rider, F.col("temp_band").alias("x_label"), F.col("pct").alias("value"))),
        chart("day_type", avg_by_day_type(sliced).select(
            rider, F.col("day_type").alias("x_label"), F.col("avg_trips").alias("value"))),
        chart("baseline", lines(seasonal_baseline(sliced), F.col("month"), ["num_trips", "expected"])),
    ]
    page = charts[0]
    for other in charts[1:]:
        page = page.unionByName(other)
    return page.filter(F.col("value").isNotNull())


def filter_domains(serving: DataFrame) -> DataFrame:
    """Date range and the sorted distinct non-NULL systems and rider types.
    Both lists are bounded by the handful of codes the feed uses."""
    return serving.agg(
        F.min("trip_date").alias("min_date"),
        F.max("trip_date").alias("max_date"),
        F.sort_array(F.collect_set("system")).alias("systems"),
        F.sort_array(F.collect_set("member_casual")).alias("rider_types"),
    )


def one_row(*frames: DataFrame) -> DataFrame:
    """Merge one-row results with disjoint columns into a single row, without a
    join: stack them and keep each column's one non-NULL value."""
    stacked = frames[0]
    for f in frames[1:]:
        stacked = stacked.unionByName(f, allowMissingColumns=True)
    cols = []
    for f in frames:
        cols.extend(f.columns)
    return stacked.agg(*[F.first(c, ignorenulls=True).alias(c) for c in cols])


def dashboard_findings(sliced: DataFrame) -> DataFrame:
    """The dashboard's headline findings over a slice, as one row."""
    k = kpis(sliced).select("total_trips")
    pt = peak_and_trough(sliced).select("peak_date", "trough_date", F.col("ratio").alias("peak_trough_ratio"))
    hc = hot_cold_share_ratio(sliced).select(F.col("ratio").alias("casual_hot_cold_ratio"))
    sd = snow_drop(sliced).groupBy().agg(
        F.max(F.when(F.col("member_casual") == "member", F.col("snow_drop_pct"))).alias("member_snow_drop_pct"),
        F.max(F.when(F.col("member_casual") == "casual", F.col("snow_drop_pct"))).alias("casual_snow_drop_pct"),
    )
    em = extreme_months(sliced).groupBy().agg(
        F.max(F.when(F.col("which") == "worst", F.col("label"))).alias("worst_month"),
        F.max(F.when(F.col("which") == "best", F.col("label"))).alias("best_month"),
    )
    return one_row(k, pt, hc, sd, em)
