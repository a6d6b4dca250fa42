"""Where riders and staff take bikes: places without a station, moves between rides, and
stations that casual riders set out from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalflow.functions import EARTH_RADIUS_KM, haversine_km
from pedalflow.functions.numeric import known_position
from pedalflow.operators.analytics import TEMPERATURE_BANDS, band_of
from pedalflow.operators.fleet import station_key
from pedalflow.plans.storage import materialize

#: Cells around the Earth, per search for the nearest station: from about a kilometre wide
#: to a quarter of the globe, and at last a single one.
CELLS_AROUND = (2**15, 2**12, 2**9, 2**6, 2**2, 1)


def off_station_ends(trips: DataFrame) -> DataFrame:
    """Trip starts and ends without a station name but with a known position, counted per
    exact position: (system, lat, lng, num_starts, num_ends)."""

    def end(side: str) -> Column:
        return F.struct(F.col(f"{side}_station_name").alias("name"), F.col(f"{side}_lat").alias("lat"),
                        F.col(f"{side}_lng").alias("lng"), F.lit(side == "start").alias("is_start"))

    ends = trips.select("system", F.inline(F.array(end("start"), end("end"))))
    return ends.filter(F.col("name").isNull() & known_position(F.col("lat"), F.col("lng"))).groupBy("system", "lat", "lng").agg(
        F.count_if("is_start").alias("num_starts"), F.count_if(~F.col("is_start")).alias("num_ends"))


def _cell(around: int) -> tuple[Column, Column]:
    """Row and column of a position's cell, with so many cells around the Earth."""
    size = 360.0 / around
    return (F.floor((F.col("lat") + 90.0) / size).cast("int").alias("row"),
            F.pmod(F.floor((F.col("lng") + 180.0) / size), F.lit(around)).cast("int").alias("column"))


def nearest_stations(places: DataFrame, stations: DataFrame) -> DataFrame:
    """``places`` (system, lat, lng) with ``nearest_station`` and ``distance_m`` of the
    nearest of ``stations`` (system, station_key, lat, lng), the first key among equals.

    Places look in their own grid cell and the ones around it.  What is found counts if no
    station outside can be nearer; the rest looks again in larger cells.  So places meet
    the few stations around them, and only the most remote ones meet all."""
    stations = materialize(stations.filter("lat is not null and lng is not null").select(
        "system", "station_key", F.col("lat").alias("station_lat"), F.col("lng").alias("station_lng"), "lat", "lng"), "stations")
    left, found = materialize(places.select("system", "lat", "lng"), "places"), None
    best = F.min(F.struct("km", "station_key"))
    for around in CELLS_AROUND:
        row, column = _cell(around)
        in_cells = stations.select("system", "station_key", "station_lat", "station_lng", row, column)
        if around == 1:
            near, safe_km = left.join(in_cells.drop("row", "column"), "system"), F.lit(float("inf"))
        else:
            steps = F.array(*map(F.lit, (-1, 0, 1)))
            looked = left.select("*", row, column).withColumn("row", F.explode(F.transform(steps, lambda d: F.col("row") + d)))
            looked = looked.withColumn("column", F.explode(F.array_distinct(F.transform(steps, lambda d: F.pmod(F.col("column") + d, F.lit(around))))))
            near = looked.join(in_cells, ["system", "row", "column"])
            # The way from a position to the meridian one cell's width away.
            safe_km = EARTH_RADIUS_KM * F.asin(F.cos(F.radians("lat")) * F.sin(F.radians(F.lit(min(360.0 / around, 90.0)))))
        km = haversine_km(F.col("lat"), F.col("lng"), F.col("station_lat"), F.col("station_lng"))
        sure = materialize(near.withColumn("km", km).filter("km is not null").groupBy("system", "lat", "lng").agg(best.alias("best"))
                           .filter(F.col("best.km") < safe_km), "nearest")
        found = sure if found is None else found.unionByName(sure)
        left = materialize(left.join(sure, ["system", "lat", "lng"], "left_anti"), "places")
        if left.isEmpty():
            break
    return places.join(found, ["system", "lat", "lng"], "left").select(
        *places.columns, F.col("best.station_key").alias("nearest_station"), F.round(F.col("best.km") * 1000).cast("long").alias("distance_m"))


def rebalancing_moves(trips: DataFrame) -> DataFrame:
    """Bikes carried from and to each station per month, from ``trips`` without repeats: a
    bike that starts a ride at another station than its last one ended at was moved."""
    start, end = station_key(F.col("start_station_name")), station_key(F.col("end_station_name"))
    rides = trips.filter("bikeid is not null").select("system", "bikeid", "started_at", "ended_at", start.alias("start"), end.alias("end"))
    order = Window.partitionBy("system", "bikeid").orderBy("started_at", "ended_at", "start", "end")
    moves = rides.withColumn("left_at", F.lag("end").over(order)).filter("left_at != start")

    def station(key: str, away: int) -> Column:
        return F.struct(F.col(key).alias("station_key"), F.lit(away).alias("away"))

    return (
        moves.select(F.date_format("started_at", "yyyy-MM").alias("month"), "system",
                     F.inline(F.array(station("left_at", 1), station("start", 0))))
        .groupBy("month", "system", "station_key")
        .agg(F.count_if(F.col("away") == 1).alias("taken_away"), F.count_if(F.col("away") == 0).alias("brought"))
    )


def casual_ride_places(trips: DataFrame, stations: DataFrame, weather: DataFrame) -> DataFrame:
    """Casual rides a day from each station, by temperature band.

    A station's days of a band are the dates from its first to its last use with one
    weather report whose temperature lies in the band, with or without trips."""
    band, _ = band_of(F.col("tavg_f"))
    dates = weather.groupBy("w_date").agg(F.count(F.lit(1)).alias("n"), F.first("tavg_f").alias("tavg_f")).filter("n = 1").select(
        F.col("w_date").alias("trip_date"), band.alias("temp_band")).filter("temp_band is not null")

    # Days of each band up to every date of the calendar, so that a station's are a difference.
    calendar = stations.agg(F.min("first_date").alias("first"), F.max("last_date").alias("last")).filter("first is not null").select(
        F.explode(F.sequence(F.date_sub("first", 1), "last")).alias("day"))
    so_far = Window.partitionBy("temp_band").orderBy("day")
    bands = F.array(*[F.lit(name) for name, _, _ in TEMPERATURE_BANDS])
    counted = calendar.withColumn("temp_band", F.explode(bands)).join(
        dates.withColumn("one", F.lit(1)).withColumnRenamed("trip_date", "day"), ["day", "temp_band"], "left")
    days = materialize(counted.select("day", "temp_band", F.count("one").over(so_far).alias("days")), "band-days")
    station = ["system", "station_key"]
    until = stations.join(days, F.col("last_date") == F.col("day")).select(*station, "first_date", "temp_band", F.col("days").alias("until"))
    before = days.select(F.date_add("day", 1).alias("first_date"), "temp_band", F.col("days").alias("before"))
    num_days = until.join(before, ["first_date", "temp_band"]).select(
        *station, "temp_band", (F.col("until") - F.col("before")).alias("num_days")).filter("num_days > 0")

    rides = (
        trips.filter("start_station_name is not null and member_casual is not null")
        .groupBy("system", station_key(F.col("start_station_name")).alias("station_key"), "trip_date")
        .agg(F.count(F.lit(1)).alias("num_trips"), F.count_if(F.col("member_casual") == "casual").alias("casual_trips"))
        .join(dates, "trip_date").groupBy(*station, "temp_band")
        .agg(F.sum("num_trips").alias("num_trips"), F.sum("casual_trips").alias("casual_trips"))
    )
    found = num_days.join(rides, [*station, "temp_band"], "left").fillna(0, ["num_trips", "casual_trips"])
    return found.select(
        *station, "temp_band", "num_days", "num_trips", "casual_trips",
        (F.col("casual_trips") / F.col("num_days")).alias("casual_per_day"),
        (F.try_divide(F.col("casual_trips"), F.col("num_trips")) * 100.0).alias("casual_pct"))
