"""Stations and bikes: what is where, and how many are needed.

Bikes are counted by their changes: a trip takes one at its start and gives one back
at its end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalflow.functions import strip_edges, wall_clock_micros
from pedalflow.functions.numeric import known_position
from pedalflow.functions.timestamps import WHITE_SPACE


def station_key(name: Column) -> Column:
    """A station name without differences in case and white space."""
    return F.regexp_replace(F.lower(strip_edges(name)), f"[{WHITE_SPACE}]+", " ")


def station_mentions(trips: DataFrame) -> DataFrame:
    """Two rows per cleaned trip, its start and its end, where the station has a name:
    (system, trip_date, name, id, lat, lng, at, is_start)."""

    def end(side: str, at: str) -> Column:
        return F.struct(F.col(f"{side}_station_name").alias("name"), F.col(f"{side}_station_id").alias("id"),
                        F.col(f"{side}_lat").alias("lat"), F.col(f"{side}_lng").alias("lng"),
                        F.col(at).alias("at"), F.lit(side == "start").alias("is_start"))

    both = trips.select("system", "trip_date", F.inline(F.array(end("start", "started_at"), end("end", "ended_at"))))
    return both.filter(F.col("name").isNotNull())


def daily_mentions(trips: DataFrame) -> DataFrame:
    """Station mentions counted per day, spelling and id: all that the directory needs,
    in as many rows as there are stations and days."""
    known = known_position(F.col("lat"), F.col("lng"))
    return (
        station_mentions(trips).groupBy("system", station_key(F.col("name")).alias("station_key"), "name", "id", "trip_date")
        .agg(F.count_if("is_start").alias("starts"), F.count_if(~F.col("is_start")).alias("ends"),
             F.count_if(known).alias("positions"), F.sum(F.when(known, F.col("lat"))).alias("lat"),
             F.sum(F.when(known, F.col("lng"))).alias("lng"))
    )


def station_directory(mentions: DataFrame) -> DataFrame:
    """One row per station from ``daily_mentions``: its most frequent spelling, every id
    it had, the id in use on the latest day that has one, and its mean position."""
    station = ["system", "station_key"]
    count = F.sum(F.col("starts") + F.col("ends"))
    names = (mentions.groupBy(*station, "name").agg(count.alias("n")).groupBy(*station)
             .agg(F.min(F.struct(-F.col("n"), "name"))["name"].alias("name")))
    ids = (mentions.filter(F.col("id").isNotNull()).groupBy(*station, "id", "trip_date").agg(count.alias("n"))
           .groupBy(*station).agg(
               F.min(F.struct(-F.unix_date("trip_date"), -F.col("n"), "id"))["id"].alias("current_id"),
               F.sort_array(F.collect_set("id")).alias("ids")))
    totals = mentions.groupBy(*station).agg(
        F.sum("starts").alias("num_starts"), F.sum("ends").alias("num_ends"),
        F.min("trip_date").alias("first_date"), F.max("trip_date").alias("last_date"),
        F.try_divide(F.sum("lat"), F.sum("positions")).alias("lat"),
        F.try_divide(F.sum("lng"), F.sum("positions")).alias("lng"))
    return totals.join(names, station).join(ids, station, "left").select(
        *station, "name", "current_id", F.coalesce("ids", F.array().cast("array<string>")).alias("ids"),
        "num_starts", "num_ends", "first_date", "last_date", "lat", "lng")


def station_bike_need(trips: DataFrame) -> DataFrame:
    """Per day and station: departures, arrivals, and the bikes it must hold at midnight
    so that no departure finds it empty.  Arrivals at the moment of a departure count first."""
    moves = (
        station_mentions(trips.filter(F.col("ended_at") >= F.col("started_at")))
        .groupBy(F.col("at").cast("date").alias("day"), "system", station_key(F.col("name")).alias("station_key"), "at")
        .agg(F.count_if("is_start").alias("departures"), F.count_if(~F.col("is_start")).alias("arrivals"))
    )
    station_day = ["day", "system", "station_key"]
    so_far = Window.partitionBy(*station_day).orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    return (
        moves.withColumn("missing", F.sum(F.col("departures") - F.col("arrivals")).over(so_far))
        .groupBy(*station_day).agg(
            F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals"),
            F.greatest(F.max("missing"), F.lit(0)).cast("long").alias("bikes_needed"))
    )


def bikes_in_use(trips: DataFrame) -> DataFrame:
    """Per calendar day and system with a bike in use: the most in use at once, the first
    moment of that, and the hours ridden.  A trip over midnight counts on each of its days."""

    def change(at: str, bikes: int) -> Column:
        return F.struct(F.col(at).alias("at"), F.lit(bikes).cast("long").alias("bikes"))

    day = F.col("at").cast("date")
    changes = (
        trips.filter(F.col("ended_at") > F.col("started_at"))
        .select("system", F.inline(F.array(change("started_at", 1), change("ended_at", -1))))
    )

    # Bikes still out at midnight are a change at the start of the next day, and of every
    # day up to the next with a change of its own.
    by_day = Window.partitionBy("system").orderBy("day")
    out = F.sum("bikes").over(by_day.rowsBetween(Window.unboundedPreceding, 0))
    overnight = (
        changes.groupBy("system", day.alias("day")).agg(F.sum("bikes").alias("bikes"))
        .select("system", "day", out.alias("bikes"), F.lead("day").over(by_day).alias("until"))
        .filter(F.col("bikes") > 0)
        .select("system", F.explode(F.sequence(F.date_add("day", 1), F.col("until")).cast("array<timestamp_ntz>")).alias("at"),
                "bikes")
    )

    within = Window.partitionBy("day", "system").orderBy("at")
    midnight, next_midnight = F.col("day").cast("timestamp_ntz"), F.date_add("day", 1).cast("timestamp_ntz")
    # Hardly any two changes share a moment, so adding those up beforehand would only hold them
    # all in memory.  Of changes at one moment, the last has the number of bikes after all.
    in_use = (
        changes.unionByName(overnight).withColumn("day", day)
        .withColumns({"bikes": F.sum("bikes").over(within.rowsBetween(Window.unboundedPreceding, 0)),
                      "until": F.coalesce(F.lead("at").over(within), next_midnight)})
        .filter(F.col("until") > F.col("at"))
    )
    peak = F.max(F.struct(F.col("bikes"), (midnight - F.col("at")).alias("before")))
    ridden = F.sum(F.col("bikes") * (wall_clock_micros(F.col("until")) - wall_clock_micros(F.col("at"))))
    return (
        in_use.groupBy("day", "system").agg(peak.alias("peak"), (ridden / F.lit(3.6e9)).alias("bike_hours"))
        .filter(F.col("peak.bikes") > 0)
        .select("day", "system", F.col("peak.bikes").alias("peak_bikes"),
                (midnight - F.col("peak.before")).alias("peak_at"), "bike_hours")
    )
