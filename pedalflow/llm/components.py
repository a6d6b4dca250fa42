"""Connected components of a graph of links, as Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalflow.llm.tables import store


def components(links: DataFrame) -> DataFrame:
    """``links`` (a, b) in any direction gives (id, component): the smallest id that
    each linked id can reach.

    Each round points every id at the smallest of its neighbours and itself, then
    replaces the links by those between what they point at, so the graph shrinks
    to nothing in a few rounds; the pointers are then followed back.  Minima
    combine before the shuffle, so an id with very many links is no burden.
    """
    both = lambda x: x.select("a", "b").union(x.select(F.col("b").alias("a"), F.col("a").alias("b")))
    links = store(links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    rounds = []
    while not links.isEmpty():
        # An id that is its neighbours' smallest stays; all others follow theirs.
        pointers = store(both(links).groupBy("a").agg(F.min("b").alias("b")).select(
            F.col("a").alias("id"), F.least("a", "b").alias("to")), "pointers")
        rounds.append(pointers)
        lead = lambda x, end: x.join(pointers.withColumnRenamed("id", end), end).drop(end).withColumnRenamed("to", end)
        moved = lead(lead(links, "a"), "b").filter("a != b")
        links = store(moved.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    if not rounds:
        return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
    result = rounds.pop()
    while rounds:
        later = result.select(F.col("id").alias("to"), F.col("component" if "component" in result.columns else "to").alias("component"))
        result = rounds.pop().join(later, "to", "left").select("id", F.coalesce("component", "to").alias("component"))
    return result.select("id", F.col(result.columns[-1]).alias("component"))
