"""Group texts whose sets of word shingles are alike, given a way to band them.

Signatures put texts that may be alike into common buckets; texts that meet in any
bucket form candidate groups, in which full sets confirm links.  How bands are
made and how a group is searched is up to the caller.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pedalflow.llm.components import components
from pedalflow.llm.grouping import groups
from pedalflow.llm.tables import store
from pedalflow.llm.text_hash import hash_words, mix, shingles, slices

U = np.uint64
GROUP_TEXTS = 4000

#: From shingle hashes and where each set begins: a hash for each set and band.
Bands = Callable[[np.ndarray, np.ndarray], np.ndarray]
#: From a group's shingle hashes and where each set begins: links that connect all
#: that are alike.
Links = Callable[[np.ndarray, np.ndarray], list[tuple[int, int]]]


def signatures(texts: DataFrame, words: int, bands: Bands) -> DataFrame:
    """Per row of ``texts`` (id, text): the set's size, a fingerprint of it, and its bands."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            hashes, at, _, _ = hash_words(batch.column("text"))
            values, at = shingles(hashes, at, words)
            counts = np.diff(at)
            some = counts > 0
            banded = bands(values, at)[some]
            sums = [np.concatenate([np.zeros(1, dtype=U), np.cumsum(mix(values ^ U(salt)))]) for salt in (1, 2)]
            prints = [pa.array((s[at[1:]] - s[at[:-1]]).view(np.int64), mask=~some) for s in sums]
            offsets = np.concatenate([[0], np.cumsum(some * banded.shape[1])]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                batch.column("id"), pa.array(counts.astype(np.int64)), *prints,
                pa.ListArray.from_arrays(offsets, banded.reshape(-1).view(np.int64))],
                ["id", "n_shingles", "print1", "print2", "bands"])

    return texts.select("id", "text").mapInArrow(
        sign, "id long, n_shingles long, print1 long, print2 long, bands array<long>")


def alike(values: np.ndarray, at: np.ndarray, i: int, others: np.ndarray, similarity: int) -> np.ndarray:
    """Those of ``others`` whose full sets are similar enough to that of ``i``."""
    mine = values[at[i]: at[i + 1]]
    theirs = [values[at[j]: at[j + 1]] for j in others]
    every, ends = np.concatenate(theirs), np.cumsum([len(x) for x in theirs])
    place = np.minimum(np.searchsorted(mine, every), len(mine) - 1)
    shared = np.diff(np.concatenate([[0], np.cumsum(mine[place] == every)[ends - 1]]))
    return others[100 * shared >= similarity * (len(mine) + np.diff(np.concatenate([[0], ends])) - shared)]


def _confirm(members: DataFrame, words: int, links: Links) -> DataFrame:
    """Links (a, b) within each group of ``members`` (id, text, group, one, other)."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches, ["group", "one", "other"]):
            sets = []
            for batch in slices(iter(group.select(["text"]).to_batches())):
                hashes, at, _, _ = hash_words(batch.column("text"))
                values, at = shingles(hashes, at, words)
                sets += [values[a:b] for a, b in zip(at, at[1:])]
            at = np.concatenate([[0], np.cumsum([len(x) for x in sets])])
            if found := links(np.concatenate(sets), at):
                ids, (a, b) = np.asarray(group["id"]), np.array(found).T
                yield pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(ids[b])], ["a", "b"])

    return (members.repartition("group", "one", "other").sortWithinPartitions("group", "one", "other", "id")
            .mapInArrow(search, "a long, b long"))


def group_similar(texts: DataFrame, words: int, bands: Bands, links: Links, group_texts: int = GROUP_TEXTS) -> DataFrame:
    """Per id of ``texts`` (id, text): ``n_shingles`` and ``component``, the smallest id
    that links reach.

    Texts with fewer than ``words`` words count as one shingle, and those without
    words (or null) are linked with nothing.  Equal sets are compared once.  A candidate group of
    more than ``group_texts`` is cut into parts of which any two are compared in one
    task, so no task holds more than about two parts and no pair is missed.
    Rows without an id are left out, and of rows that repeat one, one is taken.
    """
    texts = texts.filter("id is not null").select("id", "text")
    signed = store(signatures(texts, words, bands), "signatures")
    same = ["n_shingles", "print1", "print2"]
    first = signed.filter("n_shingles > 0").groupBy(same).agg(F.min("id").alias("first"))
    classes = store(signed.select("id", *same).join(first, same, "left").groupBy("id").agg(
        F.min("n_shingles").alias("n_shingles"), F.min(F.coalesce("first", "id")).alias("first")), "classes")
    leaders = classes.filter("id = first and n_shingles > 0").select("id")

    met = signed.join(leaders, "id").select("id", F.posexplode("bands").alias("band", "value"))
    smallest = F.min("id").over(Window.partitionBy("band", "value"))
    candidates = components(met.select(F.col("id").alias("a"), smallest.alias("b")))

    sizes = candidates.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / group_texts).cast("int").alias("parts"))
    parts = candidates.join(sizes, "component").withColumn("part", F.pmod(F.xxhash64("id"), "parts").cast("int"))
    others = F.when(F.col("parts") == 1, F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), F.col("parts") - 1))
    placed = parts.withColumn("with", F.explode(others)).select(
        "id", F.col("component").alias("group"),
        F.least("part", "with").alias("one"), F.greatest("part", "with").alias("other"))
    chosen = texts.join(candidates.select("id"), "id", "left_semi").dropDuplicates(["id"])
    found = components(_confirm(chosen.join(placed, "id"), words, links))
    return classes.join(found.withColumnRenamed("id", "first"), "first", "left").select(
        "id", "n_shingles", F.coalesce("component", "first").alias("component"))
