"""Find documents whose word shingles are nearly the same, with SetSketch registers.

Every shingle sends exponentially spaced points to random registers, which keep
their minimum on a logarithmic scale, truncated to 16 bits.  Two sets agree in a
register about as often as they share shingles, so bands of registers bring similar
documents together.  Documents that meet in any band form candidate groups.  Within
a group, the likelihood of all registers jointly estimates each pair's similarity,
and full shingle sets confirm it.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalflow.llm.grouping import Forest
from pedalflow.llm.similar_texts import alike, group_similar
from pedalflow.llm.tables import read_table, store
from pedalflow.llm.text_hash import mix

U = np.uint64
REGISTERS = 256
BASE = 1.001
LARGEST = 2**16 - 1
ROWS = 6
BANDS = REGISTERS // ROWS
SIMILARITY = 80  # per cent
# Four standard errors of the estimate from 256 registers at the threshold.
MARGIN = 0.1
_STEP = U(0x9E3779B97F4A7C15)


def sketches(values: np.ndarray, at: np.ndarray) -> np.ndarray:
    """SetSketch registers of each set of hashes: an array of sets by registers.

    A hash's points follow a Poisson process with random registers, so each
    register's first point is exponential and independent of the others'.  Points
    are made in growing steps, up to a time by which a set's registers are all but
    surely filled; the few sets that aren't go on to a later time.
    """
    counts = np.diff(at)
    firsts = np.full((len(counts), REGISTERS), np.inf)
    until = (np.log(REGISTERS) + 5) / np.maximum(counts, 1)
    owner = np.repeat(np.arange(len(counts)), counts)
    open_sets = counts > 0
    while open_sets.any():
        live = np.flatnonzero(open_sets[owner])
        keys, owners, time = values[live], owner[live], np.zeros(len(live))
        made, step = 0, 1
        while len(keys):
            numbers = np.arange(made + 1, made + step + 1, dtype=np.uint64) * _STEP
            draws = mix(keys[:, None] + numbers[None, :])
            times = (draws >> U(11)).astype(np.float64)
            times += 0.5
            times *= 2.0**-53
            np.log(times, out=times)
            times *= -1 / REGISTERS
            np.cumsum(times, axis=1, out=times)
            times += time[:, None]
            row, column = np.nonzero(times <= until[owners][:, None])
            np.minimum.at(firsts.reshape(-1), owners[row] * REGISTERS + (draws[row, column] % U(REGISTERS)).astype(np.int64),
                          times[row, column])
            more = times[:, -1] <= until[owners]
            keys, owners, time = keys[more], owners[more], times[more, -1]
            made += step
            step = min(2 * step, 64)
        open_sets &= np.isinf(firsts).any(axis=1)
        until *= 3
    firsts[counts == 0] = 1
    return np.clip(np.floor(1 - np.log(firsts) / np.log(BASE)), 0, LARGEST).astype(np.uint16)


def likely_similarity(more: np.ndarray, less: np.ndarray, size: int, sizes: np.ndarray) -> np.ndarray:
    """The similarity at which registers that are larger in one set ``more`` times and
    ``less`` times smaller are likeliest, given the sets' sizes.

    With a base near 1, the three cases have the probabilities u - vJ, v - uJ and J
    for shares u and v of the sizes; the likelihood's maximum solves a quadratic.
    """
    same = REGISTERS - more - less
    u = size / (size + sizes)
    v = 1 - u
    a = u * v * REGISTERS
    b = same * (u * u + v * v) + more * v * v + less * u * u
    return (b - np.sqrt(np.maximum(b * b - 4 * a * same * u * v, 0))) / (2 * a)


def sketch_bands(values: np.ndarray, at: np.ndarray) -> np.ndarray:
    """A hash for each band of ROWS registers."""
    registers = sketches(values, at)[:, : BANDS * ROWS].reshape(len(at) - 1, BANDS, ROWS).astype(np.uint64)
    place = mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64).reshape(BANDS, ROWS))
    return mix((mix(registers + place) * place).sum(axis=2, dtype=np.uint64))


def _pairs(registers: np.ndarray, counts: np.ndarray, i: int, others: np.ndarray, similarity: int) -> np.ndarray:
    """The members among ``others`` that are likely similar to ``i``, likeliest first."""
    mine, theirs = registers[i], registers[others]
    likely = likely_similarity((theirs < mine).sum(axis=1), (theirs > mine).sum(axis=1), counts[i], counts[others])
    near = likely >= similarity / 100 - MARGIN
    return others[near][np.argsort(-likely[near])]


def links_within(values: np.ndarray, at: np.ndarray, similarity: int) -> list[tuple[int, int]]:
    """Links that connect all similar sets of a group; pairs already connected
    through others are left out."""
    registers, counts = sketches(values, at), np.diff(at)
    forest, links = Forest(len(counts)), []
    for i in range(1, len(counts)):
        others = np.flatnonzero(forest.label[:i] != forest.label[i])
        others = _pairs(registers, counts, i, others, similarity)
        while len(others):
            for j in alike(values, at, i, others[:32], similarity):
                if forest.link(i, int(j)):
                    links.append((i, int(j)))
            others = others[32:]
            others = others[forest.label[others] != forest.label[i]]
    return links


def near_duplicates(documents: DataFrame, words: int = 4, similarity: int = SIMILARITY) -> DataFrame:
    """Per document (doc_id, text): ``n_shingles``, ``component_id`` (the smallest
    doc_id that links reach) and ``kept`` (whether that is its own).

    Documents are linked if their sets of ``words``-word shingles are at least
    ``similarity`` per cent alike.  ``group_similar`` says what becomes of short,
    empty and null texts, and of null and repeated ids.  Other columns are ignored.
    """
    links = lambda values, at: links_within(values, at, similarity)
    found = group_similar(documents.select(F.col("doc_id").alias("id"), "text"), words, sketch_bands, links)
    return found.select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"),
                        (F.col("id") == F.col("component")).alias("kept"))


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(read_table(spark, folder, "documents"))


def keep_one_of_each(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """One row of each group of near copies, that with the smallest doc_id, comparing
    five-word shingles.  Each row counts for itself, also if its id is null or repeats."""
    rows = store(documents.select(F.struct(*documents.columns).alias("kept"), F.monotonically_increasing_id().alias("row")), "numbered")
    found = near_duplicates(rows.select(F.col("row").alias("doc_id"), "kept.text"), words=5)
    members = store(rows.select("row", "kept.doc_id").join(
        found.select(F.col("doc_id").alias("row"), "component_id"), "row"), "members")
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    first = members.groupBy("component_id").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    dropped = members.join(first, "component_id").filter(F.col("row") != F.col("first.row")).select("row")
    return rows.join(dropped, "row", "left_anti").select("kept.*")
