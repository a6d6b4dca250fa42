"""Find passages that repeat within and across documents, with MinHash bands.

Texts are cut into paragraphs by their words, not their line ends: before each word whose
hash is the smallest around it.  So equal passages are cut alike wherever they stand and
however their lines are broken.  Of paragraphs that repeat word for word, one stands for all.
Those that share one of their smallest shingles with a different one, as all similar ones do,
go through bands tuned for a given recall at the similarity threshold.  Those that collide
are compared by the exact Jaccard similarity of their word shingles, and connected ones form
a cluster, of which the first occurrence stays.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pedalflow.llm.counted_join import join_counted
from pedalflow.llm.grouping import Forest
from pedalflow.llm.similar_texts import group_similar
from pedalflow.llm.tables import only_last_table_kept, read_table, store
from pedalflow.llm.text_hash import hash_words, mix, shingles, slices, text_bytes

WORDS = 5
SIMILARITY = 80  # per cent
RECALL = 0.999
MOST_BANDS = 14
#: Few paragraphs need comparing, so they can have the bands that miss one pair in a million.
SURE = 0.999999
MIN_WORDS = 20
#: A paragraph begins at a word whose hash is the smallest among so many on both sides.
AROUND = 8


def tune_bands(similarity: float, recall: float = RECALL, most: int = MOST_BANDS) -> tuple[int, int]:
    """Bands and rows that find a pair at the threshold with the given probability:
    as many rows as ``most`` bands allow, since more rows bring fewer false pairs."""
    best = (1, 1)
    for rows in range(1, 20):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows))
        if bands > most:
            break
        best = (bands, rows)
    return best


def minhash_bands(values: np.ndarray, at: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """A hash for each band of ``rows`` minima over the set's hashes."""
    result = np.zeros((len(at) - 1, bands), dtype=np.uint64)
    some = np.diff(at) > 0
    if some.any():
        starts = at[:-1][some]
        for k in range(bands * rows):
            salt = mix(np.array([k + 1], dtype=np.uint64))
            ranks = (values ^ salt) * (salt | np.uint64(1))
            ranks ^= ranks >> np.uint64(29)
            ranks *= np.uint64(0xBF58476D1CE4E5B9)
            result[some, k // rows] += mix(np.minimum.reduceat(ranks, starts) + salt)
    return result


def links_within(values: np.ndarray, at: np.ndarray, similarity: int) -> list[tuple[int, int]]:
    """Links that connect all similar paragraphs of a group.

    Shingles are sorted once with their paragraphs, so each paragraph meets only
    those that share some with it, and its overlap with each is a count.
    """
    counts = np.diff(at)
    order = np.argsort(values, kind="stable")
    ordered, owners = values[order], np.repeat(np.arange(len(counts)), counts)[order]
    first = np.searchsorted(ordered, values, side="left")
    number = np.searchsorted(ordered, values, side="right") - first
    forest, links = Forest(len(counts)), []
    for i in range(1, len(counts)):
        mine = slice(at[i], at[i + 1])
        ends = np.cumsum(number[mine])
        met = owners[np.repeat(first[mine] - ends + number[mine], number[mine]) + np.arange(ends[-1])]
        shared = np.bincount(met[met < i], minlength=i)
        for j in np.flatnonzero(100 * shared >= similarity * (counts[i] + counts[:i] - shared)).tolist():
            if forest.link(i, j):
                links.append((i, j))
    return links


def paragraph_starts(words: np.ndarray, at: np.ndarray, around: int = AROUND) -> np.ndarray:
    """Which words begin a paragraph, given all texts' word hashes and where each text's
    begin.  A word is chosen by its hash with that of the next, and equal ones alike, so
    texts that repeat a few words over and over are cut too."""
    following = np.append(words[1:], np.uint64(0))
    following[at[1:][np.diff(at) > 0] - 1] = 0  # A text is cut alike whichever comes next.
    ranks = mix(words ^ following * np.uint64(3))
    text = np.repeat(np.arange(len(at) - 1), np.diff(at))
    starts = np.ones(len(words), dtype=bool)
    for k in range(1, min(around, len(words) - 1) + 1):
        apart = text[k:] != text[:-k]
        starts[k:] &= (ranks[k:] <= ranks[:-k]) | apart
        starts[:-k] &= (ranks[:-k] <= ranks[k:]) | apart
    starts[at[:-1][np.diff(at) > 0]] = True
    return starts


def smallest_shingles(values: np.ndarray, at: np.ndarray, similarity: int) -> tuple[np.ndarray, np.ndarray]:
    """So many of each set's smallest hashes that any two sets of the given similarity have
    one in common: a set lacks at most the rest of its hashes in the other."""
    counts = np.diff(at)
    rank = np.arange(len(values)) - np.repeat(at[:-1], counts)
    chosen = rank <= np.repeat(counts * (100 - similarity) // 100, counts)
    return values[chosen], np.concatenate([[0], np.cumsum(chosen)])[at]


def cut_paragraphs(documents: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """The paragraphs of ``documents`` (doc_id, text), each text's one after another:
    (doc_id, place, start, n_words, text, hash, hash2, smallest), with ``start`` in words
    and the ``smallest_shingles``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words, at, begins, _ = hash_words(batch.column("text"))
            if not len(words):
                continue
            first = np.flatnonzero(paragraph_starts(words, at))
            counts = np.diff(np.concatenate([first, [len(words)]]))
            text = np.searchsorted(at, first, side="right") - 1
            number = np.arange(len(first)) - np.searchsorted(text, text)
            offset = np.arange(len(words)) - np.repeat(first, counts)
            hashes = [np.add.reduceat(mix(words + mix(offset.astype(np.uint64) + np.uint64(salt))), first).view(np.int64) for salt in (1, 1 << 40)]
            data = text_bytes(batch.column("text"))[0]
            ends = np.concatenate([begins[first], [len(data)]]).astype(np.int32)
            texts = pa.StringArray.from_buffers(len(first), pa.py_buffer(ends), pa.py_buffer(data))
            values, ends = smallest_shingles(*shingles(words, np.append(first, len(words)), WORDS), similarity)
            smallest = pa.ListArray.from_arrays(ends.astype(np.int32), values.view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(text)), pa.array(number), pa.array(first - at[text]), pa.array(counts), texts, *map(pa.array, hashes), smallest],
                ["doc_id", "place", "start", "n_words", "text", "hash", "hash2", "smallest"])

    return documents.select("doc_id", "text").mapInArrow(
        cut, "doc_id long, place long, start long, n_words long, text string, hash long, hash2 long, smallest array<long>")


def clustered_paragraphs(documents: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """All paragraphs of ``documents`` that are equal or similar to another: (id, doc_id,
    place, start, n_words, component).  Paragraphs that follow each other have ids that do, too."""
    bands, rows = tune_bands(similarity / 100, SURE, 2 * MOST_BANDS)
    hashes = ["hash", "hash2"]
    with only_last_table_kept(documents.sparkSession):
        paragraphs = store(cut_paragraphs(documents, similarity).withColumn("id", F.monotonically_increasing_id()), "paragraphs")
        shingle = F.explode("smallest").alias("shingle")
        shared = store(paragraphs.select("hash", shingle).groupBy("shingle").agg(
            F.min("hash").alias("one"), F.max("hash").alias("other"), F.count(F.lit(1)).alias("n")).filter("one != other").select("shingle", "n"), "shared")
        # One of each set of equal paragraphs is compared with others.
        compared = store(join_counted(paragraphs.select("id", *hashes, shingle), shared, ["shingle"], "n").groupBy(hashes).agg(
            F.min("id").alias("id"), F.lit(1).alias("n")), "compared")
        texts = store(join_counted(paragraphs.select("id", "text"), compared.select("id", "n"), ["id"], "n"), "texts")
        found = group_similar(texts, WORDS, lambda values, at: minhash_bands(values, at, bands, rows),
                              lambda values, at: links_within(values, at, similarity)).select("id", "component")
        found = store(found, "found")
        sizes = found.groupBy("component").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("component")
        similar = compared.drop("n").join(found.join(sizes, "component"), "id").drop("id")
        equal = paragraphs.groupBy(hashes).agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("first")).filter("n > 1")
        clusters = store(equal.join(similar, hashes, "full_outer").select(
            *hashes, F.coalesce("n", F.lit(1)).alias("n"), F.coalesce("component", "first").alias("component")), "clusters")
        return store(join_counted(paragraphs.drop("text", "smallest"), clusters, hashes, "n").drop("n", *hashes), "clustered")


def repeated_paragraphs(documents: DataFrame, min_words: int = MIN_WORDS, similarity: int = SIMILARITY) -> DataFrame:
    """Paragraphs of ``documents`` (doc_id, text) that occur more than once, in passages of
    at least ``min_words`` words: (doc_id, start, n_words, first_doc_id, first_start,
    removed), with words counted from 0.

    A passage is a stretch of such paragraphs; its ends are found to within a paragraph, of
    17 words on average.  Each row names the first occurrence in its cluster, by document and
    word; all others are to be removed.  Null and empty texts have no paragraphs; texts of
    any length are searched whole; documents that repeat an id repeat their paragraphs.  No
    rows give no rows.  Other columns are ignored.
    """
    clustered = clustered_paragraphs(documents, similarity)

    # Stretches without a gap have one difference between place and rank.
    text = F.col("id") - F.col("place")
    stretch = F.col("place") - F.row_number().over(Window.partitionBy("text_id").orderBy("place"))
    long = F.sum("n_words").over(Window.partitionBy("text_id", "stretch")) >= min_words
    passages = clustered.withColumn("text_id", text).withColumn("stretch", stretch).withColumn("long", long)
    repeated = store(passages.filter("long").select("id", "doc_id", "start", "n_words", "component"), "repeated")
    first = repeated.groupBy("component").agg(F.min(F.struct("doc_id", "start", "id")).alias("first"))
    return repeated.join(first, "component").select(
        "doc_id", "start", "n_words", F.col("first.doc_id").alias("first_doc_id"), F.col("first.start").alias("first_start"),
        (F.col("id") != F.col("first.id")).alias("removed"))


def paragraph_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """All paragraphs of the documents that occur more than once."""
    return repeated_paragraphs(read_table(spark, folder, "documents"))
