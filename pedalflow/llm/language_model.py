"""Score texts with a hashed maximum-entropy language model.

Words lie in nested classes, told by the digits of their hashes: sixteen classes, sixteen within
each, and so on.  A word's probability is that of its class at each level, given the classes
above and the words before it, times its share of the innermost class.  Each level is a
softmax whose features are the word before, the one before that (a skip), and both, hashed into
the level's rows of weights together with the class above.  Without weights the model equals single
words' frequencies; updates that Spark sums over all training texts teach it which words follow
which.  The frequent words' counts go to every task; the others' are joined.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalflow.llm.tables import read_table, store
from pedalflow.llm.text_hash import hash_words, mix, slices

U = np.uint64
DIGIT_BITS = 4
CLASSES = 1 << DIGIT_BITS
LEVELS = 4
UPDATES = 2
#: Added to both counts that an update compares, so that rare sequences move little.
SMOOTHING = 3.0
BLOCK_ROWS = 1 << 12
PART_TOKENS = 1 << 13
#: Probabilities that single floats add up before doubles take over.
SUMMED_TOKENS = 1 << 18
FREQUENT_WORDS = 1 << 19
HELD_WORDS = 4_000_000
END = U(0x656E64)
_BEFORE, _SKIP, _PAIR, _CLASS, _ROW = (U(x) for x in (
    0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xFF51AFD7ED558CCD))


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each token's hash, with an end after each text's words, and where each text's tokens begin."""
    words, at, _, _ = hash_words(texts)
    return np.insert(words, at[1:], END), at + np.arange(len(at))


def _features(tokens: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Hashes of each token's three features; 0 stands for what precedes a text."""
    before, skipped = np.zeros_like(tokens), np.zeros_like(tokens)
    before[1:], skipped[2:] = tokens[:-1], tokens[:-2]
    before[at[:-1]] = skipped[at[:-1]] = 0
    second = at[:-1] + 1
    skipped[second[second < len(tokens)]] = 0
    return np.stack([before * _BEFORE, mix(skipped + _SKIP), mix(before * _PAIR + skipped)])


def count_words(texts: DataFrame) -> DataFrame:
    """How often each word (as a hash), and the end, occurs in all texts: (word, n)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def distinct():
            words, n = np.unique(np.concatenate(held), return_counts=True)
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], ["word", "n"])

        for batch in slices(batches):
            held.append(_tokens(batch.column("text"))[0])
            if sum(map(len, held)) > HELD_WORDS:
                yield distinct()
        if held:
            yield distinct()

    return store(texts.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "words")


def _level(level: int, shares: np.ndarray, weights: np.ndarray, learned: bool, tokens: np.ndarray, features: np.ndarray,
           with_likely: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """At one level, by its shares and weights (``learned`` if not all are zero): the features' rows of weights, each token's class,
    every class's probability (if ``with_likely``), and the log of the token's own.

    Probabilities come as one row per pair of classes, the second as the imaginary part, so
    that two are added up at once.  Tokens are taken in parts whose scores stay in the
    processor's cache."""
    longest = min(PART_TOKENS, len(tokens))
    scores, more = np.empty((2, longest, CLASSES), dtype=np.float32)
    likely = np.empty((CLASSES // 2, len(tokens) if with_likely else 0), dtype=np.complex64)
    each, ones = np.arange(longest), np.ones(CLASSES, dtype=np.float32)
    inner = tokens >> U(64 - DIGIT_BITS * (level + 1))
    above, own = inner >> U(DIGIT_BITS), (inner & U(CLASSES - 1)).view(np.int64)
    # The hash's upper half, scaled to the number of rows.
    rows = (((features + (above + U(level << 32)) * _CLASS) * _ROW >> U(32)) * U(len(weights)) >> U(32)).view(np.int64)
    above, chosen = above.view(np.int64), np.empty(len(tokens), dtype=np.float32)
    for start in range(0, len(tokens), PART_TOKENS):
        part = slice(start, start + PART_TOKENS)
        n = len(own[part])
        # "clip" lets numpy write to the given array directly; all places are valid.
        score = shares.take(above[part], axis=0, out=scores[:n], mode="clip")
        for row in rows[:, part] if learned else ():
            score += weights.take(row, axis=0, out=more[:n], mode="clip")
        chosen[part] = score[each[:n], own[part]]
        total = np.exp(score, out=score) @ ones
        chosen[part] -= np.log(total)
        if with_likely:
            score /= total[:, None]
            likely[:, part] = score.view(np.complex64).T
    return rows, own, likely, chosen


@dataclass
class ClassModel:
    """``shares``: per level, the log share of each class in the one above, by frequency alone.
    ``weights``: one row of class weights per hashed feature and class above, an equal part of them for each level."""

    shares: list[np.ndarray]
    weights: np.ndarray

    def levels(self, tokens: np.ndarray, features: np.ndarray, with_likely: bool = True) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """What ``_level`` tells of each level, with rows counted from the first level's."""
        for level, (shares, weights) in enumerate(zip(self.shares, np.split(self.weights, LEVELS))):
            rows, *others = _level(level, shares, weights, weights.any(), tokens, features, with_likely)
            rows += level * len(weights)
            yield rows, *others


def weight_rows(n_tokens: int) -> int:
    """Rows of weights for a corpus: twice as many for eight times the tokens, about 2 GB
    for twenty trillion.  Any larger corpus has more, as there are no steps in between."""
    return LEVELS * math.ceil(256 * max(1, n_tokens) ** (1 / 3))


def _summed(texts: DataFrame, model: ClassModel, with_seen: bool) -> tuple[np.ndarray, np.ndarray]:
    """How often each class follows each feature in all texts (if ``with_seen``), and how often the model expects it to.

    Levels are dealt out over tasks as far as the number of cores allows.  A task adds up only its
    levels, over a larger part of the texts, so that it holds and sends fewer sums.  Blocks of
    rows are then added up over tasks, and the driver gets one sum of the model's size.
    """
    size = len(model.weights) // LEVELS
    schema = "kind long, start long, sums binary"

    def block(kind: int, start: int, sums: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([kind]), pa.array([start]), pa.array([sums.astype(np.float32).tobytes()])], ["kind", "start", "sums"])

    def sums_of(levels: range) -> DataFrame:
        own_weights = [(model.shares[level], model.weights[level * size: (level + 1) * size]) for level in levels]

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            # Doubles, as single floats would stop growing at large counts.
            seen, expected = np.zeros((len(levels), size * CLASSES)), np.zeros((len(levels), CLASSES // 2, size), dtype=np.complex128)
            added = np.empty(expected.shape[1:], dtype=np.complex64)
            learned = [weights.any() for _, weights in own_weights]
            for batch in slices(batches):
                tokens, at = _tokens(batch.column("text"))
                features = _features(tokens, at)
                for start in range(0, len(tokens), SUMMED_TOKENS):
                    part = slice(start, start + SUMMED_TOKENS)
                    for k, level in enumerate(levels):
                        rows, own, likely, _ = _level(level, *own_weights[k], learned[k], tokens[part], features[:, part])
                        if with_seen:
                            for row in rows:
                                np.add.at(seen[k], row * CLASSES + own, 1.0)
                        added[:] = 0
                        # One pair of classes after the other, whose sums stay in the processor's cache.
                        for sums, values in zip(added, likely):
                            for row in rows:
                                np.add.at(sums, row, values)
                        expected[k] += added
            for k, level in enumerate(levels):
                for kind, sums in enumerate((seen[k].reshape(size, CLASSES), np.ascontiguousarray(expected[k].T).view(float))):
                    for start in range(0, size, BLOCK_ROWS):
                        if (rows := sums[start: start + BLOCK_ROWS]).any():
                            yield block(kind, level * size + start, rows)

        return texts.coalesce(cores // groups).mapInArrow(count, schema)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            for kind, start, sums in zip(*(column.to_pylist() for column in batch.columns)):
                totals[kind, start] = totals.get((kind, start), 0.0) + np.frombuffer(sums, dtype=np.float32).astype(float)
        for (kind, start), sums in totals.items():
            yield block(kind, start, sums)

    cores = texts.sparkSession.sparkContext.defaultParallelism
    groups = math.gcd(cores, LEVELS)
    dealt = [sums_of(range(first, first + LEVELS // groups)) for first in range(0, LEVELS, LEVELS // groups)]
    result = np.zeros((2, len(model.weights), CLASSES), dtype=np.float32)
    for part in reduce(DataFrame.unionAll, dealt).repartition("kind", "start").mapInArrow(add, schema).toLocalIterator():
        sums = np.frombuffer(part.sums, dtype=np.float32).reshape(-1, CLASSES)
        result[part.kind, part.start: part.start + len(sums)] = sums
    return result[0], result[1]


def train_classes(texts: DataFrame, inner: np.ndarray, n_tokens: int, updates: int = UPDATES) -> ClassModel:
    """The class model of ``texts`` (text), given the weight of each innermost class.

    An update moves each weight by the log ratio of what was seen to what was expected, over
    the number of active features, which can't overshoot.
    """
    shares = []
    for level in range(LEVELS):
        classes = inner.reshape(CLASSES ** (level + 1), -1).sum(axis=1).reshape(-1, CLASSES)
        shares.append(np.log(np.maximum(classes, 1e-9) / np.maximum(classes.sum(axis=1, keepdims=True), 1e-9)).astype(np.float32))
    model = ClassModel(shares, np.zeros((weight_rows(n_tokens), CLASSES), dtype=np.float32))
    seen = None
    for _ in range(updates):
        counted, expected = _summed(texts, model, seen is None)
        seen = counted if seen is None else seen
        model = ClassModel(shares, model.weights + np.log((seen + SMOOTHING) / (expected + SMOOTHING)) / np.float32(3))
    return model


def score_texts(documents: DataFrame, training: DataFrame) -> DataFrame:
    """Per row of ``documents`` (doc_id, text): ``n_tokens`` (words and one end),
    ``n_known`` of them in ``training`` (text), the number of ``train_tokens``,
    ``base_score`` by single words' smoothed frequencies and ``score`` by the model,
    both as log10 probabilities.

    Null and empty texts are an end alone, and long ones are scored whole.  Words not seen in
    training share the probability that smoothing gives to one.  Repeated rows are scored each for
    itself; other columns are ignored.  Without training texts all words are unseen, and an empty
    table gives an empty one.
    """
    vocabulary = count_words(training)
    inner, n_train = np.zeros(CLASSES**LEVELS), 0
    for row in vocabulary.groupBy(F.shiftrightunsigned("word", 64 - DIGIT_BITS * LEVELS).alias("inner")).agg(
            F.sum("n").alias("n"), F.count(F.lit(1)).alias("words")).toLocalIterator():
        inner[row.inner] = row.n + row.words
        n_train += row.n
    mass = inner.sum()
    model = train_classes(training.select("text"), inner, n_train)

    # The count that FREQUENT_WORDS words at most exceed; the others are joined.
    steps = vocabulary.groupBy(F.floor(F.log2("n")).alias("step")).count().orderBy(F.desc("step")).collect()
    least, taken = 2**62, 0
    for row in steps:
        taken += row["count"]
        if taken > FREQUENT_WORDS:
            break
        least = 2 ** row.step
    frequent = vocabulary.filter(F.col("n") >= least).select("word", "n").toArrow()
    words = np.asarray(frequent["word"].combine_chunks()).view(np.uint64)
    order = np.argsort(words)
    # A last entry that no word equals, so that every search ends at one.
    words = np.append(words[order], U(0))
    logs = np.append(np.log10(np.asarray(frequent["n"].combine_chunks())[order] + 1.0), 0)
    # A known word's share of its innermost class, and of all but the unseen words, without its own count.
    within = np.log10(mass / (mass + 1) / np.maximum(inner, 1)) if mass else np.zeros(len(inner))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in slices(batches):
            tokens, at = _tokens(batch.column("text"))
            # Searching in order is twice as fast.
            order, place = np.argsort(tokens), np.empty(len(tokens), dtype=np.int64)
            place[order] = np.searchsorted(words[:-1], tokens[order])
            known = words[place] == tokens
            by_class = within[(tokens >> U(64 - DIGIT_BITS * LEVELS)).astype(np.int64)]
            for _, _, _, chosen in model.levels(tokens, _features(tokens, at), with_likely=False):
                by_class += chosen / math.log(10)
            rare = np.concatenate([[0], np.cumsum(~known)])[at].astype(np.int32)
            total = lambda x: pa.array(np.add.reduceat(np.where(known, x, 0), at[:-1]))
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(np.arange(row, row + batch.num_rows)), pa.array(np.diff(at)),
                total(1), total(logs[place]), total(by_class),
                pa.ListArray.from_arrays(rare, pa.StructArray.from_arrays(
                    [pa.array(tokens[~known].view(np.int64)), pa.array(by_class[~known])], ["word", "by_class"]))],
                ["doc_id", "row", "n_tokens", "known", "counts", "classes", "rare"])
            row += batch.num_rows

    scored = store(documents.select("doc_id", "text").mapInArrow(
        score, "doc_id long, row long, n_tokens long, known long, counts double, classes double, "
               "rare array<struct<word: long, by_class: double>>"), "scores")
    rare = (scored.select("row", F.inline("rare"))
            .join(vocabulary.filter(F.col("n") < least), "word")
            .groupBy("row").agg(F.count(F.lit(1)).alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("logs"),
                                F.sum("by_class").alias("more_classes")))
    or_none = lambda name: F.coalesce(name, F.lit(0))
    counts, n_known, unseen = F.col("counts") + or_none("logs"), F.col("known") + or_none("more"), float(np.log10(mass + 1))
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id", "n_tokens", n_known.alias("n_known"), F.lit(n_train).cast("long").alias("train_tokens"),
        (counts - F.col("n_tokens") * unseen).alias("base_score"),
        (counts + F.col("classes") + or_none("more_classes") - (F.col("n_tokens") - n_known) * unseen).alias("score"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents by a model that learns from about six sevenths of them."""
    documents = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return score_texts(documents, documents.filter(~held_out)).select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
                                                                     "train_tokens", "base_score", "score")
