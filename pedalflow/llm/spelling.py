"""Group spelling variants: words that differ by one character, and the usual form of each.

Every word is a path through a trie of all words, and, read backwards, through a second
one.  The nodes of both are numbered.  A word with one position skipped is the pair of the
node before it and the node after it, and a word cut at a position is the pair of nodes
that meet there.  Words whose pairs are equal differ by exactly one replaced, inserted or
deleted character, so whole numbers are all that is joined and nothing needs checking.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalflow.llm.tables import store

MIN_CHARS = 7
MIN_COUNT = 2
RATIO = 10
LETTERS = "A-Za-zÀ-ÿ"

#: Nodes numbered within one range of words; the range's own number stands above these bits.
NODE_BITS = 40


def words_of(documents: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Every run of at least ``min_chars`` letters in ``documents`` (doc_id, text), with
    A-Z lower-cased: (doc_id, word), one row per occurrence.  Null texts have none."""
    runs = F.regexp_extract_all("text", F.lit(f"[{LETTERS}]{{{min_chars},}}"), F.lit(0))
    return documents.select("doc_id", F.explode(runs).alias("word")).select(
        "doc_id", F.translate("word", ascii_uppercase, ascii_lowercase).alias("word"))


def _common(a: str, b: str, at: int = 0) -> int:
    """How many first characters two words share, given that they share ``at``."""
    end = min(len(a), len(b))
    while at < end and a[at] == b[at]:
        at += 1
    return at


class TrieWalk:
    """Numbers the trie nodes along sorted words, each word's path from the root on.

    ``start`` and ``end`` are words with known paths: the first one, and the one that
    follows the last.  Nodes that lie on these keep their numbers, so walks over
    neighbouring ranges of words agree on the nodes that they share.
    """

    def __init__(self, number: int, start: tuple[str, list[int]] = ("", [0]), end: tuple[str, list[int]] = ("", [0])):
        (self.word, path), (self.end, self.end_path) = start, end
        self.path, self.next = array("q", path), number << NODE_BITS

    def step(self, word: str) -> array:
        shared = _common(self.word, word)
        path = self.path[: shared + 1]
        known = _common(self.end, word)
        path.extend(self.end_path[len(path): known + 1])
        fresh = len(word) + 1 - len(path)
        path.extend(range(self.next + 1, self.next + 1 + fresh))
        self.next += fresh
        self.word, self.path = word, path
        return path


def with_trie_nodes(words: DataFrame, key: str, nodes: str) -> DataFrame:
    """Add ``nodes``: the numbers of the trie nodes on the path of ``key``, root first, in
    a trie of all the keys, which must differ from each other.

    Ranges of sorted keys are walked by separate tasks.  Only the first key of each range
    passes through the driver."""
    ranges = store(words.repartitionByRange(key).withColumn("range", F.spark_partition_id()), "word-ranges")
    firsts = sorted((r.first, r.range) for r in ranges.groupBy("range").agg(F.min(key).alias("first")).collect())
    walk = TrieWalk(0)
    starts = [(first, walk.step(first).tolist()) for first, _ in firsts] + [("", [0])]
    place = {number: k for k, (_, number) in enumerate(firsts)}
    columns = words.columns

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = walk = None
        for batch in batches:
            flat, ends = array("q"), [0]
            for word, part in zip(batch.column(key).to_pylist(), batch.column("range").to_pylist()):
                if part != current:
                    current, k = part, place[part]
                    walk = TrieWalk(part + 1, starts[k], starts[k + 1])
                flat.extend(walk.step(word))
                ends.append(len(flat))
            paths = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat, pa.int64()))
            yield pa.RecordBatch.from_arrays([*map(batch.column, columns), paths], [*columns, nodes])

    schema = ", ".join(f"{c} {kind}" for c, kind in words.dtypes)
    return ranges.repartition("range").sortWithinPartitions("range", key).mapInArrow(number, f"{schema}, {nodes} array<bigint>")


def _pairs(word: Column, before: Column, after: Column) -> Column:
    """The node pairs of a word: cut at each place, and with each character skipped.

    Skipping any character of a run such as ``ss`` leaves the same word; only the run's
    first is marked as leaving that word, so that it is found once."""
    length = F.char_length(word)
    cut = F.transform(F.sequence(F.lit(0), length), lambda i: F.struct(
        F.get(before, i).alias("before"), F.get(after, length - i).alias("after"),
        F.lit(False).alias("skips"), F.lit(True).alias("leaves")))
    skipped = F.transform(F.sequence(F.lit(0), length - 1), lambda i: F.struct(
        F.get(before, i).alias("before"), F.get(after, length - 1 - i).alias("after"), F.lit(True).alias("skips"),
        ((i == 0) | (F.substring(word, i, F.lit(1)) != F.substring(word, i + 1, F.lit(1)))).alias("leaves")))
    return F.concat(cut, skipped)


def near_words(words: DataFrame) -> DataFrame:
    """Per word of ``words`` (word, n; each word once) that has any near word: ``n_near``,
    their number, and ``best``, the one of largest n (the first in code-point order among
    equals), as (less: -n, word)."""
    paths = with_trie_nodes(words.select("word", "n"), "word", "before")
    paths = with_trie_nodes(paths.withColumn("mirrored", F.reverse("word")), "mirrored", "after")
    entries = paths.select("word", "n", F.inline(_pairs(F.col("word"), F.col("before"), F.col("after"))))
    # Words that meet in a pair differ in one place, so there are no more than letters.
    met = entries.groupBy("before", "after").agg(F.sort_array(F.collect_list(F.struct(
        (-F.col("n")).alias("less"), "word", "skips", "leaves"))).alias("met")).filter(F.size("met") > 1)
    near = lambda a, b: (a["word"] != b["word"]) & ((a["skips"] & b["skips"]) | (a["leaves"] & b["leaves"]))
    found = met.select(F.explode(F.transform("met", lambda a: F.struct(
        a["word"].alias("word"), F.filter("met", lambda b: near(a, b)).alias("near")))).alias("x")).select("x.*").filter(F.size("near") > 0)
    best = F.struct(F.get("near", F.lit(0))["less"].alias("less"), F.get("near", F.lit(0))["word"].alias("word"))
    return found.groupBy("word").agg(F.sum(F.size("near")).cast("long").alias("n_near"), F.min(best).alias("best"))


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): where following the forms of ``forms`` (word, form) ends.  Each round
    doubles the steps taken; since every step leads to a word ``RATIO`` times as frequent,
    a few rounds reach all ends."""
    roots = store(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = store(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), "further"), "roots")
        if moved.filter("further is not null").isEmpty():
            return roots
        roots = moved.drop("further")


def spelling_variants(occurrences: DataFrame, min_chars: int = MIN_CHARS, min_count: int = MIN_COUNT,
                      ratio: int = RATIO) -> DataFrame:
    """Per word of ``occurrences`` (word, one row each time it occurs): (word, form, root,
    n, n_near, form_n).

    Words have at least ``min_chars`` characters and occur at least ``min_count`` times
    (``n``).  Near words differ by exactly one inserted, deleted or replaced character.  A
    word's ``form`` is its most frequent near word, if that is at least ``ratio`` times as
    frequent, else null; ``root`` is where following the forms ends, the word itself if it
    has none.

    Null and short words are left out; a word of any length is compared whole.  Repeated
    rows count each time.  No rows give no rows.  Other columns are ignored.
    """
    words = store(occurrences.filter(F.char_length("word") >= min_chars).groupBy("word").agg(
        F.count(F.lit(1)).alias("n")).filter(F.col("n") >= min_count), "words")
    near = words.join(near_words(words), "word", "left")
    usual = -F.col("best.less") >= ratio * F.col("n")
    found = store(near.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, F.col("best.word")).alias("form"), F.when(usual, -F.col("best.less")).alias("form_n")), "near-words")
    return found.join(_roots(found.filter("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
