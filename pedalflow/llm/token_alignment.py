"""Align the tokens that two tokenizers make of the same texts.

Both token sequences are turned into end offsets in bytes.  Where they run along one to
one, the ends are equal at a fixed index shift, a diagonal, and probes of doubling length
jump over the whole stretch.  Where the ends differ, the smaller one is advanced until
they meet again, which closes an irregular group and gives the new shift.

How often two ids are linked over the whole corpus says how typical each link is.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalflow.llm.bpe import byte_letters
from pedalflow.llm.counted_join import MOST_BROADCAST, join_counted
from pedalflow.llm.tables import read_table, store
from pedalflow.llm.text_hash import slices

BYTE_VOCABULARY, PIECE_VOCABULARY = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: How the byte-level vocabulary's texts are split before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Longer texts are encoded and aligned in parts of about so many characters.
PART_CHARS = 1 << 20
#: The decimal digits of each id, filled up with zero bytes.
DIGITS = np.arange(100_000).astype("S5").view(np.uint8).reshape(-1, 5)
NO_PAIRS = np.zeros(0, dtype=np.int64)
_CUT = regex.compile(r"(?<=[\p{L}\p{N}]) (?=[\p{L}\p{N}])")

ALIGNED = pa.schema([
    ("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()), ("groups_sha256", pa.string()),
    ("pairs", pa.list_(pa.int64())), ("times", pa.list_(pa.int64()))])
ALIGNED_DDL = ("doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, "
               "pairs array<long>, times array<long>")


def ends_inside(a: list[int], b: list[int]) -> tuple[list[int], list[int]]:
    """Places in two rising lists of end offsets, the last of which are equal, whose offset
    the other list lacks: tokens that end inside a group.  Every other token closes one."""
    inside_a, inside_b, count = [], [], len(a)
    a, b = [*a, -1], [*b, -2]  # no probe matches beyond the end
    i = j = 0
    while i < count:
        width = 1
        while a[i: i + width] == b[j: j + width]:
            i, j, width = i + width, j + width, 2 * width
        while width > 1:  # the last probe went too far: the stretch ends within it
            width //= 2
            if a[i: i + width] == b[j: j + width]:
                i, j = i + width, j + width
        if i < count:
            while a[i] != b[j]:
                if a[i] < b[j]:
                    inside_a.append(i)
                    i += 1
                else:
                    inside_b.append(j)
                    j += 1
            i, j = i + 1, j + 1
    return inside_a, inside_b


def write_groups(a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray) -> bytes:
    """``a1,a2|b1;a3|b2,b3``: the ids of each group, given which tokens are a group's last."""
    ends_a, ends_b = np.flatnonzero(last_a) + 1, np.flatnonzero(last_b) + 1
    place_a = np.arange(len(a)) + np.concatenate([[0], ends_b])[np.cumsum(last_a) - last_a]
    place_b = np.arange(len(b)) + ends_a[np.cumsum(last_b) - last_b]
    written = np.zeros((len(a) + len(b), DIGITS.shape[1] + 1), dtype=np.uint8)
    written[place_a, :-1], written[place_b, :-1] = DIGITS[a], DIGITS[b]
    written[place_a, -1], written[place_b, -1] = np.where(last_a, ord("|"), ord(",")), np.where(last_b, ord(";"), ord(","))
    return written[written > 0][:-1].tobytes()


class Aligner:
    """Encodes texts with a byte-level and a piece vocabulary, and aligns the tokens."""

    def __init__(self, byte_path: str, piece_path: str):
        with open(byte_path, encoding="utf-8") as f:
            described = json.load(f)
        code = {letter: byte for byte, letter in enumerate(byte_letters())}
        special = {x["content"] for x in described["added_tokens"]}
        ranks = {bytes(map(code.__getitem__, token)): i for token, i in described["model"]["vocab"].items() if token not in special}
        self.a = tiktoken.Encoding(BYTE_VOCABULARY, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_file=piece_path)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.bytes_b = [bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
                        for i, piece in enumerate(pieces)]
        self.lengths_a, self.lengths_b = np.zeros(max(ranks.values()) + 1, dtype=np.int64), np.array([*map(len, self.bytes_b)])
        self.lengths_a[[*ranks.values()]] = [*map(len, ranks)]

    def parts(self, text: str) -> Iterator[str]:
        """A long text cut at single spaces between words, which neither vocabulary merges
        with what stands before them.  The space itself is left out."""
        start = 0
        while len(text) - start > PART_CHARS and (cut := _CUT.search(text, start + PART_CHARS)):
            yield text[start: cut.start()]
            start = cut.end()
        yield text[start:]

    def align(self, text: str | None) -> tuple[int, int, int, str, np.ndarray]:
        """Tokens on both sides, groups, the groups' digest, and for each group the pair of
        ids that ends it (the first times 2**32, plus the second).  All are empty if either
        side's tokens don't spell the text after a space."""
        n_a = n_b = n_groups = 0
        digest, pairs = hashlib.sha256(), [NO_PAIRS]
        for part in self.parts(text) if text else ():
            spelt, ids = f" {part}".encode(), self.b.encode(part, num_threads=1)
            a, b = self.a.encode_to_numpy(f" {part}", disallowed_special=()).astype(np.int64), np.array(ids, dtype=np.int64)
            ends_a, ends_b = np.cumsum(self.lengths_a[a]), np.cumsum(self.lengths_b[b])
            # Byte-level tokens always spell their text; pieces may stand for a normalised one.
            if b"".join(map(self.bytes_b.__getitem__, ids)) != spelt:
                return 0, 0, 0, "", NO_PAIRS
            last_a, last_b = np.ones(len(a), dtype=bool), np.ones(len(b), dtype=bool)
            inside_a, inside_b = ends_inside(ends_a.tolist(), ends_b.tolist())
            last_a[inside_a] = last_b[inside_b] = False
            pairs.append(a[last_a] << 32 | b[last_b])
            digest.update(b";" * bool(n_groups) + write_groups(a, b, last_a, last_b))
            n_a, n_b, n_groups = n_a + len(a), n_b + len(b), n_groups + len(pairs[-1])
        return n_a, n_b, n_groups, digest.hexdigest() if n_groups else "", np.concatenate(pairs)


@lru_cache(maxsize=1)
def _aligner(byte_name: str, piece_name: str) -> Aligner:
    return Aligner(SparkFiles.get(byte_name), SparkFiles.get(piece_name))


def align_texts(documents: DataFrame, byte_vocabulary: str, piece_vocabulary: str) -> DataFrame:
    """Per row of ``documents`` (doc_id, text): tokens on both sides, groups and their
    digest, and the different ``pairs`` of ids linked in the text with their ``times``.
    The vocabulary files are sent to the executors by Spark."""
    for path in (byte_vocabulary, piece_vocabulary):
        documents.sparkSession.sparkContext.addFile(path)
    names = [path.rsplit("/", 1)[-1] for path in (byte_vocabulary, piece_vocabulary)]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*names)
        for batch in slices(batches):
            *counts, linked = zip(*[aligner.align(text.as_py()) for text in batch.column("text")])
            pairs, times = zip(*[np.unique(x, return_counts=True) for x in linked])
            ends = np.cumsum([0, *map(len, pairs)], dtype=np.int32)
            lists = [pa.ListArray.from_arrays(ends, np.concatenate(x)) for x in (pairs, times)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, counts), *lists], schema=ALIGNED)

    return documents.select("doc_id", "text").mapInArrow(align, ALIGNED_DDL)


def pair_counts(links: DataFrame) -> DataFrame:
    """How often each id pair of ``links`` (pair, times) is linked: (pair, count, is_best),
    where the best pairs are those that their second id is linked in most often."""
    counts = links.groupBy("pair").agg(F.sum("times").alias("count"))
    second = F.col("pair").bitwiseAND(F.lit(2**32 - 1))
    counts = store(counts.withColumn("second", second), "pair-counts")
    most = counts.groupBy("second").agg(F.max("count").alias("most"))
    return counts.join(most, "second").select("pair", "count", (F.col("count") == F.col("most")).alias("is_best"))


def aligned_tokens(documents: DataFrame, byte_vocabulary: str, piece_vocabulary: str,
                   most_broadcast: int = MOST_BROADCAST) -> DataFrame:
    """Per row of ``documents`` (doc_id, text): ``n_a`` and ``n_b`` tokens, ``n_groups``
    between common ends, their digest ``groups_sha256``, ``n_links`` of tokens that end
    together, ``n_best`` of these whose pair of ids is the second id's most frequent in the
    corpus (ties included), and ``count_sum``, the corpus counts of all links added up.

    Tokens end together exactly where groups end, so each group has one link.  Null and
    empty texts, and those that either vocabulary can't spell, have no tokens: zeros and an
    empty digest.  Long texts are aligned in parts.  Repeated rows and ids count each for
    itself.  No rows give no rows.  Other columns are ignored.
    """
    aligned = store(align_texts(documents, byte_vocabulary, piece_vocabulary).withColumn("row", F.monotonically_increasing_id()), "aligned")
    links = aligned.select("row", F.inline(F.arrays_zip(F.col("pairs").alias("pair"), "times")))
    counts = store(pair_counts(links), "counts")
    scores = join_counted(links, counts, ["pair"], "count", most_broadcast).groupBy("row").agg(
        F.sum(F.when(F.col("is_best"), F.col("times"))).alias("n_best"), F.sum(F.col("times") * F.col("count")).alias("count_sum"))
    zero = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    return aligned.drop("pairs", "times").join(scores, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), zero("n_best"), zero("count_sum"), "groups_sha256")


def token_links(spark: SparkSession, folder: str, vocabularies: str | None = None) -> DataFrame:
    """How the tokens of two public vocabularies line up in every document.
    ``vocabularies`` is their folder, by default the one that TOKENIZER_DIR names."""
    home = vocabularies or os.environ["TOKENIZER_DIR"]
    return aligned_tokens(read_table(spark, folder, "documents"), os.path.join(home, BYTE_VOCABULARY),
                          os.path.join(home, PIECE_VOCABULARY))
