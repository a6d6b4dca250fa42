"""Drop lines that repeat across documents, such as menus and notices.

Lines are exploded, normalised and hashed; only hashes and positions are shuffled.
A hash found in enough documents loses its lines, except in the first document that
holds it, and each text is put together again from what is left, in order.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalflow.llm.counted_join import MOST_BROADCAST, join_counted
from pedalflow.llm.tables import read_table, store

MIN_CHARS = 10
MIN_DOCUMENTS = 2

LINE_DEDUP_SQL = """
WITH lines AS (
    SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
           generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS place
    FROM documents),
keyed AS (
    SELECT *, translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines),
repeated AS (
    SELECT key, min(doc_id) AS first_id FROM keyed WHERE length(key) >= 10
    GROUP BY key HAVING count(DISTINCT doc_id) >= 2)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (first_id <> doc_id) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (first_id IS NULL OR first_id = doc_id), '')) AS kept_sha256
FROM keyed LEFT JOIN repeated USING (key) GROUP BY doc_id
"""


def without_repeated_lines(documents: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS,
                           most_broadcast: int = MOST_BROADCAST) -> DataFrame:
    """Per row of ``documents`` (doc_id, text): ``n_lines`` before dropping, ``n_dropped``
    and the ``text`` that is left.

    Lines are equal if they are after removing white space at both ends and lower-casing
    A-Z.  Those of at least ``min_chars`` characters that occur in ``min_documents``
    documents stay only in the one with the smallest doc_id, there as often as they occur.

    Null and empty texts have one empty line.  A text of any length is one row, but its
    lines are compared one by one.  Rows that share an id are one document; rows without
    an id keep all their lines.  No rows give no rows.  Other columns are ignored.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    # Rows with equal ids may hold different texts.
    texts = texts.withColumn("print", F.xxhash64("text"))
    key = lambda line: F.translate(F.btrim(line, F.lit(" \t\n\x0b\x0c\r")), ascii_uppercase, ascii_lowercase)
    lines = store(
        texts.filter("doc_id is not null")
        .select("doc_id", "print", F.posexplode(F.transform(F.split("text", "\n"), key)).alias("place", "key"))
        .filter(F.char_length("key") >= min_chars)
        # Two hashes of different seeds, 128 bits in all.
        .select("doc_id", "print", "place", F.xxhash64("key").alias("hash"), F.xxhash64(F.lit(1), "key").alias("hash2")),
        "line-hashes")
    repeated = store(
        lines.groupBy("hash", "hash2").agg(F.min("doc_id").alias("first_id"), F.count_distinct("doc_id").alias("n"))
        .filter(F.col("n") >= min_documents), "repeated-lines")
    dropped = (
        join_counted(lines, repeated, ["hash", "hash2"], "n", most_broadcast).filter("doc_id != first_id")
        .groupBy("doc_id", "print").agg(F.collect_set("place").alias("dropped"))
    )
    # The lines are split before the join, so that they are an array to pick from afterwards.
    split = texts.select("doc_id", "print", F.split("text", "\n").alias("lines"))
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "dropped")
    text = F.array_join(F.transform(kept, lambda place: F.get("lines", place)), "\n")
    return split.join(dropped, ["doc_id", "print"], "left").select(
        "doc_id", F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
        F.when(F.col("dropped").isNull(), F.array_join("lines", "\n")).otherwise(text).alias("text"))


def kept_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines dropped from every document, and a digest of the text that is left."""
    left = without_repeated_lines(read_table(spark, folder, "documents"))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
