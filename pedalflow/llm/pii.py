"""Find personal data in texts: fixed formats, and what contexts learned from them reveal.

E-mail addresses, IP addresses, payment cards and phone numbers in a regular
format are found by pattern and serve as seeds.  The two words before a seed form
a lexical pattern; patterns and the identifiers they precede form a graph.  Spark
scores it in rounds: a pattern is as reliable as the share of its identifiers that
are known to be of one kind, and an identifier before which a reliable pattern
stands becomes known itself.  So numbers in an irregular format, and addresses spelt
in words, are found where their context gives them away.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalflow.llm.tables import read_table, store
from pedalflow.llm.text_hash import slices

KINDS = ("email", "ip", "card", "phone")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# What may be an identifier in another format: a run from digit to digit.
LOOSE = re.compile(r"(?<![A-Za-z0-9@.])[0-9](?:[A-Za-z0-9._/-]*[0-9])?(?![A-Za-z0-9@])")
LOOSE_DIGITS = 6
# Short groups of digits with one of these between them may be one number.
SHORT = re.compile(r"[0-9]{1,5}(?:[./-][0-9]{1,5})*")
GAPS = frozenset((" ", ")", ") ", ")-", " (", ") (", " - "))
PHONE_DIGITS, MOST_DIGITS = 10, 19
# An address spelt in words, from its "at".
SPELT = re.compile(r"(?: at | ?[(\[]at[)\]] ?)[a-z0-9-]++(?:(?: dot | ?[(\[]dot[)\]] ?|\.)[a-z0-9-]++)*?"
                   r"(?: dot | ?[(\[]dot[)\]] ?|\.)[a-z]{2,}+(?![a-z0-9@])", re.IGNORECASE)
CONTEXT_CHARS = 60

MIN_SEEDS = 5
MIN_CONFIDENCE = 0.8
ROUNDS = 3

Span = tuple[int, int]


def _digits(text: str) -> str:
    return "".join(filter(str.isdigit, text))


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def emails(text: str) -> Iterator[Span]:
    """From each @: the domain after it, and the longest local part before it that
    no earlier address holds."""
    free, at = 0, text.find("@")
    while at >= 0:
        if at >= free and (domain := DOMAIN.match(text, at + 1)):
            start = at
            while start > free and text[start - 1] in LOCAL:
                start -= 1
            if start < at:
                free = domain.end()
                yield start, free
        at = text.find("@", at + 1)


def ips(text: str) -> Iterator[Span]:
    for m in IP.finditer(text):
        if all(len(part) <= 3 and int(part or 0) <= 255 for part in (x.lstrip("0") for x in m[0].split("."))):
            yield m.span()


def cards(text: str) -> Iterator[Span]:
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 14 and 14 <= len(d := _digits(m[0])) <= 19 and luhn(d):
            yield m.span()


def phones(text: str) -> Iterator[Span]:
    for m in PHONE.finditer(text):
        if 10 <= len(_digits(m[0])) <= 15:
            yield m.span()


def _untaken(spans: Iterator[Span], taken: list[Span]) -> Iterator[Span]:
    """The spans that overlap none of those taken, both in order."""
    k = 0
    for a, b in spans:
        while k < len(taken) and taken[k][1] <= a:
            k += 1
        if not (k < len(taken) and taken[k][0] < b):
            yield a, b


def _continues(text: str, start: int, last: Span, new: Span) -> bool:
    """Whether the run ``new`` belongs to the number that begins at ``start`` and whose
    last run is ``last``."""
    before, after = text[slice(*last)], text[slice(*new)]
    if new[0] - last[1] > 3 or text[last[1]: new[0]] not in GAPS or not (SHORT.fullmatch(before) and SHORT.fullmatch(after)):
        return False
    digits, more = len(_digits(text[start: last[1]])), len(_digits(after))
    if more < 2 or digits + more > MOST_DIGITS or before in set("23456789") or (len(_digits(before)) >= LOOSE_DIGITS and more < 3):
        return False
    # What is long enough for a phone number goes on only in groups of four, as cards do.
    return digits < PHONE_DIGITS or len(before) == len(after) == 4


def loose_numbers(text: str, taken: list[Span]) -> Iterator[Span]:
    """Runs from digit to digit that may be an identifier; short ones that stand apart
    by a space or brackets are taken together."""
    start, last = 0, None
    for run in [*_untaken((m.span() for m in LOOSE.finditer(text)), taken), None]:
        if last and run and _continues(text, start, last, run):
            if text[last[1]] == ")" and start == last[0] and text[start - 1: start] == "(":
                start -= 1
        else:
            # Two groups with six digits are more often a date than an identifier.
            if last and len(_digits(text[start: last[1]])) >= LOOSE_DIGITS + (start != last[0]):
                yield start, last[1]
            start = run[0] if run else 0
        last = run


def spelt_addresses(text: str) -> Iterator[Span]:
    """Addresses such as "name at example dot org"."""
    free = 0
    for m in SPELT.finditer(text):
        start = at = m.start()
        while True:
            while start > free and text[start - 1] in LOCAL:
                start -= 1
            if start == at or text[max(free, start - 5): start].lower() != " dot ":
                break
            start = at = start - 5
        if start < m.start():
            free = m.end()
            yield start, free


FINDERS = dict(zip(KINDS, (emails, ips, cards, phones)))


def _context(text: str, start: int) -> str:
    """The two words before a position, in lower case; empty if there aren't two."""
    words = text[max(0, start - CONTEXT_CHARS): start].lower().split()
    return " ".join(words[-2:]) if len(words) >= 2 else ""


def mentions(text: str) -> tuple[list[tuple[str, int, int]], list[dict]]:
    """The regular spans as (kind, start, end), by start and kind; and all
    identifiers with their context, those in no regular format without a kind."""
    found = [(kind, a, b) for kind, find in FINDERS.items() for a, b in find(text)]
    found.sort(key=lambda s: (s[1], KINDS.index(s[0])))
    taken = sorted((a, b) for _, a, b in found)
    every = found + [(None, a, b) for spans in (loose_numbers(text, taken), _untaken(spelt_addresses(text), taken)) for a, b in spans]
    return found, [{"kind": kind, "start": a, "end": b, "context": _context(text, a),
                    "instance": hashlib.sha256(text[a:b].encode("utf-8", "replace")).hexdigest()[:16]}
                   for kind, a, b in every]


_FOUND = pa.schema([
    ("row", pa.int64()), *((f"n_{kind}", pa.int64()) for kind in KINDS), ("base_sha256", pa.string()),
    ("mentions", pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()),
                                     ("context", pa.string()), ("instance", pa.string())])))])
_FOUND_SQL = ("row long, " + "".join(f"n_{kind} long, " for kind in KINDS) + "base_sha256 string, "
              "mentions array<struct<kind: string, start: long, end: long, context: string, instance: string>>")


def _find(documents: DataFrame, keep: list[str]) -> DataFrame:
    """One stored row per document with its mentions, a row number and the columns to keep."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in slices(batches, "_text"):
            rows = []
            for text in batch.column("_text"):
                found, every = mentions(text.as_py() or "")
                spans = ",".join(f"{kind}:{a}:{b}" for kind, a, b in found)
                rows.append({"row": row, "base_sha256": hashlib.sha256(spans.encode()).hexdigest(), "mentions": every}
                            | {f"n_{kind}": sum(f[0] == kind for f in found) for kind in KINDS})
                row += 1
            made = pa.RecordBatch.from_pylist(rows, schema=_FOUND)
            yield pa.RecordBatch.from_arrays([batch.column("_kept"), *made.columns], ["_kept", *_FOUND.names])

    source = documents.select(F.struct(*keep).alias("_kept"), F.col("text").alias("_text"))
    kind = source.schema["_kept"].dataType.simpleString()
    return store(source.mapInArrow(search, f"_kept {kind}, {_FOUND_SQL}"), "identifiers")


def reliable_patterns(edges: DataFrame, rounds: int = ROUNDS, min_seeds: int = MIN_SEEDS,
                      min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Contexts that give an identifier's kind away, from edges (context, instance,
    kind; null if unknown): (context, kind).

    A context counts if at least ``min_seeds`` different known identifiers of one
    kind follow it, and these are ``min_confidence`` of all that do.  Each round
    takes the identifiers that the last one's contexts reveal as known.
    """
    edges = store(edges.filter("context != ''").groupBy("context", "instance").agg(F.min("kind").alias("kind")), "edges")
    patterns = None
    for _ in range(rounds):
        known = edges
        if patterns is not None:
            revealed = (edges.filter("kind is null").join(patterns.withColumnRenamed("kind", "_kind"), "context")
                        .groupBy("instance").agg(F.min("_kind").alias("_kind"), F.max("_kind").alias("_other"))
                        .filter("_kind = _other").drop("_other"))
            known = edges.join(revealed, "instance", "left").withColumn("kind", F.coalesce("kind", "_kind"))
        counts = known.groupBy("context").agg(*[F.count_if(F.col("kind") == kind).alias(kind) for kind in KINDS],
                                              F.count(F.lit(1)).alias("n"))
        best = F.greatest(*KINDS)
        patterns = store(counts.filter((best >= min_seeds) & (best >= min_confidence * F.col("n"))).select(
            "context", F.coalesce(*[F.when(F.col(kind) == best, kind) for kind in KINDS]).alias("kind")), "patterns")
    return patterns


def _order(kind: Column) -> Column:
    return F.array_position(F.array(*map(F.lit, KINDS)), kind)


def find_personal_data(documents: DataFrame, keep: list[str]) -> DataFrame:
    """Per row of ``documents`` the columns to keep (as the struct ``_kept``), the
    number of regular mentions of each kind, the SHA-256 digest of their spans, and
    ``found``: all spans with those that contexts reveal, by start and kind.

    Offsets count code points, ends exclusive.  A null text is empty and holds
    nothing.  Repeated rows are searched each for itself.
    """
    stored = _find(documents, keep)
    each = stored.select("row", F.inline("mentions"))
    patterns = reliable_patterns(each.select("context", "instance", "kind"))
    revealed = (each.filter("kind is null").drop("kind").join(patterns, "context")
                .groupBy("row").agg(F.collect_list(F.struct("start", _order(F.col("kind")).alias("order"), "end", "kind")).alias("revealed")))
    regular = F.transform(F.filter("mentions", lambda m: m["kind"].isNotNull()), lambda m: F.struct(
        m["start"].alias("start"), _order(m["kind"]).alias("order"), m["end"].alias("end"), m["kind"].alias("kind")))
    return stored.join(revealed, "row", "left").withColumn("found", F.sort_array(F.when(
        F.col("revealed").isNull(), regular).otherwise(F.concat(regular, "revealed")))).drop("row", "mentions", "revealed")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """The personal data in every document: counts, a digest, and all spans."""
    found = find_personal_data(read_table(spark, folder, "documents"), ["doc_id"])
    spans = F.array_join(F.transform("found", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select("_kept.doc_id", *[f"n_{kind}" for kind in KINDS], "base_sha256", spans.alias("spans"))


def mask(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """The documents with each piece of personal data replaced by its kind in brackets."""
    found = find_personal_data(documents, documents.columns)
    text = F.col("_kept.text")
    at = lambda done, a, b: F.substring(text, (done["until"] + a).cast("int"), b.cast("int"))
    # Each span adds what lies between it and the last one, then its kind; one that
    # begins inside the last only extends it.
    masked = F.aggregate(
        "found", F.struct(F.lit("").alias("text"), F.lit(0).cast("long").alias("until")),
        lambda done, s: F.struct(
            F.when(s["start"] >= done["until"], F.concat(
                done["text"], at(done, F.lit(1), s["start"] - done["until"]), F.lit("["), F.upper(s["kind"]), F.lit("]")))
            .otherwise(done["text"]).alias("text"),
            F.greatest(s["end"], done["until"]).alias("until")),
        lambda done: F.concat(done["text"], at(done, F.lit(1), F.length(text))))
    text = F.when(F.size("found") > 0, masked).otherwise(text)
    new = {"text": F.col("masked"), "n_chars": F.length("masked").cast("long")}
    return found.select("_kept", text.alias("masked")).select(*[new.get(c, F.col("_kept")[c]).alias(c) for c in documents.columns])
