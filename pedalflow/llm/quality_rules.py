"""Reject low-quality documents by a table of thresholds, in one Spark projection.

The table names measures of a text (length, symbols, stop words, repeated lines)
and the range each must lie in.  It is compiled into a single Column, so the
texts are read once and stay inside the JVM.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalflow.llm.tables import read_table

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\x0b\f\r"
WINDOW = 5

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = [
    "the", "be", "to", "of", "and", "that", "have", "with", "in", "is", "for", "was", "on",
    "der", "die", "das", "und", "von", "zu", "ist", "den", "mit", "ein", "nicht",
    "le", "la", "les", "de", "des", "et", "un", "une", "est", "que", "dans",
    "el", "los", "las", "y", "en", "por", "con", "una", "se", "del",
]


@dataclass(frozen=True)
class Rule:
    """``measure`` must lie in [least, most] in texts of at least ``from_words`` words."""

    measure: str
    least: float | None = None
    most: float | None = None
    from_words: int = 0


RULES = (
    Rule("n_words / 1", least=10),
    Rule("n_repeat_words / n_words", most=0.2),
    Rule("word_chars / n_words", least=2, most=20),
    Rule("n_symbols / n_words", most=0.5),
    Rule("n_dup_lines / n_lines", most=0.5),
    Rule("n_stop_words / 1", least=2, from_words=100),
)


def _windows(hashes: Column) -> Column:
    """A hash for each run of WINDOW words, from the words' hashes."""
    return F.transform(
        F.slice(hashes, 1, F.greatest(F.size(hashes) - (WINDOW - 1), F.lit(0))),
        lambda h, i: F.xxhash64(h, *[F.get(hashes, i + k) for k in range(1, WINDOW)]))


def _in_order(windows: Column) -> Column:
    return F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))


def measures(text: Column, frame: DataFrame) -> DataFrame:
    """``frame`` with a column for each measure of ``text`` (null: empty).

    Only a text with a repeated window sorts its windows, by hash and position:
    one equal to a neighbour is repeated, and covers the words up to the next
    repeated one's start, WINDOW at most.  Each step is a column of its own, as
    Spark would evaluate an expression inside a lambda for every element.
    """
    text = F.coalesce(text, F.lit(""))
    words, hashes, windows, ordered, starts = (F.col(f"_{x}") for x in ("words", "hashes", "windows", "ordered", "starts"))
    same = lambda x, i: F.coalesce(x["h"] == F.get(ordered, i)["h"], F.lit(False))
    length = lambda x, i: F.least(F.coalesce(F.get(starts, i + 1) - x, F.lit(WINDOW)), F.lit(WINDOW))
    frame = (
        frame
        .withColumn("_words", F.array_remove(F.split(text, "[ \\t-\\r]+"), ""))
        .withColumn("_hashes", F.transform(words, lambda w: F.xxhash64(w)))
        .withColumn("_windows", _windows(hashes))
        .withColumn("_ordered", F.when(F.size(F.array_distinct(windows)) < F.size(windows), _in_order(windows)))
        .withColumn("_starts", F.sort_array(F.transform(
            F.filter(ordered, lambda x, i: same(x, i - 1) | same(x, i + 1)), lambda x: x["i"])))
        .withColumn("_covered", F.aggregate(
            F.transform(starts, length), F.lit(0).cast("long"), lambda total, x: total + x))
        .withColumn("_lines", F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(SPACES)) != ""))
    )
    return frame.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("long"),
        "n_lines": F.size("_lines").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": F.coalesce("_covered", F.lit(0).cast("long")),
        "n_stop_words": F.size(F.array_intersect("_words", F.array(*map(F.lit, STOP_WORDS)))).cast("long"),
    }).drop("_words", "_hashes", "_windows", "_ordered", "_starts", "_covered", "_lines")


def passes(rules: tuple[Rule, ...] = RULES) -> Column:
    """One condition that holds where a document meets every rule; a ratio over
    zero counts as met."""
    result = F.lit(True)
    for rule in rules:
        part, whole = rule.measure.split(" / ")
        value = F.col(part) / (F.lit(1) if whole == "1" else F.nullif(F.col(whole), F.lit(0)))
        for bound, holds in ((rule.least, lambda b: value >= b), (rule.most, lambda b: value <= b)):
            if bound is not None:
                result &= F.coalesce(holds(F.lit(float(bound))), F.lit(True)) | (F.col("n_words") < rule.from_words)
    return result


def judge(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Per row of ``documents`` (doc_id, text): its measures, ``base_failed`` (under
    10 words, or over a fifth of the words in repeated five-word windows) and
    ``kept``, the verdict of all rules.

    A null or empty text has no words and fails.  Repeated rows are judged each
    for itself; other columns are ignored.  An empty table gives an empty result.
    """
    measured = measures(F.col("text"), documents.select("doc_id", "text")).drop("text")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return measured.withColumn("base_failed", failed).withColumn("kept", ~failed & passes(rules))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The measures and verdict of every document."""
    return judge(read_table(spark, folder, "documents"))


def keep_good(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """The documents that meet every rule, with their columns unchanged."""
    columns = documents.columns
    row = documents.select(F.struct(*columns).alias("_row"), F.col("text").alias("_text"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    judged = measures(F.col("_text"), row).select("_row", (~failed & passes()).alias("_kept"))
    # A filter would be pushed below the measures and compute them twice.
    return judged.select(F.inline(F.when(F.col("_kept"), F.array("_row")).otherwise(F.array().cast(
        judged.select(F.array("_row")).schema[0].dataType))))
