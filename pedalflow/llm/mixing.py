"""Mix documents of several sources so that each takes its target share of words.

Targets follow weights; no source gives more than a few times its size, and what
it can't give goes to the others.  Each source's documents lie in blocks, which
are drawn pass after pass in a new random order until the target is met to the
word.  A splitting tree deals the drawn blocks out to output shards: a node halves
its shards and draws from the multivariate hypergeometric distribution how many of
each source's blocks go left.  So every shard gets disjoint blocks in random
proportions around the target, as if all had been shuffled together.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pedalflow.llm.tables import read_table, store

WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
BLOCK_DOCUMENTS = 512
#: Blocks of a source; those of larger sources hold more documents.
MOST_BLOCKS = 20_000
SHARDS = 32
#: Words of a partition of the mixed documents; the largest mixes have several in a shard.
PARTITION_WORDS = 5_000_000
MOST_SHARDS = 4096
SPACE = "[ \\t-\\r]+"


def targets(sources: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """``sources`` (source, source_size, one row each) with ``place``, counted by
    code point with null last, and ``target``.

    The weights repeat along that order.  Sources are filled to one level per unit
    of weight; those whose limit lies below it stop there, so in order of limit per
    weight the level follows from running sums.
    """
    every = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy("_ratio", "place").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    before = lambda column: F.coalesce(F.sum(column).over(by_limit), F.lit(0.0))
    frame = (
        sources.withColumn("place", F.row_number().over(every) - 1)
        .withColumn("_weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), F.col("place") % len(weights)))
        .withColumn("_limit", F.col("source_size") * float(most))
        .withColumn("_ratio", F.col("_limit") / F.col("_weight"))
        .withColumn("_level", (F.sum(F.col("source_size").cast("double")).over(whole) - before("_limit"))
                    / (F.sum("_weight").over(whole) - before("_weight")))
    )
    level = F.max(F.when(F.col("_ratio") > F.col("_level"), F.col("_level"))).over(whole)
    return frame.withColumn("target", F.least("_limit", F.coalesce(level * F.col("_weight"), "_limit"))).select(
        *sources.columns, "place", "target")


def hypergeometric(total: Column, marked: Column, drawn: Column, uniform: Column) -> Column:
    """How many of ``drawn`` from ``total`` items are ``marked``, for a uniform number.

    Probabilities are taken relative to the most likely count and run outward from
    it; beyond twelve times the root of the draws they vanish in double precision.
    """
    number = lambda x: x.cast("double")
    mode = F.floor((number(drawn) + 1) * (number(marked) + 1) / (number(total) + 2))
    steps = F.sequence(F.lit(1), F.least(F.greatest(drawn, F.lit(1)), F.ceil(12 * F.sqrt(drawn)) + 12).cast("int"))
    rest = number(total - marked - drawn)

    def next_weights(s: Column, j: Column) -> tuple[Column, Column]:
        k, m = number(mode) + j - 1, number(mode) - j + 1
        up = s["up"] * (marked - k) * (drawn - k) / ((k + 1) * (rest + k + 1))
        down = s["down"] * m * (rest + m) / ((marked - m + 1) * (drawn - m + 1))
        return (F.when((k < marked) & (k < drawn), up).otherwise(0.0),
                F.when((m > 0) & (rest + m > 0), down).otherwise(0.0))

    def add(s: Column, j: Column) -> Column:
        up, down = next_weights(s, j)
        return F.struct(up.alias("up"), down.alias("down"), (s["sum"] + up + down).alias("sum"))

    one = F.lit(1.0)
    start = F.struct(one.alias("up"), one.alias("down"), one.alias("sum"))
    goal = uniform * F.aggregate(steps, start, add, lambda s: s["sum"])

    def find(s: Column, j: Column) -> Column:
        up, down = next_weights(s, j)
        reached = (F.when(s["at"].isNotNull(), s["at"]).when(s["sum"] + up >= s["goal"], mode + j)
                   .when(s["sum"] + up + down >= s["goal"], mode - j))
        return F.struct(up.alias("up"), down.alias("down"), (s["sum"] + up + down).alias("sum"),
                        s["goal"].alias("goal"), reached.cast("long").alias("at"))

    found = F.aggregate(steps, F.struct(
        one.alias("up"), one.alias("down"), one.alias("sum"), goal.alias("goal"),
        F.when(goal <= 1, mode).cast("long").alias("at")), find, lambda s: s["at"])
    return F.coalesce(found, mode.cast("long"))


def split_blocks(quotas: DataFrame, shards: int = SHARDS, seed: int = 0) -> DataFrame:
    """Deal each source's blocks out to shards: ``quotas`` (place, blocks) gives
    (place, ends), where ``ends`` lists after how many of the source's blocks each
    shard's part is over.

    Every node of the tree splits its array of counts, source by source, so the
    work is bounded by sources times shards.
    """
    uniform = lambda i: (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "shard", "shards", i), 11) + 0.5) * 2.0**-53
    nodes = quotas.agg(F.array_sort(F.collect_list(F.struct("place", F.col("blocks").cast("long").alias("n")))).alias("counts")).select(
        F.lit(0).alias("shard"), F.lit(shards).alias("shards"), "counts")
    whole = lambda x: F.aggregate(x, F.lit(0).cast("long"), lambda total, c: total + c["n"])
    while shards > 1:
        half = F.floor(F.col("shards") / 2).cast("int")
        nodes = nodes.withColumn("total", whole(F.col("counts"))).withColumn(
            "left", F.when(F.col("shards") > 1, F.floor(F.col("total") * half / F.col("shards") + 0.5)).otherwise(F.col("total")))
        empty = F.array().cast("array<struct<place:int,n:bigint>>")

        def deal(s: Column, c: Column) -> Column:
            n = hypergeometric(s["total"], c["n"], s["left"], uniform(c["place"]))
            return F.struct((s["total"] - c["n"]).alias("total"), c["n"].alias("n"), n.alias("taken"), s["left"].alias("left"),
                            c["place"].alias("place"), s["counts"].alias("counts"))

        def keep(s: Column) -> Column:
            return F.struct(s["total"].alias("total"), (s["left"] - s["taken"]).alias("left"), F.concat(
                s["counts"], F.array(F.struct(s["place"].cast("int").alias("place"), s["taken"].alias("n")))).alias("counts"))

        start = F.struct(F.col("total").alias("total"), F.col("left").cast("long").alias("left"), empty.alias("counts"))
        # The inner list has one element, so that a draw is made once and used thrice.
        drawn = F.aggregate("counts", start, lambda s, c: F.get(F.transform(F.array(deal(s, c)), keep), F.lit(0)), lambda s: s["counts"])
        others = F.zip_with("counts", "drawn", lambda a, b: F.struct(a["place"].alias("place"), (a["n"] - b["n"]).alias("n")))
        nodes = nodes.withColumn("drawn", drawn).withColumn("others", others).select(F.inline(F.when(
            F.col("shards") > 1, F.array(
                F.struct(F.col("shard").alias("shard"), half.alias("shards"), F.col("drawn").alias("counts")),
                F.struct((F.col("shard") + half).alias("shard"), (F.col("shards") - half).alias("shards"), F.col("others").alias("counts"))))
            .otherwise(F.array(F.struct("shard", "shards", "counts")))))
        shards = (shards + 1) // 2
    parts = nodes.select("shard", F.inline("counts")).withColumn(
        "end", F.sum("n").over(Window.partitionBy("place").orderBy("shard")))
    return parts.groupBy("place").agg(F.transform(
        F.array_sort(F.collect_list(F.struct("shard", "end"))), lambda x: x["end"]).alias("ends"))


def _blocks(rows: Column) -> Column:
    return F.least(F.ceil(rows / BLOCK_DOCUMENTS), F.lit(MOST_BLOCKS)).cast("int")


def _deal(blocks: DataFrame, most: int, shards: int, seed: int) -> DataFrame:
    """Draw blocks (place, block, target, words) in random order, up to ``most`` times each,
    until their source's target is met: for each draw its ``number``, the ``take`` of its
    ``words``, all but for a source's last, and its ``shard``."""
    in_order = Window.partitionBy("place").orderBy("pass", F.xxhash64(F.lit(seed), "pass", "block"), "block")
    before = F.coalesce(F.sum("words").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    take = F.greatest(F.least(F.round("target").cast("long") - before, "words"), F.lit(0))
    drawn = store(blocks.withColumn("pass", F.explode(F.sequence(F.lit(0), F.lit(most - 1)))).select(
        "place", "block", "words", (F.row_number().over(in_order) - 1).alias("number"), take.alias("take")).filter("take > 0"), "draws")
    ends = split_blocks(drawn.groupBy("place").agg(F.count(F.lit(1)).alias("blocks")), shards, seed)
    shard = F.size(F.filter("ends", lambda end: end <= F.col("number")))
    return drawn.join(ends, "place").select("place", "block", "words", "number", "take", shard.alias("shard"))


def draw(documents: DataFrame, keep: list[str], weights: tuple[float, ...] = WEIGHTS, most: int = MOST_REPEATS,
         shards: int = SHARDS, seed: int = 0) -> DataFrame:
    """Per row of ``documents`` (doc_id, text, source) the columns to keep (as the
    struct ``_kept``), ``size`` in words, its source's ``source_size`` and
    ``target``, and ``draws``: for each time that it is taken, the output shard and
    the words taken.

    A source's taken words equal its target, rounded; for that, one document a
    source is cut.  Null texts have size 0; null is a source of its own.  Repeated
    rows count each for itself.  The same input and seed give the same mix.
    """
    size = F.size(F.array_remove(F.split(F.coalesce("text", F.lit("")), SPACE), "")).cast("long")
    rows = store(documents.select(F.struct(*keep).alias("_kept"), "doc_id", "source", size.alias("size"))
                 .withColumn("row", F.monotonically_increasing_id()), "sizes")
    key = F.coalesce("doc_id", -F.col("row"))
    per_source = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("_rows"))
    sources = store(targets(per_source, weights, most).withColumn(
        "n_blocks", _blocks(F.col("_rows"))).drop("_rows"), "sources")
    placed = rows.join(sources, rows.source.eqNullSafe(sources.source)).drop("source").withColumn(
        "block", F.pmod(F.xxhash64(F.lit(seed), key), "n_blocks").cast("int"))

    blocks = placed.groupBy("place", "block", "target").agg(F.sum("size").alias("words"))
    dealt = _deal(blocks, most, shards, seed).groupBy("place", "block").agg(
        F.sort_array(F.collect_list(F.struct("number", "shard", "take"))).alias("_draws"))

    in_block = Window.partitionBy("place", "block").orderBy(F.xxhash64(F.lit(seed + 1), key), "row")
    earlier = F.coalesce(F.sum("size").over(in_block.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    share = placed.select("row", "place", "block", "source_size", "target", earlier.alias("_before")).join(
        dealt, ["place", "block"], "left").drop("place", "block")
    words = lambda d: F.greatest(F.least(d["take"] - F.col("_before"), F.col("size")), F.lit(0))
    return rows.join(share, "row").select("_kept", "size", "source_size", "target", F.coalesce(F.filter(
        F.transform("_draws", lambda d: F.struct(d["shard"].alias("shard"), words(d).alias("words"))),
        lambda d: d["words"] > 0), F.array()).alias("draws"))


def mix_quotas(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the mix takes, and its source's target."""
    taken = F.aggregate("draws", F.lit(0).cast("long"), lambda total, d: total + d["words"])
    return draw(read_table(spark, folder, "documents"), ["doc_id"]).select(
        "_kept.doc_id", "size", "source_size", "target", taken.alias("taken"))


def mixed(spark: SparkSession, documents: DataFrame, folder: str, seed: int = 0) -> DataFrame:
    """The mixed documents: one row for each time that one is taken, shard by shard in
    random order.

    Documents are taken whole, those without words never, so a source's words come within half a document of its
    target.  Only their sizes are stored and blocks are drawn from these; texts move once,
    to their shard.  Rows with equal ids and texts are taken alike."""
    key = F.xxhash64(F.lit(seed), "doc_id", "text")
    size = F.size(F.array_remove(F.split(F.coalesce("text", F.lit("")), SPACE), "")).cast("long")
    sizes = store(documents.select("source", key.alias("key"), size.alias("size")), "sizes")
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), _blocks(F.count(F.lit(1))).alias("n_blocks"))
    sources = store(targets(per_source), "sources").select(F.col("source").alias("from"), "place", "target", "n_blocks")

    def placed(rows: DataFrame) -> DataFrame:
        return rows.join(sources, F.col("source").eqNullSafe(F.col("from"))).withColumn("block", F.pmod("key", "n_blocks").cast("int"))

    total = sources.agg(F.sum("target")).first()[0] or 0
    partitions = max(1, math.ceil(total / PARTITION_WORDS))
    shards = min(partitions, MOST_SHARDS)
    in_shard = math.ceil(partitions / shards)
    sized = placed(sizes)
    dealt = store(_deal(sized.groupBy("place", "block", "target").agg(F.sum("size").alias("words")), MOST_REPEATS, shards, seed), "dealt")
    draws = dealt.groupBy("place", "block").agg(F.collect_list(F.struct("number", "shard", (F.col("take") < F.col("words")).alias("in_part"))).alias("draws"))

    # A source's last draw is of part of a block: its documents up to what is wanted.
    parts = dealt.filter("take < words").select("place", "block", "take")
    in_block = Window.partitionBy("place", "block").orderBy("key").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    wanted = sized.join(parts, ["place", "block"]).withColumn("until", F.sum("size").over(in_block)).groupBy("place", "key").agg(
        F.max(F.col("until") - F.col("take")).alias("over"), F.sum("size").alias("size")).filter("2 * over <= size").select(
        "place", "key", F.lit(True).alias("wanted"))
    rows = placed(documents.filter(F.col("text").rlike("[^ \\t-\\r]")).select(F.struct(*documents.columns).alias("kept"), "source", key.alias("key")))
    taken = rows.join(draws, ["place", "block"]).join(store(wanted, "wanted"), ["place", "key"], "left").select(
        "kept", "key", F.explode("draws").alias("draw")).filter(~F.col("draw.in_part") | F.col("wanted"))
    taken = taken.select("kept", "draw.shard", F.xxhash64("key", "draw.number").alias("order"))
    partition = F.col("shard") * in_shard + F.pmod("order", F.lit(in_shard)).cast("int")
    return taken.repartitionById(shards * in_shard, partition).sortWithinPartitions("shard", "order").select("kept.*")
