"""Link vectors that point almost the same way, by NN-descent.

A first neighbour graph comes from random hyperplanes, whose buckets are searched
by brute force; the more planes a bucket takes, the more tables of buckets there are.
Rounds of joins then compare each vector's neighbours, and those that it is a neighbour
of, with one another and keep the nearest; lists that are full of links grow with each round.  A sample of vectors is compared with all to
audit recall; where too many links are missing, the graph gets more hyperplanes.
A large group of near copies fills lists of any length, so the links that a
comparison finds are kept apart from them: each vector points at one that its links
reach.  All vectors so connected are then compared in blocks, so that every link counts.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalflow.llm.components import components
from pedalflow.llm.grouping import groups
from pedalflow.llm.tables import read_table, store

log = logging.getLogger(__name__)

COSINE = 0.9
NEIGHBOURS = 8
TABLES = 12
BUCKET_VECTORS = 200
BLOCK_VECTORS = 1000
ROUNDS = 2
AUDITED = 400
RECALL = 0.98
MOST_EXTENSIONS = 4


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors stored as bytes, as rows of a matrix."""
    return np.frombuffer(b"".join(column.to_pylist())).reshape(len(column), -1)


def unit_vectors(vectors: DataFrame) -> DataFrame:
    """(id, size, unit) of the vectors (vec_id, embedding) that have a direction: not
    null, zero or empty, and all components finite."""

    def scale(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sizes, units = [], [], []
            for i, vector in zip(batch.column("vec_id").to_pylist(), batch.column("embedding").to_pylist()):
                x = np.array([math.nan if v is None else v for v in vector or []], dtype=float)
                # Scaled first, so that squares neither overflow nor vanish.
                if len(x) and np.isfinite(x).all() and (most := np.abs(x).max()) > 0:
                    x = x / most
                    ids.append(i), sizes.append(len(x)), units.append((x / np.sqrt(x @ x)).tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), pa.array(units, pa.binary())],
                                             ["id", "size", "unit"])

    chosen = vectors.filter("vec_id is not null").select("vec_id", "embedding")
    return store(chosen.mapInArrow(scale, "id long, size long, unit binary").dropDuplicates(["id"]), "units")


def _first_reached(linked: np.ndarray) -> np.ndarray:
    """For each member of a group the first that links reach, from a matrix of links."""
    linked = linked | np.eye(len(linked), dtype=bool)
    label = np.arange(len(linked))
    while True:
        least = np.where(linked, label, len(linked)).min(axis=1)
        if (least == label).all():
            return label
        label = least[least]


def _nearest(grouped: DataFrame, keys: list[str], most: int, cosine: float) -> DataFrame:
    """For each member of a group the ``most`` nearest others, and the first member
    that links within the group reach, if it has any: (id, near, reached)."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches, keys):
            if len(group) < 2:
                continue
            ids, x = np.asarray(group["id"]), _matrix(group["unit"])
            cosines = x @ x.T
            np.fill_diagonal(cosines, -2)
            linked = cosines >= cosine
            some = linked.any(axis=1)
            first = ids[_first_reached(linked)] if some.any() else ids
            k = min(most, len(ids) - 1)
            top = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
            near = pa.StructArray.from_arrays([
                pa.array(np.take_along_axis(cosines, top, axis=1).round(6).reshape(-1)), pa.array(ids[top].reshape(-1))], ["cosine", "id"])
            yield pa.RecordBatch.from_arrays([
                pa.array(ids), pa.ListArray.from_arrays(np.arange(0, len(ids) * k + 1, k, dtype=np.int32), near),
                pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(some)]).astype(np.int32), pa.array(first[some]))], ["id", "near", "reached"])

    return grouped.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(
        search, "id long, near array<struct<cosine: double, id: long>>, reached array<long>")


def _merged(lists: DataFrame, most: int, longest: int, cosine: float) -> DataFrame:
    """One list per vector with the nearest of all its lists, and all that its links reached.
    A list holds ``most``, or more while they are links, up to ``longest``."""
    every = lambda name: F.array_distinct(F.flatten(F.collect_list(name)))
    links = F.size(F.filter("near", lambda x: x["cosine"] >= cosine))
    merged = lists.groupBy("id").agg(F.sort_array(every("near"), asc=False).alias("near"), every("reached").alias("reached"))
    return store(merged.withColumn("near", F.slice("near", F.lit(1), F.greatest(F.lit(most), F.least(links, F.lit(longest))))), "neighbours")


def plan_tables(count: int, cosine: float = COSINE, recall: float = RECALL) -> tuple[int, int]:
    """Hyperplanes a table for ``count`` vectors, and the tables in which two vectors at
    ``cosine`` share a bucket at least once with the probability ``recall``."""
    bits = max(1, round(math.log2(max(2, count / BUCKET_VECTORS))))
    together = min((1 - math.acos(cosine) / math.pi) ** bits, 1 - 1e-9)
    return bits, max(TABLES, math.ceil(math.log(1 - recall) / math.log(1 - together)))


def _buckets(units: DataFrame, bits: int, tables: range) -> DataFrame:
    """Units in a bucket per table of hyperplanes, by their sides.  A bucket with far
    more vectors than expected is dealt out to several by id; the rounds that follow
    connect these again."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, units = np.asarray(batch.column("size")), batch.column("unit")
            sides = np.zeros((len(sizes), len(tables)), dtype=np.int64)
            for size in np.unique(sizes).tolist():
                rows = np.flatnonzero(sizes == size)
                x = _matrix(units.take(pa.array(rows)))
                for k, table in enumerate(tables):
                    planes = np.random.default_rng((size, table)).standard_normal((size, bits))
                    sides[rows, k] = (x @ planes > 0) @ (1 << np.arange(bits))
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("size"), units, pa.array(sides.tolist(), pa.list_(pa.int64()))],
                                             ["id", "size", "unit", "sides"])

    placed = units.mapInArrow(place, "id long, size long, unit binary, sides array<long>").select(
        "id", "size", "unit", F.posexplode("sides").alias("table", "side"))
    keys = ["table", "size", "side"]
    parts = placed.groupBy(*keys).agg(F.ceil(F.count(F.lit(1)) / (5 * BUCKET_VECTORS)).alias("parts"))
    return placed.join(parts, keys).withColumn("part", F.pmod(F.xxhash64("id", "table"), "parts"))


def _descend(lists: DataFrame, units: DataFrame, most: int, longest: int, cosine: float) -> DataFrame:
    """Compare each vector, its neighbours and those that it is a neighbour of with one another.

    A vector that very many others have as a neighbour is compared with them in parts."""
    ahead = lists.select(F.col("id").alias("centre"), F.explode("near.id").alias("id"))
    around = ahead.union(ahead.select("id", "centre")).distinct()
    parts = around.groupBy("centre").agg(F.ceil(F.count(F.lit(1)) / (4 * longest)).alias("parts"))
    placed = around.join(parts, "centre").select("centre", F.pmod(F.xxhash64("id"), "parts").alias("part"), "id").union(
        parts.select("centre", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)), "centre"))
    compared = _nearest(placed.join(units, "id").select("centre", "part", "id", "unit"), ["centre", "part"], longest, cosine)
    return _merged(lists.union(compared), most, longest, cosine)


def _links(lists: DataFrame) -> DataFrame:
    return lists.select(F.col("id").alias("a"), F.explode("reached").alias("b"))


def audit(units: DataFrame, cosine: float, sample: int = AUDITED) -> DataFrame:
    """All links (a, b) of ``sample`` vectors, found by comparing them with every other."""
    chosen = units.orderBy(F.xxhash64("id")).limit(sample).toArrow()
    by_size = {}
    for size in set(chosen["size"].to_pylist()):
        rows = chosen.filter(pc.equal(chosen["size"], size))
        by_size[size] = np.asarray(rows["id"].combine_chunks()), _matrix(rows["unit"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ids = np.asarray(batch.column("size")), np.asarray(batch.column("id"))
            for size, (asked, x) in by_size.items():
                rows = np.flatnonzero(sizes == size)
                if len(rows):
                    a, b = np.nonzero(x @ _matrix(batch.column("unit").take(pa.array(rows))).T >= cosine)
                    other = asked[a] != ids[rows][b]
                    yield pa.RecordBatch.from_arrays([pa.array(asked[a][other]), pa.array(ids[rows][b][other])], ["a", "b"])

    return store(units.mapInArrow(search, "a long, b long"), "audit")


def recall_of(audited: DataFrame, reached: DataFrame) -> float:
    """The share of ``audited`` links (a, b) whose ends are in one component of ``reached``
    (id, component), averaged over components, so that a large one counts no more than a
    small one.  A vector that nothing reached is a component of its own."""
    of = lambda name: reached.select(F.col("id").alias(name), F.col("component").alias(f"of_{name}"))
    shares = audited.join(of("a"), "a", "left").join(of("b"), "b", "left").groupBy(F.coalesce("of_a", "a")).agg(
        F.avg(F.coalesce(F.col("of_a") == F.col("of_b"), F.lit(False)).cast("int")).alias("share"))
    share = shares.agg(F.avg("share")).first()[0]
    return 1.0 if share is None else share


def _count_links(units: DataFrame, reached: DataFrame, cosine: float) -> tuple[DataFrame, DataFrame]:
    """All links among the vectors of each component, counted per vector, and enough
    of them to connect what they connect.  Two blocks are compared at a time."""
    sizes = reached.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK_VECTORS).cast("int").alias("blocks"))
    placed = reached.join(sizes, "component").withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int")).withColumn(
        "with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    placed = placed.select("id", F.col("component").alias("group"), "block", F.least("block", "with").alias("one"), F.greatest("block", "with").alias("other"))
    keys = ["group", "one", "other"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches, keys):
            ids, block, x = np.asarray(group["id"]), np.asarray(group["block"]), _matrix(group["unit"])
            linked = x @ x.T >= cosine
            np.fill_diagonal(linked, False)
            label = _first_reached(linked)
            if block.min() != block.max():
                linked &= block[:, None] != block[None, :]
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(ids[label]), pa.array(linked.sum(axis=1))], ["id", "to", "n"])

    counted = store(placed.join(units, "id").select(*keys, "block", "id", "unit").repartition(*keys).sortWithinPartitions(*keys, "id")
                    .mapInArrow(count, "id long, to long, n long"), "links")
    return counted.groupBy("id").agg(F.sum("n").alias("n_links")), counted.select(F.col("id").alias("a"), F.col("to").alias("b"))


def link_vectors(vectors: DataFrame, cosine: float = COSINE, most: int = NEIGHBOURS) -> DataFrame:
    """Per vector (vec_id, embedding): ``n_links``, the others at a cosine of at least
    ``cosine``; ``component_id``, the smallest vec_id that links reach; and ``kept``,
    whether that is its own.

    Vectors that are null, zero, or hold null or non-finite components have no links,
    nor do vectors of different lengths with each other.  Rows without an id are left
    out, and of rows that repeat one, one is taken.  Other columns are ignored.  A
    warning is logged if the audit finds too many links missing to the end.
    """
    units = unit_vectors(vectors)
    audited = audit(units, cosine)
    bits, planned = plan_tables(units.count(), cosine)
    tables, lists, longest = 0, None, most
    for _ in range(MOST_EXTENSIONS):
        # A few tables at a time, so that shuffles stay small.
        for start in range(tables, tables + planned, TABLES):
            some = range(start, min(start + TABLES, tables + planned))
            new = _nearest(_buckets(units, bits, some), ["table", "size", "side", "part"], most, cosine)
            lists = _merged(new if lists is None else lists.union(new), most, longest, cosine)
        tables += planned
        for _ in range(ROUNDS):
            longest *= 2
            lists = _descend(lists, units, most, longest, cosine)
        recall = recall_of(audited, store(components(_links(lists)), "reached"))
        if recall >= RECALL:
            break
    else:
        log.warning("Links are missing: %.1f%% of the audited ones were found with %d tables, %.1f%% are wanted",
                    100 * recall, tables, 100 * RECALL)
    reached = components(_links(lists).union(audited))
    counts, links = _count_links(units, reached, cosine)
    found = components(links).withColumnRenamed("id", "vec_id").join(counts.withColumnRenamed("id", "vec_id"), "vec_id")
    return vectors.filter("vec_id is not null").select("vec_id").distinct().join(found, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id")).withColumn(
        "kept", F.col("vec_id") == F.col("component_id"))


def vector_links(spark: SparkSession, folder: str) -> DataFrame:
    """The links of every embedding."""
    return link_vectors(read_table(spark, folder, "embeddings"))
