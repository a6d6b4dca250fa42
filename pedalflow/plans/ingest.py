"""Archive ingest: from trip archives in an object store to uniform trip files,
and from uniform files to the typed raw trip table.

Layout of an ingest store (a shared folder)::

    <store>/uniform/run_id=<run>/archive_key=<key>/part-*   uniform rows, gzip CSV
    <store>/manifest/                      one row per output: its key, run and row count
    <store>/runs/<run>/members, records    staged work of one run
    <store>/runs/<run>/errors              why each failed archive failed
    <store>/runs/<run>/repairs             what a repair found, output by output

An archive is all or nothing.  Each run stages its extracted members and
records as tables first (so a lost executor only repeats its own task, and the
Python steps never run twice), writes the uniform rows of archives with no
error under its own name, and only then appends them to the manifest, as one
file.  For each key the manifest's latest row names the valid output, so that
append publishes new outputs, and replaces repaired ones, all at once.  A run
stopped before it leaves every earlier output valid, and the next run does the
unfinished archives again; a finished archive isn't read again.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pedalflow.functions import archive_key
from pedalflow.operators.conform import conform_records
from pedalflow.plans.storage import materialize, read_or_none, replace_table
from pedalflow.schemas import RAW_DOUBLE_COLUMNS, RAW_TRIPS_SCHEMA, UNIFORM_COLUMNS
from pedalflow.sources.archives import CHUNK_BYTES, cut_members, extract_members, first_faults, read_headers, split_records

OUTPUT_PREFIX = "uniform/"
OUTPUT_SUFFIX = ".csv.gz"

MANIFEST_SCHEMA = T.StructType([
    T.StructField("archive_key", T.StringType()),
    T.StructField("object_name", T.StringType()),
    T.StructField("num_rows", T.LongType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("updated_at", T.TimestampNTZType()),
    T.StructField("published_at", T.TimestampType()),
])

# Uniform files are CSV with a header; quotes are doubled inside quoted fields,
# and values keep their surrounding spaces.
UNIFORM_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


@dataclass(frozen=True)
class IngestStore:
    """Folders of one ingest store under a shared root."""

    root: str

    @property
    def uniform(self) -> str:
        return f"{self.root}/uniform"

    @property
    def manifest(self) -> str:
        return f"{self.root}/manifest"

    def run_folder(self, run_id: str) -> str:
        return f"{self.root}/runs/{run_id}"


def finished_archives(spark: SparkSession, store: IngestStore) -> DataFrame:
    """The valid output of each key: which run wrote it, from which archive, as updated
    when, and its number of rows."""
    found = read_or_none(lambda: spark.read.schema(MANIFEST_SCHEMA).parquet(store.manifest))
    if found is None:
        return spark.createDataFrame([], MANIFEST_SCHEMA)
    latest = F.max_by(F.struct(*[F.col(c) for c in found.columns if c != "archive_key"]), "published_at").alias("latest")
    return found.groupBy("archive_key").agg(latest).select("archive_key", "latest.*")


def _append_to_manifest(outputs: DataFrame, objects: DataFrame, store: IngestStore, run_id: str) -> None:
    """Publish ``outputs`` (archive_key, object_name, num_rows) of a run, all at once."""
    added = outputs.join(_updates(objects), "object_name", "left").select(
        "archive_key", "object_name", "num_rows", F.lit(run_id).alias("run_id"), "updated_at",
        F.current_timestamp().alias("published_at"))
    added.coalesce(1).write.mode("append").parquet(store.manifest)


def _updates(objects: DataFrame) -> DataFrame:
    """When each object was last updated; null in listings that don't say."""
    when = F.col("updated_at") if "updated_at" in objects.columns else F.lit(None)
    return objects.select("object_name", when.cast("timestamp_ntz").alias("updated_at"))


def archive_scan(objects: DataFrame, finished: DataFrame | None = None,
                 earlier: DataFrame | None = None) -> DataFrame:
    """Trip archives in the store listing, with their output key, whether they
    are the first (smallest name) for that key, and whether an output exists
    (an object ``uniform/<key>.csv.gz``, or an entry in ``finished``).

    ``earlier`` lists object names seen by earlier runs of a stream: an
    archive whose key an earlier object already had is not first for its key,
    and an output object listed earlier still counts.

    Only names and sizes are read; archive bytes are pruned from the scan.
    """
    listing = objects.select("object_name", "size_bytes")
    if earlier is not None:
        listing = listing.unionByName(
            earlier.select("object_name", F.lit(None).cast("long").alias("size_bytes")))
    name = F.col("object_name")
    archives = listing.filter(
        F.lower(name).endswith(".zip") & ~name.startswith(OUTPUT_PREFIX) & (name != "index.html")
    ).withColumn("archive_key", archive_key(name))
    outputs = listing.filter(name.startswith(OUTPUT_PREFIX) & name.endswith(OUTPUT_SUFFIX)).select(
        F.col("object_name").alias("output_name"), F.lit(True).alias("in_store"))
    by_key = Window.partitionBy("archive_key")
    scan = (
        archives.withColumn("first_for_key", name == F.min(name).over(by_key))
        .join(outputs, F.concat(F.lit(OUTPUT_PREFIX), F.col("archive_key"), F.lit(OUTPUT_SUFFIX))
              == F.col("output_name"), "left")
    )
    has_output = F.coalesce(F.col("in_store"), F.lit(False))
    if earlier is not None:
        old = earlier.select(F.col("object_name").alias("old_name"), F.lit(True).alias("is_old"))
        scan = scan.join(old, F.col("object_name") == F.col("old_name"), "left")
        old_keys = earlier.filter(F.lower(F.col("object_name")).endswith(".zip")).select(
            archive_key(F.col("object_name")).alias("old_key"), F.lit(True).alias("key_seen")).distinct()
        scan = scan.filter(F.col("is_old").isNull()).join(
            old_keys, F.col("archive_key") == F.col("old_key"), "left").withColumn(
            "first_for_key", F.col("first_for_key") & F.col("key_seen").isNull())
    if finished is not None:
        done = finished.select(F.col("archive_key").alias("done_key"), F.lit(True).alias("done")).distinct()
        scan = scan.join(done, F.col("archive_key") == F.col("done_key"), "left")
        has_output = has_output | F.coalesce(F.col("done"), F.lit(False))
    return scan.select("object_name", "archive_key", "first_for_key", has_output.alias("has_output"),
                       "size_bytes")


def pending_archives(scan: DataFrame) -> DataFrame:
    """Archives an incremental run still has to process."""
    return scan.filter(F.col("first_for_key") & ~F.col("has_output")).select(
        "object_name", "archive_key", "size_bytes")


def _whole_members(objects: DataFrame, scan: DataFrame, with_payload: bool) -> DataFrame:
    """Members of the archives of the scan in which every ZIP, nested ones too, opens."""
    archives = objects.join(scan.select("object_name"), "object_name", "left_semi").repartition("object_name")
    members = materialize(extract_members(archives, with_payload), "archive-members")
    return members.filter("error is null").join(members.filter("error is not null").select("object_name").distinct(), "object_name", "left_anti")


def archive_members(objects: DataFrame, scan: DataFrame) -> DataFrame:
    """The CSV members ingest reads from every archive of the scan that opens:
    junk skipped, month-folder duplicates dropped; an archive with an
    unreadable ZIP (outer or nested) gives no rows."""
    return _whole_members(objects, scan, with_payload=False).select(
        "object_name", "member_path",
        F.concat_ws("::", F.col("object_name"), F.col("member_path")).alias("source_file"),
    )


def records_of_members(members: DataFrame, chunk_bytes: int = CHUNK_BYTES, uniform: bool = False) -> DataFrame:
    """Records, chunk summaries and errors of member rows (lazy).

    Members are spread over tasks by (archive, member) to be inflated and cut;
    the text chunks are spread again by (archive, member, chunk) to be parsed,
    so neither a big archive nor a big member is read by one task."""
    by_member = members.repartition("object_name", "member_path")
    chunks = cut_members(by_member, chunk_bytes).repartition("object_name", "member_path", "chunk_no")
    return split_records(chunks, uniform=uniform)


def member_records(objects: DataFrame, archives: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Records, chunk summaries and errors of the given archives (lazy)."""
    content = objects.join(archives.select("object_name"), "object_name", "left_semi") \
        .repartition("object_name")
    return records_of_members(extract_members(content, with_payload=True), chunk_bytes)


def _member_summaries(records: DataFrame) -> DataFrame:
    """One row per member from its chunks' summary rows: layout, header width
    and record count."""
    return records.filter(F.col("kind") == "member").groupBy("object_name", "member_path").agg(
        F.max("layout").alias("layout"), F.max("num_fields").alias("num_fields"),
        F.sum("num_rows").cast("long").alias("num_rows"))


def member_layouts(objects: DataFrame, scan: DataFrame) -> DataFrame:
    """Layout and header width of each member ('empty' for a zero-byte file), whatever
    follows the header."""
    return read_headers(_whole_members(objects, scan, with_payload=True)).select(
        F.concat_ws("::", F.col("object_name"), F.col("member_path")).alias("source_file"),
        "layout", "num_fields")


def member_row_counts(records: DataFrame) -> DataFrame:
    """Records per readable member (layout 'A' or 'B')."""
    return _member_summaries(records).filter(F.col("layout").isin("A", "B")).select(
        F.concat_ws("::", F.col("object_name"), F.col("member_path")).alias("source_file"), "num_rows")


def ok_uniform_rows(records: DataFrame) -> DataFrame:
    """Uniform rows of every archive that has no error, with its ``archive_key``."""
    failed = records.filter(F.col("kind") == "error").select("object_name").distinct()
    good = records.join(failed, "object_name", "left_anti")
    return conform_records(good).withColumn("archive_key", archive_key(F.col("object_name")))


def _archive_outcomes(records: DataFrame) -> DataFrame:
    """Per archive: whether it failed, and its record count."""
    return records.groupBy("object_name").agg(
        F.max(F.col("kind") == "error").alias("failed"),
        F.count_if(F.col("kind") == "record").alias("num_rows"),
    )


def _stage(spark: SparkSession, objects: DataFrame, names: DataFrame, run: str, chunk_bytes: int) -> DataFrame:
    """Read the named archives once: their members' compressed bytes are stored, then
    their records, which are returned; and why each failed archive failed, for whoever
    fixes the source.  Archives are spread by name, so each task opens few of them."""
    content = objects.join(names.select("object_name"), "object_name", "left_semi")
    members = extract_members(content.repartition("object_name"), with_payload=True)
    members.write.mode("overwrite").parquet(f"{run}/members")
    records_of_members(spark.read.parquet(f"{run}/members"), chunk_bytes).write.mode("overwrite").parquet(f"{run}/records")
    records = spark.read.parquet(f"{run}/records")
    failed = records.filter(F.col("kind") == "error").select("object_name").distinct()
    first_faults(content.join(failed, "object_name", "left_semi").repartition("object_name")).withColumn(
        "run_id", F.lit(run.rsplit("/", 1)[-1])).write.mode("overwrite").parquet(f"{run}/errors")
    return records


def _write_outputs(records: DataFrame, outputs: DataFrame, store: IngestStore, run_id: str) -> None:
    """Write the uniform rows of ``outputs`` (archive_key, object_name, num_rows), each
    with a header, also where it has no rows.

    Rows are spread by chunk, so a big archive is written (and later loaded) as many
    files; each task writes its keys one after another."""
    order = ["archive_key", "member_path", "chunk_no", "record_no"]
    chosen = records.join(outputs.select("object_name"), "object_name", "left_semi")
    rows = (ok_uniform_rows(chosen).repartition("archive_key", "member_path", "chunk_no").sortWithinPartitions(*order)
            .select(*UNIFORM_COLUMNS, F.lit(run_id).alias("run_id"), "archive_key"))

    def writer(df: DataFrame):
        return df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_id", "archive_key").option(
            "compression", "gzip")

    writer(rows).options(**UNIFORM_CSV_OPTIONS).csv(store.uniform)
    headers = outputs.filter(F.col("num_rows") == 0).select(
        F.lit(",".join(UNIFORM_COLUMNS)).alias("value"), F.lit(run_id).alias("run_id"), "archive_key")
    writer(headers).text(store.uniform)


def run_ingest(spark: SparkSession, objects: DataFrame, store: IngestStore,
               max_archives: int | None = None, chunk_bytes: int = CHUNK_BYTES,
               earlier: DataFrame | None = None, run_id: str | None = None) -> DataFrame:
    """One incremental ingest run; returns the per-archive report.

    A run that is repeated under its own ``run_id`` reports what it had finished
    before as its own work, without reading it again.

    ``max_archives`` bounds the archives one run takes (the first pending ones
    by name); the rest stay pending for the next run.  Report statuses: SKIP
    (an output exists, or an earlier name has the same key), OK (with the
    number of uniform rows), ERROR (unreadable ZIP or unknown CSV layout; no
    rows published), PENDING (left for a later run by ``max_archives``).
    """
    run_id = run_id or uuid.uuid4().hex[:12]
    run = store.run_folder(run_id)
    scan_path = f"{run}/scan"
    scan_df = archive_scan(objects, finished_archives(spark, store), earlier)
    scan_df.write.mode("overwrite").parquet(scan_path)
    scan = spark.read.parquet(scan_path)
    todo = pending_archives(scan)
    if max_archives is not None:
        order = Window.orderBy("object_name")
        todo = todo.withColumn("_n", F.row_number().over(order)).filter(F.col("_n") <= max_archives).drop("_n")

    records = _stage(spark, objects, todo, run, chunk_bytes)
    done = materialize(
        todo.join(_archive_outcomes(records), "object_name", "left").filter(~F.coalesce(F.col("failed"), F.lit(False)))
        .select("archive_key", "object_name", F.coalesce(F.col("num_rows"), F.lit(0)).alias("num_rows")), "done", store.root)
    _write_outputs(records, done, store, run_id)
    _append_to_manifest(done, objects, store, run_id)

    taken = todo.select("object_name", F.lit(True).alias("taken"))
    ingested = finished_archives(spark, store).filter(F.col("run_id") == run_id).select("object_name", "num_rows")
    return scan.join(taken, "object_name", "left").join(ingested, "object_name", "left").select(
        "object_name", "archive_key",
        F.when(F.col("num_rows").isNotNull(), F.lit("OK"))
        .when(~F.col("first_for_key") | F.col("has_output"), F.lit("SKIP"))
        .when(F.col("taken").isNull(), F.lit("PENDING"))
        .otherwise(F.lit("ERROR")).alias("status"),
        "num_rows")


def _stored_outputs(objects: DataFrame) -> DataFrame:
    """Objects that hold an earlier run's output, with their ``archive_key``."""
    name = F.col("object_name")
    return objects.filter(name.startswith(OUTPUT_PREFIX) & name.endswith(OUTPUT_SUFFIX)).withColumn(
        "archive_key", F.expr(f"substring(object_name, {len(OUTPUT_PREFIX) + 1}, length(object_name) - {len(OUTPUT_PREFIX + OUTPUT_SUFFIX)})"))


def repair_outputs(spark: SparkSession, objects: DataFrame, store: IngestStore, chunk_bytes: int = CHUNK_BYTES,
                   run_id: str | None = None) -> DataFrame:
    """Find outputs that miss records or are older than their archive, and replace them.

    Every archive that has an output is ingested afresh, unless this store published the
    output and the archive wasn't updated since.  Per archive: ``output_rows`` as found,
    ``archive_rows`` (null if the archive fails), ``finding`` (failed, mismatch, outdated
    or good) and ``published_rows`` afterwards.  Mismatching and outdated outputs are
    replaced whole, by one append to the manifest; all others keep their files."""
    run_id = run_id or uuid.uuid4().hex[:12]
    run = store.run_folder(run_id)
    finished = finished_archives(spark, store)
    scan = archive_scan(objects, finished).filter("first_for_key and has_output").select("object_name", "archive_key")

    own = finished.select("archive_key", F.col("object_name").alias("source"), F.col("num_rows").alias("output_rows"),
                          F.col("updated_at").alias("as_of"))
    earlier = _stored_outputs(objects).join(finished, "archive_key", "left_anti")
    files = materialize(records_of_members(_as_members(earlier), chunk_bytes, uniform=True).filter("kind = 'member'"), "output-rows", store.root)
    counted = files.groupBy("object_name").agg(F.sum("num_rows").alias("output_rows"))
    found = earlier.select("archive_key", "object_name").join(counted, "object_name").join(_updates(objects), "object_name").select(
        "archive_key", F.lit(None).cast("string").alias("source"), "output_rows", F.col("updated_at").alias("as_of"))
    held = scan.join(own.unionByName(found), "archive_key").join(_updates(objects), "object_name").withColumn(
        "newer", F.coalesce(F.col("updated_at") > F.col("as_of"), F.lit(False)))
    # An output that this store published stays good until its own archive changes.
    changed = F.col("source").isNull() | (F.col("newer") & (F.col("source") == F.col("object_name")))
    held = materialize(held.withColumn("reread", changed), "outputs", store.root)

    records = _stage(spark, objects, held.filter("reread"), run, chunk_bytes)
    outcome = held.join(_archive_outcomes(records), "object_name", "left").withColumn(
        "archive_rows", F.when(~F.col("reread"), F.col("output_rows")).when(
            ~F.coalesce(F.col("failed"), F.lit(False)), F.coalesce("num_rows", F.lit(0))))
    finding = (F.when(F.col("archive_rows").isNull(), "failed").when(F.col("output_rows") != F.col("archive_rows"), "mismatch")
               .when(F.col("reread") & F.col("newer"), "outdated").otherwise("good"))
    outcome.withColumn("finding", finding).select(
        "object_name", "archive_key", "output_rows", "archive_rows", "finding",
        F.coalesce("archive_rows", "output_rows").alias("published_rows")).write.mode("overwrite").parquet(f"{run}/repairs")
    report = spark.read.parquet(f"{run}/repairs")

    faulty = report.filter(F.col("finding").isin("mismatch", "outdated")).select(
        "archive_key", "object_name", F.col("archive_rows").alias("num_rows"))
    _write_outputs(records, faulty, store, run_id)
    _append_to_manifest(faulty, objects, store, run_id)
    return report


def run_errors(spark: SparkSession, store: IngestStore) -> DataFrame | None:
    """The first fault of each archive that failed, by run (object_name, member_path,
    reason, run_id), or None before the first run."""
    return read_or_none(lambda: spark.read.option("recursiveFileLookup", "true")
                         .parquet(f"{store.root}/runs/*/errors"))


def published_counts(spark: SparkSession, store: IngestStore) -> DataFrame:
    """Rows published per finished archive key (0 for a finished archive that
    had no records)."""
    finished = finished_archives(spark, store).select("archive_key").distinct()
    files = _finished_files(spark, store)
    if files is None:
        return finished.withColumn("num_rows", F.lit(0).cast("long"))
    counts = files.groupBy("archive_key").agg(F.count(F.lit(1)).alias("num_rows"))
    return finished.join(counts, "archive_key", "left").select(
        "archive_key", F.coalesce(F.col("num_rows"), F.lit(0)).cast("long").alias("num_rows"))


def read_uniform_files(spark: SparkSession, path: str) -> DataFrame:
    """Published uniform files with the fixed raw trip schema (never inferred).

    ``FAILFAST`` makes a value that does not fit its column fail the read;
    ``multiLine`` keeps quoted line breaks inside their field.
    """
    return _uniform_reader(spark).schema(RAW_TRIPS_SCHEMA).option("recursiveFileLookup", "true").csv(path)


def _uniform_reader(spark: SparkSession):
    return spark.read.options(**UNIFORM_CSV_OPTIONS).option("multiLine", "true").option("mode", "FAILFAST")


def _rows_of_files(spark: SparkSession, store: IngestStore, outputs: DataFrame) -> DataFrame | None:
    """Typed rows of the store's own ``outputs`` (run_id, archive_key), with their key.
    Only these are typed, so a bad value in a replaced or unfinished output does no harm.
    Run and key are folder names, which lets Spark skip other files."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in (*UNIFORM_COLUMNS, "run_id", "archive_key")])
    files = read_or_none(lambda: _uniform_reader(spark).schema(schema).csv(store.uniform))
    if files is None:
        return None
    return _typed(files.join(outputs, ["run_id", "archive_key"], "left_semi"), "archive_key")


def _typed(rows: DataFrame, *others: str) -> DataFrame:
    """Uniform rows with the types of the raw trip table."""
    return rows.select(*[strict_double(c).alias(c) if c in RAW_DOUBLE_COLUMNS else F.col(c) for c in UNIFORM_COLUMNS], *others)


def strict_double(c: str) -> F.Column:
    """Text to double, failing the job on a value that is not a number."""
    v = F.col(c)
    parsed = v.try_cast("double")
    return F.when(v.isNotNull() & parsed.isNull(),
                  F.raise_error(F.concat(F.lit(f"value does not fit {c} (double): "), v))).otherwise(parsed)


def _as_members(outputs: DataFrame) -> DataFrame:
    """Gzip CSV objects in the shape of archive members."""
    return outputs.select(
        "object_name", F.col("object_name").alias("member_path"), F.lit("gzip").alias("codec"),
        F.lit(None).cast("long").alias("crc"), F.col("content").alias("payload"), F.lit(None).cast("string").alias("error"))


def earlier_uniform_outputs(objects: DataFrame, finished: DataFrame | None = None) -> DataFrame:
    """Uniform rows inside gzip CSV objects already under ``uniform/`` in the
    store (outputs of an earlier run), typed like the raw trip table; an
    unreadable file or a value that does not fit its column fails the load.
    Objects whose key is in ``finished`` are replaced by newer outputs and left out."""
    files = _stored_outputs(objects)
    if finished is not None:
        files = files.join(finished, "archive_key", "left_anti")
    return _typed(conform_records(records_of_members(_as_members(files), uniform=True), layouts=("U",)))


def _finished_files(spark: SparkSession, store: IngestStore) -> DataFrame | None:
    """Rows of the outputs that the manifest names as valid, with their ``archive_key``."""
    return _rows_of_files(spark, store, finished_archives(spark, store))


def valid_outputs(spark: SparkSession, objects: DataFrame, store: IngestStore) -> DataFrame:
    """Every output that counts now, as (archive_key, run_id): those of the manifest, and
    objects of earlier outputs that none of these replaces, under the run ``listed``."""
    finished = finished_archives(spark, store).select("archive_key", "run_id")
    return finished.unionByName(_stored_outputs(objects).join(finished, "archive_key", "left_anti").select(
        "archive_key", F.lit("listed").alias("run_id")))


def rows_of_outputs(spark: SparkSession, objects: DataFrame, store: IngestStore, outputs: DataFrame) -> DataFrame:
    """Typed uniform rows of the given outputs (archive_key, run_id), valid or replaced."""
    listed = _stored_outputs(objects).join(outputs.filter("run_id = 'listed'"), "archive_key", "left_semi")
    rows = earlier_uniform_outputs(listed.drop("archive_key"))
    own = _rows_of_files(spark, store, outputs)
    return rows if own is None else rows.unionByName(own.select(*UNIFORM_COLUMNS))


def published_rows(spark: SparkSession, store: IngestStore) -> DataFrame | None:
    """Uniform rows of the archives the manifest records as finished."""
    files = _finished_files(spark, store)
    return None if files is None else files.select(*UNIFORM_COLUMNS)


def load_raw_trips(spark: SparkSession, objects: DataFrame, store: IngestStore, raw_path: str) -> DataFrame:
    """Replace the raw trip table at ``raw_path`` with every uniform file: the
    ones this store published and the earlier ones already in the object store.
    A value that doesn't fit its column fails the load and leaves the old table.
    Returns the stored table."""
    raw = earlier_uniform_outputs(objects, finished_archives(spark, store))
    published = published_rows(spark, store)
    if published is not None:
        raw = raw.unionByName(published)
    return replace_table(raw.select(*UNIFORM_COLUMNS), raw_path)
