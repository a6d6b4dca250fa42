"""Write web pages into WARC archives with a two-level capture index, and read them back.

Captures are indexed by their URL with the host reversed, so that a site's pages
stand together.  The sorted index lines lie in compressed blocks; a sparse
directory holds the first key of each.  A lookup searches the directory, then the
blocks that may hold the key, and reads only the record's own range from its archive.
"""

from __future__ import annotations

import gzip
import hashlib
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalflow.llm.tables import read_table, store
from pedalflow.llm.text_hash import slices

REVISIT_BYTES = 1000
ARCHIVE_BYTES = 4 << 20
BLOCK_LINES = 2000
# The directory goes to every task; with more captures, blocks grow instead.
MOST_BLOCKS = 20_000


def capture_key(url: str | None, page_id: int | None) -> str:
    """The URL with its host's labels reversed, then the capture's number."""
    url = (url or "").replace(" ", "%20").replace("\n", "%0A")
    try:
        parts = urlsplit(url)
        host = ",".join(reversed((parts.hostname or "").split(".")))
        url = f"{host}){parts.path}" + (f"?{parts.query}" if parts.query else "")
    except ValueError:
        pass
    return f"{url} {'' if page_id is None else page_id}"


def _record(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    kind = "response" if refers_to is None else "revisit"
    body = payload if refers_to is None else b""
    fields = {"WARC-Type": kind, "WARC-Record-ID": f"<urn:page:{page_id}>", "WARC-Target-URI": (url or "").replace("\n", "%0A").replace("\r", "%0D"),
              "WARC-Payload-Digest": f"sha1:{digest}", "Content-Length": len(body)}
    if refers_to is not None:
        fields["WARC-Refers-To"] = f"<urn:page:{refers_to}>"
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return gzip.compress(head.encode() + body + b"\r\n\r\n", compresslevel=1, mtime=0)


def read_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """A compressed record's fields and content."""
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return fields, rest[: int(fields["Content-Length"])]


def write_archives(pages: DataFrame) -> DataFrame:
    """Store ``pages`` (page_id, url, html) as archives: (archive, content, entries),
    with the key, offset and length of each record.

    Of equal payloads of at least REVISIT_BYTES, that with the largest page_id is
    written in full and the others refer to it.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("text"))
    pages = pages.withColumn("digest", F.sha1("text"))
    first = (pages.filter(F.octet_length("text") >= REVISIT_BYTES).groupBy("digest")
             .agg(F.max("page_id").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n"))
    pages = pages.join(first, "digest", "left").withColumn(
        "refers_to", F.when(F.col("first") != F.col("page_id"), F.col("first"))).select("page_id", "url", "digest", "refers_to", "text")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, content, entries = TaskContext.get().partitionId() << 40, bytearray(), []
        made = lambda: pa.RecordBatch.from_pylist(
            [{"archive": number, "content": bytes(content), "entries": entries}], schema=_ARCHIVES)
        for batch in slices(batches):
            for page_id, url, digest, refers_to, text in zip(*(c.to_pylist() for c in batch.columns)):
                record = _record(page_id, url, text.encode(), digest, refers_to)
                entries.append({"key": capture_key(url, page_id), "offset": len(content), "length": len(record)})
                content += record
                if len(content) >= ARCHIVE_BYTES:
                    yield made()
                    number, content, entries = number + 1, bytearray(), []
        if entries:
            yield made()

    return store(pages.mapInArrow(pack, "archive long, content binary, entries array<struct<key: string, offset: long, length: long>>"), "archives")


_ENTRY = pa.struct([("key", pa.string()), ("offset", pa.int64()), ("length", pa.int64())])
_ARCHIVES = pa.schema([("archive", pa.int64()), ("content", pa.binary()), ("entries", pa.list_(_ENTRY))])


def index_archives(archives: DataFrame) -> DataFrame:
    """The index of stored archives: (first, lines), compressed blocks in key order."""
    entries = archives.select("archive", F.inline("entries"))
    size = max(BLOCK_LINES, -(-entries.count() // MOST_BLOCKS))

    def block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines: list[str] = []
        made = lambda some: pa.RecordBatch.from_pydict({
            "first": [some[0].rsplit("\t", 3)[0]], "lines": [zlib.compress("\n".join(some).encode(), 1)]})
        for batch in batches:
            lines += ["\t".join(map(str, row)) for row in zip(*(batch.column(c).to_pylist() for c in ("key", "archive", "offset", "length")))]
            while len(lines) >= size:
                yield made(lines[:size])
                lines = lines[size:]
        if lines:
            yield made(lines)

    in_order = entries.repartitionByRange("key", "archive").sortWithinPartitions("key", "archive")
    return store(in_order.mapInArrow(block, "first string, lines binary"), "capture-index")


def look_up(captures: DataFrame, index: DataFrame) -> DataFrame:
    """Where the records of ``captures`` (page_id, url) lie: (archive, offset, length)."""
    directory = sorted(row.first_key.encode() for row in index.select(F.col("first").alias("first_key")).distinct().collect())

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [capture_key(*x) for x in zip(batch.column("url").to_pylist(), batch.column("page_id").to_pylist())]
            rows = []
            for key in keys:
                at = max(0, bisect_right(directory, key.encode()) - 1)
                rows.append((directory[at].decode(), key))
                # A key that begins a block may also end the one before.
                if at and directory[at] == key.encode():
                    rows.append((directory[at - 1].decode(), key))
            yield pa.RecordBatch.from_arrays([pa.array([row[k] for row in rows], pa.string()) for k in (0, 1)], ["first", "key"])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lines, keys in zip(batch.column("lines"), batch.column("keys")):
                rows = [line.rsplit("\t", 3) for line in zlib.decompress(lines.as_py()).decode().split("\n")]
                known, found = [row[0].encode() for row in rows], []
                for key in map(str.encode, keys.as_py()):
                    at = bisect_left(known, key)
                    while at < len(known) and known[at] == key:
                        found.append([int(x) for x in rows[at][1:]])
                        at += 1
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*found)], ["archive", "offset", "length"])

    wanted = captures.select("page_id", "url").mapInArrow(search, "first string, key string")
    return wanted.groupBy("first").agg(F.collect_set("key").alias("keys")).join(index, "first").select("lines", "keys").mapInArrow(
        find, "archive long, offset long, length long")


def read_captures(archives: DataFrame, places: DataFrame) -> DataFrame:
    """Read the records at ``places``, each from its own range, and follow revisits:
    (page_id, payload_bytes, payload_digest, record_type, refers_to)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content, ranges in zip(batch.column("content"), batch.column("ranges")):
                data, rows = memoryview(content.as_buffer()), []
                for r in ranges.as_py():
                    fields, payload = read_record(data[r["offset"]: r["offset"] + r["length"]])
                    number = lambda name: int(x[10:-1]) if (x := fields.get(name)) and x != "<urn:page:None>" else None
                    full = fields["WARC-Type"] == "response"
                    rows.append({"page_id": number("WARC-Record-ID"), "payload_bytes": len(payload) if full else None,
                                 "payload_digest": hashlib.sha1(payload).hexdigest() if full else fields["WARC-Payload-Digest"][5:],
                                 "record_type": fields["WARC-Type"], "refers_to": number("WARC-Refers-To")})
                yield pa.RecordBatch.from_pylist(rows, schema=_READ)

    grouped = places.groupBy("archive").agg(F.collect_list(F.struct("offset", "length")).alias("ranges"))
    read_rows = store(archives.select("archive", "content").join(grouped, "archive").select("content", "ranges").mapInArrow(
        read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"), "captures")
    target = read_rows.filter("record_type = 'response'").groupBy(F.col("page_id").alias("refers_to")).agg(
        F.max("payload_bytes").alias("_bytes"))
    referred = read_rows.filter("refers_to is not null").select("refers_to").distinct()
    return read_rows.join(target.join(referred, "refers_to", "left_semi"), "refers_to", "left").select(
        "page_id", F.coalesce("payload_bytes", "_bytes").alias("payload_bytes"), "payload_digest", "record_type", "refers_to")


_READ = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                   ("record_type", pa.string()), ("refers_to", pa.int64())])


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, then look every one up and read it back.  Null pages are
    empty; pages that repeat in all columns are archived and read each for itself."""
    pages = read_table(spark, folder, "pages")
    archives = write_archives(pages)
    return read_captures(archives, look_up(pages, index_archives(archives)))
