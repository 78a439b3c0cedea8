"""Web pages as WARC archives, written by many tasks and the same on every run.

Pages are sorted by id into ranges.  The split points come from ids chosen by hash, so they don't
depend on how the input is stored.  A task writes its ranges' records as gzip members and starts
a new file when one has reached the size limit.  Files are written under temporary names; once all
tasks are done, a manifest says which are complete, and only these get their final names.  A task that
ran twice leaves no trace.

Headers and digests are made anew from the payload.  Of equal payloads the page with the largest id is
stored, and the others are written as revisits that refer to it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
import zlib
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import output_dir
from .tables import corpus_table, kept_in_shared_folder

#: Compressed size at which a file is closed, and payload bytes that a range of ids should have.
FILE_BYTES = 64 << 20
RANGE_BYTES = 32 << 20
#: Ranges at most; beyond that ranges grow, and each has several files.
MAX_RANGES = 10_000

_MANIFEST = "file string, temporary string, records long, bytes long, sha256 string"
_DATE = "2000-01-01T00:00:00Z"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BATCH_ROWS = 256


def _name(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_of(name: str) -> int | None:
    number = name.removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, revisit: bool) -> bytes:
    """One WARC record; a revisit has the HTTP header of its payload, but not the payload."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block += b"" if revisit else payload
    uri = "".join((url or "").split())
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {_name(page_id)}",
             f"WARC-Date: {_DATE}", f"WARC-Target-URI: {uri}", f"WARC-Payload-Digest: sha1:{digest}",
             f"WARC-Block-Digest: sha1:{base64.b32encode(hashlib.sha1(block).digest()).decode()}"]
    if revisit:
        lines += [f"WARC-Refers-To: {_name(refers_to)}", f"WARC-Profile: {_PROFILE}"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


class _Roll:
    """The open file of a range."""

    def __init__(self, store: fs.FileSystem, temporary: str, name: str) -> None:
        self.name, self.path = name, f"{temporary}/{uuid.uuid4().hex}"
        self.out, self.records, self.bytes, self.digest = store.open_output_stream(self.path, compression=None), 0, 0, hashlib.sha256()

    def add(self, data: bytes) -> None:
        member = zlib.compressobj(6, zlib.DEFLATED, 31)
        packed = member.compress(data) + member.flush()
        self.out.write(packed)
        self.digest.update(packed)
        self.records, self.bytes = self.records + 1, self.bytes + len(packed)

    def close(self) -> tuple:
        self.out.close()
        return self.name, self.path, self.records, self.bytes, self.digest.hexdigest()


def _write(folder: str, temporary: str, file_bytes: int):
    def manifest(row: tuple) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([dict(zip(["file", "temporary", "records", "bytes", "sha256"], row, strict=True))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(f"{root}/{temporary}", recursive=True)
        roll, part, number, revisits = None, None, 0, {}
        for batch in batches:
            for row in range(batch.num_rows):
                at = {name: batch[name][row].as_py() for name in ("part", "page_id", "url", "html", "digest", "refers_to")}
                if at["refers_to"] is not None:  # comes just before the page it speaks of
                    revisits = {(at["page_id"], at["digest"]): at["refers_to"]}
                    continue
                if roll and (at["part"] != part or roll.bytes >= file_bytes):
                    yield manifest(roll.close())
                    roll, number = None, number + 1 if at["part"] == part else 0
                part = at["part"]
                roll = roll or _Roll(store, f"{root}/{temporary}", f"pages-{part:05d}-{number:05d}.warc.gz")
                newest = revisits.get((at["page_id"], at["digest"]))
                roll.add(record(at["page_id"], at["url"], at["html"].encode(), newest, newest is not None))
        if roll:
            yield manifest(roll.close())

    return run


def _commit(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for source, name in zip(batch["temporary"].to_pylist(), batch["file"].to_pylist(), strict=True):
                if store.get_file_info(source).type != fs.FileType.NotFound:  # else an earlier attempt renamed it
                    store.move(source, f"{root}/{name}")
            yield batch

    return run


def write_archives(
    pages: DataFrame, folder: str, file_bytes: int = FILE_BYTES, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Write ``pages`` (``page_id, url, html``) to a new ``folder`` that all executors reach, and return
    the manifest: every file with its number of records, bytes and SHA-256.

    A null ``html`` is an empty payload and a null ``url`` an empty one.  Repeated rows are written each.
    A page without an id is never referred to; it sorts first.  Other columns are ignored.
    """
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                         F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"))
    total, amount = pages.agg(F.count(F.lit(1)), F.sum(F.octet_length("html"))).first()
    ranges = min(-(-(amount or 0) // range_bytes) or 1, MAX_RANGES)
    every = max(total // (ranges * 50), 1)  # some 50 ids for each range
    sample = pages.filter(F.pmod(F.xxhash64("page_id"), F.lit(every)) == 0).select("page_id").distinct() if ranges > 1 else None
    ids = sorted(r[0] for r in sample.collect() if r[0] is not None) if sample else []
    limits = sorted({ids[len(ids) * i // ranges] for i in range(1, ranges)}) if ids else []

    @F.pandas_udf("int")
    def part_of(page_id):
        return page_id.map(lambda x: 0 if x != x or x is None else bisect_right(limits, x)).astype("int32")

    digest = F.sha1(F.col("html").cast("binary"))
    hashed = pages.select("page_id", digest.alias("digest"))
    stored = hashed.groupBy("digest").agg(F.max("page_id").alias("newest"), F.count(F.lit(1)).alias("copies")).filter("copies > 1")
    marks = hashed.join(stored, "digest").filter("page_id is null or page_id < newest").filter("newest is not null").distinct()
    rows = pages.select("page_id", "url", "html", digest.alias("digest"), F.lit(None).cast("long").alias("refers_to")).unionByName(
        marks.select("page_id", "digest", F.col("newest").alias("refers_to")), allowMissingColumns=True
    )
    order = ["part", "page_id", "digest", F.col("refers_to").asc_nulls_last(), "url"]
    # Each range is a partition of its own; by hash, several would share one.
    dealt = rows.withColumn("part", part_of("page_id")).repartitionById(ranges, F.col("part")).sortWithinPartitions(*order)
    temporary = f"_temporary-{uuid.uuid4().hex}"
    written = kept_in_shared_folder(dealt.mapInArrow(_write(folder, temporary, file_bytes), _MANIFEST))
    done = kept_in_shared_folder(written.mapInArrow(_commit(folder), _MANIFEST)).drop("temporary")
    done.write.parquet(f"{folder}/_manifest")
    store, root = fs.FileSystem.from_uri(folder)
    if store.get_file_info(f"{root}/{temporary}").type == fs.FileType.Directory:
        store.delete_dir(f"{root}/{temporary}")  # holds what failed attempts of this run left
    return done


def _records(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    while line := stream.readline():
        if not line.strip():
            continue
        headers = {}
        while (line := stream.readline().strip()):
            key, _, value = line.decode().partition(":")
            headers[key.lower()] = value.strip()
        yield headers, stream.read(int(headers["content-length"]))


def _read(folder: str):
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("payload_bytes", pa.int64()),
                        ("payload_digest", pa.string()), ("refers_to", pa.int64()), ("html", pa.string())])

    def row(headers: dict[str, str], block: bytes) -> dict:
        http, _, payload = block.partition(b"\r\n\r\n")
        digest = headers["warc-payload-digest"].removeprefix("sha1:")
        revisit = headers["warc-type"] == "revisit"
        if not revisit and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
            raise ValueError(f"payload of {headers['warc-record-id']} does not match its digest")
        return {
            "page_id": _page_of(headers["warc-record-id"]), "url": headers["warc-target-uri"], "record_type": headers["warc-type"],
            "payload_bytes": int(http.rpartition(b"Content-Length: ")[2]), "payload_digest": digest,
            "refers_to": _page_of(headers["warc-refers-to"]) if revisit else None,
            "html": None if revisit else payload.decode(),
        }

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch["file"].to_pylist():
                with store.open_input_file(f"{root}/{name}") as packed, gzip.GzipFile(fileobj=packed) as stream:
                    rows = []
                    for headers, block in _records(io.BufferedReader(stream, 1 << 20)):
                        rows.append(row(headers, block))
                        if len(rows) == BATCH_ROWS:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows = []
                    if rows:
                        yield pa.RecordBatch.from_pylist(rows, schema)

    return run


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All records of the archives that the manifest of ``folder`` lists, files dealt evenly over tasks.

    The payload of a response is checked against its digest; ``html`` is null for a revisit.
    """
    listed = spark.read.schema("file string").parquet(f"{folder}/_manifest")
    # A number of its own keeps the tasks apart: the list is tiny, the files are not.
    return listed.repartition(min(listed.count(), MAX_RANGES) or 1).mapInArrow(
        _read(folder),
        "page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, html string",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all stored pages to new archives in the output folder, and list the records read back."""
    folder = output_dir(spark, "archives", uuid.uuid4().hex)
    write_archives(corpus_table(spark, data_dir, "pages"), folder)
    return read_archives(spark, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
