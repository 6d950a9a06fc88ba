"""Write web pages as WARC archives and read them back.

Pages are cut into shards by ranges of their id, with bounds that depend on the
data alone, and sorted.  A shard's writer starts a new file when the compressed
size reaches a limit.  HTTP headers and digests are made anew from the payload,
and nothing in a file depends on when or where it was written, so the same pages
always give the same files.  A file is written under a temporary name and moved
to its own when complete.  The manifest, written last, lists the files that
count; leftovers of lost tasks are not in it.

Of pages with equal payloads of ``SMALLEST_REVISIT`` bytes or more, the one with
the largest id is stored and the others are ``revisit`` records that refer to
it.  Repeated rows of one page are stored once and revisit it.  A null payload
is empty; pages without an id come first.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.storage import written

SMALLEST_REVISIT = 1000
#: Compressed size at which a shard goes on in a new file.
FILE_BYTES = 8 << 20
#: Payload bytes of a shard, the work of one task.  Raise both for archives of many terabytes.
SHARD_BYTES = 32 << 20
#: Ranges of ids whose sizes are measured to cut the shards.
RANGES = 4096
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CAPTURED = "1970-01-01T00:00:00Z"

MANIFEST = "file string, records bigint, bytes bigint, sha1 string"


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path) if ":" in path else f"file://{path}")


def _record(kind: str, name: str, headers: dict[str, str], block: bytes, captured: str) -> bytes:
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <{name}>", f"WARC-Date: {captured}"]
    lines += [f"{k}: {v}" for k, v in headers.items()]
    lines += [f"WARC-Block-Digest: sha1:{_base32(hashlib.sha1(block).hexdigest())}", f"Content-Length: {len(block)}"]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def _base32(digest: str) -> str:
    return base64.b32encode(bytes.fromhex(digest)).decode()


def _name(page_id: int | None) -> str:
    return f"urn:page:{'' if page_id is None else page_id}"


def page_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, revisit: bool, captured: str) -> bytes:
    """One compressed record; ``digest`` is the payload's SHA-1 in hex."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    headers = {"WARC-Target-URI": quote(url or "", safe=";/?:@&=+$,#%[]!'()*~"), "WARC-Payload-Digest": f"sha1:{_base32(digest)}"}
    if revisit:
        headers |= {"WARC-Profile": PROFILE, "WARC-Refers-To": f"<{_name(refers_to)}>"}
    headers["Content-Type"] = "application/http; msgtype=response"
    return _record("revisit" if revisit else "response", _name(page_id), headers, http if revisit else http + payload, captured)


class _Roll:
    """The file being written: opened under a temporary name, moved to its own when closed."""

    def __init__(self, root: str, name: str, captured: str):
        self.files, self.root = _open(root)
        self.name, self.part = name, f"{self.root}/_writing/{name}.{uuid.uuid4().hex}"
        self.files.create_dir(f"{self.root}/_writing")
        self.out, self.digest, self.size, self.records = self.files.open_output_stream(self.part, compression=None), hashlib.sha1(), 0, 0
        self.write(_record("warcinfo", f"urn:file:{name}", {"WARC-Filename": name, "Content-Type": "application/warc-fields"}, b"format: WARC File Format 1.1\r\n", captured))
        self.records = 0

    def write(self, record: bytes) -> None:
        self.out.write(record)
        self.digest.update(record)
        self.size, self.records = self.size + len(record), self.records + 1

    def close(self) -> pa.RecordBatch:
        self.out.close()
        self.files.move(self.part, f"{self.root}/{self.name}")
        row = {"file": [self.name], "records": [self.records], "bytes": [self.size], "sha1": [self.digest.hexdigest()]}
        return pa.RecordBatch.from_pydict(row, pa.schema([("file", pa.string()), ("records", pa.int64()), ("bytes", pa.int64()), ("sha1", pa.string())]))


def _shards(measured: DataFrame) -> DataFrame:
    """``range`` and ``shard``: ranges of ids, joined in order until a shard is full."""
    sizes = {r.range: r.size for r in measured.groupBy("range").agg(F.sum(F.col("n_bytes") + 500).alias("size")).collect()}
    rows, shard, size = [], 0, 0
    for k in sorted(sizes):
        if size and size + sizes[k] > SHARD_BYTES:
            shard, size = shard + 1, 0
        rows.append((k, shard))
        size += sizes[k]
    return measured.sparkSession.createDataFrame(rows, "range int, shard int")


def write_archives(
    pages: DataFrame, path: str, page_id: str = "page_id", url: str = "url", html: str = "html", file_bytes: int = FILE_BYTES, captured: str = CAPTURED
) -> None:
    """Write all ``pages``, with whole-number ids, as WARC files below ``path``, a new folder that all workers can reach."""
    pages = pages.select(F.col(page_id).alias("id"), F.col(url).alias("url"), F.coalesce(html, F.lit("")).alias("html"))
    pages = pages.withColumn("digest", F.sha1(F.col("html").cast("binary")))
    low, high = pages.agg(F.min("id"), F.max("id")).first()
    width = max(1, -(-((high or 0) - (low or 0) + 1) // RANGES))
    place = F.coalesce(F.floor((F.col("id") - F.lit(low or 0)) / width).cast("int"), F.lit(-1)).alias("range")
    measured = written(pages.select("id", "digest", F.octet_length("html").cast("bigint").alias("n_bytes"), place), "digests")
    shards = F.broadcast(_shards(measured))  # at most one row a range

    large = measured.where(F.col("n_bytes") >= SMALLEST_REVISIT)
    stored = large.groupBy("digest").agg(F.max("id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    revisits = large.select("id", "digest", "range").join(stored, "digest").where(~F.col("id").eqNullSafe(F.col("refers_to"))).distinct()
    # A revisit's target travels as a row of its own that sorts just before its page: the pages move once.
    notes = revisits.select("id", "range", "digest", F.lit(0).alias("kind"), "refers_to", F.lit(None).cast("string").alias("url"), F.lit(None).cast("string").alias("html"))
    rows = pages.select("id", place, "digest", F.lit(1).alias("kind"), F.lit(None).cast("bigint").alias("refers_to"), "url", "html").unionByName(notes)
    ordered = rows.join(shards, "range").drop("range").repartitionByRange("shard").sortWithinPartitions("shard", "id", "digest", "kind", "url")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        roll, note, last, shard, number = None, None, None, None, 0
        for batch in batches:
            for row in batch.to_pylist():
                key = (row["id"], row["digest"])
                if row["kind"] == 0:
                    note = (key, row["refers_to"])
                    continue
                payload = row["html"].encode()
                noted = note is not None and note[0] == key
                again = last == key and len(payload) >= SMALLEST_REVISIT
                record = page_record(row["id"], row["url"], payload, row["digest"], note[1] if noted else row["id"], noted or again, captured)
                if row["shard"] != shard or roll.size + len(record) > file_bytes and roll.records:
                    if roll is not None:
                        yield roll.close()
                    shard, number = row["shard"], number + 1 if row["shard"] == shard else 0
                    roll = _Roll(path, f"pages-{shard:06d}-{number:04d}.warc.gz", captured)
                roll.write(record)
                last = key
        if roll is not None:
            yield roll.close()

    ordered.mapInArrow(write, MANIFEST).write.parquet(f"{path}/_manifest")


def parse_records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of every record of a decompressed WARC stream."""
    while line := stream.readline():
        if not line.strip():
            continue
        headers = {"": line.decode().strip()}
        while (line := stream.readline()).strip():
            name, _, value = line.decode().partition(":")
            headers[name.strip().lower()] = value.strip()
        yield headers, stream.read(int(headers["content-length"]))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """A row per page record of the manifest's files; payloads and blocks are checked against their digests."""
    kind = "page_id bigint, url string, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"
    number = lambda name: int(found) if (found := name.strip("<>").rpartition(":")[2]) else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import gzip

        for batch in batches:
            for name in batch.column(0).to_pylist():
                files, root = _open(path)
                rows = []
                with files.open_input_stream(f"{root}/{name}", compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
                    for head, block in parse_records(stream):
                        if head["warc-type"] == "warcinfo":
                            continue
                        http, _, payload = block.partition(b"\r\n\r\n")
                        size = int(re.search(rb"\r\nContent-Length: (\d+)", http)[1])
                        digest = base64.b32decode(head["warc-payload-digest"].removeprefix("sha1:")).hex()
                        if head["warc-type"] == "response" and (len(payload) != size or hashlib.sha1(payload).hexdigest() != digest):
                            raise ValueError(f"{name}: the payload of {head['warc-record-id']} does not match its digest")
                        refers = head.get("warc-refers-to")
                        rows.append((number(head["warc-record-id"]), head.get("warc-target-uri"), size, digest, head["warc-type"], number(refers) if refers else None))
                for at in range(0, len(rows), 10_000):
                    columns = [pa.array(c, k) for c, k in zip(zip(*rows[at : at + 10_000]), kinds)]
                    yield pa.RecordBatch.from_arrays(columns, names)

    names = [c.split()[0] for c in kind.split(", ")]
    kinds = [pa.int64() if c.endswith("bigint") else pa.string() for c in kind.split(", ")]
    listed = spark.read.schema(MANIFEST).parquet(f"{path}/_manifest").select("file")
    return listed.repartition(max(1, listed.count()), "file").mapInArrow(read, kind)
