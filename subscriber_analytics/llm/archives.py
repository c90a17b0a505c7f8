"""Web pages in seekable WARC bundles.

A bundle is a file of independent Zstandard frames, each with some records, ended by a seek
table: a skippable frame that lists every frame's compressed and decompressed size. Standard
tools read a bundle from start to end; with the record index, one frame is enough to read one
record. Repeated payloads are stored once, and further records revisit the first.
"""

from __future__ import annotations

import hashlib
import math
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_run_folder
from .frames import qualified, read, stored

FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 256 << 20
REVISIT_BYTES = 1000
READ_BYTES = 64 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
INDEX = "bundle string, frame_offset bigint, frame_bytes bigint, record_offset bigint, record_bytes bigint"
RECORDS = (
    "page_id bigint, url string, record_type string, refers_to bigint, payload binary, payload_digest string, payload_bytes bigint"
)


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, size: int, refers_to: int | None, at: datetime) -> bytes:
    """One WARC record of ``at``, in UTC; a revisit has no body and names the record it refers to."""
    kind = "response" if refers_to is None else "revisit"
    lines = [
        "WARC/1.1",
        f"WARC-Type: {kind}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Date: {at:%Y-%m-%dT%H:%M:%SZ}",
        f"WARC-Payload-Digest: sha1:{digest}",
        f"X-Payload-Length: {size}",
    ]
    if url is not None:
        # Line ends would end the header field.
        lines.append("WARC-Target-URI: " + url.replace("%", "%25").replace("\r", "%0D").replace("\n", "%0A"))
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {REVISIT_PROFILE}"]
        payload = b""
    lines += ["Content-Type: text/html; charset=utf-8", f"Content-Length: {len(payload)}", "", ""]
    return "\r\n".join(lines).encode("utf-8", "surrogatepass") + payload + b"\r\n\r\n"


def parse(data: bytes) -> tuple[int | None, str | None, str, int | None, bytes | None, str, int]:
    """The fields of ``RECORDS`` from one record's bytes."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "surrogatepass").split("\r\n")[1:])

    def page(name: str) -> int | None:
        number = fields.get(name, "")[len("<urn:page:") : -1]
        return int(number) if number else None

    url = fields.get("WARC-Target-URI")
    if url is not None:
        url = url.replace("%0A", "\n").replace("%0D", "\r").replace("%25", "%")
    kind, digest = fields["WARC-Type"], fields["WARC-Payload-Digest"].removeprefix("sha1:")
    payload = rest[: int(fields["Content-Length"])] if kind == "response" else None
    if payload is not None and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"payload of page {page('WARC-Record-ID')} doesn't match its digest")
    return page("WARC-Record-ID"), url, kind, page("WARC-Refers-To"), payload, digest, int(fields["X-Payload-Length"])


class Bundle:
    """A bundle being written: whole frames go out as soon as they are full."""

    def __init__(self, folder: str):
        self.files, root = fs.FileSystem.from_uri(folder)
        self.files.create_dir(root, recursive=True)
        # A task that runs again writes another file; the index names that of the one that counted.
        self.name = f"{uuid.uuid4().hex}.warc.zst"
        self.out = self.files.open_output_stream(f"{root}/{self.name}", compression=None)
        self.at, self.sizes, self.pending, self.held = 0, [], [], 0

    def add(self, data: bytes) -> list[tuple]:
        self.pending.append(data)
        self.held += len(data)
        return self.flush() if self.held >= FRAME_BYTES else []

    def flush(self) -> list[tuple]:
        """Write what is held as one frame; the index entries of its records."""
        import zstandard

        if not self.pending:
            return []
        frame = zstandard.ZstdCompressor(level=3).compress(b"".join(self.pending))
        self.out.write(frame)
        entries, offset = [], 0
        for data in self.pending:
            entries.append((self.name, self.at, len(frame), offset, len(data)))
            offset += len(data)
        self.sizes.append((len(frame), self.held))
        self.at += len(frame)
        self.pending, self.held = [], 0
        return entries

    def close(self) -> None:
        """End the file with the seek table."""
        table = b"".join(struct.pack("<II", *sizes) for sizes in self.sizes)
        footer = struct.pack("<IBI", len(self.sizes), 0, SEEKABLE)
        self.out.write(struct.pack("<II", SKIPPABLE, len(table) + len(footer)) + table + footer)
        self.out.close()


def frame_table(file) -> list[tuple[int, int, int]]:
    """(offset, compressed, decompressed size) of each frame, from the end of an open bundle."""
    end = file.size()
    count, _, magic = struct.unpack("<IBI", file.read_at(9, end - 9))
    if magic != SEEKABLE:
        raise ValueError("no seek table at the end of the bundle")
    frames, at = [], 0
    for sizes in struct.iter_unpack("<II", file.read_at(8 * count, end - 9 - 8 * count)):
        frames.append((at, *sizes))
        at += sizes[0]
    return frames


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    types = {"bigint": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    fields = [field.split() for field in schema.split(", ")]
    return pa.RecordBatch.from_arrays(
        [pa.array(c, types[kind]) for c, (_, kind) in zip(zip(*rows), fields)], [name for name, _ in fields]
    )


def write_archive(pages: DataFrame, folder: str, captured_at: datetime | None = None) -> DataFrame:
    """Write a record for every page to bundles in ``folder``; return the record index.

    The payload is the page's html in UTF-8; null is empty. Of pages with equal payloads of at
    least 1000 bytes, those with the largest page_id are responses and the others revisit it.
    Smaller payloads are always stored. Pages without a page_id revisit others, and are
    responses if none of the group has one. ``captured_at`` (UTC, now by default) is the date
    of all records. The index has page_id and where its record lies: bundle, frame_offset,
    frame_bytes, and record_offset and record_bytes in the frame. An empty table gives an
    empty index and no bundle.
    """
    at = captured_at or datetime.now(timezone.utc)
    folder = qualified(pages.sparkSession, folder)
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), payload.alias("payload"))
    rows = rows.withColumns({"digest": F.sha1("payload"), "size": F.octet_length("payload").cast("long")})
    # Grouping by size too makes the join exchange this side as well; then a payload with
    # very many copies can be split over tasks.
    repeated = stored(
        rows.filter(F.col("size") >= REVISIT_BYTES)
        .groupBy("digest", "size")
        .agg(F.max("page_id").alias("response"), F.count("*").alias("copies"))
        .filter("copies > 1")
        .select("digest", "response"),
        "repeated-payloads",
    )
    placed = rows.join(repeated, "digest", "left").select(
        "page_id",
        "url",
        F.when(F.col("page_id").eqNullSafe(F.col("response")), F.lit(None)).otherwise(F.col("response")).alias("refers_to"),
        "payload",
        "digest",
        "size",
    )
    lean = placed.withColumn("payload", F.when(F.col("refers_to").isNull(), F.col("payload")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle, ids = None, []
        for batch in batches:
            entries = []
            for page_id, url, refers_to, body, digest, size in zip(*(column for column in batch.columns)):
                bundle = bundle or Bundle(folder)
                ids.append(page_id.as_py())
                data = record(ids[-1], url.as_py(), body.as_py() or b"", digest.as_py(), size.as_py(), refers_to.as_py(), at)
                entries += bundle.add(data)
                if bundle.at >= BUNDLE_BYTES:
                    entries += bundle.flush()
                    bundle.close()
                    bundle = None
            if entries:
                yield _batch([(i, *e) for i, e in zip(ids, entries)], "page_id bigint, " + INDEX)
                ids = ids[len(entries) :]
        if bundle:
            entries = bundle.flush()
            bundle.close()
            if entries:
                yield _batch([(i, *e) for i, e in zip(ids, entries)], "page_id bigint, " + INDEX)

    # The index is written at once: it alone says which files count.
    return stored(lean.mapInArrow(run, "page_id bigint, " + INDEX), "archive-index")


def read_archive(index: DataFrame, folder: str) -> DataFrame:
    """The records that ``index`` names, with their payloads checked against their digests.

    Any part of an index will do. Each frame that holds a wanted record is read once. Tasks get
    about 64 MB of records each, since the index is far smaller than what it leads to.
    """
    folder = qualified(index.sparkSession, folder)
    total = index.agg(F.sum("record_bytes")).first()[0] or 0
    dealt = index.repartition(math.ceil(total / READ_BYTES) or 1, "bundle", "frame_offset", "frame_bytes")
    wanted = dealt.groupBy("bundle", "frame_offset", "frame_bytes").agg(
        F.collect_list(F.struct("record_offset", "record_bytes")).alias("records")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        files, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for frame in batch.to_pylist():
                with files.open_input_file(f"{root}/{frame['bundle']}") as file:
                    data = zstandard.ZstdDecompressor().decompress(file.read_at(frame["frame_bytes"], frame["frame_offset"]))
                spans = [(r["record_offset"], r["record_bytes"]) for r in frame["records"]]
                yield _batch([parse(data[at : at + size]) for at, size in spans], RECORDS)

    return wanted.mapInArrow(run, RECORDS)


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page of the ``pages`` table and report the records as read back."""
    target = new_run_folder(spark, "page-archive")
    return read_archive(write_archive(read(spark, folder, "pages"), target), target).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )
