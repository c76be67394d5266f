"""Web pages in WARC archives that can be read from the middle.

Records are grouped into frames of about a megabyte, each compressed on its own with
Zstandard, and a bundle ends with the table of its frames' sizes in the seekable format: a
skippable frame that any Zstandard decoder passes over.  An index maps each record to its
bundle, frame and offset inside the frame, so one record costs one seek and one frame.

Payloads that occur more than once are stored once; further records revisit the first.
Bundles are written where all executors can read them.  A retried task writes new files, and
only those named in the index count.
"""

from __future__ import annotations

import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kandis.llm.arrow import in_batches, rows
from kandis.storage import checkpoint_root, materialize

_SEEK_TABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_INDEX = "page_id long, bundle string, frame long, offset long, length long"
_ID = re.compile(rb"<urn:page:(-?\d*)>")


def with_repeats(pages: DataFrame, payload: str = "html", least: int = 100) -> DataFrame:
    """``pages`` with the payload's ``digest`` and ``refers_to``: the smallest ``page_id``
    with an equal payload of at least ``least`` bytes, or null on that page itself.

    The join shuffles pages by digest; adaptive execution splits the partitions of payloads
    that very many pages share.
    """
    digested = pages.withColumn("_payload", F.coalesce(F.col(payload), F.lit(""))).withColumn("digest", F.sha2("_payload", 256))
    repeated = (
        digested.where(F.octet_length("_payload") >= least).groupBy("digest")
        .agg(F.min("page_id").alias("_first"), F.count("*").alias("_n")).where("_n > 1").drop("_n")
    )
    return digested.join(repeated, "digest", "left").withColumn(
        "refers_to", F.when(~F.col("page_id").eqNullSafe(F.col("_first")), F.col("_first"))
    ).drop("_first")


def _record(page: dict, date: str) -> bytes:
    payload = page["_payload"].encode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = page["refers_to"] is not None
    name = lambda page_id: f"<urn:page:{'' if page_id is None else page_id}>"
    block = http if revisit else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {name(page['page_id'])}", f"WARC-Date: {date}"]
    if page["url"]:
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", page["url"]))
    if revisit:
        head += [f"WARC-Refers-To: {name(page['refers_to'])}", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head += [f"WARC-Payload-Digest: sha256:{page['digest']}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


class _Bundle:
    """Writes records to one file, a frame at a time."""

    def __init__(self, folder: str) -> None:
        self.path = f"{folder}/{uuid.uuid4().hex}.warc.zst"
        files, path = fs.FileSystem.from_uri(self.path)
        files.create_dir(path.rpartition("/")[0], recursive=True)
        self.out, self.held, self.frames, self.written = files.open_output_stream(path, compression=None), bytearray(), [], 0

    def add(self, record: bytes, frame_bytes: int) -> tuple[int, int]:
        """The record's frame and offset."""
        if self.held and len(self.held) + len(record) > frame_bytes:
            self.flush()
        at = len(self.frames), len(self.held)
        self.held += record
        return at

    def flush(self) -> None:
        if self.held:
            packed = zstandard.ZstdCompressor(level=3).compress(bytes(self.held))
            self.out.write(packed)
            self.frames.append((len(packed), len(self.held)))
            self.written += len(packed)
            self.held = bytearray()

    def close(self) -> None:
        self.flush()
        table = b"".join(struct.pack("<II", *sizes) for sizes in self.frames)
        self.out.write(struct.pack("<II", _SEEK_TABLE, len(table) + 9) + table + struct.pack("<IBI", len(self.frames), 0, _SEEKABLE))
        self.out.close()


def write_archives(pages: DataFrame, payload: str = "html", frame_bytes: int = 1 << 20, bundle_bytes: int = 1 << 28) -> DataFrame:
    """Write one record per page and return the index: ``page_id``, ``bundle``, ``frame``,
    ``offset`` and ``length`` (of the record in its decompressed frame).

    ``pages`` has ``page_id``, ``url`` and the payload column.  A null payload is empty, a
    null URL left out.  Repeated rows of a page are records of their own.
    """
    spark = pages.sparkSession
    folder = f"{checkpoint_root(spark)}/kandis/archives/{uuid.uuid4().hex}"
    schema = pa.schema([("page_id", pa.int64()), ("bundle", pa.string()), ("frame", pa.int64()), ("offset", pa.int64()), ("length", pa.int64())])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def index() -> Iterator[dict]:
            bundle, date = None, datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
            for page in rows(batches):
                if bundle and bundle.written >= bundle_bytes:
                    bundle.close()
                    bundle = None
                bundle = bundle or _Bundle(folder)
                record = _record(page, date)
                frame, offset = bundle.add(record, frame_bytes)
                yield {"page_id": page["page_id"], "bundle": bundle.path, "frame": frame, "offset": offset, "length": len(record)}
            if bundle:
                bundle.close()

        yield from in_batches(schema, index())

    records = with_repeats(pages, payload).select("page_id", "url", "digest", "refers_to", "_payload")
    return materialize(spark, records.mapInArrow(write, _INDEX))


def _frames(source) -> list[tuple[int, int]]:
    """Position and size of each frame, from the table at the end of the file."""
    size = source.size()
    n, _, magic = struct.unpack("<IBI", source.read_at(9, size - 9))
    if magic != _SEEKABLE:
        raise ValueError("the bundle has no seek table")
    table, at, found = source.read_at(8 * n, size - 9 - 8 * n), 0, []
    for packed, _ in struct.iter_unpack("<II", table):
        found.append((at, packed))
        at += packed
    return found


def _parse(record: bytes) -> dict:
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(b": ", 1) for line in head.split(b"\r\n")[1:])
    http, _, payload = block[: int(fields[b"Content-Length"])].partition(b"\r\n\r\n")
    number = lambda name: int(m[1]) if (m := _ID.match(fields.get(name, b""))) and m[1] else None
    digest, kind = fields[b"WARC-Payload-Digest"].decode().removeprefix("sha256:"), fields[b"WARC-Type"].decode()
    if kind == "response" and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"the payload of {fields[b'WARC-Record-ID']!r} is damaged")
    return {
        "page_id": number(b"WARC-Record-ID"), "url": fields[b"WARC-Target-URI"].decode() if b"WARC-Target-URI" in fields else None,
        "record_type": kind, "refers_to": number(b"WARC-Refers-To"), "payload_digest": digest,
        "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]),
        "payload": payload.decode() if kind == "response" else None,
    }


def read_records(index: DataFrame, payload: bool = True) -> DataFrame:
    """The records that ``index`` (all of it, or any rows) names, read from their bundles.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to``, ``payload_digest`` and
    ``payload_bytes`` (of the full payload, also for revisits) and, unless ``payload`` is
    false, the stored text.  Each frame is decompressed once; a payload that does not match
    its digest is an error.
    """
    schema = pa.schema([
        ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
        ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.string()),
    ])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def records() -> Iterator[dict]:
            bundle = frame = source = None
            for row in rows(batches):
                if row["bundle"] != bundle:
                    bundle, frame = row["bundle"], None
                    files, path = fs.FileSystem.from_uri(bundle)
                    source = files.open_input_file(path)
                    frames = _frames(source)
                if row["frame"] != frame:
                    frame = row["frame"]
                    at, size = frames[frame]
                    data = zstandard.ZstdDecompressor().decompress(source.read_at(size, at))
                found = _parse(data[row["offset"]:row["offset"] + row["length"]])
                yield found if payload else found | {"payload": None}

        yield from in_batches(schema, records(), 200)

    # The index is tiny beside the archives, so the number of tasks follows the frames.
    tasks = 1 + index.select("bundle", "frame").distinct().count() // 32
    found = index.repartition(tasks, "bundle", "frame").sortWithinPartitions("bundle", "frame", "offset").mapInArrow(
        read, "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload string"
    )
    return found if payload else found.drop("payload")
