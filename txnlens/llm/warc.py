"""WARC archives as seekable Zstandard bundles.

Records are grouped into frames that can be decompressed on their own.  Each archive ends with a
seek table in a skippable frame (the public seekable format of Zstandard), so any reader of
.warc.zst files still reads the whole.  An index maps each record to its archive, frame and
offset in the frame.  Payloads that occur again are stored once; later records refer to the first.
"""

from __future__ import annotations

import datetime as dt
import struct
import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnlens.llm.text import slices, small, written
from txnlens.sources import storage

FRAME_BYTES = 1 << 20
ARCHIVE_BYTES = 1 << 30
MIN_SHARED_BYTES = 100
SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "page_id long, archive string, frame long, offset long, length long"


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a URI such as ``file:/x``, ``hdfs://host/x`` or ``s3://bucket/x``."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri)


def record(page_id: int | None, url: str | None, payload: bytes, size: int, digest: str, refers_to: int | None,
           date: str) -> bytes:
    """One WARC record.  A revisit keeps the HTTP headers, with the payload's length, but no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {date}",
            f"WARC-Payload-Digest: sha256:{digest}"]
    if url is not None:
        head.append("WARC-Target-URI: " + url.replace("\r", "%0D").replace("\n", "%0A"))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    head += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(head).encode() + block + b"\r\n\r\n"


def parse(data: bytes) -> dict:
    """Fields and payload of one record made by ``record``."""
    head, _, block = data.partition(b"\r\n\r\n")
    fields = dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:])
    http, _, payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    number = lambda name: int(x) if (x := fields.get(name, "").removeprefix("<urn:page:").rstrip(">")) else None
    revisit = fields["WARC-Type"] == "revisit"
    return {"page_id": number("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"), "record_type": fields["WARC-Type"],
            "refers_to": number("WARC-Refers-To"), "payload": None if revisit else payload,
            "payload_bytes": int(http.decode().rsplit("Content-Length: ", 1)[1]),
            "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha256:")}


class Archive:
    """Writes one archive frame by frame."""

    def __init__(self, folder: str):
        self.uri = f"{folder}/{uuid.uuid4().hex}.warc.zst"
        store, path = open_store(self.uri)
        store.create_dir(path.rpartition("/")[0], recursive=True)
        self.file, self.frames, self.bytes = store.open_output_stream(path, compression=None), [], 0

    def add(self, data: bytes) -> int:
        packed = zstandard.ZstdCompressor(level=3).compress(data)
        self.file.write(packed)
        self.frames.append((len(packed), len(data)))
        self.bytes += len(packed)
        return len(self.frames) - 1

    def close(self) -> None:
        table = b"".join(struct.pack("<II", *x) for x in self.frames)
        self.file.write(struct.pack("<II", SKIPPABLE_MAGIC, len(table) + 9) + table
                        + struct.pack("<IBI", len(self.frames), 0, SEEKABLE_MAGIC))
        self.file.close()


def seek_table(file: pa.NativeFile) -> list[tuple[int, int]]:
    """Start and compressed length of each frame, from the archive's footer."""
    end = file.size()
    count, _, magic = struct.unpack("<IBI", file.read_at(9, end - 9))
    if magic != SEEKABLE_MAGIC:
        raise ValueError("not a seekable archive")
    sizes = struct.unpack(f"<{2 * count}I", file.read_at(8 * count, end - 9 - 8 * count))[::2]
    starts = [0]
    for n in sizes:
        starts.append(starts[-1] + n)
    return list(zip(starts, sizes))


def write(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as archives below ``folder``; returns the stored index.

    The folder, by default one in the shared work folder, must be reachable from all executors.
    A null html is an empty payload.  Of pages with equal payloads of at least 100 bytes the
    smallest page_id holds the payload; rows that share that id all do, and a page without an id
    refers to one that has it.  A task that is run again writes new archives; the index only
    names those of the run that succeeded.
    """
    folder = folder or storage.new_folder(pages.sparkSession, "warc")
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    shared = written(rows.where(F.length("payload") >= MIN_SHARED_BYTES).groupBy("digest").agg(
        F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").select("digest", "first"), "warc-shared")
    rows = rows.join(small(shared), "digest", "left").select(
        "page_id", "url", "payload", "digest",
        F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first")).alias("refers_to"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive, frame, rows = None, bytearray(), []

        def flush() -> pa.RecordBatch:
            number = archive.add(bytes(frame))
            ids, offsets, lengths = zip(*rows)
            out = pa.record_batch([pa.array(ids, pa.int64()), pa.array([archive.uri] * len(rows)),
                                   pa.array([number] * len(rows)), pa.array(offsets), pa.array(lengths)],
                                  ["page_id", "archive", "frame", "offset", "length"])
            frame.clear()
            rows.clear()
            return out

        for batch in slices(batches, "payload"):
            for r in batch.to_pylist():
                if archive is None:
                    archive = Archive(folder)
                data = record(r["page_id"], r["url"], r["payload"], len(r["payload"]), r["digest"], r["refers_to"], date)
                rows.append((r["page_id"], len(frame), len(data)))
                frame += data
                if len(frame) >= FRAME_BYTES:
                    yield flush()
                    if archive.bytes >= ARCHIVE_BYTES:
                        archive.close()
                        archive = None
        if rows:
            yield flush()
        if archive is not None:
            archive.close()

    return written(rows.mapInArrow(run, INDEX), "warc-index")


def read(index: DataFrame) -> DataFrame:
    """Read the records that ``index`` (or any rows of it) names; each frame is decompressed once.

    Returns ``(page_id, url, record_type, refers_to, payload, payload_bytes, payload_digest)``;
    ``payload`` is null for revisits, the last two always describe the full payload.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uri = number = file = frames = data = None
        for batch in batches:
            out, held = [], 0
            for r in batch.to_pylist():
                if r["archive"] != uri:
                    store, path = open_store(r["archive"])
                    uri, number, file = r["archive"], None, store.open_input_file(path)
                    frames = seek_table(file)
                if r["frame"] != number:
                    number = r["frame"]
                    start, size = frames[number]
                    data = zstandard.ZstdDecompressor().decompress(file.read_at(size, start))
                out.append(parse(data[r["offset"]:r["offset"] + r["length"]]))
                held += r["length"]
                if held > 4 << 20:
                    yield pa.RecordBatch.from_pylist(out, schema)
                    out, held = [], 0
            yield pa.RecordBatch.from_pylist(out, schema)

    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                        ("refers_to", pa.int64()), ("payload", pa.binary()), ("payload_bytes", pa.int64()),
                        ("payload_digest", pa.string())])
    return index.repartition("archive", "frame").sortWithinPartitions("archive", "frame").mapInArrow(
        run, "page_id long, url string, record_type string, refers_to long, payload binary, payload_bytes long, "
             "payload_digest string")
