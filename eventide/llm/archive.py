"""Web archives (WARC) in seekable Zstandard bundles.

Records are grouped into frames that are compressed independently, and a
bundle ends with a seek table of its frames' sizes (a skippable frame, as the
Zstandard seekable format has it).  An index maps every record to its bundle,
frame and place inside the frame, so one record can be read by decompressing
one frame, and a plain ``zstd`` still unpacks the whole file.

A payload that occurs more than once is stored once; the other records are
``revisit`` records that refer to it.
"""

from __future__ import annotations

import re
import struct
import uuid
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.words import read_rows
from eventide.session import shared_dir

FRAME_BYTES = 256 << 10
BUNDLE_BYTES = 64 << 20
#: Shorter payloads are always stored in full.
MIN_SHARED_BYTES = 100
_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_INDEX = "record_id bigint, bundle string, frame int, start int, length int"
_RECORD = ("record_id bigint, record_type string, refers_to bigint, target_uri string, "
           "payload_digest string, payload_bytes bigint, payload binary")


def warc_record(record_id: int | None, uri: str | None, digest: str, payload: bytes,
                refers_to: int | None, date: str) -> bytes:
    """A response record, or a revisit record without payload if it refers to another."""
    http = (b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            b"Content-Length: %d\r\n\r\n" % len(payload))
    block = http if refers_to is not None else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{'' if record_id is None else record_id}>",
            f"WARC-Date: {date}", f"WARC-Payload-Digest: sha256:{digest}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if uri is not None:  # characters that would break the header are escaped
        head.insert(3, "WARC-Target-URI: " + re.sub(
            r"[\x00-\x20\x7f%]", lambda c: f"%{ord(c[0]):02X}", uri))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", "WARC-Profile: "
                 "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """The fields of a record that :func:`warc_record` wrote."""
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    page = lambda name: int(m[1]) if (m := re.search(r":(-?\d+)>", fields.get(name, ""))) else None
    http, _, payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    uri, kind = fields.get("WARC-Target-URI"), fields["WARC-Type"]
    return {"record_id": page("WARC-Record-ID"), "record_type": kind,
            "refers_to": page("WARC-Refers-To"),
            "target_uri": uri and re.sub("%([0-9A-F]{2})", lambda c: chr(int(c[1], 16)), uri),
            "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha256:"),
            "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]),
            "payload": payload if kind == "response" else None}


def seek_table(frames: list[tuple[int, int]]) -> bytes:
    """The closing skippable frame: compressed and full size of every frame."""
    body = b"".join(struct.pack("<II", *f) for f in frames)
    body += struct.pack("<IBI", len(frames), 0, _SEEKABLE)
    return struct.pack("<II", _SKIPPABLE, len(body)) + body


def read_seek_table(file) -> list[tuple[int, int]]:
    """Where each frame of an open bundle begins, and its compressed size."""
    size = file.size()
    file.seek(size - 9)
    count, _, magic = struct.unpack("<IBI", file.read(9))
    if magic != _SEEKABLE:
        raise ValueError("the file has no seek table")
    file.seek(size - 9 - 8 * count)
    sizes = struct.unpack(f"<{2 * count}I", file.read(8 * count))[::2]
    return list(zip(accumulate(sizes, initial=0), sizes))


class _Bundle:
    """A bundle being written; ``index`` gets a row for each record."""

    def __init__(self, folder: str):
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path, recursive=True)
        name = f"pages-{uuid.uuid4().hex}.warc.zst"
        self.uri, self.file = f"{folder}/{name}", store.open_output_stream(
            f"{path}/{name}", compression=None)
        self.frames, self.frame, self.size, self.index = [], bytearray(), 0, []

    def add(self, record_id: int | None, record: bytes) -> None:
        self.index.append((record_id, self.uri, len(self.frames), len(self.frame), len(record)))
        self.frame += record
        self.size += len(record)
        if len(self.frame) >= FRAME_BYTES:
            self.end_frame()

    def end_frame(self) -> None:
        if self.frame:
            packed = zstandard.ZstdCompressor(level=3).compress(bytes(self.frame))
            self.file.write(packed)
            self.frames.append((len(packed), len(self.frame)))
            self.frame = bytearray()

    def close(self) -> pa.RecordBatch:
        self.end_frame()
        self.file.write(seek_table(self.frames))
        self.file.close()
        types = (pa.int64(), pa.string(), pa.int32(), pa.int32(), pa.int32())
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*self.index), types)],
                                          ["record_id", "bundle", "frame", "start", "length"])


def write_archive(pages: DataFrame, folder: str, id_col: str, uri_col: str, payload_col: str,
                  date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write a record for every row into bundles under ``folder``; return their index.

    ``folder`` is a URI that every machine reaches.  Of rows with equal payloads
    of ``MIN_SHARED_BYTES`` or more, the smallest id is stored and the others
    refer to it; rows that repeat that id too are stored again.  A null payload
    is empty, and a null id or URI is left out of its record.

    The index is checkpointed: it names the files of the attempts that counted.
    A repeated task writes new files, and those of a lost attempt are unused.
    """
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(uri_col).alias("uri"),
                        F.coalesce(F.col(payload_col).cast("binary"), F.lit(b"")).alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    large = rows.where(F.octet_length("payload") >= MIN_SHARED_BYTES).select("id", "digest")
    first = (large.groupBy("digest").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n"))
             .where("n > 1").select("digest", "first"))
    again = large.join(first, "digest").where("id != first").distinct()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle = None
        for batch in batches:
            for row in zip(*(batch.column(c) for c in ("id", "uri", "digest", "payload", "first"))):
                record_id, uri, digest, payload, refers_to = (x.as_py() for x in row)
                bundle = bundle or _Bundle(folder)
                bundle.add(record_id, warc_record(record_id, uri, digest, payload, refers_to, date))
                if bundle.size >= BUNDLE_BYTES:
                    yield bundle.close()
                    bundle = None
        if bundle:
            yield bundle.close()

    return rows.join(again, ["id", "digest"], "left").mapInArrow(write, _INDEX).checkpoint()


def read_records(index: DataFrame) -> DataFrame:
    """The records that the index rows name, read frame by frame.

    Columns: ``record_id``, ``record_type``, ``refers_to``, ``target_uri``,
    ``payload_digest``, ``payload_bytes`` (of the full payload) and ``payload``
    (null for revisits).
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("record_id", pa.int64()), ("record_type", pa.string()),
                            ("refers_to", pa.int64()), ("target_uri", pa.string()),
                            ("payload_digest", pa.string()), ("payload_bytes", pa.int64()),
                            ("payload", pa.binary())])
        uri = file = frames = number = None
        frame, found, size = b"", [], 0
        for batch in batches:
            for row in batch.to_pylist():
                if row["bundle"] != uri:
                    uri, number = row["bundle"], None
                    store, path = fs.FileSystem.from_uri(uri)
                    file = store.open_input_file(path)
                    frames = read_seek_table(file)
                if row["frame"] != number:
                    number = row["frame"]
                    file.seek(frames[number][0])
                    frame = zstandard.ZstdDecompressor().decompress(file.read(frames[number][1]))
                found.append(parse_record(frame[row["start"]:row["start"] + row["length"]]))
                size += row["length"]
                if size >= 8 << 20:
                    yield pa.RecordBatch.from_pylist(found, schema)
                    found, size = [], 0
        yield pa.RecordBatch.from_pylist(found, schema)

    return (index.repartition("bundle").sortWithinPartitions("bundle", "frame", "start")
            .mapInArrow(read, _RECORD))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive every page, then read the archives back and list their records."""
    index = write_archive(read_rows(spark, root, "pages"), shared_dir(spark, "web-archive"),
                          "page_id", "url", "html")
    return read_records(index).select(
        F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        "refers_to", "target_uri")
