"""Web archives as seekable Zstandard bundles of WARC records.

Records are grouped into frames that can be read by themselves.  A bundle ends
with a table of its frames' sizes, itself a frame that plain decompressors skip,
so ``zstd -d`` gives a normal WARC file, and one record costs one small read.
A written index maps every record to its frame and its place there.

Pages with equal payloads are stored once, as a response; the others are
revisit records that refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from itertools import accumulate
from urllib.parse import quote, unquote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.staging import staged

#: Bytes of records in a frame before it is closed.
FRAME_BYTES = 1 << 20
#: Bytes of a bundle before the next one begins.
BUNDLE_BYTES = 1 << 30

# The seekable format's marks: of a frame to skip, and of the table at the end.
_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1

_INDEX = "record_id string, bundle string, frame int, frame_offset long, frame_bytes long, record_offset long, record_bytes long"


def _record(record_id: str, url: str | None, payload: bytes | None, size: int, digest: str, refers_to: str | None, date: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    body = http + (payload or b"")
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{quote(record_id, safe='')}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {quote(url or 'about:blank', safe=':/?#[]@!$&()*+,;=%~')}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(body)}",
    ]
    if refers_to is not None:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:page:{quote(refers_to, safe='')}>"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def parse_records(data: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """``(offset, headers, payload)`` of each record in ``data``.

    The headers are those of the record; ``Payload-Length`` is added from the
    HTTP response, where a revisit record keeps the length it does not repeat.
    """
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        headers = dict(line.split(": ", 1) for line in data[at:end].decode().split("\r\n")[1:])
        begin, size = end + 4, int(headers["Content-Length"])
        body = data.index(b"\r\n\r\n", begin) + 4
        http = dict(line.split(": ", 1) for line in data[begin : body - 4].decode().split("\r\n")[1:])
        headers["Payload-Length"] = http["Content-Length"]
        yield at, headers, data[body : begin + size]
        at = begin + size + 4


def page_of(urn: str) -> str:
    return unquote(urn.removeprefix("<urn:page:").removesuffix(">"))


class BundleWriter:
    """Writes records into one bundle and tells where each one went."""

    def __init__(self, uri: str):
        self.uri, (system, path) = uri, fs.FileSystem.from_uri(uri)
        self._out = system.open_output_stream(path, compression=None)
        self._packer = zstandard.ZstdCompressor(level=3)
        self._sizes: list[tuple[int, int]] = []
        self._frame, self._waiting, self.size = bytearray(), [], 0

    def add(self, record_id: str, record: bytes) -> list[tuple]:
        self._waiting.append((record_id, len(self._frame), len(record)))
        self._frame += record
        return self.close_frame() if len(self._frame) >= FRAME_BYTES else []

    def close_frame(self) -> list[tuple]:
        """End the frame; the index rows of its records."""
        if not self._frame:
            return []
        packed = self._packer.compress(bytes(self._frame))
        self._out.write(packed)
        rows = [(i, self.uri, len(self._sizes), self.size, len(packed), a, n) for i, a, n in self._waiting]
        self._sizes.append((len(packed), len(self._frame)))
        self.size += len(packed)
        self._frame, self._waiting = bytearray(), []
        return rows

    def close(self) -> list[tuple]:
        rows = self.close_frame()
        table = b"".join(struct.pack("<II", *s) for s in self._sizes) + struct.pack("<IBI", len(self._sizes), 0, _SEEKABLE)
        self._out.write(struct.pack("<II", _SKIPPABLE, len(table)) + table)
        self._out.close()
        return rows


def frames(uri: str) -> list[tuple[int, int]]:
    """``(offset, bytes)`` of each frame, from the table at the end of a bundle."""
    system, path = fs.FileSystem.from_uri(uri)
    with system.open_input_file(path) as file:
        end = file.size()
        file.seek(end - 9)
        n, _, mark = struct.unpack("<IBI", file.read(9))
        if mark != _SEEKABLE:
            raise ValueError(f"{uri} has no table of frames")
        file.seek(end - 9 - 8 * n)
        sizes = [size for size, _ in struct.iter_unpack("<II", file.read(8 * n))]
    return list(zip(accumulate(sizes, initial=0), sizes))


def read_frame(uri: str, offset: int, size: int) -> bytes:
    system, path = fs.FileSystem.from_uri(uri)
    with system.open_input_file(path) as file:
        file.seek(offset)
        return zstandard.ZstdDecompressor().decompress(file.read(size))


def captures(pages: DataFrame, page_id: str, url: str, html: str, least_bytes: int = 0) -> DataFrame:
    """``(record_id, url, payload, size, digest, refers_to)``: what to write for each page.

    Of equal payloads of at least ``least_bytes`` bytes, the page with the
    smallest id (then url) is the response and the others refer to it, without
    their payload.  Where that page is repeated whole, one of its rows is the
    response.  Null html is an empty payload; a page without an id comes last.
    """
    body = F.coalesce(html, F.lit(""))
    rows = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"), body.alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload")).withColumn("size", F.octet_length("payload").cast("long"))
    counts = rows.where(F.col("size") >= least_bytes).groupBy("digest", "size", "page_id", "url").agg(F.count("*").alias("n"))
    first = F.min(F.struct(F.col("page_id").isNull().alias("no_id"), "page_id", "url", "n"))
    groups = staged(counts.groupBy("digest", "size").agg(first.alias("first"), F.sum("n").alias("all")).where("all > 1"), "groups")

    joined = rows.join(groups.select("digest", "first"), "digest", "left")
    is_first = F.col("first").isNull() | (F.col("page_id").eqNullSafe(F.col("first.page_id")) & F.col("url").eqNullSafe(F.col("first.url")))
    out = [F.coalesce(F.col("page_id").cast("string"), F.lit("")).alias("record_id"), "url", F.when(is_first, F.col("payload")).alias("payload"), "size", "digest"]
    refers = F.coalesce(F.col("first.page_id").cast("string"), F.lit(""))
    repeated = groups.where("first.n > 1")
    if repeated.isEmpty():
        return joined.select(*out, F.when(~is_first, refers).alias("refers_to"))
    again = F.coalesce(F.col("first.n"), F.lit(1)) > 1
    single = joined.where(~(is_first & again)).select(*out, F.when(~is_first, refers).alias("refers_to"))
    one = joined.where(is_first & again).dropDuplicates(["digest"]).select(*out, F.lit(None).cast("string").alias("refers_to"))
    copies = repeated.withColumn("copy", F.explode(F.sequence(F.lit(2).cast("long"), F.col("first.n"))))
    copies = copies.select(refers.alias("record_id"), "first.url", F.lit(None).cast("string").alias("payload"), "size", "digest", refers.alias("refers_to"))
    return single.union(one).union(copies)


def write_archives(records: DataFrame, folder: str, date: str) -> DataFrame:
    """Write ``captures`` into bundles under ``folder``; the stored index of all records.

    ``folder`` is a URI, or an absolute path, that every executor can write to.
    A task that is run again writes bundles of its own; the index names only
    those of the tasks that counted.  ``date`` is the WARC-Date of the records.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [part.split()[0] for part in _INDEX.split(", ")]
        kinds = [pa.string(), pa.string(), pa.int32()] + [pa.int64()] * 4

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            columns = zip(*rows) if rows else [()] * len(names)
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

        bundle = None
        for batch in batches:
            for some in range(0, batch.num_rows, 500):
                rows = []
                for page, url, payload, size, digest, refers in zip(*(c.to_pylist() for c in batch.slice(some, 500).columns)):
                    if bundle is None:
                        bundle = BundleWriter(f"{folder}/{uuid.uuid4().hex}.warc.zst")
                    body = None if payload is None else payload.encode()
                    sha = base64.b32encode(bytes.fromhex(digest)).decode()
                    rows += bundle.add(page, _record(page, url, body, size, sha, refers, date))
                    if bundle.size > BUNDLE_BYTES:
                        rows += bundle.close()
                        bundle = None
                yield batch_of(rows)
        if bundle is not None:
            yield batch_of(bundle.close())

    system, path = fs.FileSystem.from_uri(folder)
    system.create_dir(path, recursive=True)
    columns = ["record_id", "url", "payload", "size", "digest", "refers_to"]
    return staged(records.select(*columns).mapInArrow(run, _INDEX), "archive-index")


def read_archives(bundles: DataFrame) -> DataFrame:
    """Every record of ``bundles(bundle)``: its id, type, payload's size, digest and text.

    Frames are dealt out to tasks by the tables in the bundles.  A revisit record
    has no payload of its own, and ``refers_to`` names the record that has it.
    A payload that differs from the size or digest in its headers is an error.
    """

    def tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri in batch.column(0).to_pylist():
                places = frames(uri)
                yield pa.RecordBatch.from_arrays([pa.array([uri] * len(places), pa.string()), pa.array([a for a, _ in places], pa.int64()), pa.array([n for _, n in places], pa.int64())], names=["bundle", "offset", "bytes"])

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["record_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]
        kinds = [pa.string(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.string()]
        for batch in batches:
            for place in zip(*(c.to_pylist() for c in batch.columns)):
                rows = []
                for _, head, payload in parse_records(read_frame(*place)):
                    refers = head.get("WARC-Refers-To")
                    size, digest, text = int(head["Payload-Length"]), head["WARC-Payload-Digest"].removeprefix("sha1:"), None
                    if refers is None:
                        if (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()) != (size, digest):
                            raise ValueError(f"the payload of {head['WARC-Record-ID']} in {place[0]} is not the one that was written")
                        text = payload.decode()
                    rows.append((page_of(head["WARC-Record-ID"]), size, digest, head["WARC-Type"], refers and page_of(refers), text))
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    places = bundles.select("bundle").distinct().mapInArrow(tables, "bundle string, offset long, bytes long")
    places = places.repartition("bundle", "offset")
    return places.mapInArrow(records, "record_id string, payload_bytes long, payload_digest string, record_type string, refers_to string, payload string")


def read_record(uri: str, frame_offset: int, frame_bytes: int, record_offset: int, record_bytes: int) -> tuple[dict[str, str], bytes]:
    """One record by its row of the index: headers and payload."""
    data = read_frame(uri, frame_offset, frame_bytes)[record_offset : record_offset + record_bytes]
    _, headers, payload = next(parse_records(data))
    return headers, payload
