"""Web archives (WARC) in seekable Zstandard bundles.

A bundle is one file: records are grouped into independent Zstandard frames, and a
seek table in a skippable frame at the end lists the sizes of the frames. An index
maps each record to its bundle, its frame and its place inside the frame, so that a
record is read by decompressing one frame. Any Zstandard tool can unpack a bundle.

Pages with the same payload are stored once, as ``revisit`` records that refer to the
page with the smallest id.
"""

from __future__ import annotations

import hashlib
import re
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentlens import session
from commentlens.llm.storage import make_folder, stored
from commentlens.sources import tables

MIN_REVISIT_BYTES = 100
FRAME_BYTES = 1 << 18
BUNDLE_BYTES = 1 << 28
#: Pages carry no time of capture, and archives ask for one.
NO_DATE = "1970-01-01T00:00:00Z"

_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1  # magic numbers of the seekable format
_INDEX = pa.schema([("page_id", pa.int64()), ("bundle", pa.string()), ("frame_start", pa.int64()), ("frame_bytes", pa.int64()),
                    ("record_start", pa.int64()), ("record_bytes", pa.int64())])


def _record(page_id: int | None, url: str | None, payload: bytes, size: int, digest: str, refers_to: int | None) -> bytes:
    url = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "about:blank")
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Target-URI: {url}", f"WARC-Date: {NO_DATE}",
            f"WARC-Payload-Digest: sha256:{digest}", "Content-Type: application/http; msgtype=response"]
    if refers_to is not None:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: <urn:page:{refers_to}>"]
        payload = b""
    head.append(f"Content-Length: {len(http) + len(payload)}")
    return "\r\n".join(head).encode() + b"\r\n\r\n" + http + payload + b"\r\n\r\n"


class _Bundle:
    """One file under ``root``; its name is new, so a repeated task never touches the file of another."""

    def __init__(self, root: str):
        place, path = fs.FileSystem.from_uri(root)
        name = f"{uuid.uuid4().hex}.warc.zst"
        self.uri, self.size, self.frames = f"{root}/{name}", 0, []
        self.out = place.open_output_stream(f"{path}/{name}", compression=None)
        self.packer = zstandard.ZstdCompressor(level=3)

    def add(self, records: list[tuple[int | None, bytes]]) -> pa.RecordBatch:
        body = b"".join(r for _, r in records)
        frame = self.packer.compress(body)
        self.out.write(frame)
        ends = [0]
        for _, r in records:
            ends.append(ends[-1] + len(r))
        n = len(records)
        index = pa.RecordBatch.from_arrays(
            [pa.array([i for i, _ in records], pa.int64()), pa.array([self.uri] * n), pa.array([self.size] * n, pa.int64()),
             pa.array([len(frame)] * n, pa.int64()), pa.array(ends[:-1], pa.int64()),
             pa.array([len(r) for _, r in records], pa.int64())], schema=_INDEX)
        self.size += len(frame)
        self.frames.append((len(frame), len(body)))
        return index

    def close(self) -> None:
        table = b"".join(struct.pack("<II", *f) for f in self.frames) + struct.pack("<IBI", len(self.frames), 0, _SEEKABLE)
        self.out.write(struct.pack("<II", _SKIPPABLE, len(table)) + table)
        self.out.close()


def seek_table(tail: bytes) -> list[tuple[int, int]]:
    """(compressed, decompressed) bytes of each frame, from the end of a bundle."""
    n, _, magic = struct.unpack("<IBI", tail[-9:])
    if magic != _SEEKABLE:
        raise ValueError("not a seekable bundle")
    return [struct.unpack_from("<II", tail, len(tail) - 9 - 8 * (n - k)) for k in range(n)]


def _write(root: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle, waiting, size = None, [], 0
        for batch in batches:
            for page_id, url, html, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                payload = (html or "").encode()
                record = _record(page_id, url, payload, len(payload), hashlib.sha256(payload).hexdigest(), refers_to)
                waiting.append((page_id, record))
                size += len(record)
                if size >= FRAME_BYTES:
                    bundle = bundle or _Bundle(root)
                    yield bundle.add(waiting)
                    waiting, size = [], 0
                    if bundle.size >= BUNDLE_BYTES:
                        bundle.close()
                        bundle = None
        if waiting:
            bundle = bundle or _Bundle(root)
            yield bundle.add(waiting)
        if bundle:
            bundle.close()

    return run


def write_archives(pages: DataFrame, root: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Write every page as a record into bundles under ``root``; returns their index.

    The index has one row per page: page_id, bundle, frame_start, frame_bytes, and the
    record's start and bytes inside the decompressed frame. Files that it doesn't name
    are left-overs of tasks that were run again.

    A null page is an empty one, and a null address becomes about:blank. Of pages with
    equal payloads of ``MIN_REVISIT_BYTES`` or more, the one with the smallest id is
    stored and the others refer to it; rows that repeat an id are all stored. An empty
    table gives an empty index and no files.
    """
    pages = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    digests = stored(pages.filter(F.octet_length("html") >= MIN_REVISIT_BYTES).filter("page_id is not null")
                     .select("page_id", F.unhex(F.sha2("html", 256)).alias("digest")), "page_digests")
    first = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last")).filter("refers_to < last")
    revisits = digests.join(first, "digest").filter("page_id > refers_to").select("page_id", "refers_to").distinct()
    index = (pages.join(revisits, "page_id", "left").select("page_id", "url", "html", "refers_to")
             .mapInArrow(_write(root), "page_id long, bundle string, frame_start long, frame_bytes long, record_start long, record_bytes long"))
    return stored(index, "archive_index")


def _parse(record: bytes) -> tuple:
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]
    stored_digest, whole = fields["WARC-Payload-Digest"].partition(":")[2], fields["WARC-Type"] == "response"
    page = lambda name: int(x[10:-1]) if (x := fields.get(name, "")) not in ("", "<urn:page:>") else None
    return (page("WARC-Record-ID"), fields["WARC-Type"], fields["WARC-Target-URI"], len(payload) if whole else None,
            hashlib.sha256(payload).hexdigest() if whole else None, stored_digest, page("WARC-Refers-To"), payload if whole else None)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["page_id", "record_type", "url", "payload_bytes", "payload_digest", "named_digest", "refers_to", "payload"]
    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]
    unpack, at, body, file, name = zstandard.ZstdDecompressor(), None, b"", None, None
    for batch in batches:
        rows = []
        for _, bundle, frame_start, frame_bytes, start, size in zip(*(c.to_pylist() for c in batch.columns)):
            if at != (bundle, frame_start):
                if name != bundle:
                    place, path = fs.FileSystem.from_uri(bundle)
                    file, name = place.open_input_file(path), bundle
                file.seek(frame_start)
                at, body = (bundle, frame_start), unpack.decompress(file.read(frame_bytes))
            rows.append(_parse(body[start:start + size]))
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)


def read_archives(index: DataFrame) -> DataFrame:
    """The records that an index names: page_id, record_type, url, payload_bytes, payload_digest, named_digest, refers_to, payload.

    payload_bytes and payload_digest are measured on the payload as read, and
    named_digest is the one that the record names; they differ if it was damaged.
    A revisit has no payload to measure.
    """
    return index.mapInArrow(_read, "page_id long, record_type string, url string, payload_bytes long, payload_digest string, "
                                   "named_digest string, refers_to long, payload binary")


def verify_archives(index: DataFrame) -> DataFrame:
    """page_id, payload_bytes, payload_digest, record_type and refers_to of every record, measured on what the archives hold.

    A revisit gets the measures of the response that it refers to, or null if there
    is none with the payload that the revisit names.
    """
    records = stored(read_archives(index).drop("url", "payload"), "archive_records")
    referred = records.filter("refers_to is not null").select(F.col("refers_to").alias("wanted")).distinct()
    responses = (records.filter("record_type = 'response'").join(referred, F.col("page_id") == F.col("wanted"), "left_semi")
                 .select(F.col("page_id").alias("of"), F.col("payload_bytes").alias("n"), F.col("payload_digest").alias("digest")).distinct())
    found = records.join(responses, (F.col("refers_to") == F.col("of")) & (F.col("named_digest") == F.col("digest")), "left")
    return found.select("page_id", F.coalesce("payload_bytes", "n").alias("payload_bytes"),
                        F.coalesce("payload_digest", "digest").alias("payload_digest"), "record_type", "refers_to")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, and list the records found in the archives."""
    root = session.fresh_output_path(spark, "archives")
    if "://" not in root and not root.startswith("file:"):
        root = f"file://{root}"
    make_folder(spark, root)
    index = write_archives(tables.read_table(spark, data_dir, "pages"), root)
    return verify_archives(index)
