"""Web archives that can be read from the middle: WARC records in seekable Zstandard bundles.

A bundle is a row of independent Zstandard frames with some records each. A skippable frame
at its end lists every frame's size, so a reader finds any frame from the footer alone, and
ordinary tools still decompress the whole. An index table maps each page to its bundle,
frame and place within the frame. A page whose content equals an earlier one's is stored as
a revisit record, which refers to the first.
"""

from __future__ import annotations

import os
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.tables import bounded_batches, fresh_folder, read_table, staged, whole_text

#: Pages of fewer bytes are always stored whole.
REVISIT_BYTES = 100
FRAME_BYTES = 256 << 10
LEVEL = 6

_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_NONE = "-"
_DATE = "1970-01-01T00:00:00Z"


def find_revisits(pages: DataFrame) -> DataFrame:
    """(page_id, refers_to) for pages whose payload of ``REVISIT_BYTES`` or more an earlier id has."""
    payload = whole_text("html")
    keys = staged(pages.filter(F.octet_length(payload) >= REVISIT_BYTES)
                  .select("page_id", F.unhex(F.sha2(F.encode(payload, "UTF-8"), 256)).alias("digest")), "page-digests")
    first = keys.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).filter("n > 1")
    return keys.join(first, "digest").filter("page_id > refers_to").select("page_id", "refers_to").distinct()


def _record(page_id, url: str, payload: bytes, digest: str, refers_to) -> bytes:
    """One WARC/1.1 record. A revisit has no body but names the payload's digest and size."""
    revisit = refers_to is not None
    head = [
        "WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <urn:page:{_NONE if page_id is None else page_id}>", f"WARC-Date: {_DATE}",
        "WARC-Target-URI: " + "".join(url.split()), f"WARC-Payload-Digest: sha256:{digest}",
        f"X-Payload-Length: {len(payload)}", "Content-Type: text/html; charset=utf-8",
    ]
    if revisit:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    body = b"" if revisit else payload
    return "\r\n".join([*head, f"Content-Length: {len(body)}", "", ""]).encode() + body + b"\r\n\r\n"


def read_record(data: bytes, start: int = 0) -> tuple[dict[str, str], bytes, int]:
    """(headers, body, where the next record starts) of the record at ``start``."""
    split = data.index(b"\r\n\r\n", start)
    headers = dict(line.split(": ", 1) for line in data[start:split].decode().split("\r\n")[1:])
    end = split + 4 + int(headers["Content-Length"])
    return headers, data[split + 4:end], end + 4


def _page_of(urn: str | None) -> int | None:
    page = (urn or "").removeprefix("<urn:page:").removesuffix(">")
    return None if page in ("", _NONE) else int(page)


def seek_table(sizes: list[tuple[int, int]]) -> bytes:
    """The footer for frames of (compressed, plain) sizes, as the seekable format defines it."""
    body = b"".join(struct.pack("<II", *s) for s in sizes) + struct.pack("<IBI", len(sizes), 0, _SEEKABLE)
    return struct.pack("<II", _SKIPPABLE, len(body)) + body


def frame_places(file) -> list[tuple[int, int]]:
    """(offset, compressed size) of every frame, read from the footer of an open bundle."""
    file.seek(file.size() - 9)
    count, flags, magic = struct.unpack("<IBI", file.read(9))
    if magic != _SEEKABLE or flags:
        raise ValueError("not a seekable bundle")
    file.seek(file.size() - 9 - 8 * count)
    places, at = [], 0
    for size, _ in struct.iter_unpack("<II", file.read(8 * count)):
        places.append((at, size))
        at += size
    return places


def _filesystem(path: str):
    from pyarrow import fs

    return fs.FileSystem.from_uri(path if ":" in path else "file://" + os.path.abspath(path))


def write_archives(pages: DataFrame, path: str) -> DataFrame:
    """Writes a record per row of ``pages`` (page_id, url, html) to bundles under ``path``.

    Returns the index: page_id, file, frame, at (offset in the decompressed frame). A null
    page is an empty payload. Rows with a null id are stored whole. Each task writes a file
    of its own name; the index names those of tasks that succeeded, so a repeated task
    leaves at most a file that nothing refers to.
    """
    bounded_batches(pages.sparkSession)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import hashlib

        import zstandard

        batch = next(batches, None)
        if batch is None:
            return
        filesystem, folder = _filesystem(path)
        filesystem.create_dir(folder, recursive=True)
        name = f"pages-{uuid.uuid4().hex}.warc.zst"
        packer, sizes, frame = zstandard.ZstdCompressor(level=LEVEL), [], bytearray()
        with filesystem.open_output_stream(f"{folder}/{name}", compression=None) as file:

            def flush() -> None:
                if frame:
                    packed = packer.compress(bytes(frame))
                    file.write(packed)
                    sizes.append((len(packed), len(frame)))
                    frame.clear()

            while batch is not None:
                places = []
                for page_id, url, html, refers_to in zip(*(batch[c].to_pylist() for c in ("page_id", "url", "html", "refers_to"))):
                    payload = (html or "").encode()
                    places.append((len(sizes), len(frame)))
                    frame += _record(page_id, url or _NONE, payload, hashlib.sha256(payload).hexdigest(), refers_to)
                    if len(frame) >= FRAME_BYTES:
                        flush()
                yield pa.RecordBatch.from_arrays(
                    [batch["page_id"], pa.array([name] * len(places), pa.string()),
                     pa.array([f for f, _ in places], pa.int32()), pa.array([a for _, a in places], pa.int32())],
                    ["page_id", "file", "frame", "at"])
                batch = next(batches, None)
            flush()
            file.write(seek_table(sizes))

    rows = pages.select("page_id", "url", "html").join(find_revisits(pages), "page_id", "left")
    key = pages.schema["page_id"].dataType.simpleString()
    return staged(rows.select("page_id", "url", "html", "refers_to")
                  .mapInArrow(write, f"page_id {key}, file string, frame int, at int"), "archive-index")


def read_archives(index: DataFrame, path: str) -> DataFrame:
    """(page_id, url, record_type, refers_to, payload_bytes, payload_digest, payload) of each record in ``index``.

    Every frame is fetched and decompressed once, whichever of its records are asked for. A
    revisit has the size and digest of the payload it refers to, and no payload of its own.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import hashlib

        import zstandard

        filesystem, folder = _filesystem(path)
        unpacker, file, name, place, data = zstandard.ZstdDecompressor(), None, None, None, b""
        for batch in batches:
            rows, size = [], 0
            for at_file, frame, at in zip(*(batch[c].to_pylist() for c in ("file", "frame", "at"))):
                if at_file != name:
                    if file:
                        file.close()
                    file, name, place = filesystem.open_input_file(f"{folder}/{at_file}"), at_file, None
                    frames = frame_places(file)
                if frame != place:
                    file.seek(frames[frame][0])
                    data, place = unpacker.decompress(file.read(frames[frame][1])), frame
                head, body, _ = read_record(data, at)
                revisit = head["WARC-Type"] == "revisit"
                rows.append({
                    "page_id": _page_of(head["WARC-Record-ID"]), "url": head["WARC-Target-URI"],
                    "record_type": "revisit" if revisit else "response", "refers_to": _page_of(head.get("WARC-Refers-To")),
                    "payload_bytes": int(head["X-Payload-Length"]) if revisit else len(body),
                    "payload_digest": head["WARC-Payload-Digest"][7:] if revisit else hashlib.sha256(body).hexdigest(),
                    "payload": None if revisit else body})
                size += len(body)
                if size >= 16 << 20:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])
    ordered = index.select("file", "frame", "at").repartition("file", "frame").sortWithinPartitions("file", "frame", "at")
    return ordered.mapInArrow(read, "page_id long, url string, record_type string, refers_to long, "
                                    "payload_bytes long, payload_digest string, payload binary")


def run_archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Writes every page to web archives, reads them back, and gives each record's type, size and digest."""
    path = fresh_folder(spark, "web-archives")
    return read_archives(write_archives(read_table(spark, folder, "pages"), path), path).drop("payload", "url")
