"""Write and read web archives: one Zstandard frame per WARC record, with a dictionary for all."""

from __future__ import annotations

import struct
from base64 import b32encode
from collections.abc import Iterator
from hashlib import sha1

import pyarrow as pa
import zstandard as zstd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.llm.common import checkpoint, slices

DICTIONARY_FRAME = 0x184D2A5D  # skippable frame that holds the dictionary of the frames after it
EMPTY_FRAME = struct.pack("<II", 0x184D2A50, 0).decode("ascii")
ARCHIVE_BYTES = 32 << 20  # of one file, unless a single record is larger
DICTIONARY_RECORDS = 200  # first records of a file, from which its dictionary is learnt
STEP = 16 << 10  # bytes of an archive given to the decompressor at a time
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _headers(first: str, fields: dict[str, str | None]) -> bytes:
    lines = [first, *(f"{k}: {v}" for k, v in fields.items() if v is not None)]
    return "\r\n".join(lines).encode("utf-8") + b"\r\n\r\n"


def format_record(record_id: str, uri: str | None, payload: bytes, digest: str, refers_to: str | None) -> bytes:
    """A response with its payload, or a revisit that has only the HTTP headers and names an earlier response."""
    http = _headers("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": str(len(payload))})
    block = http + (payload if refers_to is None else b"")
    uri = None if uri is None else "".join(uri.split())
    return _headers("WARC/1.1", {
        "WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<urn:page:{record_id}>",
        "WARC-Target-URI": uri, "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Refers-To": None if refers_to is None else f"<urn:page:{refers_to}>",
        "WARC-Profile": None if refers_to is None else PROFILE,
        "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}) + block + b"\r\n\r\n"


def _split_headers(data: bytes) -> tuple[str, dict[str, str], bytes]:
    head, found, rest = data.partition(b"\r\n\r\n")
    if not found:
        raise ValueError("headers without an end")
    first, *lines = head.decode("utf-8").split("\r\n")
    return first, {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}, rest


def parse_record(data: bytes) -> dict:
    """Parse one record and check its version, its lengths and, for a response, its payload's digest."""
    version, fields, rest = _split_headers(data)
    if not version.startswith("WARC/1."):
        raise ValueError(f"not a WARC record: {version[:20]!r}")
    length = int(fields["content-length"])
    if len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"{fields['warc-record-id']}: the block is not as long as its header says")
    _, http, payload = _split_headers(rest[:length])
    size, digest = int(http["content-length"]), fields["warc-payload-digest"].removeprefix("sha1:")
    if fields["warc-type"] == "response" and (len(payload) != size or b32encode(sha1(payload).digest()).decode() != digest):
        raise ValueError(f"{fields['warc-record-id']}: the payload is not what its headers say")
    plain = lambda name: fields[name][len("<urn:page:"):-1] if name in fields else None
    return {"record_id": plain("warc-record-id"), "uri": fields.get("warc-target-uri"), "record_type": fields["warc-type"],
            "payload_bytes": size, "payload_digest": digest, "refers_to": plain("warc-refers-to"),
            "payload": payload if fields["warc-type"] == "response" else None}


def read_frames(archive: bytes) -> Iterator[bytes]:
    """The records of an archive: the leading skippable frame's dictionary, then each frame by itself."""
    view, at, reader = memoryview(archive), 0, zstd.ZstdDecompressor()
    while at < len(view):
        magic = struct.unpack_from("<I", view, at)[0]
        if magic & 0xFFFFFFF0 == 0x184D2A50:
            size = struct.unpack_from("<I", view, at + 4)[0]
            if magic == DICTIONARY_FRAME and at == 0:
                reader = zstd.ZstdDecompressor(dict_data=zstd.ZstdCompressionDict(bytes(view[8 : 8 + size])))
            at += 8 + size
            continue
        frame, parts = reader.decompressobj(), []
        while not frame.eof:  # in small steps, since what lies behind the frame is copied
            if at >= len(view):
                raise ValueError("the archive ends within a frame")
            parts.append(frame.decompress(view[at : at + STEP]))
            at = min(at + STEP, len(view)) - len(frame.unused_data)
        yield b"".join(parts)


def _dictionary(samples: list[bytes], size: int = 32 << 10) -> zstd.ZstdCompressionDict | None:
    try:
        return zstd.train_dictionary(size, samples)
    except zstd.ZstdError:  # too little text to learn from
        return None


def build_archives(records: Iterator[bytes], most: int = ARCHIVE_BYTES) -> Iterator[bytes]:
    """Whole archives of at most ``most`` bytes, or of a single record, each starting with a dictionary for its frames."""
    waiting = next(records, None)
    while waiting is not None:
        first, size = [], 0
        while waiting is not None and len(first) < DICTIONARY_RECORDS and (not first or size + len(waiting) <= most):
            first.append(waiting)
            size += len(waiting)
            waiting = next(records, None)
        learnt = _dictionary(first)
        writer = zstd.ZstdCompressor(level=3, dict_data=learnt) if learnt else zstd.ZstdCompressor(level=3)
        head = struct.pack("<II", DICTIONARY_FRAME, len(learnt.as_bytes())) + learnt.as_bytes() if learnt else struct.pack("<II", 0x184D2A50, 0)
        frames = [head, *map(writer.compress, first)]
        size = sum(map(len, frames))
        while waiting is not None and size + len(waiting) <= most:
            frames.append(writer.compress(waiting))
            size += len(frames[-1])
            waiting = next(records, None)
        yield b"".join(frames)


def write_archives(pages: DataFrame, folder: str) -> None:
    """Write each row of ``pages`` (page_id, url, html) as a record to the archives in ``folder``.

    Of rows with equal payloads the one with the largest page_id is written in full, the
    others refer to it; rows that repeat that page_id are written in full, too, and so are
    rows with a NULL page_id, whose record has the id ''.  A NULL html is empty.

    Files are cut by size, so pages may be of any length.  Spark's text writer commits them, an
    archive to a file, so any store that Spark can write to will do.  What it puts after each
    archive, an empty skippable frame, readers pass over.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = checkpoint(pages.select("page_id", F.sha1(payload).alias("digest")))
    latest = (rows.groupBy("digest").agg(F.max("page_id").alias("latest"), F.count("*").alias("n")).where("n > 1")
              .select("digest", "latest").repartition("latest"))  # the join can then split a digest that many pages share
    marked = (pages.select("page_id", F.col("url").cast("string"), payload.alias("payload"), F.sha1(payload).alias("digest"))
              .join(latest, "digest", "left")
              .select("page_id", "url", "payload", F.when(F.col("page_id") != F.col("latest"), F.col("latest")).alias("refers_to")))

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def records() -> Iterator[bytes]:
            for batch in batches:
                for page, url, data, refers_to in zip(*(batch[c] for c in ("page_id", "url", "payload", "refers_to"))):
                    data, other = data.as_py(), refers_to.as_py()
                    yield format_record("" if page.as_py() is None else str(page.as_py()), url.as_py(), data,
                                        b32encode(sha1(data).digest()).decode(), None if other is None else str(other))

        for archive in build_archives(records()):
            yield pa.RecordBatch.from_arrays([pa.array([archive], pa.binary())], names=["archive"])

    (marked.mapInArrow(compress, "archive binary").select(F.col("archive").cast("string").alias("value"))
     .write.option("lineSep", EMPTY_FRAME).option("maxRecordsPerFile", 1).text(folder))


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the archives in ``folder``, with headers, lengths and digests checked.

    Returns record_id, uri, record_type, payload_bytes and payload_digest (both of the full
    payload, for revisits too), refers_to and payload (NULL for revisits).  A damaged archive fails.
    """
    schema = pa.schema([("record_id", pa.string()), ("uri", pa.string()), ("record_type", pa.string()), ("payload_bytes", pa.int64()),
                        ("payload_digest", pa.string()), ("refers_to", pa.string()), ("payload", pa.binary())])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "content")):
            for archive in batch["content"]:
                held, size = [], 0
                for record in map(parse_record, read_frames(archive.as_py())):
                    held.append(record)
                    size += record["payload_bytes"]
                    if len(held) == 256 or size >= 4 << 20:
                        yield pa.RecordBatch.from_pylist(held, schema=schema)
                        held, size = [], 0
                if held:
                    yield pa.RecordBatch.from_pylist(held, schema=schema)

    return (spark.read.format("binaryFile").load(folder).select("content").mapInArrow(
        parse, "record_id string, uri string, record_type string, payload_bytes long, payload_digest string, refers_to string, payload binary"))
