"""Web archives compressed with Zstandard, one frame per record.

Each archive starts with a skippable frame that holds a dictionary, trained
on the archive's own first records. Every record follows as a frame of its
own, so a reader can start at any record. Of pages with the same payload one
record carries it in full (``response``); the others are ``revisit`` records
that hold the HTTP headers and refer to it.

The reader takes archives of other writers as well: records of any type and
id, header names in any case, a dictionary that is compressed itself or none.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import re
import struct
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.llm.files import create, locate
from triplake.llm.tables import settle
from triplake.session import work_dir

DICTIONARY_FRAME = 0x184D2A5D
ZSTANDARD_FRAME = b"\x28\xb5\x2f\xfd"
DICTIONARY_BYTES = 16 << 10
SAMPLE_BYTES = 1 << 20
ARCHIVE_BYTES = 512 << 20
READ_BYTES = 64 << 10
# Records that a reading task hands over at once, and their payloads' bytes.
BATCH_RECORDS = 4096
BATCH_BYTES = 16 << 20
LEVEL = 3


def _head(fields: dict[str, str | int | None]) -> bytes:
    lines = [f"{k}: {re.sub(r'[\x00-\x20\x7f]', lambda m: f'%{ord(m[0]):02X}', v) if k.endswith('URI') else v}" for k, v in fields.items() if v is not None]
    return "\r\n".join(lines).encode() + b"\r\n\r\n"


def record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One archive record; with ``refers_to`` a revisit without the payload."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = b"HTTP/1.1 200 OK\r\n" + _head({"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)})
    block = http + (payload if refers_to is None else b"")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Refers-To": None if refers_to is None else f"<urn:page:{refers_to}>",
        "WARC-Profile": None if refers_to is None else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    return b"WARC/1.1\r\n" + _head(fields) + block + b"\r\n\r\n"


def _dictionary(samples: list[bytes]) -> bytes:
    """A dictionary for records like the samples; empty if they are too few."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=200, d=8).as_bytes()
    except zstandard.ZstdError:
        return b""


def _compressor(trained: bytes) -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(LEVEL, dict_data=zstandard.ZstdCompressionDict(trained) if trained else None, write_checksum=True)


def _written(folder: str, date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            record(i, u, (h or "").encode(), r, date)
            for b in batches
            for s in range(0, b.num_rows, 64)
            for i, u, h, r in zip(*(c.to_pylist() for c in b.slice(s, 64).columns))
        )
        following = next(records, None)
        while following is not None:
            samples, size = [], 0
            while following is not None and size < SAMPLE_BYTES:
                samples.append(following)
                size += len(following)
                following = next(records, None)
            trained = _dictionary(samples)
            packer = _compressor(trained)
            out, path = create(folder, "pages.warc.zst")
            with out:
                out.write(struct.pack("<II", DICTIONARY_FRAME, len(trained)) + trained)
                count = len(samples)
                for s in samples:
                    out.write(packer.compress(s))
                del samples
                while following is not None and out.tell() < ARCHIVE_BYTES:
                    out.write(packer.compress(following))
                    count += 1
                    following = next(records, None)
            yield pa.record_batch([pa.array([path]), pa.array([count], pa.int64())], ["path", "records"])

    return run


def read_records(path: str) -> Iterator[bytes]:
    """The records of an archive, one frame at a time."""
    store, inner = locate(path)
    with store.open_input_stream(inner) as f:
        start = f.read(8)
        magic, size = struct.unpack("<II", start) if len(start) == 8 else (None, 0)
        trained, held = b"", start
        if magic == DICTIONARY_FRAME:
            trained, held = f.read(size), b""
            if len(trained) != size:
                raise ValueError(f"{path} is cut off in its dictionary")
            if trained.startswith(ZSTANDARD_FRAME):
                trained = zstandard.ZstdDecompressor().decompressobj().decompress(trained)
        unpacker = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(trained) if trained else None)
        held, frame, parts = held or f.read(READ_BYTES), None, []
        while held:
            frame = frame or unpacker.decompressobj()
            parts.append(frame.decompress(held))
            held = frame.unused_data if frame.eof else b""
            if frame.eof:
                yield b"".join(parts)
                frame, parts = None, []
            held = held or f.read(READ_BYTES)
        if frame is not None:
            raise ValueError(f"{path} is cut off in a record")


def _fields(head: bytes) -> dict[str, str]:
    """Header fields by lower-case name; repeated ones are joined by commas."""
    fields: dict[str, str] = {}
    for line in re.sub(r"\r\n[ \t]+", " ", head.decode(errors="replace")).split("\r\n")[1:]:
        name, colon, value = line.partition(":")
        if colon:
            name, value = name.strip().lower(), value.strip()
            fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields


def parse_record(raw: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """Header fields, HTTP header fields and payload of a record.

    Its version, its length and, where it carries the payload, a SHA-1 digest
    in base32 are checked. The payload of a record that is not HTTP is its
    whole block.
    """
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = _fields(head)
    block, end = rest[:-4], rest[-4:]
    if not head.startswith(b"WARC/1.") or end != b"\r\n\r\n" or str(len(block)) != fields.get("content-length"):
        raise ValueError("a record's version or length is wrong")
    if not fields.get("content-type", "").lower().startswith("application/http"):
        return fields, {}, block
    http, _, payload = block.partition(b"\r\n\r\n")
    sent = _fields(http)
    kind, _, digest = fields.get("warc-payload-digest", "").partition(":")
    # Writers disagree on whether the digest of a chunked payload covers the chunk marks.
    checked = kind.lower() == "sha1" and len(digest) == 32 and fields.get("warc-type") != "revisit" and "transfer-encoding" not in sent
    if checked and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest.upper():
        raise ValueError("a payload does not match its digest")
    return fields, sent, payload


_HEADERS = pa.map_(pa.string(), pa.string())


def _read(payloads: bool, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def packed(rows: list[tuple]) -> pa.RecordBatch:
        headers, http, payload = zip(*rows)
        named = [pa.array([h.get(f"warc-{n}") for h in headers], pa.string()) for n in ("record-id", "type", "target-uri", "refers-to")]
        maps = [pa.array([list(h.items()) for h in part], _HEADERS) for part in (headers, http)]
        names = ["record_id", "record_type", "url", "refers_to", "headers", "http_headers", "payload"]
        return pa.record_batch([*named, *maps, pa.array(payload, pa.binary())], names)

    for batch in batches:
        for path in batch.column("path").to_pylist():
            rows, size = [], 0
            for raw in read_records(path):
                headers, http, payload = parse_record(raw)
                rows.append((headers, http, payload if payloads else None))
                size += len(payload) if payloads else 0
                if len(rows) == BATCH_RECORDS or size >= BATCH_BYTES:
                    yield packed(rows)
                    rows, size = [], 0
            if rows:
                yield packed(rows)


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 0, date: str | None = None) -> DataFrame:
    """Write ``page_id, url, html`` as archives; returns their ``path, records``.

    Of pages with equal payloads of at least ``min_bytes`` bytes the one with
    the largest id keeps the payload. A null page counts as empty, a null url
    is left out. Page ids must be unique and not null.
    """
    date = date or dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    body = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    digests = settle(pages.select(F.col("page_id").cast("bigint").alias("page_id"), F.sha1(body).alias("digest"), F.length(body).alias("size")), "page-digests")
    same = digests.where(F.col("size") >= min_bytes)
    holders = same.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("copies")).where("copies > 1")
    # Only ids and digests meet at a frequent payload; the pages themselves are
    # joined by their own id.
    revisits = settle(same.join(holders, "digest").where("page_id != refers_to").select("page_id", "refers_to"), "revisits")
    rows = pages.select(F.col("page_id").cast("bigint").alias("page_id"), "url", "html").join(revisits, "page_id", "left")
    return settle(rows.mapInArrow(_written(folder, date), "path string, records bigint"), "archives")


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """One row per record of the archives whose ``path`` is listed.

    Returns ``record_id``, ``record_type``, ``url``, ``refers_to``, all header
    fields of the record and of its HTTP part by lower-case name, and the
    ``payload``, which is empty for revisits. Without ``payloads`` it is
    checked but left null. A damaged archive raises an error.
    """
    spread = archives.select("path").repartition(max(1, archives.count()))
    fields = "headers map<string,string>, http_headers map<string,string>"
    return spread.mapInArrow(partial(_read, payloads), f"record_id string, record_type string, url string, refers_to string, {fields}, payload binary")


def page_digests(records: DataFrame) -> DataFrame:
    """Page id, payload size and digest, type and page referred to of the
    records that ``write_archives`` wrote."""
    page = lambda name: F.regexp_extract(name, r"^<urn:page:(-?\d+)>$", 1).cast("bigint")
    return records.select(
        page("record_id").alias("page_id"),
        F.col("http_headers")["content-length"].cast("bigint").alias("payload_bytes"),
        F.substring_index(F.col("headers")["warc-payload-digest"], ":", -1).alias("payload_digest"),
        "record_type",
        page("refers_to").alias("refers_to"),
    )


def archive_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all ``pages`` as archives and read them back."""
    archives = write_archives(spark.read.parquet(f"{sf_dir}/pages.parquet"), work_dir(spark, "archives"))
    return page_digests(read_archives(archives, payloads=False))
