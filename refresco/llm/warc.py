"""WARC archives of web pages: written in parallel, read back record by record.

Every record is its own gzip member, as the format asks for. A page whose payload
another page already has is written as a revisit record, without the payload. The
reader runs through an archive once: it inflates in steps, frames each record by its
Content-Length and verifies every digest that it can.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refresco.llm.tables import read, stage
from refresco.session import new_work_dir

# Shorter payloads are never written as revisits: the reference would be as long.
MIN_REVISIT_BYTES = 100
# An archive is closed after the record that takes it beyond this size.
ARCHIVE_BYTES = 1_000_000_000
READ_BYTES = 1 << 20
ID_PREFIX = "urn:page:"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class DigestError(ValueError):
    """A payload that doesn't match the digest in its record."""


def _header_value(text: str | None) -> str:
    """``text`` as a header value: line breaks would end the header, so they become blanks."""
    return " ".join((text or "").splitlines())


def record_bytes(page_id: int, url: str | None, payload: bytes, n_bytes: int, digest: str, refers_to: int | None, date: str) -> bytes:
    """One gzip member with a response record, or a revisit record if ``refers_to`` is given."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {n_bytes}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    headers = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <{ID_PREFIX}{'' if page_id is None else page_id}>", f"WARC-Date: {date}",
        f"WARC-Target-URI: {_header_value(url)}", f"WARC-Payload-Digest: sha256:{digest}",
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        headers += [f"WARC-Refers-To: <{ID_PREFIX}{refers_to}>", f"WARC-Profile: {PROFILE}"]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def _headers(block: bytes) -> dict[str, str]:
    lines = block.decode("utf-8", "replace").split("\r\n")
    return {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines[1:])}


def members(source) -> Iterator[bytes]:
    """The inflated gzip members of a file object, one after the other.

    Only one member is held at a time. A file that ends inside a member is an error.
    """
    data = source.read(READ_BYTES)
    while data:
        inflater, parts = zlib.decompressobj(31), []
        while not inflater.eof:
            if not data:
                raise EOFError("the archive ends inside a record")
            parts.append(inflater.decompress(data))
            data = inflater.unused_data if inflater.eof else source.read(READ_BYTES)
        yield b"".join(parts)
        data = data or source.read(READ_BYTES)


def records(source) -> Iterator[dict]:
    """Records of one archive: headers, the HTTP headers and the payload (revisit: None)."""
    for member in members(source):
        head, _, rest = member.partition(b"\r\n\r\n")
        if not head.startswith(b"WARC/"):
            raise ValueError("not a WARC record")
        headers = _headers(head)
        size = int(headers["content-length"])
        if rest[size:] != b"\r\n\r\n":
            raise ValueError("a record's length doesn't match its Content-Length")
        http, _, payload = rest[:size].partition(b"\r\n\r\n")
        revisit = headers["warc-type"] == "revisit"
        if not revisit and "sha256:" + hashlib.sha256(payload).hexdigest() != headers["warc-payload-digest"]:
            raise DigestError(headers["warc-record-id"])
        yield {"headers": headers, "http": _headers(http), "payload": None if revisit else payload}


def _write_archives(folder: str, date: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = pa.fs.FileSystem.from_uri(folder)
        store.create_dir(base, recursive=True)
        out, done, written = None, [], 0
        for batch in batches:
            for row in batch.to_pylist():
                if out is None:
                    done.append(f"{uuid.uuid4().hex}.warc.gz")
                    out, written = store.open_output_stream(f"{base}/{done[-1]}", compression=None), 0
                record = record_bytes(row["page_id"], row["url"], row["payload"] or b"", row["n_bytes"],
                                      row["digest"], row["refers_to"], date)
                out.write(record)
                written += len(record)
                if written >= ARCHIVE_BYTES:
                    out.close()
                    out = None
        if out is not None:
            out.close()
        yield pa.RecordBatch.from_arrays([pa.array(done, pa.string())], names=["file"])
    return write


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as archives and return their file names.

    Of pages with equal payloads of at least 100 bytes, the one with the smallest
    page_id is a response and the others are revisits of it; rows that repeat that
    page_id are responses too. A NULL page stays a response. A NULL html is an empty
    payload. Only files named in the result belong to the archive set: a task that is
    run again leaves its first file unnamed.
    """
    payload = F.encode(F.coalesce(F.col("html").cast("string"), F.lit("")), "UTF-8")
    rows = pages.select(
        F.col("page_id").cast("long"), F.col("url").cast("string"), payload.alias("payload"),
        F.length(payload).cast("long").alias("n_bytes"), F.sha2(payload, 256).alias("digest"),
    )
    # Only ids and digests are grouped; a page's content moves once, by its own id.
    digests = stage(rows.where(f"n_bytes >= {MIN_REVISIT_BYTES}").select("page_id", "digest", "n_bytes"), "warc-digests")
    first = (digests.groupBy("digest", "n_bytes").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n"))
             .where("n > 1").select("digest", "refers_to"))
    revisits = digests.join(first, "digest").where("page_id > refers_to").select("page_id", "digest", "refers_to").distinct()
    plain = rows.join(revisits, ["page_id", "digest"], "left").select(
        "page_id", "url", F.when(F.col("refers_to").isNull(), F.col("payload")).alias("payload"),
        "n_bytes", "digest", "refers_to",
    )
    return stage(plain.mapInArrow(_write_archives(folder, date), "file string"), "warc-manifest")


def _read_archives(folder: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def number(urn: str | None) -> int | None:
        value = (urn or "").strip("<>").removeprefix(ID_PREFIX)
        return int(value) if value else None

    def read_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = pa.fs.FileSystem.from_uri(folder)
        for name in (n for batch in batches for n in batch["file"].to_pylist()):
            rows, held = [], 0
            with store.open_input_stream(f"{base}/{name}", compression=None) as source:
                for record in records(source):
                    headers, body = record["headers"], record["payload"]
                    rows.append({
                        "page_id": number(headers["warc-record-id"]), "url": headers["warc-target-uri"],
                        "payload_bytes": int(record["http"]["content-length"]) if body is None else len(body),
                        "payload_digest": headers["warc-payload-digest"].removeprefix("sha256:"),
                        "record_type": headers["warc-type"], "refers_to": number(headers.get("warc-refers-to")),
                        "payload": body,
                    })
                    held += len(body or b"")
                    if held > READ_BYTES * 8 or len(rows) >= 10_000:
                        yield pa.RecordBatch.from_pylist(rows, schema=_ROW)
                        rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema=_ROW)
    return read_rows


_ROW = pa.schema([
    ("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
    ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary()),
])


def read_archives(files: DataFrame, folder: str) -> DataFrame:
    """Records of the archives named in ``files``, with their payload (revisit: NULL)."""
    # So many partitions by number, as Spark would merge them by the size of the names.
    return files.select("file").repartitionByRange(max(1, files.count()), "file").mapInArrow(
        _read_archives(folder), "page_id long, url string, payload_bytes long, payload_digest string, "
        "record_type string, refers_to long, payload binary")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to WARC archives, read them back and return each record's digest and type."""
    target = new_work_dir(spark, "warc")
    files = write_archives(read(spark, folder, "pages"), target)
    return read_archives(files, target).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
