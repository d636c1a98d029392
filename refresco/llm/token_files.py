"""Token-id files: documents as one long id array per file, in doc_id order.

File format (all numbers little-endian)::

    ids        each id in 2 or 4 bytes, document after document, end ids included
    documents  Elias-Fano coded doc_id - first doc_id, in ascending order
    ends       Elias-Fano coded number of ids up to each document's end
    footer     first doc_id (int64), documents with a NULL id (uint64; they come
               first), bytes per id (uint64), sizes of both coded parts (2 x uint64),
               the magic bytes "IDFILE01"

A document's place is found from the coded ends, so there is no table of 64-bit
offsets. Files are named in a manifest, which lists each with its number of ids, so
files of lost or repeated tasks are never read.
"""

from __future__ import annotations

import os
import struct
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from refresco.llm.elias_fano import EliasFano, encode
from refresco.llm.tables import read, stage
from refresco.llm.tokens import encoder
from refresco.session import new_work_dir

END_ID = 0
MAGIC = b"IDFILE01"
_FOOTER = "<qQQQQ8s"
READ_IDS = 1_000_000


def _write_files(folder: str, tokenizer: str, width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Write a partition's documents, which arrive in order, as one file."""
    kind = np.dtype(f"<u{width}")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_text = encoder(tokenizer).ids
        end = np.array([END_ID], kind).tobytes()
        ids, lengths = [], []
        store = path = out = None
        for batch in batches:
            if out is None:
                store, base = pa.fs.FileSystem.from_uri(folder)
                store.create_dir(base, recursive=True)
                path = f"{base}/{uuid.uuid4().hex}.ids"
                out = store.open_output_stream(path)
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                found = np.frombuffer(encode_text(text.as_py()), "<u4")
                out.write(found.astype(kind).tobytes() + end)
                ids.append(doc_id)
                lengths.append(len(found) + 1)
        if out is None:
            return
        known = np.array([i for i in ids if i is not None], np.int64)
        first = int(known[0]) if len(known) else 0
        documents, ends = encode(known - first), encode(np.cumsum(lengths))
        out.write(documents + ends + struct.pack(
            _FOOTER, first, len(ids) - len(known), width, len(documents), len(ends), MAGIC))
        out.close()
        yield pa.RecordBatch.from_pylist([{
            "file": os.path.basename(path), "first_id": int(known[0]) if len(known) else None,
            "n_documents": len(ids), "n_ids": sum(lengths),
        }], schema=pa.schema([("file", pa.string()), ("first_id", pa.int64()), ("n_documents", pa.int64()), ("n_ids", pa.int64())]))
    return write


@dataclass
class TokenFile:
    """Random access to one file: any document's ids without reading the others'."""

    source: pa.NativeFile

    def __post_init__(self) -> None:
        size, footer = self.source.size(), struct.calcsize(_FOOTER)
        first, nulls, self.width, n_documents, n_ends, magic = struct.unpack(
            _FOOTER, self.source.read_at(footer, size - footer))
        if magic != MAGIC:
            raise ValueError("not a token-id file")
        at = size - footer - n_documents - n_ends
        known = EliasFano(self.source.read_at(n_documents, at)).values() + first
        self.doc_ids = [None] * nulls + known.tolist()
        self.ends = EliasFano(self.source.read_at(n_ends, at + n_documents))

    def span(self, i: int) -> tuple[int, int]:
        """First id and one past the last id of the i-th document."""
        return (self.ends[i - 1] if i else 0), self.ends[i]

    def ids(self, i: int) -> np.ndarray:
        """The i-th document's ids, its end id included."""
        a, b = self.span(i)
        return np.frombuffer(self.source.read_at((b - a) * self.width, a * self.width), f"<u{self.width}")


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, vocabulary: int = 1 << 16) -> DataFrame:
    """Write ``docs`` (``doc_id``, ``text``) under ``folder`` and return the manifest.

    The manifest has a row per file: file, first_id, n_documents, n_ids and start,
    the number of ids in all files before it. Ids take two bytes each when
    ``vocabulary`` fits, else four. Documents are in ascending doc_id order over all
    files, NULL ids first; rows that repeat an id are ordered by text. A NULL text is
    empty and has only its end id. No documents give no files.
    """
    ordered = (
        docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
        .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    )
    files = stage(ordered.mapInArrow(
        _write_files(folder, tokenizer, 2 if vocabulary <= 1 << 16 else 4),
        "file string, first_id long, n_documents long, n_ids long"), "token-manifest")
    before = Window.orderBy(F.asc_nulls_first("first_id"), "file").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))


def _read_files(folder: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def read_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = pa.fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name, start in zip(batch["file"].to_pylist(), batch["start"].to_pylist(), strict=True):
                with store.open_input_file(f"{base}/{name}") as source:
                    file = TokenFile(source)
                    ends = file.ends.values()
                    starts = np.concatenate([[0], ends[:-1]])
                    at = 0
                    while at < len(ends):
                        to = max(at + 1, int(np.searchsorted(ends, starts[at] + READ_IDS, "right")))
                        raw = source.read_at(int(ends[to - 1] - starts[at]) * file.width, int(starts[at]) * file.width)
                        ids = np.frombuffer(raw, f"<u{file.width}").astype("<u4")
                        cuts = np.split(ids, ends[at:to - 1] - starts[at])
                        yield pa.RecordBatch.from_arrays([
                            pa.array(file.doc_ids[at:to], pa.int64()), pa.array(starts[at:to] + start),
                            pa.array(ends[at:to] - starts[at:to]), pa.array([c.tobytes() for c in cuts], pa.binary()),
                        ], names=["doc_id", "start", "n_tokens", "ids"])
                        at = to
    return read_rows


def read_token_files(manifest: DataFrame, folder: str) -> DataFrame:
    """Documents of the manifest's files: doc_id, start, n_tokens and ids.

    ``start`` counts the ids of all documents before it; ``ids`` are unsigned 32-bit
    integers, little-endian, with the end id.
    """
    # So many partitions by number, as Spark would merge them by the size of the names.
    files = manifest.select("file", "start").repartitionByRange(max(1, manifest.count()), "file")
    return files.mapInArrow(_read_files(folder), "doc_id long, start long, n_tokens long, ids binary")


def document_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's ids to files, read them back and return each one's place and checksum."""
    target = new_work_dir(spark, "token-files")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    manifest = write_token_files(read(spark, folder, "documents"), target, tokenizer)
    return read_token_files(manifest, target).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
