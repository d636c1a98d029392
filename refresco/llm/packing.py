"""Pack documents into fixed-length training sequences by minimum bin slack.

Each sequence takes the longest piece left and then the combination of other pieces
that fills it best. Which totals can be reached is a bit set over 0..capacity that is
shifted by one length after the other (subset-sum dynamic programming).

Only the number of pieces of each length matters for that choice, so the plan is made
from a histogram of at most ``capacity`` rows, and a combination is used for as many
sequences as the histogram allows at once. Pieces then find their sequence by their
rank among the pieces of their length, as a lookup in parallel on all pieces.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from refresco.llm.tables import read, stage
from refresco.llm.tokens import encoder

CAPACITY = 2048
END_ID = 0


def _fullest(left: dict[int, int], capacity: int) -> list[int]:
    """The longest length in ``left`` and the lengths that fill ``capacity`` best with it."""
    lengths = sorted(left, reverse=True)
    first = lengths[0]
    room = capacity - first
    limit = (1 << room + 1) - 1
    reach, steps = 1, []
    for length in lengths:
        count = min(left[length] - (length == first), room // length)
        # Take 1, 2, 4, ... pieces at once, so that any number up to count can be made.
        times = 1
        while count > 0 and not reach >> room:
            use = min(times, count)
            steps.append((length, use, reach))
            reach |= reach << length * use & limit
            count -= use
            times *= 2
        if reach >> room:
            break
    total, chosen = reach.bit_length() - 1, [first]
    for length, use, before in reversed(steps):
        if not before >> total & 1:
            chosen += [length] * use
            total -= length * use
    return chosen


def plan_sequences(histogram: dict[int, int], capacity: int) -> list[tuple[list[int], int]]:
    """Combinations of lengths with the number of sequences that each one fills.

    ``histogram`` has the number of pieces of each length from 1 to ``capacity``;
    the plan uses every piece once.
    """
    left, plan = {k: n for k, n in histogram.items() if n}, []
    while left:
        chosen = _fullest(left, capacity)
        uses = {length: chosen.count(length) for length in chosen}
        repeat = min(left[length] // n for length, n in uses.items())
        plan.append((chosen, repeat))
        for length, n in uses.items():
            left[length] -= n * repeat
            if not left[length]:
                del left[length]
    return plan


def _piece_batches(tokenizer: str, capacity: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Cut documents into pieces and number those of equal length within the task."""
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = encoder(tokenizer).ids
        end = np.array([END_ID], "<u4").tobytes()
        seen = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                ids = ids_of(text.as_py()) + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    body = ids[at:at + 4 * capacity]
                    length = len(body) // 4
                    rows.append((doc_id, piece, at // 4, length, int(seen[length]), body))
                    seen[length] += 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), _PIECE_TYPES, strict=True)], names=_PIECE_NAMES
            )
    return pieces


_PIECE_NAMES = ["doc_id", "piece", "start", "length", "nth", "ids"]
_PIECE_TYPES = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]


def _places(plan: list[tuple[list[int], int]]) -> dict[int, tuple[np.ndarray, ...]]:
    """For each length, where its pieces go: runs of ranks with their first sequence,
    number of pieces per sequence and offset of the first of these."""
    runs: dict[int, list[tuple[int, int, int, int]]] = {}
    used: dict[int, int] = {}
    sequence = 0
    for chosen, repeat in plan:
        offset = 0
        for length in dict.fromkeys(chosen):
            n = chosen.count(length)
            rank = used.get(length, 0)
            runs.setdefault(length, []).append((rank, sequence, n, offset))
            used[length] = rank + n * repeat
            offset += n * length
        sequence += repeat
    return {length: tuple(np.array(c, np.int64) for c in zip(*r, strict=True)) for length, r in runs.items()}


def _place_batches(places) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = places.value
        for batch in batches:
            length, rank = batch["length"].to_numpy(), batch["rank"].to_numpy()
            sequence, offset = np.zeros(len(rank), np.int64), np.zeros(len(rank), np.int64)
            for value in np.unique(length).tolist():
                rows = np.flatnonzero(length == value)
                first, base, each, start = table[value]
                run = np.searchsorted(first, rank[rows], "right") - 1
                turn, slot = np.divmod(rank[rows] - first[run], each[run])
                sequence[rows] = base[run] + turn
                offset[rows] = start[run] + slot * value
            kept = batch.drop_columns(["rank"])
            yield pa.RecordBatch.from_arrays(
                [*kept.columns, pa.array(sequence), pa.array(offset)],
                names=[*kept.schema.names, "sequence_id", "offset"])
    return place


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, with_ids: bool = True) -> DataFrame:
    """Every piece of every document in ``docs`` (``doc_id``, ``text``) with its place.

    A document is its ids from the tokenizer file and an end id. Documents of more
    than ``capacity`` ids are cut into pieces of that length and a rest; others stay
    whole. Returns doc_id, piece, start (ids of the document before the piece),
    length, ids_crc32, sequence_id, offset and, unless ``with_ids`` is false, ids as
    little-endian unsigned 32-bit integers.

    A NULL text is empty: one end id. Repeated rows are packed like any others. No
    documents give no pieces.
    """
    cut = (
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        .mapInArrow(_piece_batches(tokenizer, capacity),
                    "doc_id long, piece int, start long, length long, nth long, ids binary")
        .withColumns({"task": F.spark_partition_id(), "ids_crc32": F.crc32("ids")})
    )
    pieces = stage(cut if with_ids else cut.drop("ids"), "packing-pieces")
    # Rank of a piece among all pieces of its length: those of earlier tasks come first.
    counts = stage(pieces.groupBy("length", "task").agg(F.count("*").alias("n")), "packing-counts")
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    earlier = counts.select("length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = docs.sparkSession.sparkContext.broadcast(_places(plan_sequences(histogram, capacity)))
    columns = ["doc_id", "piece", "start", "length", "ids_crc32", *(["ids"] if with_ids else [])]
    ranked = pieces.join(earlier, ["length", "task"]).select(*columns, (F.col("earlier") + F.col("nth")).alias("rank"))
    kinds = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids
    return ranked.mapInArrow(_place_batches(places), f"{kinds}, sequence_id long, offset long")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document with its checksum and its place in a sequence."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(read(spark, folder, "documents"), tokenizer, with_ids=False)
