"""Words of Arrow text columns as 64-bit hashes, computed on whole batches.

A word is a maximal run of characters other than the six ASCII white-space
characters (space, tab, line feed, vertical tab, form feed, carriage return).
Texts are read straight from Arrow's UTF-8 buffers, a slice at a time, so
no Python object is made per word and the memory of a task stays bounded by one
slice (or by one text, where a single text is longer than a slice).
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from contextlib import suppress
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 250_000

_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1
_WHITE = np.zeros(256, bool)
_WHITE[[9, 10, 11, 12, 13, 32]] = True
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32


@dataclass
class Words:
    """The words of some consecutive texts.

    ``hashes[bounds[i]:bounds[i + 1]]`` are the words of text ``first + i``;
    ``starts`` and ``ends`` are their byte positions in ``data``, and
    ``offsets`` are the byte positions of the texts themselves.
    """

    first: int
    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray
    sums: np.ndarray

    def prefixes(self, size: int) -> np.ndarray:
        """Hashes of the words' first ``size`` bytes (a shorter word: all of it)."""
        ends = np.minimum(self.starts + size, self.ends)
        return mix((self.sums[ends] - self.sums[self.starts]) * _powers(_room(len(self.data)))[1][self.starts])


def utf8(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and the n + 1 byte offsets of its texts (null: empty)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    body = column.buffers()[2]
    data = np.frombuffer(body, np.uint8) if body is not None and body.size else np.zeros(0, np.uint8)
    return data, offsets


def slices(offsets: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts of at most ``limit`` bytes, or of one longer text."""
    at, n = 0, len(offsets) - 1
    while at < n:
        to = int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1
        to = min(max(to, at + 1), n)
        yield at, to
        at = to


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 1_000) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, to bound what is derived from one.

    After the last one, the process gives the memory that it has freed back to the
    system: it may stay idle beside other tasks for long.
    """
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)
    batch = None
    give_memory_back()


def give_memory_back() -> None:
    """Return freed memory to the system, where the C library can."""
    pa.default_memory_pool().release_unused()
    with suppress(OSError, AttributeError):
        ctypes.CDLL(None).malloc_trim(0)


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the odd hash base and of its inverse modulo 2**64."""
    both = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        p = np.full(size, base, np.uint64)
        p[0] = 1
        both.append(np.multiply.accumulate(p))
    return both[0], both[1]


def _room(size: int) -> int:
    return 1 << max(size, SLICE_BYTES).bit_length()


def words(
    column: pa.Array | pa.ChunkedArray, fold_case: bool = False, gaps: np.ndarray = _WHITE
) -> Iterator[Words]:
    """The words of ``column``'s texts, slice by slice; a null text has none.

    ``fold_case`` lower-cases A to Z first. ``gaps`` marks the byte values between
    words where other characters than white space separate them. Equal words get equal hashes in every
    process; two different words share one with a chance of about 2**-64.
    """
    data, offsets = utf8(column)
    for at, to in slices(offsets):
        edges = offsets[at:to + 1] - offsets[at]
        body = data[offsets[at]:offsets[to]]
        if fold_case:
            body = _FOLD[body]
        n = len(body)
        solid = ~gaps[body]
        cut = np.zeros(n + 1, bool)
        cut[edges] = True
        before = np.concatenate([[False], solid[:-1]]) & ~cut[:-1] if n else solid
        after = np.concatenate([solid[1:], [False]]) & ~cut[1:] if n else solid
        starts = np.flatnonzero(solid & ~before)
        ends = np.flatnonzero(solid & ~after) + 1
        up, down = _powers(_room(n))
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum((body.astype(np.uint64) + np.uint64(1)) * up[:n], out=sums[1:])
        hashes = mix((sums[ends] - sums[starts]) * down[starts])
        yield Words(at, body, edges, starts, ends, hashes, np.searchsorted(starts, edges), sums)


def windows(w: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words inside one text, with n + 1 bounds per text."""
    count = np.diff(w.bounds)
    inside = np.maximum(count - size + 1, 0)
    bounds = np.concatenate([[0], np.cumsum(inside)])
    total = len(w.hashes) - size + 1
    if total <= 0 or not bounds[-1]:
        return np.zeros(0, np.uint64), np.zeros(len(count) + 1, np.int64)
    h = np.zeros(total, np.uint64)
    for i in range(size):
        h = h * np.uint64(_BASE) + w.hashes[i:i + total]
    first = np.arange(bounds[-1]) + np.repeat(w.bounds[:-1] - bounds[:-1], inside)
    return mix(h[first]), bounds


def shingle_sets(w: Words, size: int) -> list[np.ndarray]:
    """Each text's distinct ``size``-word shingles as sorted hashes.

    A text with fewer words has its whole word sequence as one shingle; a text
    without words has none.
    """
    h, bounds = windows(w, size)
    sets = []
    for i, count in enumerate(np.diff(w.bounds)):
        if count >= size:
            sets.append(np.unique(h[bounds[i]:bounds[i + 1]]))
        elif count:
            value = int(count)
            for word in w.hashes[w.bounds[i]:w.bounds[i + 1]].tolist():
                value = (value * _BASE + word) & _MASK
            sets.append(mix(np.array([value ^ 0x5851F42D4C957F2D], np.uint64)))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets
