"""Elias-Fano coding of sorted non-negative integers, with access to single values.

n values up to u take about 2 + log2(u / n) bits each. The low bits of each value
are stored as they are; the high bits are a bit string in which the i-th set bit,
at position p, stands for the value p - i. Positions of every 64th set bit are kept
so that one value is found without reading the others.
"""

from __future__ import annotations

import struct

import numpy as np

SAMPLE = 64
_HEAD = struct.Struct("<QBQ")
_BYTE_ONES = np.array([bin(b).count("1") for b in range(256)], np.uint8)


def _pack_bits(values: np.ndarray, width: int) -> bytes:
    if not width:
        return b""
    bits = (values[:, None] >> np.arange(width, dtype=np.uint64)) & np.uint64(1)
    return np.packbits(bits.astype(np.uint8).ravel(), bitorder="little").tobytes()


def encode(values: np.ndarray) -> bytes:
    """Encode a sorted array of non-negative integers."""
    values = np.asarray(values, np.uint64)
    n, top = len(values), int(values[-1]) if len(values) else 0
    width = max(0, (top // n).bit_length() - 1) if n else 0
    ones = (values >> np.uint64(width)).astype(np.int64) + np.arange(n)
    high = np.zeros(int(ones[-1]) + 1 if n else 0, np.uint8)
    high[ones] = 1
    packed = np.packbits(high, bitorder="little").tobytes()
    low = _pack_bits(values & np.uint64((1 << width) - 1), width)
    return _HEAD.pack(n, width, len(packed)) + packed + low + ones[::SAMPLE].astype("<u4").tobytes()


class EliasFano:
    """Reads values from what ``encode`` returned."""

    def __init__(self, data: bytes | memoryview) -> None:
        self.n, self._width, size = _HEAD.unpack_from(data)
        at = _HEAD.size + size
        self._high = np.frombuffer(data, np.uint8, size, _HEAD.size)
        low = -(-self.n * self._width // 8)
        self._low = np.frombuffer(data, np.uint8, low, at)
        self._samples = np.frombuffer(data, "<u4", -(-self.n // SAMPLE), at + low)

    def __len__(self) -> int:
        return self.n

    def __getitem__(self, i: int) -> int:
        """The i-th value: select on the high bits, a shift for the low ones."""
        if not 0 <= i < self.n:
            raise IndexError(i)
        start, left = int(self._samples[i // SAMPLE]), i % SAMPLE
        byte = start // 8
        # Set bits before the sampled one in its own byte count as passed.
        left += int(self._high[byte] & ((1 << start % 8) - 1)).bit_count()
        while True:
            block = _BYTE_ONES[self._high[byte:byte + 64]].cumsum()
            inside = int(np.searchsorted(block, left + 1))
            if inside < len(block):
                left -= int(block[inside - 1]) if inside else 0
                byte += inside
                break
            left -= int(block[-1])
            byte += len(block)
        position = byte * 8 + int(np.flatnonzero(np.unpackbits(self._high[byte:byte + 1], bitorder="little"))[left])
        first = i * self._width
        raw = int.from_bytes(self._low[first // 8:(first + self._width + 7) // 8].tobytes(), "little")
        return (position - i) << self._width | (raw >> first % 8) & ((1 << self._width) - 1)

    def values(self) -> np.ndarray:
        """All values, in order."""
        ones = np.flatnonzero(np.unpackbits(self._high, bitorder="little"))[:self.n]
        high = (ones - np.arange(self.n)).astype(np.int64) << self._width
        if not self._width or not self.n:
            return high
        bits = np.unpackbits(self._low, bitorder="little")[:self.n * self._width].reshape(self.n, -1)
        return high | (bits.astype(np.int64) << np.arange(self._width)).sum(axis=1)
