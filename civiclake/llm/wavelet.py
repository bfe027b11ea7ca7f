"""Wavelet matrix: a token sequence as bit planes that answer access, rank and select.

Plane k holds, for every position, bit k of the value (highest first); after each
plane the values are stably split, zeros before ones. A directory of running one
counts per block makes a rank query touch a single block of bits.
"""

from __future__ import annotations

import struct

import numpy as np

MAGIC = b"WVM1"
BLOCK_BITS = 512
_HEADER = struct.Struct("<4sIQ")


def encode_matrix(values: np.ndarray) -> bytes:
    """Serialise non-negative integers as one wavelet matrix."""
    n = len(values)
    levels = max(1, int(values.max()).bit_length()) if n else 1
    current = values.astype(np.uint16 if levels <= 16 else np.uint32)
    zeros, planes = [], []
    for level in range(levels - 1, -1, -1):
        ones = (current >> level) & 1 != 0
        packed = np.packbits(ones, bitorder="little")
        padded = np.zeros(-(-n // BLOCK_BITS) * (BLOCK_BITS // 8), np.uint8)
        padded[:len(packed)] = packed
        per_block = np.bitwise_count(padded.view("<u8")).reshape(-1, BLOCK_BITS // 64).sum(1, dtype=np.uint64)
        before = np.concatenate([[0], np.cumsum(per_block)]).astype("<u4")
        zeros.append(n - int(before[-1]))
        planes += [before.tobytes(), padded.tobytes()]
        current = np.concatenate([current[~ones], current[ones]])
    return b"".join([_HEADER.pack(MAGIC, levels, n), np.array(zeros, "<u8").tobytes(), *planes])


class WaveletMatrix:
    """Queries on a serialised matrix; only the planes' bytes are kept in memory."""

    def __init__(self, data: bytes):
        magic, self.levels, self.n = _HEADER.unpack_from(data)
        if magic != MAGIC:
            raise ValueError("not a wavelet matrix")
        at = _HEADER.size
        self.zeros = np.frombuffer(data, "<u8", self.levels, at).astype(np.int64)
        at += 8 * self.levels
        blocks = -(-self.n // BLOCK_BITS)
        self.before, self.bits = [], []
        for _ in range(self.levels):
            self.before.append(np.frombuffer(data, "<u4", blocks + 1, at))
            at += 4 * (blocks + 1)
            self.bits.append(np.frombuffer(data, np.uint8, blocks * BLOCK_BITS // 8, at))
            at += blocks * BLOCK_BITS // 8

    def __len__(self) -> int:
        return self.n

    def _ones(self, plane: int, i: int) -> int:
        """Ones among the first ``i`` bits of a plane."""
        block = i // BLOCK_BITS
        rest = i - block * BLOCK_BITS
        start = block * BLOCK_BITS // 8
        count = int(self.before[plane][block])
        if rest:
            part = self.bits[plane][start:start + (rest + 7) // 8].copy()
            if rest % 8:
                part[-1] &= (1 << rest % 8) - 1
            count += int(np.bitwise_count(part).sum())
        return count

    def _bit(self, plane: int, i: int) -> int:
        return int(self.bits[plane][i >> 3]) >> (i & 7) & 1

    def access(self, i: int) -> int:
        """The value at position ``i``."""
        if not 0 <= i < self.n:
            raise IndexError(i)
        value = 0
        for plane in range(self.levels):
            bit = self._bit(plane, i)
            ones = self._ones(plane, i)
            value = value << 1 | bit
            i = int(self.zeros[plane]) + ones if bit else i - ones
        return value

    def _range(self, value: int, end: int) -> tuple[int, int]:
        """Where the occurrences of ``value`` among the first ``end`` positions lie below the last plane."""
        low, high = 0, end
        if value >> self.levels:
            return 0, 0
        for plane in range(self.levels):
            ones_low, ones_high = self._ones(plane, low), self._ones(plane, high)
            if value >> (self.levels - 1 - plane) & 1:
                low, high = int(self.zeros[plane]) + ones_low, int(self.zeros[plane]) + ones_high
            else:
                low, high = low - ones_low, high - ones_high
        return low, high

    def rank(self, value: int, end: int) -> int:
        """Occurrences of ``value`` before position ``end``."""
        low, high = self._range(value, min(end, self.n))
        return high - low

    def count(self, value: int) -> int:
        return self.rank(value, self.n)

    def _nth(self, plane: int, bit: int, k: int) -> int:
        """Position of the ``k``-th (from 0) zero or one of a plane."""
        before = self.before[plane].astype(np.int64)
        if not bit:
            before = np.arange(len(before), dtype=np.int64) * BLOCK_BITS - before
        block = int(np.searchsorted(before, k, "right")) - 1
        start = block * BLOCK_BITS // 8
        bits = np.unpackbits(self.bits[plane][start:start + BLOCK_BITS // 8], bitorder="little")
        return block * BLOCK_BITS + int(np.flatnonzero(bits == bit)[k - int(before[block])])

    def select(self, value: int, k: int) -> int:
        """Position of the ``k``-th occurrence (from 0) of ``value``."""
        low, high = self._range(value, self.n)
        if not 0 <= k < high - low:
            raise IndexError(k)
        i = low + k
        for plane in range(self.levels - 1, -1, -1):
            bit = value >> (self.levels - 1 - plane) & 1
            i = self._nth(plane, bit, i - int(self.zeros[plane]) if bit else i)
        return i

    def decode(self) -> np.ndarray:
        """The whole sequence, rebuilt plane by plane from the last to the first."""
        kind = np.uint16 if self.levels <= 16 else np.uint32
        current = np.zeros(self.n, kind)
        for plane in range(self.levels - 1, -1, -1):
            ones = np.unpackbits(self.bits[plane], count=self.n, bitorder="little").view(bool)
            above = np.empty(self.n, kind)
            above[~ones] = current[:self.zeros[plane]]
            above[ones] = current[self.zeros[plane]:] | kind(1 << (self.levels - 1 - plane))
            current = above
        return current
