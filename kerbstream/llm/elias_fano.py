"""Elias-Fano encoding for sorted integers (Elias, 1974; Vigna, "Quasi-succinct indices", 2013).

The low bits of each value are stored verbatim. The high bits are unary-coded: the value at index
``i`` sets bit ``high + i`` of a bit vector. ``n`` values below ``u`` take about 2 + log2(u / n) bits each.
"""

import struct
from dataclasses import dataclass

import numpy as np

# Header fields: value count, low bits per value, and number of blocks in the bit vector.
_HEADER_FORMAT = "<III"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_BLOCK_BYTES = 64


@dataclass(frozen=True)
class EliasFano:
    """A compressed ascending sequence of fewer than 2**32 unsigned 64-bit values, with random access.

    ``ranks`` is the select index: the number of set bits before each 512-bit block of ``highs``.
    """

    count: int
    low_bits: int
    ranks: np.ndarray
    highs: np.ndarray
    lows: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> "EliasFano":
        values = np.asarray(values, "<u8")
        if np.any(values[1:] < values[:-1]):
            raise ValueError("the values must be in ascending order")
        count = len(values)
        max_value = int(values.max(initial=0))
        low_bits = max((max_value // max(count, 1)).bit_length() - 1, 0)
        lows = np.unpackbits(
            values.view(np.uint8).reshape(-1, 8),
            axis=1,
            count=low_bits,
            bitorder="little",
        )

        n_blocks = ((max_value >> low_bits) + count) // (8 * _BLOCK_BYTES) + 1
        bits = np.zeros((n_blocks, 8 * _BLOCK_BYTES), bool)
        bits.flat[(values >> low_bits).astype(np.int64) + np.arange(count)] = True
        popcounts = bits.sum(axis=1)
        ranks = (popcounts.cumsum() - popcounts).astype("<u4")
        highs = np.packbits(bits, axis=1, bitorder="little")
        return cls(count, low_bits, ranks, highs, np.packbits(lows, bitorder="little"))

    @classmethod
    def from_bytes(cls, data: bytes | memoryview) -> "EliasFano":
        """Deserialise the sequence at the start of ``data`` without copying it."""
        count, low_bits, n_blocks = struct.unpack_from(_HEADER_FORMAT, data)
        sizes = [
            _HEADER_BYTES,
            4 * n_blocks,
            _BLOCK_BYTES * n_blocks,
            (count * low_bits + 7) // 8,
        ]
        _, ranks, highs, lows, _ = np.split(
            np.frombuffer(data, np.uint8, sum(sizes)), np.cumsum(sizes)
        )
        return cls(
            count,
            low_bits,
            ranks.view("<u4"),
            highs.reshape(n_blocks, _BLOCK_BYTES),
            lows,
        )

    def to_bytes(self) -> bytes:
        header = struct.pack(_HEADER_FORMAT, self.count, self.low_bits, len(self.ranks))
        return b"".join(
            [header, self.ranks.tobytes(), self.highs.tobytes(), self.lows.tobytes()]
        )

    @property
    def n_bytes(self) -> int:
        return _HEADER_BYTES + self.ranks.nbytes + self.highs.nbytes + self.lows.nbytes

    def take(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at the given indices."""
        indices = np.asarray(indices, np.int64)
        if np.any((indices < 0) | (indices >= self.count)):
            raise IndexError(f"the code holds {self.count} values")
        values = (self._select(indices) - indices).astype(np.uint64) << self.low_bits
        for bit in range(self.low_bits):
            byte, shift = np.divmod(indices * self.low_bits + bit, 8)
            values |= (self.lows[byte] >> shift & 1).astype(np.uint64) << bit
        return values

    def _select(self, indices: np.ndarray) -> np.ndarray:
        """Locate set bits by rank: binary search for the block, then popcounts for the byte and the bit."""
        block = (
            np.searchsorted(self.ranks, indices.astype(self.ranks.dtype), "right") - 1
        )
        byte, rank_in_byte = _locate_rank(
            np.bitwise_count(self.highs[block]), indices - self.ranks[block]
        )
        bit, _ = _locate_rank(
            np.unpackbits(self.highs[block, byte, None], axis=1, bitorder="little"),
            rank_in_byte,
        )
        return (block * _BLOCK_BYTES + byte) * 8 + bit


def _locate_rank(
    counts: np.ndarray, ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's first column whose cumulative count exceeds its rank, and the rank within that column."""
    is_before = counts.cumsum(axis=1, dtype=np.int16) <= ranks[:, None]
    return is_before.sum(axis=1), ranks - (counts * is_before).sum(
        axis=1, dtype=np.int64
    )
