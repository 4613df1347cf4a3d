"""Vectorised splitting, hashing and lookup of byte strings, without a Python object per string."""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kerbstream.llm import ragged

# Lookup tables that flag word bytes.
NOT_WHITESPACE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
LETTER_OR_DIGIT = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))

# The increment and the multipliers of the SplitMix64 generator.
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_PREFIX_MASKS = np.array([256**n_bytes - 1 for n_bytes in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit integers."""
    mixed = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


@dataclass(frozen=True)
class Strings:
    """Byte strings stored as non-overlapping spans of ``data``, ordered by position."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Strings":
        """Build contiguous strings from a text or binary column. Nulls become empty strings."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
        data = data[offsets[0] : offsets[-1]].to_pybytes() if data else b""
        return cls(data, offsets[:-1] - offsets[0], offsets[1:] - offsets[0])

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def lengths(self) -> np.ndarray:
        return self.ends - self.starts

    @property
    def offsets(self) -> np.ndarray:
        """The start offsets followed by the final end offset. Only valid for contiguous strings."""
        return np.append(self.starts, len(self.data))

    def lower(self) -> "Strings":
        """Lowercase ASCII letters only."""
        return replace(self, data=self.data.lower())

    def classify(self, table: bytes) -> np.ndarray:
        """Map each byte of ``data`` through the lookup ``table``."""
        return np.frombuffer(self.data.translate(table), np.uint8)

    def words(self, word_bytes: bytes = NOT_WHITESPACE) -> tuple["Strings", np.ndarray]:
        """Split contiguous strings into words. Return all the words and their per-string offsets."""
        in_word = self.classify(word_bytes).view(bool)
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[self.starts] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return Strings(self.data, starts, ends), np.searchsorted(starts, self.offsets)

    def to_arrow(self) -> pa.BinaryArray:
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]), len(self.data)
        )
        return ragged.to_binaries(np.frombuffer(self.data, np.uint8), boundaries).take(
            np.arange(len(self)) * 2
        )

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each full string, in eight-byte chunks."""
        byte_windows = np.ndarray(
            len(self.data) + 1, "<u8", self.data + bytes(8), strides=(1,)
        )

        def hash_chunks(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
            remaining = ends - starts
            return mix64(
                mix64(byte_windows[starts] & _PREFIX_MASKS[np.minimum(remaining, 8)])
                + remaining.view(np.uint64)
            )

        hashes = hash_chunks(self.starts, self.ends)
        long_rows = np.flatnonzero(self.lengths > 8)
        n_tail_chunks = (self.lengths[long_rows] - 1) // 8
        rows = np.repeat(long_rows, n_tail_chunks)
        tail_hashes = hash_chunks(
            self.starts[rows] + 8 * ragged.concat_ranges(1, n_tail_chunks),
            self.ends[rows],
        )
        hashes[long_rows] += ragged.sums(
            tail_hashes, ragged.lengths_to_offsets(n_tail_chunks)
        )
        return hashes


def shingles(
    hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash each sliding window of ``width`` word hashes in each row, in order. Return the hashes and their offsets.

    A row with fewer than ``width`` words produces one shingle, and an empty row produces none.
    """
    n_words = np.diff(offsets)
    padding = np.maximum(width - n_words, 0)
    padded = np.insert(hashes, np.repeat(offsets[1:], padding), 0)
    window_hashes = np.zeros(max(len(padded) - width + 1, 0), np.uint64)
    for pos in range(width):
        window_hashes *= GOLDEN_RATIO
        window_hashes += padded[pos : pos + len(window_hashes)]
    counts = np.where(n_words > 0, n_words + padding - width + 1, 0)
    starts = ragged.lengths_to_offsets(n_words + padding)[:-1]
    return mix64(
        window_hashes[ragged.concat_ranges(starts, counts)]
    ), ragged.lengths_to_offsets(counts)


class StringIndex:
    """Assigns sequential ids to byte strings in insertion order, and looks them up by hash and content."""

    def __init__(self) -> None:
        self.strings = pa.array([], pa.binary())
        self._hashes = np.empty(0, np.uint64)
        self._numbers = np.empty(0, np.int32)

    def __len__(self) -> int:
        return len(self.strings)

    def add(self, strings: pa.BinaryArray) -> np.ndarray:
        """Add strings and return their ids. The strings must not already be in the index."""
        ids = len(self) + np.arange(len(strings))
        order, hashes, positions = self._search(strings)
        self._hashes = np.insert(self._hashes, positions, hashes)
        self._numbers = np.insert(self._numbers, positions, ids[order])
        self.strings = pa.concat_arrays([self.strings, strings])
        return ids

    def find(self, strings: pa.BinaryArray) -> np.ndarray:
        """Return the id of each string, or -1 if it is not in the index."""
        ids = np.full(len(strings), -1)
        if len(self):
            order, _, positions = self._search(strings)
            ids[order] = self._numbers[np.minimum(positions, len(self) - 1)]
            ids[
                pc.not_equal(self.strings.take(ids), strings).to_numpy(
                    zero_copy_only=False
                )
            ] = -1
        return ids

    def _search(
        self, strings: pa.BinaryArray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        hashes = Strings.of(strings).hashes()
        order = np.argsort(hashes)
        return order, hashes[order], np.searchsorted(self._hashes, hashes[order])
