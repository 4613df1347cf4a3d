"""Polynomial fingerprints that can be computed per chunk and then combined.

The fingerprint of bytes ``b`` is the sum of ``b[i] * BASE**i``, modulo each of several primes. A
chunk at byte offset ``s`` therefore contributes its own fingerprint times ``BASE**s``. These terms
can be computed independently and summed in any order.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from kerbstream.llm import ragged
from kerbstream.llm.strings import Strings

# The two largest primes below 2**31. A product of two residues, or a sum of 2**32 residues, fits in 63 bits.
PRIMES = (2_147_483_647, 2_147_483_629)
BASE = 1_000_000_007


@dataclass(frozen=True)
class ChunkHasher:
    """Hashes chunks in blocks totalling at most ``block_bytes`` bytes."""

    block_bytes: int
    primes: Sequence[int] = PRIMES

    def terms(self, chunks: pa.Array, starts: np.ndarray) -> np.ndarray:
        """Return each chunk's contribution to its text's fingerprint, with one column per prime."""
        block = Strings.of(chunks)
        data = np.frombuffer(block.data, np.uint8)
        columns = []
        for prime, powers in zip(self.primes, self._powers):
            block_terms = ragged.sums(data * powers[: len(data)], block.offsets) % prime
            # Shift each chunk's term from its offset in the block to its offset in its text.
            shifts = _modular_power((starts - block.starts) % (prime - 1), prime)
            columns.append(block_terms * shifts % prime)
        return np.column_stack(columns)

    @cached_property
    def _powers(self) -> list[np.ndarray]:
        steps = np.arange(512)
        strides = np.arange(0, self.block_bytes, 512)
        return [
            np.outer(
                _modular_power(strides, prime), _modular_power(steps, prime)
            ).ravel()
            % prime
            for prime in self.primes
        ]


def _modular_power(exponents: np.ndarray, prime: int) -> np.ndarray:
    powers = np.ones(len(exponents), np.int64)
    for bit in range(int(exponents.max(initial=0)).bit_length()):
        powers = np.where(
            exponents >> bit & 1, powers * pow(BASE, 2**bit, prime) % prime, powers
        )
    return powers
