"""Character language models with interpolated Kneser-Ney smoothing (Chen and Goodman, 1998)."""

import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kerbstream.llm import ragged
from kerbstream.llm.strings import GOLDEN_RATIO

SPACE = ord(" ")

# The lowest order backs off to a uniform distribution over this many characters.
_ALPHABET_SIZE = 2**16


@dataclass(frozen=True)
class Grams:
    """Dictionary-encoded character n-grams for a batch of texts, one ending at each character.

    Letters are lowercased, and each run of other characters collapses to one space. Each text is
    left-padded with spaces and ends in a space. A text with no letters has no n-grams.
    """

    distinct: np.ndarray
    numbers: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, order: int) -> "Grams":
        characters, offsets = _normalise_texts(texts)
        lengths = np.diff(offsets)
        padded = np.insert(characters, np.repeat(offsets[:-1], order - 1), SPACE)
        starts = ragged.concat_ranges(
            offsets[:-1] + (order - 1) * np.arange(len(lengths)), lengths
        )
        windows = np.lib.stride_tricks.sliding_window_view(
            np.pad(padded, (0, order)), order
        )
        encoded = pa.array(hash_grams(windows)[starts]).dictionary_encode()
        ngram_ids = encoded.indices.to_numpy()
        distinct_starts = np.empty(len(encoded.dictionary), np.int64)
        distinct_starts[ngram_ids] = starts
        return cls(windows[distinct_starts], ngram_ids, offsets)


def hash_grams(ngrams: np.ndarray) -> np.ndarray:
    """Hash each row of code points to 64 bits."""
    hashes = np.zeros(len(ngrams), np.uint64)
    for column in ngrams.T:
        hashes += column
        hashes *= GOLDEN_RATIO
    return hashes


@dataclass(frozen=True)
class SortedHashIndex:
    """A map from hashes to numeric values, stored as parallel arrays for binary search."""

    hashes: np.ndarray
    values: np.ndarray

    def get(self, hashes: np.ndarray, default: float) -> np.ndarray:
        indices = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[indices] == hashes, self.values[indices], default)


@dataclass(frozen=True)
class KneserNey:
    """Discounted n-gram probabilities and per-context backoff weights for each order, starting with unigrams."""

    probabilities: Sequence[SortedHashIndex]
    weights: Sequence[SortedHashIndex]

    @classmethod
    def estimate(cls, ngrams: np.ndarray, counts: np.ndarray) -> "KneserNey":
        """Estimate all orders from the distinct highest-order n-grams. ``ngrams`` must not be empty."""
        probabilities, weights = [], []
        while ngrams.shape[1]:
            n_singletons = np.count_nonzero(counts == 1)
            n_doubletons = np.count_nonzero(counts == 2)
            discount = (n_singletons + 1) / (n_singletons + 2 * n_doubletons + 2)
            contexts, context_ids = np.unique(
                hash_grams(ngrams[:, :-1]), return_inverse=True
            )
            totals = np.bincount(context_ids, counts)
            hashes, sort_order = np.unique(hash_grams(ngrams), return_index=True)
            probabilities.insert(
                0,
                SortedHashIndex(
                    hashes, ((counts - discount) / totals[context_ids])[sort_order]
                ),
            )
            weights.insert(
                0,
                SortedHashIndex(contexts, discount * np.bincount(context_ids) / totals),
            )
            # Lower orders use continuation counts: the number of distinct characters preceding each n-gram.
            _, first_indices, counts = np.unique(
                hash_grams(ngrams[:, 1:]), return_index=True, return_counts=True
            )
            ngrams = ngrams[first_indices, 1:]
        return cls(probabilities, weights)


def compute_surprisals(models: Sequence[KneserNey], ngrams: np.ndarray) -> np.ndarray:
    """Return the surprisal in bits of each n-gram's last character, with one row per model."""
    probabilities = np.full((len(models), len(ngrams)), 1 / _ALPHABET_SIZE)
    for context_length in range(ngrams.shape[1]):
        suffixes = ngrams[:, -context_length - 1 :]
        hashes, first_indices, suffix_ids = np.unique(
            hash_grams(suffixes), return_index=True, return_inverse=True
        )
        contexts, context_ids = np.unique(
            hash_grams(suffixes[first_indices, :-1]), return_inverse=True
        )
        for model, row in zip(models, probabilities):
            row *= model.weights[context_length].get(contexts, 1.0)[context_ids][
                suffix_ids
            ]
            row += model.probabilities[context_length].get(hashes, 0.0)[suffix_ids]
    return -np.log2(probabilities)


def _normalise_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    terminated = pc.binary_join_element_wise(
        texts.cast(pa.string()).fill_null(""), " ", ""
    )
    offsets = ragged.lengths_to_offsets(pc.utf8_length(terminated).to_numpy())
    code_points = np.frombuffer(
        "".join(terminated.to_pylist()).encode("utf-32-le"), "<u4"
    ).astype(np.intp)
    alphabet = np.flatnonzero(np.bincount(code_points)).tolist()
    is_letter = np.zeros(max(alphabet, default=0) + 1, bool)
    is_letter[alphabet] = [chr(code_point).isalpha() for code_point in alphabet]
    translation_table = np.zeros(len(is_letter), np.uint32)
    translation_table[alphabet] = [
        _normalise_character(chr(code_point)) for code_point in alphabet
    ]

    characters = translation_table[code_points]
    keep_mask = characters != SPACE
    keep_mask[1:] |= keep_mask[:-1].copy()
    keep_mask &= np.repeat(
        ragged.sums(is_letter[code_points], offsets, bool), np.diff(offsets)
    )
    return characters[keep_mask], ragged.lengths_to_offsets(
        ragged.sums(keep_mask, offsets)
    )


def _normalise_character(character: str) -> int:
    """Lowercase letters, keep combining marks (vowels in many scripts), and map anything else to a space."""
    return (
        ord(character.lower()[0])
        if unicodedata.category(character)[0] in "LM"
        else SPACE
    )
