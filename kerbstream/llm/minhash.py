"""Candidate template retrieval for sliding text windows using MinHash LSH (Broder, 1997).

Every run of ``WINDOW`` shingles in a template is indexed, and text windows overlap by half.
Two windows with Jaccard similarity ``s`` collide in at least one of ``b`` bands of ``r`` hashes with
probability 1 - (1 - s**r)**b. Each template uses the largest band size that still meets the
target recall at the minimum similarity a matching copy can have.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np

from kerbstream.llm import ragged
from kerbstream.llm.strings import GOLDEN_RATIO, mix64

WINDOW = 8
STRIDE = WINDOW // 2
N_HASHES = 64

_MULTIPLIERS = mix64(np.arange(1, N_HASHES + 1, dtype=np.uint64)).astype(np.uint32) | 1
_PREFILTER_BITS = 16


def collision_probability(similarity: float, rows: int) -> float:
    return 1 - (1 - similarity**rows) ** (N_HASHES // rows)


def least_similarity(n_shingles: int, n_intact: int) -> float:
    """Return a lower bound on the best window pair's similarity when a copy keeps ``n_intact`` shingles in place."""
    n_windows = (
        1 if n_shingles <= STRIDE + 1 else math.ceil((n_shingles + STRIDE - 1) / WINDOW)
    )
    n_shared = math.ceil(n_intact / n_windows)
    return n_shared / (WINDOW + min(n_shingles, WINDOW) - n_shared)


def rows_per_band(similarity: float, recall: float) -> int:
    for rows in (4, 2, 1):
        if collision_probability(similarity, rows) >= recall:
            return rows
    raise ValueError(
        f"{N_HASHES} hashes can't reach a recall of {recall} at a similarity of {similarity:.3f}"
    )


class WindowIndex:
    """LSH index that finds a template copy with ``n_intact`` intact shingles with probability at least ``recall``."""

    def __init__(
        self, templates: Sequence[np.ndarray], n_intact: Sequence[int], recall: float
    ):
        similarities = map(least_similarity, map(len, templates), n_intact)
        band_rows = np.array(
            [rows_per_band(similarity, recall) for similarity in similarities]
        )
        padded = (
            np.resize(hashes, max(len(hashes), WINDOW)).astype(np.uint32)
            for hashes in templates
        )
        windows = [
            np.lib.stride_tricks.sliding_window_view(hashes, WINDOW)
            for hashes in padded
        ]
        template_ids = ragged.row_indices(
            np.array([len(template_windows) for template_windows in windows])
        )
        signatures = (np.concatenate(windows) * _MULTIPLIERS[:, None, None]).min(axis=2)
        self._bands: list[_Band] = []
        for rows in np.unique(band_rows):
            mask = band_rows[template_ids] == rows
            bands = (slice(start, start + rows) for start in range(0, N_HASHES, rows))
            self._bands += (
                _Band(band, signatures[:, mask], template_ids[mask]) for band in bands
            )

    def search(self, hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return collisions as sorted, distinct rows of (text index, template index, window start)."""
        lengths = np.diff(offsets)
        # Pad each text's last window by repeating its final shingle, which leaves the shingle sets unchanged.
        n_halves = np.where(lengths > 0, np.maximum(-(-lengths // STRIDE), 2), 0)
        text_ids = ragged.row_indices(n_halves)
        starts = ragged.concat_ranges(0, n_halves) * STRIDE
        indices = offsets[text_ids] + np.minimum(
            starts + np.arange(STRIDE)[:, None], lengths[text_ids] - 1
        )
        hits = np.unique(
            np.concatenate(
                [
                    np.empty(0, np.int64),
                    *self._collisions(hashes.astype(np.uint32)[indices]),
                ]
            )
        )
        windows, template_ids = np.divmod(hits, 2**32)
        is_same_text = text_ids[windows] == text_ids[windows + 1]
        return np.unique(
            np.column_stack([text_ids[windows], template_ids, starts[windows]])[
                is_same_text
            ],
            axis=0,
        )

    def _collisions(
        self, half_windows: np.ndarray, chunk_size: int = 2**13
    ) -> Iterator[np.ndarray]:
        """Yield bit-packed (window, template) pairs. A window is two adjacent columns of ``half_windows``."""
        for start in range(0, half_windows.shape[1] - 1, chunk_size):
            chunk = half_windows[:, start : start + chunk_size + 1]
            signatures = np.empty((N_HASHES, chunk.shape[1] - 1), np.uint32)
            for multiplier, signature in zip(_MULTIPLIERS, signatures):
                min_hashes = (chunk * multiplier).min(axis=0)
                np.minimum(min_hashes[:-1], min_hashes[1:], out=signature)
            for band in self._bands:
                windows, template_ids = band.collisions(signatures)
                yield (start + windows) << 32 | template_ids


class _Band:
    """Sorted template window keys for one LSH band, with a bitmap prefilter that rejects most non-matching keys."""

    def __init__(self, rows: slice, signatures: np.ndarray, owners: np.ndarray):
        self._rows = rows
        self._keys, self._owners = np.unique(
            [self._keys_of(signatures), owners], axis=1
        )
        self._screen = np.zeros(2**_PREFILTER_BITS, bool)
        self._screen[self._keys >> (32 - _PREFILTER_BITS)] = True

    def collisions(self, signatures: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys = self._keys_of(signatures)
        windows = np.flatnonzero(self._screen.take(keys >> (32 - _PREFILTER_BITS)))
        starts, ends = (
            np.searchsorted(self._keys, keys[windows], side)
            for side in ("left", "right")
        )
        return (
            np.repeat(windows, ends - starts),
            self._owners[ragged.concat_ranges(starts, ends - starts)],
        )

    def _keys_of(self, signatures: np.ndarray) -> np.ndarray:
        keys = np.uint32(0)
        for row in signatures[self._rows]:
            keys = (keys + row) * np.uint32(GOLDEN_RATIO >> 32)
        return keys
