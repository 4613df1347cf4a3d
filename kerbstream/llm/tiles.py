"""Find similar shingle sets within a tile using a size filter, a bitmap filter and then exact verification.

Each element flips one bit of its set's bitmap. Common elements cancel out, so the Hamming distance
between two bitmaps is at most the size of the sets' symmetric difference (Sandes, Teodoro and
Melo, "Bitmap filter", 2020). This gives an upper bound on the overlap, with no false negatives.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from kerbstream.llm import ragged

LINKS_SCHEMA = "a long, b long, similarity double"

_BITS_PER_ELEMENT = 2


def build_bitmaps(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return each set's bitmap as a row of 64-bit words. Sets in a size band share one width, based on the largest."""
    n_bits = max(64, 1 << int(_BITS_PER_ELEMENT * sizes.max()).bit_length())
    bits = np.zeros(len(sizes) * n_bits, np.uint8)
    np.add.at(
        bits, ragged.row_indices(sizes) * n_bits + (hashes & n_bits - 1), np.uint8(1)
    )
    return np.packbits(bits & 1).view(np.uint64).reshape(len(sizes), -1)


def overlap_bounds(
    bitmap: np.ndarray, other_bitmaps: np.ndarray, total_sizes: np.ndarray
) -> np.ndarray:
    """Return an upper bound on one set's overlap with each other set, given each pair's combined size."""
    return (
        total_sizes
        - np.bitwise_count(other_bitmaps ^ bitmap).sum(axis=1, dtype=np.int64)
    ) // 2


def intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    """Count the common elements of two sorted sets by merging them."""
    merged = np.sort(np.concatenate([left, right]), kind="stable")
    return np.count_nonzero(merged[1:] == merged[:-1])


def find_similar_pairs(
    labels: np.ndarray,
    hashes: np.ndarray,
    offsets: np.ndarray,
    threshold_pct: int,
    spanning: bool,
) -> Iterator[tuple[int, int, float]]:
    """Yield the labels and Jaccard similarity of each pair of sets that is at least ``threshold_pct`` percent similar.

    Pairs with the same label are skipped. If ``spanning`` is set, so are pairs already connected by earlier matches.
    """
    sizes = np.diff(offsets)
    sets = np.split(hashes, offsets[1:-1])
    bitmaps = build_bitmaps(hashes, sizes)
    components = labels.copy()

    def meets_threshold(
        overlap: np.ndarray | int, total: np.ndarray | int
    ) -> np.ndarray | bool:
        return 100 * overlap >= threshold_pct * (total - overlap)

    for i in range(len(sets) - 1):
        candidates = i + 1 + np.flatnonzero(components[i + 1 :] != components[i])
        candidates = candidates[
            meets_threshold(
                np.minimum(sizes[i], sizes[candidates]), sizes[i] + sizes[candidates]
            )
        ]
        totals = sizes[i] + sizes[candidates]
        for j in candidates[
            meets_threshold(
                overlap_bounds(bitmaps[i], bitmaps[candidates], totals), totals
            )
        ]:
            if components[j] == components[i]:
                continue
            overlap, total = intersection_size(sets[i], sets[j]), sizes[i] + sizes[j]
            if meets_threshold(overlap, total):
                yield labels[i], labels[j], overlap / (total - overlap)
                if spanning:
                    components[components == components[j]] = components[i]


def find_links_in_tiles(
    tiles: pa.ListArray, threshold_pct: int, spanning: bool
) -> pa.RecordBatch:
    """Return similar pairs as ``LINKS_SCHEMA`` rows. Each tile is a list of (``label``, ``shingles``) structs."""
    members = tiles.flatten()
    labels, (hashes, offsets) = members.field("label").to_numpy(), ragged.from_lists(
        members.field("shingles")
    )
    tile_offsets = ragged.lengths_to_offsets(tiles.value_lengths().to_numpy())
    links = []
    for start, stop in zip(tile_offsets[:-1], tile_offsets[1:]):
        bounds = offsets[start : stop + 1]
        links.extend(
            find_similar_pairs(
                labels[start:stop],
                hashes[bounds[0] : bounds[-1]],
                bounds - bounds[0],
                threshold_pct,
                spanning,
            )
        )
    records = np.array(
        links, [("a", np.int64), ("b", np.int64), ("similarity", np.float64)]
    )
    return pa.record_batch({name: records[name] for name in records.dtype.names})
