"""Co-occurrence counts for adjacent units.

Most word bigrams occur only once or twice, so there are nearly as many distinct bigrams as tokens.
They are shuffled as compressed arrays, one per text block and unit bucket, instead of one row each.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from kerbstream.llm import ragged
from kerbstream.llm.strings import Strings
from kerbstream.llm.udfs import make_batch_builder, map_blocks
from kerbstream.session import compute_task_count

_CONTEXTS_SCHEMA = (
    "unit int, after binary, after_counts binary, before binary, before_counts binary"
)
_BUCKET_TOKENS = 2**19
# A key packs a unit into its high 32 bits and a neighbour into its low 32 bits. This bit marks a preceding neighbour.
_BEFORE_FLAG = 2**31
# Each entry is an int64 (key, count) pair.
_ENTRY_BYTES = 16
# Counts are stored as uint16. Larger counts are split across several entries for the same neighbour.
_MAX_COUNT = 2**16 - 1


def count_contexts(
    texts: DataFrame, get_units: Callable[[pa.RecordBatch], np.ndarray], n_tokens: int
) -> DataFrame:
    """Return one row per ``unit`` for ``unpack_neighbours``. ``get_units`` maps each token in a block to its unit."""
    n_buckets = max(
        texts.sparkSession.sparkContext.defaultParallelism, n_tokens // _BUCKET_TOKENS
    )
    to_batch = make_batch_builder(_CONTEXTS_SCHEMA)

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, bucket_rows in groupby(
            (row for batch in batches for row in batch.to_pylist()),
            itemgetter("bucket"),
        ):
            yield to_batch(_group_by_unit(*_merge(map(_unpack, bucket_rows)).T))

    counts = map_blocks(
        texts,
        lambda block: [_pieces(get_units(block), n_buckets)],
        "bucket int, size int, data binary",
    )
    partitioned = counts.repartition(
        min(n_buckets, compute_task_count(texts.sparkSession)), "bucket"
    )
    return partitioned.sortWithinPartitions("bucket").mapInArrow(
        merge_partition, _CONTEXTS_SCHEMA
    )


def unpack_neighbours(
    batch: pa.RecordBatch, side: str
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the entries per row and the flattened units and counts for ``side`` (``after`` or ``before``)."""
    units = Strings.of(batch[side])
    counts = Strings.of(batch[f"{side}_counts"])
    return (
        units.lengths // 4,
        np.frombuffer(units.data, np.int32),
        np.frombuffer(counts.data, np.uint16),
    )


def _pieces(units: np.ndarray, n_buckets: int) -> dict:
    # Each text follows the previous text's end token. The first text wraps around to that of the last.
    pairs, counts = np.unique(np.roll(units, 1) << 32 | units, return_counts=True)
    keys = np.concatenate([pairs, pairs << 32 | _BEFORE_FLAG | pairs >> 32])
    buckets = ((keys >> 32) % n_buckets).astype(np.min_scalar_type(n_buckets))
    order = np.argsort(buckets, kind="stable")
    starts = _run_starts(buckets[order])
    chunks = np.split(
        np.column_stack([keys[order], np.tile(counts, 2)[order]]), starts[1:]
    )
    return {
        "bucket": buckets[order[starts]],
        "size": list(map(len, chunks)),
        "data": list(map(_pack, chunks)),
    }


def _pack(entries: np.ndarray) -> bytes:
    """Byte-shuffle and compress entries. Grouping bytes by position creates long runs of zeros."""
    return pa.compress(entries.view(np.uint8).T.copy().tobytes(), "zstd", asbytes=True)


def _unpack(piece: dict) -> np.ndarray:
    data = pa.decompress(
        piece["data"], piece["size"] * _ENTRY_BYTES, "zstd", asbytes=True
    )
    return (
        np.frombuffer(data, np.uint8).reshape(_ENTRY_BYTES, -1).T.copy().view(np.int64)
    )


def _merge(chunks: Iterable[np.ndarray]) -> np.ndarray:
    """Sum partial counts incrementally, so memory scales with the number of distinct keys, not corpus size."""
    buffer = []
    remaining_capacity = 2 * _BUCKET_TOKENS
    for chunk in chunks:
        buffer.append(chunk)
        remaining_capacity -= len(chunk)
        if remaining_capacity < 0:
            buffer = [_sum_counts_by_key(buffer)]
            remaining_capacity = max(2 * _BUCKET_TOKENS, len(buffer[0]))
    return _sum_counts_by_key(buffer)


def _sum_counts_by_key(chunks: list[np.ndarray]) -> np.ndarray:
    entries = np.concatenate(chunks)
    keys, counts = entries.take(np.argsort(entries[:, 0]), axis=0).T
    starts = _run_starts(keys)
    return np.column_stack(
        [
            keys[starts],
            np.diff(np.cumsum(counts)[np.append(starts[1:], 0) - 1], prepend=0),
        ]
    )


def _group_by_unit(keys: np.ndarray, counts: np.ndarray) -> dict:
    oversized_indices = np.flatnonzero(counts > _MAX_COUNT)
    insert_positions = np.repeat(
        oversized_indices, (counts[oversized_indices] - 1) // _MAX_COUNT
    )
    keys = np.insert(keys, insert_positions, keys[insert_positions])
    counts = np.insert(
        ((counts - 1) % _MAX_COUNT + 1).astype(np.uint16), insert_positions, _MAX_COUNT
    )
    units = keys >> 32
    is_before = (keys & _BEFORE_FLAG) > 0
    columns = {"unit": units[_run_starts(units)]}
    for side, indices in (
        ("after", np.flatnonzero(~is_before)),
        ("before", np.flatnonzero(is_before)),
    ):
        offsets = np.append(
            np.searchsorted(units[indices], columns["unit"]), len(indices)
        )
        columns[side] = ragged.to_binaries(
            (keys[indices] & (_BEFORE_FLAG - 1)).astype(np.int32), offsets
        )
        columns[f"{side}_counts"] = ragged.to_binaries(counts[indices], offsets)
    return columns


def _run_starts(values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.append(True, values[1:] != values[:-1]))
