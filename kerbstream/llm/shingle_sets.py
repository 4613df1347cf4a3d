"""Word shingle sets for documents, and counts of the shingles each one shares with other documents.

A set can only be similar to another if most of its shingles occur in other documents. Counting
those for all documents shuffles only a few bytes per shingle, and lets the similarity join process
just the small fraction of the corpus that can have a match.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)

from kerbstream.llm import ragged
from kerbstream.llm.documents import corpus_bytes, doc_id, row_key, text_or_empty
from kerbstream.llm.strings import Strings, mix64, shingles
from kerbstream.llm.tables import store
from kerbstream.llm.udfs import make_batch_builder, map_blocks
from kerbstream.operators.lookups import Materialiser, Lookup
from kerbstream.session import compute_task_count

SET_KEY_FIELD = "set_key struct<first: long, second: long>"

# Each row holds either a document or a batch of bucket entries. An entry is a shingle's hash code and its ``owner``.
_SHINGLE_STATS_SCHEMA = (
    f"bucket long, key struct<doc_id: long, text_hash: long>, owner long, {SET_KEY_FIELD}, n_shingles long, "
    "n_seen_in_block long, owners array<long>, codes binary"
)
# The lowest bit of a hash code flags a shingle that is already known to be shared.
_IS_SHARED = 1

# Builds ``_SHINGLE_STATS_SCHEMA`` rows from the hash codes and owners of a batch of entries.
_BucketFunction = Callable[[np.ndarray, np.ndarray], dict]


def select_texts_with_owner(docs: DataFrame) -> DataFrame:
    """Select ``key``, ``text`` and a non-null ``owner`` id, which is not necessarily unique."""
    return docs.select(
        row_key(),
        coalesce(doc_id(), xxhash64(text_or_empty())).alias("owner"),
        text_or_empty(),
    )


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles, and their offsets."""
    words, offsets = Strings.of(texts).lower().words()
    hashes, offsets = shingles(words.hashes(), offsets, width)
    return ragged.unique_per_row(hashes.view(np.int64), offsets)


def compute_set_keys(hashes: np.ndarray, offsets: np.ndarray) -> pa.StructArray:
    """Compute a 128-bit fingerprint of each set. Empty sets get a null key."""
    halves = [
        ragged.sums(values, offsets)
        for values in (hashes, mix64(hashes.view(np.uint64)).view(np.int64))
    ]
    return pa.StructArray.from_arrays(
        halves, ["first", "second"], mask=pa.array(np.diff(offsets) == 0)
    )


def compute_shingle_stats(
    docs: DataFrame,
    width: int,
    broadcast_bytes: int,
    keep: Materialiser,
    bucket_bytes: int = 12 * 2**20,
    fan_out: int = 4096,
) -> DataFrame:
    """Compute and materialise each row's ``key``, ``owner``, ``set_key``, ``n_shingles`` and ``n_shared``.

    ``n_shared`` is an upper bound on the number of the row's shingles that occur in any other row. Hash
    collisions and duplicate owners can only increase it. Shingles are deduplicated within each block
    before the shuffle, so even a passage shared by a third of all documents does not cause skew.

    Shingles are hash-partitioned into buckets that each cover ``bucket_bytes`` of text, and are shuffled
    as one packed row per block and bucket. To keep those rows large, no stage partitions into more than
    ``fan_out`` buckets, so a very large corpus goes through coarser buckets first.
    """
    levels = [
        max(
            compute_task_count(docs.sparkSession),
            math.ceil(corpus_bytes(docs) / bucket_bytes),
        )
    ]
    while levels[0] > fan_out:
        levels.insert(0, math.ceil(levels[0] / fan_out))
    first_fn, *later_fns = (
        partial(
            _partition_entries, n_buckets=n_buckets, is_last=n_buckets == levels[-1]
        )
        for n_buckets in levels
    )
    entries = map_blocks(
        select_texts_with_owner(docs),
        lambda block: _entries(block, width, first_fn),
        _SHINGLE_STATS_SCHEMA,
    )
    for n_buckets, bucket_fn in zip(levels, [*later_fns, _find_shared_shingle_owners]):
        entries = _apply_per_bucket(entries, n_buckets, levels[-1], bucket_fn)

    materialised = keep(entries)
    shared_counts = (
        materialised.select(explode("owners").alias("owner")).groupBy("owner").count()
    )
    doc_rows = materialised.where("n_shingles IS NOT NULL")
    enriched = Lookup(shared_counts, "owner", "count", broadcast_bytes, keep).enrich(
        doc_rows, "owner", "count", lit(0)
    )
    return store(
        enriched.selectExpr(
            "key",
            "owner",
            "set_key",
            "n_shingles",
            "n_seen_in_block + count AS n_shared",
        )
    )


def _apply_per_bucket(
    entries: DataFrame, n_buckets: int, n_groups: int, bucket_fn: _BucketFunction
) -> DataFrame:
    """Apply ``bucket_fn`` to the entries of each bucket. Coarse buckets are salted to reach ``n_groups`` groups."""
    to_batch = make_batch_builder(_SHINGLE_STATS_SCHEMA)
    code_dtype = np.uint32 if n_buckets == n_groups else np.uint64

    def process_group(group: pa.Table) -> pa.Table:
        doc_rows = group.filter(pc.is_null(group["owners"])).drop_columns("group")
        codes = np.frombuffer(
            Strings.of(group["codes"].combine_chunks()).data, code_dtype
        )
        result = to_batch(bucket_fn(codes, pc.list_flatten(group["owners"]).to_numpy()))
        return pa.concat_tables([pa.table(result), doc_rows.cast(result.schema)])

    # Document rows are only passed through, to avoid a second scan, so they can go to any group.
    n_salts = math.ceil(n_groups / n_buckets)
    salt = pmod(xxhash64("codes", "owners"), lit(n_salts)) if n_salts > 1 else lit(0)
    doc_group = pmod(xxhash64("key", spark_partition_id()), lit(n_groups))
    grouped = entries.withColumn(
        "group", coalesce(col("bucket") * n_salts + salt, doc_group).cast("int")
    )
    # Groups are few and large, so hash partitioning would skew some tasks to several times the average load.
    partitioned = grouped.repartitionById(
        compute_task_count(entries.sparkSession), "group"
    )
    return partitioned.groupBy("group").applyInArrow(
        process_group, _SHINGLE_STATS_SCHEMA
    )


def _entries(
    block: pa.RecordBatch, width: int, partition_fn: _BucketFunction
) -> Iterator[dict]:
    hashes, offsets = compute_shingle_sets(block["text"], width)
    has_next, has_previous = _flag_duplicates(hashes)
    yield {
        "key": block["key"],
        "owner": block["owner"],
        "set_key": compute_set_keys(hashes, offsets),
        "n_shingles": np.diff(offsets),
        "n_seen_in_block": ragged.sums(has_previous, offsets),
    }
    codes = (hashes & ~_IS_SHARED | has_next).view(np.uint64)
    yield partition_fn(
        codes[~has_previous],
        np.repeat(block["owner"].to_numpy(), np.diff(offsets))[~has_previous],
    )


def _partition_entries(
    codes: np.ndarray, owners: np.ndarray, n_buckets: int, is_last: bool
) -> dict:
    """Pack entries into buckets by the upper 32 bits of their codes. The last level needs only the lower 32 bits."""
    buckets = ((codes >> 32) * n_buckets >> 32).astype(np.min_scalar_type(n_buckets))
    order = np.argsort(buckets, kind="stable")
    bucket_ids, counts = np.unique(buckets, return_counts=True)
    codes = codes[order].astype(np.uint32 if is_last else np.uint64)
    owners = owners[order]
    offsets = ragged.lengths_to_offsets(counts)
    return {
        "bucket": bucket_ids,
        "owners": ragged.to_lists(owners, offsets),
        "codes": ragged.to_binaries(codes, offsets),
    }


def _find_shared_shingle_owners(codes: np.ndarray, owners: np.ndarray) -> dict:
    """Return the owner of each entry whose shingle is shared, chunked into rows of bounded length."""
    has_next, has_previous = _flag_duplicates(codes | _IS_SHARED)
    matched = owners[has_next | has_previous | (codes & _IS_SHARED).astype(bool)]
    return {
        "owners": ragged.to_lists(
            matched, np.append(np.arange(0, len(matched), 1024), len(matched))
        )
    }


def _flag_duplicates(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Flag whether each value has a duplicate after it, and before it, when sorted. Tie order is arbitrary."""
    order = np.argsort(values)
    sorted_values = values[order]
    pair_starts = np.flatnonzero(sorted_values[1:] == sorted_values[:-1])
    has_next, has_previous = np.zeros((2, len(values)), bool)
    has_next[order[pair_starts]] = has_previous[order[pair_starts + 1]] = True
    return has_next, has_previous
