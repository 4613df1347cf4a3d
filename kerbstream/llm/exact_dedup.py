"""Exact deduplication of texts after whitespace normalisation.

The first scan fingerprints every text in chunks. The second compares, byte for byte, the chunks of
texts that share a fingerprint, so fingerprint collisions cannot affect the result.
"""

from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    arrow_udf,
    col,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    inline,
    lit,
    octet_length,
    regexp_replace,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    transform,
    when,
)

from kerbstream.llm import ragged
from kerbstream.llm.documents import (
    deduplicate_by_group,
    row_key,
    text_or_empty,
    with_duplicate_groups,
)
from kerbstream.llm.fingerprints import PRIMES, ChunkHasher
from kerbstream.llm.tables import broadcast_if_small, store, temporary_tables
from kerbstream.llm.udfs import prepare_session
from kerbstream.operators.lookups import BROADCAST_BYTES, Lookup, semi_join_keys

CHUNK_BYTES = 64 * 1024

_HASH_BLOCK_BYTES = 1024 * 1024
# Matches any whitespace run except a single space, which is already normalised.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"

DetailColumns = Mapping[str, Callable[[Column], Column]]


def find_exact_duplicates(
    docs: DataFrame,
    details: DetailColumns | None = None,
    chunk_bytes: int = CHUNK_BYTES,
    primes: Sequence[int] = PRIMES,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size`` and ``kept`` for every row.

    Texts are duplicates if they match after collapsing each ASCII whitespace run to one space. Null
    is treated as empty. Exactly one row per group is kept, the one with the smallest id, even if
    that row occurs more than once. A null id is kept only if its group has no non-null id.

    Each entry in ``details`` derives an extra column from the normalised UTF-8 text in the same scan.
    ``primes`` and ``chunk_bytes`` affect performance only, never the result.
    """
    groups = _group_identical_texts(
        docs, details or {}, chunk_bytes, primes, broadcast_bytes
    )
    canonical_by_key = groups.where("key = leader AND group_size > 1").groupBy("key")
    repeated_keys = canonical_by_key.agg(
        F.min("copy").alias("first"), count("*").alias("count")
    ).where("count > 1")
    first_copy_lookup = Lookup(repeated_keys, "key", "first", broadcast_bytes, store)
    return first_copy_lookup.enrich(groups, "key", "first", col("copy")).select(
        "key.doc_id",
        col("leader.doc_id").alias("keep_id"),
        "group_size",
        expr("key = leader AND copy = first").alias("kept"),
        *(col("details")[name].alias(name) for name in details or {}),
    )


def drop_exact_duplicates(
    docs: DataFrame, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Return the rows of ``docs`` that ``find_exact_duplicates`` marks as kept, with all their columns."""
    return deduplicate_by_group(
        docs,
        _group_identical_texts(docs, {}, CHUNK_BYTES, PRIMES, broadcast_bytes),
        broadcast_bytes,
    )


def compute_fingerprints(
    docs: DataFrame,
    details: DetailColumns | None = None,
    chunk_bytes: int = CHUNK_BYTES,
    primes: Sequence[int] = PRIMES,
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and ``details``, plus a ``copy`` id that distinguishes repeated rows.

    The first chunk of each text is hashed in its input partition, so only long texts are shuffled.
    Their remaining chunks are distributed across all tasks.
    """
    prepare_session(docs.sparkSession)
    hash_udf = _make_chunk_hash_udf(
        ChunkHasher(max(chunk_bytes, _HASH_BLOCK_BYTES), primes)
    )
    text = col("text")
    detail_columns = (
        detail_fn(text).alias(name) for name, detail_fn in (details or {}).items()
    )
    texts = _normalise_whitespace(docs.select(row_key(), text_or_empty())).select(
        "*",
        struct(octet_length(text).alias("_bytes"), *detail_columns).alias("details"),
        spark_partition_id().alias("origin"),
    )
    is_first = col("start") == 0
    chunks = _split_into_chunks(texts, chunk_bytes).withColumns(
        {
            "term": hash_udf(when(is_first, col("chunk")), "start"),
            "chunk": when(~is_first, col("chunk")),
        }
    )
    shuffled = chunks.groupBy(chunks.columns).count()
    terms = shuffled.withColumn(
        "term", when(is_first, col("term")).otherwise(hash_udf("chunk", "start"))
    )
    residues = (F.sum(col("term")[i]) % prime for i, prime in enumerate(primes))
    combined = terms.groupBy("key", "details", "origin", "count").agg(
        array(*residues).alias("residues")
    )
    return combined.withColumn("repeat", explode(sequence(lit(1), "count"))).select(
        "key",
        array_append("residues", col("details._bytes").cast("long")).alias(
            "fingerprint"
        ),
        "details",
        struct("origin", "repeat").alias("copy"),
    )


def _group_identical_texts(
    docs: DataFrame,
    details: DetailColumns,
    chunk_bytes: int,
    primes: Sequence[int],
    broadcast_bytes: int,
) -> DataFrame:
    """Group rows by fingerprint, splitting any groups caused by hash collisions."""
    fingerprints = store(compute_fingerprints(docs, details, chunk_bytes, primes))
    with temporary_tables(docs.sparkSession) as materialise:
        duplicated = (
            fingerprints.groupBy("fingerprint")
            .count()
            .where("count > 1")
            .select("fingerprint")
        )
        candidates = semi_join_keys(
            fingerprints.select("key", "fingerprint"),
            "fingerprint",
            duplicated,
            broadcast_bytes,
            materialise,
        )
        candidates = broadcast_if_small(
            materialise(candidates.distinct()), broadcast_bytes
        )
        texts = _normalise_whitespace(
            docs.select(row_key(), text_or_empty()).join(candidates, "key")
        )
        chunks = _split_into_chunks(texts, chunk_bytes).withColumn(
            "place", struct("fingerprint", "start")
        )
        # Partial aggregation deduplicates chunks map-side, so each task shuffles only its distinct chunks.
        distinct_chunks = chunks.select("place", "chunk").distinct()
        conflicts = materialise(
            distinct_chunks.groupBy("place").count().where("count > 1").select("place")
        )
        if not conflicts.isEmpty():
            conflicting_chunks = materialise(
                chunks.join(
                    broadcast_if_small(conflicts, broadcast_bytes), "place", "semi"
                )
            )
            fingerprints = _split_collisions(
                fingerprints, conflicting_chunks, broadcast_bytes
            )
    return with_duplicate_groups(fingerprints, "fingerprint", broadcast_bytes)


def _split_collisions(
    fingerprints: DataFrame, conflicting_chunks: DataFrame, broadcast_bytes: int
) -> DataFrame:
    """Resolve collisions by extending each fingerprint with its text's version of every conflicting chunk."""
    versions = conflicting_chunks.select(
        "key", "start", struct("place", "chunk").alias("version")
    )
    version_ids = versions.groupBy("version").agg(F.min("key").alias("first"))
    labelled = Lookup(version_ids, "version", "first", broadcast_bytes, store).enrich(
        versions, "version", "first"
    )
    variants = labelled.groupBy("key").agg(
        sort_array(collect_set(struct("start", "first"))).alias("variant")
    )
    with_variants = Lookup(variants, "key", "variant", broadcast_bytes, store).enrich(
        fingerprints, "key", "variant"
    )
    return with_variants.withColumn(
        "fingerprint", struct("fingerprint", "variant")
    ).drop("variant")


def _normalise_whitespace(texts: DataFrame) -> DataFrame:
    return texts.withColumn(
        "text",
        regexp_replace("text", _IRREGULAR_WHITESPACE_PATTERN, " ").cast("binary"),
    )


def _split_into_chunks(texts: DataFrame, chunk_bytes: int) -> DataFrame:
    """Explode ``text`` into one row per ``chunk``, with its ``start`` offset. An empty text yields one chunk."""
    starts = sequence(
        lit(0), greatest(octet_length("text") - 1, lit(0)), lit(chunk_bytes)
    )

    def extract_chunk(start: Column) -> Column:
        return struct(
            start.alias("start"),
            substring("text", start + 1, chunk_bytes).alias("chunk"),
        )

    return texts.select("*", inline(transform(starts, extract_chunk))).drop("text")


def _make_chunk_hash_udf(
    hasher: ChunkHasher,
) -> Callable[[Column | str, Column | str], Column]:
    def hash_chunks(chunks: pa.Array, starts: pa.Array) -> pa.Array:
        terms = np.empty((len(chunks), len(hasher.primes)), np.int64)
        for block in ragged.block_slices(
            pc.binary_length(chunks).fill_null(0).to_numpy(), hasher.block_bytes
        ):
            terms[block] = hasher.terms(chunks[block], starts[block].to_numpy())
        return ragged.to_lists(
            terms.ravel(), np.arange(len(chunks) + 1) * len(hasher.primes)
        )

    return arrow_udf(hash_chunks, "array<long>")
