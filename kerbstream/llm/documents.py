"""Column expressions and transformations shared by the document operators."""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    crc32,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    min_by,
    octet_length,
    struct,
    to_json,
    translate,
    when,
    xxhash64,
)

from kerbstream.llm.tables import broadcast_if_small, store
from kerbstream.operators.lookups import BROADCAST_BYTES, Lookup


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def row_key() -> Column:
    """Build a row key that is deterministic across scans, even if ids are null or duplicated.

    Only rows with the same id and text share a key.
    """
    return struct(doc_id(), xxhash64(text_or_empty()).alias("text_hash")).alias("key")


def held_out(n_folds: int) -> Column:
    """Return whether ``doc_id`` falls in the fold held out from training, or null for a null id."""
    return (crc32(col("doc_id").cast("string")) % n_folds == 0).alias("held_out")


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    is_ascii = length(text) == octet_length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def corpus_bytes(docs: DataFrame) -> int:
    """Return the total text size in bytes, plus one byte per document."""
    return docs.agg(F.sum(octet_length(text_or_empty()) + 1)).first()[0] or 0


def with_duplicate_groups(
    df: DataFrame, group_col: str, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Add ``group_size`` and ``leader`` (the ``key`` with the lowest id) for each group in ``group_col``.

    Null ids sort last, and a row with a null group is a singleton. Groups are partially aggregated
    before the shuffle, so arbitrarily skewed groups are safe.
    """
    leader = F.min(struct(isnull("key.doc_id"), "key"))["key"]
    summary = struct(leader.alias("leader"), count("*").alias("group_size")).alias(
        "summary"
    )
    duplicate_groups = (
        df.where(isnotnull(group_col))
        .groupBy(group_col)
        .agg(summary)
        .where("summary.group_size > 1")
    )
    singleton_summary = struct(
        col("key").alias("leader"), lit(1).cast("long").alias("group_size")
    )
    summary_lookup = Lookup(
        duplicate_groups, group_col, "summary", broadcast_bytes, store
    )
    return summary_lookup.enrich(df, group_col, "summary", singleton_summary).select(
        *df.columns, "summary.*"
    )


def deduplicate_by_group(
    docs: DataFrame, grouped: DataFrame, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Keep one row of ``docs`` per group from ``with_duplicate_groups``, preserving all columns.

    If several rows share the leader's id and text, a hash of the full row breaks the tie.
    """
    members = (
        grouped.where("group_size > 1")
        .groupBy("key", (col("key") == col("leader")).alias("leads"))
        .count()
    )
    duplicate_keys = store(members.where("NOT leads OR count > 1"))
    keyed_docs = docs.select(row_key(), struct("*").alias("row"))
    deduplicated = keyed_docs.join(
        broadcast_if_small(duplicate_keys.select("key"), broadcast_bytes), "key", "anti"
    )
    tied_leader_keys = duplicate_keys.where("leads").select("key")
    if not tied_leader_keys.isEmpty():
        tied_docs = keyed_docs.join(
            broadcast_if_small(tied_leader_keys, broadcast_bytes), "key", "semi"
        )
        deduplicated = deduplicated.union(
            tied_docs.groupBy("key").agg(min_by("row", xxhash64(to_json("row"))))
        )
    return deduplicated.select("row.*")
