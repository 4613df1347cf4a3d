"""Lookup joins against a static table.

The table's size is estimated before use. A small table is broadcast to avoid shuffling the facts.
A large one uses a shuffle join, with hot keys salted to distribute them across tasks.
"""

from collections.abc import Callable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    isnull,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    when,
)

from kerbstream.operators.slicing import plan_slices
from kerbstream.storage import cut_lineage

BROADCAST_BYTES = 32 * 1024 * 1024

_MAX_FILTER_KEYS = 64

# Materialises a DataFrame that is read more than once: ``cut_lineage``, or ``BatchState.cache`` within a micro-batch.
Materialiser = Callable[[DataFrame], DataFrame]


class Lookup:
    """A lookup table with one ``value`` per ``key``, materialised once and reused across batches."""

    def __init__(
        self,
        entries: DataFrame,
        key: str,
        value: str,
        broadcast_bytes: int = BROADCAST_BYTES,
        keep: Materialiser = cut_lineage,
    ):
        self._entries = keep(entries.select(key, value).toDF("_key", "_value"))
        size_bytes = self._entries.agg(F.sum(estimate_row_bytes())).first()[0] or 0
        self._fits_broadcast = size_bytes < broadcast_bytes

    def entries(self, key: str, value: str) -> DataFrame:
        """Return the stored entries with the given column names."""
        return self._entries.toDF(key, value)

    def enrich(
        self,
        facts: DataFrame,
        key: str,
        output_col: str,
        default: Column | str | None = None,
    ) -> DataFrame:
        """Set ``output_col`` to the lookup value for each fact's ``key``, falling back to ``default``."""
        join_condition = col(key) == col("_key")
        if self._fits_broadcast:
            joined_df = facts.join(broadcast(self._entries), join_condition, "left")
        else:
            salted_facts, replicated_entries = self._salt(facts, key)
            joined_df = salted_facts.join(
                replicated_entries,
                join_condition & (col("_salt") == col("_copy")),
                "left",
            )
        value_or_default = coalesce("_value", lit(default))
        return joined_df.withColumn(output_col, value_or_default).drop(
            "_key", "_value", "_salt", "_copy"
        )

    def _salt(self, facts: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
        """Salt hot keys to distribute their facts across all tasks, and replicate their entries per salt value.

        The salt is a hash of the row's content, so a retried task sends the row to the same partition.
        """
        slice_plan = plan_slices(facts, [key], [key])
        salt = when(
            slice_plan.is_hot, pmod(F.hash("*"), lit(slice_plan.count))
        ).otherwise(0)
        max_salt = when(slice_plan.is_hot, slice_plan.count - 1).otherwise(0)
        replicated_entries = self._entries.withColumn(
            key, col("_key").try_cast(facts.schema[key].dataType)
        ).select("_key", "_value", explode(sequence(lit(0), max_salt)).alias("_copy"))
        return facts.withColumn("_salt", salt), replicated_entries


def semi_join_keys(
    df: DataFrame,
    key: str,
    keys_df: DataFrame,
    broadcast_bytes: int = BROADCAST_BYTES,
    keep: Materialiser = cut_lineage,
) -> DataFrame:
    """Return the rows whose ``key`` is in the single-column ``keys_df``, using a skew-aware semi join."""
    entries = keys_df.toDF(key).distinct().withColumn("_is_wanted", lit(True))
    key_lookup = Lookup(entries, key, "_is_wanted", broadcast_bytes, keep)
    return (
        key_lookup.enrich(df, key, "_is_wanted").where("_is_wanted").drop("_is_wanted")
    )


def scan_for_keys(
    stored_df: DataFrame, keys_df: DataFrame, keep: Materialiser = cut_lineage
) -> DataFrame:
    """Return the stored rows that match a row of ``keys_df`` on its columns, using predicate pushdown.

    Small key sets use equality predicates; large ones use a range predicate and a semi join. Matching is null-safe.
    """
    pushdown_cols = [
        name
        for name, data_type in keys_df.dtypes
        if data_type in ("string", "int", "bigint")
    ]
    distinct_keys = keep(keys_df.distinct())
    if (
        pushdown_cols == keys_df.columns
        and len(key_rows := distinct_keys.take(_MAX_FILTER_KEYS + 1))
        <= _MAX_FILTER_KEYS
    ):
        predicates = (
            reduce(and_, (col(name).eqNullSafe(key[name]) for name in pushdown_cols))
            for key in key_rows
        )
        return stored_df.where(reduce(or_, predicates, lit(False)))
    for name in pushdown_cols:
        min_value, max_value = distinct_keys.agg(F.min(name), F.max(name)).first()
        stored_df = stored_df.where(
            col(name).between(min_value, max_value) | isnull(name)
        )
    key = struct(*keys_df.columns).alias("_whole_key")
    return semi_join_keys(
        stored_df.select("*", key), "_whole_key", distinct_keys.select(key), keep=keep
    ).drop("_whole_key")


def estimate_row_bytes() -> Column:
    """Estimate the size of a row from its length as JSON."""
    return octet_length(to_json(struct("*")))
