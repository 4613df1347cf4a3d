"""As-of (point-in-time) joins between facts and a versioned lookup table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lead,
    lit,
    row_number,
    unix_micros,
)

from kerbstream.functions.times import floor_to_multiple
from kerbstream.operators import measures
from kerbstream.operators.lookups import BROADCAST_BYTES, estimate_row_bytes
from kerbstream.operators.routing import get_latest_records, union_optional
from kerbstream.operators.running import with_running_aggregates
from kerbstream.streaming.carry import FULL_TABLE_STATE, BatchState

# Maximum number of versions of its key that a fact is compared with in one broadcast join.
_FAN_OUT = 16


def lookup_as_of(
    facts_df: DataFrame,
    updates_df: DataFrame,
    key: str,
    value_col: str,
    *,
    fact_time: str,
    fact_id: str,
    update_order: Sequence[str],
    default: str | None = None,
    carry: BatchState = FULL_TABLE_STATE,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Enrich each fact with ``value_col`` from its key's latest update at or before ``fact_time``.

    ``update_order`` lists the update's timestamp column followed by any tie-breakers. Updates with a null
    key or value are ignored, and entries are never deleted. In streaming mode, all versions are retained,
    so facts may arrive arbitrarily late. Each batch stores its updates and reads the history of its facts' keys.

    If the version table is small enough, it is broadcast and the facts aren't shuffled. Otherwise facts
    and versions are unioned into one timeline per key, and the values are forward-filled.
    """
    valid_updates_df = updates_df.select(key, value_col, *update_order).dropna(
        subset=[key, value_col]
    )
    carry.extend(f"versions-{value_col}", [key], valid_updates_df)
    history_df = carry.history(f"versions-{value_col}", [key], facts_df)
    all_updates_df = union_optional(valid_updates_df, history_df).withColumn(
        "_time", unix_micros(update_order[0])
    )

    versions_df = carry.cache(
        get_latest_records(all_updates_df, [key, "_time"], update_order).select(
            key, "_time", value_col
        )
    )
    key_stats_df = versions_df.groupBy(key).agg(
        count("*").alias("versions"), F.sum(estimate_row_bytes()).alias("bytes")
    )
    max_versions, total_bytes = (
        key_stats_df.agg(F.max("versions"), F.sum("bytes")).fillna(0).first()
    )
    timestamped_df = facts_df.withColumn("_time", unix_micros(fact_time))
    if total_bytes < broadcast_bytes:
        enriched_df = _match_broadcast_versions(
            timestamped_df, versions_df, key, value_col, max_versions
        )
    else:
        enriched_df = _forward_fill_versions(
            timestamped_df, versions_df, key, value_col, fact_id
        )
    return enriched_df.select(
        *facts_df.columns, coalesce(value_col, lit(default)).alias(value_col)
    )


def _match_broadcast_versions(
    facts_df: DataFrame,
    versions_df: DataFrame,
    key: str,
    value_col: str,
    max_versions: int,
) -> DataFrame:
    """Find each fact's version with broadcast joins that each narrow the search by a factor of ``_FAN_OUT``.

    One join is usually enough.
    """
    time_window = Window.partitionBy(key).orderBy("_time")
    numbered_df = versions_df.withColumn("_no", row_number().over(time_window) - 1)
    strides = [1]
    while strides[-1] * _FAN_OUT < max_versions:
        strides.append(strides[-1] * _FAN_OUT)

    is_valid = expr(
        "_part = _within AND _from <= _time AND (_time < _until OR _until IS NULL)"
    )
    joined_df = facts_df.withColumn("_no", lit(0))
    for stride in reversed(strides):
        bucket_start = floor_to_multiple(col("_no"), stride * _FAN_OUT)
        intervals_df = (
            numbered_df.where(col("_no") % stride == 0)
            .select(
                key,
                value_col,
                "_no",
                bucket_start,
                "_time",
                lead("_time").over(time_window),
            )
            .toDF("_key", value_col, "_no", "_within", "_from", "_until")
        )
        probe_df = joined_df.select(*facts_df.columns, col("_no").alias("_part"))
        joined_df = probe_df.join(
            broadcast(intervals_df), (col(key) == col("_key")) & is_valid, "left"
        )
    return joined_df


def _forward_fill_versions(
    facts_df: DataFrame, versions_df: DataFrame, key: str, value_col: str, fact_id: str
) -> DataFrame:
    # Version rows have a null fact ID, so they sort before facts with the same timestamp.
    timeline_df = facts_df.unionByName(versions_df, allowMissingColumns=True)
    filled_df = with_running_aggregates(
        timeline_df, [key], ["_time", fact_id], {value_col: measures.latest(value_col)}
    )
    return filled_df.where(col(fact_id).isNotNull())
