"""Stateful operators backed by Spark's built-in state store.

Both are streaming aggregations, so hot keys are partially aggregated within each task before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, unix_millis, window

from kerbstream.operators.time_windows import END, WINDOW_START_COL


def aggregate_by_window(
    df: DataFrame,
    time_col: str,
    size: str,
    slide: str | None,
    keys: Sequence[str],
    **aggregates: Column
) -> DataFrame:
    """Aggregate per time window and key, with the window's bounds in epoch milliseconds.

    On a watermarked stream each window comes out once, when it closes, and its state is dropped.
    Spark copies a row once per window, so use ``TimeWindows`` where windows overlap far.
    """
    return (
        df.groupBy(window(time_col, size, slide), *keys)
        .agg(*(column.alias(name) for name, column in aggregates.items()))
        .select(
            unix_millis("window.start").alias(WINDOW_START_COL),
            unix_millis("window.end").alias(END),
            *keys,
            *aggregates,
        )
    )


def deduplicate_by_arrival(stream_df: DataFrame, arrival_col: str) -> DataFrame:
    """Deduplicate on all columns except ``arrival_col``, keeping the earliest arrival. Requires update mode.

    ``dropDuplicates`` would keep an arbitrary duplicate within a batch and shuffle all duplicates to one task.
    Here a group is emitted only if it was first and last seen in the same batch.
    """
    key_cols = [name for name in stream_df.columns if name != arrival_col]
    return (
        stream_df.withColumn("_batch_time", current_timestamp())
        .groupBy(*key_cols)
        .agg(
            F.min(arrival_col).alias(arrival_col),
            (F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"),
        )
        .where("_is_new")
        .select(*stream_df.columns)
    )
