"""Session windows: periods of activity that close after an inactivity gap."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, unix_micros, when

from kerbstream.functions.times import floor_to_multiple, duration_to_ms
from kerbstream.operators.measures import (
    Measure,
    maximum,
    least,
    merge_aggregates,
    total,
    values,
)
from kerbstream.operators.running import (
    with_running_aggregates_by_tick,
    with_running_aggregates_by_group,
)
from kerbstream.streaming.carry import FULL_TABLE_STATE, BatchState


def sessionise(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap: str,
    measures: Mapping[str, Measure],
    state: BatchState = FULL_TABLE_STATE,
) -> DataFrame:
    """Return each key's closed sessions with ``first_time``, ``last_time`` and the measures.

    Rows at most ``gap`` apart share a session, so rows are pre-aggregated into time buckets of length
    ``gap``. Only one row per bucket is sorted, regardless of how many rows a key has.

    When streaming, a row is late if a previously emitted session of any key ended at or after its time.
    """
    gap_us = duration_to_ms(gap) * 1000
    if gap_us == 0:
        raise ValueError("the gap must be positive")
    measures = {
        "first_time": least(time_col),
        "last_time": maximum(time_col),
        **measures,
    }
    last_us = unix_micros("last_time")
    emitted_until_us = state.high_water("sessions-emitted")
    if emitted_until_us is not None:
        is_late = unix_micros(time_col) <= emitted_until_us
        df, state.late = df.where(~is_late), df.where(is_late)

    def with_running_measures(
        buckets: DataFrame, **running_measures: Measure
    ) -> DataFrame:
        if keys:
            return with_running_aggregates_by_group(
                buckets, keys, ["_first_us"], running_measures
            )
        return with_running_aggregates_by_tick(
            state.cache(buckets), "_first_us", gap_us, running_measures
        )

    # An open session restored from state counts as one bucket, and may overlap the new buckets after it.
    buckets = (
        state.resume(
            "open-sessions", df.withColumns(values(measures)).select(*keys, *measures)
        )
        .groupBy(
            *keys, floor_to_multiple(unix_micros("first_time"), gap_us).alias("_cell")
        )
        .agg(*merge_aggregates(measures))
        .withColumn("_first_us", unix_micros("first_time"))
    )
    starts_new_session = col("_first_us") - col("_reach_us") > gap_us
    buckets_with_prev_end = with_running_measures(
        buckets, _reach_us=maximum(last_us).before()
    )
    numbered_df = with_running_measures(
        buckets_with_prev_end, _session=total(when(starts_new_session, 1).otherwise(0))
    )
    sessions = state.cache_for_saving(
        numbered_df.groupBy(*keys, "_session")
        .agg(*merge_aggregates(measures))
        .drop("_session")
    )
    is_closed = last_us + gap_us < state.frontier * 1000
    if not state.is_last:
        state.save("open-sessions", sessions.where(~is_closed))
        state.raise_high_water(
            "sessions-emitted", sessions.where(is_closed), last_us + gap_us
        )
    return sessions.where(is_closed)
