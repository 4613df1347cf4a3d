"""Watermark-based late data detection for event-time windows.

The watermark is the maximum event time seen so far minus a delay, and is updated on every row. A window
closes when the watermark reaches its last millisecond. Detecting a late row only requires knowing
*which arrival closed its window*. That lookup table has one row per window and is built by
aggregation, so the input rows are neither sorted nor shuffled.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    coalesce,
    col,
    get,
    inline,
    lit,
    struct,
    when,
)

from kerbstream.functions.times import duration_to_ms
from kerbstream.operators import measures
from kerbstream.operators.lookups import Lookup
from kerbstream.operators.routing import union_optional
from kerbstream.operators.running import (
    with_running_aggregates,
    with_running_aggregates_by_tick,
)
from kerbstream.operators.time_windows import FIRST_START_COL, TimeWindows
from kerbstream.streaming.carry import FULL_TABLE_STATE, BatchState

_CLOSED_AT_COL = "_closed_at"
_EARLIER_BATCH_SENTINEL = -(2**63)


def assign_open_windows(
    df: DataFrame,
    windows: TimeWindows,
    arrival_col: str,
    time_ms_col: str,
    delay: str,
    carry: BatchState = FULL_TABLE_STATE,
    *,
    tick_ms: Column | None = None,
    is_marker: Column | None = None,
) -> DataFrame:
    """Return a copy of each row, as a single-window span, for each of its windows still open when it arrived.

    :param tick_ms: the timestamp a row contributes to the watermark, or null. Defaults to its event time.
    :param is_marker: if given, the watermark only advances at these rows (a punctuated watermark).

    In streaming mode, the frontier of ``carry`` advances to the end of the last closed window.
    """
    spans_df = windows.split(windows.assign(df, col(time_ms_col)))
    watermark_ms = (col(time_ms_col) if tick_ms is None else tick_ms) - duration_to_ms(
        delay
    )
    closing_arrivals_df = _find_closing_arrivals(
        spans_df, windows, arrival_col, {_CLOSED_AT_COL: watermark_ms}, carry
    )
    if is_marker is not None:
        closing_arrivals_df = _defer_to_markers(
            closing_arrivals_df, df.where(is_marker).select(arrival_col), carry
        )
    lookup = Lookup(
        closing_arrivals_df.where(col(_CLOSED_AT_COL).isNotNull()),
        FIRST_START_COL,
        _CLOSED_AT_COL,
        keep=carry.cache,
    )

    previous_closed_start = carry.high_water("closed-window")
    if previous_closed_start is not None:
        spans_df = spans_df.where(col(FIRST_START_COL) > previous_closed_start)
    if not carry.is_last:
        latest_closed_start = carry.raise_high_water(
            "closed-window",
            lookup.entries(FIRST_START_COL, _CLOSED_AT_COL),
            col(FIRST_START_COL),
        )
        if latest_closed_start is not None:
            carry.advance_to(latest_closed_start + windows.size)
    enriched_df = lookup.enrich(
        spans_df, FIRST_START_COL, _CLOSED_AT_COL, default=col(arrival_col)
    )
    return enriched_df.where(col(arrival_col) <= col(_CLOSED_AT_COL)).drop(
        _CLOSED_AT_COL
    )


def flag_lost_rows_by_delay(
    df: DataFrame,
    window_size: str,
    arrival_col: str,
    time_ms_col: str,
    delays_ms: Sequence[int],
) -> DataFrame:
    """Add an ``is_lost`` array flagging, for each delay, whether the row would be too late for its tumbling window."""
    windows = TimeWindows(window_size)
    spans_df = windows.assign(df, col(time_ms_col))
    first_arrivals_df = spans_df.groupBy(FIRST_START_COL, time_ms_col).agg(
        F.min(arrival_col).alias(arrival_col)
    )
    watermarks = {
        f"{_CLOSED_AT_COL}_{i}": col(time_ms_col) - delay
        for i, delay in enumerate(delays_ms)
    }
    closing_arrivals_df = _find_closing_arrivals(
        first_arrivals_df, windows, arrival_col, watermarks, FULL_TABLE_STATE
    )
    lookup = Lookup(
        closing_arrivals_df.withColumn(_CLOSED_AT_COL, array(*watermarks)),
        FIRST_START_COL,
        _CLOSED_AT_COL,
    )
    late_flags = (
        coalesce(col(arrival_col) > get(_CLOSED_AT_COL, i), lit(False))
        for i in range(len(delays_ms))
    )
    return lookup.enrich(spans_df, FIRST_START_COL, _CLOSED_AT_COL).select(
        *df.columns, array(*late_flags).alias("is_lost")
    )


def _find_closing_arrivals(
    spans_df: DataFrame,
    windows: TimeWindows,
    arrival_col: str,
    watermarks: Mapping[str, Column],
    carry: BatchState,
) -> DataFrame:
    """Return the first arrival that closes each window, with a row per window start and a column per watermark."""

    def build_event(start: Column, watermark_name: str | None) -> Column:
        return struct(
            start.alias(FIRST_START_COL),
            *(
                when(lit(n == watermark_name), col(arrival_col)).alias(n)
                for n in watermarks
            ),
        )

    # Each row emits an event for its own window, which needs an entry, and for the last window it would close.
    close_events = (
        build_event(windows.first_start(watermark + 1) - windows.slide, name)
        for name, watermark in watermarks.items()
    )
    events_df = carry.resume(
        "unmarked-ticks",
        spans_df.select(
            inline(array(build_event(col(FIRST_START_COL), None), *close_events))
        ),
    )
    min_measures = {name: measures.least(name) for name in watermarks}
    first_arrivals_df = (
        events_df.where(col(FIRST_START_COL).isNotNull())
        .groupBy(FIRST_START_COL)
        .agg(*measures.merge_aggregates(min_measures))
    )
    # Closing a window also closes all earlier ones, so take a running minimum in reverse window order.
    reversed_df = first_arrivals_df.withColumn("_backwards", -col(FIRST_START_COL))
    return with_running_aggregates_by_tick(
        reversed_df, "_backwards", windows.slide, min_measures
    ).drop("_backwards")


def _defer_to_markers(
    closing_arrivals_df: DataFrame, markers_df: DataFrame, carry: BatchState
) -> DataFrame:
    """Defer each window's closing to the first marker at or after its closing arrival.

    The latest window due to close is also saved to state, so a marker in a later batch can close it.
    """
    timeline_df = carry.cache(
        union_optional(
            closing_arrivals_df.where(col(_CLOSED_AT_COL).isNotNull()),
            markers_df.toDF("_marker"),
        )
    )
    latest_window_df = timeline_df.agg(
        F.max(FIRST_START_COL).alias(FIRST_START_COL)
    ).dropna()
    carry.save(
        "unmarked-ticks",
        latest_window_df.withColumn(_CLOSED_AT_COL, lit(_EARLIER_BATCH_SENTINEL)),
    )
    reversed_df = timeline_df.withColumn(
        "_backwards", bitwise_not(coalesce("_marker", _CLOSED_AT_COL))
    )
    deferred_df = with_running_aggregates(
        reversed_df,
        [],
        ["_backwards", FIRST_START_COL],
        {_CLOSED_AT_COL: measures.least("_marker")},
    )
    return deferred_df.where(col(FIRST_START_COL).isNotNull())
