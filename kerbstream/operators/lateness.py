"""Per-row watermarks and late data detection.

Spark's watermark advances between micro-batches, so the rows it drops depend on batch boundaries,
and it drops them silently. Here a row's watermark is a column computed from the rows that arrived
before it, which makes lateness deterministic and lets late rows be routed. If late rows only need
to be dropped, :mod:`kerbstream.operators.closings` does so without a shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from kerbstream.functions.times import duration_to_ms
from kerbstream.operators import measures
from kerbstream.operators.running import with_running_aggregates
from kerbstream.operators.time_windows import END, WINDOW_START_COL, TimeWindows
from kerbstream.streaming.carry import FULL_TABLE_STATE, BatchState

WATERMARK_COL = "watermark_ms"


def with_watermark(
    df: DataFrame,
    arrival_col: str,
    event_time_ms: Column,
    delay: str,
    state: BatchState = FULL_TABLE_STATE,
) -> DataFrame:
    """Add ``watermark_ms``: the maximum ``event_time_ms`` among earlier arrivals, minus ``delay``.

    Null event times don't advance the watermark, which is null until a non-null one has arrived.
    When streaming, the watermark after the batch's last row advances ``state.frontier``.
    """
    delay_ms = duration_to_ms(delay)
    if not state.is_last:
        max_event_time_ms = state.raise_high_water("newest-tick", df, event_time_ms)
        if max_event_time_ms is not None:
            state.advance_to(max_event_time_ms - delay_ms + 1)
    return with_running_aggregates(
        df,
        [],
        [arrival_col],
        {WATERMARK_COL: measures.maximum(event_time_ms - delay_ms).before()},
        state,
    )


def classify_lateness(
    df: DataFrame, time_ms_col: str, window_size: str, allowed_lateness: str
) -> DataFrame:
    """Add tumbling window bounds and the ``is_tardy`` and ``is_too_late`` flags to watermarked rows.

    ``is_tardy`` means the row arrived after its window fired; ``is_too_late`` means ``allowed_lateness`` had also expired.
    """
    windows = TimeWindows(window_size)
    window_start = windows.last_start(col(time_ms_col))
    lateness_ms = coalesce(
        col(WATERMARK_COL) - (window_start + windows.size - 1), lit(-1)
    )
    return df.withColumns(
        {
            WINDOW_START_COL: window_start,
            END: window_start + windows.size,
            "is_tardy": lateness_ms >= 0,
            "is_too_late": lateness_ms >= duration_to_ms(allowed_lateness),
        }
    )


def number_firings(
    classified_df: DataFrame,
    arrival_col: str,
    allowed_lateness: str,
    state: BatchState = FULL_TABLE_STATE,
) -> DataFrame:
    """Return the accepted rows of windows that have fired, with ``firing_no`` and a running ``n_rows``.

    A window fires once for its on-time rows and again for each accepted late row. ``firing_no`` is the
    first firing that includes a row; all later firings include it too. Storing the row once keeps the
    output size linear, whereas repeating it per firing would be quadratic.
    """
    accepted_df = classified_df.where(~col("is_too_late"))
    fired_df = state.release("unfired", accepted_df, col(END) - 1)
    weighted_df = state.resume(
        "fired",
        fired_df.withColumns(
            {"n_rows": lit(1), "n_tardy": col("is_tardy").cast("int")}
        ),
    )
    counts = {name: measures.total(name) for name in ("n_rows", "n_tardy")}
    unexpired_df = weighted_df.where(
        col(END) + duration_to_ms(allowed_lateness) > state.frontier
    )
    state.save(
        "fired", unexpired_df.groupBy(END).agg(*measures.merge_aggregates(counts))
    )
    fired_on_time = (col("n_rows") > col("n_tardy")).cast("int")
    numbered_df = with_running_aggregates(weighted_df, [END], [arrival_col], counts)
    return numbered_df.withColumn("firing_no", col("n_tardy") + fired_on_time).drop(
        "n_tardy"
    )


def get_firing_rows(
    numbered_df: DataFrame, window_start_ms: int, firing_no: int
) -> DataFrame:
    """Return all rows included in one firing, given the output of :func:`number_firings`."""
    return numbered_df.where(
        (col(WINDOW_START_COL) == window_start_ms) & (col("firing_no") <= firing_no)
    )
