"""Stream progress tracking: arrival order validation and watermarks."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, current_timestamp, lit, unix_millis, when
from pyspark.sql.streaming import StreamingQuery

from kerbstream.functions.times import duration_to_ms
from kerbstream.operators.routing import union_optional
from kerbstream.streaming.carry import BatchState

_NOW, _IS_TICK = "_now_ms", "_is_tick"


def check_arrival_order(
    batch_df: DataFrame, arrival_col: str, state: BatchState
) -> None:
    """Fail on rows at or below the arrival high-water mark, since they would silently corrupt results."""
    high_water_mark = state.high_water("arrival")
    if (
        high_water_mark is not None
        and not batch_df.where(col(arrival_col) <= high_water_mark).isEmpty()
    ):
        raise ValueError(
            f"the feed is out of order: a batch goes back behind {arrival_col} = {high_water_mark}"
        )
    if not state.is_last:
        state.raise_high_water("arrival", batch_df, col(arrival_col))


def advance_watermark(
    batch_df: DataFrame, time_ms: Column, delay: str, state: BatchState
) -> None:
    """Record the previous watermark in ``state``, then advance it to the maximum time seen minus ``delay``."""
    state.passed = state.high_water("frontier")
    if not state.is_last:
        watermark = state.raise_high_water(
            "frontier", batch_df, time_ms - duration_to_ms(delay)
        )
        if watermark is not None:
            state.advance_to(watermark)


@dataclass(frozen=True)
class WatermarkClock:
    """Advances a stream's watermark to the maximum ``time_ms`` minus ``slack``.

    Timestamps are capped at the wall clock, so a single far-future row can't close every window
    of a live job. If ``idle_after`` is set, an empty batch advances the watermark to that far behind the wall clock.
    """

    time_ms: Column
    slack: str
    idle_after: str | None = None

    def attach(self, stream_df: DataFrame) -> DataFrame:
        """Add the batch timestamp (stable across retries) and, if needed, heartbeats to trigger batches while idle."""
        stream_df = stream_df.withColumn(_IS_TICK, lit(False))
        if self.idle_after is not None:
            heartbeat_reader = stream_df.sparkSession.readStream.format(
                "rate-micro-batch"
            ).options(rowsPerBatch=1, numPartitions=1)
            stream_df = union_optional(
                stream_df, heartbeat_reader.load().select(lit(True).alias(_IS_TICK))
            )
        return stream_df.withColumn(_NOW, unix_millis(current_timestamp()))

    def follow(self, batch_df: DataFrame, state: BatchState) -> DataFrame:
        """Advance the watermark and return the batch without the rows and columns added by :meth:`attach`."""
        events_df = batch_df.where(~col(_IS_TICK))
        now_ms = col(_NOW)
        if self.idle_after is not None and events_df.isEmpty():
            advance_watermark(batch_df, now_ms, self.idle_after, state)
        else:
            advance_watermark(
                events_df,
                when(self.time_ms > now_ms, now_ms).otherwise(self.time_ms),
                self.slack,
                state,
            )
        return events_df.drop(_NOW, _IS_TICK)


def is_query_idle(query: StreamingQuery) -> bool:
    """Return whether the query's recent batches read no new data, ignoring heartbeats."""
    sources = (
        source for progress in query.recentProgress for source in progress.sources
    )
    return all(
        "RatePerMicroBatch" in source.description
        or source.startOffset == source.endOffset
        for source in sources
    )
