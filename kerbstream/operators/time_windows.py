"""Tumbling and sliding time windows that avoid duplicating each row per window.

Each row is assigned a *span*: the start times of the first and last windows that contain it. Rows
with the same span are pre-aggregated before being expanded into windows. In streaming jobs, the
open part of a span is kept in state for a later batch. A row contributes to all of its windows
that have not been emitted yet.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    greatest,
    inline,
    lead,
    least,
    lit,
    sequence,
    struct,
)

from kerbstream.functions.times import floor_to_multiple, duration_to_ms
from kerbstream.operators.measures import Measure, merge_aggregates, total, values
from kerbstream.operators.routing import union_optional
from kerbstream.operators.running import with_running_aggregates_by_tick
from kerbstream.session import compute_task_count
from kerbstream.streaming.carry import FULL_TABLE_STATE, BatchState

WINDOW_START_COL = "window_start_ms"
END = "window_end_ms"
FIRST_START_COL = "_first_start"
LAST_START_COL = "_last_start"

_OPEN_WINDOWS_STATE = "open-windows"
# Up to this many windows per row, duplicating rows is cheaper than a second shuffle.
_FEW_WINDOWS_THRESHOLD = 4


class TimeWindows:
    """Half-open windows of length ``size`` that start at every multiple of ``slide`` since the epoch."""

    def __init__(self, size: str, slide: str | None = None):
        self.size = duration_to_ms(size)
        self.slide = duration_to_ms(slide or size)
        if not 0 < self.slide <= self.size:
            raise ValueError("the slide must be positive and no longer than the window")

    def first_start(self, time_ms: Column) -> Column:
        """Return the start of the earliest window that contains ``time_ms``."""
        return floor_to_multiple(time_ms + (self.slide - self.size), self.slide)

    def last_start(self, time_ms: Column) -> Column:
        """Return the start of the latest window that contains ``time_ms``."""
        return floor_to_multiple(time_ms, self.slide)

    def assign(self, df: DataFrame, time_ms: Column) -> DataFrame:
        """Add the span columns: each row's first and last window start."""
        return df.withColumns(
            {
                FIRST_START_COL: self.first_start(time_ms),
                LAST_START_COL: self.last_start(time_ms),
            }
        )

    def closed(self, spans: DataFrame, carry: BatchState) -> DataFrame:
        """Clip new and buffered spans to the windows that close in this batch, keeping the rest in state."""
        return self._close_with_held(self._not_emitted(spans, carry), carry)

    def split(self, spans: DataFrame) -> DataFrame:
        """Explode each span into single-window spans."""
        if self.size == self.slide:
            return spans
        starts = explode(sequence(FIRST_START_COL, LAST_START_COL, lit(self.slide)))
        return spans.withColumn(FIRST_START_COL, starts).withColumn(
            LAST_START_COL, col(FIRST_START_COL)
        )

    def expand(self, spans: DataFrame) -> DataFrame:
        """Explode each span into one row per window, with ``window_start_ms`` and ``window_end_ms``."""
        other_cols = [
            name
            for name in spans.columns
            if name not in (FIRST_START_COL, LAST_START_COL)
        ]
        return self.split(spans).select(
            col(FIRST_START_COL).alias(WINDOW_START_COL),
            (col(FIRST_START_COL) + self.size).alias(END),
            *other_cols
        )

    def aggregate(
        self,
        spans: DataFrame,
        keys: Sequence[str],
        measures: Mapping[str, Measure],
        carry: BatchState = FULL_TABLE_STATE,
    ) -> DataFrame:
        """Aggregate ``measures`` per closed window and key. Only partial aggregates are kept in state.

        For heavily overlapping windows, rows with the same span are pre-aggregated before being exploded.
        """
        should_explode_first = self.size <= _FEW_WINDOWS_THRESHOLD * self.slide
        spans = self._not_emitted(spans, carry)
        inputs = (self.split(spans) if should_explode_first else spans).withColumns(
            values(measures)
        )
        partials = (
            carry.resume(_OPEN_WINDOWS_STATE, inputs)
            .groupBy(FIRST_START_COL, LAST_START_COL, *keys)
            .agg(*merge_aggregates(measures))
        )
        partials = carry.cache_for_saving(partials)
        carry.save(_OPEN_WINDOWS_STATE, self._open_at(partials, carry.frontier))
        closed = self._due(partials, carry)
        if should_explode_first:
            return self.expand(closed)
        repartitioned = closed.repartition(
            compute_task_count(spans.sparkSession), FIRST_START_COL, *keys
        )
        return (
            self.expand(repartitioned)
            .groupBy(WINDOW_START_COL, END, *keys)
            .agg(*merge_aggregates(measures))
        )

    def sums(
        self,
        spans: DataFrame,
        keys: Sequence[str],
        columns: Sequence[str] = (),
        carry: BatchState = FULL_TABLE_STATE,
    ) -> DataFrame:
        """Return the row count ``n`` and the sums of integer ``columns`` per closed window and key.

        The cost is independent of window overlap. Each row contributes a positive delta at the start
        of its span and a negative delta at the end, and a running sum of the deltas gives each
        window's totals. A key has at most one delta per slide, regardless of its row count.
        """
        sum_cols = ["n", *columns]
        sum_exprs = [F.sum(name).alias(name) for name in sum_cols]
        panes = (
            self._not_emitted(spans, carry)
            .withColumn("n", lit(1))
            .groupBy(*keys, FIRST_START_COL, LAST_START_COL)
            .agg(*sum_exprs)
        )
        start_delta = struct(col(FIRST_START_COL), *sum_cols)
        end_delta = struct(
            (col(LAST_START_COL) + self.slide).alias(FIRST_START_COL),
            *((-col(name)).alias(name) for name in sum_cols)
        )
        window_spec = Window.partitionBy(*keys).orderBy(FIRST_START_COL)
        # Set the partition count explicitly: Spark would size it for the deltas, not the larger exploded output.
        span_totals = (
            self._close_with_held(carry.cache_for_saving(panes), carry)
            .repartition(compute_task_count(spans.sparkSession), *keys)
            .select(*keys, inline(array(start_delta, end_delta)))
            .groupBy(*keys, FIRST_START_COL)
            .agg(*sum_exprs)
            .withColumns({name: F.sum(name).over(window_spec) for name in sum_cols})
            .withColumn(
                LAST_START_COL, lead(FIRST_START_COL).over(window_spec) - self.slide
            )
        )
        return self.expand(span_totals.where(col("n") > 0))

    def _not_emitted(self, spans: DataFrame, carry: BatchState) -> DataFrame:
        """Remove previously emitted windows from new spans, and report the affected rows as late."""
        if carry.passed is None:
            return spans
        carry.late = spans.where(
            col(FIRST_START_COL) < self._first_open(carry.passed)
        ).drop(FIRST_START_COL, LAST_START_COL)
        return self._open_at(spans, carry.passed)

    def _close_with_held(self, spans: DataFrame, carry: BatchState) -> DataFrame:
        buffered, previous_frontier = carry.hold(
            _OPEN_WINDOWS_STATE, spans, col(LAST_START_COL) + (self.size - 1)
        )
        return self._due(
            (
                spans
                if buffered is None
                else spans.unionByName(self._open_at(buffered, previous_frontier))
            ),
            carry,
        )

    def _open_at(self, spans: DataFrame, frontier: int) -> DataFrame:
        first_open = self._first_open(frontier)
        return spans.where(col(LAST_START_COL) >= first_open).withColumn(
            FIRST_START_COL, greatest(FIRST_START_COL, first_open)
        )

    def _due(self, spans: DataFrame, carry: BatchState) -> DataFrame:
        if carry.is_last:
            return spans
        first_open = self._first_open(carry.frontier)
        return spans.where(col(FIRST_START_COL) < first_open).withColumn(
            LAST_START_COL, least(LAST_START_COL, first_open - self.slide)
        )

    def _first_open(self, frontier: int) -> Column:
        return lit((frontier + self.slide - self.size) // self.slide * self.slide).cast(
            "bigint"
        )


def cumulative_counts(
    df: DataFrame,
    key: str,
    time_ms: Column,
    period: str,
    carry: BatchState = FULL_TABLE_STATE,
) -> DataFrame:
    """Return the period start and end-of-period cumulative count ``n_so_far`` per key and non-empty period.

    In streaming jobs, only totals changed by the batch are returned. Late rows are always counted.
    Totals are derived by subtracting from each key's grand total, which avoids reading periods before
    the earliest one in the batch.
    """
    count_sum = F.sum("n").alias("n")
    batch_counts = df.groupBy(
        key, floor_to_multiple(time_ms, duration_to_ms(period)).alias(WINDOW_START_COL)
    ).agg(count("*").alias("n"))
    batch_counts = carry.cache_for_saving(batch_counts)
    totals = carry.load_keys("totals", [key], batch_counts)
    stored_counts = None
    if totals is not None:
        stored_counts = carry.history(
            "periods",
            [WINDOW_START_COL],
            col(WINDOW_START_COL)
            >= lit(batch_counts.agg(F.min(WINDOW_START_COL)).first()[0]),
        )
    carry.save_keys(
        "totals",
        [key],
        union_optional(batch_counts, totals).groupBy(key).agg(count_sum),
    )
    carry.extend("periods", [WINDOW_START_COL], batch_counts)

    # Rows with a null window start sort first and sum to the key's total before the loaded periods.
    negated_counts = (
        None
        if stored_counts is None
        else stored_counts.select(key, (-col("n")).alias("n"))
    )
    counts = union_optional(
        batch_counts.withColumn("is_new", lit(True)),
        stored_counts,
        totals,
        negated_counts,
    )
    window_spec = Window.partitionBy(key).orderBy(WINDOW_START_COL)
    return (
        counts.groupBy(key, WINDOW_START_COL)
        .agg(count_sum, F.max("is_new").alias("is_new"))
        .withColumns(
            {
                "n_so_far": F.sum("n").over(window_spec),
                "is_changed": F.max("is_new").over(window_spec),
            }
        )
        .where("is_changed")
        .select(key, WINDOW_START_COL, "n_so_far")
    )


def rolling_counts(df: DataFrame, time_ms: Column, tick: str, length: str) -> DataFrame:
    """Return each non-empty tick's end time, row count ``n`` and count ``n_rolling`` over the trailing ``length``.

    Each tick's count is added to a running sum at the tick's end and subtracted ``length`` later,
    so the cost is independent of the window length.
    """
    tick_ms = duration_to_ms(tick)
    length_ms = duration_to_ms(length)
    if not 0 < tick_ms <= length_ms or length_ms % tick_ms:
        raise ValueError("the length must be a whole number of ticks")
    tick_end, row_count = col(END), col("count")
    start_delta = struct(tick_end, row_count.alias("n"), row_count.alias("change"))
    end_delta = struct(
        (tick_end + length_ms).alias(END),
        (row_count * 0).alias("n"),
        (-row_count).alias("change"),
    )
    deltas = (
        df.groupBy((floor_to_multiple(time_ms, tick_ms) + tick_ms).alias(END))
        .count()
        .select(inline(array(start_delta, end_delta)))
        .groupBy(END)
        .agg(F.sum("n").alias("n"), F.sum("change").alias("change"))
    )
    rolling_totals = with_running_aggregates_by_tick(
        deltas, END, tick_ms, {"n_rolling": total("change")}
    )
    return rolling_totals.where(col("n") > 0).drop("change")
