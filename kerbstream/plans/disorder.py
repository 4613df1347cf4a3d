"""Event-time windowing and late data handling for out-of-order feeds."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_if,
    explode,
    get,
    greatest,
    inline,
    lit,
    repeat,
    struct,
    unix_millis,
    when,
)

from kerbstream.operators import measures
from kerbstream.operators.closings import assign_open_windows, flag_lost_rows_by_delay
from kerbstream.operators.lateness import (
    WATERMARK_COL,
    classify_lateness,
    number_firings,
    with_watermark,
)
from kerbstream.operators.records import parse_timestamped_words
from kerbstream.operators.time_windows import END, WINDOW_START_COL, TimeWindows
from kerbstream.plans.inputs import read_pass_stream, read_pass_table
from kerbstream.sources import feeds
from kerbstream.sources.feeds import Source
from kerbstream.streaming.carry import BatchState
from kerbstream.streaming.job import LATE, MAIN, Run, StreamJob

TRUSTED_MONITOR = "001"
CANDIDATE_DELAYS_MS = (1, 2_000, 3_000, 5_000, 10_000, 60_000)

_FIRINGS_STATE = "firings"
_TICK_COLUMNS = ("seq", "monitor_id", "event_time")


def event_time_word_count(
    spark: SparkSession, source: Source, run: Run = Run(), *, size: str = "3 seconds"
) -> DataFrame:
    """Count words per event-time window for a feed that is expected to arrive in order.

    A line is dropped if a preceding line's event time is at or past the end of its window.
    """
    return out_of_order_word_count(spark, source, run, size=size, delay="1 millisecond")


def out_of_order_word_count(
    spark: SparkSession,
    source: Source,
    run: Run = Run(),
    *,
    size: str = "10 seconds",
    delay: str = "3 seconds",
) -> DataFrame:
    """Count words per event-time window, allowing lines to arrive out of order by up to ``delay``."""
    job = StreamJob(spark, source, run)
    windows = TimeWindows(size)

    def process_batch(lines: DataFrame, state: BatchState) -> DataFrame:
        open_spans = assign_open_windows(
            lines, windows, "seq", "event_ms", delay, state
        )
        return windows.aggregate(
            open_spans.withColumn("word", explode("words")),
            ["word"],
            {"n": measures.count()},
            state,
        )

    return job.process(
        parse_timestamped_words(job.read(feeds.TIMED_LINES)),
        process_batch,
        ordered_by="seq",
    ).output()


def allowed_lateness_firings(
    spark: SparkSession,
    source: Source,
    run: Run = Run(),
    *,
    size: str = "5 seconds",
    delay: str = "2 seconds",
    lateness: str = "3 seconds",
) -> DataFrame:
    """Fire each window on time, and again for each late line within the allowed ``lateness``.

    Returns the ``firings`` output. Accepted lines go to the ``main`` output, tagged with the first
    ``firing_no`` that includes them. Lines beyond the allowed lateness go to the ``late`` output.
    """
    job = StreamJob(spark, source, run)

    def process_batch(lines: DataFrame, state: BatchState) -> dict[str, DataFrame]:
        classified = _classify_lines(lines, size, delay, lateness, state)
        fired_lines = state.cache(number_firings(classified, "seq", lateness, state))
        firings = fired_lines.groupBy(WINDOW_START_COL, END, "firing_no").agg(
            F.max("is_tardy").alias("is_update"),
            F.max("n_rows").alias("n_lines"),
            F.max("seq").alias("last_seq"),
        )
        return {
            MAIN: fired_lines.select(
                WINDOW_START_COL, "firing_no", "seq", "event_ms", "payload"
            ),
            _FIRINGS_STATE: firings,
            LATE: _verdicts(classified, too_late=True),
        }

    return job.process(_payload_lines(job), process_batch, ordered_by="seq").output(
        _FIRINGS_STATE
    )


def late_line_side_output(
    spark: SparkSession,
    source: Source,
    run: Run = Run(),
    *,
    size: str = "5 seconds",
    delay: str = "2 seconds",
    lateness: str = "3 seconds",
) -> DataFrame:
    """Route lines beyond the allowed lateness to the ``late`` side output, and the rest to ``main``."""
    job = StreamJob(spark, source, run)

    def process_batch(lines: DataFrame, state: BatchState) -> dict[str, DataFrame]:
        classified = _classify_lines(lines, size, delay, lateness, state)
        return {
            MAIN: _verdicts(classified, too_late=False),
            LATE: _verdicts(classified, too_late=True),
        }

    return job.process(_payload_lines(job), process_batch, ordered_by="seq").output(
        LATE
    )


def marker_watermark_flow(
    spark: SparkSession,
    source: Source,
    run: Run = Run(),
    *,
    size: str = "10 seconds",
    delay: str = "3 seconds",
    trusted_monitor: str = TRUSTED_MONITOR,
) -> DataFrame:
    """Count vehicles per monitor and event-time window, advancing the watermark only on ``trusted_monitor`` events."""
    job = StreamJob(spark, source, run)
    windows = TimeWindows(size)
    is_marker = col("monitor_id") == trusted_monitor

    def process_batch(events: DataFrame, state: BatchState) -> DataFrame:
        open_spans = assign_open_windows(
            events,
            windows,
            "seq",
            "event_ms",
            delay,
            state,
            tick_ms=_tick_ms(),
            is_marker=is_marker,
        )
        return windows.aggregate(
            open_spans, ["monitor_id"], {"flow": measures.count()}, state
        )

    return job.process(
        _as_ticks(read_pass_stream(job, *_TICK_COLUMNS)),
        process_batch,
        ordered_by="seq",
    ).output()


def marker_own_watermark_ticks(
    spark: SparkSession,
    source: Source,
    run: Run = Run(),
    *,
    size: str = "5 seconds",
    delay: str = "3 seconds",
    trusted_monitor: str = TRUSTED_MONITOR,
) -> DataFrame:
    """Concatenate monitor IDs and sum event times per monitor and window.

    The watermark is derived only from the event times of ``trusted_monitor``.
    """
    job = StreamJob(spark, source, run)
    windows = TimeWindows(size)
    is_marker = col("monitor_id") == trusted_monitor
    aggregates = {"n": measures.count(), "time_sum": measures.total("event_ms")}
    # All IDs in a group are identical, so the list can be built from the count.
    joined_ids = concat(
        repeat(concat("monitor_id", lit(",")), (col("n") - 1).cast("int")), "monitor_id"
    )

    def process_batch(events: DataFrame, state: BatchState) -> DataFrame:
        open_spans = assign_open_windows(
            events,
            windows,
            "seq",
            "event_ms",
            delay,
            state,
            tick_ms=when(is_marker, _tick_ms()),
        )
        window_totals = windows.aggregate(open_spans, ["monitor_id"], aggregates, state)
        return window_totals.select(
            WINDOW_START_COL,
            END,
            "monitor_id",
            joined_ids.alias("joined_ids"),
            "time_sum",
        )

    return job.process(
        _as_ticks(read_pass_stream(job, *_TICK_COLUMNS)),
        process_batch,
        ordered_by="seq",
    ).output()


def watermark_delay_profile(
    spark: SparkSession,
    source: Source,
    *,
    size: str = "10 seconds",
    delays_ms: Sequence[int] = CANDIDATE_DELAYS_MS,
) -> DataFrame:
    """Count the passes that would be dropped per monitor and candidate delay, to help tune the watermark."""
    events = flag_lost_rows_by_delay(
        _as_ticks(read_pass_table(spark, source, *_TICK_COLUMNS)),
        size,
        "seq",
        "event_ms",
        delays_ms,
    )
    dropped_counts = (
        struct(
            lit(delay).cast("bigint").alias("delay_ms"),
            count_if(get("is_lost", index)).alias("n_lost"),
        )
        for index, delay in enumerate(delays_ms)
    )
    return (
        events.groupBy("monitor_id")
        .agg(count("*").alias("n_passes"), array(*dropped_counts).alias("losses"))
        .select("monitor_id", "n_passes", inline("losses"))
        .select("monitor_id", "delay_ms", "n_passes", "n_lost")
    )


def _tick_ms() -> Column:
    """Return the event time in milliseconds, clamping pre-epoch values to 0."""
    return greatest("event_ms", lit(0))


def _as_ticks(passes: DataFrame) -> DataFrame:
    return passes.select(
        "seq", "monitor_id", unix_millis("event_time").alias("event_ms")
    )


def _payload_lines(job: StreamJob) -> DataFrame:
    lines = parse_timestamped_words(job.read(feeds.TIMED_LINES))
    return lines.select("seq", "event_ms", get("words", 0).alias("payload")).where(
        col("payload").isNotNull()
    )


def _classify_lines(
    lines: DataFrame, size: str, delay: str, lateness: str, state: BatchState
) -> DataFrame:
    watermarked = with_watermark(lines, "seq", col("event_ms"), delay, state)
    return state.cache(classify_lateness(watermarked, "event_ms", size, lateness))


def _verdicts(classified: DataFrame, too_late: bool) -> DataFrame:
    return classified.where(col("is_too_late") == too_late).select(
        "seq", "event_ms", "payload", WINDOW_START_COL, WATERMARK_COL
    )
