"""Traffic flow jobs that count the vehicles passing road monitors."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc,
    col,
    count,
    current_timestamp,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    substring_index,
    timestamp_millis,
    unix_millis,
    xxhash64,
)

from kerbstream.functions import text
from kerbstream.functions.times import minute_key
from kerbstream.operators import measures
from kerbstream.operators.ranking import RANK, top_per_group
from kerbstream.operators.running import with_running_aggregates
from kerbstream.operators.time_windows import (
    END,
    WINDOW_START_COL,
    TimeWindows,
    cumulative_counts,
    rolling_counts,
)
from kerbstream.plans.inputs import (
    arrival_ms,
    read_pass_stream,
    read_pass_table,
    aggregate_by_arrival_window,
    read_topic_stream,
)
from kerbstream.sinks.wide_column import (
    CELL_KEY,
    WideColumnSink,
    as_int32,
    as_text,
    connect_to_hbase,
)
from kerbstream.sources import feeds
from kerbstream.sources.feeds import Source
from kerbstream.sources.topics import RECORD_ID, deduplicate_records
from kerbstream.streaming.carry import BatchState
from kerbstream.streaming.job import Run, StreamJob
from kerbstream.streaming.stateful import aggregate_by_window

_TIME_COLUMNS = {
    "event": "event_time",
    "ingestion": "arrived_at",
    "processing": "processed_at",
}

# 2^13 registers give a standard error of about 1.1%, and small counts are exact.
_SKETCH_BITS = 13


def monitor_running_flow(
    spark: SparkSession, source: Source, run: Run = Run()
) -> DataFrame:
    """Emit the monitor's running vehicle count for each pass."""
    job = StreamJob(spark, source, run)

    def process_batch(passes_df: DataFrame, state: BatchState) -> DataFrame:
        return with_running_aggregates(
            passes_df, ["monitor_id"], ["seq"], {"flow": measures.count()}, state
        )

    return job.process(
        read_pass_stream(job, "seq", "monitor_id"), process_batch, ordered_by="seq"
    ).output()


def monitor_minute_flow(
    spark: SparkSession, source: Source, run: Run = Run()
) -> DataFrame:
    """Upsert vehicle counts per monitor and event-time minute, with no limit on lateness."""
    job = StreamJob(spark, source, run)
    minute = minute_key(col("event_time")).alias("minute_key")
    passes_df = read_pass_stream(job, "monitor_id", "event_time")
    flows_df = passes_df.groupBy("monitor_id", minute).agg(count("*").alias("flow"))
    return job.upsert(flows_df, ["monitor_id", "minute_key"])


def monitor_flow_cells(
    spark: SparkSession,
    source: Source,
    run: Run = Run(),
    *,
    topic: str = "traffic",
    hbase_host: str | None = None,
    hbase_table: str = "car_flow",
    hbase_int32: bool = False,
) -> DataFrame | None:
    """Upsert each monitor's cumulative count of topic messages into a wide-column table, one cell per minute.

    Records are counted regardless of partition lag. If ``hbase_host`` is set, write the cells to HBase
    and return ``None``. Values are encoded as decimal text, or as four bytes if ``hbase_int32`` is set.
    """
    job = StreamJob(spark, source, run)
    monitor_id = substring_index(text.utf8_or_null(col("msg_value")), "\t", 1)
    appended_ms = unix_millis("appended_at")
    records_df = read_topic_stream(job, topic).select(
        *RECORD_ID, "appended_at", monitor_id.alias("row_key")
    )

    def process_batch(batch_df: DataFrame, state: BatchState) -> DataFrame:
        return cumulative_counts(
            deduplicate_records(batch_df, state),
            "row_key",
            appended_ms,
            "1 minute",
            state,
        ).select(
            "row_key",
            lit("count").alias("col_family"),
            minute_key(timestamp_millis(WINDOW_START_COL)).alias("qualifier"),
            col("n_so_far").alias("running_total"),
        )

    if hbase_host:
        encode = as_int32 if hbase_int32 else as_text
        sink = WideColumnSink(
            partial(connect_to_hbase, hbase_host),
            hbase_table,
            "running_total",
            encode=encode,
        )
    else:
        sink = job.keyed_table(CELL_KEY)
    job.process(records_df.where(col("row_key") != ""), process_batch, sink=sink)
    return None if hbase_host else sink.read()


def monitor_window_flow(
    spark: SparkSession, source: Source, run: Run = Run(), *, size: str = "10 seconds"
) -> DataFrame:
    """Count the vehicles at each monitor in tumbling arrival-time windows."""
    job = StreamJob(spark, source, run)
    passes_df = read_pass_stream(job, "arrived_at", "monitor_id")
    return aggregate_by_arrival_window(
        job, passes_df, TimeWindows(size), ["monitor_id"], {"flow": measures.count()}
    ).output()


def live_event_time_flow(
    spark: SparkSession,
    source: Source,
    run: Run = Run(),
    *,
    size: str = "10 seconds",
    delay: str = "3 seconds",
) -> DataFrame:
    """Count the vehicles at each monitor in tumbling event-time windows, using Spark's native watermark.

    The watermark only advances between batches, so a pass more than ``delay`` late may still be counted.
    """
    job = StreamJob(spark, source, run)
    passes_df = job.watermarked(
        read_pass_stream(job, "event_time", "monitor_id"), "event_time", delay
    )
    return job.append(_count_flow_per_window(passes_df, "event_time", size))


def wall_clock_window_flow(
    spark: SparkSession, source: Source, run: Run = Run(), *, size: str = "10 seconds"
) -> DataFrame:
    """Count the vehicles at each monitor in processing-time windows, for feeds without timestamps.

    The current window is upserted, so its count is available even if the feed goes idle.
    """
    job = StreamJob(spark, source, run)
    passes_df = with_row_time(
        read_pass_stream(job, "monitor_id"), "processing", "0 seconds"
    )
    return job.upsert(
        _count_flow_per_window(passes_df, "row_time", size),
        [WINDOW_START_COL, "monitor_id"],
    )


def time_domain_stamps(
    spark: SparkSession,
    source: Source,
    run: Run = Run(),
    *,
    domain: str = "event",
    delay: str = "3 seconds",
    view: str = "timed_passes",
) -> DataFrame:
    """Emit the event, ingestion and processing timestamps of each pass.

    For downstream windowing, also register the stream as the temp view ``view``, with ``row_time`` from ``domain``.
    """
    job = StreamJob(spark, source, run)
    with_row_time(
        job.read(feeds.TRAFFIC_PASSES), domain, delay
    ).createOrReplaceTempView(view)
    timestamp_cols = (
        unix_millis(column).alias(f"{name}_ms")
        for name, column in _TIME_COLUMNS.items()
    )
    return job.append(spark.table(view).select("seq", *timestamp_cols))


def busiest_monitors(
    spark: SparkSession,
    source: Source,
    run: Run = Run(),
    *,
    size: str = "30 minutes",
    slide: str = "10 seconds",
    top: int = 10,
) -> DataFrame:
    """Rank the ``top`` monitors by vehicle count in each sliding arrival-time window."""
    job = StreamJob(spark, source, run)
    windows = TimeWindows(size, slide)

    def process_batch(passes_df: DataFrame, state: BatchState) -> DataFrame:
        flows_df = windows.sums(
            windows.assign(passes_df, arrival_ms()), ["monitor_id"], carry=state
        )
        ranked_df = top_per_group(
            flows_df, [WINDOW_START_COL], [desc("n"), asc("monitor_id")], top
        )
        return ranked_df.select(
            WINDOW_START_COL,
            END,
            col(RANK).alias("flow_rank"),
            "monitor_id",
            col("n").alias("flow"),
        )

    return job.process(
        read_pass_stream(job, "arrived_at", "monitor_id"),
        process_batch,
        clock=arrival_ms(),
    ).output()


def rolling_year_flow(
    spark: SparkSession,
    source: Source,
    *,
    tick: str = "10 seconds",
    length: str = "365 days",
) -> DataFrame:
    """Return the network-wide vehicle count per event-time ``tick``, with a rolling total over ``length``."""
    passes_df = read_pass_table(spark, source, "event_time")
    counts_df = rolling_counts(passes_df, unix_millis("event_time"), tick, length)
    return counts_df.toDF("tick_end_ms", "tick_flow", "year_flow")


def approx_distinct_cars(
    spark: SparkSession,
    source: Source,
    run: Run = Run(),
    *,
    final_after: str | None = None,
) -> DataFrame:
    """Estimate distinct cars per monitor and hour, storing a HyperLogLog sketch instead of the plates.

    Late passes always count unless ``final_after`` sets a watermark delay, after which an hour's sketch is evicted.
    """
    job = StreamJob(spark, source, run)
    passes_df = read_pass_stream(job, "arrived_at", "monitor_id", "car_id")
    if final_after is not None:
        passes_df = passes_df.withWatermark("arrived_at", final_after)
    # Hash the plates first because the sketch ignores empty strings.
    approx_cars = hll_sketch_estimate(hll_sketch_agg(xxhash64("car_id"), _SKETCH_BITS))
    hourly_df = aggregate_by_window(
        passes_df,
        "arrived_at",
        "1 hour",
        None,
        ["monitor_id"],
        n_passes=count("*"),
        approx_cars=approx_cars,
    )
    estimates_df = hourly_df.select(
        "monitor_id",
        col(WINDOW_START_COL).alias("hour_start_ms"),
        "n_passes",
        "approx_cars",
    )
    return job.upsert(estimates_df, ["monitor_id", "hour_start_ms"])


def with_row_time(passes_df: DataFrame, domain: str, delay: str) -> DataFrame:
    """Add ``processed_at``, and a watermarked ``row_time`` that is event, ingestion or processing time."""
    if domain not in _TIME_COLUMNS:
        raise ValueError(
            f"the time domain must be one of {list(_TIME_COLUMNS)}, got {domain!r}"
        )
    timestamped_df = passes_df.withColumn("processed_at", current_timestamp())
    return timestamped_df.withColumn(
        "row_time", col(_TIME_COLUMNS[domain])
    ).withWatermark("row_time", delay)


def _count_flow_per_window(passes_df: DataFrame, time_col: str, size: str) -> DataFrame:
    return aggregate_by_window(
        passes_df, time_col, size, None, ["monitor_id"], flow=count("*")
    )
