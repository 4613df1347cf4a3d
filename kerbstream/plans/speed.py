"""Car speed aggregation, ranking and alerting jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    lit,
    percentile_approx,
    struct,
    unix_seconds,
)

from kerbstream.functions.times import floor_to_multiple, duration_to_ms
from kerbstream.operators import measures
from kerbstream.operators.count_windows import ROW_NO_COL, aggregate_count_windows
from kerbstream.operators.ranking import RANK, rank_in_windows
from kerbstream.operators.running import ordered_string_agg, with_running_aggregates
from kerbstream.operators.statistics import fit_linear_regressions
from kerbstream.operators.time_windows import END, WINDOW_START_COL, TimeWindows
from kerbstream.plans.inputs import (
    arrival_ms,
    read_pass_stream,
    read_pass_table,
    aggregate_by_arrival_window,
)
from kerbstream.sinks.tables import AppendTable, repeated_list_options
from kerbstream.sources import feeds
from kerbstream.sources.feeds import Source
from kerbstream.streaming.carry import FULL_TABLE_STATE, BatchState
from kerbstream.streaming.job import MAIN, Run, StreamJob

# Thresholds in km/h for speeding and for sudden acceleration (the speed increase between passes).
SPEED_LIMIT = 100
SPEED_JUMP_THRESHOLD = 30

_SIGHTING_COLUMNS = ("seq", "arrived_at", "car_id", "speed")


def car_sliding_avg_speed(
    spark: SparkSession,
    source: Source,
    run: Run = Run(),
    *,
    size: str = "30 minutes",
    slide: str = "10 seconds"
) -> DataFrame:
    """Compute each car's average speed in sliding arrival-time windows."""
    job = StreamJob(spark, source, run)
    windows = TimeWindows(size, slide)

    def process_batch(passes: DataFrame, state: BatchState) -> DataFrame:
        return sliding_avg_speed(passes, windows, state)

    return job.process(
        read_pass_stream(job, "arrived_at", "car_id", "speed"),
        process_batch,
        clock=arrival_ms(),
    ).output()


def car_window_avg_speed(
    spark: SparkSession, source: Source, run: Run = Run(), *, size: str = "10 seconds"
) -> DataFrame:
    """Compute each car's average speed in tumbling arrival-time windows."""
    job = StreamJob(spark, source, run)
    aggregations = {"n_passes": measures.count(), "speed_sum": measures.total("speed")}

    def compute_avg_speed(aggregated: DataFrame) -> DataFrame:
        return aggregated.withColumn(
            "avg_speed", col("speed_sum") / col("n_passes")
        ).drop("speed_sum")

    passes = read_pass_stream(job, "arrived_at", "car_id", "speed")
    return aggregate_by_arrival_window(
        job, passes, TimeWindows(size), ["car_id"], aggregations, compute_avg_speed
    ).output()


def window_speed_order(
    spark: SparkSession, source: Source, run: Run = Run(), *, size: str = "10 seconds"
) -> DataFrame:
    """Rank the passes in each tumbling window by ascending speed, breaking ties by arrival order."""
    job = StreamJob(spark, source, run)
    windows = TimeWindows(size)

    def process_batch(passes: DataFrame, state: BatchState) -> DataFrame:
        closed_window_passes = windows.expand(
            windows.closed(windows.assign(passes, arrival_ms()), state)
        )
        ranked = with_running_aggregates(
            closed_window_passes,
            [WINDOW_START_COL],
            ["speed", "seq"],
            {"speed_rank": measures.count()},
        )
        return ranked.select(
            "seq", WINDOW_START_COL, END, "car_id", "speed", "speed_rank"
        )

    return job.process(
        read_pass_stream(job, *_SIGHTING_COLUMNS), process_batch, clock=arrival_ms()
    ).output()


def sliding_speed_ranking(
    spark: SparkSession,
    source: Source,
    run: Run = Run(),
    *,
    size: str = "30 minutes",
    slide: str = "5 seconds"
) -> DataFrame:
    """Rank the passes in each sliding window by ascending speed, breaking ties by arrival order.

    The result has ``size / slide`` rows per pass. All are stored, using an encoding that compresses repeated values.
    """
    job = StreamJob(spark, source, run)
    windows = TimeWindows(size, slide)
    rankings = AppendTable(job.destination / MAIN, repeated_list_options("car_id"))

    def process_batch(passes: DataFrame, state: BatchState) -> DataFrame:
        closed_window_passes = state.cache(
            windows.closed(windows.assign(passes, arrival_ms()), state).drop(
                "arrived_at"
            )
        )
        ranked = rank_in_windows(
            closed_window_passes, windows, ["speed", "seq"], ["car_id", "speed"]
        )
        return ranked.withColumnRenamed(RANK, "speed_rank")

    job.process(
        read_pass_stream(job, *_SIGHTING_COLUMNS),
        process_batch,
        clock=arrival_ms(),
        sink=rankings,
    )
    return rankings.read()


def window_speed_extremes(
    spark: SparkSession, source: Source, run: Run = Run(), *, size: str = "10 seconds"
) -> DataFrame:
    """Return the slowest and fastest car in each tumbling window, with their speeds."""
    return sliding_speed_extremes(spark, source, run, size=size, slide=size)


def sliding_speed_extremes(
    spark: SparkSession,
    source: Source,
    run: Run = Run(),
    *,
    size: str = "30 minutes",
    slide: str = "5 seconds"
) -> DataFrame:
    """Return the slowest and fastest car in each sliding window, with their speeds.

    As in the window's ranking, ties go to the earliest arrival for slowest and the latest for fastest.
    """
    job = StreamJob(spark, source, run)
    speed_record = struct("speed", "seq", "car_id")
    aggregations = {
        "slowest": measures.least(speed_record),
        "fastest": measures.maximum(speed_record),
    }

    def flatten_extremes(aggregated: DataFrame) -> DataFrame:
        return aggregated.select(
            WINDOW_START_COL,
            END,
            col("slowest.car_id").alias("slowest_car"),
            col("slowest.speed").alias("min_speed"),
            col("fastest.car_id").alias("fastest_car"),
            col("fastest.speed").alias("max_speed"),
        )

    passes = read_pass_stream(job, *_SIGHTING_COLUMNS)
    return aggregate_by_arrival_window(
        job, passes, TimeWindows(size, slide), [], aggregations, flatten_extremes
    ).output()


def car_speed_jumps(
    spark: SparkSession,
    source: Source,
    run: Run = Run(),
    *,
    rise: int = SPEED_JUMP_THRESHOLD
) -> DataFrame:
    """Flag each pass where the car's speed has increased by more than ``rise`` since its previous pass."""
    job = StreamJob(spark, source, run)

    def process_batch(passes: DataFrame, state: BatchState) -> DataFrame:
        return flag_speed_jumps(passes, rise, state)

    return job.process(
        read_pass_stream(job, "seq", "car_id", "speed"), process_batch, ordered_by="seq"
    ).output()


def car_running_speed_sum(
    spark: SparkSession, source: Source, run: Run = Run()
) -> DataFrame:
    """Compute the running sum of each car's speeds, with one row per pass."""
    job = StreamJob(spark, source, run)

    def process_batch(passes: DataFrame, state: BatchState) -> DataFrame:
        return with_running_aggregates(
            passes, ["car_id"], ["seq"], {"speed_sum": measures.total("speed")}, state
        ).drop("speed")

    return job.process(
        read_pass_stream(job, "seq", "car_id", "speed"), process_batch, ordered_by="seq"
    ).output()


def overspeed_delayed_warnings(
    spark: SparkSession,
    source: Source,
    run: Run = Run(),
    *,
    limit: int = SPEED_LIMIT,
    delay: str = "2 seconds"
) -> DataFrame:
    """Emit a warning ``delay`` after a car is observed exceeding ``limit``.

    Each pending warning is a one-millisecond window that closes when the warning is due. Every pass
    advances the watermark, so the warning fires even if the car is not observed again.
    """
    job = StreamJob(spark, source, run)
    timer_windows = TimeWindows("1 millisecond")

    def process_batch(passes: DataFrame, state: BatchState) -> DataFrame:
        speeding = passes.where(col("car_id").isNotNull() & (col("speed") > limit))
        pending_warnings = timer_windows.assign(
            speeding, arrival_ms() + (duration_to_ms(delay) - 1)
        )
        due_warnings = timer_windows.aggregate(
            pending_warnings, ["car_id"], {"n": measures.count()}, state
        )
        return due_warnings.select("car_id", col(END).alias("warn_ms"))

    return job.process(
        job.read(feeds.TRAFFIC_PASSES).select(*_SIGHTING_COLUMNS),
        process_batch,
        clock=arrival_ms(),
    ).output()


def car_five_pass_avg_speed(
    spark: SparkSession, source: Source, run: Run = Run(), *, group_size: int = 5
) -> DataFrame:
    """Compute each car's average speed in tumbling count windows of ``group_size`` passes."""
    job = StreamJob(spark, source, run)
    aggregations = {"last_seq": F.max("seq"), "avg_speed": avg("speed")}

    def process_batch(passes: DataFrame, state: BatchState) -> DataFrame:
        groups = aggregate_count_windows(
            passes, ["car_id"], ["seq"], group_size, group_size, aggregations, state
        )
        return groups.select(
            "car_id", col("window_no").alias("group_no"), *aggregations
        )

    return job.process(
        read_pass_stream(job, "seq", "car_id", "speed"), process_batch, ordered_by="seq"
    ).output()


def five_pass_groups(
    spark: SparkSession, source: Source, run: Run = Run(), *, group_size: int = 5
) -> DataFrame:
    """Concatenate plates and sum speeds in global tumbling count windows of ``group_size`` passes, in arrival order."""
    job = StreamJob(spark, source, run)
    aggregations = {
        "car_ids": ordered_string_agg("car_id", [ROW_NO_COL], "|"),
        "speed_sum": F.sum("speed"),
    }

    def process_batch(passes: DataFrame, state: BatchState) -> DataFrame:
        groups = aggregate_count_windows(
            passes, [], ["seq"], group_size, group_size, aggregations, state
        )
        return groups.select(col("window_no").alias("group_no"), *aggregations)

    return job.process(
        read_pass_stream(job, "seq", "car_id", "speed"), process_batch, ordered_by="seq"
    ).output()


def approx_speed_percentiles(
    spark: SparkSession, source: Source, *, size: str = "30 minutes"
) -> DataFrame:
    """Estimate each monitor's median, 85th and 95th percentile speed per window, within 0.1% rank error."""
    percentiles = percentile_approx("speed", [0.5, 0.85, 0.95], 1000)
    return (
        read_pass_table(spark, source, "arrived_at", "monitor_id", "speed")
        .groupBy(
            floor_to_multiple(arrival_ms(), duration_to_ms(size)).alias(
                WINDOW_START_COL
            ),
            "monitor_id",
        )
        .agg(
            count("*").alias("n_passes"),
            *(
                percentiles[index].alias(name)
                for index, name in enumerate(["p50", "p85", "p95"])
            ),
        )
    )


def speed_flow_model(
    spark: SparkSession, source: Source, *, min_minutes: int = 10
) -> DataFrame:
    """Fit a linear regression of per-minute average speed on vehicle count for each monitor."""
    minute_stats = (
        read_pass_table(spark, source, "monitor_id", "event_time", "speed")
        .groupBy("monitor_id", floor_to_multiple(unix_seconds("event_time"), 60))
        .agg(count("*").alias("flow"), avg("speed").alias("avg_speed"))
    )
    regressions = fit_linear_regressions(
        minute_stats, ["monitor_id"], x="flow", y="avg_speed"
    )
    return regressions.withColumnRenamed("n_points", "n_minutes").where(
        col("n_minutes") >= min_minutes
    )


def sliding_avg_speed(
    passes: DataFrame, windows: TimeWindows, state: BatchState = FULL_TABLE_STATE
) -> DataFrame:
    """Return each car's ``n_passes`` and ``avg_speed`` per window, from a table or a micro-batch."""
    sums = windows.sums(
        windows.assign(passes, arrival_ms()), ["car_id"], ["speed"], state
    )
    return sums.select(
        WINDOW_START_COL,
        END,
        "car_id",
        col("n").alias("n_passes"),
        (col("speed") / col("n")).alias("avg_speed"),
    )


def flag_speed_jumps(
    passes: DataFrame,
    rise: int = SPEED_JUMP_THRESHOLD,
    state: BatchState = FULL_TABLE_STATE,
) -> DataFrame:
    """Add ``previous_speed`` and ``is_jump``. An increase from a speed of zero is not flagged."""
    with_previous_speed = with_running_aggregates(
        passes,
        ["car_id"],
        ["seq"],
        {"previous_speed": measures.latest("speed").before()},
        state,
    )
    previous_speed = col("previous_speed").cast("bigint")
    is_jump = (previous_speed != 0) & (col("speed") - previous_speed > rise)
    return with_previous_speed.withColumn("is_jump", coalesce(is_jump, lit(False)))
