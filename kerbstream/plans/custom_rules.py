"""Jobs that apply user-defined rules to vehicle passes. Each job provides a default rule."""

from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from kerbstream.operators import measures
from kerbstream.operators.accumulators import (
    Accumulator,
    ColumnAccumulator,
    ColumnFold,
    accumulate,
    aggregate,
    fold,
)
from kerbstream.operators.table_functions import TableFunction, apply_to_windows
from kerbstream.operators.tasks import iterate
from kerbstream.operators.time_windows import TimeWindows
from kerbstream.plans.inputs import arrival_ms, read_pass_stream, read_pass_table
from kerbstream.sources import feeds
from kerbstream.sources.feeds import Source
from kerbstream.streaming.carry import BatchState
from kerbstream.streaming.job import Run, StreamJob

COUNT_SUM_AND_MEAN = ColumnAccumulator(
    parts=lambda speed: {"n": measures.count(), "total": measures.total(speed)},
    result=lambda n, total: [
        n.alias("n_passes"),
        total.alias("speed_sum"),
        (total / n).alias("avg_speed"),
    ],
)

MEAN = ColumnAccumulator(
    COUNT_SUM_AND_MEAN.parts, lambda n, total: [(total / n).alias("running_avg")]
)

CONCAT_AND_SUM = ColumnFold(
    lambda a, b: struct(
        concat_ws(",", a.monitors, b.monitors), a.speed_sum + b.speed_sum
    )
)


def _count_and_median(
    monitor: Column, start_ms: Column, end_ms: Column, passes: Column
) -> Column:
    n_passes = F.aggregate(passes["n"], lit(0).cast("bigint"), lambda acc, n: acc + n)
    speed_counts = sort_array(
        transform(
            passes, lambda row: struct(row["speed"].alias("speed"), row["n"].alias("n"))
        )
    )

    def get_speed_at_rank(rank: Column) -> Column:
        def accumulate_until_rank(acc: Column, entry: Column) -> Column:
            next_acc = entry.withField("n", acc["n"] + entry["n"])
            return when(acc["n"] >= rank, acc).otherwise(next_acc)

        return F.aggregate(
            F.slice(speed_counts, 2, F.size(speed_counts)),
            speed_counts[0],
            accumulate_until_rank,
        )["speed"].cast("double")

    return array(
        struct(
            n_passes,
            (get_speed_at_rank(n_passes / 2) + get_speed_at_rank((n_passes + 1) / 2))
            / 2,
        )
    )


COUNT_AND_MEDIAN = TableFunction(
    "n_passes bigint, median_speed double", _count_and_median
)


def _count_down(rows: pa.RecordBatch) -> pa.RecordBatch:
    value = rows["final_value"].to_numpy()
    n_steps = rows["n_steps"].to_numpy()
    return pa.record_batch(
        [rows["seq"], rows["start_value"], value - (value > 0), n_steps + 1],
        schema=rows.schema,
    )


def _is_positive(rows: pa.RecordBatch) -> pa.BooleanArray:
    return pc.greater(rows["final_value"], 0)


def monitor_custom_aggregate(
    spark: SparkSession,
    source: Source,
    *,
    rules: ColumnAccumulator | Accumulator = COUNT_SUM_AND_MEAN,
) -> DataFrame:
    """Aggregate speeds per monitor with a user-defined accumulator (default: count, sum and mean)."""
    return aggregate(
        read_pass_table(spark, source, "monitor_id", "speed"),
        "monitor_id",
        "speed",
        rules,
    )


def car_running_accumulator(
    spark: SparkSession,
    source: Source,
    run: Run = Run(),
    *,
    rules: ColumnAccumulator | Accumulator = MEAN,
) -> DataFrame:
    """Emit a user-defined running aggregate of each car's speed at every pass (default: running mean)."""
    job = StreamJob(spark, source, run)

    def process_batch(passes: DataFrame, state: BatchState) -> DataFrame:
        return accumulate(passes, "car_id", "seq", "speed", rules, state)

    return job.process(
        read_pass_stream(job, "seq", "car_id", "speed"), process_batch, ordered_by="seq"
    ).output()


def car_ordered_fold(
    spark: SparkSession,
    source: Source,
    *,
    rule: ColumnFold | Callable[[tuple, tuple], tuple] = CONCAT_AND_SUM,
    associative: bool = False,
) -> DataFrame:
    """Fold each car's ``(monitor, speed)`` pairs in arrival order (default: concatenate IDs and sum speeds).

    A Python rule is parallelized across tasks only if it is declared ``associative``.
    """
    pairs = read_pass_table(
        spark, source, "seq", "car_id", "monitor_id", "speed"
    ).select(
        "seq",
        "car_id",
        col("monitor_id").alias("monitors"),
        col("speed").cast("bigint").alias("speed_sum"),
    )
    return fold(pairs, "car_id", "seq", rule, associative=associative)


def window_apply_median(
    spark: SparkSession,
    source: Source,
    run: Run = Run(),
    *,
    size: str = "10 seconds",
    function: TableFunction = COUNT_AND_MEDIAN,
    columns: tuple[str, ...] = ("speed",),
) -> DataFrame:
    """Apply a table function to ``columns`` per monitor and tumbling window (default: count and median speed)."""
    job = StreamJob(spark, source, run)
    windows = TimeWindows(size)

    def process_batch(passes: DataFrame, state: BatchState) -> DataFrame:
        spans = windows.assign(passes, arrival_ms())
        return apply_to_windows(spans, windows, "monitor_id", columns, function, state)

    valid_passes = job.read(feeds.TRAFFIC_PASSES).where(
        "monitor_id IS NOT NULL AND speed IS NOT NULL"
    )
    passes = valid_passes.select(*dict.fromkeys(["arrived_at", "monitor_id", *columns]))
    return job.process(passes, process_batch, clock=arrival_ms()).output()


def countdown_iteration(
    spark: SparkSession,
    source: Source,
    run: Run = Run(),
    *,
    step: Callable[[pa.RecordBatch], pa.RecordBatch] = _count_down,
    goes_again: Callable[[pa.RecordBatch], pa.BooleanArray] = _is_positive,
) -> DataFrame:
    """Apply ``step`` to each pass's speed, repeating while ``goes_again`` is true (default: count down to 0)."""
    job = StreamJob(spark, source, run)
    initial_values = read_pass_stream(job, "seq", "speed").select(
        "seq", "speed", "speed", lit(0)
    )
    return job.append(
        iterate(
            initial_values.toDF("seq", "start_value", "final_value", "n_steps"),
            step,
            goes_again,
        )
    )
