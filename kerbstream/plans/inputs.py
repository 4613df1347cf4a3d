"""Input readers and windowing helpers shared across jobs."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, unix_millis

from kerbstream.operators.measures import Measure
from kerbstream.operators.records import words
from kerbstream.operators.time_windows import TimeWindows
from kerbstream.sinks.tables import Sink
from kerbstream.sources import feeds
from kerbstream.sources.feeds import Source
from kerbstream.streaming.carry import BatchState
from kerbstream.streaming.job import StreamJob

WORD_ORDER = ["seq", "word_pos"]


def read_pass_stream(job: StreamJob, *columns: str) -> DataFrame:
    """Stream ``columns`` from the pass feed, dropping rows where any of them is null."""
    return _select_non_null(job.read(feeds.TRAFFIC_PASSES), columns)


def read_pass_table(spark: SparkSession, source: Source, *columns: str) -> DataFrame:
    """Read ``columns`` from the pass table, dropping rows where any of them is null."""
    return _select_non_null(
        feeds.read_table(spark, source, feeds.TRAFFIC_PASSES), columns
    )


def read_word_stream(job: StreamJob, *columns: str) -> DataFrame:
    """Stream the text feed tokenised into ``word_pos`` and ``word``, with ``columns`` from the source line."""
    return words(job.read(feeds.TEXT_LINES).select(*columns, "line"))


def read_topic_stream(job: StreamJob, topic: str, *, paced: bool = True) -> DataFrame:
    """Stream the records of one topic."""
    return (
        job.read(feeds.TOPIC_RECORDS, paced=paced)
        .where(col("topic") == topic)
        .drop("topic")
    )


def arrival_ms() -> Column:
    """Return when a row was received, in epoch milliseconds."""
    return unix_millis("arrived_at")


def aggregate_by_arrival_window(
    job: StreamJob,
    stream_df: DataFrame,
    windows: TimeWindows,
    keys: Sequence[str],
    measures: Mapping[str, Measure],
    post_process: Callable[[DataFrame], DataFrame] = lambda df: df,
    sink: Sink | None = None,
) -> StreamJob:
    """Aggregate ``measures`` per key and ``arrived_at`` window, emitting each window once when it closes."""

    def process_batch(batch_df: DataFrame, state: BatchState) -> DataFrame:
        return post_process(
            windows.aggregate(
                windows.assign(batch_df, arrival_ms()), keys, measures, state
            )
        )

    return job.process(stream_df, process_batch, clock=arrival_ms(), sink=sink)


def _select_non_null(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    # Unlike dropna, these predicates are pushed down to the Parquet scan.
    for name in columns:
        df = df.where(col(name).isNotNull())
    return df.select(*columns)
