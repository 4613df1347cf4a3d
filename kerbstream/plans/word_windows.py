"""Time, count and session window aggregations over the text feed."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_size,
    col,
    count,
    expr,
    max_by,
    timestamp_millis,
    unix_millis,
)

from kerbstream.functions import text
from kerbstream.functions.times import duration_to_ms
from kerbstream.operators import measures
from kerbstream.operators.count_windows import (
    LAST_ROW_NO_COL,
    ROW_NO_COL,
    aggregate_count_windows,
)
from kerbstream.operators.running import concat_in_order, ordered_string_agg
from kerbstream.operators.sessions import sessionise
from kerbstream.operators.time_windows import END, WINDOW_START_COL, TimeWindows
from kerbstream.plans.inputs import (
    WORD_ORDER,
    arrival_ms,
    aggregate_by_arrival_window,
    read_word_stream,
)
from kerbstream.sinks.jdbc import JdbcTable
from kerbstream.sinks.tables import Sink
from kerbstream.sources import feeds
from kerbstream.sources.feeds import Source
from kerbstream.streaming.carry import BatchState
from kerbstream.streaming.job import Run, StreamJob


def word_tumbling_count(
    spark: SparkSession,
    source: Source,
    run: Run = Run(),
    *,
    size: str = "5 seconds",
    jdbc_url: str | None = None,
    jdbc_properties: Mapping[str, str] | None = None,
    table: str = "word_windows",
) -> DataFrame:
    """Count each word per tumbling arrival-time window, writing to a JDBC table or the job's destination."""
    job = StreamJob(spark, source, run)
    if jdbc_url is None:
        return _count_per_window(job, TimeWindows(size)).output()
    target = JdbcTable(
        spark, jdbc_url, table, [WINDOW_START_COL, "word"], jdbc_properties
    )
    _count_per_window(job, TimeWindows(size), target)
    return target.read()


def word_sliding_count(
    spark: SparkSession,
    source: Source,
    run: Run = Run(),
    *,
    size: str = "10 seconds",
    slide: str = "5 seconds",
) -> DataFrame:
    """Count each word per sliding arrival-time window."""
    return _count_per_window(
        StreamJob(spark, source, run), TimeWindows(size, slide)
    ).output()


def word_uneven_sliding_count(
    spark: SparkSession, source: Source, run: Run = Run()
) -> DataFrame:
    """Count words in 10-second windows sliding every 3 seconds. Each occurrence falls in three or four windows."""
    return word_sliding_count(spark, source, run, size="10 seconds", slide="3 seconds")


def window_word_concat(
    spark: SparkSession,
    source: Source,
    run: Run = Run(),
    *,
    size: str = "10 seconds",
    separator: str = ",",
) -> DataFrame:
    """Concatenate the words of each tumbling window in arrival order, and include the word count."""
    concat_df = _concat_per_window(
        StreamJob(spark, source, run), size, text.split_pieces(col("line")), separator
    )
    return concat_df.toDF(WINDOW_START_COL, END, "n_words", "words")


def window_line_concat(
    spark: SparkSession,
    source: Source,
    run: Run = Run(),
    *,
    size: str = "10 seconds",
    separator: str = "",
) -> DataFrame:
    """Concatenate the unmodified lines of each tumbling window in arrival order."""
    concat_df = _concat_per_window(
        StreamJob(spark, source, run), size, array_compact(array("line")), separator
    )
    return concat_df.toDF(WINDOW_START_COL, END, "n_lines", "text")


def feed_sessions(
    spark: SparkSession, source: Source, run: Run = Run(), *, gap: str = "10 seconds"
) -> DataFrame:
    """Sessionise the whole text feed. Each session ends ``gap`` after its last line."""
    job = StreamJob(spark, source, run)
    arrivals = job.read(feeds.TEXT_LINES).select(
        timestamp_millis(arrival_ms()).alias("arrived_at")
    )

    def process_batch(lines: DataFrame, state: BatchState) -> DataFrame:
        return sessionise(
            lines, [], "arrived_at", gap, {"n_lines": measures.count()}, state
        ).select(
            unix_millis("first_time").alias("session_start_ms"),
            (unix_millis("last_time") + duration_to_ms(gap)).alias("session_end_ms"),
            "n_lines",
        )

    return job.process(arrivals, process_batch, clock=arrival_ms()).output()


def word_last_ten_sums(
    spark: SparkSession,
    source: Source,
    run: Run = Run(),
    *,
    value: str = "1",
    size: int = 10,
    slide: int = 2,
) -> DataFrame:
    """At every ``slide``-th occurrence of a word, sum ``value`` over its last ``size`` occurrences.

    ``value`` is a SQL expression over ``seq``, ``word_pos`` and ``word``.
    """
    job = StreamJob(spark, source, run)
    aggs = {
        "seq": F.max("seq"),
        "word_pos": max_by("word_pos", ROW_NO_COL),
        "window_sum": F.sum(expr(value)),
    }

    def process_batch(occurrences: DataFrame, state: BatchState) -> DataFrame:
        sums = aggregate_count_windows(
            occurrences, ["word"], WORD_ORDER, size, slide, aggs, state
        )
        return sums.select("word", col(LAST_ROW_NO_COL).alias("occurrence_no"), *aggs)

    return job.process(
        read_word_stream(job, "seq"), process_batch, ordered_by="seq"
    ).output()


def five_word_groups(
    spark: SparkSession, source: Source, run: Run = Run(), *, group_size: int = 5
) -> DataFrame:
    """Concatenate words in global tumbling count windows of ``group_size``, in arrival order and across lines."""
    job = StreamJob(spark, source, run)
    aggs = {
        "words": ordered_string_agg("word", [ROW_NO_COL], ","),
        "n_words": count("*"),
    }

    def process_batch(lines: DataFrame, state: BatchState) -> DataFrame:
        groups = aggregate_count_windows(
            lines, [], ["seq"], group_size, group_size, aggs, state, items="word"
        )
        return groups.select(col("window_no").alias("group_no"), *aggs)

    return job.process(
        _read_words_by_line(job), process_batch, ordered_by="seq"
    ).output()


def sliding_greatest_word(
    spark: SparkSession,
    source: Source,
    run: Run = Run(),
    *,
    size: int = 5,
    slide: int = 2,
) -> DataFrame:
    """Every ``slide`` words of the whole feed, emit the maximum of the last ``size`` words by UTF-16 order."""
    job = StreamJob(spark, source, run)
    aggs = {"greatest_word": max_by("word", text.utf16_sort_key(col("word")))}

    def process_batch(lines: DataFrame, state: BatchState) -> DataFrame:
        max_words = aggregate_count_windows(
            lines, [], ["seq"], size, slide, aggs, state, items="word"
        )
        return max_words.select(col(LAST_ROW_NO_COL).alias("word_no"), *aggs)

    return job.process(
        _read_words_by_line(job), process_batch, ordered_by="seq"
    ).output()


def _read_words_by_line(job: StreamJob) -> DataFrame:
    return job.read(feeds.TEXT_LINES).select(
        "seq", text.split_pieces(col("line")).alias("word")
    )


def _count_per_window(
    job: StreamJob, windows: TimeWindows, sink: Sink | None = None
) -> StreamJob:
    occurrences = read_word_stream(job, "arrived_at").drop("word_pos")
    return aggregate_by_arrival_window(
        job, occurrences, windows, ["word"], {"n": measures.count()}, sink=sink
    )


def _concat_per_window(
    job: StreamJob, size: str, tokens: Column, separator: str
) -> DataFrame:
    """Concatenate ``tokens`` per window. They are combined within each line first, so only lines are shuffled."""
    windows = TimeWindows(size)
    lines = job.read(feeds.TEXT_LINES).select(
        "seq",
        "arrived_at",
        array_size(tokens).alias("n"),
        array_join(tokens, separator).alias("text"),
    )

    def process_batch(df: DataFrame, state: BatchState) -> DataFrame:
        closed_df = windows.expand(
            windows.closed(windows.assign(df.where(col("n") > 0), arrival_ms()), state)
        )
        concat_df = concat_in_order(
            closed_df,
            [WINDOW_START_COL, END],
            ["seq"],
            "text",
            separator,
            {"n": measures.total("n")},
        )
        return concat_df.select(WINDOW_START_COL, END, "n", "text")

    return job.process(lines, process_batch, clock=arrival_ms()).output()
