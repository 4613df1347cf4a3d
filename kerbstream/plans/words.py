"""Batch and streaming word counts over documents and text feeds.

Lines are tokenised on single spaces and tokens are compared exactly. Empty tokens count as words,
except at the end of a line.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    array_size,
    arrays_zip,
    col,
    count,
    explode,
    lit,
)

from kerbstream.functions import text
from kerbstream.operators import measures
from kerbstream.operators.changelog import count_changelog
from kerbstream.operators.records import words
from kerbstream.operators.routing import connect, ensure_min_partitions
from kerbstream.operators.running import with_running_aggregates
from kerbstream.operators.statistics import find_frequent_items
from kerbstream.operators.table_functions import TableFunction
from kerbstream.plans.inputs import WORD_ORDER, read_word_stream
from kerbstream.sources import feeds
from kerbstream.sources.feeds import Source
from kerbstream.sources.files import read_lines
from kerbstream.streaming.carry import BatchState
from kerbstream.streaming.job import Run, StreamJob


def _trimmed_words(line: Column) -> Column:
    tokens = text.split_all(text.trim_controls(line), " ")
    return arrays_zip(tokens, array_repeat(lit(1), array_size(tokens)))


TRIMMED_WORDS = TableFunction("word string, n bigint", _trimmed_words)


def word_count_batch(
    spark: SparkSession, source: Source, *, text_files: bool = False
) -> DataFrame:
    """Count each word in the documents table or, if ``text_files`` is set, in the file or directory ``source``."""
    if text_files:
        lines = read_lines(spark, source)
    else:
        documents = ensure_min_partitions(
            feeds.read_table(spark, source, feeds.DOCUMENTS)
        )
        lines = documents.select(explode(text.lines_of(col("text"))).alias("line"))
    return count_words(words(lines))


def running_word_count(
    spark: SparkSession, source: Source, run: Run = Run()
) -> DataFrame:
    """Emit each word occurrence in the feed with that word's running count."""
    job = StreamJob(spark, source, run)
    return job.process(
        read_word_stream(job, "seq"), _add_running_count, ordered_by="seq"
    ).output()


def word_count_changelog(
    spark: SparkSession,
    source: Source,
    run: Run = Run(),
    *,
    additions_only: bool = False,
) -> DataFrame:
    """Emit the running word count as a changelog in which each update retracts the word's previous row."""
    job = StreamJob(spark, source, run)

    def process_batch(occurrences: DataFrame, carry: BatchState) -> DataFrame:
        changes = count_changelog(_add_running_count(occurrences, carry), "n").select(
            *WORD_ORDER, "is_add", "word", "n"
        )
        return changes.where("is_add") if additions_only else changes

    return job.process(
        read_word_stream(job, "seq"), process_batch, ordered_by="seq"
    ).output()


def restartable_word_count(
    spark: SparkSession, source: Source, run: Run = Run(), *, ignored_word: str = "asd"
) -> DataFrame:
    """Maintain streaming counts of all words except ``ignored_word``, resuming from the checkpoint on restart."""
    job = StreamJob(spark, source, run)
    return job.upsert(
        count_words(read_word_stream(job).where(col("word") != ignored_word)), ["word"]
    )


def table_function_word_count(
    spark: SparkSession,
    source: Source,
    run: Run = Run(),
    *,
    function: TableFunction = TRIMMED_WORDS,
    view: str = "lines",
) -> DataFrame:
    """Apply the table function to each line and sum the resulting ``(word, n)`` rows per word."""
    job = StreamJob(spark, source, run)
    job.read(feeds.TEXT_LINES).createOrReplaceTempView(view)
    counts = (
        spark.table(view)
        .select(function(col("line")))
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )
    return job.upsert(counts, ["word"])


def two_feed_word_counts(
    spark: SparkSession, source: Source, run: Run = Run()
) -> DataFrame:
    """Count words separately for feed ``a`` (side ``a``) and all other feeds (side ``b``)."""
    job = StreamJob(spark, source, run)
    streams_by_side = {
        "a": read_word_stream(job, "feed").where(col("feed") == "a"),
        "b": read_word_stream(job, "feed").where(col("feed") != "a"),
    }
    return job.upsert(
        count_words(connect(streams_by_side, "side"), "side"), ["side", "word"]
    )


def approx_frequent_words(
    spark: SparkSession,
    source: Source,
    *,
    rare_share: float = 0.001,
    frequent_share: float = 0.002,
) -> DataFrame:
    """Find the feed's most frequent words using a fixed-size sketch, regardless of vocabulary size."""
    occurrences = words(
        feeds.read_table(spark, source, feeds.TEXT_LINES).select("line")
    )
    return find_frequent_items(occurrences, "word", rare_share, frequent_share).toDF(
        "word", "approx_n", "total_words"
    )


def count_words(occurrences: DataFrame, *keys: str) -> DataFrame:
    """Count rows per ``keys`` and ``word`` as ``n``. Works on batch and streaming DataFrames."""
    return occurrences.groupBy(*keys, "word").agg(count("*").alias("n"))


def _add_running_count(occurrences: DataFrame, carry: BatchState) -> DataFrame:
    return with_running_aggregates(
        occurrences, ["word"], WORD_ORDER, {"n": measures.count()}, carry
    )
