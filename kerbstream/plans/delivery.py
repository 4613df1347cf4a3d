"""Jobs that write the text feed and its word counts to file, database, topic and key-value sinks."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, when

from kerbstream.functions.times import hour_bucket
from kerbstream.plans.inputs import read_word_stream
from kerbstream.plans.words import count_words
from kerbstream.sinks.files import build_archive_writer
from kerbstream.sinks.jdbc import JdbcTable
from kerbstream.sinks.key_value import (
    HASH,
    PLAIN,
    FileKeyValueStore,
    KeyValueSink,
    RedisStore,
)
from kerbstream.sinks.topics import to_kafka_records, get_latest_per_key, open_topic
from kerbstream.sources import feeds
from kerbstream.sources.feeds import Source
from kerbstream.sources.files import read_partitioned_text
from kerbstream.streaming.job import MAIN, Run, StreamJob


def line_filter_and_suffix(
    spark: SparkSession,
    source: Source,
    run: Run = Run(),
    *,
    blocked: str = "abc",
    suffix: str = "-------",
) -> DataFrame:
    """Drop lines that contain ``blocked`` and append ``suffix`` to the rest."""
    job = StreamJob(spark, source, run)
    filtered_lines = job.read(feeds.TEXT_LINES).where(~col("line").contains(blocked))
    return job.append(
        filtered_lines.select("seq", concat("line", lit(suffix)).alias("marked_line"))
    )


def hourly_line_archive(
    spark: SparkSession, source: Source, run: Run = Run(), *, file_mib: int = 256
) -> DataFrame:
    """Archive the text feed as text files, partitioned by UTC arrival date and hour.

    Files roll over at the end of each batch, or before they would exceed ``file_mib``.
    """
    job = StreamJob(spark, source, run)
    lines = job.read(feeds.TEXT_LINES).select(
        "line", hour_bucket(col("arrived_at")).alias("hour_bucket")
    )
    archive_path = str(job.destination / MAIN)
    job.execute(
        build_archive_writer(lines, "hour_bucket", "line", file_mib * 2**20).option(
            "path", archive_path
        )
    )
    return read_partitioned_text(spark, archive_path, "hour_bucket", "string")


def word_count_table_upsert(
    spark: SparkSession,
    source: Source,
    run: Run = Run(),
    *,
    jdbc_url: str | None = None,
    jdbc_properties: Mapping[str, str] | None = None,
    table: str = "wc",
) -> DataFrame:
    """Upsert running word counts into a JDBC table or a keyed table at the job's destination.

    Each batch updates changed counts and inserts new words.
    """
    job = StreamJob(spark, source, run)
    sink = (
        JdbcTable(spark, jdbc_url, table, ["word"], jdbc_properties)
        if jdbc_url
        else job.keyed_table(["word"])
    )
    job.deliver(count_words(read_word_stream(job)), sink)
    return sink.read()


def word_count_to_topic(
    spark: SparkSession,
    source: Source,
    run: Run = Run(),
    *,
    topic: str = "wc",
    kafka_servers: str | None = None,
) -> DataFrame:
    """Publish updated counts to a topic, keyed by word, and return the latest message per key.

    Messages contain totals rather than increments, so duplicate delivery is safe.
    """
    job = StreamJob(spark, source, run)
    sink = open_topic(job.destination / MAIN, topic, kafka_servers)
    job.deliver(
        to_kafka_records(count_words(read_word_stream(job)), col("word"), col("n")),
        sink,
    )
    return get_latest_per_key(sink.read().select("key", "value", "offset")).select(
        col("key").cast("string").alias("msg_key"),
        col("value").cast("string").alias("msg_value"),
    )


def word_count_key_value_store(
    spark: SparkSession,
    source: Source,
    run: Run = Run(),
    *,
    redis_url: str | None = None,
    hash_name: str = "wc",
    layouts: Sequence[str] = (HASH, PLAIN),
) -> DataFrame | None:
    """Write running word counts to a key-value store as fields of one hash, as plain keys, or both.

    If ``redis_url`` is set, write the counts to Redis and return ``None``.
    """
    job = StreamJob(spark, source, run)
    store = (
        RedisStore(redis_url)
        if redis_url
        else FileKeyValueStore(job.destination / MAIN)
    )
    job.deliver(
        count_words(read_word_stream(job)), KeyValueSink(store, hash_name, layouts)
    )
    if redis_url:
        return None
    layout = when(col("hash_name").isNull(), PLAIN).otherwise(HASH)
    return store.read(spark).select(
        layout.alias("layout"),
        col("key").alias("word"),
        col("value").alias("stored_value"),
    )
