"""Ingest traffic data from camera exports, through the topic, into warehouse tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    current_timestamp,
    get,
    greatest,
    lit,
    rtrim,
    size,
    timestamp_millis,
    unix_millis,
    when,
)

from kerbstream.functions import text
from kerbstream.functions.times import minute_key
from kerbstream.operators import measures
from kerbstream.operators.records import (
    REJECT_REASON_COL,
    filter_valid_records,
    rejected,
)
from kerbstream.operators.routing import union_optional, union_tagged
from kerbstream.operators.running import with_running_aggregates
from kerbstream.plans import formats
from kerbstream.plans.enrichment import UNKNOWN_CITY, load_latest_city_lookup
from kerbstream.plans.inputs import read_topic_stream
from kerbstream.plans.speed import SPEED_LIMIT
from kerbstream.sinks.topics import to_kafka_records, get_header_text, open_topic
from kerbstream.sources import feeds
from kerbstream.sources.feeds import Source
from kerbstream.sources.files import stream_file_lines
from kerbstream.sources.generated import create_literal_df
from kerbstream.sources.line_store import LineStore
from kerbstream.sources.lines import number_lines, open_line_stream
from kerbstream.sources.segments import SegmentReader, stream_segments
from kerbstream.sources.topics import (
    RECORD_ID,
    filter_after_offsets,
    get_max_offsets,
    deduplicate_records,
)
from kerbstream.streaming.carry import BatchState
from kerbstream.streaming.job import MAIN, REJECTED, Run, StreamJob
from kerbstream.streaming.stateful import deduplicate_by_arrival


def traffic_feed_publish(
    spark: SparkSession,
    source: Source,
    run: Run = Run(),
    *,
    key: str = "1",
    topic: str = "traffic",
    kafka_servers: str | None = None,
) -> DataFrame:
    """Publish raw camera export lines as tab-separated messages of monitor, car, time and speed.

    Only the field count is checked; consumers validate the values. Lines with too few fields go to the
    ``rejected`` output. Each message's ``seq`` header identifies its source line.
    """
    job = StreamJob(spark, source, run)
    sink = open_topic(job.destination / MAIN, topic, kafka_servers)

    def process_batch(lines_df: DataFrame, _: BatchState) -> dict[str, DataFrame]:
        trimmed_df = lines_df.withColumn("filled", rtrim("line", lit(",")))
        parsed_df = formats.CAMERA_EXPORT_TEXT.parse(trimmed_df, "filled")
        message = concat_ws("\t", *formats.CAMERA_EXPORT_TEXT.fields)
        return {
            MAIN: to_kafka_records(
                filter_valid_records(parsed_df), lit(key), message, seq=col("seq")
            ),
            REJECTED: rejected(parsed_df, *lines_df.columns),
        }

    job.process(job.read(feeds.TRAFFIC_RAW), process_batch, sink=sink)
    return sink.read().select(
        get_header_text("seq").cast("bigint").alias("seq"),
        col("key").cast("string").alias("msg_key"),
        col("value").cast("string").alias("msg_value"),
    )


def topic_key_value_read(
    spark: SparkSession,
    source: Source,
    run: Run = Run(),
    *,
    topic: str = "traffic",
    start: str = "earliest",
    values_only: bool = False,
) -> DataFrame:
    """Deduplicate a topic's records and decode their keys and values as text.

    ``start="latest"`` skips records already in a file-backed feed when the job first starts. Later runs
    always resume from the checkpoint.
    """
    if start not in ("earliest", "latest"):
        raise ValueError(f"start must be 'earliest' or 'latest', got {start!r}")
    job = StreamJob(spark, source, run)
    records_df = read_topic_stream(job, topic).select(
        *RECORD_ID, "msg_key", "msg_value"
    )
    if start == "latest" and feeds.is_file_source(source):
        existing_df = feeds.read_table(spark, source, feeds.TOPIC_RECORDS).where(
            col("topic") == topic
        )
        records_df = filter_after_offsets(
            records_df, job.pin("start-positions", get_max_offsets(existing_df))
        )

    def process_batch(batch_df: DataFrame, state: BatchState) -> DataFrame:
        decoded_df = deduplicate_records(batch_df, state).select(
            *RECORD_ID,
            text.utf8_with_replacement(col("msg_key")).alias("key_text"),
            text.utf8_with_replacement(col("msg_value")).alias("value_text"),
        )
        return decoded_df.select("value_text") if values_only else decoded_df

    return job.process(records_df, process_batch).output()


def traffic_topic_ingest(
    spark: SparkSession, source: Source, run: Run = Run(), *, topic: str = "traffic"
) -> DataFrame:
    """Deduplicate the topic's traffic messages and load them into a typed table.

    Invalid records go to the ``rejected`` output with their raw bytes and reject reason.
    """
    job = StreamJob(spark, source, run)

    def process_batch(batch_df: DataFrame, state: BatchState) -> dict[str, DataFrame]:
        decoded_df = deduplicate_records(batch_df, state).withColumn(
            "line", text.utf8_or_null(col("msg_value"))
        )
        is_malformed = col("msg_value").isNotNull() & col("line").isNull()
        reject_reason = when(is_malformed, "not UTF-8").otherwise(
            col(REJECT_REASON_COL)
        )
        parsed_df = state.cache(
            formats.TRAFFIC_MESSAGE.parse(decoded_df)
            .withColumn(REJECT_REASON_COL, reject_reason)
            .drop("line")
        )
        event_ms = unix_millis("event_time").alias("event_ms")
        return {
            MAIN: filter_valid_records(parsed_df).select(
                *RECORD_ID, "monitor_id", "car_id", event_ms, "speed"
            ),
            REJECTED: rejected(parsed_df, *batch_df.columns),
        }

    return job.process(
        read_topic_stream(job, topic).select(*RECORD_ID, "msg_key", "msg_value"),
        process_batch,
    ).output()


def topic_pass_feed(
    spark: SparkSession, source: Source, run: Run = Run(), *, topic: str = "traffic"
) -> DataFrame:
    """Merge the topic's partitions into the sequenced ``traffic_passes`` feed that the traffic jobs read.

    Valid messages get sequence numbers in append order; ``traffic_topic_ingest`` retains the invalid
    ones. Messages are buffered for the run's arrival slack so they can be reordered. A message from a
    partition that lags further is numbered on receipt, and its ``arrived_at`` is set to the time the
    feed has already reached, so that ``arrived_at`` never decreases.
    """
    job = StreamJob(spark, source, run)
    appended_ms = unix_millis("appended_at")

    def process_batch(batch_df: DataFrame, state: BatchState) -> DataFrame:
        passes_df = filter_valid_records(
            formats.TRAFFIC_MESSAGE.parse(deduplicate_records(batch_df, state))
        ).drop("line")
        ready_df = state.cache(state.release("waiting", passes_df, appended_ms))
        numbered_df = with_running_aggregates(
            ready_df, [], ["appended_at", *RECORD_ID], {"seq": measures.count()}, state
        )
        arrived_at = greatest(
            "appended_at", timestamp_millis(lit(state.passed).cast("bigint"))
        )
        return numbered_df.select(
            "seq", arrived_at.alias("arrived_at"), *formats.TRAFFIC_MESSAGE.fields
        )

    line = text.utf8_or_null(col("msg_value")).alias("line")
    records_df = read_topic_stream(job, topic).select(*RECORD_ID, "appended_at", line)
    return job.process(records_df, process_batch, clock=appended_ms).output()


def watched_folder_ingest(
    spark: SparkSession, source: str, run: Run = Run()
) -> DataFrame:
    """Append the lines of each text file that lands in the ``source`` directory to a table, exactly once."""
    return StreamJob(spark, source, run).append(
        stream_file_lines(spark, source, run.files_per_batch).drop("position")
    )


def line_feed_capture(
    spark: SparkSession, source: str, run: Run = Run(), *, feed: str = "a"
) -> DataFrame:
    """Add sequence numbers and arrival timestamps to a live text stream, producing a feed for other jobs.

    ``source`` is a directory, ``kafka://<servers>/<topic>`` or ``socket://<host>:<port>``. The main
    output has the columns of all line-based feeds. Files within a batch are processed in name order.
    """
    lines_df = open_line_stream(spark, source, run.files_per_batch).withColumn(
        "arrived_at", current_timestamp()
    )

    def process_batch(batch_df: DataFrame, state: BatchState) -> DataFrame:
        return number_lines(batch_df, state).select(
            "seq", "arrived_at", lit(feed).alias("feed"), "file_name", "line"
        )

    return StreamJob(spark, source, run).process(lines_df, process_batch).output()


def segment_store_ingest(
    spark: SparkSession,
    source: str | SegmentReader,
    run: Run = Run(),
    *,
    partitions: int | None = None,
) -> DataFrame:
    """Append rows from an external store to a table, ingesting each segment once.

    ``source`` is a custom :class:`SegmentReader` or the location of a :class:`LineStore`.
    """
    reader = LineStore(source) if isinstance(source, str) else source
    job = StreamJob(spark, {}, run)
    return job.append(
        stream_segments(spark, reader, job.state_folder("listings"), partitions)
    )


def distinct_pass_stream(
    spark: SparkSession, source: Source, run: Run = Run()
) -> DataFrame:
    """Deduplicate passes, keeping the first occurrence regardless of how late a duplicate arrives."""
    job = StreamJob(spark, source, run)
    passes_df = job.read(feeds.TRAFFIC_PASSES).drop("arrived_at")
    event_ms = unix_millis("event_time").alias("event_ms")
    deduplicated_df = deduplicate_by_arrival(passes_df, "seq").select(
        "seq", "monitor_id", "car_id", event_ms, "speed"
    )
    return job.deliver(deduplicated_df).output()


def sighting_union(
    spark: SparkSession,
    source: Source,
    run: Run = Run(),
    *,
    topic: str = "traffic",
    extra_sightings: Sequence[tuple[str, str]] = (),
) -> DataFrame:
    """Union the sightings from the pass feed, the topic and ``extra_sightings``, keeping duplicates."""
    job = StreamJob(spark, source, run)
    fields = text.split_all(text.utf8_or_null(col("msg_value")), "\t")
    messages_df = (
        read_topic_stream(job, topic)
        .select(fields.alias("fields"))
        .where(size("fields") > 1)
    )
    extra_df = create_literal_df(
        spark, extra_sightings, "monitor_id string, car_id string"
    )
    inputs = {
        "passes": job.read(feeds.TRAFFIC_PASSES).select("monitor_id", "car_id"),
        "topic": messages_df.select(
            get("fields", 0).alias("monitor_id"), get("fields", 1).alias("car_id")
        ),
        "literal": job.stream_once("extra-sightings", extra_df),
    }
    return job.append(union_tagged(inputs, "origin"))


def speed_side_output(
    spark: SparkSession, source: Source, run: Run = Run(), *, limit: int = SPEED_LIMIT
) -> DataFrame:
    """Route raw speeds above ``limit`` to the ``main`` output and the rest, even if unparseable, to ``side``."""
    job = StreamJob(spark, source, run)
    speed_text = formats.CAMERA_EXPORT_TEXT.field("speed_text", col("line"))
    route = when(text.to_long(speed_text) > limit, MAIN).otherwise("side")
    readings_df = job.read(feeds.TRAFFIC_RAW).select(
        "seq", route.alias("route"), speed_text.alias("speed_text")
    )

    def process_batch(batch_df: DataFrame, _: BatchState) -> dict[str, DataFrame]:
        return {
            output_name: batch_df.where(col("route") == output_name)
            for output_name in (MAIN, "side")
        }

    job.process(readings_df, process_batch)
    return job.output(MAIN).unionByName(job.output("side"))


def city_minute_traffic(
    spark: SparkSession, source: Source, run: Run = Run(), *, limit: int = SPEED_LIMIT
) -> DataFrame:
    """Upsert pass, car and speeding counts and average speed per city and minute, from raw camera exports.

    Minutes affected by a batch are recomputed from their deduplicated passes, so reloading a file is
    idempotent. Invalid lines go to the ``rejected`` output.
    """
    job = StreamJob(spark, source, run)
    city_lookup = load_latest_city_lookup(spark, source, col("monitor_id"))
    sink = job.keyed_table(["city", "minute_key"])

    def process_batch(lines_df: DataFrame, state: BatchState) -> dict[str, DataFrame]:
        parsed_df = formats.CAMERA_EXPORT.parse(lines_df)
        minute = minute_key(col("event_time")).alias("minute_key")
        passes_df = state.cache_for_saving(
            filter_valid_records(parsed_df)
            .select(*formats.CAMERA_EXPORT.fields, minute)
            .distinct()
        )
        history_df = state.history("passes", ["minute_key"], passes_df)
        if history_df is not None:
            passes_df = state.cache_for_saving(passes_df.subtract(history_df))
        state.extend("passes", ["minute_key"], passes_df)
        minute_stats_df = (
            city_lookup.enrich(
                union_optional(passes_df, history_df),
                "monitor_id",
                "city",
                UNKNOWN_CITY,
            )
            .groupBy("city", "minute_key")
            .agg(
                count("*").alias("n_passes"),
                count_distinct("car_id").alias("n_cars"),
                avg("speed").alias("avg_speed"),
                count_if(col("speed") > limit).alias("n_overspeed"),
            )
        )
        return {MAIN: minute_stats_df, REJECTED: rejected(parsed_df, *lines_df.columns)}

    job.process(job.read(feeds.TRAFFIC_RAW), process_batch, sink=sink)
    return sink.read()
