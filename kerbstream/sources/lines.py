"""Stream text lines from a directory, Kafka topic or socket and assign global sequence numbers."""

from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, monotonically_increasing_id

from kerbstream.functions.text import utf8_with_replacement
from kerbstream.operators import measures
from kerbstream.operators.running import with_running_aggregates
from kerbstream.sources.files import stream_file_lines
from kerbstream.sources.topics import subscribe_to_kafka
from kerbstream.streaming.carry import BatchState

_COLUMNS = ("file_name", "line", "position")


def open_line_stream(
    spark: SparkSession, location: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream ``line`` from a directory, ``kafka://<servers>/<topic>`` or ``socket://<host>:<port>``.

    ``file_name`` identifies the source file, partition or socket, and ``position`` orders
    the splits or records within it. Socket sources can't be replayed after a failure.
    """
    url = urlsplit(location)
    if url.scheme == "kafka":
        return records_to_lines(subscribe_to_kafka(spark, location))
    if url.scheme == "socket":
        socket_df = spark.readStream.load(
            format="socket", host=url.hostname, port=url.port, numPartitions=1
        )
        return socket_df.select(lit(url.netloc), "value", lit(0).cast("bigint")).toDF(
            *_COLUMNS
        )
    return stream_file_lines(spark, location, files_per_batch)


def records_to_lines(records_df: DataFrame) -> DataFrame:
    """Decode topic record values as UTF-8 lines."""
    topic_partition = concat_ws("-", "topic", "partition_no")
    return records_df.select(
        topic_partition, utf8_with_replacement(col("msg_value")), "offset_no"
    ).toDF(*_COLUMNS)


def number_lines(lines_df: DataFrame, state: BatchState) -> DataFrame:
    """Replace ``position`` in an :func:`open_line_stream` batch with ``seq``, a 1-based line number across batches."""
    indexed_df = lines_df.withColumn("_read_no", monotonically_increasing_id())
    numbered_df = with_running_aggregates(
        indexed_df,
        [],
        ["file_name", "position", "_read_no"],
        {"seq": measures.count()},
        state,
    )
    return numbered_df.drop("position", "_read_no")
