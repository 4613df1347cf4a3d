"""Read and deduplicate Kafka topic records."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from kerbstream.streaming.carry import FULL_TABLE_STATE, BatchState

RECORD_ID = ["partition_no", "offset_no"]


def subscribe_to_kafka(
    spark: SparkSession,
    url: str,
    start: str = "earliest",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stream ``kafka://<servers>/<topic>`` as the ``topic_records`` feed. Requires the Spark Kafka connector."""
    servers, _, topic = url.removeprefix("kafka://").partition("/")
    if not servers or not topic:
        raise ValueError(f"expected kafka://<servers>/<topic>, got {url!r}")
    base_options = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": start,
    }
    return from_kafka_columns(
        spark.readStream.format("kafka")
        .options(**base_options, **(options or {}))
        .load()
    )


def from_kafka_columns(records_df: DataFrame) -> DataFrame:
    """Map Spark's Kafka source columns to the ``topic_records`` schema."""
    return records_df.select(
        col("offset").alias("offset_no"),
        "topic",
        col("partition").cast("bigint").alias("partition_no"),
        col("timestamp").alias("appended_at"),
        col("key").alias("msg_key"),
        col("value").alias("msg_value"),
    )


def get_max_offsets(records_df: DataFrame) -> DataFrame:
    """Return the maximum ``offset_no`` per ``partition_no`` for a single topic."""
    return records_df.groupBy("partition_no").agg(F.max("offset_no").alias("offset_no"))


def filter_after_offsets(records_df: DataFrame, max_offsets_df: DataFrame) -> DataFrame:
    """Keep records after the offsets from :func:`get_max_offsets`, plus all records from unlisted partitions."""
    return _join_on_max_offsets(records_df, max_offsets_df, "anti")


def deduplicate_records(
    records_df: DataFrame, state: BatchState = FULL_TABLE_STATE
) -> DataFrame:
    """Deduplicate a single topic's records within and across batches.

    Partitions are consumed in order, so the saved max offsets almost always show that every record
    is new. Only records at or below those offsets are looked up in the record ID history.
    """
    deduped_df = records_df.distinct()
    max_offsets_df = state.load("positions")
    if max_offsets_df is not None:
        possible_duplicates_df = _join_on_max_offsets(
            records_df, max_offsets_df, "semi"
        )
        if not possible_duplicates_df.isEmpty():
            deduped_df = deduped_df.join(
                state.history("record-ids", RECORD_ID, possible_duplicates_df),
                RECORD_ID,
                "anti",
            )
    deduped_df = state.cache_for_saving(deduped_df)
    state.save(
        "positions",
        get_max_offsets(state.resume("positions", deduped_df.select(*RECORD_ID))),
    )
    state.extend("record-ids", RECORD_ID, deduped_df.select(*RECORD_ID))
    return deduped_df


def _join_on_max_offsets(
    records_df: DataFrame, max_offsets_df: DataFrame, how: str
) -> DataFrame:
    # Safe to broadcast: there is one row per topic partition, regardless of record count.
    broadcast_offsets_df = broadcast(max_offsets_df.toDF("_partition", "_end"))
    join_condition = (col("partition_no") == col("_partition")) & (
        col("offset_no") <= col("_end")
    )
    return records_df.join(broadcast_offsets_df, join_condition, how)
