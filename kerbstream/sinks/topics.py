"""Publish keyed messages to Kafka or a file-backed topic."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, lit, map_from_entries, struct

from kerbstream.operators.routing import get_latest_records
from kerbstream.sinks.tables import BATCH_ID, AppendTable
from kerbstream.storage import SharedPath


def to_kafka_records(
    df: DataFrame, key: Column, value: Column, **headers: Column
) -> DataFrame:
    """Encode rows as the UTF-8 ``key``, ``value`` and ``headers`` columns expected by Spark's Kafka sink."""
    header_pairs = array(
        *(struct(lit(name), _encode_utf8(header)) for name, header in headers.items())
    )
    return df.select(
        _encode_utf8(key).alias("key"),
        _encode_utf8(value).alias("value"),
        header_pairs.cast("array<struct<key:string,value:binary>>").alias("headers"),
    )


def get_header_text(name: str) -> Column:
    """Return the record header ``name`` as a string."""
    return map_from_entries("headers")[name].cast("string")


def get_latest_per_key(df: DataFrame) -> DataFrame:
    """Return the latest record for each key, by offset."""
    return get_latest_records(df, ["key"], ["offset"])


class FileTopic(AppendTable):
    """A topic backed by a shared directory. All records in a batch use the batch ID as their ``offset``."""

    def read(self) -> DataFrame:
        return self.read_batches().withColumnRenamed(BATCH_ID, "offset")


class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector.

    Delivery is at-least-once: a replayed batch is published again. Each batch completes before the
    next starts, so the latest record per key is still correct.
    """

    def __init__(
        self,
        spark: SparkSession,
        servers: str,
        topic: str,
        options: Mapping[str, str] | None = None,
    ):
        self._spark = spark
        self._topic = topic
        self._options = {"kafka.bootstrap.servers": servers, **(options or {})}

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.write.format("kafka").options(**self._options, topic=self._topic).mode(
            "append"
        ).save()

    def read(self) -> DataFrame:
        reader = self._spark.read.format("kafka")
        return reader.options(
            **self._options, subscribe=self._topic, includeHeaders=True
        ).load()


def open_topic(
    fallback_path: SharedPath, topic: str, kafka_servers: str | None
) -> FileTopic | KafkaTopic:
    """Return a Kafka topic if ``kafka_servers`` is set, otherwise a file-backed topic at ``fallback_path``."""
    return (
        KafkaTopic(fallback_path.spark, kafka_servers, topic)
        if kafka_servers
        else FileTopic(fallback_path)
    )


def _encode_utf8(value: Column) -> Column:
    return value.cast("string").cast("binary")
