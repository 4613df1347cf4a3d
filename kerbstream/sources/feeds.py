"""Input feed definitions, their schemas, and batch and streaming readers."""

from collections.abc import Mapping
from dataclasses import dataclass
from os import PathLike

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from kerbstream.sources.files import build_file_stream_reader
from kerbstream.storage import SharedPath

# Either a directory containing ``<feed name>.parquet`` (a file or a directory) for each feed, or a
# mapping from feed name to a Parquet path or a DataFrame, such as a Kafka subscription.
Source = str | PathLike | Mapping[str, str | PathLike | DataFrame]


@dataclass(frozen=True)
class Feed:
    """A named input dataset. Its ``seq`` column, if present, is unique and defines arrival order."""

    name: str
    schema: str

    @property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names


TRAFFIC_PASSES = Feed(
    "traffic_passes",
    "seq bigint, arrived_at timestamp, monitor_id string, car_id string, event_time timestamp, speed int",
)
TRAFFIC_RAW = Feed("traffic_raw", "seq bigint, file_name string, line string")
TOPIC_RECORDS = Feed(
    "topic_records",
    "offset_no bigint, topic string, partition_no bigint, appended_at timestamp,"
    " msg_key binary, msg_value binary",
)
CAR_OWNERS = Feed(
    "car_owners", "seq bigint, loaded_at timestamp, car_id string, owner_name string"
)
CITY_SNAPSHOTS = Feed(
    "city_snapshots", "seq bigint, loaded_at timestamp, monitor_id string, city string"
)
WIDE_CELLS = Feed(
    "wide_cells",
    "row_key string, col_family string, qualifier string, cell_ts bigint, cell_value string",
)
TEXT_LINES = Feed(
    "text_lines", "seq bigint, arrived_at timestamp, feed string, line string"
)
TIMED_LINES = Feed("timed_lines", "seq bigint, line string")
CALL_LINES = Feed("call_lines", "seq bigint, line string")
ORDER_LINES = Feed("order_lines", "seq bigint, line string")
SCORE_LINES = Feed("score_lines", "seq bigint, line string")
LOGIN_EVENTS = Feed(
    "login_events",
    "login_id bigint, username string, login_type string, login_time bigint",
)
DOCUMENTS = Feed("documents", "text string")


def read_table(spark: SparkSession, source: Source, feed: Feed) -> DataFrame:
    """Read the feed's current contents as a batch DataFrame."""
    feed_source = _resolve_feed_source(source, feed)
    if isinstance(feed_source, DataFrame):
        return feed_source.to(StructType.fromDDL(feed.schema))
    return spark.read.schema(feed.schema).parquet(feed_source).select(feed.columns)


def read_stream(
    spark: SparkSession, source: Source, feed: Feed, files_per_batch: int | None = None
) -> DataFrame:
    """Read the feed's existing and newly added files as a stream."""
    feed_source = _resolve_feed_source(source, feed)
    if isinstance(feed_source, DataFrame):
        return feed_source.to(StructType.fromDDL(feed.schema))
    path = SharedPath(spark, feed_source)
    if path.is_file():
        # The file stream source requires a directory or glob, so pass a single file as a glob.
        parent_dir, _, file_name = str(path).rpartition("/")
        feed_source = f"{parent_dir}/{{{file_name}}}"
    return (
        build_file_stream_reader(spark, files_per_batch)
        .schema(feed.schema)
        .parquet(feed_source)
        .select(feed.columns)
    )


def is_file_source(source: Source) -> bool:
    """Return whether every feed in the source is file-based."""
    return not isinstance(source, Mapping) or not any(
        isinstance(value, DataFrame) for value in source.values()
    )


def _resolve_feed_source(source: Source, feed: Feed) -> str | DataFrame:
    if not isinstance(source, Mapping):
        return f"{source}/{feed.name}.parquet"
    if feed.name not in source:
        raise ValueError(
            f"this job reads the feed {feed.name!r}, which the source doesn't name"
        )
    feed_source = source[feed.name]
    return feed_source if isinstance(feed_source, DataFrame) else str(feed_source)
