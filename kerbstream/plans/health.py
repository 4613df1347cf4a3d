"""Data quality checks for the input feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, unix_millis

from kerbstream.operators import measures
from kerbstream.operators.records import REJECT_REASON_COL
from kerbstream.operators.routing import union_tagged
from kerbstream.operators.running import (
    with_running_aggregates,
    with_running_aggregates_by_group,
)
from kerbstream.operators.sessions import sessionise
from kerbstream.plans import formats
from kerbstream.plans.inputs import read_pass_table
from kerbstream.sources import feeds
from kerbstream.sources.feeds import Source
from kerbstream.storage import cut_lineage

_LINE_FORMATS = {
    feeds.TRAFFIC_RAW: formats.CAMERA_EXPORT,
    feeds.CALL_LINES: formats.CALL_RECORD,
    feeds.ORDER_LINES: formats.ORDER_EVENT,
    feeds.SCORE_LINES: formats.SCORE,
}


def monitor_silences(
    spark: SparkSession, source: Source, *, longer_than: str = "15 minutes"
) -> DataFrame:
    """List long inactivity gaps between a monitor's passes, where zero flow may indicate an outage.

    ``n_passes_before`` counts the passes since the previous gap, to distinguish busy roads from quiet ones.
    """
    passes_df = read_pass_table(spark, source, "monitor_id", "arrived_at")
    sessions_df = sessionise(
        passes_df, ["monitor_id"], "arrived_at", longer_than, {"n": measures.count()}
    )
    lag_measures = {
        "fell_silent": measures.latest("last_time").before(),
        "n_passes_before": measures.latest("n").before(),
    }
    return (
        with_running_aggregates_by_group(
            sessions_df, ["monitor_id"], ["first_time"], lag_measures
        )
        .where(col("fell_silent").isNotNull())
        .select(
            "monitor_id",
            unix_millis("fell_silent").alias("from_ms"),
            unix_millis("first_time").alias("until_ms"),
            "n_passes_before",
        )
    )


def topic_offset_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """List the missing offset ranges within each topic partition, for investigation or backfill."""
    partition_cols = ["topic", "partition_no"]
    offsets_df = (
        feeds.read_table(spark, source, feeds.TOPIC_RECORDS)
        .select(*partition_cols, "offset_no")
        .distinct()
    )
    expected_offset = {"first_missing": measures.maximum(col("offset_no") + 1).before()}
    return (
        with_running_aggregates(
            cut_lineage(offsets_df), partition_cols, ["offset_no"], expected_offset
        )
        .where(col("first_missing") < col("offset_no"))
        .select(
            *partition_cols,
            "first_missing",
            (col("offset_no") - 1).alias("last_missing")
        )
    )


def rejected_line_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Count each delimited feed's lines by reject reason (or ``valid``), with the first ``seq`` per group."""
    reasons_by_feed = {
        feed.name: record_format.parse(feeds.read_table(spark, source, feed)).select(
            "seq", REJECT_REASON_COL
        )
        for feed, record_format in _LINE_FORMATS.items()
    }
    return (
        union_tagged(reasons_by_feed, "feed")
        .groupBy("feed", coalesce(REJECT_REASON_COL, lit("valid")).alias("verdict"))
        .agg(count("*").alias("n_lines"), F.min("seq").alias("first_seq"))
    )
