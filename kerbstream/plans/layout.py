"""Jobs that split rows into branches and output partitions."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit, when

from kerbstream.operators.routing import Branches, union_tagged
from kerbstream.sinks.files import (
    PARTITION_COLUMN,
    format_as_tuple,
    export_hash_partitioned,
    export_round_robin,
    export_text,
)
from kerbstream.sources import feeds
from kerbstream.sources.feeds import Source
from kerbstream.storage import scratch_path


def _parity_tags(n: Column) -> Column:
    return array(when(n % 2 == 0, "first").otherwise("second"))


def split_numbers(
    numbers: DataFrame,
    tag_fn: Callable[[Column], Column] = _parity_tags,
    branches: Sequence[str] = ("first", "second"),
) -> DataFrame:
    """Tag each number ``n`` using ``tag_fn`` and return the union of the selected ``branches``.

    By default even numbers are tagged ``first`` and odd ones ``second``.
    """
    tagged = Branches(numbers, tag_fn(col("n")))
    return union_tagged(
        {tag: tagged.pick(tag) for tag in branches}, "branch_tag"
    ).select("n", "branch_tag")


def export_numbers(
    numbers: DataFrame,
    destination: str | None = None,
    partition_fn: Callable[[Column], Column] = lambda n: n,
    partitions: int = 4,
) -> DataFrame:
    """Write the numbers ``n`` as lines ``(n,1)``, one text file per partition, and read them back.

    Each number is assigned to partition ``partition_fn(n)`` modulo ``partitions``.
    """
    n = col("n")
    path = _resolve_destination(numbers.sparkSession, destination)
    return export_text(
        numbers, format_as_tuple(n, lit(1)), partition_fn(n), partitions, path
    )


def key_partitioned_export(
    spark: SparkSession,
    source: Source,
    destination: str | None = None,
    *,
    key: str = "monitor_id",
    partitions: int = 80,
) -> DataFrame:
    """Export the passes hash-partitioned by ``key`` and return each row's partition assignment."""
    passes = feeds.read_table(spark, source, feeds.TRAFFIC_PASSES)
    exported = export_hash_partitioned(
        passes, key, partitions, _resolve_destination(spark, destination)
    )
    return exported.select("seq", "monitor_id", PARTITION_COLUMN)


def rebalanced_export(
    spark: SparkSession,
    source: Source,
    destination: str | None = None,
    *,
    partitions: int = 4,
) -> DataFrame:
    """Export the passes round-robin into near-equal partitions and return each row's partition assignment."""
    passes = feeds.read_table(spark, source, feeds.TRAFFIC_PASSES)
    return export_round_robin(
        passes, partitions, _resolve_destination(spark, destination)
    ).select("seq", "monitor_id", PARTITION_COLUMN)


def _resolve_destination(spark: SparkSession, destination: str | None) -> str:
    return destination or str(scratch_path(spark))
