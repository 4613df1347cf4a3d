"""Deduplication, repartitioning, tag-based routing and unions."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrays_overlap, col, lit, max_by, struct


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key according to ``order_by``, using partial aggregation before the shuffle."""
    non_key_cols = [name for name in df.columns if name not in keys]
    sort_key = struct(*order_by) if len(order_by) > 1 else col(order_by[0])
    latest_record = max_by(struct(*non_key_cols), sort_key).alias("_last")
    return (
        df.groupBy(*keys)
        .agg(latest_record)
        .select(*keys, "_last.*")
        .select(*df.columns)
    )


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a scan with fewer partitions than cores, ahead of expensive work. Larger scans are unchanged."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


class Branches:
    """Routes rows to consumers by tag. A row can have any number of tags.

    ``tags`` is an array of strings. Each branch is just a filter, so it is pushed down towards the source.
    """

    def __init__(self, df: DataFrame, tags: Column):
        self._rows = df
        self._tags = tags

    def pick(self, *tags: str) -> DataFrame:
        """Return the rows that have any of ``tags``."""
        return self._rows.where(arrays_overlap(self._tags, lit(list(tags))))


def union_tagged(inputs: Mapping[str, DataFrame], tag_col: str) -> DataFrame:
    """Union inputs with the same schema, keeping duplicates, with each input's name in ``tag_col``.

    Raises ``TypeError`` if columns or types differ, rather than letting Spark silently widen the types.
    """
    schemas = {name: dict(df.dtypes) for name, df in inputs.items()}
    first_schema, *other_schemas = schemas.values()
    if any(schema != first_schema for schema in other_schemas):
        raise TypeError(f"cannot merge inputs with different columns: {schemas}")
    return connect(inputs, tag_col)


def connect(inputs: Mapping[str, DataFrame], tag_col: str) -> DataFrame:
    """Union inputs whose schemas may differ, with each input's name in ``tag_col`` and null for missing columns."""
    return union_optional(
        *(df.select(lit(name).alias(tag_col), "*") for name, df in inputs.items())
    )


def union_optional(*inputs: DataFrame | None) -> DataFrame:
    """Union the inputs by name, skipping ``None`` and filling missing columns with null."""
    dfs = (df for df in inputs if df is not None)
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
