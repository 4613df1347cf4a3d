"""Changelogs for consumers that must retract a row before applying its replacement."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, lit, nullif, when


def as_changelog(
    updates_df: DataFrame, value_col: str, previous_value: Column
) -> DataFrame:
    """Expand each update into a retraction of ``previous_value``, if not null, and an addition of the new value.

    The new ``is_add`` column distinguishes the two. For a running aggregate, ``Measure.before()``
    provides the previous value.
    """
    is_add = col("is_add")
    return (
        updates_df.withColumn("is_add", explode(lit([False, True])))
        .where(is_add | previous_value.isNotNull())
        .withColumn(value_col, when(is_add, col(value_col)).otherwise(previous_value))
    )


def count_changelog(counts_df: DataFrame, count_col: str) -> DataFrame:
    """Build the changelog for a running count, where the previous value is always ``count_col`` minus one."""
    return as_changelog(counts_df, count_col, nullif(col(count_col) - 1, lit(0)))
