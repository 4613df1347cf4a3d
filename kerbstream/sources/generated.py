"""DataFrames generated from literal rows and numeric ranges."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_literal_df(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame with its rows embedded in the query plan, so reading it needs no Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def generate_range(
    spark: SparkSession, start: int, end: int, num_partitions: int | None = None
) -> DataFrame:
    """Generate the column ``n`` from ``start`` to ``end`` inclusive, in parallel."""
    return spark.range(start, end + 1, numPartitions=num_partitions).toDF("n")
