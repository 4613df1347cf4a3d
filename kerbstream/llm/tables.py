"""Intermediate tables materialised in the directory shared by all executors."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from kerbstream.operators.lookups import (
    BROADCAST_BYTES,
    Materialiser,
    estimate_row_bytes,
)
from kerbstream.session import default_settings
from kerbstream.storage import SharedPath, scratch_path

# Once a table is written, its upstream shuffle files are never read again.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def store(rows: DataFrame) -> DataFrame:
    """Materialise ``rows`` as a Parquet table under the checkpoint directory, and read it back."""
    return _materialise_parquet(rows, scratch_path(rows.sparkSession))


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Materialiser]:
    """Yield a function like ``store`` whose tables are deleted when the context exits."""
    temp_dir = scratch_path(spark)
    try:
        yield lambda rows: _materialise_parquet(rows, temp_dir / uuid.uuid4().hex)
    finally:
        temp_dir.delete()


def broadcast_if_small(
    materialised_df: DataFrame, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Hint a broadcast join if the estimated size is small, else a sort-merge join, where AQE handles skewed keys."""
    size_bytes = materialised_df.agg(F.sum(estimate_row_bytes())).first()[0] or 0
    return (
        broadcast(materialised_df)
        if size_bytes < broadcast_bytes
        else materialised_df.hint("merge")
    )


def _materialise_parquet(rows: DataFrame, path: SharedPath) -> DataFrame:
    with default_settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        rows.write.parquet(str(path))
    return rows.sparkSession.read.schema(rows.schema).parquet(str(path))
