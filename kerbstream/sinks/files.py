"""Partitioned file exports and text archives.

Each export partition is a ``partition_no=<n>`` directory. It may hold many files, so a low partition
count or a hot key doesn't limit write parallelism. Exports never overwrite an existing directory.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    format_string,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamWriter

from kerbstream.functions.text import is_single_line
from kerbstream.session import register_pickle_by_value, compute_task_count
from kerbstream.sources.files import read_partitioned_text

PARTITION_COLUMN = "partition_no"

_MAX_RECORD_BYTES = 8 * 2**20
_MAX_PENDING_BYTES = 64 * 2**20


def export_hash_partitioned(
    df: DataFrame, key: str, num_partitions: int, path: str
) -> DataFrame:
    """Write ``df`` as Parquet, hash-partitioned by ``key``, and read it back."""
    partitioned_df = df.withColumn(
        PARTITION_COLUMN, _partition_no(xxhash64(key), num_partitions)
    )
    # Range partitioning balances the load: each task gets a few small partitions or part of a large one.
    return _write_and_read_back(
        partitioned_df.repartitionByRange(
            compute_task_count(df.sparkSession), PARTITION_COLUMN, F.hash(*df.columns)
        ),
        path,
    )


def export_round_robin(df: DataFrame, num_partitions: int, path: str) -> DataFrame:
    """Write Parquet partitions of nearly equal size without a shuffle, and read them back.

    Each task assigns its rows round-robin, using its Spark partition ID as the starting offset.
    """
    row_index_in_task = monotonically_increasing_id().bitwiseAND(2**33 - 1)
    partition_expr = row_index_in_task + spark_partition_id()
    return _write_and_read_back(
        df.withColumn(PARTITION_COLUMN, _partition_no(partition_expr, num_partitions)),
        path,
    )


def export_text(
    df: DataFrame, line: Column, partition_expr: Column, num_partitions: int, path: str
) -> DataFrame:
    """Write ``line`` to one text file per partition (``partition_expr`` mod ``num_partitions``) and read it back."""
    partitioned_df = df.select(
        line.alias("line"),
        _partition_no(partition_expr, num_partitions).alias(PARTITION_COLUMN),
    )
    partitioned_df.repartitionById(num_partitions, PARTITION_COLUMN).write.partitionBy(
        PARTITION_COLUMN
    ).text(path)
    return read_partitioned_text(df.sparkSession, path, PARTITION_COLUMN, "int")


def format_as_tuple(*columns: Column) -> Column:
    """Format columns as the string ``(a,b)``."""
    return format_string("(" + ",".join(["%s"] * len(columns)) + ")", *columns)


def build_archive_writer(
    df: DataFrame, bucket_col: str, line_col: str, file_bytes: int
) -> DataStreamWriter:
    """Return a text file writer partitioned by ``bucket_col``. Values that aren't a single line are dropped.

    Files are committed with each batch. Spark readers use the sink's manifest, so they see each line
    exactly once and no partial files. The sink can only limit files by record count, so lines are packed
    into multi-line records, each sized to an equal fraction of ``file_bytes``. Lines are never split.
    """
    register_pickle_by_value()
    records_per_file = math.ceil(file_bytes / _MAX_RECORD_BYTES)
    valid_df = df.where(is_single_line(col(line_col))).select(
        make_valid_utf8(line_col).alias(line_col), bucket_col
    )
    records_df = valid_df.mapInArrow(
        partial(_join_lines, file_bytes // records_per_file), valid_df.schema
    )
    return (
        records_df.writeStream.format("text")
        .partitionBy(bucket_col)
        .option("maxRecordsPerFile", records_per_file)
    )


def _join_lines(
    record_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack each bucket's lines into records of up to ``record_bytes``, including the newline the sink appends."""
    buffers: dict[object, bytearray] = defaultdict(bytearray)

    def pop_record(bucket: object) -> pa.RecordBatch:
        buffer = buffers.pop(bucket)
        end = max(buffer.rfind(b"\n", 0, record_bytes), buffer.index(b"\n"))
        if end + 1 < len(buffer):
            buffers[bucket] = buffer[end + 1 :]
        return pa.record_batch([[bytes(buffer[:end])], [bucket]], schema=batch.schema)

    for batch in batches:
        line_col, bucket_col = batch.schema.names
        buckets, line_lists = (
            pa.table(batch)
            .group_by(bucket_col, use_threads=False)
            .aggregate([(line_col, "list")])
            .columns
        )
        for bucket, chunk in zip(
            buckets.to_pylist(),
            pc.binary_join(line_lists, "\n").cast(pa.binary()).to_pylist(),
        ):
            buffers[bucket] += chunk + b"\n"
            while len(buffers.get(bucket, b"")) > record_bytes:
                yield pop_record(bucket)
        while sum(map(len, buffers.values())) > _MAX_PENDING_BYTES:
            yield pop_record(next(iter(buffers)))
    while buffers:
        yield pop_record(next(iter(buffers)))


def _partition_no(partition_expr: Column, num_partitions: int) -> Column:
    if num_partitions < 1:
        raise ValueError("an export needs at least one partition")
    return pmod(partition_expr, lit(num_partitions)).cast("int")


def _write_and_read_back(df: DataFrame, path: str) -> DataFrame:
    df.write.partitionBy(PARTITION_COLUMN).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
