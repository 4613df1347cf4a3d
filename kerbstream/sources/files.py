"""Batch and streaming readers for text files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    get,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    struct,
    url_decode,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from kerbstream.functions import text, times
from kerbstream.operators.records import Field, RecordFormat

_PARSERS_BY_TYPE = {
    "string": (),
    "int": (text.to_int,),
    "bigint": (text.to_long,),
    "double": (text.to_double,),
    "timestamp": (times.parse_utc,),
}


def build_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    """Build a reader that accepts new files of any age. By default, Spark skips those a week older than the newest."""
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader
        if files_per_batch is None
        else reader.option("maxFilesPerTrigger", files_per_batch)
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a UTF-8 file or directory into a ``line`` column, splitting on LF or CRLF but not on a lone CR."""
    lines_df = spark.read.text(path, lineSep="\n")
    return lines_df.select(regexp_replace("value", r"\r\z", "").alias("line"))


def read_key_value_pairs(spark: SparkSession, path: str) -> DataFrame:
    """Parse ``key`` and ``value`` from lines with at least two tokens. ``place`` is a sort key for file order."""
    tokens = text.split_pieces(col("value"))
    sort_key = struct(col("_metadata.file_block_start"), monotonically_increasing_id())
    pairs_df = spark.read.text(path).select(get(tokens, 0), get(tokens, 1), sort_key)
    return pairs_df.toDF("key", "value", "place").dropna()


def read_partitioned_text(
    spark: SparkSession, path: str, partition_col: str, data_type: str
) -> DataFrame:
    """Read ``line`` and the Hive-style partition column from text files. The column is null if absent."""
    lines_df = spark.read.text(path)
    partition_value = (
        col(partition_col) if partition_col in lines_df.columns else lit(None)
    )
    return lines_df.select(
        partition_value.cast(data_type).alias(partition_col), col("value").alias("line")
    )


def stream_file_lines(
    spark: SparkSession, input_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream ``file_name``, ``line`` and ``position`` from every file that appears in ``input_dir``.

    ``position`` is the starting byte offset of the file split containing the line.
    Each file is read only once, so it must be added atomically: write it with a ``_`` or
    ``.`` prefix, which Spark ignores, and then rename it.
    """
    lines_df = (
        build_file_stream_reader(spark, files_per_batch)
        .text(input_dir)
        .select(_file_name(), "value", "_metadata.file_block_start")
    )
    return lines_df.toDF("file_name", "line", "position")


def delimited_format(schema: str, separator: str) -> RecordFormat:
    """Build a delimited record format using the field order, names and types of the DDL ``schema``."""
    fields = {}
    for position, column in enumerate(StructType.fromDDL(schema)):
        type_name = column.dataType.simpleString()
        if type_name not in _PARSERS_BY_TYPE:
            raise ValueError(
                f"column {column.name} is {type_name}, but must be one of {list(_PARSERS_BY_TYPE)}"
            )
        fields[column.name] = Field(position, *_PARSERS_BY_TYPE[type_name])
    return RecordFormat(separator, fields)


def _file_name() -> Column:
    # Spark reports a URI-encoded name in which "+" is literal. Escape it so it isn't decoded as a space.
    return url_decode(replace(col("_metadata.file_name"), lit("+"), lit("%2B")))
