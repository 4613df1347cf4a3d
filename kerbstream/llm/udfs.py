"""Helpers for running Arrow UDFs over text in blocks of bounded size."""

import pickle
from collections.abc import Callable, Iterable, Iterator
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from kerbstream.llm import ragged
from kerbstream.session import register_pickle_by_value

# Intermediate arrays are tens of times larger than their block. A text over this limit gets its own block.
BLOCK_BYTES = 2 * 1024 * 1024

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_session(spark: SparkSession) -> None:
    """Ship this package's code with tasks and cap Arrow batches at about two blocks, unless a limit is already set.

    Spark's default suits narrow rows. With full documents, each task would hold several 64 MiB copies
    off-heap. The setting can't be restored afterwards because Spark only reads it when an action runs.
    """
    register_pickle_by_value()
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, BLOCK_BYTES * 15 // 8)


def text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    block_bytes: int = BLOCK_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF from a function that takes a block of texts and returns one value per text."""
    prepare_session(SparkSession.active())
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply_to_blocks(texts: pa.Array) -> pa.Array:
        results = [
            func(texts[block]).cast(arrow_type)
            for block in _text_block_slices(texts, block_bytes)
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    return arrow_udf(apply_to_blocks, return_type)


def map_blocks(
    docs_df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[dict[str, Any]]],
    schema: str,
) -> DataFrame:
    """Map each block of rows, sized by its ``text`` column, to zero or more batches given as dicts of columns."""
    prepare_session(docs_df.sparkSession)
    to_batch = make_batch_builder(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            yield from map(to_batch, func(block))
        # Release memory because the idle Python worker stays alive through stages where the JVM needs it.
        pa.default_memory_pool().release_unused()

    return docs_df.mapInArrow(process_partition, schema)


def iter_text_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into blocks based on the byte size of their ``text`` column."""
    return (
        batch[block]
        for batch in batches
        for block in _text_block_slices(batch["text"], BLOCK_BYTES)
    )


def make_batch_builder(schema: str) -> Callable[[dict[str, Any]], pa.RecordBatch]:
    """Return a function that builds a record batch cast to ``schema``, filling missing columns with nulls."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def to_batch(columns: dict[str, Any]) -> pa.RecordBatch:
        nulls = pa.nulls(len(next(iter(columns.values()))))
        return pa.record_batch(
            {name: columns.get(name, nulls) for name in arrow_schema.names}
        ).cast(arrow_schema)

    return to_batch


def share(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast an object of bounded size along with its code. Python workers cache it across tasks."""
    register_pickle_by_value()
    return spark.sparkContext.broadcast(_PickledPayload(cloudpickle.dumps(value)))


class _PickledPayload:
    """Unpickles as the object in ``payload``. A plain broadcast would pickle its class by reference, not by value."""

    def __init__(self, payload: bytes):
        self._payload = payload

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._payload,)


def _text_block_slices(texts: pa.Array, block_bytes: int) -> Iterator[slice]:
    return ragged.block_slices(
        pc.binary_length(texts).fill_null(0).to_numpy(), block_bytes
    )
