"""Running the caller's Python code inside tasks, over Arrow batches."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import closing
from itertools import batched
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kerbstream.session import register_pickle_by_value

_BATCH_ROWS = 10_000


def map_with_resource(
    rows: DataFrame,
    open_resource: Callable[[], Any],
    transform: Callable[[Any, pa.RecordBatch], pa.RecordBatch],
    schema: StructType | str,
) -> DataFrame:
    """Transform batches with a resource that each task opens once and closes, also on failure.

    ``pyspark.TaskContext.get()`` tells either function which task it runs in.
    """
    register_pickle_by_value()

    def run_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with closing(open_resource()) as resource:
            for batch in batches:
                yield transform(resource, batch)

    return rows.mapInArrow(run_task, schema)


def iterate(
    rows: DataFrame,
    step: Callable[[pa.RecordBatch], pa.RecordBatch],
    goes_again: Callable[[pa.RecordBatch], pa.BooleanArray],
) -> DataFrame:
    """Put every row through ``step`` once, and again for as long as ``goes_again`` holds for it.

    Rows don't depend on each other, so the loop runs inside each task, on whole columns, with no
    shuffle and no limit on the number of steps. A row for which the test is null leaves.
    """
    register_pickle_by_value()

    def run_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = []
            while batch.num_rows:
                batch = step(batch)
                again = goes_again(batch).fill_null(False)
                done.append(batch.filter(pc.invert(again)))
                batch = batch.filter(again)
            if done:
                yield pa.concat_batches(done)

    return rows.mapInArrow(run_task, rows.schema)


def map_tuples(
    rows: DataFrame,
    transform: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema: StructType,
) -> DataFrame:
    """Pass each task's rows through ``transform`` as a lazy stream of tuples, in constant memory."""
    register_pickle_by_value()
    arrow_schema = to_arrow_schema(schema)

    def run_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tuples = (
            row
            for batch in batches
            for row in zip(*map(_to_python_values, batch.columns))
        )
        for results in batched(transform(tuples), _BATCH_ROWS):
            yield pa.record_batch(list(zip(*results)), schema=arrow_schema)

    return rows.mapInArrow(run_task, schema)


def _to_python_values(column: pa.Array) -> list:
    is_number = pa.types.is_integer(column.type) or pa.types.is_floating(column.type)
    if pa.types.is_string(column.type) or (is_number and column.null_count == 0):
        # Several times faster than to_pylist, and the same for these types.
        return column.to_numpy(zero_copy_only=False).tolist()
    return column.to_pylist()
