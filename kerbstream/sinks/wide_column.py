"""Wide-column sink that writes cells to an HBase table."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, lit, lpad, right, unhex

from kerbstream.sinks.clients import send_batches

CELL_KEY = ["row_key", "col_family", "qualifier"]

# HBase has no null. This sentinel is neither valid UTF-8 nor four bytes long, so it can't collide with a real value.
NULL_CELL = b"\xff"


def as_text(value: Column) -> Column:
    return value.cast("string").cast("binary")


def as_int32(value: Column) -> Column:
    """Encode a number as a big-endian 32-bit integer. Overflow raises an error."""
    return unhex(right(lpad(F.hex(value.cast("int")), 16, "0"), lit(8)))


@dataclass(frozen=True)
class WideColumnSink:
    """Writes each row's ``value`` (``NULL_CELL`` if null) to the cell identified by its ``CELL_KEY`` columns.

    ``connect`` returns a connection compatible with ``happybase.Connection``. If ``version`` is set,
    that column is the cell timestamp, and the store keeps the latest version regardless of write order.
    HBase's Thrift API accepts one timestamp per request, so each distinct version needs its own request.
    """

    connect: Callable[[], Any]
    table: str
    value: str
    version: str | None = None
    encode: Callable[[Column], Column] = as_text

    def write(self, df: DataFrame, batch_id: int) -> None:
        puts_df = df.select(
            col("row_key").cast("binary"),
            concat_ws(":", "col_family", "qualifier").cast("binary").alias("column"),
            coalesce(self.encode(col(self.value)), lit(NULL_CELL)).alias("value"),
            (col(self.version) if self.version else lit(None))
            .cast("bigint")
            .alias("version"),
        )
        send_batches(puts_df, self.connect, self._send)

    def _send(self, connection: Any, batch: pa.RecordBatch) -> None:
        table = connection.table(self.table)
        mutations = {}
        for row_key, column, value, version in zip(*batch.to_pydict().values()):
            if version not in mutations:
                mutations[version] = table.batch(timestamp=version)
            mutations[version].put(row_key, {column: value})
        for mutation in mutations.values():
            mutation.send()


def connect_to_hbase(host: str) -> Any:
    """Connect to HBase's Thrift gateway. Requires the ``happybase`` package on the executors."""
    try:
        import happybase
    except ImportError as error:
        raise RuntimeError(
            "writing to HBase needs the package 'happybase' on every executor"
        ) from error
    return happybase.Connection(host)
