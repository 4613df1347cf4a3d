"""Console sinks for previewing the branches of a stream."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from kerbstream.operators.routing import connect
from kerbstream.sinks.tables import Sink


@dataclass(frozen=True)
class ConsoleTeeSink:
    """Writes each batch to ``sink``, then prints its first rows under ``label``."""

    sink: Sink
    label: str
    rows_per_batch: int

    def write(self, df: DataFrame, batch_id: int) -> None:
        try:
            self.sink.write(df.persist(), batch_id)
            _show_batch(df, self.label, batch_id, self.rows_per_batch)
        finally:
            df.unpersist()


def build_console_writer(
    branches: Mapping[str, DataFrame], rows_per_batch: int = 20
) -> DataStreamWriter:
    """Return a writer that prints each branch's first rows per batch, under the branch's label.

    Spark's built-in console sink collects the entire batch just to print a few rows.
    """
    columns_by_label = {label: df.columns for label, df in branches.items()}

    def show_branches(df: DataFrame, batch_id: int) -> None:
        df.persist().count()
        try:
            for label, columns in columns_by_label.items():
                _show_batch(
                    df.where(df["_label"] == label).select(columns),
                    label,
                    batch_id,
                    rows_per_batch,
                )
        finally:
            df.unpersist()

    return (
        connect(branches, "_label")
        .writeStream.outputMode("update")
        .foreachBatch(show_branches)
    )


def _show_batch(df: DataFrame, label: str, batch_id: int, max_rows: int) -> None:
    print(f"{label}, batch {batch_id}:")
    df.show(max_rows, truncate=False)
