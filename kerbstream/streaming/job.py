"""Streaming job lifecycle: startup, restart from a checkpoint and completion."""

import logging
from collections.abc import Callable, Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass
from enum import StrEnum
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, timestamp_millis, when
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from kerbstream.functions.times import MAX_TIME_MS, duration_to_ms
from kerbstream.operators.routing import union_optional
from kerbstream.session import SHUFFLE_PARTITIONS, default_partitions, default_settings
from kerbstream.sinks.console import ConsoleTeeSink
from kerbstream.sinks.tables import AppendTable, KeyedTable, Sink, TableCatalog
from kerbstream.sources import feeds
from kerbstream.sources.feeds import Feed, Source
from kerbstream.sources.generated import create_literal_df
from kerbstream.storage import SharedPath, scratch_path
from kerbstream.streaming.carry import BatchState
from kerbstream.streaming.checkpoint import (
    END_OF_INPUT,
    FINISHED,
    SINGLE_BATCH,
    Checkpoint,
)
from kerbstream.streaming.progress import (
    WatermarkClock,
    check_arrival_order,
    is_query_idle,
)

log = logging.getLogger(__name__)

MAIN = "main"
LATE = "late"
REJECTED = "rejected"
RETRACTED = "withdrawn"

Step = Callable[[DataFrame, BatchState], DataFrame | Mapping[str, DataFrame | None]]

# IDs of the two synthetic empty batches: one initializes an idle job's outputs, the other marks end of input.
_IDLE_BATCH_ID = -1
_FINAL_BATCH_ID = 999_999_999_999

_STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class Until(StrEnum):
    """When a run terminates."""

    STOPPED = "stopped"
    """Run until interrupted. A later run resumes from the checkpoint."""
    CAUGHT_UP = "caught-up"
    """Process all available data and stop, leaving windows open. A later run resumes from the checkpoint."""
    END = "end"
    """Process all available data as the final input and close every window. The job cannot be resumed."""


@dataclass(frozen=True)
class Run:
    """Run options shared by all streaming jobs.

    :param destination: output directory; defaults to a new directory under ``spark.checkpoint.dir``.
    :param checkpoint: directory for source offsets and state; defaults to a subdirectory of the destination.
    :param until: see :class:`Until`.
    :param interval: trigger interval for a job that runs until it is stopped.
    :param files_per_batch: maximum files per feed in each micro-batch, oldest first; defaults to all new files.
    :param arrival_slack: how long a window stays open after the feed's arrival times have passed its end.
    :param set_late_aside: how to handle a row that belongs to an already emitted window. By default the job
        fails. If enabled, the row counts toward its remaining open windows and is written to the ``late`` output.
    :param close_idle_after: while the feed is idle, close windows and fire timers this long after the wall
        clock has passed them. For live feeds only. Must be set in either all runs of a job or none.
    :param echo_rows: number of rows to print per output and micro-batch, under the output's label. Jobs that
        use Spark's file sink have no access to their batches and log a warning instead.
    """

    destination: str | None = None
    checkpoint: str | None = None
    until: Until = Until.END
    interval: str = "10 seconds"
    files_per_batch: int | None = None
    arrival_slack: str = "0 seconds"
    set_late_aside: bool = False
    close_idle_after: str | None = None
    echo_rows: int = 0

    def __post_init__(self) -> None:
        Until(self.until)
        duration_to_ms(self.arrival_slack)


class StreamJob:
    """A single run of a streaming query, from reading its feeds to writing its results.

    Each output is a subdirectory of the destination, named after its label.
    """

    def __init__(self, spark: SparkSession, source: Source, run: Run):
        self.spark = spark
        self.run = run
        self.destination = (
            SharedPath(spark, run.destination)
            if run.destination
            else scratch_path(spark)
        )
        self._source = source
        self._outputs = TableCatalog(self.destination)
        self._checkpoint = self._open_checkpoint()
        self._is_single_batch = self._checkpoint.knows(SINGLE_BATCH)
        self._is_watermarked = False

    def read(self, feed: Feed, *, paced: bool = True) -> DataFrame:
        """Read a feed as a stream. The ``files_per_batch`` limit applies only if ``paced`` is true."""
        return feeds.read_stream(
            self.spark, self._source, feed, self.run.files_per_batch if paced else None
        )

    def state_folder(self, name: str) -> str:
        """Return a directory path inside the checkpoint for a source that manages its own state."""
        return str(self._checkpoint.folder / name)

    def pin(self, name: str, df: DataFrame) -> DataFrame:
        """Snapshot ``df`` on the job's first run and return that snapshot on every run."""
        table = AppendTable(self._checkpoint.folder / "pinned" / name)
        if not table.batch_ids():
            table.write(df, 0)
        return table.read()

    def stream_once(self, name: str, df: DataFrame) -> DataFrame:
        """Convert a static DataFrame to a stream that emits its rows once, even across restarts."""
        schema = self.pin(name, df).schema
        reader = self.spark.readStream.schema(schema).option(
            "recursiveFileLookup", "true"
        )
        return reader.parquet(str(self._checkpoint.folder / "pinned" / name))

    def watermarked(self, stream_df: DataFrame, time_col: str, delay: str) -> DataFrame:
        """Set Spark's watermark on ``time_col`` so that every window closes at end of input.

        End of input is a sentinel row with the maximum timestamp, filtered out after it advances the watermark.
        Use this only for jobs meant to discard late rows: Spark drops them and reports only a count.
        """
        self._is_watermarked = True
        marker_dir = self._checkpoint.folder / END_OF_INPUT
        marker_dir.make_folder()
        max_timestamp = timestamp_millis(lit(MAX_TIME_MS))
        sentinel_df = self.spark.readStream.text(str(marker_dir)).select(
            max_timestamp.alias(time_col)
        )
        is_data_row = col(time_col) < max_timestamp
        # The sentinel's other columns are null, and the state schema must not change when it arrives.
        nullable_cols = {
            field.name: when(is_data_row, col(field.name))
            for field in stream_df.schema
            if not field.nullable
        }
        combined_df = stream_df.withColumns(nullable_cols).unionByName(
            sentinel_df, allowMissingColumns=True
        )
        return combined_df.withWatermark(time_col, delay).where(is_data_row)

    def append(self, stream_df: DataFrame) -> DataFrame:
        """Append the stream to the main output with exactly-once semantics and return that table."""
        path = str(self.destination / MAIN)
        self.execute(stream_df.writeStream.format("parquet").option("path", path))
        return self.spark.read.schema(stream_df.schema).parquet(path)

    def upsert(self, aggregated_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Upsert a streaming aggregation into the main output by key and return that table."""
        table = self.keyed_table(keys)
        self.deliver(aggregated_df, table)
        return table.read()

    def keyed_table(
        self, keys: Sequence[str], version: str | None = None
    ) -> KeyedTable:
        """Return a sink that keeps one row per key in the main output."""
        return KeyedTable(self.destination / MAIN, keys, version)

    def deliver(self, stream_df: DataFrame, sink: Sink | None = None) -> Self:
        """Write each micro-batch unchanged: new or updated rows, or closed windows if the stream is watermarked.

        Without a ``sink``, the rows are appended to the main output.
        """
        sink = self._sink_for(MAIN, sink)
        output_mode = "append" if self._is_watermarked else "update"
        self._drain(
            stream_df.writeStream.outputMode(output_mode).foreachBatch(sink.write)
        )
        if self._is_idle():
            sink.write(
                create_literal_df(self.spark, [], stream_df.schema), _IDLE_BATCH_ID
            )
        self._finish()
        return self

    def process(
        self,
        stream_df: DataFrame,
        batch_fn: Step,
        *,
        ordered_by: str | None = None,
        clock: Column | None = None,
        slack: str | None = None,
        sink: Sink | None = None,
    ) -> Self:
        """Call ``batch_fn(batch_df, state)`` on each micro-batch of a stateless stream and write the result.

        :param batch_fn: returns the main output, or a mapping of labels to outputs. ``None`` outputs are skipped.
        :param ordered_by: a column that must strictly increase across batches; the job fails otherwise.
        :param clock: the timestamp, in epoch milliseconds, that advances the watermark.
        :param slack: watermark delay relative to ``clock``; defaults to the run's ``arrival_slack``.
        :param sink: sink for the main output, which by default is appended to the destination like the others.
        """
        state_catalog = TableCatalog(self._checkpoint.folder / "carry")
        if clock is not None:
            watermark_clock = WatermarkClock(
                clock, slack or self.run.arrival_slack, self.run.close_idle_after
            )
            stream_df = watermark_clock.attach(stream_df)

        def process_batch(batch_df: DataFrame, batch_id: int, is_last: bool) -> None:
            with closing(BatchState(state_catalog, batch_id, is_last)) as state:
                if ordered_by is not None:
                    batch_df = state.cache(batch_df)
                    check_arrival_order(batch_df, ordered_by, state)
                if clock is not None:
                    batch_df = watermark_clock.follow(
                        state.cache_for_saving(batch_df), state
                    )
                result = batch_fn(batch_df, state)
                outputs = {
                    LATE: self._late_rows(state),
                    **(result if isinstance(result, Mapping) else {MAIN: result}),
                }
                for label, output_df in outputs.items():
                    if output_df is not None:
                        self._sink_for(label, sink).write(output_df, batch_id)

        def on_batch(batch_df: DataFrame, batch_id: int) -> None:
            if (self._is_single_batch and batch_id > 0) or self._checkpoint.knows(
                END_OF_INPUT
            ):
                raise RuntimeError("rows arrived after the end of the input")
            process_batch(batch_df, batch_id, self._is_single_batch)

        self._drain(stream_df.writeStream.foreachBatch(on_batch))
        if self.run.until == Until.END and (
            self._is_idle() or not self._is_single_batch
        ):
            self._checkpoint.record(END_OF_INPUT)
            process_batch(
                create_literal_df(self.spark, [], stream_df.schema),
                _FINAL_BATCH_ID,
                is_last=True,
            )
        elif self._is_idle():
            process_batch(
                create_literal_df(self.spark, [], stream_df.schema),
                _IDLE_BATCH_ID,
                is_last=False,
            )
        self._finish()
        return self

    def output(self, label: str = MAIN) -> DataFrame:
        """Read all rows that :meth:`process` has appended under ``label``, in this and earlier runs."""
        return self._outputs[label].read()

    def standing(self, *labels: str) -> DataFrame:
        """Return the union of the given outputs, excluding rows later retracted via the ``withdrawn`` output."""
        emitted_df = union_optional(*map(self.output, labels))
        return (
            emitted_df.exceptAll(self.output(RETRACTED))
            if self._outputs[RETRACTED].batch_ids()
            else emitted_df
        )

    def execute(self, writer: DataStreamWriter) -> None:
        """Run a configured stream writer until the stop condition is met."""
        if self.run.echo_rows:
            log.warning(
                "this job can't echo its rows; read them from %s",
                self.destination / MAIN,
            )
        self._drain(writer)
        self._finish()

    def _sink_for(self, label: str, main_sink: Sink | None) -> Sink:
        sink = (
            main_sink
            if main_sink is not None and label == MAIN
            else self._outputs[label]
        )
        return (
            ConsoleTeeSink(sink, label, self.run.echo_rows)
            if self.run.echo_rows
            else sink
        )

    def _late_rows(self, state: BatchState) -> DataFrame | None:
        if self.run.set_late_aside:
            return state.late
        if state.late is not None and not state.late.isEmpty():
            raise ValueError(
                "a row belongs to a window that was already emitted; run the job again with set_late_aside "
                "to carry on, and with a longer arrival_slack to keep windows open for such rows"
            )
        return None

    def _drain(self, writer: DataStreamWriter) -> None:
        writer = writer.option("checkpointLocation", str(self._checkpoint.stream))
        if self.run.until == Until.STOPPED:
            self._await(writer.trigger(processingTime=self.run.interval))
        elif self.run.until == Until.CAUGHT_UP:
            self._await(writer.trigger(availableNow=True))
        else:
            if self._is_watermarked:
                if not self._is_single_batch:
                    self._read_to_end(writer)
                self._checkpoint.record(END_OF_INPUT)
            self._read_to_end(writer)

    def _read_to_end(self, writer: DataStreamWriter) -> None:
        """Rerun the query until no input remains, since a stopped query looks the same as a completed one."""
        while True:
            previous_batch_id = self._checkpoint.last_finished_batch()
            query = self._await(writer.trigger(availableNow=True))
            committed_batch_id = self._checkpoint.last_finished_batch()
            if committed_batch_id != self._checkpoint.last_started_batch() or (
                committed_batch_id == previous_batch_id and not query.lastProgress
            ):
                raise InterruptedError(
                    "the job was stopped before the end of its input; run it again to resume"
                )
            if (
                committed_batch_id == previous_batch_id
                or self._is_single_batch
                or is_query_idle(query)
            ):
                return

    def _await(self, writer: DataStreamWriter) -> StreamingQuery:
        with default_settings(
            self.spark,
            {**_STATE_STORE, SHUFFLE_PARTITIONS: str(default_partitions(self.spark))},
        ):
            query = writer.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
        if self._is_watermarked and not self._is_single_batch:
            _warn_of_dropped_rows(query)
        return query

    def _open_checkpoint(self) -> Checkpoint:
        checkpoint = Checkpoint(
            SharedPath(
                self.spark, self.run.checkpoint or f"{self.destination}/checkpoint"
            )
        )
        if checkpoint.is_new():
            if (self.destination / MAIN).exists():
                raise ValueError(
                    f"{self.destination} holds the output of a job with another checkpoint"
                )
            # When a backfill reads all of its input at once, the first batch is also the final one.
            if (
                self.run.until == Until.END
                and self.run.files_per_batch is None
                and feeds.is_file_source(self._source)
            ):
                checkpoint.record(SINGLE_BATCH)
        elif checkpoint.knows(FINISHED):
            raise ValueError(
                f"the job with the checkpoint {checkpoint.folder} has reached the end of its input"
            )
        return checkpoint

    def _is_idle(self) -> bool:
        """Return whether no batch has been committed in this or any earlier run."""
        return self._checkpoint.last_finished_batch() is None

    def _finish(self) -> None:
        if self.run.until == Until.END:
            self._checkpoint.record(FINISHED)


def _warn_of_dropped_rows(query: StreamingQuery) -> None:
    operators = (
        operator
        for progress in query.recentProgress
        for operator in progress.stateOperators
    )
    if n_dropped := sum(operator.numRowsDroppedByWatermark for operator in operators):
        log.warning(
            "%d partial results came after their window had closed, and were dropped",
            n_dropped,
        )
