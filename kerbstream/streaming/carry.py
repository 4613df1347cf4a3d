"""State management across micro-batches.

Spark's keyed state routes all rows for a key to one task, and its watermark silently drops late
rows. Operators that need to avoid this run as ordinary DataFrame code inside ``foreachBatch`` and
store their state in Parquet tables partitioned by batch. Each batch reads only the partitions of
earlier batches, so retrying it after a failure is idempotent.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from kerbstream.functions.times import MAX_TIME_MS, MIN_TIME_MS
from kerbstream.operators.lookups import scan_for_keys
from kerbstream.operators.routing import union_optional
from kerbstream.sinks.tables import BATCH_ID, KeyedLog, KeyedTable, TableCatalog
from kerbstream.storage import cut_lineage


class BatchState:
    """A micro-batch's interface to named state persisted across batches.

    Small partial results are overwritten in full (:meth:`save`). Rows buffered until the watermark
    passes are written once (:meth:`hold`). Keyed state is upserted, one row per key (:meth:`save_keys`).
    History tables are append-only (:meth:`extend`).

    ``is_last`` marks the final batch, which saves no state and must flush all buffered rows.
    ``frontier`` is the watermark up to which results are due, in epoch milliseconds, and ``passed`` is the
    watermark earlier batches emitted up to. Operators put rows that missed those results in ``late``.
    """

    def __init__(self, tables: TableCatalog | None, batch_id: int, is_last: bool):
        self.is_last = is_last
        self.frontier = MAX_TIME_MS if is_last else MIN_TIME_MS
        self.passed: int | None = None
        self.late: DataFrame | None = None
        self._tables = tables
        self._batch_id = batch_id
        self._saved: set[str] = set()
        self._cached: list[DataFrame] = []
        self._forgotten: DataFrame | None = None

    def save(self, name: str, df: DataFrame) -> None:
        """Overwrite the state that later batches load under ``name``."""
        if self._will_be_read(name):
            table = self._tables[name]
            table.write(df, self._batch_id)
            table.expire_before(max(self._earlier_ids(name), default=self._batch_id))

    def load(self, name: str) -> DataFrame | None:
        """Return the latest state saved under ``name`` by an earlier batch, if any."""
        latest_batch_ids = self._earlier_ids(name)[-1:]
        return (
            self._remembered(
                self._tables[name].read_batches(latest_batch_ids).drop(BATCH_ID)
            )
            if latest_batch_ids
            else None
        )

    def resume(self, name: str, df: DataFrame) -> DataFrame:
        """Union ``df`` with any state saved under ``name``."""
        return union_optional(df, self.load(name))

    def save_keys(self, name: str, key_cols: Sequence[str], df: DataFrame) -> None:
        """Upsert ``df``, which has one row per key, leaving other keys unchanged."""
        if not key_cols:
            self.save(name, df)
        elif self._will_be_read(name):
            self._tables.keyed(name, key_cols, KeyedTable).write(df, self._batch_id)

    def load_keys(
        self, name: str, key_cols: Sequence[str], df: DataFrame
    ) -> DataFrame | None:
        """Return the state earlier batches saved under ``name`` for the keys in ``df``, if any."""
        return (
            self._remembered(self._read_keys(name, key_cols, df, KeyedTable))
            if key_cols
            else self.load(name)
        )

    def forget(self, keys_df: DataFrame) -> None:
        """Reset the given keys by excluding them from loaded state that has their columns. Treat no rows as late."""
        self._forgotten, self.passed = keys_df, None

    def extend(self, name: str, key_cols: Sequence[str], df: DataFrame) -> None:
        """Append ``df`` to the history table ``name``."""
        if self._will_be_read(name):
            self._tables.keyed(name, key_cols, KeyedLog).write(df, self._batch_id)

    def history(
        self, name: str, key_cols: Sequence[str], key_filter: DataFrame | Column
    ) -> DataFrame | None:
        """Return history rows from earlier batches that match a DataFrame's keys or a predicate on the key columns."""
        return self._read_keys(name, key_cols, key_filter, KeyedLog)

    def hold(
        self, name: str, df: DataFrame, time_ms: Column
    ) -> tuple[DataFrame | None, int]:
        """Buffer rows until the watermark passes their ``time_ms``. Each is written once, however long it is buffered.

        Returns the rows still buffered after the previous batch, if any, and that batch's watermark.
        """
        progress_df = self.load(f"{name}-progress")
        prev_watermark, oldest_id = (
            (MIN_TIME_MS, 0) if progress_df is None else progress_df.first()
        )
        batch_ids = [
            batch_id for batch_id in self._earlier_ids(name) if batch_id >= oldest_id
        ]
        buffered_df = (
            self._tables[name].read_batches(batch_ids).where(time_ms >= prev_watermark)
            if batch_ids
            else None
        )
        if self._will_be_read(name):
            is_pending = time_ms >= self.frontier
            self._tables[name].write(df.where(is_pending), self._batch_id)
            pending_df = union_optional(
                df.withColumn(BATCH_ID, lit(self._batch_id)), buffered_df
            ).where(is_pending)
            next_oldest_id = coalesce(F.min(BATCH_ID), lit(self._batch_id)).cast(
                "bigint"
            )
            progress_df = pending_df.select(
                lit(self.frontier).cast("bigint"), next_oldest_id
            )
            self.save(f"{name}-progress", progress_df.toDF("reached", "oldest_id"))
            self._tables[name].expire_before(oldest_id)
        return (
            None if buffered_df is None else buffered_df.drop(BATCH_ID)
        ), prev_watermark

    def release(self, name: str, df: DataFrame, time_ms: Column) -> DataFrame:
        """Return new and buffered rows older than the watermark, and buffer the rest."""
        pending_df = union_optional(df, self.hold(name, df, time_ms)[0])
        return (
            pending_df
            if self.is_last
            else self.cache(pending_df.where(time_ms < self.frontier))
        )

    def high_water(self, name: str) -> int | None:
        """Return the high-water mark saved under ``name`` by earlier batches, if any."""
        state_df = self.load(name)
        return None if state_df is None else state_df.first()["mark"]

    def raise_high_water(self, name: str, df: DataFrame, value: Column) -> int | None:
        """Update and return the high-water mark: the maximum ``value`` across ``df`` and all earlier batches."""
        high_water_mark = (
            self.resume(name, df.select(value.alias("mark")))
            .agg(F.max("mark"))
            .first()[0]
        )
        self.save(
            name,
            df.sparkSession.sql("SELECT CAST(? AS BIGINT) AS mark", [high_water_mark]),
        )
        return high_water_mark

    def advance_to(self, watermark: int) -> None:
        self.frontier = max(self.frontier, watermark)

    def cache(self, df: DataFrame) -> DataFrame:
        """Persist ``df`` until the batch ends. Full-table runs have no end-of-batch cleanup, so checkpoint instead."""
        if self._tables is None:
            return cut_lineage(df)
        self._cached.append(df.persist())
        return df

    def cache_for_saving(self, df: DataFrame) -> DataFrame:
        """Cache a DataFrame used for both output and state, unless no state will be saved."""
        return df if self.is_last else self.cache(df)

    def close(self) -> None:
        while self._cached:
            self._cached.pop().unpersist()

    def _earlier_ids(self, name: str) -> list[int]:
        if self._tables is None:
            return []
        return [
            batch_id
            for batch_id in self._tables[name].batch_ids()
            if batch_id < self._batch_id
        ]

    def _read_keys(
        self,
        name: str,
        key_cols: Sequence[str],
        key_filter: DataFrame | Column,
        table_cls: type[KeyedLog],
    ) -> DataFrame | None:
        def apply_key_filter(state_df: DataFrame) -> DataFrame:
            if isinstance(key_filter, Column):
                return state_df.where(key_filter)
            return scan_for_keys(state_df, key_filter.select(*key_cols), self.cache)

        if self._tables is None:
            return None
        matched_df = self._tables.keyed(name, key_cols, table_cls).read_before(
            self._batch_id, apply_key_filter
        )
        return None if matched_df is None else self.cache(matched_df)

    def _remembered(self, state_df: DataFrame | None) -> DataFrame | None:
        if (
            state_df is None
            or self._forgotten is None
            or not set(self._forgotten.columns) <= set(state_df.columns)
        ):
            return state_df
        return state_df.join(self._forgotten, self._forgotten.columns, "anti")

    def _will_be_read(self, name: str) -> bool:
        if self.is_last:
            return False
        if name in self._saved:
            raise ValueError(
                f"two operators of one job both keep their state under {name!r}"
            )
        self._saved.add(name)
        return True


# A full table is processed as a single-batch stream, with no state to load or save.
FULL_TABLE_STATE = BatchState(None, batch_id=0, is_last=True)
