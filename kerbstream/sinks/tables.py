"""Parquet table sinks written one micro-batch at a time."""

import sys
from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import LongType, StructField, StructType

from kerbstream.operators.routing import get_latest_records
from kerbstream.storage import SharedPath

BATCH_ID = "batch_id"

# In a file sorted by key, Parquet's page index lets a key filter skip non-matching pages.
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "256"}


class Sink(Protocol):
    """A micro-batch sink. After a failure, Spark replays the last batch with the same ID."""

    def write(self, df: DataFrame, batch_id: int) -> None: ...


class AppendTable:
    """A table partitioned by batch ID. Each batch is committed atomically and exactly once.

    ``options`` are passed to Spark's Parquet writer.
    """

    def __init__(self, path: SharedPath, options: Mapping[str, str] | None = None):
        self._folder = path
        self._options = options or {}
        self._schema: StructType | None = None
        self._written: set[int] = set()

    def write(self, df: DataFrame, batch_id: int) -> None:
        if self._partition(batch_id).exists():
            force_evaluation(df)
            return
        staging_path = self._folder.draft()
        df.write.options(**self._options).parquet(str(staging_path))
        staging_path.rename(self._partition(batch_id))
        self._schema = StructType([*df.schema, StructField(BATCH_ID, LongType())])
        self._written.add(batch_id)

    def batch_ids(self) -> list[int]:
        prefix = f"{BATCH_ID}="
        names = self._folder.names()
        return sorted(
            int(name.removeprefix(prefix)) for name in names if name.startswith(prefix)
        )

    def read(self) -> DataFrame:
        return self.read_batches().drop(BATCH_ID)

    def read_batches(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches (all by default), including the ``batch_id`` column."""
        reader = self._folder.spark.read.option("basePath", str(self._folder))
        if self._schema is not None:
            reader = reader.schema(self._schema)
        paths = [self._folder] if batch_ids is None else map(self._partition, batch_ids)
        return reader.parquet(*map(str, paths))

    def expire(self, batch_ids: Iterable[int]) -> None:
        """Delete the given batches if this instance wrote them. Batches from earlier runs are retained."""
        for expired_id in self._written.intersection(batch_ids):
            self._partition(expired_id).delete()
            self._written.remove(expired_id)

    def expire_before(self, batch_id: int) -> None:
        self.expire(
            [written_id for written_id in self._written if written_id < batch_id]
        )

    def _partition(self, batch_id: int) -> SharedPath:
        return self._folder / f"{BATCH_ID}={batch_id}"


class KeyedLog:
    """A table partitioned by batch ID and sorted by key for efficient key lookups.

    To limit the partition count, every ``merge_every``-th batch compacts the batches since the previous
    compaction, and likewise for each power of ``merge_every``. This keeps write amplification logarithmic.
    """

    def __init__(self, path: SharedPath, keys: Sequence[str], merge_every: int = 16):
        self._batches = AppendTable(path, _SMALL_PAGE_OPTIONS)
        self._keys = keys
        self._merge_every = merge_every

    def write(self, df: DataFrame, batch_id: int) -> None:
        active_ids = self._current_ids(batch_id)
        if ids_to_compact := [
            active_id
            for active_id in active_ids
            if active_id > batch_id - self._span(batch_id)
        ]:
            batch_df = df.withColumn(BATCH_ID, lit(batch_id))
            df = self._merge(
                self._batches.read_batches(ids_to_compact).unionByName(batch_df)
            ).drop(BATCH_ID)
            # Batches superseded by the previous compaction were retained until now for in-flight readers.
            self._batches.expire(
                old_id
                for old_id in self._batches.batch_ids()
                if old_id < batch_id and old_id not in active_ids
            )
        self._batches.write(df.sortWithinPartitions(*self._keys), batch_id)

    def read(self) -> DataFrame:
        df = self.read_before(sys.maxsize)
        if df is None:
            raise FileNotFoundError("nothing has been written to this table yet")
        return df

    def read_before(
        self,
        batch_id: int,
        key_filter: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame | None:
        """Return the snapshot before ``batch_id`` with ``key_filter`` applied, or None if there is no earlier batch.

        ``batch_id`` must be the latest batch or a future one.
        """
        active_ids = self._current_ids(batch_id)
        if not active_ids:
            return None
        df = key_filter(self._batches.read_batches(active_ids))
        return (df if len(active_ids) == 1 else self._merge(df)).drop(BATCH_ID)

    def _merge(self, df: DataFrame) -> DataFrame:
        return df

    def _current_ids(self, before_id: int) -> list[int]:
        """List the batch IDs below ``before_id`` that have not been compacted into another batch in that range."""
        active_ids = []
        for batch_id in reversed(self._batches.batch_ids()):
            if batch_id < before_id:
                active_ids.append(batch_id)
                before_id = batch_id - self._span(batch_id) + 1
        return active_ids

    def _span(self, batch_id: int) -> int:
        span = 1
        while batch_id > 0 and (batch_id + 1) % (span * self._merge_every) == 0:
            span *= self._merge_every
        return span


class KeyedTable(KeyedLog):
    """A table with one row per key, for clusters without a database or a table format that supports upserts.

    If ``version`` is set, the row with the highest version is kept. Otherwise, keys must be unique
    within each batch and the row from the latest batch is kept.
    """

    def __init__(
        self,
        path: SharedPath,
        keys: Sequence[str],
        version: str | None = None,
        merge_every: int = 16,
    ):
        super().__init__(path, keys, merge_every)
        self._version = version

    def write(self, df: DataFrame, batch_id: int) -> None:
        super().write(self._merge(df) if self._version else df, batch_id)

    def _merge(self, df: DataFrame) -> DataFrame:
        return get_latest_records(df, self._keys, [self._version or BATCH_ID])


class TableCatalog:
    """Looks up tables in a directory by name. Instances are cached so each can track the batches this run wrote."""

    def __init__(self, path: SharedPath):
        self._folder = path
        self._appended: dict[str, AppendTable] = {}
        self._keyed: dict[str, KeyedLog] = {}

    def __getitem__(self, name: str) -> AppendTable:
        if name not in self._appended:
            self._appended[name] = AppendTable(self._folder / name)
        return self._appended[name]

    def keyed(
        self, name: str, keys: Sequence[str], table_cls: type[KeyedLog]
    ) -> KeyedLog:
        if name not in self._keyed:
            self._keyed[name] = table_cls(self._folder / name, keys)
        return self._keyed[name]


def repeated_list_options(*text_columns: str) -> dict[str, str]:
    """Return Parquet options tuned for numbered lists where consecutive lists are nearly identical.

    Parquet v2 delta-encodes integers when dictionary encoding is off, and with many lists per page,
    zstd stores little more than the differences between them.
    """
    return {
        "compression": "zstd",
        "parquet.compression.codec.zstd.level": "9",
        "parquet.writer.version": "v2",
        "parquet.enable.dictionary": "false",
        **{f"parquet.enable.dictionary#{name}": "true" for name in text_columns},
        "parquet.page.size": str(16 * 2**20),
        "parquet.page.row.count.limit": str(2**20),
        # With only a byte limit, a row group could hold a billion rows, and it can't be split across read tasks.
        "parquet.block.row.count.limit": str(2**22),
    }


def force_evaluation(df: DataFrame) -> None:
    """Evaluate ``df`` and discard the result. A stateful query only commits its state once its batch is consumed."""
    df.write.format("noop").mode("append").save()
