"""Store the latest value per key in Redis or a file-backed substitute."""

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Protocol

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from kerbstream.operators.routing import get_latest_records
from kerbstream.sinks.clients import send_batches
from kerbstream.storage import SharedPath, resolve_arrow_path

HASH = "hash"
PLAIN = "plain"


class Connection(Protocol):
    """The subset of the Redis client API that the sink uses."""

    def hset(self, name: str, *, mapping: Mapping[str, str]) -> object: ...

    def mset(self, mapping: Mapping[str, str]) -> object: ...

    def close(self) -> None: ...


class KeyValueStore(Protocol):
    def connect(self, batch_id: int) -> Connection: ...


@dataclass(frozen=True)
class KeyValueSink:
    """Writes ``(key, value)`` rows as fields of the hash ``hash_name``, as plain keys, or both.

    Values are overwritten, never incremented, so writes are idempotent.
    """

    store: KeyValueStore
    hash_name: str
    layouts: Sequence[str] = (HASH, PLAIN)

    def __post_init__(self) -> None:
        if not self.layouts or not set(self.layouts) <= {HASH, PLAIN}:
            raise ValueError(
                f"layouts must be {HASH!r}, {PLAIN!r} or both, got {self.layouts}"
            )

    def write(self, df: DataFrame, batch_id: int) -> None:
        entries_df = df.select(*(col(name).cast("string") for name in df.columns))
        send_batches(entries_df, partial(self.store.connect, batch_id), self._send)

    def _send(self, connection: Connection, batch: pa.RecordBatch) -> None:
        keys, values = batch.to_pydict().values()
        entries = dict(zip(keys, values))
        if HASH in self.layouts:
            connection.hset(self.hash_name, mapping=entries)
        if PLAIN in self.layouts:
            connection.mset(entries)


@dataclass(frozen=True)
class RedisStore:
    """A Redis database. Requires the ``redis`` package on the executors."""

    url: str

    def connect(self, batch_id: int) -> Connection:
        try:
            import redis
        except ImportError as error:
            raise RuntimeError(
                "writing to Redis needs the package 'redis' on every executor"
            ) from error
        return redis.Redis.from_url(self.url)


class FileKeyValueStore:
    """A key-value store backed by a write log in a shared directory. Reads return each key's latest value by batch."""

    def __init__(self, path: SharedPath):
        path.make_folder()
        self._location = str(path)

    def connect(self, batch_id: int) -> Connection:
        return _FileStoreConnection(self._location, batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the latest ``(hash_name, key, value)`` rows. ``hash_name`` is null for plain keys."""
        schema = "hash_name string, key string, value string, batch_id bigint"
        log_df = spark.read.schema(schema).parquet(self._location)
        return get_latest_records(log_df, ["hash_name", "key"], ["batch_id"]).drop(
            "batch_id"
        )


class _FileStoreConnection:
    def __init__(self, location: str, batch_id: int):
        self._files, self._folder = resolve_arrow_path(location)
        self._batch_id = batch_id

    def hset(self, name: str | None, *, mapping: Mapping[str, str]) -> None:
        columns = {
            "hash_name": pa.repeat(pa.scalar(name, pa.string()), len(mapping)),
            "key": pa.array(mapping.keys(), pa.string()),
            "value": pa.array(mapping.values(), pa.string()),
            "batch_id": pa.repeat(self._batch_id, len(mapping)),
        }
        file_name = f"{uuid.uuid4().hex}.parquet"
        pq.write_table(
            pa.table(columns), f"{self._folder}/_{file_name}", filesystem=self._files
        )
        self._files.move(f"{self._folder}/_{file_name}", f"{self._folder}/{file_name}")

    def mset(self, mapping: Mapping[str, str]) -> None:
        self.hset(None, mapping=mapping)

    def close(self) -> None:
        """No-op: writes are synchronous, so there is nothing to release."""
