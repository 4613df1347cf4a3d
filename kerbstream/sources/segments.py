"""A Spark data source that reads external stores through a user-supplied ``SegmentReader``."""

import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, suppress
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    InputPartition,
)

from kerbstream.session import register_pickle_by_value
from kerbstream.storage import resolve_arrow_path


class SegmentReader(Protocol):
    """A picklable reader for a store of named segments that are immutable once listed."""

    schema: str

    def segments(self) -> Sequence[str]:
        """List the currently available segments."""

    def splits(self, segment: str) -> Sequence[object]:
        """Divide a segment into picklable splits that can be read independently."""

    def read(self, split: object) -> Iterator[pa.RecordBatch | tuple]:
        """Yield a split's rows. The generator is closed if the task is cancelled."""


def read_segments(
    spark: SparkSession, reader: SegmentReader, partitions: int | None = None
) -> DataFrame:
    """Read the store as a batch, using at most ``partitions`` tasks (default: one per core)."""
    return (
        spark.read.format(_register(spark, reader, partitions))
        .schema(reader.schema)
        .load()
    )


def stream_segments(
    spark: SparkSession,
    reader: SegmentReader,
    listings: str,
    partitions: int | None = None,
) -> DataFrame:
    """Stream the store, reading newly discovered segments in each micro-batch. Segments may appear in any order.

    ``listings`` is the metadata log directory for discovered segment names. Keep it with the query's checkpoint.
    """
    return (
        spark.readStream.format(_register(spark, reader, partitions, listings))
        .schema(reader.schema)
        .load()
    )


def _register(
    spark: SparkSession,
    reader: SegmentReader,
    partitions: int | None,
    listings: str | None = None,
) -> str:
    format_name = f"segments_{uuid.uuid4().hex}"
    partitions = partitions or spark.sparkContext.defaultParallelism

    class SegmentSource(DataSource):
        @classmethod
        def name(cls) -> str:
            return format_name

        def reader(self, schema) -> DataSourceReader:
            return _TableScan(reader, partitions)

        def streamReader(self, schema) -> DataSourceStreamReader:
            return _StreamScan(reader, partitions, listings)

    register_pickle_by_value()
    spark.dataSource.register(SegmentSource)
    return format_name


class _Scan:
    def __init__(self, reader: SegmentReader, partitions: int):
        self._reader = reader
        self._partitions = partitions

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch | tuple]:
        for split in partition.value:
            with closing(self._reader.read(split)) as rows:
                yield from rows

    def _deal_out(self, segments: Sequence[str]) -> list[InputPartition]:
        splits = [
            split for segment in segments for split in self._reader.splits(segment)
        ]
        num_partitions = max(1, min(self._partitions, len(splits)))
        return [
            InputPartition(splits[index::num_partitions])
            for index in range(num_partitions)
        ]


class _TableScan(_Scan, DataSourceReader):
    def partitions(self) -> list[InputPartition]:
        return self._deal_out(self._reader.segments())


class _StreamScan(_Scan, DataSourceStreamReader):
    """A stream reader that logs each poll's new segments, if any, to a numbered file. The offset is the file count."""

    def __init__(self, reader: SegmentReader, partitions: int, listings: str):
        super().__init__(reader, partitions)
        self._listings = listings
        self._n_listings = 0
        self._seen: set[str] = set()

    def initialOffset(self) -> dict:
        return {"listings": 0}

    def latestOffset(self) -> dict:
        self._catch_up()
        if new_segments := sorted(set(self._reader.segments()) - self._seen):
            fs, listings_dir = resolve_arrow_path(self._listings)
            temp_path = f"{listings_dir}/_draft-{uuid.uuid4().hex}"
            fs.create_dir(listings_dir)
            with fs.open_output_stream(temp_path) as stream:
                stream.write(json.dumps(new_segments).encode())
            fs.move(temp_path, f"{listings_dir}/{self._n_listings}")
            self._catch_up()
        return {"listings": self._n_listings}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        listing_ids = range(start["listings"], end["listings"])
        return self._deal_out(
            [
                segment
                for listing_id in listing_ids
                for segment in self._listing(listing_id)
            ]
        )

    def _catch_up(self) -> None:
        with suppress(FileNotFoundError):
            while True:
                self._seen.update(self._listing(self._n_listings))
                self._n_listings += 1

    def _listing(self, listing_id: int) -> list[str]:
        fs, listings_dir = resolve_arrow_path(self._listings)
        with fs.open_input_stream(f"{listings_dir}/{listing_id}") as stream:
            return json.loads(stream.read())
