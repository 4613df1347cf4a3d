"""Reference ``SegmentReader`` implementation, backed by an archive of export files."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileInfo, FileSelector

from kerbstream.storage import resolve_arrow_path

_FOLDER_PREFIX = "segment=x"


class _PartFile(NamedTuple):
    segment: str
    path: str


@dataclass(frozen=True)
class LineStore:
    """A store with one ``segment=x<hex-encoded name>`` directory per export file.

    Each directory contains Parquet part files with a ``line`` column, ordered by file name.
    Tasks derive their starting line number from the preceding parts' footers, so parts can be read in parallel.
    """

    location: str
    schema = "file_name string, line_no bigint, line string"

    def segments(self) -> list[str]:
        names = (entry.base_name for entry in self._entries(""))
        hex_names = (
            name.removeprefix(_FOLDER_PREFIX)
            for name in names
            if name.startswith(_FOLDER_PREFIX)
        )
        return [bytes.fromhex(name).decode() for name in hex_names]

    def splits(self, segment: str) -> list[_PartFile]:
        entries = self._entries(f"/{_FOLDER_PREFIX}{segment.encode().hex().upper()}")
        return sorted(
            _PartFile(segment, entry.path)
            for entry in entries
            if entry.extension == "parquet"
        )

    def read(self, split: _PartFile) -> Iterator[pa.RecordBatch]:
        fs, _ = resolve_arrow_path(self.location)
        preceding_paths = (
            part.path for part in self.splits(split.segment) if part < split
        )
        start_line_no = 1 + sum(
            pq.read_metadata(path, filesystem=fs).num_rows for path in preceding_paths
        )
        with pq.ParquetFile(split.path, filesystem=fs) as part:
            for batch in part.iter_batches(columns=["line"]):
                yield pa.record_batch(
                    {
                        "file_name": pa.repeat(split.segment, batch.num_rows),
                        "line_no": np.arange(
                            start_line_no, start_line_no + batch.num_rows
                        ),
                        "line": batch["line"],
                    }
                )
                start_line_no += batch.num_rows

    def _entries(self, relative_path: str) -> list[FileInfo]:
        fs, root = resolve_arrow_path(self.location)
        return fs.get_file_info(FileSelector(root + relative_path))
