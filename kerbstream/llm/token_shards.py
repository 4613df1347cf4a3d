"""Reader and writer for the two-file token shard format.

``NAME.ids`` holds the concatenated token ids of all documents, as little-endian unsigned integers of
two or four bytes, so a trainer can memory-map it directly. ``NAME.index`` holds a header and two
Elias-Fano sequences: the document offsets in that array, and the document ids relative to the first id.
"""

import struct
import uuid

import numpy as np
import pyarrow as pa

from kerbstream.llm import ragged
from kerbstream.llm.elias_fano import EliasFano
from kerbstream.storage import resolve_arrow_path

# Magic bytes, bytes per token id, number of leading documents with a null id, and the first non-null document id.
_HEADER_FORMAT = "<8sIIq"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_MAGIC = b"KERBTOK1"


class ShardWriter:
    """Streams documents into a shard with a unique ``name``. Input must be sorted by ascending id, nulls first."""

    def __init__(self, output_dir: str, id_type: np.dtype):
        self.name = f"shard-{uuid.uuid4().hex}"
        self.n_tokens = self.n_docs = 0
        self._files, self._path = resolve_arrow_path(f"{output_dir}/{self.name}")
        self._id_type = id_type
        self._doc_ids: list[pa.Array] = []
        self._lengths: list[np.ndarray] = []

    def __enter__(self) -> "ShardWriter":
        self._stream = self._files.open_output_stream(f"{self._path}.ids")
        return self

    def __exit__(self, exc_type: type | None, *_) -> None:
        self._stream.close()
        if exc_type is None:
            with self._files.open_output_stream(f"{self._path}.index") as stream:
                stream.write(self._index())

    def append(
        self, doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray
    ) -> None:
        self._stream.write(token_ids.astype(self._id_type, copy=False))
        self._doc_ids.append(pa.concat_arrays([doc_ids]))
        self._lengths.append(np.diff(offsets))
        self.n_tokens += len(token_ids)
        self.n_docs += len(doc_ids)

    def _index(self) -> bytes:
        doc_ids = pa.chunked_array(self._doc_ids, pa.int64())
        non_null_ids = doc_ids.drop_null().to_numpy()
        first_id = int(non_null_ids[0]) if len(non_null_ids) else 0
        boundaries = EliasFano.encode(
            ragged.lengths_to_offsets(np.concatenate(self._lengths))
        )
        header = struct.pack(
            _HEADER_FORMAT, _MAGIC, self._id_type.itemsize, doc_ids.null_count, first_id
        )
        return (
            header
            + boundaries.to_bytes()
            + EliasFano.encode((non_null_ids - first_id).view(np.uint64)).to_bytes()
        )


class ShardReader:
    """Reads any range of documents from a shard. Only the index is held in memory, and it stays encoded."""

    def __init__(self, location: str):
        self._files, self._path = resolve_arrow_path(location)
        with self._files.open_input_stream(f"{self._path}.index") as stream:
            index = memoryview(stream.read())
        if index[: len(_MAGIC)] != _MAGIC:
            raise ValueError(f"{location} is not a shard of token ids")
        _, id_bytes, self._n_without_id, self._first_id = struct.unpack_from(
            _HEADER_FORMAT, index
        )
        self.id_type = np.dtype(f"<u{id_bytes}")
        self._boundaries = EliasFano.from_bytes(index[_HEADER_BYTES:])
        self._doc_ids = EliasFano.from_bytes(
            index[_HEADER_BYTES + self._boundaries.n_bytes :]
        )

    def __len__(self) -> int:
        return self._boundaries.count - 1

    def offsets(self, start: int, stop: int) -> np.ndarray:
        """Return the token offsets of the documents in ``[start, stop)``, followed by the final end offset."""
        return self._boundaries.take(np.arange(start, stop + 1)).view(np.int64)

    def doc_ids(self, start: int, stop: int) -> pa.Array:
        indices = np.arange(start, stop) - self._n_without_id
        non_null_ids = (
            self._doc_ids.take(indices[indices >= 0]).view(np.int64) + self._first_id
        )
        return pa.concat_arrays(
            [
                pa.nulls(len(indices) - len(non_null_ids), pa.int64()),
                pa.array(non_null_ids),
            ]
        )

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Read the concatenated token ids of the documents in ``[start, stop)``."""
        start_byte, end_byte = (
            self._boundaries.take([start, stop]) * self.id_type.itemsize
        ).tolist()
        with self._files.open_input_file(f"{self._path}.ids") as file:
            if file.size() < end_byte:
                raise ValueError(f"{self._path}.ids is shorter than its index says")
            return np.frombuffer(
                file.read_at(end_byte - start_byte, start_byte), self.id_type
            )
