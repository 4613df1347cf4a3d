"""Packing of documents into training sequences with minimal padding and balanced compute cost.

With attention masked to each piece, a sequence of a few long pieces costs more than one of many
short pieces, and a training step waits for its slowest sequence. Pieces are therefore assigned
greedily, longest first, to the lowest-cost sequence with enough remaining capacity.
"""

import heapq
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    inline,
    lit,
    make_valid_utf8,
    pmod,
    spark_partition_id,
    substring,
    xxhash64,
)

from kerbstream.llm import ragged
from kerbstream.llm.documents import corpus_bytes, doc_id, text_or_empty
from kerbstream.llm.encoder import Encoder
from kerbstream.llm.strings import Strings
from kerbstream.llm.udfs import make_batch_builder, map_blocks, share

_PIECES_SCHEMA = "doc_id long, start long, doc_tokens long, ids binary"
_SEQUENCES_SCHEMA = (
    "sequence_id long, n_tokens long, cost double, input_ids binary, "
    "pieces array<struct<doc_id: long, start: long, length: long, doc_tokens: long, offset: long>>"
)
_SEQUENCES_PER_POOL = 2**32


@dataclass(frozen=True)
class Packer:
    """Packs sequences of ``capacity`` tokens for a transformer with hidden size ``model_width``."""

    capacity: int = 1024
    model_width: int = 768

    def cost(self, length: np.ndarray | int) -> np.ndarray | float:
        """Estimate a piece's FLOPs (24 n w**2 dense + 4 n**2 w attention) relative to one token's dense FLOPs."""
        return length + length**2 / (6 * self.model_width)

    def assign(self, lengths: np.ndarray) -> np.ndarray:
        """Assign pieces to the minimum number of sequences that can hold their tokens.

        Returns rows of (sequence, piece, token offset within the piece, length), sorted by sequence.
        A piece that fits nowhere is split to fill the sequence with the most free space, and the
        remainder is requeued by length. This happens at most once per sequence. Ties go to the lowest index.
        """
        free_space = np.full(math.ceil(lengths.sum() / self.capacity), self.capacity)
        costs = np.zeros(len(free_space))
        heap = sorted(
            (-length, piece, 0) for piece, length in enumerate(lengths.tolist())
        )
        assignments = []
        while heap:
            neg_length, piece, piece_offset = heapq.heappop(heap)
            length = min(-neg_length, int(free_space.max()))
            if length < -neg_length:
                heapq.heappush(
                    heap, (neg_length + length, piece, piece_offset + length)
                )
            sequence = np.where(free_space >= length, costs, np.inf).argmin()
            free_space[sequence] -= length
            costs[sequence] += self.cost(length)
            assignments.append((sequence, piece, piece_offset, length))
        return np.array(
            sorted(assignments, key=lambda assignment: assignment[0]), np.int64
        ).reshape(-1, 4)


def pack_sequences(
    docs: DataFrame, encoder: Encoder, packer: Packer = Packer(), pool_size: int = 2048
) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, ``n_tokens``, ``cost``, ``input_ids`` and ``pieces``.

    ``input_ids`` are little-endian uint32 values, padded to capacity with the end-of-text token.
    Each entry in ``pieces`` has a ``doc_id``, a ``start`` within that document's ``doc_tokens`` tokens,
    a ``length`` and an ``offset`` in the sequence. Every input token belongs to exactly one piece.
    A null or empty text encodes to just the end-of-text token, and rows are not deduplicated.

    Documents are split every ``capacity`` tokens, and the pieces are hash-partitioned in one shuffle into
    independently packed pools. Each pool covers about ``pool_size * capacity`` bytes of text and adds
    less than one sequence of padding. Sequence ids are unique but not consecutive.
    """
    n_pools = max(1, math.ceil(corpus_bytes(docs) / (pool_size * packer.capacity)))
    encoder_bc = share(docs.sparkSession, encoder)
    id_type = encoder.id_type
    pad_id = encoder.end_id
    to_batch = make_batch_builder(_SEQUENCES_SCHEMA)

    def pack_pool(pool: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            [to_batch(_pack_pool(pool, packer, id_type, pad_id))]
        )

    texts = docs.select(doc_id(), make_valid_utf8(text_or_empty()).alias("text"))
    pieces = map_blocks(
        texts,
        lambda block: [_encode_and_split(block, encoder_bc.value, packer.capacity)],
        _PIECES_SCHEMA,
    )
    # Salt the hash with the input partition id to reduce skew from heavily duplicated rows.
    pool = pmod(xxhash64("doc_id", "start", "ids", spark_partition_id()), lit(n_pools))
    return (
        pieces.withColumn("pool", pool)
        .groupBy("pool")
        .applyInArrow(pack_pool, _SEQUENCES_SCHEMA)
    )


def unpack_pieces(sequences: DataFrame) -> DataFrame:
    """Explode ``pack_sequences`` output into one row per piece, with its ``sequence_id`` and token ``ids``."""
    ids = substring(
        "input_ids",
        (col("offset") * 4 + 1).cast("int"),
        (col("length") * 4).cast("int"),
    )
    return (
        sequences.select("sequence_id", "input_ids", inline("pieces"))
        .withColumn("ids", ids)
        .drop("input_ids")
    )


def _encode_and_split(block: pa.RecordBatch, encoder: Encoder, capacity: int) -> dict:
    ids, offsets = encoder.encode(block["text"])
    doc_tokens = np.diff(offsets)
    n_pieces = (doc_tokens + capacity - 1) // capacity
    doc_indices = ragged.row_indices(n_pieces)
    starts = ragged.concat_ranges(0, n_pieces) * capacity
    return {
        "doc_id": block["doc_id"].take(doc_indices),
        "start": starts,
        "doc_tokens": doc_tokens[doc_indices],
        "ids": ragged.to_binaries(
            ids, np.append(offsets[doc_indices] + starts, len(ids))
        ),
    }


def _pack_pool(pool: pa.Table, packer: Packer, id_type: np.dtype, pad_id: int) -> dict:
    # Sort so that the output is deterministic across task retries.
    sorted_pool = pool.sort_by(
        [(name, "ascending") for name in ("doc_id", "start", "doc_tokens", "ids")]
    )
    (pieces,) = sorted_pool.combine_chunks().to_batches()
    id_bytes = Strings.of(pieces["ids"])
    sequence, piece, piece_offset, length = packer.assign(
        id_bytes.lengths // id_type.itemsize
    ).T

    bounds = ragged.lengths_to_offsets(np.bincount(sequence))
    token_offsets = ragged.lengths_to_offsets(length)
    offset = token_offsets[:-1] - token_offsets[bounds[sequence]]
    input_ids = np.full((len(bounds) - 1) * packer.capacity, pad_id, "<u4")
    src_idx = ragged.concat_ranges(
        id_bytes.starts[piece] // id_type.itemsize + piece_offset, length
    )
    input_ids[ragged.concat_ranges(sequence * packer.capacity + offset, length)] = (
        np.frombuffer(id_bytes.data, id_type)[src_idx]
    )

    piece_metadata = {
        "doc_id": pieces["doc_id"].take(piece),
        "start": pieces["start"].to_numpy()[piece] + piece_offset,
        "length": length,
        "doc_tokens": pieces["doc_tokens"].take(piece),
        "offset": offset,
    }
    return {
        "sequence_id": pieces["pool"][0].as_py() * _SEQUENCES_PER_POOL
        + np.arange(len(bounds) - 1),
        "n_tokens": ragged.sums(length, bounds),
        "cost": ragged.sums(packer.cost(length), bounds),
        "input_ids": ragged.to_binaries(
            input_ids, np.arange(len(bounds)) * packer.capacity
        ),
        "pieces": ragged.to_lists(
            pa.record_batch(piece_metadata).to_struct_array(), bounds
        ),
    }
