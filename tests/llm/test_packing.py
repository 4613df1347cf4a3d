import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbstream.llm.packing import Packer, pack_sequences, unpack_pieces
from tests.llm.corpus import documents, make_edge_case_rows, generate_text

ROWS = [
    *make_edge_case_rows(),
    *((seed, generate_text(seed, seed % 60)) for seed in range(200)),
    *((1000 + size, " a" * size) for size in (62, 63, 64, 127)),
]


def test_packs_every_token_exactly_once_without_gaps(spark, encoder, ids_of):
    packer = Packer(capacity=64)
    packed_df = pack_sequences(documents(spark, ROWS), encoder, packer, pool_size=500)
    sequences = packed_df.collect()
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)
    for sequence in sequences:
        lengths = [piece.length for piece in sequence.pieces]
        assert [piece.offset for piece in sequence.pieces] == [
            0,
            *np.cumsum(lengths)[:-1],
        ]
        assert sum(lengths) == sequence.n_tokens and sequence.cost == pytest.approx(
            sum(map(packer.cost, lengths))
        )
        assert sequence.input_ids[4 * sequence.n_tokens :] == bytes(
            4 * (64 - sequence.n_tokens)
        )
    assert sum(sequence.n_tokens for sequence in sequences) > 0.99 * 64 * len(sequences)

    actual = Counter(
        (piece.doc_id, piece.doc_tokens, *token)
        for piece in unpack_pieces(packed_df).collect()
        for token in enumerate(np.frombuffer(piece.ids, "<u4").tolist(), piece.start)
    )
    encoded = [(doc_id, ids_of(text)) for doc_id, text in ROWS]
    assert actual == Counter(
        (doc_id, len(ids), *token)
        for doc_id, ids in encoded
        for token in enumerate(ids)
    )


@settings(deadline=None)
@given(st.lists(st.integers(1, 16), min_size=1, max_size=40))
def test_uses_minimum_sequences_with_at_most_one_split_per_sequence(lengths):
    sequence_ids, piece_ids, _, part_lengths = (
        Packer(capacity=16).assign(np.array(lengths)).T
    )
    sequence_lengths = np.bincount(sequence_ids, part_lengths)
    assert np.bincount(piece_ids, part_lengths).tolist() == lengths
    assert (
        len(sequence_lengths) == math.ceil(sum(lengths) / 16)
        and sequence_lengths.max() <= 16
    )
    assert len(piece_ids) <= len(lengths) + len(sequence_lengths)


def test_assigns_piece_to_lowest_cost_sequence_rather_than_shortest():
    assignments = Packer(capacity=12, model_width=1).assign(np.array([8, 3, 3, 3, 1]))
    assert [(sequence_id, length) for sequence_id, _, _, length in assignments] == [
        (0, 8),
        (1, 3),
        (1, 3),
        (1, 3),
        (1, 1),
    ]
