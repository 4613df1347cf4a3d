import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from kerbstream.llm.elias_fano import EliasFano
from kerbstream.llm.token_files import read_token_files, write_token_files
from kerbstream.llm.token_shards import ShardReader
from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from tests.support import assert_same_rows

ROWS = [
    *make_edge_case_rows(),
    *((seed * 37 % 1000, generate_text(seed, seed % 50)) for seed in range(300)),
    (500, "long " * 500_000),
]


def test_documents_round_trip_in_doc_id_order(spark, tmp_path, encoder, ids_of):
    docs_df = documents(spark, ROWS)
    shards = (
        write_token_files(docs_df, str(tmp_path), encoder, shard_tokens=1000)
        .orderBy("start")
        .collect()
    )
    # Simulate a partial shard left behind by a failed task.
    (tmp_path / "shard-lost.ids").write_bytes(b"half a shard")
    rows = read_token_files(spark, str(tmp_path)).orderBy("start").collect()

    actual = [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in rows]
    assert_same_rows(actual, [(doc_id, ids_of(text)) for doc_id, text in ROWS])
    assert [row.doc_id for row in rows] == sorted(
        (row[0] for row in ROWS), key=lambda doc_id: (doc_id is not None, doc_id)
    )
    assert [row.start for row in rows] == [
        0,
        *np.cumsum([row.n_tokens for row in rows])[:-1],
    ]

    raw_ids = np.concatenate(
        [np.fromfile(tmp_path / f"{shard.name}.ids", "<u2") for shard in shards]
    )
    assert len(shards) > 2 and raw_ids.astype("<u4").tobytes() == b"".join(
        row.ids for row in rows
    )
    assert (
        ShardReader(str(tmp_path / shards[0].name)).ids(7, 8).tolist() == actual[7][1]
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(docs_df, str(tmp_path), encoder)


@settings(deadline=None)
@given(st.lists(st.integers(0, 40) | st.integers(0, 2**64 - 1)).map(sorted))
def test_elias_fano_round_trips_sorted_values(values):
    encoded = EliasFano.from_bytes(
        EliasFano.encode(np.array(values, np.uint64)).to_bytes() + b"more"
    )
    assert encoded.take(np.arange(len(values))[::-1]).tolist() == values[::-1]


def test_elias_fano_compresses_boundaries_close_to_entropy():
    lengths = np.random.default_rng(0).integers(1, 2000, 100_000)
    lengths[50_000] = 10**7
    boundaries = lengths.cumsum()
    encoded = EliasFano.encode(boundaries)
    assert (encoded.take(np.arange(len(lengths))) == boundaries).all()
    assert 8 * len(encoded.to_bytes()) / len(lengths) < math.log2(lengths.mean()) + 2.3


def test_elias_fano_rejects_unsorted_values_and_out_of_range_indices():
    with pytest.raises(ValueError, match="ascending"):
        EliasFano.encode(np.array([2, 1]))
    with pytest.raises(IndexError):
        EliasFano.encode(np.array([1, 2])).take([2])
