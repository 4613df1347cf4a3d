import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbstream.llm import ragged
from kerbstream.llm.strings import StringIndex, Strings, shingles

TEXTS = st.lists(st.none() | st.text("aB \t\né\x00😀", max_size=40), max_size=6)


@settings(deadline=None)
@given(TEXTS)
def test_words_match_whitespace_split_and_respect_row_boundaries(texts):
    words, offsets = Strings.of(pa.array(["skipped", *texts])[1:]).lower().words()
    assert ragged.to_lists(words.to_arrow(), offsets).to_pylist() == [
        (t or "").encode().lower().split() for t in texts
    ]


@settings(deadline=None)
@given(TEXTS, st.integers(1, 5))
def test_shingle_hashes_are_equal_iff_words_are_equal(texts, width):
    words, word_offsets = Strings.of(pa.array(texts, pa.string())).words()
    hashes, offsets = shingles(words.hashes(), word_offsets, width)
    tokenized = [(text or "").encode().split() for text in texts]
    ngrams_by_text = [
        [
            tuple(tokens[i : i + width])
            for i in range(max(len(tokens) - width + 1, bool(tokens)))
        ]
        for tokens in tokenized
    ]
    assert np.diff(offsets).tolist() == [len(ngrams) for ngrams in ngrams_by_text]
    pairs = set(
        zip(hashes.tolist(), (ngram for ngrams in ngrams_by_text for ngram in ngrams))
    )
    assert (
        len(pairs)
        == len({hash_value for hash_value, _ in pairs})
        == len({ngram for _, ngram in pairs})
    )


def test_hashes_depend_on_every_byte_and_its_position():
    first, second = b"a" * 8, b"b" * 8
    strings = [
        b"",
        b"\0",
        b"\0\0",
        first,
        first + b"\0",
        first + second,
        second + first,
        first * 99 + b"x",
        first * 99,
    ]
    assert len(set(Strings.of(pa.array(strings)).hashes())) == len(strings)


def test_index_finds_only_added_strings():
    index = StringIndex()
    assert index.find(pa.array([b"a"])).tolist() == [-1]
    index.add(pa.array([b"b", b""]))
    index.add(pa.array([b"a"]))
    assert index.find(pa.array([b"a", b"c", b"", b"b"])).tolist() == [2, -1, 1, 0]


def test_blocks_respect_size_limit_unless_a_single_row_exceeds_it():
    blocks = ragged.block_slices(np.array([0, 3, 2, 9, 0, 1]), 5)
    assert [(block.start, block.stop) for block in blocks] == [(0, 3), (3, 4), (4, 6)]
