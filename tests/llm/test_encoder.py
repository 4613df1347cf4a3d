import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from kerbstream.llm import ragged
from kerbstream.llm.encoder import Encoder, get_vocabulary_path
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text

FRAGMENTS = [
    *" \n\t\r\x1c\x00\x85\xa0\u2028\u3000\u180e'.|a1éàᚠ😀",
    "\n\n",
    "  ",
    "'s",
    "'ll",
    "word",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.none()
    | st.text()
    | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
    max_size=5,
)


def encode(encoder: Encoder, texts: list[str | None]) -> list[list[int]]:
    return ragged.to_lists(*encoder.encode(pa.array(texts, pa.string()))).to_pylist()


@settings(deadline=None, max_examples=400)
@given(texts=TEXTS)
def test_pretokenized_encoding_matches_full_text_encoding(encoder, ids_of, texts):
    assert encode(encoder, texts) == list(map(ids_of, texts))


def test_cache_eviction_preserves_token_ids(vocabulary, ids_of):
    small_cache_encoder = Encoder(vocabulary, memory_bytes=300)
    for text in [*EDGE_CASE_TEXTS, generate_text(1, 100), generate_text(2, 100)]:
        assert encode(small_cache_encoder, [text]) == [ids_of(text)]


def test_other_tokenizer_types_fall_back_to_full_text_encoding(vocabulary):
    path = get_vocabulary_path("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    expected_ids = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 70_000]
        for text in EDGE_CASE_TEXTS
    ]
    assert encode(Encoder(path, end_id=70_000), EDGE_CASE_TEXTS) == expected_ids
