import os

import pytest
from tokenizers import Tokenizer

from kerbstream.llm.encoder import Encoder, get_vocabulary_path
from kerbstream.llm.queries import VOCABULARY


@pytest.fixture(scope="session")
def vocabulary() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return get_vocabulary_path(VOCABULARY)


@pytest.fixture(scope="session")
def encoder(vocabulary) -> Encoder:
    return Encoder(vocabulary)


@pytest.fixture(scope="session")
def ids_of(vocabulary):
    """Return a reference encoder that passes the full text directly to the ``tokenizers`` library."""
    tokenizer = Tokenizer.from_file(vocabulary)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
