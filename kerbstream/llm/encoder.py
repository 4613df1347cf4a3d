"""Turning texts into token ids with a vocabulary file of the ``tokenizers`` library.

A byte-level BPE tokenizer never merges across the start of a run of white space, or across the
step from a letter to a punctuation mark. Texts are cut at those places, and the library is asked
only about the pieces that a worker hasn't met yet, which is a small share of them.
"""

import os
import string
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, models, pre_tokenizers

from kerbstream.llm import ragged
from kerbstream.llm.strings import StringIndex, Strings

END_ID = 0

_PIECES_PER_CALL = 512
_SPACE, _LETTER, _MARK, _OTHER, _CONTROL = range(5)
# The last two bytes in UTF-8 of all white space beyond ASCII, which ends at U+3000.
_MULTIBYTE_SPACES = [
    int.from_bytes(chr(code).encode()[-2:])
    for code in range(0x80, 0x3001)
    if chr(code).isspace()
]


def get_vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary in ``folder``, or in the one that ``TOKENIZER_DIR`` names."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"]) / name)


class Encoder:
    """Gives each text the ids of ``encode(text, add_special_tokens=False)``, and then ``end_id``.

    The file is read where the encoder is made, and travels with it. Any truncation or padding in
    it is turned off. The memory of pieces starts afresh when they exceed ``memory_bytes``. Other
    kinds of tokenizer get whole texts.
    """

    def __init__(
        self, path: str, end_id: int = END_ID, memory_bytes: int = 24 * 1024 * 1024
    ):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self.end_id = end_id
        self.id_type = np.dtype(
            "<u2" if max(end_id, *vocabulary.values()) < 2**16 else "<u4"
        )

        added = "".join(
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        self._byte_kinds = bytes(
            _classify_character(chr(byte), added) for byte in range(256)
        )
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._can_cut = _is_plain_byte_level(self._tokenizer)
        self._memory_bytes = memory_bytes
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids of all texts end to end, and their offsets. A null text is empty."""
        ids, offsets = (
            self._encode_pieces(texts) if self._can_cut else self._encode_whole(texts)
        )
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = [
            self._tokenizer.encode(text or "", add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
        return np.fromiter(chain(*ids), self.id_type), ragged.lengths_to_offsets(
            np.fromiter(map(len, ids), np.int64)
        )

    def _encode_pieces(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._known.strings.nbytes > self._memory_bytes:
            self._forget()
        block = Strings.of(texts)
        cuts = self._cuts(block)
        pieces = ragged.to_binaries(
            np.frombuffer(block.data, np.uint8), cuts
        ).dictionary_encode()
        numbers = self._known.find(pieces.dictionary)
        is_new = numbers < 0
        numbers[is_new] = self._learn(pieces.dictionary.filter(is_new))
        ids, offsets = ragged.from_lists(
            self._known_ids.take(numbers).take(pieces.indices)
        )
        return ids, offsets[np.searchsorted(cuts, block.offsets)]

    def _cuts(self, block: Strings) -> np.ndarray:
        data = np.frombuffer(block.data, np.uint8)
        kinds = block.classify(self._byte_kinds)
        before, after = kinds[:-1], kinds[1:]
        is_cut = np.zeros(len(data) + 1, bool)
        is_cut[1:-1] = (after == _SPACE) & (before != _SPACE) & (before != _CONTROL)
        after_wide = np.flatnonzero(is_cut[2:] & (data[1:] > 127)) + 2
        is_cut[after_wide] = ~np.isin(
            data[after_wide - 2].astype(int) << 8 | data[after_wide - 1],
            _MULTIBYTE_SPACES,
        )
        is_cut[1:-1] |= (after == _MARK) & (before == _LETTER)
        is_cut[block.offsets] = True
        return np.flatnonzero(is_cut)

    def _learn(self, pieces: pa.BinaryArray) -> np.ndarray:
        """Have the library encode new pieces, remember their ids, and return their numbers."""
        # A task has one core, so the library need not start threads of its own.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        calls = batched(
            pieces.cast(pa.string()).to_numpy(zero_copy_only=False), _PIECES_PER_CALL
        )
        encode = self._tokenizer.encode_batch_fast
        encoded = (
            encode([list(words)], is_pretokenized=True, add_special_tokens=False)[0].ids
            for words in calls
        )
        ids = np.fromiter(chain.from_iterable(encoded), self.id_type)
        offsets = np.searchsorted(
            ragged.lengths_to_offsets(self._token_bytes[ids]),
            Strings.of(pieces).offsets,
        )
        self._known_ids = pa.concat_arrays(
            [self._known_ids, ragged.to_lists(ids, offsets)]
        )
        return self._known.add(pieces)

    def _forget(self) -> None:
        self._known = StringIndex()
        self._known_ids = pa.array([], pa.list_(pa.from_numpy_dtype(self.id_type)))


def _classify_character(character: str, in_added_tokens: str) -> int:
    if character in string.whitespace:
        return _SPACE
    if character in string.ascii_letters:
        return _LETTER
    if character in string.punctuation and character not in in_added_tokens:
        return _MARK
    return _CONTROL if character < " " else _OTHER


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    """Tell whether pieces are encoded independently, and every character of a token stands for one byte."""
    splitter = tokenizer.pre_tokenizer
    model = tokenizer.model
    added = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(splitter, pre_tokenizers.ByteLevel)
        and splitter.use_regex
        and not splitter.add_prefix_space
        and isinstance(model, models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and all(tokenizer.token_to_id(byte) is not None for byte in splitter.alphabet())
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added
        )
        and all(
            "!" <= character <= "~" for token in added for character in token.content
        )
    )
