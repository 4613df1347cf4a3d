"""Document-level text features that distinguish prose from menus, all-caps text, symbol noise and repetition.

Lengths are log-transformed and ratios are converted to log-odds, which makes them roughly normal
within a class. Each text is smoothed with pseudo-counts from one sentence of typical prose, so very
short texts can't produce extreme values.
"""

import string
from itertools import starmap

import numpy as np
import pyarrow as pa

from kerbstream.llm import ragged
from kerbstream.llm.strings import Strings, shingles

_PROSE_PUNCTUATION = ".,;:'\"()-"
# Maps each byte class to its characters and their typical frequency in prose.
_BYTE_CLASSES = {
    "capitals": (string.ascii_uppercase, 0.02),
    "digits": (string.digits, 0.0),
    "prose_marks": (_PROSE_PUNCTUATION, 0.03),
    "symbols": (
        "".join(char for char in string.punctuation if char not in _PROSE_PUNCTUATION),
        0.0,
    ),
}
_NOT_LINE_END = bytes(byte not in b"\r\n" for byte in range(256))
_SHORT_WORD_BYTES = 3
_TYPICAL_WORDS = 20
_TYPICAL_WORD_BYTES = 6
_TYPICAL_SHORT_SHARE = 0.35
# Keeps the log-odds of rare events stable across text lengths.
_LOG_ODDS_SMOOTHING = 0.01

FEATURES = (
    "words",
    "word_length",
    "words_per_line",
    *_BYTE_CLASSES,
    "short_words",
    "repeated_words",
    "repeated_trigrams",
    "repeated_lines",
)


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return a row of ``FEATURES`` for each text. Nulls are treated as empty strings."""
    block = Strings.of(texts)
    (words, word_offsets), (lines, line_offsets) = block.lower().words(), block.words(
        _NOT_LINE_END
    )
    n_words = np.diff(word_offsets) + _TYPICAL_WORDS
    hashes = words.hashes()

    def byte_class_log_odds(characters: str, prior: float) -> np.ndarray:
        is_member = block.classify(
            bytes(chr(byte) in characters for byte in range(256))
        )
        n_prior = _TYPICAL_WORDS * _TYPICAL_WORD_BYTES
        return _log_odds(
            (ragged.sums(is_member, block.offsets, np.int64) + n_prior * prior)
            / (block.lengths + n_prior)
        )

    def smoothed_mean(values: np.ndarray, prior: float) -> np.ndarray:
        return (ragged.sums(values, word_offsets) + _TYPICAL_WORDS * prior) / n_words

    columns = [
        np.log(n_words / _TYPICAL_WORDS),
        np.log(smoothed_mean(words.lengths, _TYPICAL_WORD_BYTES)),
        np.log(n_words / (np.diff(line_offsets) + 1)),
        *starmap(byte_class_log_odds, _BYTE_CLASSES.values()),
        _log_odds(
            smoothed_mean(words.lengths <= _SHORT_WORD_BYTES, _TYPICAL_SHORT_SHARE)
        ),
        _repetition_log_odds(hashes, word_offsets),
        _repetition_log_odds(*shingles(hashes, word_offsets, 3)),
        _repetition_log_odds(lines.hashes(), line_offsets),
    ]
    return np.column_stack(columns)


def has_words(features: np.ndarray) -> np.ndarray:
    return features[:, FEATURES.index("words")] > 0


def _repetition_log_odds(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    totals, (_, distinct_offsets) = np.diff(offsets), ragged.unique_per_row(
        hashes, offsets
    )
    return _log_odds((totals - np.diff(distinct_offsets)) / (totals + _TYPICAL_WORDS))


def _log_odds(ratios: np.ndarray) -> np.ndarray:
    return np.log((ratios + _LOG_ODDS_SMOOTHING) / (1 - ratios + _LOG_ODDS_SMOOTHING))
