"""Document scoring with a class-based bigram model (Brown et al., 1992).

A word's probability is P(class | previous class) * P(word | class). Words and bigrams are counted
over all training texts, and the classes come from ``exchange``.

Counts of the most frequent words are broadcast with the model. Long-tail counts stay in a table and
are joined in where needed, so every count is exact regardless of vocabulary size.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    inline,
    lit,
    log10,
    monotonically_increasing_id,
)

from kerbstream.llm import ragged
from kerbstream.llm.contexts import count_contexts
from kerbstream.llm.documents import doc_id, text_or_empty
from kerbstream.llm.exchange import run_exchange_clustering
from kerbstream.llm.lexicon import (
    Lexicon,
    Overflow,
    Tokens,
    count_words,
    look_up_all,
    is_overflow_word,
)
from kerbstream.llm.tables import store
from kerbstream.llm.udfs import map_blocks, share

# Subtracted from the count of each word in a shared unit, and redistributed to the unit's unseen words.
DISCOUNT = 0.5
# That mass is split among this many unseen words per seen word, so gibberish is never more likely than rare words.
UNSEEN_TO_SEEN_RATIO = 2
# Additive smoothing constant for the baseline unigram model.
BASE_SMOOTHING = 0.1

_PARTIAL_SCORE_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double, "
    "tail array<struct<word: binary, if_unseen: double>>"
)


@dataclass(frozen=True)
class ClassTables:
    """Smoothed model parameters in log10 space. Probabilities sum to 1 for each preceding class.

    For a frequent word's unit, ``emissions`` holds P(word | class). For a suffix unit it omits
    one factor: the word's discounted count, or ``unseen`` for an out-of-vocabulary word.
    Each unit is assumed to have ``n_unseen`` such words.

    Only ``classes`` covers the overflow units. Their probabilities are derived from ``class_weights``.
    """

    classes: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray
    unseen: np.ndarray
    n_unseen: np.ndarray
    class_weights: np.ndarray

    @classmethod
    def smooth(
        cls,
        classes: np.ndarray,
        bigrams: np.ndarray,
        unit_tokens: np.ndarray,
        unit_words: np.ndarray,
        n_frequent: int,
    ) -> "ClassTables":
        """Apply add-one smoothing to unit counts and interpolate class transitions with the class priors."""
        n_classes = len(bigrams)
        weights = unit_tokens + 1.0
        class_weights = bigrams.sum(axis=1) + np.bincount(classes, minlength=n_classes)
        smoothed_bigrams = bigrams + n_classes * class_weights / class_weights.sum()
        transitions = smoothed_bigrams / smoothed_bigrams.sum(axis=1, keepdims=True)
        emissions = (
            np.where(np.arange(len(weights)) < n_frequent, weights, 1)
            / class_weights[classes[: len(weights)]]
        )
        # No word maps to an empty class, so its log probability is never used.
        transitions[:, class_weights == 0] = 1
        n_unseen = UNSEEN_TO_SEEN_RATIO * (unit_words + 1)
        unseen = (DISCOUNT * unit_words + 1) / n_unseen
        return cls(
            classes,
            np.log10(transitions),
            np.log10(emissions),
            np.log10(unseen),
            n_unseen,
            class_weights,
        )


@dataclass(frozen=True)
class ClassLanguageModel:
    """A fitted model whose ``vocabulary`` table has ``n_words`` distinct words and ``n_tokens`` total occurrences."""

    vocabulary: DataFrame
    lexicon: Broadcast
    overflow: Overflow
    tables: ClassTables
    n_tokens: int
    n_words: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        n_classes: int = 64,
        n_steps: int = 12,
        n_endings: int = 1000,
        lexicon_bytes: int = 24 * 1024 * 1024,
    ) -> "ClassLanguageModel":
        """Train on every row of ``docs``, including duplicates.

        Texts are tokenized on ASCII whitespace, with A to Z lowercased and an end token appended.
        A null or empty text yields only the end token. See ``lexicon`` for how units are defined.
        """
        vocabulary = store(count_words(docs))
        n_tokens, n_words = vocabulary.agg(
            coalesce(F.sum("count"), lit(0)), F.count("*")
        ).first()
        lexicon = Lexicon.of(vocabulary, n_endings, lexicon_bytes)
        lexicon_bc = share(docs.sparkSession, lexicon)
        overflow = Overflow.of(vocabulary, lexicon)
        texts = overflow.attach(docs.select(text_or_empty()), lexicon_bc)
        contexts = count_contexts(
            texts, lambda block: _look_up_token_units(block, lexicon_bc.value), n_tokens
        )
        classes, bigrams = run_exchange_clustering(
            contexts, lexicon.n_units + overflow.n_words, n_classes, n_steps
        )
        unit_tokens, unit_words = _unit_totals(
            vocabulary.where(~is_overflow_word(lexicon)), lexicon_bc, lexicon.n_units
        )
        tables = ClassTables.smooth(
            classes, bigrams, unit_tokens, unit_words, lexicon.n_frequent
        )
        return cls(vocabulary, lexicon_bc, overflow, tables, n_tokens, n_words)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity`` for every row.

        ``n_known`` counts the tokens seen in training. ``score`` is the text's log10 probability, and
        ``base_score`` is the same under a unigram model that adds ``BASE_SMOOTHING`` to each count. Both are
        finite for any text, even if the model was fitted on an empty corpus.
        """
        lexicon_bc = self.lexicon
        tables_bc = share(docs.sparkSession, self.tables)
        texts = self.overflow.attach(docs.select(doc_id(), text_or_empty()), lexicon_bc)
        scored = map_blocks(
            texts,
            lambda block: [_score_block(block, lexicon_bc.value, tables_bc.value)],
            _PARTIAL_SCORE_SCHEMA,
        )
        partial_scores = store(scored.withColumn("row", monotonically_increasing_id()))

        count = col("count")
        # Adaptive query execution handles join skew from words that are frequent here but were rare in training.
        tail_words = partial_scores.select("row", inline("tail")).join(
            self.vocabulary.hint("merge"), "word", "left"
        )
        tail_scores = tail_words.select(
            "row",
            count.isNotNull().cast("long").alias("n_known"),
            log10(coalesce(count, lit(0)) + BASE_SMOOTHING).alias("base_score"),
            coalesce(log10(count - DISCOUNT), "if_unseen").alias("score"),
        )
        all_scores = partial_scores.drop("tail").unionByName(
            tail_scores, allowMissingColumns=True
        )
        sums = (
            F.sum(name).alias(name)
            for name in ("n_tokens", "n_known", "base_score", "score")
        )
        totals = (
            all_scores.groupBy("row")
            .agg(F.max("doc_id").alias("doc_id"), *sums)
            .drop("row")
        )
        base_log_normalizer = math.log10(
            self.n_tokens + BASE_SMOOTHING * (self.n_words + 1)
        )
        return totals.withColumns(
            {
                "base_score": col("base_score") - col("n_tokens") * base_log_normalizer,
                "perplexity": F.pow(10, -col("score") / col("n_tokens")),
            }
        )


def _look_up_token_units(block: pa.RecordBatch, lexicon: Lexicon) -> np.ndarray:
    tokens = Tokens.of(block["text"])
    return look_up_all(tokens.distinct, lexicon, block)[0][tokens.numbers]


def _unit_totals(
    vocabulary: DataFrame, lexicon_bc: Broadcast, n_units: int
) -> np.ndarray:
    """Count the tokens and distinct words in each unit."""

    def assign_units(block: pa.RecordBatch) -> Iterator[dict]:
        yield {
            "unit": lexicon_bc.value.look_up(block["text"])[0],
            "count": block["count"],
        }

    word_units = map_blocks(
        vocabulary.withColumnRenamed("word", "text"),
        assign_units,
        "unit int, count long",
    )
    units, *columns = (
        word_units.groupBy("unit").agg(F.sum("count"), F.count("*")).toArrow().columns
    )
    totals = np.zeros((2, n_units), np.int64)
    totals[:, units.to_numpy()] = [column.to_numpy() for column in columns]
    return totals


def _score_block(block: pa.RecordBatch, lexicon: Lexicon, tables: ClassTables) -> dict:
    """Compute partial scores. Rare words missing from the lexicon go in ``tail`` so their counts can be joined in."""
    tokens = Tokens.of(block["text"])
    units, counts = look_up_all(tokens.distinct, lexicon, block)
    has_count = counts > 0
    is_overflow = units >= lexicon.n_units
    word_factors = np.where(
        has_count & (units >= lexicon.n_frequent), counts - DISCOUNT, 1
    )
    log_emissions = tables.emissions.take(units, mode="clip") + np.log10(word_factors)
    overflow_weights = tables.class_weights[tables.classes[units[is_overflow]]]
    log_emissions[is_overflow] = np.log10((counts[is_overflow] + 1) / overflow_weights)
    classes = tables.classes[units][tokens.numbers]
    log_probs = (
        tables.transitions[np.roll(classes, 1), classes] + log_emissions[tokens.numbers]
    )

    tail_positions = np.flatnonzero(~has_count[tokens.numbers])
    tail_ids = tokens.numbers[tail_positions]
    tail = pa.record_batch(
        {
            "word": tokens.distinct.take(tail_ids),
            "if_unseen": tables.unseen[units[tail_ids]],
        }
    )
    tail_offsets = np.searchsorted(tail_positions, tokens.offsets)
    return {
        "doc_id": block["doc_id"],
        "n_tokens": np.diff(tokens.offsets),
        "n_known": np.diff(tokens.offsets - tail_offsets),
        "base_score": ragged.sums(
            (np.log10(counts + BASE_SMOOTHING) * has_count)[tokens.numbers],
            tokens.offsets,
        ),
        "score": ragged.sums(log_probs, tokens.offsets),
        "tail": ragged.to_lists(tail.to_struct_array(), tail_offsets),
    }
