import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from kerbstream.llm.class_lm import DISCOUNT, ClassLanguageModel
from kerbstream.llm.contexts import count_contexts
from kerbstream.llm.exchange import (
    choose_best_class,
    run_exchange_clustering,
    log_likelihood,
)
from tests.llm.corpus import ascii_lower, documents, make_edge_case_rows, generate_text
from tests.support import assert_same_rows

# A synthetic grammar that cycles through three word classes in a fixed order.
WORD_CLASSES = [
    [f"{prefix}{i}" for i in range(6)] for prefix in ("who", "does", "what")
]


def generate_sentences(seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        rng.choice(word_class) for _ in range(30) for word_class in WORD_CLASSES
    )


def tokenize_text(text: str | None) -> list[bytes]:
    return [*ascii_lower(text).encode().split(), b""]


TRAINING_ROWS = [
    *((seed, generate_sentences(seed)) for seed in range(60)),
    *(row for row in make_edge_case_rows() if len(row[1] or "") < 9000),
]
TOKEN_COUNTS = Counter(
    token for _, text in TRAINING_ROWS for token in tokenize_text(text)
)
SCORING_ROWS = [*TRAINING_ROWS, *make_edge_case_rows(), (None, "never SEEN before")]


@pytest.fixture(scope="module")
def model(spark):
    # Only the frequent words fit in the lexicon, which forces a join to look up the rest.
    return ClassLanguageModel.fit(
        documents(spark, TRAINING_ROWS), n_classes=6, n_endings=8, lexicon_bytes=800
    )


def compute_class_log_probs(
    model: ClassLanguageModel, tokens: list[bytes]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's class and its log10 emission probability given that class."""
    lexicon = model.lexicon.value
    tables = model.tables
    units, _ = lexicon.look_up(pa.array(tokens))
    counts = np.array([TOKEN_COUNTS[token] for token in tokens])
    log_factors = np.where(
        counts > 0, np.log10(np.maximum(counts, 1) - DISCOUNT), tables.unseen[units]
    )
    log_factors[units < lexicon.n_frequent] = 0
    return tables.classes[units], tables.emissions[units] + log_factors


def test_scores_match_per_token_reference(spark, model):
    def compute_expected_row(doc_id: int | None, text: str | None) -> tuple:
        tokens = tokenize_text(text)
        base_score = sum(
            math.log10(
                (TOKEN_COUNTS[token] + 0.1)
                / (TOKEN_COUNTS.total() + 0.1 * (len(TOKEN_COUNTS) + 1))
            )
            for token in tokens
        )
        classes, emissions = compute_class_log_probs(model, [b"", *tokens])
        score = (
            model.tables.transitions[classes[:-1], classes[1:]].sum()
            + emissions[1:].sum()
        )
        return (
            doc_id,
            len(tokens),
            sum(token in TOKEN_COUNTS for token in tokens),
            round(base_score, 4),
            round(float(score), 4),
        )

    scored_rows = model.score(documents(spark, SCORING_ROWS)).collect()
    actual = [
        (*row[:3], round(row.base_score, 4), round(row.score, 4)) for row in scored_rows
    ]
    assert (
        len(model.lexicon.value.index) < model.n_words == len(TOKEN_COUNTS)
        and model.n_tokens == TOKEN_COUNTS.total()
    )
    assert_same_rows(actual, [compute_expected_row(*row) for row in SCORING_ROWS])


def test_next_word_probabilities_sum_to_one(model):
    tables = model.tables
    suffix_units = slice(model.lexicon.value.n_frequent, None)
    classes, emissions = compute_class_log_probs(model, list(TOKEN_COUNTS))
    seen_probs = 10 ** (tables.transitions[:, classes] + emissions)
    unseen_probs = 10 ** (
        tables.transitions[:, tables.classes[suffix_units]]
        + (tables.emissions + tables.unseen)[suffix_units]
    )
    assert seen_probs.sum(axis=1) + unseen_probs @ tables.n_unseen[
        suffix_units
    ] == pytest.approx(1)


def test_clustering_separates_word_classes(spark, model):
    first, second, third = (
        set(compute_class_log_probs(model, [word.encode() for word in word_class])[0])
        for word_class in WORD_CLASSES
    )
    assert not (first & second or second & third or first & third)
    rows = [
        (1, generate_sentences(999)),
        (2, " ".join(reversed(generate_sentences(999).split()))),
        (3, generate_text(1, 90, "cc")),
    ]
    fluent_doc, reversed_doc, oov_doc = (
        model.score(documents(spark, rows)).orderBy("doc_id").collect()
    )
    assert (
        fluent_doc.score > fluent_doc.base_score > reversed_doc.score
        and fluent_doc.perplexity < 8 < 100 < oov_doc.perplexity
    )


def test_best_class_matches_brute_force_likelihood():
    rng = np.random.default_rng(0)
    units = rng.integers(12, size=300)
    classes = rng.integers(4, size=12)
    bigrams = np.zeros((12, 12))
    np.add.at(bigrams, (np.roll(units, 1), units), 1)

    def count_bigrams_after_move(unit: int, new_class: int) -> np.ndarray:
        membership = np.eye(4)[np.where(np.arange(12) == unit, new_class, classes)]
        return membership.T @ bigrams @ membership

    for unit, current_class in enumerate(classes):
        other_membership = np.eye(4)[classes] * (np.arange(12) != unit)[:, None]
        context_counts = (
            bigrams[unit] @ other_membership,
            bigrams[:, unit] @ other_membership,
            bigrams[unit, unit],
        )
        likelihoods = [
            log_likelihood(count_bigrams_after_move(unit, new_class))
            for new_class in range(4)
        ]
        assert likelihoods[
            choose_best_class(
                count_bigrams_after_move(unit, current_class),
                current_class,
                *context_counts,
            )
        ] == pytest.approx(max(likelihoods))


def test_large_bigram_counts_do_not_overflow(spark):
    units = np.repeat([0, 1, 2], [65_536, 65_537, 200_000])
    contexts = count_contexts(
        documents(spark, [(1, "")]).select("text"), lambda block: units, len(units)
    )
    assert run_exchange_clustering(contexts, 3, 3, 0)[1].tolist() == [
        [65_535, 1, 0],
        [0, 65_536, 1],
        [1, 0, 199_999],
    ]


def test_frequent_words_get_distinct_units_in_large_vocabulary(spark):
    words = [f"{i}ing" for i in range(4500)]
    rows = [*((doc_id, " ".join(words)) for doc_id in range(10)), (10, "rare " * 9)]
    lexicon = ClassLanguageModel.fit(documents(spark, rows), n_steps=0).lexicon.value
    *units, rare_unit = lexicon.look_up(pa.array([*words, "rare"], pa.binary()))[0]
    assert (
        len(set(units)) == len(words) and max(units) < lexicon.n_frequent <= rare_unit
    )


@pytest.mark.parametrize("lexicon_bytes", [0, 300])
def test_lexicon_overflow_preserves_frequent_word_units_and_bigrams(
    spark, lexicon_bytes
):
    model = ClassLanguageModel.fit(
        documents(spark, TRAINING_ROWS), 6, 2, n_endings=8, lexicon_bytes=lexicon_bytes
    )
    lexicon = model.lexicon.value
    classes = model.tables.classes
    unit_by_word = dict(
        zip(TOKEN_COUNTS, lexicon.look_up(pa.array(list(TOKEN_COUNTS)))[0])
    )
    unit_by_word |= {
        bytes(row.word): row.unit for row in model.overflow.table.collect()
    }
    words_per_unit = Counter(unit_by_word.values())
    assert model.overflow.n_words and all(
        words_per_unit[unit_by_word[word]] == 1
        for word in TOKEN_COUNTS
        if TOKEN_COUNTS[word] >= 10
    )

    class_sequence = classes[
        [
            unit_by_word[token]
            for _, text in TRAINING_ROWS
            for token in tokenize_text(text)
        ]
    ]
    weights = np.bincount(class_sequence, minlength=6) + np.bincount(
        classes, minlength=6
    )
    bigrams = np.tile(6 * weights / weights.sum(), (6, 1))
    np.add.at(bigrams, (np.roll(class_sequence, 1), class_sequence), 1)

    def compute_expected_row(doc_id: int | None, text: str | None) -> tuple:
        token_classes, counts = np.array(
            [
                (classes[unit_by_word[token]], TOKEN_COUNTS[token])
                for token in tokenize_text(text)
            ]
        ).T
        probs = (bigrams / bigrams.sum(axis=1, keepdims=True))[
            np.roll(token_classes, 1), token_classes
        ]
        probs *= (
            np.where(counts >= 10, counts + 1, counts - DISCOUNT)
            / weights[token_classes]
        )
        return doc_id, len(token_classes), round(float(np.log10(probs).sum()), 4)

    scored_rows = model.score(documents(spark, TRAINING_ROWS)).collect()
    actual = [(row.doc_id, row.n_known, round(row.score, 4)) for row in scored_rows]
    assert_same_rows(actual, [compute_expected_row(*row) for row in TRAINING_ROWS])
