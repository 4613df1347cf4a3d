import numpy as np
import pyarrow as pa
import pytest

from kerbstream.llm.kneser_ney import Grams, KneserNey, compute_surprisals
from kerbstream.llm.language_id import LanguageIdentifier
from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from tests.support import collect_rows

SCHEMA = "doc_id long, text string, lang string"
TRAINING_ROWS = [
    *(
        (seed, generate_text(seed, 80, language), language)
        for language in ("aa", "bb")
        for seed in range(400)
    ),
    *((doc_id, text, None) for doc_id, text in make_edge_case_rows()),
    (1, None, "aa"),
    (2, "123", "no letters"),
]


@pytest.fixture(scope="module")
def identifier(spark):
    return LanguageIdentifier.fit(documents(spark, TRAINING_ROWS, SCHEMA))


def predict_languages(spark, identifier, texts):
    predictions_df = documents(spark, enumerate(texts)).select(
        "doc_id", identifier.identify("text")
    )
    return [prediction for _, prediction in sorted(collect_rows(predictions_df))]


def test_identifies_and_accepts_unseen_texts(spark, identifier):
    cases = [
        (generate_text(seed, seed - 997, language), language)
        for language in ("aa", "bb")
        for seed in range(1000, 1050)
    ]
    predictions = predict_languages(spark, identifier, [text for text, _ in cases])
    assert identifier.languages == ["aa", "bb"]
    assert [(prediction.lang, prediction.rejected) for prediction in predictions] == [
        (language, False) for _, language in cases
    ]
    assert all(0.9 < prediction.score <= 1 for prediction in predictions)


def test_unknown_language_is_rejected_but_assigned_a_known_label(spark, identifier):
    for prediction in predict_languages(
        spark, identifier, [generate_text(1, 50, "cc"), "jqx vvp fyd " * 20]
    ):
        assert (
            prediction.rejected
            and prediction.lang in identifier.languages
            and prediction.score < 0.01
        )


def test_prediction_uses_full_text(spark, identifier):
    (prediction,) = predict_languages(
        spark,
        identifier,
        [f"{generate_text(1, 3000)} {generate_text(2, 200_000, 'bb')}"],
    )
    assert (prediction.lang, prediction.rejected) == ("bb", False)


def test_texts_without_letters_are_undetermined(spark, identifier):
    predictions = predict_languages(
        spark, identifier, [None, "", " \n", "12 + 3", "😀", "\u0301"]
    )
    assert set(map(tuple, predictions)) == {("und", 0.0, None, True)}


@pytest.mark.parametrize(
    ("rows", "language"), [([], "und"), (TRAINING_ROWS[:30], "aa")]
)
def test_model_with_fewer_than_two_languages_rejects_only_texts_without_letters(
    spark, rows, language
):
    identifier = LanguageIdentifier.fit(documents(spark, rows, SCHEMA))
    assert predict_languages(spark, identifier, ["jqx"])[0].lang == language
    docs_df = documents(spark, [(1, "jqx"), (1, "jqx"), (2, None)])
    assert collect_rows(identifier.drop_rejected(docs_df)) == collect_rows(
        docs_df.where("doc_id = 1")
    )


def train_ngram_model(text: str, order: int) -> KneserNey:
    ngrams = Grams.of(pa.array([text]), order)
    return KneserNey.estimate(ngrams.distinct, np.bincount(ngrams.numbers))


@pytest.mark.parametrize("context", ["ka", " s", "zz"])
def test_probabilities_sum_to_one_for_seen_and_unseen_contexts(context):
    ngrams = np.array(
        [[*map(ord, context), code_point] for code_point in range(2**16)], np.uint32
    )
    assert np.exp2(
        -compute_surprisals([train_ngram_model(generate_text(1, 200), 3)], ngrams)
    ).sum() == pytest.approx(1)


def test_lower_orders_use_continuation_counts():
    # "u" is more frequent than "e", but only ever follows "q".
    ngrams = np.array([[ord("z"), ord(letter)] for letter in "ue"], np.uint32)
    ((u_surprisal, e_surprisal),) = compute_surprisals(
        [train_ngram_model("qu " * 50 + "be de fe", 2)], ngrams
    )
    assert u_surprisal > e_surprisal
