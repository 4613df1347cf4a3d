"""Language identification using the character n-gram model with the lowest cross-entropy.

Text in an unseen language still has a best-scoring model, so predictions can be rejected. Rejection
is calibrated on held-out texts: each is scored once by its own language's model (genuine score) and
once by the best other model (impostor score), which simulates an unknown language.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, make_valid_utf8, pmod, when, xxhash64

from kerbstream.llm import ragged
from kerbstream.llm.calibration import Calibration
from kerbstream.llm.documents import row_key, text_or_empty
from kerbstream.llm.kneser_ney import Grams, KneserNey, compute_surprisals
from kerbstream.llm.tables import temporary_tables
from kerbstream.llm.udfs import map_blocks, text_udf
from kerbstream.operators.lookups import Materialiser, Lookup

UNDETERMINED = "und"

_PREDICTION_SCHEMA = "lang string, score double, cross_entropy double, rejected boolean"
_BLOCK_BYTES = 1024 * 1024
_CALIBRATION_FOLDS = 5
# Smooth scores with this many typical pseudo-characters, so a few unusual characters don't cause a rejection.
_PRIOR_CHARACTERS = 20
_ACCEPT_ALL = Calibration(0.0, math.inf)


@dataclass(frozen=True)
class LanguageIdentifier:
    """One n-gram model per language, with each model's training cross-entropy in bits per character."""

    order: int
    languages: Sequence[str]
    models: Sequence[KneserNey]
    usual_entropies: np.ndarray
    calibration: Calibration = _ACCEPT_ALL

    @classmethod
    def fit(
        cls, docs: DataFrame, order: int = 4, sample_size: int = 10_000
    ) -> "LanguageIdentifier":
        """Train on the ``text`` and ``lang`` columns of a sample of about ``sample_size`` whole documents.

        The sample is stratified equally by language and deduplicated. Rows with a null ``lang`` or
        no letters are ignored. With fewer than two languages, or too few texts for a holdout set,
        calibration is skipped and no text containing a letter is rejected.
        """
        with temporary_tables(docs.sparkSession) as materialise:
            sample = materialise(_sample_training_docs(docs, sample_size, materialise))
            counts = _count_grams(sample, order).toArrow()
            model = cls._estimate(counts, "n_training", order)
            trials = map_blocks(
                sample.where("is_aside"),
                model._trials,
                "genuine double, impostor double",
            ).toArrow()
        fitted = cls._estimate(counts, "n_all", order)
        if not trials.num_rows:
            return fitted
        return replace(
            fitted,
            calibration=Calibration.fit(
                *(np.sort(scores.to_numpy()) for scores in trials.columns)
            ),
        )

    def identify(self, text: Column | str, min_probability: float = 0.01) -> Column:
        """Return a struct of ``lang``, ``score``, ``cross_entropy`` (bits per character) and ``rejected``.

        ``score`` is the probability that the text is in any known language, times the predicted language's
        posterior among them. Ties are broken alphabetically. A text is rejected if the first probability is
        below ``min_probability``, but keeps its ``lang``. Null texts and texts with no letters are ``und``
        and rejected, with score 0. If no languages were trained, other texts are ``und`` and not rejected.
        """
        predict_udf = text_udf(
            lambda texts: self._verdicts(texts, min_probability),
            _PREDICTION_SCHEMA,
            _BLOCK_BYTES,
        )
        return predict_udf(make_valid_utf8(text))

    def drop_rejected(
        self, docs: DataFrame, min_probability: float = 0.01
    ) -> DataFrame:
        """Filter out the rows of ``docs`` that ``identify`` rejects, preserving all columns."""
        return docs.where(~self.identify(text_or_empty(), min_probability)["rejected"])

    @classmethod
    def _estimate(
        cls, counts: pa.Table, count_col: str, order: int
    ) -> "LanguageIdentifier":
        counts = counts.filter(pc.field(count_col) > 0).sort_by("gram")
        languages = sorted(counts["lang"].unique().to_pylist())
        models = []
        entropies = []
        for language in languages:
            subset = counts.filter(pc.field("lang") == language)
            grams = np.frombuffer(
                b"".join(subset["gram"].to_pylist()), np.uint32
            ).reshape(-1, order)
            models.append(KneserNey.estimate(grams, subset[count_col].to_numpy()))
            entropies.append(
                np.average(
                    compute_surprisals(models[-1:], grams)[0],
                    weights=subset[count_col].to_numpy(),
                )
            )
        return cls(order, languages, models, np.array(entropies))

    def _cross_entropies(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a (texts, languages) matrix of cross-entropies in bits per character, and the text lengths."""
        grams = Grams.of(texts, self.order)
        lengths = np.diff(grams.offsets)
        gram_ids = grams.numbers.astype(np.intp)
        bits = [
            ragged.sums(row[gram_ids], grams.offsets)
            for row in compute_surprisals(self.models, grams.distinct)
        ]
        return (
            np.reshape(bits, (len(bits), len(texts))) / np.maximum(lengths, 1)
        ).T, lengths

    def _excess(
        self, entropies: np.ndarray, lengths: np.ndarray, lang_ids: np.ndarray
    ) -> np.ndarray:
        """Return each text's length-smoothed excess cross-entropy over the given language's training baseline."""
        excess = (
            entropies[np.arange(len(lang_ids)), lang_ids]
            - self.usual_entropies[lang_ids]
        )
        return excess * lengths / (lengths + _PRIOR_CHARACTERS)

    def _trials(self, block: pa.RecordBatch) -> list[dict]:
        if len(self.languages) < 2:
            return []
        entropies, lengths = self._cross_entropies(block["text"])
        true_ids = (
            pc.index_in(block["lang"], pa.array(self.languages))
            .fill_null(-1)
            .to_numpy()
        )
        impostor_ids = np.where(
            np.arange(len(self.languages)) == true_ids[:, None], np.inf, entropies
        ).argmin(axis=1)
        is_valid = (true_ids >= 0) & (lengths > 0)
        genuine, impostor = (
            self._excess(entropies, lengths, ids)[is_valid]
            for ids in (true_ids, impostor_ids)
        )
        return [{"genuine": genuine, "impostor": impostor}]

    def _verdicts(self, texts: pa.Array, min_probability: float) -> pa.StructArray:
        entropies, lengths = self._cross_entropies(texts)
        undetermined = (lengths == 0) | (not self.languages)
        min_entropy = entropies.min(axis=1, initial=np.inf)
        best = np.zeros(len(texts), int)
        known_probability = np.ones(len(texts))
        posterior = 0.0
        if self.languages:
            best = entropies.argmin(axis=1)
            known_probability = self.calibration.probability(
                self._excess(entropies, lengths, best)
            )
            posterior = 1 / np.exp2(
                (min_entropy[:, None] - entropies) * lengths[:, None]
            ).sum(axis=1)
        predictions = {
            "lang": pa.array([*self.languages, UNDETERMINED]).take(
                np.where(undetermined, len(self.languages), best)
            ),
            "score": np.where(undetermined, 0.0, known_probability * posterior),
            "cross_entropy": pa.array(min_entropy, mask=undetermined),
            "rejected": (lengths == 0) | (known_probability < min_probability),
        }
        return pa.record_batch(predictions).to_struct_array()


def _sample_training_docs(
    docs: DataFrame, sample_size: int, materialise: Materialiser
) -> DataFrame:
    labelled = docs.select(
        row_key(), col("lang").cast("string"), text_or_empty()
    ).where("lang IS NOT NULL")
    lang_counts = Lookup(
        labelled.groupBy("lang").count(), "lang", "count", keep=materialise
    )
    quota = sample_size / max(lang_counts.entries("lang", "count").count(), 1)
    sampled = lang_counts.enrich(labelled, "lang", "count").where(
        pmod(xxhash64("key"), col("count")) < quota
    )
    deduplicated = sampled.select(
        "lang", make_valid_utf8("text").alias("text")
    ).distinct()
    return deduplicated.withColumn(
        "is_aside", pmod(xxhash64("text"), lit(_CALIBRATION_FOLDS)) == 0
    )


def _count_grams(sample: DataFrame, order: int) -> DataFrame:
    """Count n-grams per language, for both the full sample and the training split."""

    def count_block(block: pa.RecordBatch) -> list[dict]:
        grams = Grams.of(block["text"], order)
        languages = block["lang"].dictionary_encode()
        groups = 2 * languages.indices.to_numpy().astype(int) + block[
            "is_aside"
        ].to_numpy(zero_copy_only=False)
        pairs = np.repeat(groups << 32, np.diff(grams.offsets)) + grams.numbers
        pairs, counts = np.unique(pairs, return_counts=True)
        group, gram_ids = np.divmod(pairs, 2**32)
        gram = ragged.to_binaries(
            grams.distinct[gram_ids].ravel(), np.arange(len(gram_ids) + 1) * order
        )
        return [
            {
                "lang": languages.dictionary.take(group // 2),
                "gram": gram,
                "n": counts,
                "is_aside": group % 2 == 1,
            }
        ]

    block_counts = map_blocks(
        sample, count_block, "lang string, gram binary, n long, is_aside boolean"
    )
    n_training = F.sum(when(col("is_aside"), 0).otherwise(col("n")))
    return block_counts.groupBy("lang", "gram").agg(
        F.sum("n").alias("n_all"), n_training.alias("n_training")
    )
