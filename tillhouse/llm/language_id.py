"""Language identification: predict the language whose character model has the lowest cross-entropy.

Spark counts the n-grams of a bounded sample of each language. The smoothed models are broadcast,
and each text is scored in full in a single pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, get, lit, struct, xxhash64

from tillhouse.llm import arrays
from tillhouse.llm.batches import (
    Columns,
    map_batches,
    aggregate_counts,
    slice_text_batches,
    with_computed_columns,
)
from tillhouse.llm.kneser_ney import (
    CharacterModel,
    NGrams,
    ScoredSegments,
    cross_entropies,
)
from tillhouse.llm.tables import (
    bounded_sample,
    in_fold,
    read_table,
    temp_column_name,
    as_valid_text,
)
from tillhouse.operators.dedupe import top_per_group
from tillhouse.session import materialize_as_table

UNDETERMINED = "und"
_LETTER = r"\p{L}"
_CALIBRATION_FOLDS = 5
_STANDARD_ERRORS = 2
_NEWTON_STEPS = 50
_RIDGE = 0.01
_SCHEMA = "lang_pred string, score double, cross_entropy double, rejected boolean"


@dataclass(frozen=True)
class Calibration:
    """Confidence and rejection parameters, fitted on labelled held-out texts.

    A text's *excess* entropy is how far its cross-entropy exceeds the language's ``typical`` value,
    after allowing for sampling error at its length. The excess under the best model represents
    known languages; the excess under the runner-up is a proxy for unknown languages.
    """

    typical: np.ndarray
    sharpness: float = 1.0
    known_slope: float = 0.0
    known_intercept: float = np.inf
    highest_excess: float = np.inf

    @classmethod
    def fit(
        cls, held_out_scores: pa.Table, num_languages: int, false_rejection_rate: float
    ) -> Calibration:
        """Fit on ``_score_texts`` output for held-out texts. If it is empty, reject nothing."""
        if not len(held_out_scores):
            return cls(np.zeros(num_languages))
        scores = {
            name: held_out_scores[name].to_numpy()
            for name in held_out_scores.column_names
        }
        typical = np.full(num_languages, np.median(scores["entropy"]))
        for language in np.unique(scores["best"]):
            typical[language] = np.median(scores["entropy"][scores["best"] == language])
        known_excess = _excess_entropy(
            scores["entropy"], typical[scores["best"]], scores["length"]
        )
        unknown_excess = _excess_entropy(
            scores["rival_entropy"], typical[scores["rival"]], scores["length"]
        )
        slope, intercept = _fit_sigmoid(known_excess, unknown_excess)
        decision_boundary = -intercept / slope if slope < 0 else np.inf
        margin = (scores["rival_entropy"] - scores["entropy"]) * np.sqrt(
            scores["length"]
        )
        margin = np.where(scores["right"], margin, -margin)
        sharpness = max(_fit_sigmoid(margin, -margin)[0], 0.0)
        threshold = max(
            decision_boundary,
            np.quantile(known_excess, 1 - false_rejection_rate, method="higher"),
        )
        return cls(typical, sharpness, slope, intercept, threshold)


@dataclass(frozen=True)
class LanguageIdentifier:
    """A calibrated classifier with one character model for each of the sorted ``languages``."""

    languages: list[str]
    models: list[CharacterModel]
    calibration: Calibration

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        order: int = 4,
        documents_per_language: int = 3000,
        max_ngrams: int = 500_000,
        false_rejection_rate: float = 0.01,
        id_column: str = "doc_id",
        text_column: str = "text",
        language_column: str = "lang",
    ) -> LanguageIdentifier:
        """Train on about ``documents_per_language`` full texts per label.

        Rows with no label or no letters are ignored, and texts are deduplicated. The id is used
        only for sampling. ``max_ngrams`` caps the total model size by pruning each language's
        least frequent n-grams. ``false_rejection_rate`` is the maximum fraction of held-out sample
        texts that may be rejected.
        """
        labelled = docs.select(
            col(id_column).alias("id"),
            as_valid_text(text_column).alias("text"),
            col(language_column).cast("string").alias("language"),
        ).filter(col("language").isNotNull() & col("text").rlike(_LETTER))
        sample = materialize_as_table(
            bounded_sample(labelled, documents_per_language, ["id", "text"], "language")
            .select("language", "text")
            .distinct()
            .withColumn("held_out", xxhash64("text") % _CALIBRATION_FOLDS == 0)
        )
        ngrams_per_language = max(
            max_ngrams // max(sample.select("language").distinct().count(), 1), 1
        )
        frequency_order = [desc("count"), "gram", "held_out"]
        counts = _count_ngrams(sample, order)
        counts = top_per_group(
            counts, ["language"], frequency_order, ngrams_per_language, "rank"
        ).toArrow()
        languages = sorted(pc.unique(counts["language"]).to_pylist())
        models, calibration_models = [], []
        for language in languages:
            language_counts = counts.filter(pc.field("language") == language)
            train_counts = language_counts.filter(~pc.field("held_out"))
            models.append(_fit_character_model(language_counts, order))
            calibration_models.append(
                _fit_character_model(train_counts, order)
                if len(train_counts)
                else models[-1]
            )
        scores = _score_held_out(
            sample.filter("held_out"), languages, calibration_models
        )
        return cls(
            languages,
            models,
            Calibration.fit(scores, len(languages), false_rejection_rate),
        )

    def identify(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Add or overwrite ``lang_pred``, ``score``, ``cross_entropy`` and ``rejected``.

        ``lang_pred`` is the language with the lowest cross-entropy per symbol, with ties going to
        the first in sorted order. ``score`` estimates the probability that it is correct. A text is
        ``rejected`` if it is more likely to be in an unknown language. Short texts get a wider
        tolerance, and passages in another known language do not count towards rejection.

        Texts that are null, empty or have no letters are ``und``, score 0 and are rejected. If no
        models were trained, all other texts are also ``und`` but are not rejected. Each row is
        classified independently on its full text.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)
        valid_text = as_valid_text(text_column)
        return with_computed_columns(
            docs, valid_text, _SCHEMA, lambda texts: broadcast_model.value.judge(texts)
        )

    def drop_rejected(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Filter out the rows that ``identify`` rejects, leaving all columns unchanged."""
        row_column = temp_column_name()
        packed = docs.select(
            struct("*").alias(row_column), col(text_column).alias("text")
        )
        return self.identify(packed).filter(~col("rejected")).select(f"{row_column}.*")

    def judge(self, texts: pa.Array) -> Columns:
        """Compute the output columns of ``identify`` for one batch of non-null texts."""
        has_letter = pc.match_substring_regex(texts, _LETTER).to_numpy(
            zero_copy_only=False
        )
        if not self.models:
            return {
                "lang_pred": [UNDETERMINED] * len(texts),
                "score": np.zeros(len(texts)),
                "cross_entropy": [None] * len(texts),
                "rejected": ~has_letter,
            }
        calibration = self.calibration
        segments = ScoredSegments.of(self.models, texts)
        entropies = segments.entropies
        lengths = segments.lengths
        best = entropies.argmin(axis=1)
        min_entropy = entropies.min(axis=1)
        margins = (entropies - min_entropy[:, None]) * np.sqrt(lengths)[:, None]
        p_best_given_known = 1 / np.exp(-calibration.sharpness * margins).sum(axis=1)
        adjusted_entropy = min_entropy - _foreign_segment_cost(
            segments, best, calibration.typical
        )
        excess = _excess_entropy(adjusted_entropy, calibration.typical[best], lengths)
        p_known = arrays.sigmoid(
            calibration.known_slope * excess + calibration.known_intercept
        )
        return {
            "lang_pred": pc.if_else(
                has_letter, pa.array(self.languages).take(best), UNDETERMINED
            ),
            "score": np.where(has_letter, p_best_given_known * p_known, 0.0),
            "cross_entropy": pa.array(min_entropy, mask=~has_letter),
            "rejected": ~has_letter | (excess > calibration.highest_excess),
        }


def _excess_entropy(
    entropies: np.ndarray, typical: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the cross-entropy in excess of ``typical`` plus a standard-error tolerance.

    The standard error assumes that the per-symbol cost has a standard deviation close to its mean.
    """
    return entropies - typical * (
        1 + _STANDARD_ERRORS / np.sqrt(np.maximum(lengths, 1))
    )


def _foreign_segment_cost(
    segments: ScoredSegments, best: np.ndarray, typical: np.ndarray
) -> np.ndarray:
    """Return each text's extra bits per symbol from segments clearly in another known language."""
    text_lang = np.repeat(best, np.diff(segments.bounds))
    segment_lang = segments.bits.argmin(axis=0)
    entropies = segments.bits.min(axis=0) / np.maximum(segments.sizes, 1)
    is_foreign = (segment_lang != text_lang) & (
        _excess_entropy(entropies, typical[segment_lang], segments.sizes) <= 0
    )
    excess_bits = (
        segments.bits[text_lang, np.arange(len(text_lang))]
        - typical[text_lang] * segments.sizes
    )
    return segments.per_symbol(np.where(is_foreign, np.maximum(excess_bits, 0), 0))


def _count_ngrams(sample: DataFrame, order: int) -> DataFrame:
    def count_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_text_batches(batches):
            ngrams = NGrams.of(batch["text"], order)
            language_ids = (
                batch["language"]
                .dictionary_encode()
                .indices.to_numpy()
                .astype(np.int64)
            )
            group_ids = 2 * language_ids + batch["held_out"].to_numpy(
                zero_copy_only=False
            )
            row_indices = arrays.sizes_to_row_indices(np.diff(ngrams.bounds))
            unique_indices, codes = arrays.factorize(
                group_ids[row_indices] << 32 | ngrams.numbers
            )
            yield {
                "language": batch["language"].take(row_indices[unique_indices]),
                "held_out": batch["held_out"].take(row_indices[unique_indices]),
                "gram": arrays.pack_rows(
                    ngrams.distinct[ngrams.numbers[unique_indices]]
                ),
                "count": np.bincount(codes),
            }

    schema = "language string, held_out boolean, gram binary, count long"
    counts = map_batches(
        sample, schema, lambda batches: aggregate_counts(count_per_batch(batches))
    )
    return counts.groupBy("language", "held_out", "gram").agg(
        F.sum("count").alias("count")
    )


def _fit_character_model(counts: pa.Table, order: int) -> CharacterModel:
    ngrams = arrays.unpack_rows(counts["gram"].combine_chunks(), np.uint32, order)
    return CharacterModel.fit(ngrams, counts["count"].to_numpy())


def _score_held_out(
    held_out: DataFrame, languages: list[str], models: list[CharacterModel]
) -> pa.Table:
    """Score the held-out texts of the bounded sample and collect the metrics to the driver."""
    if not models:
        return pa.table({})
    broadcast_scorer = held_out.sparkSession.sparkContext.broadcast(
        partial(_score_texts, models)
    )
    schema = "best int, entropy double, rival int, rival_entropy double, length long"
    scored = with_computed_columns(
        held_out, col("text"), schema, lambda texts: broadcast_scorer.value(texts)
    )
    is_correct = get(lit(languages), "best") == col("language")
    return scored.withColumn("right", is_correct).drop(*held_out.columns).toArrow()


def _score_texts(models: list[CharacterModel], texts: pa.Array) -> Columns:
    entropies, lengths = cross_entropies(models, texts)
    if len(models) == 1:
        # A single model has no runner-up, so use the reversed text to simulate an unknown language.
        entropies = np.hstack(
            [entropies, cross_entropies(models, pc.utf8_reverse(texts))[0]]
        )
    best, runner_up = np.argsort(entropies, axis=1, kind="stable").T[:2] % len(models)
    min_entropy, runner_up_entropy = np.sort(entropies, axis=1).T[:2]
    return dict(
        best=best,
        entropy=min_entropy,
        rival=runner_up,
        rival_entropy=runner_up_entropy,
        length=lengths,
    )


def _fit_sigmoid(positives: np.ndarray, negatives: np.ndarray) -> tuple[float, float]:
    """Fit a logistic regression's slope and intercept; a small L2 penalty keeps them finite."""
    values = np.concatenate([np.sort(positives), np.sort(negatives)])
    design = np.column_stack([values, np.ones(len(values))])
    targets = np.arange(len(values)) < len(positives)
    weights = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        probs = arrays.sigmoid(design @ weights)
        hessian = design.T * (probs * (1 - probs)) @ design + _RIDGE * np.eye(2)
        weights -= np.linalg.solve(
            hessian, design.T @ (probs - targets) + _RIDGE * weights
        )
    return float(weights[0]), float(weights[1])


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, training on three quarters and holding out the rest."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", in_fold("doc_id", 4, 2)
    )
    predictions = LanguageIdentifier.fit(docs.filter(~col("held_out"))).identify(docs)
    output_columns = ["lang_pred", "score", "cross_entropy", "rejected"]
    return predictions.select("doc_id", "held_out", *output_columns)
