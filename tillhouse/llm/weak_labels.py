"""Weak supervision for text quality: heuristic labellers and a label model of their accuracy."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, lit, when

from tillhouse.llm import arrays
from tillhouse.llm.batches import Columns, with_computed_columns
from tillhouse.llm.tables import as_valid_text
from tillhouse.llm.words import WHITE_SPACE, Words, build_translation_table

# Fitting collects up to 3 ** MAX_LABELLERS vote patterns to the driver.
MAX_LABELLERS = 12
_PUNCTUATION = b".,;:!?'\"()-"
_SENTENCE_ENDS = list(b".!?")
_MIN_WORDS = 20
_EM_STEPS = 100
# Pseudo-counts that prevent label switching, indexed by class and then by vote (bad, good).
_PRIOR_VOTES = np.array([[1.0, 1.0], [0.1, 10.0]])
_TEXT_STATS_SCHEMA = (
    "n_words long, mean_word_bytes double, symbol_share double, digit_share double, "
    "upper_share double, ragged_word_share double, sentence_end_share double, "
    "stutter_share double, top_word_share double, repeated_phrase_share double"
)

_LOWER_CASE = ascii_lowercase.encode() + bytes(range(0x80, 0x100))
# Maps text to word shapes, e.g. "Hello, 42!" to "Aaaaa, 00!".
SHAPE_TABLE = build_translation_table(WHITE_SPACE, lower=False).translate(
    bytes.maketrans(
        _LOWER_CASE + (ascii_uppercase + digits).encode(),
        b"a" * len(_LOWER_CASE) + b"A" * len(ascii_uppercase) + b"0" * len(digits),
    )
)
_IS_ALPHANUMERIC = np.isin(np.arange(256), list(b"aA0"))
_IS_SYMBOL = ~np.isin(np.arange(256), list(b"aA0 " + _PUNCTUATION))


def default_labellers() -> dict[str, Column]:
    """Return the default labelling functions over the columns added by ``with_measures``.

    Each votes true for good, false for bad, or null to abstain. They overlap on purpose, because
    the label model learns only from their agreement.
    """

    def vote(
        metric: str, good_below: float, bad_above: float, min_words: int = 1
    ) -> Column:
        label = when(col(metric) < good_below, True).when(
            col(metric) > bad_above, False
        )
        return when(col("n_words") >= min_words, label)

    has_typical_sentence_length = col("sentence_end_share").between(0.01, 0.5)
    return {
        "symbols": vote("symbol_share", 0.03, 0.06),
        "digits": vote("digit_share", 0.1, 0.3),
        "shouting": vote("upper_share", 0.2, 0.5, min_words=3),
        "ragged_words": vote("ragged_word_share", 0.1, 0.25),
        "long_words": vote("mean_word_bytes", 12, 25),
        "stutter": vote("stutter_share", 0.1, 0.3),
        "one_word": vote("top_word_share", 0.2, 0.3, _MIN_WORDS),
        "repetition": vote("repeated_phrase_share", 0.3, 0.6),
        "sentences": when(
            col("n_words") >= 3 * _MIN_WORDS, has_typical_sentence_length
        ),
    }


def with_measures(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add the document-level statistics used by the labellers. All are 0 for text with no words."""
    return with_computed_columns(
        docs, as_valid_text(text_column), _TEXT_STATS_SCHEMA, _compute_text_stats
    )


def _compute_text_stats(texts: pa.Array) -> Columns:
    words = Words.of(texts)
    shapes = Words.of(texts, SHAPE_TABLE)
    word_count = np.maximum(words.counts, 1)
    byte_count = arrays.row_sums(words.ends - words.starts, words.bounds)

    def byte_share(mask: np.ndarray) -> np.ndarray:
        return arrays.row_sums(mask, shapes.byte_bounds, np.int32) / np.maximum(
            byte_count, 1
        )

    def word_share(mask: np.ndarray) -> np.ndarray:
        return arrays.row_sums(mask, words.bounds, np.int32) / word_count

    last = shapes.data[shapes.ends - 1]
    second_last = shapes.data[shapes.ends - 2]
    _, word_freqs, freq_offsets = arrays.distinct_in_rows(words.hashes, words.bounds)
    max_word_freq = np.zeros(len(texts), np.int64)
    np.maximum.at(
        max_word_freq, arrays.sizes_to_row_indices(np.diff(freq_offsets)), word_freqs
    )
    trigrams = words.shingles(3)
    trigram_count = np.diff(trigrams.bounds)
    distinct_count = np.diff(
        arrays.distinct_in_rows(trigrams.hashes, trigrams.bounds)[2]
    )
    return {
        "n_words": words.counts,
        "mean_word_bytes": byte_count / word_count,
        "symbol_share": byte_share(_IS_SYMBOL[shapes.data]),
        "digit_share": byte_share(shapes.data == ord("0")),
        "upper_share": byte_share(shapes.data == ord("A")),
        "ragged_word_share": word_share(
            ~_IS_ALPHANUMERIC[last] & ~_IS_ALPHANUMERIC[second_last]
        ),
        "sentence_end_share": word_share(np.isin(last, _SENTENCE_ENDS)),
        "stutter_share": word_share(words.hashes == words.preceding(words.hashes)),
        "top_word_share": max_word_freq / word_count,
        "repeated_phrase_share": (trigram_count - distinct_count)
        / np.maximum(trigram_count, 1),
    }


@dataclass(frozen=True)
class LabelModel:
    """The class prior for good documents and each labeller's per-class accuracy (bad, good).

    Assumes that labeller errors are independent and abstentions are uninformative (Dawid and Skene,
    "Maximum Likelihood Estimation of Observer Error-Rates Using the EM Algorithm", 1979).
    """

    good_share: float
    accuracies: dict[str, tuple[float, float]]

    @classmethod
    def fit(cls, df: DataFrame, labellers: Mapping[str, Column]) -> LabelModel:
        """Count rows per vote pattern in Spark, then run EM on the counts on the driver."""
        if not 0 < len(labellers) <= MAX_LABELLERS:
            raise ValueError(f"Give between 1 and {MAX_LABELLERS} labellers")
        codes = array(
            *(coalesce(vote.cast("byte"), lit(-1)) for vote in labellers.values())
        )
        patterns = df.groupBy(codes.alias("votes")).count().toArrow()
        votes = (
            patterns["votes"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, len(labellers))
        )
        one_hot = np.stack([votes == 0, votes == 1], axis=-1)
        counts = patterns["count"].to_numpy()

        prob_good = 0.5 ** one_hot[:, :, 0].sum(axis=1)
        for _ in range(_EM_STEPS):
            class_counts = np.stack([1 - prob_good, prob_good]) * counts
            priors = (class_counts.sum(axis=1) + 1) / (counts.sum() + 2)
            vote_counts = np.einsum("cp,plv->lcv", class_counts, one_hot) + _PRIOR_VOTES
            rates = vote_counts / vote_counts.sum(axis=-1, keepdims=True)
            log_ratio = np.einsum(
                "plv,lv->p", one_hot, np.log(rates[:, 1] / rates[:, 0])
            )
            prob_good = arrays.sigmoid(np.log(priors[1] / priors[0]) + log_ratio)
        accuracies = map(tuple, rates.diagonal(axis1=1, axis2=2).tolist())
        return cls(float(priors[1]), dict(zip(labellers, accuracies, strict=True)))

    def posterior(self, labellers: Mapping[str, Column]) -> Column:
        """Return the posterior probability that a row is good, given its votes."""
        odds = lit(self.good_share / (1 - self.good_share))
        for name, vote in labellers.items():
            acc_bad, acc_good = self.accuracies[name]
            ratio = when(vote, acc_good / (1 - acc_bad)).when(
                ~vote, (1 - acc_good) / acc_bad
            )
            odds *= ratio.otherwise(1.0)
        return 1 - 1 / (1 + odds)
