"""Character language models with interpolated Kneser-Ney smoothing, stored in sorted hash arrays.

The smoothing follows Chen and Goodman, "An Empirical Study of Smoothing Techniques for Language
Modeling", 1998.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm import arrays
from tillhouse.llm.words import append_space

_WORD_SEPARATOR = ord(" ")
# The lowest order backs off to a uniform distribution over an alphabet of this size.
ALPHABET_SIZE = 1 << 16
_DISCOUNT_RANGE = (0.1, 0.9)
_SEGMENT_SYMBOLS = 128


def _to_symbol(character: str) -> int:
    return (
        ord(character.lower()[0])
        if unicodedata.category(character)[0] in "LM"
        else _WORD_SEPARATOR
    )


_SYMBOLS = arrays.CharacterTable(_to_symbol)


@dataclass(frozen=True)
class NGrams:
    """The n-gram ending at each symbol of a batch of texts, as a row index into ``distinct``.

    Symbols are lowercased letters and marks, with a single word separator after each run.
    """

    distinct: np.ndarray
    numbers: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, order: int) -> NGrams:
        """Extract n-grams from non-null texts, left-padding each text with word separators."""
        spaced = append_space(texts)
        symbols = _SYMBOLS.of_utf8(arrays.arrow_to_bytes(spaced)[0])
        is_letter = symbols != _WORD_SEPARATOR
        symbol_indices = np.flatnonzero(is_letter | np.roll(is_letter, 1))
        offsets = np.searchsorted(
            symbol_indices, arrays.sizes_to_offsets(pc.utf8_length(spaced).to_numpy())
        )
        padded = np.insert(
            symbols[symbol_indices], np.repeat(offsets[:-1], order - 1), _WORD_SEPARATOR
        ).astype(np.uint64)
        starts = arrays.concat_ranges(
            offsets[:-1] + np.arange(len(texts)) * (order - 1), np.diff(offsets)
        )
        count = len(padded) - order + 1
        hashes = arrays.hash_columns(
            (padded[i : i + count] for i in range(order)), count
        )
        unique_indices, ngram_ids = arrays.factorize(hashes[starts])
        distinct = padded[starts[unique_indices, None] + np.arange(order)].astype(
            np.uint32
        )
        return cls(distinct, ngram_ids, offsets)


class _NGramLevel(NamedTuple):
    """Discounted n-gram probabilities and context backoff weights for one order."""

    gram_keys: np.ndarray
    gram_shares: np.ndarray
    context_keys: np.ndarray
    leftover_shares: np.ndarray


@dataclass(frozen=True)
class CharacterModel:
    """A model of one language, with a level for each order from unigrams to the highest."""

    levels: list[_NGramLevel]

    @classmethod
    def fit(cls, ngrams: np.ndarray, counts: np.ndarray) -> CharacterModel:
        """Fit a model from a matrix of highest-order n-grams (one per row) and their counts."""
        levels = []
        while ngrams.shape[1]:
            keys, unique_indices, ngram_ids = np.unique(
                _keys(ngrams), return_index=True, return_inverse=True
            )
            ngrams = ngrams[unique_indices]
            counts = np.bincount(ngram_ids, counts)
            context_keys, context_ids = np.unique(
                _keys(ngrams[:, :-1]), return_inverse=True
            )
            totals = np.bincount(context_ids, counts)
            n_singletons = np.sum(counts == 1)
            n_doubletons = np.sum(counts == 2)
            discount = np.clip(
                n_singletons / max(n_singletons + 2 * n_doubletons, 1), *_DISCOUNT_RANGE
            )
            discounted_probs = (counts - discount) / totals[context_ids]
            backoff_weights = discount * np.bincount(context_ids) / totals
            levels.append(
                _NGramLevel(keys, discounted_probs, context_keys, backoff_weights)
            )
            # Lower orders use continuation counts (distinct preceding symbols), not raw counts.
            ngrams, counts = ngrams[:, 1:], np.ones(len(ngrams))
        return cls(levels[::-1])


def probabilities(models: Sequence[CharacterModel], ngrams: np.ndarray) -> np.ndarray:
    """Return the probability of each n-gram's last symbol given its context, under each model."""
    result = np.full((len(models), len(ngrams)), 1 / ALPHABET_SIZE)
    for order in range(1, ngrams.shape[1] + 1):
        keys = _keys(ngrams[:, -order:])
        context_keys = _keys(ngrams[:, -order:-1])
        for model, probs in zip(models, result, strict=True):
            level = model.levels[order - 1]
            probs *= arrays.lookup_sorted(
                level.context_keys, level.leftover_shares, context_keys, 1.0
            )
            probs += arrays.lookup_sorted(level.gram_keys, level.gram_shares, keys, 0.0)
    return result


@dataclass(frozen=True)
class ScoredSegments:
    """Text segments of a sentence or two, with their ``bits`` under each model and their ``sizes``.

    Text ``t`` consists of segments ``bounds[t]:bounds[t + 1]``.
    """

    bits: np.ndarray
    sizes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, models: Sequence[CharacterModel], texts: pa.Array) -> ScoredSegments:
        """Score non-null texts, splitting each into equal-length segments that cover all of it."""
        ngrams = NGrams.of(texts, len(models[0].levels))
        lengths = np.diff(ngrams.bounds)
        counts = np.maximum(lengths // _SEGMENT_SYMBOLS, 1)
        text_indices = arrays.sizes_to_row_indices(counts)
        starts = (
            ngrams.bounds[text_indices]
            + arrays.concat_ranges(0, counts)
            * lengths[text_indices]
            // counts[text_indices]
        )
        segment_offsets = np.append(starts, ngrams.bounds[-1])
        bits = [
            arrays.row_sums(neg_log_probs.take(ngrams.numbers), segment_offsets)
            for neg_log_probs in -np.log2(probabilities(models, ngrams.distinct))
        ]
        return cls(
            np.stack(bits), np.diff(segment_offsets), arrays.sizes_to_offsets(counts)
        )

    @cached_property
    def lengths(self) -> np.ndarray:
        """The number of symbols in each text."""
        return arrays.row_sums(self.sizes, self.bounds, np.int64)

    @property
    def entropies(self) -> np.ndarray:
        """The cross-entropy of each whole text under each model, in bits per symbol."""
        return np.column_stack([self.per_symbol(bits) for bits in self.bits])

    def per_symbol(self, segment_values: np.ndarray) -> np.ndarray:
        """Sum the per-segment values of each text and divide by the text's length."""
        return arrays.row_sums(segment_values, self.bounds) / np.maximum(
            self.lengths, 1
        )


def cross_entropies(
    models: Sequence[CharacterModel], texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's cross-entropy (bits per symbol) under each model, and its symbol count."""
    segments = ScoredSegments.of(models, texts)
    return segments.entropies, segments.lengths


def _keys(ngrams: np.ndarray) -> np.ndarray:
    return arrays.hash_columns(ngrams.T, len(ngrams))
