"""Text scoring with a maximum-entropy language model trained on a full corpus.

The model predicts each token from n-gram and skip-gram features of the preceding words. The most
frequent tokens each get their own class. All other tokens are grouped into classes by suffix and
predicted within their class from the same features, regardless of frequency.

The vocabulary grows with the corpus, so only a bounded *head* of frequent tokens is broadcast, with
each token mapped to an *outcome* of a single model. The remaining tokens are rare by construction.
They are hash-partitioned into as many shared outcomes as needed, and ``rare_tokens`` trains a
separate model for each. Every shared outcome reserves probability mass for unknown tokens.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from tillhouse.functions.columns import coalesce_zero
from tillhouse.llm import arrays, rare_tokens
from tillhouse.llm.batches import (
    Columns,
    map_batches,
    aggregate_counts,
    slice_text_batches,
    with_computed_columns,
)
from tillhouse.llm.maxent import OUTCOMES, MaxEnt
from tillhouse.llm.tables import in_fold, most_frequent, read_table, as_valid_text
from tillhouse.llm.words import Words
from tillhouse.session import materialize_as_table

UNIGRAM_SCORES_SQL = r"""
WITH tokens AS (
    SELECT doc_id, held_out, unnest(list_append(regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'), ' ')) AS token
    FROM documents JOIN folds USING (doc_id)
), counts AS (
    SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT CAST(coalesce(sum(seen), 0) AS BIGINT) AS total, count(*) AS kinds FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known, total AS train_tokens,
       sum(log10((coalesce(seen, 0) + 0.5) / (total + 0.5 * (kinds + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, held_out, total
"""

# Offsets of the preceding tokens used by each feature: bigram, trigram and two skip-grams.
TEMPLATES = ((1,), (1, 2), (2,), (3,))
# Additional suffix features, so that rare and unseen context words still provide a signal.
SUFFIX_TEMPLATES = ((1,),)
_SMOOTHING = rare_tokens.SMOOTHING
_SUFFIX_BYTES = 3
_SUFFIX_CLASSES = OUTCOMES // 2
# Target occurrences per shared outcome, since a single task trains on all of them.
_SHARED_OUTCOME_TOKENS = 1 << 15
_BUCKET_GROWTH_THRESHOLD = 1 << 16
_BUCKET_FACTOR = 8
_EOS_HASH = np.uint64(0)
_PARTIAL_SCORES_SCHEMA = (
    "n_tokens long, n_known long, log_counts double, log_outcomes double, "
    f"rare array<struct<{rare_tokens.SCHEMA}>>"
)


class _TokenHashes(NamedTuple):
    """Token and suffix hashes for each text, including its EOS token, as ragged arrays."""

    hashes: np.ndarray
    endings: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> _TokenHashes:
        words = Words.of(texts)
        suffix_hashes = arrays.splitmix64(words.endings(_SUFFIX_BYTES))
        with_eos = (
            np.insert(values, words.bounds[1:], _EOS_HASH)
            for values in (words.hashes, suffix_hashes)
        )
        return cls(*with_eos, words.bounds + np.arange(len(words.bounds)))

    @property
    def ending_classes(self) -> np.ndarray:
        return (self.endings % _SUFFIX_CLASSES).view(np.int64)

    def features(self, positions: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Return feature hashes at ``positions``, one row per template, word templates first."""
        features = []
        for values, templates in (
            (self.hashes, TEMPLATES),
            (self.endings, SUFFIX_TEMPLATES),
        ):
            lagged = [values[positions]]
            for _ in range(max(map(max, templates))):
                values = np.roll(values, 1)
                values[self.bounds[:-1]] = _EOS_HASH
                lagged.append(values[positions])
            features += [
                arrays.hash_columns((lagged[lag] for lag in template), len(lagged[0]))
                for template in templates
            ]
        return np.stack(features)

    def occurrences(self, positions: np.ndarray, outcomes: np.ndarray) -> Columns:
        """Return the tokens at ``positions`` in the format expected by ``rare_tokens``."""
        features = self.features(positions)[: len(TEMPLATES)]
        return rare_tokens.occurrences(
            outcomes[positions], self.hashes[positions], features
        )


@dataclass(frozen=True)
class _HeadVocabulary:
    """Frequent tokens sorted by hash, with each outcome's prior mass and class label (``kinds``).

    Frequent tokens map to the first outcomes. The remaining tokens in suffix class ``e`` share the
    outcomes ``shared_bounds[e]:shared_bounds[e + 1]``.
    """

    hashes: np.ndarray
    counts: np.ndarray
    shared_bounds: np.ndarray
    masses: np.ndarray
    kinds: np.ndarray

    @classmethod
    def gather(cls, counts_df: DataFrame, max_size: int) -> _HeadVocabulary:
        head = most_frequent(counts_df, max_size).toArrow()
        hashes = head["token"].to_numpy().view(np.uint64)
        head = head.take(np.argsort(hashes))
        hashes = np.sort(hashes)
        head_counts = head["count"].to_numpy()
        class_labels = head["ending"].to_numpy().copy()
        top_indices = np.argsort(-head_counts, kind="stable")[
            : OUTCOMES - _SUFFIX_CLASSES
        ]
        class_labels[top_indices] = _SUFFIX_CLASSES + np.arange(len(top_indices))

        tail_df = (
            counts_df.filter(col("count") < int(head_counts.min()))
            if len(head_counts)
            else counts_df
        )
        num_shards = np.ones(_SUFFIX_CLASSES, np.int64)
        for suffix_class, token_count in (
            tail_df.groupBy("ending").agg(F.sum("count")).collect()
        ):
            num_shards[suffix_class] = math.ceil(token_count / _SHARED_OUTCOME_TOKENS)
        offsets = len(head_counts) + arrays.sizes_to_offsets(num_shards)
        shard = pmod("token", lit(num_shards)[col("ending")])
        by_shard = tail_df.groupBy("ending", shard.alias("share"))
        shard_masses = by_shard.agg(F.sum(col("count") + _SMOOTHING)).toArrow()
        masses = np.append(head_counts, np.zeros(num_shards.sum())) + _SMOOTHING
        masses[
            offsets[shard_masses[0].to_numpy()] + shard_masses[1].to_numpy()
        ] += shard_masses[2].to_numpy()
        return cls(
            hashes,
            head_counts,
            offsets,
            masses,
            np.append(class_labels, arrays.sizes_to_row_indices(num_shards)),
        )

    def describe(self, tokens: _TokenHashes) -> tuple[np.ndarray, np.ndarray]:
        """Look up each token's outcome and count. Tokens outside the head have a count of 0."""
        outcomes = self._index.positions(tokens.hashes)
        counts = (
            self.counts.take(outcomes) if len(self.counts) else np.zeros_like(outcomes)
        )
        rare_positions = np.flatnonzero(outcomes < 0)
        suffix_classes = tokens.ending_classes[rare_positions]
        shards = (
            tokens.hashes[rare_positions].view(np.int64)
            % np.diff(self.shared_bounds)[suffix_classes]
        )
        outcomes[rare_positions], counts[rare_positions] = (
            self.shared_bounds[suffix_classes] + shards,
            0,
        )
        return outcomes, counts

    @cached_property
    def _index(self) -> arrays.HashIndex:
        return arrays.HashIndex(self.hashes)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model. ``counts`` has ``distinct_tokens`` rows whose counts sum to ``total_tokens``.

    ``rare`` holds every occurrence of a token outside ``head``. Both tables are materialized.
    """

    counts: DataFrame
    total_tokens: int
    distinct_tokens: int
    head: Broadcast[_HeadVocabulary]
    maxent: MaxEnt
    rare: DataFrame

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        updates: int = 3,
        bucket_bits: int | None = None,
        head_tokens: int = 1 << 19,
        text_column: str = "text",
    ) -> LanguageModel:
        """Count all tokens in the corpus, then train for one epoch.

        Texts are split on ASCII whitespace, with A-Z lowercased. Every text, even a null or empty
        one, ends with an end-of-sequence (EOS) token. Texts are hashed into ``updates`` shards,
        each producing one distributed update. Each feature template has ``2 ** bucket_bits``
        buckets; the default scales with corpus size. ``head_tokens`` limits only the broadcast
        vocabulary, and other tokens are still modeled. Empty input yields an untrained model.
        """
        sc = docs.sparkSession.sparkContext
        texts_df = docs.select(as_valid_text(text_column).alias("text"))
        counts_df = materialize_as_table(_count_tokens(texts_df))
        total_tokens, distinct_tokens = counts_df.agg(
            coalesce_zero(F.sum("count")), count("*")
        ).first()
        vocab = _HeadVocabulary.gather(counts_df, head_tokens)
        broadcast_vocab = sc.broadcast(vocab)

        def extract_examples(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
            tokens = _TokenHashes.of(texts)
            return tokens.features(), broadcast_vocab.value.describe(tokens)[0]

        if bucket_bits is None:
            bucket_bits = _bucket_bits(total_tokens)
        num_templates = len(TEMPLATES + SUFFIX_TEMPLATES)
        # Each task emits a model-sized update, so it should train on a full partition of text.
        num_tasks = max(
            texts_df.rdd.getNumPartitions() // max(updates, 1), sc.defaultParallelism
        )
        maxent = MaxEnt.untrained(vocab.masses, num_templates, bucket_bits, vocab.kinds)
        for shard in range(updates):
            shard_df = texts_df.filter(pmod(xxhash64("text"), lit(updates)) == shard)
            maxent = maxent.trained_on(shard_df.coalesce(num_tasks), extract_examples)
        rare_df = _find_rare_occurrences(
            texts_df if distinct_tokens > len(vocab.hashes) else texts_df.limit(0),
            broadcast_vocab,
        )
        return cls(
            counts_df,
            total_tokens,
            distinct_tokens,
            broadcast_vocab,
            maxent,
            materialize_as_table(rare_df),
        )

    def score(
        self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Return the id, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row.

        Both scores are log10 probabilities of the full text: ``score`` uses the trained model, and
        ``base_score`` uses unigram counts with add-0.5 smoothing. A null or empty text is scored as
        a single EOS token. Duplicate rows and rows with a null id are scored normally. Other
        columns are ignored.
        """
        broadcast_vocab = self.head
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self.maxent)
        texts_df = docs.select(
            col(id_column).alias("id"), as_valid_text(text_column).alias("text")
        )
        partial_scores_df = with_computed_columns(
            texts_df,
            col("text"),
            _PARTIAL_SCORES_SCHEMA,
            lambda texts: _compute_partial_scores(
                texts, broadcast_vocab.value, broadcast_model.value
            ),
        )
        partial_scores_df = partial_scores_df.drop("text").withColumn(
            "row", monotonically_increasing_id()
        )
        partial_scores_df = materialize_as_table(partial_scores_df)
        rare_scores_df = rare_tokens.scores_by_row(
            self.rare, partial_scores_df.select("row", inline("rare"))
        )
        log_counts = col("log_counts") + coalesce_zero(col("rare_log_counts"))
        log_total = math.log10(
            self.total_tokens + _SMOOTHING * (self.distinct_tokens + 1)
        )
        return partial_scores_df.join(rare_scores_df, "row", "left").select(
            col("id").alias(id_column),
            "n_tokens",
            (col("n_known") + coalesce_zero(col("rare_known"))).alias("n_known"),
            (log_counts - col("n_tokens") * log_total).alias("base_score"),
            (log_counts + col("log_outcomes") + coalesce_zero(col("rare_lift"))).alias(
                "score"
            ),
        )


def _bucket_bits(num_tokens: int) -> int:
    """Return the hash width: a bucket per token at first, then sublinear as contexts repeat."""
    num_buckets = max(
        min(num_tokens, _BUCKET_GROWTH_THRESHOLD),
        _BUCKET_FACTOR * math.isqrt(num_tokens),
    )
    return (num_buckets - 1).bit_length()


def _count_tokens(texts_df: DataFrame) -> DataFrame:
    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_text_batches(batches):
            tokens = _TokenHashes.of(batch["text"])
            unique_indices, codes = arrays.factorize(tokens.hashes)
            yield {
                "token": tokens.hashes[unique_indices].view(np.int64),
                "ending": tokens.ending_classes[unique_indices],
                "count": np.bincount(codes),
            }

    schema = "token long, ending int, count long"
    partial_counts_df = map_batches(
        texts_df, schema, lambda batches: aggregate_counts(count_tokens(batches))
    )
    return partial_counts_df.groupBy("token", "ending").agg(
        F.sum("count").alias("count")
    )


def _find_rare_occurrences(
    texts_df: DataFrame, broadcast_vocab: Broadcast[_HeadVocabulary]
) -> DataFrame:
    def extract_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_text_batches(batches):
            tokens = _TokenHashes.of(batch["text"])
            outcomes, counts = broadcast_vocab.value.describe(tokens)
            yield tokens.occurrences(np.flatnonzero(counts == 0), outcomes)

    return map_batches(texts_df, rare_tokens.SCHEMA, extract_occurrences)


def _compute_partial_scores(
    texts: pa.Array, vocab: _HeadVocabulary, maxent: MaxEnt
) -> Columns:
    """Compute partial scores from the head vocabulary and list the ``rare`` tokens left to score."""
    tokens = _TokenHashes.of(texts)
    features, (outcomes, counts) = tokens.features(), vocab.describe(tokens)
    log_prob_per_mass = (
        maxent.log10_probabilities(features, outcomes)
        - np.log10(vocab.masses)[outcomes]
    )
    rare_positions = np.flatnonzero(counts == 0)
    occurrences = pa.record_batch(
        tokens.occurrences(rare_positions, outcomes)
    ).to_struct_array()
    return {
        "n_tokens": np.diff(tokens.bounds),
        "n_known": arrays.row_sums(counts > 0, tokens.bounds, np.int64),
        "log_counts": arrays.row_sums(
            np.log10(counts + _SMOOTHING) * (counts > 0), tokens.bounds
        ),
        "log_outcomes": arrays.row_sums(log_prob_per_mass, tokens.bounds),
        "rare": arrays.lists(occurrences, rare_positions.searchsorted(tokens.bounds)),
    }


def document_log_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document's log10 probability, training on 80% and holding out the rest."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = in_fold("doc_id", 5, 1)
    model = LanguageModel.fit(docs.filter(~is_held_out))
    return model.score(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.total_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )
