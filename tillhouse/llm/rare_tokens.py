"""Language model scoring for rare tokens, whose vocabulary is too large to broadcast.

Each outcome shared by rare tokens has its own maximum-entropy model, sized by its number of
occurrences. The occurrences are stored instead of the weights because they take far less space: the
task that scores an outcome's tokens first trains its model deterministically.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    shiftleft,
    xxhash64,
)

from tillhouse.llm import arrays
from tillhouse.llm.batches import Columns, map_batches
from tillhouse.llm.maxent import MaxEnt
from tillhouse.llm.tables import lookup_table

SCHEMA = "outcome int, token long, features binary"
SMOOTHING = 0.5
# A token that was rare in training may be common at scoring time, so hot outcomes are salted.
_PORTION_TOKENS = 1 << 18
_SCORES_SCHEMA = "row long, known long, log_counts double, lift double"


def occurrences(
    outcomes: np.ndarray, tokens: np.ndarray, features: np.ndarray
) -> Columns:
    """Build the ``SCHEMA`` columns from token hashes and one row of feature hashes per template."""
    return {
        "outcome": outcomes.astype(np.int32),
        "token": tokens.view(np.int64),
        "features": arrays.pack_rows(features.T.astype(np.uint32)),
    }


def scores_by_row(train_df: DataFrame, query_df: DataFrame) -> DataFrame:
    """Train on ``train_df``, score the occurrences in ``query_df`` and sum the scores per ``row``.

    ``rare_known`` counts the known tokens, ``rare_log_counts`` sums log10 smoothed counts, and
    ``rare_lift`` is the gain in within-outcome log10 probability due to their contexts.
    """
    salt_count = ceil(count("*") / _PORTION_TOKENS).alias("portions")
    salt_counts_df = lookup_table(query_df.groupBy("outcome").agg(salt_count))
    all_salts = explode(sequence(lit(0), col("portions") - 1))
    row_salt = pmod(xxhash64("row"), col("portions"))
    train_df = train_df.join(salt_counts_df, "outcome").withColumn("portion", all_salts)
    query_df = query_df.join(salt_counts_df, "outcome").withColumn("portion", row_salt)
    combined_df = (
        train_df.unionByName(query_df, allowMissingColumns=True)
        .drop("portions")
        .repartition("outcome", "portion")
        .sortWithinPartitions(shiftleft("portion", 32) + col("outcome"), "row")
    )
    sums = (
        F.sum(name).alias(f"rare_{name}") for name in ("known", "log_counts", "lift")
    )
    return (
        map_batches(combined_df, _SCORES_SCHEMA, _score_batches)
        .groupBy("row")
        .agg(*sums)
    )


@dataclass(frozen=True)
class _OutcomeVocabulary:
    """The sorted tokens of one outcome, their counts, and the model that predicts them."""

    tokens: np.ndarray
    counts: np.ndarray
    maxent: MaxEnt

    @classmethod
    def fit(cls, train_batch: pa.RecordBatch) -> _OutcomeVocabulary:
        hashes = train_batch["token"].to_numpy()
        features = _unpack_features(train_batch)
        tokens, token_idx, counts = np.unique(
            hashes, return_inverse=True, return_counts=True
        )
        maxent = MaxEnt.untrained(
            counts + SMOOTHING, len(features), len(train_batch).bit_length()
        )
        # Sort before shuffling so that the model does not depend on input row order.
        order = np.argsort(arrays.hash_columns([hashes, *features], len(train_batch)))
        np.random.default_rng(0).shuffle(order)
        maxent.learn(features.take(order, axis=1), token_idx[order])
        return cls(tokens, counts, maxent)

    def judge(self, query_batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return each occurrence's training count and lift, both 0 for an unknown token."""
        is_known, token_idx = arrays.find(self.tokens, query_batch["token"].to_numpy())
        smoothed_counts = self.counts + SMOOTHING
        log_probs = self.maxent.log10_probabilities(
            _unpack_features(query_batch).compress(is_known, axis=1), token_idx
        )
        counts = np.zeros(len(query_batch), np.int64)
        lifts = np.zeros(len(query_batch))
        counts[is_known] = self.counts[token_idx]
        lifts[is_known] = log_probs - np.log10(
            smoothed_counts[token_idx] / smoothed_counts.sum()
        )
        return counts, lifts


def _score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for _, runs in groupby(
        _split_into_runs(batches),
        key=lambda run: (run["outcome"][0], run["portion"][0]),
    ):
        train_runs, vocabulary = [], None
        for run in runs:
            if run["row"].null_count:
                train_runs.append(run)
                continue
            if train_runs:
                train_runs, vocabulary = [], _OutcomeVocabulary.fit(
                    pa.concat_batches(train_runs)
                )
            counts, lifts = (
                vocabulary.judge(run) if vocabulary else np.zeros((2, len(run)))
            )
            yield {
                "row": run["row"],
                "known": (counts > 0).astype(np.int64),
                "log_counts": np.log10(counts + SMOOTHING),
                "lift": lifts,
            }


def _split_into_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches where ``outcome`` or ``portion`` changes, and between training and query rows."""
    for batch in batches:
        keys = (batch["outcome"], batch["portion"], batch["row"].is_null())
        starts = arrays.run_starts(
            *(key.to_numpy(zero_copy_only=False) for key in keys)
        )
        yield from (
            batch[start:stop]
            for start, stop in pairwise([*starts.tolist(), len(batch)])
        )


def _unpack_features(rows: pa.RecordBatch) -> np.ndarray:
    return arrays.unpack_rows(rows["features"], np.uint32, -1).T
