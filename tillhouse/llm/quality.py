"""A weakly supervised text quality classifier that needs no manual labels.

Heuristic labellers vote on every document, and the label model estimates their accuracies from
their agreement. Its posteriors are the soft labels for a logistic regression on hashed features,
which generalises beyond the heuristics and scores a corpus in one pass.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tillhouse.llm import arrays
from tillhouse.llm.batches import (
    Columns,
    map_batches,
    slice_text_batches,
    with_computed_columns,
)
from tillhouse.llm.tables import bounded_sample, read_table, as_valid_text
from tillhouse.llm.weak_labels import (
    SHAPE_TABLE,
    LabelModel,
    default_labellers,
    with_measures,
)
from tillhouse.llm.words import Words
from tillhouse.session import materialize_as_table

_MIN_WEIGHT = 1e-4
_REGULARISATION = 1e-7
_ITERATIONS = 40
_SHAPE_BYTES = 3


@dataclass(frozen=True)
class QualityClassifier:
    """Logistic regression weights per feature bucket, and the label model used to train them."""

    weights: np.ndarray
    intercept: float
    label_model: LabelModel

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labellers: Mapping[str, Column] | None = None,
        training_documents: int = 10_000,
        buckets: int = 1 << 16,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> QualityClassifier:
        """Fit the label model on all documents, and the classifier on about ``training_documents``.

        ``labellers`` are vote expressions over ``text`` and the columns added by ``with_measures``.
        Texts without words are excluded from training; if none remain, every text with words will
        score 0.5. The id is only used for sampling.
        """
        labellers = labellers or default_labellers()
        texts_df = docs.select(
            col(id_column).alias("id"), as_valid_text(text_column).alias("text")
        )
        label_model = LabelModel.fit(
            with_measures(texts_df).filter("n_words > 0"), labellers
        )
        sample_df = (
            bounded_sample(texts_df, training_documents, ["id", "text"])
            .select("text")
            .distinct()
        )
        labelled_df = with_measures(sample_df).filter("n_words > 0")
        labelled_df = materialize_as_table(
            labelled_df.select("text", label_model.posterior(labellers).alias("good"))
        )
        if labelled_df.isEmpty():
            return cls(np.zeros(buckets), 0.0, label_model)
        schema = StructType.fromDDL("label double, weight double").add(
            "features", VectorUDT()
        )
        examples_df = map_batches(
            labelled_df, schema, partial(_build_weighted_examples, buckets=buckets)
        )
        lr_model = LogisticRegression(
            weightCol="weight",
            regParam=_REGULARISATION,
            maxIter=_ITERATIONS,
            standardization=False,
        ).fit(materialize_as_table(examples_df))
        return cls(lr_model.coefficients.toArray(), lr_model.intercept, label_model)

    def score(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Add or replace ``quality_score``, the probability that a text is high quality.

        Null, empty and blank texts score 0. The score depends only on the row's full text, so
        identical texts get the same score.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)
        text_expr = as_valid_text(text_column)
        schema = "quality_score double"
        return with_computed_columns(
            docs, text_expr, schema, lambda texts: broadcast_model.value.judge(texts)
        )

    def judge(self, texts: pa.Array) -> Columns:
        """Compute the ``quality_score`` column for one batch of non-null texts."""
        indices, values, offsets = _extract_features(texts, len(self.weights))
        logits = (
            arrays.row_sums(self.weights[indices] * values, offsets) + self.intercept
        )
        return {
            "quality_score": np.where(np.diff(offsets) > 0, arrays.sigmoid(logits), 0.0)
        }


def _extract_features(
    texts: pa.Array, bucket_count: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return one L2-normalised sparse row per text, as sorted bucket indices, values and offsets.

    Each word yields three features: the word, its suffix shape, and that shape combined with the
    previous shape and a repeated-word flag. Values are square roots of relative frequencies.
    """
    words = Words.of(texts)
    shapes = Words.of(texts, SHAPE_TABLE).endings(_SHAPE_BYTES)
    is_repeat = words.hashes == words.preceding(words.hashes)
    context_hashes = arrays.hash_columns(
        [shapes, words.preceding(shapes), is_repeat], len(shapes)
    )
    hashes = np.column_stack([words.hashes, arrays.splitmix64(shapes), context_hashes])
    feature_offsets = words.bounds * hashes.shape[1]
    bucketed = (hashes.ravel() % bucket_count).astype(np.int32)
    indices, counts, offsets = arrays.distinct_in_rows(bucketed, feature_offsets)
    return (
        indices,
        np.sqrt(counts / np.repeat(np.diff(feature_offsets), np.diff(offsets))),
        offsets,
    )


def _build_weighted_examples(
    batches: Iterator[pa.RecordBatch], buckets: int
) -> Iterator[Columns]:
    """Yield each text as both a positive and a negative example, weighted by its posterior."""
    for batch in slice_text_batches(batches):
        indices, values, offsets = _extract_features(batch["text"], buckets)
        sparse_vectors = {
            "type": np.zeros(len(batch), np.int8),
            "size": np.full(len(batch), buckets, np.int32),
            "indices": arrays.lists(indices, offsets),
            "values": arrays.lists(values, offsets),
        }
        features = pa.record_batch(sparse_vectors).to_struct_array()
        posteriors = batch["good"].to_numpy().clip(_MIN_WEIGHT, 1 - _MIN_WEIGHT)
        yield {"label": np.ones(len(batch)), "weight": posteriors, "features": features}
        yield {
            "label": np.zeros(len(batch)),
            "weight": 1 - posteriors,
            "features": features,
        }


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained on the corpus without its labels."""
    docs = read_table(spark, data_dir, "documents")
    scored_df = QualityClassifier.fit(docs).score(docs)
    return scored_df.select(
        "doc_id", "quality_score", (col("quality_score") >= 0.5).alias("kept")
    )
