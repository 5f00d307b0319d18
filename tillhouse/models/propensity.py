"""Logistic regression propensity models for repeat purchases and order cancellations.

Both are trained only on data before a cutoff and evaluated on data from the cutoff onwards.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    greatest,
    lit,
    log,
    log1p,
    when,
)

from tillhouse.feeds import ORDER_EVENTS, ORDERS
from tillhouse.functions.columns import coalesce_zero
from tillhouse.labels import ORDER_CANCELLED
from tillhouse.models.purchases import read_purchases
from tillhouse.models.registry import load_model, report_metrics, save_model
from tillhouse.plans.silver import read_silver
from tillhouse.session import materialize
from tillhouse.sources.archive import DEFAULT_CUTOFF, split_at_cutoff
from tillhouse.sources.lake import Lake

REPEAT_MODEL = "repeat_purchase"
CANCELLATION_MODEL = "order_cancellation"
REPEAT_HORIZON = timedelta(days=28)

_BUYER_FEATURES = ["recency", "buying_days", "recent_buying_days", "tenure"]
_ORDER_FEATURES = [
    "channel",
    "payment_method",
    "currency",
    "log_amount",
    "has_discount",
]


def predict(model: PipelineModel, cases: DataFrame) -> DataFrame:
    """Add the positive-class ``probability`` to ``buyer_features`` or ``order_features`` rows."""
    probability = vector_to_array(col("probability"))[1].alias("probability")
    return model.transform(cases).select(*cases.columns, probability)


def buyer_features(
    purchases: DataFrame, as_of: date, label_window: timedelta = REPEAT_HORIZON
) -> DataFrame:
    """Compute each buyer's features from purchases before ``as_of``.

    The ``bought_again`` label marks a purchase within the ``label_window`` starting at ``as_of``.
    """
    age, horizon = col("age"), label_window.days
    past_age = when(age > 0, age)
    return (
        purchases.groupBy(
            "customer_id", datediff(lit(as_of), "transaction_date").alias("age")
        )
        .count()
        .groupBy("customer_id")
        .agg(
            F.sum(when(age > 0, col("count"))).alias("prior_lines"),
            log(F.min(past_age)).alias("recency"),
            log(count(past_age)).alias("buying_days"),
            log1p(count_if(past_age <= REPEAT_HORIZON.days)).alias(
                "recent_buying_days"
            ),
            log(F.max(past_age)).alias("tenure"),
            bool_or(age.between(1 - horizon, 0)).alias("bought_again"),
        )
        .filter(col("prior_lines").isNotNull())
    )


def order_features(orders: DataFrame) -> DataFrame:
    """Select silver order features known at order time, omitting status to avoid target leakage."""
    return orders.select(
        "order_id",
        "order_date",
        "channel",
        "payment_method",
        "currency",
        log1p(greatest("total_amount", lit(0))).alias("log_amount"),
        (coalesce_zero("discount_amount") > 0).alias("has_discount"),
    )


def _train_and_evaluate(
    lake: Lake,
    name: str,
    encoder: Transformer,
    examples: DataFrame,
    cases: DataFrame,
    outcome: str,
) -> DataFrame:
    """Fit and save a model on ``examples``, score the held-out ``cases`` and report ROC AUC.

    If the training set is empty, fit an uninformative model on one synthetic row per class.
    """
    train_count = examples.count()
    if not train_count:
        if cases.isEmpty():
            return cases.withColumn("probability", lit(None).cast("double"))
        examples = cases.limit(1).withColumn(outcome, explode(lit([False, True])))
    label = col(outcome).cast("double")
    classifier = LogisticRegression(family="binomial", regParam=0.01, tol=1e-5)
    model = Pipeline(stages=[encoder, classifier]).fit(
        examples.withColumn("label", label)
    )
    save_model(lake, name, model)
    # Reload the model to drop its training summary, which would be serialized with every task.
    predictions = predict(load_model(lake, name), cases)
    test_count, positive_count = cases.agg(count("*"), count_if(outcome)).first()
    metrics = dict(
        examples=train_count,
        cases=test_count,
        positives=positive_count,
        area_under_roc=None,
    )
    if 0 < positive_count < test_count:
        evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability")
        metrics["area_under_roc"] = evaluator.evaluate(
            predictions.withColumn("label", label)
        )
    report_metrics(lake, name, metrics)
    return predictions


def repeat_purchase_model(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Return each existing buyer's four-week repeat purchase probability and label at the cutoff.

    The model is trained on a snapshot from four weeks earlier, whose labels are known by the
    cutoff. If there is less than eight weeks of history, it is split at the midpoint instead.
    """
    purchases = materialize(read_purchases(spark, data_dir).drop("product_id"))
    history_days = purchases.agg(
        F.max(datediff(lit(cutoff), "transaction_date"))
    ).first()[0]
    label_window = min(REPEAT_HORIZON, timedelta(days=max((history_days or 0) // 2, 1)))
    predictions = _train_and_evaluate(
        Lake(spark, lake_root),
        REPEAT_MODEL,
        VectorAssembler(inputCols=_BUYER_FEATURES, outputCol="features"),
        examples=materialize(
            buyer_features(purchases, cutoff - label_window, label_window)
        ),
        cases=materialize(buyer_features(purchases, cutoff)),
        outcome="bought_again",
    )
    return predictions.select(
        "customer_id", "prior_lines", "bought_again", "probability"
    )


def order_cancellation_model(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Return the cancellation probability and label of each order placed on or after the cutoff.

    Categorical features are hashed, so null and unseen values need no special handling.
    """
    cancellations = (
        read_silver(spark, data_dir, ORDER_EVENTS)
        .filter(col("event_type") == ORDER_CANCELLED)
        .groupBy("order_id")
        .agg((count_if(col("occurred_at") < cutoff) > 0).alias("known_by_cutoff"))
    )
    features = order_features(read_silver(spark, data_dir, ORDERS))
    orders = materialize(features.join(cancellations, "order_id", "left"))
    train_df, test_df = split_at_cutoff(orders, cutoff, "order_date")
    known_by_cutoff = col("known_by_cutoff")
    predictions = _train_and_evaluate(
        Lake(spark, lake_root),
        CANCELLATION_MODEL,
        FeatureHasher(
            inputCols=_ORDER_FEATURES, outputCol="features", numFeatures=4096
        ),
        examples=train_df.withColumn(
            "cancelled", coalesce(known_by_cutoff, lit(False))
        ),
        cases=test_df.withColumn("cancelled", known_by_cutoff.isNotNull()),
        outcome="cancelled",
    )
    return predictions.select("order_id", "cancelled", "probability")
