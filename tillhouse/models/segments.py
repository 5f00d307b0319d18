"""Customer segmentation using k-means on recency, frequency and monetary value (RFM)."""

from __future__ import annotations

import sys

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, avg, count, greatest, least, lit, log1p

from tillhouse.feeds import SALES
from tillhouse.models.registry import report_metrics, save_model
from tillhouse.operators.frames import order_deterministically
from tillhouse.plans.silver import read_silver
from tillhouse.reports.customers import compute_rfm_metrics
from tillhouse.sources.lake import Lake

MODEL_NAME = "customer_segments"
SEGMENTS = 5
RFM_COLUMNS = ("recency_days", "frequency", "monetary")


def fit_segments(buyers: DataFrame, num_segments: int = SEGMENTS) -> PipelineModel:
    """Cluster buyers on standardised RFM features, log-scaled to limit the effect of outliers."""
    scaler = StandardScaler(inputCol="logs", outputCol="features", withMean=True)
    # The block solver fails when there are fewer distinct buyers than segments.
    kmeans = KMeans(
        k=num_segments,
        predictionCol="segment",
        solver="row",
        initSteps=3,
        maxIter=60,
        tol=1e-2,
        seed=7,
    )
    return Pipeline(stages=[scaler, kmeans]).fit(_with_log_features(buyers))


def assign_segments(model: PipelineModel, buyers: DataFrame) -> DataFrame:
    """Assign each buyer the ``segment`` with the nearest centroid."""
    return model.transform(_with_log_features(buyers)).select(
        *buyers.columns, "segment"
    )


def _with_log_features(buyers: DataFrame) -> DataFrame:
    max_float = lit(sys.float_info.max)
    log_features = [
        log1p(least(greatest(name, lit(0)), max_float)) for name in RFM_COLUMNS
    ]
    return buyers.withColumn("logs", array_to_vector(array(*log_features)))


def customer_segments(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Assign each buyer to one of five segments; save the model, segment sizes and RFM means."""
    lake = Lake(spark, lake_root)
    buyers = compute_rfm_metrics(read_silver(spark, data_dir, SALES))
    if buyers.isEmpty():
        return buyers.withColumn("segment", lit(0))
    model = fit_segments(order_deterministically(buyers, "customer_id"))
    save_model(lake, MODEL_NAME, model)
    segmented_df = assign_segments(model, buyers)
    segment_stats = segmented_df.groupBy("segment").agg(
        count("*").alias("customers"), *(avg(name).alias(name) for name in RFM_COLUMNS)
    )
    profiles = [row.asDict() for row in sorted(segment_stats.collect())]
    report_metrics(lake, MODEL_NAME, {"segments": profiles})
    return segmented_df
