"""Buyer segments: k-means on standardised recency, frequency and spend."""

import sys

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, greatest, least, lit, log, log1p

SEGMENTS = 5


def train_segments(
    buyers: DataFrame, path: str, num_segments: int = SEGMENTS, seed: int = 1
) -> PipelineModel:
    """Fit the scaler and k-means pipeline and save it to a new directory. Requires at least one buyer."""
    scaler = StandardScaler(inputCol="activity", outputCol="features", withMean=True)
    # The block solver fails when there are fewer distinct feature vectors than clusters.
    kmeans = KMeans(
        k=num_segments, seed=seed, tol=0.01, solver="row", predictionCol="segment"
    )
    model = Pipeline(stages=[scaler, kmeans]).fit(_with_log_features(buyers))
    model.save(path)
    return model


def load_segments(path: str) -> PipelineModel:
    """Load a saved segmentation pipeline."""
    return PipelineModel.load(path)


def assign_segments(buyers: DataFrame, model: PipelineModel) -> DataFrame:
    """Add each buyer's nearest cluster index as ``segment``, including buyers not seen in training."""
    return model.transform(_with_log_features(buyers)).select(
        *buyers.columns, "segment"
    )


def _with_log_features(buyers: DataFrame) -> DataFrame:
    """Add the feature vector, log-scaling orders and spend so a high-volume reseller doesn't form its own cluster."""
    finite_spend = least(greatest("spend", lit(0.0)), lit(sys.float_info.max))
    features = array(
        col("recency_days").cast("double"), log("orders"), log1p(finite_spend)
    )
    return buyers.withColumn("activity", array_to_vector(features))
