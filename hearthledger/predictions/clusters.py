"""Household segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array

from hearthledger.functions.expressions import literal, aliased_columns
from hearthledger.model.history import rfm_measures
from hearthledger.plans.giving_model import GivingModel
from hearthledger.predictions.features import log_amount
from hearthledger.settings import DEFAULTS, Settings
from hearthledger.sources.scratch import stage

_CLUSTER_FEATURES = {
    "recency_z": "log1p(recency_days)",
    "frequency_z": "log1p(gifts)",
    "amount_z": log_amount("amount"),
}


def household_segments(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    segments: int = 6,
    seed: int = 0,
) -> DataFrame:
    """Cluster households with k-means on log-transformed, standardised RFM features."""
    households = stage(
        rfm_measures(
            GivingModel.open(spark, source_dir, settings).received_gifts, settings
        )
    )
    stat_exprs = [
        f"struct(avg({expr}), stddev_pop({expr}), min({expr}) < max({expr}))"
        for expr in _CLUSTER_FEATURES.values()
    ]
    feature_stats = households.selectExpr(*stat_exprs).toDF(*_CLUSTER_FEATURES).first()

    def standardise(name: str) -> str:
        mean, stddev, has_variance = feature_stats[name]
        return (
            f"({_CLUSTER_FEATURES[name]} - {literal(mean)}) / {literal(stddev)}"
            if has_variance
            else "0D"
        )

    z_scores = households.select(
        "household_id",
        *aliased_columns(**{name: standardise(name) for name in _CLUSTER_FEATURES}),
    )
    if not any(has_variance for _, _, has_variance in feature_stats):
        return z_scores.select("*", *aliased_columns(segment="0"))
    vectors = z_scores.withColumn(
        "features", array_to_vector(array(*_CLUSTER_FEATURES))
    )
    kmeans = KMeans(
        k=segments, seed=seed, maxIter=50, tol=0.01, predictionCol="segment"
    )
    return kmeans.fit(vectors).transform(vectors).drop("features")
