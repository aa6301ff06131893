"""Tests for fitting linear models without caching the training data."""

import pytest
from pyspark.ml.regression import GeneralizedLinearRegression

from hearthledger.predictions.linear import LinearModel
from tests.compare import get_physical_plan


def test_feature_vectors_are_not_cached(spark, monkeypatch):
    plans = []
    original_fit = GeneralizedLinearRegression.fit

    def spy_fit(estimator, features_df):
        plans.append(get_physical_plan(features_df.select("*")))
        return original_fit(estimator, features_df)

    monkeypatch.setattr(GeneralizedLinearRegression, "fit", spy_fit)
    model = LinearModel.fit(spark.range(100), {"size": "id"}, "3 + 2 * id", "gaussian")
    assert model.weights == pytest.approx({"intercept": 3, "size": 2}, abs=0.01)
    assert len(plans) == 1 and "InMemory" not in plans[0]
