"""Generalised linear models that are stored as a table of weights and scored as a SQL expression."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import compress
from typing import Literal

import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import array

from hearthledger.functions.expressions import literal, aliased_columns
from hearthledger.sources.warehouse import StoredTable

Family = Literal["binomial", "gaussian"]

INTERCEPT = "intercept"

# Minimum training examples per feature. Below this, fall back to an intercept-only model.
EXAMPLES_PER_FEATURE = 5
# A small ridge (L2) penalty keeps the weights finite under collinearity or perfect separation.
RIDGE_PENALTY = 1e-3
# Additional decimal places would only capture floating-point noise from the summation order.
WEIGHT_DECIMALS = 6


@dataclass(frozen=True)
class LinearModel:
    """GLM weights keyed by feature name. Predicts a probability (binomial) or a continuous value (gaussian)."""

    family: Family
    weights: Mapping[str, float]

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        features: Mapping[str, str],
        label: str,
        family: Family,
        sample_weight: str = "1",
    ) -> LinearModel:
        """Fit a model, with ``features``, ``label`` and ``sample_weight`` given as SQL expressions.

        Each iteration aggregates one small matrix, and a few iterations are enough to converge. There is
        no sampling, so the weights do not depend on row order or partitioning.

        Feature vectors are much larger than the stored input rows, so they are recomputed on each
        iteration rather than cached. Stage ``train_df`` first if it is expensive to compute.
        """
        numeric_exprs = {
            name: f"double({expr})"
            for name, expr in {**features, "label": label}.items()
        }
        train_df = train_df.select(
            *aliased_columns(**numeric_exprs, importance=f"double({sample_weight})")
        )
        variance_checks = [f"min({name}) < max({name})" for name in numeric_exprs]
        summary = train_df.selectExpr(
            "count(*)", "coalesce(sum(label), 0)", *variance_checks
        ).first()
        count, label_sum, *feature_varies, label_varies = summary
        selected_features = list(compress(features, feature_varies))
        effective_count = (
            min(label_sum, count - label_sum) if family == "binomial" else count
        )
        if (
            not selected_features
            or not label_varies
            or effective_count < EXAMPLES_PER_FEATURE * len(selected_features)
        ):
            return cls._constant(family, count, label_sum)

        regression = GeneralizedLinearRegression(
            family=family, regParam=RIDGE_PENALTY, tol=1e-3, weightCol="importance"
        )
        vector = array_to_vector(array(*selected_features)).alias("features")
        fitted = regression.fit(train_df.select("label", "importance", vector))
        weights = {
            INTERCEPT: fitted.intercept,
            **dict(zip(selected_features, fitted.coefficients.toArray().tolist())),
        }
        return cls(
            family,
            {name: round(weight, WEIGHT_DECIMALS) for name, weight in weights.items()},
        )

    @classmethod
    def _constant(cls, family: Family, count: int, label_sum: float) -> LinearModel:
        if family == "binomial":
            return cls(
                family,
                {INTERCEPT: math.log((label_sum + 0.5) / (count - label_sum + 0.5))},
            )
        return cls(family, {INTERCEPT: label_sum / max(count, 1)})

    def prediction(self, features: Mapping[str, str]) -> str:
        """Build the SQL prediction expression from the given feature expressions."""
        exprs = {**features, INTERCEPT: "1"}
        score = " + ".join(
            f"{literal(self.weights[name])} * double({exprs[name]})"
            for name in sorted(self.weights)
        )
        return (
            f"1 / (1 + exp(-({score})))" if self.family == "binomial" else f"({score})"
        )

    def save(self, table: StoredTable) -> None:
        columns = {"feature": list(self.weights), "weight": list(self.weights.values())}
        table.replace(
            table.spark.createDataFrame(pa.table(columns)).coalesce(1),
            label=self.family,
        )

    @classmethod
    def load(cls, table: StoredTable) -> LinearModel:
        return cls(
            table.label(), {row.feature: row.weight for row in table.read().collect()}
        )
