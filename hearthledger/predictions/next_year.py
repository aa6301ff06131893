"""Household predictions for the next fiscal year: lapse risk, upgrade propensity and giving amount.

Each job trains on all year-end snapshots before ``year_end`` and saves its model to the warehouse. It
then scores the ``year_end`` snapshots and returns actual outcomes alongside the predictions. With
``retrain=False``, it uses the stored model to score any year. Outcomes for a year still in progress
are year-to-date values.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from hearthledger.functions.expressions import as_money, aliased_columns
from hearthledger.plans.giving_model import GivingModel
from hearthledger.predictions.features import (
    FEATURES,
    log_amount,
    recency_weight,
    year_end_snapshots,
)
from hearthledger.predictions.linear import Family, LinearModel
from hearthledger.settings import DEFAULTS, Settings
from hearthledger.sources.scratch import stage

# Training uses all prior year ends. Sample weights decay with this half-life because giving behaviour drifts.
HALF_LIFE_YEARS = 4

# Upgrades are rare, so limit the model to features that measure a household's giving volume.
_UPGRADE_FEATURES = (
    "log_amount",
    "log_usual_year",
    "log_mean_gift",
    "log_years_given",
    "share_of_months",
    "automatic_share",
)


@dataclass(frozen=True)
class _PredictionTask:
    """A target expression (``label``), a snapshot filter (``population``) and the table that stores the model."""

    table_name: str
    population: str
    label: str
    family: Family
    features: tuple[str, ...] = tuple(FEATURES)

    def answer(
        self, model: GivingModel, year_end: int | None, retrain: bool
    ) -> DataFrame:
        """Score the population's ``year_end`` snapshots, adding ``outcome`` and ``prediction`` columns."""
        year_end = year_end or model.settings.last_complete_fy - 1
        snapshots = year_end_snapshots(
            model.sourced_gifts, year_end, model.settings
        ).filter(self.population)
        table = model.warehouse.table(self.table_name)
        if retrain:
            snapshots = stage(snapshots)
            features = {name: FEATURES[name] for name in self.features}
            train_df = snapshots.filter(f"fiscal_year < {year_end}")
            sample_weight = recency_weight(year_end - 1, HALF_LIFE_YEARS)
            fitted = LinearModel.fit(
                train_df, features, self.label, self.family, sample_weight
            )
            fitted.save(table)
        else:
            fitted = LinearModel.load(table)
        scoring_df = snapshots.filter(f"fiscal_year = {year_end}")
        return scoring_df.select(
            "*",
            *aliased_columns(
                outcome=self.label, prediction=fitted.prediction(FEATURES)
            ),
        )


def lapse_risk_model(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    year_end: int | None = None,
    retrain: bool = True,
) -> DataFrame:
    """Predict the probability that each household that gave in a year will not give in the next."""
    task = _PredictionTask(
        "lapse_risk_weights", "gifts > 0", "next_gifts = 0", "binomial"
    )
    predictions = task.answer(
        GivingModel.open(spark, source_dir, settings), year_end, retrain
    )
    return predictions.selectExpr(
        "household_id", "outcome AS lapsed", "prediction AS lapse_probability"
    )


def upgrade_propensity_model(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    year_end: int | None = None,
    retrain: bool = True,
) -> DataFrame:
    """Predict the probability that each active household that has never reached mid-level will do so next year."""
    mid_level = settings.mid_level_amount
    population = f"gifts > 0 AND best_year < {mid_level}"
    label = f"next_amount >= {mid_level}"
    task = _PredictionTask(
        "upgrade_propensity_weights", population, label, "binomial", _UPGRADE_FEATURES
    )
    predictions = task.answer(
        GivingModel.open(spark, source_dir, settings), year_end, retrain
    )
    return predictions.selectExpr(
        "household_id", "outcome AS upgraded", "prediction AS upgrade_probability"
    )


def next_year_value_model(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    year_end: int | None = None,
    retrain: bool = True,
) -> DataFrame:
    """Predict a typical next-year giving amount for each known household, including lapsed households.

    The target is log-transformed so that a few very large gifts do not dominate the fit.
    """
    task = _PredictionTask(
        "next_year_value_weights", "true", log_amount("next_amount"), "gaussian"
    )
    return task.answer(
        GivingModel.open(spark, source_dir, settings), year_end, retrain
    ).select(
        "household_id",
        *aliased_columns(
            prior_amount=as_money("amount"),
            actual_amount="next_amount",
            predicted_amount="expm1(greatest(prediction, 0))",
        ),
    )
