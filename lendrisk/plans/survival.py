"""Survival analysis jobs: time to default (synthetic durations) and time to the High tier (observed durations)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lendrisk.operators import hazards, score_history, survival
from lendrisk.operators.survival import DURATION, DURATION_SOURCE, EVENT
from lendrisk.plans.inputs import (
    fit_portfolio_cuts,
    load_portfolio_with_features,
    load_tiered_portfolio,
)
from lendrisk.schemas import AGE, DEBT_RATIO, ID, PRIOR_DELINQUENCY, TIER, UTILIZATION
from lendrisk.settings import OBSERVATION_MONTHS, TierPolicy
from lendrisk.sources.tables import SCORE_LOG

COX_COVARIATES = (PRIOR_DELINQUENCY, UTILIZATION, DEBT_RATIO, AGE)


def construct_duration(
    spark: SparkSession, data_dir: str, months: int = OBSERVATION_MONTHS
) -> DataFrame:
    """Derive a synthetic (not observed) time to default for each borrower in the labelled file."""
    records = survival.construct_durations(
        load_portfolio_with_features(spark, data_dir), months
    )
    return records.select(ID, EVENT, DURATION, "duration_is_constructed")


def overall_survival(
    spark: SparkSession, data_dir: str, months: int = OBSERVATION_MONTHS
) -> DataFrame:
    """Compute the monthly life table for all borrowers in the labelled file."""
    return survival.constructed_life_table(
        load_portfolio_with_features(spark, data_dir), months=months
    )


def survival_by_tier(
    spark: SparkSession,
    data_dir: str,
    months: int = OBSERVATION_MONTHS,
    policy: TierPolicy = TierPolicy(),
) -> DataFrame:
    """Compute a Kaplan-Meier curve for each risk tier."""
    return survival.curves_by_tier(
        load_tiered_portfolio(spark, data_dir, policy), months
    )


def survival_milestones(
    spark: SparkSession, data_dir: str, policy: TierPolicy = TierPolicy()
) -> DataFrame:
    """Compute each tier's survival probability at 6, 12 and 24 months."""
    return survival.milestones(survival_by_tier(spark, data_dir, policy=policy))


def survival_confidence_bands(
    spark: SparkSession,
    data_dir: str,
    level: float = 0.95,
    months: int = OBSERVATION_MONTHS,
    policy: TierPolicy = TierPolicy(),
) -> DataFrame:
    """Compute each tier's life table with confidence intervals, to assess whether the survival curves differ."""
    life_table = survival.constructed_life_table(
        load_tiered_portfolio(spark, data_dir, policy), [TIER], months
    )
    return survival.with_confidence_band(life_table, "time_months", [TIER], level)


def time_to_high_tier(
    spark: SparkSession, data_dir: str, policy: TierPolicy = TierPolicy()
) -> DataFrame:
    """Estimate from the score log how many days Low and Medium borrowers take to reach the High tier."""
    return score_history.time_to_high_tier(
        SCORE_LOG.read(spark, data_dir), fit_portfolio_cuts(spark, data_dir, policy)
    )


def cox_hazard_ratios(
    spark: SparkSession, data_dir: str, months: int = OBSERVATION_MONTHS
) -> DataFrame:
    """Fit a Cox model to the synthetic time to default and return each feature's hazard ratio.

    Durations are derived from late payments and utilization, so those two ratios are partly an artifact of that rule.
    """
    records = survival.construct_durations(
        load_portfolio_with_features(spark, data_dir), months
    )
    ratios = hazards.hazard_ratios(records, COX_COVARIATES, DURATION, EVENT)
    return ratios.withColumn("duration_source", lit(DURATION_SOURCE))
