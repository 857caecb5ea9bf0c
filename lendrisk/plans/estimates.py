"""Cheaper, approximate versions of the exact reports, each with a known error."""

from pyspark.sql import DataFrame, SparkSession

from lendrisk.functions.sql_text import double
from lendrisk.operators import metrics, sketches, tiers
from lendrisk.plans.inputs import fit_portfolio_cuts, load_labelled_portfolio
from lendrisk.schemas import KEY, SCORE
from lendrisk.settings import CleaningRules, TierPolicy
from lendrisk.sources.tables import SCORE_LOG, SCORED_BOOK, load_raw_borrowers


def approx_cleaning_statistics(
    spark: SparkSession,
    data_dir: str,
    rank_error: float = 0.001,
    rules: CleaningRules = CleaningRules(),
) -> DataFrame:
    """Estimate the medians and caps for cleaning in a single scan of both borrower files."""
    return sketches.estimate_cleaning_statistics(
        load_raw_borrowers(spark, data_dir), rank_error, rules
    )


def approx_risk_tiers(
    spark: SparkSession,
    data_dir: str,
    rank_error: float = 0.001,
    policy: TierPolicy = TierPolicy(),
) -> DataFrame:
    """Assign risk tiers to the portfolio using estimated cutoffs, and include the cutoffs in every row."""
    scores = SCORED_BOOK.read(spark, data_dir).select(*KEY, SCORE)
    cutoffs = tiers.estimate_cuts(scores, rank_error, policy)
    with_cutoffs = scores.selectExpr(
        "*",
        f"{double(cutoffs.medium)} AS medium_cut",
        f"{double(cutoffs.high)} AS high_cut",
    )
    return cutoffs.assign(with_cutoffs)


def approx_ranking_metrics(
    spark: SparkSession, data_dir: str, roc_error: float = 0.002, pr_error: float = 0.01
) -> DataFrame:
    """Estimate ROC-AUC and average precision within absolute error bounds, without sorting the scores."""
    return metrics.estimated_ranking_metrics(
        load_labelled_portfolio(spark, data_dir), roc_error, pr_error
    )


def approx_monthly_tier_cuts(
    spark: SparkSession,
    data_dir: str,
    rank_error: float = 0.005,
    policy: TierPolicy = TierPolicy(),
) -> DataFrame:
    """Estimate tier cutoffs per model and month to monitor score drift."""
    return sketches.monthly_tier_cuts(
        SCORE_LOG.read(spark, data_dir), rank_error, policy
    )


def approx_flagged_borrowers(
    spark: SparkSession, data_dir: str, policy: TierPolicy = TierPolicy()
) -> DataFrame:
    """Estimate how many distinct borrowers are scored and flagged High each month, to plan outreach staffing."""
    return sketches.monthly_distinct_borrowers(
        SCORE_LOG.read(spark, data_dir), fit_portfolio_cuts(spark, data_dir, policy)
    )
