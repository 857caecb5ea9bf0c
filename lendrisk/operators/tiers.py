"""Assign risk tiers to a scored population.

Tiers are defined by two score cutoffs rather than row counts, so equal scores always share a tier and later
scores can be tiered with the same cutoffs.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, expr, when

from lendrisk.functions import borrower
from lendrisk.functions.categories import first_match, sort_order
from lendrisk.functions.numbers import share_of_total
from lendrisk.functions.sql_text import double
from lendrisk.operators.quantiles import (
    exact_quantiles,
    limit_sketch_partitions,
    approx_quantiles,
)
from lendrisk.operators.reports import sort_report, with_all_categories
from lendrisk.schemas import LABEL, SCORE, TIER
from lendrisk.settings import HIGH, LOW, MEDIUM, TIERS, TierPolicy


@dataclass(frozen=True)
class TierCuts:
    """Minimum scores for the Medium and High tiers. Cutoffs fitted on no scores are ``None`` and never match."""

    medium: float | None
    high: float | None

    def is_high(self, score_col: str = SCORE) -> Column:
        return expr(f"{score_col} >= {double(self.high)}")

    def is_medium_or_high(self, score_col: str = SCORE) -> Column:
        return expr(f"{score_col} >= {double(self.medium)}")

    def tier(self, score_col: str = SCORE) -> Column:
        cases = [
            (f"{score_col} >= {double(cutoff)}", tier)
            for cutoff, tier in ((self.high, HIGH), (self.medium, MEDIUM))
        ]
        return first_match([*cases, (f"{score_col} IS NOT NULL", LOW)])

    def assign(self, scored: DataFrame) -> DataFrame:
        return scored.withColumn(TIER, self.tier())


def fit_cuts(scored: DataFrame, policy: TierPolicy = TierPolicy()) -> TierCuts:
    """Fit tier cutoffs from exact, linearly interpolated score quantiles."""
    return TierCuts(*exact_quantiles(scored, {SCORE: policy.quantiles})[SCORE])


def estimate_cuts(
    scored: DataFrame, rank_error: float, policy: TierPolicy = TierPolicy()
) -> TierCuts:
    """Estimate tier cutoffs in a single scan, with relative rank error at most ``rank_error``."""
    (cutoffs,) = (
        limit_sketch_partitions(scored)
        .agg(approx_quantiles(SCORE, policy.quantiles, rank_error))
        .first()
    )
    return TierCuts(*(cutoffs or (None, None)))


def tier_counts(tiered: DataFrame) -> DataFrame:
    """Return the borrower count and percentage for all three tiers; both are null for an empty tier."""
    counts = with_all_categories(
        tiered.groupBy(TIER).agg(count("*").alias("borrower_count")), TIER, TIERS
    )
    return counts.withColumn("share_pct", 100 * share_of_total("borrower_count"))


def tier_summary(tiered: DataFrame) -> DataFrame:
    """Return each tier's mean score over all borrowers and observed default rate over labelled borrowers."""
    outcome = when(borrower.is_labelled(), col(LABEL))
    summary = tiered.groupBy(TIER).agg(
        count("*").alias("borrower_count"),
        avg(SCORE).alias("mean_default_proba"),
        count(outcome).alias("labelled_count"),
        avg(outcome).alias("observed_default_rate"),
    )
    return sort_report(summary, sort_order(TIER, TIERS))
