"""Jobs that assign risk tiers to the scored portfolio and track tier migration."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from lendrisk.operators import default_rates, economics, score_history, tiers
from lendrisk.operators.drift import population_stability_index
from lendrisk.plans.inputs import fit_portfolio_cuts, load_tiered_portfolio
from lendrisk.runtime import run_in_parallel
from lendrisk.schemas import KEY, SCORE
from lendrisk.settings import OutreachAssumptions, TierPolicy
from lendrisk.sources.store import Store, temporary_table
from lendrisk.sources.tables import SCORE_LOG, SCORED_BOOK

TIER_CUTS = "tier_cuts"
MERGED_SCORES = "merged_scores"
UNKNOWN_BORROWERS = "quarantine/unknown_borrowers"


def risk_tiers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: TierPolicy = TierPolicy(),
) -> DataFrame:
    """Assign each borrower to the High, Medium or Low tier and save the two cutoffs for future scoring."""
    scores = SCORED_BOOK.read(spark, data_dir).select(*KEY, SCORE)
    cutoffs = tiers.fit_cuts(scores, policy)
    Store.open(spark, output_dir).write_json(TIER_CUTS, asdict(cutoffs))
    return cutoffs.assign(scores)


def tier_counts(
    spark: SparkSession, data_dir: str, policy: TierPolicy = TierPolicy()
) -> DataFrame:
    """Count the borrowers in each tier."""
    return tiers.tier_counts(load_tiered_portfolio(spark, data_dir, policy))


def tier_calibration(
    spark: SparkSession, data_dir: str, policy: TierPolicy = TierPolicy()
) -> DataFrame:
    """Compare each tier's mean score with its observed default rate to show how much the scores overestimate risk."""
    return tiers.tier_summary(load_tiered_portfolio(spark, data_dir, policy))


def delinquency_by_tier_utilization(
    spark: SparkSession, data_dir: str, policy: TierPolicy = TierPolicy()
) -> DataFrame:
    """Compute the observed default rate for each tier and utilization bucket."""
    return default_rates.by_tier_and_utilization(
        load_tiered_portfolio(spark, data_dir, policy)
    )


def top_borrowers_per_tier(
    spark: SparkSession,
    data_dir: str,
    per_tier: int = 100,
    policy: TierPolicy = TierPolicy(),
    assumptions: OutreachAssumptions = OutreachAssumptions(),
) -> DataFrame:
    """List the borrowers with the largest estimated balance in each tier."""
    return economics.largest_balances(
        load_tiered_portfolio(spark, data_dir, policy), per_tier, assumptions
    )


def merge_latest_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: TierPolicy = TierPolicy(),
) -> DataFrame:
    """Merge each borrower's latest main-model score into the portfolio, recompute the tiers and write the result.

    The latest scores of borrowers missing from the portfolio are quarantined. Scores that previous runs merged
    or quarantined in ``output_dir`` are included again, so the score log can be incremental.
    """
    store = Store.open(spark, output_dir)
    scores = score_history.filter_model_scores(SCORE_LOG.read(spark, data_dir))
    for table_name in filter(store.exists, (MERGED_SCORES, UNKNOWN_BORROWERS)):
        scores = scores.unionByName(
            store.read(table_name, scores.schema).filter("score_id IS NOT NULL")
        )
    with temporary_table(
        score_history.refresh_scores(SCORED_BOOK.read(spark, data_dir), scores)
    ) as refreshed:
        matched, unmatched = (
            refreshed.filter(predicate).drop("in_book")
            for predicate in ("in_book", "NOT in_book")
        )
        cutoffs = tiers.fit_cuts(matched, policy)
        merged, _ = run_in_parallel(
            spark,
            lambda: store.write(MERGED_SCORES, cutoffs.assign(matched)),
            lambda: store.write(UNKNOWN_BORROWERS, unmatched),
        )
    return merged


def tier_migration(
    spark: SparkSession, data_dir: str, policy: TierPolicy = TierPolicy()
) -> DataFrame:
    """Summarize how borrowers have moved between tiers since the portfolio was scored."""
    portfolio = SCORED_BOOK.read(spark, data_dir)
    return score_history.tier_migration(
        portfolio, SCORE_LOG.read(spark, data_dir), tiers.fit_cuts(portfolio, policy)
    )


def outreach_triggers(
    spark: SparkSession, data_dir: str, policy: TierPolicy = TierPolicy()
) -> DataFrame:
    """Find the scoring events that moved a borrower to a higher risk tier and should trigger outreach."""
    return score_history.find_tier_escalations(
        SCORE_LOG.read(spark, data_dir), fit_portfolio_cuts(spark, data_dir, policy)
    )


def monitor_score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute main-model score drift (PSI) per UTC month, relative to the scores used to fit the tier cutoffs.

    Only each borrower's latest score in each month is counted. Failed scoring calls are excluded.
    """
    monthly = score_history.get_latest_monthly_scores(SCORE_LOG.read(spark, data_dir))
    drift = population_stability_index(
        SCORED_BOOK.read(spark, data_dir), monthly, [SCORE], "month_start"
    )
    return drift.select("month_start", "borrower_count", "psi")
