"""Analyse borrowers' score history from the log of scoring calls.

The log contains duplicates, arrives out of order, and can be heavily skewed towards one borrower. Every
operator therefore aggregates the log before any join, or partitions it by sort range.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    isnotnull,
    max_by,
    min_by,
    struct,
    when,
    zeroifnull,
)

from lendrisk.functions.categories import ordinal, sort_order
from lendrisk.functions.numbers import (
    MICROS_PER_DAY,
    micros_between,
    share_of_total,
    utc_month,
)
from lendrisk.operators.ordering import compute_sort_ranges, with_lag
from lendrisk.operators.records import latest_per_key
from lendrisk.operators.reports import sort_report
from lendrisk.operators.survival import life_table
from lendrisk.operators.tiers import TierCuts
from lendrisk.schemas import ID, JOIN_KEY, KEY, LABEL, MAIN, MODEL_NAME, SCORE, TIER
from lendrisk.settings import HIGH, TIERS

# Sort key that orders scoring calls from earliest to latest.
CALL_ORDER = ("scored_at", "score_id")
CALL_COLUMNS = ("score_id", "scored_at", SCORE)


def filter_model_scores(score_log: DataFrame, model: str = MAIN) -> DataFrame:
    """Return the calls to ``model`` that have a non-null score."""
    return score_log.filter((col(MODEL_NAME) == model) & isnotnull(SCORE)).select(
        *KEY, *CALL_COLUMNS
    )


def get_latest_scores(score_log: DataFrame, model: str = MAIN) -> DataFrame:
    return latest_per_key(filter_model_scores(score_log, model), JOIN_KEY, CALL_ORDER)


def get_latest_monthly_scores(score_log: DataFrame, model: str = MAIN) -> DataFrame:
    """Return each borrower's latest score for each UTC month (``month_start``) in which they were scored."""
    scores = filter_model_scores(score_log, model).withColumn(
        "month_start", utc_month("scored_at")
    )
    return latest_per_key(scores, [*JOIN_KEY, "month_start"], CALL_ORDER)


def get_latest_scores_per_model(score_log: DataFrame) -> DataFrame:
    """Return each borrower's latest score from each model. A failed call never replaces a score."""
    scores = score_log.filter(isnotnull(SCORE)).select(*KEY, MODEL_NAME, *CALL_COLUMNS)
    return latest_per_key(scores, [*JOIN_KEY, MODEL_NAME], CALL_ORDER)


def refresh_scores(portfolio: DataFrame, model_scores: DataFrame) -> DataFrame:
    """Upsert one model's latest scores into the portfolio's; ``in_book`` flags borrowers it already scored."""
    existing = portfolio.select(*KEY, col(SCORE).alias("book_score"))
    return existing.join(
        latest_per_key(model_scores, JOIN_KEY, CALL_ORDER), JOIN_KEY, "full"
    ).selectExpr(
        *KEY,
        f"coalesce({SCORE}, book_score) AS {SCORE}",
        "score_id",
        "scored_at",
        "book_score IS NOT NULL AS in_book",
    )


def get_common_scores(
    labelled: DataFrame, score_log: DataFrame, models: Sequence[str]
) -> DataFrame:
    """Return the latest score per borrower and model, for labelled borrowers scored by all of ``models``."""
    sort_key = struct(*CALL_ORDER)
    latest_scores = (
        score_log.filter(col(MODEL_NAME).isin(*models) & isnotnull(SCORE))
        .groupBy(*JOIN_KEY)
        .agg(
            *(
                max_by(SCORE, when(col(MODEL_NAME) == model, sort_key)).alias(model)
                for model in models
            )
        )
        .dropna(subset=list(models))
    )
    return latest_scores.join(labelled.select(*KEY, LABEL), JOIN_KEY).unpivot(
        [ID, LABEL], list(models), MODEL_NAME, SCORE
    )


def tier_migration(
    portfolio: DataFrame, score_log: DataFrame, cutoffs: TierCuts, model: str = MAIN
) -> DataFrame:
    """Count borrowers by portfolio tier and the tier of their latest score (``Unscored`` if they have none)."""
    from_tiers = portfolio.select(*KEY, cutoffs.tier().alias("from_tier"))
    to_tiers = get_latest_scores(score_log, model).select(
        *KEY, cutoffs.tier().alias("to_tier")
    )
    transitions = (
        from_tiers.join(to_tiers, JOIN_KEY, "left")
        .fillna("Unscored", ["to_tier"])
        .groupBy("from_tier", "to_tier")
        .agg(count("*").alias("borrower_count"))
    )
    shares = transitions.coalesce(1).withColumn(
        "share", share_of_total("borrower_count", "from_tier")
    )
    return sort_report(
        shares, sort_order("from_tier", TIERS), sort_order("to_tier", TIERS)
    )


def find_tier_escalations(
    score_log: DataFrame, cutoffs: TierCuts, model: str = MAIN
) -> DataFrame:
    """Return calls with a higher tier than the borrower's previous call. A first call is compared with Low."""
    scores = filter_model_scores(score_log, model)
    ranges = compute_sort_ranges(scores, [*JOIN_KEY, *CALL_ORDER])
    lagged = with_lag(
        scores.distinct(), JOIN_KEY, CALL_ORDER, SCORE, "previous_score", ranges=ranges
    )
    tier_columns = [
        cutoffs.tier("previous_score").alias("previous_tier"),
        cutoffs.tier().alias(TIER),
    ]
    transitions = lagged.select("score_id", *KEY, "scored_at", SCORE, *tier_columns)
    return transitions.filter(
        ordinal(TIER, TIERS) > zeroifnull(ordinal("previous_tier", TIERS))
    )


def time_to_high_tier(
    score_log: DataFrame, cutoffs: TierCuts, model: str = MAIN
) -> DataFrame:
    """Build a life table of the days until a borrower's first High score, per starting tier.

    Borrowers who never reach High are censored at their last score. Those who start High are excluded.
    """
    histories = (
        filter_model_scores(score_log, model)
        .groupBy(*JOIN_KEY)
        .agg(
            min_by(SCORE, struct(*CALL_ORDER)).alias("first_score"),
            F.min("scored_at").alias("first_at"),
            F.min(when(cutoffs.is_high(), col("scored_at"))).alias("high_at"),
            F.max("scored_at").alias("last_at"),
        )
        .withColumn("ended_at", coalesce("high_at", "last_at"))
    )
    durations = histories.select(
        cutoffs.tier("first_score").alias("start_tier"),
        floor(micros_between("first_at", "ended_at") / MICROS_PER_DAY)
        .cast("int")
        .alias("time_days"),
        isnotnull("high_at").cast("int").alias("reached_high"),
    )
    return life_table(
        durations.filter(col("start_tier") != HIGH),
        "time_days",
        "reached_high",
        ["start_tier"],
    )
