"""Single-scan approximations with a known error, for monitoring or when exact results are too expensive."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    struct,
    when,
    xxhash64,
)

from lendrisk.functions import borrower
from lendrisk.functions.numbers import utc_month
from lendrisk.operators.cleaning import fill_quantiles, mask_invalid_values
from lendrisk.operators.quantiles import limit_sketch_partitions, approx_quantiles
from lendrisk.operators.score_history import filter_model_scores
from lendrisk.operators.tiers import TierCuts
from lendrisk.schemas import INCOME, KEY, MAIN, MODEL_NAME, SCORE
from lendrisk.settings import AGE_BINS, CleaningRules, TierPolicy

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_REGISTER_BITS = 14


def estimate_cleaning_statistics(
    raw: DataFrame, rank_error: float, rules: CleaningRules = CleaningRules()
) -> DataFrame:
    """Estimate the medians and caps used in cleaning, with relative rank error at most ``rank_error``.

    Incomes are segmented by age before imputation, so that one scan suffices; an age of 0 has no segment.
    """
    statistics = [
        (name, "all", quantile, name)
        for name, quantile in fill_quantiles(rules).items()
    ]
    statistics += [
        (INCOME, label, 0.5, f"if(age_bucket = '{label}', {INCOME}, NULL)")
        for label in AGE_BINS.labels
    ]
    values = (
        mask_invalid_values(raw, rules)
        .withColumn("age_bucket", borrower.age_bucket())
        .selectExpr(
            *(
                f"double({expr}) AS value{index}"
                for index, (*_, expr) in enumerate(statistics)
            )
        )
    )
    entries = (
        struct(
            lit(name).alias("column_name"),
            lit(segment).alias("segment"),
            lit(quantile).alias("quantile"),
            count(f"value{index}").alias("value_count"),
            approx_quantiles(f"value{index}", quantile, rank_error).alias("estimate"),
        )
        for index, (name, segment, quantile, _) in enumerate(statistics)
    )
    return limit_sketch_partitions(values).select(inline(array(*entries)))


def monthly_tier_cuts(
    score_log: DataFrame, rank_error: float, policy: TierPolicy = TierPolicy()
) -> DataFrame:
    """Estimate tier cutoffs from each model's scores in each UTC month."""
    return (
        limit_sketch_partitions(score_log.filter(isnotnull(SCORE)))
        .groupBy(MODEL_NAME, utc_month("scored_at").alias("month_start"))
        .agg(
            count("*").alias("score_count"),
            approx_quantiles(SCORE, policy.quantiles, rank_error).alias("cuts"),
        )
        .selectExpr(
            MODEL_NAME,
            "month_start",
            "score_count",
            "cuts[0] AS medium_cut",
            "cuts[1] AS high_cut",
        )
    )


def monthly_distinct_borrowers(
    score_log: DataFrame, cutoffs: TierCuts, model: str = MAIN
) -> DataFrame:
    """Estimate distinct scored and High-tier borrowers per UTC month, plus a cumulative High-tier count.

    The cumulative count merges the monthly sketches, so the log is read once however many months it spans.
    """
    key_hash = xxhash64(*KEY)
    monthly = (
        limit_sketch_partitions(filter_model_scores(score_log, model))
        .groupBy(utc_month("scored_at").alias("month_start"))
        .agg(
            hll_sketch_estimate(hll_sketch_agg(key_hash, _REGISTER_BITS)).alias(
                "scored_borrowers"
            ),
            hll_sketch_agg(when(cutoffs.is_high(), key_hash), _REGISTER_BITS).alias(
                "high"
            ),
        )
    )
    cumulative_high_sketch = hll_union_agg("high").over(Window.orderBy("month_start"))
    return monthly.select(
        "month_start",
        "scored_borrowers",
        hll_sketch_estimate("high").alias("high_borrowers"),
        hll_sketch_estimate(cumulative_high_sketch).alias("high_borrowers_to_date"),
    )
