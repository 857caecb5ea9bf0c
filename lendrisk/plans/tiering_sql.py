"""DuckDB SQL equivalents of the ``tiering`` jobs."""

from lendrisk.plans.inputs_sql import (
    PORTFOLIO_CTES,
    IS_LABELLED,
    MAIN_CALLS_CTES,
    POPULATION_STABILITY_CTES,
    tier,
)

RISK_TIERS = (
    f"{PORTFOLIO_CTES} SELECT source_flag, id, default_proba, risk_tier FROM book"
)

TIER_COUNTS = f"""{PORTFOLIO_CTES}
SELECT risk_tier, nullif(count(id), 0) AS borrower_count,
    100 * borrower_count / (SELECT count(*) FROM book) AS share_pct
FROM (VALUES ('Low'), ('Medium'), ('High')) AS tiers(risk_tier) LEFT JOIN book USING (risk_tier)
GROUP BY risk_tier"""

TIER_CALIBRATION = f"""{PORTFOLIO_CTES}
SELECT risk_tier, count(*) AS borrower_count, avg(default_proba) AS mean_default_proba,
    count(*) FILTER ({IS_LABELLED}) AS labelled_count,
    avg(serious_dlq_2yrs) FILTER ({IS_LABELLED}) AS observed_default_rate
FROM book GROUP BY risk_tier"""

DEFAULT_RATE_BY_TIER_AND_UTILIZATION = f"""{PORTFOLIO_CTES}
SELECT risk_tier, revolving_utilization_bucket, count(*) AS count, avg(coalesce(serious_dlq_2yrs, 0)) AS default_rate
FROM book WHERE source_flag = 'train' AND revolving_utilization IS NOT NULL GROUP BY ALL"""

LARGEST_BALANCES = f"""{PORTFOLIO_CTES}
SELECT risk_tier, row_number() OVER (PARTITION BY risk_tier ORDER BY balance DESC, source_flag, id)::INT AS tier_rank,
    source_flag, id, default_proba, balance
FROM (SELECT *, debt_ratio * monthly_income * 6 AS balance FROM book WHERE debt_ratio < 5)
WHERE balance IS NOT NULL QUALIFY tier_rank <= 100"""

MERGED_SCORES = f"""{MAIN_CALLS_CTES},
merged AS (
    SELECT source_flag, id, coalesce(newest_calls.default_proba, book.default_proba) AS default_proba,
        score_id, scored_at
    FROM book LEFT JOIN newest_calls USING (source_flag, id)
),
new_cuts AS (
    SELECT quantile_cont(default_proba, 0.7) AS medium, quantile_cont(default_proba, 0.9) AS high FROM merged
)
SELECT *, {tier(cuts="new_cuts")} AS risk_tier FROM merged"""

TIER_MIGRATION = f"""{MAIN_CALLS_CTES}
SELECT book.risk_tier AS from_tier, coalesce(newest_calls.risk_tier, 'Unscored') AS to_tier,
    count(*) AS borrower_count, count(*) / sum(count(*)) OVER (PARTITION BY from_tier) AS share
FROM book LEFT JOIN newest_calls USING (source_flag, id) GROUP BY from_tier, to_tier"""

OUTREACH_TRIGGERS = f"""{MAIN_CALLS_CTES}
SELECT score_id, source_flag, id, scored_at, default_proba,
    lag(risk_tier) OVER (PARTITION BY source_flag, id ORDER BY scored_at, score_id) AS previous_tier, risk_tier
FROM calls
QUALIFY list_position(['Low', 'Medium', 'High'], risk_tier)
    > list_position(['Low', 'Medium', 'High'], coalesce(previous_tier, 'Low'))"""

SCORE_DRIFT = f"""
WITH later AS (
    SELECT date_trunc('month', make_timestamp(epoch_us(scored_at)))::DATE AS month_start, 'score' AS attribute,
        default_proba AS x
    FROM score_log WHERE model_name = 'main' AND default_proba IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY source_flag, id, month_start ORDER BY scored_at DESC, score_id DESC) = 1
),
baseline AS (SELECT 'score' AS attribute, default_proba AS x FROM scored_book)
SELECT month_start, borrower_count, psi FROM (WITH {POPULATION_STABILITY_CTES})"""
