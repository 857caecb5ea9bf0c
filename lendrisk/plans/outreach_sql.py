"""DuckDB SQL equivalents of the ``outreach`` jobs, using the default assumptions."""

from lendrisk.plans.inputs_sql import PORTFOLIO_CTES, IS_LABELLED

_MEDIAN_BALANCE = "(SELECT median(debt_ratio * monthly_income * 6) FROM scored_book WHERE debt_ratio < 5)"
_TIER_CTES = f"""{PORTFOLIO_CTES},
tiers AS (
    SELECT risk_tier, count(*) AS n, avg(default_proba) AS p, avg(serious_dlq_2yrs) FILTER ({IS_LABELLED}) AS r,
        {_MEDIAN_BALANCE} AS b
    FROM book GROUP BY risk_tier
)"""

COLLECTIONS_STRATEGY = f"""{_TIER_CTES}
SELECT risk_tier, list_position(['High', 'Medium', 'Low'], risk_tier) AS priority, n AS borrower_count,
    p AS mean_default_proba, b AS balance_proxy, n * 30::DOUBLE AS intervention_cost,
    n * p * 0.20 * 0.70 * b AS expected_savings, expected_savings - intervention_cost AS net_benefit,
    sum(net_benefit) OVER (ORDER BY priority) AS cumulative_net_benefit
FROM tiers"""

COLLECTIONS_FUNNEL = f"""{_TIER_CTES}
SELECT risk_tier, unnest(['flagged', 'contacted']) AS stage, n::DOUBLE AS count, 'observed_model_flag' AS stage_type,
    'Borrowers in tier / assumed contacted under 100% outreach policy.' AS notes FROM tiers
UNION ALL SELECT risk_tier, 'recovered', round(n * p * 0.20, 1), 'model_projected',
    'MODEL-PROJECTED (not observed): prevented defaults at success_rate=20% payment-plan assumption.' FROM tiers
UNION ALL SELECT risk_tier, 'written_off', round(n * p * 0.80, 1), 'model_projected',
    'MODEL-PROJECTED (not observed): residual defaults after intervention at (1−success_rate)=80%.' FROM tiers"""

OBSERVED_COST_BENEFIT = f"""{_TIER_CTES}
SELECT risk_tier, n AS borrower_count, r AS observed_default_rate, n * 30::DOUBLE AS intervention_cost,
    n * r * 0.20 * 0.70 * b AS expected_savings, expected_savings - intervention_cost AS net_benefit,
    net_benefit > 0 AS recommended
FROM tiers"""

INTERVENTION_COMPARISON = f"""{_TIER_CTES}
SELECT risk_tier, n AS borrower_count, n * p * 0.70 * b AS do_nothing_cost,
    do_nothing_cost * 0.80 + n * 30 AS intervene_cost, do_nothing_cost - intervene_cost AS net_benefit,
    net_benefit > 0 AS recommended
FROM tiers"""

RECOVERY_SENSITIVITY = f"""{_TIER_CTES}
SELECT risk_tier, success_rate_pct, n * p * (success_rate_pct / 100) * 0.70 * b AS expected_savings,
    expected_savings - n * 30 AS net_benefit, net_benefit > 0 AS recommended,
    3000 / nullif(p * 0.70 * b, 0) AS break_even_pct
FROM (SELECT *, unnest([15, 20, 25, 30]) AS success_rate_pct FROM tiers)"""

RANKED_OUTREACH_OPTIONS = f"""{_TIER_CTES}
SELECT risk_tier, option_id, intervention_type,
    n * contact_fraction * cost_per_attempt * attempts AS intervention_cost,
    n * contact_fraction * p * success_rate * 0.70 * b AS expected_savings,
    expected_savings - intervention_cost AS net_benefit,
    row_number() OVER (PARTITION BY risk_tier ORDER BY net_benefit DESC, option_id)::INT AS option_rank
FROM (SELECT *, unnest((SELECT list(tiers) FROM tiers), recursive := true) FROM outreach_options)
WHERE cost_per_attempt + attempts + contact_fraction + success_rate IS NOT NULL"""

CUTOFF_CURVE = f"""
WITH curve AS (
    SELECT cutoff_pct::INT AS cutoff_pct, count(id) AS contacted,
        count(*) FILTER (serious_dlq_2yrs = 1) AS defaults_reached
    FROM range(101) AS cutoffs(cutoff_pct)
    LEFT JOIN (SELECT * FROM scored_book WHERE {IS_LABELLED}) ON default_proba >= cutoff_pct / 100
    GROUP BY cutoff_pct
)
SELECT *, if(net_benefit IS NULL, NULL, row_number() OVER (ORDER BY net_benefit DESC, cutoff_pct DESC) = 1) AS is_best
FROM (SELECT *, defaults_reached::DOUBLE * 0.20 * 0.70 * {_MEDIAN_BALANCE} - contacted * 30 AS net_benefit FROM curve)"""

WORKLIST = f"""{PORTFOLIO_CTES}
SELECT source_flag, id, row_number() OVER queue AS queue_position, risk_tier, default_proba, net_benefit,
    sum(net_benefit) OVER queue AS cumulative_net_benefit
FROM (SELECT *, default_proba * 0.20 * 0.70 * {_MEDIAN_BALANCE} - 30 AS net_benefit FROM book WHERE risk_tier <> 'Low')
WINDOW queue AS (ORDER BY default_proba DESC, source_flag, id)"""
