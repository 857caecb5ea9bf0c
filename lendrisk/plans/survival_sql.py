"""DuckDB SQL equivalents of the ``survival`` jobs."""

from lendrisk.plans.inputs_sql import PORTFOLIO_CTES, MAIN_CALLS_CTES

_DURATION_CTES = f"""{PORTFOLIO_CTES},
records AS (
    SELECT id, risk_tier, coalesce(serious_dlq_2yrs, 0) AS event,
        coalesce(prior_delinquency_count, 0) + CASE WHEN revolving_utilization >= 0.70::DOUBLE THEN 4
            WHEN revolving_utilization >= 0.30::DOUBLE THEN 2 ELSE 0 END AS severity,
        if(event = 1, least(greatest(24 - 2 * severity, 1), 23), 24)::INT AS duration_months
    FROM book WHERE source_flag = 'train'
)"""


def _build_life_table_ctes(group_expr: str) -> str:
    return f"""{_DURATION_CTES},
life_tables AS (
    SELECT cohort, time_months::INT AS time_months, count(*) FILTER (duration_months >= time_months) AS at_risk,
        count(*) FILTER (duration_months = time_months AND event = 1) AS events,
        count(*) FILTER (duration_months = time_months AND event = 0) AS censored,
        product(1 - events / greatest(at_risk, 1)) OVER (PARTITION BY cohort ORDER BY time_months)
            AS survival_probability,
        'constructed_deterministic_not_observed' AS duration_source
    FROM (SELECT *, {group_expr} AS cohort, unnest(range(25)) AS time_months FROM records)
    GROUP BY cohort, time_months
)"""


CONSTRUCTED_DURATIONS = f"{_DURATION_CTES} SELECT id, event, duration_months, true AS duration_is_constructed FROM records"

OVERALL_SURVIVAL = (
    f"{_build_life_table_ctes('0')} SELECT * EXCLUDE (cohort) FROM life_tables"
)

SURVIVAL_BY_TIER = f"""{_build_life_table_ctes("risk_tier")}
SELECT cohort AS risk_tier, time_months, survival_probability, duration_source FROM life_tables"""

SURVIVAL_MILESTONES = f"""{_build_life_table_ctes("risk_tier")}
SELECT cohort AS risk_tier, min(survival_probability) FILTER (time_months <= 6) AS survival_6,
    min(survival_probability) FILTER (time_months <= 12) AS survival_12,
    min(survival_probability) AS survival_24, duration_source
FROM life_tables GROUP BY cohort, duration_source"""

SURVIVAL_WITH_CONFIDENCE_BANDS = f"""{_build_life_table_ctes("risk_tier")},
log_log AS (
    SELECT *, if(survival_probability IN (0, 1), NULL, survival_probability) AS s,
        sqrt(sum(events / nullif(at_risk * (at_risk - events), 0)) OVER (PARTITION BY cohort ORDER BY time_months))
            AS error
    FROM life_tables
)
SELECT cohort AS risk_tier, * EXCLUDE (cohort, s, error),
    coalesce(exp(-exp(ln(-ln(s)) - 1.959963984540054 * error / ln(s))), survival_probability) AS survival_lower,
    coalesce(exp(-exp(ln(-ln(s)) + 1.959963984540054 * error / ln(s))), survival_probability) AS survival_upper
FROM log_log"""

TIME_TO_HIGH_TIER = f"""{MAIN_CALLS_CTES},
spells AS (
    SELECT first(risk_tier ORDER BY scored_at, score_id) AS start_tier, bool_or(risk_tier = 'High') AS reached,
        (epoch_us(coalesce(min(scored_at) FILTER (risk_tier = 'High'), max(scored_at))) - epoch_us(min(scored_at)))
            // 86400000000 AS time_days
    FROM calls GROUP BY source_flag, id HAVING start_tier <> 'High'
),
endings AS (
    SELECT start_tier, time_days::INT AS time_days,
        sum(count(*)) OVER (PARTITION BY start_tier ORDER BY time_days DESC)::BIGINT AS at_risk,
        count(*) FILTER (reached) AS events, count(*) FILTER (NOT reached) AS censored
    FROM spells GROUP BY start_tier, time_days
)
SELECT *, product(1 - events / at_risk) OVER (PARTITION BY start_tier ORDER BY time_days) AS survival_probability
FROM endings"""
