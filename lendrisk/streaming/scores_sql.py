"""DuckDB reference queries for the outputs of the ``scores`` jobs after the entire log is processed."""

from lendrisk.plans.inputs_sql import MAIN_CALLS_CTES

LATEST_SCORES = """
SELECT source_flag, id, model_name, score_id, scored_at, default_proba FROM score_log WHERE default_proba IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY source_flag, id, model_name ORDER BY scored_at DESC, score_id DESC) = 1"""

HIGH_TIER_ALERTS = f"""{MAIN_CALLS_CTES}
SELECT source_flag, id, score_id, scored_at, calls.default_proba, book.risk_tier = 'High' AS high_in_book
FROM calls LEFT JOIN book USING (source_flag, id) WHERE calls.risk_tier = 'High'
QUALIFY row_number() OVER (PARTITION BY source_flag, id ORDER BY scored_at, score_id) = 1"""

DAILY_TIER_COUNTS = f"""{MAIN_CALLS_CTES}
SELECT make_timestamp(epoch_us(scored_at))::DATE AS score_day, risk_tier, count(*) AS score_count,
    avg(default_proba) AS mean_default_proba
FROM calls GROUP BY ALL"""
