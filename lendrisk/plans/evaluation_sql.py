"""DuckDB SQL equivalents of the ``evaluation`` reports."""

from lendrisk.plans.inputs_sql import IS_LABELLED


def _build_ranking_ctes(scores_query: str) -> str:
    """Build a CTE with per-model ranks and counts for the ``(model_name, id, label, score)`` rows of ``scores_query``."""
    return f"""
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY score DESC, id) AS position,
        count(*) OVER (PARTITION BY model_name) AS n, sum(label) OVER (PARTITION BY model_name) AS defaulters,
        count(*) OVER riskier AS flagged, sum(label) OVER riskier AS hits,
        count(*) OVER (PARTITION BY model_name, score) AS ties
    FROM ({scores_query})
    WINDOW riskier AS (PARTITION BY model_name ORDER BY score DESC)
)"""


_RANKED_PORTFOLIO_CTES = _build_ranking_ctes(
    f"""SELECT '' AS model_name, id, serious_dlq_2yrs AS label, default_proba AS score
    FROM scored_book WHERE {IS_LABELLED}"""
)
# Mann-Whitney U formulation: compare the mean rank of positives with its minimum. Ties get their average rank.
_ROC_AUC = """(avg(n - flagged + (ties + 1) / 2) FILTER (label = 1) - (sum(label) + 1) / 2)
    / nullif(sum(1 - label), 0) AS roc_auc"""
_PR_AUC = "avg(hits / flagged) FILTER (label = 1) AS pr_auc"
_IS_TOP_DECILE = "position <= (n + 9) // 10"
_TOP_HITS = f"count(*) FILTER ({_IS_TOP_DECILE} AND label = 1)"
_TOP_RATES = f"""{_TOP_HITS} / greatest(count(*) FILTER ({_IS_TOP_DECILE}), 1) AS precision_at_top_decile,
    {_TOP_HITS} / greatest(sum(label), 1) AS recall_at_top_decile"""

RANKING_METRICS = f"""{_RANKED_PORTFOLIO_CTES}
SELECT count(*) AS borrower_count, count(*) FILTER (label = 1) AS defaults, {_ROC_AUC}, {_PR_AUC},
    count(DISTINCT score) + 1 AS pr_curve_points
FROM ranked"""

PRECISION_RECALL_CURVE = f"""{_RANKED_PORTFOLIO_CTES}
SELECT DISTINCT dense_rank() OVER (ORDER BY score DESC) AS point_no, score AS threshold, flagged,
    hits::BIGINT AS hits, hits / flagged AS precision, hits / nullif(defaulters, 0) AS recall
FROM ranked
UNION ALL SELECT 0, NULL, 0, 0, 1, 0"""

TOP_DECILE_METRICS = f"""{_RANKED_PORTFOLIO_CTES}
SELECT greatest(count(*) FILTER ({_IS_TOP_DECILE}), 1) AS top_decile_n, {_TOP_HITS} AS hits,
    min(score) FILTER ({_IS_TOP_DECILE}) AS cutoff_score, {_TOP_RATES}
FROM ranked"""

GAINS_BY_DECILE = f"""{_RANKED_PORTFOLIO_CTES}
SELECT (10 * (position - 1) // n + 1)::INT AS decile, count(*) AS borrower_count, sum(label)::BIGINT AS defaults,
    avg(score) AS mean_default_proba, avg(label) AS default_rate,
    sum(sum(label)) OVER (ORDER BY decile) / max(position) AS cumulative_precision,
    sum(sum(label)) OVER (ORDER BY decile) / greatest(max(defaulters), 1) AS cumulative_recall
FROM ranked GROUP BY decile"""

_LATEST_COMMON_SCORES = f"""
SELECT model_name, id, serious_dlq_2yrs AS label, newest.default_proba AS score
FROM scored_book JOIN (
    SELECT * FROM score_log WHERE model_name IN ('baseline', 'main') AND default_proba IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY source_flag, id, model_name ORDER BY scored_at DESC, score_id DESC) = 1
) AS newest USING (source_flag, id)
WHERE {IS_LABELLED} QUALIFY count(*) OVER (PARTITION BY id) = 2"""

LOGGED_MODEL_COMPARISON = f"""{_build_ranking_ctes(_LATEST_COMMON_SCORES)}
SELECT model_name, count(*) AS borrower_count, {_ROC_AUC}, {_PR_AUC}, {_TOP_RATES},
    count(*) FILTER ({_IS_TOP_DECILE}) AS top_decile_n, count(DISTINCT score) + 1 AS pr_curve_points
FROM ranked GROUP BY model_name"""
