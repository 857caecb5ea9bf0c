"""DuckDB reference query for ``dashboard``."""

from lendrisk.plans.outreach_sql import COLLECTIONS_FUNNEL
from lendrisk.plans.survival_sql import SURVIVAL_BY_TIER
from lendrisk.plans.tiering_sql import DEFAULT_RATE_BY_TIER_AND_UTILIZATION

DASHBOARD_EXTRACTS = f"""
SELECT 'delinquency_by_tier_utilization' AS extract_name, risk_tier, revolving_utilization_bucket AS item,
    count::DOUBLE AS count, default_rate AS rate, NULL::VARCHAR AS basis
FROM ({DEFAULT_RATE_BY_TIER_AND_UTILIZATION})
UNION ALL SELECT 'collections_funnel', risk_tier, stage, count, NULL, stage_type FROM ({COLLECTIONS_FUNNEL})
UNION ALL SELECT 'survival_by_tier', risk_tier, time_months::VARCHAR, NULL, survival_probability, duration_source
FROM ({SURVIVAL_BY_TIER})"""
