"""DuckDB SQL equivalents of the ``revisions`` jobs."""

from lendrisk.plans.inputs_sql import (
    HAS_VALID_KEY,
    POPULATION_STABILITY_CTES,
    RAW_CTE,
    RECORD_COLUMNS,
)
from lendrisk.schemas import ATTRIBUTES

KEY_VIOLATIONS = f"""{RAW_CTE}
SELECT source_flag, id,
    CASE WHEN source_flag IS NULL OR id IS NULL THEN 'null_key'
         WHEN source_flag NOT IN ('train', 'test') THEN 'unknown_source'
         WHEN count(*) > 1 THEN 'duplicate_key' END AS violation,
    count(*) AS row_count
FROM (SELECT source_flag, id FROM raw UNION ALL SELECT source_flag, id FROM borrower_updates)
GROUP BY source_flag, id HAVING violation IS NOT NULL"""

MERGED_BORROWERS = f"""{RAW_CTE},
winners AS (
    SELECT source_flag, id, {RECORD_COLUMNS}, update_id, updated_at FROM borrower_updates WHERE {HAS_VALID_KEY}
    QUALIFY row_number() OVER (PARTITION BY source_flag, id ORDER BY updated_at DESC, update_id DESC) = 1
)
SELECT *, 'updated' AS action FROM winners SEMI JOIN raw USING (source_flag, id)
UNION ALL BY NAME SELECT *, 'inserted' AS action FROM winners ANTI JOIN raw USING (source_flag, id)
UNION ALL BY NAME SELECT *, 'kept' AS action FROM raw ANTI JOIN winners USING (source_flag, id)"""

_ATTRIBUTE_VALUES = f"""unnest({list(ATTRIBUTES)}) AS attribute,
    unnest([{", ".join(f"nullif({name}::DOUBLE, 'NaN'::DOUBLE)" for name in ATTRIBUTES)}]) AS x"""

INPUT_DRIFT = f"""
WITH monthly AS (
    SELECT *, date_trunc('month', make_timestamp(epoch_us(updated_at)))::DATE AS month_start
    FROM borrower_updates WHERE {HAS_VALID_KEY}
    QUALIFY row_number() OVER (PARTITION BY source_flag, id, month_start ORDER BY updated_at DESC, update_id DESC) = 1
),
later AS (SELECT month_start, {_ATTRIBUTE_VALUES} FROM monthly),
baseline AS (SELECT {_ATTRIBUTE_VALUES} FROM credit_train),
{POPULATION_STABILITY_CTES}"""
