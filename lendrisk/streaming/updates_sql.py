"""DuckDB reference queries for the outputs of the ``updates`` jobs after the entire feed is processed."""

from lendrisk.plans.inputs_sql import (
    HAS_LATE_CODE,
    HAS_VALID_KEY,
    RAW_CTE,
    RECORD_COLUMNS,
    build_cleaning_ctes,
    rounded_percent,
    utilization_bucket,
    nan_to_null,
)

_UPDATES_CTES = f"""{RAW_CTE},
updates AS (
    SELECT DISTINCT update_id, updated_at, id, {RECORD_COLUMNS}, source_flag FROM borrower_updates WHERE {HAS_VALID_KEY}
)"""

CLEANED_UPDATES = (
    f"{_UPDATES_CTES} {build_cleaning_ctes('raw', 'updates')} SELECT * FROM borrowers"
)

DAILY_LOAD_AUDIT = f"""
SELECT make_timestamp(epoch_us(received_at))::DATE AS received_day, count(*) AS row_count,
    count(*) FILTER (NOT {HAS_VALID_KEY}) AS invalid_keys, count(*) FILTER (age = 0) AS zero_ages,
    count(*) - count({nan_to_null("monthly_income")}) AS missing_incomes,
    count(*) - count({nan_to_null("num_dependents")}) AS missing_dependents,
    count(*) FILTER ({HAS_LATE_CODE}) AS coded_rows,
    count(*) FILTER (epoch_us(received_at) - epoch_us(updated_at) > 86400000000) AS late_rows
FROM borrower_updates GROUP BY received_day"""

CURRENT_DEFAULT_RATES = f"""{_UPDATES_CTES},
standings AS (
    SELECT * FROM (FROM updates UNION ALL BY NAME FROM raw) WHERE source_flag = 'train'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, update_id DESC) = 1
)
SELECT coalesce({utilization_bucket()}, 'Unknown') AS revolving_utilization_bucket, count(*) AS borrower_count,
    count(*) FILTER (serious_dlq_2yrs = 1) AS defaults,
    {rounded_percent("defaults", "borrower_count")} AS default_rate_pct
FROM standings GROUP BY revolving_utilization_bucket"""
