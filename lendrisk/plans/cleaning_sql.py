"""DuckDB reference queries for ``cleaning``."""

from lendrisk.plans.inputs_sql import (
    AGE_BUCKET,
    PORTFOLIO_CTES,
    BORROWERS_CTES,
    HAS_LATE_CODE,
    RAW_CTE,
    build_cleaning_ctes,
)

IMPUTED_AGES = f"""{BORROWERS_CTES}
SELECT source_flag, id, age, {AGE_BUCKET} AS age_bucket, was_imputed
FROM borrowers
JOIN (SELECT source_flag, id, age IS NOT DISTINCT FROM 0 AS was_imputed FROM raw) USING (source_flag, id)"""

IMPUTED_INCOMES = f"""{BORROWERS_CTES}
SELECT source_flag, id, age_bucket, monthly_income,
    CASE WHEN reported THEN 'reported' WHEN bucket_income IS NOT NULL THEN 'bucket_median'
         ELSE 'global_median' END AS fill_source
FROM borrowers
JOIN (SELECT source_flag, id, monthly_income IS NOT NULL AS reported FROM raw) USING (source_flag, id)
JOIN bucket_incomes ON age_bucket IS NOT DISTINCT FROM ({AGE_BUCKET})"""

IMPUTED_DEPENDENTS = f"""{BORROWERS_CTES}
SELECT source_flag, id, borrowers.num_dependents, raw.num_dependents IS NULL AS was_imputed
FROM borrowers JOIN raw USING (source_flag, id)"""

CAPPED_OUTLIERS = f"""{BORROWERS_CTES}
SELECT source_flag, id, borrowers.debt_ratio, borrowers.revolving_utilization,
    coalesce(raw.debt_ratio > borrowers.debt_ratio, false) AS debt_ratio_capped,
    coalesce(raw.revolving_utilization > borrowers.revolving_utilization, false) AS utilization_capped
FROM borrowers JOIN raw USING (source_flag, id)"""

REPAIRED_LATE_COUNTS = f"""{BORROWERS_CTES}
SELECT source_flag, id, times_30_59_days_late, times_60_89_days_late, times_90_days_late,
    late_payment_code_artifact, prior_delinquency_count
FROM borrowers"""

PORTFOLIO_FEATURES = f"""{PORTFOLIO_CTES}
SELECT source_flag, id, payment_to_income_ratio, prior_delinquency_count, revolving_utilization_bucket,
    (revolving_utilization >= 0.30::DOUBLE)::DOUBLE + (revolving_utilization >= 0.70::DOUBLE)::DOUBLE
        AS revolving_utilization_bucket_ord
FROM book"""

CLEANING_AUDIT = f"""{BORROWERS_CTES}
SELECT 'debt_ratio' AS column_name,
    count(*) FILTER (debt_ratio > (SELECT debt_cap FROM statistics)) AS rows_changed,
    (SELECT debt_cap FROM statistics) AS fill_value, max(debt_ratio) AS max_before,
    (SELECT max(debt_ratio) FROM borrowers) AS max_after FROM raw
UNION ALL SELECT 'revolving_utilization',
    count(*) FILTER (revolving_utilization > (SELECT utilization_cap FROM statistics)),
    (SELECT utilization_cap FROM statistics), max(revolving_utilization),
    (SELECT max(revolving_utilization) FROM borrowers) FROM raw
UNION ALL SELECT 'age', count(*) FILTER (age = 0), (SELECT median_age FROM statistics), NULL, NULL FROM raw
UNION ALL SELECT 'monthly_income', count(*) - count(monthly_income),
    (SELECT median_income FROM statistics), NULL, NULL FROM raw
UNION ALL SELECT 'num_dependents', count(*) - count(num_dependents),
    (SELECT usual_dependents FROM statistics), NULL, NULL FROM raw
UNION ALL SELECT 'times_30_59_days_late', count(*) FILTER (times_30_59_days_late IN (96, 98)),
    (SELECT median_30 FROM statistics), NULL, NULL FROM raw
UNION ALL SELECT 'times_60_89_days_late', count(*) FILTER (times_60_89_days_late IN (96, 98)),
    (SELECT median_60 FROM statistics), NULL, NULL FROM raw
UNION ALL SELECT 'times_90_days_late', count(*) FILTER (times_90_days_late IN (96, 98)),
    (SELECT median_90 FROM statistics), NULL, NULL FROM raw
UNION ALL SELECT 'late_payment_code_artifact', count(*) FILTER ({HAS_LATE_CODE}), NULL, NULL, NULL FROM raw"""

MISSING_VALUES = f"""{BORROWERS_CTES}
SELECT 'monthly_income' AS column_name, (SELECT count(*) - count(monthly_income) FROM raw) AS nulls_before,
    count(*) - count(monthly_income) AS nulls_after FROM borrowers
UNION ALL SELECT 'num_dependents', (SELECT count(*) - count(num_dependents) FROM raw),
    count(*) - count(num_dependents) FROM borrowers
UNION ALL SELECT 'payment_to_income_ratio', NULL, count(*) - count(payment_to_income_ratio) FROM borrowers"""

CLEANED_WITH_TRAIN_STATISTICS = f"""{RAW_CTE},
labelled AS (SELECT * FROM raw WHERE source_flag = 'train'),
unlabelled AS (SELECT * FROM raw WHERE source_flag = 'test')
{build_cleaning_ctes("labelled", "unlabelled")}
SELECT * FROM borrowers"""
