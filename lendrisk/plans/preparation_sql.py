"""DuckDB SQL equivalents of the ``preparation`` jobs."""

from lendrisk.plans.inputs_sql import BORROWERS_CTES, RAW_CTE

PREPARED_BORROWERS = f"{BORROWERS_CTES} SELECT * FROM borrowers"

COMBINED_SOURCES = f"{RAW_CTE} SELECT * FROM raw"

LOAD_AUDIT = f"""{RAW_CTE}
SELECT count(*) AS total_rows, count(*) FILTER (source_flag = 'train') AS train_rows,
    count(*) FILTER (source_flag = 'test') AS test_rows,
    count(*) FILTER (source_flag = 'test' AND serious_dlq_2yrs IS NULL) AS test_null_labels,
    count(*) >= 200000 AS at_least_200k
FROM raw"""

DEFAULTS_BY_HOUSEHOLD = f"""{BORROWERS_CTES}
SELECT num_dependents, num_real_estate_loans > 0 AS owns_property, count(*) AS borrower_count,
    avg(serious_dlq_2yrs) AS default_rate, avg(monthly_income) AS mean_income
FROM borrowers WHERE source_flag = 'train' GROUP BY ALL"""
