"""DuckDB SQL equivalents of the ``exploration`` reports."""

from lendrisk.plans.inputs_sql import (
    BORROWERS_CTES,
    IS_LABELLED,
    RAW_CTE,
    rounded_percent,
)
from lendrisk.schemas import RECORD

_TRAIN_CTES = f"""{BORROWERS_CTES},
buckets(revolving_utilization_bucket, sort_order) AS (
    VALUES ('Low (<30%)', 1), ('Medium (30-70%)', 2), ('High (>70%)', 3)
),
train AS (
    SELECT *, (floor(age / 10) * 10)::INT AS age_decade_start,
        CASE serious_dlq_2yrs WHEN 1 THEN 'Default' WHEN 0 THEN 'Non-default' END AS default_label,
        CASE WHEN prior_delinquency_count = 0 THEN '0' WHEN prior_delinquency_count BETWEEN 1 AND 2 THEN '1-2'
             WHEN prior_delinquency_count BETWEEN 3 AND 5 THEN '3-5' ELSE '6+' END AS prior_delinquency_bucket
    FROM borrowers WHERE source_flag = 'train'
)"""
_DEFAULT_RATE_EXPR = (
    f"{rounded_percent('sum(serious_dlq_2yrs)', 'count(*)')} AS default_rate_pct"
)
_PEARSON = "if(count(DISTINCT x) > 1 AND count(DISTINCT y) > 1, corr(x, y), NULL)"
_SIGNALS = (
    "payment_to_income_ratio",
    "prior_delinquency_count",
    "revolving_utilization",
)
_CORRELATION_COLUMNS = (
    "serious_dlq_2yrs",
    *_SIGNALS,
    "debt_ratio",
    "monthly_income",
    "age",
    "times_30_59_days_late",
    "times_60_89_days_late",
    "times_90_days_late",
    "num_open_credit_lines",
    "num_dependents",
)

SIGNAL_SEPARATION = BORROWERS_CTES + " UNION ALL ".join(
    f"""
SELECT '{name}' AS feature, count(*) AS borrower_count,
    avg(x) FILTER (y = 1) AS mean_default, median(x) FILTER (y = 1) AS median_default,
    avg(x) FILTER (y = 0) AS mean_non_default, median(x) FILTER (y = 0) AS median_non_default,
    {_PEARSON} AS corr_with_default
FROM (SELECT {name} AS x, serious_dlq_2yrs AS y FROM borrowers WHERE {IS_LABELLED} AND {name} IS NOT NULL)"""
    for name in _SIGNALS
)

COLUMN_PROFILES = RAW_CTE + " UNION ALL ".join(f"""
SELECT source_flag, '{name}' AS column_name, count(x) AS value_count, count(id) - count(x) AS null_count,
    avg(x) AS mean, stddev_samp(x) AS stddev, min(x) AS min_value, quantile_cont(x, 0.25) AS p25,
    median(x) AS median, quantile_cont(x, 0.75) AS p75, max(x) AS max_value
FROM (VALUES ('train'), ('test')) AS sources(source_flag)
LEFT JOIN (SELECT source_flag, id, {name}::DOUBLE AS x FROM raw) USING (source_flag)
GROUP BY source_flag""" for name in RECORD.names)

CLASS_BALANCE = """
WITH classes AS (SELECT serious_dlq_2yrs AS label, count(*) AS n FROM credit_train GROUP BY label)
SELECT label AS serious_dlq_2yrs, n AS borrower_count,
    if(label IS NULL, NULL, n / sum(n) FILTER (label IS NOT NULL) OVER ()) AS share,
    1 / (2 * share) AS balanced_weight,
    CASE label WHEN 0 THEN 1
               WHEN 1 THEN (SELECT count(*) FROM credit_train WHERE serious_dlq_2yrs = 0) / n END AS tree_weight
FROM classes"""

OVERALL_DEFAULT_RATE = f"""
SELECT count(*) AS borrower_count, sum(serious_dlq_2yrs)::BIGINT AS defaults, {_DEFAULT_RATE_EXPR} FROM credit_train"""

DEFAULT_RATE_BY_UTILIZATION = f"""{_TRAIN_CTES}
SELECT coalesce(min(sort_order), 4) AS sort_order, revolving_utilization_bucket, count(*) AS borrower_count, {_DEFAULT_RATE_EXPR}
FROM train LEFT JOIN buckets USING (revolving_utilization_bucket) GROUP BY revolving_utilization_bucket"""

DEFAULT_RATE_BY_DELINQUENCY = f"""{_TRAIN_CTES}
SELECT prior_delinquency_bucket, list_position(['0', '1-2', '3-5', '6+'], prior_delinquency_bucket) AS sort_order,
    count(*) AS borrower_count, {_DEFAULT_RATE_EXPR}
FROM train GROUP BY prior_delinquency_bucket"""

DEFAULT_RATE_BY_AGE_DECADE = f"""{_TRAIN_CTES}
SELECT age_decade_start, count(*) AS borrower_count, {_DEFAULT_RATE_EXPR} FROM train GROUP BY age_decade_start"""

DEFAULT_RATE_SEGMENTS = f"""{_TRAIN_CTES}
SELECT coalesce(u, 'All') AS utilization_bucket, coalesce(d, 'All') AS delinquency_bucket,
    coalesce(a, 'All') AS age_decade, count(*) AS borrower_count,
    count(*) FILTER (serious_dlq_2yrs = 1) AS defaults, defaults / borrower_count AS default_rate
FROM (
    SELECT coalesce(revolving_utilization_bucket, 'Unknown') AS u, prior_delinquency_bucket AS d,
        coalesce(age_decade_start::VARCHAR, 'Unknown') AS a, serious_dlq_2yrs
    FROM train
)
GROUP BY CUBE (u, d, a) HAVING count(*) > 0"""

PAYMENT_RATIO_BY_STATUS = f"""{_TRAIN_CTES}
SELECT serious_dlq_2yrs, count(*) AS borrower_count,
    round(avg(payment_to_income_ratio), 4) AS avg_payment_to_income_ratio,
    median(payment_to_income_ratio) AS median_pti
FROM train GROUP BY serious_dlq_2yrs"""

UTILIZATION_CROSSTAB = f"""{_TRAIN_CTES}
SELECT * EXCLUDE (sort_order) FROM buckets LEFT JOIN (
    SELECT revolving_utilization_bucket, count(*) FILTER (serious_dlq_2yrs = 0) AS non_default_count,
        count(*) FILTER (serious_dlq_2yrs = 1) AS default_count,
        100 * avg(1 - serious_dlq_2yrs) AS non_default_pct, 100 * avg(serious_dlq_2yrs) AS default_pct
    FROM train WHERE serious_dlq_2yrs IS NOT NULL GROUP BY ALL
) USING (revolving_utilization_bucket)"""

FEATURE_SUMMARY = f"""{BORROWERS_CTES}
SELECT source_flag, count(*) AS borrower_count, avg(r) AS ratio_mean, median(r) AS ratio_median,
    quantile_cont(r, 0.25) AS ratio_p25, quantile_cont(r, 0.75) AS ratio_p75, count(*) - count(r) AS ratio_nulls,
    avg(d) AS delinquency_mean, median(d) AS delinquency_median, min(d) AS delinquency_min, max(d) AS delinquency_max
FROM (SELECT source_flag, payment_to_income_ratio AS r, prior_delinquency_count AS d FROM borrowers)
GROUP BY source_flag"""

BUCKET_DISTRIBUTION = f"""{_TRAIN_CTES}
SELECT source_flag, revolving_utilization_bucket, count(id) AS borrower_count,
    100 * count(id) / sum(count(id)) OVER (PARTITION BY source_flag) AS share_pct
FROM (
    SELECT source_flag, revolving_utilization_bucket, id FROM borrowers
    UNION ALL SELECT source_flag, unnest((SELECT list(revolving_utilization_bucket) FROM buckets)), NULL
    FROM (SELECT DISTINCT source_flag FROM borrowers)
)
GROUP BY source_flag, revolving_utilization_bucket"""

SMALLEST_DELINQUENCY_COUNTS = f"""{BORROWERS_CTES}
SELECT source_flag, row_number() OVER (PARTITION BY source_flag ORDER BY prior_delinquency_count)::INT AS value_rank,
    prior_delinquency_count, count(*) AS borrower_count
FROM borrowers WHERE prior_delinquency_count IS NOT NULL
GROUP BY source_flag, prior_delinquency_count QUALIFY value_rank <= 10"""

DELINQUENCY_HISTOGRAM = f"""{_TRAIN_CTES}
SELECT default_label, round(least(prior_delinquency_count, 10))::INT AS delinquency_bin, count(*) AS borrower_count,
    count(*) / sum(count(*)) OVER (PARTITION BY default_label) AS share
FROM train WHERE default_label IS NOT NULL AND prior_delinquency_count IS NOT NULL
GROUP BY default_label, delinquency_bin"""

RATIO_DENSITY = f"""{_TRAIN_CTES},
ratios AS (
    SELECT default_label, least(greatest(payment_to_income_ratio, 0), 5) AS x
    FROM train WHERE default_label IS NOT NULL AND payment_to_income_ratio IS NOT NULL
),
grid AS (
    SELECT default_label, grid_index::INT AS grid_index, h,
        low - 3 * h + (high - low + 6 * h) * grid_index / 199 AS grid_value
    FROM (
        SELECT default_label, min(x) AS low, max(x) AS high, stddev_samp(x) * pow(count(*), -0.2) AS h,
            unnest(range(200)) AS grid_index
        FROM ratios GROUP BY default_label HAVING min(x) < max(x)
    )
)
SELECT default_label, grid_index, grid_value, h AS bandwidth,
    avg(exp(-pow((grid_value - x) / h, 2) / 2)) / (h * sqrt(2 * pi())) AS density
FROM grid JOIN ratios USING (default_label) GROUP BY default_label, grid_index, grid_value, h"""

_CORRELATION_CTES = f"""{_TRAIN_CTES},
cells AS (
    SELECT id, unnest({list(_CORRELATION_COLUMNS)}) AS name, unnest([{", ".join(_CORRELATION_COLUMNS)}]) AS value FROM train
),
measured AS (
    SELECT column_a, column_b, count(*) AS n, {_PEARSON} AS correlation
    FROM cells AS a(id, column_a, x) JOIN cells AS b(id, column_b, y) USING (id)
    WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY ALL
),
matrix AS (
    SELECT column_a, column_b, coalesce(n, 0) AS pair_count, correlation
    FROM (SELECT *, unnest({list(_CORRELATION_COLUMNS)}) AS column_b FROM (SELECT unnest({list(_CORRELATION_COLUMNS)}) AS column_a))
    LEFT JOIN measured USING (column_a, column_b)
)"""

CORRELATION_MATRIX = f"{_CORRELATION_CTES} SELECT * FROM matrix"

TARGET_CORRELATION = f"""{_CORRELATION_CTES}
SELECT column_a AS feature, round(correlation, 3) AS corr_with_default,
    row_number() OVER (ORDER BY abs(correlation) DESC NULLS LAST, column_a)::INT AS strength_rank
FROM matrix WHERE column_b = 'serious_dlq_2yrs' AND column_a <> column_b"""
