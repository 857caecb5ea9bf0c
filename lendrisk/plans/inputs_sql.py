"""DuckDB CTEs and SQL expressions shared by the report queries."""

from lendrisk import schemas


def utilization_bucket(expr: str = "revolving_utilization") -> str:
    return f"""CASE WHEN {expr} < 0.30::DOUBLE THEN 'Low (<30%)' WHEN {expr} < 0.70::DOUBLE THEN 'Medium (30-70%)'
                    WHEN {expr} IS NOT NULL THEN 'High (>70%)' END"""


def tier(score: str = "default_proba", cuts: str = "cuts") -> str:
    return f"""CASE WHEN {score} >= (SELECT high FROM {cuts}) THEN 'High'
                    WHEN {score} >= (SELECT medium FROM {cuts}) THEN 'Medium' WHEN {score} IS NOT NULL THEN 'Low' END"""


def rounded_percent(numerator: str, denominator: str) -> str:
    """Build a percentage expression rounded half up to two decimal places.

    Uses integer arithmetic because floating-point error can put a value just below the rounding midpoint.
    """
    return (
        f"((20000 * {numerator} + {denominator}) // (2 * {denominator}))::DOUBLE / 100"
    )


def nan_to_null(expr: str) -> str:
    return f"if(isnan({expr}), NULL, {expr})"


RECORD_COLUMNS = ", ".join(
    f"{nan_to_null(name)} AS {name}" for name in schemas.RECORD.names
)

AGE_BUCKET = """CASE WHEN age < 30 THEN 'under_30' WHEN age < 45 THEN '30_44' WHEN age < 60 THEN '45_59'
    WHEN age IS NOT NULL THEN '60_plus' END"""

HAS_LATE_CODE = """coalesce(times_30_59_days_late IN (96, 98) OR times_60_89_days_late IN (96, 98)
    OR times_90_days_late IN (96, 98), false)"""

IS_LABELLED = "source_flag = 'train' AND serious_dlq_2yrs IN (0, 1)"
HAS_VALID_KEY = "coalesce(id IS NOT NULL AND source_flag IN ('train', 'test'), false)"

FEATURES = f"""debt_ratio * monthly_income / nullif(monthly_income, 0) AS payment_to_income_ratio,
    times_30_59_days_late::DOUBLE + times_60_89_days_late + times_90_days_late AS prior_delinquency_count,
    {utilization_bucket()} AS revolving_utilization_bucket"""

RAW_CTE = f"""
WITH raw AS (
    SELECT id, {RECORD_COLUMNS}, 'train' AS source_flag FROM credit_train
    UNION ALL SELECT id, {RECORD_COLUMNS}, 'test' FROM credit_test
)"""


def build_cleaning_ctes(fit_on: str = "raw", apply_to: str = "raw") -> str:
    """Build CTEs that compute ``statistics`` from ``fit_on`` and clean ``apply_to`` to produce ``borrowers``."""
    return f""",
statistics AS (
    SELECT median(age) FILTER (age <> 0) AS median_age, median(monthly_income) AS median_income,
        quantile_cont(debt_ratio, 0.99) AS debt_cap, quantile_cont(revolving_utilization, 0.99) AS utilization_cap,
        median(times_30_59_days_late) FILTER (times_30_59_days_late NOT IN (96, 98)) AS median_30,
        median(times_60_89_days_late) FILTER (times_60_89_days_late NOT IN (96, 98)) AS median_60,
        median(times_90_days_late) FILTER (times_90_days_late NOT IN (96, 98)) AS median_90,
        (SELECT num_dependents FROM {fit_on} WHERE num_dependents IS NOT NULL
         GROUP BY num_dependents ORDER BY count(*) DESC, num_dependents LIMIT 1) AS usual_dependents
    FROM {fit_on}
),
bucket_incomes AS (
    SELECT {AGE_BUCKET} AS age_bucket, median(monthly_income) AS bucket_income
    FROM (SELECT if(age = 0, (SELECT median_age FROM statistics), age) AS age, monthly_income FROM {fit_on})
    GROUP BY age_bucket
),
cleaned AS (
    SELECT aged.* REPLACE (
            if(revolving_utilization > (SELECT utilization_cap FROM statistics),
               (SELECT utilization_cap FROM statistics), revolving_utilization) AS revolving_utilization,
            if(debt_ratio > (SELECT debt_cap FROM statistics),
               (SELECT debt_cap FROM statistics), debt_ratio) AS debt_ratio,
            coalesce(monthly_income, bucket_income, (SELECT median_income FROM statistics)) AS monthly_income,
            coalesce(num_dependents, (SELECT usual_dependents FROM statistics)) AS num_dependents,
            if(times_30_59_days_late IN (96, 98), (SELECT median_30 FROM statistics),
               times_30_59_days_late) AS times_30_59_days_late,
            if(times_60_89_days_late IN (96, 98), (SELECT median_60 FROM statistics),
               times_60_89_days_late) AS times_60_89_days_late,
            if(times_90_days_late IN (96, 98), (SELECT median_90 FROM statistics),
               times_90_days_late) AS times_90_days_late)
    FROM (
        SELECT * REPLACE (if(age = 0, (SELECT median_age FROM statistics), age) AS age),
            {HAS_LATE_CODE}::INT AS late_payment_code_artifact
        FROM {apply_to}
    ) AS aged
    LEFT JOIN bucket_incomes ON age_bucket IS NOT DISTINCT FROM ({AGE_BUCKET})
),
borrowers AS (SELECT *, {FEATURES} FROM cleaned)"""


BORROWERS_CTES = RAW_CTE + build_cleaning_ctes()

PORTFOLIO_CTES = f"""
WITH cuts AS (
    SELECT quantile_cont(default_proba, 0.7) AS medium, quantile_cont(default_proba, 0.9) AS high FROM scored_book
),
book AS (SELECT *, {FEATURES}, {tier()} AS risk_tier FROM scored_book)"""

MAIN_CALLS_CTES = f"""{PORTFOLIO_CTES},
calls AS (
    SELECT DISTINCT score_id, source_flag, id, scored_at, default_proba, {tier()} AS risk_tier
    FROM score_log WHERE model_name = 'main' AND default_proba IS NOT NULL
),
newest_calls AS (
    SELECT * FROM calls
    QUALIFY row_number() OVER (PARTITION BY source_flag, id ORDER BY scored_at DESC, score_id DESC) = 1
)"""

# Must follow the CTEs baseline (attribute, x) and later (month_start, attribute, x).
POPULATION_STABILITY_CTES = """
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY attribute ORDER BY x) AS place,
        count(*) OVER (PARTITION BY attribute) AS n
    FROM baseline WHERE x IS NOT NULL
),
edges AS (SELECT DISTINCT attribute, x AS edge FROM ranked, range(1, 10) AS tenths(k) WHERE place = (k * n + 9) // 10),
binned AS (
    SELECT month_start, attribute,
        if(x IS NULL, -1, (SELECT count(*) FROM edges WHERE edges.attribute = v.attribute AND edge < x)) AS bin
    FROM (SELECT * FROM later UNION ALL SELECT NULL, * FROM baseline) AS v
),
counts AS (SELECT month_start, attribute, bin, count(*) AS n FROM binned GROUP BY ALL),
bins AS (
    SELECT month_start, attribute,
        unnest(range(-1, 1 + (SELECT count(*) FROM edges WHERE edges.attribute = m.attribute))) AS bin
    FROM (SELECT DISTINCT month_start, attribute FROM later) AS m
),
shares AS (
    SELECT month_start, attribute, bin, coalesce(now.n, 0) AS n,
        (coalesce(now.n, 0) + 0.5::DOUBLE) / sum(coalesce(now.n, 0) + 0.5::DOUBLE) OVER own AS a,
        (coalesce(past.n, 0) + 0.5::DOUBLE) / sum(coalesce(past.n, 0) + 0.5::DOUBLE) OVER own AS e
    FROM bins LEFT JOIN counts AS now USING (month_start, attribute, bin)
    LEFT JOIN (SELECT attribute, bin, n FROM counts WHERE month_start IS NULL) AS past USING (attribute, bin)
    WINDOW own AS (PARTITION BY month_start, attribute)
)
SELECT month_start, attribute, sum(n)::BIGINT AS borrower_count, sum(if(bin = -1, n, 0))::BIGINT AS null_count,
    sum((a - e) * ln(a / e)) AS psi
FROM shares GROUP BY ALL"""
