"""Row-level borrower features and predicates."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit

from lendrisk.functions.categories import bin_label, first_match, lookup, ordinal
from lendrisk.functions.sql_text import literal
from lendrisk.schemas import (
    AGE,
    BUCKET,
    DEBT_RATIO,
    ID,
    INCOME,
    LABEL,
    LATE_COUNTS,
    PRIOR_DELINQUENCY,
    SOURCE,
    SOURCES,
    TRAIN,
    UTILIZATION,
)
from lendrisk.settings import (
    AGE_BINS,
    DELINQUENCY_BUCKETS,
    UTILIZATION_BINS,
    OutreachAssumptions,
)

UNKNOWN = "Unknown"
OUTCOME_NAMES = {0: "Non-default", 1: "Default"}


def is_train_row() -> Column:
    """Check whether the row is from the training file, even if its label is missing."""
    return expr(f"{SOURCE} = '{TRAIN}'")


def is_labelled() -> Column:
    """Check whether the row is from the training file and has a valid label."""
    return expr(f"{SOURCE} = '{TRAIN}' AND {LABEL} IN (0, 1)")


def has_valid_key() -> Column:
    """Check for a non-null id and a known source. Never null, so its negation selects exactly the invalid rows."""
    return expr(f"{ID} IS NOT NULL AND {SOURCE} IS NOT NULL AND {SOURCE} IN {SOURCES}")


def has_late_code(
    codes: Sequence[int], late_counts: Sequence[str] = LATE_COUNTS
) -> Column:
    """Check whether any late-payment count is a data-entry sentinel code. Never null."""
    return expr(
        " OR ".join(f"{name} <=> {code}" for name in late_counts for code in codes)
        or "false"
    )


def default_label(label: str = LABEL) -> Column:
    return lookup(label, OUTCOME_NAMES)


def fill_unknown(category: Column) -> Column:
    return coalesce(category.cast("string"), lit(UNKNOWN))


def age_bucket(age: str = AGE) -> Column:
    return bin_label(age, AGE_BINS)


def age_decade(age: str = AGE) -> Column:
    return expr(f"int(floor({age} / 10) * 10)")


def payment_to_income(debt_ratio: str = DEBT_RATIO, income: str = INCOME) -> Column:
    """Return the ratio of monthly debt payments to monthly income, or null if income is zero or missing."""
    return expr(f"try_divide({debt_ratio} * {income}, {income})")


def prior_delinquency(late_counts: Sequence[str] = LATE_COUNTS) -> Column:
    """Return the total number of late payments, or null if any count is null."""
    return expr(" + ".join(f"double({name})" for name in late_counts))


def delinquency_bucket(count: str = PRIOR_DELINQUENCY) -> Column:
    """Bucket the total late-payment count. Unmatched values, including null, go to the most severe bucket."""
    conditions = (
        f"{count} = 0",
        f"{count} BETWEEN 1 AND 2",
        f"{count} BETWEEN 3 AND 5",
    )
    return first_match(zip(conditions, DELINQUENCY_BUCKETS), DELINQUENCY_BUCKETS[-1])


def utilization_bucket(utilization: str = UTILIZATION) -> Column:
    return bin_label(utilization, UTILIZATION_BINS)


def utilization_ordinal(bucket: str = BUCKET) -> Column:
    """Encode the low, medium and high utilization buckets as 0, 1 and 2, and anything else as null."""
    return ordinal(bucket, UTILIZATION_BINS.labels).cast("double")


def estimated_balance(
    assumptions: OutreachAssumptions = OutreachAssumptions(),
) -> Column:
    """Estimate the balance as ``balance_months`` of debt payments, or null if the debt ratio is implausibly high."""
    limit = literal(assumptions.debt_ratio_limit)
    months = literal(assumptions.balance_months)
    return expr(f"if({DEBT_RATIO} < {limit}, {DEBT_RATIO} * {INCOME} * {months}, NULL)")
