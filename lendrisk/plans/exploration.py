"""Profile the borrowers and their default rates.

``explore_borrowers`` builds the full set of reports from the stored table. Each report can also run standalone
on the raw files, fitting only the cleaning statistics it needs.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lendrisk.functions.borrower import OUTCOME_NAMES, is_train_row, is_labelled
from lendrisk.operators import cleaning, correlation, default_rates, profiling
from lendrisk.operators.density import kernel_density
from lendrisk.operators.groups import GroupSpec
from lendrisk.operators.tallies import shared_tally
from lendrisk.plans.inputs import load_prepared_borrowers
from lendrisk.plans.preparation import RATE_REPORTS, build_borrowers, typed_raw
from lendrisk.runtime import memoize
from lendrisk.schemas import (
    AGE,
    DEBT_RATIO,
    DEPENDENTS,
    INCOME,
    LABEL,
    LATE_COUNTS,
    PAYMENT_RATIO,
    PRIOR_DELINQUENCY,
    RECORD,
    TRAIN,
    UTILIZATION,
)
from lendrisk.settings import CleaningRules
from lendrisk.sources.store import Store
from lendrisk.sources.tables import has_raw_files, load_raw_borrowers

RISK_SIGNALS = (PAYMENT_RATIO, PRIOR_DELINQUENCY, UTILIZATION)
CORRELATED_FEATURES = (
    *RISK_SIGNALS,
    DEBT_RATIO,
    INCOME,
    AGE,
    *LATE_COUNTS,
    "num_open_credit_lines",
    DEPENDENTS,
)
# Clip for plotting: a fifth of the payment ratios are actually dollar amounts and would dominate the scale.
RATIO_CHART_RANGE = (0.0, 5.0)
_RATIO_INPUTS = (DEBT_RATIO, INCOME)


def _ratio_density(borrowers: DataFrame) -> DataFrame:
    ratios = profiling.clipped_by_outcome(borrowers, PAYMENT_RATIO, *RATIO_CHART_RANGE)
    return kernel_density(
        ratios, PAYMENT_RATIO, GroupSpec("default_label", list(OUTCOME_NAMES.values()))
    )


def _correlation_matrix(borrowers: DataFrame) -> DataFrame:
    return correlation.correlation_matrix(
        borrowers.filter(is_train_row()), [LABEL, *CORRELATED_FEATURES]
    )


def explore_borrowers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: CleaningRules = CleaningRules(),
) -> DataFrame:
    """Write all exploratory reports and return class separation statistics for each risk signal.

    Reuses the cleaned table in ``output_dir`` if it is up to date; otherwise builds it first. If the raw files
    are missing, the table is used as is and the missing-values report is skipped.
    """
    borrowers, stage = build_borrowers(Store.open(spark, output_dir), data_dir, rules)
    get_matrix = memoize(lambda: _correlation_matrix(borrowers))
    get_medians = memoize(lambda: profiling.medians_by_label(borrowers, RISK_SIGNALS))

    def get_label_correlations() -> DataFrame:
        return get_matrix().filter(f"column_b = '{LABEL}' AND column_a != column_b")

    count_reports = {
        "delinquency_histogram": profiling.delinquency_histogram,
        "utilization_crosstab": profiling.utilization_crosstab,
        "class_balance": profiling.class_balance,
        "payment_ratio_by_status": lambda counts: profiling.payment_ratio_by_status(
            counts, get_medians()
        ),
        **RATE_REPORTS,
    }
    labelled = borrowers.filter(is_labelled())
    reports = {
        "signal_separation": lambda: correlation.class_separation(
            labelled, get_medians(), get_label_correlations()
        ),
        "correlation_matrix": get_matrix,
        "target_correlation": lambda: correlation.rank_by_correlation(
            get_label_correlations()
        ),
        "ratio_density": lambda: _ratio_density(borrowers),
    }
    if has_raw_files(spark, data_dir):
        reports["missingness"] = lambda: cleaning.count_missing_values(
            typed_raw(stage, data_dir), borrowers
        )
    with shared_tally(borrowers) as counts:
        reports |= {
            name: partial(build_report, counts)
            for name, build_report in count_reports.items()
        }
        return stage.write_reports(reports)["signal_separation"]


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw column in the train and test files, including sentinel codes and outliers."""
    return profiling.describe(load_raw_borrowers(spark, data_dir), RECORD.names)


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the label distribution and the class weights that offset the imbalance."""
    return profiling.class_balance(load_raw_borrowers(spark, data_dir, TRAIN))


def default_rate_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overall default rate of the train file."""
    return default_rates.default_rate(load_raw_borrowers(spark, data_dir, TRAIN))


def default_rate_by_utilization(
    spark: SparkSession, data_dir: str, rules: CleaningRules = CleaningRules()
) -> DataFrame:
    """Compute the default rate for low, medium and high revolving utilization."""
    return default_rates.by_utilization(
        load_prepared_borrowers(spark, data_dir, rules, [UTILIZATION])
    )


def default_rate_by_delinquency(
    spark: SparkSession, data_dir: str, rules: CleaningRules = CleaningRules()
) -> DataFrame:
    """Compute the default rate by prior delinquency count."""
    return default_rates.by_delinquency(
        load_prepared_borrowers(spark, data_dir, rules, LATE_COUNTS)
    )


def default_rate_by_age_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the default rate by age decade."""
    return default_rates.by_age_decade(
        load_prepared_borrowers(spark, data_dir, columns=[AGE])
    )


def default_rate_segments(
    spark: SparkSession, data_dir: str, rules: CleaningRules = CleaningRules()
) -> DataFrame:
    """Compute a cube of default rates by utilization, delinquency and age, including all subtotals."""
    return default_rates.segment_cube(
        load_prepared_borrowers(
            spark, data_dir, rules, [UTILIZATION, AGE, *LATE_COUNTS]
        )
    )


def payment_ratio_by_status(
    spark: SparkSession, data_dir: str, rules: CleaningRules = CleaningRules()
) -> DataFrame:
    """Compute the mean and median payment-to-income ratio by default status."""
    return profiling.payment_ratio_by_status(
        load_prepared_borrowers(spark, data_dir, rules, _RATIO_INPUTS)
    )


def utilization_crosstab(
    spark: SparkSession, data_dir: str, rules: CleaningRules = CleaningRules()
) -> DataFrame:
    """Cross-tabulate utilization bucket against default status, with row percentages."""
    return profiling.utilization_crosstab(
        load_prepared_borrowers(spark, data_dir, rules, [UTILIZATION])
    )


def feature_summary(
    spark: SparkSession, data_dir: str, rules: CleaningRules = CleaningRules()
) -> DataFrame:
    """Summarize the engineered features per source file to compare the train and test distributions."""
    return profiling.feature_summary(
        load_prepared_borrowers(spark, data_dir, rules, [*_RATIO_INPUTS, *LATE_COUNTS])
    )


def bucket_distribution(
    spark: SparkSession, data_dir: str, rules: CleaningRules = CleaningRules()
) -> DataFrame:
    """Compute the distribution of borrowers across utilization buckets per source file."""
    return profiling.bucket_distribution(
        load_prepared_borrowers(spark, data_dir, rules, [UTILIZATION])
    )


def delinquency_value_counts(
    spark: SparkSession, data_dir: str, rules: CleaningRules = CleaningRules()
) -> DataFrame:
    """Count borrowers at each of the ten lowest prior delinquency counts per source file."""
    return profiling.smallest_delinquency_counts(
        load_prepared_borrowers(spark, data_dir, rules, LATE_COUNTS)
    )


def delinquency_histogram(
    spark: SparkSession, data_dir: str, rules: CleaningRules = CleaningRules()
) -> DataFrame:
    """Compute a histogram of prior delinquency counts by default status."""
    return profiling.delinquency_histogram(
        load_prepared_borrowers(spark, data_dir, rules, LATE_COUNTS)
    )


def ratio_density(
    spark: SparkSession, data_dir: str, rules: CleaningRules = CleaningRules()
) -> DataFrame:
    """Compute a kernel density estimate of the payment-to-income ratio by default status."""
    return _ratio_density(
        load_prepared_borrowers(spark, data_dir, rules, _RATIO_INPUTS)
    )


def correlation_matrix(
    spark: SparkSession, data_dir: str, rules: CleaningRules = CleaningRules()
) -> DataFrame:
    """Compute pairwise correlations of the label and risk features to identify redundant features."""
    return _correlation_matrix(load_prepared_borrowers(spark, data_dir, rules))


def target_correlation(
    spark: SparkSession, data_dir: str, rules: CleaningRules = CleaningRules()
) -> DataFrame:
    """Rank the risk features by absolute correlation with the default label."""
    train = load_prepared_borrowers(spark, data_dir, rules).filter(is_train_row())
    pairs = [(feature, LABEL) for feature in CORRELATED_FEATURES]
    return correlation.rank_by_correlation(correlation.correlations(train, pairs))
