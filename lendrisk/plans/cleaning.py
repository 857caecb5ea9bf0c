"""Jobs that apply individual cleaning rules and flag the affected rows, plus overall cleaning reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from lendrisk.functions import borrower
from lendrisk.functions.categories import first_match
from lendrisk.models.features import with_model_features
from lendrisk.operators import cleaning
from lendrisk.operators.cleaning import CAPPED_COLUMNS, fit_cleaning_statistics
from lendrisk.plans.inputs import load_portfolio_with_features, load_prepared_borrowers
from lendrisk.plans.preparation import load_statistics
from lendrisk.schemas import (
    AGE,
    BUCKET,
    BUCKET_ORDINAL,
    LATE_CODE_FLAG,
    DEBT_RATIO,
    DEPENDENTS,
    INCOME,
    KEY,
    LATE_COUNTS,
    PAYMENT_RATIO,
    PRIOR_DELINQUENCY,
    TEST,
    TRAIN,
    UTILIZATION,
)
from lendrisk.settings import CleaningRules
from lendrisk.sources.store import Store
from lendrisk.sources.tables import load_raw_borrowers

TRAIN_STATISTICS = "train_cleaning_statistics"


def impute_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace ages entered as 0 with the median age, and assign each borrower an age bucket."""
    raw = load_raw_borrowers(spark, data_dir)
    statistics = fit_cleaning_statistics(raw, columns=[AGE])
    cleaned = cleaning.clean(
        raw.withColumn("was_imputed", statistics.is_defect(AGE)), statistics
    )
    return cleaned.select(
        *KEY, AGE, borrower.age_bucket().alias("age_bucket"), "was_imputed"
    )


def impute_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing incomes with the age bucket median, or else the global median, and record the source."""
    raw = load_raw_borrowers(spark, data_dir)
    statistics = fit_cleaning_statistics(raw, columns=[INCOME])
    cleaned = cleaning.clean(raw.withColumn("reported", isnotnull(INCOME)), statistics)
    fill_source = first_match(
        [("reported", "reported"), ("bucket_income IS NOT NULL", "bucket_median")],
        "global_median",
    )
    return cleaned.withColumn("bucket_income", statistics.bucket_income()).select(
        *KEY,
        borrower.age_bucket().alias("age_bucket"),
        INCOME,
        fill_source.alias("fill_source"),
    )


def impute_dependents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute a missing number of dependents with the mode."""
    raw = load_raw_borrowers(spark, data_dir)
    statistics = fit_cleaning_statistics(raw, columns=[DEPENDENTS])
    flagged = raw.select(
        *KEY, DEPENDENTS, statistics.is_defect(DEPENDENTS).alias("was_imputed")
    )
    return cleaning.clean(flagged, statistics)


def cap_outliers(
    spark: SparkSession, data_dir: str, rules: CleaningRules = CleaningRules()
) -> DataFrame:
    """Cap debt ratio and utilization at an exact upper percentile, and flag the capped values."""
    raw = load_raw_borrowers(spark, data_dir)
    statistics = fit_cleaning_statistics(raw, rules, CAPPED_COLUMNS)
    flagged = raw.select(
        *KEY,
        *CAPPED_COLUMNS,
        statistics.is_defect(DEBT_RATIO).alias("debt_ratio_capped"),
        statistics.is_defect(UTILIZATION).alias("utilization_capped"),
    )
    return cleaning.clean(flagged, statistics)


def repair_late_codes(
    spark: SparkSession, data_dir: str, rules: CleaningRules = CleaningRules()
) -> DataFrame:
    """Replace sentinel codes in the late payment counts with medians, flag those borrowers and sum the counts."""
    cleaned = load_prepared_borrowers(spark, data_dir, rules, LATE_COUNTS)
    return cleaned.select(*KEY, *LATE_COUNTS, LATE_CODE_FLAG, PRIOR_DELINQUENCY)


def engineer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive payment-to-income ratio, prior delinquency and utilization bucket for the cleaned portfolio."""
    features = with_model_features(load_portfolio_with_features(spark, data_dir))
    return features.select(
        *KEY, PAYMENT_RATIO, PRIOR_DELINQUENCY, BUCKET, BUCKET_ORDINAL
    )


def cleaning_audit(
    spark: SparkSession, data_dir: str, rules: CleaningRules = CleaningRules()
) -> DataFrame:
    """Report the number of changed rows and the fill value for each cleaning rule."""
    raw = load_raw_borrowers(spark, data_dir)
    return cleaning.audit_cleaning(raw, fit_cleaning_statistics(raw, rules))


def missingness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing incomes, dependents and payment ratios before and after cleaning."""
    raw = load_raw_borrowers(spark, data_dir)
    imputed = cleaning.prepare(
        raw, fit_cleaning_statistics(raw, columns=[INCOME, DEPENDENTS])
    )
    return cleaning.count_missing_values(raw, imputed)


def clean_with_train_statistics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: CleaningRules = CleaningRules(),
) -> DataFrame:
    """Fit cleaning statistics on the training set only, store them, then clean the test set.

    No test data leaks into the statistics, and each test borrower is cleaned independently of the others.
    """
    store = Store.open(spark, output_dir)
    store.write_json(
        TRAIN_STATISTICS,
        fit_cleaning_statistics(
            load_raw_borrowers(spark, data_dir, TRAIN), rules
        ).to_json(),
    )
    return clean_with_stored_statistics(spark, data_dir, store.root)


def clean_with_stored_statistics(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Clean the test set with previously stored statistics, without reading the training set."""
    statistics = load_statistics(Store.open(spark, output_dir), TRAIN_STATISTICS)
    return cleaning.prepare(load_raw_borrowers(spark, data_dir, TEST), statistics)
