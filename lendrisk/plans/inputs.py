"""Loaders for the input DataFrames shared by most reports."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from lendrisk.functions.borrower import is_labelled
from lendrisk.operators.cleaning import (
    CLEANED_COLUMNS,
    add_features,
    fit_cleaning_statistics,
    prepare,
)
from lendrisk.operators.tiers import TierCuts, fit_cuts
from lendrisk.settings import CleaningRules, TierPolicy
from lendrisk.sources.tables import SCORED_BOOK, load_raw_borrowers


def load_prepared_borrowers(
    spark: SparkSession,
    data_dir: str,
    rules: CleaningRules = CleaningRules(),
    columns: Collection[str] = CLEANED_COLUMNS,
) -> DataFrame:
    """Load the raw train and test files, clean only ``columns``, and add the engineered features."""
    raw = load_raw_borrowers(spark, data_dir)
    return prepare(raw, fit_cleaning_statistics(raw, rules, columns))


def load_labelled_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the labelled borrowers from the scored portfolio."""
    return SCORED_BOOK.read(spark, data_dir).filter(is_labelled())


def load_portfolio_with_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the scored portfolio and add risk features. Values were cleaned upstream and are used as is."""
    return add_features(SCORED_BOOK.read(spark, data_dir))


def fit_portfolio_cuts(
    spark: SparkSession, data_dir: str, policy: TierPolicy = TierPolicy()
) -> TierCuts:
    return fit_cuts(SCORED_BOOK.read(spark, data_dir), policy)


def load_tiered_portfolio(
    spark: SparkSession, data_dir: str, policy: TierPolicy = TierPolicy()
) -> DataFrame:
    """Load the scored portfolio and add risk features and tiers."""
    portfolio = SCORED_BOOK.read(spark, data_dir)
    return fit_cuts(portfolio, policy).assign(add_features(portfolio))
