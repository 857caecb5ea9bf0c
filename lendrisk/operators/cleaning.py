"""Clean raw borrower records and derive their risk features.

Fitting is separate from transforming. ``fit_cleaning_statistics`` aggregates a dataset into a dozen statistics,
and everything else is a projection, so the same rules apply to the stored table, new files and streams.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Collection, Mapping
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    expr,
    isnull,
    lit,
    map_from_arrays,
    when,
)

from lendrisk.functions import borrower
from lendrisk.functions.categories import bin_value, lookup
from lendrisk.functions.sql_text import double
from lendrisk.operators.quantiles import OrderStatistics, compute_mode
from lendrisk.schemas import (
    AGE,
    BUCKET,
    LATE_CODE_FLAG,
    DEBT_RATIO,
    DEPENDENTS,
    INCOME,
    LATE_COUNTS,
    PAYMENT_RATIO,
    PRIOR_DELINQUENCY,
    UTILIZATION,
)
from lendrisk.settings import AGE_BINS, CleaningRules

CAPPED_COLUMNS = (DEBT_RATIO, UTILIZATION)
CLEANED_COLUMNS = (AGE, INCOME, DEPENDENTS, *CAPPED_COLUMNS, *LATE_COUNTS)
_AGE_BUCKETS = (*AGE_BINS.labels, borrower.UNKNOWN)


@dataclass(frozen=True)
class CleaningStatistics:
    """Fitted statistics used to impute missing or invalid values and cap outliers.

    ``fill_values`` maps each column to its median, mode or cap, or ``None`` if the dataset had no valid
    value. ``income_by_age`` maps each age bucket, including the unknown-age bucket, to its median income.
    """

    fill_values: Mapping[str, float | None]
    income_by_age: Mapping[str, float]
    late_codes: tuple[int, ...]

    def to_json(self) -> dict[str, Any]:
        return asdict(self)

    @classmethod
    def from_json(cls, document: Mapping[str, Any]) -> CleaningStatistics:
        return cls(
            document["fill_values"],
            document["income_by_age"],
            tuple(document["late_codes"]),
        )

    def is_defect(self, column: str) -> Column:
        """Return whether the raw value of ``column`` needs imputing or capping. Never null."""
        if column in LATE_COUNTS:
            return borrower.has_late_code(self.late_codes, [column])
        if column in CAPPED_COLUMNS:
            return expr(f"({column} > {double(self.fill_values[column])}) IS TRUE")
        return expr(f"{AGE} <=> 0" if column == AGE else f"{column} IS NULL")

    def bucket_income(self) -> Column:
        """Return the median income of the row's age bucket. The age must already be cleaned."""
        medians = [self.income_by_age.get(label) for label in AGE_BINS.labels]
        return bin_value(
            AGE, AGE_BINS, medians, self.income_by_age.get(borrower.UNKNOWN)
        )

    def repaired(self, column: str) -> Column:
        fill_value = expr(double(self.fill_values[column]))
        if column == INCOME:
            return coalesce(INCOME, self.bucket_income(), fill_value)
        return when(self.is_defect(column), fill_value).otherwise(expr(column))


def _incomes_by_age() -> dict[str, Column]:
    """Build two income columns per age bucket, one excluding and one including borrowers with age 0.

    Those borrowers are imputed into the median age's bucket, which is unknown until the same scans compute it.
    """
    *known_indices, unknown_index = indices = range(len(_AGE_BUCKETS))
    bucket = bin_value(AGE, AGE_BINS, known_indices, unknown_index)
    is_zero_age = expr(f"{AGE} <=> 0")
    conditions = {
        f"without_zeros{index}": (bucket == index) & ~is_zero_age for index in indices
    }
    conditions |= {
        f"with_zeros{index}": (bucket == index) | is_zero_age for index in indices
    }
    return {
        name: when(condition, col(INCOME)) for name, condition in conditions.items()
    }


def _income_columns(median_age: float | None) -> dict[str, str]:
    """Map each age bucket to the ``_incomes_by_age`` column that holds its incomes after age imputation."""
    median_index = (
        len(_AGE_BUCKETS) - 1
        if median_age is None
        else bisect_right(AGE_BINS.edges, median_age)
    )
    return {
        bucket: (
            f"with_zeros{index}" if index == median_index else f"without_zeros{index}"
        )
        for index, bucket in enumerate(_AGE_BUCKETS)
    }


def mask_invalid_values(raw_df: DataFrame, rules: CleaningRules) -> DataFrame:
    """Set ages of 0 and sentinel codes in the late counts to null so they do not affect the medians."""
    codes = {
        name: ", ".join(map(str, rules.late_codes))
        for name in LATE_COUNTS
        if rules.late_codes
    } | {AGE: "0"}
    return raw_df.withColumns(
        {name: expr(f"if({name} IN ({codes[name]}), NULL, {name})") for name in codes}
    )


def fill_quantiles(rules: CleaningRules) -> dict[str, float]:
    """Return the quantile used to impute or cap each column."""
    return dict.fromkeys((AGE, INCOME, *LATE_COUNTS), 0.5) | dict.fromkeys(
        CAPPED_COLUMNS, rules.cap_quantile
    )


def fit_cleaning_statistics(
    raw_df: DataFrame,
    rules: CleaningRules = CleaningRules(),
    columns: Collection[str] = CLEANED_COLUMNS,
) -> CleaningStatistics:
    """Compute exact cleaning statistics for ``columns``, including age whenever income is requested.

    All columns share one quantile search. Reports that need only a few can pass them to avoid scanning the rest.
    """
    income_exprs = _incomes_by_age() if INCOME in columns else {}
    fit_columns = [
        name
        for name in CLEANED_COLUMNS
        if name in columns or (name == AGE and income_exprs)
    ]
    stats = OrderStatistics(
        mask_invalid_values(raw_df.withColumns(income_exprs), rules),
        [*fit_columns, *income_exprs],
    )
    probabilities = {
        name: [q] for name, q in fill_quantiles(rules).items() if name in fit_columns
    }

    fill_values, income_columns = {}, {}
    if income_exprs:
        (fill_values[AGE],) = stats.quantiles({AGE: probabilities.pop(AGE)})[None, AGE]
        income_columns = _income_columns(fill_values[AGE])
    quantiles = stats.quantiles(
        probabilities | dict.fromkeys(income_columns.values(), [0.5])
    )
    values = {name: value for (_, name), (value,) in quantiles.items()}
    fill_values |= {name: values[name] for name in probabilities}
    income_by_age = {
        bucket: values[name]
        for bucket, name in income_columns.items()
        if values[name] is not None
    }
    if DEPENDENTS in columns:
        mode = stats.evident_mode(None, DEPENDENTS)
        fill_values[DEPENDENTS] = (
            compute_mode(raw_df, DEPENDENTS) if mode is None else mode
        )
    return CleaningStatistics(fill_values, income_by_age, tuple(rules.late_codes))


def clean(raw_df: DataFrame, statistics: CleaningStatistics) -> DataFrame:
    """Impute or cap every column in ``statistics``, and flag rows whose late counts held a sentinel code."""
    cleaning_exprs = {
        name: statistics.repaired(name) for name in statistics.fill_values
    }
    income_expr = cleaning_exprs.pop(INCOME, None)
    if cleaning_exprs.keys() & set(LATE_COUNTS):
        cleaning_exprs[LATE_CODE_FLAG] = borrower.has_late_code(
            statistics.late_codes
        ).cast("int")
    cleaned_df = raw_df.withColumns(cleaning_exprs)
    # Impute income last because it depends on the cleaned age.
    return (
        cleaned_df
        if income_expr is None
        else cleaned_df.withColumn(INCOME, income_expr)
    )


def add_features(cleaned_df: DataFrame) -> DataFrame:
    """Add the payment-to-income ratio, the total number of late payments and the utilization bucket."""
    return cleaned_df.withColumns(
        {
            PAYMENT_RATIO: borrower.payment_to_income(),
            PRIOR_DELINQUENCY: borrower.prior_delinquency(),
            BUCKET: borrower.utilization_bucket(),
        }
    )


def prepare(raw_df: DataFrame, statistics: CleaningStatistics) -> DataFrame:
    return add_features(clean(raw_df, statistics))


def audit_cleaning(raw_df: DataFrame, statistics: CleaningStatistics) -> DataFrame:
    """Report each rule's changed row count and fill value, plus the maximum before and after capping."""
    conditions = {name: statistics.is_defect(name) for name in CLEANED_COLUMNS}
    conditions[LATE_CODE_FLAG] = borrower.has_late_code(statistics.late_codes)
    totals_df = raw_df.agg(
        *(count_if(condition).alias(name) for name, condition in conditions.items()),
        map_from_arrays(
            lit(list(CAPPED_COLUMNS)), array(*map(F.max, CAPPED_COLUMNS))
        ).alias("maxima"),
    )
    audit_df = totals_df.unpivot(
        "maxima", list(conditions), "column_name", "rows_changed"
    ).select(
        "column_name",
        "rows_changed",
        lookup("column_name", statistics.fill_values)
        .cast("double")
        .alias("fill_value"),
        expr("maxima[column_name] AS max_before"),
    )
    return audit_df.withColumn(
        "max_after", expr("if(max_before > fill_value, fill_value, max_before)")
    )


def count_missing_values(raw_df: DataFrame, prepared_df: DataFrame) -> DataFrame:
    """Count nulls in income and dependents before and after cleaning, and in the payment ratio after cleaning."""

    def count_nulls(df: DataFrame, columns: list[str], output_column: str) -> DataFrame:
        counts_df = df.agg(
            *(count_if(isnull(column)).alias(column) for column in columns)
        )
        return counts_df.unpivot([], columns, "column_name", output_column)

    before_df = count_nulls(raw_df, [INCOME, DEPENDENTS], "nulls_before")
    after_df = count_nulls(
        prepared_df, [INCOME, DEPENDENTS, PAYMENT_RATIO], "nulls_after"
    )
    return after_df.join(before_df, "column_name", "left").select(
        "column_name", "nulls_before", "nulls_after"
    )
