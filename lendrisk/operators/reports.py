"""Formatting helpers for small reports: aggregates of a few dozen rows, regardless of input size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from lendrisk.functions.categories import sort_order
from lendrisk.runtime import create_small_df


def sort_report(report: DataFrame, *order_by: Column | str) -> DataFrame:
    """Sort a small aggregate in one partition. Unlike ``orderBy``, this needs no sampling job or shuffle."""
    return report.coalesce(1).sortWithinPartitions(*order_by)


def with_all_categories(
    report: DataFrame, column: str, categories: Sequence[str]
) -> DataFrame:
    """Return one row per category, in the given order, with null metrics for missing categories."""
    all_categories = create_small_df(
        report.sparkSession, zip(categories), f"{column} string"
    )
    return sort_report(
        all_categories.join(report, column, "left"), sort_order(column, categories)
    )
