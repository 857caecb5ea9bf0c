"""Measure data drift from a baseline with the population stability index (PSI)."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from lendrisk.functions.sql_text import literal
from lendrisk.operators.quantiles import OrderStatistics

# Pseudocount added to every bin so that empty bins have a non-zero share.
_SMOOTHING = 0.5


def bin_edges(
    baseline_df: DataFrame, columns: Sequence[str], num_bins: int
) -> dict[str, list[float]]:
    """Return each column's distinct edges for ``num_bins`` equal-frequency bins; empty if it has no non-null values."""
    stats = OrderStatistics(baseline_df, columns)
    counts = {name: count for name in columns if (count := stats.count(None, name))}
    quantiles = stats.find(
        (None, name, -(-k * counts[name] // num_bins) - 1)
        for name in counts
        for k in range(1, num_bins)
    )
    return {
        name: sorted(
            {tie.value for (_, column, _), tie in quantiles.items() if column == name}
        )
        for name in columns
    }


def _bin_counts(
    df: DataFrame, edges: Mapping[str, Sequence[float]], *by: str
) -> DataFrame:
    """Count rows per attribute and bin. Bin 0 holds nulls, and bin ``k + 1`` holds values above exactly ``k`` edges."""
    bin_exprs = (
        " + ".join(
            [
                f"int({name} IS NOT NULL)",
                *(f"int({name} > {literal(edge)})" for edge in column_edges),
            ]
        )
        for name, column_edges in edges.items()
    )
    stack_args = ", ".join(
        f"'{name}', zeroifnull({bin_expr})" for name, bin_expr in zip(edges, bin_exprs)
    )
    binned_df = df.selectExpr(
        *by, f"stack({len(edges)}, {stack_args}) AS (attribute, bin)"
    )
    return binned_df.groupBy(*by, "attribute", "bin").agg(F.count("*").alias("rows"))


def population_stability_index(
    baseline_df: DataFrame,
    current_df: DataFrame,
    columns: Sequence[str],
    period_column: str,
    num_bins: int = 10,
) -> DataFrame:
    """Compute ``borrower_count``, ``null_count`` and ``psi`` for ``current_df`` by period and ``attribute``.

    Bins use the baseline's exact quantiles, plus one bin for nulls. As a rule of thumb, a PSI below 0.1 is stable
    and one above 0.25 calls for retraining.
    """
    edges = bin_edges(baseline_df, columns, num_bins)
    counts = {
        (name, bin_index): count
        for name, bin_index, count in _bin_counts(baseline_df, edges).collect()
    }

    def compute_baseline_shares(name: str) -> list[float]:
        smoothed_counts = [
            counts.get((name, bin_index), 0) + _SMOOTHING
            for bin_index in range(len(edges[name]) + 2)
        ]
        return [count / math.fsum(smoothed_counts) for count in smoothed_counts]

    expected_sql = ", ".join(
        f"'{name}', {literal(compute_baseline_shares(name))}" for name in columns
    )
    share_sql = f"(zeroifnull(counts[bin]) + {_SMOOTHING}D) / (borrower_count + {_SMOOTHING}D * size(expected))"
    psi_terms_sql = "zip_with(actual, expected, (a, e) -> (a - e) * ln(a / e))"
    return (
        _bin_counts(current_df, edges, period_column)
        .groupBy(period_column, "attribute")
        .agg(
            expr("sum(rows) AS borrower_count"),
            expr("map_from_entries(collect_list((bin, rows))) AS counts"),
        )
        .selectExpr("*", f"map({expected_sql})[attribute] AS expected")
        .selectExpr("*", f"transform(expected, (e, bin) -> {share_sql}) AS actual")
        .selectExpr(
            period_column,
            "attribute",
            "borrower_count",
            "zeroifnull(counts[0]) AS null_count",
            f"aggregate({psi_terms_sql}, 0D, (so_far, term) -> so_far + term) AS psi",
        )
    )
