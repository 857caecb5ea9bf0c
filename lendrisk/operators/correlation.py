"""Pearson correlations between columns, using pairwise-complete observations.

Rows are grouped by null pattern. Within a group all pairs use the same rows, so they share one set of
centred products. Each pair's result pools the groups in which both of its columns are non-null.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import chain, product
from typing import Any

import numpy as np
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, row_number

from lendrisk.functions.sql_text import double
from lendrisk.runtime import create_small_df
from lendrisk.schemas import LABEL

# Wider inputs are processed in blocks. This limits the groups, which are collected and broadcast, to 2^16.
_COLUMNS_PER_SCAN = 16


@dataclass(frozen=True)
class _GroupMoments:
    """Statistics with one row per group and one column per input column or product; NaN marks an all-null column."""

    counts: np.ndarray
    centres: np.ndarray
    lows: np.ndarray
    highs: np.ndarray
    deviations: np.ndarray
    products: Mapping[tuple[int, int], np.ndarray]

    def pearson(self, a: int, b: int) -> tuple[int, float | None]:
        mask = ~np.isnan(self.centres[:, a] + self.centres[:, b])
        row_count = int(self.counts[mask].sum())
        # Rounding can give a constant column a positive variance, so compare its min and max instead.
        if not row_count or any(
            self.lows[mask, index].min() == self.highs[mask, index].max()
            for index in (a, b)
        ):
            return row_count, None
        denominator = np.sqrt(self._comoment(mask, a, a) * self._comoment(mask, b, b))
        return row_count, float(
            np.clip(self._comoment(mask, a, b) / denominator, -1, 1)
        )

    def _comoment(self, mask: np.ndarray, a: int, b: int) -> float:
        """Return the co-moment about the pooled means, summing the within-group and between-group terms."""
        counts = self.counts[mask]
        mean_residuals = self.deviations[mask][:, [a, b]] / counts[:, None]
        means = (
            self.centres[mask][:, [a, b]]
            - self.centres[mask][counts.argmax(), [a, b]]
            + mean_residuals
        )
        between_group = (means - np.average(means, axis=0, weights=counts)).prod(axis=1)
        return self.products[a, b][mask].sum() + counts @ (
            between_group - mean_residuals.prod(axis=1)
        )


def _aggregate_each(agg_func: str, exprs: Sequence[str]) -> Column:
    return F.expr(f"array({', '.join(f'{agg_func}({expr})' for expr in exprs)})")


def _group_moments(
    df: DataFrame, columns: Sequence[str], products: Sequence[tuple[int, int]]
) -> _GroupMoments:
    """Compute group moments in two scans: first the means, then the sums of deviations and their products."""
    null_mask_sql = " + ".join(
        f"if({name} IS NULL, {2**index}, 0)" for index, name in enumerate(columns)
    )
    values_df = df.selectExpr(
        f"{null_mask_sql} AS gaps", *(f"double({name}) AS {name}" for name in columns)
    )
    stats = values_df.groupBy("gaps").agg(
        count("*"), *(_aggregate_each(func, columns) for func in ("avg", "min", "max"))
    )
    stats = sorted(stats.collect())

    means_df = create_small_df(
        df.sparkSession,
        ((row[0], row[2]) for row in stats),
        "gaps int, centre array<double>",
    )
    deviations = {
        f"d{index}": f"coalesce({name} - centre[{index}], 0D)"
        for index, name in enumerate(columns)
    }
    sums = (
        values_df.join(broadcast(means_df), "gaps")
        .selectExpr("gaps", *(f"{expr} AS {name}" for name, expr in deviations.items()))
        .groupBy("gaps")
        .agg(
            _aggregate_each("sum", list(deviations)),
            _aggregate_each("sum", [f"d{a} * d{b}" for a, b in products]),
        )
    )
    sums = sorted(sums.collect())

    def to_matrix(
        rows: Sequence[Row], field_index: int, width: int = len(columns)
    ) -> np.ndarray:
        return np.array([row[field_index] for row in rows], dtype=float).reshape(
            len(rows), width
        )

    return _GroupMoments(
        np.array([row[1] for row in stats], dtype=np.int64),
        *(to_matrix(stats, field_index) for field_index in (2, 3, 4)),
        to_matrix(sums, 1),
        dict(zip(products, to_matrix(sums, 2, len(products)).T)),
    )


def _pearson(
    df: DataFrame, pairs: Sequence[tuple[str, str]]
) -> dict[tuple[str, str], tuple[int, float | None]]:
    columns = list(dict.fromkeys(chain(*pairs)))
    index_pairs = [sorted(map(columns.index, pair)) for pair in pairs]
    moments = _group_moments(
        df,
        columns,
        sorted({term for a, b in index_pairs for term in ((a, a), (a, b), (b, b))}),
    )
    return {
        pair: moments.pearson(*indices) for pair, indices in zip(pairs, index_pairs)
    }


def correlations(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Return the correlation of each column pair, or null if it has fewer than two rows or a constant column."""
    columns = list(dict.fromkeys(chain(*pairs)))
    block_width = (
        _COLUMNS_PER_SCAN
        if len(columns) <= _COLUMNS_PER_SCAN
        else _COLUMNS_PER_SCAN // 2
    )
    pairs_by_blocks = defaultdict(list)
    for pair in pairs:
        pairs_by_blocks[
            frozenset(columns.index(name) // block_width for name in pair)
        ].append(pair)
    results = dict(
        chain.from_iterable(
            _pearson(df, batch).items() for batch in pairs_by_blocks.values()
        )
    )
    return create_small_df(
        df.sparkSession,
        ((*pair, *results[pair]) for pair in pairs),
        "column_a string, column_b string, pair_count bigint, correlation double",
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the full symmetric correlation matrix in long format."""
    return correlations(df, list(product(columns, repeat=2)))


def rank_by_correlation(label_corr_df: DataFrame) -> DataFrame:
    """Rank features by their absolute ``correlations`` with the label, reporting the signed, rounded values."""
    sort_order = [F.abs("correlation").desc_nulls_last(), "column_a"]
    return label_corr_df.select(
        col("column_a").alias("feature"),
        F.round("correlation", 3).alias("corr_with_default"),
        row_number().over(Window.orderBy(*sort_order)).alias("strength_rank"),
    )


def class_separation(
    labelled_df: DataFrame,
    medians: Mapping[tuple[Any, str], Sequence[float | None]],
    label_corr_df: DataFrame,
) -> DataFrame:
    """Report each feature's mean and median for defaulters and non-defaulters, and its correlation with the label.

    ``medians`` holds the features' ``grouped_quantiles`` by label, and ``label_corr_df`` their label ``correlations``.
    """
    features = list(dict.fromkeys(name for _, name in medians))

    def build_stats_sql(name: str, label: int) -> str:
        return (
            f"avg(if({LABEL} = {label}, {name}, NULL)), {double(*medians[label, name])}"
        )

    stack_args = ", ".join(
        f"'{name}', {build_stats_sql(name, 1)}, {build_stats_sql(name, 0)}"
        for name in features
    )
    stat_columns = [
        "mean_default",
        "median_default",
        "mean_non_default",
        "median_non_default",
    ]
    stats_df = labelled_df.selectExpr(
        f"stack({len(features)}, {stack_args}) AS (column_a, {', '.join(stat_columns)})"
    )
    return label_corr_df.join(stats_df, "column_a").selectExpr(
        "column_a AS feature",
        "pair_count AS borrower_count",
        *stat_columns,
        "correlation AS corr_with_default",
    )
