"""Window computations over ordered data that is too large for a single task.

An unpartitioned window runs in one task, and a window partitioned by borrower suffers from key
skew. These operators partition the data into sort ranges of about equal size, run the window within each
range, and combine the results using one summary row per range.
"""

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    expr,
    from_json,
    get,
    lag,
    lit,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from lendrisk.operators.groups import GroupSpec

ROWS_PER_RANGE = 2_000_000
# Limits the sample size, the number of boundaries and the number of broadcast summary rows.
MAX_RANGES = 2**15
_SAMPLES_PER_RANGE = 64
_TOP_ROW_PARTITIONS = 64
_RANGE_COL = "_range"


@dataclass(frozen=True)
class SortRanges:
    """Contiguous sort key ranges. ``boundaries`` holds the keys, as JSON values, at which each new range starts."""

    order: Sequence[str]
    key_type: str
    boundaries: Sequence[Any]

    def assign(self, df: DataFrame) -> DataFrame:
        """Assign each row a zero-based range id by binary search, with one compiled step per level.

        Each step passes its result through ``explode``. With a plain alias, the optimizer would inline it
        into the next step three times, and the plan would grow exponentially with the number of levels.
        """
        search_df = df.selectExpr(
            "*", f"struct({', '.join(self.order)}) AS _key", f"0 AS {_RANGE_COL}"
        )
        lower_half = expr(f"2 * {_RANGE_COL}")
        upper_half = expr(f"2 * {_RANGE_COL} + 1")
        for level in reversed(range(len(self.boundaries).bit_length())):
            pivots = lit(json.dumps(self.boundaries[2**level - 1 :: 2 ** (level + 1)]))
            in_upper_half = get(
                from_json(pivots, f"array<{self.key_type}>"), _RANGE_COL
            ) <= expr("_key")
            range_id = when(in_upper_half, upper_half).otherwise(lower_half)
            search_df = search_df.withColumn(_RANGE_COL, explode(array(range_id)))
        return search_df.drop("_key")

    def distribute(self, ranged_df: DataFrame) -> DataFrame:
        """Repartition into one partition per range, in range order."""
        return ranged_df.repartitionById(len(self.boundaries) + 1, _RANGE_COL)


def compute_sort_ranges(df: DataFrame, order_by: Sequence[str]) -> SortRanges:
    """Compute ranges of about equal size over the ``order_by`` columns, which sort ascending and must be non-null.

    The boundaries come from a sample of bounded size and are fixed in the plan, so a retried task assigns
    the same ranges again. They affect partition balance but never the result.
    """
    row_count = df.count()
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_ranges = min(
        max(math.ceil(row_count / ROWS_PER_RANGE), parallelism), MAX_RANGES
    )
    keys_df = df.selectExpr(f"struct({', '.join(order_by)}) AS key")
    sample_df = keys_df.sample(
        min(num_ranges * _SAMPLES_PER_RANGE / max(row_count, 1), 1.0), seed=0
    )
    boundaries_sql = f"transform(sequence(1L, {num_ranges}), k -> get(keys, int(k * size(keys) div {num_ranges})))"
    (boundaries_json,) = (
        sample_df.selectExpr("sort_array(collect_list(key)) AS keys")
        .selectExpr(f"to_json(array_compact({boundaries_sql}))")
        .first()
    )
    return SortRanges(order_by, keys_df.dtypes[0][1], json.loads(boundaries_json))


def running_totals(
    df: DataFrame,
    order_by: Sequence[str],
    amounts: Mapping[str, Column],
    *,
    by: GroupSpec | None = None,
    ranges: SortRanges | None = None,
) -> DataFrame:
    """Add a cumulative sum column, including the current row, for each named expression in ``amounts``.

    The output is sorted unless ``by`` is set, which restarts the sums for each group. ``ranges`` may be computed
    from a DataFrame that is cheaper to scan than ``df``, such as the input to an aggregation.
    """
    ranges = ranges or compute_sort_ranges(df, order_by)
    group_keys = [by.column] if by else []
    partition_keys = [*group_keys, _RANGE_COL]
    ranged_df = ranges.assign(by.members(df) if by else df)
    window = (
        Window.partitionBy(*partition_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local_sums_df = ranges.distribute(ranged_df).withColumns(
        {name: F.sum(amount).over(window) for name, amount in amounts.items()}
    )

    offset_window = (
        Window.partitionBy(*group_keys)
        .orderBy(_RANGE_COL)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        ranged_df.groupBy(*partition_keys)
        .agg(*(F.sum(amount).alias(name) for name, amount in amounts.items()))
        .select(
            *partition_keys,
            *(
                F.sum(name).over(offset_window).alias(f"_{name}_before")
                for name in amounts
            ),
        )
    )
    total_exprs = (
        expr(f"{name} + zeroifnull(_{name}_before) AS {name}") for name in amounts
    )
    return local_sums_df.join(broadcast(offsets_df), partition_keys, "left").select(
        *df.columns, *total_exprs
    )


def with_lag(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    column: str,
    output_column: str,
    *,
    ranges: SortRanges | None = None,
) -> DataFrame:
    """Add ``output_column`` with the value of ``column`` from the previous row of the same key, like ``lag``.

    One key may span many ranges. The first row of a range takes its lagged value from the last
    row of the previous range.
    """
    sort_columns = [*keys, *order_by]
    ranges = ranges or compute_sort_ranges(df, sort_columns)
    ranged_df = ranges.assign(df)
    boundary_rows_df = (
        ranged_df.groupBy(_RANGE_COL)
        .agg(F.max(struct(*sort_columns, col(column).alias("_value"))).alias("_last"))
        .select(
            _RANGE_COL, lag("_last").over(Window.orderBy(_RANGE_COL)).alias("_before")
        )
    )
    window = Window.partitionBy(*keys, _RANGE_COL).orderBy(*order_by)
    local_lag_df = ranges.distribute(ranged_df).withColumns(
        {"_neighbour": lag(column).over(window), "_place": row_number().over(window)}
    )
    same_key_sql = " AND ".join(f"_before.{key} = {key}" for key in keys)
    lag_sql = f"CASE WHEN _place > 1 THEN _neighbour WHEN {same_key_sql} THEN _before._value END AS {output_column}"
    return local_lag_df.join(broadcast(boundary_rows_df), _RANGE_COL, "left").select(
        *df.columns, expr(lag_sql)
    )


def top_n_per_group(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_column: str,
) -> DataFrame:
    """Return the top ``n`` rows of each group, numbered from 1 in ``rank_column``.

    Ranking runs in two stages, so each group's final task receives a bounded number of candidates
    regardless of the number of input partitions.
    """

    def select_top_n(candidates_df: DataFrame, *partition_keys: str) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*partition_keys).orderBy(*order_by))
        return candidates_df.withColumn(rank_column, rank).filter(col(rank_column) <= n)

    salted_df = df.withColumn("_gatherer", spark_partition_id() % _TOP_ROW_PARTITIONS)
    return select_top_n(select_top_n(salted_df, *by, "_gatherer"), *by).drop(
        "_gatherer"
    )
