"""Gaussian kernel density estimation per group, without sampling and accurate to double precision.

Evaluating each row's kernel at each grid point would multiply the work by the size of the grid. As in the
fast Gauss transform (Greengard and Strain, 1991), rows are instead aggregated into cells a fraction of a
bandwidth wide. If ``u`` and ``t`` are a row's and a grid point's offsets from the cell centre, in bandwidths,

    exp(-(t - u)^2 / 2) = exp(-t^2 / 2) * sum over k of t^k / k! * u^k * exp(-u^2 / 2)

so twelve sums per cell are enough to evaluate its contribution at every grid point.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnotnull

from lendrisk.functions.categories import lookup
from lendrisk.operators.groups import GroupSpec

# With |u| <= 1/8, truncating the series at twelve terms gives an error below 1e-15 per kernel.
_CELLS_PER_BANDWIDTH = 4
_TERMS = 12
_MARGIN_BANDWIDTHS = 3


def kernel_density(
    df: DataFrame, column: str, by: GroupSpec, num_points: int = 200
) -> DataFrame:
    """Estimate the density of ``column`` on a uniform grid extending three bandwidths beyond each group's range.

    The bandwidth follows Scott's rule. Groups with fewer than two distinct values are omitted.
    """
    values_df = df.select(by.column, col(column).alias("x")).filter(isnotnull("x"))
    group_stats = (
        by.members(values_df)
        .groupBy(by.column)
        .agg(
            expr("min(x) AS low"),
            expr("max(x) AS high"),
            expr("stddev_samp(x) * pow(count(*), -0.2D) AS h"),
        )
        .filter("low < high AND h > 0")
        .collect()
    )
    stat_exprs = {
        name: lookup(
            by.column, {row[by.column]: row[name] for row in group_stats}
        ).cast("double")
        for name in ("low", "high", "h")
    }
    cells_df = (
        values_df.withColumns(stat_exprs)
        .filter("h IS NOT NULL")
        .selectExpr(by.column, "(x - low) / h AS z")
        .selectExpr(
            "*", f"rint(z * {_CELLS_PER_BANDWIDTH}) / {_CELLS_PER_BANDWIDTH} AS centre"
        )
        .selectExpr("*", "z - centre AS u")
        .selectExpr("*", "exp(-u * u / 2) AS kernel")
        .groupBy(by.column, "centre")
        .agg(
            expr("count(*) AS rows"),
            *(expr(f"sum(kernel{' * u' * k}) AS m{k}") for k in range(_TERMS)),
        )
    )
    series_sql = " + ".join(
        f"m{k} * pow(t, {k}) / {math.factorial(k)}" for k in range(_TERMS)
    )
    span_sql = f"(high - low) / h + {2 * _MARGIN_BANDWIDTHS}"
    return (
        cells_df.withColumns(stat_exprs)
        .selectExpr("*", f"explode(sequence(0, {num_points - 1})) AS grid_index")
        .selectExpr(
            "*",
            f"({span_sql}) * grid_index / {num_points - 1} - {_MARGIN_BANDWIDTHS} AS grid_z",
        )
        .selectExpr("*", "grid_z - centre AS t")
        .groupBy(by.column, "grid_index")
        .agg(
            expr("max(low + grid_z * h) AS grid_value"),
            expr("max(h) AS bandwidth"),
            expr(
                f"sum(exp(-t * t / 2) * greatest({series_sql}, 0D)) / (sum(rows) * max(h) * sqrt(2 * pi())) AS density"
            ),
        )
    )
