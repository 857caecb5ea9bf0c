"""Split ordered rows into consecutive slices of exact sizes: deciles, holdouts and folds.

No rows are sorted or shuffled. The sort key of each slice's last row is looked up by rank, and each row
is then assigned to a slice by comparing its key with these few boundary keys.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame

from lendrisk.functions.categories import first_match
from lendrisk.functions.sql_text import literal
from lendrisk.operators.groups import GroupSpec
from lendrisk.operators.quantiles import OrderStatistics, RankedValue

SliceBoundaryFn = Callable[[Mapping[Any, int]], Mapping[Any, Sequence[int]]]


@dataclass
class _SliceBoundary:
    """A slice's upper bound: a prefix of its last row's sort key, and that row's rank among tied rows."""

    group: Any
    slice_no: int
    rank: int
    key: tuple = ()
    splits_tie: bool = True

    def extend(self, ranked_value: RankedValue) -> None:
        self.key += (ranked_value.value,)
        self.rank -= ranked_value.first_rank
        self.splits_tie = self.rank < ranked_value.rows - 1


def _upper_bound_predicate(order_by: Sequence[str], key: tuple) -> str:
    """Build a SQL predicate matching rows whose sort key prefix is lexicographically at most ``key``."""
    column, value = order_by[0], literal(key[0])
    if len(key) == 1:
        return f"{column} <= {value}"
    return f"({column} < {value} OR {column} = {value} AND {_upper_bound_predicate(order_by[1:], key[1:])})"


def _group_predicate(by: GroupSpec | None, group: Any) -> str:
    return f"{by.column} <=> {literal(group)}" if by else "true"


def _break_ties(
    df: DataFrame,
    order_by: Sequence[str],
    by: GroupSpec | None,
    bounds: Sequence[_SliceBoundary],
) -> None:
    """Extend boundaries that fall among tied rows with the next sort column, in place."""
    column = order_by[len(bounds[0].key)]
    ties = list(dict.fromkeys((bound.group, bound.key) for bound in bounds))

    def build_tie_predicate(group: Any, key: tuple) -> str:
        return " AND ".join(
            [
                _group_predicate(by, group),
                *(f"{name} = {literal(value)}" for name, value in zip(order_by, key)),
            ]
        )

    tie_index = first_match(
        (build_tie_predicate(*tie), index) for index, tie in enumerate(ties)
    )
    order_stats = OrderStatistics(
        df.select(tie_index.alias("_tie"), column),
        [column],
        GroupSpec("_tie", range(len(ties))),
    )
    targets = [
        (ties.index((bound.group, bound.key)), column, bound.rank) for bound in bounds
    ]
    ranked_values = order_stats.find(targets)
    for bound, target in zip(bounds, targets):
        bound.extend(ranked_values[target])


def build_slice_expr(
    df: DataFrame,
    order_by: Sequence[str],
    boundary_fn: SliceBoundaryFn,
    by: GroupSpec | None = None,
) -> tuple[Column, dict[Any, int]]:
    """Return an expression for each row's one-based slice number, and the row count per group.

    ``order_by`` names non-null numeric columns, sorted ascending, that uniquely identify a row in its group.
    ``boundary_fn`` takes the row count per group and returns, per group, the ascending one-based end
    positions of all slices but the last. Without ``by``, the only group is ``None``.
    """
    order_stats = OrderStatistics(df, order_by[:1], by)
    sizes = {
        group: order_stats.count(group, order_by[0])
        for group in (by.values if by else [None])
    }
    end_positions = boundary_fn(sizes)
    bounds = [
        _SliceBoundary(group, slice_no, min(end, sizes[group]) - 1)
        for group in sizes
        for slice_no, end in enumerate(end_positions[group], 1)
        if min(end, sizes[group]) > 0
    ]
    ranked_values = order_stats.find(
        (bound.group, order_by[0], bound.rank) for bound in bounds
    )
    for bound in bounds:
        bound.extend(ranked_values[bound.group, order_by[0], bound.rank])
    for _ in order_by[1:]:
        if unresolved := [bound for bound in bounds if bound.splits_tie]:
            _break_ties(df, order_by, by, unresolved)
    if any(bound.splits_tie for bound in bounds):
        raise ValueError(f"a slice ends among rows that are equal in {list(order_by)}")

    bounded_slices = [
        (
            f"{_group_predicate(by, bound.group)} AND {_upper_bound_predicate(order_by, bound.key)}",
            bound.slice_no,
        )
        for bound in bounds
    ]
    last_slices = [
        (_group_predicate(by, group), len(end_positions[group]) + 1) for group in sizes
    ]
    return first_match([*bounded_slices, *last_slices]), sizes


def equal_slices(num_slices: int) -> SliceBoundaryFn:
    """Return a boundary function for slices whose sizes differ by at most one.

    Slice ``k`` ends at ``ceil(k * n / num_slices)``.
    """
    return lambda sizes: {
        group: [-(-k * n // num_slices) for k in range(1, num_slices)]
        for group, n in sizes.items()
    }
