"""Column expressions for binning and categorical encoding."""

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import expr

from lendrisk.functions.sql_text import case_when, literal
from lendrisk.settings import Bins


def first_match(cases: Iterable[tuple[str, Any]], otherwise: Any = None) -> Column:
    """Return the value of the first ``(SQL condition, value)`` pair whose condition is true."""
    return expr(
        case_when(
            ((condition, literal(value)) for condition, value in cases),
            literal(otherwise),
        )
    )


def lookup(column: str, mapping: Mapping[Any, Any], otherwise: Any = None) -> Column:
    """Look up column values in a small mapping using null-safe equality, so ``None`` is a valid key."""
    return first_match(
        ((f"{column} <=> {literal(key)}", value) for key, value in mapping.items()),
        otherwise,
    )


def bin_value(
    column: str, bins: Bins, values: Sequence[Any], missing: Any = None
) -> Column:
    """Return the entry of ``values`` for the column's bin, or ``missing`` for null."""
    conditions = [
        *(f"{column} < {literal(edge)}" for edge in bins.edges),
        f"{column} IS NOT NULL",
    ]
    return first_match(zip(conditions, values, strict=True), missing)


def bin_label(column: str, bins: Bins, missing: str | None = None) -> Column:
    return bin_value(column, bins, bins.labels, missing)


def ordinal(column: str, order: Sequence[Any]) -> Column:
    """Return the category's zero-based index in ``order``, or null if it is not listed."""
    return lookup(column, {label: index for index, label in enumerate(order)})


def sort_order(column: str, order: Sequence[Any]) -> Column:
    """Return a one-based sort key that follows ``order`` and puts unlisted categories last."""
    return lookup(
        column, {label: index for index, label in enumerate(order, 1)}, len(order) + 1
    )
