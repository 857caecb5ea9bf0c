"""Helpers for building expressions as SQL strings.

PySpark makes about a dozen JVM calls per ``Column`` operator but only one for a parsed expression, so
long formulas and ``CASE`` chains are much faster to build as strings.
"""

import math
from collections.abc import Iterable, Sequence
from typing import Any


def literal(value: Any) -> str:
    """Format a string, number, boolean, ``None`` or list of these as SQL. Floats become full-precision doubles."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return "'{}'".format(value.replace("\\", "\\\\").replace("'", "\\'"))
    if isinstance(value, float):
        return f"{value}D" if math.isfinite(value) else f"double('{value}')"
    if isinstance(value, Sequence):
        return f"array({', '.join(map(literal, value))})"
    return str(value)


def case_when(branches: Iterable[tuple[str, str]], otherwise: str = "NULL") -> str:
    """Build a ``CASE WHEN`` expression from ``(condition, result)`` pairs. All inputs are SQL strings."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN {result}" for condition, result in branches
    )
    return f"CASE {when_clauses} ELSE {otherwise} END" if when_clauses else otherwise


def double(value: float | None) -> str:
    """Format a value as a SQL double, casting it so that ``None`` becomes a typed null."""
    return f"double({literal(value)})"
