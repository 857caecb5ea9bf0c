"""Null-preserving arithmetic, and date arithmetic that is independent of the session time zone."""

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, trunc, try_divide

from lendrisk.functions.sql_text import double

MICROS_PER_DAY = 24 * 60 * 60 * 1_000_000


def clip(column: str, low: float | None = None, high: float | None = None) -> Column:
    """Clip a column to the given bounds. Unlike ``least`` and ``greatest``, this preserves nulls."""
    return expr(
        f"if({column} IS NULL, NULL, greatest(least({column}, {double(high)}), {double(low)}))"
    )


def share_of_total(count: str, *partition_cols: str) -> Column:
    """Return ``count`` as a fraction of its group total. Intended for pre-aggregated rows."""
    return try_divide(count, F.sum(count).over(Window.partitionBy(*partition_cols)))


def rounded_percent(numerator: str, denominator: str) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, rounded half up to two decimal places."""
    return expr(f"round(try_divide(100D * {numerator}, {denominator}), 2)")


def micros_between(start: str, end: str) -> Column:
    return expr(f"unix_micros({end}) - unix_micros({start})")


def utc_date(timestamp: str) -> Column:
    return expr(
        f"date_from_unix_date(int(floor(unix_micros({timestamp}) / {MICROS_PER_DAY})))"
    )


def utc_month(timestamp: str) -> Column:
    return trunc(utc_date(timestamp), "month")
