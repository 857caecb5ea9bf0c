"""Union borrower records, validate their keys, deduplicate them and upsert newer versions."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, expr, lit, max_by, min_by, struct

from lendrisk.functions.categories import first_match
from lendrisk.operators.tallies import headcount
from lendrisk.schemas import (
    ID,
    JOIN_KEY,
    KEY,
    LABEL,
    RECORD,
    SOURCE,
    SOURCES,
    TEST,
    TRAIN,
)

# Sort key that orders a borrower's updates from earliest to latest.
UPDATE_ORDER = ("updated_at", "update_id")
_MAX_VIOLATIONS_SHOWN = 5


class KeyViolationError(ValueError):
    """Raised when a load has null keys, duplicate keys or an unknown source."""


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in floating-point columns. Spark would otherwise sort NaN above every number."""
    float_columns = [name for name, dtype in df.dtypes if dtype in ("double", "float")]
    return df.withColumns(
        {name: expr(f"nanvl({name}, NULL)") for name in float_columns}
    )


def union_sources(dfs_by_source: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames by column name, tagging each row with its source."""
    tagged = [
        df.withColumn(SOURCE, lit(source)) for source, df in dfs_by_source.items()
    ]
    return nan_to_null(
        reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            tagged,
        )
    )


def load_counts(borrowers: DataFrame) -> DataFrame:
    """Return one row of reconciliation counts: total rows, rows per source and test rows with a null label."""
    conditions = {
        "total_rows": "true",
        "train_rows": f"{SOURCE} = '{TRAIN}'",
        "test_rows": f"{SOURCE} = '{TEST}'",
        "test_null_labels": f"{SOURCE} = '{TEST}' AND {LABEL} IS NULL",
    }
    counts = borrowers.selectExpr(
        *(
            f"{headcount(borrowers, condition)} AS {name}"
            for name, condition in conditions.items()
        )
    )
    return counts.selectExpr("*", "total_rows >= 200000 AS at_least_200k")


def find_key_violations(records: DataFrame) -> DataFrame:
    """Return each invalid borrower key with its first matching violation and its row count."""
    violation = first_match(
        [
            (f"{SOURCE} IS NULL OR {ID} IS NULL", "null_key"),
            (f"{SOURCE} NOT IN {SOURCES}", "unknown_source"),
            ("row_count > 1", "duplicate_key"),
        ]
    )
    counts = records.groupBy(*KEY).agg(count("*").alias("row_count"))
    return counts.select(*KEY, violation.alias("violation"), "row_count").filter(
        "violation IS NOT NULL"
    )


def require_valid_keys(records: DataFrame, *, any_source: bool = False) -> None:
    """Raise on a key violation. With ``any_source``, keys need only be non-null and unique."""
    violations = find_key_violations(records)
    if any_source:
        violations = violations.filter("violation != 'unknown_source' OR row_count > 1")
    if examples := violations.orderBy(*JOIN_KEY).take(_MAX_VIOLATIONS_SHOWN):
        raise KeyViolationError(
            f"the load has invalid keys, among them {[tuple(row) for row in examples]}"
        )


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_fn: Callable[..., Column],
) -> DataFrame:
    value_columns = [name for name in df.columns if name not in keys]
    deduplicated = df.groupBy(*keys).agg(
        agg_fn(struct(*value_columns), struct(*order_by)).alias("_row")
    )
    return deduplicated.selectExpr(
        *(name if name in keys else f"_row.{name}" for name in df.columns)
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key according to ``order_by``. Also supports streaming DataFrames.

    Partial aggregation leaves one row per key in each task before the shuffle, regardless of key skew.
    """
    return _deduplicate_by_key(df, keys, order_by, max_by)


def earliest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the earliest row per key according to ``order_by``; the counterpart of ``latest_per_key``."""
    return _deduplicate_by_key(df, keys, order_by, min_by)


def to_merged_schema(raw: DataFrame) -> DataFrame:
    """Convert raw borrowers to the merged table's schema, with no updates applied."""
    return raw.selectExpr(
        *KEY,
        *RECORD.names,
        "bigint(NULL) AS update_id",
        "timestamp(NULL) AS updated_at",
        "'kept' AS action",
    )


def merge_updates(merged: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert each borrower's latest update, replacing the whole stored record only if the update is newer.

    ``merged`` comes from ``to_merged_schema`` or from this function, so merges are idempotent and feeds can
    be applied in any order. ``action`` is always relative to the original files.
    """
    payload = [*RECORD.names, "update_id", "updated_at"]
    revision = struct(*UPDATE_ORDER).alias("revision")
    latest_updates = latest_per_key(
        updates.select(*KEY, *payload), JOIN_KEY, UPDATE_ORDER
    )
    existing = merged.select(*KEY, struct(revision, *payload).alias("stored"), "action")
    incoming = latest_updates.select(*KEY, struct(revision, *payload).alias("offered"))
    is_newer = "stored IS NULL OR offered.revision > stored.revision"
    upserted = existing.join(incoming, JOIN_KEY, "full").selectExpr(
        *KEY,
        f"if({is_newer}, offered, stored) AS chosen",
        "CASE WHEN stored IS NULL THEN 'inserted' "
        "WHEN offered IS NOT NULL AND action = 'kept' THEN 'updated' ELSE action END AS action",
    )
    return upserted.select(*KEY, *(f"chosen.{name}" for name in payload), "action")
