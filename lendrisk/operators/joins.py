"""Joins for skewed keys and for matching a few rows against a large table."""

from collections.abc import Sequence
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit, pmod, xxhash64

from lendrisk.schemas import ID

BROADCAST_ROWS = 250_000
_MIN_SALTS = 256
_MAX_PUSHDOWN_IDS = 500
# Spark pushes IN lists up to this length down to Parquet as individual values, and longer ones only as a range.
_IDS_PER_LIST = 10


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    broadcast_rows: int = BROADCAST_ROWS,
) -> DataFrame:
    """Left-join ``facts`` to ``lookup``, a narrow table with few rows per join key.

    The lookup is counted first and broadcast only if it is small. Otherwise the join keys are salted
    with a hash of ``spread_by``, and each lookup row is replicated for the salts its matching facts use.
    """
    if lookup.count() <= broadcast_rows:
        return facts.join(broadcast(lookup), list(keys), "left")
    return salted_join(facts, lookup, keys, spread_by)


def salted_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], spread_by: str
) -> DataFrame:
    """Left-join on salted keys. This is the shuffle fallback of ``join_lookup`` and supports any lookup size."""
    num_salts = max(facts.sparkSession.sparkContext.defaultParallelism, _MIN_SALTS)
    salted_df = facts.withColumn("_salt", pmod(xxhash64(spread_by), lit(num_salts)))
    replicated_lookup_df = (
        salted_df.select(*keys, "_salt").distinct().join(lookup, list(keys))
    )
    return salted_df.join(replicated_lookup_df, [*keys, "_salt"], "left").drop("_salt")


def filter_by_ids(df: DataFrame, requested_df: DataFrame) -> DataFrame:
    """Return the rows of ``df`` whose id occurs in ``requested_df``.

    Small id sets are pushed down to the scan, which skips other row groups and pages if the table is sorted by id.
    Larger sets would read most of the table anyway, so they use a semi join.
    """
    ids_df = requested_df.select(ID).dropna()
    ids = [str(id) for (id,) in ids_df.take(_MAX_PUSHDOWN_IDS + 1)]
    if len(ids) > _MAX_PUSHDOWN_IDS:
        return df.join(ids_df, ID, "left_semi")
    return df.filter(
        " OR ".join(
            f"{ID} IN ({', '.join(batch)})" for batch in batched(ids, _IDS_PER_LIST)
        )
        or "false"
    )
