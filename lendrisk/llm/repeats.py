"""Row numbering within duplicate keys that scales to heavily skewed data."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from lendrisk.llm.frames import broadcast_if_small, stored
from lendrisk.operators.ordering import running_totals


def number_duplicates(df: DataFrame, key: str, key_counts: DataFrame) -> DataFrame:
    """Add ``repeat``, a zero-based row number within each key of the materialized ``key_counts`` (key, ``n_rows``).

    Matching rows are materialized and numbered across range partitions, so no single task has to process a whole key.
    They are ordered by content hash, so reruns differ only in the order of identical rows. Rows with other keys get 0.
    """
    zero = lit(0).cast("long")
    if key_counts.isEmpty():
        return df.withColumn("repeat", zero)
    ends = running_totals(
        key_counts.select(key, "n_rows"), [key], {"end": col("n_rows")}
    )
    starts = broadcast_if_small(
        stored(ends.select(key, (col("end") - col("n_rows") + 1).alias("first_place")))
    )
    tiebreakers = {
        "content": xxhash64(struct(*df.columns).cast("string")),
        "serial": monotonically_increasing_id(),
    }
    duplicates = stored(df.join(starts, key).withColumns(tiebreakers))
    ranked = running_totals(
        duplicates, ["first_place", *tiebreakers], {"place": lit(1)}
    )
    numbered = ranked.select(
        *df.columns, (col("place") - col("first_place")).alias("repeat")
    )
    return numbered.unionByName(
        df.join(starts, key, "left_anti").withColumn("repeat", zero)
    )
