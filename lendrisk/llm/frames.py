"""DataFrame helpers shared by the corpus operators: intermediate tables, row identity and size-aware joins."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    lit,
    lower,
    nullif,
    regexp_extract,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from lendrisk.operators.joins import BROADCAST_ROWS, salted_join
from lendrisk.runtime import get_shared_dir
from lendrisk.sources.filesystem import working_folder


@dataclass(frozen=True)
class ScratchDir:
    """A directory for intermediate tables, on storage that survives executor loss."""

    folder: str

    def save(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to Parquet and read it back to truncate its lineage."""
        path = f"{self.folder}/{uuid4().hex}"
        df.write.parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[ScratchDir]:
    """Yield a temporary directory for tables that are needed only within the ``with`` block."""
    with working_folder(spark, get_shared_dir(spark)) as temp_dir:
        yield ScratchDir(temp_dir)


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared directory. The files are retained because a returned DataFrame will read them."""
    return ScratchDir(f"{get_shared_dir(df.sparkSession)}/corpus").save(df)


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Count a narrow, materialized table and add a broadcast hint if it is small. Larger tables are shuffled."""
    return broadcast(table) if table.count() <= BROADCAST_ROWS else table


def join_summary(
    df: DataFrame, summary: DataFrame, key: str, spread_by: str, max_rows: int
) -> DataFrame:
    """Left-join a summary of at most ``max_rows`` rows, using a broadcast join if small and a salted join otherwise."""
    if max_rows <= BROADCAST_ROWS:
        return df.join(broadcast(summary), key, "left")
    return salted_join(df, summary, [key], spread_by)


def identity(docs: DataFrame) -> Column:
    """Build a join key that distinguishes documents even with null or duplicate ids. It sorts by id, nulls last."""
    return struct(
        docs["doc_id"].isNull().alias("anonymous"),
        docs["doc_id"].alias("doc_id"),
        xxhash64(docs["text"]).alias("text_hash"),
    )


def filter_by_identity(
    docs: DataFrame, identities: DataFrame, *, keep: bool
) -> DataFrame:
    """Keep or drop the rows of ``docs`` whose key is in the ``identity`` column of the materialized ``identities``."""
    keys = broadcast_if_small(identities.select("identity"))
    return docs.join(
        keys, identity(docs) == keys["identity"], "left_semi" if keep else "left_anti"
    )


def hash_partition_id(key: Column | str, n_partitions: Column | int) -> Column:
    """Map ``key`` to a deterministic partition id in [0, ``n_partitions``). Each partition is a range of hashes."""
    return shiftright(shiftrightunsigned(xxhash64(key), 33) * n_partitions, 31)


def extract_host(url: Column | str) -> Column:
    """Return the lowercase host of a URL without user info, port or a leading ``www.``, or null if there is none."""
    host_pattern = (
        r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?(?:www\.)?(\[[^\]]*\]|[^/?#:\s]*)"
    )
    return nullif(regexp_extract(lower(url), host_pattern, 1), lit(""))
