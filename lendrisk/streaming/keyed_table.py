"""A merge-on-read table with one row per key, supporting streaming upserts without a rewrite per micro-batch.

Each table version is a full snapshot. Micro-batches are appended to a separate changelog, which is compacted
into a new version when it grows large relative to the table, and when the job ends.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import LongType, StructField, StructType

from lendrisk.operators.joins import filter_by_ids
from lendrisk.operators.records import latest_per_key
from lendrisk.schemas import ID
from lendrisk.sources import filesystem
from lendrisk.sources.store import Store

_BATCH_COLUMN = "_batch"


@dataclass(frozen=True)
class KeyedTable:
    """A table upserted by ``keys``. The keys include the borrower id, by which the data files are sorted."""

    store: Store
    name: str
    schema: StructType
    keys: Sequence[str]
    max_pending_share: float = 0.25
    max_pending_files: int = 1000

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Read the table with pending changes applied, optionally filtered to the ids in ``only``."""
        df = self.store.read_or_empty(self.name, self.schema)
        if self._has_pending():
            reader = self.store.spark.read.schema(
                StructType([*self.schema, StructField(_BATCH_COLUMN, LongType())])
            )
            changes_df = latest_per_key(
                reader.parquet(self._log()), self.keys, [_BATCH_COLUMN]
            ).drop(_BATCH_COLUMN)
            df = df.join(changes_df, list(self.keys), "left_anti").unionByName(
                changes_df
            )
        return (df if only is None else filter_by_ids(df, only)).select(
            *self.schema.names
        )

    def upsert(self, changes_df: DataFrame, batch_id: int) -> None:
        """Upsert ``changes_df``, which must have one row per key. Replaying a batch is idempotent."""
        if not self.store.exists(self.name):
            self.store.write(self.name, changes_df.sortWithinPartitions(ID))
            return
        changes_df.withColumn(_BATCH_COLUMN, lit(batch_id).cast("long")).write.parquet(
            self._log(), mode="append"
        )
        log_files, log_bytes = filesystem.get_disk_usage(self.store.spark, self._log())
        table_files, table_bytes = filesystem.get_disk_usage(
            self.store.spark, self.store.current(self.name)
        )
        if log_bytes > self.max_pending_share * table_bytes or log_files > max(
            self.max_pending_files, table_files
        ):
            self.settle()

    def settle(self) -> DataFrame:
        """Compact any pending changes into a new version and return the current snapshot."""
        if self._has_pending():
            return self.store.write(self.name, self.read().sortWithinPartitions(ID))
        return self.read()

    def _log(self) -> str:
        """Return the current version's changelog directory. Each new version starts with an empty changelog."""
        return self.store.path(
            f"pending/{self.name}/{self.store.current(self.name).rpartition('/')[2]}"
        )

    def _has_pending(self) -> bool:
        return self.store.exists(self.name) and filesystem.exists(
            self.store.spark, self._log()
        )
