"""Run a job's streaming queries, each with its own checkpoint in the job's output directory.

Late and redelivered events can arrive with unbounded delay, so no query uses a watermark, which would drop rows.
State therefore grows with the number of keys and is kept on disk in RocksDB rather than on the executor heap.
"""

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from lendrisk.sources.store import Store
from lendrisk.sources.tables import Table

_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_QUERY_START_LOCK = threading.Lock()
_POLL_SECONDS = 1


@dataclass(frozen=True)
class TriggerConfig:
    """Micro-batch size and trigger interval for a streaming job.

    With an ``interval``, such as ``"1 minute"``, the job runs indefinitely. Without one, it processes the
    available files and returns.
    """

    files_per_batch: int = 1000
    interval: str = ""


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for queries started in this block, unless the session is configured otherwise."""
    with _QUERY_START_LOCK:
        missing_conf = {
            key: value
            for key, value in _ROCKSDB_STATE_CONF.items()
            if spark.conf.get(key, None) is None
        }
        for key, value in missing_conf.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key in missing_conf:
                spark.conf.unset(key)


class StreamJob:
    """Registers a job's sinks and runs them concurrently. Outputs are written under ``<output_dir>/<name>``."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        data_dir: str,
        output_dir: str | None,
        trigger: TriggerConfig,
    ) -> None:
        self.store = Store.open(spark, Store.open(spark, output_dir).path(name))
        self._data_dir, self._pace = data_dir, trigger
        self._writers: list[DataStreamWriter] = []

    def read(self, table: Table) -> DataFrame:
        return table.read_stream(
            self.store.spark, self._data_dir, self._pace.files_per_batch
        )

    def append(self, name: str, df: DataFrame) -> Callable[[], DataFrame]:
        """Register an exactly-once Parquet append sink. Returns a function that reads the table."""
        path = self.store.path(name)
        self._add(name, df.writeStream.format("parquet").option("path", path))
        return lambda: self.store.spark.read.schema(df.schema).parquet(path)

    def each_batch(
        self,
        name: str,
        df: DataFrame,
        mode: str,
        handler: Callable[[DataFrame, int], object],
    ) -> None:
        """Register a ``foreachBatch`` sink. ``handler`` must be idempotent, as a restart may replay the last batch."""
        self._add(name, df.writeStream.outputMode(mode).foreachBatch(handler))

    def keep_report(
        self, name: str, aggregate_df: DataFrame
    ) -> Callable[[], DataFrame]:
        """Overwrite a small report after every micro-batch. Returns a function that reads the report."""
        self.each_batch(
            name,
            aggregate_df,
            "complete",
            lambda report_df, _: self.store.write(name, report_df),
        )
        return lambda: self.store.read_or_empty(name, aggregate_df.schema)

    def run(self) -> None:
        """Start all queries and await termination. If one fails, stop the others and raise its error."""
        queries: list[StreamingQuery] = []
        try:
            with _use_rocksdb_state_store(self.store.spark):
                for writer in self._writers:
                    queries.append(writer.start())
            active_queries = queries
            while active_queries:
                active_queries = [
                    query
                    for query in active_queries
                    if not query.awaitTermination(_POLL_SECONDS)
                ]
        finally:
            for query in queries:
                query.stop()

    def _add(self, name: str, writer: DataStreamWriter) -> None:
        trigger_kwargs = (
            {"processingTime": self._pace.interval}
            if self._pace.interval
            else {"availableNow": True}
        )
        checkpoint_dir = self.store.path(f"progress/{name}")
        self._writers.append(
            writer.option("checkpointLocation", checkpoint_dir).trigger(
                **trigger_kwargs
            )
        )
