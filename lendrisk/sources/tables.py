"""Input tables in a data directory. Each is stored as ``<name>.parquet``, either a single file or a directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lendrisk import schemas
from lendrisk.operators.records import union_sources
from lendrisk.sources import csv_files, filesystem
from lendrisk.sources.store import Store

# Name of the output that the modelling job writes scored borrowers to.
SCORED_BORROWERS = "scored_borrowers"
_MIN_REPARTITION_BYTES = 2**20
_BYTES_PER_TASK = 128 * 2**20


@dataclass(frozen=True)
class Table:
    name: str
    schema: StructType

    def path(self, spark: SparkSession, data_dir: str) -> str:
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return spark.read.schema(self.schema).parquet(self.path(spark, data_dir))

    def read_spread(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table for expensive per-row work, repartitioning if a few small files would leave cores idle."""
        num_cores = spark.sparkContext.defaultParallelism
        num_files, num_bytes = filesystem.get_disk_usage(
            spark, self.path(spark, data_dir)
        )
        df = self.read(spark, data_dir)
        needs_repartition = (
            num_files < num_cores
            and _MIN_REPARTITION_BYTES < num_bytes < num_cores * _BYTES_PER_TASK
        )
        return df.repartition(num_cores) if needs_repartition else df

    def read_stream(
        self, spark: SparkSession, data_dir: str, files_per_batch: int
    ) -> DataFrame:
        path = self.path(spark, data_dir)
        if filesystem.is_file(spark, path):
            # The streaming file source requires a directory or a glob, so match a single file with a glob.
            path = f"{data_dir}/{{{self.name}.parquet}}"
        return (
            spark.readStream.schema(self.schema)
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(path)
        )


class BorrowerFile(Table):
    """A raw borrower table, which may also be provided as ``<name>.csv`` with the supplier's headers."""

    def path(self, spark: SparkSession, data_dir: str) -> str:
        parquet = super().path(spark, data_dir)
        csv = f"{data_dir}/{self.name}.csv"
        return (
            csv
            if not filesystem.exists(spark, parquet) and filesystem.exists(spark, csv)
            else parquet
        )

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        path = self.path(spark, data_dir)
        if path.endswith(".csv"):
            return csv_files.read_raw_borrowers(spark, path)
        return spark.read.schema(self.schema).parquet(path)


class Portfolio(Table):
    """The scored portfolio, read from either a data directory or the modelling job's output directory."""

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        store = Store.open(spark, data_dir)
        if filesystem.exists(spark, self.path(spark, data_dir)) or not store.exists(
            SCORED_BORROWERS
        ):
            return super().read(spark, data_dir)
        return store.read(SCORED_BORROWERS, schemas.SCORED).select(*self.schema.names)


CREDIT_TRAIN = BorrowerFile("credit_train", schemas.RAW)
CREDIT_TEST = BorrowerFile("credit_test", schemas.RAW)
INTAKE_LINES = Table("intake_lines", schemas.INTAKE_LINES)
BORROWER_UPDATES = Table("borrower_updates", schemas.BORROWER_UPDATES)
SCORED_BOOK = Portfolio("scored_book", schemas.SCORED_PORTFOLIO)
SCORE_LOG = Table("score_log", schemas.SCORE_LOG)
OUTREACH_OPTIONS = Table("outreach_options", schemas.OUTREACH_OPTIONS)

_BORROWER_FILES = {schemas.TRAIN: CREDIT_TRAIN, schemas.TEST: CREDIT_TEST}


def load_raw_borrowers(
    spark: SparkSession, data_dir: str, *sources: str, spread: bool = False
) -> DataFrame:
    """Load raw borrowers from ``sources`` (both by default), tagged by source and with NaN replaced by null."""
    read = BorrowerFile.read_spread if spread else BorrowerFile.read
    return union_sources(
        {
            name: read(_BORROWER_FILES[name], spark, data_dir)
            for name in sources or schemas.SOURCES
        }
    )


def raw_paths(spark: SparkSession, data_dir: str) -> list[str]:
    return [table.path(spark, data_dir) for table in _BORROWER_FILES.values()]


def has_raw_files(spark: SparkSession, data_dir: str) -> bool:
    return any(filesystem.exists(spark, path) for path in raw_paths(spark, data_dir))


def raw_fingerprint(spark: SparkSession, data_dir: str) -> str:
    """Return a fingerprint that changes whenever either raw borrower file changes."""
    return filesystem.fingerprint(spark, raw_paths(spark, data_dir))
