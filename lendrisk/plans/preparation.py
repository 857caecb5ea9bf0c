"""Jobs that build the typed borrowers table from the two raw borrower files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lendrisk import schemas
from lendrisk.operators import cleaning, default_rates, profiling
from lendrisk.operators.cleaning import CleaningStatistics
from lendrisk.operators.records import load_counts, nan_to_null, require_valid_keys
from lendrisk.operators.tallies import shared_tally
from lendrisk.runtime import run_in_parallel, memoize
from lendrisk.settings import CleaningRules
from lendrisk.sources import filesystem
from lendrisk.sources.stages import locate_stage, read_stage
from lendrisk.sources.store import Store
from lendrisk.sources.tables import (
    has_raw_files,
    load_raw_borrowers,
    raw_fingerprint,
    raw_paths,
)

TYPED_RAW = "typed_raw"
COMBINED_STAGE = "combined_stage"
CLEANED_STAGE = "cleaned_stage"
CLEANING_STATISTICS = "cleaning_statistics"
BORROWERS = "borrowers"

# Default-rate reports shared by preparation and exploration, computed from pre-aggregated borrower counts.
RATE_REPORTS = {
    "default_rate_overall": default_rates.default_rate,
    "default_rate_by_utilization": default_rates.by_utilization,
    "default_rate_by_delinquency": default_rates.by_delinquency,
    "default_rate_by_age_decade": default_rates.by_age_decade,
}

DEFAULTS_BY_HOUSEHOLD = """
SELECT num_dependents, num_real_estate_loans > 0 AS owns_property, count(*) AS borrower_count,
       avg(serious_dlq_2yrs) AS default_rate, avg(monthly_income) AS mean_income
FROM borrowers
WHERE source_flag = 'train'
GROUP BY num_dependents, num_real_estate_loans > 0
"""


def load_statistics(
    store: Store, name: str = CLEANING_STATISTICS
) -> CleaningStatistics:
    return CleaningStatistics.from_json(store.read_json(name))


def typed_raw(store: Store, data_dir: str, spread: bool = False) -> DataFrame:
    """Load the raw borrowers for repeated scans. CSV input is parsed once and materialized in ``store``."""
    if not any(path.endswith(".csv") for path in raw_paths(store.spark, data_dir)):
        return load_raw_borrowers(store.spark, data_dir, spread=spread)
    if not store.is_done(TYPED_RAW):
        store.write(TYPED_RAW, load_raw_borrowers(store.spark, data_dir))
    return store.read(TYPED_RAW, schemas.COMBINED)


def build_borrowers(
    store: Store, data_dir: str, rules: CleaningRules = CleaningRules()
) -> tuple[DataFrame, Store]:
    """Build or refresh the borrowers table and return it with its signed store.

    A step is skipped if its output is complete and was built from the same files and rules. The table is
    validated after it is written and before it is published, so invalid keys never replace a valid table.
    If ``data_dir`` has no raw files, an existing table is returned as is, regardless of ``rules``.
    """
    if store.exists(BORROWERS) and not has_raw_files(store.spark, data_dir):
        return store.read(BORROWERS, schemas.BORROWERS), store.signed(
            store.signature_of(BORROWERS)
        )
    signed_store = store.derived_from(raw_fingerprint(store.spark, data_dir), rules)
    if not signed_store.is_done(CLEANING_STATISTICS):
        signed_store.write_json(
            CLEANING_STATISTICS,
            cleaning.fit_cleaning_statistics(
                typed_raw(signed_store, data_dir), rules
            ).to_json(),
        )
    if not signed_store.is_done(BORROWERS):
        signed_store.write(
            BORROWERS,
            _load_or_compute_cleaned(signed_store, data_dir),
            partition_by=[schemas.SOURCE],
            check=require_valid_keys,
        )
    return signed_store.read(BORROWERS, schemas.BORROWERS), signed_store


def load_borrower_statistics(store: Store) -> CleaningStatistics | None:
    """Load the statistics used to clean the stored borrowers, or return ``None`` if they were cleaned elsewhere."""
    if store.exists(CLEANING_STATISTICS) and store.signature_of(
        CLEANING_STATISTICS
    ) == store.signature_of(BORROWERS):
        return load_statistics(store)
    return None


def _load_or_compute_cleaned(store: Store, data_dir: str) -> DataFrame:
    """Read the cleaned stage if a previous run completed it; otherwise compute it from the raw files."""
    if store.is_done(CLEANED_STAGE):
        return store.read_csv(CLEANED_STAGE, schemas.BORROWERS)
    return cleaning.prepare(
        typed_raw(store, data_dir, spread=True), load_statistics(store)
    )


def prepare_borrowers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: CleaningRules = CleaningRules(),
) -> DataFrame:
    """Combine and clean both borrower files, derive the risk features and load the borrowers table.

    The files may be Parquet or CSV with a header. The job also writes the cleaned stage as CSV, the
    cleaning statistics, the load and cleaning audits, and the standard default-rate reports.
    Raises ``KeyViolationError`` if a borrower has a null id or a duplicate key.
    """
    borrowers, signed_store = build_borrowers(
        Store.open(spark, output_dir), data_dir, rules
    )
    get_quantiles = memoize(lambda: profiling.feature_quantiles(borrowers))
    with shared_tally(borrowers) as counts:
        reports = {
            "cleaning_audit": lambda: cleaning.audit_cleaning(
                typed_raw(signed_store, data_dir), load_statistics(signed_store)
            ),
            "feature_summary": lambda: profiling.feature_summary(
                counts, get_quantiles()
            ),
            "payment_ratio_by_status": lambda: profiling.payment_ratio_by_status(
                counts, profiling.medians_by_label(borrowers, found=get_quantiles())
            ),
            **{
                name: partial(report, counts)
                for name, report in {"load_audit": load_counts, **RATE_REPORTS}.items()
            },
        }
        run_in_parallel(
            spark,
            lambda: signed_store.write_reports(reports),
            lambda: signed_store.is_done(CLEANED_STAGE)
            or signed_store.write_csv(CLEANED_STAGE, borrowers),
        )
    return borrowers


def load_cleaned_stage(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Load a cleaned stage into the borrowers table in ``output_dir`` without cleaning it again.

    ``data_dir`` may be a Parquet table, CSV with a header, or the output directory of ``prepare_borrowers``. To run
    exploration, query or training jobs on the result, pass ``output_dir`` as both their input and output directory.
    """
    store = Store.open(spark, output_dir)
    path = locate_stage(spark, data_dir, BORROWERS, CLEANED_STAGE)
    if not (store.exists(BORROWERS) and path == store.current(BORROWERS)):
        signed_store = store.derived_from(filesystem.fingerprint(spark, [path]))
        if not signed_store.is_done(BORROWERS):
            borrowers = nan_to_null(read_stage(spark, path, schemas.BORROWERS))
            signed_store.write(
                BORROWERS, borrowers, check=partial(require_valid_keys, any_source=True)
            )
    return store.read(BORROWERS, schemas.BORROWERS)


def combine_sources(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Union the labelled and unlabelled borrowers, tagged by source, and write them to a lossless CSV stage."""
    return Store.open(spark, output_dir).write_csv(
        COMBINED_STAGE, load_raw_borrowers(spark, data_dir, spread=True)
    )


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in both borrower files for load reconciliation."""
    return load_counts(load_raw_borrowers(spark, data_dir))


def run_user_sql(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    statement: str = DEFAULTS_BY_HOUSEHOLD,
    rules: CleaningRules = CleaningRules(),
) -> DataFrame:
    """Run a Spark SQL statement against the stored table, registered as the temporary view ``borrowers``.

    The table is built first unless it already exists in ``output_dir``. The default statement computes default
    rates by household size and property ownership. Note that ``/`` never truncates in Spark; use ``div`` for that.
    """
    borrowers, _ = build_borrowers(Store.open(spark, output_dir), data_dir, rules)
    borrowers.createOrReplaceTempView(BORROWERS)
    return spark.sql(statement)
