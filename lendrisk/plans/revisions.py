"""Jobs that apply the borrower update feed to the stored raw borrowers."""

from pyspark.sql import DataFrame, SparkSession

from lendrisk.functions.borrower import has_valid_key
from lendrisk.functions.numbers import utc_month
from lendrisk.operators.drift import population_stability_index
from lendrisk.operators.records import (
    UPDATE_ORDER,
    to_merged_schema,
    find_key_violations,
    merge_updates,
    nan_to_null,
    latest_per_key,
)
from lendrisk.runtime import run_in_parallel
from lendrisk.schemas import ATTRIBUTES, JOIN_KEY, TRAIN
from lendrisk.sources.store import Store
from lendrisk.sources.tables import (
    BORROWER_UPDATES,
    load_raw_borrowers,
    raw_fingerprint,
)

APPENDED_BORROWERS = "appended_borrowers"
MERGED_BORROWERS = "merged_borrowers"
KEY_VIOLATIONS = "quarantine/key_violations"
INVALID_UPDATES = "quarantine/invalid_updates"


def check_key_constraints(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Try to append the update feed to the raw borrowers and return any key constraint violations.

    The appended table is overwritten only if there are no violations.
    """
    store = Store.open(spark, output_dir)
    raw = load_raw_borrowers(spark, data_dir)
    appended = raw.unionByName(
        nan_to_null(BORROWER_UPDATES.read(spark, data_dir)).select(*raw.columns)
    )
    violations = store.write(KEY_VIOLATIONS, find_key_violations(appended))
    if violations.isEmpty():
        store.write(APPENDED_BORROWERS, appended)
    return violations


def upsert_borrowers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each borrower's latest update into the stored raw borrowers and quarantine rows with invalid keys.

    The first merge starts from the two borrower files and later merges start from the stored table, so the
    feed can be incremental. If the raw files change, previously merged updates are reapplied to them.
    Invalid updates accumulate in the quarantine table across runs, deduplicated by ``update_id``.
    """
    store = Store.open(spark, output_dir).derived_from(raw_fingerprint(spark, data_dir))
    updates = BORROWER_UPDATES.read(spark, data_dir)
    base = to_merged_schema(load_raw_borrowers(spark, data_dir))
    valid_updates = nan_to_null(updates.filter(has_valid_key()))
    if store.is_done(MERGED_BORROWERS):
        base = store.read(MERGED_BORROWERS, base.schema)
    elif store.exists(MERGED_BORROWERS):
        previous_updates = store.read(MERGED_BORROWERS, base.schema).filter(
            "update_id IS NOT NULL"
        )
        valid_updates = valid_updates.unionByName(
            previous_updates, allowMissingColumns=True
        )
    invalid_updates = updates.filter(~has_valid_key()).unionByName(
        store.read_or_empty(INVALID_UPDATES, updates.schema)
    )
    merged, _ = run_in_parallel(
        spark,
        lambda: store.write(MERGED_BORROWERS, merge_updates(base, valid_updates)),
        lambda: store.write(
            INVALID_UPDATES, invalid_updates.dropDuplicates(["update_id"])
        ),
    )
    return merged


def monitor_input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute drift (PSI) per UTC month for each raw attribute in the update feed, relative to the training file.

    Only each borrower's latest update in each month is counted.
    """
    updates = nan_to_null(
        BORROWER_UPDATES.read(spark, data_dir).filter(has_valid_key())
    )
    with_month = updates.select(
        *JOIN_KEY,
        *UPDATE_ORDER,
        *ATTRIBUTES,
        utc_month("updated_at").alias("month_start")
    )
    monthly = latest_per_key(with_month, [*JOIN_KEY, "month_start"], UPDATE_ORDER)
    return population_stability_index(
        load_raw_borrowers(spark, data_dir, TRAIN), monthly, ATTRIBUTES, "month_start"
    )
