"""Tests for jobs that read staged data instead of raw files, and for stages stored at fixed paths."""

import csv

import pytest
from lendrisk.operators.records import KeyViolationError
from lendrisk.plans import modelling, preparation, preparation_sql
from lendrisk.schemas import KEY
from lendrisk.settings import Training
from lendrisk.sources.store import Store
from tests.support import assert_matches_sql, column, rows

SMALL_TRAINING_CONFIG = Training(trees=3)


@pytest.fixture(scope="module")
def modelled(spark, awkward_tables, tmp_path_factory):
    """Return a store populated by running preparation on the raw files, then training without access to them."""
    store = Store.open(spark, tmp_path_factory.mktemp("modelled"))
    preparation.prepare_borrowers(spark, awkward_tables, store.root)
    modelling.train_and_score(
        spark,
        tmp_path_factory.mktemp("archived"),
        store.root,
        training=SMALL_TRAINING_CONFIG,
    )
    return store


def read_csv_rows(csv_dir):
    return [
        row
        for file in sorted(csv_dir.glob("*.csv"))
        for row in csv.DictReader(file.read_text().splitlines())
    ]


@pytest.mark.parametrize(
    "stage", ["", "borrowers", "cleaned_stage", "cleaned_stage/v000001"]
)
def test_sql_runs_on_cleaned_stage_loaded_from_any_supported_path(
    spark, modelled, awkward_tables, tmp_path, stage
):
    preparation.load_cleaned_stage(spark, modelled.path(stage), tmp_path)
    borrowers_df = preparation.run_user_sql(
        spark, tmp_path, tmp_path, "SELECT * FROM borrowers"
    )
    assert_matches_sql(borrowers_df, preparation_sql.PREPARED_BORROWERS, awkward_tables)


def test_rejects_stage_with_missing_column_or_duplicate_key(spark, modelled, tmp_path):
    borrowers_df = modelled.read(preparation.BORROWERS)
    borrowers_df.drop("age").write.parquet(f"{tmp_path}/narrow")
    borrowers_df.union(borrowers_df.limit(1)).write.parquet(f"{tmp_path}/repeated")
    with pytest.raises(ValueError, match="lacks the columns"):
        preparation.load_cleaned_stage(spark, f"{tmp_path}/narrow", f"{tmp_path}/out")
    with pytest.raises(KeyViolationError):
        preparation.load_cleaned_stage(spark, f"{tmp_path}/repeated", f"{tmp_path}/out")
