"""Tests for batch job side effects: persisting outputs, rejecting invalid input and skipping completed work."""

import csv
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from lendrisk import schemas
from lendrisk.operators import intake
from lendrisk.operators.records import KeyViolationError
from lendrisk.operators.tiers import TierCuts
from lendrisk.plans import (
    cleaning,
    cleaning_sql,
    deliveries_sql,
    exploration,
    exploration_sql,
    preparation,
    preparation_sql,
    revisions,
    revisions_sql,
    tiering,
    tiering_sql,
)
from lendrisk.settings import CleaningRules
from lendrisk.sources.csv_files import read_raw_borrowers
from lendrisk.sources.store import Store
from lendrisk.sources.tables import INTAKE_LINES
from tests import samples
from tests.samples import START_TIME, make_borrower
from tests.support import assert_matches_sql, assert_same_rows, column, rows, run_sql

REPORT_QUERIES = {
    "default_rate_overall": exploration_sql.OVERALL_DEFAULT_RATE,
    "default_rate_by_utilization": exploration_sql.DEFAULT_RATE_BY_UTILIZATION,
    "default_rate_by_delinquency": exploration_sql.DEFAULT_RATE_BY_DELINQUENCY,
    "default_rate_by_age_decade": exploration_sql.DEFAULT_RATE_BY_AGE_DECADE,
    "payment_ratio_by_status": exploration_sql.PAYMENT_RATIO_BY_STATUS,
}


@pytest.fixture
def store(spark, tmp_path):
    return Store.open(spark, tmp_path / "out")


@pytest.fixture(scope="module")
def records():
    return samples.awkward_tables(seed=7)


def update(update_id, id, days=0, **overrides):
    timestamp = START_TIME + timedelta(days=days)
    return make_borrower(
        id,
        source_flag="train",
        update_id=update_id,
        updated_at=timestamp,
        received_at=timestamp,
        **overrides,
    )


def test_preparation_and_exploration_write_reports_from_same_cleaned_stage(
    spark, awkward_tables, store
):
    preparation.prepare_borrowers(spark, awkward_tables, store.root)
    assert all(store.exists(f"reports/{name}") for name in REPORT_QUERIES)
    exploration.explore_borrowers(spark, awkward_tables, store.root)

    assert len(list(store.versions(preparation.CLEANED_STAGE))) == 1
    stage_df = store.read_csv(preparation.CLEANED_STAGE, schemas.BORROWERS)
    assert_matches_sql(stage_df, preparation_sql.PREPARED_BORROWERS, awkward_tables)
    reports = REPORT_QUERIES | {
        "load_audit": preparation_sql.LOAD_AUDIT,
        "cleaning_audit": cleaning_sql.CLEANING_AUDIT,
        "feature_summary": exploration_sql.FEATURE_SUMMARY,
        "class_balance": exploration_sql.CLASS_BALANCE,
        "missingness": cleaning_sql.MISSING_VALUES,
        "ratio_density": exploration_sql.RATIO_DENSITY,
        "delinquency_histogram": exploration_sql.DELINQUENCY_HISTOGRAM,
        "utilization_crosstab": exploration_sql.UTILIZATION_CROSSTAB,
        "correlation_matrix": exploration_sql.CORRELATION_MATRIX,
        "target_correlation": exploration_sql.TARGET_CORRELATION,
    }
    for name, sql in reports.items():
        assert_matches_sql(store.read(f"reports/{name}"), sql, awkward_tables)


def test_accepts_csv_borrower_files(spark, awkward_tables, records, store, tmp_path):
    layouts = {
        "credit_train": (schemas.RAW.names, "NA"),
        "credit_test": (["id", "Extra", *schemas.RECORD.names[::-1]], ""),
    }
    for name, layout in layouts.items():
        (tmp_path / f"{name}.csv").write_text(
            "\n".join(samples.to_csv_lines(records[name], *layout))
        )
    borrowers_df = preparation.prepare_borrowers(spark, tmp_path, store.root)
    assert_matches_sql(borrowers_df, preparation_sql.PREPARED_BORROWERS, awkward_tables)
    assert_matches_sql(
        cleaning.cleaning_audit(spark, tmp_path),
        cleaning_sql.CLEANING_AUDIT,
        awkward_tables,
    )


@pytest.mark.parametrize(
    "second_file",
    ["Id,DebtRatio,age\n2,7,30", "Id,age,DebtRatio\n2,old,7", "Id,age,DebtRatio\n2,30"],
)
def test_raw_csv_read_fails_on_header_mismatch_or_malformed_row(
    spark, tmp_path, second_file
):
    # The malformed input is synthetic.
    (tmp_path / "a.csv").write_text("Id,age,DebtRatio\n1,40,\n")
    valid_df = read_raw_borrowers(spark, str(tmp_path))
    assert rows(valid_df, "id", "age", "debt_ratio", "monthly_income") == [
        (1, 40, None, None)
    ]
    (tmp_path / "b.csv").write_text(second_file)
    with pytest.raises(Exception, match="MALFORMED"):
        read_raw_borrowers(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("bad_id", [None, 1], ids=["null id", "repeated id"])
def test_load_with_invalid_key_fails_and_preserves_existing_table(
    spark, store, tmp_path, bad_id
):
    valid_tables = {
        "credit_train": [make_borrower(1), make_borrower(2)],
        "credit_test": [make_borrower(1)],
    }
    invalid_tables = valid_tables | {
        "credit_test": [make_borrower(1), make_borrower(bad_id)]
    }
    preparation.build_borrowers(
        store, samples.write_tables(tmp_path / "good", valid_tables)
    )
    with pytest.raises(KeyViolationError):
        preparation.prepare_borrowers(
            spark, samples.write_tables(tmp_path / "bad", invalid_tables), store.root
        )
    assert sorted(rows(store.read(preparation.BORROWERS), *schemas.KEY)) == [
        ("test", 1),
        ("train", 1),
        ("train", 2),
    ]


def test_cleaned_stage_is_rebuilt_when_inputs_or_rules_change(spark, store, tmp_path):
    def query_debt_ratios(rules=CleaningRules()):
        statement = "SELECT debt_ratio FROM borrowers ORDER BY debt_ratio"
        return column(
            preparation.run_user_sql(
                spark, tmp_path / "data", store.root, statement, rules
            ),
            "debt_ratio",
        )

    samples.write_tables(
        tmp_path / "data",
        {"credit_train": [make_borrower(1, debt_ratio=1.0)], "credit_test": []},
    )
    assert query_debt_ratios() == [1]
    samples.write_tables(
        tmp_path / "data", {"credit_test": [make_borrower(1, debt_ratio=101.0)]}
    )
    assert query_debt_ratios() == [1, 100]
    assert query_debt_ratios(CleaningRules(cap_quantile=0.5)) == [1, 51]


def test_cleaning_with_stored_statistics_does_not_require_training_file(
    spark, awkward_tables, records, store, tmp_path
):
    cleaning.clean_with_train_statistics(spark, awkward_tables, store.root)
    test_only_dir = samples.write_tables(
        tmp_path / "new", {"credit_test": records["credit_test"]}
    )
    cleaned_df = cleaning.clean_with_stored_statistics(spark, test_only_dir, store.root)
    assert_matches_sql(
        cleaned_df, cleaning_sql.CLEANED_WITH_TRAIN_STATISTICS, awkward_tables
    )


def test_parse_lines_matches_sql_without_header_broadcast(spark, awkward_tables):
    parsed_df = intake.parse_lines(
        INTAKE_LINES.read(spark, awkward_tables), broadcast_files=0
    )
    assert_matches_sql(
        intake.select_valid_lines(parsed_df), deliveries_sql.TYPED_LINES, awkward_tables
    )
    assert_matches_sql(
        intake.select_rejected_lines(parsed_df),
        deliveries_sql.BAD_LINES,
        awkward_tables,
    )


def test_append_is_rejected_on_any_key_violation(spark, store, tmp_path):
    tables = {"credit_train": [make_borrower(1)], "credit_test": [make_borrower(1)]}
    valid_dir = samples.write_tables(
        tmp_path / "clean", tables | {"borrower_updates": [update(1, 2)]}
    )
    conflict_dir = samples.write_tables(
        tmp_path / "clashing",
        tables | {"borrower_updates": [update(1, 1), update(2, 9)]},
    )
    assert rows(revisions.check_key_constraints(spark, valid_dir, store.root)) == []
    assert rows(revisions.check_key_constraints(spark, conflict_dir, store.root)) == [
        ("train", 1, "duplicate_key", 2)
    ]
    assert sorted(column(store.read(revisions.APPENDED_BORROWERS), "id")) == [1, 1, 2]


def test_incremental_upserts_persist_across_mtime_and_package_version_changes(
    spark, awkward_tables, records, store, tmp_path, monkeypatch
):
    data_dir = samples.write_tables(tmp_path / "data", records)
    updates = records["borrower_updates"]

    def upsert_batch(batch):
        samples.write_tables(tmp_path / "data", {"borrower_updates": batch})
        return revisions.upsert_borrowers(spark, data_dir, store.root)

    upsert_batch(updates[180:])
    upsert_batch(updates[:60])
    Path(data_dir, "credit_train.parquet").touch()
    upsert_batch(updates[40:120])
    monkeypatch.setattr("lendrisk.sources.store.__version__", "next")
    assert_matches_sql(
        upsert_batch(updates[100:180]), revisions_sql.MERGED_BORROWERS, awkward_tables
    )
    invalid_ids = {
        row["update_id"]
        for row in updates
        if row["id"] is None or row["source_flag"] not in schemas.SOURCES
    }
    assert sorted(column(store.read(revisions.INVALID_UPDATES), "update_id")) == sorted(
        invalid_ids
    )


def test_incremental_score_merge_quarantines_unknown_borrowers(
    spark, awkward_tables, records, store, tmp_path
):
    score_log = records["score_log"]
    for batch in (score_log[700:], score_log[:700], score_log[600:800]):
        data_dir = samples.write_tables(
            tmp_path / "data",
            {"scored_book": records["scored_book"], "score_log": batch},
        )
        tiering.merge_latest_scores(spark, data_dir, store.root)
    assert_matches_sql(
        store.read(tiering.MERGED_SCORES), tiering_sql.MERGED_SCORES, awkward_tables
    )
    unmatched_sql = """SELECT DISTINCT source_flag, id FROM score_log ANTI JOIN scored_book USING (source_flag, id)
                   WHERE model_name = 'main' AND default_proba IS NOT NULL"""
    assert run_sql(unmatched_sql, awkward_tables).num_rows > 0
    assert_matches_sql(
        store.read(tiering.UNKNOWN_BORROWERS).select(*schemas.KEY),
        unmatched_sql,
        awkward_tables,
    )


def test_stored_cutoffs_reproduce_tiers(spark, awkward_tables, store):
    tiered_df = tiering.risk_tiers(spark, awkward_tables, store.root)
    assert_same_rows(
        rows(TierCuts(**store.read_json(tiering.TIER_CUTS)).assign(tiered_df)),
        rows(tiered_df),
    )
