"""Tests for the classifiers and modelling jobs. The boosted trees are trained once at their full default size."""

from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from lendrisk.models.features import Preprocessing, fit_scaler
from lendrisk.plans import modelling, modelling_sql
from lendrisk.plans.preparation import CLEANED_STAGE
from lendrisk.runtime import create_small_df
from lendrisk.schemas import LABEL, MODEL_FEATURES, SCORE, TIER
from lendrisk.settings import Training
from lendrisk.sources.store import Store
from tests import brute_force, samples
from tests.samples import make_borrower
from tests.support import assert_rows, assert_same_rows, column, rows, run_sql

SMALL_TRAINING_CONFIG = Training(trees=3)


def compute_roc_auc(df):
    return brute_force.roc_auc(*zip(*rows(df.dropna(subset=LABEL), LABEL, SCORE)))


def count_completed_versions(root):
    return Counter(
        str(marker.parent.parent.relative_to(root))
        for marker in Path(root).rglob("_COMPLETE")
    )


@pytest.mark.parametrize(
    "job",
    [modelling.train_logistic, modelling.train_boosted_trees],
    ids=lambda job: job.__name__,
)
def test_model_is_independent_of_holdout_data_and_row_order(
    spark, awkward_tables, tmp_path, job
):
    first = rows(job(spark, awkward_tables, training=SMALL_TRAINING_CONFIG))
    holdout_ids = {id for id, _, split, _ in first if split == "holdout"}
    tables = samples.awkward_tables(seed=7)
    altered = [
        row | {"num_open_credit_lines": 500} if row["id"] in holdout_ids else row
        for row in tables["credit_train"]
    ]
    data_dir = samples.write_tables(tmp_path, tables | {"credit_train": altered[::-1]})
    second = rows(job(spark, data_dir, training=SMALL_TRAINING_CONFIG))
    assert_same_rows(
        *([row for row in run if row[0] not in holdout_ids] for run in (first, second)),
        tolerance=1e-8,
    )


def test_imputation_and_scaling_match_hand_computed_values(spark):
    df = create_small_df(
        spark,
        [(x, 0.1, None) for x in (1, 2, 3, 4, None)],
        "x int, constant double, absent double",
    )
    scaler = fit_scaler(df, df.columns)
    assert scaler == Preprocessing(
        *(
            dict(zip(df.columns, row))
            for row in ([2.5, 0.1, 0], [2.5, 0.1, 0], [1, 1, 1])
        )
    )
    assert rows(scaler.apply(df, [])) == [(x, 0, 0) for x in (-1.5, -0.5, 0.5, 1.5, 0)]


def test_stored_scaler_reproduces_standardized_features(
    spark, awkward_tables, tmp_path
):
    scaled_df = modelling.standardized_features(spark, awkward_tables, tmp_path).where(
        "source_flag = 'train'"
    )
    scaler = Preprocessing(
        **Store.open(spark, tmp_path).read_json(modelling.FEATURE_SCALING)
    )
    actual = rows(
        scaler.apply(modelling.select_features(spark, awkward_tables), ["id"])
    )
    assert actual and set(actual) <= set(rows(scaled_df.drop("source_flag")))


@pytest.mark.parametrize("tables", ["medium_tables", "awkward_tables"])
def test_logistic_coefficients_minimize_penalized_loss(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    training_sql = f"""SELECT {LABEL}, scaled.* EXCLUDE (source_flag, id)
        FROM ({modelling_sql.STANDARDIZED_FEATURES}) AS scaled
        JOIN credit_train USING (id) WHERE source_flag = 'train' AND {LABEL} IS NOT NULL"""
    training_data = run_sql(training_sql, data_dir).to_pandas().to_numpy()
    coefficients = brute_force.balanced_logistic_fit(
        training_data[:, 1:], training_data[:, 0].astype(int)
    )
    expected = list(
        zip([*MODEL_FEATURES, "intercept"], coefficients, np.exp(coefficients))
    )
    assert_rows(
        rows(modelling.logistic_coefficients(spark, data_dir)), expected, tolerance=1e-3
    )


@pytest.mark.parametrize(
    ("outcome", "size", "score"), [(0, 5, 1 / 6), (1, 5, 5 / 6), (1, 1, 1 / 2)]
)
def test_scores_are_constant_when_training_split_lacks_a_class(
    spark, tmp_path, outcome, size, score
):
    train = [
        make_borrower(id, serious_dlq_2yrs=outcome, age=30 + id) for id in range(size)
    ]
    data_dir = samples.write_tables(
        tmp_path, {"credit_train": train, "credit_test": []}
    )
    assert (
        column(modelling.train_boosted_trees(spark, data_dir), SCORE) == [score] * size
    )


def test_modelling_jobs_handle_zero_or_one_defaulter(spark, tmp_path):
    train = [make_borrower(id, age=30 + id) for id in range(10)]
    no_defaulters_dir = samples.write_tables(
        tmp_path / "none", {"credit_train": train, "credit_test": []}
    )
    assert rows(modelling.logistic_coefficients(spark, no_defaulters_dir)) == []
    assert set(
        rows(modelling.train_and_score(spark, no_defaulters_dir), SCORE, TIER)
    ) == {(0.1, "High")}
    explanations = rows(
        modelling.explain_scores(spark, no_defaulters_dir),
        "base_log_odds",
        "age_effect",
        "top_reason",
    )
    assert_rows(explanations, [(-np.log(9), 0, None)] * 10)
    one_defaulter_tables = {
        "credit_train": [*train, make_borrower(10, serious_dlq_2yrs=1)],
        "credit_test": [],
    }
    assert (
        len(
            rows(
                modelling.out_of_fold_scores(
                    spark, samples.write_tables(tmp_path / "one", one_defaulter_tables)
                )
            )
        )
        == 11
    )
