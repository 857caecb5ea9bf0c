"""Small test cases with hand-computed expected results. The raw CSV lines, including malformed ones, are synthetic."""

import math
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from lendrisk.operators.correlation import correlation_matrix
from lendrisk.operators.quantiles import OrderStatistics
from lendrisk.plans import evaluation, revisions, survival, tiering
from lendrisk.runtime import create_small_df
from tests import samples
from tests.samples import START_TIME, make_borrower
from tests.support import assert_rows, assert_same_rows, rows

# Borrowers 0 to 10 have a score of id / 10, so the tier cutoffs are 0.7 (Medium) and 0.9 (High). Four borrowers default.
DEFAULTER_IDS = {2, 6, 8, 10}
SCORED_BORROWERS = [
    make_borrower(
        id,
        source_flag="train",
        default_proba=id / 10,
        serious_dlq_2yrs=int(id in DEFAULTER_IDS),
    )
    for id in range(11)
]
# (borrower id, model name, day offset, score). The list index is the score_id.
SCORING_CALLS = [
    (1, "main", 0, 0.1),
    (1, "main", 2, 0.75),
    (1, "main", 5, 0.95),
    (1, "main", 6, None),
    (2, "main", 0, 0.2),
    (2, "main", 3, 0.3),
    (6, "main", 1, 0.5),
    (6, "main", 9, 0.7),
    (9, "main", 0, 0.9),
    (9, "main", 1, 0.2),
    (1, "baseline", 0, 0.1),
    (2, "baseline", 0, 0.6),
    (6, "baseline", 0, 0.8),
    (9, "baseline", 0, 0.6),
]
RAW_CSV_LINES = [
    ",age, Debt-Ratio,MonthlyIncome\r",
    "1,40,x,NA",
    "2,40,1",
    "x,40,1,5",
    "3,4.5,1,five",
    "",
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    score_log = [
        dict(
            score_id=score_id,
            source_flag="train",
            id=id,
            model_name=model,
            default_proba=score,
        )
        | dict.fromkeys(("scored_at", "received_at"), START_TIME + timedelta(days=day))
        for score_id, (id, model, day, score) in enumerate(SCORING_CALLS)
    ]
    lines = [
        dict(file_id=1, line_no=line_no, line_text=text)
        for line_no, text in enumerate(RAW_CSV_LINES, 1)
    ]
    lines = [
        line | {"source_flag": "test"}
        for line in (*lines, dict(file_id=2, line_no=2, line_text="7,50,1,5"))
    ]
    tables = {
        "scored_book": SCORED_BORROWERS,
        "score_log": score_log[::-1] + score_log[:3],
        "intake_lines": lines,
    }
    return samples.write_tables(tmp_path_factory.mktemp("by_hand"), tables)


def test_outreach_triggers(spark, data_dir):
    triggers = rows(
        tiering.outreach_triggers(spark, data_dir),
        "score_id",
        "previous_tier",
        "risk_tier",
    )
    assert sorted(triggers) == [
        (1, "Low", "Medium"),
        (2, "Medium", "High"),
        (7, "Low", "Medium"),
        (8, None, "High"),
    ]


def test_tier_migration(spark, data_dir):
    from_low = [("Low", tier, 1, 1 / 7) for tier in ("Low", "Medium", "High")] + [
        ("Low", "Unscored", 4, 4 / 7)
    ]
    from_other_tiers = [
        ("Medium", "Unscored", 2, 1),
        ("High", "Low", 1, 0.5),
        ("High", "Unscored", 1, 0.5),
    ]
    assert_rows(
        rows(tiering.tier_migration(spark, data_dir)), from_low + from_other_tiers
    )


def test_time_to_high_tier(spark, data_dir):
    expected = [
        ("Low", 3, 3, 0, 1, 1.0),
        ("Low", 5, 2, 1, 0, 0.5),
        ("Low", 8, 1, 0, 1, 0.5),
    ]
    assert_same_rows(rows(survival.time_to_high_tier(spark, data_dir)), expected)


def test_compare_logged_models(spark, data_dir):
    expected = [
        ("baseline", 4, 3.5 / 4, (1 + 2 / 3) / 2, 1, 0.5, 1, 4),
        ("main", 4, 2 / 4, (1 / 2 + 2 / 3) / 2, 0, 0, 1, 5),
    ]
    assert_rows(
        sorted(rows(evaluation.compare_logged_models(spark, data_dir))), expected
    )


def test_survival_confidence_bands(spark, data_dir):
    # One of the two High-tier borrowers defaults in month 23, so the sum in Greenwood's formula is 1 / 2.
    bands_df = survival.survival_confidence_bands(spark, data_dir).where(
        "risk_tier = 'High' AND time_months IN (22, 23)"
    )
    actual = sorted(
        rows(
            bands_df,
            "time_months",
            "survival_probability",
            "survival_lower",
            "survival_upper",
        )
    )
    assert_rows(actual, [(22, 1, 1, 1), (23, 0.5, 0.00598, 0.91041)], tolerance=1e-5)


def test_input_drift(spark, tmp_path):
    age_updates = [(1, 0, 20), (1, 1, 90), (2, 0, None), (None, 0, 20)]
    updates = [
        make_borrower(
            id,
            age=age,
            source_flag="test",
            update_id=update_id,
            updated_at=START_TIME + timedelta(days=day),
        )
        for update_id, (id, day, age) in enumerate(age_updates)
    ]
    tables = {
        "credit_train": [make_borrower(1, age=20), make_borrower(2, age=60)],
        "borrower_updates": updates,
    }
    drift_df = revisions.monitor_input_drift(
        spark, samples.write_tables(tmp_path, tables)
    ).where("attribute = 'age'")
    # The bins are null, <= 20, (20, 60] and > 60. Each bin's proportion shifts from 1/8 to 3/8 or vice versa.
    assert_rows(
        rows(drift_df), [(date(2024, 1, 1), "age", 2, 1, 4 * (2 / 8) * math.log(3))]
    )


def test_blockwise_correlation_matches_pandas_for_twenty_columns_with_nulls(spark):
    rng = np.random.default_rng(0)
    values = np.where(
        rng.random((200, 20)) < 0.1, None, rng.normal(size=(200, 20)).cumsum(axis=1)
    )
    columns = [f"c{i}" for i in range(20)]
    df = create_small_df(
        spark, values.tolist(), ", ".join(f"{name} double" for name in columns)
    )
    expected = pd.DataFrame(values.astype(float), columns=columns).corr()
    actual = rows(
        correlation_matrix(df, columns), "column_a", "column_b", "correlation"
    )
    assert_rows(actual, [(a, b, expected[a][b]) for a in columns for b in columns])


def test_evident_mode_requires_single_distinct_value_in_largest_bucket(spark):
    df = create_small_df(
        spark,
        [(3, 1e9), (3, 1e9 + 1), (1, 1e9 + 2), (1, 5), (2, 5)],
        "plain double, crowded double",
    )
    order_stats = OrderStatistics(df, df.columns)
    assert (
        order_stats.evident_mode(None, "plain"),
        order_stats.evident_mode(None, "crowded"),
    ) == (1, None)
