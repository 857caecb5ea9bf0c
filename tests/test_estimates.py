"""Tests that approximate results are within their documented error bounds."""

import pytest

from lendrisk.plans import estimates, evaluation_sql
from lendrisk.plans.inputs_sql import AGE_BUCKET, MAIN_CALLS_CTES, RAW_CTE
from lendrisk.schemas import LATE_COUNTS
from tests.brute_force import is_within_rank_error
from tests.support import rows, run_sql

MONTH_SQL = "date_trunc('month', make_timestamp(epoch_us(scored_at)))::DATE"


@pytest.fixture(params=["medium_tables", "awkward_tables", "empty_tables"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_exact_rows(sql, data_dir):
    return [tuple(row.values()) for row in run_sql(sql, data_dir).to_pylist()]


def test_cleaning_statistics(spark, data_dir):
    validity_filters = {
        "age": "age <> 0",
        **{name: f"{name} NOT IN (96, 98)" for name in LATE_COUNTS},
    }
    actual = rows(estimates.approx_cleaning_statistics(spark, data_dir))
    assert len({row[:2] for row in actual}) == len(actual) == 11
    for name, segment, quantile, count, estimate in actual:
        condition = (
            validity_filters.get(name, "true")
            if segment == "all"
            else f"age <> 0 AND {AGE_BUCKET} = '{segment}'"
        )
        values = [
            x
            for (x,) in query_exact_rows(
                f"{RAW_CTE} SELECT {name} FROM raw WHERE {condition}", data_dir
            )
            if x is not None
        ]
        assert (count, quantile) == (
            len(values),
            0.99 if name in ("debt_ratio", "revolving_utilization") else 0.5,
        )
        assert (
            is_within_rank_error(estimate, values, quantile, 0.001)
            if values
            else estimate is None
        )


def test_risk_tiers(spark, data_dir):
    actual = sorted(rows(estimates.approx_risk_tiers(spark, data_dir)))
    portfolio = query_exact_rows(
        "SELECT source_flag, id, default_proba FROM scored_book", data_dir
    )
    assert [row[:3] for row in actual] == sorted(portfolio)
    scores = [row[2] for row in actual]
    cutoffs = {row[3:5] for row in actual}
    assert len(cutoffs) <= 1
    for medium, high in cutoffs:
        assert is_within_rank_error(
            medium, scores, 0.7, 0.001
        ) and is_within_rank_error(high, scores, 0.9, 0.001)
    assert all(
        tier == ["Low", "Medium", "High"][(x >= medium) + (x >= high)]
        for _, _, x, medium, high, tier in actual
    )


def test_ranking_metrics(spark, data_dir):
    ((count, defaults, roc_auc, pr_auc, _),) = query_exact_rows(
        evaluation_sql.RANKING_METRICS, data_dir
    )
    expected = (
        count,
        defaults,
        pytest.approx(roc_auc, abs=0.002),
        pytest.approx(pr_auc, abs=0.01),
    )
    assert rows(estimates.approx_ranking_metrics(spark, data_dir)) == [expected]


def test_monthly_tier_cuts(spark, data_dir):
    sql = f"SELECT model_name, {MONTH_SQL}, list(default_proba) FROM score_log WHERE default_proba IS NOT NULL GROUP BY ALL"
    actual = sorted(rows(estimates.approx_monthly_tier_cuts(spark, data_dir)))
    monthly_scores = sorted(query_exact_rows(sql, data_dir))
    for (*group, count, medium, high), (*expected_group, scores) in zip(
        actual, monthly_scores, strict=True
    ):
        assert (group, count) == (expected_group, len(scores)) and medium <= high
        assert is_within_rank_error(
            medium, scores, 0.7, 0.005
        ) and is_within_rank_error(high, scores, 0.9, 0.005)


def test_flagged_borrowers(spark, data_dir):
    calls = query_exact_rows(
        f"{MAIN_CALLS_CTES} SELECT {MONTH_SQL}, risk_tier = 'High', source_flag || '/' || id FROM calls",
        data_dir,
    )
    actual = sorted(rows(estimates.approx_flagged_borrowers(spark, data_dir)))
    assert [row[0] for row in actual] == sorted({month for month, *_ in calls})
    for month, *counts in actual:
        scored = {
            borrower_key for call_month, _, borrower_key in calls if call_month == month
        }
        high = {
            borrower_key
            for call_month, is_high, borrower_key in calls
            if is_high and call_month == month
        }
        high_to_date = {
            borrower_key
            for call_month, is_high, borrower_key in calls
            if is_high and call_month <= month
        }
        assert counts == pytest.approx(
            [len(scored), len(high), len(high_to_date)], rel=0.05, abs=2
        )
