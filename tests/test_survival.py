import math

import numpy as np
import pytest

from lendrisk.operators import hazards
from lendrisk.plans.survival import cox_hazard_ratios
from tests.support import column, rows


def test_cox_fit_returns_null_for_empty_input(spark, empty_tables):
    assert (
        rows(cox_hazard_ratios(spark, empty_tables), "deviation", "hazard_ratio")
        == [(None, None)] * 4
    )


@pytest.mark.parametrize(
    ("second", "event"),
    [
        ("0.1D", "id % 2"),
        ("3 * a + 1", "id % 2"),
        ("-t", "id % 2"),
        ("id % 2", "id % 2"),
        ("id % 5", "0"),
    ],
    ids=["constant", "collinear", "orders the events", "marks the events", "no events"],
)
def test_cox_fit_returns_null_without_unique_finite_mle(spark, second, event):
    df = spark.range(60).selectExpr(
        "id % 7 AS a", "id div 6 AS t", f"{event} AS e", f"{second} AS b"
    )
    assert column(hazards.hazard_ratios(df, ["a", "b"], "t", "e"), "hazard_ratio") == [
        None,
        None,
    ]


def test_cox_fit_raises_convergence_error_at_scan_limit(spark, monkeypatch):
    df = spark.range(60).selectExpr(
        "id % 7 + id div 20 AS a", "id div 6 AS t", "id % 2 AS e"
    )
    assert None not in column(
        hazards.hazard_ratios(df, ["a"], "t", "e"), "hazard_ratio"
    )
    monkeypatch.setattr(hazards, "_MAX_SCANS", 1)
    with pytest.raises(hazards.ConvergenceError):
        hazards.hazard_ratios(df, ["a"], "t", "e")


def test_cox_fit_rejects_non_integer_durations(spark):
    with pytest.raises(ValueError, match="whole periods"):
        hazards.hazard_ratios(
            spark.range(5).selectExpr("id AS a", "id / 3 AS t", "1 AS e"),
            ["a"],
            "t",
            "e",
        )


@pytest.mark.parametrize("odds", [0, 1e-9, 0.01, 1, 300, 1e12, 1e100])
def test_tie_sums_match_direct_summation_for_many_ties(odds):
    num_ties = 300_000
    terms = num_ties * odds + np.arange(1, num_ties + 1)
    expected = (
        np.log(terms).sum(),
        (num_ties * odds / terms).sum(),
        ((num_ties * odds / terms) ** 2).sum(),
    )
    assert hazards.tie_sums(
        num_ties, math.log(odds) if odds else -math.inf
    ) == pytest.approx(expected, rel=1e-12)
