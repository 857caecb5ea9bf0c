"""Cox proportional hazards (Cox, 1972) with Efron's method for ties (Efron, 1977), which MLlib lacks.

Durations are integer periods, so the partial likelihood depends on the records only through a few sums per
period. Each Newton step is one Spark aggregation that computes those sums.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lendrisk.functions.sql_text import literal
from lendrisk.runtime import create_small_df

MAX_PERIODS = 10_000
_MAX_SCANS = 500
# Newton's method converges quadratically, so a step this small leaves the fit accurate to about ten digits.
_STEP_TOLERANCE = 1e-5
_FLAT_CURVATURE = 1e-11
# Risks are summed in bands of this width on the log scale to avoid overflow and underflow in exp().
_BAND = 200
_MAX_DIRECT_SUM_TIES = 10_000


class ConvergenceError(ArithmeticError):
    """Raised when the fit neither converges nor establishes that no maximum exists."""


@dataclass(frozen=True)
class _RiskSet:
    """The log total risk of a set of records, and the risk-weighted first and second moments of its covariates."""

    log_risk: float
    mean: np.ndarray
    square: np.ndarray

    @property
    def covariance(self) -> np.ndarray:
        return self.square - np.outer(self.mean, self.mean)

    def merged(self, other: _RiskSet) -> _RiskSet:
        log_risk = np.logaddexp(self.log_risk, other.log_risk)
        w_self = math.exp(self.log_risk - log_risk)
        w_other = math.exp(other.log_risk - log_risk)
        return _RiskSet(
            log_risk,
            w_self * self.mean + w_other * other.mean,
            w_self * self.square + w_other * other.square,
        )


class _Likelihood(NamedTuple):
    value: float
    gradient: np.ndarray
    information: np.ndarray


def tie_sums(num_ties: int, log_odds: float) -> tuple[float, float, float]:
    """Sum ``log(c + j)``, ``c / (c + j)`` and its square over ``j = 1..num_ties``, where ``c = num_ties * odds``.

    Billions of events may share a period, so the tail is approximated with the Euler-Maclaurin formula.
    """
    if log_odds > _BAND:
        return num_ties * (math.log(num_ties) + log_odds), num_ties, num_ties
    c = num_ties * math.exp(log_odds)
    head = c + np.arange(1, min(num_ties, _MAX_DIRECT_SUM_TIES) + 1)
    tail_size = num_ties - len(head)
    start = head[-1] + 0.5
    end = start + tail_size
    log_ratio = math.log1p(tail_size / start)
    first, last = c / start, c / end
    return (
        np.log(head).sum()
        + start * log_ratio
        + tail_size * (math.log(end) - 1)
        + (1 / start - 1 / end) / 24,
        (c / head).sum() + c * log_ratio - (first / start - last / end) / 24,
        ((c / head) ** 2).sum()
        + tail_size * first * last
        - (first**2 / start - last**2 / end) / 12,
    )


def _partial_likelihood(standardized_df: DataFrame, beta: np.ndarray) -> _Likelihood:
    """Compute the log partial likelihood and its derivatives at ``beta`` in one scan."""
    size = len(beta)
    pairs = list(combinations_with_replacement(range(size), 2))
    # Pass the coefficients as a generated column, not literals, so the compiled plan is the same every iteration.
    sums_df = (
        standardized_df.selectExpr("*", f"explode({literal([beta.tolist()])}) AS beta")
        .selectExpr(
            "*", " + ".join(f"beta[{i}] * x{i}" for i in range(size)) + " AS log_risk"
        )
        .selectExpr("*", f"rint(log_risk / {_BAND}) * {_BAND} AS band")
        .selectExpr("*", "exp(log_risk - band) AS risk")
        .groupBy("period", "is_event", "band")
        .agg(
            expr("count(*) AS records"),
            expr("sum(risk) AS risk"),
            expr(f"array({', '.join(f'sum(x{i})' for i in range(size))}) AS plain"),
            expr(
                f"array({', '.join(f'sum(risk * x{i})' for i in range(size))}) AS first"
            ),
            expr(
                f"array({', '.join(f'sum(risk * x{i} * x{j})' for i, j in pairs)}) AS second"
            ),
        )
    )

    empty_set = _RiskSet(-math.inf, np.zeros(size), np.zeros((size, size)))
    risk_sets = {}
    counts = {}
    gradient = np.zeros(size)
    for row in sums_df.collect():
        second_moment = np.zeros((size, size))
        for (i, j), total in zip(pairs, row.second):
            second_moment[i, j] = second_moment[j, i] = total / row.risk
        # These keys sort by descending period, with each period's censored records before its events.
        key = (-row.period, row.is_event)
        risk_set = _RiskSet(
            row.band + math.log(row.risk), np.array(row.first) / row.risk, second_moment
        )
        risk_sets[key], counts[key] = (
            risk_sets.get(key, empty_set).merged(risk_set),
            counts.get(key, 0) + row.records,
        )
        if row.is_event:
            gradient += row.plain

    log_likelihood = float(gradient @ beta)
    information = np.zeros((size, size))
    survivors = empty_set
    for key, risk_set in sorted(risk_sets.items()):
        if key[1]:
            num_ties = counts[key]
            mean_diff = survivors.mean - risk_set.mean
            log_sum, weight, squared_weight = tie_sums(
                num_ties, survivors.log_risk - risk_set.log_risk
            )
            log_likelihood -= (
                num_ties * (risk_set.log_risk - math.log(num_ties)) + log_sum
            )
            gradient -= num_ties * risk_set.mean + weight * mean_diff
            information += (
                num_ties - weight
            ) * risk_set.covariance + weight * survivors.covariance
            information += (weight - squared_weight) * np.outer(mean_diff, mean_diff)
        survivors = survivors.merged(risk_set)
    return _Likelihood(log_likelihood, gradient, information)


def _maximize_likelihood(
    standardized_df: DataFrame, size: int, num_events: int
) -> np.ndarray | None:
    """Maximize the partial likelihood using Newton's method with step halving.

    Return ``None`` only if the curvature vanishes, meaning the likelihood is flat or has no finite maximizer.
    """
    beta = np.zeros(size)
    step = np.zeros(size)
    best = None
    for _ in range(_MAX_SCANS):
        trial = _partial_likelihood(standardized_df, beta + step)
        if (
            best is not None
            and trial.value < best.value
            and not math.isclose(trial.value, best.value, rel_tol=1e-11)
        ):
            step /= 2
            continue
        beta, best = beta + step, trial
        if np.linalg.eigvalsh(best.information)[0] <= _FLAT_CURVATURE * num_events:
            return None
        step = np.linalg.solve(best.information, best.gradient)
        if np.abs(step).max() < _STEP_TOLERANCE:
            return beta + step
        # Curvature is unreliable far from the maximum, so clip the step to at most triple the coefficients.
        step *= min(1, 2 * max(1, np.abs(beta).max()) / np.abs(step).max())
    raise ConvergenceError(f"the Cox fit has not converged after {_MAX_SCANS} scans")


def hazard_ratios(
    df: DataFrame, covariates: Sequence[str], duration_column: str, event_column: str
) -> DataFrame:
    """Return each covariate's population standard deviation and its hazard ratio per standard deviation.

    Records with a missing covariate are dropped. All ratios are null if there is no unique finite fit.
    """
    complete_df = df.dropna(subset=list(covariates))
    moment_exprs = (
        f"array(avg({name}), if(min({name}) = max({name}), 0, stddev_pop({name})))"
        for name in covariates
    )
    num_events, period_span, *moments = complete_df.selectExpr(
        f"count_if({event_column} = 1)",
        f"zeroifnull(max({duration_column}) - min({duration_column}))",
        *moment_exprs,
    ).first()
    if period_span > MAX_PERIODS or dict(df.dtypes)[duration_column] not in (
        "int",
        "bigint",
    ):
        raise ValueError(
            f"{duration_column} must count whole periods, at most {MAX_PERIODS} of them"
        )

    stddevs = [stddev for _, stddev in moments]
    beta = None
    if num_events and all(stddevs):
        scaled_exprs = (
            f"({name} - {literal(mean)}) / {literal(stddev)} AS x{i}"
            for i, (name, (mean, stddev)) in enumerate(zip(covariates, moments))
        )
        standardized_df = complete_df.selectExpr(
            f"{duration_column} AS period",
            f"{event_column} = 1 AS is_event",
            *scaled_exprs,
        )
        beta = _maximize_likelihood(standardized_df, len(covariates), num_events)
    ratios = [None] * len(covariates) if beta is None else np.exp(beta).tolist()
    return create_small_df(
        df.sparkSession,
        zip(covariates, stddevs, ratios),
        "feature string, deviation double, hazard_ratio double",
    )
