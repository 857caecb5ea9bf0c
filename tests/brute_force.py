"""Brute-force reference implementations for results that cannot be expressed in SQL."""

from collections.abc import Iterable, Sequence
from fractions import Fraction

import numpy as np


def roc_auc(labels: Sequence[int], scores: Sequence[float]) -> float:
    """Compute ROC AUC by comparing every defaulter's score with every non-defaulter's."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return float(
        (
            np.sign(np.subtract.outer(scores[labels == 1], scores[labels == 0])).mean()
            + 1
        )
        / 2
    )


def average_precision(labels: Sequence[int], scores: Sequence[float]) -> float:
    labels, scores = np.asarray(labels), np.asarray(scores)
    return float(
        np.mean([labels[scores >= score].mean() for score in scores[labels == 1]])
    )


def isotonic_blocks(points: Iterable[tuple[float, int]]) -> list[tuple]:
    """Fit isotonic blocks by repeatedly taking the longest prefix of sorted scores with the lowest default rate."""
    remaining, blocks = sorted(points), []
    while remaining:
        cumulative_defaults = np.cumsum([label for _, label in remaining]).tolist()
        boundaries = [
            n
            for n in range(1, len(remaining))
            if remaining[n][0] != remaining[n - 1][0]
        ] + [len(remaining)]
        size = min(
            boundaries, key=lambda n: (Fraction(cumulative_defaults[n - 1], n), -n)
        )
        num_defaults = cumulative_defaults[size - 1]
        blocks.append(
            (
                len(blocks) + 1,
                remaining[0][0],
                remaining[size - 1][0],
                size,
                num_defaults,
                num_defaults / size,
            )
        )
        remaining = remaining[size:]
    return blocks


def balanced_logistic_fit(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Minimize L2-regularized, class-balanced log loss by Newton's method. Returns coefficients, intercept last."""
    design = np.column_stack([features, np.ones(len(labels))])
    weights = len(labels) / (2 * np.bincount(labels)[labels])
    penalty = np.diag([1.0] * features.shape[1] + [0.0])
    beta = np.zeros(design.shape[1])
    for _ in range(60):
        proba = 1 / (1 + np.exp(-design @ beta))
        hessian = (
            design.T @ (design * (weights * proba * (1 - proba))[:, None]) + penalty
        )
        beta -= 0.5 * np.linalg.solve(
            hessian, design.T @ (weights * (proba - labels)) + penalty @ beta
        )
    return beta


def efron_gradient(
    covariates: np.ndarray, durations: np.ndarray, events: np.ndarray, beta: np.ndarray
) -> np.ndarray:
    """Compute the gradient of the Cox log partial likelihood, using Efron's method for tied events."""
    risk = np.exp(covariates @ beta)
    gradient = covariates[events == 1].sum(axis=0)
    for event_time in np.unique(durations[events == 1]):
        is_tied = (durations == event_time) & (events == 1)
        for tie_index in range(is_tied.sum()):
            weights = risk * (
                (durations >= event_time) - is_tied * tie_index / is_tied.sum()
            )
            gradient -= weights @ covariates / weights.sum()
    return gradient


def is_within_rank_error(
    estimate: float, values: Sequence[float], quantile: float, error: float
) -> bool:
    values = np.asarray(values)
    within_upper_bound = (values < estimate).sum() <= (quantile + error) * len(
        values
    ) + 1
    within_lower_bound = (values <= estimate).sum() >= (quantile - error) * len(
        values
    ) - 1
    return bool(
        values.min() <= estimate <= values.max()
        and within_upper_bound
        and within_lower_bound
    )
