"""A quality classifier: kernel ridge regression over text statistics, with calibrated scores.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, reducing the fit to one fixed-size
linear system. Each partition computes partial sums of the normal equations, so all labelled rows are used without
being collected to the driver. Isotonic regression on out-of-fold ridge scores calibrates them into probabilities.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    col,
    count,
    lit,
    sqrt,
    stddev_pop,
    width_bucket,
    zeroifnull,
)

from lendrisk.llm.arrays import list_array_to_matrix
from lendrisk.llm.frames import hash_partition_id, scratch_space
from lendrisk.llm.text_statistics import STATISTIC_NAMES, text_statistics

_ROWS_PER_PRODUCT = 2048
# Number of calibration bins for ridge scores between 0 and 1, excluding the underflow and overflow bins.
_CALIBRATION_BINS = 1000
# Lower bound on the scale, so that a near-constant training statistic does not make every other text an outlier.
_MIN_SCALE = 0.05
# A share's variance grows with its value. The square root stabilizes it, so one bandwidth suits the whole range.
_SHARE_INDICES = tuple(
    index for index, name in enumerate(STATISTIC_NAMES) if name.endswith("_share")
)


@dataclass(frozen=True)
class KernelConfig:
    """Hyperparameters. ``bandwidth`` is in standard deviations of the statistics; ``folds`` is used for calibration."""

    features: int = 256
    bandwidth: float = 4.0
    ridge: float = 0.1
    folds: int = 4
    seed: int = 42


@dataclass(frozen=True)
class FourierMap:
    """Maps statistics to features whose inner products approximate the kernel, followed by an intercept column.

    Statistics at the indices in ``rooted`` are square-root transformed before centring and scaling.
    """

    centre: np.ndarray
    frequencies: np.ndarray
    rooted: tuple[int, ...] = ()

    @classmethod
    def draw(
        cls,
        centre: np.ndarray,
        scale: np.ndarray,
        config: KernelConfig,
        sqrt_indices: tuple[int, ...] = (),
    ) -> "FourierMap":
        directions = np.random.default_rng(config.seed).standard_normal(
            (len(centre), config.features // 2)
        )
        return cls(
            centre, directions / (config.bandwidth * scale[:, None]), sqrt_indices
        )

    @property
    def width(self) -> int:
        return 2 * self.frequencies.shape[1] + 1

    def __call__(self, statistics: pa.ListArray) -> np.ndarray:
        values = list_array_to_matrix(statistics, len(self.centre)).copy()
        values[:, self.rooted] = np.sqrt(values[:, self.rooted])
        angles = (values - self.centre) @ self.frequencies
        norm = np.sqrt(angles.shape[1])
        return np.hstack(
            (np.cos(angles) / norm, np.sin(angles) / norm, np.ones((len(angles), 1)))
        )

    def project(self, statistics: pa.ListArray, weights: np.ndarray) -> np.ndarray:
        """Multiply the features by ``weights`` in chunks to limit memory use."""
        starts = range(0, max(len(statistics), 1), _ROWS_PER_PRODUCT)
        return np.concatenate(
            [
                self(statistics.slice(start, _ROWS_PER_PRODUCT)) @ weights
                for start in starts
            ]
        )


@dataclass(frozen=True)
class QualityModel:
    """Ridge ``weights`` over the features, and a calibration curve defined by ``knots`` and ``probabilities``."""

    features: FourierMap
    weights: np.ndarray
    knots: np.ndarray
    probabilities: np.ndarray

    def score(self, statistics: Column | str) -> Column:
        """Return the probability of label 1 for a ``text_statistics`` column. Scores are deterministic and non-null."""

        @arrow_udf("double")
        def calibrated_score(values: pa.Array) -> pa.Array:
            ridge_scores = self.features.project(values, self.weights)
            # Round away differences caused by floating-point summation order.
            return pa.array(
                np.interp(ridge_scores, self.knots, self.probabilities).round(8)
            )

        return calibrated_score(statistics)


def describe(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the ``statistics`` of each row's full text. Null texts are treated as empty."""
    return docs.select("doc_id", text_statistics("text").alias("statistics"))


def fit(
    doc_stats: DataFrame, labels: DataFrame, config: KernelConfig = KernelConfig()
) -> QualityModel:
    """Train on the rows of ``doc_stats`` that are labelled 0 or 1 in ``labels`` (``doc_id``, ``label``).

    Ids are used only as the join key. Null ids and other labels are ignored, multiple labels per id are averaged, and
    duplicate documents each count. With a single class, every text scores as that class; with no examples, 0.5.
    """
    mean_labels = (
        labels.filter(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
    )
    with scratch_space(doc_stats.sparkSession) as scratch:
        # Assign folds by hashing the statistics, so that duplicate texts cannot leak across folds.
        fold = hash_partition_id("statistics", config.folds).alias("fold")
        examples = scratch.save(
            doc_stats.join(mean_labels, "doc_id").select("statistics", "label", fold)
        )
        feature_map = FourierMap.draw(
            *_centre_and_scale(examples), config, _SHARE_INDICES
        )
        fold_sums = _normal_equations(examples, feature_map, config.folds)
        total = fold_sums.sum(axis=0)
        out_of_fold_weights = np.column_stack(
            [_solve_ridge(total - held_out, config.ridge) for held_out in fold_sums]
        )
        curve = fit_isotonic_curve(
            _out_of_fold_bins(examples, feature_map, out_of_fold_weights)
        )
    return QualityModel(feature_map, _solve_ridge(total, config.ridge), *curve)


def filter_by_quality(
    docs: DataFrame, model: QualityModel, min_score: float
) -> DataFrame:
    """Return the rows of ``docs`` whose text scores at least ``min_score``, unchanged and including duplicates."""
    return docs.filter(model.score(text_statistics("text")) >= min_score)


def _centre_and_scale(examples: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    values = [col("statistics")[index] for index in range(len(STATISTIC_NAMES))]
    values = [
        sqrt(value) if index in _SHARE_INDICES else value
        for index, value in enumerate(values)
    ]
    moments = (
        array(*(zeroifnull(moment(value)) for value in values))
        for moment in (avg, stddev_pop)
    )
    centre, scale = examples.agg(*moments).first()
    return np.array(centre), np.maximum(scale, _MIN_SCALE)


def _normal_equations(
    examples: DataFrame, feature_map: FourierMap, n_folds: int
) -> np.ndarray:
    """Compute Z'[Z y] per fold for features Z and labels y, summing within partitions and then tree-aggregating."""
    shape = (n_folds, feature_map.width, feature_map.width + 1)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_PRODUCT):
                chunk = batch.slice(start, _ROWS_PER_PRODUCT)
                augmented = np.column_stack(
                    (feature_map(chunk["statistics"]), chunk["label"].to_numpy())
                )
                for fold in range(n_folds):
                    fold_rows = augmented[chunk["fold"].to_numpy() == fold]
                    sums[fold] += (fold_rows.T @ fold_rows)[:-1]
        yield pa.record_batch({"sums": [sums.tobytes()]})

    partial_sums = examples.mapInArrow(sum_partition, "sums binary").rdd.map(
        lambda row: np.frombuffer(row.sums)
    )
    return np.resize(partial_sums.treeAggregate(0.0, np.add, np.add, depth=3), shape)


def _solve_ridge(equations: np.ndarray, reg_param: float) -> np.ndarray:
    """Solve for ridge weights. The intercept is penalized just enough to keep the system solvable with no examples."""
    penalty = np.append(np.full(len(equations) - 1, reg_param), 1e-9)
    return np.linalg.solve(equations[:, :-1] + np.diag(penalty), equations[:, -1])


def _out_of_fold_bins(
    examples: DataFrame, feature_map: FourierMap, weights: np.ndarray
) -> list[tuple[float, ...]]:
    """Return (count, score sum, label sum) for each bin of out-of-fold ridge scores, in ascending order."""

    @arrow_udf("double")
    def out_of_fold_score(statistics: pa.Array, fold: pa.Array) -> pa.Array:
        return pa.array(
            feature_map.project(statistics, weights)[
                np.arange(len(fold)), fold.to_numpy()
            ]
        )

    bins = (
        examples.select("label", out_of_fold_score("statistics", "fold").alias("score"))
        .groupBy(width_bucket("score", lit(0.0), lit(1.0), _CALIBRATION_BINS))
        .agg(count("*"), F.sum("score"), F.sum("label"))
    )
    return [row[1:] for row in sorted(bins.collect())]


def fit_isotonic_curve(bins: list[tuple[float, ...]]) -> tuple[np.ndarray, np.ndarray]:
    """Pool adjacent violators in ascending (count, score sum, label sum) bins. Return mean scores and label rates."""
    pools: list[np.ndarray] = []
    for bin_totals in bins or [(1.0, 0.5, 0.5)]:
        pool = np.array(bin_totals, float)
        while pools and pools[-1][2] * pool[0] > pool[2] * pools[-1][0]:
            pool += pools.pop()
        pools.append(pool)
    counts, score_sums, label_sums = np.array(pools).T
    return score_sums / counts, label_sums / counts
