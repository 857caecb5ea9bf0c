import numpy as np
import pytest
from pyspark.sql.functions import col, when

from lendrisk.llm import jobs
from lendrisk.llm.arrays import matrix_to_list_array
from lendrisk.llm.quality_classifier import (
    FourierMap,
    KernelConfig,
    describe,
    fit,
    fit_isotonic_curve,
    filter_by_quality,
)
from lendrisk.llm.text_statistics import STATISTIC_NAMES
from lendrisk.runtime import create_small_df
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, make_edge_case_documents
from tests.support import column, rows

LABELS_SCHEMA = "doc_id bigint, label int"


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(0).normal(size=(30, 5))
    features = FourierMap.draw(
        np.zeros(5), np.ones(5), KernelConfig(features=20_000, bandwidth=2)
    )(matrix_to_list_array(points))
    kernel = np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / 8)
    assert np.abs(features[:, :-1] @ features[:, :-1].T - kernel).max() < 0.03


def test_applies_sqrt_transform_to_ratio_features(spark):
    points = np.zeros((3, len(STATISTIC_NAMES)))
    points[:, STATISTIC_NAMES.index("symbol_share")] = [0, 0.04, 0.16]
    stats_df = create_small_df(
        spark, enumerate(points.tolist()), "doc_id bigint, statistics array<double>"
    )
    model = fit(stats_df, create_small_df(spark, enumerate([1, 0, 0]), LABELS_SCHEMA))
    low, mid, high = model.features(matrix_to_list_array(points))
    assert low @ mid == pytest.approx(mid @ high) and low @ high < low @ mid
    assert model.features.centre.max() == pytest.approx(0.2)


def test_isotonic_fit_pools_adjacent_violators():
    knots, rates = fit_isotonic_curve(
        [(2, 0.2, 0), (1, 0.3, 1), (3, 1.5, 1), (4, 3.6, 4)]
    )
    assert (knots.tolist(), rates.tolist()) == ([0.1, 0.45, 0.9], [0, 0.5, 1])


def test_fit_on_circular_boundary_matches_closed_form_and_is_calibrated(spark):
    rng = np.random.default_rng(2)
    points = np.zeros((12_000, len(STATISTIC_NAMES)))
    points[:, :2] = rng.normal(size=(len(points), 2))
    probabilities = np.where(np.hypot(*points[:, :2].T) < 1.2, 0.9, 0.2)
    labels = rng.binomial(1, probabilities)
    stats_df = create_small_df(
        spark, enumerate(points.tolist()), "doc_id bigint, statistics array<double>"
    )
    kernel = KernelConfig(bandwidth=1)
    model = fit(
        stats_df.repartition(5),
        create_small_df(spark, enumerate(labels[:9000].tolist()), LABELS_SCHEMA),
        kernel,
    )

    features = model.features(matrix_to_list_array(points[:9000]))
    penalty = np.diag([kernel.ridge] * kernel.features + [0])
    assert model.weights == pytest.approx(
        np.linalg.solve(features.T @ features + penalty, features.T @ labels[:9000]),
        abs=1e-6,
    )
    held_out_scores = np.array(
        column(stats_df.select(model.score("statistics").alias("score")), "score")
    )[9000:]
    assert np.median(np.abs(held_out_scores - probabilities[9000:])) < 0.03


@pytest.mark.parametrize(
    ("labels", "score"),
    [
        ([], 0.5),
        ([(4, 1), (6, 1), (7, None), (None, 0), (9, 5)], 1),
        ([(4, 0), (4, 1)], 0.5),
    ],
)
def test_handles_edge_case_rows_with_empty_single_class_or_conflicting_labels(
    spark, labels, score
):
    docs = make_edge_case_documents(spark)
    model = fit(describe(docs), create_small_df(spark, labels, LABELS_SCHEMA))
    assert column(describe(docs).select(model.score("statistics").alias("p")), "p") == [
        score
    ] * len(EDGE_CASE_ROWS)
    assert rows(filter_by_quality(docs, model, score)) == rows(docs)


def test_handles_empty_input(spark):
    docs = make_documents(spark, [])
    assert (
        filter_by_quality(
            docs,
            fit(describe(docs), create_small_df(spark, [(1, 1)], LABELS_SCHEMA)),
            0.3,
        ).count()
        == 0
    )


def test_job_is_accurate_on_held_out_set_without_label_leakage(
    spark, medium_tables, tmp_path
):
    labels = jobs.read_table(spark, medium_tables, "labels")
    scores = jobs.quality_scores(spark, medium_tables)
    outcomes = rows(
        scores.filter("held_out").join(labels, "doc_id"), "quality", "predicted"
    )
    for quality in (0, 1):
        assert (
            np.mean(
                [
                    predicted == quality
                    for label, predicted in outcomes
                    if label == quality
                ]
            )
            >= 0.9
        )

    flipped_label = when(jobs.is_held_out(col("doc_id")), 1 - col("quality")).otherwise(
        col("quality")
    )
    labels.withColumn("quality", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    jobs.read_table(spark, medium_tables, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    rerun_scores = jobs.quality_scores(spark, str(tmp_path))
    assert dict(rows(rerun_scores, "doc_id", "score")) == pytest.approx(
        dict(rows(scores, "doc_id", "score")), abs=1e-6
    )
