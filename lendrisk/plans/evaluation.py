"""Evaluate the portfolio's default scores against observed labels."""

from pyspark.sql import DataFrame, SparkSession

from lendrisk.operators import calibration, metrics, score_history
from lendrisk.operators.groups import GroupSpec
from lendrisk.plans.inputs import load_labelled_portfolio
from lendrisk.schemas import KEY, MODEL_NAME, MODEL_NAMES, SCORE
from lendrisk.sources.store import Store, materialize
from lendrisk.sources.tables import SCORE_LOG, SCORED_BOOK

CALIBRATION = "calibration"


def ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC-AUC and average precision of the scores."""
    return metrics.ranking_metrics(load_labelled_portfolio(spark, data_dir))


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall at each distinct score threshold."""
    return metrics.precision_recall_curve(load_labelled_portfolio(spark, data_dir))


def top_decile_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall for the highest-risk decile."""
    return metrics.top_decile_metrics(load_labelled_portfolio(spark, data_dir))


def gains_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gains table of defaults per score decile, highest risk first."""
    return metrics.gains_by_decile(load_labelled_portfolio(spark, data_dir))


def compare_logged_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the latest logged scores of the baseline and main models on borrowers scored by both."""
    scores = score_history.get_common_scores(
        load_labelled_portfolio(spark, data_dir),
        SCORE_LOG.read(spark, data_dir),
        MODEL_NAMES,
    )
    return metrics.scorecards(materialize(scores), GroupSpec(MODEL_NAME, MODEL_NAMES))


def calibrate_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save an isotonic mapping from raw scores, which overestimate risk, to observed default rates."""
    return Store.open(spark, output_dir).write(
        CALIBRATION,
        calibration.fit_isotonic_blocks(load_labelled_portfolio(spark, data_dir)),
    )


def calibrated_portfolio(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    mapping_dir: str | None = None,
) -> DataFrame:
    """Return a calibrated default probability for every borrower, labelled or not.

    Uses the mapping saved by ``calibrate_scores`` if ``mapping_dir`` is given; otherwise fits one first.
    """
    scores = SCORED_BOOK.read(spark, data_dir).select(*KEY, SCORE)
    if mapping_dir:
        return calibration.apply_calibration(
            scores, Store.open(spark, mapping_dir).read(CALIBRATION)
        )
    return calibration.apply_calibration(
        scores, calibrate_scores(spark, data_dir, output_dir)
    )
