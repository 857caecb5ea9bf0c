"""Train, compare and apply the two credit default classifiers.

Models are saved in an output directory. Jobs reuse a saved model if it was trained on the same input files
with the same settings, and train a new one otherwise.
"""

from dataclasses import asdict, replace
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from lendrisk import schemas
from lendrisk.functions.borrower import is_labelled
from lendrisk.models import classifiers, explanations, validation
from lendrisk.models.classifiers import Examples
from lendrisk.models.features import fit_scaler, with_model_features
from lendrisk.models.scorer import SCORER, Scorer
from lendrisk.operators import metrics, profiling, splitting, tiers
from lendrisk.operators.groups import GroupSpec
from lendrisk.operators.splitting import FIT, HOLDOUT
from lendrisk.plans import deliveries
from lendrisk.plans.inputs import load_prepared_borrowers
from lendrisk.plans.preparation import build_borrowers, load_borrower_statistics
from lendrisk.runtime import run_in_parallel, memoize
from lendrisk.schemas import (
    BASELINE,
    ID,
    INCOME,
    KEY,
    LABEL,
    MAIN,
    PRIOR_DELINQUENCY,
    SCORE,
    SOURCE,
    TEST,
    TIER,
    TRAIN,
)
from lendrisk.settings import CleaningRules, TierPolicy, Training
from lendrisk.sources.store import Store, materialize, temporary_table
from lendrisk.sources.tables import SCORED_BORROWERS, load_raw_borrowers

SCORED_STAGE = "scored_stage"
SCORED_DELIVERIES = "scored_deliveries"
OUT_OF_FOLD_SCORES = "out_of_fold_scores"
FEATURE_SCALING = "feature_scaling"
_FITTERS = {BASELINE: classifiers.fit_logistic, MAIN: classifiers.fit_boosted_trees}
# The prior delinquency count is nearly collinear with the three late-payment counts, so only regularization
# identifies their coefficients. These converge much more slowly than the scores and need a tighter tolerance.
_COEFFICIENT_TOLERANCE = 1e-12


def _model_output_name(name: str) -> str:
    return f"models/{name}"


class Experiment:
    """Manage the borrowers table, fit/holdout split and trained models for one output directory."""

    def __init__(
        self, store: Store, data_dir: str, rules: CleaningRules, training: Training
    ) -> None:
        self.training = training
        self.borrowers, stage = build_borrowers(store, data_dir, rules)
        self.store = store.derived_from(stage.signature, training)
        labelled = self.borrowers.filter(is_labelled())
        self._holdout = memoize(
            lambda: splitting.learn_split(
                labelled, training.holdout_share, training.seed
            )
        )
        self._examples = memoize(lambda: Examples.of(self.side(FIT)))

    def split(self, borrowers: DataFrame | None = None) -> DataFrame:
        """Return the labelled rows of ``borrowers`` (default: ``self.borrowers``) with their split assignment.

        If given, ``borrowers`` must be derived from this experiment's borrowers table.
        """
        return self._holdout()(
            (self.borrowers if borrowers is None else borrowers).filter(is_labelled())
        )

    def side(self, split_name: str, borrowers: DataFrame | None = None) -> DataFrame:
        return self.split(borrowers).filter(f"split = '{split_name}'")

    def train(self, name: str) -> PipelineModel:
        model = _FITTERS[name](self._examples(), self.training)
        with self.store.new_version(_model_output_name(name)) as version_dir:
            model.save(version_dir)
        return model

    def model_folder(self, name: str) -> str:
        """Return the model's directory, training the model first if it is missing or stale."""
        if not self.store.is_done(_model_output_name(name)):
            self.train(name)
        return self.store.current(_model_output_name(name))

    def model(self, name: str) -> PipelineModel:
        """Load the saved model if it is up to date; otherwise train a new one."""
        if self.store.is_done(_model_output_name(name)):
            return PipelineModel.load(self.store.current(_model_output_name(name)))
        return self.train(name)

    def models(self) -> dict[str, PipelineModel]:
        return dict(
            zip(
                _FITTERS,
                run_in_parallel(
                    self.store.spark, *(partial(self.model, name) for name in _FITTERS)
                ),
            )
        )

    def labelled_scores(self, model_name: str) -> DataFrame:
        return classifiers.score(self.model(model_name), self.split()).select(
            ID, LABEL, "split", SCORE
        )

    def score_everyone(
        self, policy: TierPolicy, model: PipelineModel | None = None
    ) -> Store:
        """Rebuild the scored table and scorer if missing or stale, and return the store with their signature.

        No scorer is published for externally cleaned borrowers, as it would lack the statistics to clean raw records.
        """
        stage = self.store.derived_from(self.store.signature, policy)
        statistics = load_borrower_statistics(stage)
        if not stage.is_done(SCORED_BORROWERS, *([SCORER] if statistics else [])):
            with temporary_table(
                classifiers.score(model or self.model(MAIN), self.borrowers)
            ) as scores:
                cuts = tiers.fit_cuts(scores, policy)
                stage.write(
                    SCORED_BORROWERS, cuts.assign(scores), partition_by=[SOURCE]
                )
            if statistics:
                Scorer.publish(
                    stage, statistics, stage.current(_model_output_name(MAIN)), cuts
                )
        return stage

    def scored(self, policy: TierPolicy) -> DataFrame:
        return self.score_everyone(policy).read(SCORED_BORROWERS, schemas.SCORED)


def train_and_score(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: CleaningRules = CleaningRules(),
    training: Training = Training(),
    policy: TierPolicy = TierPolicy(),
) -> DataFrame:
    """Train and compare both classifiers, then score all borrowers with the GBT model and assign risk tiers.

    Writes both models, the scored table as Parquet and CSV, the scorer for new records, and reports on class
    balance, the split, holdout metrics, feature importance and tier counts. The GBT model is not refitted, so
    scores for the fit split (80% of labelled borrowers by default) are in-sample. If the raw files are
    missing, the job uses the borrowers table in ``output_dir``.
    """
    experiment = Experiment(
        Store.for_models(spark, data_dir, output_dir, retrain=True),
        data_dir,
        rules,
        training,
    )
    models = experiment.models()
    stage = experiment.score_everyone(policy, models[MAIN])
    scored = stage.read(SCORED_BORROWERS, schemas.SCORED)
    get_holdout = partial(
        experiment.side, HOLDOUT, scored.withColumnRenamed(SCORE, MAIN)
    )
    load_tree_nodes = partial(
        explanations.tree_nodes, spark, stage.current(_model_output_name(MAIN))
    )
    reports = {
        "model_comparison": lambda: validation.compare_on_holdout(
            models, get_holdout()
        ),
        "feature_importance": lambda: explanations.importances(load_tree_nodes()),
        "training_class_balance": lambda: profiling.class_balance(scored),
        "split_summary": lambda: splitting.split_summary(experiment.split()),
        "tier_counts": lambda: tiers.tier_counts(scored),
    }
    run_in_parallel(
        spark,
        lambda: stage.write_reports(reports),
        lambda: stage.is_done(SCORED_STAGE) or stage.write_csv(SCORED_STAGE, scored),
    )
    return scored


def train_logistic(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: CleaningRules = CleaningRules(),
    training: Training = Training(),
) -> DataFrame:
    """Train and save the logistic baseline, then score the labelled borrowers in the fit and holdout splits."""
    store = Store.open(spark, output_dir)
    return Experiment(store, data_dir, rules, training).labelled_scores(BASELINE)


def train_boosted_trees(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: CleaningRules = CleaningRules(),
    training: Training = Training(),
) -> DataFrame:
    """Train and save the GBT model, then score the labelled borrowers in the fit and holdout splits."""
    store = Store.for_models(spark, data_dir, output_dir, retrain=True)
    return Experiment(store, data_dir, rules, training).labelled_scores(MAIN)


def evaluate_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: CleaningRules = CleaningRules(),
    training: Training = Training(),
) -> DataFrame:
    """Compare the baseline and GBT models on the same holdout using ranking and top-decile metrics."""
    experiment = Experiment(
        Store.for_models(spark, data_dir, output_dir), data_dir, rules, training
    )
    holdout = experiment.side(HOLDOUT)
    return validation.compare_on_holdout(experiment.models(), holdout)


def feature_importance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: CleaningRules = CleaningRules(),
    training: Training = Training(),
) -> DataFrame:
    """Rank the raw and engineered features by their share of total gain in the GBT model."""
    experiment = Experiment(
        Store.for_models(spark, data_dir, output_dir), data_dir, rules, training
    )
    return explanations.importances(
        explanations.tree_nodes(spark, experiment.model_folder(MAIN))
    )


def holdout_tier_rates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: CleaningRules = CleaningRules(),
    training: Training = Training(),
    policy: TierPolicy = TierPolicy(),
) -> DataFrame:
    """Compute each tier's default rate on the fit and holdout splits to measure in-sample optimism.

    Tiers come from the stored scored table, with thresholds fitted on all borrowers.
    """
    experiment = Experiment(
        Store.for_models(spark, data_dir, output_dir), data_dir, rules, training
    )
    return validation.tier_rates_by_side(experiment.split(experiment.scored(policy)))


def explain_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: CleaningRules = CleaningRules(),
    training: Training = Training(),
    policy: TierPolicy = TierPolicy(),
) -> DataFrame:
    """Return each borrower's per-feature log-odds contributions and top reason under the saved GBT model."""
    experiment = Experiment(
        Store.for_models(spark, data_dir, output_dir), data_dir, rules, training
    )
    model = experiment.model(MAIN)
    scored = experiment.score_everyone(policy, model).read(
        SCORED_BORROWERS, schemas.SCORED
    )
    nodes = explanations.tree_nodes(spark, experiment.model_folder(MAIN))
    return explanations.explain(model, nodes, scored, [*KEY, SCORE, TIER])


def get_scorer_store(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> Store:
    """Return the store containing the scorer that ``train_and_score`` saved in ``model_dir``.

    If ``model_dir`` is None, uses the application-scoped scorer for ``data_dir``, building it first if needed.
    """
    store = Store.for_models(spark, data_dir, model_dir)
    if model_dir is None:
        Experiment(store, data_dir, CleaningRules(), Training()).score_everyone(
            TierPolicy()
        )
    return store


def score_new_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """Clean, score and tier incoming files using the saved cleaning statistics, model and tier thresholds.

    Lines are read from the intake table or the CSV files in ``csv_dir``; invalid lines are quarantined.
    """
    scorer = Scorer.load(get_scorer_store(spark, data_dir, model_dir))
    store = Store.open(spark, output_dir)
    columns = ["file_id", "line_no", ID, LABEL, INCOME, PRIOR_DELINQUENCY, SCORE, TIER]
    lines = deliveries.delivered_lines(store, data_dir, csv_dir, TEST)
    return deliveries.load_lines(
        store, lines, SCORED_DELIVERIES, lambda df: scorer.apply(df).select(*columns)
    )


def stratified_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    training: Training = Training(),
) -> DataFrame:
    """Assign each labelled borrower to the fit or holdout split and write a split summary."""
    labelled = (
        load_raw_borrowers(spark, data_dir, TRAIN)
        .filter(is_labelled())
        .select(ID, LABEL)
    )
    split = splitting.stratified_split(labelled, training.holdout_share, training.seed)
    Store.open(spark, output_dir).write_reports(
        {"split_summary": lambda: splitting.split_summary(split)}
    )
    return split


def select_features(
    spark: SparkSession, data_dir: str, rules: CleaningRules = CleaningRules()
) -> DataFrame:
    """Return the label and the 14 model features of each labelled borrower for use with other estimators.

    Nulls that remain after cleaning are not imputed.
    """
    labelled = with_model_features(
        load_prepared_borrowers(spark, data_dir, rules)
    ).filter(is_labelled())
    return labelled.selectExpr(
        ID, LABEL, *(f"double({name}) AS {name}" for name in schemas.MODEL_FEATURES)
    )


def standardized_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: CleaningRules = CleaningRules(),
) -> DataFrame:
    """Fit and save a scaler on the labelled borrowers, then impute and standardize every borrower's features."""
    borrowers = with_model_features(load_prepared_borrowers(spark, data_dir, rules))
    scaler = fit_scaler(borrowers.filter(is_labelled()))
    Store.open(spark, output_dir).write_json(FEATURE_SCALING, asdict(scaler))
    return scaler.apply(borrowers, KEY)


def logistic_coefficients(
    spark: SparkSession,
    data_dir: str,
    rules: CleaningRules = CleaningRules(),
    training: Training = Training(),
) -> DataFrame:
    """Fit the baseline on all labelled borrowers and return each feature's effect on the odds of default.

    Returns an empty DataFrame unless both classes are present.
    """
    labelled = load_prepared_borrowers(spark, data_dir, rules).filter(is_labelled())
    tight_tolerance_config = replace(
        training, logistic_tolerance=_COEFFICIENT_TOLERANCE
    )
    model = classifiers.fit_logistic(Examples.of(labelled), tight_tolerance_config)
    return classifiers.coefficients(spark, model)


def out_of_fold_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folds: int = 5,
    rules: CleaningRules = CleaningRules(),
    training: Training = Training(),
    policy: TierPolicy = TierPolicy(),
) -> DataFrame:
    """Compute out-of-fold baseline scores and tiers for the labelled borrowers, and write per-fold ROC-AUC.

    Default rates for these tiers avoid the optimistic bias of tiers based on in-sample scores.
    """
    store = Store.open(spark, output_dir)
    labelled = load_prepared_borrowers(spark, data_dir, rules).filter(is_labelled())
    scores = materialize(
        validation.out_of_fold_scores(labelled, folds, training).select(
            ID, LABEL, "fold", SCORE
        )
    )
    by_fold = GroupSpec("fold", range(1, folds + 1))
    tiered, _ = run_in_parallel(
        spark,
        lambda: store.write(
            OUT_OF_FOLD_SCORES, tiers.fit_cuts(scores, policy).assign(scores)
        ),
        lambda: store.write_reports(
            {"fold_metrics": lambda: metrics.ranking_metrics(scores, by_fold)}
        ),
    )
    return tiered
