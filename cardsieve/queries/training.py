"""Training queries: the training matrix, cross-validation folds, model fitting and evaluation."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.operators import encoding, evaluation, folds
from cardsieve.operators.boosting import BoosterSettings, cross_validate
from cardsieve.operators.importance import top_features
from cardsieve.operators.model import FraudModel
from cardsieve.operators.scoring import out_of_fold_scores
from cardsieve.operators.screening import fit_screening_rules
from cardsieve.operators.training_matrix import input_bins
from cardsieve.plans import scoring, training
from cardsieve.queries.data_folder import TEST, TRAIN, DataFolder, resolve_output_dir
from cardsieve.sources.models import load_model, save_columns
from cardsieve.sources.scratch import materialize

DEFAULT_ROUNDS = BoosterSettings.rounds

MAX_DEPTH_GRID = (3, 5)
LEARNING_RATE_GRID = (0.035, 0.1)

HOLDOUT_START = datetime(2025, 5, 1, tzinfo=UTC)


def training_vocabulary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build and save the ordered list of model input columns."""
    vocabulary = encoding.build_vocabulary(
        DataFolder(spark, data_dir).labelled_categories()
    )
    return save_columns(vocabulary.drop("users"), resolve_output_dir(spark, out_dir))


def training_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled users' model inputs in long format, omitting one-hot indicators that are zero."""
    labelled = materialize(DataFolder(spark, data_dir).labelled_features())
    return encoding.input_cells(
        labelled, encoding.build_vocabulary(labelled), ["id_user", "is_fraud"]
    )


def training_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one sparse feature vector per labelled user, for use with any estimator."""
    labelled = materialize(DataFolder(spark, data_dir).labelled_features())
    return encoding.input_vectors(
        labelled, materialize(encoding.build_vocabulary(labelled)), ["is_fraud"]
    )


def training_input_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the histogram bins used for tree splits on each numeric input, with user counts."""
    return input_bins(DataFolder(spark, data_dir).labelled_features())


def fraud_screening_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a few short rules that best separate fraud from non-fraud users, for manual screening."""
    return fit_screening_rules(
        materialize(DataFolder(spark, data_dir).labelled_features())
    )


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each labelled user to a stratified cross-validation fold."""
    data = DataFolder(spark, data_dir)
    return folds.assign_stratified_folds(
        folds.labelled_users(data.attempts(), data.profiles())
    )


def fold_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the positive (fraud) class weight for each fold."""
    return folds.fold_class_weights(stratified_folds(spark, data_dir))


def train_fraud_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rounds: int = DEFAULT_ROUNDS,
) -> DataFrame:
    """Run the full training job and return the out-of-fold scores with the tuned threshold."""
    paths = DataFolder(spark, data_dir).paths(TRAIN)
    result = training.train_fraud_model(
        spark, *paths, resolve_output_dir(spark, out_dir), BoosterSettings(rounds)
    )
    return result.scores.withColumns(
        {"threshold": F.lit(result.summary["threshold"]), "rounds": F.lit(rounds)}
    )


def training_run_review(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rounds: int = DEFAULT_ROUNDS,
) -> DataFrame:
    """Run the training job and return each user's stored results alongside the reloaded fold model's score."""
    data = DataFolder(spark, data_dir)
    run = training.train_fraud_model(
        spark,
        *data.paths(TRAIN),
        resolve_output_dir(spark, out_dir),
        BoosterSettings(rounds),
    )
    reloaded_scores = out_of_fold_scores(
        run.scores.join(data.features(), "id_user"), load_model(spark, run.model_dir)
    )
    last_round = run.curve.filter(F.col("round_no") == rounds)
    logloss_by_fold = last_round.selectExpr(
        "map_from_entries(collect_list(struct(fold, logloss)))"
    )
    return reloaded_scores.join(
        run.cohorts.select("id_user", "cohort", "cohort_rank"), "id_user", "left"
    ).select(
        "id_user",
        "is_fraud",
        "fold",
        "oof_proba",
        F.lit(run.summary["threshold"]).alias("threshold"),
        F.lit(rounds).alias("rounds"),
        F.coalesce("cohort", F.lit("cleared")).alias("cohort"),
        "cohort_rank",
        logloss_by_fold.scalar()[F.col("fold")].alias("fold_logloss"),
        F.col("fraud_proba").alias("reloaded_proba"),
    )


def train_and_score_new_users(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rounds: int = DEFAULT_ROUNDS,
) -> DataFrame:
    """Train and save the last fold's model, then score the test users using only the saved model artifacts."""
    data = DataFolder(spark, data_dir)
    out_dir = resolve_output_dir(spark, out_dir)
    model_dir = training.fit_last_fold(
        spark, *data.paths(TRAIN), f"{out_dir}/training", BoosterSettings(rounds)
    )
    result = scoring.score_and_export(
        spark, *data.paths(TEST), model_dir, f"{out_dir}/scoring"
    )
    return result.scores.selectExpr(
        "id_user", "fraud_proba", "is_fraud", f"{rounds} AS rounds"
    )


def fit_weighted_classifier(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rounds: int = DEFAULT_ROUNDS,
) -> DataFrame:
    """Fit and save one model on all labelled users, and return their scores from the reloaded model."""
    paths = DataFolder(spark, data_dir).paths(TRAIN)
    model, scores = training.fit_service_model(
        spark, *paths, resolve_output_dir(spark, out_dir), BoosterSettings(rounds)
    )
    weight_col = F.lit(model.settings["positive_weight"]).alias("positive_weight")
    return scores.select(
        "id_user", "is_fraud", weight_col, "fraud_proba", F.lit(rounds).alias("rounds")
    )


def cross_validation_curve(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rounds: int = DEFAULT_ROUNDS,
) -> DataFrame:
    """Return each fold's validation log loss after each boosting round."""
    data = DataFolder(spark, data_dir)
    return training.validation_curve(
        data.lines(),
        data.users(labelled=True),
        BoosterSettings(rounds),
        _fit_cache_dir(out_dir),
    )


def held_out_thresholds(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rounds: int = DEFAULT_ROUNDS,
) -> DataFrame:
    """Train the fold models and evaluate each fold at the threshold tuned on the other folds' out-of-fold scores."""
    return evaluation.held_out_thresholds(
        out_of_fold_scores(*_train_fold_models(spark, data_dir, out_dir, rounds))
    )


def trained_top_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rounds: int = DEFAULT_ROUNDS,
) -> DataFrame:
    """Train the fold models, export the gain importance of all inputs and return the top 100."""
    _, model = _train_fold_models(spark, data_dir, out_dir, rounds)
    importance = training.export_importance(model, resolve_output_dir(spark, out_dir))
    return top_features(importance).select(
        "importance_rank", "feature", "gain_importance", "folds_used"
    )


def tune_booster_settings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rounds: int = DEFAULT_ROUNDS,
) -> DataFrame:
    """Run a grid search over tree depth and learning rate, scored by cross-validated F1."""
    data = DataFolder(spark, data_dir)
    candidates = [
        BoosterSettings(rounds, depth, rate)
        for depth in MAX_DEPTH_GRID
        for rate in LEARNING_RATE_GRID
    ]
    return training.compare_settings(
        data.lines(), data.users(labelled=True), candidates, _fit_cache_dir(out_dir)
    )


def out_of_time_validation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rounds: int = DEFAULT_ROUNDS,
) -> DataFrame:
    """Score users who registered on or after ``HOLDOUT_START`` with a model trained on earlier users."""
    data = DataFolder(spark, data_dir)
    settings = BoosterSettings(rounds)
    transactions = data.lines()
    users = data.users(labelled=True)
    scores = training.validate_out_of_time(
        transactions, users, HOLDOUT_START, settings, _fit_cache_dir(out_dir)
    )
    return scores.withColumn("rounds", F.lit(rounds))


def refit_saved_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refit the production model's node values on the labelled users, keeping its splits, and save the result."""
    paths = DataFolder(spark, data_dir).paths(TRAIN)
    return training.refit_saved_model(
        spark, *paths, data_dir, resolve_output_dir(spark, out_dir)
    )


def _train_fold_models(
    spark: SparkSession, data_dir: str, out_dir: str | None, rounds: int
) -> tuple[DataFrame, FraudModel]:
    """Run cross-validation and return the labelled features with fold assignments and the model for all folds."""
    data = DataFolder(spark, data_dir)
    settings = BoosterSettings(rounds)
    features_with_folds = training.build_features_with_folds(
        data.lines(), data.users(labelled=True), settings
    )
    (model,) = cross_validate(
        features_with_folds, [settings], progress_dir=_fit_cache_dir(out_dir)
    )
    return features_with_folds, model


def _fit_cache_dir(out_dir: str | None) -> str | None:
    """Return the directory that caches completed fits for reruns, or None if there is no output directory."""
    return out_dir and f"{out_dir}/{training.FITS_SUBDIR}"
