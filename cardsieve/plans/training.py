"""Training jobs: cross-validation with error analysis, the final fit for serving, and model experiments."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardsieve.functions.numbers import apply_threshold
from cardsieve.operators.boosting import BoosterSettings, cross_validate, fit_classifier
from cardsieve.operators.cases import false_alarm_audit, misclassified_users
from cardsieve.operators.cleaning import clean_transactions, clean_users
from cardsieve.operators.evaluation import (
    best_threshold,
    held_out_thresholds,
    ranked_cohorts,
)
from cardsieve.operators.features.catalog import FEATURES
from cardsieve.operators.features.table import labelled_features
from cardsieve.operators.folds import NUM_FOLDS, assign_stratified_folds
from cardsieve.operators.importance import gain_importance, top_features
from cardsieve.operators.model import FraudModel
from cardsieve.operators.refitting import refit_model
from cardsieve.operators.scoring import out_of_fold_scores, score_users, staged_log_loss
from cardsieve.sources.layouts import union_by_name
from cardsieve.sources.models import load_model, save_model
from cardsieve.sources.readers import read_transactions, read_users
from cardsieve.sources.scratch import materialize
from cardsieve.sources.sinks import (
    write_audit_trail,
    write_importance,
    write_json,
    write_table,
)

MODEL_SUBDIR = "model"
FITS_SUBDIR = "fits"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrainingResult:
    """Outputs of a training run. ``summary`` holds the tuned threshold, its F1 and the cohort sizes."""

    model_dir: str
    summary: dict[str, float]
    scores: DataFrame
    importance: DataFrame
    misclassified: DataFrame
    cohorts: DataFrame
    curve: DataFrame


def train_fraud_model(
    spark: SparkSession,
    log_path: str,
    users_path: str,
    out_dir: str,
    settings: BoosterSettings = BoosterSettings(),
) -> TrainingResult:
    """Cross-validate boosted trees on raw files, tune the threshold and run error analysis.

    Writes ``oof_scores``, ``validation_curve``, ``held_out_thresholds``, ``feature_importance``,
    ``false_alarm_audit``, ``misclassified_users``, ``ranked_cohorts`` and ``model`` to ``out_dir``, then ``summary``
    once all of those are complete. The model contains all folds; the last one is used for serving.

    Each completed fold is checkpointed to ``fits``, so a restarted run fits only the remaining folds. Training
    starts from scratch if the users or settings have changed.
    """
    transactions = read_transactions(spark, log_path)
    users = read_users(spark, users_path, labelled=True)
    cv_features = build_features_with_folds(transactions, users, settings)
    (model,) = cross_validate(
        cv_features, [settings], progress_dir=f"{out_dir}/{FITS_SUBDIR}"
    )
    scored = materialize(out_of_fold_scores(cv_features, model))
    best = best_threshold(scored).first()

    predicted = apply_threshold(F.col("fraud_proba"), best.threshold).alias("oof_pred")
    oof_scores = scored.select(
        "id_user",
        "is_fraud",
        "fold",
        F.col("fraud_proba").alias("oof_proba"),
        predicted,
    )
    scores = write_table(oof_scores, out_dir, "oof_scores")
    importance = export_importance(model, out_dir)
    write_audit_trail(
        false_alarm_audit(
            clean_transactions(transactions), clean_users(users), scored, best.threshold
        ),
        out_dir,
    )
    misclassified = write_table(
        misclassified_users(scored, best.threshold), out_dir, "misclassified_users"
    )
    cohorts = write_table(
        ranked_cohorts(scored, best.threshold, carry=FEATURES),
        out_dir,
        "ranked_cohorts",
    )
    curve = write_table(
        _held_out_curve(cv_features, model), out_dir, "validation_curve"
    )
    write_table(held_out_thresholds(scored), out_dir, "held_out_thresholds")
    save_model(
        replace(model, tuned_threshold=best.threshold), f"{out_dir}/{MODEL_SUBDIR}"
    )

    summary = {
        "threshold": best.threshold,
        "f1": best.f1,
        "missed": best.false_negatives,
        "caught": best.true_positives,
        "false_alarms": best.false_positives,
    }
    write_json(spark, summary, out_dir, "summary")
    log.info("Out-of-fold results: %s", summary)
    return TrainingResult(
        f"{out_dir}/{MODEL_SUBDIR}",
        summary,
        scores,
        importance,
        misclassified,
        cohorts,
        curve,
    )


def fit_last_fold(
    spark: SparkSession,
    log_path: str,
    users_path: str,
    out_dir: str,
    settings: BoosterSettings = BoosterSettings(),
) -> str:
    """Fit and save only the fold that ``train_fraud_model`` uses for serving. Return the model directory."""
    transactions = read_transactions(spark, log_path)
    users = read_users(spark, users_path, labelled=True)
    (model,) = cross_validate(
        build_features_with_folds(transactions, users, settings),
        [settings],
        [NUM_FOLDS],
        f"{out_dir}/{FITS_SUBDIR}",
    )
    save_model(model, f"{out_dir}/{MODEL_SUBDIR}")
    return f"{out_dir}/{MODEL_SUBDIR}"


def fit_service_model(
    spark: SparkSession,
    log_path: str,
    users_path: str,
    out_dir: str,
    settings: BoosterSettings = BoosterSettings(),
) -> tuple[FraudModel, DataFrame]:
    """Fit on all labelled users and save to ``out_dir/model``. Return the reloaded model and the users' scores."""
    transactions = read_transactions(spark, log_path)
    users = read_users(spark, users_path, labelled=True)
    features = materialize(labelled_features(transactions, users))
    save_model(
        fit_classifier(features, settings, f"{out_dir}/{FITS_SUBDIR}"),
        f"{out_dir}/{MODEL_SUBDIR}",
    )
    model = load_model(spark, f"{out_dir}/{MODEL_SUBDIR}")
    return model, score_users(features, model)


def refit_saved_model(
    spark: SparkSession,
    log_path: str,
    users_path: str,
    model_dir: str,
    out_dir: str,
    settings: BoosterSettings = BoosterSettings(),
) -> DataFrame:
    """Re-estimate the serving model's node values and save the result to ``out_dir/model``.

    Returns one row per saved node, with its sample count in ``users``. The original model files are not modified.
    """
    transactions = read_transactions(spark, log_path)
    users = read_users(spark, users_path, labelled=True)
    refitted, node_counts = refit_model(
        labelled_features(transactions, users), load_model(spark, model_dir), settings
    )
    save_model(refitted, f"{out_dir}/{MODEL_SUBDIR}")
    nodes = load_model(spark, f"{out_dir}/{MODEL_SUBDIR}").trees.selectExpr(
        "*", "posexplode(nodes) AS (node_pos, node)"
    )
    return nodes.join(node_counts, ["round_no", "node_pos"]).selectExpr(
        "round_no",
        "node_pos",
        "node.feature IS NULL AS is_leaf",
        "users",
        "node.node_value",
    )


def export_importance(model: FraudModel, out_dir: str) -> DataFrame:
    """Write the gain importance of every feature used by the model's folds, and log the top features."""
    importance = gain_importance(model.trees)
    write_importance(importance, out_dir)
    if log.isEnabledFor(logging.INFO):
        for row in top_features(importance).collect():
            log.info(
                "Importance %3d: %s (mean gain %.6g)",
                row.importance_rank,
                row.feature,
                row.gain_importance,
            )
    return importance


def build_features_with_folds(
    transactions: DataFrame, users: DataFrame, settings: BoosterSettings
) -> DataFrame:
    """Return labelled features with a ``fold`` column, materialized because training reads them many times."""
    features = materialize(labelled_features(transactions, users))
    folds = assign_stratified_folds(
        features.select("id_user", "is_fraud"), seed=settings.seed
    ).drop("is_fraud")
    return materialize(features.join(folds.hint("merge"), "id_user"))


def validation_curve(
    transactions: DataFrame,
    users: DataFrame,
    settings: BoosterSettings = BoosterSettings(),
    checkpoint_dir: str | None = None,
) -> DataFrame:
    """Return the held-out log loss per fold and boosting round, to help choose the number of trees."""
    cv_features = build_features_with_folds(transactions, users, settings)
    (model,) = cross_validate(cv_features, [settings], progress_dir=checkpoint_dir)
    return _held_out_curve(cv_features, model)


def _held_out_curve(cv_features: DataFrame, model: FraudModel) -> DataFrame:
    return staged_log_loss(cv_features, model, held_out=True).selectExpr(
        "fold",
        "round_no",
        "sum(users) OVER (PARTITION BY round_no) AS labelled_users",
        "users AS held_out_users",
        "logloss",
    )


def compare_settings(
    transactions: DataFrame,
    users: DataFrame,
    candidates: Sequence[BoosterSettings],
    checkpoint_dir: str | None = None,
) -> DataFrame:
    """Return each candidate's best out-of-fold F1 on the same folds. Ties go to the earliest candidate."""
    cv_features = build_features_with_folds(transactions, users, candidates[0])
    labelled_count = cv_features.count()
    models = cross_validate(cv_features, candidates, progress_dir=checkpoint_dir)
    results = [
        best_threshold(out_of_fold_scores(cv_features, model)).selectExpr(
            f"{setting_no} AS setting_no",
            f"{settings.max_depth} AS max_depth",
            f"{settings.learning_rate}D AS learning_rate",
            f"{settings.rounds} AS rounds",
            f"{labelled_count}L AS labelled_users",
            "threshold",
            "f1",
        )
        for setting_no, (settings, model) in enumerate(zip(candidates, models), 1)
    ]
    rank = F.row_number().over(Window.orderBy(F.desc("f1"), "setting_no"))
    return union_by_name(results).withColumn("is_best", rank == 1)


def validate_out_of_time(
    transactions: DataFrame,
    users: DataFrame,
    cutoff: datetime,
    settings: BoosterSettings = BoosterSettings(),
    checkpoint_dir: str | None = None,
) -> DataFrame:
    """Score the users who registered at or after ``cutoff`` with a model fitted on all other labelled users."""
    features = materialize(
        labelled_features(transactions, users, carry=["timestamp_reg"])
    )
    is_held_out = F.coalesce(
        F.col("timestamp_reg") >= cutoff.replace(tzinfo=cutoff.tzinfo or UTC),
        F.lit(False),
    )
    model = fit_classifier(features.filter(~is_held_out), settings, checkpoint_dir)
    return score_users(features.filter(is_held_out), model).selectExpr(
        "id_user",
        "is_fraud",
        f"{model.settings['training_users']}L AS training_users",
        "fraud_proba",
    )
