"""Evaluation and error analysis of the saved model on the labelled users."""

from pyspark.sql import DataFrame, SparkSession

from cardsieve.operators import blocking, cases, evaluation, profiling, sensitivity
from cardsieve.operators.features.catalog import unpivot_features
from cardsieve.operators.scoring import FLAG_THRESHOLD, score_users, staged_log_loss
from cardsieve.plans.training import export_importance
from cardsieve.queries.data_folder import DataFolder, resolve_output_dir
from cardsieve.sources.scratch import materialize
from cardsieve.sources.sinks import write_audit_trail, write_table


def backtest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label, margin and fraud probability for each labelled user."""
    return _scored_features(spark, data_dir).select(
        "id_user", "is_fraud", "margin", "fraud_proba"
    )


def f1_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return confusion matrix counts and F1 at each of the 98 candidate thresholds."""
    return evaluation.f1_curve(backtest_scores(spark, data_dir))


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the threshold with the highest F1."""
    return evaluation.best_threshold(backtest_scores(spark, data_dir))


def confusion_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the four confusion matrix cohorts at the tuned and fixed thresholds."""
    scored, tuned_threshold = _materialize_and_tune_threshold(
        backtest_scores(spark, data_dir)
    )
    return evaluation.confusion_cohorts(
        scored, {"tuned": tuned_threshold, "fixed": FLAG_THRESHOLD}
    )


def ranked_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank false negatives, true positives and false positives by score within each cohort at the tuned threshold."""
    return evaluation.ranked_cohorts(
        *_materialize_and_tune_threshold(backtest_scores(spark, data_dir))
    )


def cohort_feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, median and range of each numeric feature per cohort at the tuned threshold."""
    scored, tuned_threshold = _materialize_and_tune_threshold(
        _scored_features(spark, data_dir)
    )
    return profiling.feature_profile(
        scored.withColumn("cohort", evaluation.cohort(tuned_threshold)), "cohort"
    )


def segment_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return false negative and false positive rates per category value at the fixed threshold."""
    return evaluation.segment_error_rates(
        _scored_features(spark, data_dir), FLAG_THRESHOLD
    )


def ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact ROC AUC and average precision."""
    return evaluation.ranking_quality(backtest_scores(spark, data_dir))


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed fraud rates across ten score bins."""
    return evaluation.score_calibration(backtest_scores(spark, data_dir))


def logloss_by_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log loss per saved fold and boosting round, marking each fold's best round."""
    data = DataFolder(spark, data_dir)
    return evaluation.with_best_round(
        staged_log_loss(data.labelled_features(), data.model()).drop("users")
    )


def false_alarm_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export all payment attempts of users who are false positives at the tuned threshold."""
    data = DataFolder(spark, data_dir)
    scored, tuned_threshold = _materialize_and_tune_threshold(
        backtest_scores(spark, data_dir)
    )
    audit_trail = cases.false_alarm_audit(
        data.attempts(), data.profiles(), scored, tuned_threshold
    )
    write_audit_trail(audit_trail, resolve_output_dir(spark, out_dir))
    return audit_trail


def misclassified_users(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the features of misclassified users, sorted by user ID, and return them in long format."""
    misclassified = cases.misclassified_users(
        *_materialize_and_tune_threshold(_scored_features(spark, data_dir))
    )
    return unpivot_features(
        write_table(
            misclassified, resolve_output_dir(spark, out_dir), "misclassified_users"
        )
    )


def export_feature_importance(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the saved model's features, ranked by mean split gain across folds."""
    return export_importance(
        DataFolder(spark, data_dir).model(), resolve_output_dir(spark, out_dir)
    )


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much the saved model's performance drops when each feature is permuted across users."""
    data = DataFolder(spark, data_dir)
    return sensitivity.permutation_importance(data.labelled_features(), data.model())


def replay_attempt_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each user after every attempt, to show how early the saved model detects fraud."""
    data = DataFolder(spark, data_dir)
    return sensitivity.replay_attempt_scores(
        data.attempts(), data.profiles(), data.model()
    )


def blocking_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, per threshold, the fraudulent and legitimate amounts stopped by blocking accounts at their first flag."""
    return blocking.blocking_backtest(
        replay_attempt_scores(spark, data_dir), DataFolder(spark, data_dir).attempts()
    )


def _scored_features(spark: SparkSession, data_dir: str) -> DataFrame:
    data = DataFolder(spark, data_dir)
    return score_users(data.labelled_features(), data.model())


def _materialize_and_tune_threshold(scored: DataFrame) -> tuple[DataFrame, float]:
    """Return the scores and tuned threshold. Scores are materialized because both tuning and analysis read them."""
    materialized = materialize(scored)
    return materialized, evaluation.tuned_threshold(materialized)
