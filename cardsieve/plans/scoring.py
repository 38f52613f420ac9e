"""Batch scoring job: apply a saved model to raw files and export predictions and batches of flagged cases."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cardsieve.operators.cases import CASE_FEATURES, CASES_PER_BATCH, case_batches
from cardsieve.operators.features.table import user_features
from cardsieve.operators.scoring import FLAG_THRESHOLD, predict
from cardsieve.sources.models import load_model
from cardsieve.sources.readers import read_transactions, read_users
from cardsieve.sources.sinks import write_case_batches, write_predictions, write_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ScoringResult:
    """Per-user scores, cases for the flagged users, and the number of flagged users."""

    scores: DataFrame
    cases: DataFrame
    flagged_users: int


def score_and_export(
    spark: SparkSession,
    transactions_path: str,
    users_path: str,
    model_dir: str,
    out_dir: str,
    threshold: float | None = FLAG_THRESHOLD,
    cases_per_batch: int = CASES_PER_BATCH,
) -> ScoringResult:
    """Score every user with payment attempts and write ``scores``, ``predictions`` and ``cases`` to ``out_dir``.

    If ``threshold`` is None, use the threshold tuned during training.
    """
    model = load_model(spark, model_dir)
    threshold = model.tuned_threshold if threshold is None else threshold
    if threshold is None:
        raise ValueError(f"The model in {model_dir} has no tuned threshold")
    features = user_features(
        read_transactions(spark, transactions_path), read_users(spark, users_path)
    )
    predictions = predict(features, model, threshold).select(
        "id_user", "fraud_proba", "is_fraud", *CASE_FEATURES
    )
    scores = write_table(predictions, out_dir, "scores")
    write_predictions(scores, out_dir)
    cases = case_batches(scores, cases_per_batch)
    write_case_batches(cases, out_dir)
    flagged_count = scores.filter("is_fraud = 1").count()
    log.info("Flagged %d users at a threshold of %s", flagged_count, threshold)
    return ScoringResult(scores, cases, flagged_count)
