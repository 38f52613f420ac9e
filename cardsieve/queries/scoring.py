"""Score the test users with the saved model, explain its predictions and process incremental batches."""

from pyspark.sql import DataFrame, SparkSession

from cardsieve.operators import behaviour, encoding, scoring
from cardsieve.operators.cases import CASE_FEATURES
from cardsieve.operators.features.catalog import unpivot_features
from cardsieve.operators.importance import input_usage
from cardsieve.operators.precedents import find_similar_cases
from cardsieve.plans import scoring as job
from cardsieve.plans.refresh import IncrementalStore
from cardsieve.queries.data_folder import NEW, TEST, DataFolder, resolve_output_dir
from cardsieve.sources.booster_files import read_booster, write_booster
from cardsieve.sources.models import load_columns
from cardsieve.sources.scratch import materialize
from cardsieve.sources.sinks import read_case_batches, write_table


def score_and_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the full scoring job and return each user's score, fraud flag and case batch."""
    paths = DataFolder(spark, data_dir).paths(TEST)
    result = job.score_and_export(
        spark, *paths, data_dir, resolve_output_dir(spark, out_dir)
    )
    scores = result.scores.select("id_user", "fraud_proba", "is_fraud")
    return scores.join(result.cases.select("id_user", "batch"), "id_user", "left")


def export_case_batches(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the scoring job and read the exported cases back from its output files."""
    out_dir = resolve_output_dir(spark, out_dir)
    job.score_and_export(
        spark, *DataFolder(spark, data_dir).paths(TEST), data_dir, out_dir
    )
    return read_case_batches(spark, out_dir)


def aligned_scoring_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the test users' model inputs aligned to the saved model's training columns."""
    return encoding.input_cells(
        DataFolder(spark, data_dir).features(TEST), load_columns(spark, data_dir)
    )


def unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the test users' out-of-vocabulary category values, which the saved model silently ignores."""
    return encoding.unseen_categories(
        DataFolder(spark, data_dir).categories(TEST), load_columns(spark, data_dir)
    )


def fold_model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each test user's scores across all saved fold models."""
    data = DataFolder(spark, data_dir)
    return scoring.fold_model_agreement(data.features(TEST), data.model())


def model_input_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each production model input's gain, number of test users reaching its splits and effect on scores."""
    data = DataFolder(spark, data_dir)
    return input_usage(data.features(TEST), data.model())


def exported_model_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the production model as an XGBoost file and compare each test user's score before and after export."""
    data = DataFolder(spark, data_dir)
    model = data.model()
    exported_model = read_booster(
        spark, write_booster(model, resolve_output_dir(spark, out_dir))
    )
    comparison_df = scoring.compare_scores(data.features(TEST), model, exported_model)
    return comparison_df.withColumnRenamed("other_proba", "exported_proba")


def flagged_user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full feature row and score of each flagged user."""
    data = DataFolder(spark, data_dir)
    return scoring.flagged_users(data.features(TEST), data.model())


def flagged_user_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three inputs with the largest positive contributions to each flagged user's score."""
    data = DataFolder(spark, data_dir)
    model = data.model()
    return scoring.top_reasons(scoring.flagged_users(data.features(TEST), model), model)


def flagged_user_patterns(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cluster the flagged users by behaviour and write each cluster's size and feature means."""
    clustered_df = behaviour.cluster_users(_load_flagged_cases(spark, data_dir))
    write_table(
        behaviour.summarize_clusters(clustered_df),
        resolve_output_dir(spark, out_dir),
        "pattern_profiles",
    )
    return clustered_df.drop(*CASE_FEATURES)


def similar_labelled_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flagged user's five nearest neighbours among the labelled users, with their fraud labels."""
    flagged = materialize(_load_flagged_cases(spark, data_dir))
    labelled = (
        DataFolder(spark, data_dir)
        .labelled_features()
        .select("id_user", "is_fraud", *CASE_FEATURES)
    )
    neighbours = find_similar_cases(flagged, materialize(labelled)).join(
        flagged.select("id_user", "fraud_proba"), "id_user"
    )
    return neighbours.select(
        "id_user",
        "similarity_rank",
        "fraud_proba",
        "similar_user",
        "similar_is_fraud",
        "distance",
    )


def merge_new_transactions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store the test transactions, upsert the new batch and return every stored row with its merge action."""
    data = DataFolder(spark, data_dir)
    store = IncrementalStore(spark, resolve_output_dir(spark, out_dir))
    store.start(data.lines(TEST))
    merge_actions = store.apply(data.lines(NEW)).lines.select("tx_seq", "merge_action")
    return (
        store.log.read()
        .join(merge_actions, "tx_seq", "left")
        .fillna({"merge_action": "unchanged"})
    )


def refresh_user_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store the test users' features, apply the new batch and return the stored features in long format."""
    data = DataFolder(spark, data_dir)
    store = IncrementalStore(
        spark, resolve_output_dir(spark, out_dir), data.users(TEST)
    )
    store.start(data.lines(TEST))
    affected_users = store.apply(data.lines(NEW)).affected.selectExpr(
        "id_user", "true AS refreshed"
    )
    features = (
        store.features.read()
        .join(affected_users, "id_user", "left")
        .fillna({"refreshed": False})
    )
    return unpivot_features(features, trailing=["refreshed"])


def rescore_changed_users(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store the test users' predictions, apply the new batch and return the affected users' flag transitions."""
    data = DataFolder(spark, data_dir)
    store = IncrementalStore(
        spark, resolve_output_dir(spark, out_dir), data.users(TEST), data.model()
    )
    store.start(data.lines(TEST))
    return store.apply(data.lines(NEW)).transitions


def _load_flagged_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return flagged_user_features(spark, data_dir).select(
        "id_user", "fraud_proba", *CASE_FEATURES
    )
