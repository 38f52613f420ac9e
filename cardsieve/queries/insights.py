"""Reports that do not require a model: declines, feature distributions and shared-card link analysis."""

from pyspark.sql import DataFrame, SparkSession

from cardsieve.operators import card_links, correlation, monitoring, profiling
from cardsieve.queries.data_folder import TEST, TRAIN, DataFolder


def daily_decline_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate failed payments by day, transaction type and error class."""
    return monitoring.daily_decline_report(DataFolder(spark, data_dir).attempts())


def approx_distinct_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct cards, cardholders and users per payment country and month."""
    return monitoring.approx_distinct_cards(DataFolder(spark, data_dir).attempts())


def approx_top_failing_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the cards that each account for more than 0.1% of all failed payments."""
    return monitoring.approx_top_failing_cards(DataFolder(spark, data_dir).attempts())


def fraud_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud rate and lift among labelled users for each category value."""
    return profiling.fraud_rate_by_category(
        DataFolder(spark, data_dir).labelled_categories()
    )


def feature_label_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-class means and univariate ROC AUC of each numeric feature."""
    return profiling.feature_label_separation(
        DataFolder(spark, data_dir).labelled_features()
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of each numeric feature for fraud and non-fraud users."""
    return profiling.approx_feature_quantiles(
        DataFolder(spark, data_dir).labelled_features()
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson and Spearman correlations for each pair of numeric features."""
    return correlation.feature_correlations(DataFolder(spark, data_dir).features())


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the distribution drift of each numeric feature between the training and test users."""
    data = DataFolder(spark, data_dir)
    return profiling.feature_drift(data.features(TRAIN), data.features(TEST))


def shared_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cards used by more than one account across the train and test transactions."""
    return card_links.shared_cards(*_load_all_attempts_and_labels(spark, data_dir))


def card_sharing_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts into rings, the connected components of the shared-card graph."""
    return card_links.card_sharing_rings(
        *_load_all_attempts_and_labels(spark, data_dir)
    )


def hops_from_known_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hops in the shared-card graph from each account to the nearest known fraud account."""
    return card_links.hops_from_known_fraud(
        *_load_all_attempts_and_labels(spark, data_dir)
    )


def _load_all_attempts_and_labels(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    data = DataFolder(spark, data_dir)
    return data.attempts(TRAIN).unionByName(
        data.attempts(TEST), allowMissingColumns=True
    ), data.profiles(TRAIN)
