"""Feature queries for the training users: the full table, individual feature families and monthly snapshots."""

from pyspark.sql import DataFrame, SparkSession

from cardsieve.operators import velocity
from cardsieve.operators.features import families
from cardsieve.operators.features.catalog import unpivot_features
from cardsieve.operators.features.measures import PRESSURE
from cardsieve.plans.features import backfill_snapshots, build_features
from cardsieve.queries.data_folder import TRAIN, DataFolder, resolve_output_dir


def user_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 73-column feature table, with one row per user with payment attempts."""
    return DataFolder(spark, data_dir).features()


def labelled_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the features and label of each labelled user, for use as training data."""
    return DataFolder(spark, data_dir).labelled_features()


def build_user_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the feature table and return it in long format, one row per user and feature."""
    paths = DataFolder(spark, data_dir).paths(TRAIN)
    return unpivot_features(
        build_features(spark, *paths, resolve_output_dir(spark, out_dir))
    )


def monthly_feature_snapshots(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write month-end snapshots of the feature table and return them all in long format."""
    paths = DataFolder(spark, data_dir).paths(TRAIN)
    snapshots = backfill_snapshots(spark, *paths, resolve_output_dir(spark, out_dir))
    return unpivot_features(snapshots, ["snapshot_month", "id_user"])


def outcome_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count attempts, successes, failures and fraud declines per user."""
    return families.outcome_features(DataFolder(spark, data_dir).attempts())


def amount_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics of transaction amounts per user."""
    return families.amount_features(DataFolder(spark, data_dir).attempts())


def card_holder_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct cards, cardholder names and error groups per user."""
    return families.card_holder_features(DataFolder(spark, data_dir).attempts())


def country_match_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute match rates between registration, card and payment countries per user."""
    data = DataFolder(spark, data_dir)
    return families.country_match_features(data.attempts(), data.profiles())


def timing_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time from registration to payment and transaction velocity per user."""
    data = DataFolder(spark, data_dir)
    return families.timing_features(data.attempts(), data.registrations())


def pressure_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return risk ratios and interaction terms per user. Spark prunes the other features from the query plan."""
    return DataFolder(spark, data_dir).features().select("id_user", *PRESSURE.names)


def change_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count changes of cardholder name, transaction type and payment country per user."""
    return families.change_features(DataFolder(spark, data_dir).attempts())


def top_category_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's most frequent error group, transaction type, payment country and card country."""
    return families.top_category_features(DataFolder(spark, data_dir).attempts())


def first_session_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each user's first five attempts together with any others in the first hour after registration."""
    data = DataFolder(spark, data_dir)
    return families.first_session_features(data.attempts(), data.registrations())


def recent_activity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each user's last 10 and last 20 attempts."""
    return families.recent_activity_features(DataFolder(spark, data_dir).attempts())


def peak_failure_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's maximum failure count over rolling 1, 6 and 24 hour windows."""
    return velocity.rolling_peaks(
        DataFolder(spark, data_dir).attempts(), kinds=[velocity.FAILS]
    )


def peak_card_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's maximum distinct card count over rolling 1, 6 and 24 hour windows."""
    return velocity.rolling_peaks(
        DataFolder(spark, data_dir).attempts(), kinds=[velocity.CARDS]
    )


def profile_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the profile categories, email domain and organic traffic flag for each user with payment attempts."""
    data = DataFolder(spark, data_dir)
    return families.profile_features(data.attempts(), data.profiles())


def burst_pressure_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 users by burst pressure, a score of recent failures, fraud declines and distinct cards."""
    return families.top_burst_pressure_users(DataFolder(spark, data_dir).attempts())
