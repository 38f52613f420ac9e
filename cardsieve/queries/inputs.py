"""Queries for cleaned input data, per-attempt enrichment and data quality reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.operators import history, quality, velocity
from cardsieve.operators.cleaning import PROFILE_TEXT_COLUMNS
from cardsieve.operators.features.measures import RECENT_WINDOW_SIZES
from cardsieve.queries.data_folder import TEST, TRAIN, DataFolder
from cardsieve.sources.layouts import TRANSACTION_FILES, USERS


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training transactions as cleaned, typed payment attempts."""
    return DataFolder(spark, data_dir).attempts()


def clean_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one cleaned profile per training user."""
    return DataFolder(spark, data_dir).profiles()


def enriched_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each attempt with the user profile, outcome flags, country match flags and time since registration."""
    data = DataFolder(spark, data_dir)
    return history.enrich_transactions(data.attempts(), data.profiles()).select(
        "tx_seq",
        "id_user",
        "timestamp_reg",
        *PROFILE_TEXT_COLUMNS,
        *history.OUTCOME_FLAGS,
        *history.COUNTRY_FLAGS,
        "seconds_from_registration",
    )


def transaction_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each attempt's position in its user's transaction history."""
    data = DataFolder(spark, data_dir)
    return history.transaction_history(data.attempts(), data.registrations())


def first_session_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the attempts used to compute each user's first-session features."""
    data = DataFolder(spark, data_dir)
    return history.first_session_attempts(data.attempts(), data.registrations())


def recent_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the attempts used to compute each user's last-10 and last-20 features."""
    return history.last_attempts(
        DataFolder(spark, data_dir).attempts(), max(RECENT_WINDOW_SIZES)
    )


def velocity_per_attempt(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each timestamped attempt, count the user's failures and distinct cards in the trailing 1, 6 and 24 hours."""
    return velocity.velocity_per_attempt(DataFolder(spark, data_dir).attempts())


def holder_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct spellings and users per normalized cardholder name."""
    return quality.holder_name_variants(DataFolder(spark, data_dir).attempts())


def decline_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each distinct decline message to its rule-based error class."""
    return quality.decline_classes(DataFolder(spark, data_dir).lines())


def country_spelling_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List payment countries, flagging those whose spelling causes false country mismatches."""
    data = DataFolder(spark, data_dir)
    return quality.country_spelling_mismatches(data.attempts(), data.profiles())


def input_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that cleaning would replace or drop, per column of the train and test input tables."""
    data = DataFolder(spark, data_dir)
    return quality.input_quality_report(
        {
            "train_transactions": data.verbatim(
                "train_transactions", TRANSACTION_FILES
            ),
            "train_users": data.verbatim("train_users", USERS),
            "test_transactions": data.verbatim("test_transactions", TRANSACTION_FILES),
            "test_users": data.verbatim("test_users", USERS).drop("is_fraud"),
        }
    )


def user_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user ids in each split that violate the assumption of one user row per transacting user."""
    data = DataFolder(spark, data_dir)
    train_df, test_df = (
        quality.check_user_keys(data.lines(split), data.users(split)).select(
            F.lit(split).alias("side"), "*"
        )
        for split in (TRAIN, TEST)
    )
    return train_df.unionByName(test_df)
