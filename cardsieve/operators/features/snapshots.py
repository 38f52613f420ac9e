"""Point-in-time snapshots of the feature table at each month end."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardsieve.functions.times import utc_month
from cardsieve.operators.cleaning import clean_users
from cardsieve.operators.features.table import (
    FEATURE_SOURCE_COLUMNS,
    FeatureBuilder,
    clean_and_find_hot_users,
)
from cardsieve.sources.scratch import materialize


def monthly_snapshots(
    raw_transactions: DataFrame,
    raw_users: DataFrame,
    months: Sequence[date] | None = None,
) -> DataFrame:
    """Build one feature row per user and active UTC month, using their attempts up to the end of that month.

    ``snapshot_month`` is the first day of the month, and ``months`` restricts the result to the given months.
    Attempts with a null timestamp are excluded. Each attempt is reprocessed for every later month in
    which its user was active, so run long backfills a few months at a time.
    """
    attempts, hot_keys = clean_and_find_hot_users(raw_transactions)
    builder = FeatureBuilder(
        clean_users(raw_users), hot_keys, keys=["id_user", "snapshot_month"]
    )
    selected_month = F.col("tx_month")
    if months is not None:
        selected_month = F.when(
            selected_month.isin([month.replace(day=1) for month in months]),
            selected_month,
        )

    def build_non_skewed(df: DataFrame) -> DataFrame:
        # Explode after the single shuffle, so each attempt is shuffled only once.
        active_months = F.collect_set(selected_month).over(
            Window.partitionBy("id_user")
        )
        return builder.ordinary_users(
            _explode_snapshots(df.withColumn("active_months", active_months))
        )

    def build_skewed(df: DataFrame) -> DataFrame:
        df = materialize(df)
        active_months_df = df.groupBy("id_user").agg(
            F.collect_set(selected_month).alias("active_months")
        )
        return builder.hot_users(
            _explode_snapshots(hot_keys.join_in_place(df, active_months_df))
        )

    attempts_with_month = attempts.select(
        *FEATURE_SOURCE_COLUMNS, utc_month(F.col("timestamp_tr")).alias("tx_month")
    )
    return hot_keys.route(attempts_with_month, build_non_skewed, build_skewed)


def _explode_snapshots(attempts: DataFrame) -> DataFrame:
    return attempts.withColumn("snapshot_month", F.explode("active_months")).filter(
        "tx_month <= snapshot_month"
    )
