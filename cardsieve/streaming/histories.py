"""Streaming jobs whose results depend on the event-time order of each user's attempts.

State is stored in tables rather than per-key state stores. A bot's history would be too large for a
single key, and tables let each micro-batch reuse the batch operators and their skew handling.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.operators.cleaning import (
    clean_transactions,
    clean_user_rows,
    clean_users,
)
from cardsieve.operators.features.catalog import (
    PEAK_FEATURES,
    recent_activity_feature_names,
)
from cardsieve.operators.features.families import recent_activity_family
from cardsieve.operators.features.measures import (
    RECENT_WINDOW_SIZES,
    Family,
    first_session_family,
)
from cardsieve.operators.features.table import FEATURE_SOURCE_COLUMNS, feature_table
from cardsieve.operators.history import (
    FirstSession,
    last_attempts,
    with_history,
    with_outcome_flags,
)
from cardsieve.operators.model import FraudModel
from cardsieve.operators.scoring import FLAG_THRESHOLD, predict
from cardsieve.operators.skew import size_aware_join
from cardsieve.operators.velocity import WINDOW_DURATIONS, rolling_peaks
from cardsieve.sources.scratch import materialize
from cardsieve.sources.tables import AppendOnlyTable, KeyedTable
from cardsieve.streaming.live_table import LiveTable

_OUTCOME_COLUMNS = ("tx_seq", "timestamp_tr", "status", "error_group")


class RecentActivity(LiveTable):
    """Features over each user's last 10 and 20 attempts. Only the last 20 attempts are kept as state."""

    _KEPT = (
        *_OUTCOME_COLUMNS,
        "card_mask_hash",
        "card_holder_norm",
        "transaction_type",
    )

    def prepare(self, transactions_df: DataFrame) -> DataFrame:
        return clean_transactions(transactions_df).select("id_user", *self._KEPT)

    def changed_rows(self, batch_df: DataFrame) -> DataFrame:
        candidates_df = batch_df
        if self.table.exists():
            candidates_df = materialize(batch_df, compression="zstd")
            stored_df = self.table.lookup(candidates_df).selectExpr(
                "id_user", "inline(last_attempts)"
            )
            candidates_df = candidates_df.unionByName(stored_df)
        family = recent_activity_family() + Family(
            {"last_attempts": f"collect_list(struct({', '.join(self._KEPT)}))"}
        )
        aggregated_df = family.measure(
            with_outcome_flags(last_attempts(candidates_df, max(RECENT_WINDOW_SIZES)))
        )
        return family.derive(
            aggregated_df, names=[*recent_activity_feature_names(), "last_attempts"]
        )

    def read(self) -> DataFrame:
        return super().read().drop("last_attempts")


class RollingPeaks(LiveTable):
    """Each user's peak failure and distinct card counts over rolling windows of 1, 6 and 24 hours.

    A new attempt can only increase a peak, and only in windows that contain it. History is therefore partitioned by
    day, and each micro-batch recomputes the days around its attempts and keeps the maximum of the old and new peaks.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.history = AppendOnlyTable(
            self.store, "history", ["tx_day", "id_user", "tx_seq"], place="tx_day"
        )

    def prepare(self, transactions_df: DataFrame) -> DataFrame:
        day_expr = f"floor(unix_seconds(timestamp_tr) / {max(WINDOW_DURATIONS.values())}) AS tx_day"
        return clean_transactions(transactions_df).selectExpr(
            "id_user", *_OUTCOME_COLUMNS, "card_mask_hash", day_expr
        )

    def changed_rows(self, batch_df: DataFrame) -> DataFrame:
        new_df = materialize(batch_df)
        if self.table.exists():
            peaks_df = rolling_peaks(
                new_df.unionByName(self._within_reach(new_df))
            ).unionByName(self.table.lookup(new_df))
        else:
            peaks_df = rolling_peaks(new_df)
        self.history.append(new_df.filter("tx_day IS NOT NULL"))
        return peaks_df.groupBy("id_user").agg(
            *[F.max(name).alias(name) for name in PEAK_FEATURES]
        )

    def _within_reach(self, new_df: DataFrame) -> DataFrame:
        """Return each user's stored attempts from the same, previous and next day as their new attempts."""
        days_df = new_df.selectExpr(
            "id_user", "explode(sequence(tx_day - 1, tx_day + 1)) AS tx_day"
        )
        join_key = F.struct("id_user", "tx_day").alias("user_day")
        stored_df = self.history.near(days_df).select("*", join_key)
        matched_df = size_aware_join(
            stored_df, days_df.select(join_key).distinct(), "user_day", "left_semi"
        )
        return materialize(matched_df.drop("user_day"))


class FirstSessions(LiveTable):
    """Each user's first-session features, computed from a stream of attempts and a stream of registrations.

    Either may arrive first. The earliest valid registration timestamp is used, regardless of arrival order. That
    timestamp can only decrease and an attempt's rank can only increase, so once a user has a registration,
    attempts outside their first session can never affect the result and are deleted from the history.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.history = KeyedTable(
            self.store, "history", ["id_user", "arrival"], place="hash(id_user)"
        )

    def prepare(self, transactions_df: DataFrame, users: DataFrame) -> DataFrame:
        attempts_df = clean_transactions(transactions_df).selectExpr(
            "id_user", *_OUTCOME_COLUMNS, "true AS is_attempt"
        )
        registrations_df = clean_user_rows(users).selectExpr(
            "id_user", "timestamp_reg", "false AS is_attempt"
        )
        return attempts_df.unionByName(registrations_df, allowMissingColumns=True)

    def changed_rows(self, batch_df: DataFrame) -> DataFrame:
        arrival_expr = f"struct({self.store.version}L AS batch, monotonically_increasing_id() AS line) AS arrival"
        batch_df = materialize(batch_df.selectExpr("*", arrival_expr))
        registrations_df = batch_df.select("id_user", "timestamp_reg")
        new_df = attempts_df = batch_df.filter("is_attempt").drop(
            "is_attempt", "timestamp_reg"
        )
        if self.table.exists():
            registrations_df = registrations_df.unionByName(
                self.table.lookup(batch_df).select(registrations_df.columns)
            )
            attempts_df = materialize(new_df.unionByName(self.history.lookup(batch_df)))
        affected_users_df = materialize(
            registrations_df.groupBy("id_user").agg(
                F.min("timestamp_reg").alias("timestamp_reg")
            )
        )

        ordered_df = materialize(with_history(attempts_df, profiles=affected_users_df))
        should_retain = F.expr(f"timestamp_reg IS NULL OR {FirstSession().includes}")
        is_new = F.col("arrival.batch") == self.store.version
        self.history.upsert(
            ordered_df.filter(is_new & should_retain).select(new_df.columns),
            ordered_df.filter(~is_new & ~should_retain),
        )
        # Left join so that users with no attempts yet keep a row that stores their registration timestamp.
        return affected_users_df.join(
            first_session_family().compute(with_outcome_flags(ordered_df)),
            "id_user",
            "left",
        )

    def read(self) -> DataFrame:
        return (
            super()
            .read()
            .filter("fs_transactions_count IS NOT NULL")
            .drop("timestamp_reg")
        )


class FraudScores(LiveTable):
    """Each user's fraud score and flag. Users are rescored on their full history, which is partitioned by user."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        users: DataFrame,
        model: FraudModel,
        threshold: float = FLAG_THRESHOLD,
    ):
        super().__init__(spark, folder)
        self.history = AppendOnlyTable(
            self.store, "history", ["id_user", "tx_seq"], place="hash(id_user)"
        )
        self.profiles = materialize(clean_users(users))
        self.model = model
        self.threshold = threshold

    def prepare(self, transactions_df: DataFrame) -> DataFrame:
        return clean_transactions(transactions_df).select(*FEATURE_SOURCE_COLUMNS)

    def changed_rows(self, batch_df: DataFrame) -> DataFrame:
        new_df = materialize(batch_df)
        self.history.append(new_df)
        profiles_df = self.profiles.join(
            new_df.select("id_user").distinct(), "id_user", "left_semi"
        )
        features_df = feature_table(self.history.lookup(new_df), profiles_df)
        predictions_df = predict(features_df, self.model, self.threshold)
        return predictions_df.select(
            "id_user", "transaction_number", "fraud_proba", "is_fraud"
        )
