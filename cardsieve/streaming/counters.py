"""Running counts computed with Spark's stateful streaming aggregation. Changed rows are upserted."""

from pyspark.sql import DataFrame

from cardsieve.operators.cleaning import clean_transactions
from cardsieve.operators.features.families import outcome_features
from cardsieve.operators.monitoring import hourly_declines
from cardsieve.streaming.live_table import LiveTable


class OutcomeCounters(LiveTable):
    """Running counts of attempts, successes, failures and fraud declines per user."""

    output_mode = "update"

    def prepare(self, transactions_df: DataFrame) -> DataFrame:
        return outcome_features(clean_transactions(transactions_df))


class HourlyDeclines(LiveTable):
    """Attempt and decline counts per hour and payment country. Late data updates its event-time hour."""

    keys = ("hour_start", "payment_country")
    output_mode = "update"

    def prepare(self, transactions_df: DataFrame) -> DataFrame:
        return hourly_declines(clean_transactions(transactions_df))
