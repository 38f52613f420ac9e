"""Enrich payment attempts with outcome flags, the user's profile and their position in the user's history."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.sql import quoted
from cardsieve.functions.times import HOUR, seconds_between
from cardsieve.operators.cleaning import PROFILE_TEXT_COLUMNS
from cardsieve.operators.ordering import (
    RunningColumns,
    top_n_per_group,
    range_partition,
)
from cardsieve.operators.skew import HotKeys, lookup_join
from cardsieve.sources.scratch import materialize

USER_KEYS = ("id_user",)

OUTCOME_FLAGS = {
    "is_success": "status = 'success'",
    "is_fail": "status = 'fail'",
    "is_fraud_error": "error_group = 'fraud'",
}

# A user without a profile has a null reg_country, which never matches.
COUNTRY_FLAGS = {
    "reg_vs_card_country_match": "reg_country = card_country",
    "reg_vs_payment_country_match": "reg_country = payment_country",
    "card_vs_payment_country_match": "card_country = payment_country",
}


@dataclass(frozen=True)
class FirstSession:
    """Defines a user's first session: their first N attempts, plus any attempt up to ``seconds`` after registration."""

    attempts: int = 5
    seconds: int = HOUR

    @property
    def in_time(self) -> str:
        """SQL predicate for the time limit only. Evaluates to null if either timestamp is null."""
        return f"unix_micros(timestamp_tr) - unix_micros(timestamp_reg) <= {self.seconds * 1_000_000}"

    @property
    def includes(self) -> str:
        """SQL predicate for whether an attempt belongs to the session. Requires ``transactions_order``."""
        return f"(transactions_order <= {self.attempts} OR coalesce({self.in_time}, false))"


def with_outcome_flags(attempts: DataFrame) -> DataFrame:
    """Add the 0/1 ``OUTCOME_FLAGS``. A status such as ``pending`` is neither success nor failure."""
    return _with_flags(attempts, OUTCOME_FLAGS)


def with_country_flags(enriched_df: DataFrame) -> DataFrame:
    """Add the 0/1 ``COUNTRY_FLAGS``. The input must include the user's ``reg_country``."""
    return _with_flags(enriched_df, COUNTRY_FLAGS)


def with_tx_second(attempts: DataFrame) -> DataFrame:
    """Add ``tx_second``, the timestamp floored to whole seconds and the first sort key of ``history_order``."""
    return attempts.withColumn("tx_second", F.expr("unix_seconds(timestamp_tr)"))


def history_order() -> list[Column]:
    """Return the sort order for a user's history: by timestamp, nulls last, with ``tx_seq`` as the tiebreaker.

    Sorting by ``tx_second`` first doesn't change the order, but lets range windows over seconds reuse the sort.
    """
    return [
        F.asc_nulls_last("tx_second"),
        F.asc_nulls_last("timestamp_tr"),
        F.asc("tx_seq"),
    ]


def history_columns(previous: Sequence[str] = ()) -> RunningColumns:
    """Define an attempt's row number, the history length, and a ``prev_<name>`` lag for each given column."""
    return RunningColumns(
        position="transactions_order",
        size="history_length",
        previous={f"prev_{name}": name for name in previous},
    )


def with_history(
    attempts: DataFrame, previous: Sequence[str] = (), profiles: DataFrame | None = None
) -> DataFrame:
    """Add the ``history_columns`` to every attempt and left join ``profiles``, if given.

    Regular users need one shuffle, which the join reuses. Hot keys are spread over many tasks to avoid skew.
    """
    running_cols = history_columns(previous)
    hot_keys = HotKeys.of(attempts)

    def process_regular_users(df: DataFrame) -> DataFrame:
        df = running_cols.in_windows(df, USER_KEYS, history_order())
        return df if profiles is None else df.join(profiles, "id_user", "left")

    def process_hot_users(df: DataFrame) -> DataFrame:
        df = running_cols.across_slices(
            range_partition(materialize(df), USER_KEYS, history_order()), USER_KEYS
        )
        return df if profiles is None else hot_keys.join_in_place(df, profiles)

    return hot_keys.route(
        with_tx_second(attempts), process_regular_users, process_hot_users
    ).drop("tx_second")


def last_attempts(attempts: DataFrame, n: int) -> DataFrame:
    """Return each user's latest ``n`` attempts, ranked in ``order_from_end``. Null timestamps count as most recent."""
    return top_n_per_group(
        attempts,
        USER_KEYS,
        [F.desc_nulls_first("timestamp_tr"), F.desc("tx_seq")],
        n,
        "order_from_end",
    )


def first_session_attempts(
    attempts: DataFrame, profiles: DataFrame, session: FirstSession = FirstSession()
) -> DataFrame:
    """Return the attempts in each user's first session, with their ``transactions_order``."""
    history_df = with_history(
        attempts, profiles=profiles.select("id_user", "timestamp_reg")
    )
    return history_df.filter(session.includes).select(
        *map(quoted, attempts.columns), "transactions_order"
    )


def enrich_transactions(attempts: DataFrame, profiles: DataFrame) -> DataFrame:
    """Join attempts to user profiles and add outcome flags, country flags and ``seconds_from_registration``."""
    joined_df = lookup_join(
        attempts, profiles.select("id_user", "timestamp_reg", *PROFILE_TEXT_COLUMNS)
    )
    elapsed_seconds = seconds_between(F.col("timestamp_reg"), F.col("timestamp_tr"))
    return with_country_flags(with_outcome_flags(joined_df)).withColumn(
        "seconds_from_registration", elapsed_seconds
    )


def transaction_history(
    attempts: DataFrame, profiles: DataFrame, session: FirstSession = FirstSession()
) -> DataFrame:
    """Return each attempt's forward and reverse row numbers, time since the previous attempt and first-session flag."""
    history_df = with_history(
        attempts.select("tx_seq", "id_user", "timestamp_tr"),
        previous=["timestamp_tr"],
        profiles=profiles.select("id_user", "timestamp_reg"),
    )
    return history_df.select(
        "tx_seq",
        "id_user",
        "timestamp_tr",
        "transactions_order",
        F.expr("history_length - transactions_order + 1 AS order_from_end"),
        seconds_between(F.col("prev_timestamp_tr"), F.col("timestamp_tr")).alias(
            "from_last_transaction_seconds"
        ),
        F.expr(f"{session.includes} AS in_first_session"),
    )


def _with_flags(df: DataFrame, conditions: dict[str, str]) -> DataFrame:
    return df.withColumns(
        {
            name: F.expr(f"if({condition}, 1, 0)")
            for name, condition in conditions.items()
        }
    )
