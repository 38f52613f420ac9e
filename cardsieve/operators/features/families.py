"""Compute individual feature families, each with the cheapest plan that tolerates skew from hot users.

The feature functions take cleaned payment attempts and return one row per user with at least one attempt.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.text import email_domain
from cardsieve.operators.features import measures as m
from cardsieve.operators.features.catalog import (
    CATEGORICAL_FEATURES,
    recent_activity_feature_names,
)
from cardsieve.operators.history import (
    USER_KEYS,
    FirstSession,
    last_attempts,
    with_country_flags,
    with_history,
    with_outcome_flags,
)
from cardsieve.operators.ordering import top_n
from cardsieve.operators.skew import lookup_join


def outcome_features(attempts: DataFrame) -> DataFrame:
    """Count attempts, successes, failures and fraud declines and compute their rates. Supports streaming input."""
    return m.OUTCOMES.compute(with_outcome_flags(attempts))


def amount_features(attempts: DataFrame) -> DataFrame:
    """Compute the mean, sample standard deviation, minimum and maximum amount."""
    return m.AMOUNTS.compute(attempts)


def card_holder_features(attempts: DataFrame) -> DataFrame:
    """Compute exact distinct counts of cards, cardholders and error groups, and the ratios between holders and cards."""
    return m.CARDINALITY.derive(
        aggregate_value_counts(attempts, list(m.DISTINCT_COUNT_SOURCES))
    )


def top_category_features(attempts: DataFrame) -> DataFrame:
    """Compute the mode of error group, transaction type, payment country and card country. Ties go to the smallest value."""
    return aggregate_value_counts(attempts, list(m.MODE_SOURCES))


def country_match_features(attempts: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compute the match rates between registration, card and payment country."""
    countries = attempts.select("tx_seq", "id_user", "card_country", "payment_country")
    enriched_df = lookup_join(countries, profiles.select("id_user", "reg_country"))
    return m.COUNTRY_MATCHES.compute(with_country_flags(enriched_df))


def timing_features(attempts: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compute the time from registration to the first and last attempt, the mean interval, and failures per active hour."""
    aggregated_df = m.TIMING.measure(with_outcome_flags(attempts))
    return m.TIMING.derive(
        aggregated_df.join(
            profiles.select("id_user", "timestamp_reg"), "id_user", "left"
        )
    )


def change_features(attempts: DataFrame) -> DataFrame:
    """Count changes in cardholder, transaction type and payment country between consecutive attempts."""
    lag_columns = list(m.CHANGE_COUNT_SOURCES.values())
    return m.CHANGES.compute(
        with_history(
            attempts.select("tx_seq", "id_user", "timestamp_tr", *lag_columns),
            lag_columns,
        )
    )


def first_session_features(
    attempts: DataFrame, profiles: DataFrame, session: FirstSession = FirstSession()
) -> DataFrame:
    """Count attempts, failures and fraud declines in the first session and compute their rates."""
    history_df = with_history(
        attempts.select("tx_seq", "id_user", "timestamp_tr", "status", "error_group"),
        profiles=profiles.select("id_user", "timestamp_reg"),
    )
    return m.first_session_family(session).compute(with_outcome_flags(history_df))


def recent_activity_family(counts: Sequence[int] = m.RECENT_WINDOW_SIZES) -> m.Family:
    """Combine the recent-activity and burst pressure families for each window size in ``counts``."""
    return sum(
        (
            m.recent_family(window_size) + m.burst_family(window_size)
            for window_size in counts
        ),
        m.Family(),
    )


def recent_activity_features(
    attempts: DataFrame, counts: Sequence[int] = m.RECENT_WINDOW_SIZES
) -> DataFrame:
    """Compute outcomes, distinct counts and burst pressure over the last N attempts (10 and 20 by default)."""
    family = recent_activity_family(counts)
    aggregated_df = family.measure(
        last_attempts(with_outcome_flags(attempts), max(counts))
    )
    return family.derive(aggregated_df, names=recent_activity_feature_names(counts))


def top_burst_pressure_users(attempts: DataFrame, limit: int = 100) -> DataFrame:
    """Return the top users by burst pressure (failures, fraud declines and distinct cards) over their last 20 attempts."""
    order_by = [F.desc("last20_burst_pressure"), F.asc("id_user")]
    return top_n(
        recent_activity_features(attempts, [20]), order_by, limit, "pressure_rank"
    ).select(
        "id_user",
        "pressure_rank",
        "last20_burst_pressure",
        "last20_fail_count",
        "last20_fraud_error_count",
        "last20_unique_cards",
    )


def profile_features(attempts: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return the profile categories of every user with an attempt, using ``missing`` for users without a profile."""
    return m.PROFILE.derive(
        attempts.select("id_user")
        .distinct()
        .join(select_profile_inputs(profiles), "id_user", "left")
    )


def categorical_features(
    attempts: DataFrame, profiles: DataFrame, carry: Sequence[str] = ()
) -> DataFrame:
    """Return the eight categorical features and the profile columns in ``carry``, without sorting the attempts."""
    joined_df = top_category_features(attempts).join(
        select_profile_inputs(profiles, carry), "id_user", "left"
    )
    return m.PROFILE.derive(joined_df, names=[*CATEGORICAL_FEATURES, *carry])


def select_profile_inputs(profiles: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Select the profile columns that the features need, plus ``carry``. The email address is reduced to its domain."""
    columns = dict.fromkeys(["id_user", "timestamp_reg", *m.PROFILE_CATEGORIES, *carry])
    return profiles.withColumn("email_domain", email_domain(F.col("email"))).select(
        *columns
    )


def aggregate_value_counts(
    attempts: DataFrame, feature_names: Sequence[str], keys: Sequence[str] = USER_KEYS
) -> DataFrame:
    """Compute the named distinct-count and mode features for histories of any size.

    Rows are pre-aggregated by value, which distributes a user with many distinct cards across all tasks.
    """
    source_by_feature = {**m.DISTINCT_COUNT_SOURCES, **m.MODE_SOURCES}
    source_columns = list(
        dict.fromkeys(source_by_feature[name] for name in feature_names)
    )
    exploded_df = attempts.selectExpr(
        *keys, f"posexplode(array({', '.join(source_columns)})) AS (slot, value)"
    )
    value_counts = exploded_df.groupBy(*keys, "slot", "value").count()

    def build_agg_sql(name: str) -> str:
        slot_filter = f"slot = {source_columns.index(source_by_feature[name])}"
        return (
            f"count_if({slot_filter})"
            if name in m.DISTINCT_COUNT_SOURCES
            else f"min(if({slot_filter}, struct(-count, value), NULL)).value"
        )

    return m.Family({name: build_agg_sql(name) for name in feature_names}).measure(
        value_counts, keys
    )
