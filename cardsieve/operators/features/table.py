"""Build the feature table: all 72 features, with one row per user who has a payment attempt."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cardsieve.operators.cleaning import clean_transactions, clean_users
from cardsieve.operators.features import measures as m
from cardsieve.operators.features.catalog import FEATURES
from cardsieve.operators.features.families import (
    select_profile_inputs,
    recent_activity_family,
    aggregate_value_counts,
)
from cardsieve.operators.history import (
    USER_KEYS,
    history_columns,
    history_order,
    with_country_flags,
    with_outcome_flags,
    with_tx_second,
)
from cardsieve.operators.ordering import range_partition
from cardsieve.operators.skew import HotKeys
from cardsieve.operators.velocity import DistributedCounts, WindowedCounts
from cardsieve.sources.layouts import LABELLED_USERS, TRANSACTIONS
from cardsieve.sources.scratch import materialize

# Columns of the cleaned attempts that are needed to compute features.
FEATURE_SOURCE_COLUMNS = (
    "tx_seq",
    "id_user",
    "timestamp_tr",
    "amount",
    "status",
    "error_group",
    "card_mask_hash",
    "card_holder_norm",
    "transaction_type",
    "card_country",
    "payment_country",
)

# Families whose aggregation buffers stay small regardless of history length.
_POSITIONAL_FAMILIES = m.CHANGES + m.first_session_family() + recent_activity_family()
_MERGEABLE_FAMILIES = (
    m.OUTCOMES + m.AMOUNTS + m.COUNTRY_MATCHES + m.TIMING + _POSITIONAL_FAMILIES
)

# Families whose aggregation buffers hold all of a user's distinct values.
_VALUE_COUNT_FAMILIES = m.CARDINALITY + m.TOP_CATEGORIES

ALL_FAMILIES = _MERGEABLE_FAMILIES + _VALUE_COUNT_FAMILIES + m.PRESSURE + m.PROFILE
_HISTORY_COLUMNS = history_columns(previous=list(m.CHANGE_COUNT_SOURCES.values()))


def user_features(
    raw_transactions: DataFrame, raw_users: DataFrame, carry: Sequence[str] = ()
) -> DataFrame:
    """Build the feature table from a raw payment log and a raw user file.

    Every user with an attempt gets a row, with or without a profile. Features are never null: undefined
    numeric values are -1 and unknown categories are ``missing``. ``carry`` lists profile
    columns to pass through unchanged.
    """
    attempts, hot_keys = clean_and_find_hot_users(raw_transactions)
    return FeatureBuilder(clean_users(raw_users), hot_keys, carry=carry).build(attempts)


def labelled_features(
    raw_transactions: DataFrame, raw_users: DataFrame, carry: Sequence[str] = ()
) -> DataFrame:
    """Build feature rows for labelled users, including ``is_fraud`` and the profile columns in ``carry``."""
    LABELLED_USERS.check(raw_users.columns)
    return user_features(raw_transactions, raw_users, ["is_fraud", *carry]).filter(
        "is_fraud IS NOT NULL"
    )


def feature_table(attempts: DataFrame, profiles: DataFrame) -> DataFrame:
    """Build the feature table from attempts and profiles that are already clean."""
    return FeatureBuilder(profiles, HotKeys.of(attempts)).build(attempts)


def clean_and_find_hot_users(transactions: DataFrame) -> tuple[DataFrame, HotKeys]:
    """Clean a raw payment log for a ``FeatureBuilder`` and detect its hot (skewed) user keys."""
    transactions = TRANSACTIONS.conform(transactions)
    hot_keys = HotKeys.of(transactions)
    if (
        not hot_keys
        and len(transactions.inputFiles())
        < transactions.sparkSession.sparkContext.defaultParallelism
    ):
        # Too few input files limit parallelism, so move the builder's single shuffle ahead of the cleaning step.
        transactions = transactions.repartition("id_user")
    return clean_transactions(transactions), hot_keys


class FeatureBuilder:
    """Builds feature rows from attempts, using separate but equivalent plans for non-skewed and hot users.

    ``keys`` are the grouping columns that identify a history and must start with ``id_user``.
    """

    def __init__(
        self,
        profiles: DataFrame,
        hot_keys: HotKeys,
        keys: Sequence[str] = USER_KEYS,
        carry: Sequence[str] = (),
    ):
        self.hot = hot_keys
        self.keys = list(keys)
        self.names = [*FEATURES, *carry]
        self.profiles = select_profile_inputs(profiles, carry)
        profile_aggs = {
            name: f"first({name})"
            for name in self.profiles.columns
            if name != "id_user"
        }
        self.mergeable = _MERGEABLE_FAMILIES + m.Family(profile_aggs)

    def build(self, attempts: DataFrame) -> DataFrame:
        return self.hot.route(attempts, self.ordinary_users, self.hot_users)

    def ordinary_users(self, attempts: DataFrame) -> DataFrame:
        """Build features with one shuffle per input: the windows, join and single aggregation share a partitioning."""
        trailing_counts = WindowedCounts(self.keys)
        history_df = trailing_counts.add_to(
            self._prepared(attempts), alongside=_HISTORY_COLUMNS
        )
        combined_family = (
            self.mergeable
            + _VALUE_COUNT_FAMILIES
            + m.Family(trailing_counts.peak_measures)
        )
        # Force a sort-merge join: Spark estimates the profiles from their compressed file size and would broadcast one row per user.
        enriched_df = history_df.join(self.profiles.hint("merge"), "id_user", "left")
        aggregated_df = combined_family.measure(
            _with_derived_columns(enriched_df), self.keys
        )
        return ALL_FAMILIES.derive(aggregated_df, self.keys, self.names)

    def hot_users(self, attempts: DataFrame) -> DataFrame:
        """Build features by range-partitioning histories and merging partial aggregates, so no task holds a full history."""
        partitioned_df = range_partition(
            materialize(self._prepared(attempts)), self.keys, history_order()
        )
        enriched_df = self.hot.join_in_place(
            _HISTORY_COLUMNS.across_slices(partitioned_df, self.keys), self.profiles
        )
        totals = self.mergeable.measure(_with_derived_columns(enriched_df), self.keys)
        value_count_features = aggregate_value_counts(
            partitioned_df, list(_VALUE_COUNT_FAMILIES.measures), self.keys
        )
        aggregated_df = DistributedCounts(self.keys).add_peaks(
            totals.join(value_count_features, self.keys), partitioned_df
        )
        return ALL_FAMILIES.derive(aggregated_df, self.keys, self.names)

    def _prepared(self, attempts: DataFrame) -> DataFrame:
        projected_df = attempts.select(
            *dict.fromkeys([*self.keys, *FEATURE_SOURCE_COLUMNS])
        )
        return with_tx_second(with_outcome_flags(projected_df).drop("status"))


def _with_derived_columns(history_df: DataFrame) -> DataFrame:
    return with_country_flags(history_df).selectExpr(
        "*", "history_length - transactions_order + 1 AS order_from_end"
    )
