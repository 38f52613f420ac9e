"""The feature table's column names, in the order that stored tables and saved models depend on."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cardsieve.functions.sql import array_sql, string_array_sql
from cardsieve.operators.features import measures as m
from cardsieve.operators.velocity import TrailingCounts

ORGANIC_FLAG = "is_orgainc"


def recent_activity_feature_names(
    window_sizes: Sequence[int] = m.RECENT_WINDOW_SIZES,
) -> list[str]:
    """Return the recent-activity feature names for each window size, with the burst pressure features last."""
    families = [*map(m.recent_family, window_sizes), *map(m.burst_family, window_sizes)]
    return [name for family in families for name in family.names]


PEAK_FEATURES = tuple(TrailingCounts().peak_of.values())

FEATURES = (
    *m.OUTCOMES.measures,
    *m.AMOUNTS.measures,
    *m.CARDINALITY.measures,
    *m.COUNTRY_MATCHES.measures,
    "first_transactions_after_reg_sec",
    "last_transactions_after_reg_sec",
    "from_last_transaction_mean",
    *m.OUTCOMES.formulas,
    "fails_per_hour_active",
    *m.COUNTRY_MATCHES.formulas,
    "fail_before_success_pressure",
    "card_pressure_contradiction",
    "geo_card_fail_interaction",
    "geo_holder_interaction",
    *m.CARDINALITY.formulas,
    *m.CHANGES.measures,
    "transaction_type_fail_interaction",
    *m.TOP_CATEGORIES.measures,
    *m.first_session_family().names,
    *recent_activity_feature_names(),
    *PEAK_FEATURES,
    *m.PROFILE.formulas,
)

CATEGORICAL_FEATURES = (*m.MODE_SOURCES, *m.PROFILE_CATEGORIES)
NUMERIC_FEATURES = tuple(
    name for name in FEATURES if name not in (*CATEGORICAL_FEATURES, ORGANIC_FLAG)
)

# Model inputs that are always present, regardless of the categories in the data.
BASE_INPUTS = (*NUMERIC_FEATURES, ORGANIC_FLAG)


def unpivot_features(
    features: DataFrame,
    keys: Sequence[str] = ("id_user",),
    trailing: Sequence[str] = (),
) -> DataFrame:
    """Unpivot the feature table to one row per key and feature, with a 1-based ``feature_pos``.

    Numeric features and the organic flag go to ``feature_value``; categorical features go to ``category``.
    """
    values_sql = array_sql(
        "NULL" if name in CATEGORICAL_FEATURES else f"double({name})"
        for name in FEATURES
    )
    when_clauses = " ".join(
        f"WHEN {FEATURES.index(name)} THEN {name}" for name in CATEGORICAL_FEATURES
    )
    return features.selectExpr(
        *keys,
        *trailing,
        *CATEGORICAL_FEATURES,
        f"posexplode({values_sql}) AS (slot, feature_value)",
    ).selectExpr(
        *keys,
        f"{string_array_sql(FEATURES)}[slot] AS feature",
        "slot + 1 AS feature_pos",
        "feature_value",
        f"CASE slot {when_clauses} END AS category",
        *trailing,
    )


def unpivot_numeric_features(
    features: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row per input row and numeric feature, with ``feature`` and ``value`` columns."""
    values_sql = array_sql(f"double({name})" for name in NUMERIC_FEATURES)
    exploded_df = features.selectExpr(
        *keys, f"posexplode({values_sql}) AS (slot, value)"
    )
    return exploded_df.selectExpr(
        *keys, f"{string_array_sql(NUMERIC_FEATURES)}[slot] AS feature", "value"
    )


def unpivot_categorical_features(
    features: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row per input row and categorical feature, with ``feature`` and ``category`` columns."""
    return features.unpivot(
        list(keys), list(CATEGORICAL_FEATURES), "feature", "category"
    )
