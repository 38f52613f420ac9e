"""DuckDB reference SQL for the queries in ``features``."""

from cardsieve.operators.features.catalog import CATEGORICAL_FEATURES, FEATURES
from cardsieve.queries.inputs_sql import (
    ATTEMPTS,
    PROFILES,
    clean_attempts_sql,
    clean_profiles_sql,
)

_WINDOW_SECONDS = {"1h": 3600, "6h": 21600, "24h": 86400}
_MODE_COLUMNS = ("error_group", "transaction_type", "payment_country", "card_country")


def _recent_activity_sql(n: int) -> str:
    return f"""
        count(*) FILTER (from_end <= {n}) AS last{n}_transactions_count,
        count(*) FILTER (from_end <= {n} AND status = 'fail') AS last{n}_fail_count,
        count(*) FILTER (from_end <= {n} AND status = 'success') AS last{n}_success_count,
        count(*) FILTER (from_end <= {n} AND error_group = 'fraud') AS last{n}_fraud_error_count,
        count(DISTINCT card_mask_hash) FILTER (from_end <= {n}) AS last{n}_unique_cards,
        count(DISTINCT card_holder_norm) FILTER (from_end <= {n}) AS last{n}_unique_holders,
        count(DISTINCT transaction_type) FILTER (from_end <= {n}) AS last{n}_unique_transactions_types,
        last{n}_fail_count / last{n}_transactions_count AS last{n}_fail_rate,
        last{n}_fraud_error_count / last{n}_transactions_count AS last{n}_fraud_error_rate"""


def _features_sql(attempts_sql: str, profiles_sql: str, keys: str = "id_user") -> str:
    rolling_count_exprs = ", ".join(
        f"""count(*) FILTER (status = 'fail') OVER (by_second RANGE {seconds} PRECEDING) AS fails_{window},
            count(DISTINCT card_mask_hash) OVER (by_second RANGE {seconds} PRECEDING) AS cards_{window}"""
        for window, seconds in _WINDOW_SECONDS.items()
    )
    peak_exprs = ", ".join(
        f"""coalesce(max(fails_{window}) FILTER (timestamp_tr IS NOT NULL), 0) AS max_fails_in_{window},
            coalesce(max(cards_{window}) FILTER (timestamp_tr IS NOT NULL), 0) AS max_unique_cards_in_{window}"""
        for window in _WINDOW_SECONDS
    )
    frequency_exprs = ", ".join(
        f"count(*) OVER (PARTITION BY {keys}, {column}) AS {column}_uses"
        for column in _MODE_COLUMNS
    )
    mode_exprs = ", ".join(
        f"first({column} ORDER BY {column}_uses DESC, {column}) AS top_{column}"
        for column in _MODE_COLUMNS
    )
    return f"""
    SELECT {keys},
        count(*) AS transaction_number,
        count(*) FILTER (status = 'success') AS success_count,
        count(*) FILTER (status = 'fail') AS fail_count,
        count(*) FILTER (error_group = 'fraud') AS antifraud_count,
        avg(amount) AS amount_mean,
        CASE WHEN count(*) = 1 THEN -1 WHEN min(amount) = max(amount) THEN 0 ELSE stddev_samp(amount) END AS amount_std,
        min(amount) AS amount_min,
        max(amount) AS amount_max,
        count(DISTINCT card_mask_hash) AS unique_card_mask_hash_count,
        count(DISTINCT card_holder_norm) AS unique_card_holder_norm_count,
        count(DISTINCT error_group) AS unique_error_group_count,
        count(*) FILTER (home = card_country) / count(*) AS reg_vs_card_country_match_rate,
        count(*) FILTER (home = payment_country) / count(*) AS reg_vs_payment_country_match_rate,
        count(*) FILTER (card_country = payment_country) / count(*) AS card_vs_payment_country_match_rate,
        coalesce(min(since_registration), -1) AS first_transactions_after_reg_sec,
        coalesce(max(since_registration), -1) AS last_transactions_after_reg_sec,
        coalesce(avg(gap), -1) AS from_last_transaction_mean,
        fail_count / transaction_number AS fail_rate,
        success_count / transaction_number AS success_rate,
        antifraud_count / transaction_number AS fraud_error_rate,
        fail_count * 3600 / greatest(max(since_registration) - min(since_registration), 1) AS fails_per_hour_active,
        ((1 - reg_vs_card_country_match_rate) + (1 - reg_vs_payment_country_match_rate)
            + (1 - card_vs_payment_country_match_rate)) / 3 AS country_contradiction_score,
        if(success_count = 0, 0, fail_count / success_count) AS fail_before_success_pressure,
        if(success_count = 0, 0, unique_card_mask_hash_count / success_count) AS card_pressure_contradiction,
        country_contradiction_score * fail_before_success_pressure AS geo_card_fail_interaction,
        country_contradiction_score * unique_card_holder_norm_count AS geo_holder_interaction,
        unique_card_holder_norm_count / unique_card_mask_hash_count AS holder_per_card_ratio,
        unique_card_mask_hash_count / unique_card_holder_norm_count AS card_per_holder_ratio,
        count(*) FILTER (new_holder) AS holder_norm_change_count,
        count(*) FILTER (new_type) AS transaction_type_change_count,
        count(*) FILTER (new_country) AS payment_country_change_count,
        transaction_type_change_count * fail_before_success_pressure AS transaction_type_fail_interaction,
        {mode_exprs},
        count(*) FILTER (place <= 5 OR since_registration <= 3600) AS fs_transactions_count,
        count(*) FILTER ((place <= 5 OR since_registration <= 3600) AND status = 'fail') AS fs_fail_count,
        count(*) FILTER ((place <= 5 OR since_registration <= 3600) AND error_group = 'fraud') AS fs_fraud_error_count,
        fs_fail_count / fs_transactions_count AS fs_fail_rate,
        fs_fraud_error_count / fs_transactions_count AS fs_fraud_error_rate,
        {_recent_activity_sql(10)},
        {_recent_activity_sql(20)},
        (last10_fail_count + 2 * last10_fraud_error_count + last10_unique_cards)::DOUBLE AS last10_burst_pressure,
        (last20_fail_count + 2 * last20_fraud_error_count + last20_unique_cards)::DOUBLE AS last20_burst_pressure,
        {peak_exprs},
        coalesce(any_value(channel), 'missing') AS traffic_type,
        coalesce(any_value(gender), 'missing') AS gender,
        coalesce(any_value(home), 'missing') AS reg_country,
        coalesce(nullif(string_split(any_value(email), '@')[-1], ''), 'missing') AS email_domain,
        coalesce(any_value(channel) = 'organic', false) AS is_orgainc
    FROM (
        SELECT a.*, traffic_type AS channel, gender, reg_country AS home, email,
            (epoch_us(timestamp_tr) - epoch_us(timestamp_reg)) / 1e6 AS since_registration,
            (epoch_us(timestamp_tr) - epoch_us(lag(timestamp_tr) OVER history)) / 1e6 AS gap,
            row_number() OVER history AS place,
            count(*) OVER (PARTITION BY {keys}) - row_number() OVER history + 1 AS from_end,
            card_holder_norm != lag(card_holder_norm) OVER history AS new_holder,
            transaction_type != lag(transaction_type) OVER history AS new_type,
            payment_country != lag(payment_country) OVER history AS new_country,
            {frequency_exprs},
            {rolling_count_exprs}
        FROM ({attempts_sql}) a LEFT JOIN ({profiles_sql}) USING (id_user)
        WINDOW history AS (PARTITION BY {keys} ORDER BY timestamp_tr NULLS LAST, tx_seq),
            by_second AS (PARTITION BY {keys} ORDER BY floor(epoch_us(timestamp_tr) / 1e6)::BIGINT))
    GROUP BY {keys}
    """


def feature_table_sql(transactions_table: str, users_table: str) -> str:
    """Return SQL that builds the feature table from raw transactions and users."""
    return _features_sql(
        clean_attempts_sql(transactions_table), clean_profiles_sql(users_table)
    )


def unpivot_features_sql(features_sql: str, keys: str = "id_user") -> str:
    """Return SQL that unpivots a feature table to one row per key and feature."""
    value_exprs = [
        "NULL" if name in CATEGORICAL_FEATURES else f"{name}::DOUBLE"
        for name in FEATURES
    ]
    category_exprs = [
        name if name in CATEGORICAL_FEATURES else "NULL" for name in FEATURES
    ]
    return f"""
    SELECT {keys}, unnest({list(FEATURES)}) AS feature, unnest(range(1, 73))::INT AS feature_pos,
        unnest([{", ".join(value_exprs)}]) AS feature_value, unnest([{", ".join(category_exprs)}]) AS category
    FROM ({features_sql})
    """


def _feature_family_sql(pattern: str) -> str:
    return f"SELECT id_user, COLUMNS('^(?:{pattern})$') FROM ({FEATURE_TABLE})"


FEATURE_TABLE = feature_table_sql("train_transactions", "train_users")

FEATURES_LONG = unpivot_features_sql(FEATURE_TABLE)

LABELLED_FEATURES = f"""
SELECT * FROM ({FEATURE_TABLE}) JOIN (SELECT id_user, is_fraud FROM ({PROFILES})) USING (id_user)
WHERE is_fraud IS NOT NULL
"""

_ATTEMPTS_BY_SNAPSHOT = f"""
WITH dated AS MATERIALIZED (SELECT * FROM ({ATTEMPTS}) WHERE timestamp_tr IS NOT NULL)
SELECT * FROM dated
JOIN (SELECT DISTINCT id_user, date_trunc('month', timestamp_tr)::DATE AS snapshot_month FROM dated) USING (id_user)
WHERE timestamp_tr < snapshot_month + INTERVAL 1 MONTH
"""

SNAPSHOT_FEATURES_LONG = unpivot_features_sql(
    _features_sql(_ATTEMPTS_BY_SNAPSHOT, PROFILES, "snapshot_month, id_user"),
    "snapshot_month, id_user",
)

OUTCOME_FEATURES = _feature_family_sql(
    "transaction_number|(success|fail|antifraud)_count|(fail|success|fraud_error)_rate"
)
AMOUNT_FEATURES = _feature_family_sql("amount_.*")
CARD_HOLDER_FEATURES = _feature_family_sql("unique_.*|.*_ratio")
COUNTRY_MATCH_FEATURES = _feature_family_sql(
    ".*_match_rate|country_contradiction_score"
)
TIMING_FEATURES = _feature_family_sql(
    ".*_after_reg_sec|from_last_transaction_mean|fails_per_hour_active"
)
PRESSURE_FEATURES = _feature_family_sql(
    "fail_before_success_pressure|card_pressure_contradiction|.*_interaction"
)
CHANGE_FEATURES = _feature_family_sql(".*_change_count")
TOP_CATEGORY_FEATURES = _feature_family_sql("top_.*")
FIRST_SESSION_FEATURES = _feature_family_sql("fs_.*")
RECENT_ACTIVITY_FEATURES = _feature_family_sql("last(10|20)_.*")
PEAK_FEATURES = _feature_family_sql("max_.*")
PEAK_FAILURE_FEATURES = _feature_family_sql("max_fails_.*")
PEAK_CARD_FEATURES = _feature_family_sql("max_unique_cards_.*")
PROFILE_FEATURES = _feature_family_sql(
    "traffic_type|gender|reg_country|email_domain|is_orgainc"
)

TOP_BURST_PRESSURE_USERS = f"""
SELECT id_user, (row_number() OVER (ORDER BY last20_burst_pressure DESC, id_user))::INT AS pressure_rank,
    last20_burst_pressure, last20_fail_count, last20_fraud_error_count, last20_unique_cards
FROM ({FEATURE_TABLE}) QUALIFY pressure_rank <= 100
"""
