"""DuckDB reference SQL for the exact (non-approximate) queries in ``insights``."""

from cardsieve.operators.features.catalog import NUMERIC_FEATURES
from cardsieve.queries.features_sql import FEATURES_LONG, unpivot_features_sql
from cardsieve.queries.inputs_sql import ATTEMPTS, PROFILES, clean_attempts_sql
from cardsieve.queries.scoring_sql import TEST_FEATURES
from cardsieve.queries.training_sql import LABELLED_CELLS

_NUMERIC_FEATURE_FILTER = "category IS NULL AND feature != 'is_orgainc'"
_NUMERIC_FEATURE_NAMES_SQL = f"SELECT unnest({list(NUMERIC_FEATURES)}) AS feature"

DAILY_DECLINES = f"""
SELECT tx_date, transaction_type, error_group, count(*) AS failures, count(DISTINCT id_user) AS users,
    sum(amount) AS failed_amount, count(*) / any_value(attempts) AS share_of_attempts
FROM (
    SELECT *, timestamp_tr::DATE AS tx_date, count(*) OVER (PARTITION BY tx_date, transaction_type) AS attempts
    FROM ({ATTEMPTS}) WHERE timestamp_tr IS NOT NULL)
WHERE status = 'fail' GROUP BY tx_date, transaction_type, error_group
"""

HOURLY_DECLINES = f"""
SELECT date_trunc('hour', timestamp_tr) AS hour_start, payment_country, count(*) AS attempts,
    count(*) FILTER (status = 'fail') AS failures, count(*) FILTER (error_group = 'fraud') AS fraud_errors,
    failures / attempts AS fail_rate
FROM ({ATTEMPTS}) WHERE timestamp_tr IS NOT NULL GROUP BY hour_start, payment_country
"""

FRAUD_RATE_BY_CATEGORY = f"""
WITH cells AS MATERIALIZED ({LABELLED_CELLS})
SELECT feature, category, count(*) AS users, sum(is_fraud)::BIGINT AS frauds, frauds / users AS fraud_rate,
    fraud_rate / (SELECT nullif(avg(is_fraud), 0) FROM cells) AS lift
FROM cells WHERE category IS NOT NULL GROUP BY feature, category
"""

LABEL_SEPARATION = f"""
SELECT feature, avg(feature_value) FILTER (is_fraud = 1) AS mean_fraud,
    avg(feature_value) FILTER (is_fraud = 0) AS mean_other,
    (avg(mid_rank) FILTER (is_fraud = 1) - (sum(is_fraud) + 1) / 2) / nullif(sum(1 - is_fraud), 0) AS roc_auc
FROM (
    SELECT *, (rank() OVER by_value + count(*) OVER by_value) / 2 AS mid_rank
    FROM ({LABELLED_CELLS}) WHERE {_NUMERIC_FEATURE_FILTER}
    WINDOW by_value AS (PARTITION BY feature ORDER BY feature_value::VARCHAR::DECIMAL(38, 6)))
RIGHT JOIN ({_NUMERIC_FEATURE_NAMES_SQL}) USING (feature) GROUP BY feature
"""

FEATURE_DRIFT = f"""
SELECT feature, avg(feature_value) FILTER (is_train) AS train_mean,
    avg(feature_value) FILTER (NOT is_train) AS test_mean,
    max(abs(train_share - test_share)) AS ks_distance
FROM (
    SELECT *,
        count_if(is_train) OVER by_value / nullif(count_if(is_train) OVER whole, 0) AS train_share,
        count_if(NOT is_train) OVER by_value / nullif(count_if(NOT is_train) OVER whole, 0) AS test_share
    FROM (SELECT *, true AS is_train FROM ({FEATURES_LONG}) UNION ALL SELECT *, false FROM ({unpivot_features_sql(TEST_FEATURES)}))
    WHERE {_NUMERIC_FEATURE_FILTER}
    WINDOW whole AS (PARTITION BY feature), by_value AS (whole ORDER BY feature_value::VARCHAR::DECIMAL(38, 6)))
RIGHT JOIN ({_NUMERIC_FEATURE_NAMES_SQL}) USING (feature) GROUP BY feature
"""

_CARD_LINKS_CTE = f"""
WITH RECURSIVE attempts AS MATERIALIZED ({clean_attempts_sql("(FROM train_transactions UNION ALL FROM test_transactions)")}),
accounts AS MATERIALIZED (
    SELECT DISTINCT id_user, id_user IN (SELECT id_user FROM ({PROFILES}) WHERE is_fraud = 1) AS is_known_fraud
    FROM attempts),
members AS (SELECT DISTINCT id_user, card_mask_hash FROM attempts WHERE card_mask_hash NOT IN ('missing', '')),
links AS MATERIALIZED (
    SELECT DISTINCT own.id_user, other.id_user AS linked_user
    FROM members own JOIN members other USING (card_mask_hash))
"""

SHARED_CARDS = f"""{_CARD_LINKS_CTE}
SELECT card_mask_hash, count(DISTINCT id_user) AS users, count(DISTINCT card_holder_norm) AS holders,
    count(*) AS attempts, count(*) FILTER (status = 'fail') AS failures,
    count(DISTINCT id_user) FILTER (is_known_fraud) AS fraud_users
FROM attempts JOIN accounts USING (id_user)
WHERE card_mask_hash NOT IN ('missing', '') GROUP BY card_mask_hash HAVING users > 1
"""

CARD_RINGS = f"""{_CARD_LINKS_CTE},
reach AS (
    SELECT id_user, id_user AS origin FROM accounts
    UNION SELECT linked_user, origin FROM reach JOIN links USING (id_user) WHERE linked_user > origin)
SELECT id_user, ring_id, count(*) OVER ring AS ring_size, count(*) FILTER (is_known_fraud) OVER ring AS ring_frauds
FROM (SELECT id_user, min(origin) AS ring_id FROM reach GROUP BY id_user) JOIN accounts USING (id_user)
WINDOW ring AS (PARTITION BY ring_id)
"""

HOPS_FROM_FRAUD = f"""{_CARD_LINKS_CTE},
search AS (
    SELECT id_user, 0 AS hops, id_user AS origin, 0 AS step FROM accounts WHERE is_known_fraud
    UNION ALL
    SELECT id_user, min(hops), first(origin ORDER BY hops, origin), max(step) + 1
    FROM (
        SELECT coalesce(linked_user, id_user) AS id_user, hops + coalesce(linked_user != id_user, false)::INT AS hops,
            origin, step
        FROM (FROM search QUALIFY max(hops) OVER () = step) LEFT JOIN links USING (id_user))
    GROUP BY id_user)
SELECT DISTINCT id_user, hops, origin AS nearest_fraud_user FROM search
"""

FEATURE_CORRELATIONS = f"""
WITH ranked AS MATERIALIZED (
    SELECT *, (rank() OVER by_value + count(*) OVER by_value) / 2 AS mid_rank
    FROM (SELECT *, feature_value::VARCHAR::DECIMAL(38, 6)::DOUBLE AS level FROM ({FEATURES_LONG}) WHERE {_NUMERIC_FEATURE_FILTER})
    WINDOW by_value AS (PARTITION BY feature ORDER BY level))
SELECT * EXCLUDE (both_vary) FROM (
    SELECT a.feature AS feature_a, b.feature AS feature_b,
        min(a.level) < max(a.level) AND min(b.level) < max(b.level) AS both_vary,
        if(both_vary, corr(a.level, b.level), NULL) AS pearson,
        if(both_vary, corr(a.mid_rank, b.mid_rank), NULL) AS spearman
    FROM ranked a JOIN ranked b ON a.id_user = b.id_user AND a.feature_pos < b.feature_pos GROUP BY 1, 2)
"""
