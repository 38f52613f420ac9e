"""DuckDB reference SQL for the queries in ``inputs``, plus the cleaning rules shared by the other SQL modules.

The SQL is deliberately naive and shares no code with the Spark implementation, so the two can be cross-checked.
"""

_NULL_TOKENS = """('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
    '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')"""

_WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"
_TEXT_PADDING_PATTERN = r"[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]"

HISTORY_WINDOW = "PARTITION BY id_user ORDER BY timestamp_tr NULLS LAST, tx_seq"

UNLABELLED_USERS = "(SELECT *, NULL::INTEGER AS is_fraud FROM test_users)"


def nullify_tokens_sql(column: str) -> str:
    return f"CASE WHEN {column} NOT IN {_NULL_TOKENS} THEN {column} END"


def _trim_sql(column: str, padding: str = _WHITESPACE_PATTERN) -> str:
    return f"regexp_replace({column}, '^{padding}+|{padding}+$', '', 'g')"


def _normalize_sql(column: str) -> str:
    return f"coalesce(lower({_trim_sql(nullify_tokens_sql(column), _TEXT_PADDING_PATTERN)}), 'missing')"


def _parse_timestamp_sql(text: str) -> str:
    pattern = r"\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))?)?"
    offset = rf"regexp_extract({text}, '[+-]\d\d:\d\d$')"
    return rf"""CASE WHEN regexp_full_match({text}, '{pattern}') AND NOT starts_with({text}, '0000') THEN
        try_cast(regexp_replace({text}, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP) - to_minutes(coalesce(
            if({offset}[1] = '-', -1, 1) * (try_cast({offset}[2:3] AS INT) * 60 + try_cast({offset}[5:6] AS INT)), 0))
    END"""


def parse_raw_timestamp_sql(column: str) -> str:
    """Build a SQL expression that trims a raw column and parses it as a timestamp."""
    return _parse_timestamp_sql(_trim_sql(column))


def _parse_number_sql(text: str) -> str:
    return rf"""CASE WHEN regexp_full_match({text}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        AND isfinite(try_cast({text} AS DOUBLE)) THEN try_cast({text} AS DOUBLE) END"""


def _error_class_sql(text: str) -> str:
    return f"""CASE
        WHEN {text} IN ('', 'nan', 'none', 'missing') THEN 'none'
        WHEN contains({text}, 'fraud') THEN 'fraud'
        WHEN contains({text}, '3ds') THEN '3ds'
        WHEN contains({text}, 'insufficient') OR {text} = 'insuff' THEN 'insuff'
        WHEN contains({text}, 'do not honor') OR {text} = 'dnh' THEN 'dnh'
        WHEN contains({text}, 'limit exceeded') OR {text} = 'limit' THEN 'limit'
        WHEN contains({text}, 'issuer decline') OR {text} = 'issuer_decline' THEN 'issuer_decline'
        WHEN contains({text}, 'cvv') THEN 'cvv'
        WHEN contains({text}, 'card problem') OR {text} = 'card_problem' THEN 'card_problem'
        WHEN contains({text}, 'invalid') THEN 'invalid'
        WHEN contains({text}, 'technical') THEN 'technical'
        ELSE 'other'
    END"""


def clean_attempts_sql(transactions_table: str) -> str:
    """Build a query that returns the cleaned attempts from a raw transactions table."""
    return f"""
    SELECT * REPLACE (
            {_parse_timestamp_sql("timestamp_tr")} AS timestamp_tr,
            coalesce({_parse_number_sql("amount")}, 0) AS amount,
            {_error_class_sql("error_group")} AS error_group),
        coalesce(nullif(array_to_string(
            [word FOR word IN regexp_extract_all(card_holder, '[a-z0-9]+')
                  IF NOT regexp_full_match(word, 'mr|mrs|ms|miss|dr|[a-z]')], ' '), ''), 'missing') AS card_holder_norm
    FROM (
        SELECT tx_seq, id_user,
            {_trim_sql("timestamp_tr")} AS timestamp_tr,
            {_trim_sql("amount")} AS amount,
            {_normalize_sql("status")} AS status,
            {_normalize_sql("error_group")} AS error_group,
            {_normalize_sql("card_mask_hash")} AS card_mask_hash,
            {_normalize_sql("card_holder")} AS card_holder,
            {_normalize_sql("transaction_type")} AS transaction_type,
            {_normalize_sql("card_country")} AS card_country,
            {_normalize_sql("payment_country")} AS payment_country,
            {nullify_tokens_sql("device")} AS device
        FROM {transactions_table} WHERE id_user IS NOT NULL)
    """


def clean_profiles_sql(users_table: str) -> str:
    """Build a query that cleans a raw users table and deduplicates it to one profile per user."""
    return f"""
    SELECT * FROM (
        SELECT id_user,
            {_parse_timestamp_sql("registered")} AS timestamp_reg,
            {_normalize_sql("traffic_type")} AS traffic_type,
            {_normalize_sql("gender")} AS gender,
            {_normalize_sql("reg_country")} AS reg_country,
            {_normalize_sql("email")} AS email,
            {nullify_tokens_sql("device")} AS device,
            CASE WHEN is_fraud IN (0, 1) THEN is_fraud END AS is_fraud
        FROM (SELECT *, {_trim_sql("timestamp_reg")} AS registered FROM {users_table} WHERE id_user IS NOT NULL))
    QUALIFY row_number() OVER (
        PARTITION BY id_user ORDER BY timestamp_reg NULLS LAST, traffic_type, gender, reg_country, email,
            device NULLS LAST, is_fraud NULLS LAST) = 1
    """


ATTEMPTS = clean_attempts_sql("train_transactions")

PROFILES = clean_profiles_sql("train_users")

ENRICHED_ATTEMPTS = f"""
SELECT tx_seq, id_user, timestamp_reg, traffic_type, gender, reg_country, email,
    (status = 'success')::INT AS is_success,
    (status = 'fail')::INT AS is_fail,
    (error_group = 'fraud')::INT AS is_fraud_error,
    coalesce(reg_country = card_country, false)::INT AS reg_vs_card_country_match,
    coalesce(reg_country = payment_country, false)::INT AS reg_vs_payment_country_match,
    (card_country = payment_country)::INT AS card_vs_payment_country_match,
    (epoch_us(timestamp_tr) - epoch_us(timestamp_reg)) / 1e6 AS seconds_from_registration
FROM ({ATTEMPTS}) LEFT JOIN ({PROFILES}) USING (id_user)
"""

ORDERED_HISTORIES = f"""
SELECT tx_seq, id_user, timestamp_tr,
    row_number() OVER ({HISTORY_WINDOW}) AS transactions_order,
    row_number() OVER (PARTITION BY id_user ORDER BY timestamp_tr DESC NULLS FIRST, tx_seq DESC) AS order_from_end,
    (epoch_us(timestamp_tr) - epoch_us(lag(timestamp_tr) OVER ({HISTORY_WINDOW}))) / 1e6 AS from_last_transaction_seconds,
    row_number() OVER ({HISTORY_WINDOW}) <= 5
        OR coalesce(timestamp_tr <= timestamp_reg + INTERVAL 1 HOUR, false) AS in_first_session
FROM ({ATTEMPTS}) LEFT JOIN ({PROFILES}) USING (id_user)
"""

FIRST_SESSION_ATTEMPTS = f"""
SELECT a.*, transactions_order FROM ({ATTEMPTS}) a JOIN ({ORDERED_HISTORIES}) USING (tx_seq) WHERE in_first_session
"""

RECENT_ATTEMPTS = f"""
SELECT a.*, order_from_end::INT AS order_from_end
FROM ({ATTEMPTS}) a JOIN ({ORDERED_HISTORIES}) USING (tx_seq) WHERE order_from_end <= 20
"""

TRAILING_COUNTS = f"""
WITH dated AS MATERIALIZED (
    SELECT *, floor(epoch_us(timestamp_tr) / 1e6)::BIGINT AS sec, row_number() OVER ({HISTORY_WINDOW}) AS place
    FROM ({ATTEMPTS}) WHERE timestamp_tr IS NOT NULL),
frames AS (
    SELECT own.tx_seq, own.id_user, own.sec - other.sec AS age, other.status, other.card_mask_hash
    FROM (SELECT *, floor(sec / 86400) - unnest([0, 1]) AS near_day FROM dated) own
    JOIN dated other ON other.id_user = own.id_user AND floor(other.sec / 86400) = own.near_day
    WHERE other.place <= own.place)
SELECT tx_seq, id_user,
    count(*) FILTER (status = 'fail' AND age <= 3600) AS fails_1h,
    count(*) FILTER (status = 'fail' AND age <= 21600) AS fails_6h,
    count(*) FILTER (status = 'fail' AND age <= 86400) AS fails_24h,
    count(DISTINCT card_mask_hash) FILTER (age <= 3600) AS cards_1h,
    count(DISTINCT card_mask_hash) FILTER (age <= 21600) AS cards_6h,
    count(DISTINCT card_mask_hash) FILTER (age <= 86400) AS cards_24h
FROM frames GROUP BY tx_seq, id_user
"""

HOLDER_NAME_VARIANTS = f"""
SELECT card_holder_norm, count(*) AS attempts, count(DISTINCT card_holder) AS spellings,
    count(DISTINCT id_user) AS users
FROM ({ATTEMPTS}) GROUP BY card_holder_norm
"""

DECLINE_CLASSES = f"""
SELECT decline_text, {_error_class_sql("decline_text")} AS error_group, count(*) AS attempts
FROM (SELECT {_normalize_sql("error_group")} AS decline_text FROM train_transactions WHERE id_user IS NOT NULL)
GROUP BY decline_text
"""

COUNTRY_SPELLING_MISMATCHES = f"""
WITH pairs AS (SELECT payment_country, card_country, count(*) AS n FROM ({ATTEMPTS}) GROUP BY ALL)
SELECT payment_country,
    sum(n)::BIGINT AS attempts,
    sum(if(card_country = payment_country, n, 0))::BIGINT AS matching_attempts,
    first(card_country ORDER BY n DESC, card_country) AS usual_card_country,
    payment_country NOT IN (SELECT card_country FROM pairs UNION SELECT reg_country FROM ({PROFILES})) AS never_matches
FROM pairs WHERE payment_country NOT IN ('missing', '') GROUP BY payment_country
"""

_LOG_COLUMNS = (
    "id_user timestamp_tr amount status error_group card_mask_hash card_holder transaction_type card_country "
    "payment_country"
).split()
_USER_COLUMNS = "id_user timestamp_reg traffic_type gender reg_country email".split()
_UNPARSEABLE_CONDITIONS = {
    "timestamp_tr": f"{_parse_timestamp_sql('bare')} IS NULL",
    "timestamp_reg": f"{_parse_timestamp_sql('bare')} IS NULL",
    "amount": f"{_parse_number_sql('bare')} IS NULL",
    "is_fraud": "bare NOT IN ('0', '1')",
}

COLUMN_DEFECTS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS total_rows,
        count(*) FILTER (field IS NULL) AS null_values,
        count(*) FILTER (field IN {_NULL_TOKENS}) AS null_words,
        count(*) FILTER (field != '' AND bare = '') AS blank_values,
        count(*) FILTER (field NOT IN {_NULL_TOKENS} AND bare != '' AND {_UNPARSEABLE_CONDITIONS.get(column, "false")})
            AS unreadable_values
    FROM (SELECT {column}::VARCHAR AS field, {_trim_sql("field")} AS bare FROM {table})
    """
    for table, columns in {
        "train_transactions": _LOG_COLUMNS,
        "train_users": [*_USER_COLUMNS, "is_fraud"],
        "test_transactions": _LOG_COLUMNS,
        "test_users": _USER_COLUMNS,
    }.items()
    for column in columns
)

USER_KEY_PROBLEMS = " UNION ALL ".join(f"""
    SELECT '{split}' AS side, id_user,
        count(*) FILTER (kind = 'row') AS user_rows,
        count(*) FILTER (kind = 'version') AS distinct_rows,
        count(*) FILTER (kind = 'attempt') AS attempts,
        CASE WHEN user_rows = 0 THEN 'unknown_user' WHEN distinct_rows > 1 THEN 'conflicting_rows'
             WHEN user_rows > 1 THEN 'repeated_rows' WHEN attempts = 0 THEN 'no_attempts' END AS problem
    FROM (
        SELECT id_user, 'row' AS kind FROM {split}_users
        UNION ALL SELECT id_user, 'version' FROM (SELECT DISTINCT * FROM {split}_users)
        UNION ALL SELECT id_user, 'attempt' FROM {split}_transactions)
    WHERE id_user IS NOT NULL GROUP BY id_user HAVING problem IS NOT NULL
    """ for split in ("train", "test"))
