"""Clean raw exports into typed payment attempts and deduplicated user profiles."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.numbers import coerce_amount
from cardsieve.functions.text import (
    classify_error,
    normalize_holder,
    normalize_text,
    trim_whitespace,
    nullify_null_markers,
)
from cardsieve.functions.times import parse_utc
from cardsieve.operators.ordering import top_n_per_group
from cardsieve.sources.layouts import TRANSACTIONS, USERS, quoted

# Text columns to normalize in transaction and user rows.
ATTEMPT_TEXT_COLUMNS = (
    "status",
    "error_group",
    "card_mask_hash",
    "card_holder",
    "transaction_type",
    "card_country",
    "payment_country",
)
PROFILE_TEXT_COLUMNS = ("traffic_type", "gender", "reg_country", "email")


def clean_transactions(transactions: DataFrame) -> DataFrame:
    """Return one cleaned attempt per transaction row with a user id. Supports batch and streaming input.

    Parses timestamps and amounts, normalizes text, maps ``error_group`` to its error class and adds
    ``card_holder_norm``. An attempt with an unparseable timestamp is kept with a null timestamp, since it
    still carries information about the user. Duplicate rows and extra columns are preserved.
    """
    normalized_cols, parsed_cols = _attempt_projections()
    return (
        TRANSACTIONS.conform(transactions)
        .filter("id_user IS NOT NULL")
        .withColumns(normalized_cols)
        .withColumns(parsed_cols)
    )


def clean_user_rows(users: DataFrame) -> DataFrame:
    """Parse and normalize every user row that has an id. Labels other than 0 or 1 become null."""
    normalized_cols, parsed_cols = _user_projections()
    return (
        USERS.conform(users)
        .filter("id_user IS NOT NULL")
        .withColumns(normalized_cols)
        .withColumns(parsed_cols)
    )


def clean_users(users: DataFrame) -> DataFrame:
    """Clean and deduplicate to one profile per user, so that joins with attempts cannot fan out.

    Keeps the entire row with the earliest registration. The remaining columns break ties, so the
    result does not depend on row order.
    """
    cleaned_df = clean_user_rows(users)
    sort_cols = [F.asc_nulls_last(name) for name in USERS.columns if name != "id_user"]
    extra_cols = [
        quoted(name) for name in cleaned_df.columns if name not in USERS.columns
    ]
    if extra_cols:
        sort_cols.append(F.to_json(F.struct(*extra_cols)))
    return top_n_per_group(cleaned_df, ["id_user"], sort_cols, 1, "_choice").drop(
        "_choice"
    )


def registration_times(users: DataFrame) -> DataFrame:
    """Return the same ``id_user`` and ``timestamp_reg`` as ``clean_users`` without reading the tie-breaker columns."""
    return (
        clean_user_rows(users)
        .groupBy("id_user")
        .agg(F.min("timestamp_reg").alias("timestamp_reg"))
    )


@cache
def _attempt_projections() -> tuple[dict[str, Column], dict[str, Column]]:
    """Build separate normalization and parsing projections, so each field is trimmed once however often it is used."""
    normalized_cols = {
        **{name: normalize_text(F.col(name)) for name in ATTEMPT_TEXT_COLUMNS},
        "timestamp_tr": trim_whitespace(F.col("timestamp_tr")),
        "amount": trim_whitespace(F.col("amount")),
        "device": nullify_null_markers(F.col("device")),
    }
    parsed_cols = {
        "timestamp_tr": parse_utc(F.col("timestamp_tr")),
        "amount": coerce_amount(F.col("amount")),
        "error_group": classify_error(F.col("error_group")),
        "card_holder_norm": normalize_holder(F.col("card_holder")),
    }
    return normalized_cols, parsed_cols


@cache
def _user_projections() -> tuple[dict[str, Column], dict[str, Column]]:
    normalized_cols = {
        **{name: normalize_text(F.col(name)) for name in PROFILE_TEXT_COLUMNS},
        "timestamp_reg": trim_whitespace(F.col("timestamp_reg")),
        "device": nullify_null_markers(F.col("device")),
        "is_fraud": F.expr("CASE WHEN is_fraud IN (0, 1) THEN is_fraud END"),
    }
    return normalized_cols, {"timestamp_reg": parse_utc(F.col("timestamp_reg"))}
