"""Test column functions. Names and addresses are synthetic, and much of the text is deliberately malformed."""

import math
import re
from datetime import UTC, date, datetime

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cardsieve.functions import numbers, text, times
from tests.rows import make_df


def evaluate(spark, column_fn, values, sql_type="string"):
    df = make_df(spark, [(value,) for value in values], f"value {sql_type}")
    return df.select(column_fn(F.col("value"))).toArrow().column(0).to_pylist()


def assert_maps(spark, column_fn, expected, sql_type="string"):
    assert (
        dict(zip(expected, evaluate(spark, column_fn, list(expected), sql_type)))
        == expected
    )


def utc_datetime(*parts):
    return datetime(*parts, tzinfo=UTC)


def test_normalize_text_trims_lowercases_and_maps_null_tokens_to_missing(spark):
    expected = {
        " FAIL\t": "fail",
        "\N{NO-BREAK SPACE}Éland\N{EM SPACE}\n": "éland",
        "two  words": "two  words",
        " \N{IDEOGRAPHIC SPACE}": "",
        "": "missing",
        None: "missing",
        "N/A": "missing",
        " N/A ": "n/a",
        "NONE": "none",
    }
    assert_maps(spark, text.normalize_text, expected)


def test_normalize_holder_strips_titles_initials_and_punctuation(spark):
    expected = {
        "Mr. John Q. Smith": "john smith",
        "Dr Ann-Marie O'Neil": "ann marie neil",
        "José 2": "jos 2",
        "Missy Drake mr2 a_b": "missy drake mr2",
        "Іван": "missing",
        "Mrs. X": "missing",
        None: "missing",
    }
    assert_maps(
        spark, lambda value: text.normalize_holder(text.normalize_text(value)), expected
    )


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text("mrsdiXé1.- \t\N{NO-BREAK SPACE}", max_size=14), min_size=1, max_size=40
    )
)
def test_normalize_holder_matches_reference_and_is_idempotent(spark, names):
    def normalize(value):
        return text.normalize_holder(F.lower(value))

    def reference_normalize(name):
        tokens = re.findall("[a-z0-9]+", name.lower())
        return (
            " ".join(
                token
                for token in tokens
                if token not in text.TITLES and (len(token) > 1 or token.isdigit())
            )
            or "missing"
        )

    normalized = evaluate(spark, normalize, names)
    assert normalized == [reference_normalize(name) for name in names]
    assert evaluate(spark, normalize, normalized) == normalized


def test_classify_error_uses_first_matching_phrase(spark):
    expected = {
        "3ds fraud": "fraud",
        "Antifraud": "fraud",
        "invalid CVV": "cvv",
        "Do Not Honor": "dnh",
        "do  not honor": "other",
        "limit": "limit",
        "over limit": "other",
        "issuer_decline": "issuer_decline",
        "x" * 20_000 + " technical": "technical",
        "NONE": "none",
        " ": "none",
        None: "none",
    }
    assert_maps(
        spark, lambda value: text.classify_error(text.normalize_text(value)), expected
    )


def test_email_domain_extracts_text_after_last_at_sign(spark):
    expected = {
        "c@d@post.example": "post.example",
        "no-sign": "no-sign",
        "e@": "missing",
        "": "missing",
        None: "missing",
    }
    assert_maps(spark, text.email_domain, expected)


def test_parse_utc_treats_naive_timestamps_as_utc(spark):
    expected = {
        "2025-03-01": utc_datetime(2025, 3, 1),
        "2025-03-01 10:20:30": utc_datetime(2025, 3, 1, 10, 20, 30),
        "2025-03-01T10:20:30.5Z": utc_datetime(2025, 3, 1, 10, 20, 30, 500_000),
        "2025-03-01 10:20:30.000001+05:30": utc_datetime(2025, 3, 1, 4, 50, 30, 1),
        "2024-12-31 19:00:00-05:00": utc_datetime(2025, 1, 1),
        "2024-02-29 00:00:00": utc_datetime(2024, 2, 29),
    }
    assert_maps(spark, times.parse_utc, expected)


def test_parse_utc_returns_null_for_unsupported_formats_and_invalid_timestamps(spark):
    invalid_timestamps = [
        "2025",
        "2025-3-1",
        "10:20:30",
        "2025-03-01 10:20",
        "2025-03-01Z",
        "2025-03-01 10:20:30.1234567",
        "2025-03-01 10:20:30 UTC",
        "2025-02-29",
        "2025-13-01 08:00:00",
        "2025-03-01 24:00:00",
        "2025-03-01 10:20:60",
        "2025-03-01 10:20:30+25:00",
        "0000-01-01",
        "now",
        "",
        None,
    ]
    assert_maps(spark, times.parse_utc, dict.fromkeys(invalid_timestamps))


def test_timestamp_truncation_uses_utc_before_and_after_epoch(spark):
    month_end = utc_datetime(2025, 1, 31, 23, 59, 59, 999_999)
    pre_epoch = utc_datetime(1969, 12, 31, 23, 30)
    assert evaluate(spark, times.utc_date, [month_end, pre_epoch], "timestamp") == [
        date(2025, 1, 31),
        date(1969, 12, 31),
    ]
    assert evaluate(spark, times.utc_month, [month_end, pre_epoch], "timestamp") == [
        date(2025, 1, 1),
        date(1969, 12, 1),
    ]
    assert evaluate(spark, times.utc_hour, [month_end, pre_epoch], "timestamp") == [
        utc_datetime(2025, 1, 31, 23),
        utc_datetime(1969, 12, 31, 23),
    ]


def test_coerce_amount_defaults_invalid_values_to_zero(spark):
    valid_amounts = {"4.99": 4.99, "+5": 5.0, "-.5": -0.5, "7.": 7.0, "1.5e2": 150.0}
    invalid_amounts = [
        "12,50",
        "free",
        "NaN",
        "Infinity",
        "1e999",
        "5d",
        "0x1p3",
        "",
        None,
    ]
    assert_maps(
        spark,
        numbers.coerce_amount,
        valid_amounts | dict.fromkeys(invalid_amounts, 0.0),
    )


def test_apply_threshold_never_flags_nan_or_null(spark):
    values = [0.9, 0.8999, math.nan, -math.inf, None]
    assert evaluate(
        spark, lambda value: numbers.apply_threshold(value, 0.9), values, "double"
    ) == [1, 0, 0, 0, 0]
