"""Normalize free text from payment exports for comparison and aggregation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MISSING = "missing"

# Strings that represent null in an export. They are matched exactly, before any trimming.
NULL_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Every character with the Unicode White_Space property. Spark's built-in trim removes only spaces.
_ASCII_WHITESPACE = "\t\n\v\f\r "
WHITESPACE = _ASCII_WHITESPACE + "".join(
    map(
        chr,
        [
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ],
    )
)

# ASCII file, group, record and unit separators, which also appear as padding in exported free text.
SEPARATORS = "\x1c\x1d\x1e\x1f"

# Honorifics to strip from cardholder names.
TITLES = ("mr", "mrs", "ms", "miss", "dr")

# Decline messages that indicate no error.
NO_ERROR_TEXTS = ("", "nan", "none", "missing")

# Maps a substring of a decline message to its error class. The first matching entry takes precedence.
DECLINE_PHRASES = {
    "fraud": "fraud",
    "3ds": "3ds",
    "insufficient": "insuff",
    "do not honor": "dnh",
    "limit exceeded": "limit",
    "issuer decline": "issuer_decline",
    "cvv": "cvv",
    "card problem": "card_problem",
    "invalid": "invalid",
    "technical": "technical",
}

# Matches a complete ASCII alphanumeric token that is neither a title nor a single-letter initial.
_NAME_WORD_PATTERN = (
    f"(?<![a-z0-9])(?!(?:{'|'.join(TITLES)}|[a-z])(?![a-z0-9]))[a-z0-9]+"
)


def is_null_marker(text: Column) -> Column:
    """Check whether the text is one of ``NULL_MARKERS``."""
    return text.isin(*NULL_MARKERS)


def nullify_null_markers(text: Column) -> Column:
    """Replace null markers with null, leaving other text unchanged."""
    return F.when(~is_null_marker(text), text)


def trim_whitespace(text: Column, extra_chars: str = "") -> Column:
    """Trim Unicode whitespace and ``extra_chars`` from both ends.

    Trimming cost grows with the size of the character set, so ASCII text uses the smaller set.
    """
    is_ascii = F.length(text) == F.octet_length(text)
    return F.btrim(
        text,
        F.when(is_ascii, _ASCII_WHITESPACE + extra_chars).otherwise(
            WHITESPACE + extra_chars
        ),
    )


def normalize_text(text: Column) -> Column:
    """Trim and lowercase text. Nulls and null markers become ``missing``; whitespace-only text becomes empty."""
    return F.when(
        ~is_null_marker(text), F.lower(trim_whitespace(text, SEPARATORS))
    ).otherwise(MISSING)


def has_value(normalized: Column) -> Column:
    """Check that normalized text is neither ``missing`` nor empty."""
    return ~normalized.isin(MISSING, "")


def normalize_holder(normalized: Column) -> Column:
    """Normalize a lowercased cardholder name so that variants of the same name compare equal.

    Removes punctuation, titles and initials. Non-ASCII letters act as delimiters, so a name without
    any ASCII letter or digit becomes ``missing``.
    """
    words = F.regexp_extract_all(normalized, F.lit(_NAME_WORD_PATTERN), 0)
    return _missing_if_empty(F.array_join(words, " "))


def classify_error(normalized: Column) -> Column:
    """Map a lowercased decline message to ``none``, an error class from ``DECLINE_PHRASES`` or ``other``."""
    error_class = F.when(normalized.isin(*NO_ERROR_TEXTS), "none")
    for phrase, class_name in DECLINE_PHRASES.items():
        error_class = error_class.when(normalized.contains(phrase), class_name)
    return error_class.when(
        normalized.isin(*DECLINE_PHRASES.values()), normalized
    ).otherwise("other")


def email_domain(email: Column) -> Column:
    """Extract the text after the last ``@``, or the whole string if there is none. Return ``missing`` if empty."""
    return _missing_if_empty(F.substring_index(email, "@", -1))


def _missing_if_empty(text: Column) -> Column:
    return F.coalesce(F.nullif(text, F.lit("")), F.lit(MISSING))
