"""Detect personal data (PII) in text, using only built-in SQL functions.

A *mention* is a single occurrence. Its prefix (``lead``) and suffix (``tail``), such as ``password=``, a country
code or a gendered name ending, are preserved; only its ``value`` is replaced. Mentions with the same ``kind`` and
canonical form (``canon``) are one *entity*, regardless of spacing or case. See ``pii_names`` for person names.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardsieve.llm.corpus import let
from cardsieve.llm.pii_names import (
    END,
    START,
    GivenNames,
    parse_name_mention,
    extract_name_words,
    build_person_pattern,
)

# The kind assigned to a mention that matched a PII pattern but failed validation. It is left unchanged.
NON_PII = "harmless"


@dataclass(frozen=True)
class EntityPattern:
    """Java regular expressions for one entity format. If ``checked`` is set, the digits must pass the Luhn check."""

    kind: str
    value: str
    lead: str = ""
    checked: bool = False


_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_HEXTET = r"\p{XDigit}{1,4}"
_SECRET_NAME = (
    r"(?i:password|passwd|pwd|secret|token|(?:api|access|secret)[_-]?key)[\"']?"
)
_ASSIGNMENT = r" ?(?:= ?[\"']?|: ?[\"']|: ?(?=[^\s\d]*+\d))"
_PRIVATE_KEY_HEADER = r"-----BEGIN [A-Z ]*?PRIVATE KEY(?: BLOCK)?-----\s*+"
_KEY_FOOTER_LOOKAHEAD = "(?=-----END)"
_BASE64_LINE = r"[A-Za-z0-9+/=]{16,}+"
_CARD_KEYWORD = (
    r"(?i:card|visa|mastercard|karte|carte|tarjeta)(?i: (?:number|no\.?))?[ :#]{1,3}"
)

# Card number prefixes used by the payment networks.
_CARD_NETWORK = r"(?=[3-6]|2[2-7])"

# If several patterns match at the same position, the first takes precedence.
ENTITY_PATTERNS = (
    EntityPattern(
        "email",
        r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,63}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}",
    ),
    EntityPattern(
        "secret", r"[^\s\"']{5,}[^\s\"'.,;)]", lead=_SECRET_NAME + _ASSIGNMENT
    ),
    EntityPattern("secret", r"[A-Z0-9]{16}", lead="AKIA|ASIA"),
    EntityPattern("secret", r"[\w-]{20,}", lead="gh[pousr]_|xox[abp]-|sk-"),
    EntityPattern(
        "secret",
        r"(?:[^-]++|-(?!----))++" + _KEY_FOOTER_LOOKAHEAD,
        lead=_PRIVATE_KEY_HEADER,
    ),
    EntityPattern(
        "secret", rf"{_BASE64_LINE}(?:\s++{_BASE64_LINE})*+", lead=_PRIVATE_KEY_HEADER
    ),
    EntityPattern(
        "iban",
        r"[A-Z]{2}\d\d(?: ?[A-Z0-9]{4})(?: ?\d{4}){2}(?: ?[A-Z0-9]{4}){0,4}(?: ?\d{1,3})?",
    ),
    EntityPattern("card", r"\d{4}(?:[ -]?\d{4}){3}", lead=_CARD_KEYWORD),
    EntityPattern("card", r"\d{4}(?:-?\d{4}){3}|3[47]\d\d[ -]?\d{6}[ -]?\d{5}"),
    # Without a card keyword, this could be four unrelated numbers, so require the Luhn check.
    EntityPattern("card", _CARD_NETWORK + r"\d{4}(?:[ -]?\d{4}){3}", checked=True),
    EntityPattern("ssn", r"\d{3}-\d\d-\d{4}"),
    EntityPattern("ipv4", rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)"),
    EntityPattern(
        "ipv6",
        rf"{_HEXTET}(?::{_HEXTET}){{7}}|\d\p{{XDigit}}{{3}}(?::{_HEXTET}){{1,5}}:(?::{_HEXTET}){{1,5}}",
    ),
    EntityPattern(
        "phone", r"(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}", lead=r"(?:\+1[ .-]?)?"
    ),
    EntityPattern(
        "phone",
        r"\(?\d{1,4}\)?(?:[ .-]?\d){6,10}(?![.-]\d)",
        lead=r"\+(?:[17]|\d{2,3}?)[ .-]?",
    ),
)

# Kinds whose canonical form ignores spaces and punctuation, and kinds whose canonical form ignores case.
FORMATTED_KINDS = ("iban", "card", "ssn", "phone")
CASE_INSENSITIVE_KINDS = ("email", "ipv6")
FORMATTING_CHAR_PATTERN = r"[^\p{Alnum}]"

# No pattern starts with two plain words, except "card number". Ruling that out first skips most of the matching work.
_NOT_PROSE = r"(?!\p{L}\p{Ll}*+[,.]?\s(?!(?i:number|no)\b)\p{L})"
_ANY_ENTITY_PATTERN = (
    _NOT_PROSE
    + "(?:"
    + "|".join(f"(?:{pattern.lead})(?:{pattern.value})" for pattern in ENTITY_PATTERNS)
    + ")"
)


def contains_pii(text: Column, given_names: GivenNames) -> Column:
    """Return whether ``split_at_mentions`` would find any mention. Null text returns false."""
    return F.coalesce(
        text.rlike(
            f"{START}(?:{_ANY_ENTITY_PATTERN}|{build_person_pattern(given_names)}){END}"
        ),
        F.lit(False),
    )


def split_at_mentions(text: Column, given_names: GivenNames) -> Column:
    """Return a struct of the text's ``mentions`` in order and the ``gaps`` before, between and after them."""

    def split_text(name_words: Column) -> Column:
        any_name_pattern = F.concat_ws("|", F.lit("(?!)"), name_words["pattern"])
        pattern = F.concat(
            F.lit(rf"{START}(?:{_ANY_ENTITY_PATTERN}|(?=\p{{Lu}})(?:"),
            any_name_pattern,
            F.lit(f")){END}"),
        )
        matches = F.regexp_extract_all(text, pattern, 0)
        mentions = F.transform(
            matches, lambda match: _parse_mention(match, name_words, given_names)
        )
        return F.struct(
            mentions.alias("mentions"), F.split(text, pattern).alias("gaps")
        )

    return let(extract_name_words(text, given_names), split_text)


def luhn_sum(digits: Column) -> Column:
    """Compute the Luhn sum, which is a multiple of ten for a valid card number."""

    def weight_digit(digit: Column, position: Column) -> Column:
        return (
            F.when(position % 2 == 1, F.translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    return F.aggregate(
        F.transform(F.split(F.reverse(digits), ""), weight_digit),
        F.lit(0),
        lambda acc, x: acc + x,
    )


def _parse_mention(
    match: Column, name_words: Column, given_names: GivenNames
) -> Column:
    def build_mention(*fields: Column) -> Column:
        return F.struct(
            *[
                field.alias(name)
                for field, name in zip(
                    fields, "kind canon case lead value tail".split()
                )
            ]
        )

    def try_pattern(pattern: EntityPattern) -> Column:
        anchored = rf"^({pattern.lead})(?:{pattern.value.replace(_KEY_FOOTER_LOOKAHEAD, '')})\z"
        kind = F.lit(pattern.kind)
        if pattern.checked:
            kind = F.when(
                luhn_sum(F.regexp_replace(match, FORMATTING_CHAR_PATTERN, "")) % 10
                == 0,
                kind,
            ).otherwise(NON_PII)
        return F.when(
            match.rlike(anchored),
            F.struct(
                kind.alias("kind"), F.regexp_extract(match, anchored, 1).alias("lead")
            ),
        )

    def build_pattern_mention(parsed: Column) -> Column:
        value = F.substr(match, F.length(parsed.lead) + 1)
        canon = (
            F.when(
                parsed.kind.isin(*FORMATTED_KINDS),
                F.regexp_replace(value, FORMATTING_CHAR_PATTERN, ""),
            )
            .when(parsed.kind.isin(*CASE_INSENSITIVE_KINDS), F.lower(value))
            .otherwise(value)
        )
        return F.when(
            parsed.isNotNull(),
            build_mention(parsed.kind, canon, F.lit(0), parsed.lead, value, F.lit("")),
        )

    def build_name_mention(name: Column) -> Column:
        value = F.left(match, F.length(match) - F.length(name.tail))
        return build_mention(
            name.kind, name.canon, name.case, F.lit(""), value, name.tail
        )

    name_mention = let(
        parse_name_mention(match, name_words, given_names), build_name_mention
    )
    return F.coalesce(
        let(F.coalesce(*map(try_pattern, ENTITY_PATTERNS)), build_pattern_mention),
        name_mention,
    )
