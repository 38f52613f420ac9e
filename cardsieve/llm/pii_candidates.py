"""Generate surrogate candidates for an entity from a keyed hash, using only built-in SQL functions.

A candidate preserves the entity's kind, script, length and character classes. Card numbers and IBANs get
valid check digits, and given names keep their gender. Each attempt produces a new candidate. Later attempts
are longer or less constrained, so that a format with few possible values cannot be exhausted.
"""

import hashlib
import hmac
import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardsieve.llm.corpus import let
from cardsieve.llm.pii_entities import luhn_sum
from cardsieve.llm.pii_names import (
    FAMILY_NAME,
    FEMALE_NAME,
    MALE_NAME,
    NAME_KINDS,
    GivenNames,
)

_ATTEMPTS_PER_LENGTH = 8

# Per script: consonants, vowels, and the female and male endings of generated names. The last entry is the fallback.
_NAME_LETTERS = {
    r"\p{IsCyrillic}": ("бвгдзклмнпрст", "аеиоу", "а", "н"),
    r"\p{IsGreek}": ("βγδζκλμνπρτφ", "αειοω", "α", "ς"),
    "": ("bdfgklmnprstv", "aeiou", "a", "n"),
}

# Replacement alphabet for each character class. The first matching class applies; other characters are unchanged.
_ALPHABETS = {
    r"\p{N}": string.digits,
    "[a-z]": string.ascii_lowercase,
    r"\p{IsCyrillic}": "абвгдежзиклмнопрстуфхцчшэюя",
    r"\p{IsGreek}": "αβγδεζηθικλμνξοπρστυφχψω",
    r"\p{IsArabic}": "ابتثجحخدذرزسشصضطظعغفقكلمنهوي",
    r"\p{IsHebrew}": "אבגדהוזחטיכלמנסעפצקרשת",
    r"\p{IsHan}": "一二三山川日月木林森花草云雨风海天地人文",
    r"\p{L}": string.ascii_lowercase,
}


def generate_candidate(
    kind: Column, canon: Column, attempt: Column, key: str, given_names: GivenNames
) -> Column:
    """Return a surrogate candidate in canonical form. It cannot be linked to the entity without the key."""
    extra_length = F.floor(attempt / _ATTEMPTS_PER_LENGTH).cast("int")

    def generate_for_kind(seed: Column) -> Column:
        padded = F.concat(canon, F.repeat(F.lit("0"), extra_length))
        permuted_name = F.when(
            (attempt == 0) & (kind != FAMILY_NAME),
            F.try_element_at(_build_name_permutation(key, given_names), canon),
        )
        return (
            F.when(
                kind.isin(*NAME_KINDS),
                F.coalesce(
                    permuted_name, _generate_name(kind, canon, extra_length, seed)
                ),
            )
            .when(kind == "email", _generate_email(canon, extra_length, seed, key))
            .when(kind == "card", _generate_card_number(canon, seed))
            .when(kind == "iban", _generate_iban(canon, seed))
            .when(kind == "ipv4", _generate_ipv4(canon, extra_length, seed))
            .when(kind == "phone", _generate_phone(padded, seed))
            .otherwise(_randomize_characters(padded, seed))
        )

    return let(_keyed_hash(key, kind, canon, attempt.cast("string")), generate_for_kind)


def _keyed_hash(key: str, *message: Column) -> Column:
    """Compute an HMAC-style nested hash with two keys derived from ``key``, which itself never enters a query plan."""
    inner_key, outer_key = (
        F.lit(_hmac_sha256(key, purpose)) for purpose in ("inner", "outer")
    )
    return F.sha2(
        F.concat(outer_key, F.sha2(F.concat_ws("\n", inner_key, *message), 256)), 256
    )


def _hmac_sha256(key: str, message: str) -> str:
    return hmac.new(key.encode(), message.encode(), hashlib.sha256).hexdigest()


def _build_name_permutation(key: str, given_names: GivenNames) -> Column:
    """Map each known name to the next one of the same gender and script, in a cyclic order derived from the key."""
    successors = {}
    for names in (names for scripts in given_names.values() for names in scripts):
        cycle = sorted(set(names), key=lambda name: _hmac_sha256(key, f"name {name}"))
        successors |= {
            name: successor
            for name, successor in zip(cycle, cycle[1:] + cycle[:1])
            if name != successor
        }
    return F.str_to_map(
        F.lit(",".join(f"{name}:{successor}" for name, successor in successors.items()))
    )


def _random_index(seed: Column, position: Column, num_choices: Column | int) -> Column:
    return F.pmod(F.xxhash64(seed, position), num_choices).cast("int")


def _random_char(alphabet: Column | str, seed: Column, position: Column) -> Column:
    return F.substring(
        F.lit(alphabet), _random_index(seed, position, F.length(F.lit(alphabet))) + 1, 1
    )


def _map_characters(
    text: Column, replace: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``replace(lowercase character, position)`` to each character, preserving the original case."""

    def replace_preserving_case(character: Column, position: Column) -> Column:
        lower = F.lower(character)
        return let(
            replace(lower, position),
            lambda new_char: F.when(lower == character, new_char).otherwise(
                F.upper(new_char)
            ),
        )

    return F.array_join(F.transform(F.split(text, ""), replace_preserving_case), "")


def _randomize_characters(text: Column, seed: Column) -> Column:
    """Replace each character with a random one of the same class. Hexadecimal text stays hexadecimal."""

    def randomize(is_hex: Column) -> Column:
        def replace(character: Column, position: Column) -> Column:
            alphabet = F.when(is_hex & character.rlike("[a-f]"), "abcdef")
            for char_class, letters in _ALPHABETS.items():
                alphabet = alphabet.when(character.rlike(char_class), letters)
            return let(
                alphabet.otherwise(character),
                lambda letters: _random_char(letters, seed, position),
            )

        return _map_characters(text, replace)

    return let(text.rlike(r"^[\p{XDigit}:]{8,}$"), randomize)


def _generate_name(
    kind: Column, name: Column, extra_length: Column, seed: Column
) -> Column:
    """Generate a name of alternating consonants and vowels in the original script, with a matching gender ending."""
    template = F.concat(name, F.repeat(F.lit("a"), extra_length))

    def generate_in_script(
        consonants: str, vowels: str, female_ending: str, male_ending: str
    ) -> Column:
        def replace(character: Column, position: Column) -> Column:
            from_end = F.length(template) - 1 - position
            return (
                F.when(~character.rlike(r"\p{L}"), character)
                .when((from_end == 0) & (kind == FEMALE_NAME), female_ending)
                .when((from_end == 0) & (kind == MALE_NAME), male_ending)
                .when(
                    (from_end % 2 == 0) == (kind == FEMALE_NAME),
                    _random_char(vowels, seed, position),
                )
                .otherwise(_random_char(consonants, seed, position))
            )

        return _map_characters(template, replace)

    return F.coalesce(
        *[
            F.when(name.rlike(script), generate_in_script(*letters))
            for script, letters in _NAME_LETTERS.items()
        ]
    )


def _generate_email(
    address: Column, extra_length: Column, seed: Column, key: str
) -> Column:
    """Generate an email address. Each domain maps to a single surrogate domain with the same top-level domain."""
    local_part = F.concat(
        F.substring_index(address, "@", 1), F.repeat(F.lit("0"), extra_length)
    )
    host, tld = (
        F.regexp_extract(address, r"@(.*)(\.[^.]*)$", group) for group in (1, 2)
    )
    surrogate_host = let(
        _keyed_hash(key, F.lit("host"), host),
        lambda host_seed: _randomize_characters(host, host_seed),
    )
    return F.concat(
        _randomize_characters(local_part, seed), F.lit("@"), surrogate_host, tld
    )


def _generate_phone(number: Column, seed: Column) -> Column:
    """Generate a random phone number whose first digit is valid for an area code."""
    return F.concat(
        _random_char("23456789", seed, F.lit(-1)),
        _randomize_characters(F.substr(number, F.lit(2)), seed),
    )


def _generate_card_number(number: Column, seed: Column) -> Column:
    """Keep the first digit, which identifies the card network, then append random digits and a Luhn check digit."""

    def append_check_digit(payload: Column) -> Column:
        return F.concat(
            payload, F.pmod(-luhn_sum(F.concat(payload, F.lit("0"))), 10).cast("string")
        )

    return let(
        F.concat(
            F.substring(number, 1, 1),
            _randomize_characters(F.substr(number, F.lit(3)), seed),
        ),
        append_check_digit,
    )


def _generate_iban(number: Column, seed: Column) -> Column:
    """Generate an IBAN with the same country code, a random account number and valid ISO 13616 check digits."""
    country = F.substring(number, 1, 2)

    def build_iban(account: Column) -> Column:
        remainder = F.aggregate(
            F.split(F.concat(account, country, F.lit("00")), ""),
            F.lit(0),
            lambda acc, character: F.concat(
                acc.cast("string"), F.conv(character, 36, 10)
            ).cast("int")
            % 97,
        )
        return F.concat(
            country, F.lpad((98 - remainder).cast("string"), 2, "0"), account
        )

    return let(_randomize_characters(F.substr(number, F.lit(5)), seed), build_iban)


def _generate_ipv4(address: Column, extra_length: Column, seed: Column) -> Column:
    def randomize_octet(octet: Column, position: Column) -> Column:
        return (
            F.when(extra_length > 0, _random_index(seed, position, 256))
            .when(F.length(octet) == 1, 1 + _random_index(seed, position, 9))
            .when(F.length(octet) == 2, 10 + _random_index(seed, position, 90))
            .otherwise(100 + _random_index(seed, position, 155))
        ).cast("string")

    return F.array_join(F.transform(F.split(address, r"\."), randomize_octet), ".")
