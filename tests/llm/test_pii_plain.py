"""Surrogates against a version in plain Python. Every name, number and address here is made up for the tests."""

import hashlib
import hmac
import random
import re
import string
from itertools import count, product

import xxhash

from cardsieve.llm.pii import replace_personal_data
from cardsieve.llm.pii_names import FAMILY_NAME, FEMALE_NAME, GIVEN_NAMES, MALE_NAME
from tests.llm.samples import make_corpus_df
from tests.rows import collect_tuples

HMAC_KEY = "made-up key"
KIND_BY_GIVEN_NAME = {
    name: kind for kind in (FEMALE_NAME, MALE_NAME) for name in GIVEN_NAMES[kind][0]
}
PII_PATTERNS = {
    "email": r"\S+@\S+",
    "card": r"\d{16}",
    "ssn": r"\d{3}-\d\d-\d{4}",
    "ipv4": r"\d+(\.\d+){3}",
}


def hmac_sha256(message):
    return hmac.new(HMAC_KEY.encode(), message.encode(), hashlib.sha256).hexdigest()


def keyed_hash(*parts):
    inner = hashlib.sha256(
        "\n".join([hmac_sha256("inner"), *parts]).encode()
    ).hexdigest()
    return hashlib.sha256((hmac_sha256("outer") + inner).encode()).hexdigest()


def seeded_choice(choices, seed, position):
    digest = xxhash.xxh64_digest(
        position.to_bytes(4, "little"), xxhash.xxh64_intdigest(seed.encode(), 42)
    )
    return choices[int.from_bytes(digest, signed=True) % len(choices)]


def scramble_text(text, seed):
    alphabet_by_char = {
        char: alphabet
        for alphabet in (string.digits, string.ascii_lowercase)
        for char in alphabet
    }
    return "".join(
        seeded_choice(alphabet_by_char.get(char, char), seed, i)
        for i, char in enumerate(text)
    )


def passes_luhn(number):
    digits = [int(digit) for digit in reversed(number)]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def candidate_surrogate(kind, value, attempt):
    seed = keyed_hash(kind, value, str(attempt))
    padding = attempt // 8
    if value in KIND_BY_GIVEN_NAME:
        cycle = sorted(
            GIVEN_NAMES[kind][0], key=lambda name: hmac_sha256(f"name {name}")
        )
        return cycle[(cycle.index(value) + 1) % len(cycle)]
    if kind == FAMILY_NAME:
        length = len(value) + padding
        return "".join(
            seeded_choice("bdfgklmnprstv" if (length - i) % 2 else "aeiou", seed, i)
            for i in range(length)
        ).title()
    if kind == "email":
        local_part, host, tld = re.fullmatch(r"(.*)@(.*)(\.\w+)", value).groups()
        return f"{scramble_text(local_part + '0' * padding, seed)}@{scramble_text(host, keyed_hash('host', host))}{tld}"
    if kind == "card":
        return next(
            filter(
                passes_luhn,
                (
                    value[0] + scramble_text(value[2:], seed) + check_digit
                    for check_digit in string.digits
                ),
            )
        )
    if kind == "ipv4":
        ranges = (
            [range(256)] * 3
            if padding
            else [range(1, 10), range(10, 100), range(100, 255)]
        )
        return ".".join(
            str(seeded_choice(ranges[len(octet) - 1], seed, i))
            for i, octet in enumerate(value.split("."))
        )
    return scramble_text(value + "0" * padding, seed)


def extract_entities(words):
    """Map each PII word to its entity kind and canonical value."""
    entities = {}
    for word, next_word in zip(words, [*words[1:], ""]):
        if word in KIND_BY_GIVEN_NAME and next_word.istitle():
            entities[word] = KIND_BY_GIVEN_NAME[word], word
            entities |= dict.fromkeys(
                [next_word, next_word.upper()], (FAMILY_NAME, next_word)
            )
        for kind in (
            kind
            for kind, pattern in PII_PATTERNS.items()
            if re.fullmatch(pattern, word)
        ):
            entities[word] = kind, word.replace("-", "")
    return entities


def assign_surrogates(entities):
    """Map each entity to its surrogate and attempt number. In each round of four attempts, the first candidate wins a collision."""
    assignments = {}
    for first_attempt in count(0, 4):
        pending = sorted(entities - set(assignments))
        if not pending:
            return assignments
        reserved = {value for _, value in entities} | {
            surrogate for surrogate, _ in assignments.values()
        }
        for attempt, entity in product(
            range(first_attempt, first_attempt + 4), pending
        ):
            candidate = candidate_surrogate(*entity, attempt)
            if entity[1] in KIND_BY_GIVEN_NAME or not (
                candidate in reserved or candidate in KIND_BY_GIVEN_NAME
            ):
                assignments.setdefault(entity, (candidate, attempt))
            reserved.add(candidate)


def written(word, kind, surrogate):
    if kind == "ssn":
        return f"{surrogate[:3]}-{surrogate[3:5]}-{surrogate[5:]}"
    return surrogate.upper() if word.isupper() else surrogate


def random_words(rng):
    """Generate words with low-cardinality surnames, emails and IP addresses to force surrogate collisions."""
    family_name = rng.choice("BDKLNPRTV") + rng.choice("aeiou") + rng.choice("bdgk")
    pii_values = [
        family_name.upper(),
        f"{rng.choice('ghijklmnopqr')}@post.example.org",
        ".".join(rng.choices("12345", k=4)),
        f"10.{rng.randrange(256)}.0.7",
        f"900-12-34{rng.randrange(10, 99)}",
        f"40001234123412{rng.randrange(10, 99)}",
    ]
    return f"so {rng.choice(sorted(KIND_BY_GIVEN_NAME))} {family_name} gave {' and '.join(rng.sample(pii_values, 4))} away".split()


def test_pii_replacement_matches_reference_with_collisions(spark):
    rng = random.Random(5)
    texts = [random_words(rng) for _ in range(300)]
    entities_per_doc = [extract_entities(words) for words in texts]
    assignments = assign_surrogates(
        {entity for entities in entities_per_doc for entity in entities.values()}
    )
    assert max(attempt for _, attempt in assignments.values()) >= 4
    expected = [
        " ".join(
            (
                written(word, entities[word][0], assignments[entities[word]][0])
                if word in entities
                else word
            )
            for word in words
        )
        for words, entities in zip(texts, entities_per_doc)
    ]
    docs_df = make_corpus_df(spark, list(enumerate(map(" ".join, texts))))
    assert collect_tuples(
        replace_personal_data(docs_df, HMAC_KEY), "doc_id", "text"
    ) == list(enumerate(expected))
