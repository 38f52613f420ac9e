"""Detect person names in text, using only built-in SQL functions.

A person name is a title or a known given name followed by one or more names, optionally separated by initials and
particles such as ``van der``, which are left unchanged. Each word of a detected name is then matched anywhere in the
same document, including in uppercase or in another grammatical case, so a later standalone surname is also detected.
"""

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardsieve.llm.corpus import let

FEMALE_NAME, MALE_NAME, GIVEN_NAME, FAMILY_NAME = NAME_KINDS = (
    "female_name",
    "male_name",
    "given_name",
    "family_name",
)

# Common given names that are not also ordinary words, by kind and then by script.
GIVEN_NAMES = {
    FEMALE_NAME: (
        """Alice Amanda Angela Anna Barbara Camille Carmen Catherine Claire Claudia Elena Elizabeth Emily Emma Fatima
        Hannah Helen Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lisa Lucia Margaret Maria Marie Mary Monika
        Nancy Nathalie Olivia Patricia Priya Rebecca Sabine Sandra Sarah Sofia Sophie Susan Ursula""".split(),
        "Анна Екатерина Елена Ирина Мария Наталья Оксана Ольга Светлана Татьяна Юлия".split(),
        "Αικατερίνη Βασιλική Δήμητρα Ελένη Μαρία Σοφία".split(),
    ),
    MALE_NAME: (
        """Ahmed Alexander Andreas Andrew Antonio Brian Carlos Charles Daniel David Edward Francisco George Henry
        Jacques James Javier John Jorge Joseph José Juan Jürgen Kevin Klaus Luis Manuel Matthew Michael Miguel
        Mohammed Nicolas Paul Pedro Peter Philippe Pierre Rahul Richard Robert Stefan Steven Thomas William""".split(),
        "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Олег Павел Сергей".split(),
        "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης".split(),
    ),
}

# Honorifics, keyed by the kind of given name they imply.
TITLES = {
    FEMALE_NAME: "Mrs|Ms|Miss|Frau|Madame|Mme|Mlle|Señora|Sra|[Гг]оспожа|[Κκ]υρία",
    MALE_NAME: "Mr|Herrn?|Monsieur|Señor|Sr|[Гг]осподин|[Κκ]ύριος",
    GIVEN_NAME: "Dr|Prof",
}

# Lowercase particles that occur within surnames.
PARTICLES = "al bin da de del della den der di dos du ibn la le ten ter van von".split()

# Common sentence-initial words, which are never treated as names.
SENTENCE_OPENERS = """After And As At But For He Her Here His How If In It Later My On Our Please She Thank Thanks That
    The Their Then There These They This To We What When With You Your""".split()

# Surnames that are also ordinary words, and are therefore ambiguous at the start of a sentence.
COMMON_WORDS = """Baker Bell Bird Black Brown Bush Cook Cross Day Field Fox Frost Gold Gray Green Grey Hall Hill Hunt
    King Lane Little Long Love May Page Park Price Rice Rich Rose Sharp Short Small Snow Stone Strong Swift West White
    Winter Wolf Wood Young""".split()

# Russian and Greek surname endings that mark gender, number and grammatical case.
_SURNAME_ENDINGS = "(?:ов|ев|ёв|ин)(?:ыми|ым|ых|ой|[ауеы])?|ск(?:ого|ому|ими|ий|ая|им|ом|ой|ую|ие|их)|ος|ου|ης|η"
GENDERED_ENDING = rf"(?<=\p{{L}}{{3}})(?iu:{_SURNAME_ENDINGS})$"

# Russian name endings in the six grammatical cases, nominative first. The first row whose nominative matches applies.
_DECLENSIONS = (
    ("авел", "авла", "авлу", "авла", "авлом", "авле"),
    ("ия", "ии", "ии", "ию", "ией", "ии"),
    ("ий", "ия", "ию", "ия", "ием", "ии"),
    ("га", "ги", "ге", "гу", "гой", "ге"),
    ("ка", "ки", "ке", "ку", "кой", "ке"),
    ("а", "ы", "е", "у", "ой", "е"),
    ("я", "и", "е", "ю", "ей", "е"),
    ("й", "я", "ю", "я", "ем", "е"),
    ("", "а", "у", "а", "ом", "е"),
)

GivenNames = Mapping[str, Iterable[list[str]]]

START = r"(?<![\p{L}\p{N}])"
END = r"(?![\p{L}\p{N}])"

_WORD_PATTERN = r"\p{Lu}\p{Ll}[\p{Ll}\p{M}]*+"
_NAME_PATTERN = rf"(?!(?:{'|'.join(SENTENCE_OPENERS)}){END})(?:\p{{Lu}}['’])?{_WORD_PATTERN}(?:-?{_WORD_PATTERN})*+{END}"

# A name continues across a line break only where it is clearly incomplete.
_WHITESPACE_PATTERN = r"(?:\h*+\R\h*+|\h++)"
_INITIALS_OR_PARTICLES_PATTERN = rf"(?:\p{{Lu}}\.{_WHITESPACE_PATTERN}?|(?:{'|'.join(PARTICLES)}){_WHITESPACE_PATTERN})*+"
_ANY_TITLE_PATTERN = "|".join(TITLES.values())
_TITLE_SEQUENCE_PATTERN = rf"(?:(?:{_ANY_TITLE_PATTERN})\.?{_WHITESPACE_PATTERN})++"

_MID_SENTENCE_PATTERN = rf"(?:(?<={START}(?:{_ANY_TITLE_PATTERN}|\p{{Lu}})\.\s{{1,4}})|(?<![.!?]\s{{1,4}})(?!\A))"


def get_name_kinds(given_names: GivenNames) -> dict[str, str]:
    """Map each known given name to its kind."""
    return {
        name: kind
        for kind, scripts in given_names.items()
        for names in scripts
        for name in names
    }


def build_person_pattern(given_names: GivenNames) -> str:
    given_pattern = (
        "|".join(map(re.escape, _build_inflection_lookup(given_names))) or "(?!)"
    )
    untitled_pattern = rf"(?={_WORD_PATTERN}{_WHITESPACE_PATTERN}{_INITIALS_OR_PARTICLES_PATTERN}\p{{Lu}})(?<given>{given_pattern}){_WHITESPACE_PATTERN}(?!\k<given>{END})"
    names_pattern = rf"(?:(?:{given_pattern}){_WHITESPACE_PATTERN}){{0,3}}{_INITIALS_OR_PARTICLES_PATTERN}{_NAME_PATTERN}(?:\h++(?!{_TITLE_SEQUENCE_PATTERN}){_INITIALS_OR_PARTICLES_PATTERN}{_NAME_PATTERN}){{0,2}}"
    return rf"(?![a-z])(?:{_TITLE_SEQUENCE_PATTERN}|{untitled_pattern}){names_pattern}"


def extract_name_words(text: Column, given_names: GivenNames) -> Column:
    """Extract each word of the text's person names, with its ``kind``, ``canon`` and a ``pattern`` matching its forms."""
    forms = _build_inflection_lookup(given_names)
    kinds = get_name_kinds(given_names)
    canon_by_form = _map_literal({form: name for form, (name, _) in forms.items()})
    pattern_by_name = _map_literal(
        {
            name: "|".join(form for form in forms if forms[form][0] == name)
            for name in kinds
        }
    )

    def extract_words(person: Column) -> Column:
        words = F.regexp_extract_all(
            F.regexp_replace(person, f"^{_TITLE_SEQUENCE_PATTERN}", ""),
            F.lit(START + _NAME_PATTERN),
            0,
        )
        title_kind = F.coalesce(
            *[
                F.when(person.rlike(rf"^(?:{TITLES[kind]}){END}"), kind)
                for kind in TITLES
            ]
        )

        def parse_word(word: Column, position: Column) -> Column:
            name = F.try_element_at(canon_by_form, word)
            stem = F.regexp_replace(word, GENDERED_ENDING, "")
            fallback_kind = F.when(
                (position == 0) & (F.size(words) > 1), title_kind
            ).otherwise(FAMILY_NAME)
            endings = (
                F.when(stem != word, f"(?:{_SURNAME_ENDINGS})")
                .when(
                    word.rlike("[б-джзк-нп-тф-щ]$"), f"(?:{'|'.join(_DECLENSIONS[-1])})"
                )
                .otherwise("")
            )
            forms_pattern = F.coalesce(
                F.try_element_at(pattern_by_name, name), F.concat(stem, endings)
            )
            lookbehind = F.when(
                word.isin(COMMON_WORDS), _MID_SENTENCE_PATTERN
            ).otherwise("")
            return F.struct(
                F.coalesce(name, F.initcap(stem)).alias("canon"),
                F.coalesce(
                    F.try_element_at(_map_literal(kinds), name), fallback_kind
                ).alias("kind"),
                F.concat(lookbehind, F.lit("(?iu:"), forms_pattern, F.lit(")")).alias(
                    "pattern"
                ),
            )

        return F.transform(words, parse_word)

    persons = F.array_distinct(
        F.regexp_extract_all(text, F.lit(START + build_person_pattern(given_names)), 0)
    )
    # Sort descending so that a name precedes any shorter name that is its prefix.
    return F.sort_array(
        F.array_distinct(F.flatten(F.transform(persons, extract_words))), asc=False
    )


def parse_name_mention(
    match: Column, name_words: Column, given_names: GivenNames
) -> Column:
    """Parse a form of an ``extract_name_words`` entry into ``kind``, ``canon``, grammatical ``case`` and preserved ``tail``."""
    forms = _build_inflection_lookup(given_names)
    upper_match = F.upper(match)
    name = F.try_element_at(
        _map_literal({form.upper(): name for form, (name, _) in forms.items()}),
        upper_match,
    )
    case = F.try_element_at(
        _map_literal({form.upper(): case for form, (_, case) in forms.items()}),
        upper_match,
    ).cast("int")

    def build_mention(word: Column) -> Column:
        canon = F.coalesce(word.canon, F.initcap(match))
        is_known_name = canon.eqNullSafe(name)
        return F.struct(
            F.coalesce(word.kind, F.lit(FAMILY_NAME)).alias("kind"),
            canon.alias("canon"),
            F.when(is_known_name, case).otherwise(0).alias("case"),
            F.when(is_known_name, "")
            .otherwise(F.substr(match, F.length(canon) + 1))
            .alias("tail"),
        )

    known_matches = let(
        name,
        lambda known_name: F.filter(name_words, lambda word: word.canon == known_name),
    )
    prefix_matches = F.filter(
        name_words, lambda word: upper_match.startswith(F.upper(word.canon))
    )
    return let(F.get(F.concat(known_matches, prefix_matches), 0), build_mention)


def inflect_name(name: Column, case: Column) -> Column:
    """Inflect a Russian name for a grammatical case from 0 to 5. Case 0 (nominative) leaves any name unchanged."""
    result = F.when(case == 0, name)
    for endings in _DECLENSIONS:
        stem = F.left(name, F.length(name) - len(endings[0]))
        result = result.when(
            name.endswith(endings[0]), F.concat(stem, F.lit(list(endings))[case])
        )
    return result


def _build_inflection_lookup(given_names: GivenNames) -> dict[str, tuple[str, int]]:
    """Map every inflected form of a known name to that name and the first grammatical case with that form."""
    forms = {name: (name, 0) for name in get_name_kinds(given_names)}
    for name in [name for name in forms if re.fullmatch("[А-яЁё]+", name)]:
        endings = next(row for row in _DECLENSIONS if name.endswith(row[0]))
        for case, ending in enumerate(endings):
            forms.setdefault(name.removesuffix(endings[0]) + ending, (name, case))
    return forms


def _map_literal(entries: Mapping[str, object]) -> Column:
    return F.str_to_map(
        F.lit(",".join(f"{key}:{value}" for key, value in entries.items()))
    )
