"""Replace personal data (PII) with realistic surrogates, using only built-in SQL functions.

Within a corpus, entities and surrogates map one-to-one, so references to an entity stay consistent.
No surrogate equals a real value in the corpus, except that known given names are permuted among
themselves. See ``pii_entities`` for detection and ``pii_candidates`` for surrogate generation.

Documents without PII are never shuffled. Each entity is processed once regardless of its mention count,
and the join of surrogates back to mentions is salted for heavily skewed entities.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsieve.functions.sql import string_array_sql, named_exprs
from cardsieve.llm.pii_candidates import generate_candidate
from cardsieve.llm.pii_entities import (
    NON_PII,
    FORMATTING_CHAR_PATTERN,
    FORMATTED_KINDS,
    contains_pii,
    split_at_mentions,
)
from cardsieve.llm.pii_names import (
    FAMILY_NAME,
    GENDERED_ENDING,
    GIVEN_NAMES,
    NAME_KINDS,
    GivenNames,
    inflect_name,
    get_name_kinds,
)
from cardsieve.operators.skew import lookup_join
from cardsieve.sources.layouts import union_by_name
from cardsieve.sources.scratch import materialize

_ATTEMPTS_PER_ROUND = 4
_MAX_ROUNDS = 32


def replace_personal_data(
    docs: DataFrame,
    key: str,
    spans: str | None = None,
    given_names: GivenNames = GIVEN_NAMES,
) -> DataFrame:
    """Replace the PII in ``text`` with surrogates, preserving all input rows and columns.

    The same ``key`` gives an entity the same surrogate in every corpus, unless a collision forces a different
    one. Keep the key secret: anyone who has it can verify guesses of the real values. If ``spans`` is given, a
    column of that name is added or overwritten, listing the ``kind``, zero-based ``start`` and ``length`` of each
    surrogate in the new text.

    Texts without PII, including null and empty ones, are unchanged. Very long texts are scanned in full, and
    secrets may be of any length. Ids are not read, duplicate rows are preserved, and the input may be empty.
    """
    if not key:
        raise ValueError("key must not be empty")
    rows_df = (docs.drop(spans) if spans else docs).select(F.struct("*").alias("row"))
    text = F.col("row.text")
    has_pii = contains_pii(text, given_names)
    split_df = rows_df.filter(has_pii).select(
        "row", F.inline(F.array(split_at_mentions(text, given_names)))
    )
    without_text = F.col("row").withField("text", F.lit(""))
    pii_docs_df = materialize(
        split_df.withColumns(
            {"row": without_text, "document": F.monotonically_increasing_id()}
        )
    )
    mentions_df = pii_docs_df.selectExpr(
        "document",
        "posexplode(arrays_zip(mentions, transform(gaps, gap -> length(gap)))) AS (place, pair)",
    ).selectExpr("document", "place", "pair.mentions.*", "pair.`1` AS gap_length")
    mentions_df = mentions_df.filter("kind IS NOT NULL").withColumn(
        "entity", F.struct(_entity_namespace(), "canon")
    )
    # A word used as both a given name and a surname gets a single surrogate, of the more specific kind.
    preferred_kind = named_exprs(
        kind=f"min_by(kind, array_position({string_array_sql(NAME_KINDS)}, kind))"
    )
    entity_groups = (
        mentions_df.filter(F.col("kind") != NON_PII)
        .select("entity", "kind")
        .distinct()
        .groupBy("entity")
    )
    surrogates_df = assign_surrogates(
        entity_groups.agg(*preferred_kind).select("kind", "entity.canon"),
        key,
        given_names,
    )
    lookup_df = surrogates_df.select(
        F.struct(_entity_namespace(), "canon").alias("entity"), "surrogate"
    )
    replacements_df = _build_replacements(
        lookup_join(mentions_df, lookup_df, "entity", "left", spread="document")
    )

    new_text = F.expr(
        "array_join(zip_with(gaps, replaced.text, (gap, text) -> concat_ws('', gap, text)), '')"
    )
    replaced_df = pii_docs_df.join(replacements_df, "document", "left").select(
        F.col("row").withField("text", new_text).alias("row"),
        F.array_compact("replaced.span").alias("spans"),
    )
    result_df = replaced_df.unionByName(
        rows_df.filter(~has_pii).withColumn("spans", F.array())
    )
    return result_df.select("row.*", *([F.col("spans").alias(spans)] if spans else []))


def assign_surrogates(
    entities: DataFrame, key: str, given_names: GivenNames = GIVEN_NAMES
) -> DataFrame:
    """Return one row per distinct ``kind`` and ``canon``, with a unique ``surrogate``.

    Each round generates a few candidates per pending entity. Candidates that equal a real value or an assigned
    surrogate are rejected, and collisions between entities are resolved in favor of the earliest attempt.
    Entities left without a surrogate are retried in the next round.
    """
    kind = F.col("kind")
    attempt = F.col("attempt")
    surrogate = F.col("surrogate")
    namespace = _entity_namespace()
    known_names = list(get_name_kinds(given_names))
    pending_df = materialize(entities.select("kind", "canon").distinct())
    real_values_df = pending_df.filter(~F.col("canon").isin(known_names)).select(
        namespace, F.col("canon").alias("surrogate")
    )
    # A generated name must not be mistaken for a known name, or for an inflected form of a shorter name.
    is_ambiguous = F.when(
        kind == FAMILY_NAME,
        surrogate.rlike(GENDERED_ENDING) | surrogate.isin(known_names),
    ).otherwise(
        surrogate.isin(known_names)
        & ~((attempt == 0) & F.col("canon").isin(known_names))
    )
    assigned_dfs = []
    for start in range(0, _MAX_ROUNDS * _ATTEMPTS_PER_ROUND, _ATTEMPTS_PER_ROUND):
        attempts_df = pending_df.selectExpr(
            "*",
            f"explode(sequence({start}, {start + _ATTEMPTS_PER_ROUND - 1})) AS attempt",
        )
        candidate = F.explode(
            F.array(generate_candidate(kind, F.col("canon"), attempt, key, given_names))
        )
        candidates_df = attempts_df.select(
            "*", namespace, candidate.alias("surrogate")
        ).filter(~is_ambiguous)
        reserved_df = union_by_name(
            [
                real_values_df,
                *[df.select(namespace, "surrogate") for df in assigned_dfs],
            ]
        )
        accepted_df = (
            candidates_df.groupBy("space", "surrogate")
            .agg(*named_exprs(owner="min(struct(attempt, kind, canon))"))
            .join(reserved_df, ["space", "surrogate"], "left_anti")
            .select("owner.*", "surrogate")
        )
        combined_df = accepted_df.unionByName(pending_df, allowMissingColumns=True)
        round_df = materialize(
            combined_df.groupBy("kind", "canon").agg(
                *named_exprs(surrogate="min_by(surrogate, attempt)")
            )
        )
        assigned_dfs.append(round_df.filter("surrogate IS NOT NULL"))
        pending_df = round_df.filter("surrogate IS NULL").drop("surrogate")
        if pending_df.isEmpty():
            return union_by_name(assigned_dfs)
    raise RuntimeError(
        f"The corpus leaves too few unused values of the kind {pending_df.first().kind}"
    )


def _entity_namespace() -> Column:
    """Return the namespace within which entities and their surrogates are unique. All name kinds share one."""
    return (
        F.when(F.col("kind").isin(*NAME_KINDS), "name")
        .otherwise(F.col("kind"))
        .alias("space")
    )


def _build_replacements(mentions_df: DataFrame) -> DataFrame:
    """Return a ``replaced`` array per ``document``, with the new ``text`` and ``span`` of each mention in order."""
    kind = F.col("kind")
    value = F.col("value")
    surrogate = inflect_name(F.col("surrogate"), F.col("case"))
    formatted_df = mentions_df.withColumn(
        "value",
        F.when(kind == NON_PII, value)
        .when(kind == "secret", surrogate)
        .when(kind.isin(*NAME_KINDS) & (value == F.upper(value)), F.upper(surrogate))
        .otherwise(_match_mention_format(kind, value, surrogate)),
    )
    texts_df = formatted_df.selectExpr(
        "document",
        "place",
        "kind",
        "lead",
        "gap_length",
        "concat(lead, value, tail) AS text",
    )
    doc_window = Window.partitionBy("document").orderBy("place")
    offsets_df = texts_df.withColumn(
        "stop", F.sum(F.col("gap_length") + F.length("text")).over(doc_window)
    )
    span_sql = "struct(kind, stop - length(text) + length(lead) AS start, length(text) - length(lead) AS length)"
    pii_span_sql = f"if(kind = '{NON_PII}', NULL, {span_sql})"
    aggregations = named_exprs(
        replaced=f"sort_array(collect_list(struct(place, text, {pii_span_sql} AS span)))"
    )
    return offsets_df.groupBy("document").agg(*aggregations)


def _match_mention_format(kind: Column, value: Column, surrogate: Column) -> Column:
    """Apply a mention's spacing, punctuation and capitalization to the canonical surrogate."""

    def make_state(text: Column, rest: Column) -> Column:
        return F.struct(text.alias("text"), rest.alias("rest"))

    def append_char(acc: Column, old_char: Column) -> Column:
        new_char = F.substring(acc.rest, 1, 1)
        cased_char = F.when(old_char == F.lower(old_char), new_char).otherwise(
            F.upper(new_char)
        )
        return F.when(
            kind.isin(*FORMATTED_KINDS) & old_char.rlike(FORMATTING_CHAR_PATTERN),
            make_state(F.concat(acc.text, old_char), acc.rest),
        ).otherwise(
            make_state(F.concat(acc.text, cased_char), F.substr(acc.rest, F.lit(2)))
        )

    return F.aggregate(
        F.split(value, ""),
        make_state(F.lit(""), surrogate),
        append_char,
        lambda acc: F.concat(acc.text, acc.rest),
    )
