"""Fingerprint documents with a homomorphic multiset hash, using only built-in SQL functions.

Each paragraph is hashed to a wide vector, and a text's fingerprint is the sum of these vectors modulo
a power of two (Bellare and Micciancio, "A new paradigm for collision-free hashing", 1997). As a result:

- fingerprints are independent of paragraph order;
- a fingerprint can be updated incrementally from the inserted or deleted paragraphs alone;
- the fingerprint of a source or corpus is the sum of its document fingerprints.

Vector entries are zero-centered and much smaller than the modulus, so a fingerprint is also a random
projection of the paragraph counts, and two fingerprints can be used to estimate text similarity. The hash
resists accidental collisions but not adversarial ones.

A paragraph is a non-empty line, and duplicates are counted. Null and empty texts have a zero fingerprint,
and long texts are not truncated. Rows are processed independently, so null IDs, duplicate rows and empty
DataFrames need no special handling. Output columns replace existing columns of the same name.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsieve.llm.corpus import let

_ENTRY_BITS = 17


@dataclass(frozen=True)
class MultisetHash:
    """Column functions for hash vectors of ``lanes`` integers modulo ``2 ** bits``."""

    lanes: int = 64
    bits: int = 32
    paragraph_break: str = r"\r?\n"

    def __post_init__(self) -> None:
        if self.lanes < 1 or self.bits not in range(20, 61, 4):
            raise ValueError(
                "lanes must be positive, and bits a multiple of 4 from 20 to 60"
            )

    def of_text(self, text: Column) -> Column:
        paragraphs = F.array_remove(
            F.split(F.coalesce(text, F.lit("")), self.paragraph_break), ""
        )
        digests = F.transform(
            paragraphs, lambda paragraph: F.unhex(F.sha2(paragraph, 256))
        )

        def add_paragraph(acc: Column, digest: Column) -> Column:
            return F.transform(
                acc, lambda total, lane: total + _lane_value(digest, lane)
            )

        zero = F.array_repeat(F.lit(0).cast("bigint"), self.lanes)
        return F.transform(F.aggregate(digests, zero, add_paragraph), self.reduce)

    def add(self, vector: Column, other: Column) -> Column:
        return F.zip_with(vector, other, lambda left, right: self.reduce(left + right))

    def subtract(self, vector: Column, other: Column) -> Column:
        return F.zip_with(vector, other, lambda left, right: self.reduce(left - right))

    def reduce(self, value: Column) -> Column:
        return value.bitwiseAND(2**self.bits - 1)

    def to_hex(self, vector: Column) -> Column:
        return F.lower(
            F.array_join(
                F.transform(
                    vector, lambda lane: F.lpad(F.hex(lane), self.bits // 4, "0")
                ),
                "",
            )
        )

    def from_hex(self, fingerprint: Column) -> Column:
        lanes = F.regexp_extract_all(fingerprint, F.lit("." * (self.bits // 4)), 0)
        return F.transform(
            lanes, lambda lane_hex: F.conv(lane_hex, 16, 10).cast("bigint")
        )


def _lane_value(digest: Column, lane: Column) -> Column:
    """Hash a paragraph digest to a signed value for one lane.

    Values are zero-centered so sums do not drift, and odd so duplicates cancel only at a multiple of the modulus.
    """
    return F.shiftright(F.xxhash64(lane, digest), 64 - _ENTRY_BITS).bitwiseOR(1)


def with_fingerprints(
    docs: DataFrame, scheme: MultisetHash = MultisetHash()
) -> DataFrame:
    """Add a hex-encoded ``fingerprint`` column computed from ``text``."""
    return docs.withColumn("fingerprint", scheme.to_hex(scheme.of_text(F.col("text"))))


def update_fingerprint(
    fingerprint: Column,
    deleted: Column,
    inserted: Column,
    scheme: MultisetHash = MultisetHash(),
) -> Column:
    """Update a fingerprint given the text of whole deleted and inserted paragraphs. A null fingerprint stays null."""
    remaining = scheme.subtract(scheme.from_hex(fingerprint), scheme.of_text(deleted))
    return scheme.to_hex(scheme.add(remaining, scheme.of_text(inserted)))


def with_edit(
    fingerprinted_docs: DataFrame,
    start: Column,
    length: Column,
    replacement: Column,
    scheme: MultisetHash = MultisetHash(),
) -> DataFrame:
    """Replace ``length`` characters of ``text`` at zero-based offset ``start``, rehashing only the affected lines.

    Adds ``edited_text``, ``edited_fingerprint`` and ``near_edited`` (the ``estimate_similarity`` of the two versions).
    Nulls are treated as 0 or empty, and the span is clamped to the text. ``scheme`` must split paragraphs on newlines.
    """
    text, replacement = (
        F.coalesce(part, F.lit("")) for part in (F.col("text"), replacement)
    )
    start, length = (
        F.least(F.greatest(n, F.lit(0)), F.length(text)).cast("int")
        for n in (start, length)
    )
    prefix = F.left(text, start)
    suffix = F.substr(text, start + length + 1)
    # Include the trailing line feed, since it determines whether a preceding carriage return is hashed.
    line_start = F.substring_index(prefix, "\n", -1)
    line_end = F.regexp_extract(suffix, r"\A[^\n]*+\n?", 0)
    old_lines, new_lines = (
        F.concat(line_start, part, line_end)
        for part in (F.substr(text, start + 1, length), replacement)
    )
    edited = fingerprinted_docs.withColumns(
        {
            "edited_text": F.concat(prefix, replacement, suffix),
            "edited_fingerprint": update_fingerprint(
                F.col("fingerprint"), old_lines, new_lines, scheme
            ),
        }
    )
    return edited.withColumn(
        "near_edited",
        estimate_similarity(F.col("fingerprint"), F.col("edited_fingerprint"), scheme),
    )


def estimate_similarity(
    fingerprint: Column, other: Column, scheme: MultisetHash = MultisetHash()
) -> Column:
    """Estimate the paragraph overlap of two texts (Dice coefficient, 0 to 1) from their fingerprints.

    Equal fingerprints return exactly 1. The standard error is about ``lanes ** -0.5`` for unrelated texts
    and decreases as similarity increases.
    """
    half_modulus = 2 ** (scheme.bits - 1)

    def to_signed_vector(hex_string: Column) -> Column:
        return F.transform(
            scheme.from_hex(hex_string),
            lambda lane: (scheme.reduce(lane + half_modulus) - half_modulus).cast(
                "double"
            ),
        )

    def dot(left: Column, right: Column) -> Column:
        return F.aggregate(
            F.zip_with(left, right, lambda x, y: x * y),
            F.lit(0.0),
            lambda acc, x: acc + x,
        )

    def dice_coefficient(pair: Column) -> Column:
        ratio = F.try_divide(
            2 * dot(pair[0], pair[1]), dot(pair[0], pair[0]) + dot(pair[1], pair[1])
        )
        return F.when(pair[0] == pair[1], 1.0).when(
            pair[0] != pair[1], F.greatest(ratio, F.lit(0.0))
        )

    return let(
        F.array(to_signed_vector(fingerprint), to_signed_vector(other)),
        dice_coefficient,
    )


def aggregate_fingerprints(
    fingerprinted_docs: DataFrame, *keys: str, scheme: MultisetHash = MultisetHash()
) -> DataFrame:
    """Compute one ``fingerprint`` per group, independent of how its paragraphs are split across documents.

    Use this to check whether two copies of a source have the same content. Lanes are partially aggregated before
    the shuffle, so a group of any size shuffles one row per lane and task. Null keys form their own group.
    """
    lanes = fingerprinted_docs.select(
        F.struct(*keys).alias("group"),
        F.posexplode(scheme.from_hex(F.col("fingerprint"))).alias("lane", "value"),
    )
    lane_sums = lanes.groupBy("group", "lane").agg(
        F.expr(f"bigint(sum(CAST(value AS DECIMAL(38))) % {2**scheme.bits}) AS value")
    )
    vector = F.expr("array_sort(collect_list(struct(lane, value))).value")
    return (
        lane_sums.groupBy("group")
        .agg(scheme.to_hex(vector).alias("fingerprint"))
        .select("group.*", "fingerprint")
    )
