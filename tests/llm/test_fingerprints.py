import hashlib
import random

import pytest
import xxhash
from pyspark.sql import functions as F

from cardsieve.llm.fingerprints import (
    MultisetHash,
    aggregate_fingerprints,
    estimate_similarity,
    update_fingerprint,
    with_edit,
    with_fingerprints,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    sort_tuples,
    make_text,
    uses_python_udf,
    with_conflicting_columns,
)
from tests.rows import make_df, collect_tuples


def reference_fingerprint(text, lanes=64, bits=32):
    sums = [0] * lanes
    for paragraph in filter(None, (text or "").replace("\r\n", "\n").split("\n")):
        digest = hashlib.sha256(paragraph.encode()).digest()
        for lane in range(lanes):
            lane_hash = xxhash.xxh64_digest(
                digest, seed=xxhash.xxh64_intdigest(lane.to_bytes(4, "little"), seed=42)
            )
            sums[lane] += int.from_bytes(lane_hash, signed=True) >> 47 | 1
    return "".join(f"{total % 2**bits:0{bits // 4}x}" for total in sums)


@pytest.mark.parametrize("shape", [{}, {"lanes": 70, "bits": 20}])
def test_fingerprints_match_reference(spark, shape):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, make_text(1, 30_000), "again\n" * 300]),
        (None, "no id"),
        (3, "one"),
    ]
    result_df = with_fingerprints(
        with_conflicting_columns(make_corpus_df(spark, rows)), MultisetHash(**shape)
    )
    assert not uses_python_udf(result_df)
    expected = [(doc_id, reference_fingerprint(text, **shape)) for doc_id, text in rows]
    assert collect_tuples(result_df, "doc_id", "fingerprint") == sort_tuples(expected)


def test_fingerprint_ignores_paragraph_order_but_counts_duplicates(spark):
    docs = make_corpus_df(
        spark, list(enumerate(["a\nb\nc", "c\n\na\r\nb\n", "a\nb\nc\nc", "a\nb c"]))
    )
    fingerprints = [
        value
        for _, value in collect_tuples(
            with_fingerprints(docs.withColumn("fingerprint", F.lit(1))).drop("text")
        )
    ]
    assert fingerprints[0] == fingerprints[1] and len(set(fingerprints)) == 3


def test_incremental_update_needs_only_changed_paragraphs(spark):
    changes = [
        ("a\nb\nb", "b", "c\nd", "a\nb\nc\nd"),
        (None, None, "new", "new"),
        ("gone", "gone", None, ""),
    ]
    changes_df = with_fingerprints(
        make_df(
            spark, changes, "text string, deleted string, inserted string, after string"
        )
    )
    result_df = changes_df.select(
        "after",
        update_fingerprint(
            F.col("fingerprint"), F.col("deleted"), F.col("inserted")
        ).alias("revised"),
    )
    assert dict(collect_tuples(result_df)) == {
        after: reference_fingerprint(after) for *_, after in changes
    }


def test_similarity_estimates_fraction_of_shared_paragraphs(spark):
    def fingerprint_range(start):
        return reference_fingerprint(
            "\n".join(map(str, range(start, start + 100))), lanes=128
        )

    empty_fingerprint = reference_fingerprint("", lanes=128)
    pairs = [
        *[
            (fingerprint_range(0), fingerprint_range(start))
            for start in (0, 10, 50, 100)
        ],
        (empty_fingerprint, empty_fingerprint),
        (empty_fingerprint, fingerprint_range(0)),
    ]
    pairs.append((None, empty_fingerprint))
    pairs_df = make_df(
        spark,
        [(key, *pair) for key, pair in enumerate(pairs)],
        "key int, a string, b string",
    )
    similarities = dict(
        collect_tuples(
            pairs_df.select(
                "key",
                estimate_similarity(F.col("a"), F.col("b"), MultisetHash(128)).alias(
                    "likeness"
                ),
            )
        )
    )
    assert [similarities[key] for key in (0, 4, 5, 6)] == [1, 1, 0, None]
    assert [similarities[key] for key in (1, 2, 3)] == pytest.approx(
        [0.9, 0.5, 0], abs=0.18
    )


def test_aggregated_fingerprint_covers_all_paragraphs_in_group(spark):
    docs = make_df(
        spark,
        [("s", "a\nb"), ("s", "c"), (None, "c\nb\na"), (None, None)],
        "lane string, text string",
    )
    expected = reference_fingerprint("a\nb\nc")
    assert collect_tuples(aggregate_fingerprints(with_fingerprints(docs), "lane")) == [
        ("s", expected),
        (None, expected),
    ]
    assert (
        collect_tuples(aggregate_fingerprints(with_fingerprints(docs.limit(0)), "lane"))
        == []
    )


def test_fingerprint_after_random_edit_matches_full_recompute(spark):
    rng = random.Random(1)

    def random_text():
        return rng.choice(
            [None, *["".join(rng.choices("ab😀\r\n", k=rng.randrange(12)))] * 9]
        )

    rows = [
        (random_text(), *rng.choices([None, 2**40, *range(-1, 9)], k=2), random_text())
        for _ in range(600)
    ]
    docs = with_fingerprints(
        make_df(spark, rows, "text string, start bigint, length bigint, new string")
    )
    edited_df = with_edit(docs, F.col("start"), F.col("length"), F.col("new"))
    for (
        text,
        start,
        length,
        replacement,
        fingerprint,
        edited_text,
        edited_fingerprint,
        similarity,
    ) in collect_tuples(edited_df):
        text = text or ""
        start = max(start or 0, 0)
        length = max(length or 0, 0)
        assert (
            edited_text == text[:start] + (replacement or "") + text[start + length :]
        )
        assert edited_fingerprint == reference_fingerprint(edited_text)
        assert (similarity == 1) == (fingerprint == edited_fingerprint)
