import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from cardsieve.llm.bit_slices import find_pairs_within_radius
from cardsieve.llm.simhash import (
    _bucket_masks,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    sort_tuples,
    make_text,
    with_conflicting_columns,
    words,
)
from tests.rows import collect_tuples


def reference_simhash(text):
    tokens = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(tokens[start : start + 3])
        for start in range(max(len(tokens) - 2, bool(tokens)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_groups(rows):
    fingerprints = [reference_simhash(text) for _, text in rows]
    labels = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= 3 and labels[i] != labels[
            j
        ]:
            labels = [labels[i] if label == labels[j] else label for label in labels]
    ids_by_label = {
        label: [
            doc_id
            for (doc_id, _), doc_label in zip(rows, labels)
            if doc_label == label and doc_id is not None
        ]
        for label in set(labels)
    }
    return [
        (doc_id, f"{fingerprint:016x}", min(ids_by_label[label], default=None))
        for (doc_id, _), fingerprint, label in zip(rows, fingerprints, labels)
    ]


@pytest.fixture(scope="module")
def rows():
    """Return a chain of one-word edits, exact duplicates (a third of the rows), unique texts and edge cases."""
    rng = random.Random(4)
    current_words = words("drift", 300)
    texts = []
    for step in range(120):
        current_words[rng.randrange(300)] = f"step{step}"
        texts.append(" ".join(current_words))
    texts += (
        [make_text("copy", 40)] * 90
        + [make_text(seed, 30) for seed in range(50)]
        + EDGE_CASE_TEXTS
        + [make_text(0, 55_000)]
    )
    rng.shuffle(texts)
    return [
        *enumerate(texts, -5),
        (None, make_text("copy", 40)),
        (None, "all alone"),
        (-5, texts[0]),
        (7, "same id"),
    ]


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 12])
def test_bit_sliced_search_matches_brute_force_within_each_cell(radius):
    rng = np.random.default_rng(radius)
    noise = np.bitwise_and.reduce(rng.integers(2**64, size=(5, 1800), dtype=np.uint64))
    fingerprints = (
        rng.choice(rng.integers(2**64, size=9, dtype=np.uint64), 1800) ^ noise
    )
    cell_ends = np.repeat([1, 64, 130, 1800], [1, 63, 66, 1670])
    within_radius = (
        np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= radius
    ) & (np.arange(1800) < cell_ends[:, None])
    actual = sorted(
        pair
        for batch in find_pairs_within_radius(fingerprints, cell_ends, radius)
        for pair in zip(*batch)
    )
    assert actual and actual == list(zip(*np.nonzero(np.triu(within_radius, 1))))


@pytest.mark.parametrize("count, tables", [(1000, 4), (10**10, 10), (10**13, 20)])
def test_fingerprints_differing_in_three_bits_share_a_bucket(count, tables):
    masks = _bucket_masks(count, 3, 4096)
    assert len(masks) == tables
    assert all(
        any(not mask & sum(1 << bit for bit in bits) for mask in masks)
        for bits in combinations(range(64), 3)
    )


@pytest.mark.parametrize("tile_fingerprints", [4096, 1])
def test_near_duplicate_groups_match_brute_force(spark, rows, tile_fingerprints):
    expected = sort_tuples(reference_groups(rows))
    assert len({row[1] for row in expected}) > len({row[2] for row in expected}) + 40
    docs_df = with_conflicting_columns(make_corpus_df(spark, rows))
    assert (
        collect_tuples(
            find_near_duplicate_groups(docs_df, tile_fingerprints=tile_fingerprints)
        )
        == expected
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text = make_text(1, 50)
    rows = [(3, text), (3, text), (4, text.replace(" ", "\t")), (None, text)]
    rows += [(None, "alone"), (3, "other"), (8, None), (9, "")]
    docs_df = with_conflicting_columns(make_corpus_df(spark, rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_tuples(deduplicated_df, "doc_id", "text") == sort_tuples(
        [(3, text), (None, "alone"), (3, "other"), (8, None)]
    )
    assert (
        collect_tuples(drop_near_duplicates(docs_df.limit(0)))
        == collect_tuples(find_near_duplicate_groups(docs_df.limit(0)))
        == []
    )
