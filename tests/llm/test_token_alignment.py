"""Token alignment against a plain version that encodes whole texts. All texts are made up for the tests."""

import hashlib
import os
import random
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate, product
from pathlib import Path

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from cardsieve.llm.queries import BYTE_TOKENIZER, PIECE_TOKENIZER, tokenizer_agreement
from cardsieve.llm.token_alignment import align_tokens, count_links
from cardsieve.llm.tokenizer_pairs import TokenizerPair
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    sort_tuples,
    library_tokenizer,
    make_text,
    with_conflicting_columns,
)
from tests.rows import collect_tuples

COLUMNS = (
    "doc_id",
    "n_a",
    "n_b",
    "n_groups",
    "n_links",
    "n_best",
    "count_sum",
    "groups",
)


@cache
def pieces():
    return SentencePieceProcessor(
        model_file=str(Path(os.environ["TOKENIZER_DIR"], PIECE_TOKENIZER))
    )


def reference_groups(text):
    if not text:
        return []
    encoding_a = library_tokenizer(BYTE_TOKENIZER, special_as_text=True).encode(
        f" {text}", add_special_tokens=False
    )
    ids_b = pieces().encode(text)
    bytes_b = [
        (
            bytes([int(piece[1:-1], 16)])
            if pieces().is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )
        for token_id, piece in zip(ids_b, pieces().id_to_piece(ids_b))
    ]
    if b"".join(bytes_b) != f" {text}".encode():
        return []
    # Byte-level tokens use one character per byte, so their string length equals their byte length.
    ids_by_end_offset = [
        dict(zip(accumulate(map(len, tokens)), ids))
        for tokens, ids in ((encoding_a.tokens, encoding_a.ids), (bytes_b, ids_b))
    ]
    groups = [([], [])]
    for offset in sorted(ids_by_end_offset[0].keys() | ids_by_end_offset[1].keys()):
        for side, id_by_offset in zip(groups[-1], ids_by_end_offset):
            side += [id_by_offset[offset]] if offset in id_by_offset else []
        if all(offset in id_by_offset for id_by_offset in ids_by_end_offset):
            groups.append(([], []))
    return groups[:-1]


def reference_alignment(rows):
    """Return the expected rows for ``COLUMNS`` and the document frequency of each token pair."""
    groups = [reference_groups(text) for _, text in rows]
    links = [
        [link for group in doc_groups for link in product(*group)]
        for doc_groups in groups
    ]
    counts = Counter(link for doc_links in links for link in set(doc_links))
    max_counts = defaultdict(int)
    for (a_id, _), count in counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    summaries = [
        (
            doc_id,
            *[sum(len(group[side]) for group in doc_groups) for side in (0, 1)],
            len(doc_groups),
            len(doc_links),
            sum(counts[link] == max_counts[link[0]] for link in doc_links),
            sum(counts[link] for link in doc_links),
            ";".join(
                "|".join(",".join(map(str, side)) for side in group)
                for group in doc_groups
            ),
        )
        for (doc_id, _), doc_groups, doc_links in zip(rows, groups, links)
    ]
    return sort_tuples(summaries), counts


def random_texts(count):
    rng = random.Random(2)
    fragments = [
        *"aab   \n\r\t.;'1é漢😀\0",
        "\xa0",
        "\u2003",
        "\x85",
        "the",
        "'s",
        "<s>",
        "<|endoftext|>",
        "\U0010ffff",
    ]
    return ["".join(rng.choices(fragments, k=rng.randint(1, 14))) for _ in range(count)]


TEXTS = [
    *EDGE_CASE_TEXTS,
    " ",
    "end ",
    "a▁b c",
    "<0x41> <unk>",
    "=" * 700,
    "ab" * 400,
    " " * 99,
    make_text(0, 20_000),
]
ROWS = [
    *enumerate(TEXTS + random_texts(1500)),
    (None, "no id"),
    (3, "one"),
    (3, "one"),
    (3, "another text"),
]


@pytest.fixture(scope="module")
def pair(spark):
    return TokenizerPair.load(spark, BYTE_TOKENIZER, PIECE_TOKENIZER)


@pytest.fixture(scope="module")
def counted(spark, pair):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("cardsieve.llm.workers.VECTORS_PER_SUM", 2)
        return count_links(
            align_tokens(
                with_conflicting_columns(make_corpus_df(spark, ROWS, 5)), pair
            ),
            pair,
        )


@pytest.mark.parametrize("broadcast_pairs", [0, 150, 10**6])
def test_documents_match_reference_for_any_broadcast_limit(counted, broadcast_pairs):
    assert (
        collect_tuples(counted.documents(broadcast_pairs), *COLUMNS)
        == reference_alignment(ROWS)[0]
    )


def test_pair_counts_and_translations_match_reference(counted):
    counts = reference_alignment(ROWS)[1]
    assert collect_tuples(counted.table(), "a_id", "b_id", "documents") == sorted(
        (*link, n) for link, n in counts.items()
    )
    best_matches = {
        a_id: (b_id, n)
        for (a_id, b_id), n in sorted(
            counts.items(), key=lambda item: (item[1], -item[0][1])
        )
    }
    assert collect_tuples(counted.translation()) == sorted(
        (a_id, *match) for a_id, match in best_matches.items()
    )


def test_only_pairs_with_different_bytes_are_shuffled(counted, pair):
    vocabularies = pair.vocabularies.value
    token_pairs = collect_tuples(counted.table(), "a_id", "b_id", "same_bytes")
    assert all(
        (vocabularies.bytes_a[a_id] == vocabularies.bytes_b[b_id]) == same_bytes
        for a_id, b_id, same_bytes in token_pairs
    )
    assert (
        0
        < counted.irregular_pairs
        == sum(not same_bytes for *_, same_bytes in token_pairs)
        < len(token_pairs)
    )


def test_large_group_is_counted_without_materializing_links(pair):
    def max_group_links(text):
        return max(len(ids_a) * len(ids_b) for ids_a, ids_b in reference_groups(text))

    text = (
        max(
            ("".join(letters) * 40 for letters in product("abehlnox=-", repeat=2)),
            key=max_group_links,
        )
        * 2000
    )
    aligned = pair.align(pa.array([text]))
    assert (
        aligned["n_links"][0]
        == sum(len(ids_a) * len(ids_b) for ids_a, ids_b in reference_groups(text))
        > 2**31
    )
    assert aligned["link_codes"].nbytes < 200


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")], [(1, "▁")], [(1, "the")]])
def test_handles_input_with_few_or_no_links(spark, pair, rows):
    link_counts = count_links(align_tokens(make_corpus_df(spark, rows), pair), pair)
    assert (
        collect_tuples(link_counts.documents(), *COLUMNS)
        == reference_alignment(rows)[0]
    )
    assert link_counts.table().count() == len(reference_alignment(rows)[1])


def test_tokenizer_agreement_matches_reference_on_sample_corpus(spark, small_data):
    reference_rows, _ = reference_alignment(
        collect_tuples(
            spark.read.parquet(f"{small_data}/documents.parquet"), "doc_id", "text"
        )
    )
    expected = [
        (*row, groups and hashlib.sha256(groups.encode()).hexdigest())
        for *row, groups in reference_rows
    ]
    assert collect_tuples(tokenizer_agreement(spark, small_data)) == expected
