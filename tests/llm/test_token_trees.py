import random

from pyspark.sql import functions as F

from cardsieve.llm.queries import BYTE_TOKENIZER
from cardsieve.llm.token_trees import apply_edit_log, apply_edits, build_token_trees
from cardsieve.sources.scratch import materialize
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    sort_tuples,
    reference_token_ids,
    make_text,
    with_conflicting_columns,
)
from tests.rows import collect_by_key, make_df, collect_tuples

EDITS_SCHEMA = "doc_id bigint, edits array<struct<start: bigint, length: int, replacement: string>>"
EDIT_LOG_SCHEMA = (
    "doc_id bigint, revision int, start bigint, length int, replacement string"
)


def count(text):
    return len(reference_token_ids(BYTE_TOKENIZER, text))


def test_token_counts_match_reference_after_random_edits(spark, byte_tokenizer):
    rng = random.Random(5)
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS[1:],
                *[make_text(seed, rng.randrange(60)) for seed in range(300)],
            ]
        )
    )
    trees_df = build_token_trees(
        make_corpus_df(spark, list(texts.items())), byte_tokenizer, leaf_bytes=12
    )
    for _ in range(3):
        edits = {doc_id: [] for doc_id in texts}
        for doc_id in rng.choices(list(texts), k=1200):
            start = rng.randint(0, len(texts[doc_id]))
            length = rng.choice([0, 0, 1, 2, 30, 1000])
            replacement = rng.choice(
                [
                    "",
                    " ",
                    "\n",
                    "  ",
                    "'s",
                    "é",
                    " ",
                    "7",
                    "😀 x",
                    make_text(doc_id, 40),
                ]
            )
            edits[doc_id].append((start, length, replacement))
            texts[doc_id] = (
                texts[doc_id][:start] + replacement + texts[doc_id][start + length :]
            )
        joined_df = trees_df.join(
            make_df(spark, list(edits.items()), EDITS_SCHEMA), "doc_id"
        )
        trees_df = materialize(apply_edits(joined_df, byte_tokenizer, leaf_bytes=12))
        for doc_id, row in collect_by_key(trees_df, "doc_id").items():
            text = texts[doc_id]
            assert (row["text"], row["n_tokens"], row["char_sums"][1]) == (
                text,
                count(text),
                len(text),
            )
            for sums in (row["char_sums"], row["token_sums"]):
                assert all(
                    sums[node] == sums[2 * node] + sums[2 * node + 1]
                    for node in range(1, len(sums) // 2)
                )


def test_small_edit_to_long_text_is_retokenized_incrementally(spark, byte_tokenizer):
    text = make_text(1, 50_000)
    trees_df = with_conflicting_columns(
        build_token_trees(make_corpus_df(spark, [(1, text)]), byte_tokenizer)
    )
    edited_df = apply_edits(
        trees_df.join(
            make_df(spark, [(1, [(90_000, 3, "new words")])], EDITS_SCHEMA), "doc_id"
        ),
        byte_tokenizer,
    )
    row = collect_by_key(edited_df, "doc_id")[1]
    assert row["n_tokens"] == count(f"{text[:90_000]}new words{text[90_003:]}")
    assert 0 < row["encoded_chars"] < 600 and row["length"] == "own length"


def test_handles_edge_case_rows_and_edits(spark, byte_tokenizer):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (3, "one")]
    trees_df = build_token_trees(
        with_conflicting_columns(make_corpus_df(spark, rows)), byte_tokenizer
    )
    assert collect_tuples(trees_df, "doc_id", "n_tokens") == sort_tuples(
        [(doc_id, count(text)) for doc_id, text in rows]
    )
    edits = [
        (0, [(None, None, "end"), None, (-5, 6, "B"), (99, 9, "!")]),
        (1, None),
        (4, [(0, -1, None)]),
    ]
    edited_df = apply_edits(
        trees_df.join(make_df(spark, edits, EDITS_SCHEMA), "doc_id"), byte_tokenizer
    )
    assert collect_tuples(edited_df, "text", "n_tokens") == [
        (text, count(text)) for text in ("", "Bnd!", "Two  words")
    ]
    assert (
        collect_tuples(
            apply_edit_log(
                trees_df.filter(F.lit(False)),
                make_df(spark, [], EDIT_LOG_SCHEMA),
                byte_tokenizer,
            )
        )
        == []
    )


def test_edit_log_applies_all_revisions_across_multiple_passes(
    spark, byte_tokenizer, either_path
):
    trees_df = materialize(
        build_token_trees(
            make_corpus_df(spark, [(1, "a"), (2, "b"), (3, "c"), (None, "d")]),
            byte_tokenizer,
        )
    )
    edit_log = [
        (1, revision, None, 0, f" {revision}") for revision in (4, 2, 0, 3, 1, 1)
    ]
    edit_log += [
        (2, None, 0, 1, "B"),
        (9, 0, 0, 0, "unknown"),
        (None, 0, 0, 0, "no id"),
    ]
    edited_df = apply_edit_log(
        trees_df,
        make_df(spark, edit_log, EDIT_LOG_SCHEMA),
        byte_tokenizer,
        edits_per_pass=3,
    )
    expected = {1: "a 0 1 2 3 4", 2: "B", 3: "c", None: "d"}
    assert collect_tuples(edited_df, "doc_id", "text", "n_tokens") == [
        (doc_id, text, count(text)) for doc_id, text in expected.items()
    ]
