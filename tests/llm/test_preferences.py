"""Preference formatting. All chat turns here are made up for the tests."""

from collections import defaultdict
from itertools import compress

import pytest

from cardsieve.llm.preferences import format_marked_turns, format_preferences
from cardsieve.llm.queries import BYTE_TOKENIZER
from cardsieve.llm.tokenizing import SharedTokenizer
from tests.llm.samples import library_tokenizer, make_text, with_conflicting_columns
from tests.rows import make_df, collect_tuples

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
END_ID = 50256

ASK = ("user", "Which way?")
GOOD = ("assistant", "Left.")
BAD = ("assistant", "No idea <|endoftext|>")
LONG_CONVERSATION = [("assistant" if i % 2 else "user", f"turn {i}") for i in range(11)]

PAIRS = {
    1: ([ASK, GOOD], [ASK, BAD]),
    2: ([ASK, GOOD, ASK, GOOD], [ASK, BAD, ASK, GOOD]),
    3: ([ASK, GOOD], [ASK, GOOD]),
    4: ([ASK], [ASK, BAD]),
    5: ([ASK, GOOD], []),
    6: ([("system", "Left."), GOOD], [GOOD]),
    7: (LONG_CONVERSATION, [*LONG_CONVERSATION[:5], BAD, *LONG_CONVERSATION[6:9]]),
    8: (LONG_CONVERSATION[:8], LONG_CONVERSATION),
    9: ([ASK, ("assistant", make_text(9, 30_000))], [ASK, ("assistant", "")]),
}


@pytest.fixture(scope="module")
def tokenizer(spark):
    return SharedTokenizer.load(spark, BYTE_TOKENIZER, special_as_text=True)


def render_conversation(turns):
    return "".join(f"<|{role}|>\n{text}<|endoftext|>\n" for role, text in turns)


def decode_ids(token_ids):
    return library_tokenizer(BYTE_TOKENIZER).decode(
        list(token_ids), skip_special_tokens=False
    )


def test_preference_pairs_match_reference(spark, tokenizer, either_path):
    chosen_df, rejected_df = (
        make_df(
            spark,
            [
                (conv_id, i << side, *turn)
                for conv_id in PAIRS
                for i, turn in enumerate(PAIRS[conv_id][side])
            ],
            SCHEMA,
        )
        for side in (0, 1)
    )
    result_df = format_preferences(
        with_conflicting_columns(chosen_df), rejected_df, tokenizer, turns_per_row=4
    )
    merged_pairs = defaultdict(dict)
    for part in result_df.orderBy("conv_id", "part").toArrow().to_pylist():
        pair = merged_pairs[part["conv_id"]]
        pair |= {
            name: pair[name] + value if name in pair else value
            for name, value in part.items()
        }

    assert list(merged_pairs) == list(PAIRS)
    for conv_id, sides in PAIRS.items():
        prefix_length = max(
            size
            for size in range(min(map(len, sides)) + 1)
            if sides[0][:size] == sides[1][:size]
        )
        pair = merged_pairs[conv_id]
        sections = {
            "prompt": sides[0][:prefix_length],
            "chosen": sides[0][prefix_length:],
            "rejected": sides[1][prefix_length:],
        }
        for name, turns in sections.items():
            assert (
                pair[name]
                == decode_ids(pair[f"{name}_ids"])
                == render_conversation(turns)
            )
            assert (
                pair[f"{name}_turns"] == pair[f"{name}_ids"].count(END_ID) == len(turns)
            )
            if name != "prompt":
                token_ids = pair[f"{name}_ids"]
                mask = pair[f"{name}_mask"]
                assistant_text = "".join(
                    f"{text}<|endoftext|>"
                    for role, text in turns
                    if role == "assistant"
                )
                assert (
                    len(mask) == len(token_ids)
                    and decode_ids(compress(token_ids, mask)) == assistant_text
                )


def test_handles_nulls_duplicate_turns_and_empty_input(spark, tokenizer):
    rows = [
        (1, None, "user", "last"),
        (1, 0, None, None),
        (1, 1, "user", "b"),
        (1, 1, "user", "a"),
        (None, 0, *ASK),
    ]
    result_df = format_preferences(
        make_df(spark, rows + rows[:3], SCHEMA),
        make_df(spark, rows[1:], SCHEMA),
        tokenizer,
    )
    prompt = render_conversation([("unknown", ""), ("user", "a"), ("user", "b")])
    assert collect_tuples(result_df, "conv_id", "prompt", "chosen", "rejected") == [
        (1, prompt, render_conversation([("user", "last")]), "")
    ]
    assert (
        collect_tuples(
            format_preferences(
                make_df(spark, [], SCHEMA), make_df(spark, [], SCHEMA), tokenizer
            )
        )
        == []
    )


def test_format_marked_turns_matches_format_preferences(spark, tokenizer):
    marked_turns = [
        (1, 0, *ASK, "both"),
        (1, 1, *GOOD, "chosen"),
        (1, 1, *BAD, "rejected"),
        (1, 2, *ASK, None),
    ]
    side_dfs = [
        make_df(spark, [row for row in marked_turns if row[-1] != excluded], SCHEMA)
        for excluded in ("rejected", "chosen")
    ]
    pairs_df = format_marked_turns(
        make_df(spark, marked_turns, f"{SCHEMA}, side string"), tokenizer
    )
    assert collect_tuples(pairs_df) == collect_tuples(
        format_preferences(*side_dfs, tokenizer)
    )
    assert collect_tuples(pairs_df, "prompt", "rejected") == [
        (render_conversation([ASK]), render_conversation([BAD, ASK]))
    ]
