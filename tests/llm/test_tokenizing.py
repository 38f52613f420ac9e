from functools import cache
from itertools import product
from string import punctuation

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Regex, Tokenizer, models, normalizers, pre_tokenizers

from cardsieve.llm import tokenizing
from cardsieve.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from cardsieve.llm.tokenizing import Encoder, SharedTokenizer
from cardsieve.llm.workers import map_slices
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    reference_token_ids,
    library_tokenizer,
    make_text,
    words,
)
from tests.rows import collect_tuples

TEXT_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85     　",
    *"aZé1.,'s“漢😀́\U0010ffff",
    "<|endoftext|>",
]


@cache
def encoder(file, special_as_text):
    return Encoder(library_tokenizer(file).to_str(), special_as_text)


@pytest.mark.parametrize("file", [BYTE_TOKENIZER, WORD_TOKENIZER])
@pytest.mark.parametrize("special_as_text", [False, True])
@settings(deadline=None, max_examples=300)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join)
        | st.text(max_size=8),
        max_size=5,
    )
)
@example(texts=EDGE_CASE_TEXTS[1:])
def test_segmentation_and_caching_preserve_token_ids(file, special_as_text, texts):
    token_ids = encoder(file, special_as_text).encode(pa.array(["ahead", *texts])[1:])
    assert token_ids.to_arrow().to_pylist() == [
        reference_token_ids(file, text, special_as_text) for text in texts
    ]


@pytest.mark.parametrize("file", [BYTE_TOKENIZER, WORD_TOKENIZER])
def test_plain_words_use_subword_model_fast_path(file, monkeypatch):
    monkeypatch.setattr(
        Encoder,
        "_encode_divided",
        lambda _, segments: pytest.fail(f"not plain: {segments}"),
    )
    text = f"McAdam a I Über Straße ΣΊΣΥΦΟΣ Ёлка {' '.join(words('plain', 900))}"
    assert encoder(file, False).encode(pa.array([text]))[
        0
    ].tolist() == reference_token_ids(file, text)


@pytest.mark.parametrize("file", [BYTE_TOKENIZER, WORD_TOKENIZER])
def test_unicode_characters_and_punctuation_pairs_match_reference(file):
    texts = [
        f"{char} a{char} {char}{char}b{char}, {chr(ord(char) + 1)}{char}"
        for char in map(chr, range(0x600))
    ]
    texts += [
        f"it{first}{second}s it{first}s{second}"
        for first, second in product(punctuation, repeat=2)
    ]
    token_ids = encoder(file, False).encode(pa.array(texts))
    assert token_ids.to_arrow().to_pylist() == [
        reference_token_ids(file, text) for text in texts
    ]


@pytest.mark.parametrize(
    "habit", ["added word", "respelling", "cut at capitals", "prefixed space"]
)
def test_encoder_respects_custom_preprocessing_of_plain_words(habit):
    tokenizer = Tokenizer.from_str(library_tokenizer(BYTE_TOKENIZER).to_str())
    if habit == "added word":
        tokenizer.add_tokens(["ogra"])
    elif habit == "respelling":
        tokenizer.normalizer = normalizers.Replace("ph", "f")
    elif habit == "cut at capitals":
        uppercase_splitter = pre_tokenizers.Split(Regex("[A-Z]"), "isolated")
        tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
            [uppercase_splitter, tokenizer.pre_tokenizer]
        )
    else:
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    text = "photographs of McAdam"
    token_ids = Encoder(tokenizer.to_str(), False).encode(pa.array([text]))[0].tolist()
    assert (
        token_ids
        == tokenizer.encode(text, add_special_tokens=False).ids
        != reference_token_ids(BYTE_TOKENIZER, text)
    )


def test_cache_eviction_preserves_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "MAX_REMEMBERED_BYTES", 500)
    for text in (make_text(seed, 400) for seed in range(5)):
        assert encoder(BYTE_TOKENIZER, False).encode(pa.array([text]))[
            0
        ].tolist() == reference_token_ids(BYTE_TOKENIZER, text)


def test_rejects_tokenizer_with_tokens_spanning_words(spark, tmp_path):
    Tokenizer(models.WordLevel({"?": 0}, unk_token="?")).save(f"{tmp_path}/whole.json")
    with pytest.raises(ValueError, match="not supported"):
        SharedTokenizer.load(spark, "whole.json", str(tmp_path))


def test_map_slices_limits_slice_size_and_isolates_oversized_rows(spark):
    docs_df = make_corpus_df(
        spark,
        [(doc_id, "x" * (5000 if doc_id == 7 else 100)) for doc_id in range(100)],
        partitions=1,
    )
    slice_sizes_df = map_slices(
        docs_df,
        lambda batch: {"rows": [batch.num_rows] * batch.num_rows},
        "doc_id bigint, rows int",
        1000,
    )
    slice_sizes = dict(collect_tuples(slice_sizes_df))
    assert list(slice_sizes) == list(range(100))
    assert slice_sizes[7] == 1 and 1 < max(slice_sizes.values()) < 10
