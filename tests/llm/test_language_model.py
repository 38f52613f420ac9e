import math
import random
import re
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardsieve.llm.arrays import Ragged
from cardsieve.llm.attention import AttentionModel, AttentionSettings
from cardsieve.llm.language_model import (
    encode_corpus,
    score_documents,
    train_language_model,
)
from cardsieve.llm.learning import Adam
from cardsieve.llm.queries import BYTE_TOKENIZER, language_model_scores
from cardsieve.llm.saved_models import load_language_model, save_language_model
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    sort_tuples,
    reference_token_ids,
    make_text,
    with_conflicting_columns,
)
from tests.rows import collect_tuples

TINY_SETTINGS = AttentionSettings(context=5, stride=3, width=4, classes=4, embedded=6)
END_ID = 9


@pytest.fixture
def network():
    rng = np.random.default_rng(1)
    untrained = AttentionModel.untrained(
        rng.integers(50, size=END_ID + 1), rng.permutation(END_ID + 1), TINY_SETTINGS
    )
    return replace(
        untrained,
        weights={
            name: rng.normal(0, 0.6, weight.shape)
            for name, weight in untrained.weights.items()
        },
    )


def reference_next_token_probs(network, context_ids):
    """Return the next-token distribution for a window prefix, computed for that single position."""
    weights = network.weights
    embeddings = (
        weights["embedding"][network.embedding_row[context_ids]]
        + weights["position"][: len(context_ids)]
    )
    attention = np.exp(embeddings @ (embeddings[-1] @ weights["query"]))
    hidden = np.tanh(
        embeddings[-1] @ weights["from_own"]
        + attention @ embeddings / attention.sum() @ weights["from_context"]
    )
    exp_logits = np.exp(weights["output"] @ hidden + weights["output_bias"][:, 0])
    return (exp_logits / exp_logits.sum())[network.class_of] * np.exp(network.log_share)


def tokens(text):
    return [
        *re.findall(
            r"[^\x20\x09-\x0D]+",
            re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
        ),
        None,
    ]


def test_batched_scoring_is_causal_and_scores_each_subword_once(network):
    sequences = [
        np.random.default_rng(size).integers(END_ID, size=size).tolist()
        for size in (0, 1, 2, 3, 0, 7, 900)
    ]
    expected = []
    for sequence in sequences:
        padded = [END_ID] * 3 + sequence + [END_ID]
        distributions = [
            reference_next_token_probs(
                network, padded[position // 3 * 3 : position + 3]
            )
            for position in range(len(sequence) + 1)
        ]
        assert [probs.sum() for probs in distributions] == pytest.approx(
            [1] * len(distributions)
        )
        expected.append(
            sum(
                math.log(probs[target_id])
                for probs, target_id in zip(distributions, padded[3:])
            )
        )
    assert network.log_probabilities(Ragged.of_rows(sequences)) == pytest.approx(
        expected
    )


def test_gradients_match_finite_differences(network):
    ((_, ids, loss_mask),) = network.batches(
        Ragged.of_rows([[1, 2, 3, 1, 8, 0, 5], [4]])
    )
    gradients, embedding_rows = network.gradients(ids, loss_mask)
    for name, gradient in gradients.items():
        perturbation = 1e-7 * np.random.default_rng(2).normal(size=gradient.shape)
        log_probs_before = network.forward(ids)["log_class"]
        network.weights[name][
            embedding_rows if name == "embedding" else ...
        ] += perturbation
        loss_delta = (log_probs_before - network.forward(ids)["log_class"])[
            loss_mask.ravel()
        ].mean()
        assert loss_delta == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        ), name


def test_attention_learns_to_look_three_subwords_back():
    rng = np.random.default_rng(0)
    sequences = Ragged.of_rows(
        [rng.integers(8, size=3).tolist() * 40 for _ in range(2000)]
    )
    network = AttentionModel.untrained(
        np.array([15] * 8 + [1]), np.arange(9), AttentionSettings(batch_windows=32)
    )
    network.learn(sequences, Adam(network.weights), 0.02, rng)
    assert network.log_probabilities(sequences).mean() / 121 > math.log(0.7)


def test_unigram_baseline_matches_reference_and_every_subword_is_scored(
    spark, byte_tokenizer, monkeypatch
):
    monkeypatch.setattr("cardsieve.llm.word_counts.ENTRIES_PER_BUCKET", 9)
    texts = [
        *EDGE_CASE_TEXTS,
        make_text("long", 20_000),
        *[make_text(seed, 30).title() for seed in range(60)],
    ]
    rows = [*enumerate(texts), (None, "no id"), (3, "one")]
    encoded = encode_corpus(
        with_conflicting_columns(make_corpus_df(spark, rows)),
        byte_tokenizer,
        F.col("doc_id") % 5 == 0,
        2000,
    )
    model = train_language_model(encoded)
    counts = Counter(
        token
        for doc_id, text in rows
        if doc_id is None or doc_id % 5
        for token in tokens(text)
    )

    def build_expected_row(doc_id, text):
        doc_tokens, total = tokens(text), counts.total()
        base_score = sum(
            math.log10((counts[token] + 0.5) / (total + 0.5 * (len(counts) + 1)))
            for token in doc_tokens
        )
        ids = [
            subword
            for word in doc_tokens[:-1]
            for subword in reference_token_ids(BYTE_TOKENIZER, f" {word}")
        ]
        score = model.network.log_probabilities(Ragged.of_rows([ids]))[0] / math.log(10)
        held_out = doc_id is not None and doc_id % 5 == 0
        n_known = sum(token in counts for token in doc_tokens)
        return (
            doc_id,
            held_out,
            len(doc_tokens),
            n_known,
            total,
            pytest.approx(base_score),
            pytest.approx(score, rel=1e-5),
            len(ids) + 1,
        )

    assert encoded.blocks.count() > 5
    assert (
        dict(collect_tuples(model.word_counts.rows())) | {None: counts[None]} == counts
    )
    assert collect_tuples(score_documents(encoded, model)) == [
        build_expected_row(*row) for row in sort_tuples(rows)
    ]


def test_held_out_text_scores_higher_in_training_order_than_shuffled(
    spark, byte_tokenizer
):
    rng = random.Random(0)
    cycle = "red green blue black white brown".split()
    rows = [(doc_id, " ".join((cycle * 30)[doc_id % 6 :])) for doc_id in range(300)]
    rows += [(-1, " ".join(cycle * 10)), (-2, " ".join(rng.sample(cycle * 10, 60)))]
    encoded = encode_corpus(
        make_corpus_df(spark, rows, partitions=3), byte_tokenizer, F.col("doc_id") < 0
    )
    scores_df = score_documents(
        encoded, train_language_model(encoded, AttentionSettings(batch_windows=16))
    )
    (_, shuffled_base_score, shuffled_score), (_, base_score, ordered_score) = (
        collect_tuples(scores_df, "doc_id", "base_score", "score")[:2]
    )
    assert base_score == pytest.approx(shuffled_base_score)
    assert shuffled_score < base_score < 4 * ordered_score


def test_scores_are_independent_of_partitioning(spark, byte_tokenizer, monkeypatch):
    monkeypatch.setattr("cardsieve.llm.language_model.SUBWORDS_PER_SHARD", 4000)
    rows = [(doc_id, make_text(doc_id, 80)) for doc_id in range(200)]
    scores = []
    for num_partitions in (1, 32):
        encoded = encode_corpus(
            make_corpus_df(spark, rows, num_partitions), byte_tokenizer
        )
        model = train_language_model(encoded, AttentionSettings(batch_windows=16))
        scores.append(
            [
                score
                for _, score in collect_tuples(
                    score_documents(encoded, model), "doc_id", "score"
                )
            ]
        )
    assert scores[0] == pytest.approx(scores[1], rel=1e-5)


def test_training_preserves_session_config(spark, byte_tokenizer):
    cleanup_conf = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    train_language_model(
        encode_corpus(make_corpus_df(spark, [(1, "a few words")]), byte_tokenizer),
        TINY_SETTINGS,
    )
    assert spark.conf.get(cleanup_conf) == "false"


def test_scoring_parallelism_scales_with_block_count(spark, byte_tokenizer):
    encoded = encode_corpus(
        make_corpus_df(spark, [(doc_id, make_text(doc_id, 9)) for doc_id in range(48)]),
        byte_tokenizer,
        block_bytes=1,
    )
    plan = (
        score_documents(encoded, train_language_model(encoded, TINY_SETTINGS))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert re.findall(r"Exchange hashpartitioning\(block#\w+, (\d+)\)", plan) == [
        "12",
        "12",
    ]


def test_query_holds_out_ids_in_hash_bucket_one(spark, small_data):
    docs = collect_tuples(
        spark.read.parquet(f"{small_data}/documents.parquet"), "doc_id", "text"
    )
    doc_stats = [
        (doc_id, zlib.crc32(str(doc_id).encode()) % 5 == 1, len(tokens(text)))
        for doc_id, text in docs
    ]
    train_tokens = sum(n_tokens for _, held_out, n_tokens in doc_stats if not held_out)
    actual = collect_tuples(
        language_model_scores(spark, small_data),
        "doc_id",
        "held_out",
        "n_tokens",
        "train_tokens",
    )
    assert actual == [(*row, train_tokens) for row in doc_stats]


@pytest.mark.parametrize("rows", [[], [(1, "nothing to learn from")]])
def test_empty_training_set_gives_uniform_subword_distribution(
    spark, byte_tokenizer, rows
):
    encoded = encode_corpus(make_corpus_df(spark, rows), byte_tokenizer, F.lit(True))
    actual = collect_tuples(
        score_documents(encoded, train_language_model(encoded)),
        "n_known",
        "base_score",
        "score",
    )
    assert actual == [
        (0, pytest.approx(0), pytest.approx(-5 * math.log10(50_258))) for _ in rows
    ]


def test_save_and_load_preserves_scores_on_unseen_corpus(
    spark, byte_tokenizer, word_tokenizer, tmp_path
):
    train_df, test_df = (
        make_corpus_df(
            spark,
            [
                (doc_id, make_text(doc_id, 50))
                for doc_id in range(start_id, start_id + 20)
            ],
        )
        for start_id in (0, 20)
    )
    model = train_language_model(encode_corpus(train_df, byte_tokenizer), TINY_SETTINGS)
    with pytest.raises(FileNotFoundError, match="completely saved"):
        load_language_model(spark, str(tmp_path))
    save_language_model(spark, model, str(tmp_path))
    loaded_model = load_language_model(spark, str(tmp_path))
    encoded = encode_corpus(test_df, byte_tokenizer)
    assert collect_tuples(score_documents(encoded, loaded_model)) == collect_tuples(
        score_documents(encoded, model)
    )
    with pytest.raises(ValueError, match="tokenizer"):
        score_documents(replace(encoded, tokenizer=word_tokenizer), loaded_model)
