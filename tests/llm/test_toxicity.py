"""Toxicity. The "insults" here are made up for the tests: any word that begins with ``zorg``."""

import itertools
import random
import zlib
from dataclasses import replace
from zipfile import BadZipFile

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cardsieve.llm import queries, recurrent
from cardsieve.llm.saved_models import load_toxicity_model, save_toxicity_model
from cardsieve.llm.toxicity import (
    MAX_SAMPLE_BYTES,
    MAX_SAMPLE_DOCUMENTS,
    _labelled_sample,
    drop_toxic,
    train_toxicity_model,
    with_toxicity,
)
from cardsieve.llm.toxicity_model import NetworkSettings, Windows, fit
from tests import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    sort_tuples,
    make_text,
    with_conflicting_columns,
    words,
)
from tests.rows import make_df, collect_tuples

LABELS_SCHEMA = "doc_id bigint, toxic int"
SMALL_SETTINGS = NetworkSettings(window_words=24, stride_words=18)


def make_toxic_text(seed, count):
    rng = random.Random(seed)
    tokens = words(seed, count)
    for suffix in words(f"endings {seed}", 3):
        tokens.insert(rng.randrange(count), f"zorg{suffix}")
    return " ".join(tokens)


@pytest.fixture(scope="module")
def examples(spark):
    docs = make_corpus_df(
        spark,
        [
            (
                doc_id,
                (
                    make_toxic_text(doc_id, 60)
                    if doc_id % 8 == 0
                    else make_text(doc_id, 60)
                ),
            )
            for doc_id in range(400)
        ],
    )
    labels = make_df(
        spark,
        [
            *[(doc_id, int(doc_id % 8 == 0)) for doc_id in range(400)],
            (1, None),
            (None, 1),
            (8, 0),
        ],
        LABELS_SCHEMA,
    )
    return with_conflicting_columns(docs), with_conflicting_columns(labels)


@pytest.fixture(scope="module")
def model(examples):
    return train_toxicity_model(*examples, SMALL_SETTINGS)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(0, 0.5, weight.shape)
        for name, weight in recurrent.init_weights(rng, 4, 3).items()
    }
    vectors = rng.normal(size=(6, 2, 4))
    mask = np.arange(6)[:, None] < [6, 4]
    d_logits = np.array([0.7, -1.3])
    gradients, d_vectors = recurrent.backward(
        weights, recurrent.forward(weights, vectors, mask, True), d_logits
    )
    for values, gradient in [
        (vectors, d_vectors),
        *[(weights[name], gradients[name]) for name in weights],
    ]:
        perturbation = 1e-7 * rng.normal(size=values.shape)
        base_logits = recurrent.forward(weights, vectors, mask).logits
        values += perturbation
        delta = (
            recurrent.forward(weights, vectors, mask).logits - base_logits
        ) @ d_logits
        assert delta == pytest.approx((gradient * perturbation).sum(), rel=1e-3)


def reference_logit(weights, vectors):
    """Compute one window's logit with an unbatched bidirectional GRU. Zero padding is masked from attention."""
    states_by_direction = []
    padded = vectors + [0 * vectors[0]] * (24 - len(vectors))
    for direction, sequence in enumerate([padded, padded[::-1]]):
        state = np.zeros(weights["from_state"].shape[2])
        states = []
        for vector in sequence:
            input_proj = np.split(
                weights["from_input"][direction] @ vector
                + weights["gate_bias"][direction, :, 0],
                3,
            )
            state_proj = np.split(weights["from_state"][direction] @ state, 3)
            reset_gate, update_gate = (
                1 / (1 + np.exp(-input_proj[gate] - state_proj[gate]))
                for gate in (1, 2)
            )
            state = update_gate * state + (1 - update_gate) * np.tanh(
                input_proj[0] + reset_gate * state_proj[0]
            )
            states.append(state)
        states_by_direction.append(states)
    hidden_states = np.hstack([states_by_direction[0], states_by_direction[1][::-1]])[
        : len(vectors)
    ]
    attention = np.exp(hidden_states @ weights["attention"])
    return (
        attention @ hidden_states / attention.sum() @ weights["output"]
        + weights["output_bias"][0]
    )


def test_scores_match_reference_network_over_all_windows(model):
    word_index, ngram_index = (
        dict(zip(vocabulary.to_pylist(), itertools.count()))
        for vocabulary in (model.words, model.grams)
    )

    def embed_word(word):
        padded = b" " + word + b" "
        ngrams = [
            int.from_bytes(padded[start : start + size])
            for size in (3, 4, 5)
            for start in range(len(padded) - size + 1)
        ]
        indices_by_table = {"word": [word_index[word]] if word in word_index else []}
        indices_by_table["gram"] = [
            ngram_index[ngram] for ngram in ngrams if ngram in ngram_index
        ]
        return np.hstack(
            [
                model.embeddings[table][indices].sum(axis=0)
                for table, indices in indices_by_table.items()
            ]
        )

    texts = [
        make_toxic_text(1, 5),
        make_toxic_text(2, 70),
        make_text(3, 24),
        make_text(4, 61),
        "zorg",
    ]
    expected = []
    for text in texts:
        vectors = [embed_word(word) for word in text.encode().split()]
        starts = {
            min(start, max(len(vectors) - 24, 0))
            for start in range(0, len(vectors), 18)
        }
        expected.append(
            1
            / (
                1
                + np.exp(
                    -max(
                        reference_logit(model.network, vectors[start : start + 24])
                        for start in starts
                    )
                )
            )
        )
    assert model.scores(pa.array(texts))[0] == pytest.approx(expected, rel=1e-3)


def test_training_updates_every_embedding_dimension_given_enough_examples():
    labels = np.arange(1200) % 3 == 0
    texts = pa.array(
        [
            make_toxic_text(seed, 60) if is_toxic else make_text(seed, 60)
            for seed, is_toxic in enumerate(labels)
        ]
    )
    model, frozen_model = (
        fit(texts, labels, 1 / 3, settings)
        for settings in (SMALL_SETTINGS, replace(SMALL_SETTINGS, embedding_rate=0))
    )
    for table, trained in model.embeddings.items():
        assert np.abs(trained - frozen_model.embeddings[table]).max(axis=0).min() > 0.01


def test_sample_includes_long_texts_up_to_byte_limit(spark):
    rows = [
        *[(doc_id, make_toxic_text(doc_id, 420_000)) for doc_id in range(3)],
        *[(doc_id, make_text(doc_id, 60)) for doc_id in range(3, 30)],
    ]
    docs = make_corpus_df(spark, rows)
    labels = make_df(
        spark, [(doc_id, int(doc_id < 3)) for doc_id in range(30)], LABELS_SCHEMA
    )
    assert len(rows[0][1]) > 2_000_000
    for max_bytes, expected_toxic_count in [
        (MAX_SAMPLE_BYTES, 3),
        (3_000_000, 1),
        (100_000, 0),
    ]:
        sample, _ = _labelled_sample(docs, labels, MAX_SAMPLE_DOCUMENTS, max_bytes)
        assert (
            collect_tuples(sample, "toxic")
            == [(False,)] * 27 + [(True,)] * expected_toxic_count
        )


def test_windows_overlap_and_cover_every_word():
    word_counts = [0, 1, 24, 25, 42, 43, 100]
    windows = Windows.of(
        pa.array(["«Wörd»… " * count for count in word_counts]), SMALL_SETTINGS
    )
    assert windows.vocabulary.to_pylist() == ["wörd".encode()]
    assert windows.starts.lengths.tolist() == [0, 1, 1, 2, 2, 3, 6]
    covered = [
        position
        for start, stop in zip(windows.starts.values, windows.stops)
        for position in range(start, stop)[:24]
    ]
    assert set(covered) == set(range(sum(word_counts))) and len(covered) > sum(
        word_counts
    )


def test_generalises_to_unseen_documents_and_word_forms(spark, model):
    rows = [
        (doc_id, make_toxic_text(doc_id, 80) if doc_id % 2 else make_text(doc_id, 80))
        for doc_id in range(1000, 1200)
    ]
    scores = collect_tuples(
        with_toxicity(make_corpus_df(spark, rows), model), "doc_id", "score"
    )
    assert sum((score >= 0.3) != doc_id % 2 for doc_id, score in scores) <= 2


def test_detects_toxicity_at_end_of_long_text(spark, model):
    long_text = make_text("long", 60_000)
    clean_rows = [
        *enumerate([*EDGE_CASE_TEXTS, long_text]),
        (None, "no id"),
        (3, "one"),
    ]
    docs = with_conflicting_columns(
        make_corpus_df(spark, [*clean_rows, (99, f"{long_text} ZORGwuwu zorgkale!")])
    )
    filtered_df = drop_toxic(docs, model)
    assert filtered_df.columns == docs.columns and collect_tuples(
        filtered_df, "doc_id", "text"
    ) == sort_tuples(clean_rows)
    results_by_id = {
        doc_id: values
        for doc_id, *values in collect_tuples(
            with_toxicity(docs, model), "doc_id", "score", "worst_word"
        )
    }
    assert results_by_id[99][1] == 60_002 - 24 and results_by_id[0] == results_by_id[
        1
    ] == results_by_id[2] == [0, 0]
    assert collect_tuples(with_toxicity(docs.limit(0), model)) == []


def test_saved_model_round_trips_and_truncated_file_is_rejected(spark, model, tmp_path):
    docs = make_corpus_df(
        spark,
        list(enumerate([*EDGE_CASE_TEXTS, make_toxic_text(1, 80), make_text(2, 80)])),
    )
    save_toxicity_model(spark, model, f"{tmp_path}/whole.npz")
    loaded_model = load_toxicity_model(spark, f"{tmp_path}/whole.npz")
    assert collect_tuples(with_toxicity(docs, loaded_model)) == collect_tuples(
        with_toxicity(docs, model)
    )
    # Truncate the file to simulate an interrupted save.
    (tmp_path / "cut.npz").write_bytes((tmp_path / "whole.npz").read_bytes()[:-30])
    with pytest.raises(BadZipFile):
        load_toxicity_model(spark, f"{tmp_path}/cut.npz")


def test_sample_is_bounded_and_independent_of_partitioning(examples):
    docs, labels = examples
    sample, toxic_fraction = _labelled_sample(
        docs.union(docs), labels, documents=40, size=10**6
    )
    assert (
        toxic_fraction == 1 / 8
        and sorted(toxic for (toxic,) in collect_tuples(sample, "toxic"))
        == [False] * 30 + [True] * 10
    )
    assert collect_tuples(
        _labelled_sample(docs.repartition(5), labels, 40, 10**6)[0]
    ) == collect_tuples(sample)
    byte_limited_sample, _ = _labelled_sample(docs, labels, documents=400, size=8000)
    assert (
        7000
        < sum(
            len(text.encode())
            for (text,) in collect_tuples(byte_limited_sample, "text")
        )
        <= 8000
    )


@pytest.mark.parametrize(
    "labels, share", [([], 0), ([(1, 0), (2, 0)], 0), ([(8, 1)], 1)]
)
def test_predicts_base_rate_when_a_class_is_missing(spark, examples, labels, share):
    model = train_toxicity_model(
        examples[0], make_df(spark, labels, LABELS_SCHEMA), SMALL_SETTINGS
    )
    assert model.scores(pa.array(["zorgba words"]))[0] == pytest.approx(
        [share], abs=1e-5
    )


def test_predicts_held_out_labels_without_leakage(spark, medium_data, tmp_path):
    labels = spark.read.parquet(f"{medium_data}/labels.parquet")
    flipped_labels = labels.withColumn(
        "toxic", F.expr("if(crc32(string(doc_id)) % 4 = 2, 1 - toxic, toxic)")
    )
    flipped_labels.write.parquet(f"{tmp_path}/labels.parquet")
    spark.read.parquet(f"{medium_data}/documents.parquet").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    rows = collect_tuples(queries.toxicity_scores(spark, str(tmp_path)))
    true_labels = dict(collect_tuples(labels, "doc_id", "toxic"))
    for doc_id, held_out, score, predicted in rows:
        assert (held_out, predicted) == (
            zlib.crc32(str(doc_id).encode()) % 4 == 2,
            score >= 0.3,
        ) and 0 <= score <= 1
    label_score_pairs = [
        (true_labels[doc_id], score)
        for doc_id, held_out, score, _ in rows
        if held_out and doc_id in true_labels
    ]
    assert (
        brute_force.roc_auc(label_score_pairs) >= 0.95
        and brute_force.f1(label_score_pairs, 0.3) >= 0.8
    )
