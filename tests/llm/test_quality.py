"""The quality classifier. The prose and the deliberately corrupted texts are made up for the tests."""

import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cardsieve.llm import quality, queries
from cardsieve.llm.learning import sigmoid
from cardsieve.llm.quality import (
    drop_low_quality,
    build_rule_table,
    train_quality_model,
    with_quality,
)
from cardsieve.llm.rule_ensemble import (
    Condition,
    Rule,
    RuleEnsemble,
    RuleSettings,
    fit_rules,
    lasso_path,
)
from cardsieve.llm.saved_models import load_quality_model, save_quality_model
from cardsieve.llm.text_statistics import (
    CHAR_CLASSES,
    STATISTICS,
    kind_of,
    measure,
    with_statistics,
)
from tests import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    make_text,
    uses_python_udf,
    with_conflicting_columns,
    words,
)
from tests.rows import collect_by_key, make_df, collect_tuples

LABELS_SCHEMA = "doc_id bigint, quality int"

CORRUPTIONS = [
    str.upper,
    lambda text: text.replace(" ", "### "),
    lambda text: f"{text.split()[0]} " * 70,
    lambda text: f"{text.splitlines()[0]}\n" * 8,
]


def example(key):
    text = make_text(key, 40 + key % 90)
    return CORRUPTIONS[key // 4 % 4](text) if key % 4 == 0 else text


@pytest.fixture(scope="module")
def examples(spark):
    docs_df = make_corpus_df(
        spark,
        [
            *[(doc_id, example(doc_id)) for doc_id in range(600)],
            (None, "no id"),
            (1, example(1)),
        ],
    )
    label_rows = [
        *[(doc_id, int(doc_id % 4 != 0)) for doc_id in range(700)],
        (1, None),
        (2, 7),
        (None, 0),
        (4, 1),
    ]
    return with_conflicting_columns(docs_df), with_conflicting_columns(
        make_df(spark, label_rows, LABELS_SCHEMA)
    )


@pytest.fixture(scope="module")
def model(examples):
    return train_quality_model(*examples)


def reference_statistics(text):
    def mean(values):
        return sum(values) / max(len(values), 1)

    def duplicate_ratio(items):
        return (len(items) - len(set(items))) / max(len(items), 1)

    tokens = re.findall(r"[^\x20\x09-\x0d]+", text)
    lines = re.findall(r"[^\r\n]+", text)
    return {
        "characters": len(text),
        "words": len(tokens),
        "lines": len(lines),
        **{
            f"{char_class}_share": mean([kind_of(char) == char_class for char in text])
            for char_class in CHAR_CLASSES
        },
        "mean_word_length": mean(list(map(len, tokens))),
        "longest_word": max(map(len, tokens), default=0),
        "short_word_share": mean([len(token) <= 3 for token in tokens]),
        "letterless_word_share": mean(
            [not {"lower", "upper"} & set(map(kind_of, token)) for token in tokens]
        ),
        "distinct_word_share": len(set(tokens)) / max(len(tokens), 1),
        "top_word_share": max(Counter(tokens).values(), default=0)
        / max(len(tokens), 1),
        "repeated_trigram_share": duplicate_ratio(
            list(zip(tokens, tokens[1:], tokens[2:]))
        ),
        "words_per_line": len(tokens) / max(len(lines), 1),
        "repeated_line_share": duplicate_ratio(lines),
        "finished_line_share": mean(
            [bool(re.search(r"[.!?…][ \t\"'”’»)]*\Z", line)) for line in lines]
        ),
    }


def test_statistics_match_reference(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "«Done.» \r\nнет \ufffd\nДа?\n",
        *map(example, range(17)),
        make_text("long", 30_000),
    ]
    actual = collect_by_key(
        with_statistics(make_corpus_df(spark, list(enumerate(texts)))).select(
            "doc_id", *STATISTICS
        ),
        "doc_id",
    )
    assert actual == {
        doc_id: pytest.approx(reference_statistics(text or ""))
        for doc_id, text in enumerate(texts)
    }
    assert [kind_of(char) for char in "яЯ7\n!,#\0"] == list(CHAR_CLASSES)
    assert not np.any(list(measure(pa.array(["", ""])).values()))


def test_lasso_satisfies_kkt_conditions():
    rng = np.random.default_rng(0)
    rule_matches = rng.random((60, 3000)) < rng.random((60, 1))
    labels = (
        rng.random(3000) < sigmoid(2 * rule_matches[0] - 1.5 * rule_matches[1] - 0.5)
    ).astype(int)
    active_sets = []
    for penalty, (intercept, weights) in zip(
        [0.02, 0.003], lasso_path(rule_matches, labels, [0.02, 0.003])
    ):
        residuals = labels - sigmoid(intercept + weights @ rule_matches)
        gradients = rule_matches @ residuals / len(labels)
        assert abs(residuals.mean()) < 1e-5 and np.all(
            np.abs(gradients[weights == 0]) <= penalty + 1e-5
        )
        assert gradients[weights != 0] == pytest.approx(
            penalty * np.sign(weights[weights != 0]), abs=1e-5
        )
        active_sets.append(np.flatnonzero(weights).tolist())
    assert active_sets[0] == [0, 1] and 2 < len(active_sets[1]) < 40


def test_fit_rules_recovers_known_conjunction_as_top_rule():
    rng = np.random.default_rng(1)
    statistics = {name: rng.integers(0, 10, 4000).astype(float) for name in "abcdef"}
    is_low_quality = (statistics["a"] >= 6) & (statistics["d"] < 4)
    model = fit_rules(
        statistics,
        (is_low_quality == (rng.random(4000) < 0.05)).astype(int),
        RuleSettings(),
    )
    assert (
        str(model.rules[0]) == "a >= 5.5 AND d < 3.5"
        and model.rules[0].weight < -4
        and len(model.rules) < 25
    )


def test_large_rule_ensemble_scores_without_python_udf(spark):
    rules = [
        Rule(
            (Condition("x", True, threshold), Condition("y", False, 5.0)),
            (-1) ** threshold,
        )
        for threshold in range(400)
    ]
    features_df = make_df(
        spark, [(2.0, 4.9), (3.0, 0.0), (2.0, 5.0)], "x double, y double"
    )
    scored_df = features_df.select(
        "x",
        "y",
        RuleEnsemble(0.5, tuple(rules)).probability(F.struct("x", "y")).alias("score"),
    )
    assert [score for *_, score in collect_tuples(scored_df)] == pytest.approx(
        sigmoid(np.array([1.5, 0.5, 0.5]))
    )
    assert not uses_python_udf(scored_df)


def test_model_classifies_unseen_documents_with_few_short_rules(spark, model):
    rows = [(doc_id, example(doc_id)) for doc_id in range(1000, 3000)]
    docs_df = with_conflicting_columns(make_corpus_df(spark, rows))
    filtered_df = drop_low_quality(docs_df, model)
    misclassified = set(collect_tuples(filtered_df, "doc_id", "text")) ^ {
        row for row in rows if row[0] % 4
    }
    assert filtered_df.columns == docs_df.columns and len(misclassified) <= 0.01 * len(
        rows
    )
    assert 0 < build_rule_table(spark, model).count() <= 20 and all(
        len(rule.conditions) <= 3 for rule in model.rules
    )


def test_edge_case_scores_and_objections_match_rules(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        *map(example, range(17)),
        " ".join(words("long", 700_000)),
    ]
    docs_df = with_conflicting_columns(
        make_corpus_df(spark, [*enumerate(texts), (None, texts[0]), (None, texts[0])])
    )
    statistics = measure(pa.array([text or "" for text in [*texts, None, None]]))
    rule_matches = [rule.holds(statistics) for rule in model.rules]
    _, scores, objections = zip(
        *collect_tuples(with_quality(docs_df, model), "doc_id", "score", "objections")
    )
    assert scores == pytest.approx(
        sigmoid(
            model.intercept
            + np.dot([rule.weight for rule in model.rules], rule_matches)
        )
    )
    for doc_objections, doc_matches in zip(objections, zip(*rule_matches)):
        penalizing_rules = [
            rule
            for rule, matched in zip(model.rules, doc_matches)
            if matched == (rule.weight < 0)
        ]
        assert set(doc_objections) == {
            f"NOT ({rule})" if rule.weight > 0 else str(rule)
            for rule in penalizing_rules
        }
    assert collect_tuples(with_quality(docs_df.limit(0), model)) == []


def test_training_caps_sample_size_and_ignores_partitioning_and_duplicates(
    spark, examples, model, tmp_path, monkeypatch
):
    docs_df, labels_df = examples
    save_quality_model(
        spark,
        train_quality_model(docs_df.union(docs_df).repartition(7), labels_df),
        f"{tmp_path}/rules.json",
    )
    assert load_quality_model(spark, f"{tmp_path}/rules.json") == model
    monkeypatch.setattr(
        quality, "fit_rules", lambda statistics, labels, settings: len(labels)
    )
    assert (
        train_quality_model(
            docs_df, labels_df.filter("doc_id % 4 != 0"), sample_documents=50
        )
        == 50
    )


@pytest.mark.parametrize(
    "labels, share", [([], 0.5), ([(1, 1), (2, 1), (3, 1)], 7 / 8), ([(4, 0)], 1 / 4)]
)
def test_falls_back_to_smoothed_prior_when_a_class_is_missing(
    spark, examples, labels, share
):
    model = train_quality_model(examples[0], make_df(spark, labels, LABELS_SCHEMA))
    scored_df = with_quality(make_corpus_df(spark, [(1, "text")]), model)
    assert collect_tuples(scored_df, "score", "objections") == [
        (pytest.approx(share), [])
    ]


@pytest.mark.parametrize("size", [2, 3, 6, 12])
def test_small_training_set_yields_finite_weights(size):
    labels = np.arange(size) % 2
    for values in (labels * 1.0, np.zeros(size)):
        model = fit_rules({"x": values, "y": values}, labels, RuleSettings())
        assert np.isfinite(
            [model.intercept, *[rule.weight for rule in model.rules]]
        ).all()


def test_predicts_held_out_labels_without_leakage(spark, medium_data, tmp_path):
    labels_df = spark.read.parquet(f"{medium_data}/labels.parquet")
    flipped_df = labels_df.withColumn(
        "quality", F.expr("if(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality)")
    )
    flipped_df.write.parquet(f"{tmp_path}/labels.parquet")
    spark.read.parquet(f"{medium_data}/documents.parquet").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    rows = collect_tuples(queries.quality_scores(spark, str(tmp_path)))
    true_labels = dict(collect_tuples(labels_df, "doc_id", "quality"))
    assert rows == collect_tuples(queries.quality_scores(spark, medium_data))
    for doc_id, held_out, score, predicted in rows:
        assert (held_out, predicted) == (
            zlib.crc32(str(doc_id).encode()) % 5 == 0,
            score >= 0.3,
        ) and 0 <= score <= 1
    labeled_scores = [
        (true_labels[doc_id], score)
        for doc_id, held_out, score, _ in rows
        if held_out and doc_id in true_labels
    ]
    assert (
        brute_force.roc_auc(labeled_scores) >= 0.95
        and brute_force.f1(labeled_scores, 0.3) >= 0.97
    )
