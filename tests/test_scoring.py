import math
import random
from collections import Counter
from dataclasses import replace
from itertools import accumulate, pairwise
from statistics import fmean

import pytest

from cardsieve.operators import model as model_module
from cardsieve.operators import scoring
from cardsieve.sources.models import load_model, save_model
from tests.brute_force import traverse_tree
from tests.rows import (
    collect_by_key,
    make_fail_rate_model,
    make_df,
    leaf,
    make_model,
    split,
    collect_tuples,
)

SCHEMA = "id_user bigint, is_fraud int, fold int, fail_count bigint, fail_rate double, is_orgainc boolean, gender string"
SPLIT_FEATURES = [
    "fail_count",
    "fail_rate",
    "is_orgainc",
    "gender_x",
    "gender_",
    "gender_a.b",
    "retired_input",
]


def random_tree(rng):
    nodes = []

    def build_subtree(depth):
        node_index = len(nodes)
        nodes.append(leaf(rng.randrange(-64, 64) / 64))
        if depth and rng.random() < 0.8:
            condition = rng.choice(SPLIT_FEATURES), rng.choice([-1, 0, 0.5, 1, 2])
            nodes[node_index] = split(
                *condition,
                build_subtree(depth - 1),
                build_subtree(depth - 1),
                nodes[node_index]["node_value"],
            )
        return node_index

    build_subtree(6)
    return nodes


RNG = random.Random(11)
TREES = {
    fold: [random_tree(RNG) for _ in range(num_trees)]
    for fold, num_trees in {2: 7, 5: 12}.items()
}
USERS = [
    {
        "id_user": user_id,
        "is_fraud": RNG.randrange(2),
        "fold": RNG.choice([2, 5]),
        "fail_count": RNG.randrange(-1, 4),
        "fail_rate": RNG.choice([0, 0.25, 0.5, 1]),
        "is_orgainc": RNG.random() < 0.5,
        "gender": RNG.choice(["x", "", "a.b", "unseen"]),
    }
    for user_id in range(120)
]


def encode_inputs(user):
    return {**user, f"gender_{user['gender']}": 1}


def reference_staged_probas(user, fold):
    margins = accumulate(
        traverse_tree(tree, encode_inputs(user))[-1]["node_value"]
        for tree in TREES[fold]
    )
    return [1 / (1 + math.exp(-margin)) for margin in margins]


@pytest.fixture
def users(spark):
    return make_df(spark, USERS, SCHEMA)


@pytest.fixture
def model(spark):
    return make_model(spark, TREES)


def test_scores_match_reference_tree_traversal(users, model):
    assert dict(
        collect_tuples(scoring.score_users(users, model), "id_user", "fraud_proba")
    ) == pytest.approx(
        {user["id_user"]: reference_staged_probas(user, 5)[-1] for user in USERS}
    )
    assert dict(
        collect_tuples(
            scoring.out_of_fold_scores(users, model), "id_user", "fraud_proba"
        )
    ) == pytest.approx(
        {
            user["id_user"]: reference_staged_probas(user, user["fold"])[-1]
            for user in USERS
        }
    )


def test_same_leaves_give_identical_scores_regardless_of_batch_size(spark, users):
    rng = random.Random(2)
    model = make_model(spark, {5: [[leaf(rng.uniform(-1, 1))] for _ in range(1500)]})
    mixed_batches_df = users.limit(1).unionByName(users.coalesce(1))
    assert (
        len(set(collect_tuples(scoring.score_users(mixed_batches_df, model), "margin")))
        == 1
    )


def test_imputes_null_and_non_finite_inputs_as_minus_one_or_missing_category(spark):
    rows = [
        (1, None, None),
        (2, math.nan, None),
        (3, math.inf, None),
        (4, -math.inf, None),
        (5, 0.0, "x"),
    ]
    minus_one_tree = [
        split("fail_rate", -1),
        leaf(0.0),
        split("fail_rate", -0.5, 3, 4),
        leaf(1.0),
        leaf(0.0),
    ]
    model = make_model(
        spark,
        {5: [minus_one_tree, [split("gender_missing", 0.5), leaf(0.0), leaf(2.0)]]},
    )
    scored_df = scoring.score_users(
        make_df(spark, rows, "id_user bigint, fail_rate double, gender string"), model
    )
    assert collect_tuples(scored_df, "id_user", "margin") == [
        (1, 3),
        (2, 3),
        (3, 3),
        (4, 3),
        (5, 0),
    ]


def test_fold_agreement_averages_probabilities(users, model):
    rows = collect_by_key(scoring.fold_model_agreement(users, model, threshold=0.6))
    for user in USERS:
        fold_scores = [reference_staged_probas(user, fold)[-1] for fold in TREES]
        expected = [
            fmean(fold_scores),
            min(fold_scores),
            max(fold_scores),
            sum(score >= 0.6 for score in fold_scores),
        ]
        assert list(rows[user["id_user"]].values()) == pytest.approx(expected)


@pytest.mark.parametrize("held_out", [False, True])
def test_staged_log_loss_matches_reference(users, model, held_out):
    expected = []
    for fold in TREES:
        eval_users = [user for user in USERS if not held_out or user["fold"] == fold]
        losses = [
            [
                -math.log(p if user["is_fraud"] else 1 - p)
                for p in reference_staged_probas(user, fold)
            ]
            for user in eval_users
        ]
        expected += [
            (fold, n, len(eval_users), pytest.approx(fmean(loss)))
            for n, loss in enumerate(zip(*losses), 1)
        ]
    assert collect_tuples(scoring.staged_log_loss(users, model, held_out)) == expected


def test_log_loss_is_finite_for_confident_wrong_predictions(spark, users):
    overconfident_model = make_model(spark, {5: [[leaf(-1000.0)]]})
    losses_df = scoring.staged_log_loss(
        users.filter("is_fraud = 1"), overconfident_model
    )
    assert collect_tuples(losses_df, "logloss") == [(pytest.approx(-math.log(1e-15)),)]


def test_top_reasons_are_largest_positive_feature_contributions(users, model):
    expected = []
    for user in USERS:
        contributions = Counter()
        for tree in TREES[5]:
            for node, child in pairwise(traverse_tree(tree, encode_inputs(user))):
                contributions[node["feature"]] += (
                    child["node_value"] - node["node_value"]
                )
        top_features = sorted(
            +contributions, key=lambda name: (-contributions[name], name)
        )[:3]
        expected += [
            (
                user["id_user"],
                rank,
                name,
                contributions[name],
                encode_inputs(user).get(name, 0),
            )
            for rank, name in enumerate(top_features, 1)
        ]
    assert collect_tuples(scoring.top_reasons(users, model)) == expected


def test_handles_empty_input_and_trees_without_splits(spark, users, model):
    assert scoring.predict(users.filter("id_user < 0"), model).collect() == []
    assert scoring.staged_log_loss(users.filter("id_user < 0"), model).collect() == []
    assert (
        scoring.top_reasons(users, make_model(spark, {5: [[leaf(1.0)]]})).collect()
        == []
    )


def test_requires_service_fold_unless_model_has_no_trees(spark, users, caplog):
    with pytest.raises(ValueError, match="none of fold 5"):
        scoring.score_users(users, make_model(spark, {1: [[leaf(1.0)]]}))
    scored_df = scoring.score_users(users, make_model(spark, {}))
    assert set(collect_tuples(scored_df, "fraud_proba")) == {(0.5,)}
    assert "no trees" in caplog.text


def test_rejects_invalid_models(spark, users, model, monkeypatch):
    with pytest.raises(ValueError, match="circle"):
        scoring.score_users(
            users, make_model(spark, {5: [[split("fail_rate", 1, 0, 1), leaf(0.0)]]})
        )
    with pytest.raises(ValueError, match="fail_rate"):
        scoring.score_users(
            users,
            replace(model, columns=model.columns.filter("column_name != 'fail_rate'")),
        )
    monkeypatch.setattr(model_module, "MAX_TREES", 3)
    with pytest.raises(ValueError, match="more than 3 trees"):
        scoring.score_users(users, model)


def test_model_save_and_load_round_trip(spark, users, model, tmp_path):
    save_model(make_fail_rate_model(spark), str(tmp_path))
    saved = replace(
        model, service_fold=2, tuned_threshold=0.37, settings={"max_depth": 6}
    )
    save_model(saved, str(tmp_path))
    loaded = load_model(spark, str(tmp_path))
    assert (loaded.service_fold, loaded.tuned_threshold, loaded.settings) == (
        2,
        0.37,
        {"max_depth": 6},
    )
    assert collect_tuples(scoring.score_users(users, loaded)) == collect_tuples(
        scoring.score_users(users, saved)
    )


def test_load_after_interrupted_save_returns_previous_model_or_raises(
    spark, model, tmp_path, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    def run_interrupted_save():
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr("cardsieve.sources.models.write_json", interrupt)
            save_model(replace(model, service_fold=1), str(tmp_path))

    run_interrupted_save()
    with pytest.raises(FileNotFoundError, match="no completely saved model"):
        load_model(spark, str(tmp_path))
    save_model(make_fail_rate_model(spark), str(tmp_path))
    run_interrupted_save()
    assert load_model(spark, str(tmp_path)).service_forest.inputs == ["fail_rate"]
