"""XGBoost JSON files. The models here are made up for the tests, after the published layout of that format."""

import json
import math
import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from cardsieve.cli import main
from cardsieve.operators.scoring import compare_scores, score_users
from cardsieve.sources import booster_files
from cardsieve.sources.booster_files import (
    to_float64_threshold,
    read_booster,
    write_booster,
)
from cardsieve.sources.layouts import MalformedInputError
from cardsieve.sources.models import load_model
from tests.rows import make_df, leaf, make_model, split, collect_tuples

FEATURE_NAMES = ["fail_rate", "amount_mean", "gender_a.b", "retired_input"]
FEATURE_VALUES = [-1, 0, 0.1, 1 / 3, 2 / 3, 0.7, 1, 19.99, 2**24 + 1]
USERS = [
    (rate, amount, gender)
    for rate in FEATURE_VALUES
    for amount in FEATURE_VALUES
    for gender in ("a.b", "unseen")
]


def make_xgboost_tree(rng):
    """Build a full tree of depth 3 with one pruned split, whose children remain as unreachable nodes."""
    split_mask = [node < 7 and node != 4 for node in range(15)]
    return {
        "left_children": [
            2 * node + 1 if is_split else -1 for node, is_split in enumerate(split_mask)
        ],
        "right_children": [
            2 * node + 2 if is_split else -1 for node, is_split in enumerate(split_mask)
        ],
        "split_indices": [rng.randrange(len(FEATURE_NAMES)) for _ in split_mask],
        "split_conditions": [
            float(
                str(np.float32(rng.choice(FEATURE_VALUES) if is_split else rng.gauss()))
            )
            for is_split in split_mask
        ],
        "split_type": [0] * 15,
        "loss_changes": [1.5] * 15,
        "sum_hessian": [rng.uniform(1, 9) for _ in split_mask],
    }


def make_learner(trees, base_score="5E-1", **overrides):
    ensemble = {"gbtree_model_param": {"num_parallel_tree": "1"}, "trees": trees}
    return {
        "feature_names": FEATURE_NAMES,
        "gradient_booster": {"name": "gbtree", "model": ensemble},
        "learner_model_param": {
            "base_score": base_score,
            "num_feature": str(len(FEATURE_NAMES)),
        },
        "objective": {"name": "binary:logistic"},
    } | overrides


RNG = random.Random(3)
TREES = [make_xgboost_tree(RNG) for _ in range(25)]


def reference_margins(learner, trees=None):
    """Yield each user's expected margin by traversing the raw JSON trees with float32 comparisons."""
    base_score = float(learner["learner_model_param"]["base_score"].strip("[]"))
    for rate, amount, gender in USERS:
        inputs = {"fail_rate": rate, "amount_mean": amount, f"gender_{gender}": 1}
        margin = math.log(base_score / (1 - base_score))
        for tree in learner["gradient_booster"]["model"]["trees"][:trees]:
            node = 0
            while tree["left_children"][node] != -1:
                value = np.float32(
                    inputs.get(learner["feature_names"][tree["split_indices"][node]], 0)
                )
                node = tree["left_children"][node] + int(
                    value >= np.float32(tree["split_conditions"][node])
                )
            margin += tree["split_conditions"][node]
        yield pytest.approx(margin, abs=1e-5)


@pytest.fixture(scope="module")
def features(spark):
    rows = [
        (user_id, float(rate), float(amount), gender)
        for user_id, (rate, amount, gender) in enumerate(USERS)
    ]
    return make_df(
        spark,
        rows,
        "id_user bigint, fail_rate double, amount_mean double, gender string",
    )


@pytest.fixture
def file_of(tmp_path):
    def write_learner(learner):
        (tmp_path / "made_up.json").write_text(
            json.dumps({"learner": learner}, indent=1)
        )
        return f"{tmp_path}/made_up.json"

    return write_learner


def margins(features, model):
    return [
        margin
        for _, margin in collect_tuples(
            score_users(features, model), "id_user", "margin"
        )
    ]


def read_learner_json(output_dir):
    (part_file,) = output_dir.glob("booster/part-*")
    return json.loads(part_file.read_text())["learner"]


@given(st.floats(-(2.0**127), 2.0**127, width=32))
def test_imported_threshold_is_smallest_float64_in_right_branch(threshold):
    float64_threshold = to_float64_threshold(threshold)
    assert (
        np.float32(math.nextafter(float64_threshold, -math.inf))
        < np.float32(threshold)
        == np.float32(float64_threshold)
    )


@pytest.mark.parametrize("base_score", ["5E-1", "9.1E-2", "[7.5E-1]"])
def test_imported_model_matches_float32_reference(spark, features, file_of, base_score):
    learner = make_learner(TREES, base_score)
    model = read_booster(spark, file_of(learner))
    assert margins(features, model) == list(reference_margins(learner))
    assert collect_tuples(model.columns, "column_pos", "column_name") == list(
        enumerate(FEATURE_NAMES)
    )


def test_import_drops_trees_after_best_iteration(spark, features, file_of):
    learner = make_learner(TREES, attributes={"best_iteration": "0"})
    assert margins(features, read_booster(spark, file_of(learner))) == list(
        reference_margins(learner, trees=1)
    )


def test_model_without_trees_predicts_base_score(spark, features, file_of):
    learner = make_learner([], "2E-1")
    assert margins(features, read_booster(spark, file_of(learner))) == list(
        reference_margins(learner)
    )


@pytest.mark.parametrize(
    "learner, reason",
    [
        (
            make_learner(TREES, objective={"name": "reg:squarederror"}),
            "binary:logistic",
        ),
        (make_learner(TREES, gradient_booster={"name": "dart"}), "gbtree"),
        (make_learner(TREES, feature_names=[]), "4 different input names"),
        (make_learner(TREES, "1E0"), "no probability"),
        (make_learner([TREES[0] | {"split_type": [1] * 15}]), "categories"),
        (make_learner([TREES[0] | {"left_children": [0] * 15}]), "circle"),
        ({}, "cannot be read"),
    ],
)
def test_rejects_unsupported_or_malformed_models(spark, file_of, learner, reason):
    with pytest.raises(MalformedInputError, match=reason):
        read_booster(spark, file_of(learner))


def test_rejects_oversized_file(spark, file_of, monkeypatch):
    monkeypatch.setattr(booster_files, "MAX_FILE_BYTES", 100)
    with pytest.raises(MalformedInputError, match="at most 100 bytes"):
        read_booster(spark, file_of(make_learner(TREES)))


def test_export_writes_serving_fold_with_adjacent_sibling_nodes(
    spark, features, tmp_path
):
    depth_first_nodes = [
        split("fail_rate", 0.5, 1, 4, 1.0),
        split("amount_mean", -1, 2, 3, -1.0),
        *map(leaf, (-2, 2, 3)),
    ]
    model = make_model(
        spark,
        {
            1: [[split("gender_a.b", 0.5), leaf(1.0), leaf(2.0)]],
            5: [depth_first_nodes, [leaf(0.25)]],
        },
    )
    reloaded_model = read_booster(spark, write_booster(model, str(tmp_path)))
    learner = read_learner_json(tmp_path)
    first_tree, _ = learner["gradient_booster"]["model"]["trees"]
    assert learner["feature_names"] == ["amount_mean", "fail_rate"]
    assert (first_tree["parents"][1:], first_tree["default_left"][:2]) == (
        [0, 0, 1, 1],
        [1, 0],
    )
    assert first_tree["sum_hessian"] == [1, 0.5, 0.5, 0.375, 0.125]
    assert (
        margins(features, model)
        == margins(features, reloaded_model)
        == list(reference_margins(learner))
    )
    assert collect_tuples(reloaded_model.trees, "round_no", "nodes.node_value") == [
        (1, [1, -1, 3, -2, 2]),
        (2, [0.25]),
    ]


def test_compare_scores_reports_flag_changed_by_rounding(spark, tmp_path):
    model = make_model(spark, {5: [[split("amount_mean", 1.0), leaf(-3.0), leaf(3.0)]]})
    users = make_df(
        spark,
        list(enumerate([0.5, 1 - 1e-12, 1.0, 1e300, None])),
        "id_user bigint, amount_mean double",
    )
    comparison_df = compare_scores(
        users, model, read_booster(spark, write_booster(model, str(tmp_path)))
    )
    assert collect_tuples(comparison_df.filter("flag_differs"), "id_user") == [(1,)]
    assert compare_scores(users.limit(0), model, model).collect() == []


def test_cli_imports_and_exports_model(spark, features, file_of, tmp_path):
    booster_path = file_of(make_learner(TREES, "3E-1", feature_names=[]))
    main(
        [
            "import-model",
            f"--booster={booster_path}",
            f"--out={tmp_path}",
            "--input-names",
            *FEATURE_NAMES,
        ],
        spark,
    )
    main(["export-model", f"--model={tmp_path}/model", f"--out={tmp_path}"], spark)
    expected = list(reference_margins(make_learner(TREES, "3E-1")))
    imported_margins = margins(features, load_model(spark, f"{tmp_path}/model"))
    assert imported_margins == expected and imported_margins == list(
        reference_margins(read_learner_json(tmp_path))
    )
