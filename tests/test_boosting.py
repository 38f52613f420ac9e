"""Test the booster against an exhaustive reference, and its two parallelisation strategies against each other."""

import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardsieve.functions.sql import named_exprs
from cardsieve.operators.encoding import input_vectors, build_vocabulary
from cardsieve.operators.features.catalog import CATEGORICAL_FEATURES, FEATURES
from cardsieve.operators.folds import fold_class_weights
from cardsieve.operators.scoring import score_users
from cardsieve.sources.scratch import materialize
from tests.rows import collect_tuples


def make_feature_rows(spark, count, **columns):
    """Build feature rows that are constant except for ``columns``, given as SQL expressions over ``id``."""
    defaults = {
        name: "'same'" if name in CATEGORICAL_FEATURES else "0" for name in FEATURES
    }
    return spark.range(count).select(*named_exprs(id_user="id", **defaults | columns))


@pytest.fixture(scope="module")
def users(spark):
    """Synthetic users whose label is a noisy function of two numeric features and one categorical feature."""
    columns = {
        "fail_count": "pmod(hash(id, 1), 9)",
        "amount_mean": "pmod(hash(id, 2), 40) / 8 - 1",
        "gender": "string(pmod(hash(id, 3), 4))",
        "fold": "int(id % 5 + 1)",
    }
    label_expr = "int(fail_count + amount_mean + 4 * int(gender = '2') + pmod(hash(id_user, 4), 7) > 13)"
    return materialize(
        make_feature_rows(spark, 400, **columns).withColumn(
            "is_fraud", F.expr(label_expr)
        )
    )


def fit_reference_tree(rows, settings, depth):
    """Fit a tree by exhaustive split search. Return its nodes depth-first and add the leaf values to the row margins."""

    def regularised_sums(subset):
        gradient = sum(row["gradient"] for row in subset)
        return math.copysign(max(abs(gradient) - settings.l1, 0), gradient), sum(
            row["hessian"] for row in subset
        )

    def structure_score(subset):
        return regularised_sums(subset)[0] ** 2 / (
            regularised_sums(subset)[1] + settings.l2
        )

    value = (
        -settings.learning_rate
        * regularised_sums(rows)[0]
        / (regularised_sums(rows)[1] + settings.l2)
    )
    candidates = []
    for feature in rows[0]["inputs"] if depth else []:
        for threshold in sorted({row["inputs"][feature] for row in rows}):
            children = [
                [
                    row
                    for row in rows
                    if (row["inputs"][feature] >= threshold) == is_right
                ]
                for is_right in (False, True)
            ]
            if all(
                regularised_sums(child)[1] >= settings.min_child_weight
                for child in children
            ):
                candidates.append(
                    (
                        sum(map(structure_score, children)) - structure_score(rows),
                        feature,
                        children,
                    )
                )
    gain, feature, children = max(
        candidates, key=lambda candidate: round(candidate[0], 9), default=(0, None, [])
    )
    if gain >= settings.min_gain:
        return [
            (feature, gain, value),
            *[
                node
                for child in children
                for node in fit_reference_tree(child, settings, depth - 1)
            ],
        ]
    for row in rows:
        row["margin"] += value
    return [(None, None, value)]


def flatten_depth_first(nodes, position=0):
    node = nodes[position]
    descendants = (
        flatten_depth_first(nodes, node["left_child"])
        + flatten_depth_first(nodes, node["right_child"])
        if node["feature"]
        else []
    )
    return [(node["feature"], node["gain"], node["node_value"]), *descendants]


def trees_equal(left, right):
    return left.keys() == right.keys() and all(
        np.array_equal(left[fit], right[fit]) for fit in left
    )


def test_input_vectors_are_unchanged_when_vocabulary_exceeds_broadcast_limit(
    users, many_slices, monkeypatch
):
    vocabulary = materialize(build_vocabulary(users.filter("gender != '3'")))
    expected = collect_tuples(input_vectors(users, vocabulary, ["gender"]))
    assert {(gender, len(positions)) for _, gender, positions, _ in expected} == {
        *zip("0123", (72, 72, 72, 71))
    }
    monkeypatch.setattr("cardsieve.operators.skew.MAX_BROADCAST_BYTES", 0)
    assert collect_tuples(input_vectors(users, vocabulary, ["gender"])) == expected
