"""Test refitting, blocking, clustering and similar-case search against reference implementations on synthetic users."""

import math
import random
from statistics import median

import numpy as np
import pytest

from cardsieve.operators import behaviour, precedents
from cardsieve.operators.behaviour import cluster_users, summarize_clusters
from cardsieve.operators.blocking import blocking_backtest
from cardsieve.operators.refitting import refit_model
from cardsieve.plans.training import refit_saved_model
from cardsieve.queries import backtest
from cardsieve.queries.data_folder import TRAIN, DataFolder
from cardsieve.sources.array_tables import ArrayTable
from cardsieve.sources.models import load_model, save_model
from tests import brute_force
from tests.rows import make_df, leaf, make_model, split, collect_tuples

REPLAY_SCHEMA = """tx_seq bigint, id_user bigint, attempts_so_far bigint, fraud_proba double, is_fraud int,
    status string, amount double"""

TREES = [
    [
        split("fraud_error_rate", 0.6),
        leaf(-2.0),
        split("gender_male", 0.5, 4, 3),
        leaf(3.0),
        leaf(1.0),
    ],
    [split("fail_count", 10**6), leaf(0.1), leaf(-1.0)],
    [leaf(7.0)],
    [
        split("transaction_number", 200),
        split("fail_rate", 0.7, 3, 4),
        leaf(0.0),
        leaf(1.0),
        leaf(2.0),
    ],
    [split("fraud_error_rate", 0.6), leaf(5.0), leaf(5.0)],
]


def reference_refit(users):
    fraud_count = sum(user["is_fraud"] for user in users)
    margins = [0.0] * len(users)
    for round_no, tree in enumerate(TREES, 1):
        nodes = [{**node, "users": 0, "g": 0.0, "h": 0.0} for node in tree]
        paths = [
            brute_force.traverse_tree(nodes, {**user, f"gender_{user['gender']}": 1})
            for user in users
        ]
        for user, margin, path in zip(users, margins, paths):
            p = 1 / (1 + math.exp(-margin))
            weight = (len(users) - fraud_count) / fraud_count if user["is_fraud"] else 1
            for node in path:
                node["users"] += 1
                node["g"] += weight * (user["is_fraud"] - p)
                node["h"] += weight * p * (1 - p)
        for position, node in enumerate(nodes):
            step = math.copysign(max(abs(node["g"]) - 0.2, 0), node["g"]) / (
                node["h"] + 2
            )
            node["node_value"] = 0.035 * step if node["h"] >= 3 else 0
            yield round_no, position, "feature" not in node, node[
                "users"
            ], pytest.approx(node["node_value"])
        margins = [
            margin + path[-1]["node_value"] for margin, path in zip(margins, paths)
        ]


def test_refit_matches_reference_and_preserves_original_model(
    spark, made_up_data, tmp_path, monkeypatch
):
    monkeypatch.setattr("cardsieve.operators.refitting.TREES_PER_MARGINS", 2)
    monkeypatch.setattr("cardsieve.sources.array_tables.ROWS_PER_BUNDLE", 16)
    data = DataFolder(spark, made_up_data)
    original_model = make_model(spark, {1: TREES[:1], 5: TREES})
    save_model(original_model, f"{tmp_path}/earlier")
    nodes_df = refit_saved_model(
        spark, *data.paths(TRAIN), f"{tmp_path}/earlier", str(tmp_path)
    )
    assert collect_tuples(nodes_df) == list(
        reference_refit(data.labelled_features().toArrow().to_pylist())
    )
    assert collect_tuples(
        load_model(spark, f"{tmp_path}/earlier").trees
    ) == collect_tuples(original_model.trees)
    assert (
        load_model(spark, f"{tmp_path}/model").service_forest.inputs
        == original_model.service_forest.inputs
    )


def reference_blocking(rows):
    for pct in range(1, 99):
        for group, label in (("fraud", 1), ("honest", 0), ("unlabelled", None)):
            group_rows = sorted(
                (row for row in rows if row.is_fraud == label),
                key=lambda row: -row.attempts_so_far,
            )
            blocked_at = {
                row.id_user: row.attempts_so_far
                for row in group_rows
                if row.fraud_proba >= pct / 100
            }
            blocked_mask = [
                row.attempts_so_far > blocked_at.get(row.id_user, math.inf)
                for row in group_rows
            ]
            payments = [
                (blocked, row.amount)
                for blocked, row in zip(blocked_mask, group_rows)
                if row.status == "success"
            ]
            amounts = [
                pytest.approx(
                    sum(amount for blocked, amount in payments if blocked == flag)
                )
                for flag in (True, False)
            ]
            user_ids = {row.id_user for row in group_rows}
            median_attempts = median(blocked_at.values()) if blocked_at else None
            yield pct, group, len(user_ids), len(blocked_at), sum(
                blocked_mask
            ), *amounts, median_attempts


def test_blocking_backtest_matches_reference_at_every_threshold(spark, either_path):
    rng = random.Random(3)
    attempts = [
        (user_id, attempt_no)
        for user_id in range(20)
        for attempt_no in range(1, 2 + (rng.randrange(6) if user_id else 40))
    ]
    scores = [
        rng.choice([0.0, 0.004, 0.07, 0.29, 0.57, 0.58, 0.98, rng.random() ** 3])
        for _ in attempts
    ]
    rows = [
        (
            seq,
            user_id,
            attempt_no,
            score,
            user_id % 2 or None,
            rng.choice(["success", "fail"]),
            rng.choice([-3.0, 4.99, 150.0]),
        )
        for seq, ((user_id, attempt_no), score) in enumerate(zip(attempts, scores))
    ]
    for replay_df in (
        make_df(spark, rows, REPLAY_SCHEMA),
        make_df(spark, [], REPLAY_SCHEMA),
    ):
        attempts_df = replay_df.selectExpr("*", "timestamp_seconds(0) AS timestamp_tr")
        assert collect_tuples(blocking_backtest(replay_df, attempts_df)) == list(
            reference_blocking(replay_df.collect())
        )


def test_blocking_query_uses_replayed_scores(spark, small_data, monkeypatch):
    replay_df = backtest.replay_attempt_scores(spark, small_data)
    monkeypatch.setattr(backtest, "replay_attempt_scores", lambda *_: replay_df)
    joined_df = replay_df.join(
        DataFolder(spark, small_data).attempts().select("tx_seq", "status", "amount"),
        "tx_seq",
    )
    assert collect_tuples(backtest.blocking_backtest(spark, small_data)) == list(
        reference_blocking(joined_df.collect())
    )


def test_empty_cluster_centroid_is_reinitialized(spark):
    points_df = make_df(
        spark,
        [(x,) for x in [0.0, *[3.9] * 9, 4.1, 11.9, *[12.1] * 9, 16.0]],
        "x double",
    )
    points_table = ArrayTable.of(
        points_df, lambda batch: {"point": batch["x"].to_numpy()[:, None]}
    )
    _, centroids = behaviour._fit_centroids(
        points_table, [np.array([x]) for x in (0.0, 8.0, 16.0)]
    )
    assert len(set(centroids.ravel())) == 3 and {0.0, 16.0} & set(centroids.ravel())
