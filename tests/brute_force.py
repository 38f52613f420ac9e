"""Brute-force reference implementations in plain Python, used to verify the distributed operators."""

import math
from collections import defaultdict
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame

_MAX_TIMESTAMP = datetime.max.replace(tzinfo=UTC)


def group_attempts_by_user(attempts_df: DataFrame) -> dict[int, list[dict]]:
    """Group cleaned attempts by user, ordered by timestamp (nulls last) and then by ``tx_seq``."""
    attempts_by_user = defaultdict(list)
    for attempt in sorted(
        attempts_df.toArrow().to_pylist(),
        key=lambda a: (a["timestamp_tr"] or _MAX_TIMESTAMP, a["tx_seq"]),
    ):
        attempts_by_user[attempt["id_user"]].append(attempt)
    return attempts_by_user


def trailing_windows(
    history: Sequence[dict], window_seconds: int
) -> dict[int, list[dict]]:
    """Return each timestamped attempt's trailing window, including itself. Timestamps are floored to seconds."""
    timestamped = [
        (math.floor(a["timestamp_tr"].timestamp()), a)
        for a in history
        if a["timestamp_tr"]
    ]
    return {
        current["tx_seq"]: [
            other
            for other_ts, other in timestamped[: index + 1]
            if current_ts - other_ts <= window_seconds
        ]
        for index, (current_ts, current) in enumerate(timestamped)
    }


def traverse_tree(nodes: Sequence[dict], features: dict[str, float]) -> list[dict]:
    """Return the root-to-leaf decision path for a user's features."""
    path = [nodes[0]]
    while path[-1].get("feature"):
        child_key = (
            "left_child"
            if features.get(path[-1]["feature"], 0) < path[-1]["threshold"]
            else "right_child"
        )
        path.append(nodes[path[-1][child_key]])
    return path


def roc_auc(labelled_scores: Sequence[tuple[int, float]]) -> float:
    """Return the fraction of (fraud, non-fraud) pairs in which the fraud scores higher. Ties count as half."""
    positives = [score for label, score in labelled_scores if label == 1]
    negatives = [score for label, score in labelled_scores if label == 0]
    return (
        sum((pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives)
        / len(positives)
        / len(negatives)
    )


def f1(labelled_scores: Sequence[tuple[int, float]], threshold: float) -> float:
    true_positives = sum(
        label for label, score in labelled_scores if score >= threshold
    )
    actual_plus_predicted = sum(
        label + (score >= threshold) for label, score in labelled_scores
    )
    return 2 * true_positives / actual_plus_predicted if true_positives else 0.0


def hop_distances(
    cards_by_user: dict[int, set[str]], source_user: int
) -> dict[int, int]:
    """Return the hop count from the source user to every user reachable through shared cards."""
    distances, frontier, hops = {}, {source_user}, 0
    while frontier:
        distances |= dict.fromkeys(frontier, hops)
        frontier_cards = set().union(*(cards_by_user[user] for user in frontier))
        frontier = {
            user
            for user, cards in cards_by_user.items()
            if cards & frontier_cards and user not in distances
        }
        hops += 1
    return distances
