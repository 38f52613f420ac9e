import random

import pytest

from cardsieve.operators import skew
from cardsieve.operators.card_links import (
    card_sharing_rings,
    hops_from_known_fraud,
    shared_cards,
)
from cardsieve.operators.cleaning import clean_transactions, clean_users
from cardsieve.settings import HOT_KEY_ROWS
from tests.brute_force import hop_distances
from tests.rows import log, session_settings, collect_tuples, make_users_df


def inputs(spark, cards_by_user, fraud_ids):
    """Build cleaned attempts and profiles. Every user also tries a blank and a null card, which must not link users."""
    transactions = [
        {"id_user": user, "card_mask_hash": card}
        for user, cards in cards_by_user.items()
        for card in [*cards, " ", None]
    ]
    users = [{"id_user": user, "is_fraud": 1} for user in fraud_ids]
    return clean_transactions(log(spark, transactions)), clean_users(
        make_users_df(spark, users)
    )


def expected_rings(cards_by_user, fraud_ids):
    rings = {user: set(hop_distances(cards_by_user, user)) for user in cards_by_user}
    return sorted(
        (user, min(ring), len(ring), len(ring & fraud_ids))
        for user, ring in rings.items()
    )


def expected_hops(cards_by_user, fraud_ids):
    nearest_by_user = {}
    for fraud_id in fraud_ids & set(cards_by_user):
        for user, hops in hop_distances(cards_by_user, fraud_id).items():
            nearest_by_user[user] = min(
                nearest_by_user.get(user, (hops, fraud_id)), (hops, fraud_id)
            )
    return sorted((user, *nearest) for user, nearest in nearest_by_user.items())


@pytest.fixture
def tangle():
    """A random user-card graph with a hot card, a user with many cards, isolated users and a fraud user with no transactions."""
    rng = random.Random(8)
    cards_by_user = {
        user: {f"c{rng.randrange(150)}" for _ in range(rng.randrange(3))}
        for user in range(120)
    }
    for user in range(40, 70):
        cards_by_user[user].add("wide")
    cards_by_user[100] |= {f"c{card}" for card in range(20)}
    return cards_by_user, {3, 17, 55, 66, 119, 999}


def test_rings_match_brute_force_connected_components(spark, tangle, either_path):
    assert collect_tuples(
        card_sharing_rings(*inputs(spark, *tangle))
    ) == expected_rings(*tangle)


@pytest.mark.parametrize("broadcast_bytes", [0, skew.MAX_BROADCAST_BYTES])
def test_hops_match_brute_force_shortest_paths(
    spark, tangle, either_path, broadcast_bytes, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", broadcast_bytes)
    assert collect_tuples(
        hops_from_known_fraud(*inputs(spark, *tangle))
    ) == expected_hops(*tangle)


def test_long_chain_forms_single_ring(spark, either_path):
    chain = {user: {f"c{user}", f"c{user + 1}"} for user in range(300)}
    assert collect_tuples(card_sharing_rings(*inputs(spark, chain, {7}))) == [
        (user, 0, 300, 1) for user in chain
    ]


@pytest.mark.parametrize("length, rows_per_task", [(400, 1000), (26, 20)])
def test_long_chains_are_fully_traversed(spark, length, rows_per_task):
    """Cover chains with a fraud user at both ends, one end and neither. A low row limit enables hot-key counting."""
    users = [*range(length + 1), *range(1000, 1012), *range(2000, 2009)]
    chains = {user: {f"c{user}", f"c{user + 1}"} for user in users}, {length, 0, 1000}
    with session_settings(spark, {HOT_KEY_ROWS: str(rows_per_task)}):
        assert collect_tuples(
            hops_from_known_fraud(*inputs(spark, *chains))
        ) == expected_hops(*chains)


def test_users_without_shared_cards_are_isolated(spark):
    attempts, profiles = inputs(spark, {1: {"a"}, 2: set()}, {2})
    assert shared_cards(attempts, profiles).collect() == []
    assert collect_tuples(card_sharing_rings(attempts, profiles)) == [
        (1, 1, 1, 0),
        (2, 2, 1, 1),
    ]
    assert collect_tuples(hops_from_known_fraud(attempts, profiles)) == [(2, 0, 2)]


def test_card_hash_matching_ignores_case_and_whitespace(spark, either_path):
    attempts, profiles = inputs(spark, {1: {"AB", " ab"}, 2: {"ab\t"}}, {1})
    assert collect_tuples(shared_cards(attempts, profiles)) == [("ab", 2, 1, 3, 0, 1)]
