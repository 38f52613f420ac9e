"""Graph analysis of accounts linked by shared cards.

The graph is bipartite: users are joined only to cards, never to each other, so a card with a million
users produces a million rows rather than one per pair of users.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.sql import named_exprs
from cardsieve.functions.text import has_value
from cardsieve.operators.components import connected_components
from cardsieve.operators.skew import HotKeys, materialize_with_size
from cardsieve.sources.layouts import union_by_name
from cardsieve.sources.scratch import materialize, materialize_with_count

CARD_COLUMN = "card_mask_hash"


def shared_cards(attempts: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return cards tried by multiple users, with counts of users, holders, attempts, failures and known fraud users."""
    card_usage = (
        attempts.filter(has_value(F.col(CARD_COLUMN)))
        .groupBy(CARD_COLUMN, "id_user", "card_holder_norm")
        .agg(*named_exprs(attempts="count(*)", failures="count_if(status = 'fail')"))
    )
    agg_exprs = named_exprs(
        users="count(DISTINCT id_user)",
        holders="count(DISTINCT card_holder_norm)",
        attempts="sum(attempts)",
        failures="sum(failures)",
        fraud_users="count(DISTINCT id_user) FILTER (WHERE is_fraud = 1)",
    )
    labelled_usage = HotKeys.of(attempts).join(
        card_usage, _known_frauds(profiles), spread=CARD_COLUMN
    )
    return labelled_usage.groupBy(CARD_COLUMN).agg(*agg_exprs).filter("users > 1")


def card_sharing_rings(attempts: DataFrame, profiles: DataFrame) -> DataFrame:
    """Assign every user with an attempt to a ring, a connected component of the shared-card graph.

    ``ring_id`` is the smallest user id in the ring. A user with no shared cards forms a ring of size 1.
    """
    edges, num_edges = _shared_card_edges(attempts)
    users = (
        attempts.select("id_user")
        .distinct()
        .join(_known_frauds(profiles), "id_user", "left")
    )
    users, num_edges = materialize_with_count(
        users.join(_user_components(edges, num_edges), "id_user", "left")
    )
    singletons = users.filter("component IS NULL").selectExpr(
        "id_user", "id_user", "1L", "bigint(coalesce(is_fraud, 0))"
    )
    linked_users = users.filter("component IS NOT NULL")
    rings = linked_users.groupBy("component").agg(
        *named_exprs(
            ring_id="min(id_user)", ring_size="count(*)", ring_frauds="count(is_fraud)"
        )
    )
    ring_members = HotKeys.of(linked_users, "component", num_edges).join(
        linked_users, rings, "inner", spread="id_user"
    )
    return ring_members.select("id_user", "ring_id", "ring_size", "ring_frauds").union(
        singletons
    )


def hops_from_known_fraud(attempts: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return each reachable user's hop count to the nearest known fraud user, and that user's id (smallest on ties).

    Runs a multi-source breadth-first search from all known fraud users until the frontier is empty.
    A small frontier is broadcast, so that iteration scans the graph without shuffling it. Each time
    the hop count doubles, visited cards are pruned from the graph.
    """
    edges, num_edges = _shared_card_edges(attempts)
    hot_users = HotKeys.of(edges, "id_user", num_edges)
    hot_cards = HotKeys.of(edges, CARD_COLUMN, num_edges)
    fraud_users = _known_frauds(profiles).join(
        attempts.select("id_user").distinct(), "id_user"
    )
    frontier, frontier_bytes = materialize_with_size(
        fraud_users.selectExpr("id_user", "0 AS hops", "id_user AS nearest_fraud_user")
    )
    compacted_levels, recent_levels = [], []
    nearest_fraud_agg = named_exprs(nearest_fraud_user="min(nearest_fraud_user)")
    for hops in count(1):
        recent_levels.append(frontier)
        frontier_edges = hot_users.join_sized(
            edges, frontier, frontier_bytes, spread=CARD_COLUMN
        )
        cards, card_bytes = materialize_with_size(
            frontier_edges.groupBy(CARD_COLUMN).agg(*nearest_fraud_agg)
        )
        neighbours = (
            hot_cards.join_sized(edges, cards, card_bytes, spread="id_user")
            .groupBy("id_user")
            .agg(*nearest_fraud_agg)
        )
        # The graph is undirected, so any revisited user must be in one of the last two levels.
        visited_users = union_by_name(recent_levels[-2:]).selectExpr(
            "id_user", "hops AS earlier"
        )
        new_users = neighbours.join(visited_users, "id_user", "left").filter(
            "earlier IS NULL"
        )
        frontier, frontier_bytes = materialize_with_size(
            new_users.selectExpr("id_user", f"{hops} AS hops", "nearest_fraud_user")
        )
        if not frontier_bytes:
            return union_by_name(compacted_levels + recent_levels)
        if hops > 1 and hops.bit_count() == 1:
            compacted_levels.append(materialize(union_by_name(recent_levels)))
            visited_cards = (
                hot_users.join(
                    edges, compacted_levels[-1], "left_semi", spread=CARD_COLUMN
                )
                .select(CARD_COLUMN)
                .distinct()
            )
            edges = materialize(
                hot_cards.join(edges, visited_cards, "left_anti", spread="id_user")
            )
            recent_levels = []


def _known_frauds(profiles: DataFrame) -> DataFrame:
    return profiles.filter("is_fraud = 1").select("id_user", "is_fraud")


def _shared_card_edges(attempts: DataFrame) -> tuple[DataFrame, int]:
    """Materialize the distinct (card, user) edges of shared cards and return them with their row count."""
    edges, num_edges = materialize_with_count(
        attempts.filter(has_value(F.col(CARD_COLUMN)))
        .select(CARD_COLUMN, "id_user")
        .distinct()
    )
    multi_user_cards = (
        edges.groupBy(CARD_COLUMN).count().filter("count > 1").select(CARD_COLUMN)
    )
    return materialize_with_count(
        HotKeys.of(edges, CARD_COLUMN, num_edges).join(
            edges, multi_user_cards, "left_semi", spread="id_user"
        )
    )


def _user_components(edges: DataFrame, num_edges: int) -> DataFrame:
    """Return ``id_user`` and ``component`` for users who share a card, linking each to the card's smallest user id."""
    min_users = edges.groupBy(CARD_COLUMN).agg(*named_exprs(neighbour="min(id_user)"))
    user_edges = HotKeys.of(edges, CARD_COLUMN, num_edges).join(
        edges, min_users, "inner", spread="id_user"
    )
    components = connected_components(
        user_edges.filter("id_user != neighbour").selectExpr(
            "id_user AS node", "neighbour"
        )
    )
    return components.withColumnRenamed("node", "id_user")
