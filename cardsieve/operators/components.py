"""Distributed connected components for graphs of any size and shape."""

from pyspark.sql import DataFrame

from cardsieve.functions.sql import named_exprs
from cardsieve.operators.skew import HotKeys
from cardsieve.sources.scratch import materialize, materialize_with_count

# With a fixed hash seed, a star graph of any size contracts in two steps; reseeding bounds the worst case.
_STEPS_PER_RANKING = 4


def connected_components(edges: DataFrame) -> DataFrame:
    """Return one row with ``node`` and ``component`` for every node in the (``node``, ``neighbour``) edge list.

    The component id is the id of one of its nodes.

    Uses randomised contraction (Boegeholz, Brand and Todor, "In-database connected component
    analysis", 2020). Each step merges every node into the node with the smallest hash among itself and
    its neighbours, until no edges remain. This removes a roughly constant fraction of the nodes, so even
    a long path takes only logarithmically many steps. Each step is materialized to truncate the lineage
    and tolerate executor loss.
    """
    steps = []
    edges, num_edges = materialize_with_count(
        edges.select("node", "neighbour").distinct()
    )
    while num_edges:
        leaders, contracted_edges = _contract_graph(
            edges, num_edges, seed=len(steps) // _STEPS_PER_RANKING
        )
        steps.append((leaders, num_edges))
        edges, num_edges = materialize_with_count(contracted_edges)

    labels = edges.selectExpr("node", "neighbour AS component").limit(0)
    # Propagate labels backwards: a node inherits its leader's label, or the leader's id if it has no label.
    for leaders, num_edges in reversed(steps):
        hot_keys = HotKeys.of(leaders, "leader", at_most=num_edges + 1)
        inherited_labels = hot_keys.join(
            leaders, labels.withColumnRenamed("node", "leader"), spread="node"
        )
        labels = inherited_labels.selectExpr(
            "node", "coalesce(component, leader) AS component"
        )
    return labels


def _contract_graph(
    edges: DataFrame, num_edges: int, seed: int
) -> tuple[DataFrame, DataFrame]:
    """Run one contraction step, returning each node's ``leader`` and the remaining edges between distinct leaders."""
    symmetric_edges = edges.selectExpr(
        "stack(2, node, neighbour, neighbour, node) AS (node, neighbour)"
    )
    candidates_sql = ", ".join(
        f"struct(xxhash64({seed}, {endpoint}) AS rank, {endpoint} AS leader)"
        for endpoint in symmetric_edges.columns
    )
    leaders = materialize(
        symmetric_edges.groupBy("node").agg(
            *named_exprs(leader=f"min(least({candidates_sql})).leader")
        )
    )

    hot_keys = HotKeys.of(symmetric_edges, "node", at_most=num_edges)
    with_source_leader = hot_keys.join(edges, leaders, "inner", spread="neighbour")
    reversed_edges = with_source_leader.selectExpr(
        "neighbour AS node", "node AS neighbour", "leader AS other"
    )
    leader_edges = hot_keys.join(
        reversed_edges, leaders, "inner", spread="neighbour"
    ).filter("leader != other")
    return (
        leaders,
        leader_edges.select(
            *named_exprs(
                node="greatest(leader, other)", neighbour="least(leader, other)"
            )
        ).distinct(),
    )
