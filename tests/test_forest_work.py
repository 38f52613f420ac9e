import numpy as np

from cardsieve.operators.forest import Forest
from tests.rows import leaf, split


def test_traversal_skips_root_lookups_and_processes_trees_in_batches(monkeypatch):
    nodes = [split("a", 1.0), leaf(1.0), split("b", 1.0, 3, 4), leaf(2.0), leaf(4.0)]
    nodes = [dict.fromkeys(nodes[0]) | node for node in nodes]
    forest = Forest(
        [
            {"fold": fold, "round_no": round_no, "nodes": nodes}
            for fold in (1, 2)
            for round_no in range(300)
        ],
        "ab",
    )
    batch_sizes = []
    original_descend = forest._descend
    monkeypatch.setattr(
        forest,
        "_descend",
        lambda block, node_ids: batch_sizes.append(node_ids.size)
        or original_descend(block, node_ids),
    )
    block = np.tile([[0.0, 1, 1], [1, 0, 1], [0, 0, 0]], 20)
    assert forest.margins(block).tolist() == [[300, 600, 1200] * 20] * 2
    assert sum(batch_sizes) == 600 * 60 and max(batch_sizes) < 10_000
