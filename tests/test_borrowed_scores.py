import numpy as np
import pytest

from cardsieve.operators.forest import Forest
from tests.rows import leaf, split


def test_margin_shifts_match_full_rescoring_for_every_group():
    rng = np.random.default_rng(3)
    feature_names = list("abcdef")

    def make_random_tree():
        splits = [
            split(str(rng.choice(feature_names)), rng.random(), 2 * i + 1, 2 * i + 2)
            for i in range(rng.integers(20))
        ]
        null_split_fields = dict.fromkeys(
            ["feature", "threshold", "left_child", "right_child"]
        )
        return splits + [
            null_split_fields | leaf(rng.normal()) for _ in range(len(splits) + 1)
        ]

    forest = Forest(
        [
            {"fold": 1, "round_no": round_no, "nodes": make_random_tree()}
            for round_no in range(30)
        ],
        feature_names,
    )
    (block, replacement), groups = rng.random((2, 7, 200)), np.array([0, 1, 1, 1, 2, 4])
    shifts = forest.shifts(block, replacement, groups, 5)
    for group in range(5):
        perturbed = np.where(
            np.append(groups == group, False)[:, None], replacement, block
        )
        assert shifts[group] == pytest.approx(
            (forest.margins(perturbed) - forest.margins(block))[0], abs=1e-12
        )
    assert not shifts[3].any() and not forest.shifts(block, block, groups, 5).any()
