"""Vectorized decision tree inference with NumPy.

A model has thousands of splits. As nested CASE expressions they would exceed the JVM's compilation limits.
"""

import sys
from collections.abc import Iterator, Sequence
from copy import copy

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from cardsieve.functions.numbers import UNDEFINED

# Pickle this module by value with the model, so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Approximate number of array elements per scoring block, chosen so the arrays fit in the CPU cache.
_BLOCK_CELLS = 1 << 17

# Number of (tree, user) paths traversed to their leaves at a time, so the tree nodes also stay in cache.
_PATHS_PER_STEP = 1 << 13


class Forest:
    """The trees of one or more folds, stored as flat node arrays. Both children of a leaf point to the leaf itself."""

    def __init__(self, trees: Sequence[dict], base_inputs: Sequence[str]):
        trees = sorted(trees, key=lambda tree: (tree["fold"], tree["round_no"]))
        nodes = [node for tree in trees for node in tree["nodes"]]
        tree_sizes = np.array([len(tree["nodes"]) for tree in trees], dtype=np.intp)

        self.tree_folds = np.array([tree["fold"] for tree in trees], dtype=np.int32)
        self.tree_rounds = np.array(
            [tree["round_no"] for tree in trees], dtype=np.int32
        )
        self.folds = sorted(set(self.tree_folds.tolist()))
        self.inputs = sorted({node["feature"] for node in nodes} - {None})

        # Leaves and features unused by any split map to a dummy row after the feature rows.
        self._spare = len(self.inputs)
        feature_index = {name: row for row, name in enumerate(self.inputs)}
        self._base_rows = [feature_index.get(name, self._spare) for name in base_inputs]
        self._input = np.array(
            [feature_index.get(node["feature"], self._spare) for node in nodes],
            dtype=np.intp,
        )
        self._threshold = np.array([node["threshold"] or 0.0 for node in nodes])
        self._value = np.array([node["node_value"] for node in nodes])
        self._roots = tree_sizes.cumsum() - tree_sizes

        child_offsets = np.array(
            [
                [node[side] or 0 for node in nodes]
                for side in ("left_child", "right_child")
            ],
            np.intp,
        )
        is_leaf = self._input == self._spare
        self._children = np.where(
            is_leaf,
            np.arange(len(nodes)),
            child_offsets + self._roots.repeat(tree_sizes),
        ).T.ravel()
        self._depth = self._measure_depth(limit=tree_sizes.max(initial=0))

    def blocks(
        self, base_values: pa.Array, indicators: pa.Array
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Convert lists of base feature values and active indicator names to (features, users) matrices."""
        num_users = len(base_values)
        values = (
            base_values.flatten().to_numpy(zero_copy_only=False).reshape(num_users, -1)
        )
        values = np.where(np.isfinite(values), values, UNDEFINED)
        indicator_rows = pc.index_in(
            indicators.flatten(), pa.array(self.inputs, indicators.type.value_type)
        )
        indicator_rows = (
            indicator_rows.fill_null(self._spare).to_numpy().reshape(num_users, -1)
        )
        block_size = max(1, _BLOCK_CELLS // max(self._spare + 1, len(self._roots)))
        for start in range(0, num_users, block_size):
            user_slice = slice(start, min(start + block_size, num_users))
            block = np.zeros((self._spare + 1, user_slice.stop - start))
            block[self._base_rows] = values[user_slice].T
            block[indicator_rows[user_slice].T, np.arange(block.shape[1])] = 1.0
            yield user_slice, block

    def held_out_blocks(
        self, base_values: pa.Array, indicators: pa.Array, folds: pa.Array
    ) -> Iterator[tuple["Forest", np.ndarray, np.ndarray]]:
        """Like ``blocks``, but per fold: yield the fold's forest and the indices and features of its held-out users."""
        for fold in self.folds:
            user_idx = np.flatnonzero(pc.equal(folds, fold).fill_null(False))
            tree_mask = self.tree_folds == fold
            fold_forest = copy(self)
            fold_forest.folds, fold_forest._roots = [fold], self._roots[tree_mask]
            fold_forest.tree_folds, fold_forest.tree_rounds = (
                self.tree_folds[tree_mask],
                self.tree_rounds[tree_mask],
            )
            if len(user_idx):
                for user_slice, block in fold_forest.blocks(
                    base_values.take(user_idx), indicators.take(user_idx)
                ):
                    yield fold_forest, user_idx[user_slice], block

    def leaves(self, block: np.ndarray) -> np.ndarray:
        """Return the index of each user's leaf within each tree, with shape (trees, users)."""
        leaf_idx = self._walk(block) - self._roots[:, None]
        return leaf_idx.astype(np.min_scalar_type(leaf_idx.max(initial=0)))

    def staged_margins(self, block: np.ndarray) -> np.ndarray:
        """Return the cumulative log-odds after each tree within its fold, with shape (trees, users)."""
        margins = self._value.take(self._walk(block))
        for fold_margins in np.split(
            margins, np.searchsorted(self.tree_folds, self.folds[1:])
        ):
            fold_margins.cumsum(axis=0, out=fold_margins)
        return margins

    def margins(self, block: np.ndarray) -> np.ndarray:
        """Return the log-odds after each fold's last tree, with shape (folds, users)."""
        return self.staged_margins(block)[
            np.searchsorted(self.tree_folds, self.folds, side="right") - 1
        ]

    def contributions(self, block: np.ndarray) -> np.ndarray:
        """Return the change in log-odds attributed to each feature's splits, with shape (features, users)."""
        contributions = np.zeros_like(block)
        for nodes, children in self._steps(block):
            delta = self._value[children] - self._value[nodes]
            np.add.at(
                contributions, (self._input[nodes], np.arange(block.shape[1])), delta
            )
        return contributions[: self._spare]

    def shifts(
        self,
        block: np.ndarray,
        replacement: np.ndarray,
        groups: np.ndarray,
        num_groups: int,
    ) -> np.ndarray:
        """Return the change in log-odds when one feature group at a time takes its values from ``replacement``.

        The result has shape (groups, users). ``groups`` holds each feature's group index, below ``num_groups``. A tree
        is re-traversed only from the first split on a group where the replacement value takes the other branch.
        """
        num_users = block.shape[1]
        node_groups = np.append(groups, -1).take(self._input)
        stacked = np.stack([block, replacement])
        diverging_by_level = []
        branch_points = []
        shifts = np.zeros(num_groups * num_users)
        for nodes, children in self._steps(block):
            alt_children = self._descend(replacement, nodes)
            diverging_groups = np.where(
                alt_children != children, node_groups.take(nodes), -1
            )
            paths = np.flatnonzero(diverging_groups >= 0)
            for prev_groups in diverging_by_level:
                paths = paths[prev_groups.take(paths) != diverging_groups.take(paths)]
            diverging_by_level.append(diverging_groups)
            branch_points.append(
                (paths, diverging_groups.take(paths), alt_children.take(paths))
            )
        for level, (paths, group, nodes) in enumerate(branch_points, 1):
            user_idx = paths % num_users
            for _ in range(level, self._depth):
                values = stacked.take(
                    (node_groups.take(nodes) == group) * block.size
                    + self._input.take(nodes) * num_users
                    + user_idx
                )
                nodes = self._children.take(
                    2 * nodes + (values >= self._threshold.take(nodes))
                )
            np.add.at(
                shifts,
                group * num_users + user_idx,
                self._value.take(nodes) - self._value.take(children.take(paths)),
            )
        return shifts.reshape(num_groups, num_users)

    def decisions(self, block: np.ndarray) -> np.ndarray:
        """Count the splits on each feature along each user's decision paths, with shape (features, users)."""
        num_users = block.shape[1]
        counts = np.zeros(block.size, np.int64)
        for nodes, _ in self._steps(block):
            counts += np.bincount(
                (self._input.take(nodes) * num_users + np.arange(num_users)).ravel(),
                minlength=block.size,
            )
        return counts.reshape(block.shape)[: self._spare]

    def _steps(self, block: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the current nodes and their selected children at each level, both with shape (trees, users)."""
        nodes = self._start(block)
        for _ in range(self._depth):
            children = self._descend(block, nodes)
            yield nodes, children
            nodes = children

    def _walk(self, block: np.ndarray) -> np.ndarray:
        """Return the leaf nodes, with shape (trees, users). All users start at the root, so the first step reads whole rows."""
        goes_right = (
            block[self._input[self._roots]] >= self._threshold[self._roots, None]
        )
        nodes = self._children.take(2 * self._roots[:, None] + goes_right)
        chunk_size = max(1, _PATHS_PER_STEP // block.shape[1])
        for start in range(0, len(nodes), chunk_size):
            chunk = nodes[start : start + chunk_size]
            for _ in range(1, self._depth):
                chunk = self._descend(block, chunk)
            nodes[start : start + chunk_size] = chunk
        return nodes

    def _start(self, block: np.ndarray) -> np.ndarray:
        return np.broadcast_to(self._roots[:, None], (len(self._roots), block.shape[1]))

    def _descend(self, block: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        num_users = block.shape[1]
        values = block.take(self._input.take(nodes) * num_users + np.arange(num_users))
        return self._children.take(2 * nodes + (values >= self._threshold.take(nodes)))

    def _measure_depth(self, limit: int) -> int:
        nodes = self._roots
        for depth in range(limit + 1):
            split_nodes = nodes[self._input[nodes] != self._spare]
            if not len(split_nodes):
                return depth
            nodes = np.unique(self._children.reshape(-1, 2)[split_nodes])
        raise ValueError("A tree of the model leads in a circle")
