"""Executor-side numerical routines for second-order gradient boosting with log loss on binned inputs.

A *cell* is one bin of one input, numbered ``column_pos * MAX_BINS + bin``. A split is identified by a cell: users
in that bin or a higher one go right. An indicator only has a cell for bin 1, so unset indicators cost nothing.

A user's gradient and Hessian are packed into the real and imaginary parts of one complex *gradient pair*. Pairs are
quantized and sampling is hash-based, so trees are bit-for-bit identical regardless of how users are partitioned.
"""

import sys
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark import cloudpickle

from cardsieve.operators.folds import SEED

# Pickle this module by value, so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_BINS = 256
MAX_DEPTH = 10

# A tree is an array of nodes in which the children of node n are 2n + 1 and 2n + 2.
NODE_DTYPE = np.dtype(
    [("cell", np.int64), ("gain", np.float64), ("total", np.complex128)]
)
NO_SPLIT = -1

# At this scale, sums over a few hundred million users are exact in double precision.
_QUANTIZATION_SCALE = 2.0**18

# Gains below this are rounding noise.
_MIN_SPLIT_GAIN = 1e-6

# Histograms are built in batches of this many users, which keeps the arrays in the CPU cache.
_USER_BATCH_SIZE = 512

Split = tuple[float, int, complex]


@dataclass(frozen=True)
class BoosterSettings:
    """Hyperparameters for gradient boosting.

    Each tree samples ``row_sample`` of the users and ``column_sample`` of the inputs. A split needs a Hessian sum
    of ``min_child_weight`` on both sides and a loss reduction of ``min_gain``; ``l1`` and ``l2`` regularize the node
    values. Training data is downsampled to ``max_training_users`` by a seeded hash of the user id.
    All users count towards the vocabulary, the bins, the class weights and the reported sizes, and all are scored.
    """

    rounds: int = 900
    max_depth: int = 5
    learning_rate: float = 0.035
    row_sample: float = 0.82
    column_sample: float = 0.82
    min_child_weight: float = 3.0
    min_gain: float = 0.1
    l2: float = 2.0
    l1: float = 0.2
    max_training_users: int = 100_000_000
    max_bins: int = MAX_BINS
    seed: int = SEED

    def __post_init__(self):
        if not (
            1 <= self.max_depth <= MAX_DEPTH
            and 2 <= self.max_bins <= MAX_BINS
            and self.rounds >= 1
        ):
            raise ValueError(
                f"Trees need a depth of 1 to {MAX_DEPTH}, 2 to {MAX_BINS} bins and at least one round"
            )

    @property
    def least_weight(self) -> float:
        """The minimum Hessian sum of a node. Always positive, so no node is empty even if ``min_child_weight`` is 0."""
        return max(self.min_child_weight, 1 / _QUANTIZATION_SCALE)

    def node_values(self, totals: np.ndarray) -> np.ndarray:
        """Return each node's regularized Newton step in log-odds, scaled by the learning rate."""
        step = (
            -np.sign(totals.real)
            * self._pull(totals)
            / (np.maximum(totals.imag, self.least_weight) + self.l2)
        )
        return (
            np.where(totals.imag >= self.least_weight, self.learning_rate * step, 0)
            + 0.0
        )

    def merits(self, totals: np.ndarray) -> np.ndarray:
        """Return each node's structure score: twice the loss reduction of a full Newton step."""
        return self._pull(totals) ** 2 / (totals.imag + self.l2)

    def _pull(self, totals: np.ndarray) -> np.ndarray:
        return np.maximum(np.abs(totals.real) - self.l1, 0)


@dataclass(frozen=True)
class FitSpec:
    """Specification of one model to train: its settings, positive class weight and held-out fold."""

    settings: BoosterSettings
    positive_weight: float
    held_out_fold: int | None = None

    def draws_users(self, keys: np.ndarray, round_index: int) -> np.ndarray:
        return (
            _hash_to_uniform(keys, self.settings.seed, 2 * round_index)
            < self.settings.row_sample
        )

    def draws_inputs(self, cells: np.ndarray, round_index: int) -> np.ndarray:
        return (
            _hash_to_uniform(cells // MAX_BINS, self.settings.seed, 2 * round_index + 1)
            < self.settings.column_sample
        )

    def bare_tree(self) -> np.ndarray:
        return np.full(
            2 ** (self.settings.max_depth + 1) - 1,
            np.array((NO_SPLIT, 0, 0), NODE_DTYPE),
        )

    def best_split(
        self, cells: np.ndarray, sums: np.ndarray, total: complex
    ) -> Split | None:
        """Return the gain, cell and right-child sum of a node's best split, if any. Ties go to the lowest cell.

        ``cells`` must be sorted and include all of the node's non-empty bins for each input they cover.
        """
        settings = self.settings
        if not len(cells):
            return None
        inputs = cells // MAX_BINS
        cumulative_sums = sums.cumsum()
        (bounds,) = np.concatenate(
            [[True], inputs[1:] != inputs[:-1], [True]]
        ).nonzero()
        right_sums = (
            cumulative_sums[bounds[1:] - 1].repeat(bounds[1:] - bounds[:-1])
            - cumulative_sums
            + sums
        )
        (candidates,) = (
            np.minimum(right_sums.imag, total.imag - right_sums.imag)
            >= settings.least_weight
        ).nonzero()
        if not len(candidates):
            return None
        right_sums = right_sums.take(candidates)
        gains = (
            settings.merits(right_sums)
            + settings.merits(total - right_sums)
            - settings.merits(total)
        )
        gain = gains[best := gains.argmax()]
        return (
            (gain, cells[candidates[best]], right_sums[best])
            if gain >= max(settings.min_gain, _MIN_SPLIT_GAIN)
            else None
        )

    def apply(self, tree: np.ndarray, node: int, split: Split | None) -> list[int]:
        """Apply a split to the tree in place and return the children that can be split further."""
        if split is None:
            return []
        tree["gain"][node], tree["cell"][node], right_sum = split
        children = [2 * node + 1, 2 * node + 2]
        tree["total"][children] = tree["total"][node] - right_sum, right_sum
        splittable = [
            child
            for child in children
            if tree["total"][child].imag >= 2 * self.settings.least_weight
        ]
        return splittable if children[0] < len(tree) // 2 else []


@dataclass(frozen=True)
class Block:
    """A batch of binned users. ``codes`` is a user-by-feature matrix of indices into the sorted ``cells``."""

    keys: np.ndarray
    labels: np.ndarray
    folds: np.ndarray
    cells: np.ndarray
    codes: np.ndarray

    @classmethod
    def joined(cls, blocks: Sequence["Block"]) -> "Block":
        cells = np.unique(np.concatenate([block.cells for block in blocks]))
        code_dtype = np.min_scalar_type(len(cells))
        codes = [
            cells.searchsorted(block.cells).astype(code_dtype)[block.codes]
            for block in blocks
        ]
        user_arrays = zip(
            *[(block.keys, block.labels, block.folds) for block in blocks]
        )
        return cls(*map(np.concatenate, user_arrays), cells, np.concatenate(codes))

    def part(self, rows: slice | np.ndarray) -> "Block":
        return Block(
            self.keys[rows],
            self.labels[rows],
            self.folds[rows],
            self.cells,
            self.codes[rows],
        )

    def seen_by(self, fit: FitSpec) -> np.ndarray:
        """Return a mask of the users outside the fit's held-out fold."""
        return self.folds != (fit.held_out_fold or -1)

    def drawn_pairs(
        self, fit: FitSpec, margins: np.ndarray, round_index: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the round's row sample mask and the quantized gradient pairs, which are 0 for unsampled users."""
        row_mask = fit.draws_users(self.keys, round_index) & self.seen_by(fit)
        scaled = compute_grad_hess(
            margins, self.labels, fit.positive_weight, row_mask * _QUANTIZATION_SCALE
        ).view(np.float64)
        return row_mask, (np.rint(scaled) * (1 / _QUANTIZATION_SCALE)).view(complex)

    def histogram(self, rows: np.ndarray, grad_hess: np.ndarray) -> np.ndarray:
        """Sum the gradient pairs of the given rows for each of the ``cells``."""
        sums = np.zeros(len(self.cells), complex)
        for start in range(0, len(rows), _USER_BATCH_SIZE):
            batch = rows[start : start + _USER_BATCH_SIZE]
            codes = self.codes.take(batch, axis=0)
            np.add.at(
                sums,
                codes.ravel().astype(np.intp),
                grad_hess[batch].repeat(codes.shape[1]),
            )
        return sums

    def divide(
        self, rows: np.ndarray, cell: int, feature_starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Partition rows into a split's left and right sides. ``feature_starts`` is each feature's first ``column_pos``."""
        column = cell // MAX_BINS
        low, high = self.cells.searchsorted([cell, (column + 1) * MAX_BINS])
        codes = self.codes[rows, feature_starts.searchsorted(column, "right") - 1]
        goes_right = (codes >= low) & (codes < high)
        return rows[~goes_right], rows[goes_right]

    def leaves(
        self, tree: np.ndarray, rows: np.ndarray, feature_starts: np.ndarray
    ) -> dict[int, np.ndarray]:
        """Return the row indices in each leaf of a complete or partially grown tree."""
        rows_by_node = {0: rows}
        for node in np.flatnonzero(tree["cell"] != NO_SPLIT).tolist():
            child_rows = self.divide(
                rows_by_node.pop(node), tree["cell"][node], feature_starts
            )
            rows_by_node[2 * node + 1], rows_by_node[2 * node + 2] = child_rows
        return rows_by_node

    def advance(
        self,
        margins: np.ndarray,
        fit: FitSpec,
        trees: Sequence[np.ndarray],
        feature_starts: np.ndarray,
    ) -> None:
        """Add the trees' leaf values to ``margins`` in place."""
        for tree in trees:
            values = fit.settings.node_values(tree["total"])
            for leaf, rows in self.leaves(
                tree, np.arange(len(margins)), feature_starts
            ).items():
                margins[rows] += values[leaf]

    def grow(
        self,
        fit: FitSpec,
        margins: np.ndarray,
        round_index: int,
        feature_starts: np.ndarray,
    ) -> np.ndarray:
        """Grow the next tree of a fit whose users are all in this block.

        Uses histogram subtraction: only the smaller child's histogram is built, and its sibling's is derived
        from the parent's.
        """
        row_mask, grad_hess = self.drawn_pairs(fit, margins, round_index)
        rows = np.flatnonzero(row_mask)
        cell_mask = fit.draws_inputs(self.cells, round_index)
        tree = fit.bare_tree()
        tree["total"][0] = grad_hess[rows].sum()
        stack = [(0, rows, self.histogram(rows, grad_hess))]
        while stack:
            node, rows, hist = stack.pop()
            nonempty = np.flatnonzero(cell_mask & (hist != 0))
            if children := fit.apply(
                tree,
                node,
                fit.best_split(
                    self.cells[nonempty], hist[nonempty], tree["total"][node]
                ),
            ):
                child_rows = dict(
                    enumerate(
                        self.divide(rows, tree["cell"][node], feature_starts),
                        2 * node + 1,
                    )
                )
                smaller = min(child_rows, key=lambda child: len(child_rows[child]))
                smaller_hist = self.histogram(child_rows[smaller], grad_hess)
                stack += [
                    (
                        child,
                        child_rows[child],
                        smaller_hist if child == smaller else hist - smaller_hist,
                    )
                    for child in children
                ]
        return tree


def compute_grad_hess(
    margins: np.ndarray,
    labels: np.ndarray,
    positive_weight: float,
    scale: np.ndarray | float = 1.0,
) -> np.ndarray:
    """Return the scaled gradient and Hessian of each user's weighted log loss with respect to their margin."""
    with np.errstate(over="ignore"):
        proba = 1 / (1 + np.exp(-margins))
    weights = np.where(labels == 1, positive_weight, 1.0) * scale
    grad_hess = np.empty(len(margins), complex)
    grad_hess.real, grad_hess.imag = weights * (proba - labels), weights * (
        proba * (1 - proba)
    )
    return grad_hess


def _hash_to_uniform(keys: np.ndarray, seed: int, stream_id: int) -> np.ndarray:
    """Hash each key to a uniform value in [0, 1) using the SplitMix64 finalizer."""
    mixed = keys.view(np.uint64) * 0x9E3779B97F4A7C15 + np.uint64(
        ((seed << 32) + stream_id) * 0xD1342543DE82EF95 % 2**64
    )
    mixed = (mixed ^ mixed >> 30) * 0xBF58476D1CE4E5B9
    mixed = (mixed ^ mixed >> 27) * 0x94D049BB133111EB
    return (mixed >> 11) / 2.0**53
