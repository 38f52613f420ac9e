"""Performance regression tests for boosting, using synthetic users."""

import cProfile

import numpy as np
from cardsieve.operators.tree_growth import MAX_BINS, Block, BoosterSettings, FitSpec

STARTS = np.arange(24)


def make_mixed_block(num_users):
    """Build a block where about 90% of users follow one of eight bin patterns. The rest have random bins and are mostly fraud."""
    rng = np.random.default_rng(1)
    bins = rng.integers(0, 6, (8, 24))[rng.integers(0, 8, num_users)]
    is_outlier = rng.random(num_users) < 0.1
    bins[is_outlier] = rng.integers(6, 12, (is_outlier.sum(), 24))
    cells, codes = np.unique(STARTS * MAX_BINS + bins, return_inverse=True)
    labels = (rng.random(num_users) < np.where(is_outlier, 0.8, 0.01)).astype(np.int8)
    return Block(
        np.arange(num_users),
        labels,
        np.zeros(num_users, int),
        cells,
        codes.astype(np.uint16),
    )


def test_best_split_makes_few_function_calls():
    cells = np.array([0, 1, MAX_BINS, MAX_BINS + 1])
    sums = np.array([1 + 9j, -1 + 9j, 5 + 8j, -5 + 10j])
    profiler = cProfile.Profile()
    _, split_cell, right_sum = profiler.runcall(
        FitSpec(BoosterSettings(), 1.0).best_split, cells, sums, np.complex128(18j)
    )
    assert (split_cell, right_sum) == (MAX_BINS + 1, -5 + 10j)
    assert sum(entry.callcount for entry in profiler.getstats()) < 40
