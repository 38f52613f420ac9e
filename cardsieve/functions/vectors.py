"""Pairwise distance helpers for use on executors."""

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Approximate number of pairwise distances computed per batch.
_PAIRS_PER_BATCH = 2**18


def as_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow array of equal-length lists to a matrix with one row per list."""
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def squared_distances(points: np.ndarray, centres: Sequence[np.ndarray]) -> np.ndarray:
    """Compute squared distances to a few centres, shaped (centres, points). Only identical points give 0."""
    return np.array([((points - centre) ** 2).sum(axis=1) for centre in centres])


def approx_squared_distances(
    points: np.ndarray, targets: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield each batch's slice of ``points`` and its squared distances, shaped (batch size, targets).

    Uses matrix multiplication, which loses a few digits of precision.
    """
    mean = targets.mean(axis=0)
    points, targets, batch_size = (
        points - mean,
        targets - mean,
        max(_PAIRS_PER_BATCH // len(targets), 1),
    )
    sq_norms = (targets**2).sum(axis=1)
    for rows in (
        slice(start, start + batch_size) for start in range(0, len(points), batch_size)
    ):
        yield rows, np.maximum(
            (points[rows] ** 2).sum(axis=1)[:, None]
            + sq_norms
            - 2 * points[rows] @ targets.T,
            0,
        )
