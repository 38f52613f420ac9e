"""Build behavioural feature vectors and cluster flagged users with k-means."""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.sql import array_sql, named_exprs
from cardsieve.functions.vectors import as_matrix, squared_distances
from cardsieve.operators.cases import CASE_FEATURES
from cardsieve.sources.array_tables import ArrayTable, ArrayBundle, map_arrow_batches
from cardsieve.sources.scratch import materialize

NUM_CLUSTERS = 8

_MIN_STDDEV = 1e-9

# K-means has converged once at most this fraction of users would be reassigned to another cluster.
_CONVERGENCE_TOLERANCE = 0.001


def compute_feature_stddevs(features: DataFrame) -> dict[str, float]:
    """Return the population standard deviation of ``ln(1 + value)`` for each non-constant ``CASE_FEATURES`` column."""
    stddevs = features.select(
        *named_exprs(**{name: f"stddev_pop(log1p({name}))" for name in CASE_FEATURES})
    ).first()
    return {
        name: stddev
        for name, stddev in stddevs.asDict().items()
        if (stddev or 0) >= _MIN_STDDEV
    }


def scaled_feature_vector(stddevs: Mapping[str, float]) -> Column:
    """Build a vector of log features scaled by ``compute_feature_stddevs``, or ``[0]`` if all features are constant."""
    return F.expr(
        array_sql(
            [f"log1p({name}) / {stddev!r}D" for name, stddev in stddevs.items()]
            or ["0D"]
        )
    ).alias("point")


def cluster_users(flagged_df: DataFrame, num_clusters: int = NUM_CLUSTERS) -> DataFrame:
    """Add each user's cluster id (``pattern``), its size (``pattern_users``) and the ``centre_distance`` to its mean.

    Runs k-means on all input users, with k-means++ initialisation seeded by hashes of the user ids. The number of
    clusters is ``num_clusters``, capped at the number of distinct points. Clusters are numbered from 1 by descending
    size, with ties broken by their smallest ``id_user``.
    """
    flagged_df = materialize(flagged_df)
    points_df = flagged_df.select(
        "id_user", scaled_feature_vector(compute_feature_stddevs(flagged_df))
    )
    point_table = ArrayTable.of(
        points_df.selectExpr(
            "point",
            f"transform(sequence(1, {num_clusters}), draw -> xxhash64(draw, id_user)) AS draws",
        ),
        lambda batch: {name: as_matrix(batch[name]) for name in batch.column_names},
    )
    centroids, means = _fit_centroids(
        point_table, _init_centroids(point_table, num_clusters)
    )
    point_table.discard()

    def assign_clusters(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            points = as_matrix(batch["point"])
            nearest = squared_distances(points, centroids).argmin(axis=0)
            distances = np.linalg.norm(points - means[nearest], axis=1)
            yield {
                "id_user": batch["id_user"],
                "centre": nearest,
                "centre_distance": distances,
            }

    schema = f"id_user {dict(flagged_df.dtypes)['id_user']}, centre bigint, centre_distance double"
    assignments = materialize(map_arrow_batches(points_df, assign_clusters, schema))
    cluster_sizes = assignments.groupBy("centre").agg(
        *named_exprs(pattern_users="count(*)", first_user="min(id_user)")
    )
    ranked_clusters = cluster_sizes.selectExpr(
        "*", "row_number() OVER (ORDER BY pattern_users DESC, first_user) AS pattern"
    )
    clustered_df = assignments.join(F.broadcast(ranked_clusters), "centre")
    return flagged_df.join(
        clustered_df.select("id_user", "pattern", "pattern_users", "centre_distance"),
        "id_user",
    )


def summarize_clusters(clustered_df: DataFrame) -> DataFrame:
    """Return each cluster's size and the means of its unscaled ``CASE_FEATURES``."""
    return clustered_df.groupBy("pattern", "pattern_users").agg(
        *[F.avg(name).alias(name) for name in CASE_FEATURES]
    )


def _init_centroids(point_table: ArrayTable, num_clusters: int) -> list[np.ndarray]:
    """Choose initial centroids with k-means++, weighting points by squared distance to the nearest chosen centroid.

    Each task emits only the top candidate from each of its bundles.
    """
    centroids = []

    def sample_candidates(bundles: Iterator[ArrayBundle]) -> Iterator[dict]:
        for bundle in bundles:
            weights = (
                squared_distances(bundle["point"], centroids).min(axis=0)
                if centroids
                else 1
            )
            priorities = weights / -np.log(
                ((bundle["draws"][:, len(centroids)] & 2**52 - 1) + 0.5) / 2**52
            )
            yield {
                "chance": [priorities.max()],
                "point": [bundle["point"][priorities.argmax()]],
            }

    while len(centroids) < num_clusters:
        best = (
            point_table.scan(sample_candidates, "chance double, point array<double>")
            .orderBy(F.desc("chance"), "point")
            .first()
        )
        if best is None or best.chance == 0:
            break
        centroids.append(np.array(best.point))
    return centroids


def _fit_centroids(
    point_table: ArrayTable, centroids: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Run Lloyd's algorithm and return the centroids and the means of their clusters. No cluster is left empty."""
    if not centroids:
        return np.empty((0, 0)), np.empty((0, 0))
    centroids = np.array(centroids)
    means, *_ = _lloyd_step(point_table, centroids, centroids)
    while True:
        next_centroids = means.copy()
        next_means, counts, num_reassigned, farthest = _lloyd_step(
            point_table, next_centroids, centroids
        )
        if num_reassigned <= _CONVERGENCE_TOLERANCE * counts.sum():
            return centroids, means
        # Reinitialise each empty cluster at the point farthest from its nearest centroid.
        while not counts.all():
            next_centroids[counts.argmin()] = farthest
            next_means, counts, _, farthest = _lloyd_step(
                point_table, next_centroids, centroids
            )
        centroids, means = next_centroids, next_means


def _lloyd_step(
    point_table: ArrayTable, centroids: np.ndarray, prev_centroids: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Run one iteration of Lloyd's algorithm.

    Return the cluster means, the cluster sizes, the number of points reassigned to a strictly closer centroid, and
    the point farthest from its nearest centroid.
    """

    def aggregate_partition(bundles: Iterator[ArrayBundle]) -> Iterator[dict]:
        sums = np.zeros_like(centroids)
        counts = np.zeros(len(centroids), np.int64)
        num_reassigned = 0
        farthest = [-1.0]
        for points in (bundle["point"] for bundle in bundles):
            distances = squared_distances(points, centroids)
            nearest = distances.argmin(axis=0)
            min_distances = distances.min(axis=0)
            prev_cluster_distances = distances[
                squared_distances(points, prev_centroids).argmin(axis=0),
                np.arange(len(points)),
            ]
            sums += (nearest == np.arange(len(centroids))[:, None]) @ points
            counts += np.bincount(nearest, minlength=len(centroids))
            num_reassigned += np.count_nonzero(
                prev_cluster_distances > min_distances + 1e-14
            )
            farthest = max(
                farthest, [min_distances.max(), *points[min_distances.argmax()]]
            )
        yield {
            "sums": [sums.ravel()],
            "users": [counts],
            "moved": [num_reassigned],
            "farthest": [farthest],
        }

    schema = (
        "sums array<double>, users array<bigint>, moved bigint, farthest array<double>"
    )
    sums, counts, num_reassigned, farthest = zip(
        *point_table.scan(aggregate_partition, schema).collect()
    )
    counts = np.sum(counts, axis=0)
    means = (
        np.sum(sums, axis=0).reshape(centroids.shape) / np.maximum(counts, 1)[:, None]
    )
    return means, counts, sum(num_reassigned), np.array(max(farthest)[1:])
