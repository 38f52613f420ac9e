"""Find, for each user under review, the labelled users who behaved most alike.

The search is exact without comparing all pairs (Lu, Shen, Chen and Ooi, 2012). Some labelled points serve as
*pivots*, and every point belongs to the *cell* of its nearest pivot. A first search, in a point's own cell, bounds the
distance of its last neighbour. A second visits only the cells that the triangle inequality leaves within that bound.

Users with equal points are searched for, and searched through, once. Crowded cells are cut into tiles on both sides,
so no task compares more than about ``POINTS_PER_TILE`` points with as many others.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.sql import named_exprs
from cardsieve.functions.vectors import as_matrix, approx_squared_distances
from cardsieve.operators.behaviour import scaled_feature_vector, compute_feature_stddevs
from cardsieve.operators.ordering import top_n_per_group
from cardsieve.operators.skew import lookup_join
from cardsieve.sources.array_tables import map_arrow_batches
from cardsieve.sources.scratch import materialize, materialize_with_count

# Bounds what is collected and broadcast: one point and a few numbers per pivot.
MAX_PIVOTS = 32_768

POINTS_PER_TILE = 8192

# More than the rounding error of a rough distance.
_DISTANCE_TOLERANCE = 1e-5
_UNBOUNDED_DISTANCE = 1e100

_CELL_SCHEMA = "point_no bigint, point array<double>, cell int"


def find_similar_cases(
    cases: DataFrame, labelled: DataFrame, count: int = 5
) -> DataFrame:
    """For each feature row of ``cases``, the ``count`` nearest rows of ``labelled`` that have another ``id_user``.

    The result has ``id_user``, ``similarity_rank`` from 1, ``similar_user``, ``similar_is_fraud`` and ``distance``.
    Coordinates are scaled by the labelled users' deviations. Labels play no part in the choice. Both inputs should be
    stored, since they are read more than once.
    """
    point = scaled_feature_vector(compute_feature_stddevs(labelled))
    # One more than is asked for, since a case may be among the labelled users itself.
    known_users = top_n_per_group(
        labelled.select(point, "id_user", "is_fraud"),
        ["point"],
        ["id_user"],
        count + 1,
        "place",
    )
    at_point = known_users.groupBy("point").agg(
        *named_exprs(users="collect_list(struct(id_user, is_fraud))")
    )
    known, size = materialize_with_count(_with_point_id(at_point))
    wanted = materialize(_with_point_id(cases.select(point).distinct()))

    neighbours = find_nearest_neighbours(wanted, known.drop("users"), size, count + 1)
    at_neighbour = known.selectExpr("point_no AS neighbour_no", "users")
    near_users = lookup_join(
        neighbours, at_neighbour, "neighbour_no", "inner", spread="point_no"
    ).selectExpr(
        "point_no", "distance", "inline(users) AS (similar_user, similar_is_fraud)"
    )
    in_order = (
        "sort_array(collect_list(struct(distance, similar_user, similar_is_fraud)))"
    )
    lists = (
        near_users.groupBy("point_no")
        .agg(*named_exprs(near=in_order))
        .join(wanted, "point_no")
    )
    others = f"slice(filter(near, other -> other.similar_user != id_user), 1, {count})"
    found = lookup_join(
        cases.select("id_user", point), lists, "point", "inner", spread="id_user"
    )
    return found.selectExpr(
        "id_user", f"posexplode({others}) AS (place, other)"
    ).selectExpr(
        "id_user",
        "place + 1 AS similarity_rank",
        "other.similar_user",
        "other.similar_is_fraud",
        "other.distance",
    )


def find_nearest_neighbours(
    wanted: DataFrame, known: DataFrame, known_size: int, count: int
) -> DataFrame:
    """``point_no``, ``neighbour_no`` and ``distance`` of the ``count`` known points nearest to each wanted one."""
    drawn = (
        known.orderBy(F.xxhash64("point"))
        .limit(min(math.isqrt(known_size), MAX_PIVOTS))
        .toArrow()["point"]
    )
    if not len(drawn):
        return wanted.selectExpr(
            "point_no", "point_no AS neighbour_no", "0D AS distance"
        ).limit(0)
    pivots = wanted.sparkSession.sparkContext.broadcast(as_matrix(drawn))
    members = materialize(
        _assign_to_nearest_pivot(known, pivots).withColumn("hash", F.xxhash64("point"))
    )
    at_home = materialize(_assign_to_nearest_pivot(wanted, pivots).drop("to_pivot"))

    def nearest(found: DataFrame) -> DataFrame:
        return materialize(
            top_n_per_group(
                found, ["point_no"], ["distance", "neighbour_hash"], count, "place"
            )
        )

    first = nearest(
        _search_cells(
            at_home.withColumn("bound", F.lit(_UNBOUNDED_DISTANCE)), members, count
        )
    )
    bounds = first.filter(F.col("place") == count).selectExpr(
        "point_no", "distance AS bound"
    )
    radii = members.groupBy("cell").agg(*named_exprs(radius="max(to_pivot)")).toArrow()
    visits = materialize(
        _explode_candidate_cells(
            at_home.join(bounds, "point_no", "left"), pivots, radii, count
        )
    )
    found = nearest(
        first.drop("place").unionByName(_search_cells(visits, members, count))
    )
    return found.select("point_no", "neighbour_no", "distance")


def _with_point_id(points: DataFrame) -> DataFrame:
    return points.withColumn("point_no", F.monotonically_increasing_id())


def _assign_to_nearest_pivot(points: DataFrame, pivots: Broadcast) -> DataFrame:
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for rows in batches:
            for part, squares in approx_squared_distances(
                as_matrix(rows["point"]), pivots.value
            ):
                about = {
                    "point_no": rows["point_no"][part],
                    "point": rows["point"][part],
                }
                yield about | {
                    "cell": squares.argmin(axis=1),
                    "to_pivot": np.sqrt(squares.min(axis=1)),
                }

    return map_arrow_batches(points, place, f"{_CELL_SCHEMA}, to_pivot double")


def _explode_candidate_cells(
    bounded: DataFrame, pivots: Broadcast, radii: pa.Table, count: int
) -> DataFrame:
    """Each point once for every other cell that may hold something nearer than its ``bound``."""
    radius = np.full(len(pivots.value), -np.inf)
    radius[radii["cell"].to_numpy()] = radii["radius"].to_numpy()

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for rows in batches:
            for part, squares in approx_squared_distances(
                as_matrix(rows["point"]), pivots.value
            ):
                to_pivots = np.sqrt(squares)
                bound = rows["bound"][part].fill_null(_UNBOUNDED_DISTANCE).to_numpy()
                if len(radius) >= count:
                    # The pivots are known points too.
                    bound = np.minimum(
                        bound, np.partition(to_pivots, count - 1, axis=1)[:, count - 1]
                    )
                point, cell = np.nonzero(
                    to_pivots - radius <= bound[:, None] + _DISTANCE_TOLERANCE
                )
                # A cell also lies wholly beyond the plane midway between its pivot and the point's own.
                home = rows["cell"][part].to_numpy()[point]
                apart = np.linalg.norm(pivots.value[cell] - pivots.value[home], axis=1)
                farther = squares[point, cell] - squares[point, home]
                kept = (cell != home) & (
                    farther <= 2 * apart * bound[point] + _DISTANCE_TOLERANCE
                )
                about = {
                    name: rows[name][part].take(point[kept])
                    for name in ("point_no", "point")
                }
                yield about | {"cell": cell[kept], "bound": bound[point[kept]]}

    return map_arrow_batches(bounded, visit, f"{_CELL_SCHEMA}, bound double")


def _search_cells(visits: DataFrame, members: DataFrame, count: int) -> DataFrame:
    """For each visit, the nearest members in each tile of its cell, as far as they are within its ``bound``."""

    def search(askers: pa.Table, tile: pa.Table) -> pa.Table:
        found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        if len(askers) and len(tile):
            points = as_matrix(askers["point"])
            others = as_matrix(tile["point"])
            kept = min(count, len(tile))
            for part, squares in approx_squared_distances(points, others):
                nearest = np.argpartition(squares, kept - 1, axis=1)[:, :kept]
                distances = np.linalg.norm(points[part, None] - others[nearest], axis=2)
                within = (
                    distances
                    <= askers["bound"].to_numpy()[part, None] + _DISTANCE_TOLERANCE
                )
                found.append(
                    (
                        part.start + within.nonzero()[0],
                        nearest[within],
                        distances[within],
                    )
                )
        asker, member, distance = map(np.concatenate, zip(*found))
        neighbours = {
            "neighbour_no": tile["point_no"].take(member),
            "neighbour_hash": tile["hash"].take(member),
        }
        return pa.table(
            {
                "point_no": askers["point_no"].take(asker),
                **neighbours,
                "distance": distance,
            }
        )

    def tiles(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("cell").agg(
            F.ceil(F.count("*") / POINTS_PER_TILE).alias(name)
        )

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        place = (
            f"pmod(xxhash64(point), {own}s) AS {own}",
            f"explode(sequence(0L, {other}s - 1)) AS {other}",
        )
        return rows.join(F.broadcast(layout), "cell").selectExpr(*rows.columns, *place)

    layout = materialize(
        tiles(visits, "visit_tiles").join(tiles(members, "member_tiles"), "cell")
    )
    sides = dealt(visits, "visit_tile", "member_tile"), dealt(
        members, "member_tile", "visit_tile"
    )
    askers, tile = (side.groupBy("cell", "visit_tile", "member_tile") for side in sides)
    schema = (
        "point_no bigint, neighbour_no bigint, neighbour_hash bigint, distance double"
    )
    return askers.cogroup(tile).applyInArrow(search, schema)
