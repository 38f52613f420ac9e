"""Exact Pearson and Spearman correlations between numeric features, used to identify redundant ones."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.sql import array_sql, string_array_sql, named_exprs
from cardsieve.operators.features.catalog import NUMERIC_FEATURES
from cardsieve.operators.ordering import with_cumulative_sums
from cardsieve.operators.profiling import round_sql
from cardsieve.operators.skew import size_aware_join
from cardsieve.sources.scratch import materialize

_NUM_FEATURES = len(NUMERIC_FEATURES)


def feature_correlations(features: DataFrame) -> DataFrame:
    """Compute ``pearson`` and ``spearman`` for every pair of numeric features; null if either is constant.

    Ranks are derived from cumulative counts over each feature's distinct values. Each task then sums the
    products of its centred values and ranks, so it emits one row per pair regardless of the number of users.
    """
    values_sql = array_sql(round_sql(f"double({name})") for name in NUMERIC_FEATURES)
    values_df = materialize(features.selectExpr("id_user", f"{values_sql} AS values"))
    exploded_df = values_df.selectExpr("id_user", "posexplode(values) AS (slot, value)")
    value_counts = materialize(
        exploded_df.groupBy("slot", "value").agg(*named_exprs(n="count(*)"))
    )
    value_ranks = materialize(
        with_cumulative_sums(value_counts, ["n"], ["value"], keys=["slot"]).selectExpr(
            "struct(slot, value) AS cell",
            "(n_so_far - n / 2) / n_in_all - 0.5D AS rank",
        )
    )
    ranked_df = size_aware_join(
        exploded_df.selectExpr("id_user", "struct(slot, value) AS cell"),
        value_ranks,
        "cell",
        spread="id_user",
    )
    user_vectors = ranked_df.groupBy("id_user").agg(
        *named_exprs(
            cells="sort_array(collect_list(struct(cell.slot, cell.value, rank)))"
        )
    )

    partial_sums = _partial_product_sums(
        user_vectors.select("cells.value", "cells.rank"),
        *_scales_and_means(value_counts),
    )
    all_pairs = features.sparkSession.range(_NUM_FEATURES**2).select(
        *named_exprs(a=f"id DIV {_NUM_FEATURES}", b=f"id % {_NUM_FEATURES}")
    )
    correlation_template = (
        "try_divide(sum({0}[0]), sqrt(sum({0}[1])) * sqrt(sum({0}[2])))"
    )
    return (
        partial_sums.unionByName(all_pairs.filter("a < b"), allowMissingColumns=True)
        .groupBy(
            *[
                F.expr(
                    f"{string_array_sql(NUMERIC_FEATURES)}[{side}] AS feature_{side}"
                )
                for side in "ab"
            ]
        )
        .agg(
            *named_exprs(
                pearson=correlation_template.format("value"),
                spearman=correlation_template.format("rank"),
            )
        )
    )


def _scales_and_means(value_counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return each feature's scale factor and mean. Scaling prevents overflow when squaring; constant features get 0."""
    scales, means = np.zeros((2, _NUM_FEATURES))
    agg_exprs = named_exprs(
        scale="if(count(*) > 1, 1 / max(abs(value)), 0D)",
        mean="sum(n * value) / sum(n)",
    )
    for feature_idx, scale, mean in (
        value_counts.groupBy("slot").agg(*agg_exprs).collect()
    ):
        scales[feature_idx], means[feature_idx] = scale, (
            mean if np.isfinite(mean) else 0
        )
    return scales, means


def _partial_product_sums(
    user_vectors: DataFrame, scales: np.ndarray, means: np.ndarray
) -> DataFrame:
    """Sum ``a * b``, ``a * a`` and ``b * b`` per partition and feature pair ``a < b``, for both ``value`` and ``rank``."""
    num_features = _NUM_FEATURES

    def sum_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gram_matrices = {
            name: np.zeros((num_features, num_features)) for name in ("value", "rank")
        }
        for batch in batches:
            values, ranks = (
                batch[name].flatten().to_numpy().reshape(-1, num_features)
                for name in gram_matrices
            )
            for gram, centred in zip(
                gram_matrices.values(), (values * scales - means * scales, ranks)
            ):
                gram += centred.T @ centred
        a, b = np.triu_indices(num_features, 1)
        sums = {
            name: list(np.column_stack([gram[a, b], gram[a, a], gram[b, b]]))
            for name, gram in gram_matrices.items()
        }
        yield pa.record_batch(
            {"a": a.astype(np.int32), "b": b.astype(np.int32), **sums}
        )

    return user_vectors.mapInArrow(
        sum_products, "a int, b int, value array<double>, rank array<double>"
    )
