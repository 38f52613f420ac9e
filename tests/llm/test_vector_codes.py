"""Test vector compression against a pure-Python integer implementation of product quantisation."""

import hashlib
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardsieve.llm.queries import compressed_embeddings
from cardsieve.llm.queries_sql import VECTOR_CODES_SQL
from cardsieve.llm.saved_models import load_codebooks, save_codebooks
from cardsieve.llm.vector_codes import (
    compress_vectors,
    max_scaled_component,
    decompress_vectors,
    train_codebooks,
    with_group_error,
)
from tests.comparison import assert_same_rows, run_sql
from tests.llm.samples import sort_tuples, with_conflicting_columns
from tests.rows import make_df, collect_tuples

SCHEMA = "vec_id bigint, embedding array<float>, label int"
INVALID_VECTORS = [
    None,
    [],
    [0.5] * 8,
    [0.5] * 17,
    *[[invalid] + [0.0] * 15 for invalid in (None, math.nan, -math.inf)],
]


def reference_codes(rows):
    """Return the expected output of ``compressed_embeddings`` for valid rows."""
    rows = sorted(rows, key=lambda row: (row[0] is None, row[:2]))
    subvector_dim = len(rows[0][1]) // 8
    codes = [""] * len(rows)
    errors = [0] * len(rows)
    components = []

    def find_nearest_centroid(subvector, centroids):
        return min(
            (sum((x - y) ** 2 for x, y in zip(subvector, centroid)), index)
            for index, centroid in enumerate(centroids)
        )

    for start in range(0, 8 * subvector_dim, subvector_dim):
        subvectors = [
            [math.floor(4096 * x) for x in vector[start : start + subvector_dim]]
            for _, vector, _ in rows
        ]
        centroids = subvectors[:16]
        for _ in range(6):
            assignments = [
                find_nearest_centroid(subvector, centroids)[1]
                for subvector in subvectors
            ]
            clusters = [
                [
                    subvector
                    for subvector, assigned in zip(subvectors, assignments)
                    if assigned == index
                ]
                for index in range(len(centroids))
            ]
            centroids = [
                [sum(xs) // len(xs) for xs in zip(*cluster)] or centroid
                for cluster, centroid in zip(clusters, centroids)
            ]
        components += [x for centroid in centroids for x in centroid]
        for row_index, (error, index) in enumerate(
            find_nearest_centroid(subvector, centroids) for subvector in subvectors
        ):
            codes[row_index], errors[row_index] = (
                f"{codes[row_index]}{index:02x}",
                errors[row_index] + error,
            )

    error_by_label = Counter()
    digest = hashlib.sha256(",".join(map(str, components)).encode()).hexdigest()
    for (*_, label), error in zip(rows, errors):
        error_by_label[label] += error
    return sort_tuples(
        [
            (row[0], code, error, error_by_label[row[2]], digest)
            for row, code, error in zip(rows, codes, errors)
        ]
    )


def random_rows(count, steps):
    """Generate rows with 16-dimensional vectors. A small ``steps`` value produces ties and empty clusters."""
    rng = random.Random(count)
    return [
        (
            rng.choice([None, *range(count)]),
            [rng.randint(-steps, steps) / 8192 for _ in range(16)],
            label,
        )
        for label in rng.choices([1, 1, 2, None], k=count)
    ]


def run_compression_query(spark, rows, data_dir):
    with_conflicting_columns(make_df(spark, rows, SCHEMA)).repartition(3).write.parquet(
        f"{data_dir}/embeddings.parquet"
    )
    return collect_tuples(compressed_embeddings(spark, str(data_dir)))


@pytest.mark.parametrize("count, steps", [(200, 5000), (120, 3), (3, 5000)])
def test_codes_match_reference_with_duplicate_and_invalid_rows(
    spark, tmp_path, monkeypatch, count, steps
):
    monkeypatch.setattr("cardsieve.sources.array_tables.ROWS_PER_BUNDLE", 25)
    rows = random_rows(count, steps)
    rows += rows[:4]
    assert run_compression_query(
        spark, rows + [(-1, vector, 1) for vector in INVALID_VECTORS], tmp_path
    ) == reference_codes(rows)


@pytest.mark.parametrize("vectors", [[], [None, [], [1.0] * 3, [math.nan] * 8]])
def test_returns_no_codes_without_valid_vectors(spark, tmp_path, vectors):
    assert (
        run_compression_query(spark, [(1, vector, 1) for vector in vectors], tmp_path)
        == []
    )


def test_query_matches_reference_on_sample_embeddings(spark, small_data):
    rows = collect_tuples(spark.read.parquet(f"{small_data}/embeddings.parquet"))
    compressed_df = compressed_embeddings(spark, small_data)
    assert collect_tuples(compressed_df) == reference_codes(rows)
    assert_same_rows(compressed_df, run_sql(VECTOR_CODES_SQL, small_data))


def test_saved_codebooks_reconstruct_vectors_with_reported_error(spark, tmp_path):
    rows = [*random_rows(60, 5000), (99, [3e38, -3e38] * 8, 1)]
    vectors_df = with_conflicting_columns(make_df(spark, rows, SCHEMA))
    save_codebooks(
        spark,
        train_codebooks(vectors_df, parts=4, entries=5, rounds=2, scale=256),
        f"{tmp_path}/books.npz",
    )
    codebooks = load_codebooks(spark, f"{tmp_path}/books.npz")
    compressed_df = compress_vectors(vectors_df, codebooks)
    assert set(compressed_df.columns) == set(vectors_df.columns)
    results = collect_tuples(
        decompress_vectors(compressed_df, codebooks), "embedding", "restored", "error"
    )
    for vector, restored, error in results:
        quantised = np.floor(256 * np.array(vector)).clip(
            -max_scaled_component(16), max_scaled_component(16)
        )
        assert ((quantised - 256 * np.array(restored)) ** 2).sum() == error
    assert len(results) == len(rows)
    assert collect_tuples(
        decompress_vectors(make_df(spark, [(None,)], "code binary"), codebooks)
    ) == [(None, None)]


def test_group_error_handles_skew_and_overflow(spark, many_slices, monkeypatch):
    monkeypatch.setattr("cardsieve.operators.skew.MAX_BROADCAST_BYTES", 0)
    errors_df = make_df(
        spark, [(None, 2)] * 20 + [(1, 2**62)] * 2, "label int, error bigint"
    )
    assert (
        collect_tuples(with_group_error(errors_df, F.col("label"), "sum"))
        == [(1, 2**62, None)] * 2 + [(None, 2, 40)] * 20
    )
