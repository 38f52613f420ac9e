"""Tests for replays, permutations and correlations, using dirty synthetic data."""

import hashlib
import math
from itertools import combinations
from statistics import correlation

import pytest
from pyspark.sql import functions as F

from cardsieve.operators.cleaning import clean_transactions, clean_users
from cardsieve.operators.correlation import feature_correlations
from cardsieve.operators.features.catalog import NUMERIC_FEATURES
from cardsieve.operators.features.table import feature_table
from cardsieve.queries.data_folder import DataFolder
from cardsieve.sources.scratch import materialize
from tests.rows import (
    timestamp_at,
    log,
    random_transactions,
    random_users,
    split,
    collect_tuples,
    make_users_df,
)


@pytest.fixture(scope="module")
def labelled(spark, made_up_data):
    return materialize(DataFolder(spark, made_up_data).labelled_features())


@pytest.fixture(scope="module")
def prefixes(spark):
    """Return attempts, profiles and a feature table that treats each prefix of a user's history as a separate user."""
    attempts_df = materialize(
        clean_transactions(log(spark, random_transactions(seed=12, count=330)))
    )
    profiles_df = materialize(clean_users(make_users_df(spark, random_users(seed=12))))
    cutoffs_df = attempts_df.selectExpr(
        "id_user", "tx_seq AS last_line", "timestamp_tr AS last_time"
    ).dropna()
    cutoff_condition = (
        "timestamp_tr < last_time OR (timestamp_tr = last_time AND tx_seq <= last_line)"
    )
    prefix_attempts_df, prefix_profiles_df = (
        materialize(df.withColumn("id_user", F.col("last_line")))
        for df in (
            attempts_df.join(cutoffs_df, "id_user").filter(cutoff_condition),
            profiles_df.join(cutoffs_df, "id_user"),
        )
    )
    return (
        attempts_df,
        profiles_df,
        feature_table(prefix_attempts_df, prefix_profiles_df).toArrow(),
    )


def test_correlations_match_standard_library(labelled, either_path):
    features_df = labelled.withColumns(
        {"amount_min": F.lit(0.1), "amount_max": F.col("amount_max") * 1e200}
    )
    table = labelled.toArrow()
    columns = {
        name: [round(value, 6) for value in table[name].to_pylist()]
        for name in NUMERIC_FEATURES
    }
    actual = {
        (a, b): coefficients
        for a, b, *coefficients in collect_tuples(feature_correlations(features_df))
    }
    assert len(actual) == 1953
    for a, b in combinations(NUMERIC_FEATURES, 2):
        expected = [
            correlation(columns[a], columns[b], method=method)
            for method in ("linear", "ranked")
        ]
        assert actual[a, b] == (
            [None, None]
            if "amount_min" in (a, b)
            else pytest.approx(expected, abs=1e-6)
        ), (a, b)


def test_correlations_are_null_for_empty_input(labelled):
    assert (
        collect_tuples(feature_correlations(labelled.limit(0)), "pearson", "spearman")
        == [(None, None)] * 1953
    )
