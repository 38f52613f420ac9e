from collections import Counter

import pytest
from pyspark.sql import functions as F

from cardsieve.operators.encoding import (
    input_cells,
    build_vocabulary,
    unseen_categories,
)
from cardsieve.operators.features.catalog import BASE_INPUTS
from cardsieve.operators.features.table import user_features
from cardsieve.operators.folds import fold_class_weights, assign_stratified_folds
from cardsieve.operators.model import COLUMNS_SCHEMA
from cardsieve.sources.scratch import materialize
from tests.rows import make_df, log, collect_tuples, make_users_df


@pytest.fixture(scope="module")
def features(spark):
    genders = {1: "z", 2: "é", 3: " ", 4: "a.b, c", 5: "z"}
    users_df = make_users_df(
        spark,
        [{"id_user": user_id, "gender": gender} for user_id, gender in genders.items()],
    )
    return materialize(
        user_features(
            log(spark, [{"id_user": user_id} for user_id in genders]), users_df
        )
    )


def labels(spark, num_negatives, num_positives):
    return spark.range(num_negatives + num_positives).selectExpr(
        "id AS id_user", f"int(id >= {num_negatives}) AS is_fraud"
    )


def test_vocabulary_lists_base_inputs_then_categories_by_code_point(
    features, many_slices
):
    vocabulary_rows = collect_tuples(
        build_vocabulary(features), "column_pos", "column_name"
    )
    names = [name for _, name in vocabulary_rows]
    assert [position for position, _ in vocabulary_rows] == list(
        range(len(vocabulary_rows))
    )
    assert names[:65] == [*BASE_INPUTS, "top_error_group_none"]
    assert names[-6:-2] == ["gender_", "gender_a.b, c", "gender_z", "gender_é"]
    assert names[-2:] == ["reg_country_missing", "email_domain_missing"]


def test_encoding_uses_fixed_vocabulary_and_reports_unseen_categories(spark, features):
    vocabulary_df = make_df(
        spark,
        [("retired_input", 0), ("gender_z", 1), ("amount_std", 2)],
        COLUMNS_SCHEMA,
    )
    assert collect_tuples(
        input_cells(features.filter("id_user <= 2"), vocabulary_df)
    ) == [
        (1, 1, "gender_z", 1.0),
        (1, 2, "amount_std", -1.0),
        (2, 2, "amount_std", -1.0),
    ]
    assert collect_tuples(
        unseen_categories(features, vocabulary_df).filter("feature = 'gender'")
    ) == [("gender", category, 1, 0.2) for category in ("", "a.b, c", "é")]


def test_folds_are_balanced_within_each_label(spark, many_slices):
    sizes = Counter(
        collect_tuples(
            assign_stratified_folds(labels(spark, 203, 11)), "is_fraud", "fold"
        )
    )
    assert sorted(sizes[0, fold] for fold in range(1, 6)) == [40, 40, 41, 41, 41]
    assert sorted(sizes[1, fold] for fold in range(1, 6)) == [2, 2, 2, 2, 3]


def test_folds_depend_on_seed_not_row_order(spark):
    users_df = labels(spark, 90, 10)
    folds = collect_tuples(assign_stratified_folds(users_df), "id_user", "fold")
    assert (
        collect_tuples(
            assign_stratified_folds(users_df.orderBy(F.desc("id_user")).repartition(3)),
            "id_user",
            "fold",
        )
        == folds
    )
    assert (
        collect_tuples(assign_stratified_folds(users_df, seed=43), "id_user", "fold")
        != folds
    )
    folds_in_id_order = [fold for _, fold in folds[:90]]
    assert folds_in_id_order != sorted(folds_in_id_order)
    assert folds_in_id_order[5:] != folds_in_id_order[:-5]


def test_class_weights_exclude_held_out_fold(spark):
    folds_df = make_df(spark, [(0, 1)] * 8 + [(1, 2)] * 2, "is_fraud int, fold int")
    assert collect_tuples(fold_class_weights(folds_df))[:3] == [
        (1, 2, 8, 2, 0, 0.0),
        (2, 2, 8, 0, 8, 8.0),
        (3, 2, 8, 2, 8, 4.0),
    ]
    assert collect_tuples(fold_class_weights(folds_df.limit(0))) == [
        (fold, 0, 0, 0, 0, 0.0) for fold in range(1, 6)
    ]
