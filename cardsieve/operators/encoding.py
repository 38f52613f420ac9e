"""Encode feature rows as model inputs: numeric features pass through and categorical features are one-hot encoded.

Indicator names contain arbitrary text and their number grows with the data, so they are stored as rows of a
vocabulary table rather than as columns.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.sql import array_sql, string_array_sql, named_exprs
from cardsieve.functions.text import MISSING
from cardsieve.operators.features.catalog import (
    BASE_INPUTS,
    CATEGORICAL_FEATURES,
    unpivot_categorical_features,
    unpivot_features,
)
from cardsieve.operators.features.measures import finite_or_sentinel
from cardsieve.operators.ordering import with_row_number
from cardsieve.operators.skew import join_long_tail
from cardsieve.sources.scratch import materialize


def indicator_name(feature: str) -> str:
    """Return SQL for the one-hot indicator name that corresponds to a categorical feature's value."""
    return f"concat('{feature}_', coalesce({feature}, '{MISSING}'))"


def base_inputs_sql() -> str:
    """Return SQL for the array of a user's base inputs."""
    return array_sql(f"double({name})" for name in BASE_INPUTS)


def impute_features(features: DataFrame) -> DataFrame:
    """Impute feature rows from any source: -1 for null, unparseable or non-finite numbers, ``missing`` for null categories."""
    imputed_columns = {
        name: F.expr(finite_or_sentinel(f"try_cast({name} AS double)"))
        for name in BASE_INPUTS
    }
    return features.withColumns(imputed_columns).fillna(
        MISSING, list(CATEGORICAL_FEATURES)
    )


def build_vocabulary(labelled_df: DataFrame) -> DataFrame:
    """Build the ordered table of model inputs: ``column_pos``, ``column_name``, ``feature``, ``category`` and ``users``.

    The base inputs come first, followed by every observed category with its user count. No minimum
    frequency is applied.
    """
    base_inputs = labelled_df.sparkSession.sql(
        f"SELECT posexplode({string_array_sql(BASE_INPUTS)}) AS (column_pos, feature)"
    )
    category_counts = (
        unpivot_categorical_features(labelled_df)
        .groupBy("feature", "category")
        .agg(F.count("*").alias("users"))
    )
    order_by = [
        F.expr(f"array_position({string_array_sql(CATEGORICAL_FEATURES)}, feature)"),
        "category",
    ]
    indicators = with_row_number(category_counts, "place", order_by).selectExpr(
        f"{len(BASE_INPUTS)} + place - 1 AS column_pos", "feature", "category", "users"
    )
    return base_inputs.unionByName(indicators, allowMissingColumns=True).selectExpr(
        "column_pos",
        "concat_ws('_', feature, category) AS column_name",
        "feature",
        "category",
        "users",
    )


def input_cells(
    features: DataFrame, vocabulary: DataFrame, keys: Sequence[str] = ("id_user",)
) -> DataFrame:
    """Return the model's input matrix in sparse coordinate format, indexed by the vocabulary.

    Absent entries are 0. Out-of-vocabulary values are dropped, so the data being scored can never
    change the column layout.
    """
    entries = unpivot_features(features, keys).selectExpr(
        *keys,
        "concat_ws('_', feature, category) AS column_name",
        "coalesce(feature_value, 1D) AS input_value",
    )
    indexed_df = join_long_tail(
        entries, vocabulary.select("column_name", "column_pos"), "column_name"
    )
    return indexed_df.select(*keys, "column_pos", "column_name", "input_value")


def input_vectors(
    features: DataFrame, vocabulary: DataFrame, carry: Sequence[str] = ()
) -> DataFrame:
    """Return each user's sparse vector (``positions`` and ``input_values``), indexed by ``build_vocabulary`` output.

    The vector holds all base inputs and the active indicators. Positions are looked up with a join, so the vocabulary
    can be any size, and out-of-vocabulary categories set no indicator. Only the indicator names go through that join.
    """
    indicator_names = features.selectExpr(
        "id_user",
        f"explode({array_sql(map(indicator_name, CATEGORICAL_FEATURES))}) AS column_name",
    )
    indexed_df = join_long_tail(
        indicator_names,
        vocabulary.select("column_name", "column_pos"),
        "column_name",
        "left",
    )
    indicator_positions = indexed_df.groupBy("id_user").agg(
        *named_exprs(_set="sort_array(collect_list(column_pos))")
    )
    base_inputs = features.selectExpr(
        "id_user", *carry, f"{base_inputs_sql()} AS _numbers"
    )
    # Force a sort-merge join: Spark underestimates a narrow projection of a wide stored table and would broadcast one row per user.
    return base_inputs.join(indicator_positions.hint("merge"), "id_user").selectExpr(
        "id_user",
        *carry,
        f"concat(sequence(0L, {len(BASE_INPUTS) - 1}L), _set) AS positions",
        "concat(_numbers, array_repeat(1D, size(_set))) AS input_values",
    )


def unseen_categories(features: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return the out-of-vocabulary categories with their user count and share of all users."""
    category_counts = materialize(
        unpivot_categorical_features(features)
        .groupBy("feature", "category")
        .agg(F.count("*").alias("users"))
    )
    total_users = category_counts.agg(
        F.sum("users") / len(CATEGORICAL_FEATURES)
    ).scalar()
    join_condition = F.expr("concat_ws('_', feature, category) = column_name")
    unseen_df = category_counts.join(
        vocabulary.select("column_name"), join_condition, "left_anti"
    )
    return unseen_df.withColumn("user_share", F.col("users") / total_users)
