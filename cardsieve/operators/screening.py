"""Derive human-readable screening rules from the leaves of one shallow tree, trained on all users and inputs."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.sql import array_sql, named_exprs
from cardsieve.operators.boosting import BoosterSettings, Progress, SharedPasses
from cardsieve.operators.encoding import indicator_name, impute_features
from cardsieve.operators.features.catalog import BASE_INPUTS, CATEGORICAL_FEATURES
from cardsieve.operators.training_matrix import TrainingMatrix


def fit_screening_rules(labelled: DataFrame, max_conditions: int = 3) -> DataFrame:
    """Return one row per ``rule``, with its ``users``, ``frauds`` and ``fraud_rate``.

    A rule has at most ``max_conditions`` conditions, and every labelled user matches exactly one rule.
    Training takes one pass over the users per tree level.
    """
    settings = BoosterSettings(
        rounds=1, max_depth=max_conditions, row_sample=1, column_sample=1
    )
    matrix = TrainingMatrix(labelled, settings)
    trees_by_fit = {matrix.fit(settings): []}
    SharedPasses(matrix, trees_by_fit).finish(Progress(matrix, None))
    nodes = matrix.model(trees_by_fit, {}).trees.first().nodes
    indicators = F.expr(array_sql(map(indicator_name, CATEGORICAL_FEATURES)))

    def build_rule(position: int, path: list[str]) -> Column:
        node = nodes[position]
        if node.feature is None:
            return F.lit(" AND ".join(path) or "true")
        if node.feature in BASE_INPUTS:
            goes_right = F.col(node.feature) >= node.threshold
            display_threshold = np.float32(np.nextafter(node.threshold, np.inf)) + 0
            left, right = (
                f"{node.feature} {op} {display_threshold:.6f}" for op in ("<", ">=")
            )
        else:
            goes_right = F.array_contains(indicators, node.feature)
            left = f"NOT {node.feature}"
            right = node.feature
        return F.when(
            goes_right, build_rule(node.right_child, [*path, right])
        ).otherwise(build_rule(node.left_child, [*path, left]))

    users_by_rule = impute_features(labelled.filter("is_fraud IN (0, 1)")).groupBy(
        build_rule(0, []).alias("rule")
    )
    return users_by_rule.agg(
        *named_exprs(
            users="count(*)", frauds="sum(is_fraud)", fraud_rate="avg(is_fraud)"
        )
    )
