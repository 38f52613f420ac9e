"""A fraud model represented as two DataFrames: its feature columns and its trees."""

import json
import logging
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.operators.features.catalog import BASE_INPUTS
from cardsieve.operators.folds import NUM_FOLDS
from cardsieve.operators.forest import Forest

COLUMNS_SCHEMA = "column_name string, column_pos bigint"

# The first node is the root. Values below a split's threshold go to the left child; a leaf has only
# a node_value, in log-odds. Children are zero-based indices into the nodes array.
TREES_SCHEMA = (
    "tree_id bigint, fold int, round_no int, nodes array<struct<"
    "feature: string, threshold: double, left_child: int, right_child: int, gain: double, node_value: double>>"
)

# Capped because the trees are sent to every task. Five full-length folds have 4,500 trees.
MAX_TREES = 50_000

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FraudModel:
    """The trees of one or more folds and their training settings. Only ``service_fold`` is used for serving."""

    columns: DataFrame
    trees: DataFrame
    service_fold: int = NUM_FOLDS
    tuned_threshold: float | None = None
    settings: Mapping[str, float] = field(default_factory=dict)

    def in_service(self) -> "FraudModel":
        """Return a copy of the model with only the serving fold's trees."""
        return replace(self, trees=self.trees.filter(f"fold = {self.service_fold}"))

    @cached_property
    def service_forest(self) -> Forest:
        forest = self.in_service().forest
        if not forest.folds and not self.trees.isEmpty():
            raise ValueError(
                f"The model has trees, but none of fold {self.service_fold}, which is in service"
            )
        return forest

    @cached_property
    def forest(self) -> Forest:
        """Collect all trees to the driver, validating the tree count and that ``columns`` lists every split feature."""
        trees = self.trees.limit(MAX_TREES + 1).toArrow()
        if len(trees) > MAX_TREES:
            raise ValueError(f"The model has more than {MAX_TREES} trees")
        if not len(trees):
            log.warning("The model has no trees, so every user scores 0.5")
        forest = Forest(trees.to_pylist(), BASE_INPUTS)
        split_features = F.from_json(F.lit(json.dumps(forest.inputs)), "array<string>")
        matched_columns = self.columns.filter(
            F.array_contains(split_features, F.col("column_name"))
        ).toArrow()
        missing_features = set(forest.inputs) - set(
            matched_columns["column_name"].to_pylist()
        )
        if missing_features:
            raise ValueError(
                f"The trees split on inputs that the model's column list lacks: {sorted(missing_features)}"
            )
        return forest
