"""Import and export models in XGBoost's ``save_model`` JSON format, without depending on XGBoost.

This allows externally trained models to be scored, explained and refitted here, and cardsieve models to be served
without Spark. The two representations differ in three ways:

- XGBoost rounds inputs to float32 before comparing them. Its thresholds are observed values, such as a failure rate
  of 1/3, so comparing in float64 would send many users down the wrong branch. Each imported threshold is therefore
  the smallest float64 that rounds up to XGBoost's threshold.
- XGBoost margins start from a base score, which is added to the first tree on import.
- XGBoost stores the weight of every node, while cardsieve stores the value of every split node. Each can be derived
  from the other, since a split node's value is the weighted mean of its two children.
"""

import json
import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cardsieve.functions.numbers import UNDEFINED
from cardsieve.operators.model import COLUMNS_SCHEMA, TREES_SCHEMA, FraudModel
from cardsieve.sources.layouts import MalformedInputError
from cardsieve.sources.sinks import write_json

BOOSTER_DIR = "booster"

# Every scoring task holds the entire model in memory. 900 trees of depth 5 take about 3 MB.
MAX_FILE_BYTES = 128 * 1024 * 1024

# File format constants: the version, and the sentinels for a leaf's children and the root's parent.
_XGBOOST_VERSION = [2, 0, 0]
_NO_CHILD = -1
_NO_PARENT = 2**31 - 1

_FLOAT32_MAX = float(np.finfo(np.float32).max)
_MIN_WEIGHT_FRACTION = 1e-6


def read_booster(
    spark: SparkSession, path: str, input_names: Sequence[str] | None = None
) -> FraudModel:
    """Load an XGBoost JSON file, or a directory containing only that file, as a single-fold model.

    ``input_names`` lists the feature names in order, for files that do not include them. If the model used early
    stopping, only trees up to the best iteration are loaded. Only numeric splits and the ``binary:logistic``
    objective are supported. Default directions are ignored because cardsieve inputs are never missing.
    """
    files_df = spark.read.format("binaryFile").load(path)
    file_sizes = [row.length for row in files_df.select("length").take(2)]
    if len(file_sizes) != 1 or file_sizes[0] > MAX_FILE_BYTES:
        raise MalformedInputError(
            f"{path} must be one model file of at most {MAX_FILE_BYTES} bytes"
        )
    content = files_df.first().content
    try:
        names, trees = _import_learner(json.loads(content)["learner"], input_names)
    except (LookupError, TypeError, ValueError) as error:
        raise MalformedInputError(
            f"{path} cannot be read as an XGBoost JSON model: {error}"
        ) from error
    column_rows = [
        {"column_name": name, "column_pos": position}
        for position, name in enumerate(names)
    ]
    tree_rows = [
        {"tree_id": i, "fold": 1, "round_no": i, "nodes": nodes}
        for i, nodes in enumerate(trees, 1)
    ]
    return FraudModel(
        _create_dataframe(spark, column_rows, COLUMNS_SCHEMA),
        _create_dataframe(spark, tree_rows, TREES_SCHEMA),
        service_fold=1,
    )


def write_booster(model: FraudModel, out_dir: str) -> str:
    """Export the serving fold as a single file in the ``booster`` subdirectory and return that directory's path.

    The file lists only the features used in splits, regardless of vocabulary size. Missing values follow the same
    branch as ``UNDEFINED``. Numbers are rounded to float32, so a user just below a threshold may switch branches;
    use ``scoring.compare_scores`` to check for this.
    """
    names = model.service_forest.inputs
    feature_indices = {name: index for index, name in enumerate(names)}
    trees = model.in_service().trees.toArrow().sort_by("round_no")["nodes"].to_pylist()
    ensemble = {
        "gbtree_model_param": {"num_parallel_tree": "1", "num_trees": str(len(trees))},
        "iteration_indptr": list(range(len(trees) + 1)),
        "tree_info": [0] * len(trees),
        "trees": [
            {"id": tree_id} | _export_tree(nodes, feature_indices)
            for tree_id, nodes in enumerate(trees)
        ],
    }
    model_params = {
        "base_score": "5E-1",
        "num_class": "0",
        "num_feature": str(len(names)),
        "num_target": "1",
    }
    learner = {
        "attributes": {},
        "feature_names": names,
        "feature_types": ["float"] * len(names),
        "gradient_booster": {"name": "gbtree", "model": ensemble},
        "learner_model_param": model_params,
        "objective": {
            "name": "binary:logistic",
            "reg_loss_param": {"scale_pos_weight": "1"},
        },
    }
    write_json(
        model.trees.sparkSession,
        {"learner": learner, "version": _XGBOOST_VERSION},
        out_dir,
        BOOSTER_DIR,
    )
    return f"{out_dir}/{BOOSTER_DIR}"


def to_float64_threshold(threshold: float) -> float:
    """Return the smallest float64 that is at least ``threshold`` when both are rounded to float32."""
    threshold_f32 = np.float32(_round_to_float32(threshold))
    with np.errstate(over="ignore"):
        midpoint = (
            float(np.nextafter(threshold_f32, np.float32("-inf")))
            + float(threshold_f32)
        ) / 2
    return (
        midpoint
        if np.float32(midpoint) == threshold_f32
        else math.nextafter(midpoint, math.inf)
    )


def _import_learner(
    learner: dict, input_names: Sequence[str] | None
) -> tuple[list[str], list[list[dict]]]:
    booster = learner["gradient_booster"]
    model_params = learner["learner_model_param"]
    model_type = (
        booster["name"],
        learner["objective"]["name"],
        model_params.get("num_target", "1"),
    )
    if model_type != ("gbtree", "binary:logistic", "1"):
        raise ValueError("only gbtree with one binary:logistic target can be scored")
    names = list(input_names or learner.get("feature_names", []))
    if not len(set(names)) == len(names) == int(model_params["num_feature"]):
        raise ValueError(
            f"it needs {model_params['num_feature']} different input names, and has {len(set(names))}"
        )

    xgb_trees = booster["model"]["trees"]
    if best_iteration := learner.get("attributes", {}).get("best_iteration"):
        trees_per_round = int(
            booster["model"]["gbtree_model_param"].get("num_parallel_tree", 1)
        )
        xgb_trees = xgb_trees[: (int(best_iteration) + 1) * trees_per_round]
    trees = [_import_tree(tree, names) for tree in xgb_trees] or [[{"node_value": 0.0}]]

    # Newer XGBoost versions wrap the base score in brackets.
    base_score = _round_to_float32(float(model_params["base_score"].strip("[]")))
    if not 0 < base_score < 1:
        raise ValueError("its base score is no probability")
    for node in trees[0]:
        node["node_value"] += math.log(base_score / (1 - base_score))
    return names, trees


def _import_tree(tree: dict, names: Sequence[str]) -> list[dict]:
    if any(tree.get("split_type", [])):
        raise ValueError("it splits on sets of categories")
    children = [
        () if pair[0] == _NO_CHILD else pair
        for pair in zip(tree["left_children"], tree["right_children"])
    ]
    new_ids = _renumber_level_order(children)
    nodes = {}
    for node_id in reversed(new_ids):
        if not children[node_id]:
            nodes[node_id] = {
                "node_value": _round_to_float32(tree["split_conditions"][node_id])
            }
            continue
        left, right = children[node_id]
        total_weight = tree["sum_hessian"][left] + tree["sum_hessian"][right]
        left_fraction = (
            tree["sum_hessian"][left] / total_weight if total_weight else 0.5
        )
        nodes[node_id] = {
            "feature": names[tree["split_indices"][node_id]],
            "threshold": to_float64_threshold(tree["split_conditions"][node_id]),
            "left_child": new_ids[left],
            "right_child": new_ids[right],
            "gain": _round_to_float32(tree["loss_changes"][node_id]),
            "node_value": left_fraction * nodes[left]["node_value"]
            + (1 - left_fraction) * nodes[right]["node_value"],
        }
    return [nodes[node_id] for node_id in new_ids]


def _export_tree(nodes: Sequence[dict], feature_indices: dict[str, int]) -> dict:
    """Convert a tree to XGBoost's format of one list per node attribute. Weights are fractions of the root weight."""
    children = [
        () if node["feature"] is None else (node["left_child"], node["right_child"])
        for node in nodes
    ]
    new_ids = _renumber_level_order(children)
    parents = {0: _NO_PARENT}
    weights = {0: 1.0}
    rows = []
    for old_id, new_id in new_ids.items():
        node = nodes[old_id]
        value = _round_to_float32(node["node_value"])
        row = {
            "parents": parents[old_id],
            "sum_hessian": _round_to_float32(weights[old_id]),
            "base_weights": value,
            "split_type": 0,
        }
        if children[old_id]:
            left, right = children[old_id]
            left_fraction = _left_weight_fraction(
                node["node_value"],
                nodes[left]["node_value"],
                nodes[right]["node_value"],
            )
            parents |= {left: new_id, right: new_id}
            weights |= {
                left: weights[old_id] * left_fraction,
                right: weights[old_id] * (1 - left_fraction),
            }
            row |= {"left_children": new_ids[left], "right_children": new_ids[right]}
            row |= {
                "split_indices": feature_indices[node["feature"]],
                "split_conditions": _round_to_float32(node["threshold"]),
            }
            row |= {
                "loss_changes": _round_to_float32(node["gain"]),
                "default_left": int(UNDEFINED < node["threshold"]),
            }
        else:
            row |= {"left_children": _NO_CHILD, "right_children": _NO_CHILD}
            row |= {
                "split_indices": 0,
                "split_conditions": value,
                "loss_changes": 0.0,
                "default_left": 0,
            }
        rows.append(row)
    tree_params = {
        "num_deleted": 0,
        "num_feature": len(feature_indices),
        "num_nodes": len(rows),
        "size_leaf_vector": 1,
    }
    return {
        **{name: [row[name] for row in rows] for name in rows[0]},
        **{
            name: []
            for name in (
                "categories",
                "categories_nodes",
                "categories_segments",
                "categories_sizes",
            )
        },
        "tree_param": {name: str(size) for name, size in tree_params.items()},
    }


def _renumber_level_order(children: Sequence[Sequence[int]]) -> dict[int, int]:
    """Map nodes reachable from the root to level-order IDs. Pruned nodes are omitted and siblings are consecutive."""
    level_order = [0]
    for node_id in level_order:
        level_order += children[node_id]
        if len(level_order) > len(children):
            raise ValueError("a tree leads in a circle")
    return {node_id: new_id for new_id, node_id in enumerate(level_order)}


def _left_weight_fraction(value: float, left: float, right: float) -> float:
    """Return the left child's weight fraction such that ``value`` is the weighted mean of ``left`` and ``right``."""
    return (
        min(
            max((right - value) / (right - left), _MIN_WEIGHT_FRACTION),
            1 - _MIN_WEIGHT_FRACTION,
        )
        if left != right
        else 0.5
    )


def _round_to_float32(number: float) -> float:
    return float(np.float32(min(max(number, -_FLOAT32_MAX), _FLOAT32_MAX)))


def _create_dataframe(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    spark_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(spark_schema)), spark_schema
    )
