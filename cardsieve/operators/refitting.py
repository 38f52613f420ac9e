"""Refit a model's node values on current labelled users while keeping its tree structure fixed."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cardsieve.operators.folds import positive_weight
from cardsieve.operators.model import FraudModel
from cardsieve.operators.scoring import model_inputs
from cardsieve.operators.tree_growth import BoosterSettings, compute_grad_hess
from cardsieve.sources.array_tables import ArrayTable, ArrayBundle, small_batches

# Number of trees between margin checkpoints. In between, tasks recompute margins from the pending leaf values.
TREES_PER_MARGINS = 32


def refit_model(
    labelled: DataFrame,
    model: FraudModel,
    settings: BoosterSettings = BoosterSettings(),
) -> tuple[FraudModel, DataFrame]:
    """Refit the serving fold's node values. Return the model and ``users`` counts by ``round_no`` and ``node_pos``.

    Each node gets the class-weighted Newton step used in training, computed from all labelled users who reach it,
    given the refitted earlier trees. Leaf indices are computed once; each tree then costs one pass over the stored
    indices, which returns a few sums per task. Any tuned threshold is cleared, since it was tuned on the old scores.
    """
    spark = labelled.sparkSession
    forest = model.service_forest
    tree_table = model.in_service().trees.toArrow().sort_by("round_no")
    trees = tree_table.to_pylist()
    leaf_dtype = np.min_scalar_type(
        max((len(tree["nodes"]) for tree in trees), default=0)
    )

    def assign_leaves(batch: pa.RecordBatch) -> pa.RecordBatch:
        leaves = np.hstack(
            [
                forest.leaves(block)
                for _, block in forest.blocks(batch["numbers"], batch["indicators"])
            ]
        )
        leaf_lists = pa.ListArray.from_arrays(
            np.arange(len(batch) + 1) * len(leaves), leaves.T.ravel().astype(leaf_dtype)
        )
        return pa.record_batch({"leaves": leaf_lists, "is_fraud": batch["is_fraud"]})

    def to_tree_major_bundle(batch: pa.RecordBatch) -> ArrayBundle:
        leaves = np.ascontiguousarray(
            batch["leaves"].flatten().to_numpy().reshape(len(batch), -1).T
        )
        return {
            "leaves": leaves,
            "labels": batch["is_fraud"].to_numpy(),
            "margins": np.zeros(len(batch)),
        }

    def count_labels(bundles: Iterator[ArrayBundle]) -> Iterator[dict]:
        return (
            {"label": [0, 1], "users": np.bincount(bundle["labels"], minlength=2)}
            for bundle in bundles
        )

    inputs = labelled.filter("is_fraud IN (0, 1)").select(
        "is_fraud", *model_inputs(labelled)
    )
    with small_batches(spark):
        stored = ArrayTable.of(inputs, to_tree_major_bundle, condense=assign_leaves)
        label_counts = dict(
            stored.scan(count_labels, "label int, users bigint")
            .groupBy("label")
            .sum("users")
            .collect()
        )
        weight, pending_values, node_counts = (
            positive_weight(label_counts.get(0, 0), label_counts.get(1, 0)),
            [],
            [],
        )
        for tree in trees:
            if len(pending_values) == TREES_PER_MARGINS:
                stored, pending_values = (
                    _materialize_margins(stored, pending_values),
                    [],
                )
            leaf_sums = _leaf_sums(stored, pending_values, weight, tree["nodes"])
            user_counts, gradients, hessians = _accumulate_subtree_sums(
                tree["nodes"], leaf_sums
            )
            pending_values.append(settings.node_values(gradients + 1j * hessians))
            node_counts.append(user_counts.astype(np.int64))
            for node, value in zip(tree["nodes"], pending_values[-1]):
                node["node_value"] = value
    stored.discard()

    model_settings = {
        **model.settings,
        "positive_weight": weight,
        "training_users": sum(label_counts.values()),
    }
    refitted_trees = spark.createDataFrame(
        pa.Table.from_pylist(trees, tree_table.schema)
    )
    counts = pa.table(
        {
            "round_no": tree_table["round_no"],
            "reached": pa.array(node_counts, pa.list_(pa.int64())),
        }
    )
    return (
        replace(
            model, trees=refitted_trees, tuned_threshold=None, settings=model_settings
        ),
        spark.createDataFrame(counts).selectExpr(
            "round_no", "posexplode(reached) AS (node_pos, users)"
        ),
    )


def _make_margin_updater(
    latest: Sequence[np.ndarray],
) -> Callable[[ArrayBundle], ArrayBundle]:
    """Return a task function that adds the latest trees' values to a bundle's margins and drops their leaf indices."""

    def update_margins(bundle: ArrayBundle) -> ArrayBundle:
        margins = sum(
            (values[leaves] for values, leaves in zip(latest, bundle["leaves"])),
            bundle["margins"],
        )
        return bundle | {"margins": margins, "leaves": bundle["leaves"][len(latest) :]}

    return update_margins


def _materialize_margins(
    stored: ArrayTable, latest: Sequence[np.ndarray]
) -> ArrayTable:
    updated = stored.changed(_make_margin_updater(latest))
    stored.discard()
    return updated


def _leaf_sums(
    stored: ArrayTable,
    latest: Sequence[np.ndarray],
    weight: float,
    nodes: Sequence[dict],
) -> np.ndarray:
    """Return the user count, gradient sum and Hessian sum for each leaf of the next tree."""
    update_margins = _make_margin_updater(latest)
    num_nodes = len(nodes)

    def sum_partition(bundles: Iterator[ArrayBundle]) -> Iterator[dict]:
        sums = np.zeros((3, num_nodes))
        for bundle in map(update_margins, bundles):
            grad_hess = compute_grad_hess(bundle["margins"], bundle["labels"], weight)
            sums += [
                np.bincount(bundle["leaves"][0], terms, num_nodes)
                for terms in (None, grad_hess.real, grad_hess.imag)
            ]
        yield {"sums": [sums.tobytes()]}

    partial_sums = stored.scan(sum_partition, "sums binary").collect()
    return sum(
        (np.frombuffer(row.sums).reshape(3, num_nodes) for row in partial_sums),
        np.zeros((3, num_nodes)),
    )


def _accumulate_subtree_sums(
    nodes: Sequence[dict], sums: np.ndarray, position: int = 0
) -> np.ndarray:
    if nodes[position]["feature"] is not None:
        for child in (nodes[position]["left_child"], nodes[position]["right_child"]):
            sums[:, position] += _accumulate_subtree_sums(nodes, sums, child)[:, child]
    return sums
