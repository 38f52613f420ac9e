"""Apply a model to feature rows. Scoring is a map over Arrow batches and needs no shuffle.

Inputs are matched to the model by name: an unseen category sets no indicator, a missing input
defaults to 0, and a null or infinite value is imputed as -1.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.numbers import apply_threshold
from cardsieve.functions.sql import array_sql, named_exprs
from cardsieve.operators.encoding import indicator_name
from cardsieve.operators.features.catalog import (
    BASE_INPUTS,
    CATEGORICAL_FEATURES,
    FEATURES,
)
from cardsieve.operators.forest import Forest
from cardsieve.operators.model import FraudModel

# Users with a fraud probability at or above this threshold are flagged.
FLAG_THRESHOLD = 0.9

# Probabilities are clipped this far from 0 and 1 so that log loss stays finite.
_LOG_LOSS_CLIP = 1e-15


def score_users(features: DataFrame, model: FraudModel) -> DataFrame:
    """Add ``margin`` (log-odds) and ``fraud_proba`` using the serving fold."""
    margin = F.coalesce(
        F.get(_fold_margins(features, model.service_forest), 0), F.lit(0.0)
    )
    return features.withColumn("margin", margin).withColumn(
        "fraud_proba", _sigmoid(F.col("margin"))
    )


def predict(
    features: DataFrame, model: FraudModel, threshold: float = FLAG_THRESHOLD
) -> DataFrame:
    """Add ``fraud_proba`` and the 0/1 prediction ``is_fraud``."""
    scored = score_users(features, model).drop("margin")
    return scored.withColumn(
        "is_fraud", apply_threshold(F.col("fraud_proba"), threshold)
    )


def flagged_users(
    features: DataFrame, model: FraudModel, threshold: float = FLAG_THRESHOLD
) -> DataFrame:
    """Return the feature rows predicted to be fraud, with their ``fraud_proba``."""
    return predict(features, model, threshold).filter("is_fraud = 1").drop("is_fraud")


def compare_scores(
    features: DataFrame,
    model: FraudModel,
    other_model: FraudModel,
    threshold: float = FLAG_THRESHOLD,
) -> DataFrame:
    """Score each user with both models, returning ``fraud_proba``, ``other_proba`` and ``flag_differs``."""
    scored = score_users(
        score_users(features, other_model).withColumnRenamed(
            "fraud_proba", "other_proba"
        ),
        model,
    )
    flag, other_flag = (
        apply_threshold(F.col(name), threshold)
        for name in ("fraud_proba", "other_proba")
    )
    return scored.select(
        "id_user",
        "fraud_proba",
        "other_proba",
        (flag != other_flag).alias("flag_differs"),
    )


def out_of_fold_scores(features_with_folds: DataFrame, model: FraudModel) -> DataFrame:
    """Add an out-of-fold ``fraud_proba``, using the trees trained with each user's ``fold`` held out."""
    forest = model.forest

    @F.arrow_udf("double")
    def out_of_fold_margin(
        numbers: pa.Array, indicators: pa.Array, folds: pa.Array
    ) -> pa.Array:
        margins = np.full(len(folds), np.nan)
        for fold_forest, row_indices, block in forest.held_out_blocks(
            numbers, indicators, folds
        ):
            margins[row_indices] = fold_forest.margins(block)[0]
        return pa.array(margins, mask=np.isnan(margins))

    margin = out_of_fold_margin.asNondeterministic()(
        *model_inputs(features_with_folds), "fold"
    )
    return features_with_folds.withColumn("fraud_proba", _sigmoid(margin))


def fold_model_agreement(
    features: DataFrame, model: FraudModel, threshold: float = FLAG_THRESHOLD
) -> DataFrame:
    """Return each user's mean, min and max probability across folds, and the number of folds that flag them."""
    scored = features.withColumn(
        "scores", F.transform(_fold_margins(features, model.forest), _sigmoid)
    )
    return scored.selectExpr(
        "id_user",
        # Clamp the mean: rounding could leave the mean of equal scores just outside their range.
        "least(greatest(try_divide(aggregate(scores, 0D, (total, score) -> total + score), size(scores)),"
        " array_min(scores)), array_max(scores)) AS mean_proba",
        "array_min(scores) AS min_proba",
        "array_max(scores) AS max_proba",
        f"size(filter(scores, score -> score >= {threshold}D)) AS votes",
    )


def feature_substitution_scores(
    scored: DataFrame, model: FraudModel, donor: Column
) -> DataFrame:
    """Explode ``score_users`` output to one row per feature, adding ``slot`` and ``borrowed_proba``.

    ``slot`` is the feature's index in ``FEATURES``. ``borrowed_proba`` is the score when only that feature
    is replaced with its value from ``donor``, a struct of ``model_inputs``.
    """
    forest = model.service_forest
    num_features = len(FEATURES)
    # An input that maps to no feature is 0 for every user, so its slot does not matter.
    slots = np.zeros(len(forest.inputs), np.intp)
    for slot, feature in enumerate(FEATURES):
        is_categorical = feature in CATEGORICAL_FEATURES
        slots[
            [
                name.startswith(f"{feature}_") if is_categorical else name == feature
                for name in forest.inputs
            ]
        ] = slot

    @F.arrow_udf("array<double>")
    def margin_deltas(
        numbers: pa.Array,
        indicators: pa.Array,
        donor_numbers: pa.Array,
        donor_indicators: pa.Array,
    ) -> pa.Array:
        blocks = zip(
            forest.blocks(numbers, indicators),
            forest.blocks(donor_numbers, donor_indicators),
        )
        deltas = np.hstack(
            [
                forest.shifts(block, donor_block, slots, num_features)
                for (_, block), (_, donor_block) in blocks
            ]
        )
        return pa.ListArray.from_arrays(
            np.arange(len(numbers) + 1) * num_features, deltas.T.ravel()
        )

    deltas_col = margin_deltas.asNondeterministic()(
        *model_inputs(scored), donor["numbers"], donor["indicators"]
    )
    exploded = scored.withColumn("_shifts", deltas_col).selectExpr(
        "*", "posexplode(_shifts) AS (slot, _shift)"
    )
    return exploded.withColumn(
        "borrowed_proba", _sigmoid(F.col("margin") + F.col("_shift"))
    ).drop("_shifts", "_shift")


def log_loss_sql(probability: str) -> str:
    """Return a SQL expression for the log loss of ``probability`` against the ``is_fraud`` label."""
    clipped = (
        f"least(greatest({probability}, {_LOG_LOSS_CLIP}D), 1 - {_LOG_LOSS_CLIP}D)"
    )
    return f"(-ln(if(is_fraud = 1, {clipped}, 1 - {clipped})))"


def staged_log_loss(
    labelled: DataFrame, model: FraudModel, held_out: bool = False
) -> DataFrame:
    """Return the mean log loss after each tree, as ``fold``, ``round_no``, ``users`` and ``logloss``.

    With ``held_out``, each user is evaluated only on their own ``fold``, otherwise on every fold. Losses
    are pre-aggregated within each partition, so a task emits one row per tree.
    """
    forest = model.forest

    def sum_losses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        losses = np.zeros(len(forest.tree_folds))
        user_counts = np.zeros(len(forest.tree_folds), dtype=np.int64)
        for batch in batches:
            inputs, is_fraud = (batch["numbers"], batch["indicators"]), batch[
                "is_fraud"
            ].to_numpy() == 1
            all_fold_blocks = (
                (forest, rows, block) for rows, block in forest.blocks(*inputs)
            )
            for subforest, rows, block in (
                forest.held_out_blocks(*inputs, batch["fold"])
                if held_out
                else all_fold_blocks
            ):
                with np.errstate(over="ignore"):
                    proba = (1 / (1 + np.exp(-subforest.staged_margins(block)))).clip(
                        _LOG_LOSS_CLIP, 1 - _LOG_LOSS_CLIP
                    )
                tree_mask = np.isin(forest.tree_folds, subforest.folds)
                losses[tree_mask] -= np.log(
                    np.where(is_fraud[rows], proba, 1 - proba)
                ).sum(axis=1)
                user_counts[tree_mask] += block.shape[1]
        columns = {
            "fold": forest.tree_folds,
            "round_no": forest.tree_rounds,
            "users": user_counts,
            "loss": losses,
        }
        yield pa.record_batch(columns)

    input_df = labelled.select(
        "is_fraud", *(["fold"] if held_out else []), *model_inputs(labelled)
    )
    sums = input_df.mapInArrow(
        sum_losses, "fold int, round_no int, users bigint, loss double"
    ).filter("users > 0")
    return sums.groupBy("fold", "round_no").agg(
        *named_exprs(users="sum(users)", logloss="sum(loss) / sum(users)")
    )


def top_reasons(features: DataFrame, model: FraudModel, count: int = 3) -> DataFrame:
    """Return the inputs that raised each user's score the most, with their ``contribution`` in log-odds.

    Each split on a user's decision path attributes the change in node value to its input.
    """
    forest = model.service_forest

    def explain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        input_names = pa.array(forest.inputs, pa.string())
        for batch in batches:
            for rows, block in forest.blocks(batch["numbers"], batch["indicators"]):
                contributions = forest.contributions(block)
                # The inputs are sorted by name, so a stable sort breaks ties by name.
                top_inputs = np.argsort(-contributions, axis=0, kind="stable")[:count]
                rank, user_idx = np.nonzero(
                    np.take_along_axis(contributions, top_inputs, axis=0) > 0
                )
                input_idx = top_inputs[rank, user_idx]
                yield pa.record_batch(
                    {
                        "id_user": batch["id_user"][rows].take(user_idx),
                        "reason_rank": (rank + 1).astype(np.int32),
                        "feature": input_names.take(input_idx),
                        "contribution": contributions[input_idx, user_idx],
                        "input_value": block[input_idx, user_idx],
                    }
                )

    id_type = dict(features.dtypes)["id_user"]
    schema = f"id_user {id_type}, reason_rank int, feature string, contribution double, input_value double"
    return features.select("id_user", *model_inputs(features)).mapInArrow(
        explain, schema
    )


def model_inputs(features: DataFrame) -> list[Column]:
    """Return the model inputs as two array columns: the base numeric values and the active indicator names."""
    present_columns = set(features.columns)
    numbers = [
        f"double({name})" if name in present_columns else "0D" for name in BASE_INPUTS
    ]
    indicators = [
        indicator_name(name) if name in present_columns else "string(NULL)"
        for name in CATEGORICAL_FEATURES
    ]
    return named_exprs(numbers=array_sql(numbers), indicators=array_sql(indicators))


def _fold_margins(features: DataFrame, forest: Forest) -> Column:
    """Return an array column with one margin per fold of the forest."""

    @F.arrow_udf("array<double>")
    def fold_margins(numbers: pa.Array, indicators: pa.Array) -> pa.Array:
        margins = np.hstack(
            [forest.margins(block) for _, block in forest.blocks(numbers, indicators)]
        )
        return pa.ListArray.from_arrays(
            np.arange(len(numbers) + 1) * len(forest.folds), margins.T.ravel()
        )

    # The UDF is deterministic, but marking it nondeterministic stops Spark from duplicating it in every filter on it.
    return fold_margins.asNondeterministic()(*model_inputs(features))


def _sigmoid(margin: Column) -> Column:
    return 1 / (1 + F.exp(-margin))
