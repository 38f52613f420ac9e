"""Split labelled users into cross-validation folds and compute class weights for the minority fraud class."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.sql import array_sql, named_exprs
from cardsieve.operators.ordering import with_row_number

NUM_FOLDS = 5
SEED = 42


def labelled_users(attempts: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return ``id_user`` and ``is_fraud`` for users eligible for training: those with a label and at least one attempt."""
    labels = profiles.filter("is_fraud IS NOT NULL").select("id_user", "is_fraud")
    return labels.join(attempts.select("id_user").distinct(), "id_user")


def assign_stratified_folds(
    labelled_df: DataFrame, num_folds: int = NUM_FOLDS, seed: int = SEED
) -> DataFrame:
    """Add a 1-based ``fold`` column such that, within each label, fold sizes differ by at most one user.

    Users are assigned round-robin in order of a seeded hash of their id, so the result is independent of row order.
    """
    numbered_df = with_row_number(
        labelled_df,
        "_dealt",
        [F.xxhash64(F.lit(seed), "id_user"), "id_user"],
        keys=["is_fraud"],
    )
    return numbered_df.selectExpr(
        *labelled_df.columns, f"int(pmod(_dealt - 1, {num_folds}) + 1) AS fold"
    )


def sample_users(
    labelled_df: DataFrame, sample_size: int, seed: int = SEED
) -> DataFrame:
    """Return the rows of exactly ``sample_size`` users, sampled by a seeded hash of their id that is independent of their fold."""
    numbered_df = with_row_number(
        labelled_df.select("id_user"),
        "place",
        [F.xxhash64(F.lit(f"sample {seed}"), "id_user"), "id_user"],
    )
    return labelled_df.join(
        numbered_df.filter(F.col("place") <= sample_size), "id_user", "left_semi"
    )


def positive_weight(num_negatives: int, num_positives: int) -> float:
    """Return the positive (fraud) class weight that balances the two classes."""
    return num_negatives / max(num_positives, 1)


def fold_class_weights(folds_df: DataFrame, num_folds: int = NUM_FOLDS) -> DataFrame:
    """For each fold, return the class counts of its training split (all other folds) and the resulting ``positive_weight``."""
    train_counts_sql = array_sql(
        f"struct({fold} AS fold,"
        f" count_if(is_fraud = 1 AND fold != {fold}) AS train_positives,"
        f" count_if(is_fraud = 0 AND fold != {fold}) AS train_negatives)"
        for fold in range(1, num_folds + 1)
    )
    class_counts = folds_df.select(
        *named_exprs(
            all_positives="count_if(is_fraud = 1)",
            all_negatives="count_if(is_fraud = 0)",
            outside=train_counts_sql,
        )
    )
    return class_counts.selectExpr("*", "inline(outside)").selectExpr(
        "fold",
        "all_positives",
        "all_negatives",
        "train_positives",
        "train_negatives",
        "train_negatives / greatest(train_positives, 1) AS positive_weight",
    )
