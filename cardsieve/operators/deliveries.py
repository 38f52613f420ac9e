"""Change detection for incremental deliveries to the transaction log. Rows are upserted on ``tx_seq``."""

from pyspark.sql import DataFrame

from cardsieve.functions.sql import quoted

_MERGE_METADATA_COLUMNS = ("merge_action", "previous_user")


def diff_delivery(log_df: DataFrame, delivery_df: DataFrame) -> DataFrame:
    """Deduplicate a delivery and add each row's ``merge_action`` and the ``previous_user`` of the row it replaces.

    The action is ``inserted``, ``updated`` or ``unchanged``. A column missing from either side is treated as null.
    """
    source_df = delivery_df.distinct().unionByName(
        log_df.limit(0), allowMissingColumns=True
    )
    num_conflicts = source_df.selectExpr("count(*) - count(DISTINCT tx_seq)").first()[0]
    if num_conflicts:
        raise ValueError(
            f"{num_conflicts} delivered lines have no tx_seq or share it with a different line"
        )
    row_struct_sql = f"struct({', '.join(map(quoted, source_df.columns))})"
    aligned_log_df = log_df.unionByName(delivery_df.limit(0), allowMissingColumns=True)
    target_df = aligned_log_df.selectExpr("tx_seq", f"{row_struct_sql} AS _old")
    action_sql = f"CASE WHEN _old IS NULL THEN 'inserted' WHEN _old <=> {row_struct_sql} THEN 'unchanged' ELSE 'updated' END"
    metadata_exprs = f"{action_sql} AS merge_action", "_old.id_user AS previous_user"
    return (
        source_df.join(target_df, "tx_seq", "left")
        .selectExpr("*", *metadata_exprs)
        .drop("_old")
    )


def changed_lines(diff_df: DataFrame) -> DataFrame:
    """Return the inserted and updated rows of a delivery diff, without the merge metadata columns."""
    return diff_df.filter("merge_action != 'unchanged'").drop(*_MERGE_METADATA_COLUMNS)


def affected_users(diff_df: DataFrame) -> DataFrame:
    """Return the distinct users referenced by the delivered rows or by the rows they replace."""
    user_ids = diff_df.selectExpr("explode(array(id_user, previous_user)) AS id_user")
    return user_ids.filter("id_user IS NOT NULL").distinct()


def reassigned_lines(diff_df: DataFrame) -> DataFrame:
    """Return the stored ``id_user`` and ``tx_seq`` of rows whose user is changed or set to null by the delivery."""
    reassigned_df = diff_df.filter(
        "previous_user IS NOT NULL AND NOT previous_user <=> id_user"
    )
    return reassigned_df.selectExpr("previous_user AS id_user", "tx_seq")


def flag_transitions(
    users: DataFrame, old_scores: DataFrame, new_scores: DataFrame
) -> DataFrame:
    """Return each user's old score, new score and fraud flag transition."""
    transition_sql = """CASE
        WHEN old_flag = 1 AND new_flag = 1 THEN 'still_flagged'
        WHEN new_flag = 1 THEN 'newly_flagged'
        WHEN old_flag = 1 THEN 'cleared'
        ELSE 'not_flagged'
    END AS transition"""
    return (
        users.join(
            old_scores.selectExpr(
                "id_user", "fraud_proba AS old_proba", "is_fraud AS old_flag"
            ),
            "id_user",
            "left",
        )
        .join(
            new_scores.selectExpr(
                "id_user", "fraud_proba AS new_proba", "is_fraud AS new_flag"
            ),
            "id_user",
            "left",
        )
        .selectExpr("id_user", "old_proba", "new_proba", transition_sql)
    )
