"""DuckDB reference SQL for the queries in ``scoring``. Trees are traversed with a recursive CTE."""

from collections.abc import Callable

from cardsieve.queries.features_sql import unpivot_features_sql, feature_table_sql
from cardsieve.queries.inputs_sql import UNLABELLED_USERS


def _aligned_matrix_sql(features_query: str) -> str:
    return f"""
    SELECT id_user, column_pos, column_name, coalesce(feature_value, 1) AS input_value
    FROM ({unpivot_features_sql(features_query)}) JOIN model_columns ON column_name = coalesce(feature || '_' || category, feature)
    """


def _round_to_float32_sql(number: str) -> str:
    return f"least(greatest({number}, -3.4e38), 3.4e38)::FLOAT::DOUBLE"


def tree_traversal_sql(
    features_query: str, trees: str = "fold = 5", rounded: Callable[[str], str] = str
) -> str:
    """Build the ``features``, ``inputs``, ``nodes``, ``walk`` (visited nodes), ``leaves`` and ``scores`` CTEs."""
    left_condition = (
        f"{rounded('coalesce(input_value, 0)')} < {rounded('walk.threshold')}"
    )
    return f"""
    WITH RECURSIVE features AS MATERIALIZED ({features_query}),
    inputs AS MATERIALIZED ({_aligned_matrix_sql("FROM features")}),
    nodes AS MATERIALIZED (
        SELECT tree_id, fold, round_no, unnest(range(len(nodes))) AS node, unnest(nodes, recursive := true)
        FROM model_trees WHERE {trees}),
    walk AS (
        SELECT id_user, nodes.*, NULL::VARCHAR AS decided_by, 0::DOUBLE AS credit FROM features, nodes WHERE node = 0
        UNION ALL
        SELECT walk.id_user, child.*, walk.feature, child.node_value - walk.node_value
        FROM walk
        LEFT JOIN inputs ON inputs.id_user = walk.id_user AND column_name = walk.feature
        JOIN nodes child ON child.tree_id = walk.tree_id
            AND child.node = if({left_condition}, walk.left_child, walk.right_child)),
    leaves AS (SELECT id_user, fold, round_no, {rounded("node_value")} AS node_value FROM walk WHERE feature IS NULL),
    scores AS (
        SELECT id_user, fold, sum(node_value ORDER BY round_no) AS margin, 1 / (1 + exp(-margin)) AS fraud_proba
        FROM leaves GROUP BY id_user, fold)
    """


TEST_FEATURES = feature_table_sql("test_transactions", UNLABELLED_USERS)

ALIGNED_MATRIX = _aligned_matrix_sql(TEST_FEATURES)

UNSEEN_CATEGORIES = f"""
SELECT feature, category, count(*) AS users, count(*) / sum(count(*)) OVER (PARTITION BY feature) AS user_share
FROM ({unpivot_features_sql(TEST_FEATURES)}) WHERE category IS NOT NULL GROUP BY feature, category
QUALIFY feature || '_' || category NOT IN (SELECT column_name FROM model_columns)
"""

SCORES_WITH_BATCHES = f"""{tree_traversal_sql(TEST_FEATURES)}
SELECT id_user, fraud_proba, (fraud_proba >= 0.9)::INT AS is_fraud,
    CASE WHEN is_fraud = 1 THEN (row_number() OVER (PARTITION BY is_fraud ORDER BY id_user) - 1) // 80 + 1 END AS batch
FROM scores
"""

SCORES_WITH_ATTEMPTS = f"""{tree_traversal_sql(TEST_FEATURES)}
SELECT id_user, transaction_number, fraud_proba, (fraud_proba >= 0.9)::INT AS is_fraud
FROM scores JOIN features USING (id_user)
"""

FLAGGED_FEATURES = f"""{tree_traversal_sql(TEST_FEATURES)}
SELECT features.*, fraud_proba FROM features JOIN scores USING (id_user) WHERE fraud_proba >= 0.9
"""

FOLD_AGREEMENT = f"""{tree_traversal_sql(TEST_FEATURES, trees="true")}
SELECT id_user, avg(fraud_proba) AS mean_proba, min(fraud_proba) AS min_proba, max(fraud_proba) AS max_proba,
    (count(*) FILTER (fraud_proba >= 0.9))::INT AS votes
FROM scores GROUP BY id_user
"""

FLAG_REASONS = f"""{tree_traversal_sql(TEST_FEATURES)},
credits AS (
    SELECT id_user, decided_by AS column_name, sum(credit) AS contribution FROM walk
    WHERE id_user IN (SELECT id_user FROM scores WHERE fraud_proba >= 0.9) GROUP BY ALL HAVING contribution > 0)
SELECT id_user, (row_number() OVER (PARTITION BY id_user ORDER BY contribution DESC, column_name))::INT AS reason_rank,
    column_name AS feature, contribution, coalesce(input_value, 0) AS input_value
FROM credits LEFT JOIN inputs USING (id_user, column_name) QUALIFY reason_rank <= 3
"""

MERGED_TRANSACTIONS = """
SELECT *, 'unchanged' AS merge_action FROM test_transactions ANTI JOIN new_transactions USING (tx_seq)
UNION ALL
SELECT *, 'unchanged' FROM (FROM new_transactions INTERSECT FROM test_transactions)
UNION ALL
SELECT *, if(tx_seq IN (SELECT tx_seq FROM test_transactions), 'updated', 'inserted')
FROM (FROM new_transactions EXCEPT FROM test_transactions)
"""

_MERGED_FEATURES = feature_table_sql(f"({MERGED_TRANSACTIONS})", UNLABELLED_USERS)

_AFFECTED_USERS = """
SELECT id_user FROM (
    SELECT id_user FROM new_transactions
    UNION SELECT id_user FROM test_transactions SEMI JOIN new_transactions USING (tx_seq))
WHERE id_user IS NOT NULL
"""

REFRESHED_CELLS = f"SELECT *, id_user IN ({_AFFECTED_USERS}) AS refreshed FROM ({unpivot_features_sql(_MERGED_FEATURES)})"

FLAG_TRANSITIONS = f"""
SELECT id_user, old_proba, new_proba,
    CASE WHEN new_proba >= 0.9 THEN if(old_proba >= 0.9, 'still_flagged', 'newly_flagged')
         ELSE if(old_proba >= 0.9, 'cleared', 'not_flagged') END AS transition
FROM ({_AFFECTED_USERS})
LEFT JOIN ({tree_traversal_sql(TEST_FEATURES)} SELECT id_user, fraud_proba AS old_proba FROM scores) USING (id_user)
LEFT JOIN ({tree_traversal_sql(_MERGED_FEATURES)} SELECT id_user, fraud_proba AS new_proba FROM scores) USING (id_user)
"""

SINGLE_PRECISION_SCORES = f"""
SELECT id_user, fraud_proba, exported_proba, (fraud_proba >= 0.9) != (exported_proba >= 0.9) AS flag_differs
FROM ({tree_traversal_sql(TEST_FEATURES)} FROM scores)
JOIN ({tree_traversal_sql(TEST_FEATURES, rounded=_round_to_float32_sql)} SELECT id_user, fraud_proba AS exported_proba FROM scores)
USING (id_user)
"""

INPUT_USAGE = f"""{tree_traversal_sql(TEST_FEATURES)},
met AS (SELECT id_user, decided_by AS feature, count(*) AS decisions, sum(credit) AS effect FROM walk GROUP BY ALL),
gains AS (SELECT feature, avg(gain) AS gain_importance, count(*) AS splits FROM nodes GROUP BY feature)
SELECT feature, gain_importance, splits, coalesce(sum(decisions), 0)::BIGINT AS decisions, count(id_user) AS users,
    coalesce(sum(abs(effect)) / (SELECT count(*) FROM features), 0) AS mean_effect
FROM gains LEFT JOIN met USING (feature) WHERE feature IS NOT NULL GROUP BY feature, gain_importance, splits
"""
