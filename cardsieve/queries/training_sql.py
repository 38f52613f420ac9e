"""DuckDB SQL for the deterministic ``training`` results, i.e. those that do not depend on random sampling."""

from cardsieve.operators.features.catalog import BASE_INPUTS
from cardsieve.queries.features_sql import LABELLED_FEATURES, unpivot_features_sql
from cardsieve.queries.scoring_sql import tree_traversal_sql

LABELLED_CELLS = unpivot_features_sql(LABELLED_FEATURES, "id_user, is_fraud")

VOCABULARY = f"""
SELECT row_number() OVER (ORDER BY category IS NOT NULL, feature_pos, category) - 1 AS column_pos,
    coalesce(feature || '_' || category, feature) AS column_name, feature, category
FROM (
    SELECT unnest({list(BASE_INPUTS)}) AS feature, unnest(range(64)) AS feature_pos, NULL::VARCHAR AS category
    UNION SELECT feature, feature_pos, category FROM ({LABELLED_CELLS}) WHERE category IS NOT NULL)
"""

TRAINING_MATRIX = f"""
SELECT id_user, is_fraud, dense_rank() OVER (ORDER BY category IS NOT NULL, feature_pos, category) - 1 AS column_pos,
    coalesce(feature || '_' || category, feature) AS column_name, coalesce(feature_value, 1) AS input_value
FROM ({LABELLED_CELLS})
"""

TRAINING_VECTORS = f"""
SELECT id_user, is_fraud, list(column_pos ORDER BY column_pos) AS positions,
    list(input_value ORDER BY column_pos) AS input_values
FROM ({TRAINING_MATRIX}) GROUP BY id_user, is_fraud
"""

_BINNED_CTE = f"""
WITH matrix AS MATERIALIZED (SELECT * REPLACE (input_value::FLOAT::DOUBLE AS input_value) FROM ({TRAINING_MATRIX})),
ranked AS (
    SELECT *, if(count(DISTINCT input_value) OVER input <= 256, dense_rank() OVER ascending,
        (rank() OVER ascending - 1) * 256 // count(*) OVER input) AS place
    FROM matrix WHERE column_pos < 64
    WINDOW input AS (PARTITION BY column_pos), ascending AS (PARTITION BY column_pos ORDER BY input_value)),
binned AS MATERIALIZED (SELECT *, min(input_value) OVER (PARTITION BY column_pos, place) AS lower_bound FROM ranked)
"""

INPUT_BINS = f"""{_BINNED_CTE}
SELECT column_pos, (row_number() OVER (PARTITION BY column_pos ORDER BY lower_bound) - 1)::INT AS bin_no,
    lower_bound, count(*) AS users
FROM binned GROUP BY column_pos, lower_bound
"""


def _structure_score_sql(gradient: str, hessian: str) -> str:
    return f"greatest(abs({gradient}) - 0.2, 0) ** 2 / ({hessian} + 2)"


def _tree_level_sql(level: int) -> str:
    """Build the CTEs that find the best split for each node of ``users_<level>`` and apply it to get the next level."""
    return f"""
    splits_{level} AS (
        SELECT *, {_structure_score_sql("g", "h")} + {_structure_score_sql("all_g - g", "all_h - h")} - {_structure_score_sql("all_g", "all_h")} AS gain
        FROM (SELECT met, column_pos, lower_bound, failed, passed, sum(g) AS g, sum(h) AS h
              FROM users_{level} JOIN passes USING (id_user) GROUP BY ALL)
        JOIN (SELECT met, sum(g) AS all_g, sum(h) AS all_h FROM users_{level} GROUP BY met) USING (met)
        WHERE least(h, all_h - h) >= 3 AND gain >= 0.1
        QUALIFY row_number() OVER (PARTITION BY met ORDER BY gain DESC, column_pos, h DESC, lower_bound DESC) = 1),
    users_{level + 1} AS MATERIALIZED (
        SELECT users.* REPLACE (
            if(split.gain IS NULL, users.met, users.met || [coalesce(passes.passed, split.failed)]) AS met)
        FROM users_{level} users LEFT JOIN splits_{level} split ON split.met = users.met
        LEFT JOIN passes ON (passes.id_user, passes.column_pos, passes.lower_bound)
            = (users.id_user, split.column_pos, split.lower_bound))"""


SCREENING_RULES = f"""{_BINNED_CTE},
passes AS MATERIALIZED (
    SELECT id_user, tests.* FROM matrix JOIN (
        SELECT DISTINCT column_pos, lower_bound, printf('%s < %.6f', column_name, lower_bound) AS failed,
            printf('%s >= %.6f', column_name, lower_bound) AS passed
        FROM binned) tests ON tests.column_pos = matrix.column_pos AND input_value >= lower_bound
    UNION ALL SELECT id_user, column_pos, 1, 'NOT ' || column_name, column_name FROM matrix WHERE column_pos >= 64),
users_0 AS MATERIALIZED (
    SELECT id_user, is_fraud, []::VARCHAR[] AS met,
        round_even(weight * (0.5 - is_fraud) * 2 ** 18, 0) / 2 ** 18 AS g,
        round_even(weight * 2 ** 16, 0) / 2 ** 18 AS h
    FROM (SELECT *, if(is_fraud = 1, sum(1 - is_fraud) OVER () / sum(is_fraud) OVER (), 1) AS weight
          FROM matrix WHERE column_pos = 0)),
{",".join(map(_tree_level_sql, range(3)))}
SELECT if(met = [], 'true', array_to_string(met, ' AND ')) AS rule, count(*) AS users, sum(is_fraud)::BIGINT AS frauds,
    avg(is_fraud) AS fraud_rate
FROM users_3 GROUP BY met
"""

# Each recursive step refits one tree and emits a row for every node on a user's decision path.
REFITTED_NODES = f"""{tree_traversal_sql(LABELLED_FEATURES)},
visits AS MATERIALIZED (
    SELECT id_user, round_no, node, feature IS NULL AS is_leaf, dense_rank() OVER (ORDER BY round_no) AS step
    FROM walk),
refit AS (
    SELECT 0::BIGINT AS step, 0 AS round_no, 0::BIGINT AS node, true AS is_leaf, id_user, is_fraud,
        if(is_fraud = 1, sum(1 - is_fraud) OVER () / sum(is_fraud) OVER (), 1) AS weight,
        0::DOUBLE AS margin, 0::DOUBLE AS new_value
    FROM features
    UNION ALL
    SELECT * EXCLUDE (p, g, h), if(h < 3, 0, 0.035 * sign(g) * greatest(abs(g) - 0.2, 0) / (h + 2))
    FROM (
        SELECT *, sum(weight * (is_fraud - p)) OVER alike AS g, sum(weight * p * (1 - p)) OVER alike AS h
        FROM (SELECT visits.step, visits.round_no, visits.node, visits.is_leaf, visits.id_user, is_fraud, weight,
                  margin + new_value, 1 / (1 + exp(-margin - new_value)) AS p
              FROM refit JOIN visits ON visits.id_user = refit.id_user AND visits.step = refit.step + 1
              WHERE refit.is_leaf)
        WINDOW alike AS (PARTITION BY node)))
SELECT round_no, node::INT AS node_pos, feature IS NULL AS is_leaf, count(id_user) AS users,
    coalesce(max(new_value), 0) AS node_value
FROM nodes LEFT JOIN refit USING (round_no, node) GROUP BY round_no, node, feature
"""
