"""DuckDB SQL equivalents of the queries in ``queries`` that need neither a tokenizer nor a trained model."""


def _assignment_step_sql(step: int) -> str:
    return f"""
    nearest_{step} AS MATERIALIZED (
        SELECT vec_id, part, entry, sum((component - centre) * (component - centre))::BIGINT AS error
        FROM components JOIN codebooks_{step} USING (part, place) GROUP BY vec_id, part, entry
        QUALIFY row_number() OVER (PARTITION BY vec_id, part ORDER BY error, entry) = 1)"""


def _update_step_sql(step: int) -> str:
    return f"""{_assignment_step_sql(step)},
    codebooks_{step + 1} AS MATERIALIZED (
        SELECT part, place, entry, coalesce(mean, centre) AS centre
        FROM codebooks_{step} LEFT JOIN (
            SELECT part, place, entry, floor(sum(component) / count(*))::BIGINT AS mean
            FROM components JOIN nearest_{step} USING (vec_id, part) GROUP BY ALL) USING (part, place, entry))"""


VECTOR_CODES_SQL = f"""
WITH kept AS (
    SELECT *, row_number() OVER (ORDER BY vec_id) - 1 AS row_no FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
components AS MATERIALIZED (
    SELECT vec_id, row_no, place, place * 8 // length AS part, floor(4096 * x::DOUBLE)::BIGINT AS component
    FROM (SELECT *, len(embedding) AS length, unnest(range(len(embedding))) AS place, unnest(embedding) AS x
          FROM kept)),
codebooks_0 AS (SELECT part, place, row_no AS entry, component AS centre FROM components WHERE row_no < 16),
{",".join(map(_update_step_sql, range(6)))}, {_assignment_step_sql(6)},
coded AS (
    SELECT vec_id, string_agg(printf('%02x', entry), '' ORDER BY part) AS code, sum(error)::BIGINT AS error
    FROM nearest_6 GROUP BY vec_id)
SELECT vec_id, code, error, (sum(error) OVER (PARTITION BY label))::BIGINT AS label_error,
    (SELECT sha256(string_agg(centre, ',' ORDER BY part, entry, place)) FROM codebooks_6) AS codebooks_sha256
FROM coded JOIN kept USING (vec_id)
"""
