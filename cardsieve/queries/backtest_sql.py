"""DuckDB reference SQL for the queries in ``backtest``."""

from cardsieve.queries.features_sql import LABELLED_FEATURES, unpivot_features_sql
from cardsieve.queries.inputs_sql import ATTEMPTS, HISTORY_WINDOW, PROFILES
from cardsieve.queries.scoring_sql import tree_traversal_sql

_BACKTEST_CTES = f"""{tree_traversal_sql(LABELLED_FEATURES)},
scored AS MATERIALIZED (SELECT * FROM features JOIN scores USING (id_user)),
curve AS (
    SELECT pct::INT AS threshold_pct, pct / 100 AS threshold,
        count(*) FILTER (fraud_proba >= pct / 100 AND is_fraud = 1) AS true_positives,
        count(*) FILTER (fraud_proba >= pct / 100 AND is_fraud = 0) AS false_positives,
        count(*) FILTER (fraud_proba < pct / 100 AND is_fraud = 1) AS false_negatives,
        count(*) FILTER (fraud_proba < pct / 100 AND is_fraud = 0) AS true_negatives,
        if(true_positives = 0, 0, 2 * true_positives / (2 * true_positives + false_positives + false_negatives)) AS f1
    FROM range(1, 99) grid(pct) LEFT JOIN scored ON true GROUP BY pct),
best AS (SELECT * FROM curve ORDER BY f1 DESC, threshold LIMIT 1),
cuts AS (SELECT 'tuned' AS cut, threshold FROM best UNION ALL SELECT 'fixed', 0.9::DOUBLE),
judged AS (
    SELECT *, CASE WHEN fraud_proba >= threshold THEN if(is_fraud = 1, 'caught', 'false_alarm')
                   ELSE if(is_fraud = 1, 'missed', 'cleared') END AS cohort
    FROM scored, cuts)
"""

SCORES = f"{_BACKTEST_CTES} SELECT id_user, is_fraud, margin, fraud_proba FROM scored"

F1_CURVE = f"{_BACKTEST_CTES} SELECT * FROM curve"

BEST_THRESHOLD = f"{_BACKTEST_CTES} SELECT threshold, f1, true_positives, false_positives, false_negatives FROM best"

COHORT_SIZES = f"""{_BACKTEST_CTES}
SELECT cut, cohort, threshold, count(id_user) AS users, avg(fraud_proba) AS mean_proba
FROM (SELECT *, unnest(['caught', 'missed', 'false_alarm', 'cleared']) AS cohort FROM cuts)
LEFT JOIN judged USING (cut, cohort, threshold) GROUP BY cut, cohort, threshold
"""

RANKED_COHORTS = f"""{_BACKTEST_CTES}
SELECT id_user, cohort, fraud_proba,
    row_number() OVER (PARTITION BY cohort ORDER BY fraud_proba DESC, id_user) AS cohort_rank
FROM judged WHERE cut = 'tuned' AND cohort != 'cleared'
"""

COHORT_PROFILES = f"""{_BACKTEST_CTES}
SELECT cohort, feature, count(*) AS users, avg(feature_value) AS mean_value, median(feature_value) AS median_value,
    min(feature_value) AS min_value, max(feature_value) AS max_value
FROM ({unpivot_features_sql("FROM judged WHERE cut = 'tuned'", "cohort")})
WHERE category IS NULL AND feature != 'is_orgainc' GROUP BY cohort, feature
"""

SEGMENT_ERROR_RATES = f"""{_BACKTEST_CTES}
SELECT feature, category,
    count(*) FILTER (cohort = 'caught') AS caught,
    count(*) FILTER (cohort = 'missed') AS missed,
    count(*) FILTER (cohort = 'false_alarm') AS false_alarms,
    count(*) FILTER (cohort = 'cleared') AS cleared,
    missed / nullif(caught + missed, 0) AS miss_rate,
    false_alarms / nullif(false_alarms + cleared, 0) AS false_alarm_rate
FROM ({unpivot_features_sql("FROM judged WHERE cut = 'fixed'", "cohort")}) WHERE category IS NOT NULL GROUP BY feature, category
"""

RANKING_QUALITY = f"""{_BACKTEST_CTES},
per_fraud AS (
    SELECT avg((sign(own.fraud_proba - other.fraud_proba) + 1) / 2) FILTER (other.is_fraud = 0) AS share_beaten,
        avg(other.is_fraud) FILTER (other.fraud_proba >= own.fraud_proba) AS share_of_frauds
    FROM scored own, scored other WHERE own.is_fraud = 1 GROUP BY own.id_user)
SELECT (SELECT count(*) FROM scored) AS users, count(*) AS frauds, avg(share_beaten) AS roc_auc,
    avg(share_of_frauds) AS average_precision
FROM per_fraud
"""

CALIBRATION = f"""{_BACKTEST_CTES}
SELECT band::INT AS band, count(id_user) AS users, count(*) FILTER (is_fraud = 1) AS frauds,
    avg(fraud_proba) AS mean_proba, frauds / nullif(users, 0) AS fraud_rate
FROM range(10) bands(band) LEFT JOIN scored ON band = least(floor(10 * fraud_proba), 9) GROUP BY band
"""

STAGED_LOG_LOSS = f"""{tree_traversal_sql(LABELLED_FEATURES, trees="true")},
staged AS (
    SELECT fold, round_no, is_fraud, sum(node_value) OVER (PARTITION BY id_user, fold ORDER BY round_no) AS margin,
        least(greatest(1 / (1 + exp(-margin)), 1e-15), 1 - 1e-15) AS p
    FROM leaves JOIN features USING (id_user))
SELECT *, row_number() OVER (PARTITION BY fold ORDER BY logloss, round_no) = 1 AS is_best
FROM (SELECT fold, round_no, avg(-ln(if(is_fraud = 1, p, 1 - p))) AS logloss FROM staged GROUP BY fold, round_no)
"""

FALSE_ALARM_TRAIL = f"""{_BACKTEST_CTES}
SELECT a.* RENAME (device AS device_tx), p.* EXCLUDE (id_user) RENAME (device AS device_user),
    fraud_proba, 1 AS predicted,
    row_number() OVER ({HISTORY_WINDOW}) AS tx_order,
    lag(timestamp_tr) OVER ({HISTORY_WINDOW}) AS prev_timestamp_tr,
    (epoch_us(timestamp_tr) - epoch_us(prev_timestamp_tr)) / 6e7 AS minutes_since_prev_tx,
    row_number() OVER (ORDER BY fraud_proba DESC, id_user, timestamp_tr NULLS LAST, tx_seq) AS line_no
FROM ({ATTEMPTS}) a JOIN ({PROFILES}) p USING (id_user)
JOIN (SELECT id_user, fraud_proba FROM judged WHERE cut = 'tuned' AND cohort = 'false_alarm') USING (id_user)
"""

MISCLASSIFIED_FEATURES_LONG = _BACKTEST_CTES + unpivot_features_sql(
    "FROM judged WHERE cut = 'tuned' AND cohort IN ('false_alarm', 'missed')"
)

GAIN_IMPORTANCE = """
SELECT *, (row_number() OVER (ORDER BY gain_importance DESC, feature))::INT AS importance_rank
FROM (
    SELECT feature, avg(gain) AS gain_importance, count(*)::INT AS folds_used, sum(splits)::BIGINT AS splits
    FROM (
        SELECT fold, feature, avg(gain) AS gain, count(*) AS splits
        FROM (SELECT fold, unnest(nodes, recursive := true) FROM model_trees)
        WHERE feature IS NOT NULL GROUP BY fold, feature)
    GROUP BY feature)
"""
