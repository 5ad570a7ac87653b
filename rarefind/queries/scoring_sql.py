"""DuckDB SQL equivalents of the scoring queries for the published hybrid model."""

from rarefind.queries.inputs_sql import (
    CARDS,
    SCORED_FEED,
    evaluation_sql,
    fraud_scores_sql,
)

BATCH_SCORE_SAVED_MODEL = f"""
SELECT delivery_id, txn_id, anomaly_score, anomaly_flag, predicted_probability, predicted_label
FROM {SCORED_FEED}"""

SAVED_MODEL_BACKTEST = f"""
WITH days AS (
    SELECT floor(time_s / 86400)::BIGINT AS day_no, class_label AS true_label, predicted_label,
           predicted_probability
    FROM {fraud_scores_sql(CARDS, "txn_id")})
SELECT day_no, n_rows, tp, fp, fn, "precision", recall, f1, pr_auc, roc_auc
FROM {evaluation_sql("days", "day_no")}"""

GAIN_IMPORTANCE = """
WITH slots AS (
    SELECT slot, feature[6:] AS feature FROM saved_features
    UNION ALL VALUES (31, 'anomaly_score'), (32, 'anomaly_flag')),
gains AS (
    SELECT slot, feature, count(gain) AS n_splits, coalesce(avg(gain), 0) AS mean_gain
    FROM slots LEFT JOIN (FROM saved_trees WHERE NOT is_leaf) USING (slot) GROUP BY ALL)
SELECT feature, n_splits, mean_gain / sum(mean_gain) OVER () AS importance,
       row_number() OVER (ORDER BY mean_gain DESC, slot)::INT AS importance_rank,
       importance_rank <= 20 AS is_top
FROM gains"""
