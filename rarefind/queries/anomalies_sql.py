"""DuckDB SQL equivalents of the queries that use the published isolation forest."""

from rarefind.queries.inputs_sql import (
    CARDS,
    FEED,
    SAVED_FEATURE_COLUMNS,
    anomaly_scores_sql,
)

_CARD_SCORES = anomaly_scores_sql(CARDS, "txn_id")
_FEED_SCORES = anomaly_scores_sql(FEED, "delivery_id")
_SLOT_COLUMNS = ", ".join(
    f"slots[{i}] AS {name}" for i, name in enumerate(SAVED_FEATURE_COLUMNS, 1)
)

ANOMALY_SCORE_SAVED_FOREST = f"""
SELECT delivery_id, txn_id, mean_path, anomaly_score, anomaly_flag FROM {_FEED_SCORES}"""

ANOMALY_FLAG_CONTAMINATION = f"""
WITH scores AS (
    SELECT 'card_txns' AS origin, id AS row_id, anomaly_score FROM {_CARD_SCORES}
    UNION ALL SELECT 'card_feed', id, anomaly_score FROM {_FEED_SCORES})
SELECT *, (anomaly_score > cutoff)::INT AS anomaly_flag
FROM scores,
     (SELECT quantile_cont(anomaly_score, 0.98) AS cutoff FROM scores WHERE origin = 'card_txns')"""

HYBRID_FEATURES = f"""
SELECT txn_id, class_label, {_SLOT_COLUMNS}, anomaly_score, anomaly_flag FROM {_CARD_SCORES}"""

ANOMALY_LABEL_SEGMENTS = """
SELECT run_id,
       if(true_label = 1, 'Fraud', 'Non-Fraud') || ' / '
           || if(anomaly_flag = 1, 'Anomaly', 'Normal') AS segment,
       count(*) AS n_rows,
       count(*) / sum(count(*)) OVER (PARTITION BY run_id, true_label) AS share_of_label,
       avg(anomaly_score) FILTER (isfinite(anomaly_score)) AS mean_anomaly_score,
       avg(predicted_probability) AS mean_probability
FROM saved_predictions WHERE model = 'hybrid' AND anomaly_flag IS NOT NULL
GROUP BY run_id, true_label, anomaly_flag"""
