"""DuckDB SQL batch queries equivalent to the streaming jobs' final results."""

from rarefind.queries.inputs import CARD_NUMERIC_COLUMNS
from rarefind.queries.inputs_sql import (
    CARDS,
    CONFUSION_COUNT_EXPRS,
    HOUR,
    METRIC_EXPRS,
    PAYMENTS,
    SCORED_FEED,
    SWEPT_PREDICTIONS,
    null_count_sql,
)

_DAY = "floor(time_s / 86400)::BIGINT AS day_no"

STREAM_FRAUD_ALERTS = f"""
SELECT delivery_id, txn_id, merchant_id, predicted_probability, anomaly_score, anomaly_flag
FROM {SCORED_FEED} WHERE predicted_label = 1"""

STREAM_UPSERT_LATEST_SCORES = f"""
SELECT txn_id, delivery_id, amount, anomaly_score, predicted_probability, predicted_label
FROM {SCORED_FEED}
QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY received_at DESC, delivery_id DESC) = 1"""

STREAM_ALERT_RATE_WINDOWS = f"""
SELECT floor(time_s / 3600)::BIGINT AS hour_no, count(*) AS n_deliveries,
       count(*) FILTER (anomaly_score > 0.5) AS n_anomalies,
       count(*) FILTER (predicted_probability > 0.5) AS n_alerts,
       n_alerts / n_deliveries AS alert_rate, avg(predicted_probability) AS mean_probability
FROM {SCORED_FEED} GROUP BY hour_no"""

STREAM_TRAINING_TABLE_INGEST = f"""
SELECT * EXCLUDE (n_arrived), n_arrived - n_rows AS duplicate_rows_removed
FROM (
    SELECT {_DAY}, count(*) AS n_rows, sum(class_label)::BIGINT AS n_positive,
           avg(class_label) AS positive_class_rate,
           {null_count_sql(("merchant_id", *CARD_NUMERIC_COLUMNS))} AS missing_values_total
    FROM {CARDS} GROUP BY day_no)
JOIN (SELECT {_DAY}, count(*) AS n_arrived FROM card_txns GROUP BY day_no) USING (day_no)"""

STREAM_HOURLY_AMOUNT_MEANS = f"""
WITH amounts AS (SELECT {HOUR} AS hour, amount FROM {PAYMENTS})
SELECT hour::INT AS hour, count(amount) AS n_amounts,
       coalesce(avg(amount), overall_mean) AS amount_hour_mean, overall_mean
FROM range(24) AS hours(hour) LEFT JOIN amounts USING (hour),
     (SELECT coalesce(avg(amount), 0) AS overall_mean FROM amounts)
GROUP BY hour, overall_mean"""

STREAM_THRESHOLD_MONITOR = f"""
SELECT model, step_no, threshold, tp, fp, fn, tn, {METRIC_EXPRS},
       (tp + fp) / (tp + fp + fn + tn) AS predicted_positive_rate
FROM (SELECT model, step_no, threshold, {CONFUSION_COUNT_EXPRS} FROM {SWEPT_PREDICTIONS} GROUP BY ALL)"""
