"""DuckDB SQL equivalents of the evaluation queries."""

from rarefind.queries.inputs_sql import (
    CARDS,
    CONFUSION_COUNT_EXPRS,
    METRIC_EXPRS,
    RUN_METRICS,
    SWEPT_PREDICTIONS,
    evaluation_sql,
)

_METRIC_COLUMNS = '"precision", recall, f1, pr_auc, roc_auc'

_CURVE_POINTS = """(
    SELECT DISTINCT run_id, model, count(*) OVER falling AS n_alerts,
           predicted_probability AS threshold, (sum(true_label) OVER falling)::BIGINT AS tp,
           (sum(true_label) OVER (PARTITION BY run_id, model))::BIGINT AS n_frauds
    FROM saved_predictions
    WINDOW falling AS (PARTITION BY run_id, model ORDER BY predicted_probability DESC))"""

CONFUSION_MATRIX = """
SELECT run_id, model, truth::INT AS true_label, guess::INT AS predicted_label,
       count(*) FILTER (saved.true_label = truth AND saved.predicted_label = guess) AS n_rows
FROM saved_predictions AS saved, range(2) AS truths(truth), range(2) AS guesses(guess)
GROUP BY run_id, model, truth, guess"""

CLASSIFICATION_REPORT = f"""
WITH classes AS (
    SELECT run_id, model, entry, {CONFUSION_COUNT_EXPRS}, {METRIC_EXPRS}, tp + fn AS support,
           (tp + tn) / count(*) AS accuracy
    FROM (
        SELECT run_id, model, class::VARCHAR AS entry, (true_label = class)::INT AS true_label,
               (predicted_label = class)::INT AS predicted_label
        FROM saved_predictions, range(2) AS classes(class))
    GROUP BY run_id, model, entry HAVING tp + fp + fn > 0)
SELECT run_id, model, entry, "precision", recall, f1, support, accuracy FROM classes
UNION ALL
SELECT run_id, model, 'macro avg', avg("precision"), avg(recall), avg(f1), sum(support)::BIGINT,
       max(accuracy)
FROM classes GROUP BY run_id, model
UNION ALL
SELECT run_id, model, 'weighted avg', wavg("precision", support), wavg(recall, support),
       wavg(f1, support), sum(support)::BIGINT, max(accuracy)
FROM classes GROUP BY run_id, model"""

THRESHOLD_SWEEP = f"""
SELECT run_id, model, step_no, threshold, {METRIC_EXPRS},
       (tp + fp) / (tp + fp + fn + tn) AS predicted_positive_rate
FROM (
    SELECT run_id, model, step_no, threshold, {CONFUSION_COUNT_EXPRS}
    FROM {SWEPT_PREDICTIONS} GROUP BY ALL)"""

PR_CURVE = f"""
SELECT run_id, model, n_alerts, threshold, tp, tp / n_alerts AS "precision",
       if(n_frauds = 0, 1, tp / n_frauds) AS recall
FROM {_CURVE_POINTS}
UNION ALL SELECT DISTINCT run_id, model, 0, NULL, 0, 1, 0 FROM saved_predictions"""

BEST_F1_THRESHOLD = f"""
SELECT run_id, model, threshold, tp, n_alerts - tp AS fp, n_frauds - tp AS fn, {METRIC_EXPRS}
FROM {_CURVE_POINTS}
QUALIFY row_number() OVER (PARTITION BY run_id, model ORDER BY f1 DESC, threshold DESC) = 1"""

MODEL_METRICS = (
    f"SELECT run_id, model, n_rows, n_frauds, {_METRIC_COLUMNS} FROM {RUN_METRICS}"
)

METRIC_COMPARISON = f"""
SELECT run_id, metric, max(value) FILTER (model = 'baseline') AS baseline,
       max(value) FILTER (model = 'ablation') AS ablation,
       max(value) FILTER (model = 'hybrid') AS hybrid
FROM {RUN_METRICS} UNPIVOT INCLUDE NULLS (value FOR metric IN ({_METRIC_COLUMNS}))
GROUP BY ALL"""

RUN_VARIANCE_SUMMARY = f"""
SELECT model, count(*) AS n_runs, avg(f1) AS f1_mean, stddev_pop(f1) AS f1_std,
       avg(pr_auc) AS pr_auc_mean, stddev_pop(pr_auc) AS pr_auc_std,
       avg(fp) AS fp_mean, stddev_pop(fp) AS fp_std
FROM {RUN_METRICS} GROUP BY model"""

ABLATION_DISAGREEMENT = """
SELECT run_id, true_label, count(*) AS n_pairs,
       count(*) FILTER (hybrid_right AND ablation_right) AS both_right,
       count(*) FILTER (hybrid_right AND NOT ablation_right) AS only_hybrid_right,
       count(*) FILTER (NOT hybrid_right AND ablation_right) AS only_ablation_right,
       count(*) FILTER (NOT hybrid_right AND NOT ablation_right) AS both_wrong,
       avg(difference) AS mean_abs_difference
FROM (
    SELECT run_id, h.true_label, h.predicted_label = h.true_label AS hybrid_right,
           a.predicted_label = h.true_label AS ablation_right,
           abs(h.predicted_probability - a.predicted_probability) AS difference
    FROM saved_predictions AS h JOIN saved_predictions AS a USING (run_id, txn_id)
    WHERE h.model = 'hybrid' AND a.model = 'ablation')
GROUP BY ALL"""

METRICS_BY_MERCHANT = f"""
SELECT model, merchant_id, n_rows, n_frauds, {_METRIC_COLUMNS}
FROM {evaluation_sql(f"saved_predictions JOIN {CARDS} USING (txn_id)", "model, merchant_id")}"""

PREDICTIONS_CSV_ROUND_TRIP = """
SELECT run_id, model, txn_id, true_label, predicted_label, predicted_probability,
       CASE WHEN model = 'hybrid' AND isfinite(anomaly_score) THEN anomaly_score END
           AS anomaly_score,
       CASE WHEN model = 'hybrid' THEN anomaly_flag END AS anomaly_flag
FROM saved_predictions"""

METRICS_JSON_REPORT = f"""
SELECT run_id, model, {_METRIC_COLUMNS}, (tp + tn) / n_rows AS accuracy, tn, fp, fn, tp
FROM {RUN_METRICS}"""
