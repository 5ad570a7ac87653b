"""DuckDB SQL fragments shared across the query modules."""

from __future__ import annotations

from collections.abc import Sequence

from rarefind.queries.inputs import CARD_NUMERIC_COLUMNS, CARD_FEATURE_COLUMNS

POSITIVE_LABELS = "('1', 'true', 'yes', 'fraud', 'fraudulent')"
NEGATIVE_LABELS = "('0', 'false', 'no', 'non-fraud', 'legit')"
SAVED_FEATURE_COLUMNS = (*CARD_FEATURE_COLUMNS, "amount_log", "amount_to_median")


def normalize_label_sql(label_expr: str) -> str:
    """Build a SQL expression that trims and lowercases a label."""
    return rf"lower(regexp_replace({label_expr}, '^[\s\pZ\x0b\x85]+|[\s\pZ\x0b\x85]+$', '', 'g'))"


def _deduplicate_sql(table_name: str, double_columns: Sequence[str]) -> str:
    # Use isfinite(): DuckDB can optimise isnan() away based on Parquet statistics that ignore NaN.
    replace_exprs = ", ".join(
        f"if(isfinite({name}), {name}, NULL) AS {name}" for name in double_columns
    )
    return f"(SELECT DISTINCT * REPLACE ({replace_exprs}) FROM {table_name})"


def null_count_sql(columns: Sequence[str]) -> str:
    """Build a SQL aggregate that counts null values across the given columns."""
    return (
        "sum(" + " + ".join(f"({name} IS NULL)::INT" for name in columns) + ")::BIGINT"
    )


def cells(
    relation: str, key_columns: str, columns: Sequence[str], data_type: str = "DOUBLE"
) -> str:
    """Build SQL to unpivot columns to keys, index (``place``), name (``feature``), value (``x``)."""
    cast_exprs = ", ".join(f"{name}::{data_type}" for name in columns)
    return f"""(
        SELECT {key_columns}, unnest(range({len(columns)})) AS place,
               unnest({list(columns)}) AS feature, unnest([{cast_exprs}]) AS x
        FROM {relation})"""


def evaluation_sql(predictions: str, group_keys: str) -> str:
    """Build SQL for confusion counts, precision, recall, F1, PR AUC and ROC AUC per group."""
    return f"""(
        SELECT {group_keys}, count(*) AS n_rows, sum(true_label)::BIGINT AS n_frauds, {CONFUSION_COUNT_EXPRS},
               {METRIC_EXPRS},
               coalesce(avg(precision_here) FILTER (true_label = 1), 0) AS pr_auc,
               (sum(mid_rank) FILTER (true_label = 1) - n_frauds * (n_frauds + 1) / 2)
                   / nullif(n_frauds * (n_rows - n_frauds), 0) AS roc_auc
        FROM (
            SELECT *, avg(true_label) OVER falling AS precision_here,
                   (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank
            FROM {predictions}
            WINDOW falling AS (PARTITION BY {group_keys} ORDER BY predicted_probability DESC),
                   rising AS (PARTITION BY {group_keys} ORDER BY predicted_probability))
        GROUP BY {group_keys})"""


def _average_path_length_sql(n: str) -> str:
    return (
        f"if({n} <= 2, {n} - 1, 2 * (ln({n} - 1) + 0.5772156649) - 2 * ({n} - 1) / {n})"
    )


def _leaf_nodes_sql(trees_table: str, features_table: str) -> str:
    return f"""(
        WITH RECURSIVE walk AS (
            SELECT id, node_id FROM {features_table}, {trees_table} WHERE node_depth = 0
            UNION ALL
            SELECT id, if(slots[slot + 1] < threshold, left_id, right_id)
            FROM walk JOIN {trees_table} USING (node_id) JOIN {features_table} USING (id)
            WHERE NOT is_leaf)
        SELECT * FROM walk JOIN {trees_table} USING (node_id) WHERE is_leaf)"""


def anomaly_scores_sql(relation: str, key_column: str) -> str:
    """Build SQL that adds the published model's feature vector (``slots``) and anomaly columns."""
    derived_features_sql = f"""(
        SELECT *, CASE WHEN amount > -1 THEN ln(1 + amount) END AS amount_log,
               amount / (SELECT fill_value FROM saved_features WHERE feature = 'num__amount')
                   AS amount_to_median
        FROM {relation})"""
    return f"""(
        WITH scaled AS MATERIALIZED (
            SELECT id, list((coalesce(x, fill_value) - center) / spread ORDER BY slot) AS slots
            FROM {cells(derived_features_sql, f"{key_column} AS id", SAVED_FEATURE_COLUMNS)} AS cell
            JOIN saved_features ON saved_features.feature = 'num__' || cell.feature
            GROUP BY id),
        paths AS (
            SELECT id, avg(node_depth + {_average_path_length_sql("n_rows")} ORDER BY tree_id) AS mean_path
            FROM {_leaf_nodes_sql("saved_forest", "scaled")} GROUP BY id)
        SELECT *, pow(2, -mean_path / {_average_path_length_sql("256")}) AS anomaly_score,
               (anomaly_score > 0.5)::INT AS anomaly_flag
        FROM scaled JOIN paths USING (id) JOIN {relation} ON id = {key_column})"""


def fraud_scores_sql(relation: str, key_column: str) -> str:
    """Build SQL that adds the published model's anomaly and prediction columns."""
    return f"""(
        WITH signals AS MATERIALIZED (
            SELECT * REPLACE (slots || [anomaly_score, anomaly_flag] AS slots)
            FROM {anomaly_scores_sql(relation, key_column)}),
        margins AS (
            SELECT id, sum(leaf_value ORDER BY tree_id) AS margin
            FROM {_leaf_nodes_sql("saved_trees", "signals")} GROUP BY id)
        SELECT *, 1 / (1 + exp(-margin)) AS predicted_probability,
               (predicted_probability > 0.5)::INT AS predicted_label
        FROM signals JOIN margins USING (id))"""


_PAYMENT_DOUBLE_COLUMNS = ("time_s", "amount", "distance_km", "basket_kg")

CARDS = _deduplicate_sql("card_txns", CARD_NUMERIC_COLUMNS)
FEED = _deduplicate_sql("card_feed", CARD_NUMERIC_COLUMNS)
PAYMENTS = _deduplicate_sql("payments", _PAYMENT_DOUBLE_COLUMNS)
NEW_PAYMENTS = _deduplicate_sql("new_payments", _PAYMENT_DOUBLE_COLUMNS)
PAYMENT_LABEL = f"({normalize_label_sql('verdict')} IN {POSITIVE_LABELS})::INT"
HOUR = "((floor(time_s / 3600)::BIGINT % 24 + 24) % 24)::INT"

CONFUSION_COUNT_EXPRS = """
    count(*) FILTER (true_label = 0 AND predicted_label = 0) AS tn,
    count(*) FILTER (true_label = 0 AND predicted_label = 1) AS fp,
    count(*) FILTER (true_label = 1 AND predicted_label = 0) AS fn,
    count(*) FILTER (true_label = 1 AND predicted_label = 1) AS tp"""

METRIC_EXPRS = """
    coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1"""

SWEPT_PREDICTIONS = """(
    SELECT run_id, model, true_label, step_no::INT AS step_no,
           0.05::DOUBLE + step_no * ((0.95::DOUBLE - 0.05::DOUBLE) / 18) AS threshold,
           (predicted_probability >= threshold)::INT AS predicted_label
    FROM saved_predictions, range(19) AS steps(step_no))"""

RUN_METRICS = evaluation_sql("saved_predictions", "run_id, model")
SCORED_FEED = fraud_scores_sql(FEED, "delivery_id")
