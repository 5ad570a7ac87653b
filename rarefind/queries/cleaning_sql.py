"""DuckDB SQL equivalents of the cleaning queries."""

from rarefind.queries.inputs import (
    CARD_FEATURE_COLUMNS,
    PAYMENT_NUMERIC_COLUMNS,
    PAYMENT_CATEGORICAL_COLUMNS,
)
from rarefind.queries.inputs_sql import CARDS, PAYMENT_LABEL, PAYMENTS, null_count_sql

DROP_DUPLICATE_ROWS = f"""
SELECT merchant_id, {", ".join(CARD_FEATURE_COLUMNS)}, class_label, copies
FROM {CARDS} JOIN (SELECT txn_id, count(*) AS copies FROM card_txns GROUP BY ALL) USING (txn_id)"""

COERCE_BINARY_TARGET = (
    f"SELECT payment_id, verdict, {PAYMENT_LABEL} AS label FROM {PAYMENTS}"
)

DATASET_SUMMARY = f"""
WITH described AS (SELECT list(column_name) AS names FROM (DESCRIBE payments))
SELECT count(*) AS n_rows,
       (SELECT len(names)::INT FROM described) AS n_columns,
       (SELECT array_to_string(
            [n FOR n IN names IF n NOT IN ('verdict', 'payment_id', 'account_id', 'memo')]
            || ['amount_log', 'amount_to_median']
            || ['hour', 'amount_hour_mean', 'amount_to_hour_mean'],
            ',') FROM described) AS feature_columns,
       avg({PAYMENT_LABEL}) AS positive_class_rate,
       {null_count_sql(("account_id", *PAYMENT_NUMERIC_COLUMNS, *PAYMENT_CATEGORICAL_COLUMNS, "memo"))}
           AS missing_values_total,
       (SELECT count(*) FROM payments) - count(*) AS duplicate_rows_removed
FROM {PAYMENTS}"""

CLASS_WEIGHTS = f"""
SELECT txn_id, class_label,
       count(*) OVER () / (2 * count(*) OVER (PARTITION BY class_label)) AS balanced_weight,
       if(class_label = 1, sum(1 - class_label) OVER () / sum(class_label) OVER (), 1)
           AS boosting_weight
FROM {CARDS}"""
