"""DuckDB SQL equivalents of the feature queries."""

from rarefind.queries.inputs import (
    CARD_NUMERIC_COLUMNS,
    PAYMENT_NUMERIC_COLUMNS,
    PAYMENT_CATEGORICAL_COLUMNS,
)
from rarefind.queries.inputs_sql import CARDS, FEED, HOUR, NEW_PAYMENTS, PAYMENTS, cells


def scaler_stats_sql(unpivoted_train: str) -> str:
    """Build SQL for each feature's median, mean and scale, excluding all-null features."""
    return f"""(
        SELECT feature, count(*) - count(x) AS n_missing, fill_value,
               avg(coalesce(x, fill_value)) AS center,
               if(min(x) = max(x), 1, stddev_pop(coalesce(x, fill_value))) AS spread
        FROM (SELECT *, median(x) OVER (PARTITION BY feature) AS fill_value FROM {unpivoted_train})
        WHERE fill_value IS NOT NULL GROUP BY ALL)"""


def _pivot_columns_sql(value_column: str, feature_names: tuple[str, ...]) -> str:
    return ", ".join(
        f"max({value_column}) FILTER (feature = '{name}') AS {name}"
        for name in feature_names
    )


_DERIVED_FEATURES = (
    "amount_log",
    "amount_to_median",
    "hour",
    "amount_hour_mean",
    "amount_to_hour_mean",
)

_PREPROCESSING_CTES = f"""
WITH raw AS (
    SELECT *, {HOUR} AS hour
    FROM (SELECT 'payments' AS origin, * FROM {PAYMENTS}
          UNION ALL BY NAME SELECT 'new_payments' AS origin, * FROM {NEW_PAYMENTS})),
train AS (SELECT * FROM raw WHERE origin = 'payments'),
derived AS (
    SELECT *, CASE WHEN amount > -1 THEN ln(1 + amount) END AS amount_log,
           amount / coalesce(nullif(typical, 0), 1) AS amount_to_median,
           coalesce(hour_mean, overall_mean, 0) AS amount_hour_mean,
           amount / if(amount_hour_mean = 0, 1, amount_hour_mean) AS amount_to_hour_mean
    FROM raw
    LEFT JOIN (SELECT hour, avg(amount) AS hour_mean FROM train GROUP BY hour) USING (hour),
         (SELECT median(amount) AS typical, avg(amount) AS overall_mean FROM train)),
number_cells AS {cells("derived", "origin, payment_id", (*PAYMENT_NUMERIC_COLUMNS, *_DERIVED_FEATURES))},
numbers AS (
    SELECT *, coalesce(x, fill_value) AS filled, (filled - center) / spread AS scaled
    FROM number_cells
    JOIN {scaler_stats_sql("(FROM number_cells WHERE origin = 'payments')")} USING (feature)),
text_cells AS {cells("raw", "origin, payment_id", PAYMENT_CATEGORICAL_COLUMNS, "VARCHAR")},
vocabulary AS (
    SELECT place, feature, x AS filled, count(*) AS n,
           (row_number() OVER (PARTITION BY feature ORDER BY x) - 1)::INT AS hot_index
    FROM text_cells WHERE origin = 'payments' AND x IS NOT NULL GROUP BY place, feature, x),
texts AS (
    SELECT *, CASE WHEN commonest IS NOT NULL THEN coalesce(x, commonest) END AS filled
    FROM text_cells LEFT JOIN (
        SELECT feature, first(filled ORDER BY n DESC, filled) AS commonest, count(*) AS n_known
        FROM vocabulary GROUP BY feature) USING (feature)
    WHERE origin = 'new_payments')"""

AMOUNT_FEATURES = f"""
SELECT origin, row_id, CASE WHEN amount > -1 THEN ln(1 + amount) END AS amount_log,
       amount / (SELECT coalesce(nullif(median(amount), 0), 1) FROM {CARDS}) AS amount_to_median
FROM (SELECT 'card_txns' AS origin, txn_id AS row_id, amount FROM {CARDS}
      UNION ALL SELECT 'card_feed', delivery_id, amount FROM {FEED})"""

HOURLY_AMOUNT_FEATURES = f"""{_PREPROCESSING_CTES}
SELECT origin, payment_id, hour, amount_hour_mean, amount_to_hour_mean FROM derived"""

NUMERIC_PREPROCESSOR_FIT = (
    f"SELECT * FROM {scaler_stats_sql(cells(CARDS, 'txn_id', CARD_NUMERIC_COLUMNS))}"
)

IMPUTE_MEDIAN = f"""{_PREPROCESSING_CTES}
SELECT payment_id, {_pivot_columns_sql("filled", PAYMENT_NUMERIC_COLUMNS)}
FROM numbers WHERE origin = 'new_payments' GROUP BY ALL"""

IMPUTE_MOST_FREQUENT = f"""{_PREPROCESSING_CTES}
SELECT payment_id, {_pivot_columns_sql("filled", PAYMENT_CATEGORICAL_COLUMNS)} FROM texts GROUP BY ALL"""

STANDARD_SCALE = f"""{_PREPROCESSING_CTES}
SELECT origin, payment_id, {_pivot_columns_sql("scaled", PAYMENT_NUMERIC_COLUMNS)} FROM numbers GROUP BY ALL"""

ONE_HOT_ENCODE = f"""{_PREPROCESSING_CTES}
SELECT payment_id, feature AS source_column, hot_index, coalesce(n_known, 0)::INT AS n_indicators
FROM texts LEFT JOIN vocabulary USING (feature, filled)"""

FEATURE_LAYOUT = f"""{_PREPROCESSING_CTES}
SELECT (row_number() OVER (ORDER BY feature_role DESC, place, hot_index) - 1)::INT AS slot,
       feature_role[:3] || '__' || report_name AS feature_name, report_name, feature_role,
       feature AS source_column
FROM (
    SELECT DISTINCT 'numeric' AS feature_role, place, 0 AS hot_index, feature,
           feature AS report_name
    FROM numbers
    UNION ALL
    SELECT 'categorical', place, hot_index, feature, feature || '_' || filled FROM vocabulary)"""

PREPROCESS_NEW_PAYMENTS = f"""{_PREPROCESSING_CTES}
SELECT payment_id, 'num__' || feature AS feature, scaled AS value
FROM numbers WHERE origin = 'new_payments'
UNION ALL
SELECT payment_id, 'cat__' || feature || '_' || filled, 1
FROM texts JOIN vocabulary USING (feature, filled)"""
