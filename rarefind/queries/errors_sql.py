"""DuckDB SQL equivalents of the error analysis queries."""

from rarefind.queries.inputs import CARD_NUMERIC_COLUMNS
from rarefind.queries.inputs_sql import CARDS, cells

_OUTCOME_EXPR = (
    "if(true_label = predicted_label, 'T', 'F') || if(predicted_label = 1, 'P', 'N')"
)

_CARD_OUTCOMES = f"""(
    SELECT *, {_OUTCOME_EXPR} AS outcome FROM saved_predictions JOIN {CARDS} USING (txn_id)
    WHERE model = 'hybrid')"""

_FEATURE_VALUES = f"(FROM {cells(_CARD_OUTCOMES, 'run_id, outcome', CARD_NUMERIC_COLUMNS)} WHERE x IS NOT NULL)"


def _binned_sql(relation: str, partition_by: str, n_bins: int) -> str:
    return f"""(
        SELECT *, least({n_bins - 1}, floor((x - range_low) / (range_high - range_low) * {n_bins}))
                   AS own_bin, unnest(range({n_bins}))::INT AS bin
        FROM (
            SELECT *, if(low = high, low - 0.5, low) AS range_low,
                   if(low = high, high + 0.5, high) AS range_high
            FROM (
                SELECT *, min(x) OVER whole AS low, max(x) OVER whole AS high
                FROM {relation} WINDOW whole AS (PARTITION BY {partition_by}))))"""


OUTCOME_COUNTS = f"""
SELECT *, row_number() OVER (PARTITION BY run_id, model ORDER BY n_rows DESC, outcome)::INT
           AS size_rank
FROM (
    SELECT run_id, model, {_OUTCOME_EXPR} AS outcome, count(*) AS n_rows
    FROM saved_predictions GROUP BY ALL)"""

MISCLASSIFIED_TRANSACTIONS = f"""
SELECT run_id, txn_id, outcome, predicted_probability, anomaly_flag, merchant_id,
       {", ".join(CARD_NUMERIC_COLUMNS)}
FROM {_CARD_OUTCOMES} WHERE outcome IN ('FP', 'FN')"""

SCORE_HISTOGRAM = f"""
WITH scores AS (
    SELECT run_id, predicted_probability AS x,
           if((x >= 0.5) = (true_label = 1), 'True ', 'False ')
               || if(x >= 0.5, 'Positive', 'Negative') AS outcome
    FROM saved_predictions WHERE model = 'hybrid')
SELECT run_id, outcome, bin, range_low, range_high, count(*) FILTER (own_bin = bin) AS n_rows
FROM {_binned_sql("scores", "run_id, outcome", 30)} GROUP BY ALL"""

TOP_VARIANCE_FEATURES = f"""
SELECT run_id,
       row_number() OVER (PARTITION BY run_id ORDER BY var_samp(x) DESC, place)::INT
           AS variance_rank,
       feature, count(*) AS n_values, var_samp(x) AS variance
FROM {_FEATURE_VALUES} GROUP BY run_id, place, feature HAVING n_values > 1 QUALIFY variance_rank <= 6"""

FEATURE_DENSITY_BY_OUTCOME = f"""
SELECT run_id, feature, outcome, bin, range_low, range_high,
       count(*) FILTER (own_bin = bin) AS n_rows,
       n_rows / (count(*) * (range_high - range_low) / 40) AS density
FROM {_binned_sql(_FEATURE_VALUES, "run_id, feature", 40)}
GROUP BY run_id, feature, outcome, bin, range_low, range_high"""
