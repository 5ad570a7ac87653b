"""DuckDB SQL equivalents of the sampling queries whose results are independent of the seed."""

from rarefind.queries.features_sql import scaler_stats_sql
from rarefind.queries.inputs import CARD_FEATURE_COLUMNS
from rarefind.queries.inputs_sql import CARDS, PAYMENT_LABEL, PAYMENTS, cells

SPLIT_SUMMARY = f"""
WITH sizes AS (
    SELECT count(*) AS n, sum({PAYMENT_LABEL})::BIGINT AS positives, (n + 4) // 5 AS t,
           t * positives // n + (t * positives % n > t * (n - positives) % n)::INT AS held_out
    FROM {PAYMENTS})
SELECT *, n_positive / n_rows AS positive_rate
FROM (
    SELECT 'test' AS split, t AS n_rows, held_out AS n_positive FROM sizes
    UNION ALL SELECT 'train', n - t, positives - held_out FROM sizes)"""

MINORITY_NEIGHBOURS = f"""
WITH card_cells AS {cells(CARDS, "txn_id, class_label", CARD_FEATURE_COLUMNS)},
points AS (
    SELECT txn_id, list((coalesce(x, fill_value) - center) / spread ORDER BY place) AS point
    FROM card_cells JOIN {scaler_stats_sql("card_cells")} USING (feature)
    WHERE class_label = (SELECT (avg(class_label) <= 0.5)::INT FROM card_cells)
    GROUP BY txn_id)
SELECT txn_id, row_number() OVER (PARTITION BY txn_id ORDER BY distance, neighbour_id)::INT
           AS neighbour_rank, neighbour_id, distance
FROM (
    SELECT one.txn_id, other.txn_id AS neighbour_id,
           list_distance(one.point, other.point) AS distance
    FROM points AS one JOIN points AS other ON one.txn_id <> other.txn_id)
QUALIFY neighbour_rank <= 5"""

BALANCED_CV_FOLDS = f"""
WITH dealt AS (
    SELECT class_label, (row_number() OVER (ORDER BY class_label) - 1) % 3 AS own_fold
    FROM {CARDS}),
sides AS (
    SELECT fold::INT AS fold, if(fold = own_fold, 'validation', 'train') AS side, class_label,
           count(*) AS real_rows
    FROM dealt, range(3) AS folds(fold) GROUP BY ALL)
SELECT *, if(side = 'train', max(real_rows) OVER (PARTITION BY fold, side) - real_rows, 0)
           AS synthetic_rows
FROM sides"""
