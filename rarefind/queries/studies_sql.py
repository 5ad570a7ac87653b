"""DuckDB SQL equivalent of the only end-to-end job whose result is independent of the seed."""

from rarefind.queries.inputs_sql import RUN_METRICS
from rarefind.queries.scoring_sql import GAIN_IMPORTANCE

REPORT_FROM_SAVED_RUN = f"""
SELECT if(item = 'pr_auc', 'ranking', 'confusion') AS section, run_id || '/' || model AS subject,
       item, value
FROM {RUN_METRICS} UNPIVOT (value FOR item IN (pr_auc, tn, fp, fn, tp))
WHERE model IN ('baseline', 'hybrid')
UNION ALL
SELECT 'importance', 'saved_model', feature, importance
FROM ({GAIN_IMPORTANCE}) WHERE importance_rank <= 15"""
