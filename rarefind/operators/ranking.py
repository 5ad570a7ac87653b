"""Ranking metrics: how well ``predicted_probability`` ranks frauds above other rows.

Rows are first aggregated to counts per distinct score, so ties are handled together. The counts are
then accumulated in descending score order with ``with_running_totals``, which distributes a large
group across many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rarefind.functions.measures import precision_recall_f1
from rarefind.operators.confusion import CONFUSION_CELLS, confusion_count_exprs
from rarefind.operators.ordering import with_running_totals
from rarefind.runtime import materialize_and_broadcast_if_fits

_SCORE_COLUMN = "predicted_probability"
_COUNT_COLUMNS = ("n_rows", "n_frauds")

# Using 2 ** 11 - 1 fraud score quantiles as bin edges keeps the error of both AUCs below 0.005.
_SEARCH_STEPS = 11
_EDGE_ACCURACY = 20_000


def _row_count_exprs() -> list[Column]:
    return [F.count("*").alias("n_rows"), F.sum("true_label").alias("n_frauds")]


def _cumulative_counts_by_score(
    predictions: DataFrame, by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    score_counts_df = predictions.groupBy(*by, _SCORE_COLUMN).agg(
        *_row_count_exprs(), *extra_aggs
    )
    return with_running_totals(
        score_counts_df, by, F.desc(_SCORE_COLUMN), _COUNT_COLUMNS
    )


def _compute_aucs(
    cumulative_df: DataFrame, by: Sequence[str], *extra_count_cols: str
) -> DataFrame:
    """Aggregate cumulative counts into step-wise PR AUC and ROC AUC."""
    # Decimal sums are order-independent, so identical rankings produce exactly equal AUCs.
    weighted_precision = (
        "cast(n_frauds * (running_n_frauds / running_n_rows) AS decimal(38, 22))"
    )
    precision_sum = f"double(sum({weighted_precision}) FILTER (WHERE n_frauds > 0))"
    concordant_pairs = "sum((n_rows - n_frauds) * (running_n_frauds - n_frauds / 2))"
    total_pairs = "double(sum(n_frauds)) * sum(n_rows - n_frauds)"
    return cumulative_df.groupBy(*by).agg(
        *(F.sum(name).alias(name) for name in (*_COUNT_COLUMNS, *extra_count_cols)),
        F.expr(f"coalesce(try_divide({precision_sum}, sum(n_frauds)), 0D)").alias(
            "pr_auc"
        ),
        F.expr(f"try_divide({concordant_pairs}, {total_pairs})").alias("roc_auc"),
    )


def ranking_metrics(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute exact average precision (``pr_auc``, 0 without frauds) and ``roc_auc`` per group.

    Tied pairs count as half towards ``roc_auc``, which is null unless both classes are present.
    """
    return _compute_aucs(_cumulative_counts_by_score(predictions, by), by)


def ranking_metrics_from_counts(
    counts_df: DataFrame, by: Sequence[str], score_col: str
) -> DataFrame:
    """Compute ``ranking_metrics`` from pre-aggregated ``n_rows`` and ``n_frauds`` per score."""
    score_counts_df = counts_df.groupBy(*by, score_col).agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )
    return _compute_aucs(
        with_running_totals(score_counts_df, by, F.desc(score_col), _COUNT_COLUMNS), by
    )


def evaluate(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute confusion counts, precision, recall, F1, PR AUC and ROC AUC from a single scan."""
    metrics_df = _compute_aucs(
        _cumulative_counts_by_score(predictions, by, *confusion_count_exprs()),
        by,
        *CONFUSION_CELLS,
    )
    return metrics_df.select(
        *by,
        *_COUNT_COLUMNS,
        *CONFUSION_CELLS,
        *precision_recall_f1(),
        "pr_auc",
        "roc_auc",
    )


def pr_curve(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return one PR curve point per distinct score, plus a zero-alert point with null threshold."""
    point = F.struct(
        F.col("running_n_rows").alias("n_alerts"),
        F.col(_SCORE_COLUMN).alias("threshold"),
        F.col("running_n_frauds").alias("tp"),
        F.expr("running_n_frauds / running_n_rows").alias("precision"),
        F.expr("coalesce(try_divide(running_n_frauds, total_n_frauds), 1D)").alias(
            "recall"
        ),
    )
    end_point = F.expr(
        "struct(0L AS n_alerts, double(NULL) AS threshold, 0L AS tp, 1D AS precision, 0D AS recall)"
    )
    is_top_score = F.col("running_n_rows") == F.col("n_rows")
    points = F.when(is_top_score, F.array(end_point, point)).otherwise(F.array(point))
    return _cumulative_counts_by_score(predictions, by).select(*by, F.inline(points))


def best_f1_threshold(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Find the alert threshold that maximises F1, breaking ties by the highest threshold."""
    candidates_df = _cumulative_counts_by_score(predictions, by).select(
        *by,
        F.col(_SCORE_COLUMN).alias("threshold"),
        F.col("running_n_frauds").alias("tp"),
        F.expr("running_n_rows - running_n_frauds").alias("fp"),
        F.expr("total_n_frauds - running_n_frauds").alias("fn"),
    )
    candidate = F.struct("threshold", "tp", "fp", "fn", "precision", "recall", "f1")
    return (
        candidates_df.select("*", *precision_recall_f1())
        .groupBy(*by)
        .agg(F.max_by(candidate, F.struct("f1", "threshold")).alias("best"))
        .select(*by, "best.*")
    )


def approx_ranking_metrics(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Approximate ``ranking_metrics`` to within 0.005, using at most 4095 bins per group.

    Scores between two adjacent quantiles of the group's fraud scores are treated as tied. Each such
    bin holds less than 0.06% of the frauds regardless of class imbalance or score distribution,
    which bounds the error. Scores equal to a quantile get their own bin.
    """
    scores_df = predictions.select(
        F.struct(*by).alias("group"), "true_label", _SCORE_COLUMN
    )
    n_edges = 2**_SEARCH_STEPS - 1
    probabilities = ", ".join(f"{edge / (n_edges - 1)}D" for edge in range(n_edges))
    quantiles = F.expr(
        f"percentile_approx({_SCORE_COLUMN}, array({probabilities}), {_EDGE_ACCURACY})"
    )
    edges_df = (
        scores_df.filter("true_label = 1")
        .groupBy("group")
        .agg(F.array_distinct(quantiles).alias("edges"))
    )

    # Binary search for the number of edges below the score, unrolled so it stays in codegen.
    binned_df = scores_df.join(
        materialize_and_broadcast_if_fits(edges_df), "group", "left"
    ).withColumn("below", F.lit(0))
    for stride in (2**step for step in reversed(range(_SEARCH_STEPS))):
        is_below = f"get(edges, below + {stride - 1}) < {_SCORE_COLUMN}"
        binned_df = binned_df.withColumn(
            "below", F.expr(f"below + if({is_below}, {stride}, 0)")
        )
    bin_idx = F.expr(f"2 * below + int(get(edges, below) <=> {_SCORE_COLUMN})").alias(
        "band"
    )

    cumulative_window = Window.partitionBy("group").orderBy(F.desc("band"))
    cumulative_df = (
        binned_df.groupBy("group", bin_idx)
        .agg(*_row_count_exprs())
        .withColumns(
            {
                f"running_{name}": F.sum(name).over(cumulative_window)
                for name in _COUNT_COLUMNS
            }
        )
    )
    return _compute_aucs(cumulative_df, ["group"]).select(
        "group.*", *_COUNT_COLUMNS, "pr_auc", "roc_auc"
    )
