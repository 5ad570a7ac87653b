"""Classification metrics at fixed decision thresholds.

Predictions must have ``true_label``, ``predicted_label`` and ``predicted_probability`` columns.
Metrics are computed separately for each ``by`` group, and rows are partially aggregated to a few
counts before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rarefind.functions.measures import outcome, precision_recall_f1, safe_divide
from rarefind.functions.sql_text import double_literal

# 19 evenly spaced thresholds from 0.05 to 0.95, unrounded.
SWEEP_THRESHOLDS = tuple(0.05 + step * ((0.95 - 0.05) / 18) for step in range(19))

# Maps each confusion matrix cell to its (true label, predicted label).
CONFUSION_CELLS = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}
_CLASS_METRICS = ("precision", "recall", "f1")


def confusion_count_exprs() -> list[Column]:
    """Return aggregate expressions for ``tn``, ``fp``, ``fn`` and ``tp``."""
    return [
        F.expr(
            f"count_if(true_label = {actual} AND predicted_label = {predicted})"
        ).alias(cell)
        for cell, (actual, predicted) in CONFUSION_CELLS.items()
    ]


def accuracy() -> Column:
    """Compute accuracy from the four confusion counts."""
    return F.expr("(tp + tn) / (tp + tn + fp + fn)").alias("accuracy")


def with_outcome(predictions: DataFrame) -> DataFrame:
    """Add an ``outcome`` column: 'TP', 'TN', 'FP' or 'FN'."""
    return predictions.withColumn(
        "outcome", outcome(F.col("true_label"), F.col("predicted_label"))
    )


def confusion_matrix(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the confusion matrix as four rows per group, including zero counts."""
    cells = [
        F.struct(
            F.lit(actual).alias("true_label"),
            F.lit(predicted).alias("predicted_label"),
            F.col(cell).alias("n_rows"),
        )
        for cell, (actual, predicted) in CONFUSION_CELLS.items()
    ]
    return (
        predictions.groupBy(*by)
        .agg(*confusion_count_exprs())
        .select(*by, F.inline(F.array(*cells)))
    )


def outcome_counts(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count rows per observed outcome and rank outcomes by descending count, then by name."""
    counts_df = (
        with_outcome(predictions)
        .groupBy(*by, "outcome")
        .agg(F.count("*").alias("n_rows"))
    )
    rank_window = Window.partitionBy(*by).orderBy(F.desc("n_rows"), "outcome")
    return counts_df.withColumn("size_rank", F.row_number().over(rank_window))


def with_class_report(counts_df: DataFrame) -> DataFrame:
    """Add ``class_report`` to confusion counts: an entry per observed class, then two averages."""

    def build_entry(name: str, metrics: Sequence[Column], support: str) -> Column:
        return F.struct(
            F.lit(name).alias("entry"), *metrics, F.expr(support).alias("support")
        )

    def build_average(
        name: str, negative_weight: Column, positive_weight: Column
    ) -> Column:
        total_weight = negative_weight + positive_weight
        metrics = [
            (
                (negative_weight * neg_value + positive_weight * pos_value)
                / total_weight
            ).alias(metric)
            for metric, neg_value, pos_value in zip(
                _CLASS_METRICS, negative_metrics, positive_metrics
            )
        ]
        return build_entry(name, metrics, "tn + fp + fn + tp")

    negative_metrics = precision_recall_f1("tn", "fn", "fp")
    positive_metrics = precision_recall_f1()
    has_negative = F.expr("tn + fp + fn > 0")
    has_positive = F.expr("tp + fp + fn > 0")
    entries = F.array(
        F.when(has_negative, build_entry("0", negative_metrics, "tn + fp")),
        F.when(has_positive, build_entry("1", positive_metrics, "tp + fn")),
        build_average("macro avg", has_negative.cast("int"), has_positive.cast("int")),
        build_average("weighted avg", F.expr("tn + fp"), F.expr("tp + fn")),
    )
    return counts_df.withColumn("class_report", F.array_compact(entries))


def classification_report(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute precision, recall, F1 and support per class, with macro and weighted averages."""
    counts_df = predictions.groupBy(*by).agg(*confusion_count_exprs())
    return with_class_report(counts_df).select(
        *by, F.inline("class_report"), accuracy()
    )


def sweep_counts(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count rows by label and number of thresholds met. Supports streaming DataFrames."""
    n_met_sql = " + ".join(
        f"int(predicted_probability >= {double_literal(t)})" for t in SWEEP_THRESHOLDS
    )
    grouped = predictions.groupBy(
        *by, "true_label", F.expr(n_met_sql).alias("steps_reached")
    )
    return grouped.agg(F.count("*").alias("n_rows"))


def sweep_metrics_from_counts(counts_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute confusion counts, metrics and alert rate per threshold from ``sweep_counts``."""
    exploded_df = counts_df.select(
        "*", F.posexplode(F.lit(list(SWEEP_THRESHOLDS))).alias("step_no", "threshold")
    )
    count_exprs = [
        F.expr(
            f"sum(if(true_label = {actual} AND int(step_no < steps_reached) = {predicted}, n_rows, 0))"
        ).alias(cell)
        for cell, (actual, predicted) in CONFUSION_CELLS.items()
    ]
    keys = [*by, "step_no", "threshold"]
    alert_rate = safe_divide(F.expr("tp + fp"), F.expr("tp + fp + fn + tn")).alias(
        "predicted_positive_rate"
    )
    confusion_df = exploded_df.groupBy(*keys).agg(*count_exprs)
    return confusion_df.select(
        *keys, "tp", "fp", "fn", "tn", *precision_recall_f1(), alert_rate
    )


def threshold_sweep(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute precision, recall, F1 and alert rate at each threshold (score >= threshold)."""
    return sweep_metrics_from_counts(sweep_counts(predictions, by), by).drop(
        *CONFUSION_CELLS
    )


def count_model_disagreements(
    predictions: DataFrame,
    by: Sequence[str],
    key: str,
    first_model: str,
    second_model: str,
) -> DataFrame:
    """Join two models' predictions on ``key`` and count which model is correct, per true label."""

    def select_model(model: str, alias: str) -> DataFrame:
        prediction = F.struct("true_label", "predicted_label", "predicted_probability")
        return predictions.filter(F.col("model") == model).select(
            *by, key, prediction.alias(alias)
        )

    joined_df = select_model(first_model, "one").join(
        select_model(second_model, "other"), [*by, key]
    )
    first_correct = F.expr("one.predicted_label = one.true_label")
    second_correct = F.expr("other.predicted_label = one.true_label")
    abs_diff = F.expr("abs(one.predicted_probability - other.predicted_probability)")
    return joined_df.groupBy(*by, F.col("one.true_label").alias("true_label")).agg(
        F.count("*").alias("n_pairs"),
        F.count_if(first_correct & second_correct).alias("both_right"),
        F.count_if(first_correct & ~second_correct).alias(f"only_{first_model}_right"),
        F.count_if(~first_correct & second_correct).alias(f"only_{second_model}_right"),
        F.count_if(~first_correct & ~second_correct).alias("both_wrong"),
        F.avg(abs_diff).alias("mean_abs_difference"),
    )
