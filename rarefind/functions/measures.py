"""Column expressions for binary classification metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DECISION_THRESHOLD = 0.5

# Confusion matrix outcomes, indexed by 2 * true label + predicted label.
OUTCOMES = ("TN", "FP", "FN", "TP")
OUTCOME_NAMES = ("True Negative", "False Positive", "False Negative", "True Positive")


def predicted_label(probability: Column) -> Column:
    """Return 1 if the fraud probability exceeds ``DECISION_THRESHOLD``, otherwise 0."""
    return (probability > DECISION_THRESHOLD).cast("int")


def outcome(
    label: Column, prediction: Column, names: tuple[str, ...] = OUTCOMES
) -> Column:
    """Return the confusion matrix outcome (TN, FP, FN or TP) of a prediction."""
    return F.lit(list(names))[2 * label + prediction]


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is zero or either is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def precision_recall_f1(tp: str = "tp", fp: str = "fp", fn: str = "fn") -> list[Column]:
    """Compute ``precision``, ``recall`` and ``f1`` from the named count columns."""
    true_positives = F.col(tp)
    false_positives = F.col(fp)
    false_negatives = F.col(fn)
    return [
        safe_divide(true_positives, true_positives + false_positives).alias(
            "precision"
        ),
        safe_divide(true_positives, true_positives + false_negatives).alias("recall"),
        safe_divide(
            2 * true_positives, 2 * true_positives + false_positives + false_negatives
        ).alias("f1"),
    ]
