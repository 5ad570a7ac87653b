"""Model comparison tables built from the output of ``ranking.evaluate``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarefind.operators.confusion import accuracy, with_class_report

MODELS = ("baseline", "ablation", "hybrid")
METRICS = ("precision", "recall", "f1", "pr_auc", "roc_auc")


def metric_comparison(metrics_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Pivot to one row per group and metric, with a column for each model."""
    unpivoted_df = metrics_df.unpivot([*by, "model"], list(METRICS), "metric", "value")
    return unpivoted_df.groupBy(*by, "metric").agg(
        *(
            F.max(F.when(F.col("model") == model, F.col("value"))).alias(model)
            for model in MODELS
        )
    )


def variance_summary(metrics_df: DataFrame) -> DataFrame:
    """Compute the mean and population stddev of F1, PR AUC and false positives per model."""
    return metrics_df.groupBy("model").agg(
        F.count("*").alias("n_runs"),
        *(
            agg_fn(metric).alias(f"{metric}_{suffix}")
            for metric in ("f1", "pr_auc", "fp")
            for suffix, agg_fn in (("mean", F.avg), ("std", F.stddev_pop))
        ),
    )


def nested_metrics(metrics_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return one row per group, with a ``models`` map from model name to its full report."""
    entries = F.transform(
        "class_report",
        lambda entry: F.struct(entry["entry"], entry.dropFields("entry")),
    )
    report = F.struct(
        *METRICS,
        accuracy(),
        F.array(F.array("tn", "fp"), F.array("fn", "tp")).alias("confusion_matrix"),
        F.map_from_entries(entries).alias("classification_report"),
    )
    sorted_reports = F.array_sort(
        F.collect_list(F.struct("model", "report")),
        lambda left, right: F.when(left["model"] < right["model"], -1).otherwise(1),
    )
    return (
        with_class_report(metrics_df)
        .withColumn("report", report)
        .groupBy(*by)
        .agg(F.map_from_entries(sorted_reports).alias("models"))
    )
