"""Queries that evaluate and export saved predictions from previous runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rarefind.operators import comparison, confusion, ranking
from rarefind.operators.comparison import METRICS
from rarefind.plans.seed_study import write_variance_tables
from rarefind.queries.inputs import (
    RUN_MODEL_KEYS,
    distinct,
    resolve_output_dir,
    saved_predictions,
)
from rarefind.runtime import materialize
from rarefind.sources.predictions import (
    read_predictions,
    read_run_reports,
    write_run_predictions,
    write_run_reports,
)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix per run and model."""
    return confusion.confusion_matrix(
        saved_predictions(spark, data_dir), RUN_MODEL_KEYS
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class and average precision, recall, F1 and support per run and model."""
    return confusion.classification_report(
        saved_predictions(spark, data_dir), RUN_MODEL_KEYS
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, F1 and alert rate at 19 thresholds for threshold tuning."""
    return confusion.threshold_sweep(saved_predictions(spark, data_dir), RUN_MODEL_KEYS)


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full precision-recall curve per run and model."""
    return ranking.pr_curve(saved_predictions(spark, data_dir), RUN_MODEL_KEYS)


def best_f1_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the alert threshold that maximises F1 per run and model."""
    return ranking.best_f1_threshold(saved_predictions(spark, data_dir), RUN_MODEL_KEYS)


def model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, F1, and exact average precision and ROC AUC per run and model."""
    return _evaluate_saved_predictions(spark, data_dir).drop(*confusion.CONFUSION_CELLS)


def approx_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate PR AUC and ROC AUC within 0.005 per run and model, without sorting predictions."""
    return ranking.approx_ranking_metrics(
        saved_predictions(spark, data_dir), RUN_MODEL_KEYS
    )


def metric_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each run's five metrics into one column for each of the three models."""
    return comparison.metric_comparison(
        _evaluate_saved_predictions(spark, data_dir), ["run_id"]
    )


def run_variance_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarise how each model's F1, average precision and false positives vary across runs."""
    metrics_df = materialize(_evaluate_saved_predictions(spark, data_dir))
    return write_variance_tables(
        metrics_df, "run_id", resolve_output_dir(spark, output_dir)
    )


def ablation_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count disagreements between the hybrid model and its ablation without anomaly features."""
    predictions_df = saved_predictions(spark, data_dir)
    return confusion.count_model_disagreements(
        predictions_df, ["run_id"], "txn_id", "hybrid", "ablation"
    )


def metrics_by_merchant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute metrics per model and merchant across all runs, for error analysis."""
    merchants_df = distinct(spark, data_dir, "card_txns", "merchant_id")
    predictions_df = saved_predictions(spark, data_dir).join(merchants_df, "txn_id")
    return ranking.evaluate(predictions_df, ["model", "merchant_id"]).drop(
        *confusion.CONFUSION_CELLS
    )


def predictions_csv_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the predictions to one CSV directory per run and model, and read them back."""
    predictions_df = saved_predictions(spark, data_dir)
    output_path = resolve_output_dir(spark, output_dir)
    write_run_predictions(predictions_df, output_path)
    return read_predictions(spark, output_path, predictions_df.schema)


def metrics_json_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one nested JSON report per run, and read back the metrics for each model."""
    output_path = resolve_output_dir(spark, output_dir)
    write_run_reports(
        comparison.nested_metrics(
            _evaluate_saved_predictions(spark, data_dir), ["run_id"]
        ),
        output_path,
    )
    confusion_exprs = [
        f"confusion_matrix[{true_label}][{predicted_label}] AS {cell_name}"
        for cell_name, (
            true_label,
            predicted_label,
        ) in confusion.CONFUSION_CELLS.items()
    ]
    reports_df = read_run_reports(spark, output_path).select(
        *RUN_MODEL_KEYS, "report.*"
    )
    return reports_df.selectExpr(
        *RUN_MODEL_KEYS, *METRICS, "accuracy", *confusion_exprs
    )


def _evaluate_saved_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.evaluate(saved_predictions(spark, data_dir), RUN_MODEL_KEYS)
