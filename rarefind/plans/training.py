"""The main job: prepare a dataset, train three models, then evaluate, explain and save them."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarefind.explain.gain import gain_importance
from rarefind.models.fraud_model import FraudModel
from rarefind.operators.comparison import METRICS, metric_comparison, nested_metrics
from rarefind.operators.confusion import threshold_sweep
from rarefind.operators.diagnostics import score_histogram
from rarefind.operators.ranking import evaluate
from rarefind.plans.charts import write_curves, write_explanation, write_projection
from rarefind.plans.fitting import fit_models, predict
from rarefind.plans.preparation import PreparedData, prepare_hybrid_data
from rarefind.plans.settings import DEFAULT_SETTINGS, Settings
from rarefind.runtime import run_concurrently, materialize
from rarefind.sources.datasets import DataSource, load_labelled
from rarefind.sources.predictions import write_predictions
from rarefind.sources.sinks import collect_as_dict, write_csv, write_report, write_table
from rarefind.sources.storage import write_json

RUN_MANIFEST_FILE = "run.json"
TEST_ROWS_TABLE = "test_rows"
FEATURE_IMPORTANCE_TABLE = "hybrid_feature_importance"


@dataclass(frozen=True, eq=False)
class TrainedRun:
    """The fitted models, their test set predictions and one row of metrics per model."""

    prepared: PreparedData
    models: dict[str, FraudModel]
    predictions: DataFrame
    metrics: DataFrame


def train_and_evaluate(
    spark: SparkSession,
    source: DataSource,
    output_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
) -> TrainedRun:
    """Train the baseline, ablation and hybrid models, and write all results to ``output_dir``.

    Explanations and charts cover the full test set. Output names do not depend on the source or
    the classifier, so rerunning the job overwrites every output.
    """
    prepared = prepare_hybrid_data(load_labelled(spark, source), settings)
    models = fit_models(prepared)
    predictions_df = materialize(predict(models, prepared.test, prepared.id_columns))
    run = TrainedRun(
        prepared,
        models,
        predictions_df,
        materialize(evaluate(predictions_df, ["model"])),
    )

    hybrid = models["hybrid"]
    tables_dir = f"{output_dir}/tables"
    id_columns = prepared.id_columns
    run_concurrently(
        spark,
        [
            partial(_save_models, spark, run, output_dir),
            partial(
                write_table, prepared.test.select("row_id"), output_dir, TEST_ROWS_TABLE
            ),
            partial(_write_summaries, spark, run, output_dir),
            partial(write_predictions, predictions_df, output_dir),
            partial(_write_comparison, run.metrics, tables_dir),
            partial(_write_hybrid_tables, spark, run, tables_dir),
            partial(write_curves, predictions_df, ["model"], tables_dir),
            partial(
                write_projection, prepared.train, prepared.test, id_columns, tables_dir
            ),
            partial(
                write_explanation, hybrid, prepared.test, settings.seed, tables_dir
            ),
        ],
    )
    return run


def get_model_folder(name: str, model: FraudModel) -> str:
    """Return the relative model path for single-model jobs, suffixed with the classifier kind."""
    return f"models/{name}_{model.classifier.kind}"


def _save_models(spark: SparkSession, run: TrainedRun, output_dir: str) -> None:
    model_dirs = {name: f"models/{name}" for name in run.models}
    run.prepared.preprocessor.save(spark, f"{output_dir}/models/preprocessor")
    for name, model in run.models.items():
        model.save(spark, f"{output_dir}/{model_dirs[name]}")
    manifest = {
        "models": model_dirs,
        "data": run.prepared.data.signature(),
        "prediction_schema": run.predictions.schema.toNullable().toDDL(),
    }
    write_json(spark, manifest, f"{output_dir}/{RUN_MANIFEST_FILE}")


def _write_summaries(spark: SparkSession, run: TrainedRun, output_dir: str) -> None:
    summary = run.prepared.summary()
    reports = collect_as_dict(nested_metrics(run.metrics, []))
    metrics_summary = {"dataset_summary": summary, **reports["models"]}
    write_json(spark, summary, f"{output_dir}/dataset_summary.json")
    write_json(spark, metrics_summary, f"{output_dir}/metrics_summary.json")
    write_csv(run.prepared.data.refused_files, output_dir, "refused_files")


def _write_comparison(metrics: DataFrame, folder: str) -> None:
    write_report(metrics.select("model", *METRICS), folder, "model_metrics", "model")
    write_report(metric_comparison(metrics, []), folder, "metric_comparison", "metric")


def _write_hybrid_tables(spark: SparkSession, run: TrainedRun, folder: str) -> None:
    hybrid = run.models["hybrid"]
    predictions_df = run.predictions.filter(F.col("model") == "hybrid")
    gains_df = hybrid.classifier.split_gains(spark)
    feature_names_df = hybrid.feature_names(spark)
    importance_df = gain_importance(
        gains_df, feature_names_df, run.prepared.settings.top_features
    )
    write_report(importance_df, folder, FEATURE_IMPORTANCE_TABLE, "importance_rank")
    write_report(
        threshold_sweep(predictions_df, []), folder, "hybrid_threshold_sweep", "step_no"
    )
    histogram_df = score_histogram(predictions_df, [])
    write_report(histogram_df, folder, "hybrid_score_histogram", "outcome", "bin")
