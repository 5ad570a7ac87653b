"""Retrain the hybrid model and promote it only if it outperforms the current model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarefind.models.fraud_model import VERSIONS_DIR, FraudModel
from rarefind.operators.comparison import METRICS
from rarefind.operators.ranking import evaluate
from rarefind.plans.fitting import fit_models
from rarefind.plans.preparation import prepare_hybrid_data
from rarefind.plans.settings import DEFAULT_SETTINGS, Settings
from rarefind.runtime import materialize, union_by_name
from rarefind.sources.datasets import DataSource, load_labelled
from rarefind.sources.sinks import write_report
from rarefind.sources.storage import glob_paths, write_json

# Floating-point summation order is nondeterministic, so equal PR AUCs may differ by this much.
_METRIC_TOLERANCE = 1e-13


def retrain_and_promote(
    spark: SparkSession,
    source: DataSource,
    current_model: FraudModel,
    service_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compare a 'retrained' hybrid model with the 'saved' one on the same test set.

    The model with the higher average precision is saved as a new version in ``service_dir``, along
    with both models' metrics and the decision. Ties keep the current model. ``FraudModel.load``
    reads the latest complete version in that directory, so a failed run leaves the previous
    version in service.

    Returns both models' test predictions with ``pr_auc`` and ``in_service`` columns.
    """
    prepared = prepare_hybrid_data(load_labelled(spark, source), settings)
    models = {
        "saved": current_model,
        "retrained": fit_models(prepared, ["hybrid"])["hybrid"],
    }
    predictions_df = materialize(
        union_by_name(
            model.transform(prepared.test).select(
                *prepared.id_columns,
                F.lit(name).alias("model"),
                F.col("label").alias("true_label"),
                "predicted_probability",
                "predicted_label",
            )
            for name, model in models.items()
        )
    )
    metrics_df = materialize(
        evaluate(predictions_df, ["model"]).select("model", *METRICS)
    )
    pr_aucs = dict(metrics_df.select("model", "pr_auc").collect())
    best_model_name = (
        "retrained"
        if pr_aucs["retrained"] > pr_aucs["saved"] + _METRIC_TOLERANCE
        else "saved"
    )

    version_dir = _next_version_path(spark, service_dir)
    write_report(metrics_df, version_dir, "metrics", "model")
    write_json(
        spark,
        {"in_service": best_model_name, "pr_auc": pr_aucs},
        f"{version_dir}/decision.json",
    )
    models[best_model_name].save(spark, version_dir)
    pr_auc = F.when(F.col("model") == "saved", pr_aucs["saved"]).otherwise(
        pr_aucs["retrained"]
    )
    return predictions_df.withColumns(
        {"pr_auc": pr_auc, "in_service": F.col("model") == best_model_name}
    )


def _next_version_path(spark: SparkSession, service_dir: str) -> str:
    version_dirs = glob_paths(spark, f"{service_dir}/{VERSIONS_DIR}/[0-9]*")
    next_version = int(version_dirs[-1].rpartition("/")[2]) + 1 if version_dirs else 1
    return f"{service_dir}/{VERSIONS_DIR}/{next_version:06d}"
