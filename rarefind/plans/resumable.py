"""Gradient boosting with checkpoints, so that an interrupted run can resume."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarefind.models.boosting import BoostingRun, BoostingTask, TrainingSet
from rarefind.models.fraud_model import FraudModel
from rarefind.models.preprocessor import Preprocessor
from rarefind.operators.balance import ClassCounts
from rarefind.plans.settings import DEFAULT_SETTINGS, Settings
from rarefind.sources.datasets import LabelledData
from rarefind.sources.storage import claim_checkpoint

TREES_PER_CHECKPOINT = 50


def train_with_checkpoints(
    data: LabelledData,
    output_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    stop_after: int | None = None,
    trees_per_checkpoint: int = TREES_PER_CHECKPOINT,
) -> FraudModel:
    """Fit class-weighted boosted trees on all rows, resuming from any checkpoint in ``output_dir``.

    To limit its duration, a run stops once the model has ``stop_after`` trees. The run that
    completes training saves the model under ``model``; the result matches an uninterrupted run.

    Raises:
        ValueError: the checkpoint was created with different data or settings.
    """
    spark = data.rows.sparkSession
    params = settings.boosting
    checkpoint_dir = f"{output_dir}/progress"
    metadata = {"params": asdict(params), "seed": settings.seed, **data.signature()}
    claim_checkpoint(spark, metadata, f"{checkpoint_dir}/training.json")
    model = FraudModel.load_latest(spark, f"{checkpoint_dir}/trees-*")
    if model:
        preprocessor = model.preprocessor
        existing_trees = model.classifier.trees
    else:
        preprocessor = Preprocessor.fit(data.rows, data.features, data.source_columns)
        existing_trees = []

    max_trees = min(stop_after or params.n_estimators, params.n_estimators)
    if len(existing_trees) < max_trees:
        training_set = TrainingSet.of(preprocessor.transform_sparse(data.rows))
        with BoostingRun(
            [BoostingTask(training_set, params, settings.seed, grown=existing_trees)]
        ) as run:
            for n_trees in [
                *range(
                    len(existing_trees) + trees_per_checkpoint,
                    max_trees,
                    trees_per_checkpoint,
                ),
                max_trees,
            ]:
                model = FraudModel(preprocessor, *run.grow(up_to=n_trees))
                model.save(spark, f"{checkpoint_dir}/trees-{n_trees:09d}")
    if max_trees == params.n_estimators:
        model.save(spark, f"{output_dir}/model")
    return model


def compute_training_losses(data: LabelledData, model: FraudModel) -> DataFrame:
    """Return the class-weighted log loss over all rows after each boosting iteration."""
    weight = ClassCounts.of(data.rows).boosting_weight(F.col("label"))
    return model.classifier.loss_curve(model.inputs(data.rows), weight)
