"""Loaders for a hybrid model published as saved_features, saved_forest and saved_trees tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import SparkSession

from rarefind.models.amounts import AMOUNT_FEATURES, AmountFeatures
from rarefind.models.boosting import BoostedTrees
from rarefind.models.categorical import CategoryEncoder
from rarefind.models.fraud_model import FraudModel
from rarefind.models.isolation import IsolationForest
from rarefind.models.numeric import NumericStats, NumericScaler
from rarefind.models.preprocessor import NUMERIC_PREFIX, Preprocessor
from rarefind.runtime import run_concurrently
from rarefind.sources.csv_files import CsvColumn
from rarefind.sources.tables import read_table

MAX_FEATURES = 100_000


def load_published_preprocessor(spark: SparkSession, folder: str) -> Preprocessor:
    """Load the published model's amount features, imputation values and scaling parameters."""
    features_df = read_table(spark, folder, "saved_features")
    rows = sorted(features_df.take(MAX_FEATURES + 1), key=lambda row: row.slot)
    if len(rows) > MAX_FEATURES or [row.slot for row in rows] != list(range(len(rows))):
        raise ValueError(
            "The saved features are too many, or their slots have gaps or repeats."
        )
    features = tuple(
        NumericStats(
            row.feature.removeprefix(NUMERIC_PREFIX),
            row.fill_value,
            row.center,
            row.spread,
        )
        for row in rows
    )
    medians = {stats.feature: stats.fill_value for stats in features}
    amounts = AmountFeatures("amount", medians["amount"])
    source_names = [name for name in medians if name not in AMOUNT_FEATURES]
    columns = tuple(
        CsvColumn(name, name, "double", is_feature=True) for name in source_names
    )
    scaler = NumericScaler(features)
    return Preprocessor(amounts, None, scaler, CategoryEncoder.empty(spark), columns)


def load_published_detector(spark: SparkSession, folder: str) -> IsolationForest:
    """Load the published model's isolation forest."""
    return IsolationForest.from_nodes(read_table(spark, folder, "saved_forest"))


def load_published_classifier(spark: SparkSession, folder: str) -> BoostedTrees:
    """Load the published model's boosted trees."""
    return BoostedTrees.from_nodes(read_table(spark, folder, "saved_trees"))


def load_published_model(spark: SparkSession, folder: str) -> FraudModel:
    """Load all stages of the published model."""
    loaders = (
        load_published_preprocessor,
        load_published_classifier,
        load_published_detector,
    )
    return FraudModel(
        *run_concurrently(spark, [partial(loader, spark, folder) for loader in loaders])
    )


def load_published_anomaly_stages(
    spark: SparkSession, folder: str
) -> tuple[Preprocessor, IsolationForest]:
    """Load only the stages needed for anomaly scoring, skipping the classifier."""
    loaders = load_published_preprocessor, load_published_detector
    return tuple(
        run_concurrently(spark, [partial(loader, spark, folder) for loader in loaders])
    )
