"""End-to-end fraud model pipeline, from raw columns to predictions."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarefind.functions.measures import predicted_label
from rarefind.models.boosting import BoostedTrees
from rarefind.models.forest import RandomForest
from rarefind.models.isolation import (
    ANOMALY_FEATURES,
    IsolationForest,
    with_anomaly_features,
)
from rarefind.models.logistic import LogisticBaseline
from rarefind.models.preprocessor import Preprocessor
from rarefind.runtime import run_concurrently
from rarefind.sources.storage import (
    exists,
    read_valid_json_files,
    read_json,
    write_json,
)

Classifier = LogisticBaseline | BoostedTrees | RandomForest

VERSIONS_DIR = "versions"

_MANIFEST_FILE = "model.json"
_CLASSIFIERS_BY_KIND = {
    cls.kind: cls for cls in (LogisticBaseline, BoostedTrees, RandomForest)
}


@dataclass(frozen=True, eq=False)
class FraudModel:
    """A preprocessor and a classifier. A hybrid model's ``detector`` adds two anomaly features."""

    preprocessor: Preprocessor
    classifier: Classifier
    detector: IsolationForest | None = None

    def transform(self, raw_df: DataFrame) -> DataFrame:
        """Add ``predicted_probability`` and ``predicted_label``, plus anomaly columns if hybrid.

        Raises:
            KeyError: If the input is missing a column that the model was trained on.
        """
        return self.classify(self.inputs(raw_df))

    def inputs(self, raw_df: DataFrame) -> DataFrame:
        """Add the ``features`` column used as the classifier's input."""
        df = self.preprocessor.transform_sparse(raw_df)
        return (
            with_anomaly_features(self.detector.transform(df)) if self.detector else df
        )

    def classify(self, features_df: DataFrame) -> DataFrame:
        """Add predictions to a DataFrame that already has the classifier's ``features``."""
        scored_df = self.classifier.transform(features_df)
        return scored_df.withColumn(
            "predicted_label", predicted_label(F.col("predicted_probability"))
        )

    def feature_names(self, spark: SparkSession) -> list[str]:
        """Return the display names of the classifier's features, as shown in reports."""
        names = self.preprocessor.report_names(spark)
        return [*names, *ANOMALY_FEATURES] if self.detector else names

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save all fitted stages, overwriting any existing model in ``folder``."""
        save_tasks = [
            partial(self.preprocessor.save, spark, f"{folder}/preprocessor"),
            partial(self.classifier.save, spark, folder),
        ]
        if self.detector:
            save_tasks.append(partial(self.detector.save, spark, f"{folder}/detector"))
        run_concurrently(spark, save_tasks)
        manifest = {
            "classifier": self.classifier.kind,
            "is_hybrid": self.detector is not None,
        }
        write_json(spark, manifest, f"{folder}/{_MANIFEST_FILE}")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> FraudModel:
        """Load the model in ``folder``, falling back to the latest one under ``versions``."""
        if not exists(spark, f"{folder}/{_MANIFEST_FILE}"):
            if latest_model := cls.load_latest(spark, f"{folder}/{VERSIONS_DIR}/*"):
                return latest_model
            raise FileNotFoundError(f"No model is saved in {folder}.")
        manifest = read_json(spark, f"{folder}/{_MANIFEST_FILE}")
        return cls(
            Preprocessor.load(spark, f"{folder}/preprocessor"),
            _CLASSIFIERS_BY_KIND[manifest["classifier"]].load(spark, folder),
            (
                IsolationForest.load(spark, f"{folder}/detector")
                if manifest["is_hybrid"]
                else None
            ),
        )

    @classmethod
    def load_latest(cls, spark: SparkSession, folder_glob: str) -> FraudModel | None:
        """Load the latest fully saved model matching ``folder_glob``, or return ``None``.

        The manifest is written last, so an interrupted save leaves it missing or truncated.
        """
        manifest_paths = list(
            read_valid_json_files(spark, f"{folder_glob}/{_MANIFEST_FILE}")
        )
        return (
            cls.load(spark, manifest_paths[-1].removesuffix(f"/{_MANIFEST_FILE}"))
            if manifest_paths
            else None
        )
