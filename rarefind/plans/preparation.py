"""Build training and test feature matrices from a labelled dataset without test set leakage."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarefind.functions.names import to_original_name
from rarefind.functions.sql_text import quote_identifier
from rarefind.models.amounts import derived_feature_names
from rarefind.models.isolation import IsolationForest
from rarefind.models.preprocessor import Preprocessor
from rarefind.operators.cleaning import infer_column_roles
from rarefind.operators.profiling import dataset_summary, split_summary
from rarefind.operators.sampling import stratified_split
from rarefind.plans.settings import DEFAULT_SETTINGS, Settings
from rarefind.runtime import run_concurrently
from rarefind.sources.datasets import DataSource, LabelledData, load_labelled
from rarefind.sources.sinks import collect_as_dict, write_csv, write_table
from rarefind.sources.storage import write_json
from rarefind.sources.workspace import materialize_to_parquet


@dataclass(frozen=True, eq=False)
class PreparedData:
    """Labelled rows with ``split`` and ``features``, plus anomaly columns if a detector is set."""

    data: LabelledData
    settings: Settings
    rows: DataFrame
    preprocessor: Preprocessor
    detector: IsolationForest | None = None

    @property
    def train(self) -> DataFrame:
        return self.rows.filter(F.col("split") == "train")

    @property
    def test(self) -> DataFrame:
        return self.rows.filter(F.col("split") == "test")

    @property
    def id_columns(self) -> list[str]:
        """The user-facing ID column names, quoted for use in ``select``."""
        return [quote_identifier(name) for name in self.data.id_columns]

    def summary(self) -> dict[str, Any]:
        """Return summary statistics for the dataset, its splits and the feature matrix."""
        stats = collect_as_dict(profile_dataset(self.data))
        for split in sorted(split_summary(self.rows).collect(), reverse=True):
            stats[f"{split['split']}_rows"] = split.n_rows
            stats[f"{split['split']}_positive_rate"] = split.positive_rate
        return stats | {"processed_feature_count": self.preprocessor.width}


def profile_dataset(data: LabelledData) -> DataFrame:
    """Return a one-row dataset summary whose feature list includes the derived features."""
    numeric_cols, _ = infer_column_roles(data.rows.schema, data.features)
    features = [
        *map(to_original_name, data.features),
        *derived_feature_names(numeric_cols),
    ]
    return dataset_summary(data.rows, data.n_columns, features)


def prepare_data(
    data: LabelledData, settings: Settings, dense: bool = False
) -> PreparedData:
    """Split the data, fit the preprocessor on the training set and transform all rows."""
    split_df = stratified_split(data.rows, settings.test_share, settings.seed)
    train_df = split_df.filter(F.col("split") == "train")
    preprocessor = Preprocessor.fit(train_df, data.features, data.source_columns)
    transform = preprocessor.transform if dense else preprocessor.transform_sparse
    return PreparedData(data, settings, transform(split_df), preprocessor)


def prepare_hybrid_data(data: LabelledData, settings: Settings) -> PreparedData:
    """Run ``prepare_data``, fit an isolation forest on the training set and score all rows once."""
    prepared = prepare_data(data, settings)
    detector = IsolationForest.fit(
        prepared.train, settings.seed, settings.isolation_trees
    )
    partitioned_df = materialize_to_parquet(
        detector.transform(prepared.rows), "prepared-rows", ["split"]
    )
    scored = replace(prepared, rows=partitioned_df)
    if settings.contamination is not None:
        detector = detector.calibrated(scored.train, settings.contamination)
    flagged_df = scored.rows.withColumn("anomaly_flag", detector.flag())
    return replace(scored, rows=flagged_df, detector=detector)


def write_matrices(
    spark: SparkSession,
    source: DataSource,
    output_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write the matrices partitioned by ``split``, the feature names, preprocessor and summary."""
    prepared = prepare_data(load_labelled(spark, source), settings, dense=True)
    matrix_df = prepared.rows.select(*prepared.id_columns, "label", "features", "split")
    layout_df = prepared.preprocessor.layout(spark).orderBy("slot")
    written_df, *_ = run_concurrently(
        spark,
        [
            partial(write_table, matrix_df, output_dir, "matrices", "split"),
            partial(write_csv, layout_df, output_dir, "feature_names"),
            partial(
                prepared.preprocessor.save, spark, f"{output_dir}/models/preprocessor"
            ),
            lambda: write_json(
                spark, prepared.summary(), f"{output_dir}/dataset_summary.json"
            ),
        ],
    )
    return written_df.select(*prepared.id_columns, "label", "split", "features")
