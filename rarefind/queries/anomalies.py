"""Anomaly scoring of transactions with a newly fitted or the published isolation forest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarefind.models.isolation import (
    ANOMALY_FEATURES,
    IsolationForest,
    validate_contamination,
)
from rarefind.models.published import load_published_anomaly_stages
from rarefind.models.trees import format_node_table
from rarefind.operators.diagnostics import anomaly_segments, contamination_cutoffs
from rarefind.plans.settings import SEED
from rarefind.queries import inputs
from rarefind.queries.inputs import CARD_FEATURE_COLUMNS
from rarefind.runtime import materialize
from rarefind.sources.sinks import write_table

CONTAMINATION = 0.02
CONTAMINATIONS_PER_MILLE = (1, 5, 10, 20, 50, 100)


def isolation_forest_fit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save an isolation forest and scaler on card transactions; return one row per node."""
    cards_df, scaler = inputs.load_scaled_cards(spark, data_dir)
    forest = IsolationForest.fit(cards_df, SEED)
    model_dir = inputs.resolve_output_dir(spark, output_dir)
    scaler.save(spark, model_dir)
    forest.save(spark, model_dir)
    return format_node_table(forest.nodes(spark), scaler.names)


def anomaly_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an unsupervised forest and return each card transaction's anomaly score and flag."""
    cards_df, _ = inputs.load_scaled_cards(spark, data_dir)
    scored_df = IsolationForest.fit(cards_df, SEED).transform(cards_df)
    return inputs.restore_card_column_names(
        scored_df.select("row_id", "label", *ANOMALY_FEATURES)
    )


def anomaly_score_saved_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published forest's mean path length, anomaly score and flag per feed delivery."""
    preprocessor, forest = load_published_anomaly_stages(spark, data_dir)
    feed_df = inputs.distinct(
        spark, data_dir, "card_feed", "txn_id", *CARD_FEATURE_COLUMNS
    )
    scored_df = forest.transform(preprocessor.transform(feed_df))
    return scored_df.select("delivery_id", "txn_id", "mean_path", *ANOMALY_FEATURES)


def anomaly_flag_contamination(
    spark: SparkSession, data_dir: str, contamination: float = CONTAMINATION
) -> DataFrame:
    """Flag historical and new transactions above the ``1 - contamination`` historical quantile."""
    validate_contamination(contamination)
    preprocessor, forest = load_published_anomaly_stages(spark, data_dir)
    combined_df = inputs.union_with_origin(
        "row_id",
        card_txns=inputs.distinct(spark, data_dir, "card_txns", *CARD_FEATURE_COLUMNS),
        card_feed=inputs.distinct(spark, data_dir, "card_feed", *CARD_FEATURE_COLUMNS),
    )
    scored_df = forest.transform(preprocessor.transform(combined_df))
    scores_df = materialize(scored_df.select("origin", "row_id", "anomaly_score"))
    calibrated_forest = forest.calibrated(
        scores_df.filter(F.col("origin") == "card_txns"), contamination
    )
    flag_cols = {
        "cutoff": F.lit(calibrated_forest.cutoff),
        "anomaly_flag": calibrated_forest.flag(),
    }
    return scores_df.withColumns(flag_cols)


def approx_contamination_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate cutoffs and flagged fraud counts for several contamination rates."""
    preprocessor, forest = load_published_anomaly_stages(spark, data_dir)
    cards_df = preprocessor.transform(
        inputs.load_labelled_cards(spark, data_dir, *CARD_FEATURE_COLUMNS)
    )
    scores_df = materialize(forest.transform(cards_df).select("label", "anomaly_score"))
    return contamination_cutoffs(scores_df, CONTAMINATIONS_PER_MILLE)


def hybrid_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the published model's input matrix: scaled features, anomaly score and flag."""
    preprocessor, forest = load_published_anomaly_stages(spark, data_dir)
    cards_df = inputs.distinct(
        spark, data_dir, "card_txns", "class_label", *CARD_FEATURE_COLUMNS
    )
    feature_exprs = [
        f"features[{i}] AS {name}" for i, name in enumerate(preprocessor.scaler.names)
    ]
    scored_df = forest.transform(preprocessor.transform(cards_df))
    matrix_df = scored_df.selectExpr(
        "txn_id", "class_label", *feature_exprs, *ANOMALY_FEATURES
    )
    return write_table(
        matrix_df, inputs.resolve_output_dir(spark, output_dir), "hybrid_features"
    )


def anomaly_label_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize agreement between the anomaly flag and the fraud label for each previous run."""
    return anomaly_segments(inputs.load_hybrid_predictions(spark, data_dir), ["run_id"])
