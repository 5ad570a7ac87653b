"""Error analysis queries over the predictions of previous runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarefind.operators import confusion, diagnostics
from rarefind.operators.cleaning import deduplicate_rows
from rarefind.queries.inputs import (
    CARD_NUMERIC_COLUMNS,
    RUN_MODEL_KEYS,
    distinct,
    load_hybrid_predictions,
    saved_predictions,
)
from rarefind.runtime import materialize_and_broadcast_if_fits, materialize
from rarefind.sources.tables import read_table


def outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count prediction outcomes per run and model, ranked by frequency."""
    return confusion.outcome_counts(saved_predictions(spark, data_dir), RUN_MODEL_KEYS)


def misclassified_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hybrid model's false positives and false negatives with their raw features."""
    predictions_df = confusion.with_outcome(load_hybrid_predictions(spark, data_dir))
    errors_df = materialize_and_broadcast_if_fits(
        predictions_df.filter(F.col("true_label") != F.col("predicted_label"))
    )
    # Misclassifications are rare, so deduplicate card rows after the join rather than before it.
    joined_df = read_table(spark, data_dir, "card_txns").join(errors_df, "txn_id")
    prediction_cols = (
        "run_id",
        "txn_id",
        "outcome",
        "predicted_probability",
        "anomaly_flag",
    )
    return deduplicate_rows(
        joined_df.select(*prediction_cols, "merchant_id", *CARD_NUMERIC_COLUMNS)
    )


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of the hybrid model's predicted probabilities per run and outcome."""
    return diagnostics.score_histogram(
        load_hybrid_predictions(spark, data_dir), ["run_id"]
    )


def top_variance_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six raw features with the highest variance in each run's test set."""
    outcomes_df = _load_card_outcomes(spark, data_dir)
    return diagnostics.top_variance_features(
        outcomes_df, CARD_NUMERIC_COLUMNS, ["run_id"]
    )


def feature_density_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw feature's distribution per run and hybrid model prediction outcome."""
    outcomes_df = materialize(_load_card_outcomes(spark, data_dir))
    return diagnostics.feature_density(outcomes_df, CARD_NUMERIC_COLUMNS, ["run_id"])


def _load_card_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    cards_df = distinct(spark, data_dir, "card_txns", *CARD_NUMERIC_COLUMNS)
    predictions_df = confusion.with_outcome(load_hybrid_predictions(spark, data_dir))
    return predictions_df.join(cards_df, "txn_id").select(
        "run_id", "outcome", *CARD_NUMERIC_COLUMNS
    )
