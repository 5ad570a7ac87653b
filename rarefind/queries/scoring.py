"""Queries that score transactions and explain predictions with the published hybrid model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarefind.explain import gain, permutation, shapley
from rarefind.functions.amounts import day_index
from rarefind.models.boosting.model import mean_split_gains
from rarefind.models.isolation import ANOMALY_FEATURES
from rarefind.models.published import load_published_model, load_published_preprocessor
from rarefind.operators.cleaning import get_latest_rows
from rarefind.operators.comparison import METRICS
from rarefind.operators.ranking import evaluate
from rarefind.plans.scoring import score_table
from rarefind.plans.settings import SEED
from rarefind.queries.inputs import (
    CARD_NUMERIC_COLUMNS,
    CARD_FEATURE_COLUMNS,
    distinct,
    load_labelled_cards,
    resolve_output_dir,
)
from rarefind.runtime import materialize
from rarefind.sources.tables import DELIVERY_ORDER, read_table


def batch_score_saved_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score the card feed and write each delivery's anomaly features and fraud probability."""
    model = load_published_model(spark, data_dir)
    feed_df = read_table(spark, data_dir, "card_feed")
    return score_table(
        model, feed_df, ["delivery_id", "txn_id"], resolve_output_dir(spark, output_dir)
    )


def saved_model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the published model's daily metrics on out-of-sample labelled transactions."""
    cards_df = load_labelled_cards(spark, data_dir, *CARD_NUMERIC_COLUMNS)
    scored_df = load_published_model(spark, data_dir).transform(cards_df)
    predictions_df = scored_df.withColumns(
        {"day_no": day_index(F.col("time_s")), "true_label": F.col("label")}
    )
    return evaluate(predictions_df, ["day_no"]).select(
        "day_no", "n_rows", "tp", "fp", "fn", *METRICS
    )


def gain_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the model's features by normalised mean split gain and flag the top 20."""
    feature_names = [
        *load_published_preprocessor(spark, data_dir).report_names(spark),
        *ANOMALY_FEATURES,
    ]
    return gain.gain_importance(
        mean_split_gains(read_table(spark, data_dir, "saved_trees")), feature_names
    )


def shapley_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact Shapley values, in log-odds of fraud, per feed delivery and feature."""
    model = load_published_model(spark, data_dir)
    feed_df = model.inputs(
        distinct(spark, data_dir, "card_feed", *CARD_FEATURE_COLUMNS)
    )
    feature_names = model.feature_names(spark)
    return shapley.shapley_values(
        feed_df, model.classifier, feature_names, ["delivery_id"]
    )


def shapley_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by mean absolute Shapley value across all labelled transactions."""
    model = load_published_model(spark, data_dir)
    cards_df = model.inputs(
        distinct(spark, data_dir, "card_txns", *CARD_FEATURE_COLUMNS)
    )
    return shapley.shapley_importance(
        cards_df, model.classifier, model.feature_names(spark)
    )


def alert_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three fraud contributors for each transaction whose latest delivery alerts."""
    model = load_published_model(spark, data_dir)
    latest_df = get_latest_rows(
        read_table(spark, data_dir, "card_feed"), "txn_id", DELIVERY_ORDER
    )
    alerts_df = model.transform(latest_df).filter(F.col("predicted_label") == 1)
    reasons_df = shapley.top_reasons(
        alerts_df, model.classifier, model.feature_names(spark)
    )
    return reasons_df.select(
        "txn_id", "reason_rank", "feature", "contribution", "predicted_probability"
    )


def permutation_importance(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Measure the drop in average precision on all card transactions per permuted feature."""
    model = load_published_model(spark, data_dir)
    cards_df = model.inputs(load_labelled_cards(spark, data_dir, *CARD_FEATURE_COLUMNS))
    features_df = materialize(cards_df.select("row_id", "label", "features"))
    feature_names = model.feature_names(spark)
    return permutation.permutation_importance(
        features_df, model.classifier, feature_names, seed
    )
