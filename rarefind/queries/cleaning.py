"""Cleaning, profiling and class weighting queries for labelled tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarefind.operators.balance import ClassCounts
from rarefind.operators.cleaning import (
    parse_binary_label,
    infer_column_roles,
    deduplicate_with_counts,
)
from rarefind.operators.profiling import estimate_encoding_width
from rarefind.plans.preparation import profile_dataset
from rarefind.queries import inputs
from rarefind.runtime import materialize
from rarefind.sources.datasets import load_labelled
from rarefind.sources.sinks import collect_as_dict
from rarefind.sources.storage import write_json
from rarefind.sources.tables import read_table


def drop_duplicate_rows(
    spark: SparkSession, data_dir: str, excluded: Sequence[str] = ("txn_id", "time_s")
) -> DataFrame:
    """Deduplicate card transactions and count each row's occurrences in ``copies``.

    The ``excluded`` columns are dropped after deduplication; unknown column names are ignored.
    """
    return deduplicate_with_counts(read_table(spark, data_dir, "card_txns")).drop(
        *excluded
    )


def coerce_binary_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each payment's ``verdict`` to a 0/1 label. Any non-binary value fails the query."""
    label = parse_binary_label(read_table(spark, data_dir, "payments"), "verdict")
    return inputs.distinct(spark, data_dir, "payments", "verdict").select("*", label)


def dataset_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarize the payments table's size, fraud rate, missing values, duplicates and features.

    The summary is also written as JSON.
    """
    summary_df = profile_dataset(load_labelled(spark, inputs.payment_source(data_dir)))
    summary_dir = inputs.resolve_output_dir(spark, output_dir)
    write_json(
        spark, collect_as_dict(summary_df), f"{summary_dir}/dataset_summary.json"
    )
    return summary_df.withColumn(
        "feature_columns", F.array_join("feature_columns", ",")
    )


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card transaction's class-balancing weights for linear and boosted models."""
    cards_df = materialize(inputs.load_labelled_cards(spark, data_dir))
    label = F.col("label")
    counts = ClassCounts.of(cards_df)
    weight_cols = {
        "balanced_weight": counts.balanced_weight(label),
        "boosting_weight": counts.boosting_weight(label),
    }
    return inputs.restore_card_column_names(cards_df.withColumns(weight_cols))


def approx_encoding_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each categorical column's one-hot width to detect ID columns before encoding."""
    payments_df = read_table(spark, data_dir, "payments").drop("verdict")
    _, categorical_cols = infer_column_roles(payments_df.schema, payments_df.columns)
    return estimate_encoding_width(payments_df, categorical_cols)
