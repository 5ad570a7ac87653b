"""Queries for train/test splits, cross-validation folds, sampling and SMOTE oversampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarefind.operators import oversampling, profiling, sampling
from rarefind.operators.cleaning import parse_binary_label, deduplicate_rows
from rarefind.operators.neighbours import nearest_neighbours
from rarefind.plans.reporting import PROJECTED_ROWS
from rarefind.plans.settings import SEED, TEST_SHARE
from rarefind.queries import inputs
from rarefind.runtime import materialize, union_by_name
from rarefind.sources.sinks import write_table
from rarefind.sources.tables import read_table


def stratified_split(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Assign card transactions to a reproducible train/test split with exact class proportions."""
    cards_df = materialize(inputs.load_labelled_cards(spark, data_dir))
    return inputs.restore_card_column_names(
        sampling.stratified_split(cards_df, TEST_SHARE, seed)
    )


def split_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write labelled payments partitioned by split, and return each split's size and fraud rate."""
    payments_df = read_table(spark, data_dir, "payments")
    labelled_df = deduplicate_rows(payments_df).select(
        "*", parse_binary_label(payments_df, "verdict")
    )
    keyed_df = materialize(labelled_df.withColumn("row_id", F.col("payment_id")))
    split_df = sampling.stratified_split(keyed_df, TEST_SHARE, SEED).drop("row_id")
    output_path = inputs.resolve_output_dir(spark, output_dir)
    return profiling.split_summary(
        write_table(split_df, output_path, "payments", "split")
    )


def stratified_folds(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Assign each card transaction to one of three stratified folds."""
    cards_df = materialize(inputs.load_labelled_cards(spark, data_dir))
    return inputs.restore_card_column_names(
        sampling.stratified_folds(cards_df, oversampling.N_FOLDS, seed)
    )


def capped_sample(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Draw a reproducible uniform sample of at most 5000 card transactions for plotting."""
    detail_columns = ("merchant_id", "time_s", "amount")
    cards_df = materialize(inputs.load_labelled_cards(spark, data_dir, *detail_columns))
    sample_df = sampling.capped_sample(cards_df, PROJECTED_ROWS, seed)
    return inputs.restore_card_column_names(
        sample_df.select("row_id", *detail_columns, "label")
    )


def minority_neighbours(
    spark: SparkSession, data_dir: str, approximate: bool = False
) -> DataFrame:
    """Find each minority-class transaction's five nearest neighbours in it (exact by default)."""
    cards_df, _ = inputs.load_scaled_cards(spark, data_dir)
    minority_df = oversampling.minority_rows(cards_df)
    return inputs.restore_card_column_names(
        nearest_neighbours(minority_df, approximate=approximate)
    )


def approx_minority_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate neighbours per minority row, searching until measured recall is 90%."""
    return minority_neighbours(spark, data_dir, approximate=True)


def smote_oversample(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Generate the SMOTE rows that balance the card transactions, with their source row IDs."""
    cards_df, _ = inputs.load_scaled_cards(spark, data_dir)
    return inputs.restore_card_column_names(
        oversampling.synthetic_rows(cards_df, seed).drop("row_id")
    )


def balanced_cv_folds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write three CV folds, oversampling only the training sets, and return their row counts."""
    cards_df, _ = inputs.load_scaled_cards(spark, data_dir)
    folds_df = union_by_name(oversampling.balanced_folds(cards_df, SEED))
    written_df = write_table(
        folds_df, inputs.resolve_output_dir(spark, output_dir), "folds", "fold", "side"
    )
    counts_df = written_df.groupBy("fold", "side", "label").agg(
        F.count_if(~F.col("is_synthetic")).alias("real_rows"),
        F.count_if("is_synthetic").alias("synthetic_rows"),
    )
    return inputs.restore_card_column_names(counts_df)
