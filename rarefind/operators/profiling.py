"""Data profiling for labelled datasets before training."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarefind.functions.sql_text import quote_identifier

_WIDTH_STANDARD_ERROR = 0.0125


def dataset_summary(
    df: DataFrame, n_columns: int, features: Sequence[str]
) -> DataFrame:
    """Summarise deduplicated data in one row. Requires ``label``, ``missing_cells``, ``copies``."""
    return df.agg(
        F.count("*").alias("n_rows"),
        F.lit(n_columns).alias("n_columns"),
        F.lit(list(features)).alias("feature_columns"),
        F.avg("label").alias("positive_class_rate"),
        F.zeroifnull(F.sum("missing_cells")).alias("missing_values_total"),
        F.zeroifnull(F.sum(F.col("copies") - 1)).alias("duplicate_rows_removed"),
    )


def split_summary(df: DataFrame) -> DataFrame:
    """Compute the row count, fraud count and fraud rate of each ``split``."""
    return df.groupBy("split").agg(
        F.count("*").alias("n_rows"),
        F.sum("label").alias("n_positive"),
        F.avg("label").alias("positive_rate"),
    )


def estimate_encoding_width(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Estimate the one-hot encoding width of each string column; only sketches are shuffled."""
    unpivoted_df = df.unpivot(
        [], [quote_identifier(name) for name in columns], "source_column", "value"
    )
    return unpivoted_df.groupBy("source_column").agg(
        F.count("value").alias("n_values"),
        F.approx_count_distinct("value", _WIDTH_STANDARD_ERROR).alias("n_indicators"),
    )
