"""Feature importance based on split gain."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rarefind.functions.measures import safe_divide
from rarefind.runtime import create_local_df

TOP_FEATURES = 20


def gain_importance(
    split_gains_df: DataFrame, feature_names: Sequence[str], top: int = TOP_FEATURES
) -> DataFrame:
    """Normalize ``gain`` per ``slot`` to sum to 1 and rank the features; unused features get 0.

    The unpartitioned windows process only one row per feature, regardless of dataset size.
    """
    spark = split_gains_df.sparkSession
    features_df = create_local_df(
        spark, enumerate(feature_names), "slot int, feature string"
    )
    gain = F.zeroifnull("gain")
    rank = F.row_number().over(Window.orderBy(gain.desc(), "slot"))
    return features_df.join(split_gains_df, "slot", "left").select(
        "feature",
        F.zeroifnull("n_splits").alias("n_splits"),
        safe_divide(gain, F.sum(gain).over(Window.partitionBy())).alias("importance"),
        rank.alias("importance_rank"),
        (rank <= top).alias("is_top"),
    )
