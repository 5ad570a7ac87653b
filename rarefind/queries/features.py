"""Queries that derive, impute, scale and encode features using training statistics only."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarefind.functions.labels import label_name
from rarefind.models.amounts import AmountFeatures, HourlyFeatures
from rarefind.models.categorical import CategoryEncoder, CategoryImputer
from rarefind.models.numeric import NumericScaler
from rarefind.models.preprocessor import Preprocessor
from rarefind.models.projection import COMPONENTS, Projection
from rarefind.queries.inputs import (
    CARD_NUMERIC_COLUMNS,
    CARD_FEATURE_COLUMNS,
    PAYMENT_NUMERIC_COLUMNS,
    PAYMENT_CATEGORICAL_COLUMNS,
    distinct,
    resolve_output_dir,
    union_with_origin,
)
from rarefind.runtime import materialize

MEDIAN_RANK_ERROR = 0.001

_PAYMENT_FEATURES = (*PAYMENT_NUMERIC_COLUMNS, *PAYMENT_CATEGORICAL_COLUMNS)
_SCALER_COLUMNS = ("fill_value", "center", "spread")


def amount_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute log amount and ratio to the training median for training and new transactions."""
    cards_df = materialize(distinct(spark, data_dir, "card_txns", "amount"))
    feed_df = distinct(spark, data_dir, "card_feed", "amount")
    combined_df = union_with_origin("row_id", card_txns=cards_df, card_feed=feed_df)
    return AmountFeatures.fit(cards_df, "amount").transform(combined_df).drop("amount")


def hourly_amount_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare training and new payment amounts to the training mean for their hour of day."""
    columns = ("amount", "time_s")
    train_df = distinct(spark, data_dir, "payments", *columns)
    new_df = distinct(spark, data_dir, "new_payments", *columns)
    combined_df = union_with_origin(
        "payment_id", payments=train_df, new_payments=new_df
    )
    return HourlyFeatures.fit(train_df, *columns).transform(combined_df).drop(*columns)


def numeric_preprocessor_fit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the exact median, mean and standard deviation of each numeric card feature."""
    cards_df = materialize(
        distinct(spark, data_dir, "card_txns", *CARD_NUMERIC_COLUMNS)
    )
    scaler = NumericScaler.fit(cards_df, CARD_NUMERIC_COLUMNS)
    scaler.save(spark, resolve_output_dir(spark, output_dir))
    return scaler.statistics(spark).select("feature", "n_missing", *_SCALER_COLUMNS)


def approx_preprocessor_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the card scaler statistics in a single pass, with medians within 0.1% rank error."""
    cards_df = distinct(spark, data_dir, "card_txns", *CARD_NUMERIC_COLUMNS)
    scaler = NumericScaler.fit(cards_df, CARD_NUMERIC_COLUMNS, MEDIAN_RANK_ERROR)
    return scaler.statistics(spark).select(
        "feature", "n_values", "n_missing", *_SCALER_COLUMNS
    )


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing numeric values in new payments with the training medians."""
    train_df = materialize(
        distinct(spark, data_dir, "payments", *PAYMENT_NUMERIC_COLUMNS)
    )
    new_df = distinct(spark, data_dir, "new_payments", *PAYMENT_NUMERIC_COLUMNS)
    return NumericScaler.fit(train_df, PAYMENT_NUMERIC_COLUMNS).impute(new_df)


def impute_most_frequent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing categorical values in new payments with the training modes."""
    train_df = distinct(spark, data_dir, "payments", *PAYMENT_CATEGORICAL_COLUMNS)
    new_df = distinct(spark, data_dir, "new_payments", *PAYMENT_CATEGORICAL_COLUMNS)
    return CategoryImputer.fit(train_df, PAYMENT_CATEGORICAL_COLUMNS).impute(new_df)


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute and standardise numeric columns of all payments using the training statistics."""
    train_df = materialize(
        distinct(spark, data_dir, "payments", *PAYMENT_NUMERIC_COLUMNS)
    )
    new_df = distinct(spark, data_dir, "new_payments", *PAYMENT_NUMERIC_COLUMNS)
    combined_df = union_with_origin(
        "payment_id", payments=train_df, new_payments=new_df
    )
    return NumericScaler.fit(train_df, PAYMENT_NUMERIC_COLUMNS).scale(combined_df)


def one_hot_encode(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the vocabularies and return the one-hot index per new payment and categorical column."""
    train_df = distinct(spark, data_dir, "payments", *PAYMENT_CATEGORICAL_COLUMNS)
    encoder = CategoryEncoder.fit(train_df, PAYMENT_CATEGORICAL_COLUMNS)
    encoder.save(spark, resolve_output_dir(spark, output_dir))
    exprs_by_column = dict.fromkeys(PAYMENT_CATEGORICAL_COLUMNS, "int(NULL), 0") | {
        category.feature: f"hot_indexes[{position}], {category.n_indicators}"
        for position, category in enumerate(encoder.features)
    }
    stack_args = ", ".join(
        f"'{name}', {exprs}" for name, exprs in exprs_by_column.items()
    )
    return encoder.transform(
        distinct(spark, data_dir, "new_payments", *PAYMENT_CATEGORICAL_COLUMNS)
    ).selectExpr(
        "payment_id",
        f"stack({len(exprs_by_column)}, {stack_args}) AS (source_column, hot_index, n_indicators)",
    )


def feature_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the payment feature matrix columns in order, with their roles and report names."""
    return _fit_payment_preprocessor(spark, data_dir).layout(spark)


def preprocess_new_payments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the preprocessing pipeline, and transform new payments into sparse features."""
    preprocessor = _fit_payment_preprocessor(spark, data_dir)
    preprocessor.save(spark, resolve_output_dir(spark, output_dir))
    new_df = distinct(spark, data_dir, "new_payments", *_PAYMENT_FEATURES)
    return preprocessor.transform_long(new_df, ["payment_id"])


def pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project training and new transactions onto the training set's top two PCA components."""
    cards_df = materialize(
        distinct(spark, data_dir, "card_txns", "class_label", *CARD_FEATURE_COLUMNS)
    )
    feed_df = distinct(spark, data_dir, "card_feed", *CARD_FEATURE_COLUMNS)
    preprocessor = Preprocessor.fit(cards_df, CARD_FEATURE_COLUMNS)
    combined_df = preprocessor.transform(
        union_with_origin("row_id", card_txns=cards_df, card_feed=feed_df)
    )
    projected_df = Projection.fit(preprocessor.transform(cards_df)).transform(
        combined_df
    )
    fraud_label = label_name(F.col("class_label")).alias("fraud_label")
    return projected_df.select("origin", "row_id", *COMPONENTS, fraud_label)


def _fit_payment_preprocessor(spark: SparkSession, data_dir: str) -> Preprocessor:
    train_df = materialize(distinct(spark, data_dir, "payments", *_PAYMENT_FEATURES))
    return Preprocessor.fit(train_df, _PAYMENT_FEATURES)
