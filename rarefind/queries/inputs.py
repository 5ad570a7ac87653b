"""Shared column definitions and loaders for the input tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarefind.models.numeric import NumericScaler
from rarefind.operators.cleaning import deduplicate_rows, nan_to_null
from rarefind.runtime import materialize, new_scratch_path, union_by_name
from rarefind.sources.csv_files import CsvColumn
from rarefind.sources.datasets import DataSource
from rarefind.sources.tables import V_COLUMNS, read_table, table_path

CARD_FEATURE_COLUMNS = (*V_COLUMNS, "amount")
CARD_NUMERIC_COLUMNS = ("time_s", *CARD_FEATURE_COLUMNS)
PAYMENT_NUMERIC_COLUMNS = (
    "time_s",
    "amount",
    "account_age_days",
    "prior_declines",
    "distance_km",
    "is_member",
    "form_version",
    "basket_kg",
)
PAYMENT_CATEGORICAL_COLUMNS = ("channel", "category", "country", "device")
RUN_MODEL_KEYS = ("run_id", "model")

UPLOAD_TARGET = "Class"
UPLOAD_COLUMNS = (
    CsvColumn("payment_id", "payment_id", "bigint"),
    CsvColumn("Time", "time_s", "double"),
    CsvColumn("Amount", "amount", "double"),
    CsvColumn("account_age_days", "account_age_days", "bigint"),
    CsvColumn("prior_declines", "prior_declines", "bigint"),
    CsvColumn("distance_km", "distance_km", "double"),
    CsvColumn("is_member", "is_member", "boolean"),
    CsvColumn("channel", "channel", "string"),
    CsvColumn("category", "category", "string"),
    CsvColumn("country", "country", "string"),
    CsvColumn("memo", "memo", "string"),
    CsvColumn(UPLOAD_TARGET, "class_text", "string"),
)

# Deduplication key per table: two rows share an ID only if they are exact duplicates.
_ID_COLUMN_BY_TABLE = {
    "card_txns": "txn_id",
    "card_feed": "delivery_id",
    "payments": "payment_id",
    "new_payments": "payment_id",
}


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if set, otherwise a new path in the shared scratch directory."""
    return output_dir or new_scratch_path(spark, "output")


def distinct(
    spark: SparkSession, data_dir: str, table_name: str, *columns: str
) -> DataFrame:
    """Read only the table's ID and the given columns, deduplicated to one row per ID."""
    return deduplicate_rows(
        read_table(spark, data_dir, table_name).select(
            _ID_COLUMN_BY_TABLE[table_name], *columns
        )
    )


def load_labelled_cards(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Load deduplicated card transactions with ``row_id``, ``label`` and the given columns."""
    cards_df = distinct(spark, data_dir, "card_txns", "class_label", *columns)
    return cards_df.withColumnsRenamed({"txn_id": "row_id", "class_label": "label"})


def restore_card_column_names(df: DataFrame) -> DataFrame:
    """Rename ``row_id`` and ``label`` back to ``txn_id`` and ``class_label``."""
    return df.withColumnsRenamed({"row_id": "txn_id", "label": "class_label"})


def load_scaled_cards(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, NumericScaler]:
    """Return labelled card transactions with a scaled ``features`` array, and the fitted scaler."""
    cards_df = materialize(load_labelled_cards(spark, data_dir, *CARD_FEATURE_COLUMNS))
    scaler = NumericScaler.fit(cards_df, CARD_FEATURE_COLUMNS)
    return (
        cards_df.select("row_id", "label", scaler.scaled_array().alias("features")),
        scaler,
    )


def union_with_origin(id_column: str, **tables: DataFrame) -> DataFrame:
    """Union the tables, adding the table name as ``origin`` and renaming IDs to ``id_column``."""
    return union_by_name(
        df.select(F.lit(table_name).alias("origin"), "*").withColumnRenamed(
            _ID_COLUMN_BY_TABLE[table_name], id_column
        )
        for table_name, df in tables.items()
    )


def saved_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the predictions from all previous runs."""
    return nan_to_null(read_table(spark, data_dir, "saved_predictions"))


def load_hybrid_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the hybrid model's predictions from all previous runs."""
    return saved_predictions(spark, data_dir).filter(F.col("model") == "hybrid")


def card_source(data_dir: str, keep_time: bool = False) -> DataSource:
    """Return the card transaction training source, excluding IDs from the features."""
    drop_columns = ("merchant_id",) if keep_time else ("merchant_id", "time_s")
    return DataSource(
        table_path(data_dir, "card_txns"), "class_label", drop_columns, "txn_id"
    )


def payment_source(data_dir: str, *extra_drop_columns: str) -> DataSource:
    """Return the payment training source, excluding IDs and ``memo`` from the features."""
    drop_columns = ("account_id", "memo", *extra_drop_columns)
    return DataSource(
        table_path(data_dir, "payments"), "verdict", drop_columns, "payment_id"
    )


def upload_source(data_dir: str) -> DataSource:
    """Return the uploaded payment training source, where ``payment_id`` is not a unique key."""
    return DataSource(
        table_path(data_dir, "csv_lines"),
        target="class_text",
        drop_columns=("memo",),
        keep_columns=("payment_id",),
        format="csv_lines",
        csv_columns=UPLOAD_COLUMNS,
    )
