"""Schemas and readers for the fraud tables, each stored as ``<name>.parquet`` in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

V_COLUMNS = tuple(f"v{i}" for i in range(1, 29))

# Ordering key for a transaction's deliveries; the highest value is the latest.
DELIVERY_ORDER = ("received_at", "delivery_id")

_CARD_COLUMNS = (
    "txn_id bigint, merchant_id bigint, time_s double, "
    + "".join(f"{column} double, " for column in V_COLUMNS)
    + "amount double"
)
_PAYMENT_COLUMNS = (
    "payment_id bigint, account_id bigint, time_s double, amount double, account_age_days int, "
    "prior_declines int, distance_km double, is_member boolean, form_version int, "
    "basket_kg double, channel string, category string, country string, device string, memo string"
)
_NODE_COLUMNS = (
    "node_id bigint, tree_id bigint, node_depth int, is_leaf boolean, slot int, "
    "threshold double, left_id bigint, right_id bigint"
)

SCHEMAS = {
    # Labelled card transactions, and a delivery feed of newer, unlabelled ones.
    "card_txns": f"{_CARD_COLUMNS}, class_label int",
    "card_feed": f"delivery_id bigint, {_CARD_COLUMNS}, received_at timestamp_ntz",
    # Payments with numeric and text features, with and without the ``verdict`` label.
    "payments": f"{_PAYMENT_COLUMNS}, verdict string",
    "new_payments": _PAYMENT_COLUMNS,
    # Uploaded CSV files with and without a target, one row per line.
    "csv_lines": "file_id bigint, line_no bigint, line_text string",
    "new_csv_lines": "file_id bigint, line_no bigint, line_text string",
    # Test set predictions from previous runs.
    "saved_predictions": (
        "run_id bigint, model string, txn_id bigint, true_label int, predicted_label int, "
        "predicted_probability double, anomaly_score double, anomaly_flag int"
    ),
    # A published hybrid model: feature scaling parameters, isolation forest and boosted trees.
    "saved_features": "feature string, slot int, fill_value double, center double, spread double",
    "saved_forest": f"{_NODE_COLUMNS}, n_rows int",
    "saved_trees": f"{_NODE_COLUMNS}, leaf_value double, cover double, gain double",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in a data directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table with its declared schema, preserving duplicates and NaN values."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
