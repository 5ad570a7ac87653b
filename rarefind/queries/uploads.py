"""Queries that validate and ingest uploaded CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rarefind.plans.ingest import ingest_uploads
from rarefind.queries.inputs import UPLOAD_COLUMNS, UPLOAD_TARGET, resolve_output_dir
from rarefind.sources.csv_files import CsvFiles
from rarefind.sources.tables import read_table


def csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return deduplicated, typed records from valid files, with ``label`` and ``copies`` columns."""
    lines_df = read_table(spark, data_dir, "csv_lines")
    return ingest_uploads(
        lines_df, resolve_output_dir(spark, output_dir), UPLOAD_TARGET, UPLOAD_COLUMNS
    )


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each uploaded column's type, inferred from all its values, and its training role."""
    return CsvFiles.of(read_table(spark, data_dir, "csv_lines")).column_types(
        UPLOAD_TARGET
    )


def csv_target_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each uploaded file is valid for training, with the reason if it is not."""
    return CsvFiles.of(read_table(spark, data_dir, "csv_lines")).validate(UPLOAD_TARGET)
