"""Writers for job results. Each writes one named output under the job's output directory."""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Standard CSV: include a header, escape quotes by doubling them, and preserve whitespace.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_table(
    rows: DataFrame, folder: str, name: str, *partition_by: str
) -> DataFrame:
    """Write a Parquet table and return a DataFrame backed by the written files."""
    path = f"{folder}/{name}"
    rows.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_classifier(classifier_df: DataFrame, folder: str, kind: str) -> None:
    """Write a classifier partitioned by ``kind``, overwriting any existing classifier of any kind."""
    write_table(
        classifier_df.withColumn("kind", F.lit(kind)), folder, "classifier", "kind"
    )


def classifier_path(folder: str, kind: str) -> str:
    """Return the partition path that ``write_classifier`` writes to."""
    return f"{folder}/classifier/kind={kind}"


def read_classifier(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    """Read a classifier saved by ``write_classifier``."""
    return spark.read.parquet(classifier_path(folder, kind))


def write_csv(rows: DataFrame, folder: str, name: str, *partition_by: str) -> None:
    """Write a DataFrame of any size as CSV, one file per partition."""
    writer = rows.write.mode("overwrite").partitionBy(*partition_by)
    writer.options(**CSV_OPTIONS).csv(f"{folder}/{name}")


def write_report(
    rows: DataFrame, folder: str, name: str, *order_by: Column | str
) -> None:
    """Write a summary as a single sorted CSV file. Its size must not grow with the input data."""
    write_csv(rows.repartition(1).sortWithinPartitions(*order_by), folder, name)


def to_json_with_nulls(column: Column) -> Column:
    """Serialize a column to JSON, including null fields."""
    return F.to_json(column, {"ignoreNullFields": "false"})


def collect_as_dict(summary_df: DataFrame) -> dict[str, Any]:
    """Collect a single-row DataFrame as nested dictionaries and lists."""
    (row,) = summary_df.select(to_json_with_nulls(F.struct("*"))).collect()
    return json.loads(row[0])
