"""Load a labelled training dataset: read it, validate its target and deduplicate its rows."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rarefind.functions.csv_fields import TYPES
from rarefind.functions.names import to_internal_name
from rarefind.functions.sql_text import quote_identifier
from rarefind.operators.cleaning import (
    parse_binary_label,
    deduplicate_with_counts,
    row_fingerprint,
    missing_cells,
    nan_to_null,
)
from rarefind.runtime import materialize, create_local_df
from rarefind.sources.csv_files import ACCEPTED, CsvColumn, CsvFiles, read_lines
from rarefind.sources.workspace import materialize_to_parquet

CSV_FORMATS = ("csv", "csv_lines")
FORMATS = (*CSV_FORMATS, "parquet", "table")

_MAX_ERROR_EXAMPLES = 5


@dataclass(frozen=True)
class DataSource:
    """The location, format and column roles of a labelled dataset.

    Attributes:
        path: a CSV file or directory, a Parquet table, a Parquet table of CSV lines, or the name
            of a catalog table.
        target: the binary label column.
        drop_columns: columns to exclude from the features; unknown names are ignored.
        id_column: a unique key for the deduplicated rows. It is not a feature, and it alone
            determines a row's split assignment. If unset, rows are identified by all their values.
        keep_columns: non-feature columns to pass through to the predictions.
        format: one of ``FORMATS``; by default derived from the path with ``infer_format``.
        csv_columns: the CSV columns to load; by default all, with inferred types.
    """

    path: str
    target: str = "Class"
    drop_columns: tuple[str, ...] = ()
    id_column: str | None = None
    keep_columns: tuple[str, ...] = ()
    format: str | None = None
    csv_columns: tuple[CsvColumn, ...] = ()


@dataclass(frozen=True, eq=False)
class LabelledData:
    """Deduplicated rows with ``row_id``, ``label``, ``missing_cells``, ``copies`` and raw features.

    Attributes:
        features: the feature column names in ``rows``, as returned by ``to_internal_name``.
        id_columns: the columns that identify a row in the predictions.
        source_columns: CSV column specs for all source columns except the target.
        refused_files: the rejected CSV files and their rejection reasons.
    """

    rows: DataFrame
    features: list[str]
    id_columns: list[str]
    source_columns: list[CsvColumn]
    refused_files: DataFrame

    @property
    def n_columns(self) -> int:
        """The number of columns in the source."""
        return len(self.source_columns) + 1

    def signature(self) -> dict[str, Any]:
        """Return the feature names and an order-independent checksum of the rows."""
        feature_hashes = (F.xxhash64(quote_identifier(name)) for name in self.features)
        checksum = F.bit_xor(F.xxhash64("row_id", "label", *feature_hashes))
        return {
            "features": self.features,
            "checksum": self.rows.agg(checksum).first()[0],
        }


def load_labelled(spark: SparkSession, source: DataSource) -> LabelledData:
    """Read a source once, then deduplicate and materialize its rows.

    Rows are duplicates only if their dropped columns also match. Feature names are unrestricted.

    Raises:
        KeyError: the target column is missing.
        ValueError: the target is not binary, the id is null or shared by different rows, or an id
            or passthrough column name collides with a prediction column.
    """
    raw_df, headers, rejected_files_df = _read_source(spark, source)
    label = parse_binary_label(raw_df, source.target)
    id_columns = list(
        dict.fromkeys([source.id_column or "row_id", *source.keep_columns])
    )
    passthrough_columns = [name for name in id_columns if name != "row_id"]
    if conflicts := [
        name for name in passthrough_columns if to_internal_name(name) != name
    ]:
        raise ValueError(
            f"Rename the id or kept columns {conflicts}; the jobs use these names."
        )
    non_features = {
        source.target,
        *source.drop_columns,
        source.id_column,
        *source.keep_columns,
    }
    features = [name for name in raw_df.columns if name not in non_features]
    excluded_columns = [name for name in raw_df.columns if name in non_features]

    projected_df = nan_to_null(raw_df).select(
        _row_id_expr(raw_df, source.id_column).alias("row_id"),
        *(
            F.col(quote_identifier(name)).alias(to_internal_name(name))
            for name in [*passthrough_columns, *features]
        ),
        label,
        missing_cells(raw_df.columns).alias("missing_cells"),
        F.xxhash64(
            *(F.xxhash64(quote_identifier(name)) for name in excluded_columns)
        ).alias("_left_out"),
    )
    deduplicated_df = materialize_to_parquet(
        deduplicate_with_counts(projected_df).drop("_left_out"), "labelled-rows"
    )
    if source.id_column:
        _validate_unique_ids(deduplicated_df, source.id_column)
    source_columns = [
        CsvColumn(
            headers.get(name, name), name, type_name if type_name in TYPES else "string"
        )
        for name, type_name in raw_df.dtypes
        if name != source.target
    ]
    internal_names = list(map(to_internal_name, features))
    return LabelledData(
        deduplicated_df, internal_names, id_columns, source_columns, rejected_files_df
    )


def read_uploads(
    lines_df: DataFrame, target_header: str, columns: tuple[CsvColumn, ...] = ()
) -> tuple[DataFrame, dict[str, str], DataFrame]:
    """Return typed records from valid files, a column-to-header map and per-file validation results."""
    files = CsvFiles.of(lines_df).parsed()
    validation_df = materialize(
        files.validate(target_header, allow_numbers=not columns)
    )
    accepted_files = files.accepted(validation_df)
    resolved_columns = columns or accepted_files.common_columns()
    return (
        accepted_files.load(resolved_columns),
        {column.name: column.header for column in resolved_columns},
        validation_df,
    )


def read_by_format(spark: SparkSession, path: str, source_format: str) -> DataFrame:
    """Read ``path`` in the given format. The ``CSV_FORMATS`` return one row per unparsed line."""
    match source_format:
        case "parquet" | "csv_lines":
            return spark.read.parquet(path)
        case "table":
            return spark.table(path)
        case "csv":
            return read_lines(spark, path)
    raise ValueError(f"The format {source_format!r} is none of {FORMATS}.")


def infer_format(path: str) -> str:
    """Return 'parquet' if the path ends in ``.parquet``, otherwise 'csv'."""
    return "parquet" if path.rstrip("/").endswith(".parquet") else "csv"


def _row_id_expr(raw_df: DataFrame, id_column: str | None) -> Column:
    return (
        F.col(quote_identifier(id_column))
        if id_column
        else row_fingerprint(raw_df.columns)
    )


def _validate_unique_ids(df: DataFrame, id_column: str) -> None:
    invalid_ids_df = df.groupBy("row_id").count().filter("count > 1 OR row_id IS NULL")
    if examples := [row.row_id for row in invalid_ids_df.take(_MAX_ERROR_EXAMPLES)]:
        raise ValueError(
            f"The id {id_column!r} is null or names different rows: {examples}."
        )


def _read_source(
    spark: SparkSession, source: DataSource
) -> tuple[DataFrame, dict[str, str], DataFrame]:
    """Return the source's rows, a column-to-header map for CSV input, and the rejected files."""
    source_format = source.format or infer_format(source.path)
    source_df = read_by_format(spark, source.path, source_format)
    if source_format not in CSV_FORMATS:
        return (
            source_df,
            {},
            create_local_df(spark, [], "file_id string, status string"),
        )
    declared_headers = {column.name: column.header for column in source.csv_columns}
    target_header = declared_headers.get(source.target, source.target)
    records_df, headers, validation_df = read_uploads(
        source_df, target_header, source.csv_columns
    )
    rejected_files_df = validation_df.filter(F.col("status") != ACCEPTED)
    if validation_df.filter(
        (F.col("status") == ACCEPTED) & (F.col("n_records") > 0)
    ).isEmpty():
        reasons = dict(
            rejected_files_df.select("file_id", "status").take(_MAX_ERROR_EXAMPLES)
        )
        error_type = KeyError if set(reasons.values()) == {"no_target"} else ValueError
        raise error_type(
            f"No file has well-formed records with a binary {target_header!r}: {reasons}"
        )
    return records_df, headers, rejected_files_df
