"""Null handling, deduplication and label parsing for raw input data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    AtomicType,
    BooleanType,
    DoubleType,
    FloatType,
    NullType,
    NumericType,
    StructField,
    StructType,
)

from rarefind.functions.labels import NEGATIVE_LABELS, POSITIVE_LABELS, parse_label
from rarefind.functions.sql_text import quote_identifier

_MAX_ERROR_EXAMPLES = 5
_MICROSECOND_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in floating-point columns, since Spark sorts NaN above every number."""

    def build_select_expr(field: StructField) -> str:
        name = quote_identifier(field.name)
        is_float = isinstance(field.dataType, (DoubleType, FloatType))
        return f"nanvl({name}, NULL) AS {name}" if is_float else name

    return df.selectExpr(*map(build_select_expr, df.schema))


def deduplicate_rows(df: DataFrame) -> DataFrame:
    """Deduplicate on all columns, treating null and NaN as equal."""
    return nan_to_null(df).distinct()


def deduplicate_with_counts(df: DataFrame) -> DataFrame:
    """Deduplicate on all columns and add each row's occurrence count as ``copies``."""
    grouped = nan_to_null(df).groupBy(*map(quote_identifier, df.columns))
    return grouped.agg(F.count("*").alias("copies"))


def get_latest_rows(df: DataFrame, key: str, version_cols: Sequence[str]) -> DataFrame:
    """Return the latest row per key by ``version_cols``.

    Spark applies the per-key limit within each partition before the shuffle.
    """
    window = Window.partitionBy(key).orderBy(*map(F.desc, version_cols))
    return (
        df.withColumn("_age", F.row_number().over(window))
        .filter("_age = 1")
        .drop("_age")
    )


def missing_cells(columns: Sequence[str]) -> Column:
    """Count the nulls across the given columns in each row."""
    null_flags = ", ".join(f"isnull({quote_identifier(name)})" for name in columns)
    return F.expr(f"size(array_remove(array({null_flags}), false))")


def row_fingerprint(columns: Sequence[str]) -> Column:
    """Return a 128-bit hash to use as a surrogate key for distinct rows, ignoring column order."""
    return F.md5(
        F.to_json(
            F.struct(*map(quote_identifier, sorted(columns))),
            _MICROSECOND_TIMESTAMP_OPTIONS,
        )
    )


def parse_binary_label(df: DataFrame, target: str) -> Column:
    """Validate that the target column is binary and return it as a ``label`` column.

    Raises:
        KeyError: the target column does not exist.
        ValueError: a value is missing or belongs to neither class.
    """
    if target not in df.columns:
        raise KeyError(f"The target {target!r} is none of the columns {df.columns}.")
    target_col = F.col(quote_identifier(target))
    label = parse_label(target_col, df.schema[target].dataType)
    invalid_rows = (
        df.filter(label.isNull()).select(target_col).take(_MAX_ERROR_EXAMPLES)
    )
    if invalid_rows:
        raise ValueError(
            f"The target {target!r} is not binary: it holds {[row[0] for row in invalid_rows]}. "
            f"Use one of {NEGATIVE_LABELS} for 0 and one of {POSITIVE_LABELS} for 1."
        )
    return label.alias("label")


def infer_column_roles(
    schema: StructType, features: Sequence[str]
) -> tuple[list[str], list[str]]:
    """Split features into numeric (numbers and booleans) and categorical (other atomic types)."""
    numeric, categorical = [], []
    for name in features:
        data_type = schema[name].dataType
        if not isinstance(data_type, (AtomicType, NullType)):
            raise TypeError(
                f"{name!r} is a {data_type.simpleString()} and cannot be a feature."
            )
        is_numeric = isinstance(data_type, (NumericType, BooleanType))
        (numeric if is_numeric else categorical).append(name)
    return numeric, categorical
