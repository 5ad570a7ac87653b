"""Distributed parsing of multiple CSV files, each with its own header.

The input is a table of lines: ``file_id``, ``line_no`` and ``line_text``. A file's first non-empty
line is its header. A record ends at the first unquoted line break, and empty lines between records
are skipped. Lines are parsed within their partitions. Aggregations hold only one row per file or
the lines of a single record, so there is no limit on file size.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rarefind.functions.csv_fields import (
    is_malformed,
    nullify_missing,
    split_fields,
    toggles_quote_state,
    cast_field,
)
from rarefind.functions.labels import parse_numeric_label, parse_text_label
from rarefind.functions.sql_text import make_unique_name
from rarefind.operators.joins import salted_join
from rarefind.operators.ordering import with_row_numbers
from rarefind.runtime import (
    broadcast_if_fits,
    materialize_and_broadcast_if_fits,
    fits_broadcast,
    materialize,
)
from rarefind.sources.workspace import materialize_to_parquet

ACCEPTED = "accepted"
MAX_COLUMNS = 10_000

_TYPE_INFERENCE_ORDER = ("boolean", "bigint", "double")
_LINE_KEY = ["file_id", "line_no"]


class CsvColumn(NamedTuple):
    """A CSV column spec: header name, output name, data type and whether it is a feature."""

    header: str
    name: str
    type_name: str
    is_feature: bool = False


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file or directory as one row per line, with the file path as ``file_id``.

    Large files are split across tasks; each split's line numbers continue from the previous split.
    """
    lines_df = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_id"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("place"),
        F.col("value").alias("line_text"),
    )
    lines_df = materialize_to_parquet(lines_df, "csv-lines")
    last_line_no = F.sum(F.count("*")).over(
        Window.partitionBy("file_id").orderBy("split")
    )
    offsets_df = lines_df.groupBy("file_id", "split").agg(
        (last_line_no - F.max("place")).alias("shift")
    )
    return lines_df.join(
        materialize_and_broadcast_if_fits(offsets_df), ["file_id", "split"]
    ).select("file_id", (F.col("place") + F.col("shift")).alias("line_no"), "line_text")


@dataclass(frozen=True, eq=False)
class CsvFiles:
    """Parsed CSV files: non-empty ``rows`` split into ``fields``, and a nullable ``header`` per file."""

    rows: DataFrame
    headers: DataFrame
    has_few_headers: bool

    @classmethod
    def of(cls, lines_df: DataFrame) -> CsvFiles:
        line_text = F.col("line_text")
        file_stats_df = materialize(
            lines_df.groupBy("file_id").agg(
                F.min(F.when(line_text != "", F.col("line_no"))).alias("line_no"),
                F.bool_or(toggles_quote_state(line_text)).alias("has_long_records"),
            )
        )
        header_lines_df = lines_df.join(
            broadcast_if_fits(file_stats_df), _LINE_KEY, "left_semi"
        )
        headers_df = materialize(
            header_lines_df.unionByName(
                file_stats_df.filter(F.col("line_no").isNull()), True
            ).select(
                "file_id",
                F.col("line_no").alias("header_no"),
                split_fields(line_text).alias("header"),
            )
        )
        if not file_stats_df.filter("has_long_records").isEmpty():
            lines_df = _merge_multiline_records(lines_df)
        rows_df = lines_df.filter(line_text != "").select(
            *_LINE_KEY,
            split_fields(line_text).alias("fields"),
            is_malformed(line_text).alias("is_broken"),
        )
        return cls(rows_df, headers_df, fits_broadcast(headers_df))

    def parsed(self) -> CsvFiles:
        """Return a copy with the parsed fields materialized, so later steps avoid reparsing."""
        return replace(self, rows=materialize_to_parquet(self.rows, "csv-fields"))

    def column_types(self, target: str) -> DataFrame:
        """Return the non-null and missing counts, inferred type and role per file and column."""
        columns_df = self.headers.select(
            "file_id", F.posexplode("header").alias("at", "column_name")
        )
        type_counts_df = (
            self._cells().groupBy("file_id", "at").agg(*_type_match_counts())
        )
        role = (
            F.when(F.col("column_name") == target, "target")
            .when(_inferred_type() == "string", "categorical")
            .otherwise("numeric")
        )
        return columns_df.join(type_counts_df, ["file_id", "at"], "left").select(
            "file_id",
            (F.col("at") + 1).alias("column_no"),
            "column_name",
            F.zeroifnull("n_values").alias("n_values"),
            F.zeroifnull("n_missing").alias("n_missing"),
            _inferred_type().alias("inferred_type"),
            role.alias("column_role"),
        )

    def common_columns(self) -> list[CsvColumn]:
        """Infer a merged schema across all files, covering every column present in any record.

        When headers differ only in case, underscores are added to the later names.
        """
        inferred_columns = (
            self._cells()
            .groupBy("column_name")
            .agg(F.min("at").alias("at"), *_type_match_counts())
            .select("at", "column_name", _inferred_type())
            .take(MAX_COLUMNS + 1)
        )
        if len(inferred_columns) > MAX_COLUMNS:
            raise ValueError(
                f"The files name over {MAX_COLUMNS} columns. Do they lack headers?"
            )
        columns = []
        for _, header, type_name in sorted(inferred_columns):
            name = make_unique_name(header, (column.name for column in columns))
            columns.append(CsvColumn(header, name, type_name))
        return columns

    def validate(self, target: str, allow_numbers: bool = False) -> DataFrame:
        """Return each file's record counts by label and a ``status``: 'accepted' or a rejection reason.

        With ``allow_numbers``, other numeric forms of 0 and 1, such as 1.0, are also valid labels.
        """
        label = F.col("label")
        parsed_label = parse_text_label(_get_field(0))
        if allow_numbers:
            parsed_label = F.coalesce(
                parsed_label, parse_numeric_label(cast_field(_get_field(0), "double"))
            )
        label_conditions = {
            "n_positive": label == 1,
            "n_negative": label == 0,
            "n_bad": label.isNull(),
        }
        has_target = F.coalesce(F.array_contains("header", target), F.lit(False))
        status = (
            _malformed_reason()
            .when(~has_target, "no_target")
            .when(F.col("n_bad") > 0, "bad_target")
            .otherwise(ACCEPTED)
        )
        return self._counted(
            self._records([target]).withColumn("label", parsed_label), label_conditions
        ).select(
            "file_id",
            "n_records",
            "n_too_wide",
            *(F.when(has_target, F.col(name)).alias(name) for name in label_conditions),
            status.alias("status"),
        )

    def check_columns(self, required_columns: Sequence[str]) -> DataFrame:
        """Return each file's record count, missing required columns and validation ``status``."""
        required = F.lit(list(required_columns)).cast("array<string>")
        missing = F.coalesce(F.array_except(required, "header"), required)
        status = (
            _malformed_reason()
            .when(F.size(missing) > 0, "missing_column")
            .otherwise(ACCEPTED)
        )
        return self._counted(self._records(), {}).select(
            "file_id",
            "n_records",
            F.array_join(missing, ", ").alias("missing_columns"),
            status.alias("status"),
        )

    def accepted(self, validation_df: DataFrame) -> CsvFiles:
        """Filter to the files accepted by ``validate`` or ``check_columns``."""
        accepted_df = validation_df.filter(F.col("status") == ACCEPTED)
        return replace(
            self, headers=self.headers.join(accepted_df, "file_id", "left_semi")
        )

    def load(
        self, columns: Sequence[CsvColumn], with_origin: bool = False
    ) -> DataFrame:
        """Return one typed row per record. Missing columns and values that fail to cast are null.

        ``with_origin`` prepends the record's source file and starting line as ``file_id`` and
        ``line_no``, renamed if they collide with a loaded column.
        """
        raw_fields_df = self._records([column.header for column in columns]).select(
            *_LINE_KEY,
            *(_get_field(i).alias(f"field_{i}") for i in range(len(columns))),
        )
        column_names = [column.name for column in columns]
        return raw_fields_df.select(
            *(
                F.col(name).alias(make_unique_name(name, column_names))
                for name in _LINE_KEY
                if with_origin
            ),
            *(
                cast_field(F.col(f"field_{i}"), column.type_name).alias(column.name)
                for i, column in enumerate(columns)
            ),
        )

    def _records(self, header_names: Sequence[str] = ()) -> DataFrame:
        """Join records to their header, with the zero-based indices of ``header_names`` in ``places``."""
        positions = F.array(
            *(F.array_position("header", name).cast("int") - 1 for name in header_names)
        )
        headers_df = self.headers.withColumn("places", positions)
        if self.has_few_headers:
            joined_df = self.rows.join(F.broadcast(headers_df), "file_id")
        else:
            joined_df = salted_join(self.rows, headers_df, ["file_id"], "line_no")
        return joined_df.filter(F.col("line_no") > F.col("header_no"))

    def _counted(
        self, records_df: DataFrame, conditions: dict[str, Column]
    ) -> DataFrame:
        """Return each file's header with its total, malformed and per-condition record counts."""
        conditions = {
            "n_records": F.lit(True),
            "n_too_wide": F.size("fields") > F.size("header"),
            "n_broken": F.col("is_broken"),
            **conditions,
        }
        count_exprs = (
            F.count_if(condition).alias(name) for name, condition in conditions.items()
        )
        counts_df = records_df.groupBy("file_id").agg(*count_exprs)
        return self.headers.join(counts_df, "file_id", "left").fillna(
            0, list(conditions)
        )

    def _cells(self) -> DataFrame:
        exploded_header = F.posexplode("header").alias("at", "column_name")
        cells_df = self._records().select("file_id", "fields", exploded_header)
        return cells_df.withColumn("field", F.get("fields", "at"))


def _merge_multiline_records(lines_df: DataFrame) -> DataFrame:
    """Merge each multiline record into a single row, shuffling only the affected lines.

    Within a file, the lines that open and close multiline quoted fields alternate, so they can be
    paired in order. An unclosed quote has no matching line, so the lines after it are not merged.
    """
    quote_boundaries_df = lines_df.filter(
        toggles_quote_state(F.col("line_text"))
    ).select(_LINE_KEY)
    record_lines_df = (
        with_row_numbers(
            materialize(quote_boundaries_df), ["file_id"], "line_no", "turn"
        )
        .groupBy("file_id", F.floor(F.col("turn") / 2))
        .agg(F.min("line_no").alias("first"), F.max("line_no").alias("last"))
        .select(
            "file_id", "first", F.explode(F.sequence("first", "last")).alias("line_no")
        )
    )
    tagged_df = lines_df.join(
        materialize_and_broadcast_if_fits(record_lines_df), _LINE_KEY, "left"
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "line_text")))[
        "line_text"
    ]
    merged_df = (
        tagged_df.filter(F.col("first").isNotNull())
        .groupBy("file_id", "first")
        .agg(F.array_join(sorted_lines, "\n"))
    )
    return (
        tagged_df.filter(F.col("first").isNull())
        .select(*_LINE_KEY, "line_text")
        .union(merged_df)
    )


def _malformed_reason() -> Column:
    return F.when(F.col("n_broken") > 0, "open_quote").when(
        F.col("n_too_wide") > 0, "too_wide"
    )


def _get_field(index: int) -> Column:
    return F.get("fields", F.col("places")[index])


def _type_match_counts() -> list[Column]:
    field = F.col("field")
    return [
        F.count(nullify_missing(field)).alias("n_values"),
        F.count_if(nullify_missing(field).isNull()).alias("n_missing"),
        *(
            F.count(cast_field(field, type_name)).alias(f"n_{type_name}")
            for type_name in _TYPE_INFERENCE_ORDER
        ),
    ]


def _inferred_type() -> Column:
    """Return the narrowest type that fits all values, defaulting to double if there are none."""
    type_expr = F.when(F.zeroifnull("n_values") == 0, "double")
    for type_name in _TYPE_INFERENCE_ORDER:
        type_expr = type_expr.when(
            F.col(f"n_{type_name}") == F.col("n_values"), type_name
        )
    return type_expr.otherwise("string")
