"""Ingest uploaded CSV files into a single typed, deduplicated and labelled table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarefind.functions.labels import parse_label
from rarefind.functions.sql_text import quote_identifier, make_unique_name
from rarefind.operators.cleaning import deduplicate_with_counts
from rarefind.sources.csv_files import ACCEPTED, CsvColumn
from rarefind.sources.datasets import read_uploads
from rarefind.sources.sinks import write_csv, write_table


def ingest_uploads(
    lines_df: DataFrame,
    output_dir: str,
    target_header: str = "Class",
    columns: tuple[CsvColumn, ...] = (),
) -> DataFrame:
    """Write deduplicated ``records`` from valid files and rejection reasons to ``refused_files``.

    ``lines_df`` is a table of lines, or the result of ``read_lines`` on a CSV directory. A whole
    file is rejected if it has an unterminated quote, a record with more fields than its header, or
    a missing or non-binary target. Source columns named ``label`` or ``copies`` get an underscore
    added to avoid a name collision.
    """
    records_df, headers, file_status_df = read_uploads(lines_df, target_header, columns)
    write_csv(
        file_status_df.filter(F.col("status") != ACCEPTED), output_dir, "refused_files"
    )
    output_names = {
        header: make_unique_name(name, ["label", "copies"])
        for name, header in headers.items()
    }
    deduplicated_df = deduplicate_with_counts(records_df.toDF(*output_names.values()))
    target_field = deduplicated_df.schema[output_names[target_header]]
    label = parse_label(
        F.col(quote_identifier(target_field.name)), target_field.dataType
    ).alias("label")
    labelled_df = deduplicated_df.select(
        *map(quote_identifier, output_names.values()), label, "copies"
    )
    return write_table(labelled_df, output_dir, "records")
