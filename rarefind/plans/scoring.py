"""Batch scoring of new raw data with a saved model."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarefind.functions.sql_text import quote_identifier, make_unique_name
from rarefind.models.fraud_model import FraudModel
from rarefind.models.isolation import ANOMALY_FEATURES
from rarefind.operators.cleaning import deduplicate_rows
from rarefind.runtime import materialize
from rarefind.sources.csv_files import ACCEPTED, CsvColumn, CsvFiles
from rarefind.sources.datasets import CSV_FORMATS, infer_format, read_by_format
from rarefind.sources.sinks import write_csv, write_table


def score_files(
    spark: SparkSession,
    model_dir: str,
    path: str,
    output_dir: str,
    format: str | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Load a model and score the CSV files or the table at ``path``; see ``DataSource.format``."""
    model = FraudModel.load(spark, model_dir)
    format = format or infer_format(path)
    score_fn = score_uploads if format in CSV_FORMATS else score_table
    return score_fn(model, read_by_format(spark, path, format), keep, output_dir)


def score_uploads(
    model: FraudModel, lines: DataFrame, keep: Sequence[str], output_dir: str
) -> DataFrame:
    """Write ``scores`` for the records in valid files and rejection reasons to ``refused_files``.

    A whole file is rejected if it has a missing feature column, a record with more fields than its
    header, or an unterminated quote. Fields are parsed using the training schema and invalid values
    are treated as missing, so no record can affect another's score. Each prediction includes its
    source file and line, the training files' columns, and the ``keep`` columns as strings.
    """
    columns = list(model.preprocessor.columns)
    training_headers = [column.header for column in columns]
    for header in dict.fromkeys(name for name in keep if name not in training_headers):
        name = make_unique_name(header, (column.name for column in columns))
        columns.append(CsvColumn(header, name, "string"))
    files = CsvFiles.of(lines).parsed()
    required_headers = [column.header for column in columns if column.is_feature]
    file_status_df = materialize(files.check_columns(required_headers))
    write_csv(
        file_status_df.filter(F.col("status") != ACCEPTED), output_dir, "refused_files"
    )
    records_df = files.accepted(file_status_df).load(columns, with_origin=True)
    return _write_scores(model, records_df, (), output_dir)


def score_table(
    model: FraudModel, raw: DataFrame, keep: Sequence[str], output_dir: str
) -> DataFrame:
    """Write and return one prediction per distinct row, overwriting any existing ``scores``.

    Each prediction includes the ``keep`` columns, or all input columns if ``keep`` is empty.

    Raises:
        KeyError: the input is missing a column that the model requires.
    """
    return _write_scores(model, deduplicate_rows(raw), keep, output_dir)


def _write_scores(
    model: FraudModel, raw: DataFrame, keep: Sequence[str], output_dir: str
) -> DataFrame:
    """Write the scores, adding an underscore to passthrough names that clash with result names."""
    anomaly_cols = ANOMALY_FEATURES if model.detector else ()
    result_cols = [*anomaly_cols, "predicted_probability", "predicted_label"]
    passthrough_names = keep or raw.columns
    struct_col = make_unique_name("kept", raw.columns)
    scored_df = model.transform(
        raw.withColumn(struct_col, F.struct(*map(quote_identifier, passthrough_names)))
    )
    passthrough_cols = (
        F.col(struct_col)[name].alias(make_unique_name(name, result_cols))
        for name in passthrough_names
    )
    return write_table(
        scored_df.select(*passthrough_cols, *result_cols), output_dir, "scores"
    )
