"""Shared helpers for operators on document DataFrames."""

from __future__ import annotations

import os
from collections.abc import Callable, Mapping
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from rarefind.functions.sql_text import quote_identifier
from rarefind.llm.text import CHUNK_BYTES, chunk_texts
from rarefind.runtime import distribute_package
from rarefind.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from a corpus directory using the table's predefined schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def get_tokenizer_path(name: str) -> Path:
    """Return the path of a vocabulary file under the ``TOKENIZER_DIR`` environment variable."""
    return Path(os.environ["TOKENIZER_DIR"], name)


def text_or_empty(text: Column | str = "text") -> Column:
    """Replace null text with an empty string."""
    return F.coalesce(text, F.lit(""))


def text_digest(text: Column | str) -> Column:
    """Return a 128-bit hash of the text; 64 bits would collide across billions of texts."""
    return F.unhex(F.substring(F.sha2(text_or_empty(text), 256), 1, 32))


def wrap_documents(docs: DataFrame, **extra_columns: Column) -> DataFrame:
    """Nest each row in a ``doc`` struct so that extra columns cannot collide with input columns."""
    return docs.select(
        F.struct(*map(quote_identifier, docs.columns)).alias("doc"),
        *(column.alias(name) for name, column in extra_columns.items()),
    )


def unwrap_documents(
    rows: DataFrame, new_columns: Mapping[str, Column] | None = None
) -> DataFrame:
    """Flatten the ``doc`` struct and append ``new_columns``, replacing fields of the same name."""
    new_columns = new_columns or {}
    retained_fields = [
        name
        for name in rows.schema["doc"].dataType.names
        if name.lower() not in new_columns
    ]
    return rows.select(
        *(F.col("doc")[name].alias(name) for name in retained_fields),
        *(column.alias(name) for name, column in new_columns.items()),
    )


def with_struct_fields(docs: DataFrame, struct_column: Column) -> DataFrame:
    """Add each field of a struct as a top-level column."""
    rows = wrap_documents(docs, found=struct_column)
    field_names = rows.schema["found"].dataType.names
    return unwrap_documents(rows, {name: F.col("found")[name] for name in field_names})


def apply_text_udf(
    spark: SparkSession,
    function: Callable[[pa.Array], pa.Array],
    result_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply a vectorised function to the ``text`` column as an Arrow UDF.

    Each call receives about ``chunk_bytes`` of valid UTF-8, with nulls replaced by empty strings.
    """
    distribute_package(spark)
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        results = [
            function(chunk).cast(arrow_type)
            for chunk in chunk_texts(texts, chunk_bytes)
        ]
        return pa.concat_arrays(results or [pa.array([], arrow_type)])

    return F.arrow_udf(apply_in_chunks, spark_type)(F.make_valid_utf8(text_or_empty()))
