"""Impute and one-hot encode categorical features using a training vocabulary.

Strings are compared exactly and sorted by code point. The vocabulary stays a distributed table,
so there is no limit on a column's cardinality.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rarefind.functions.sql_text import quote_identifier
from rarefind.operators.joins import (
    salted_join_known_hot_keys,
    salted_join,
    all_columns_salt,
)
from rarefind.operators.ordering import with_row_numbers
from rarefind.runtime import (
    BYTES_PER_BROADCAST_ROW,
    MAX_BROADCAST_BYTES,
    materialize,
    create_local_df,
)
from rarefind.sources.sinks import write_table
from rarefind.sources.storage import read_json, write_json

_VOCABULARY_SCHEMA = "source_column string, value string, hot_index int"


class CategoryStats(NamedTuple):
    """A feature's most frequent training value and the size of its vocabulary."""

    feature: str
    fill_value: str
    n_indicators: int
    n_bytes: int

    def filled(self) -> Column:
        return F.coalesce(
            F.col(quote_identifier(self.feature)).cast("string"), F.lit(self.fill_value)
        )


@dataclass(frozen=True)
class CategoryImputer:
    """Imputes nulls with the training mode, breaking ties by the smallest value."""

    features: tuple[CategoryStats, ...]
    dropped: tuple[str, ...] = ()

    @classmethod
    def fit(cls, rows: DataFrame, columns: Sequence[str]) -> CategoryImputer:
        return cls.from_counts(_value_counts(rows, columns), columns)

    @classmethod
    def from_counts(cls, counts: DataFrame, columns: Sequence[str]) -> CategoryImputer:
        stats_df = counts.groupBy("source_column").agg(
            F.min_by("value", F.struct(-F.col("count"), "value")),
            F.count("*"),
            F.sum(F.octet_length("value") + BYTES_PER_BROADCAST_ROW),
        )
        stats_by_column = {
            row.source_column: CategoryStats(*row) for row in stats_df.collect()
        }
        return cls(
            tuple(stats_by_column[name] for name in columns if name in stats_by_column),
            tuple(name for name in columns if name not in stats_by_column),
        )

    def impute(self, rows: DataFrame) -> DataFrame:
        """Impute the feature columns; those that were entirely null in training are set to null."""
        imputed_cols = {stats.feature: stats.filled() for stats in self.features}
        return rows.withColumns(
            imputed_cols | dict.fromkeys(self.dropped, F.lit(None).cast("string"))
        )


@dataclass(frozen=True, eq=False)
class CategoryEncoder:
    """Maps each imputed value to its index in the feature's sorted training vocabulary."""

    features: tuple[CategoryStats, ...]
    vocabulary: DataFrame

    @classmethod
    def fit(cls, rows: DataFrame, columns: Sequence[str]) -> CategoryEncoder:
        if not columns:
            return cls.empty(rows.sparkSession)
        counts = materialize(_value_counts(rows, columns))
        indexed_df = with_row_numbers(
            counts.drop("count"), ["source_column"], "value", "hot_index"
        )
        vocabulary = materialize(
            indexed_df.withColumn("hot_index", F.col("hot_index").cast("int"))
        )
        return cls(CategoryImputer.from_counts(counts, columns).features, vocabulary)

    @classmethod
    def empty(cls, spark: SparkSession) -> CategoryEncoder:
        """Return an encoder for a table with no categorical features."""
        return cls((), create_local_df(spark, [], _VOCABULARY_SCHEMA))

    def transform(self, rows: DataFrame) -> DataFrame:
        """Add ``hot_indexes``, an array with one index per feature (null for an unseen value).

        A vocabulary is broadcast if its measured size is within the limit. A larger one uses a
        salted shuffle join, which spreads hot keys over several tasks. For streaming input, the hot
        key is assumed to be the training mode, which is also the value imputed for nulls.
        """
        rows = rows.withColumn("hot_indexes", F.array().cast("array<int>"))
        for stats in self.features:
            lookup_df = self.vocabulary.filter(
                F.col("source_column") == stats.feature
            ).select(F.col("value").alias("_value"), F.col("hot_index").alias("_index"))
            rows = rows.withColumn("_value", stats.filled())
            if stats.n_bytes <= MAX_BROADCAST_BYTES:
                rows = rows.join(F.broadcast(lookup_df), "_value", "left")
            elif rows.isStreaming:
                is_hot_key = F.col("_value") == stats.fill_value
                rows = salted_join_known_hot_keys(
                    rows,
                    lookup_df,
                    ["_value"],
                    is_hot_key,
                    all_columns_salt(rows),
                    "left",
                )
            else:
                rows = salted_join(
                    rows, lookup_df, ["_value"], all_columns_salt(rows), "left"
                )
            rows = rows.withColumn(
                "hot_indexes", F.array_append("hot_indexes", F.col("_index"))
            )
            rows = rows.drop("_value", "_index")
        return rows

    def save(self, spark: SparkSession, folder: str) -> None:
        write_table(self.vocabulary, folder, "vocabulary")
        features = [stats._asdict() for stats in self.features]
        write_json(spark, features, f"{folder}/categorical.json")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> CategoryEncoder:
        saved_stats = read_json(spark, f"{folder}/categorical.json")
        if not saved_stats:
            return cls.empty(spark)
        # Materialize the vocabulary so this encoder still works if the folder is overwritten.
        vocabulary = spark.read.schema(_VOCABULARY_SCHEMA).parquet(
            f"{folder}/vocabulary"
        )
        return cls(
            tuple(CategoryStats(**stats) for stats in saved_stats),
            materialize(vocabulary),
        )


def _value_counts(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    string_cols = [
        F.col(quote_identifier(name)).cast("string").alias(name) for name in columns
    ]
    unpivoted_df = rows.select(*string_cols).unpivot([], None, "source_column", "value")
    return unpivoted_df.dropna(subset="value").groupBy("source_column", "value").count()
