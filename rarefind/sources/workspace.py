"""Intermediate Parquet tables, stored in the shared directory so they survive executor loss.

Unlike checkpoints, these tables are compressed and support column pruning.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from rarefind.runtime import new_scratch_path, override_session_conf
from rarefind.sources.storage import resolve_hadoop_path

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize_to_parquet(
    df: DataFrame, prefix: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` to a new Parquet table in the shared directory and read it back."""
    return _write_and_read(df, new_scratch_path(df.sparkSession, prefix), partition_by)


def _write_and_read(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    df.write.option("compression", "zstd").partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Workspace:
    """A temporary directory for a job's intermediate tables, deleted when the context exits.

    Each step's shuffle files are cleaned up as soon as its table is written, so peak shuffle disk
    usage is that of the largest step rather than the sum of all steps.
    """

    def __init__(self, spark: SparkSession, prefix: str):
        self.spark = spark
        self._purpose = prefix
        self._folder = new_scratch_path(spark, f"{prefix}-steps")
        self._numbers = count()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        fs, hadoop_path = resolve_hadoop_path(self.spark, self._folder)
        fs.delete(hadoop_path, True)

    def step(self, df: DataFrame) -> DataFrame:
        """Materialize an intermediate table that is readable until the context exits."""
        with override_session_conf(self.spark, _SHUFFLE_CLEANUP_CONF, "true"):
            return _write_and_read(df, f"{self._folder}/{next(self._numbers)}")

    def result(self, df: DataFrame) -> DataFrame:
        """Materialize a table that remains readable after the context exits."""
        with override_session_conf(self.spark, _SHUFFLE_CLEANUP_CONF, "true"):
            return materialize_to_parquet(df, self._purpose)
