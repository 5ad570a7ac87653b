"""Base class and helpers for streaming jobs: checkpointing, state store config and file source."""

from __future__ import annotations

import uuid
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from rarefind.functions.matrices import coalesce_batches
from rarefind.runtime import distribute_package
from rarefind.sources.storage import read_valid_json_files, read_json, write_json

BACKFILL_BATCHES = 3

# Late data must never be dropped, so state never expires and needs a disk-backed store.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True, eq=False)
class StreamJob(ABC):
    """A streaming job that stores its output and checkpoint in ``folder``.

    When restarted with the same ``folder``, it resumes without losing or duplicating rows.
    """

    folder: str

    @abstractmethod
    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations and return a writer for its sink."""

    @abstractmethod
    def result(self, spark: SparkSession) -> DataFrame:
        """Return the output as of the latest micro-batch."""

    def start(
        self,
        stream_df: DataFrame,
        trigger_interval: str | None = None,
        n_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start the query with a trigger interval such as '1 minute', or ``availableNow`` by default.

        The number of state partitions is fixed on the first start and defaults to the session's
        shuffle partition count.
        """
        spark = stream_df.sparkSession
        settings = {
            key: spark.conf.get(key, default)
            for key, default in _STATE_STORE_DEFAULTS.items()
        }
        if n_partitions:
            settings["spark.sql.shuffle.partitions"] = str(n_partitions)
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = self.writer(stream_df).option(
            "checkpointLocation", f"{self.folder}/progress"
        )
        with _temporary_conf(spark, settings):
            return writer.trigger(**trigger).start()

    def catch_up(
        self, stream_df: DataFrame, n_partitions: int | None = None
    ) -> DataFrame:
        """Process all available input, stop, and return the result."""
        self.start(stream_df, n_partitions=n_partitions).awaitTermination()
        return self.result(stream_df.sparkSession)

    def backfill(self, df: DataFrame, n_batches: int = BACKFILL_BATCHES) -> DataFrame:
        """Replay a static DataFrame through the job in micro-batches and return the result.

        The file source cannot split a file across batches, so the rows are repartitioned,
        unchanged, into files in a new landing directory. A restart reuses that directory, or
        creates a new one if the previous write did not complete.
        """
        spark = df.sparkSession
        marker_path = f"{self.folder}/landing.json"
        files_per_batch = max(2, df.rdd.getNumPartitions())
        if not read_valid_json_files(spark, marker_path):
            dir_name = f"landing-{uuid.uuid4().hex}"
            df.repartition(n_batches * files_per_batch).write.parquet(
                f"{self.folder}/{dir_name}"
            )
            write_json(spark, {"folder": dir_name}, marker_path)
        landing_dir = f"{self.folder}/{read_json(spark, marker_path)['folder']}"
        stream_df = read_file_stream(spark, landing_dir, df.schema, files_per_batch)
        return self.catch_up(
            stream_df, max(files_per_batch, spark.sparkContext.defaultParallelism)
        )


def read_file_stream(
    spark: SparkSession, input_dir: str, schema: StructType | str, files_per_batch: int
) -> DataFrame:
    """Read the Parquet files arriving in a directory as a stream."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(input_dir)


def deduplicate_by_key(stream_df: DataFrame, key: str) -> DataFrame:
    """Keep one row per key, regardless of how late its duplicates arrive.

    Streaming ``dropDuplicates`` shuffles every row before dropping any, so a hot key would overload
    a single task. To limit this skew, each task deduplicates its own rows before the shuffle.
    """
    distribute_package(stream_df.sparkSession)

    def deduplicate_batches(batches):
        for batch in coalesce_batches(batches):
            yield batch.take(pc.index_in(pc.unique(batch[key]), batch[key]))

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        [key]
    )


@contextmanager
def _temporary_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session configs so a streaming query can copy them at startup."""
    previous_values = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
