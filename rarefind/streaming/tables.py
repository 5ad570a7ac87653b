"""Idempotent Parquet sinks for micro-batches that can be read at any time."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from rarefind.operators.cleaning import get_latest_rows
from rarefind.sources.storage import read_valid_json_files, write_json

BATCHES_PER_SNAPSHOT = 32

_COMMIT_MARKER = "_complete.json"


@dataclass(frozen=True)
class RotatingBatchStore:
    """Stores the most recent batches, exposing each to readers only once it is committed.

    Batches rotate through ``n_kept`` directories, which bounds both storage and listing cost.
    """

    folder: str
    n_kept: int = 4

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch unless a previous attempt has already committed it."""
        spark = df.sparkSession
        path = f"{self.folder}/turn-{batch_id % self.n_kept}"
        markers = read_valid_json_files(spark, f"{path}/{_COMMIT_MARKER}").values()
        if any(marker["batch"] >= batch_id for marker in markers):
            # Run a no-op write, because streaming state only advances when the batch is computed.
            df.write.mode("append").format("noop").save()
        else:
            df.write.mode("overwrite").parquet(path)
            write_json(spark, {"batch": batch_id}, f"{path}/{_COMMIT_MARKER}")

    def paths(self, spark: SparkSession) -> dict[int, str]:
        """Return the committed directories keyed by batch ID, oldest first."""
        markers = read_valid_json_files(spark, f"{self.folder}/turn-*/{_COMMIT_MARKER}")
        committed = (
            (marker["batch"], path.rpartition("/")[0])
            for path, marker in markers.items()
        )
        return dict(sorted(committed))

    def latest(self, spark: SparkSession) -> DataFrame:
        """Read the latest committed batch, for outputs that are rewritten in full by each batch."""
        return _read_parquet_paths(
            spark, self.folder, list(self.paths(spark).values())[-1:]
        )


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table that keeps the row with the highest ``version`` for each ``key``.

    An upsert writes only the batch's own rows, and a read merges them. The merged table is
    periodically compacted into a snapshot. The last two snapshots are retained, along with all
    changes since the older one.
    """

    folder: str
    key: str
    version: Sequence[str]
    batches_per_snapshot: int = BATCHES_PER_SNAPSHOT

    @property
    def _changes(self) -> RotatingBatchStore:
        return RotatingBatchStore(
            f"{self.folder}/changes", 2 * self.batches_per_snapshot
        )

    @property
    def _snapshots(self) -> RotatingBatchStore:
        return RotatingBatchStore(f"{self.folder}/snapshots", 2)

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        self._changes.write(df, batch_id)
        snapshot_id, remainder = divmod(batch_id + 1, self.batches_per_snapshot)
        if not remainder:
            self._snapshots.write(self.read(df.sparkSession), snapshot_id)

    def read(self, spark: SparkSession) -> DataFrame:
        snapshots = self._snapshots.paths(spark)
        n_compacted = max(snapshots, default=0) * self.batches_per_snapshot
        paths = [
            path
            for batch_id, path in self._changes.paths(spark).items()
            if batch_id >= n_compacted
        ]
        paths += list(snapshots.values())[-1:]
        return get_latest_rows(
            _read_parquet_paths(spark, self.folder, paths), self.key, self.version
        )


def _read_parquet_paths(
    spark: SparkSession, base_dir: str, paths: Sequence[str]
) -> DataFrame:
    if not paths:
        raise FileNotFoundError(f"No batch has been written to {base_dir} yet.")
    return spark.read.parquet(*paths)
