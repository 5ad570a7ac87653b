"""Helpers for running NumPy computations on Arrow batches of features.

A ``features`` column is either *dense* (an array of all features) or *sparse* (a struct). In the
struct, ``hot`` holds the active one-hot slot (feature index) of each categorical column, or -1 if
there is none. One-hot indicators occupy ``n_indicators`` slots starting at ``first_indicator``,
and ``numbers`` holds the values of the remaining slots.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rarefind.runtime import distribute_package

BYTES_PER_CHUNK = 16 * 1024**2


def coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate a partition's batches into fewer, larger batches of bounded size."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(part.nbytes for part in buffer) >= BYTES_PER_CHUNK:
            yield pa.concat_batches(buffer)
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer)


def to_matrix(arrays: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow list array to a matrix with one row per list; nulls become NaN."""
    if isinstance(arrays, pa.ChunkedArray):
        arrays = arrays.combine_chunks()
    return arrays.flatten().to_numpy(zero_copy_only=False).reshape(len(arrays), -1)


def to_feature_major_matrix(arrays: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return a matrix with one contiguous row per feature, the fastest layout for scoring trees."""
    return to_matrix(arrays).T.copy()


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


@dataclass(frozen=True, eq=False)
class FeatureBatch:
    """A batch of dense or sparse features. ``numbers`` and ``hot`` are stored feature-major."""

    numbers: np.ndarray
    hot: np.ndarray
    indicators: range

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> FeatureBatch:
        if not pa.types.is_struct(column.type):
            return cls.of_columns(to_feature_major_matrix(column))
        numbers, hot, starts, sizes = column.flatten()
        start = starts[0].as_py()
        return cls(
            to_feature_major_matrix(numbers),
            to_feature_major_matrix(hot),
            range(start, start + sizes[0].as_py()),
        )

    @classmethod
    def of_columns(cls, columns: np.ndarray) -> FeatureBatch:
        """Create a batch from a matrix of shape ``(n_features, n_rows)``."""
        return cls(columns, np.empty((0, columns.shape[1]), np.int32), range(0))

    @classmethod
    def of_first(cls, df: DataFrame) -> FeatureBatch:
        """Create a batch from the first row of ``df``, to infer the layout shared by all rows."""
        return cls.of(df.select("features").limit(1).toArrow()["features"])

    @property
    def n_rows(self) -> int:
        return self.numbers.shape[1]

    @property
    def width(self) -> int:
        return len(self.numbers) + len(self.indicators)

    @property
    def number_slots(self) -> np.ndarray:
        return np.r_[: self.indicators.start, self.indicators.stop : self.width]

    def __getitem__(self, slot: int) -> np.ndarray:
        """Return the values of one feature for all rows."""
        if slot >= self.indicators.stop:
            return self.numbers[slot - len(self.indicators)]
        if slot >= self.indicators.start:
            return (self.hot == slot).any(axis=0)
        return self.numbers[slot]

    def at(self, slots: np.ndarray, row_indices: np.ndarray) -> np.ndarray:
        """Gather the value of feature ``slots[i]`` in row ``row_indices[i]`` for each ``i``."""
        values = (
            (self.hot[:, row_indices] == slots).any(axis=0).astype(self.numbers.dtype)
        )
        is_after_indicators = slots >= self.indicators.stop
        numeric_indices = np.flatnonzero(
            is_after_indicators | (slots < self.indicators.start)
        )
        values[numeric_indices] = self.numbers[
            (slots - is_after_indicators * len(self.indicators))[numeric_indices],
            row_indices[numeric_indices],
        ]
        return values

    def take(self, row_indices: np.ndarray) -> FeatureBatch:
        """Select rows by index. Indices must be in range; skipping the check halves the runtime."""
        numbers, hot = (
            matrix.take(row_indices, 1, mode="wrap")
            for matrix in (self.numbers, self.hot)
        )
        return FeatureBatch(numbers, hot, self.indicators)

    def dense(self, slots: Iterable[int] | None = None) -> np.ndarray:
        """Return a dense feature-major matrix for the given slots (all slots by default)."""
        columns = [
            self[slot] for slot in (range(self.width) if slots is None else slots)
        ]
        return np.array(columns, self.numbers.dtype).reshape(-1, self.n_rows)

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Return each row's weighted sum, added in a fixed order so equal rows get equal sums."""
        total = np.zeros(self.n_rows)
        padded_weights = np.append(weights, 0.0)
        for weight, values in zip(weights[self.number_slots], self.numbers):
            total += weight * values
        for slots in self.hot:
            total += padded_weights[slots]
        return total


def is_sparse(df: DataFrame) -> bool:
    """Check whether the ``features`` column is sparse."""
    return isinstance(df.schema["features"].dataType, StructType)


def densify_features(df: DataFrame) -> DataFrame:
    """Convert ``features`` to dense arrays, for steps that interpolate or rescale indicators."""
    if not is_sparse(df):
        return df
    dense_features = apply_to_features(
        df.sparkSession, FeatureBatch.dense, "array<double>"
    )
    return df.withColumn("features", dense_features)


def apply_to_features(
    spark: SparkSession,
    batch_fn: Callable[[FeatureBatch], np.ndarray],
    return_type: str = "double",
) -> Column:
    """Broadcast a fitted model's ``batch_fn`` and evaluate it on the ``features`` column.

    ``batch_fn`` returns one value per row, or a matrix of shape ``(n_values, n_rows)`` if
    ``return_type`` is an array type.
    """
    distribute_package(spark)
    broadcast_fn = spark.sparkContext.broadcast(batch_fn)

    def apply_model(features: pa.Array) -> pa.Array:
        result = broadcast_fn.value(FeatureBatch.of(features))
        return pa.array(result) if result.ndim == 1 else to_list_array(result.T)

    # Mark as nondeterministic so Catalyst doesn't duplicate this expensive UDF in later filters.
    return F.arrow_udf(apply_model, return_type).asNondeterministic()("features")
