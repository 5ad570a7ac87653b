"""Quantile binning, which reduces a feature value to one byte and limits the candidate splits.

Bin edges are computed from all rows. Each feature's values are counted in histogram cells keyed by
their leading bits, at the highest resolution ``MAX_CELLS`` allows. Merging these histograms is
order-independent, so the edges don't depend on partitioning and runs repeat and resume exactly.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarefind.functions.matrices import FeatureBatch, coalesce_batches
from rarefind.runtime import distribute_package

MAX_BINS = 256
MAX_CELLS = 16_384

_PARTITIONS_PER_MERGE = 256
_COUNTS_SCHEMA = (
    "slot bigint, dropped_bits bigint, lowest array<double>, counts array<bigint>"
)
_SIZING_STEPS = 100


class Binning:
    """Per-feature bin edges and the offsets of each feature's bins in a flattened histogram."""

    def __init__(
        self, edges: Sequence[Sequence[float]], indicators: range = range(0)
    ) -> None:
        self.edges = [np.array(feature_edges, dtype=float) for feature_edges in edges]
        self.indicators = indicators
        bins_per_feature = [len(feature_edges) + 1 for feature_edges in self.edges]
        self.first_cells = np.cumsum([0, *bins_per_feature])

    @classmethod
    def fit(cls, df: DataFrame, max_bins: int = MAX_BINS) -> Binning:
        """Fit one bin per distinct value for low-cardinality features, else quantile bins."""
        if not 2 <= max_bins <= MAX_BINS:
            raise ValueError(
                f"A feature can have 2 to {MAX_BINS} bins, not {max_bins}."
            )
        distribute_package(df.sparkSession)

        def compute_edges(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            histogram = _merge_histograms(batches)
            yield pa.record_batch(
                {"slot": [histogram.slot], "edges": [histogram.edges(max_bins)]}
            )

        features_df = df.select("features")
        edges_by_slot = dict(
            features_df.mapInArrow(_count_values, _COUNTS_SCHEMA)
            .withColumn(
                "merge_no", F.floor(F.spark_partition_id() / _PARTITIONS_PER_MERGE)
            )
            .groupBy("slot", "merge_no")
            .applyInArrow(_merge_partition, _COUNTS_SCHEMA)
            .groupBy("slot")
            .applyInArrow(compute_edges, "slot bigint, edges array<double>")
            .collect()
        )
        layout = FeatureBatch.of_first(features_df)
        return cls(
            [edges_by_slot.get(slot, [1.0]) for slot in range(layout.width)],
            layout.indicators,
        )

    @property
    def n_features(self) -> int:
        return len(self.edges)

    def bins(self, features: FeatureBatch) -> FeatureBatch:
        """Map feature values to bin indices. Indicator values already are their bin indices."""
        binned = np.empty(features.numbers.shape, dtype=np.uint8)
        for bin_indices, slot, values in zip(
            binned, features.number_slots, features.numbers
        ):
            bin_indices[:] = np.searchsorted(self.edges[slot], values, "right")
        return FeatureBatch(binned, features.hot, features.indicators)

    def lowest_value(self, slot: int, bin_index: int) -> float:
        """Return the bin's lower edge, the threshold that separates it from lower bins."""
        return float(self.edges[slot][bin_index - 1])

    def bin_of(self, slot: int, value: float) -> int:
        return int(np.searchsorted(self.edges[slot], value, "right"))


class _ValueHistogram(NamedTuple):
    """A feature's values grouped by leading bits, with the minimum and row count of each cell."""

    slot: int
    dropped_bits: int = 0
    lowest: np.ndarray = np.empty(0)
    counts: np.ndarray = np.empty(0, np.int64)

    def plus(self, other: _ValueHistogram) -> _ValueHistogram:
        values = np.concatenate([self.lowest, other.lowest])
        order = np.argsort(values, kind="stable")
        bits = values[order].view(np.uint64)
        bit_diffs = bits[1:] ^ bits[:-1]
        dropped_bits = max(self.dropped_bits, other.dropped_bits)
        if len(bit_diffs) >= MAX_CELLS:
            cutoff_diff = np.partition(bit_diffs, -MAX_CELLS)[-MAX_CELLS]
            dropped_bits = max(dropped_bits, int(cutoff_diff).bit_length())
        cell_starts = np.append(
            0, np.flatnonzero(bit_diffs >> np.uint64(dropped_bits)) + 1
        )
        counts = np.add.reduceat(
            np.concatenate([self.counts, other.counts])[order], cell_starts
        )
        return _ValueHistogram(
            self.slot, dropped_bits, values[order[cell_starts]], counts
        )

    def edges(self, max_bins: int) -> np.ndarray:
        """Compute the bin edges.

        Very frequent values are capped at the weight of two bins, leaving bins for other values.
        """
        if len(self.lowest) <= max_bins:
            return self.lowest[1:]
        weights = self.counts
        for _ in range(_SIZING_STEPS):
            weights = np.minimum(self.counts, 2 * weights.sum() / max_bins)
        bins = (weights.cumsum() - weights / 2) * max_bins // weights.sum()
        return self.lowest[1:][np.diff(bins) > 0]

    def as_batch(self) -> pa.RecordBatch:
        return pa.record_batch(
            {name: [value] for name, value in self._asdict().items()}
        )


def _count_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    histograms = {}
    for chunk in coalesce_batches(batches):
        features = FeatureBatch.of(chunk["features"])
        for slot, values in zip(features.number_slots.tolist(), features.numbers):
            # Adding zero normalizes -0.0 to 0.0, since their bit patterns differ.
            chunk_histogram = _ValueHistogram(
                slot, 0, *np.unique(values + 0.0, return_counts=True)
            )
            histograms[slot] = histograms.get(slot, _ValueHistogram(slot)).plus(
                chunk_histogram
            )
    return map(_ValueHistogram.as_batch, histograms.values())


def _merge_histograms(batches: Iterator[pa.RecordBatch]) -> _ValueHistogram:
    merged = None
    for batch in batches:
        for slot, dropped_bits, *arrays in zip(
            *batch.select(_ValueHistogram._fields).columns
        ):
            min_values, counts = (array.values.to_numpy() for array in arrays)
            histogram = _ValueHistogram(
                slot.as_py(), dropped_bits.as_py(), min_values, counts
            )
            merged = histogram if merged is None else merged.plus(histogram)
    return merged


def _merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield _merge_histograms(batches).as_batch()
