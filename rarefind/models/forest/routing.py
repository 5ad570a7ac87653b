"""Byte-packed binned features and array-based trees for vectorized, level-by-level traversal."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from rarefind.functions.matrices import FeatureBatch, coalesce_batches
from rarefind.models.binning import MAX_BINS, Binning
from rarefind.models.trees import Tree
from rarefind.runtime import distribute_package

# Each tree's rows are shuffled once, so this limits how many copies of the data exist at a time.
TREES_PER_WAVE = 32

# The top levels of a tree grow with the row count, so cap the nodes held in memory at about this.
MAX_TOP_NODES_PER_PASS = 1_000_000

_LEVELS_PER_STEP = 4


class ArrayTree(NamedTuple):
    """A tree stored as parallel arrays with one element per node.

    A right child's index is its left sibling's plus one. ``lefts`` is -1 for leaves.
    """

    slots: np.ndarray
    first_right_bins: np.ndarray
    lefts: np.ndarray
    fraud_shares: np.ndarray

    @classmethod
    def of_row(cls, row: pa.StructScalar) -> ArrayTree:
        return cls(*(row[name].values.to_numpy() for name in cls._fields))

    @classmethod
    def of_nodes(cls, tree: Tree) -> ArrayTree:
        nodes = (
            (node.slot, int(node.threshold), node.left, node.leaf_value)
            for node in tree
        )
        return cls(*map(np.array, zip(*nodes)))

    def towards(self, node_ids: Iterable[int]) -> ArrayTree:
        """Return a pruned tree that keeps only the splits on the paths to the given nodes."""
        internal_ids = np.flatnonzero(self.lefts >= 0)
        parents, lefts = np.full((2, len(self.lefts)), -1)
        parents[self.lefts[internal_ids]] = parents[self.lefts[internal_ids] + 1] = (
            internal_ids
        )
        for node_id in node_ids:
            while (node_id := parents[node_id]) >= 0 and lefts[node_id] < 0:
                lefts[node_id] = self.lefts[node_id]
        return self._replace(lefts=lefts)

    def leaves(self, bins: np.ndarray, row_indices: np.ndarray) -> np.ndarray:
        """Return the leaf index for each of the given rows of a rows-by-features matrix."""
        # Leaves point to themselves, so finished rows only need filtering out every few levels.
        is_leaf, flat_bins = self.lefts < 0, bins.ravel()
        lefts = np.where(is_leaf, np.arange(len(is_leaf)), self.lefts)
        thresholds = np.where(is_leaf, MAX_BINS, self.first_right_bins)
        leaf_ids = np.zeros(len(row_indices), dtype=np.intp)
        active = np.arange(len(row_indices))
        while len(active):
            nodes = leaf_ids.take(active)
            offsets = row_indices.take(active) * bins.shape[1]
            for _ in range(_LEVELS_PER_STEP):
                nodes = lefts.take(nodes) + (
                    flat_bins.take(offsets + self.slots.take(nodes))
                    >= thresholds.take(nodes)
                )
            leaf_ids[active] = nodes
            active = active.compress(~is_leaf.take(nodes))
        return leaf_ids

    def rows_by_leaf(
        self, columns: np.ndarray, row_indices: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the given rows of a features-by-rows matrix, grouped by leaf.

        This runs one iteration per node, so it suits trees with far fewer nodes than rows.
        """
        stack = [(0, row_indices)] if len(row_indices) else []
        while stack:
            node_id, row_indices = stack.pop()
            if (left := int(self.lefts[node_id])) < 0:
                yield node_id, row_indices
                continue
            goes_right = columns[self.slots[node_id]].take(row_indices) >= int(
                self.first_right_bins[node_id]
            )
            children = (left, row_indices.compress(~goes_right)), (
                left + 1,
                row_indices.compress(goes_right),
            )
            stack += [child for child in children if len(child[1])]


def bin_features(spark: SparkSession, binning: Binning) -> Column:
    """Return a binary column that encodes ``features`` as one bin index byte per feature."""
    distribute_package(spark)

    def pack_bins(features: pa.Array) -> pa.Array:
        buffer = pa.py_buffer(
            binning.bins(FeatureBatch.of(features)).dense().T.tobytes()
        )
        packed_rows = pa.Array.from_buffers(
            pa.binary(binning.n_features), len(features), [None, buffer]
        )
        return packed_rows.cast(pa.binary())

    return F.arrow_udf(pack_bins, "binary")("features").alias("bins")


def unpack_bins(packed_rows: Iterable[bytes], n_features: int) -> np.ndarray:
    """Decode byte strings, each holding whole rows, into one rows-by-features matrix."""
    return np.frombuffer(b"".join(packed_rows), dtype=np.uint8).reshape(-1, n_features)


def iter_binned_chunks(
    batches: Iterable[pa.RecordBatch], n_features: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield a partition in chunks of bounded size, each with its decoded ``bins`` matrix."""
    for chunk in coalesce_batches(batches):
        yield chunk, unpack_bins(chunk["bins"].to_pylist(), n_features)
