"""Random forest split selection by Gini impurity, using per-feature bin histograms.

``NodeCounts`` and ``Split`` describe a single node, or a batch of nodes if their fields are arrays.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from rarefind.models.binning import MAX_BINS

# At or above this many rows per node, filling a dense histogram is faster than sorting the rows.
_ROWS_WORTH_A_TABLE = 128


@dataclass(frozen=True)
class ForestParams:
    """Hyperparameters: number of trees, minimum distinct rows per leaf and optional max depth."""

    n_trees: int = 300
    min_leaf_rows: int = 2
    max_depth: int | None = None

    def __post_init__(self) -> None:
        if min(self.n_trees, self.min_leaf_rows) < 1:
            raise ValueError("A forest needs at least one tree and one row per leaf.")


class NodeCounts(NamedTuple):
    """A node's bootstrap sample count for each class, and its number of distinct rows."""

    negatives: float
    positives: float
    n_rows: float

    def class_weights(self) -> tuple[float, float]:
        """Return the weights that balance the classes of a root node with these counts."""
        return 1 / max(self.negatives, 1), 1 / max(self.positives, 1)

    def fraud_share(self, class_weights: tuple[float, float]) -> float:
        weighted_positives = self.positives * class_weights[1]
        return weighted_positives / (
            weighted_positives + self.negatives * class_weights[0]
        )

    def may_split(self, depth: int, params: ForestParams) -> bool:
        is_impure = (self.negatives > 0) & (self.positives > 0)
        below_max_depth = depth < (
            math.inf if params.max_depth is None else params.max_depth
        )
        return is_impure & (self.n_rows >= 2 * params.min_leaf_rows) & below_max_depth


class Split(NamedTuple):
    """A node split. Rows whose bin for feature ``slot`` is below ``first_right_bin`` go left."""

    slot: int
    first_right_bin: int
    gain: float
    left: NodeCounts
    right: NodeCounts


def sample_candidate_slots(
    rng: np.random.Generator, n_features: int
) -> list[np.ndarray]:
    """Shuffle the features into groups of ``sqrt(n_features)``, to try until one yields a split."""
    shuffled = rng.permutation(n_features)
    group_size = math.isqrt(n_features)
    return [
        shuffled[start : start + group_size]
        for start in range(0, n_features, group_size)
    ]


def count_bins(
    bins: np.ndarray,
    is_fraud: np.ndarray,
    sample_counts: np.ndarray,
    node_ids: np.ndarray | int = 0,
) -> np.ndarray:
    """Build a sparse histogram with four rows: cell index, negatives, positives and distinct rows.

    ``bins`` has one row per candidate feature. A cell index is the flattened (node, candidate, bin)
    position, with ``MAX_BINS`` bins per candidate. Empty cells are omitted.
    """
    n_nodes = np.max(node_ids) + 1
    if bins.shape[1] >= _ROWS_WORTH_A_TABLE * n_nodes:
        return _count_bins_dense(bins, is_fraud, sample_counts, node_ids, n_nodes)
    cells = (node_ids * len(bins) + np.arange(len(bins))[:, None]) * MAX_BINS + bins
    # Pack each row's label and sample count into the lowest five bits of the sort key.
    packed = np.sort((cells << 5 | is_fraud << 4 | sample_counts).ravel())
    cells, sorted_counts = packed >> 5, packed & 15
    bounds = np.flatnonzero(np.diff(cells, prepend=-1, append=-1))
    totals = np.add.reduceat(sorted_counts, bounds[:-1])
    positives = np.add.reduceat(sorted_counts * (packed >> 4 & 1), bounds[:-1])
    return np.array(
        [cells[bounds[:-1]], totals - positives, positives, np.diff(bounds)]
    )


def _count_bins_dense(
    bins: np.ndarray,
    is_fraud: np.ndarray,
    sample_counts: np.ndarray,
    node_ids: np.ndarray | int,
    n_nodes: int,
) -> np.ndarray:
    """Compute ``count_bins`` with a dense histogram instead of a sort.

    Each entry packs the sample count into its high 32 bits and the row count into its low 32 bits.
    """
    n_cells = n_nodes * len(bins) * MAX_BINS
    histogram = np.zeros(2 * n_cells, np.int64)
    increments = sample_counts.astype(np.int64) << 32 | 1
    offsets = is_fraud.astype(np.intp) * n_cells + node_ids * (len(bins) * MAX_BINS)
    for candidate, feature_bins in enumerate(bins):
        np.add.at(histogram[candidate * MAX_BINS :], offsets + feature_bins, increments)
    cells = np.flatnonzero((histogram[:n_cells] | histogram[n_cells:]) != 0)
    by_label = histogram.reshape(2, -1).take(cells, axis=1)
    return np.array([cells, *(by_label >> 32), by_label.sum(axis=0) & (2**32 - 1)])


def sum_node_counts(counts: np.ndarray, n_candidates: int) -> NodeCounts:
    """Return a node's totals from ``count_bins``, which counts each row once per candidate."""
    return NodeCounts(*(counts[1:].sum(axis=1) / n_candidates).tolist())


def find_best_split(
    counts: np.ndarray,
    slots: np.ndarray,
    class_weights: tuple[float, float],
    params: ForestParams,
) -> Split | None:
    """Run ``best_splits`` for a single node, returning ``None`` if it has no valid split."""
    split_node_ids, splits = best_splits(counts, slots[None], class_weights, params)
    if not len(split_node_ids):
        return None
    children = (
        NodeCounts(*(count.item() for count in child))
        for child in (splits.left, splits.right)
    )
    return Split(*(field.item() for field in splits[:3]), *children)


def best_splits(
    counts: np.ndarray,
    slots: np.ndarray,
    class_weights: tuple[float, float],
    params: ForestParams,
) -> tuple[np.ndarray, Split]:
    """Return the splittable nodes and, for each, the split with the lowest weighted impurity.

    A split is valid only if both children have at least ``params.min_leaf_rows`` distinct rows.
    ``slots`` has one row of candidate features per node.
    """

    def weighted_gini(class_counts: np.ndarray) -> np.ndarray:
        negatives = class_counts[0] * class_weights[0]
        positives = class_counts[1] * class_weights[1]
        return negatives * positives / (negatives + positives)

    candidates = counts[0] // MAX_BINS
    bounds = np.searchsorted(candidates, np.arange(slots.size + 1))
    cumulative = np.zeros((3, counts.shape[1] + 1), np.int64)
    counts[1:].cumsum(axis=1, out=cumulative[:, 1:])
    left = cumulative[:, 1:] - cumulative[:, bounds[:-1]].repeat(
        np.diff(bounds), axis=1
    )
    right = (
        cumulative[:, bounds[1:]].repeat(np.diff(bounds), axis=1) - cumulative[:, 1:]
    )
    valid = np.flatnonzero(np.minimum(left[2], right[2]) >= params.min_leaf_rows)
    child_impurity = weighted_gini(left[:2].take(valid, 1)) + weighted_gini(
        right[:2].take(valid, 1)
    )

    node_ids = candidates[valid] // slots.shape[1]
    min_impurity = np.full(len(slots), np.inf)
    np.minimum.at(min_impurity, node_ids, child_impurity)
    min_indices = np.flatnonzero(child_impurity == min_impurity[node_ids])
    split_node_ids, first_indices = np.unique(node_ids[min_indices], return_index=True)
    best = valid[min_indices[first_indices]]
    return split_node_ids, Split(
        slot=slots.ravel()[candidates[best]],
        first_right_bin=(counts[0, best] + counts[0, best + 1] + 1) // 2 % MAX_BINS,
        gain=weighted_gini(left[:, best] + right[:, best])
        - min_impurity[split_node_ids],
        left=NodeCounts(*left[:, best]),
        right=NodeCounts(*right[:, best]),
    )
