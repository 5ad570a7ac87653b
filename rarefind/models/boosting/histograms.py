"""Executor-side histogram aggregation: sum gradients and hessians per node and bin.

A histogram has one row for gradients and one for hessians. Both are quantized to integers, so
their sums are exact and independent of row and partition order. One extra cell after the cells of
all nodes holds the total over their rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np

from rarefind.functions.matrices import FeatureBatch
from rarefind.models.trees import (
    Branch,
    FlatTree,
    CompiledTree,
    sum_tree_outputs,
    find_leaves,
)

_CELLS_PER_SCATTER = 16_384
_MAX_MARGIN = 700.0

# Above this fraction of active rows in a block, zeroing the rest is faster than a filtered copy.
_COPY_THRESHOLD = 0.7


class Block(NamedTuple):
    """A bounded batch of binned training rows, with their margins for each model being trained."""

    bins: FeatureBatch
    is_fraud: np.ndarray
    draws: np.ndarray
    first_cells: np.ndarray
    margins: dict[int, np.ndarray]


class TreeContext(NamedTuple):
    """Sampling and quantization settings that are fixed while one tree is built.

    A row is sampled if its random draw, multiplied by ``scramble`` modulo 2 ** 32, is at most
    ``last_sampled``. Derivatives are quantized to multiples of ``grid``. ``slots`` are the sampled
    features, excluding sparse indicators, which are cheaper to aggregate in full than to filter.
    If every sum ``fits_double``, gradient and hessian are added together as one complex number.
    """

    slots: np.ndarray
    scramble: int
    last_sampled: int
    fraud_weight: float
    grid: float
    fits_double: bool


class LevelRequest(NamedTuple):
    """A request for the histograms of the leaves that ``splits`` numbers from 1 to ``n_nodes``."""

    setup: TreeContext
    recent_trees: Sequence[CompiledTree]
    splits: Branch | FlatTree
    n_nodes: int


class SparseHistogram(NamedTuple):
    """The non-empty cells of a level's histograms."""

    size: int
    cells: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, dense: np.ndarray) -> SparseHistogram:
        grad_hess = (dense[0].real, dense[0].imag) if np.iscomplexobj(dense) else dense
        size = dense.shape[1]
        cells = np.flatnonzero(grad_hess[1] > 0)
        values = np.array([sums[cells] for sums in grad_hess], np.int64)
        return cls(size, cells.astype(np.min_scalar_type(size)), values)

    def dense(self) -> np.ndarray:
        dense = np.zeros((2, self.size), np.int64)
        self.add_to(dense)
        return dense

    def add_to(self, dense: np.ndarray) -> None:
        _scatter_add(dense, self.cells.astype(np.intp), self.values)


def compute_histograms(
    requests: Mapping[int, LevelRequest], blocks: Iterable[Block]
) -> Iterator[tuple[int, SparseHistogram]]:
    """Compute the requested histograms for all models in a single pass over a partition."""
    histograms = {}
    for block in blocks:
        for model_id in block.margins.keys() & requests.keys():
            request = requests[model_id]
            if model_id not in histograms:
                histograms[model_id] = _allocate_histogram(
                    request.n_nodes * block.first_cells[-1] + 1, request.setup
                )
            _accumulate(histograms[model_id], block, block.margins[model_id], request)
    for model_id, dense in histograms.items():
        yield model_id, SparseHistogram.of(dense)


def update_margins(
    recent_trees: Mapping[int, Sequence[CompiledTree]], blocks: Iterable[Block]
) -> Iterator[Block]:
    """Add the outputs of finished trees to a partition's margins, dropping unlisted models."""
    for block in blocks:
        margins = {
            model_id: sum_tree_outputs(
                recent_trees[model_id], block.bins, start=block.margins[model_id]
            )
            for model_id in block.margins.keys() & recent_trees.keys()
        }
        yield block._replace(margins=margins)


def _accumulate(
    histogram: np.ndarray, block: Block, margins: np.ndarray, request: LevelRequest
) -> None:
    context, bins, is_fraud = request.setup, block.bins, block.is_fraud
    is_sampled = block.draws * np.uint32(context.scramble) <= context.last_sampled
    node_ids = (
        find_leaves(request.splits, bins, np.min_scalar_type(request.n_nodes).type)
        * is_sampled
    )
    if not (n_active := np.count_nonzero(node_ids)):
        return
    if n_active < _COPY_THRESHOLD * len(node_ids):
        active_rows = np.flatnonzero(node_ids > 0)
        bins, is_fraud, margins, node_ids = (
            x.take(active_rows) for x in (bins, is_fraud, margins, node_ids)
        )
    margins = sum_tree_outputs(request.recent_trees, bins, start=margins)
    derivatives = _pack_derivatives(
        _compute_derivatives(margins, is_fraud, context), context
    )
    if n_active < len(node_ids):
        derivatives[:, np.flatnonzero(node_ids == 0)] = 0
    histogram[:, -1] += derivatives.sum(axis=1)

    node_offsets = None
    if request.n_nodes > 1:
        node_offsets = (np.maximum(node_ids, 1) - 1) * block.first_cells[-1]
    _accumulate_numeric(
        histogram, bins, context.slots, block.first_cells, node_offsets, derivatives
    )
    for slots in bins.hot:
        is_set = slots >= 0
        cells = (block.first_cells[slots] + 1) * is_set
        _scatter_add(
            histogram,
            cells if node_offsets is None else cells + node_offsets,
            derivatives * is_set,
        )


def _accumulate_numeric(
    histogram: np.ndarray,
    bins: FeatureBatch,
    slots: np.ndarray,
    feature_offsets: np.ndarray,
    node_offsets: np.ndarray | None,
    derivatives: np.ndarray,
) -> None:
    """Add each row's derivatives to its bin of every slot, in the node given by ``node_offsets``.

    This is the hot path of training, so all slots reuse one buffer of cell indices.
    """
    column_indices = slots - (slots >= bins.indicators.stop) * len(bins.indicators)
    if bins.n_rows * len(slots) <= _CELLS_PER_SCATTER:
        cells = bins.numbers[column_indices] + feature_offsets[slots, None]
        if node_offsets is not None:
            cells += node_offsets
        _scatter_add(histogram, cells.ravel(), np.tile(derivatives, len(slots)))
        return
    cells = np.empty(bins.n_rows, np.intp)
    for column_index, offset in zip(
        column_indices.tolist(), feature_offsets[slots].tolist()
    ):
        cells[:] = bins.numbers[column_index]
        if node_offsets is not None:
            cells += node_offsets
        _scatter_add(histogram[:, offset:], cells, derivatives)


def _allocate_histogram(size: int, context: TreeContext) -> np.ndarray:
    return (
        np.zeros((1, size), complex)
        if context.fits_double
        else np.zeros((2, size), np.int64)
    )


def _pack_derivatives(
    grad_hess: Sequence[np.ndarray], context: TreeContext
) -> np.ndarray:
    """Pack quantized gradients and hessians into the fastest dtype that sums them exactly."""
    if not context.fits_double:
        return np.array(grad_hess, np.int64)
    packed = np.empty((1, len(grad_hess[0])), complex)
    packed.real, packed.imag = grad_hess
    return packed


def _scatter_add(
    histogram: np.ndarray, cells: np.ndarray, derivatives: np.ndarray
) -> None:
    for sums, values in zip(histogram, derivatives):
        # NumPy's fast path requires its canonical dtype object, which an unpickled array lacks.
        np.add.at(sums, cells, values.view(sums.dtype))


def _compute_derivatives(
    margins: np.ndarray, is_fraud: np.ndarray, context: TreeContext
) -> tuple[np.ndarray, np.ndarray]:
    probability = 1 / (1 + np.exp(np.minimum(-margins, _MAX_MARGIN)))
    scaled_weights = (1 + (context.fraud_weight - 1) * is_fraud) / context.grid
    gradients = np.rint(scaled_weights * (probability - is_fraud))
    return gradients, np.maximum(
        np.rint(scaled_weights * probability * (1 - probability)), 1
    )
