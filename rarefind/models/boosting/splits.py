"""Find the best splits for one tree level from its histograms."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property
from typing import NamedTuple

import numpy as np

from rarefind.models.binning import Binning
from rarefind.models.boosting.model import BoostingParams


class GradientStats(NamedTuple):
    """The quantized gradient and hessian sums of a set of rows."""

    gradient: int
    hessian: int

    def without(self, other: GradientStats) -> GradientStats:
        return GradientStats(
            self.gradient - other.gradient, self.hessian - other.hessian
        )


class Split(NamedTuple):
    """The best split of the node at index ``node`` in a level's histograms."""

    node: int
    slot: int
    first_right_bin: int
    gain: float
    left: GradientStats
    right: GradientStats
    left_is_smaller: bool


class LevelSplits(NamedTuple):
    """A level's splits and the total gradient statistics of its directly computed nodes."""

    splits: list[Split]
    total: GradientStats


class PendingLevel(NamedTuple):
    """The nodes to split next: those with directly computed histograms, then their siblings.

    ``parents`` indexes their parents in the previous level. A root has no parent and no total yet.
    """

    finder: SplitFinder
    totals: list[GradientStats]
    parents: list[int]

    def decide(
        self, level_histogram: np.ndarray, node_histograms: Sequence[np.ndarray]
    ) -> LevelSplits:
        total = GradientStats(*level_histogram[:, -1].tolist())
        right_sums_by_node = map(self.finder.right_sides, node_histograms)
        return LevelSplits(
            list(self.finder.best_splits(right_sums_by_node, self.totals or [total])),
            total,
        )


class SplitFinder:
    """Evaluates a candidate split after every bin of the features sampled for one tree.

    The left child's sums are the node's total minus the right child's. A feature's first bin is
    therefore never needed, and rows where an indicator is unset cost nothing. The finder is
    serialized to a task for every level, so its larger arrays are built lazily.
    """

    def __init__(
        self, binning: Binning, slots: np.ndarray, params: BoostingParams, grid: float
    ) -> None:
        self._grid = grid
        self._penalty = params.reg_lambda / grid
        self._least_cover = max(math.ceil(params.min_child_weight / grid), 1)
        self._sizes = np.diff(binning.first_cells).astype(np.int16)
        self._is_sampled = np.zeros(binning.n_features, bool)
        self._is_sampled[slots] = True

    @cached_property
    def _first_cells(self) -> np.ndarray:
        return np.append(0, self._sizes.cumsum())

    @cached_property
    def _is_left_out(self) -> np.ndarray:
        return ~self._is_sampled.repeat(self._sizes)

    def right_sides(self, histogram: np.ndarray) -> np.ndarray:
        """Return the exclusive suffix sums of one node's histogram within each feature."""
        # The cumulative sums may overflow, but wraparound keeps their differences exact.
        prefix_sums = histogram.cumsum(axis=1)
        feature_end_sums = prefix_sums[:, self._first_cells[1:] - 1].repeat(
            self._sizes, axis=1
        )
        return np.subtract(feature_end_sums, prefix_sums, out=prefix_sums)

    def best_splits(
        self, right_sums_by_node: Iterable[np.ndarray], totals: Sequence[GradientStats]
    ) -> Iterator[Split]:
        """Yield each node's best positive-gain split that meets ``min_child_weight``, if any."""
        for node, (right_sums, total) in enumerate(
            zip(right_sums_by_node, totals, strict=True)
        ):
            if (cell := self._best_cell(right_sums, total)) is None:
                continue
            right = GradientStats(*right_sums[:, cell].tolist())
            left = total.without(right)
            if (
                gain := self._score(left) + self._score(right) - self._score(total)
            ) > 0:
                slot = int(np.searchsorted(self._first_cells, cell, "right")) - 1
                start, end = self._first_cells[slot : slot + 2].tolist()
                # Bins are quantiles, so the side with fewer non-empty bins usually has fewer rows.
                is_nonempty = (
                    right_sums[1, start : end - 1] != right_sums[1, start + 1 : end]
                )
                n_left_bins = 1 + np.count_nonzero(is_nonempty[: cell - start])
                n_right_bins = np.count_nonzero(is_nonempty[cell - start :])
                left_is_smaller = (n_left_bins, left.hessian) <= (
                    n_right_bins,
                    right.hessian,
                )
                yield Split(
                    node, slot, cell + 1 - start, gain, left, right, left_is_smaller
                )

    def _score(self, stats: GradientStats) -> float:
        return stats.gradient**2 / (stats.hessian + self._penalty) * self._grid

    def _best_cell(self, right_sums: np.ndarray, total: GradientStats) -> int | None:
        """Return the cell of the valid split with the highest gain, ranked by a cheaper formula.

        With the L2 penalty included in each side's ``h``, the gain increases monotonically with
        ``(g - G h / H)^2 / (h (H - h))``.
        """
        hessian_slack = total.hessian - 2 * self._least_cover
        if hessian_slack < 0:
            return None
        # A hessian below the minimum wraps to a huge unsigned value, so one test checks both sides.
        is_excluded = (right_sums[1] - self._least_cover).view(
            np.uint64
        ) > hessian_slack
        is_excluded |= self._is_left_out
        total_hessian = total.hessian + 2 * self._penalty
        hessian_terms = right_sums[1] + self._penalty
        scores = right_sums[0] - total.gradient / total_hessian * hessian_terms
        scores *= scores
        hessian_terms *= total_hessian - hessian_terms
        np.putmask(scores, is_excluded, -1.0)
        with np.errstate(divide="ignore"):
            cell = int(np.divide(scores, hessian_terms, out=scores).argmax())
        return None if is_excluded[cell] else cell
