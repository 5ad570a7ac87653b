"""Level-wise tree growth for a single model, using histograms over all of its training rows."""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

from rarefind.functions.draws import create_rng
from rarefind.models.boosting.histograms import LevelRequest, TreeContext
from rarefind.models.boosting.model import BoostedTrees, BoostingParams, PackedScorer
from rarefind.models.boosting.splits import (
    LevelSplits,
    PendingLevel,
    Split,
    SplitFinder,
    GradientStats,
)
from rarefind.models.boosting.tasks import BoostingTask
from rarefind.models.trees import CompiledTree, Node, Tree, split_leaf, compile_splits

_DOUBLE_BITS = 52
_INTEGER_BITS = 62
_DEFAULT_FRACTION_BITS = 24


def compute_quantization_step(total_weight: float) -> float:
    """Return a fixed-point step for gradients and Hessians such that no sum overflows 64 bits.

    Up to a total weight of a few hundred million, every sum is also exact as a double.
    """
    integer_bits = math.ceil(total_weight).bit_length()
    target_fraction_bits = max(_DOUBLE_BITS - integer_bits, _DEFAULT_FRACTION_BITS)
    return 2.0 ** -min(target_fraction_bits, _INTEGER_BITS - integer_bits)


class TreePlan(NamedTuple):
    """The inputs needed to grow a model's next tree, apart from the training data."""

    params: BoostingParams
    setup: TreeContext
    finder: SplitFinder
    recent_trees: list[CompiledTree]


class BoostingTrainer:
    """Holds one model's training state, planning one tree at a time and adding it once built.

    Completed trees are stored pickled, which uses a fraction of the memory of their node objects.
    ``n_trees`` is the number of completed trees.
    """

    def __init__(self, task: BoostingTask) -> None:
        self._task = task
        self._params = task.params
        self._binning = task.data.binning
        self._grid = compute_quantization_step(task.total_weight)
        self._trees = [pickle.dumps(tree) for tree in task.grown]
        self.n_trees = len(self._trees)
        to_bin = self._binning.bin_of
        self.recent_trees = [
            CompiledTree.of(_convert_thresholds(tree, to_bin)) for tree in task.grown
        ]

    @property
    def is_finished(self) -> bool:
        return self.n_trees >= self._params.n_estimators

    def model(self) -> BoostedTrees:
        """Return a model of the trees completed so far."""
        return BoostedTrees(list(self._unpacked_trees()))

    def hand_over(self) -> PackedScorer:
        """Build a scorer from the completed trees, unpickling one at a time, then release them."""
        scorer, self._trees = PackedScorer.of(self._unpacked_trees()), []
        return scorer

    def _unpacked_trees(self) -> Iterator[Tree]:
        if len(self._trees) < self.n_trees:
            raise ValueError("This model's trees have been handed over.")
        return map(pickle.loads, self._trees)

    def add(self, tree: Tree) -> None:
        """Add the tree built from the plan returned by ``next_tree``."""
        self._trees.append(
            pickle.dumps(_convert_thresholds(tree, self._binning.lowest_value))
        )
        self.n_trees += 1
        self.recent_trees = [*self.recent_trees, CompiledTree.of(tree)]

    def next_tree(self) -> TreePlan:
        task, params = self._task, self._params
        rng = create_rng(task.seed, "boosting", self.n_trees)
        hash_multiplier = int(rng.integers(2**31)) * 2 + 1
        n_features = task.n_features or self._binning.n_features
        n_sampled = max(1, int(params.colsample_bytree * n_features))
        slots = np.sort(rng.choice(n_features, n_sampled, replace=False))
        indicators = self._binning.indicators
        context = TreeContext(
            slots=slots[(slots < indicators.start) | (slots >= indicators.stop)],
            scramble=hash_multiplier,
            last_sampled=math.ceil(params.subsample * 2**32) - 1,
            fraud_weight=task.fraud_weight,
            grid=self._grid,
            fits_double=task.total_weight / self._grid <= 2**_DOUBLE_BITS,
        )
        finder = SplitFinder(self._binning, slots, params, self._grid)
        return TreePlan(params, context, finder, self.recent_trees)


class TreeBuilder:
    """Builds a tree by requesting histograms and applying splits one level at a time.

    Uses histogram subtraction: only the smaller child of each split is aggregated, and its sibling
    is derived as the parent minus that child. The thresholds in ``nodes`` are bin indices.
    """

    def __init__(self, plan: TreePlan) -> None:
        self._params, self._setup, self._finder, self._recent_trees = plan
        self.nodes, self._totals = [Node(0, 0.0)], []
        self._measured = [0]
        self._siblings = []
        self._parents = []

    @property
    def is_finished(self) -> bool:
        return not self._measured

    def request(self) -> LevelRequest:
        histogram_ids = {
            node_index: i for i, node_index in enumerate(self._measured, 1)
        }
        splits = compile_splits(
            self.nodes, lambda node_index: histogram_ids.get(node_index, 0)
        )
        return LevelRequest(self._setup, self._recent_trees, splits, len(histogram_ids))

    def open_level(self) -> PendingLevel:
        """Return the state needed to choose splits from the histograms specified by ``request``."""
        node_indices = self._measured + self._siblings
        totals = [self._totals[i] for i in node_indices] if self._parents else []
        return PendingLevel(self._finder, totals, self._parents)

    def absorb(self, level_splits: LevelSplits) -> None:
        """Apply the chosen splits to the nodes of the current level."""
        if not self._parents:
            self._totals = [level_splits.total]
            self.nodes = [self._leaf(0, level_splits.total)]

        node_indices = self._measured + self._siblings
        self._measured, self._siblings, self._parents = [], [], []
        for split in level_splits.splits:
            children = self._divide(node_indices[split.node], split)
            if any(self._may_split(self.nodes[child]) for child in children):
                smaller, larger = children if split.left_is_smaller else children[::-1]
                self._measured.append(smaller)
                self._siblings.append(larger)
                self._parents.append(split.node)

    def _leaf(self, depth: int, stats: GradientStats) -> Node:
        grad_sum = stats.gradient * self._setup.grid
        cover = stats.hessian * self._setup.grid
        regularized_hessian = cover + self._params.reg_lambda
        value = (
            -self._params.learning_rate * grad_sum / regularized_hessian
            if regularized_hessian
            else 0.0
        )
        return Node(depth, cover, grad_sum, value)

    def _divide(self, node_index: int, split: Split) -> tuple[int, int]:
        depth = self.nodes[node_index].depth + 1
        leaves = self._leaf(depth, split.left), self._leaf(depth, split.right)
        self._totals += [split.left, split.right]
        return split_leaf(
            self.nodes,
            node_index,
            split.slot,
            split.first_right_bin,
            split.gain,
            leaves,
        )

    def _may_split(self, node: Node) -> bool:
        params = self._params
        return (
            node.depth < params.max_depth and node.cover >= 2 * params.min_child_weight
        )


def _convert_thresholds(tree: Tree, convert: Callable[[int, float], float]) -> Tree:
    return [
        (
            node
            if node.is_leaf
            else node._replace(threshold=convert(node.slot, node.threshold))
        )
        for node in tree
    ]
