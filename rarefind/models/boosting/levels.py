"""Bringing each model's histograms together in a task, which answers with the splits alone."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial
from typing import Self

import numpy as np
from pyspark import RDD

from rarefind.models.boosting.growth import TreeBuilder, TreePlan
from rarefind.models.boosting.histograms import (
    Block,
    LevelRequest,
    SparseHistogram,
    compute_histograms,
)
from rarefind.models.boosting.splits import LevelSplits, PendingLevel
from rarefind.models.trees import Tree

# Starting a task takes about as long as adding up this many partitions' sums for one model.
_MIN_HISTOGRAMS_PER_TASK = 40

# A model's number and a depth, with some rows' sums for the measured nodes at that depth.
_HistogramRecord = tuple[tuple[int, int], SparseHistogram]


def grow_by_level(
    blocks: RDD, plans: Mapping[int, TreePlan], fan_in: int
) -> dict[int, Tree]:
    """Grow one tree per model, with a job for each level. The rows stay where they are cached."""
    trees = {model: TreeBuilder(plan) for model, plan in plans.items()}
    with DistributedSplitFinder(blocks, plans, fan_in) as levels:
        while requests := _build_level_requests(trees):
            opened = {model: trees[model].open_level() for model in requests}
            decisions = levels.decide(requests, opened)
            for model in requests:
                trees[model].absorb(decisions[model])
    return {model: tree.nodes for model, tree in trees.items()}


def grow_in_one_job(blocks: RDD, plans: Mapping[int, TreePlan]) -> dict[int, Tree]:
    """``grow_by_level`` for so few rows that starting a stage takes longer than its work.

    Each partition sends its sums to all of them. All then choose the same splits and measure the
    next level at once, so a level takes one stage instead of two. The first shuffle also carries
    each partition's blocks to its own later tasks.
    """
    n_partitions = blocks.getNumPartitions()
    shuffled = None
    for depth in range(max(plan.params.max_depth for plan in plans.values())):
        received = shuffled.values() if depth else blocks
        sent = received.mapPartitionsWithIndex(
            partial(_compute_next_level, plans, depth, n_partitions)
        )
        level = sent.partitionBy(n_partitions, int)
        shuffled = shuffled.union(level) if depth else level
    try:
        return (
            shuffled.values().mapPartitions(partial(_build_final_trees, plans)).first()
        )
    finally:
        shuffled.cleanShuffleDependencies()


class DistributedSplitFinder:
    """Decides the levels of one tree per model; a context manager that frees their files.

    All levels are dealt to the tasks alike. So a task finds the histograms that it subtracts from
    in the shuffle files of the levels above, and none is cached or shuffled again. No task adds up
    the sums of more than ``fan_in`` others.
    """

    def __init__(self, blocks: RDD, models: Iterable[int], fan_in: int) -> None:
        self._blocks = blocks
        self._n_senders = [blocks.getNumPartitions()]
        while self._n_senders[-1] > fan_in:
            self._n_senders.append(math.ceil(self._n_senders[-1] / fan_in))
        places = {model: place for place, model in enumerate(models)}
        n_sums = len(places) * self._n_senders[-1]
        self._n_tasks = min(len(places), math.ceil(n_sums / _MIN_HISTOGRAMS_PER_TASK))
        self._place = lambda key: places[key[0]]
        self._shuffled = None
        self._parents = defaultdict(list)
        self._depth = 0

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_error: object) -> None:
        if self._shuffled is not None:
            self._shuffled.cleanShuffleDependencies()

    def decide(
        self, requests: Mapping[int, LevelRequest], levels: Mapping[int, PendingLevel]
    ) -> dict[int, LevelSplits]:
        measured = self._blocks.mapPartitions(partial(compute_histograms, requests))
        records = measured.map(partial(_key_by_model_and_depth, self._depth))
        for n_mergers in self._n_senders[1:]:
            grouped = records.mapPartitionsWithIndex(_key_by_sender).partitionBy(
                n_mergers, int
            )
            records = grouped.values().mapPartitions(_merge_histograms)
        records = records.partitionBy(self._n_tasks, self._place)

        self._shuffled = self._shuffled.union(records) if self._depth else records
        self._depth += 1
        for model, level in levels.items():
            self._parents[model].append(level.parents)
        decided = self._shuffled.mapPartitions(
            partial(_find_level_splits, levels, self._parents)
        )
        return dict(decided.collect())


def _build_level_requests(trees: Mapping[int, TreeBuilder]) -> dict[int, LevelRequest]:
    return {
        model: tree.request() for model, tree in trees.items() if not tree.is_finished
    }


def _compute_next_level(
    plans: Mapping[int, TreePlan],
    depth: int,
    n_partitions: int,
    partition: int,
    received: Iterable[Block | _HistogramRecord],
) -> Iterator[tuple[int, Block | _HistogramRecord]]:
    received = list(received)
    blocks = [item for item in received if isinstance(item, Block)]
    if not depth:
        yield from ((partition, block) for block in blocks)
    for measured in compute_histograms(
        _build_level_requests(_rebuild_partial_trees(plans, received)), blocks
    ):
        yield from (
            (target, _key_by_model_and_depth(depth, measured))
            for target in range(n_partitions)
        )


def _build_final_trees(
    plans: Mapping[int, TreePlan], received: Iterable[Block | _HistogramRecord]
) -> Iterator[dict[int, Tree]]:
    yield {
        model: tree.nodes
        for model, tree in _rebuild_partial_trees(plans, received).items()
    }


def _rebuild_partial_trees(
    plans: Mapping[int, TreePlan], received: Iterable[Block | _HistogramRecord]
) -> dict[int, TreeBuilder]:
    """The trees as far down as their sums have been received."""
    trees = {model: TreeBuilder(plan) for model, plan in plans.items()}
    measured = _sum_histograms(item for item in received if not isinstance(item, Block))
    nodes = []
    for model, depth in sorted(measured):
        level = trees[model].open_level()
        dense = measured.pop((model, depth))
        nodes = _derive_sibling_histograms(dense, level.parents, nodes)
        trees[model].absorb(level.decide(dense, nodes))
    return trees


def _key_by_model_and_depth(
    depth: int, measured: tuple[int, SparseHistogram]
) -> _HistogramRecord:
    model, sums = measured
    return (model, depth), sums


def _key_by_sender(
    sender: int, records: Iterable[_HistogramRecord]
) -> Iterator[tuple[int, _HistogramRecord]]:
    return ((sender, record) for record in records)


def _sum_histograms[Key](
    records: Iterable[tuple[Key, SparseHistogram]],
) -> dict[Key, np.ndarray]:
    measured = {}
    for key, sums in records:
        if key in measured:
            sums.add_to(measured[key])
        else:
            measured[key] = sums.dense()
    return measured


def _merge_histograms(
    records: Iterable[_HistogramRecord],
) -> Iterator[_HistogramRecord]:
    return (
        (key, SparseHistogram.of(dense))
        for key, dense in _sum_histograms(records).items()
    )


def _derive_sibling_histograms(
    measured: np.ndarray, parents: Sequence[int], above: Sequence[np.ndarray]
) -> list[np.ndarray]:
    """The histograms of a level's nodes. Each sibling's is made in the place of its parent's."""
    children = np.split(measured[:, :-1], len(parents) or 1, axis=1)
    for parent, child in zip(parents, children):
        np.subtract(above[parent], child, out=above[parent])
    return children + [above[parent] for parent in parents]


def _find_level_splits(
    levels: Mapping[int, PendingLevel],
    parents_by_depth: Mapping[int, Sequence[Sequence[int]]],
    records: Iterable[_HistogramRecord],
) -> Iterator[tuple[int, LevelSplits]]:
    measured = _sum_histograms((key, sums) for key, sums in records if key[0] in levels)
    for model in {model for model, _ in measured}:
        nodes = []
        for depth, parents in enumerate(parents_by_depth[model]):
            dense = measured.pop((model, depth))
            nodes = _derive_sibling_histograms(dense, parents, nodes)
        yield model, levels[model].decide(dense, nodes)
