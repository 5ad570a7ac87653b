"""Decision tree nodes, conversion to and from a node table, and vectorised batch traversal."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter
from typing import Any, NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarefind.functions.labels import feature_name
from rarefind.functions.matrices import FeatureBatch
from rarefind.runtime import create_local_df

# Size limit for loaded models, since trees are broadcast for scoring.
MAX_NODES = 2_000_000

# Traversing one tree level costs about as much as evaluating this many splits on all rows.
SPLITS_PER_LEVEL_THRESHOLD = 24

NODE_SCHEMA = (
    "tree_id int, node_id bigint, node_depth int, is_leaf boolean, slot int, threshold double, "
    "left_id bigint, right_id bigint, leaf_value double, grad_sum double, cover double, gain double"
)


class Node(NamedTuple):
    """A tree node. Rows go ``left`` if feature ``slot`` is below ``threshold``, else ``right``.

    ``cover`` is the total training weight at the node. Leaves have no slot and no children.
    """

    depth: int
    cover: float
    grad_sum: float = 0.0
    leaf_value: float = 0.0
    gain: float = 0.0
    slot: int = -1
    threshold: float = 0.0
    left: int = -1
    right: int = -1

    @property
    def is_leaf(self) -> bool:
        return self.left < 0


# A list of nodes with the root first; children are referenced by list index.
Tree = list[Node]

# Minimal form for traversal: a leaf id, or (slot, threshold, left branch, right branch).
Branch = int | tuple[int, float, "Branch", "Branch"]


def split_leaf(
    tree: Tree,
    node_idx: int,
    slot: int,
    threshold: float,
    gain: float,
    leaves: tuple[Node, Node],
) -> tuple[int, int]:
    """Replace a leaf with a split in place and return the indices of the two new leaves."""
    left, right = len(tree), len(tree) + 1
    tree[node_idx] = tree[node_idx]._replace(
        leaf_value=0.0,
        gain=gain,
        slot=slot,
        threshold=threshold,
        left=left,
        right=right,
    )
    tree.extend(leaves)
    return left, right


def build_branches(
    tree: Tree, number: Callable[[int], int] = int, node_idx: int = 0
) -> Branch:
    """Convert a tree to nested tuples, using ``number`` to map node indices to leaf ids.

    A subtree whose leaves all have the same id is collapsed into a single leaf.
    """
    node = tree[node_idx]
    if node.is_leaf:
        return number(node_idx)
    left = build_branches(tree, number, node.left)
    right = build_branches(tree, number, node.right)
    if isinstance(left, int) and left == right:
        return left
    return node.slot, node.threshold, left, right


def branchless_where(
    goes_right: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Branchless ``np.where`` for small unsigned integers, which is several times faster."""
    return left ^ ((left ^ right) * goes_right.view(np.uint8))


class FlatTree(NamedTuple):
    """A tree's splits stored as arrays indexed by node. Each leaf points to itself."""

    slots: np.ndarray
    thresholds: np.ndarray
    children: np.ndarray
    numbers: np.ndarray


def compile_splits(tree: Tree, number: Callable[[int], int] = int) -> Branch | FlatTree:
    """Compile a tree to the representation that ``find_leaves`` traverses faster at its size."""
    if len(tree) // 2 <= SPLITS_PER_LEVEL_THRESHOLD * max(node.depth for node in tree):
        return build_branches(tree, number)
    children = [
        (idx, idx) if node.is_leaf else (node.left, node.right)
        for idx, node in enumerate(tree)
    ]
    slots, thresholds = zip(*((node.slot, node.threshold) for node in tree))
    leaf_ids = [number(idx) for idx in range(len(tree))]
    return FlatTree(*map(np.array, (slots, thresholds, children, leaf_ids)))


def find_leaves(
    splits: Branch | FlatTree, features: FeatureBatch, dtype: type
) -> np.ndarray:
    """Return the leaf id for each row, or a scalar if the tree has no splits."""
    if isinstance(splits, int):
        return dtype(splits)
    if isinstance(splits, FlatTree):
        return _traverse_flat_tree(splits, features).astype(dtype)
    slot, threshold, left, right = splits
    leaf_ids = find_leaves(left, features, dtype), find_leaves(right, features, dtype)
    return branchless_where(features[slot] >= threshold, *leaf_ids)


def _traverse_flat_tree(flat_tree: FlatTree, features: FeatureBatch) -> np.ndarray:
    node_idx = np.zeros(features.n_rows, np.intp)
    active = np.arange(features.n_rows)
    while len(
        active := active[flat_tree.children[node_idx[active], 0] != node_idx[active]]
    ):
        current = node_idx[active]
        goes_right = (
            features.at(flat_tree.slots[current], active)
            >= flat_tree.thresholds[current]
        )
        node_idx[active] = flat_tree.children[current, goes_right.view(np.uint8)]
    return flat_tree.numbers[node_idx]


class CompiledTree(NamedTuple):
    """A tree compiled for scoring: its splits and one output value per node index."""

    splits: Branch | FlatTree
    outputs: np.ndarray

    @classmethod
    def of(
        cls,
        tree: Tree,
        compile_fn: Callable[[Tree], Branch | FlatTree] = compile_splits,
    ) -> CompiledTree:
        return cls(compile_fn(tree), np.array([node.leaf_value for node in tree]))

    @property
    def number_type(self) -> type:
        return np.min_scalar_type(len(self.outputs) - 1).type

    def __call__(self, features: FeatureBatch) -> np.ndarray:
        return self.outputs.take(find_leaves(self.splits, features, self.number_type))


def sum_tree_outputs(
    lookups: Iterable[CompiledTree], features: FeatureBatch, start: Any = 0.0
) -> np.ndarray:
    """Return ``start`` plus the sum of the tree outputs for each row, accumulated in tree order."""
    total = np.full(features.n_rows, start, dtype=float)
    for compiled_tree in lookups:
        total += compiled_tree(features)
    return total


def tree_to_rows(tree_id: int, tree: Tree, first_id: int) -> Iterator[tuple]:
    """Yield one ``NODE_SCHEMA`` row per node. A leaf uses its own id for both child ids."""
    for node_id, node in enumerate(tree, first_id):
        children = [
            node_id if node.is_leaf else first_id + idx
            for idx in (node.left, node.right)
        ]
        split = node.is_leaf, node.slot, node.threshold, *children
        stats = node.leaf_value, node.grad_sum, node.cover, node.gain
        yield tree_id, node_id, node.depth, *split, *stats


def build_node_table(spark: SparkSession, trees: Sequence[Tree]) -> DataFrame:
    """Convert the trees to a DataFrame with ``NODE_SCHEMA``."""
    rows = []
    for tree_id, tree in enumerate(trees):
        rows.extend(tree_to_rows(tree_id, tree, len(rows)))
    return create_local_df(spark, rows, NODE_SCHEMA)


def format_node_table(nodes_df: DataFrame, feature_names: Sequence[str]) -> DataFrame:
    """Replace ``slot`` with the ``feature`` name and null out fields that don't apply to a node."""
    named_df = nodes_df.withColumn("slot", feature_name(feature_names))
    is_leaf = F.col("is_leaf")
    conditions = dict.fromkeys(
        ("slot", "threshold", "left_id", "right_id", "gain"), ~is_leaf
    )
    conditions["leaf_value"] = is_leaf
    masked_cols = {
        name: F.when(conditions[name], F.col(name))
        for name in conditions.keys() & nodes_df.columns
    }
    return (
        named_df.withColumns(masked_cols)
        .withColumnRenamed("slot", "feature")
        .drop("is_leaf")
    )


def collect_trees(nodes_df: DataFrame) -> list[Tree]:
    """Collect a node table to the driver as a list of trees ordered by tree id.

    Each tree has its root first, then nodes in id order. Missing statistic columns default to zero.
    """
    stat_exprs = [
        name if name in nodes_df.columns else f"0D AS {name}"
        for name in ("cover", "grad_sum", "leaf_value", "gain")
    ]
    structure_exprs = [
        "tree_id",
        "node_depth > 0",
        "node_id",
        "is_leaf",
        "left_id",
        "right_id",
    ]
    selected_df = nodes_df.selectExpr(
        *structure_exprs, "node_depth", *stat_exprs, "slot", "threshold"
    )
    table = selected_df.limit(MAX_NODES + 1).toArrow()
    if len(table) > MAX_NODES:
        raise ValueError(
            f"A model with more than {MAX_NODES} nodes is too large to broadcast."
        )
    rows = sorted(zip(*(column.to_numpy().tolist() for column in table.columns)))
    return [
        _rows_to_tree(list(tree_rows))
        for _, tree_rows in groupby(rows, key=itemgetter(0))
    ]


def _rows_to_tree(rows: Sequence[tuple]) -> Tree:
    index_by_id = {node_id: idx for idx, (_, _, node_id, *_) in enumerate(rows)}
    return [
        (
            Node(*fields)
            if is_leaf
            else Node(*fields, index_by_id[left_id], index_by_id[right_id])
        )
        for _, _, _, is_leaf, left_id, right_id, *fields in rows
    ]
