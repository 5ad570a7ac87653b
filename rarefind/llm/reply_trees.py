"""Select the best root-to-leaf paths of reply trees using only DataFrame operations.

A message has ``tree_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``.
Ancestors are resolved by pointer jumping: each self-join doubles the jump distance, so a depth of
``d`` takes ``log2(d)`` joins. The joins carry only ids and sums; texts are joined back at the end,
and only for the selected paths.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rarefind.operators.joins import salted_join
from rarefind.runtime import union_by_name
from rarefind.sources.workspace import Workspace

_MESSAGE_KEY = ["tree_id", "message_id"]


def turns_to_reply_trees(conversations: DataFrame) -> DataFrame:
    """Convert conversation turns to linear reply trees, each message replying to the previous one.

    The input has ``conv_id``, ``turn``, ``role`` and ``text``. Every row becomes a message,
    including duplicates. Rows with the same turn are ordered by role and then text, nulls last.
    """
    order = [F.asc_nulls_last(name) for name in ("turn", "role", "text")]
    row_number = F.row_number().over(Window.partitionBy("tree_id").orderBy(*order))
    # Rename before the window so that later steps can reuse its partitioning by tree_id.
    return (
        conversations.select(F.col("conv_id").alias("tree_id"), "turn", "role", "text")
        .select("tree_id", row_number.alias("message_id"), "role", "text")
        .withColumns(
            {"parent_id": F.nullifzero(F.col("message_id") - 1), "score": F.lit(0.0)}
        )
    )


def select_best_branches(messages: DataFrame, branches_per_tree: int = 1) -> DataFrame:
    """Return the top-scoring paths of each tree, one row per turn.

    The columns are ``tree_id``, ``branch`` (1 for the best), ``branch_score``, ``position`` (0 at
    the root), ``role`` and ``text``. Paths are ranked by mean message score, with ties broken by
    longer path and then by smaller leaf id.

    A null score counts as 0, and a message with a null or unknown parent is a root. Rows with the
    same key are deduplicated, keeping the minimum parent, role and text and the maximum score.
    Messages that are unreachable from a root, because of a null id or a cycle, are dropped.
    """
    if branches_per_tree < 1:
        raise ValueError(
            f"At least one branch must be chosen, not {branches_per_tree}."
        )
    by_message = messages.dropna(subset=_MESSAGE_KEY).groupBy(*_MESSAGE_KEY)
    edges = by_message.agg(
        F.min("parent_id").alias("ancestor"),
        F.lit(1).cast("bigint").alias("length"),
        F.zeroifnull(F.max(F.nanvl(F.col("score").cast("double"), F.lit(0.0)))).alias(
            "total"
        ),
    )
    with Workspace(messages.sparkSession, "branches") as workspace:
        levels = _build_ancestor_levels(workspace.step(edges), workspace)
        leaves = workspace.step(_select_best_leaves(levels, branches_per_tree))
        paths = workspace.result(_expand_paths(leaves, levels))
    contents = by_message.agg(F.min(F.struct("role", "text")).alias("content"))
    return contents.join(paths, _MESSAGE_KEY).select(
        "tree_id", "branch", "branch_score", "position", "content.*"
    )


def _filter_reached_root(messages: DataFrame) -> DataFrame:
    return messages.filter(F.col("ancestor").isNull())


def _build_ancestor_levels(edges: DataFrame, workspace: Workspace) -> list[DataFrame]:
    """Build jump tables: level ``k`` maps unresolved messages to the ancestor ``2 ** k`` steps up.

    A null ancestor means the root was reached; ``length`` and ``total`` then cover the full path.
    Fully resolved trees are pruned from later joins, so a few deep trees don't add to the cost of
    the shallow ones. If an iteration resolves no messages, only cycles remain and it stops.
    """
    levels = [edges]
    lookup = edges
    prev_remaining = None
    while True:
        unresolved = levels[-1].filter(F.col("ancestor").isNotNull())
        if (remaining := unresolved.count()) in (0, prev_remaining):
            return levels
        if prev_remaining is not None:
            updated = _filter_reached_root(lookup).union(levels[-1])
            active_trees = unresolved.select("tree_id")
            lookup = workspace.step(
                salted_join(
                    updated,
                    active_trees.distinct(),
                    ["tree_id"],
                    "message_id",
                    "left_semi",
                )
            )
        levels.append(workspace.step(_double_ancestor_jumps(unresolved, lookup)))
        prev_remaining = remaining


def _double_ancestor_jumps(unresolved: DataFrame, lookup: DataFrame) -> DataFrame:
    """Run one pointer-jumping step, extending each message's path segment with its ancestor's."""
    ancestors = lookup.select(
        "tree_id",
        F.col("message_id").alias("ancestor"),
        F.struct("ancestor", "length", "total").alias("above"),
    )
    return salted_join(
        unresolved, ancestors, ["tree_id", "ancestor"], "message_id", "left"
    ).select(
        *_MESSAGE_KEY,
        "above.ancestor",
        (F.col("length") + F.zeroifnull("above.length")).alias("length"),
        (F.col("total") + F.zeroifnull("above.total")).alias("total"),
    )


def _select_best_leaves(levels: list[DataFrame], branches_per_tree: int) -> DataFrame:
    """Select the top-ranked leaves of each tree.

    Spark applies the rank limit per task before the shuffle, so a huge tree does not cause skew.
    """
    parents = (
        levels[0].select("tree_id", F.col("ancestor").alias("message_id")).distinct()
    )
    rank_window = Window.partitionBy("tree_id").orderBy(
        F.desc("branch_score"), F.desc("length"), "message_id"
    )
    return (
        union_by_name(map(_filter_reached_root, levels))
        .join(parents, _MESSAGE_KEY, "left_anti")
        .withColumn("branch_score", F.col("total") / F.col("length"))
        .withColumn("branch", F.row_number().over(rank_window))
        .filter(F.col("branch") <= branches_per_tree)
        .select(
            *_MESSAGE_KEY,
            "branch",
            "branch_score",
            (F.col("length") - 1).alias("position"),
        )
    )


def _expand_paths(leaves: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """Reconstruct each path from its leaf, starting with the longest jump that fits the path."""
    paths = leaves.limit(0)
    for power, level in reversed(list(enumerate(levels[:-1]))):
        level_leaves = leaves.filter(F.shiftright("position", power) == 1)
        ancestor_position = (F.col("position") - 2**power).alias("position")
        self_and_ancestor = F.array(
            F.struct("message_id", "position"),
            F.struct(F.col("ancestor").alias("message_id"), ancestor_position),
        )
        paths = (
            paths.unionByName(level_leaves)
            .join(level.select(*_MESSAGE_KEY, "ancestor"), _MESSAGE_KEY, "left")
            .select("tree_id", "branch", "branch_score", F.inline(self_and_ancestor))
            .filter(F.col("position") >= 0)
        )
    return paths.unionByName(leaves.filter(F.col("position") == 0))
