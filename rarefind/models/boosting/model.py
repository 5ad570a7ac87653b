"""The gradient-boosted tree model and its hyperparameters."""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rarefind.functions.matrices import FeatureBatch, apply_to_features
from rarefind.models.trees import (
    MAX_NODES,
    CompiledTree,
    Tree,
    sum_tree_outputs,
    build_node_table,
    collect_trees,
)
from rarefind.runtime import distribute_package
from rarefind.sources.sinks import read_classifier, write_classifier


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters that control ensemble size and regularisation.

    Attributes:
        n_estimators: the number of trees.
        max_depth: the maximum number of splits between a root and a leaf.
        learning_rate: the shrinkage factor applied to every leaf value.
        subsample: the fraction of rows sampled for each tree.
        colsample_bytree: the fraction of features sampled for each tree.
        reg_lambda: the L2 penalty on leaf values.
        min_child_weight: the minimum sum of hessians in a child.
    """

    n_estimators: int = 350
    max_depth: int = 5
    learning_rate: float = 0.05
    subsample: float = 0.9
    colsample_bytree: float = 0.9
    reg_lambda: float = 1.0
    min_child_weight: float = 1.0

    SCHEMA: ClassVar[str] = (
        "n_estimators int, max_depth int, learning_rate double, subsample double, "
        "colsample_bytree double, reg_lambda double, min_child_weight double"
    )

    def __post_init__(self) -> None:
        if min(self.n_estimators, self.max_depth, self.learning_rate) <= 0:
            raise ValueError(
                "The trees' number, depth and learning rate must be positive."
            )
        if not (0 < self.subsample <= 1 and 0 < self.colsample_bytree <= 1):
            raise ValueError(
                "The shares of rows and features must be above 0 and at most 1."
            )
        if min(self.reg_lambda, self.min_child_weight) < 0:
            raise ValueError(
                "The leaf penalty and the minimum child weight cannot be negative."
            )
        if self.n_estimators * 2 ** (self.max_depth + 1) > MAX_NODES:
            raise ValueError(
                f"So many trees of this depth could exceed {MAX_NODES} nodes."
            )


@dataclass(frozen=True, eq=False)
class BoostedTrees:
    """A tree ensemble whose leaf values sum to the margin, the log-odds of fraud."""

    trees: list[Tree]

    kind: ClassVar[str] = "boosted_trees"

    def lookups(self) -> list[CompiledTree]:
        return [CompiledTree.of(tree) for tree in self.trees]

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_probability`` to a DataFrame with a ``features`` column."""
        margin = apply_to_features(
            df.sparkSession, partial(sum_tree_outputs, self.lookups())
        )
        return df.withColumn("predicted_probability", _sigmoid(margin))

    def loss_curve(self, df: DataFrame, weight: Column) -> DataFrame:
        """Return the weighted mean ``log_loss`` of the first ``n_trees`` trees, from 0 to all."""
        distribute_package(df.sparkSession)
        broadcast_trees = df.sparkSession.sparkContext.broadcast(self.lookups())

        def compute_batch_losses(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield _compute_staged_losses(broadcast_trees.value, batch)

        return (
            df.select("features", "label", weight.alias("weight"))
            .mapInArrow(
                compute_batch_losses,
                "n_trees int, n_rows bigint, weight double, loss double",
            )
            .groupBy("n_trees")
            .agg(
                F.sum("n_rows").alias("n_rows"),
                F.expr("sum(loss) / sum(weight) AS log_loss"),
            )
        )

    def split_gains(self, spark: SparkSession) -> DataFrame:
        return mean_split_gains(self.nodes(spark))

    def nodes(self, spark: SparkSession) -> DataFrame:
        return build_node_table(spark, self.trees)

    @classmethod
    def from_nodes(cls, nodes_df: DataFrame) -> BoostedTrees:
        return cls(collect_trees(nodes_df))

    def save(self, spark: SparkSession, folder: str) -> None:
        write_classifier(self.nodes(spark).coalesce(1), folder, self.kind)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> BoostedTrees:
        return cls.from_nodes(read_classifier(spark, folder, cls.kind))


@dataclass(frozen=True, eq=False)
class PackedScorer:
    """A scoring-only model: splits and leaf values, kept pickled until a task needs them."""

    packed_trees: list[bytes]

    @classmethod
    def of(cls, trees: Iterable[Tree]) -> PackedScorer:
        return cls([pickle.dumps(CompiledTree.of(tree)) for tree in trees])

    def margins(self, features: FeatureBatch) -> np.ndarray:
        return sum_tree_outputs(map(pickle.loads, self.packed_trees), features)


def mean_split_gains(nodes_df: DataFrame) -> DataFrame:
    """Return the split count and mean ``gain`` for each ``slot`` in a node table."""
    splits_by_slot = nodes_df.filter(~F.col("is_leaf")).groupBy("slot")
    return splits_by_slot.agg(
        F.count("*").alias("n_splits"), F.avg("gain").alias("gain")
    )


def predict_per_model(
    df: DataFrame, models: Sequence[PackedScorer], model_index_col: str
) -> DataFrame:
    """Return one row per input row and model, with model index and ``predicted_probability``."""
    compute_margins = partial(_stack_margins, models)
    return (
        df.withColumn(
            "margins",
            apply_to_features(df.sparkSession, compute_margins, "array<double>"),
        )
        .select("*", F.posexplode("margins").alias(model_index_col, "margin"))
        .withColumn("predicted_probability", _sigmoid(F.col("margin")))
        .drop("features", "margins", "margin")
    )


def _sigmoid(margin: Column) -> Column:
    return 1.0 / (1.0 + F.exp(-margin))


def _stack_margins(
    models: Sequence[PackedScorer], features: FeatureBatch
) -> np.ndarray:
    return np.stack([model.margins(features) for model in models])


def _compute_staged_losses(
    trees: Sequence[CompiledTree], batch: pa.RecordBatch
) -> pa.RecordBatch:
    features = FeatureBatch.of(batch["features"])
    weights = batch["weight"].to_numpy()
    negated_label_signs = 1 - 2 * batch["label"].to_numpy()
    margins = np.zeros(len(batch))
    losses = [weights.sum() * np.log(2)]
    for tree in trees:
        margins += tree(features)
        losses.append(weights @ np.logaddexp(0, negated_label_signs * margins))
    return pa.record_batch(
        {
            "n_trees": np.arange(len(losses), dtype=np.int32),
            "n_rows": np.full(len(losses), len(batch)),
            "weight": np.full(len(losses), weights.sum()),
            "loss": losses,
        }
    )
