"""Isolation forest (Liu, Ting and Zhou, 2008): anomalies take fewer random splits to isolate."""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rarefind.functions.draws import create_rng, uniform
from rarefind.functions.matrices import FeatureBatch, is_sparse, apply_to_features
from rarefind.models.trees import (
    NODE_SCHEMA,
    CompiledTree,
    Node,
    Tree,
    sum_tree_outputs,
    build_branches,
    tree_to_rows,
    build_node_table,
    collect_trees,
)
from rarefind.operators.quantiles import summarize_columns
from rarefind.runtime import to_arrow_table, distribute_package
from rarefind.sources.sinks import write_table
from rarefind.sources.storage import read_json, write_json

N_TREES = 300
SAMPLE_SIZE = 256
DEFAULT_CUTOFF = 0.5
ANOMALY_FEATURES = ("anomaly_score", "anomaly_flag")

_EULER_GAMMA = 0.5772156649


def average_path_length(n_rows: float) -> float:
    """Return the expected number of random splits needed to isolate one of ``n_rows`` rows."""
    if n_rows <= 2:
        return max(n_rows - 1.0, 0.0)
    return 2 * (math.log(n_rows - 1) + _EULER_GAMMA) - 2 * (n_rows - 1) / n_rows


@dataclass(frozen=True, eq=False)
class IsolationForest:
    """Scores rows in (0, 1], higher being more anomalous, and flags scores above ``cutoff``."""

    trees: list[Tree]
    cutoff: float = DEFAULT_CUTOFF

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        seed: int,
        n_trees: int = N_TREES,
        sample_size: int = SAMPLE_SIZE,
    ) -> IsolationForest:
        """Fit each tree within a Spark task, on its own sample of ``features``, ignoring labels."""
        distribute_package(df.sparkSession)
        schema = StructType.fromDDL(NODE_SCHEMA)

        def fit_tree(key, candidates):
            tree_id = key[0].as_py()
            sample = FeatureBatch.of(
                candidates.sort_by("priority")["features"][:sample_size]
            )
            tree = _build_isolation_tree(sample, create_rng(seed, "isolation", tree_id))
            return to_arrow_table(tree_to_rows(tree_id, tree, 0), schema)

        candidates_df = _sample_candidates(df, seed, n_trees, sample_size)
        return cls(
            collect_trees(
                candidates_df.groupBy("tree_id").applyInArrow(fit_tree, schema)
            )
        )

    def calibrated(
        self, scored_train_df: DataFrame, contamination: float
    ) -> IsolationForest:
        """Return a copy whose cutoff is the ``1 - contamination`` quantile of training scores."""
        validate_contamination(contamination)
        summary = summarize_columns(
            scored_train_df, ["anomaly_score"], share=1 - contamination
        )
        return replace(self, cutoff=summary["anomaly_score"].quantile)

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``mean_path``, ``anomaly_score`` and ``anomaly_flag``, computed from ``features``."""
        expected_path = average_path_length(self.trees[0][0].cover)
        # Sum deviations from the expected path length so indistinguishable rows score exactly 0.5.
        compiled_trees = [
            CompiledTree(build_branches(tree), _path_lengths(tree) - expected_path)
            for tree in self.trees
        ]
        total_deviation = apply_to_features(
            df.sparkSession, partial(sum_tree_outputs, compiled_trees)
        )
        normalized_path = (
            F.col("mean_path") / expected_path if expected_path else F.lit(1.0)
        )
        return (
            df.withColumn(
                "mean_path", expected_path + total_deviation / len(self.trees)
            )
            .withColumn("anomaly_score", F.pow(2.0, -normalized_path))
            .withColumn("anomaly_flag", self.flag())
        )

    def flag(self) -> Column:
        """Return a 0/1 column that is 1 where ``anomaly_score`` exceeds the cutoff."""
        return (F.col("anomaly_score") > self.cutoff).cast("int")

    def nodes(self, spark: SparkSession) -> DataFrame:
        """Return one row per node, where ``n_rows`` counts the sampled rows that reached it."""
        nodes_df = build_node_table(spark, self.trees).withColumn(
            "n_rows", F.col("cover").cast("int")
        )
        return nodes_df.drop("leaf_value", "grad_sum", "cover", "gain")

    @classmethod
    def from_nodes(
        cls, nodes_df: DataFrame, cutoff: float = DEFAULT_CUTOFF
    ) -> IsolationForest:
        return cls(collect_trees(nodes_df.withColumnRenamed("n_rows", "cover")), cutoff)

    def save(self, spark: SparkSession, folder: str) -> None:
        write_table(self.nodes(spark).coalesce(1), folder, "nodes")
        write_json(spark, {"cutoff": self.cutoff}, f"{folder}/forest.json")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> IsolationForest:
        cutoff = read_json(spark, f"{folder}/forest.json")["cutoff"]
        return cls.from_nodes(spark.read.parquet(f"{folder}/nodes"), cutoff)


def validate_contamination(contamination: float) -> None:
    """Raise ``ValueError`` unless the expected fraction of anomalies is in (0, 0.5]."""
    if not 0 < contamination <= 0.5:
        raise ValueError(
            f"Contamination must be above 0 and at most 0.5, not {contamination}."
        )


def with_anomaly_features(scored_df: DataFrame) -> DataFrame:
    """Append the unscaled anomaly score and flag to ``features``."""
    anomaly_features = F.array(*ANOMALY_FEATURES)
    if not is_sparse(scored_df):
        return scored_df.withColumn("features", F.concat("features", anomaly_features))
    numeric_features = F.concat("features.numbers", anomaly_features)
    return scored_df.withColumn(
        "features", F.col("features").withField("numbers", numeric_features)
    )


def _path_lengths(tree: Tree) -> np.ndarray:
    return np.array([node.depth + average_path_length(node.cover) for node in tree])


def _sample_candidates(
    df: DataFrame, seed: int, n_trees: int, sample_size: int
) -> DataFrame:
    """Sample extra candidate rows per tree; each tree trains on those with the lowest ``priority``.

    The input is first downsampled to a pool of about ``n_trees`` samples, which bounds the number
    of rows exploded per tree regardless of input size. A margin of ten standard deviations makes
    an undersized sample practically impossible.
    """
    n_rows = df.count()
    if not n_rows:
        raise ValueError("An isolation forest cannot be fitted without rows.")
    rows_per_tree = sample_size + 10 * math.sqrt(sample_size) + 50
    pool_size = min(n_rows, n_trees * rows_per_tree)
    return (
        df.filter(uniform(seed, "isolation pool", "row_id") < pool_size / n_rows)
        .selectExpr(
            "row_id", "features", f"explode(sequence(0, {n_trees - 1})) AS tree_id"
        )
        .withColumn("priority", uniform(seed, "isolation sample", "row_id", "tree_id"))
        .filter(F.col("priority") < rows_per_tree / pool_size)
        .drop("row_id")
    )


def _build_isolation_tree(sample: FeatureBatch, rng: np.random.Generator) -> Tree:
    """Split a sample at random until its distinct rows are isolated or max depth is reached."""
    max_depth = math.ceil(math.log2(sample.n_rows))
    slots = np.union1d(sample.number_slots, sample.hot[sample.hot >= 0]).tolist()
    tree = []
    queue = [(0, sample.dense(slots).T.copy())]
    for depth, node_rows in queue:
        mins = node_rows.min(axis=0)
        maxs = node_rows.max(axis=0)
        non_constant = np.flatnonzero(mins < maxs)
        node = Node(depth, len(node_rows))
        if depth < max_depth and len(non_constant):
            feature_idx = non_constant[rng.integers(len(non_constant))]
            left = len(queue)
            threshold = rng.uniform(
                np.nextafter(mins[feature_idx], np.inf), maxs[feature_idx]
            )
            node = node._replace(
                slot=slots[feature_idx], threshold=threshold, left=left, right=left + 1
            )
            goes_left = node_rows[:, feature_idx] < threshold
            queue.extend(
                (depth + 1, node_rows[mask]) for mask in (goes_left, ~goes_left)
            )
        tree.append(node)
    return tree
