"""The fitted random forest model and its scoring logic."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import batched
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from rarefind.functions.matrices import FeatureBatch, apply_to_features
from rarefind.models.binning import Binning
from rarefind.models.forest.routing import (
    MAX_TOP_NODES_PER_PASS,
    TREES_PER_WAVE,
    ArrayTree,
    bin_features,
    iter_binned_chunks,
)
from rarefind.operators.joins import salted_join, all_columns_salt
from rarefind.runtime import union_by_name
from rarefind.sources.sinks import classifier_path, read_classifier, write_classifier
from rarefind.sources.storage import read_json, write_json
from rarefind.sources.workspace import Workspace, materialize_to_parquet

# One row per crown (top of a tree) and per subtree; ``stem`` is the crown leaf a subtree replaces.
PART_SCHEMA = (
    "tree_id bigint, stem bigint, slots array<int>, first_right_bins array<smallint>, "
    "lefts array<int>, fraud_shares array<double>, gains array<double>"
)
CROWN = -1

# At 18 bytes per node, this is a 63 MB broadcast.
MAX_BROADCAST_NODES = 3_500_000

# Votes are summed as fixed-point integers, so the result is independent of summation order.
_VOTE_UNIT = 2**40
_VOTES_SCHEMA = "block bigint, numbers array<bigint>, votes array<bigint>"
_ROWS_PER_BLOCK = 65_536
_BIN_EDGES = "_bin_edges.json"

_TreeParts = Mapping[tuple[int, int], ArrayTree]


@dataclass(frozen=True, eq=False)
class RandomForest:
    """Predicts fraud probability as the weighted leaf fraud rate, averaged over all trees."""

    binning: Binning
    parts: DataFrame

    kind: ClassVar[str] = "random_forest"

    def transform(self, rows: DataFrame) -> DataFrame:
        """Add ``predicted_probability``, by broadcasting a small forest or joining a large one."""
        if self._size.n_nodes <= MAX_BROADCAST_NODES:
            return rows.withColumn("predicted_probability", self._broadcast_vote)
        return self._by_join(rows)

    def split_gains(self, spark: SparkSession) -> DataFrame:
        """Return each ``slot``'s split count and total impurity ``gain``, normalised per tree."""
        tree_gains_df = (
            self.parts.select("tree_id", F.inline(F.arrays_zip("slots", "gains")))
            .toDF("tree_id", "slot", "gain")
            .filter("slot >= 0")
            .groupBy("tree_id", "slot")
            .agg(F.count("*").alias("n_splits"), F.sum("gain").alias("gain"))
            .withColumn(
                "gain",
                F.expr("try_divide(gain, sum(gain) OVER (PARTITION BY tree_id))"),
            )
        )
        return tree_gains_df.groupBy("slot").agg(
            F.sum("n_splits").alias("n_splits"), F.sum("gain").alias("gain")
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        write_classifier(self.parts, folder, self.kind)
        edges = [feature_edges.tolist() for feature_edges in self.binning.edges]
        write_json(spark, edges, f"{classifier_path(folder, self.kind)}/{_BIN_EDGES}")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> RandomForest:
        edges = read_json(spark, f"{classifier_path(folder, cls.kind)}/{_BIN_EDGES}")
        # Materialize a copy so this forest still works if the folder is overwritten.
        return cls(
            Binning(edges),
            materialize_to_parquet(read_classifier(spark, folder, cls.kind), "forest"),
        )

    @cached_property
    def _size(self) -> Row:
        crown_size = F.when(F.col("stem") == CROWN, F.size("slots"))
        return self.parts.agg(
            F.sum(F.size("slots")).alias("n_nodes"),
            F.count(crown_size).alias("n_trees"),
            F.max(crown_size).alias("largest_crown"),
        ).first()

    @cached_property
    def _broadcast_vote(self) -> Column:
        score_batch = partial(
            _compute_mean_vote,
            self.binning,
            _collect_tree_parts(self.parts),
            self._size.n_trees,
        )
        return apply_to_features(self.parts.sparkSession, score_batch)

    def _by_join(self, rows: DataFrame) -> DataFrame:
        """Deduplicate binned rows and shuffle them to their subtrees, a few trees at a time."""
        spark = rows.sparkSession
        n_trees = self._size.n_trees
        keyed_df = materialize_to_parquet(
            rows.withColumn("_bins", bin_features(spark, self.binning)), "binned-rows"
        )
        keyed_df = keyed_df.withColumn("_key", F.unhex(F.md5("_bins")))
        wave_size = max(
            1, min(TREES_PER_WAVE, MAX_TOP_NODES_PER_PASS // self._size.largest_crown)
        )
        with Workspace(spark, "forest-votes") as workspace:
            distinct_df = keyed_df.selectExpr("_key", "_bins AS bins").distinct()
            indexed_df = workspace.step(
                distinct_df.withColumn("number", F.monotonically_increasing_id())
            )
            running_totals = []
            for tree_ids in batched(range(n_trees), wave_size):
                votes_by_block = union_by_name(
                    [self._votes_of(tree_ids, indexed_df), *running_totals]
                ).groupBy("block")
                running_totals = [
                    workspace.step(
                        votes_by_block.applyInArrow(_sum_block_votes, _VOTES_SCHEMA)
                    )
                ]
            votes_df = running_totals[0].select(
                F.inline(F.arrays_zip("numbers", "votes"))
            )
            votes_df = votes_df.toDF("number", "_vote").join(indexed_df, "number")
            votes_df = workspace.result(votes_df.select("_key", "_vote"))
        return (
            salted_join(keyed_df, votes_df, ["_key"], all_columns_salt(keyed_df))
            .withColumn(
                "predicted_probability", F.col("_vote") / (_VOTE_UNIT * n_trees)
            )
            .drop("_key", "_bins", "_vote")
        )

    def _votes_of(self, tree_ids: Sequence[int], indexed_df: DataFrame) -> DataFrame:
        """Group each chunk's rows by crown leaf and score each group with that leaf's subtree."""
        parts = self.parts.filter(
            F.col("tree_id").between(tree_ids[0], tree_ids[-1])
        ).drop("gains")
        sc = indexed_df.sparkSession.sparkContext
        n_features = self.binning.n_features
        broadcast_crowns = sc.broadcast(
            _collect_tree_parts(parts.filter(F.col("stem") == CROWN))
        )

        def route_rows(batches):
            for chunk, matrix in iter_binned_chunks(batches, n_features):
                columns = matrix.T.copy()
                row_ids = chunk["number"].to_numpy()
                for (tree_id, _), crown in broadcast_crowns.value.items():
                    for leaf_id, row_indices in crown.rows_by_leaf(
                        columns, np.arange(len(chunk))
                    ):
                        yield pa.record_batch(
                            {
                                "tree_id": [tree_id],
                                "stem": [leaf_id],
                                "fraud_share": [crown.fraud_shares[leaf_id]],
                                "numbers": [row_ids.take(row_indices).tobytes()],
                                "rows": [matrix.take(row_indices, axis=0).tobytes()],
                            }
                        )

        schema = "tree_id bigint, stem bigint, fraud_share double, numbers binary, rows binary"
        row_groups_df = indexed_df.select("number", "bins").mapInArrow(
            route_rows, schema
        )
        # A join would duplicate a subtree per row group; union and sort sends it once, before them.
        return (
            union_by_name([parts.filter(F.col("stem") != CROWN), row_groups_df])
            .repartition("tree_id", "stem")
            .sortWithinPartitions("tree_id", "stem", F.isnull("slots"))
            .mapInArrow(_compute_votes, _VOTES_SCHEMA)
        )


def _collect_tree_parts(parts: DataFrame) -> _TreeParts:
    return {
        (row["tree_id"].as_py(), row["stem"].as_py()): ArrayTree.of_row(row)
        for batch in parts.drop("gains").toArrow().to_batches()
        for row in batch.to_struct_array()
    }


def _quantize_votes(fraud_rates: np.ndarray) -> np.ndarray:
    return np.rint(fraud_rates * _VOTE_UNIT).astype(np.int64)


def _compute_mean_vote(
    binning: Binning, parts: _TreeParts, n_trees: int, features: FeatureBatch
) -> np.ndarray:
    columns = binning.bins(features).dense()
    all_indices = np.arange(features.n_rows)
    bins = columns.T.copy()
    votes = np.zeros(len(all_indices), dtype=np.int64)
    for tree_id in range(n_trees):
        crown = parts[tree_id, CROWN]
        for leaf_id, row_indices in crown.rows_by_leaf(columns, all_indices):
            if subtree := parts.get((tree_id, leaf_id)):
                votes[row_indices] += _quantize_votes(
                    subtree.fraud_shares[subtree.leaves(bins, row_indices)]
                )
            else:
                votes[row_indices] += _quantize_votes(crown.fraud_shares[leaf_id])
    return votes / (_VOTE_UNIT * n_trees)


def _compute_votes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each row group's votes by block, using its crown leaf if there is no subtree."""
    subtrees = {}
    for batch in batches:
        for row in batch.to_struct_array():
            subtree_key = row["tree_id"].as_py(), row["stem"].as_py()
            if row["slots"].is_valid:
                subtrees = {subtree_key: ArrayTree.of_row(row)}
                continue
            row_ids = np.frombuffer(row["numbers"].as_py(), np.int64)
            if subtree := subtrees.get(subtree_key):
                bins = np.frombuffer(row["rows"].as_buffer(), np.uint8).reshape(
                    len(row_ids), -1
                )
                fraud_rates = subtree.fraud_shares[
                    subtree.leaves(bins, np.arange(len(row_ids)))
                ]
            else:
                fraud_rates = np.full(len(row_ids), row["fraud_share"].as_py())
            yield _group_votes_by_block(row_ids, _quantize_votes(fraud_rates))


def _group_votes_by_block(numbers: np.ndarray, votes: np.ndarray) -> pa.RecordBatch:
    """Group votes into one record per block. The row IDs in ``numbers`` must be ascending."""
    block_ids = numbers // _ROWS_PER_BLOCK
    offsets = np.flatnonzero(np.diff(block_ids, prepend=-1, append=-1)).astype(np.int32)
    list_arrays = (
        pa.ListArray.from_arrays(offsets, values) for values in (numbers, votes)
    )
    return pa.record_batch(
        [block_ids[offsets[:-1]], *list_arrays], names=["block", "numbers", "votes"]
    )


def _sum_block_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge a block's records into one, summing the votes for each row."""
    totals = np.zeros(_ROWS_PER_BLOCK, np.int64)
    row_ids = np.full(_ROWS_PER_BLOCK, -1)
    for batch in batches:
        batch_row_ids, votes = (
            batch[name].flatten().to_numpy() for name in ("numbers", "votes")
        )
        offsets = batch_row_ids % _ROWS_PER_BLOCK
        row_ids[offsets] = batch_row_ids
        np.add.at(totals, offsets, votes)
    yield _group_votes_by_block(row_ids[row_ids >= 0], totals[row_ids >= 0])
