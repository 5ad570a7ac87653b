"""Verify LSH candidates that share a band, without enumerating all pairs in a bucket.

Each bucket's members are first compared with a single hub, which resolves the common case of one
text and its duplicates in linear time. Members that remain unconnected are then compared with the
rest of their bucket in tiles of bounded size. Every similar pair that shares a band therefore ends
up connected, directly or transitively, without capping bucket sizes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarefind.llm.arrays import flatten_list_array, concat_ranges
from rarefind.llm.weighted_minhash import weighted_jaccard
from rarefind.operators.joins import lookup_join, salted_join
from rarefind.runtime import broadcast_if_fits
from rarefind.sources.workspace import Workspace

# A tile holds two slices of a bucket. A text's load is its shingle count plus a fixed overhead.
SLICE_LOAD = 2**18
LOAD_PER_TEXT = 256

_LINKS = "text_no bigint, partner bigint"


def find_verified_pairs(
    signatures_df: DataFrame,
    get_vectors: Callable[[DataFrame], DataFrame],
    threshold: float,
    workspace: Workspace,
) -> DataFrame:
    """Return enough ``(text_no, partner)`` edges to connect all similar texts that share a band.

    ``get_vectors`` returns the weighted shingles for a DataFrame of ``text_no`` values. It is
    called only with texts that share a bucket.
    """
    exploded_bands = F.posexplode("bands").alias("band", "bucket")
    bands_df = signatures_df.select("text_no", "n_shingles", exploded_bands)
    shared_buckets_df = workspace.step(
        bands_df.groupBy("bucket").count().filter(F.col("count") > 1)
    )
    members_df = workspace.step(
        lookup_join(bands_df, shared_buckets_df, ["bucket"], "text_no")
    )
    # The text with the most bucket collisions is likely the original, so prefer it as the hub.
    hub_priority = F.struct(F.sum("count").alias("company"), "text_no").alias(
        "standing"
    )
    candidates_df = broadcast_if_fits(
        workspace.step(members_df.groupBy("text_no").agg(hub_priority))
    )
    vectors_df = workspace.step(get_vectors(candidates_df.select("text_no")))

    hubs_df = (
        members_df.join(candidates_df, "text_no")
        .groupBy("bucket")
        .agg(F.max("standing").alias("hub"))
    )
    spokes_df = lookup_join(members_df, workspace.step(hubs_df), ["bucket"], "text_no")
    spokes_df = spokes_df.filter(F.col("text_no") != F.col("hub.text_no"))
    pairs_df = spokes_df.select(
        "text_no", F.col("hub.text_no").alias("partner"), "hub"
    ).distinct()
    hub_edges_df = workspace.step(
        _verify_candidate_pairs(pairs_df, vectors_df, threshold)
    )

    clusters_df = hub_edges_df.groupBy("text_no").agg(
        F.max("hub")["text_no"].alias("circle")
    )
    clustered_df = workspace.step(
        spokes_df.join(clusters_df, "text_no", "left").select(
            "bucket",
            "band",
            "text_no",
            F.coalesce("circle", "text_no").alias("circle"),
            (F.col("n_shingles") + LOAD_PER_TEXT).alias("load"),
        )
    )
    cross_cluster_edges_df = (
        _partition_buckets_into_tiles(clustered_df, workspace)
        .join(vectors_df, "text_no")
        .groupBy("bucket", "low_slice", "high_slice")
        .applyInArrow(lambda tile: _find_pairs_in_tile(tile, threshold), _LINKS)
    )
    return hub_edges_df.drop("hub").unionByName(cross_cluster_edges_df)


def _verify_candidate_pairs(
    pairs_df: DataFrame, vectors_df: DataFrame, threshold: float
) -> DataFrame:
    partner_vectors_df = vectors_df.select(
        F.col("text_no").alias("partner"),
        F.col("shingles").alias("partner_shingles"),
        F.col("weights").alias("partner_weights"),
    )
    pair_vectors_df = pairs_df.join(vectors_df.drop("bands"), "text_no")
    filter_similar = partial(
        _filter_by_similarity, columns=pairs_df.columns, threshold=threshold
    )
    return salted_join(
        pair_vectors_df, partner_vectors_df, ["partner"], "text_no"
    ).mapInArrow(filter_similar, pairs_df.schema)


def _filter_by_similarity(
    batches: Iterator[pa.RecordBatch], columns: list[str], threshold: float
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = batch.select(
            ["shingles", "weights", "partner_shingles", "partner_weights"]
        )
        is_similar = np.zeros(len(batch), bool)
        for row, cells in enumerate(zip(*vectors.columns, strict=True)):
            arrays = [cell.values.to_numpy() for cell in cells]
            is_similar[row] = (
                weighted_jaccard(*arrays, np.array([len(arrays[-1])]))[0] >= threshold
            )
        yield batch.select(columns).filter(is_similar)


def _partition_buckets_into_tiles(
    clustered_df: DataFrame, workspace: Workspace
) -> DataFrame:
    """Partition multi-cluster buckets into tiles so that every pair of clusters is compared.

    A cluster (the ``circle`` column) is a set of texts already known to be connected. A bucket's
    largest cluster is hashed into the inner slices, which need not be compared with each other.
    The remaining members are hashed into the outer slices.
    """
    largest_cluster = F.max(F.struct("load", "circle"))
    unresolved_buckets_df = workspace.step(
        clustered_df.groupBy("bucket", "circle")
        .agg(F.sum("load").alias("load"))
        .groupBy("bucket")
        .agg(
            largest_cluster["circle"].alias("largest"),
            F.ceil(largest_cluster["load"] / SLICE_LOAD).alias("n_inner"),
            F.ceil((F.sum("load") - largest_cluster["load"]) / SLICE_LOAD).alias(
                "n_outer"
            ),
        )
        .filter(F.col("n_outer") > 0)
    )
    is_inner = F.col("circle") == F.col("largest")
    n_outer = F.col("n_outer")
    id_hash = F.xxhash64("text_no")
    slice_id = F.when(is_inner, n_outer + F.pmod(id_hash, "n_inner")).otherwise(
        F.pmod(id_hash, n_outer)
    )
    n_paired_slices = F.when(is_inner, n_outer).otherwise(n_outer + F.col("n_inner"))
    return (
        lookup_join(clustered_df, unresolved_buckets_df, ["bucket"], "text_no")
        .withColumn("slice", slice_id)
        .withColumn("met", F.explode(F.sequence(F.lit(0), n_paired_slices - 1)))
        .select(
            "bucket",
            F.least("slice", "met").alias("low_slice"),
            F.greatest("slice", "met").alias("high_slice"),
            *("slice", "met", "band", "circle", "text_no"),
        )
    )


def _find_pairs_in_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Find edges between a tile's clusters, skipping pairs covered by an earlier band's bucket."""
    text_ids, slice_ids, paired_slice_ids = (
        tile[name].to_numpy() for name in ("text_no", "slice", "met")
    )
    cluster_ids = tile["circle"].to_numpy().copy()
    earlier_bands = flatten_list_array(tile["bands"])[0].reshape(len(tile), -1)[
        :, : tile["band"][0].as_py()
    ]
    (shingles, offsets), (weights, _) = flatten_list_array(
        tile["shingles"]
    ), flatten_list_array(tile["weights"])
    sizes = np.diff(offsets)
    edges = []
    for row in range(len(tile)):
        candidates = np.flatnonzero(
            (slice_ids[:row] == paired_slice_ids[row])
            & (cluster_ids[:row] != cluster_ids[row])
        )
        candidates = candidates[
            (earlier_bands[candidates] != earlier_bands[row]).all(axis=1)
        ]
        if not len(candidates):
            continue
        row_span = slice(offsets[row], offsets[row + 1])
        candidate_spans = concat_ranges(offsets[candidates], sizes[candidates])
        similarities = weighted_jaccard(
            shingles[row_span],
            weights[row_span],
            shingles[candidate_spans],
            weights[candidate_spans],
            sizes[candidates],
        )
        matches = candidates[similarities >= threshold]
        matched_clusters, first_indices = np.unique(
            cluster_ids[matches], return_index=True
        )
        cluster_ids[np.isin(cluster_ids, matched_clusters)] = cluster_ids[row]
        edges.extend(
            (text_ids[row], partner) for partner in text_ids[matches[first_indices]]
        )
    edge_array = np.array(edges, np.int64).reshape(-1, 2)
    return pa.table({"text_no": edge_array[:, 0], "partner": edge_array[:, 1]})
