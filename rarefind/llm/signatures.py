"""Compute corpus-wide shingle document frequencies and each text's weighted MinHash bands.

Shingles are shuffled as packed arrays rather than one per row. Texts are grouped into blocks and
counts are pre-aggregated per block, so even a shingle that occurs in every text reaches its reducer
only once per block. Only counts above one are shuffled back.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rarefind.llm.arrays import (
    sizes_to_offsets,
    find_sorted,
    flatten_list_array,
    to_list_array,
    slice_by_size,
)
from rarefind.llm.weighted_minhash import (
    MinHashParams,
    WeightedSampler,
    compute_idf,
    count_shingles,
)
from rarefind.runtime import to_arrow_table, get_shuffle_partitions
from rarefind.sources.workspace import Workspace

BLOCK_BYTES = 4 * 2**20

_EPSILON = 1e-9


@dataclass(frozen=True)
class MinHashSigner:
    """Computes MinHash signatures for distinct texts with ``text_no``, ``n_bytes`` and ``text``."""

    params: MinHashParams
    n_texts: int
    n_blocks: int

    @classmethod
    def for_texts(cls, texts: DataFrame, params: MinHashParams) -> MinHashSigner:
        """Create a signer with a block count scaled to the corpus size."""
        n_texts, n_bytes = texts.agg(
            F.count("*"), F.zeroifnull(F.sum("n_bytes"))
        ).first()
        n_blocks = max(
            math.ceil(n_bytes / BLOCK_BYTES), get_shuffle_partitions(texts.sparkSession)
        )
        return cls(params, n_texts, n_blocks)

    def signatures(self, texts: DataFrame, workspace: Workspace) -> DataFrame:
        """Compute each text's LSH ``bands`` and the ``frequencies`` of its shared shingles.

        The fraction of a text's weight in shared shingles is an upper bound on its similarity to
        any other text. Texts whose bound is below the threshold have no near duplicate and are
        dropped.
        """
        block_size = self.n_texts // self.n_blocks + 1
        blocks = texts.select(
            F.expr(f"text_no div {block_size}").alias("block"), "text_no", "text"
        )
        counts_schema = "block bigint, shingles array<bigint>, counts array<bigint>"
        shared_counts = workspace.step(
            blocks.mapInArrow(
                self._count_in_blocks, f"hash_range bigint, {counts_schema}"
            )
            .groupBy("hash_range")
            .applyInArrow(_aggregate_shingle_counts, counts_schema)
        )
        schema = StructType.fromDDL(
            "text_no bigint, n_shingles bigint, bands array<bigint>, "
            "shared_places array<bigint>, frequencies array<bigint>"
        )
        return workspace.step(
            blocks.groupBy("block")
            .cogroup(shared_counts.groupBy("block"))
            .applyInArrow(
                lambda block, counts: self._sign(block, counts, schema), schema
            )
        )

    def vectors(self, texts: DataFrame, signatures: DataFrame) -> DataFrame:
        """Return ``bands``, sorted ``shingles`` and TF-IDF ``weights`` for texts with signatures."""
        return (
            texts.select("text_no", "text")
            .join(signatures, "text_no")
            .mapInArrow(
                self._weigh,
                "text_no bigint, bands array<bigint>, "
                "shingles array<bigint>, weights array<double>",
            )
        )

    def _count_in_blocks(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in pc.unique(batch["block"]):
                texts = batch["text"].filter(pc.equal(batch["block"], block))
                per_text = [
                    hashes
                    for hashes, _ in count_shingles(texts, self.params.shingle_words)
                ]
                shingles, counts = np.unique(
                    np.concatenate(per_text), return_counts=True
                )
                hash_ranges = (shingles >> 32) * self.n_blocks >> 32
                range_ids, sizes = np.unique(hash_ranges, return_counts=True)
                offsets = sizes_to_offsets(sizes)
                yield pa.record_batch(
                    {
                        "hash_range": range_ids,
                        "block": np.full(len(range_ids), block.as_py()),
                        "shingles": pa.ListArray.from_arrays(offsets, shingles),
                        "counts": pa.ListArray.from_arrays(offsets, counts),
                    }
                )

    def _sign(
        self, texts: pa.Table, shared_counts: pa.Table, schema: StructType
    ) -> pa.Table:
        shared_shingles, first_indices = np.unique(
            flatten_list_array(shared_counts["shingles"])[0], return_index=True
        )
        totals = flatten_list_array(shared_counts["counts"])[0][first_indices]
        sampler = WeightedSampler(self.params)
        bags = count_shingles(texts["text"].combine_chunks(), self.params.shingle_words)
        rows = []
        for text_no, (shingles, counts) in zip(
            texts["text_no"].to_numpy(), bags, strict=True
        ):
            is_shared, match_indices = find_sorted(shared_shingles, shingles)
            shared_indices = np.flatnonzero(is_shared)
            frequencies = totals[match_indices]
            weights = self._weights(counts, shared_indices, frequencies)
            if (
                weights[shared_indices].sum() / weights.sum()
                >= self.params.threshold - _EPSILON
            ):
                bands = sampler.bands(shingles, weights)
                rows.append(
                    (text_no, len(shingles), bands, shared_indices, frequencies)
                )
        return to_arrow_table(rows, schema)

    def _weigh(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for full_batch in batches:
            for chunk in slice_by_size(
                pc.binary_length(full_batch["text"]).to_numpy(), BLOCK_BYTES
            ):
                batch = full_batch[chunk]
                bags = count_shingles(batch["text"], self.params.shingle_words)
                shingles, counts = zip(*bags, strict=True)
                weights = [
                    self._weights(
                        term_counts,
                        indices.values.to_numpy(),
                        frequencies.values.to_numpy(),
                    )
                    for term_counts, indices, frequencies in zip(
                        counts,
                        batch["shared_places"],
                        batch["frequencies"],
                        strict=True,
                    )
                ]
                result = batch.select(["text_no", "bands"])
                result = result.append_column("shingles", to_list_array(shingles))
                yield result.append_column("weights", to_list_array(weights))

    def _weights(
        self, counts: np.ndarray, indices: np.ndarray, shared: np.ndarray
    ) -> np.ndarray:
        frequencies = np.ones(len(counts))
        frequencies[indices] = shared
        return counts * compute_idf(frequencies, self.n_texts)


def _aggregate_shingle_counts(packets: pa.Table) -> pa.Table:
    """Replace per-block shingle counts with corpus-wide totals, keeping only totals above one."""
    shingles, offsets = flatten_list_array(packets["shingles"])
    _, inverse = np.unique(shingles, return_inverse=True)
    totals = np.bincount(inverse, flatten_list_array(packets["counts"])[0]).astype(
        np.int64
    )[inverse]
    is_shared = totals > 1
    shared_offsets = sizes_to_offsets(is_shared)[offsets]
    columns = {
        "block": packets["block"],
        "shingles": pa.ListArray.from_arrays(shared_offsets, shingles[is_shared]),
        "counts": pa.ListArray.from_arrays(shared_offsets, totals[is_shared]),
    }
    return pa.table(columns).filter(np.diff(shared_offsets) > 0)
