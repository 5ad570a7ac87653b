"""Detect documents that contain benchmark test items, even when passages are reordered.

Texts are tokenised into lower-cased alphanumeric words. A seed is an n-gram of ``min_match`` words.
Documents are joined to items on shared seeds, and pairs whose seeds could reach the coverage
threshold are verified by greedy string tiling. Coverage is the fraction of an item's words in tiles.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarefind.llm.arrays import (
    sizes_to_offsets,
    find_sorted,
    sizes_to_parent_indices,
    concat_ranges,
)
from rarefind.llm.documents import (
    text_digest,
    apply_text_udf,
    unwrap_documents,
    wrap_documents,
)
from rarefind.llm.text import LETTER_OR_DIGIT, TextBatch, hash_ngrams
from rarefind.llm.tiling import greedy_string_tiling
from rarefind.operators.joins import lookup_join
from rarefind.runtime import union_by_name
from rarefind.sources.workspace import Workspace

_FILTER_BITS = 24
_MATCHES_SCHEMA = (
    "array<struct<item_id: bigint, coverage: double, "
    "tiles: array<struct<item_word: bigint, doc_word: bigint, n_words: bigint>>>>"
)


@dataclass(frozen=True)
class TilingParams:
    """Thresholds for matching documents to benchmark items.

    An item matches if tiles of at least ``min_match`` words cover at least ``min_coverage`` of it.
    ``index_bytes`` is the approximate limit on benchmark text indexed and broadcast at a time.
    """

    min_match: int = 4
    min_coverage: float = 0.5
    index_bytes: int = 16 * 2**20

    def __post_init__(self) -> None:
        if self.min_match < 1 or not 0 < self.min_coverage <= 1:
            raise ValueError(
                "min_match must be positive, and min_coverage above 0 and at most 1."
            )


def mark_contamination(
    docs: DataFrame, benchmark: DataFrame, params: TilingParams = TilingParams()
) -> DataFrame:
    """Add a ``contaminated`` flag, the maximum ``coverage`` of any matched item, and ``matches``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Each match contains the item id, its
    coverage and its tiles as word offsets; matches are sorted by item id. Clean documents, including
    those with null or empty text, have coverage 0 and no matches. Items that are null or shorter
    than ``min_match`` words never match, and duplicate benchmark rows are counted once.
    """
    rows = _with_matches(docs, benchmark, params)
    coverage = F.coalesce(F.array_max("matches.coverage"), F.lit(0.0))
    new_columns = {"contaminated": F.size("matches") > 0, "coverage": coverage}
    return unwrap_documents(rows, {**new_columns, "matches": F.sort_array("matches")})


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, params: TilingParams = TilingParams()
) -> DataFrame:
    """Return the documents that match no benchmark item, with their columns unchanged."""
    return unwrap_documents(
        _with_matches(docs, benchmark, params).filter(F.size("matches") == 0)
    )


def _with_matches(
    docs: DataFrame, benchmark: DataFrame, params: TilingParams
) -> DataFrame:
    """Wrap the documents and add a ``matches`` column.

    If the benchmark fits in one index, the documents are scanned once without a shuffle. Otherwise
    the benchmark is sharded and the documents are scanned once per shard.
    """
    items = benchmark.select(
        F.col("item_id").cast("bigint"), F.make_valid_utf8("text").alias("text")
    ).distinct()
    total_bytes = items.agg(F.zeroifnull(F.sum(F.octet_length("text")))).first()[0]
    n_shards = math.ceil(total_bytes / params.index_bytes)
    if n_shards <= 1:
        return wrap_documents(docs, matches=_build_matches_column(items, params))

    with Workspace(docs.sparkSession, "contamination") as workspace:
        shard_matches = []
        for shard in range(n_shards):
            shard_items = items.filter(
                F.pmod(F.xxhash64("item_id", "text"), n_shards) == shard
            )
            match = F.explode(_build_matches_column(shard_items, params)).alias("match")
            shard_matches.append(
                workspace.step(docs.select(text_digest("text").alias("digest"), match))
            )
        matches_by_digest = (
            union_by_name(shard_matches)
            .groupBy("digest")
            .agg(F.collect_set("match").alias("matches"))
        )
        matches_by_digest = workspace.result(matches_by_digest)
    rows = wrap_documents(docs, digest=text_digest("text"))
    rows = lookup_join(rows, matches_by_digest, ["digest"], "doc.doc_id", "left")
    return rows.withColumn("matches", F.coalesce("matches", F.array()))


def _build_matches_column(items: DataFrame, params: TilingParams) -> Column:
    spark = items.sparkSession
    index = SeedIndex(items.filter(F.length("text") > 0).toArrow(), params)
    search = partial(_search_index, index=spark.sparkContext.broadcast(index))
    return apply_text_udf(spark, search, _MATCHES_SCHEMA)


def _search_index(texts: pa.Array, index: Broadcast) -> pa.Array:
    return pa.array(index.value.matches(texts))


class _HashedTexts:
    """Word and seed hashes for a batch of texts."""

    def __init__(self, texts: pa.Array, min_match: int):
        batch = TextBatch(texts, lower_case=True)
        spans = batch.runs(LETTER_OR_DIGIT)
        self.words = batch.hashes(spans)
        self.word_bounds = spans.bounds
        self.seeds, _, self.seed_counts = hash_ngrams(
            self.words, spans.counts, min_match
        )
        self.seed_bounds = sizes_to_offsets(self.seed_counts)

    def words_of(self, text_idx: int) -> np.ndarray:
        return self.words[self.word_bounds[text_idx] : self.word_bounds[text_idx + 1]]

    def seeds_of(self, text_idx: int) -> np.ndarray:
        return self.seeds[self.seed_bounds[text_idx] : self.seed_bounds[text_idx + 1]]


class SeedIndex:
    """Inverted index from seed hashes to benchmark items."""

    def __init__(self, items: pa.Table, params: TilingParams):
        self._params = params
        self._ids = items["item_id"].to_pylist()
        self._items = _HashedTexts(items["text"].combine_chunks(), params.min_match)
        seed_indices = np.flatnonzero(self._telling_seeds())
        seed_indices = seed_indices[np.argsort(self._items.seeds[seed_indices])]
        self._holders = sizes_to_parent_indices(self._items.seed_counts)[seed_indices]
        self._seeds, posting_counts = np.unique(
            self._items.seeds[seed_indices], return_counts=True
        )
        self._holder_bounds = sizes_to_offsets(posting_counts)
        self._filter = np.zeros(2**_FILTER_BITS, bool)
        self._filter[_filter_indices(self._seeds)] = True

    def matches(self, texts: pa.Array) -> list[list[dict]]:
        """Return the matching benchmark items for each text."""
        docs = _HashedTexts(texts, self._params.min_match)
        matches_by_doc = [[] for _ in range(len(texts))]
        for doc_idx, item_idx in self._sharing_a_seed(docs):
            if match := self._tile(docs, doc_idx, item_idx):
                matches_by_doc[doc_idx].append(match)
        return matches_by_doc

    def _telling_seeds(self) -> np.ndarray:
        """Return a mask of the seeds to index (prefix filtering).

        An item's most frequent seeds, such as those from a shared template, can be skipped as long
        as together they cover less than ``min_coverage``: any match must also share another seed.
        """
        items = self._items
        ngram_size = self._params.min_match
        _, inverse, counts = np.unique(
            items.seeds, return_inverse=True, return_counts=True
        )
        frequency = counts[inverse]
        should_index = np.ones(len(items.seeds), bool)
        for item_idx in np.unique(
            sizes_to_parent_indices(items.seed_counts)[frequency > 1]
        ):
            seed_indices = np.arange(
                items.seed_bounds[item_idx], items.seed_bounds[item_idx + 1]
            )
            covered = set()
            for seed_idx in seed_indices[
                np.argsort(-frequency[seed_indices], kind="stable")
            ].tolist():
                covered.update(range(seed_idx, seed_idx + ngram_size))
                if frequency[seed_idx] == 1 or self._enough(len(covered), item_idx):
                    break
                should_index[seed_idx] = False
        return should_index

    def _enough(self, n_words: int, item_idx: int) -> bool:
        return (
            n_words / len(self._items.words_of(item_idx)) >= self._params.min_coverage
        )

    def _sharing_a_seed(self, docs: _HashedTexts) -> Iterator[tuple[int, int]]:
        candidates = np.flatnonzero(self._filter[_filter_indices(docs.seeds)])
        found, entries = find_sorted(self._seeds, docs.seeds[candidates])
        doc_offsets = np.searchsorted(candidates[found], docs.seed_bounds)
        for doc_idx in np.flatnonzero(np.diff(doc_offsets)).tolist():
            doc_entries = np.unique(
                entries[doc_offsets[doc_idx] : doc_offsets[doc_idx + 1]]
            )
            starts = self._holder_bounds[doc_entries]
            postings = self._holders[
                concat_ranges(starts, self._holder_bounds[doc_entries + 1] - starts)
            ]
            for item_idx in np.unique(postings).tolist():
                yield doc_idx, item_idx

    def _tile(self, docs: _HashedTexts, doc_idx: int, item_idx: int) -> dict | None:
        """Tile an item against a document and return the match, or None if coverage is too low.

        Only document words in shared seeds are considered, since no others can be part of a tile.
        """
        item_seeds = self._items.seeds_of(item_idx)
        doc_seeds = docs.seeds_of(doc_idx)
        is_shared, _ = find_sorted(np.sort(item_seeds), doc_seeds)
        if not self._enough(
            len(self._in_seeds(np.isin(item_seeds, doc_seeds[is_shared]))), item_idx
        ):
            return None
        positions = self._in_seeds(is_shared)
        positions = np.insert(
            positions, np.flatnonzero(np.diff(positions) > 1) + 1, -1
        ).tolist()
        words = docs.words_of(doc_idx)
        text = [
            int(words[position]) if position >= 0 else None for position in positions
        ]
        pattern = self._items.words_of(item_idx).tolist()
        tiles = sorted(greedy_string_tiling(pattern, text, self._params.min_match))
        n_tiled = sum(tile.length for tile in tiles)
        if not self._enough(n_tiled, item_idx):
            return None
        return {
            "item_id": self._ids[item_idx],
            "coverage": n_tiled / len(pattern),
            "tiles": [
                {
                    "item_word": pattern_start,
                    "doc_word": positions[text_start],
                    "n_words": length,
                }
                for pattern_start, text_start, length in tiles
            ],
        }

    def _in_seeds(self, seed_mask: np.ndarray) -> np.ndarray:
        """Return the word positions covered by the selected seeds of one text."""
        return np.unique(
            np.flatnonzero(seed_mask)[:, None] + np.arange(self._params.min_match)
        )


def _filter_indices(seeds: np.ndarray) -> np.ndarray:
    return (seeds >> np.uint64(64 - _FILTER_BITS)).view(np.int64)
