"""Weighted MinHash and weighted Jaccard similarity over TF-IDF weighted word shingles."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from rarefind.functions.draws import create_rng
from rarefind.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    find_sorted,
    sizes_to_parent_indices,
    scramble,
)
from rarefind.llm.text import NON_WHITESPACE, TextBatch, chunk_texts, hash_ngrams

_SHINGLES_PER_PASS = 320
_UNIFORMS_PER_SAMPLE = 5
_EXPONENT_OF_ONE = np.float32(1).view(np.uint32)
_MAX_FLOAT_BELOW_ONE = np.nextafter(np.float32(1), np.float32(0))


@dataclass(frozen=True)
class MinHashParams:
    """Parameters for near-duplicate detection with MinHash LSH.

    Texts are near-duplicates if their shingles' weighted Jaccard similarity reaches ``threshold``.
    A pair with similarity ``s`` collides in at least one band with probability
    ``1 - (1 - s ** band_size) ** n_bands``: by default 99.9% at 0.8 and 1.6% at 0.3.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    n_bands: int = 22
    band_size: int = 6
    seed: int = 0


def count_shingles(
    texts: pa.Array, shingle_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the sorted distinct shingle hashes of each text, along with their counts.

    Texts are lowercased and split on whitespace. A text with fewer than ``shingle_size`` words,
    including an empty text, produces a single shingle of all its words.
    """
    for chunk in chunk_texts(texts):
        batch = TextBatch(chunk, lower_case=True)
        words = batch.runs(NON_WHITESPACE)
        padding = np.maximum(shingle_size - words.counts, 0)
        padded = np.insert(batch.hashes(words), np.repeat(words.bounds[1:], padding), 0)
        hashes, _, sizes = hash_ngrams(padded, words.counts + padding, shingle_size)
        for text_shingles in np.split(
            scramble(hashes).view(np.int64), sizes_to_offsets(sizes)[1:-1]
        ):
            yield np.unique(text_shingles, return_counts=True)


def compute_idf(doc_frequencies: np.ndarray, n_texts: int) -> np.ndarray:
    """Compute ``1 + log(n_texts / doc_frequencies)``, using ``n_texts`` as the logarithm base.

    This base keeps weights between 1 and 2 for any corpus size. With the natural logarithm, a text
    duplicated thousands of times would have little weight relative to the edits in each copy.
    """
    return 1 + np.log(n_texts / doc_frequencies) / np.log(max(n_texts, 2))


class WeightedSampler:
    """Improved consistent weighted sampling (Ioffe, 2010).

    Two weighted sets get the same sample with probability equal to their weighted Jaccard
    similarity. Random values are derived from each shingle's hash, so they match across tasks.
    """

    def __init__(self, params: MinHashParams):
        self._n_bands = params.n_bands
        self._numbers = np.arange(params.n_bands * params.band_size)
        rng = create_rng(params.seed, "weighted samples")
        self._salts = rng.integers(
            2**64, size=(_UNIFORMS_PER_SAMPLE, 1, 1), dtype=np.uint64
        )
        shape = (_UNIFORMS_PER_SAMPLE, len(self._numbers), 1)
        self._multipliers = rng.integers(2**32, size=shape, dtype=np.uint32) | 1

    def bands(self, shingles: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Compute one hash per LSH band. Equal samples at different positions hash differently."""
        sample_hashes = scramble(
            self.samples(shingles, weights) + self._numbers.view(np.uint64)
        )
        return sample_hashes.reshape(self._n_bands, -1).sum(axis=1).view(np.int64)

    def samples(self, shingles: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Compute the signature. Each sample encodes a shingle and its quantized log weight."""
        shingles = shingles.view(np.uint64)
        keys = scramble(shingles + self._salts).astype(np.uint32) | 1
        log_weights = np.log(weights).astype(np.float32)
        min_log_a = np.full(len(self._numbers), np.inf, np.float32)
        signature = np.zeros(len(self._numbers), np.uint64)
        for start in range(0, len(shingles), _SHINGLES_PER_PASS):
            chunk = slice(start, start + _SHINGLES_PER_PASS)
            t, log_a = self._draw(keys[..., chunk], log_weights[chunk])
            min_indices = self._numbers, log_a.argmin(axis=1)
            selected_t = t[min_indices].astype(np.int64).view(np.uint64)
            is_new_min = log_a[min_indices] < min_log_a
            signature = np.where(
                is_new_min,
                shingles[chunk][min_indices[1]] + selected_t * GOLDEN_GAMMA,
                signature,
            )
            min_log_a = np.minimum(min_log_a, log_a[min_indices])
        return signature

    def _draw(
        self, keys: np.ndarray, log_weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return Ioffe's ``t`` and ``ln a`` by sample and shingle. ``r``, ``c`` are Gamma(2, 1)."""
        bits = keys * self._multipliers
        bits >>= 9
        bits |= _EXPONENT_OF_ONE
        uniforms = bits.view(np.float32)
        uniforms -= _MAX_FLOAT_BELOW_ONE
        gammas, beta = uniforms[:2], uniforms[4]
        gammas *= uniforms[2:4]
        r, c = np.negative(np.log(gammas, out=gammas), out=gammas)

        t = np.divide(log_weights, r, out=uniforms[2])
        t += beta
        np.floor(t, out=t)
        log_z = np.subtract(t, beta, out=beta)
        log_z += 1
        log_z *= r
        return t, np.subtract(np.log(c, out=c), log_z, out=c)


def weighted_jaccard(
    shingles: np.ndarray,
    weights: np.ndarray,
    other_shingles: np.ndarray,
    other_weights: np.ndarray,
    other_sizes: np.ndarray,
) -> np.ndarray:
    """Compute the exact similarity of one weighted set to each of several concatenated sets."""
    set_indices = sizes_to_parent_indices(other_sizes)
    is_shared, positions = find_sorted(shingles, other_shingles)
    min_weights = np.minimum(weights[positions], other_weights[is_shared])
    intersections = np.bincount(set_indices[is_shared], min_weights, len(other_sizes))
    unions = weights.sum() + np.bincount(set_indices, other_weights) - intersections
    return np.round(intersections / unions, 12)
