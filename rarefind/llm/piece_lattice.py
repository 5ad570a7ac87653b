"""Vectorized forward-backward algorithm over the subword segmentation lattices of words."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise
from os import PathLike

import numpy as np
import sentencepiece

from rarefind.llm.arrays import sizes_to_offsets, sizes_to_parent_indices, concat_ranges

WORD_START = b" "
_NO_NODE, _ROOT = 0, 1


def read_pieces(path: str | PathLike) -> tuple[bytes, ...]:
    """Load a SentencePiece model's lowercase alphabetic pieces, plus all single bytes.

    Word-initial pieces start with a space. The byte fallback ensures any word can be segmented.
    """
    processor = sentencepiece.SentencePieceProcessor(model_file=str(path))
    pieces = {bytes([value]) for value in range(256)}
    for piece in processor.id_to_piece(list(range(processor.get_piece_size()))):
        letters = piece.removeprefix("▁")
        if letters.isalpha() and letters == letters.lower():
            pieces.add(piece.replace("▁", " ").encode())
    return tuple(sorted(pieces))


@lru_cache(maxsize=1)
def _build_suffix_trie(pieces: tuple[bytes, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Build a trie of the reversed pieces.

    Returns the node-by-byte transition table and each node's piece id (-1 if non-terminal).
    """
    nodes = {b"": _ROOT}
    for piece in pieces:
        for start in range(len(piece)):
            nodes.setdefault(piece[start:], len(nodes) + 1)
    children = np.zeros((len(nodes) + 1, 256), np.min_scalar_type(len(nodes)))
    for suffix, node in nodes.items():
        if suffix:
            children[nodes[suffix[1:]], suffix[0]] = node
    node_piece_ids = np.full(len(children), -1, np.int32)
    node_piece_ids[[nodes[piece] for piece in pieces]] = np.arange(len(pieces))
    return children, node_piece_ids


class Lattice:
    """Segmentation lattice for a batch of words: nodes are byte boundaries, edges are pieces.

    Boundaries are numbered by step: first the start of every word, then the end of every word's
    first byte, and so on. Words are sorted by descending length, so those active at a step always
    form a prefix, and each step of the forward algorithm is vectorized across all words.
    """

    def __init__(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
        pieces: tuple[bytes, ...],
    ):
        """Build the lattice from byte ranges of ``data``, each prefixed with ``WORD_START``."""
        self._order = np.argsort(-sizes, kind="stable")
        starts = starts[self._order]
        self._lengths = sizes[self._order] + 1
        words_per_step = np.cumsum(np.bincount(self._lengths, minlength=1)[::-1])[::-1]
        self._steps = sizes_to_offsets(words_per_step)

        step = sizes_to_parent_indices(words_per_step[1:]) + 1
        word = concat_ranges(np.zeros_like(words_per_step[1:]), words_per_step[1:])
        last_byte = np.where(step == 1, WORD_START[0], data[starts[word] + step - 2])
        previous = self._steps[step - 1] + word
        self._pieces, self._origins, self._edges = _edges(
            last_byte, previous, len(sizes), pieces
        )

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Compute (words, languages) log-likelihoods from (pieces, languages) log probabilities."""
        forward = self._forward(log_probabilities)
        by_word = np.empty((len(self._order), log_probabilities.shape[1]))
        by_word[self._order] = forward[self._word_ends()]
        return by_word

    def expected_counts(
        self, log_probabilities: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Compute each piece's expected count over all segmentations, for one language."""
        forward = self._forward(log_probabilities[:, None])[:, 0]
        boundary_counts = np.zeros(len(forward))
        boundary_counts[self._word_ends()] = word_counts[self._order]
        edge_counts = np.empty(len(self._pieces))
        for targets, edges, in_degrees in reversed(list(self._by_step())):
            origins = self._origins[edges]
            edge_scores = forward[origins] + log_probabilities[self._pieces[edges]]
            posteriors = np.exp(edge_scores - forward[targets].repeat(in_degrees))
            edge_counts[edges] = posteriors * boundary_counts[targets].repeat(
                in_degrees
            )
            boundary_counts[origins] += edge_counts[edges]
        return np.bincount(self._pieces, edge_counts, len(log_probabilities))

    def _forward(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Compute each boundary's forward log probability, summed over all paths to it."""
        forward = np.zeros((self._steps[-1], log_probabilities.shape[1]))
        for targets, edges, in_degrees in self._by_step():
            edge_scores = forward.take(self._origins[edges], axis=0)
            edge_scores += log_probabilities.take(self._pieces[edges], axis=0)
            offsets = in_degrees.cumsum() - in_degrees
            byte_scores = edge_scores.take(offsets, axis=0)
            edge_scores -= byte_scores.repeat(in_degrees, axis=0)
            forward[targets] = byte_scores + np.log(
                np.add.reduceat(np.exp(edge_scores), offsets)
            )
        return forward

    def _by_step(self) -> Iterator[tuple[slice, slice, np.ndarray]]:
        """Yield each step's boundaries, their incoming edges and their in-degrees."""
        n_words = len(self._order)
        in_degrees = np.diff(self._edges)
        for start, stop in pairwise(self._steps[1:].tolist()):
            edges = slice(self._edges[start - n_words], self._edges[stop - n_words])
            yield slice(start, stop), edges, in_degrees[
                start - n_words : stop - n_words
            ]

    def _word_ends(self) -> np.ndarray:
        return self._steps[self._lengths] + np.arange(len(self._lengths))


def _edges(
    last_byte: np.ndarray, previous: np.ndarray, n_words: int, pieces: tuple[bytes, ...]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the pieces ending at each boundary, shortest first, with a vectorized backward scan.

    Returns each edge's piece id and origin, and each boundary's offset into those arrays.
    """
    children, node_piece_ids = _build_suffix_trie(pieces)
    targets = cursors = np.arange(len(last_byte))
    nodes = np.full(len(targets), _ROOT)
    in_degrees = np.zeros(len(targets), np.int64)
    matches = []
    while len(targets):
        nodes = children[nodes, last_byte[cursors]]
        origins = previous[cursors]
        piece_ids = node_piece_ids[nodes]
        hits = np.flatnonzero(piece_ids >= 0)
        hit_targets = targets[hits]
        matches.append(
            (hit_targets, in_degrees[hit_targets], piece_ids[hits], origins[hits])
        )
        in_degrees[hit_targets] += 1
        active = np.flatnonzero((nodes != _NO_NODE) & (origins >= n_words))
        targets = targets[active]
        nodes = nodes[active]
        cursors = origins[active] - n_words

    offsets = sizes_to_offsets(in_degrees)
    edge_pieces, edge_origins = np.empty((2, offsets[-1]), np.intp)
    for hit_targets, rank, piece_ids, origins in matches:
        edge_indices = offsets[hit_targets] + rank
        edge_pieces[edge_indices], edge_origins[edge_indices] = piece_ids, origins
    return edge_pieces, edge_origins, offsets
