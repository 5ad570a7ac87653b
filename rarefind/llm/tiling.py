"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993)."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from heapq import heapify, heappop, heappush
from itertools import groupby
from typing import NamedTuple

_MODULUS = 2**61 - 1
_HASH_BASE = 1_000_003


class Tile(NamedTuple):
    """A match of ``length`` tokens, with its start positions in the pattern and the text."""

    pattern_start: int
    text_start: int
    length: int


def greedy_string_tiling(
    pattern: Sequence[int], text: Sequence[int | None], min_length: int
) -> list[Tile]:
    """Repeatedly mark the longest match whose tokens are unmarked in both sequences.

    Matches need at least ``min_length`` tokens but can occur in any order, so reordered passages
    are detected. Ties are broken by earliest position in the pattern, then in the text. ``None`` in
    the text never matches. The search length starts high and is halved down to ``min_length``.
    """
    pattern_unmarked = [True] * len(pattern)
    text_unmarked = [token is not None for token in text]
    tiles = []
    search_length = 2 * max(len(pattern), min_length)
    while search_length > min_length and any(pattern_unmarked):
        search_length = max(search_length // 2, min_length)
        heap = list(
            _find_maximal_matches(
                pattern, pattern_unmarked, text, text_unmarked, search_length
            )
        )
        heapify(heap)
        while heap:
            neg_length, pattern_pos, text_pos = heappop(heap)
            length = -neg_length
            unmarked = [
                pattern_unmarked[pattern_pos + i] and text_unmarked[text_pos + i]
                for i in range(length)
            ]
            if all(unmarked):
                tiles.append(Tile(pattern_pos, text_pos, length))
                pattern_unmarked[pattern_pos : pattern_pos + length] = [False] * length
                text_unmarked[text_pos : text_pos + length] = [False] * length
            else:
                for offset, size in _find_unmarked_runs(unmarked, search_length):
                    heappush(heap, (-size, pattern_pos + offset, text_pos + offset))
    return tiles


def _find_unmarked_runs(
    unmarked: Sequence[bool], min_length: int
) -> Iterator[tuple[int, int]]:
    """Yield the start and size of each unmarked run of at least ``min_length`` tokens."""
    start = 0
    for is_unmarked, run in groupby(unmarked):
        size = len(list(run))
        if is_unmarked and size >= min_length:
            yield start, size
        start += size


def _rolling_hashes(
    tokens: Sequence[int], unmarked: Sequence[bool], window_size: int
) -> Iterator[tuple[int, int]]:
    """Yield the start and rolling hash of each unmarked window."""
    base_power = pow(_HASH_BASE, window_size, _MODULUS)
    for start, size in _find_unmarked_runs(unmarked, window_size):
        window_hash = 0
        for pos in range(start, start + size):
            window_hash = window_hash * _HASH_BASE + tokens[pos]
            if pos - start >= window_size:
                window_hash -= tokens[pos - window_size] * base_power
            window_hash %= _MODULUS
            if pos - start >= window_size - 1:
                yield pos - window_size + 1, window_hash


def _find_maximal_matches(
    pattern: Sequence[int],
    pattern_unmarked: Sequence[bool],
    text: Sequence[int | None],
    text_unmarked: Sequence[bool],
    min_length: int,
) -> Iterator[tuple[int, int, int]]:
    """Find the maximal unmarked matches of at least ``min_length`` tokens.

    Yields ``(-length, pattern_start, text_start)``, so a min-heap pops the longest match first.
    """

    def is_unmarked_match(pattern_pos: int, text_pos: int) -> bool:
        in_bounds = 0 <= pattern_pos < len(pattern) and 0 <= text_pos < len(text)
        return (
            in_bounds
            and pattern_unmarked[pattern_pos]
            and text_unmarked[text_pos]
            and pattern[pattern_pos] == text[text_pos]
        )

    starts_by_hash = defaultdict(list)
    for pattern_pos, window_hash in _rolling_hashes(
        pattern, pattern_unmarked, min_length
    ):
        starts_by_hash[window_hash].append(pattern_pos)
    for text_pos, window_hash in _rolling_hashes(text, text_unmarked, min_length):
        for pattern_pos in starts_by_hash.get(window_hash, ()):
            if not is_unmarked_match(pattern_pos - 1, text_pos - 1):
                length = 0
                while is_unmarked_match(pattern_pos + length, text_pos + length):
                    length += 1
                if length >= min_length:
                    yield -length, pattern_pos, text_pos
