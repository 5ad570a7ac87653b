"""Estimate how many guesses an attacker who knows common password patterns needs to find a value.

The value is segmented into dictionary words, dates, repeats, keyboard walks and brute-force
characters. Costs are log10 guess counts, and dynamic programming finds the cheapest segmentation.
"""

from __future__ import annotations

import json
import math
import re
import string
from collections.abc import Iterator, Mapping
from os import PathLike
from pathlib import Path
from typing import NamedTuple

# The most common passwords and placeholder values.
COMMON_PASSWORDS = (
    "password",
    "123456",
    "qwerty",
    "admin",
    "changeme",
    "letmein",
    "welcome",
    "iloveyou",
    "example",
    "placeholder",
    "redacted",
    "required",
    "undefined",
)
# US keyboard rows as (unshifted keys, shifted keys, horizontal offset of the first key).
KEYBOARD_ROWS = (
    ("`1234567890-=", "~!@#$%^&*()_+", 0.0),
    ("qwertyuiop[]\\", "QWERTYUIOP{}|", 1.5),
    ("asdfghjkl;'", 'ASDFGHJKL:"', 1.75),
    ("zxcvbnm,./", "ZXCVBNM<>?", 2.25),
)
# Leetspeak digits and symbols, mapped to the letters they replace.
LEET_SUBSTITUTIONS = {
    "4": "a",
    "@": "a",
    "3": "e",
    "1": "i",
    "!": "i",
    "0": "o",
    "5": "s",
    "$": "s",
    "7": "t",
}

MIN_PATTERN, MAX_PATTERN = 3, 32
SEGMENT_PENALTY = 0.5
N_PLAUSIBLE_YEARS = 200

_KEY_POSITIONS = {
    key: (row, offset + column, shifted)
    for row, (*layers, offset) in enumerate(KEYBOARD_ROWS)
    for shifted, layer in enumerate(layers)
    for column, key in enumerate(layer)
}
_NEIGHBOURS_PER_KEY = 6
_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_UNLEET_TABLE = str.maketrans(LEET_SUBSTITUTIONS)

_DAY = r"(?:0[1-9]|[12]\d|3[01])"
_MONTH = r"(?:0[1-9]|1[0-2])"
_YEAR = r"(?:19|20)?\d\d"
_FULL_YEAR_PATTERN = re.compile(r"(?:19|20)\d\d", re.ASCII)
_DATE_PATTERN = re.compile(
    rf"{_DAY}([-./_]?){_MONTH}\1{_YEAR}"
    rf"|{_MONTH}([-./_]?){_DAY}\2{_YEAR}"
    rf"|{_YEAR}([-./_]?){_MONTH}\3{_DAY}",
    re.ASCII,
)


class Segment(NamedTuple):
    """A span of a value with its pattern type and guess cost."""

    start: int
    end: int
    kind: str
    cost: float


def read_word_ranks(path: str | PathLike) -> dict[str, int]:
    """Rank common passwords first, then whole words from a BPE vocabulary with end-of-word suffixes.

    BPE token ids follow merge order, so they reflect frequency.
    """
    model = json.loads(Path(path).read_text(encoding="utf-8"))["model"]
    suffix = model["end_of_word_suffix"]
    vocab = model["vocab"]
    words = (
        word.removesuffix(suffix)
        for word in sorted(vocab, key=vocab.get)
        if suffix in word
    )
    valid_words = (
        word for word in words if re.fullmatch(f"[a-z]{{{MIN_PATTERN},}}", word)
    )
    return {
        word: rank
        for rank, word in enumerate(dict.fromkeys([*COMMON_PASSWORDS, *valid_words]), 1)
    }


def estimate_guess_cost(value: str, word_ranks: Mapping[str, int]) -> float:
    """Return the minimum cost over all segmentations of ``value``, in linear time.

    Each pattern adds ``SEGMENT_PENALTY``, since an attacker must also guess the next pattern type.
    """
    min_costs = [0.0] + [math.inf] * len(value)
    for segment in find_segments(value, word_ranks):
        min_costs[segment.end] = min(
            min_costs[segment.end], min_costs[segment.start] + segment.cost
        )
    return min_costs[-1]


def find_segments(value: str, word_ranks: Mapping[str, int]) -> Iterator[Segment]:
    """Yield all candidate segments, ordered by start position."""
    run_ends = [0] * (MAX_PATTERN + 1)
    for start, character in enumerate(value):
        yield Segment(
            start, start + 1, "brute force", math.log10(_alphabet_size(character))
        )
        lookahead = value[start : start + MAX_PATTERN]
        for kind, matches in (
            ("word", _match_dictionary_words(lookahead, word_ranks)),
            ("date", _match_dates(lookahead)),
            ("walk", _match_keyboard_walks(lookahead)),
            ("repeat", _match_repeats(value, start, run_ends)),
        ):
            for length, guesses in matches:
                yield Segment(
                    start, start + length, kind, math.log10(guesses) + SEGMENT_PENALTY
                )


def _alphabet_size(character: str) -> int:
    for alphabet in (string.digits, string.ascii_lowercase, string.punctuation):
        if character in alphabet:
            return len(alphabet)
    return len(
        string.ascii_letters
        if character in string.ascii_uppercase
        else string.printable
    )


def _match_dictionary_words(
    lookahead: str, word_ranks: Mapping[str, int]
) -> Iterator[tuple[int, int]]:
    """Yield ``(length, guesses)`` for each prefix that is a dictionary word.

    The guess count is the word's rank times its capitalisation and leetspeak variants.
    """
    lowered = lookahead.translate(_LOWERCASE_TABLE)
    normalised = lowered.translate(_UNLEET_TABLE)
    for length in range(MIN_PATTERN, len(lookahead) + 1):
        if rank := word_ranks.get(lowered[:length]):
            yield length, rank * _count_capitalisations(lookahead[:length])
        elif rank := word_ranks.get(normalised[:length]):
            n_substitutions = sum(
                character in LEET_SUBSTITUTIONS for character in lookahead[:length]
            )
            yield length, rank * _count_capitalisations(
                lookahead[:length]
            ) * 2**n_substitutions


def _count_capitalisations(word: str) -> int:
    n_uppercase = sum(map(str.isupper, word))
    if n_uppercase and (word.isupper() or word[1:].islower()):
        return 2
    return math.comb(len(word), n_uppercase)


def _match_dates(lookahead: str) -> Iterator[tuple[int, int]]:
    """Yield ``(length, guesses)`` for each prefix that is a year or a date.

    The guess count is the number of plausible years, times the days and separators for a full date.
    """
    if _FULL_YEAR_PATTERN.match(lookahead):
        yield 4, N_PLAUSIBLE_YEARS
    if _DATE_PATTERN.match(lookahead):
        for length in range(6, min(len(lookahead), 10) + 1, 2):
            if date_match := _DATE_PATTERN.fullmatch(lookahead, 0, length):
                yield length, N_PLAUSIBLE_YEARS * 365 * (
                    4 if any(date_match.groups()) else 1
                )


def _match_keyboard_walks(lookahead: str) -> Iterator[tuple[int, int]]:
    """Yield ``(length, guesses)`` for each prefix that is a sequence of adjacent keys.

    The guess count accounts for the starting key, length, direction changes and Shift toggles.
    """
    guesses = len(_KEY_POSITIONS)
    prev_direction = None
    for length in range(2, len(lookahead) + 1):
        prev_key = _KEY_POSITIONS.get(lookahead[length - 2])
        key = _KEY_POSITIONS.get(lookahead[length - 1])
        if not prev_key or not key:
            return
        row_delta = key[0] - prev_key[0]
        column_delta = key[1] - prev_key[1]
        if not 0 < max(abs(row_delta), abs(column_delta)) <= 1:
            return
        direction = row_delta, column_delta > 0
        guesses *= (1 if direction == prev_direction else _NEIGHBOURS_PER_KEY) * (
            1 + (prev_key[2] != key[2])
        )
        prev_direction = direction
        if length >= MIN_PATTERN:
            yield length, guesses * length


def _match_repeats(
    value: str, start: int, run_ends: list[int]
) -> Iterator[tuple[int, int]]:
    """Yield ``(length, guesses)`` for each run at ``start`` that repeats the preceding characters.

    The guess count is the period times the number of occurrences. ``run_ends`` caches where each
    period's run ends and is updated in place to avoid rescanning.
    """
    for period in range(1, min(start, MAX_PATTERN) + 1):
        end = max(run_ends[period], start)
        while end < len(value) and value[end] == value[end - period]:
            end += 1
        run_ends[period] = end
        if n_repeats := (end - start) // period:
            yield n_repeats * period, (n_repeats + 1) * period
