"""All keys and passwords in this module are fake test values."""

from __future__ import annotations

import hashlib
import re
from functools import cache

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rarefind.llm import queries
from rarefind.llm.documents import get_tokenizer_path
from rarefind.llm.guess_cost import estimate_guess_cost, read_word_ranks, find_segments

RANDOM_SECRET = "xK9#mQ2vL8pz"
HEX_SECRET = "0123456789abcdef" * 2
ACCESS_KEY = "AKIA" + "MADEUP00" * 2


@cache
def word_ranks() -> dict[str, int]:
    return read_word_ranks(get_tokenizer_path(queries.WORD_LIST_FILE))


@given(
    st.lists(
        st.sampled_from(["cat", "1999", "qwe", "aa", "Z", "#", "é"]), max_size=4
    ).map("".join)
)
@settings(deadline=None)
def test_guess_cost_is_minimum_over_all_segmentations(value):
    segments = list(find_segments(value, word_ranks()))

    def enumerate_costs(start: int) -> list[float]:
        candidates = [segment for segment in segments if segment.start == start]
        return [
            segment.cost + suffix_cost
            for segment in candidates
            for suffix_cost in enumerate_costs(segment.end)
        ] or [0.0]

    assert estimate_guess_cost(value, word_ranks()) == pytest.approx(
        min(enumerate_costs(0))
    )


@pytest.mark.parametrize(
    ("value", "kind"),
    [
        ("P@ssw0rd", "word"),
        ("Butterfly", "word"),
        ("24.12.1987", "date"),
        ("19871224", "date"),
        ("k9k9k9k9k9k9", "repeat"),
        ("x" * 20_000, "repeat"),
        ("zxcvbnm,./", "walk"),
        ("1qazxsw2", "walk"),
    ],
    ids=lambda value: value[:12],
)
def test_common_patterns_have_low_guess_cost(value, kind):
    assert any(
        segment.kind == kind and segment.end == len(value)
        for segment in find_segments(value, word_ranks())
    )
    assert (
        estimate_guess_cost(value, word_ranks())
        < 7
        < 15
        < estimate_guess_cost(RANDOM_SECRET, word_ranks())
    )
