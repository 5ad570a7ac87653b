from __future__ import annotations

import re

import pyarrow as pa
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from rarefind.llm.text import LETTER, NON_WHITESPACE, Spans, TextBatch, chunk_texts

TEXT_LISTS = st.lists(
    st.none() | st.text() | st.text("ab \n\t\x00é\u00a0😀"), max_size=6
)


def pieces(batch: TextBatch, spans: Spans) -> list[list[str]]:
    substrings = [
        batch.data[start:end].tobytes().decode()
        for start, end in zip(spans.starts, spans.ends)
    ]
    return [substrings[start:end] for start, end in zip(spans.bounds, spans.bounds[1:])]


@given(TEXT_LISTS)
@settings(deadline=None)
def test_words_letters_and_lines_match_regex_reference(texts):
    batch = TextBatch(pa.array(texts, pa.string()))
    filled_texts = [text or "" for text in texts]
    assert pieces(batch, batch.runs(NON_WHITESPACE)) == [
        re.findall(f"{NON_WHITESPACE}+", t) for t in filled_texts
    ]
    assert pieces(batch, batch.runs(LETTER)) == [
        regex.findall(f"{LETTER}+", t) for t in filled_texts
    ]
    assert pieces(batch, batch.lines()) == [text.split("\n") for text in filled_texts]
    assert batch.count(LETTER).tolist() == [
        len(regex.findall(LETTER, text)) for text in filled_texts
    ]


@given(st.lists(st.text("ab\x00", max_size=20), max_size=40))
@settings(deadline=None)
def test_hashes_match_iff_bytes_match(lines):
    lines = [*lines, "aaaaaaaabbbbbbbb", "bbbbbbbbaaaaaaaa"]
    batch = TextBatch(pa.array(lines))
    hashes = batch.hashes(batch.lines()).tolist()
    assert len(set(hashes)) == len(set(lines)) == len(set(zip(lines, hashes)))


def test_chunking_preserves_text_boundaries_and_order():
    texts = ["a" * size for size in (3, 0, 50, 2, 2, 9)] + [None]
    chunks = [chunk.to_pylist() for chunk in chunk_texts(pa.array(texts), 10)]
    assert len(chunks) > 1
    assert sum(chunks, []) == texts
