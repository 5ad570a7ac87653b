from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rarefind.llm import queries
from rarefind.llm.decontamination import SeedIndex, TilingParams, mark_contamination
from rarefind.llm.documents import SCHEMAS
from rarefind.llm.tiling import greedy_string_tiling
from rarefind.runtime import create_local_df
from rarefind.sources.tables import table_path
from tests.llm.corpus import (
    collect_sorted_by_doc_id,
    make_documents_df,
    generate_text,
    words,
)

TOKEN_LISTS = st.lists(st.integers(0, 2), max_size=24)


def brute_force_tiles(
    pattern: list, text: list, min_match: int
) -> list[tuple[int, int, int]]:
    pattern = list(pattern)
    text = list(text)
    tiles = []
    for length in range(len(pattern), min_match - 1, -1):
        for pattern_start in range(len(pattern) - length + 1):
            for text_start in range(len(text) - length + 1):
                if (
                    pattern[pattern_start : pattern_start + length]
                    == text[text_start : text_start + length]
                ):
                    tiles.append((pattern_start, text_start, length))
                    pattern[pattern_start : pattern_start + length] = [
                        "marked here"
                    ] * length
                    text[text_start : text_start + length] = ["marked there"] * length
    return tiles


@given(TOKEN_LISTS, TOKEN_LISTS, st.integers(1, 4))
@settings(deadline=None, max_examples=400)
def test_greedy_string_tiling_matches_brute_force(pattern, text, min_match):
    assert greedy_string_tiling(pattern, text, min_match) == brute_force_tiles(
        pattern, text, min_match
    )


@given(st.lists(TOKEN_LISTS, max_size=6), st.lists(TOKEN_LISTS, min_size=1, max_size=6))
@settings(deadline=None, max_examples=150)
def test_seed_index_has_no_false_negatives(items, docs):
    def to_text_array(token_lists):
        return pa.array(
            [" ".join(map(str, tokens)) for tokens in token_lists], pa.string()
        )

    table = pa.table({"item_id": range(len(items)), "text": to_text_array(items)})
    matches_per_doc = SeedIndex(table, TilingParams(min_match=3)).matches(
        to_text_array(docs)
    )
    for doc, matches in zip(docs, matches_per_doc):
        tiled_lengths = [
            sum(t[2] for t in brute_force_tiles(item, doc, 3)) for item in items
        ]
        expected = {
            n: size / len(items[n])
            for n, size in enumerate(tiled_lengths)
            if 2 * size >= len(items[n]) > 0
        }
        assert {match["item_id"]: match["coverage"] for match in matches} == expected


@pytest.mark.parametrize("index_bytes", [TilingParams.index_bytes, 300])
def test_flags_reordered_and_reformatted_items_but_not_short_quotes(spark, index_bytes):
    item = words(40, 0)
    other_item = generate_text(30, 1)
    texts = [
        f"{generate_text(10, 2)} {' '.join(item[25:])} {generate_text(5, 3)} {' '.join(item[:25])}",
        "“" + ",\n".join(item).upper() + f"” {generate_text(70_000, 4)} {other_item}",
        " ".join(item[:20]),
        " ".join(item[:19] * 3),
        " ".join(reversed(item)),
        "too short",
        None,
    ]
    items = [
        (7, " ".join(item)),
        (7, " ".join(item)),
        (8, other_item),
        (9, None),
        (None, "too short"),
    ]
    benchmark = create_local_df(spark, items, SCHEMAS["benchmark"])
    params = TilingParams(index_bytes=index_bytes)
    marked = collect_sorted_by_doc_id(
        mark_contamination(make_documents_df(spark, texts), benchmark, params)
    )
    assert [row["coverage"] for row in marked] == [1, 1, 0.5, 0, 0, 0, 0]
    assert [row["contaminated"] for row in marked] == [True] * 3 + [False] * 4
    assert [match["item_id"] for match in marked[1]["matches"]] == [7, 8]
    tiles = marked[0]["matches"][0]["tiles"]
    assert [tuple(tile.values()) for tile in tiles] == [(0, 30, 25), (25, 10, 15)]


def test_query_flags_documents_containing_benchmark_items(spark, data_dir):
    items = pq.read_table(table_path(data_dir, "benchmark"))["text"].to_pylist()
    docs = pq.read_table(table_path(data_dir, "documents")).to_pylist()
    verbatim_ids = {
        doc["doc_id"] for doc in docs if any(item in doc["text"] for item in items)
    }
    marked = queries.benchmark_contamination(spark, data_dir).collect()
    flagged_ids = {row.doc_id for row in marked if row.contaminated}
    assert len(marked) == len(docs)
    assert verbatim_ids and verbatim_ids <= flagged_ids
    assert len(flagged_ids - verbatim_ids) <= len(docs) // 200
