from __future__ import annotations

import zlib
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.orc
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rarefind.llm import queries, token_encoder
from rarefind.llm.documents import get_tokenizer_path
from rarefind.llm.token_encoder import TokenEncoder
from rarefind.llm.token_files import (
    OrcLayout,
    read_token_files,
    with_start_offsets,
    write_token_files,
)
from rarefind.sources.tables import table_path
from tests.llm.corpus import make_documents_df, generate_text

EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "'s",
    "'",
    ".",
    "!?",
    "a",
    "Zebra",
    "12",
    "é",
    "\u00a0",
    "\x00",
    "😀",
]
EDGE_CASE_FRAGMENTS += ["<|endoftext|>", "fifteenletterss", "\u2003", "\x1f", "\x85"]


@cache
def load_tokenizer_and_encoder(name: str) -> tuple[Tokenizer, TokenEncoder]:
    tokenizer_json = get_tokenizer_path(name).read_text(encoding="utf-8")
    return Tokenizer.from_str(tokenizer_json), TokenEncoder(tokenizer_json)


def encode_with_reference(
    text: str | None, name: str = queries.TOKENIZER_FILE
) -> list[int]:
    return (
        load_tokenizer_and_encoder(name)[0]
        .encode(text or "", add_special_tokens=False)
        .ids
    )


def encode_texts(encoder: TokenEncoder, texts: list[str]) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, queries.WORD_LIST_FILE])
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        min_size=1,
        max_size=8,
    )
)
@settings(deadline=None, max_examples=300)
def test_encoder_matches_reference_tokenizer(name, texts):
    assert encode_texts(load_tokenizer_and_encoder(name)[1], texts) == [
        encode_with_reference(text, name) for text in texts
    ]


@pytest.mark.parametrize("added", ["ebr", "a Z", "<mark>"])
def test_added_tokens_are_matched_at_any_position(added):
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(queries.TOKENIZER_FILE)))
    tokenizer.add_tokens([added])
    text = "see a Zebra<mark> run"
    assert encode_texts(TokenEncoder(tokenizer.to_str()), [text]) == [
        tokenizer.encode(text).ids
    ]


def test_encoder_cache_resets_when_full(monkeypatch):
    for name, value in (("_SLOT_BITS", 4), ("_MAX_FRAGMENTS", 50), ("_MAX_IDS", 900)):
        monkeypatch.setattr(token_encoder, name, value)
    encoder = TokenEncoder(
        get_tokenizer_path(queries.TOKENIZER_FILE).read_text(encoding="utf-8")
    )
    for seed in range(30):
        text = generate_text(20 * (seed % 7), seed % 5)
        assert encode_texts(encoder, [text]) == [encode_with_reference(text)]


def test_edge_case_rows_round_trip_in_order(spark, tmp_path, many_partitions):
    rows = [
        (None, "nameless"),
        (-3, None),
        (1, ""),
        (4, "twice"),
        (4, "twice"),
        (9, generate_text(50_000, 0)),
    ]
    doc_ids, texts = zip(*reversed(rows))
    docs_df = make_documents_df(spark, texts, doc_ids).withColumnsRenamed(
        {"lang": "ids", "source": "sequence"}
    )
    for name, df in (("all", docs_df), ("none", docs_df.limit(0))):
        write_token_files(
            df, str(tmp_path / name), get_tokenizer_path(queries.TOKENIZER_FILE), 7
        )

    actual = (
        with_start_offsets(read_token_files(spark, str(tmp_path / "all")))
        .orderBy("start")
        .collect()
    )
    expected = [[*encode_with_reference(text), 7] for _, text in rows]
    assert [(row.doc_id, row.ids) for row in actual] == list(
        zip(reversed(doc_ids), expected)
    )
    assert [row.start for row in actual] == [0, *accumulate(map(len, expected[:-1]))]
    assert (
        with_start_offsets(read_token_files(spark, str(tmp_path / "none"))).count() == 0
    )


def test_orc_files_have_stripes_run_length_encoding_indexes_and_bloom_filters(
    spark, tmp_path
):
    path = tmp_path / "tokens"
    docs_df = make_documents_df(
        spark, [generate_text(12, seed) for seed in range(6_000)]
    )
    layout = OrcLayout(stripe_bytes=20_000, rows_per_index_entry=1_000)
    write_token_files(
        docs_df, str(path), get_tokenizer_path(queries.TOKENIZER_FILE), 2, layout
    )

    files = sorted(path.glob("*.orc"))
    orc_files = [pyarrow.orc.ORCFile(file) for file in files]
    assert [
        doc_id for file in orc_files for doc_id in file.read()["doc_id"].to_pylist()
    ] == list(range(6_000))
    assert orc_files[0].nstripes > 1
    assert orc_files[0].row_index_stride == 1_000

    orc = spark._jvm.org.apache.orc.OrcFile
    hadoop_conf = spark._jsc.hadoopConfiguration()
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(files[0]))
    reader = orc.createReader(hadoop_path, orc.readerOptions(hadoop_conf))
    footer = reader.rows().readStripeFooter(reader.getStripes()[0])
    streams = {
        (stream.getColumn(), stream.getKind().name())
        for stream in footer.getStreamsList()
    }
    doc_id_col_idx, ids_col_idx = (
        reader.getSchema().findSubtype(name).getMaximumId()
        for name in ("doc_id", "ids")
    )
    assert {
        (doc_id_col_idx, "ROW_INDEX"),
        (doc_id_col_idx, "BLOOM_FILTER_UTF8"),
    } <= streams
    assert footer.getColumns(ids_col_idx).getKind().name() == "DIRECT_V2"

    filtered_df = read_token_files(spark, str(path)).filter("doc_id = 4321")
    assert [row.ids for row in filtered_df.collect()] == [
        [*encode_with_reference(generate_text(12, 4321)), 2]
    ]
    scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 1_000


def test_token_file_index_covers_every_document(spark, tiny_dir):
    docs = (
        pq.read_table(table_path(tiny_dir, "documents")).sort_by("doc_id").to_pylist()
    )
    start, expected = 0, []
    for doc in docs:
        ids = np.array([*encode_with_reference(doc["text"]), 2], "<u4")
        expected.append((doc["doc_id"], start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sorted(queries.token_file_index(spark, tiny_dir).collect()) == expected
