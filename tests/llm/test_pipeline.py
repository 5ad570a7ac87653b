from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from rarefind.llm.documents import SCHEMAS
from rarefind.runtime import create_local_df
from rarefind.sources.tables import table_path
from rarefind.sources.workspace import materialize_to_parquet
from tests.llm.corpus import make_documents_df, replace_random_words, generate_text

pytestmark = pytest.mark.slow

BENCHMARK_ITEM = generate_text(30, 1_000)


@pytest.fixture
def folder(spark, tmp_path) -> str:
    benchmark = create_local_df(spark, [(0, BENCHMARK_ITEM)], SCHEMAS["benchmark"])
    benchmark.write.parquet(table_path(str(tmp_path), "benchmark"))
    return str(tmp_path)


def test_each_stage_takes_effect_and_preserves_clean_documents(spark, folder):
    clean_rows = [
        (n, generate_text(100, n), "large" if n < 50 else None) for n in range(60)
    ]
    rows = [
        *clean_rows,
        (100, None, "large"),
        (101, "12 34", None),
        clean_rows[0],
        (None, clean_rows[1][1], "large"),
        (102, replace_random_words(clean_rows[2][1], 1, 0), "large"),
        (103, f"{generate_text(30_000, 103)} {BENCHMARK_ITEM}", "large"),
    ]
    ids, texts, sources = zip(*rows)
    passthrough_columns = dict.fromkeys(
        ["score", "kept", "matches", "epoch", "doc"], F.lit("mine")
    )
    docs = make_documents_df(spark, texts, ids, sources=sources).withColumns(
        passthrough_columns
    )
    input_columns, outputs = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize_to_parquet(stage(spark, docs, folder), name)
        outputs[name] = docs.toPandas()
        assert docs.columns[: len(input_columns)] == input_columns
        assert name == "sharding" or docs.columns == input_columns
        assert (outputs[name][list(passthrough_columns)] == "mine").all(axis=None)

    assert len(outputs["language_id"]) == len(rows) - 2
    assert sorted(outputs["near_dedup"].doc_id) == [*range(60), 103]
    assert sorted(outputs["decontamination"].doc_id) == list(range(60))
    assert len(outputs["mixing"]) == pytest.approx(60, abs=1)
    assert outputs["mixing"].source.isna().sum() > 18
    assert sorted(outputs["sharding"].doc_id) == sorted(outputs["mixing"].doc_id)
    assert outputs["sharding"].shard.nunique() == 16
    assert not outputs["sharding"].duplicated(["shard", "position"]).any()


def test_handles_empty_corpus(spark, folder):
    make_documents_df(spark, []).write.parquet(table_path(folder, "documents"))
    result = corpus_pipeline.run(spark, folder)
    assert result.columns[-2:] == ["shard", "position"]
    assert result.count() == 0
