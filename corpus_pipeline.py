"""Build a deduplicated, decontaminated, mixed and sharded training corpus from raw documents.

Each stage takes the session, the previous stage's output, and the corpus directory.
All stages except the last preserve their input columns, regardless of column names.

The first stage drops null and empty texts, and the second drops duplicate rows. Rows with a null
id, language or source are kept, and texts are never truncated. Empty input yields empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarefind.llm.decontamination import drop_contaminated
from rarefind.llm.documents import (
    read_corpus_table,
    get_tokenizer_path,
    unwrap_documents,
    wrap_documents,
)
from rarefind.llm.language import fit_language_model, filter_by_language
from rarefind.llm.mixing import mix_sources, token_count
from rarefind.llm.near_duplicates import drop_near_duplicates
from rarefind.llm.queries import LANGUAGE_VOCABULARY_FILE, TOKENIZER_FILE
from rarefind.llm.sharding import shard_documents
from rarefind.runtime import new_scratch_path
from rarefind.sources.workspace import materialize_to_parquet


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no letters or an ambiguous language, using a model fit on ``lang``.

    If no document has both a ``lang`` and a word, there is no training data and all rows are kept.
    """
    model = fit_language_model(docs, get_tokenizer_path(LANGUAGE_VOCABULARY_FILE))
    return filter_by_language(docs, model) if model.languages else docs


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table in ``sf_dir``."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_corpus(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample dominant sources and upsample small ones, emitting one row per sampled copy."""
    wrapped_df = wrap_documents(
        docs, **{name: F.col(name) for name in ("doc_id", "text", "source")}
    )
    return unwrap_documents(
        mix_sources(
            wrapped_df, tokens=token_count(spark, get_tokenizer_path(TOKENIZER_FILE))
        )
    )


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the ``virtual_slot``, ``shard`` and ``position`` columns."""
    return shard_documents(docs, new_scratch_path(spark, "slot-maps"))


STAGES = [
    ("language_id", identify_language),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("mixing", mix_corpus),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result to Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir), name)
    return docs
