"""Queries that run each operator with default settings on the tables in a corpus directory.

Vocabulary files are loaded from the directory given by ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import zlib
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rarefind.llm.arrays import flatten_list_array
from rarefind.llm.boilerplate import remove_boilerplate
from rarefind.llm.decontamination import mark_contamination
from rarefind.llm.documents import read_corpus_table, get_tokenizer_path
from rarefind.llm.language import fit_language_model, identify_languages
from rarefind.llm.mixing import mix_sources, token_count
from rarefind.llm.near_duplicates import mark_near_duplicates
from rarefind.llm.quality import fit_quality_model, score_quality
from rarefind.llm.sharding import record_size, shard_documents
from rarefind.llm.token_files import (
    read_token_files,
    with_start_offsets,
    write_token_files,
)
from rarefind.runtime import new_scratch_path
from rarefind.sources.workspace import materialize_to_parquet

TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 2
LANGUAGE_VOCABULARY_FILE = "piece_bpe_32k.model"
WORD_LIST_FILE = "word_bpe_49k.json"


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents and flag the one to keep in each cluster."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return mark_near_duplicates(docs).select("doc_id", "class_id", "kept")


def without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in five or more sources from each document."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return remove_boilerplate(docs).select("doc_id", "text", "n_lines", "n_removed")


def token_file_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write token files, then read them back to get each document's start offset and checksum."""
    path = output_dir or new_scratch_path(spark, "token-files")
    docs = read_corpus_table(spark, data_dir, "documents")
    write_token_files(
        docs, path, get_tokenizer_path(TOKENIZER_FILE), END_OF_DOCUMENT_ID
    )
    summaries = read_token_files(spark, path).mapInArrow(
        lambda batches: map(_summarise_ids, batches),
        "sequence bigint, doc_id bigint, n_tokens bigint, ids_crc32 bigint",
    )
    index = with_start_offsets(materialize_to_parquet(summaries, "token-checksums"))
    return index.select("doc_id", "start", "n_tokens", "ids_crc32")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a quality model on ``labels`` and return each document's statistics and ``kept`` flag."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_quality_model(docs, read_corpus_table(spark, data_dir, "labels"))
    return score_quality(docs, model).drop("text")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain ``benchmark`` items and report the matching word positions."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return mark_contamination(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    ).drop("text")


def shard_assignment(
    spark: SparkSession, data_dir: str, map_dir: str | None = None
) -> DataFrame:
    """Assign each document to one of 16 size-balanced shards, with its position as ``slot``.

    ``grown_shard`` is null because a row's shard after adding one depends on the sizes at the time.
    """
    docs = read_corpus_table(spark, data_dir, "documents").withColumns(
        {
            "size": record_size(),
            "text_crc32": F.zeroifnull(F.crc32(F.col("text").cast("binary"))),
        }
    )
    return shard_documents(
        docs, map_dir or new_scratch_path(spark, "slot-maps")
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", held_out
    )
    model = fit_language_model(
        docs.filter(~F.col("held_out")), get_tokenizer_path(LANGUAGE_VOCABULARY_FILE)
    )
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a corpus-sized mixture with smoothed source weights, one row per document use."""
    # Mixing scans its input twice, so materialize the token counts. It only uses the text to pick
    # a random block, so a hash is enough.
    token_counts = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        "source",
        token_count(spark, get_tokenizer_path(TOKENIZER_FILE)).alias("n_tokens"),
        F.xxhash64("text").alias("text"),
    )
    return mix_sources(
        materialize_to_parquet(token_counts, "token-counts"), tokens=F.col("n_tokens")
    ).select("doc_id", "source", "n_tokens", "epoch", "source_weight", "progress")


def _summarise_ids(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Compute each document's token count and the CRC-32 of its ids as little-endian uint32."""
    ids, offsets = flatten_list_array(batch["ids"])
    spans = list(pairwise(offsets.tolist()))
    sizes = [end - start for start, end in spans]
    checksums = [zlib.crc32(ids[start:end].astype("<u4")) for start, end in spans]
    summary = batch.select(["sequence", "doc_id"])
    summary = summary.append_column("n_tokens", pa.array(sizes, pa.int64()))
    return summary.append_column("ids_crc32", pa.array(checksums, pa.int64()))
