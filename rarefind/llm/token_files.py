"""Store a corpus as token ids in ORC files, sorted by document.

ORC compresses the ids with integer run-length encoding. Each file is split into stripes that tasks
can read in parallel. Each stripe has a row index and a Bloom filter on ``doc_id``, so predicate
pushdown skips the files, stripes and row groups that cannot contain the requested documents.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarefind.llm.documents import text_or_empty
from rarefind.llm.text import chunk_texts
from rarefind.llm.token_encoder import TokenEncoder
from rarefind.operators.ordering import with_running_totals
from rarefind.runtime import distribute_package

# ``sequence`` increases monotonically across the ordered files, with gaps between files.
TOKEN_SCHEMA = "sequence bigint, doc_id bigint, n_tokens bigint, ids array<int>"


@dataclass(frozen=True)
class OrcLayout:
    """ORC settings that control the granularity of parallel reads and data skipping."""

    stripe_bytes: int = 16 * 2**20
    rows_per_index_entry: int = 1_000
    bloom_false_positives: float = 0.01

    def options(self) -> dict[str, object]:
        """Return the options for Spark's ORC writer."""
        return {
            "compression": "zstd",
            "orc.write.format": "0.12",
            "orc.stripe.size": self.stripe_bytes,
            "orc.rows.between.memory.checks": 1_000,
            "orc.create.index": True,
            "orc.row.index.stride": self.rows_per_index_entry,
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": self.bloom_false_positives,
        }


def write_token_files(
    docs_df: DataFrame,
    path: str,
    tokenizer_path: str | os.PathLike,
    end_id: int,
    layout: OrcLayout = OrcLayout(),
) -> None:
    """Tokenize each text, append ``end_id``, and write to a new directory sorted by ``doc_id``.

    ``tokenizer_path`` is a JSON file for the tokenizers library and only needs to be readable on
    the driver. A null or empty text produces just ``end_id``. No rows are dropped: null ids sort
    first, and duplicate ids are ordered by a hash of their text. Other columns are ignored.
    """
    spark = docs_df.sparkSession
    distribute_package(spark)
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    encoder = spark.sparkContext.broadcast(TokenEncoder(tokenizer_json))
    sort_keys = ["doc_id", F.xxhash64("text")]
    text = F.make_valid_utf8(text_or_empty()).alias("text")
    (
        docs_df.select(F.col("doc_id").cast("bigint"), text)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("sequence", F.monotonically_increasing_id())
        .mapInArrow(
            partial(_encode_batches, encoder=encoder, end_id=end_id), TOKEN_SCHEMA
        )
        .write.options(**layout.options())
        .orc(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read tokenized documents. ``doc_id`` filters are pushed down to indexes and Bloom filters."""
    return spark.read.schema(TOKEN_SCHEMA).orc(path)


def with_start_offsets(tokens_df: DataFrame) -> DataFrame:
    """Add ``start``, the total number of tokens in all preceding documents.

    This triggers a shuffle, so drop ``ids`` first.
    """
    totals_df = with_running_totals(tokens_df, [], "sequence", ["n_tokens"])
    start = F.col("running_n_tokens") - F.col("n_tokens")
    return totals_df.select(*tokens_df.columns, start.alias("start"))


def _encode_batches(
    batches: Iterator[pa.RecordBatch], encoder: Broadcast, end_id: int
) -> Iterator[pa.RecordBatch]:
    # Spark already runs one task on each core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    for batch in batches:
        row_offset = 0
        for texts in chunk_texts(batch["text"]):
            ids, offsets = encoder.value.encode(texts)
            ids = np.insert(ids, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
            output_batch = batch.select(["sequence", "doc_id"]).slice(
                row_offset, len(texts)
            )
            output_batch = output_batch.append_column(
                "n_tokens", pa.array(np.diff(offsets))
            )
            yield output_batch.append_column(
                "ids", pa.ListArray.from_arrays(offsets, ids)
            )
            row_offset += len(texts)
